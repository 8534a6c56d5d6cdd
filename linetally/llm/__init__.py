"""Operators that prepare documents for training language models.

Each module holds one operator with its general interface and, below it, the job that
applies the operator to a whole ``documents`` table (doc_id, text, lang, source, n_chars):

- ``quality``: rule ledger and filter policies;  ``exactdup``: equal texts by chunk recipes;
- ``neardup``: near copies by register sketches;  ``repeats``: passages that occur twice;
- ``mixing``: word budgets per source;  ``packing``: token sequences along a curve;
- ``sharding``: reproducible global shuffle;  ``licenses``, ``secrets``, ``toxicity``: scans.
"""
