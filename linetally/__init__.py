"""linetally: batch and streaming analytics over landed text lines, on Spark.

Sub-packages:

- ``functions``: column expressions (Java-style trimming, first-separator splits,
  long-word and word-pair tokenisers) and fail-fast validation.
- ``sources``: parsers that turn landed lines into typed DataFrames.
- ``operators``: the analyses (word, vowel and phrase counts, grouped means, best-in-group,
  question threads, post versions, landing audit, the user hook).
- ``sinks``: sorted tab-separated text output and Parquet tables.
- ``plans``: the named jobs wiring sources, operators and sinks together.
- ``streaming``: Structured Streaming versions of the jobs that keep results current.
"""

__version__ = "0.1.0"
