"""Reusable column expressions and validation helpers."""

from linetally.functions.checks import require
from linetally.functions.text import (
    LINE_BREAKS,
    TRIM_CHARS,
    VOWELS,
    after_first,
    before_first,
    char_count,
    decimal_number,
    field,
    java_trim,
    long_words,
    split_cell_lines,
    split_fields,
    whole_number,
    word_pairs,
)

__all__ = [
    "LINE_BREAKS",
    "TRIM_CHARS",
    "VOWELS",
    "after_first",
    "before_first",
    "char_count",
    "decimal_number",
    "field",
    "java_trim",
    "long_words",
    "require",
    "split_cell_lines",
    "split_fields",
    "whole_number",
    "word_pairs",
]
