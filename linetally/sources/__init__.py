"""Readers and parsers that turn landed text lines into typed DataFrames."""

from linetally.sources.keyvalue import split_key_value
from linetally.sources.landing import (
    LANDING_TABLES,
    POST_DUMP,
    PRICE_FEED,
    PRICE_LINES,
    SCHOOL_MEAN_LINES,
    SCORE_LINES,
    SCRIPT_LINES,
    landed_lines,
    read_table,
    table_path,
)
from linetally.sources.lines import landing_from_text_files, read_text_files, scan_text_lines, stage_text_files
from linetally.sources.posts import classify_posts, parse_posts_both, parse_posts_lenient, parse_posts_strict
from linetally.sources.prices import (
    classify_delimited_prices,
    parse_delimited_prices,
    parse_keyed_prices,
    parse_trimmed_keyed_prices,
)
from linetally.sources.scores import classify_scores, parse_school_means, parse_scores

__all__ = [
    "LANDING_TABLES", "POST_DUMP", "PRICE_FEED", "PRICE_LINES", "SCHOOL_MEAN_LINES",
    "SCORE_LINES", "SCRIPT_LINES", "classify_delimited_prices", "classify_posts",
    "classify_scores", "landed_lines", "landing_from_text_files", "parse_delimited_prices", "parse_keyed_prices",
    "parse_posts_both", "parse_posts_lenient", "parse_posts_strict", "parse_school_means", "parse_scores",
    "parse_trimmed_keyed_prices", "read_table", "read_text_files", "scan_text_lines",
    "split_key_value", "stage_text_files", "table_path",
]
