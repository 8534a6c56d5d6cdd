"""Writers for sorted text output and Parquet tables."""

from linetally.sinks.tables import read_split_table, write_split_table, write_table
from linetally.sinks.text import (
    REFUSE,
    REPLACE,
    read_lines,
    text_of,
    tsv_line,
    with_positions,
    write_positioned_text,
    write_sorted_text,
)

__all__ = ["REFUSE", "REPLACE", "read_lines", "read_split_table", "text_of", "tsv_line", "with_positions",
           "write_positioned_text", "write_sorted_text", "write_split_table", "write_table"]
