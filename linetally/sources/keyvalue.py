"""Key-value scan: each line split at the first separator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import after_first, before_first


def split_key_value(lines: DataFrame, sep: str = "\t", text: str = "line",
                    keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """``key`` = text before the first ``sep``, ``value`` = text after it.

    Both are kept exactly as written; later separators stay in the value. A line
    without the separator is all key, with value ``''``. NULL lines give no row.
    """
    src = lines.where(F.col(text).isNotNull())
    return src.select(*keep, before_first(text, sep).alias("key"), after_first(text, sep).alias("value"))
