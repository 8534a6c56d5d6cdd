"""Fail-fast validation that survives column pruning.

A cast that raises inside a projection is dropped when the column is not needed
downstream, so a malformed line would slip through. A filter is never pruned: rows
pass when the condition holds, and the first row where it does not stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require(df: DataFrame, ok: Column, message: str, detail: Column | None = None) -> DataFrame:
    """Return ``df`` unchanged, but fail the job on any row where ``ok`` is not true.

    ``detail`` (for example the raw line) is appended to the error message so the
    offending input can be found.
    """
    text = F.lit(message)
    if detail is not None:
        text = F.concat(text, F.lit(": "), F.coalesce(detail.cast("string"), F.lit("NULL")))
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(text)))
