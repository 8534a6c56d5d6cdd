"""Sorted tab-separated text output, the jobs' result format.

Results are written as ``key<TAB>value`` lines in ascending byte order of the key.
A global sort range-partitions the rows, so the part files, read in name order, hold
all lines in order; no single task has to see the whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.session import ensure_checkpoint_dir

# Write modes: replace an existing folder, refuse to run when it exists, or (post tables only) merge into it.
REPLACE = "overwrite"
REFUSE = "errorifexists"
MERGE = "merge"


def text_of(c: Column | str) -> Column:
    """A value as output text: numbers in Java style (``62.0``), NULL as ``null``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def tsv_line(key: list[Column | str], value: list[Column | str] | None = None,
             key_sep: str = ",", value_sep: str = ",") -> Column:
    """``k1,k2<TAB>v1,v2`` (or the key alone when there is no value)."""
    key_text = F.concat_ws(key_sep, *[text_of(c) for c in key])
    if not value:
        return key_text
    return F.concat(key_text, F.lit("\t"), F.concat_ws(value_sep, *[text_of(c) for c in value]))


def write_sorted_text(df: DataFrame, path: str, order: list[Column | str], line: Column,
                      mode: str = REPLACE, single_file: bool = False) -> str:
    """Write ``line`` for every row, ordered by ``order``, as text files under ``path``.

    With ``single_file`` the sorted range partitions are concatenated in order into one
    part file (without a second shuffle); meant for small results only, since one task
    writes everything.
    """
    ordered = df.orderBy(*order).select(line.alias("value"))
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.mode(mode).text(path)
    return path


def write_positioned_text(ordered: DataFrame, path: str, mode: str = REPLACE) -> str:
    """Write the ``text`` column of a frame from :func:`with_positions`, keeping its order."""
    ordered.select(F.col("text").alias("value")).write.mode(mode).text(path)
    return path


def with_positions(df: DataFrame, order: list[str], text: Column) -> tuple[DataFrame, DataFrame]:
    """Range-partition and sort ``df``; return the ordered ``text`` rows and their positions.

    The first frame is what :func:`write_positioned_text` writes; the second has one
    ``(position, text)`` row per line, ``position`` being the 1-based place of the line
    in the concatenated output.

    Positions are assigned without a single-partition window: each partition numbers its
    rows locally (``monotonically_increasing_id`` is consecutive within a partition), the
    per-partition row counts — one row per partition, so their size is bounded by the
    partition count — are turned into offsets, and the offsets are broadcast back. The
    frame is checkpointed first so the order written and the positions agree.
    """
    sorted_rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select(text.alias("text"))
                   .withColumn("_rid", F.monotonically_increasing_id()))
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), 33)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(_running_window()) - F.col("_n")).alias("_offset"))
    joined = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
    local = F.col("_rid") - F.shiftleft(F.col("_part"), 33)
    positioned = joined.select((F.col("_offset") + local + 1).alias("position"), "text")
    return sorted_rows, positioned


def _running_window():
    from pyspark.sql import Window
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text output back as one ``value`` row per line."""
    return spark.read.text(path)
