"""Audit of landed text files: line counts, lost lines and repeated landings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("table_name", "file_name", "n_rows", "n_null", "n_positions", "n_repeated",
                 "first_landed", "last_landed")


def landing_file_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per ``(table_name, file_name)`` of the given landing tables.

    ``n_rows`` rows, ``n_null`` NULL lines, ``n_positions`` distinct line numbers,
    ``n_repeated`` = rows beyond the distinct ``(line_no, line, ingested_at)`` combinations
    (NULL lines equal to each other), and the first and last landing time.

    Copies of a line are counted by a hash aggregate on ``(table, file, line_no, hash of the
    line, ingested_at)``, which never shuffles a text. Its map-side partial result merges them inside every task before the
    shuffle, so a line landed a great many times reaches its reducer as one row per task,
    never as all its copies. The per-position and per-file roll-ups that follow shuffle
    only small summaries (no text), each pre-aggregated per task as well.
    """
    frames = [df.select(F.lit(name).alias("table_name"), "file_name", "line_no", "ingested_at",
                        F.xxhash64("line").alias("text"), F.col("line").isNull().alias("lost"))
              for name, df in tables.items()]
    rows = reduce(DataFrame.unionByName, frames)
    versions = rows.groupBy("table_name", "file_name", "line_no", "text", "lost", "ingested_at").agg(
        F.count(F.lit(1)).alias("copies"))
    positions = versions.groupBy("table_name", "file_name", "line_no").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(F.col("lost"), F.col("copies")).otherwise(0)).alias("nulls"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("ingested_at").alias("first_landed"),
        F.max("ingested_at").alias("last_landed"))
    files = positions.groupBy("table_name", "file_name").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("nulls").alias("n_null"),
        F.count("line_no").alias("n_positions"),
        F.sum("distinct_rows").alias("_distinct"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"))
    return files.select("table_name", "file_name", F.col("n_rows").cast("bigint").alias("n_rows"),
                        F.col("n_null").cast("bigint").alias("n_null"), "n_positions",
                        (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_repeated"),
                        "first_landed", "last_landed")
