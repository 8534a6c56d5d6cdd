"""Text lines: from landed cells or from raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import split_cell_lines
from linetally.session import ensure_checkpoint_dir


def scan_text_lines(cells: DataFrame, text: str = "line") -> DataFrame:
    """One row per line of each stored cell, blank lines included.

    A cell is split at CRLF, CR or LF, so a trailing CR gives an empty second piece.
    NULL cells give no row. ``piece`` is the 1-based position of the line within its
    cell; ``file_name`` and ``line_no`` are carried through.
    """
    exploded = cells.where(F.col(text).isNotNull()).select(
        "file_name", "line_no", F.posexplode(split_cell_lines(F.col(text))).alias("pos", "piece_text"))
    return exploded.select(
        "file_name", "line_no",
        (F.col("pos") + 1).cast("int").alias("piece"),
        F.col("piece_text").alias("line"))


def read_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw text files or folders as ``(file_name, line)``, one row per line.

    LF, CRLF and CR all end a line and blank lines stay, as in Hadoop's line reader.
    This is the entry point for jobs run on delivered files rather than landing tables.
    """
    df = spark.read.text(paths)
    return df.select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def landing_from_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw text files as a landing table: ``(file_name, line_no, ingested_at, line)``.

    ``file_name`` is the file's full path, ``line_no`` the 1-based position of the line in
    its file and ``ingested_at`` the file's modification time. Large files are read in parallel splits, so positions are
    assigned without gathering a file in one task: rows of one split are consecutive in
    its partition, each split's row count and first row id are collected per split (one
    row per split), running totals over the splits of a file give each split's first line
    number, and those offsets are joined back.
    """
    meta = F.col("_metadata")
    # The metadata path is a URI: percent-decode it, keeping a literal '+' as it is.
    path = F.url_decode(F.replace(meta.getField("file_path"), F.lit("+"), F.lit("%2B")))
    rows = spark.read.text(paths).select(
        path.alias("file_name"),
        meta.getField("file_block_start").alias("_block"),
        meta.getField("file_modification_time").cast("timestamp_ntz").alias("ingested_at"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_rid"))
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    splits = rows.groupBy("file_name", "_block").agg(F.min("_rid").alias("_first"),
                                                     F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = rows.join(offsets, ["file_name", "_block"])
    return joined.select("file_name", (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias("line_no"),
                         "ingested_at", "line")


def stage_text_files(spark: SparkSession, paths: str | list[str], folder: str, table: str,
                     mode: str = "errorifexists") -> str:
    """Write raw text files as landing table ``table`` under ``folder``; return the folder.

    An existing table is landing data and stays untouched: staging fails unless ``mode``
    asks for another outcome, such as ``overwrite``.
    """
    landing_from_text_files(spark, paths).write.mode(mode).parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return folder
