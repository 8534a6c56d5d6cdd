"""Landing tables: raw text lines as delivered, one row per line of a file.

Every landing table has ``file_name``, ``line_no``, ``ingested_at`` and ``line``;
``line`` is NULL where the landing lost the line. Readers select only the columns a
job needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The six landing tables the jobs read.
POST_DUMP = "post_dump"
SCRIPT_LINES = "script_lines"
SCORE_LINES = "score_lines"
SCHOOL_MEAN_LINES = "school_mean_lines"
PRICE_LINES = "price_lines"
PRICE_FEED = "price_feed"
LANDING_TABLES = (POST_DUMP, SCRIPT_LINES, SCORE_LINES, SCHOOL_MEAN_LINES, PRICE_LINES, PRICE_FEED)

LANDING_SCHEMA = "file_name STRING, line_no BIGINT, ingested_at TIMESTAMP_NTZ, line STRING"


def table_path(folder: str, table: str) -> str:
    """Location of ``table`` inside a folder of ``<table>.parquet`` datasets."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one landing table (or any table) from a folder of Parquet datasets."""
    return spark.read.parquet(table_path(folder, table))


def landed_lines(spark: SparkSession, folder: str, table: str,
                 columns: tuple[str, ...] = ("file_name", "line_no", "line")) -> DataFrame:
    """Non-NULL lines of a landing table, with only ``columns`` read from storage."""
    return read_table(spark, folder, table).select(*columns).where(F.col("line").isNotNull())
