"""Parquet table output for typed tables and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linetally.sinks.text import REPLACE


def write_table(df: DataFrame, path: str, mode: str = REPLACE) -> str:
    """Write ``df`` as a Parquet table under ``path``."""
    df.write.mode(mode).parquet(path)
    return path


def write_split_table(df: DataFrame, path: str, flag: str = "ok", mode: str = REPLACE) -> str:
    """Write ``df`` once, split by a boolean ``flag`` into ``<path>/<flag>=true`` and ``=false``.

    Used for ingest with a quarantine: good rows land under ``ok=true`` (the typed table)
    and rejected rows under ``ok=false`` (the quarantine) in a single pass over the input.
    """
    df.write.mode(mode).partitionBy(flag).parquet(path)
    return path


def read_split_table(spark: SparkSession, path: str, schema: StructType, flag: str = "ok") -> DataFrame:
    """Read back a table from :func:`write_split_table`, with ``flag`` as a BOOLEAN again.

    ``schema`` is that of the written frame, so an empty table reads as no rows.
    """
    return spark.read.schema(schema).parquet(path).withColumn(flag, F.col(flag).cast("boolean"))
