"""Shared wiring for the named jobs: reading inputs, materialising and writing results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from linetally.session import ensure_checkpoint_dir, new_output_folder
from linetally.sinks.text import REFUSE, write_sorted_text
from linetally.sources.landing import landed_lines


def lines_of(spark: SparkSession, tables: str, table: str,
             columns: tuple[str, ...] = ("file_name", "line_no", "line")) -> DataFrame:
    """Non-NULL lines of one landing table in the ``tables`` folder."""
    return landed_lines(spark, tables, table, columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def complete_folders(spark: SparkSession, path: str, complete: bool = True) -> list[str]:
    """Names of the folders in ``path``; by default only those whose write Spark has marked as complete."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return [name for name in names if not complete or path_exists(spark, f"{path}/{name}/_SUCCESS")]


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later writes and the caller's reads all start from the saved copy, so an expensive
    plan runs once and a lost executor does not force it to run again.
    """
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def output_folder(spark: SparkSession, name: str, output: str | None, mode: str) -> str:
    """The folder a job writes to; refuse early when it exists and the job must not replace it."""
    path = output or new_output_folder(spark, name)
    if mode == REFUSE and path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    return path


def write_job_result(spark: SparkSession, result: DataFrame, name: str, output: str | None,
                     order: list[Column | str], line: Column, mode: str) -> DataFrame:
    """Materialise ``result``, write it as sorted text lines and return the saved rows."""
    path = output_folder(spark, name, output, mode)
    saved = materialize(spark, result)
    write_sorted_text(saved, path, order, line, mode)
    return saved
