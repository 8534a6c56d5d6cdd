"""Result tables kept current by streaming aggregations, without a transactional table format.

An aggregation in ``update`` mode emits, per micro-batch, the new values of the keys that
changed. Each batch is written to its own ``batch_id=<n>`` folder with overwrite, so a
batch replayed after a restart rewrites exactly the same folder: together with the
query's checkpoint this gives exactly-once results. The current table is, per key, the
row from the highest batch. Every ``SNAPSHOT_EVERY`` batches the table as it then stands is
saved below ``_snapshots``, so a read takes one snapshot and the batches after it, however
long the query has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans.common import path_exists


SNAPSHOT_EVERY = 50


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's rows to a folder of its own under ``path``."""
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        # The only action on the batch: each one more would update the state of all its keys again.
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
    return write


def changelog_writer(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed rows under ``path``."""
    root, write_rows = path.rstrip("/"), batch_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Earlier batches are final by now, so a snapshot once complete stays right if this batch is replayed.
        if batch_id and batch_id % SNAPSHOT_EVERY == 0 and path_exists(batch.sparkSession, root):
            if last_snapshot(batch.sparkSession, root) != batch_id - 1:
                _latest(batch.sparkSession, root, keys, before=batch_id).write.mode("overwrite").parquet(
                    f"{root}/_snapshots/through={batch_id - 1}")
        write_rows(batch, batch_id)
    return write


def last_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last batch that the newest complete snapshot covers."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{path}/_snapshots")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(folder) if fs.exists(folder) else ()
    return max((int(f.getPath().getName().split("=")[1]) for f in found
                if fs.exists(hadoop.Path(f.getPath(), "_SUCCESS"))), default=None)


def _latest(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Per key, the newest values and the ``batch_id`` that wrote them, of batches under ``before`` if given."""
    log = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    covered = last_snapshot(spark, path)
    if covered is not None:
        log = log.where(F.col("batch_id") > covered).unionByName(spark.read.parquet(f"{path}/_snapshots/through={covered}"))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the values written by the latest batch that changed it."""
    return _latest(spark, path.rstrip("/"), keys).drop("batch_id")


def first_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the values written by the first batch that has it, for tables whose rows never change."""
    log = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    first = log.groupBy(*keys).agg(F.min(F.struct("batch_id", *values)).alias("_first"))
    return first.select(*keys, *[F.col("_first")[c].alias(c) for c in values])
