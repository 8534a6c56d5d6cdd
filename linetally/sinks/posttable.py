"""A table of posts that landings are merged into.

Every merge writes its landing, parsed, to a numbered folder of its own and changes nothing else, so a small landing writes
little. The table is whatever all folders say together: a post's latest row wins, and its versions are its distinct line texts.
Neither depends on the order of merges, nor on rows that come again. A folder counts once Spark has marked it as complete;
so the table is whole wherever a merge stops. Now and then all rows are merged into a new ``base`` folder, and reads begin there.
Earlier folders stay on disk, for readers that still use them. One merge at a time may run on a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.operators.versions import latest_post_versions
from linetally.plans.common import complete_folders
from linetally.sources.posts import POST_FIELDS

ROW_SCHEMA = (", ".join(f"{name} string" for name in POST_FIELDS)
              + ", ingested_at timestamp_ntz, file_name string, line_no bigint, line_digest binary")
#: Landings since the last base after which all rows are merged into a new one.
MERGE_AFTER = 20


def current_parts(spark: SparkSession, path: str) -> list[str]:
    """The folders that make up the table at ``path``: the last complete base and all complete landings after it."""
    names = sorted(complete_folders(spark, path))
    first = max((k for k, name in enumerate(names) if name.endswith("-base")), default=0)
    return [f"{path}/{name}" for name in names[first:]]


def read_parts(spark: SparkSession, parts: list[str]) -> DataFrame:
    """All rows in some folders of a table."""
    return spark.read.schema(ROW_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], ROW_SCHEMA)


def _write_part(spark: SparkSession, rows: DataFrame, path: str, kind: str) -> str:
    number = max((int(name.split("-")[0]) for name in complete_folders(spark, path, complete=False)), default=0) + 1
    part = f"{path}/{number:08d}-{kind}"
    rows.write.parquet(part)
    return part


def land_posts(spark: SparkSession, landed: DataFrame, path: str, replace: bool = False) -> str:
    """Add landed rows to the table at ``path``, or let them ``replace`` it; the folder that holds them.

    ``landed`` holds the strict post fields plus ``ingested_at``, ``file_name``, ``line_no`` and ``line_digest``.
    """
    columns = [name for name, *_ in (column.split() for column in ROW_SCHEMA.split(", "))]
    part = _write_part(spark, landed.select(*columns), path, "base" if replace else "landing")
    parts = current_parts(spark, path)
    if len(parts) > MERGE_AFTER:
        # Rows with the same digest have the same fields, so their latest landing stands for all.
        order, fields = ("ingested_at", "file_name", "line_no"), POST_FIELDS[1:]
        merged = read_parts(spark, parts).groupBy("post_id", "line_digest").agg(
            F.max_by(F.struct(*fields, *order), F.struct(*order)).alias("_row"))
        _write_part(spark, merged.select("post_id", "_row.*", "line_digest").select(*columns), path, "base")
    return part


def merge_posts(spark: SparkSession, landed: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Merge landed rows (see :func:`land_posts`) into the table at ``path`` and return the whole table.

    Posts that the landing lacks stay as they are, and merging a landing again changes nothing. With ``replace``, the landing
    alone makes the table.
    """
    land_posts(spark, landed, path, replace)
    return latest_post_versions(read_parts(spark, current_parts(spark, path)))


def compare_landings(spark: SparkSession, parts: dict[int, str], earlier: list[str]) -> DataFrame:
    """For each landing, how many of its posts were new to the table then, changed it, or were the same.

    ``parts`` has the folder of each landing by number, from 1 in the order of merges, and ``earlier`` the folders that were
    there before. Columns: ``load``, ``n_new``, ``n_changed`` and ``n_same``. Only digests of the fields are shuffled. A row
    older than the one in the table changes nothing.
    """
    # None of the first four fields holds a comma, so joined by commas different fields give different texts.
    row = F.struct(F.struct("ingested_at", "file_name", "line_no").alias("at"), F.unhex(F.sha2(F.concat_ws(",", *POST_FIELDS[1:]), 256)).alias("fields"))
    folders = {0: earlier} | {load: [part] for load, part in parts.items()}
    rows = [read_parts(spark, own).select("post_id", F.lit(load).alias("load"), row.alias("row")) for load, own in folders.items() if own]
    latest = reduce(DataFrame.unionByName, rows).groupBy("post_id", "load").agg(F.max("row").alias("row"))
    before = F.max("row").over(Window.partitionBy("post_id").orderBy("load").rowsBetween(Window.unboundedPreceding, -1))
    compared = latest.withColumn("old", before).where("load > 0")
    new = F.col("old").isNull()
    changed = ~new & (F.col("row.fields") != F.col("old.fields")) & (F.col("row.at") > F.col("old.at"))
    return compared.groupBy("load").agg(F.count_if(new).alias("n_new"), F.count_if(changed).alias("n_changed"), F.count_if(~new & ~changed).alias("n_same"))
