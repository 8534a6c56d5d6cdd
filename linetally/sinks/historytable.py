"""A table with every version of every post and the time it was valid.

The table keeps one row for each time a post landed, marked where a version starts. A landing writes the rows of the posts that it
changes to a numbered folder of its own, whole posts with their earlier rows, and nothing else. A post's rows in its last folder
count. So a landing may come late, between others, and still starts and ends versions where it should. A folder counts once
Spark has marked it as complete, so the table is whole wherever a load stops. One load at a time may run on a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.plans.common import complete_folders, materialize
from linetally.sources.posts import POST_FIELDS

FIELDS = POST_FIELDS[1:]
HISTORY_COLUMNS = ("post_id", "version", *FIELDS, "valid_from", "valid_to")
#: ``starts`` marks rows that differ from the one before; ``load`` is the number of the folder.
SEEN_SCHEMA = (", ".join(f"{name} string" for name in POST_FIELDS)
               + ", ingested_at timestamp_ntz, file_name string, line_no bigint, starts boolean, load int")
#: Folders after which the next load writes the whole table, so that reads open few of them.
MERGE_AFTER = 20
WHOLE, PART = "whole", "part"


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that make up the table: the last one that holds all posts, and those after it."""
    names = sorted(complete_folders(spark, path))
    first = max((k for k, name in enumerate(names) if name.endswith(WHOLE)), default=0)
    return names[first:]


def _seen(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Rows of each post in the last of some folders that has the post."""
    if not names:
        return spark.createDataFrame([], SEEN_SCHEMA)
    rows = spark.read.schema(SEEN_SCHEMA).parquet(*[f"{path}/{name}" for name in names])
    if len(names) == 1:
        return rows
    last = rows.groupBy("post_id").agg(F.max("load").alias("load"))
    return rows.join(last, ["post_id", "load"]).select(*rows.columns)


def add_landing(spark: SparkSession, landed: DataFrame, path: str, replace: bool = False) -> None:
    """Add landed rows to the table at ``path``, or let them ``replace`` it.

    ``landed`` holds the strict post fields plus ``ingested_at``, ``file_name`` and ``line_no``. Of a post's rows with the same
    ``ingested_at``, the one with the largest file name and line number counts. Without any new row nothing is written.
    """
    at, rest = ("post_id", "ingested_at"), ("file_name", "line_no", *FIELDS)

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*at).agg(F.max(F.struct(*rest)).alias("_row")).select(*at, "_row.*")

    names = [] if replace else _folders(spark, path)
    new = latest(landed)
    if names:
        old = _seen(spark, path, names).select(*at, *rest)
        known = old.select(*at, F.struct("file_name", "line_no").alias("_known"))
        later = F.col("_known").isNull() | (F.struct("file_name", "line_no") > F.col("_known"))
        new = materialize(spark, new.join(known, list(at), "left").where(later).drop("_known"))
        if new.isEmpty():
            return
        whole = len(names) >= MERGE_AFTER
        touched = old if whole else old.join(new.select("post_id").distinct(), "post_id", "left_semi")
        new = latest(touched.unionByName(new))
    else:
        whole = True
    number = max((int(name.split("-")[0]) for name in complete_folders(spark, path, complete=False)), default=0) + 1
    fields = F.struct(*FIELDS)
    before = F.lag(fields).over(Window.partitionBy("post_id").orderBy("ingested_at"))
    marked = new.withColumns({"starts": ~fields.eqNullSafe(before), "load": F.lit(number)})
    columns = spark.createDataFrame([], SEEN_SCHEMA).columns
    marked.select(*columns).write.parquet(f"{path}/{number:08d}-{WHOLE if whole else PART}")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """One row for each version of each post (``HISTORY_COLUMNS``); ``valid_to`` is NULL for a post's last version."""
    in_turn = Window.partitionBy("post_id").orderBy("ingested_at")
    return _seen(spark, path, _folders(spark, path)).where("starts").select(
        "*", F.row_number().over(in_turn).alias("version"), F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(in_turn).alias("valid_to")).select(*HISTORY_COLUMNS)
