"""Jobs that keep the standing post table: loads by year, with a log of what each one changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators.versions import line_digest
from linetally.plans.common import lines_of, output_folder
from linetally.plans.posts import _POSTS_SQL
from linetally.sinks import historytable
from linetally.sinks.posttable import compare_landings, current_parts, land_posts, read_parts
from linetally.sinks.text import MERGE, REPLACE
from linetally.sources.landing import POST_DUMP
from linetally.sources.posts import parse_posts_strict

LOG_SCHEMA = "load_year int, n_new bigint, n_changed bigint, n_same bigint, n_posts bigint"

# Each load's latest row of a post, compared with the post's row of the load before it that had the post.
POSTS_YEARLY_MERGE_SQL = _POSTS_SQL + """
, loads AS (
  SELECT *, CAST(year(ingested_at) AS INTEGER) AS load_year, concat_ws(',', post_type, parent_id, created, n_comments, body) AS fields FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id, year(ingested_at) ORDER BY ingested_at DESC, file_name DESC, line_no DESC) = 1),
compared AS (SELECT load_year, fields, lag(fields) OVER (PARTITION BY post_id ORDER BY load_year) AS old FROM loads),
log AS (
  SELECT load_year, count(*) FILTER (WHERE old IS NULL) AS n_new, count(*) FILTER (WHERE old <> fields) AS n_changed,
         count(*) FILTER (WHERE old = fields) AS n_same
  FROM compared GROUP BY load_year)
SELECT *, CAST(sum(n_new) OVER (ORDER BY load_year) AS BIGINT) AS n_posts FROM log"""

POST_HISTORY_SQL = _POSTS_SQL + """
, seen AS (
  SELECT post_id, post_type, parent_id, created, n_comments, body, ingested_at, concat_ws(',', post_type, parent_id, created, n_comments, body) AS fields FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id, ingested_at ORDER BY file_name DESC, line_no DESC) = 1),
starts AS (
  SELECT * FROM seen QUALIFY lag(fields) OVER (PARTITION BY post_id ORDER BY ingested_at) IS DISTINCT FROM fields)
SELECT post_id, CAST(row_number() OVER post AS INTEGER) AS version, post_type, parent_id, created, n_comments, body,
       ingested_at AS valid_from, lead(ingested_at) OVER post AS valid_to
FROM starts WINDOW post AS (PARTITION BY post_id ORDER BY ingested_at)"""


def posts_yearly_merge(spark: SparkSession, tables: str, output: str | None = None, mode: str = MERGE) -> DataFrame:
    """Merge each year's landed posts into the post table at ``<output>/posts`` and log what every load added and changed.

    A load is what landed in one calendar year; its scan skips row groups of other years. Loads are merged in
    turn, and each is compared with the table as it was before. Posts that a load lacks stay, and merging a load again leaves the table
    unchanged. The log has one row for each load of this run, and is added to ``<output>/log``.
    """
    path = output_folder(spark, "posts_yearly", output, mode)
    table, replace = f"{path}/posts", mode == REPLACE
    lines = lines_of(spark, tables, POST_DUMP, ("file_name", "line_no", "ingested_at", "line"))
    years = sorted(r[0] for r in lines.select(F.year("ingested_at")).distinct().collect())
    earlier = [] if replace else current_parts(spark, table)
    n_posts = read_parts(spark, earlier).select("post_id").distinct().count() if earlier else 0
    parts = {}
    for load, year in enumerate(years, 1):
        start, end = (F.lit(f"{y:04d}-01-01 00:00:00").cast("timestamp_ntz") for y in (year, year + 1))
        landed = lines.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end)).withColumn("line_digest", line_digest("line"))
        parts[load] = land_posts(spark, parse_posts_strict(landed), table, replace and load == 1)
    log = []
    for r in sorted(compare_landings(spark, parts, earlier).collect()) if parts else []:  # one row for each year
        n_posts += r.n_new
        log.append((years[r.load - 1], r.n_new, r.n_changed, r.n_same, n_posts))
    result = spark.createDataFrame(log, LOG_SCHEMA)
    result.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return result


def post_history(spark: SparkSession, tables: str, output: str | None = None, mode: str = MERGE) -> DataFrame:
    """Merge the landed posts into the history table at ``output``: every version of every post, and the time it was valid.

    Returns the whole history: ``post_id``, ``version`` from 1, the post's five other fields, ``valid_from`` and ``valid_to``, which
    is NULL for the version that still holds. The same rows again leave the table unchanged, and rows may land in any order.
    """
    path = output_folder(spark, "post_history", output, mode)
    lines = lines_of(spark, tables, POST_DUMP, ("file_name", "line_no", "ingested_at", "line"))
    historytable.add_landing(spark, parse_posts_strict(lines), path, replace=mode == REPLACE)
    return historytable.read_history(spark, path)


def posts_as_of(spark: SparkSession, path: str, moment: str) -> DataFrame:
    """The posts as they stood at a moment (``yyyy-MM-dd HH:mm:ss``), from the history table at ``path``."""
    at = F.to_timestamp_ntz(F.lit(moment))
    return historytable.read_history(spark, path).where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
