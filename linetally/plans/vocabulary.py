"""How many different words the site uses, from small summaries per month that answer any span of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.checks import require
from linetally.functions.text import plain_words
from linetally.operators.threads import month_of
from linetally.plans.common import lines_of, output_folder, path_exists
from linetally.sinks.text import MERGE
from linetally.sources.landing import POST_DUMP
from linetally.sources.posts import parse_posts_strict

#: Sketches have 2 to this power registers: 16 KB a month at most, and estimates within about 2 %.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "month string, words binary"


def summarise_months(posts: DataFrame) -> DataFrame:
    """One row per created month of ``posts``: a distinct-count sketch of the words in its bodies."""
    dated = require(posts, F.length("created") >= 7, "created text too short for a month", F.col("created"))
    words = dated.select(month_of("created").alias("month"), F.explode_outer(plain_words("body")).alias("word"))
    return words.groupBy("month").agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("words"))


def month_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One summary per month from the table at ``path``, to which every landing has added its own."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path).groupBy("month").agg(F.hll_union_agg("words").alias("words"))


def distinct_words_in_span(spark: SparkSession, path: str, first: str, last: str) -> float:
    """Estimated number of different words from month ``first`` to month ``last``, without reading a post."""
    span = month_summaries(spark, path).where(F.col("month").between(first, last))
    return float(span.agg(F.hll_sketch_estimate(F.hll_union_agg("words"))).first()[0] or 0)


def distinct_words_by_period(spark: SparkSession, tables: str, output: str | None = None, mode: str = MERGE) -> DataFrame:
    """``(month, est_words, est_words_to_date)``: different words of each month, and of it with all months before.

    Summaries of the landing are added to those at ``output``; posts that were summarised before are not read again, and the same
    posts again change nothing.
    """
    path = output_folder(spark, "distinct_words", output, mode)
    posts = parse_posts_strict(lines_of(spark, tables, POST_DUMP, ("line",)), keep=())
    summarise_months(posts).write.mode("append" if mode == MERGE and path_exists(spark, path) else "overwrite").parquet(path)
    # One small row for each month is put in order.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    estimate = {"est_words": F.col("words"), "est_words_to_date": F.hll_union_agg("words").over(so_far)}
    return month_summaries(spark, path).select("month", *[F.hll_sketch_estimate(c).cast("double").alias(name) for name, c in estimate.items()])
