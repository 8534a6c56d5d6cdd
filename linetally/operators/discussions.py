"""Threads of any depth: every post leads by its parents to a question, to a missing post or round in a circle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.checks import require
from linetally.operators.hotkeys import join_hot_keys
from linetally.operators.threads import ANSWER, QUESTION
from linetally.plans.common import materialize

MISSING, CIRCLE = "missing parent", "circle"


def comment_number(c: str) -> Column:
    """A comment count as written; 0 for anything but plain decimal digits that fit a BIGINT."""
    return F.coalesce(F.when(F.col(c).rlike(r"^[0-9]+\z"), F.col(c).try_cast("bigint")), F.lit(0))


def follow_parents(links: DataFrame) -> DataFrame:
    """Where every row of ``links`` ends, by pointer doubling.

    ``links`` has ``post_id`` (once each), ``up`` (the next ``post_id``, NULL at an end), ``steps`` to it and ``question_id``
    (at an end that is a question). Each round doubles the stretch that a pointer spans, so chains of any length end after about
    log2(length) rounds. While a chain is unfinished, some post on it finishes in every round; so once a round finishes none,
    all that is left runs in circles. Those rows keep an ``up``.
    """
    spark = links.sparkSession
    links = materialize(spark, links)
    left = links.where("up is not null").count()
    while left:
        ahead = links.select(F.col("post_id").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"),
                             F.col("question_id").alias("_question"))
        moved = links.where("up is not null").drop("question_id").join(ahead, "up").select(
            "post_id", F.col("_up").alias("up"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_question").alias("question_id"))
        links = materialize(spark, links.where("up is null").select("post_id", "up", "steps", "question_id").unionByName(moved))
        before, left = left, links.where("up is not null").count()
        if left == before:
            break
    return links


def question_threads(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The thread of every question, and the posts that lead to none.

    ``posts`` has each post once: ``post_id``, ``post_type``, ``parent_id``, ``created`` and ``n_comments``. Posts with the same
    parent are added up first. From then on there is one row for each parent, however many answers a question has, and only
    parents that aren't questions themselves have to be followed further up.

    Threads: ``question_id``, ``created``, ``n_posts`` below the question, ``depth`` of the longest chain, ``n_comments`` and
    ``last_created``, both with the question's own. Other posts: the columns of ``posts`` and ``reason``.
    """
    spark = posts.sparkSession
    posts = materialize(spark, posts)
    questions, below = posts.where(F.col("post_type") == QUESTION), posts.where(F.col("post_type") != QUESTION)
    families = below.groupBy(F.col("parent_id").alias("head")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum(comment_number("n_comments")).alias("n_comments"), F.max("created").alias("last_created"))
    heads = posts.select(F.col("post_id").alias("head"), "post_type", "parent_id")
    families = materialize(spark, families.join(heads, "head", "left"))
    is_question = F.col("post_type") == QUESTION
    links = families.select(
        F.col("head").alias("post_id"), F.when(~is_question, F.col("parent_id")).alias("up"),
        F.when(~is_question, 1).otherwise(0).cast("bigint").alias("steps"), F.when(is_question, F.col("head")).alias("question_id"))
    ends = follow_parents(links).withColumnRenamed("post_id", "head")
    ended = materialize(spark, families.select("head", "n_posts", "n_comments", "last_created").join(ends, "head"))

    totals = ended.where("question_id is not null").groupBy("question_id").agg(
        F.sum("n_posts").alias("n_posts"), (F.max("steps") + 1).alias("depth"), F.sum("n_comments").alias("_comments"), F.max("last_created").alias("_last"))
    threads = questions.withColumnRenamed("post_id", "question_id").join(totals, "question_id", "left").select(
        "question_id", "created", F.coalesce("n_posts", F.lit(0)).alias("n_posts"), F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
        (comment_number("n_comments") + F.coalesce("_comments", F.lit(0))).alias("n_comments"),
        F.greatest("created", "_last").alias("last_created"))

    nowhere = ended.where("question_id is null").select(
        F.col("head").alias("parent_id"), F.col("n_posts").alias("_size"), F.when(F.col("up").isNull(), MISSING).otherwise(CIRCLE).alias("reason"))
    lost = join_hot_keys(below, nowhere, "parent_id", "_size", "post_id").drop("_size")
    return threads, lost


def answer_bursts(posts: DataFrame, gap_hours: int = 24) -> DataFrame:
    """``(question_id, started_at, ended_at, n_answers)``: answers to a question with less than ``gap_hours`` from each to the next.

    ``posts`` has each post once, with ``post_type``, ``parent_id`` and ``created``; an answer whose created text isn't a date and time
    fails the job. With gaps of a day or more, all answers of one calendar day are in the same burst. So they are added up by day
    first, and a question with very many answers has no more rows to put in order than days.
    """
    if gap_hours < 24:
        raise ValueError("gap_hours must be at least 24")
    written = F.col("created").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z")
    answers = posts.where(F.col("post_type") == ANSWER).withColumn("_at", F.when(written, F.col("created").try_cast("timestamp_ntz")))
    answers = require(answers, F.col("_at").isNotNull(), "answer without a date and time", F.col("created"))
    days = answers.groupBy(F.col("parent_id").alias("question_id"), F.to_date("_at").alias("_day")).agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.count(F.lit(1)).alias("_n"))
    in_order = Window.partitionBy("question_id").orderBy("_day")
    gap = F.timestamp_diff("MICROSECOND", F.lag("_last").over(in_order), F.col("_first"))
    begun = days.withColumn("_new", F.coalesce(gap >= gap_hours * 3_600_000_000, F.lit(True)).cast("int"))
    return begun.withColumn("_burst", F.sum("_new").over(in_order)).groupBy("question_id", "_burst").agg(
        F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"), F.sum("_n").alias("n_answers")).drop("_burst")
