"""Two-word phrase analysis of post bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import word_pairs
from linetally.operators.threads import month_of
from linetally.operators.topk import top_k, top_k_per_group


def word_pair_phrases(posts: DataFrame, body: str = "body", keep: tuple[str, ...] = ("file_name", "line_no"),
                      min_len: int = 5) -> DataFrame:
    """One row per kept phrase occurrence, with the ``keep`` columns of its post.

    Tokens are paired by position (1-2, 3-4, ...), not as sliding bigrams; see
    :func:`linetally.functions.word_pairs`.
    """
    return posts.select(*keep, F.explode(word_pairs(F.col(body), min_len)).alias("phrase"))


def phrase_counts(posts: DataFrame, body: str = "body", min_len: int = 5) -> DataFrame:
    """``(phrase, n)``: occurrences of every kept phrase. There is no threshold."""
    phrases = word_pair_phrases(posts, body, keep=(), min_len=min_len)
    return phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("n"))


def top_phrases(counts: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, phrase, n)`` for the ``k`` most frequent phrases; ties go to the smaller phrase."""
    return top_k(counts, [F.col("n").desc(), F.col("phrase").asc()], k).select("rank", "phrase", "n")


def top_phrases_by_month(posts: DataFrame, k: int = 5, body: str = "body", created: str = "created",
                         min_len: int = 5) -> DataFrame:
    """``(month, rank, phrase, n)``: the ``k`` most frequent phrases of every month.

    The month is the first seven characters of the created text, as written; ties go to
    the smaller phrase. Counts are aggregated per ``(month, phrase)`` with a map-side
    partial count, and the per-month choice keeps only ``k`` rows per task and month
    before it shuffles, so a busy month never gathers all its phrases in one task.
    """
    phrases = posts.select(month_of(created).alias("month"),
                           F.explode(word_pairs(F.col(body), min_len)).alias("phrase"))
    counts = phrases.groupBy("month", "phrase").agg(F.count(F.lit(1)).alias("n"))
    best = top_k_per_group(counts, ["month"], [F.col("n").desc(), F.col("phrase").asc()], k)
    return best.select("month", "rank", "phrase", "n")


def frequent_phrases(counts: DataFrame, support: float = 0.001) -> DataFrame:
    """``(phrase, est_n)`` for every phrase with at least ``support`` of all occurrences.

    The total is a scalar subquery over the already aggregated counts, and the filter
    keeps only the heavy hitters, so the report stays small whatever the corpus size.
    Counts are exact, which satisfies any error bound on the estimate.
    """
    total = counts.select(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= F.lit(support) * total)
            .select("phrase", F.col("n").alias("est_n")))
