"""Question-and-answer thread analysis over parsed posts.

Two meanings of "answer" exist. Strict: a question has type exactly ``1`` and an answer
type exactly ``2``, belonging to its parent id as written (even ``''``). Lenient: a
question has trimmed type ``1``; any other row with a non-empty trimmed parent is an
answer to that trimmed parent.

Every thread question is answered by one grouping on the thread key (the question's own
id, or the answer's parent id). A hot question that draws a large share of all answers
is absorbed by the map-side partial aggregate: each task ships one row per key, so no
task ever holds a whole thread, and post bodies never enter a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.checks import require
from linetally.functions.text import whole_number
from linetally.operators.topk import top_k

QUESTION = "1"
ANSWER = "2"


def month_of(created: Column | str) -> Column:
    """Year and month as written: the first seven characters of the created text."""
    c = F.col(created) if isinstance(created, str) else created
    return F.substring(c, 1, 7)


def _strict_flags() -> tuple[Column, Column]:
    return F.col("post_type") == QUESTION, F.col("post_type") == ANSWER


def _lenient_flags() -> tuple[Column, Column]:
    is_q = F.col("post_type") == QUESTION
    return is_q, ~is_q & (F.col("parent_id") != "")


def thread_keys(posts: DataFrame, lenient: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(keep..., question_id, is_answer)`` for every question or answer row.

    ``posts`` comes from the strict parser, or from the lenient one when ``lenient``. A
    question maps to its own (untrimmed) post id, an answer to its parent id. Rows that
    are neither give no row.
    """
    is_q, is_a = _lenient_flags() if lenient else _strict_flags()
    return posts.where(is_q | is_a).select(
        *keep,
        F.when(is_q, F.col("post_id")).otherwise(F.col("parent_id")).alias("question_id"),
        (~is_q).alias("is_answer"))


def _per_thread(keys: DataFrame, *extra: Column) -> DataFrame:
    return keys.groupBy("question_id").agg(
        F.bool_or(~F.col("is_answer")).alias("asked"),
        F.count_if(F.col("is_answer")).alias("n_answers"),
        *extra)


def unanswered(keys: DataFrame) -> DataFrame:
    """``post_id`` of every distinct question no answer points to."""
    per = _per_thread(keys)
    return per.where(F.col("asked") & (F.col("n_answers") == 0)).select(F.col("question_id").alias("post_id"))


def answers_per_question(keys: DataFrame) -> DataFrame:
    """``(question_id, n_answers)`` for every parent id named by at least one answer row."""
    return (keys.where(F.col("is_answer")).groupBy("question_id")
            .agg(F.count(F.lit(1)).alias("n_answers")))


def heavily_answered(keys: DataFrame, more_than: int = 20) -> DataFrame:
    """``post_id`` of every parent id with more than ``more_than`` answer rows.

    The parent need not exist as a question; exactly ``more_than`` is not enough.
    """
    return (answers_per_question(keys).where(F.col("n_answers") > more_than)
            .select(F.col("question_id").alias("post_id")))


def most_answered(keys: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, question_id, n_answers)`` for the ``k`` parent ids with the most answer rows;
    ties go to the smaller id. Like the heavily answered list, the parent need not exist."""
    counts = answers_per_question(keys)
    return top_k(counts, [F.col("n_answers").desc(), F.col("question_id").asc()], k).select(
        "rank", "question_id", "n_answers")


def orphan_answers(keys: DataFrame) -> DataFrame:
    """``(parent_id, n_answers)`` for parent ids that match no question's id exactly."""
    per = _per_thread(keys)
    return (per.where(~F.col("asked") & (F.col("n_answers") > 0))
            .select(F.col("question_id").alias("parent_id"), "n_answers"))


def answers_per_asked_question(keys: DataFrame) -> DataFrame:
    """``(question_id, n_answers)`` for every distinct question, 0 when unanswered."""
    return _per_thread(keys).where(F.col("asked")).select("question_id", "n_answers")


def answer_count_histogram(keys: DataFrame) -> DataFrame:
    """``(n_answers, n_questions)``: how many distinct questions got each answer count."""
    per = answers_per_asked_question(keys)
    return per.groupBy("n_answers").agg(F.count(F.lit(1)).alias("n_questions"))


def approx_answer_count_quantiles(keys: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row ``(p50, p90, p99)`` of the answer count per distinct question."""
    per = answers_per_asked_question(keys)
    q = F.percentile_approx("n_answers", [0.5, 0.9, 0.99], accuracy).alias("q")
    return per.agg(q).select(*[F.col("q")[i].cast("bigint").alias(n)
                               for i, n in enumerate(("p50", "p90", "p99"))])


def _checked_months(posts: DataFrame, rows: Column) -> DataFrame:
    """Keep ``rows``; fail the job when one of them has a created text under 7 characters."""
    kept = posts.where(rows)
    return require(kept, F.length("created") >= 7, "created date shorter than year and month",
                   F.col("post_id"))


def questions_per_month(posts: DataFrame) -> DataFrame:
    """``(month, n)``: question rows per year-month of their created text, as written.

    No time-zone shift, no deduplication and no empty months.
    """
    is_q, _ = _strict_flags()
    questions = _checked_months(posts, is_q)
    return questions.groupBy(month_of("created").alias("month")).agg(F.count(F.lit(1)).alias("n"))


def questions_and_answers_by_month(posts: DataFrame) -> DataFrame:
    """``(month, n_questions, n_answers)``: strict question and answer rows per month."""
    is_q, is_a = _strict_flags()
    rows = _checked_months(posts, is_q | is_a)
    return rows.groupBy(month_of("created").alias("month")).agg(
        F.count_if(is_q).alias("n_questions"), F.count_if(is_a).alias("n_answers"))


def unanswered_by_month(posts: DataFrame) -> DataFrame:
    """``(month, n_unanswered)``: distinct strictly unanswered questions per month.

    Each thread key carries the set of months its question rows show (a bounded set: at
    most one entry per calendar month), so one grouping answers both "is it answered" and
    "when was it asked"; an id asked in two months counts in both.
    """
    is_q, is_a = _strict_flags()
    rows = posts.where(is_q | is_a)
    rows = require(rows, ~is_q | (F.length("created") >= 7), "created date shorter than year and month",
                   F.col("post_id"))
    keys = rows.select(
        F.when(is_q, F.col("post_id")).otherwise(F.col("parent_id")).alias("question_id"),
        is_a.alias("is_answer"),
        F.when(is_q, month_of("created")).alias("month"))
    per = _per_thread(keys, F.collect_set("month").alias("months"))
    open_q = per.where(F.col("asked") & (F.col("n_answers") == 0))
    return (open_q.select(F.explode("months").alias("month"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("n_unanswered")))


def approx_distinct_questions_per_month(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(month, est_questions)``: HyperLogLog++ estimate of distinct question ids per month."""
    is_q, _ = _strict_flags()
    questions = _checked_months(posts, is_q)
    return questions.groupBy(month_of("created").alias("month")).agg(
        F.approx_count_distinct("post_id", rsd).cast("double").alias("est_questions"))


def strict_vs_lenient_unanswered(both: DataFrame) -> DataFrame:
    """``(post_id, in_strict, in_lenient)`` for ids unanswered under either meaning.

    ``both`` holds, per dump row, ``post_id``, the strict ``post_type``/``parent_id`` and
    the lenient ``lenient_type``/``lenient_parent``. Each row contributes up to two thread
    keys (strict and lenient, which differ when the parent is padded), and one grouping
    decides both memberships.
    """
    s_q = F.col("post_type") == QUESTION
    s_a = F.col("post_type") == ANSWER
    l_q = F.col("lenient_type") == QUESTION
    l_a = ~l_q & (F.col("lenient_parent") != "")
    strict_entry = F.when(s_q | s_a, F.struct(
        F.when(s_q, F.col("post_id")).otherwise(F.col("parent_id")).alias("key"),
        s_q.alias("sq"), s_a.alias("sa"), F.lit(False).alias("lq"), F.lit(False).alias("la")))
    lenient_entry = F.when(l_q | l_a, F.struct(
        F.when(l_q, F.col("post_id")).otherwise(F.col("lenient_parent")).alias("key"),
        F.lit(False).alias("sq"), F.lit(False).alias("sa"), l_q.alias("lq"), l_a.alias("la")))
    entries = both.select(F.explode(F.array(strict_entry, lenient_entry)).alias("e")).where(F.col("e").isNotNull())
    per = entries.groupBy(F.col("e.key").alias("post_id")).agg(
        F.bool_or("e.sq").alias("sq"), F.bool_or("e.sa").alias("sa"),
        F.bool_or("e.lq").alias("lq"), F.bool_or("e.la").alias("la"))
    out = per.select("post_id",
                     (F.col("sq") & ~F.col("sa")).alias("in_strict"),
                     (F.col("lq") & ~F.col("la")).alias("in_lenient"))
    return out.where(F.col("in_strict") | F.col("in_lenient"))


def comments_by_month(posts: DataFrame) -> DataFrame:
    """``(month, n_questions, question_comments, n_answers, answer_comments, n_unreadable)``.

    Per created month of strict question and answer rows: how many of each and the sum of
    their comment counts. A comment count is a whole number after Java-style trimming;
    rows whose count is not one are left out of the sums and counted in ``n_unreadable``.
    One grouping by month with map-side partial sums.
    """
    is_q, is_a = _strict_flags()
    rows = _checked_months(posts, is_q | is_a)
    k = whole_number("n_comments")
    return rows.groupBy(month_of("created").alias("month")).agg(
        F.count_if(is_q).alias("n_questions"), F.sum(F.when(is_q, k)).alias("question_comments"),
        F.count_if(is_a).alias("n_answers"), F.sum(F.when(is_a, k)).alias("answer_comments"),
        F.count_if(k.isNull()).alias("n_unreadable"))


def first_answer_delay_by_month(posts: DataFrame) -> DataFrame:
    """``(month, n_questions, n_answered, n_untimed, mean_hours_to_first_answer)`` per question month.

    A question's month and start time are the earliest of its question rows; its first
    answer is the earliest strict answer naming it. Created texts are read as wall-clock
    times. Answered questions with no readable time at either end count as answered and in
    ``n_untimed``; only the mean leaves them out. Answers created before their question count
    with a negative delay. One grouping per thread key collects both
    ends (minimums merge map-side, so a hot thread costs one row per task), then months
    are rolled up.
    """
    is_q, is_a = _strict_flags()
    rows = _checked_months(posts, is_q | is_a)
    at = F.col("created").try_cast("timestamp_ntz")
    keys = rows.select(
        F.when(is_q, F.col("post_id")).otherwise(F.col("parent_id")).alias("question_id"),
        F.when(is_q, month_of("created")).alias("month"),
        F.when(is_q, at).alias("asked_at"), F.when(is_a, at).alias("answered_at"), is_a.alias("answer"))
    per = keys.groupBy("question_id").agg(
        F.min("month").alias("month"), F.min("asked_at").alias("asked_at"),
        F.min("answered_at").alias("first_answer"), F.max("answer").alias("answered"))
    asked = per.where(F.col("month").isNotNull())
    # Differences of wall-clock times, independent of the session time zone.
    seconds = F.timestamp_diff("MICROSECOND", F.col("asked_at"), F.col("first_answer")) / 1_000_000
    return asked.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.count_if("answered").alias("n_answered"),
        F.count_if(F.col("answered") & seconds.isNull()).alias("n_untimed"),
        (F.avg(seconds) / 3600).alias("mean_hours_to_first_answer"))
