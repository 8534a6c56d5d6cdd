"""Jobs over the Q&A post dump (``post_dump``).

Each public function takes a session and the folder holding the landing tables and
returns its result as a DataFrame; jobs that publish output also take an ``output``
folder. The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import phrases as phrase_ops
from linetally.operators import threads
from linetally.operators.versions import latest_post_rows, line_digest
from linetally.plans.common import lines_of, materialize, output_folder, write_job_result
from linetally.sinks.posttable import merge_posts
from linetally.sinks.tables import read_split_table, write_split_table
from linetally.sinks.text import MERGE, REFUSE, REPLACE, tsv_line
from linetally.sources.keyvalue import split_key_value
from linetally.sources.landing import POST_DUMP, read_table
from linetally.sources.posts import (
    POST_FIELDS,
    classify_posts,
    parse_posts_both,
    parse_posts_lenient,
    parse_posts_strict,
)

# --- DuckDB statements of the results -------------------------------------------------

# Dump rows read strictly: id before the first tab, trailing commas dropped, five fields.
_POSTS_SQL = r"""
WITH raw AS (
  SELECT file_name, line_no, ingested_at, line,
         split_part(line, chr(9), 1) AS post_id,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS rest
  FROM post_dump WHERE line IS NOT NULL),
parsed AS (SELECT *, string_split(rtrim(rest, ','), ',') AS parts FROM raw),
posts AS (
  SELECT file_name, line_no, ingested_at, line, post_id,
         parts[1] AS post_type, parts[2] AS parent_id, parts[3] AS created, parts[4] AS n_comments,
         CASE WHEN len(parts) >= 5 THEN array_to_string(parts[5:], ',') ELSE '' END AS body
  FROM parsed),
lenient AS (
  SELECT file_name, line_no, post_id,
         regexp_replace(string_split(rest, ',')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS post_type,
         regexp_replace(string_split(rest, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS parent_id
  FROM raw),
strict_unanswered AS (
  SELECT post_id FROM posts WHERE post_type = '1'
  EXCEPT SELECT parent_id FROM posts WHERE post_type = '2'),
lenient_unanswered AS (
  SELECT post_id FROM lenient WHERE post_type = '1'
  EXCEPT SELECT parent_id FROM lenient WHERE post_type <> '1' AND parent_id <> ''),
phrase_tokens AS (
  SELECT file_name, line_no, post_type,
         string_split(regexp_replace(lower(body), '[^A-Za-z \t\n\x0B\f\r]', '', 'g'), ' ') AS t
  FROM posts),
phrase_pairs AS (
  SELECT file_name, line_no, post_type, t[i] AS a, t[i + 1] AS b
  FROM (SELECT file_name, line_no, post_type, t, unnest(range(1, len(t), 2)) AS i FROM phrase_tokens)),
phrases AS (
  SELECT file_name, line_no, post_type, a || ' ' || b AS phrase FROM phrase_pairs
  WHERE length(a) > 4 AND length(b) > 4)
"""

# The same, with the latest landed row of each post as ``latest``.
CURRENT_POSTS_SQL = _POSTS_SQL + """, latest AS (
  SELECT * FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC, file_name DESC, line_no DESC) = 1)
"""

UNANSWERED_STRICT_SQL = _POSTS_SQL + "SELECT post_id FROM strict_unanswered"
UNANSWERED_LENIENT_SQL = _POSTS_SQL + "SELECT post_id FROM lenient_unanswered"
HEAVILY_ANSWERED_STRICT_SQL = _POSTS_SQL + """
SELECT parent_id AS post_id FROM posts WHERE post_type = '2' GROUP BY parent_id HAVING count(*) > 20"""
HEAVILY_ANSWERED_LENIENT_SQL = _POSTS_SQL + """
SELECT parent_id AS post_id FROM lenient WHERE post_type <> '1' AND parent_id <> ''
GROUP BY parent_id HAVING count(*) > 20"""
ANSWERS_PER_QUESTION_STRICT_SQL = _POSTS_SQL + """
SELECT parent_id AS question_id, count(*) AS n_answers FROM posts WHERE post_type = '2' GROUP BY parent_id"""
ANSWERS_PER_QUESTION_LENIENT_SQL = _POSTS_SQL + """
SELECT parent_id AS question_id, count(*) AS n_answers FROM lenient
WHERE post_type <> '1' AND parent_id <> '' GROUP BY parent_id"""
QUESTIONS_PER_MONTH_SQL = _POSTS_SQL + """
SELECT substr(created, 1, 7) AS month, count(*) AS n FROM posts WHERE post_type = '1' GROUP BY 1"""
QUESTIONS_AND_ANSWERS_BY_MONTH_SQL = _POSTS_SQL + """
SELECT substr(created, 1, 7) AS month,
       count(*) FILTER (WHERE post_type = '1') AS n_questions,
       count(*) FILTER (WHERE post_type = '2') AS n_answers
FROM posts WHERE post_type IN ('1', '2') GROUP BY 1"""
UNANSWERED_BY_MONTH_SQL = _POSTS_SQL + """
SELECT substr(p.created, 1, 7) AS month, count(DISTINCT p.post_id) AS n_unanswered
FROM posts p JOIN strict_unanswered u ON p.post_id = u.post_id
WHERE p.post_type = '1' GROUP BY 1"""
ORPHAN_ANSWERS_SQL = _POSTS_SQL + """
SELECT a.parent_id, count(*) AS n_answers FROM posts a
WHERE a.post_type = '2'
  AND NOT EXISTS (SELECT 1 FROM posts q WHERE q.post_type = '1' AND q.post_id = a.parent_id)
GROUP BY a.parent_id"""
ANSWER_COUNT_HISTOGRAM_SQL = _POSTS_SQL + """
, q AS (SELECT DISTINCT post_id FROM posts WHERE post_type = '1'),
a AS (SELECT parent_id, count(*) AS c FROM posts WHERE post_type = '2' GROUP BY parent_id)
SELECT coalesce(a.c, 0) AS n_answers, count(*) AS n_questions
FROM q LEFT JOIN a ON q.post_id = a.parent_id GROUP BY 1"""
STRICT_VS_LENIENT_UNANSWERED_SQL = _POSTS_SQL + """
SELECT coalesce(s.post_id, l.post_id) AS post_id, s.post_id IS NOT NULL AS in_strict,
       l.post_id IS NOT NULL AS in_lenient
FROM strict_unanswered s FULL OUTER JOIN lenient_unanswered l ON s.post_id = l.post_id"""
INGEST_POSTS_STRICT_SQL = _POSTS_SQL + """
SELECT file_name, line_no, post_id, post_type, parent_id, created, n_comments, body FROM posts"""
INGEST_POSTS_LENIENT_SQL = _POSTS_SQL + """
SELECT file_name, line_no, post_id, post_type, parent_id FROM lenient"""
SCAN_POST_DUMP_KV_SQL = _POSTS_SQL + """
SELECT file_name, line_no, post_id AS key, rest AS value FROM raw"""
POST_THREAD_KEYS_STRICT_SQL = _POSTS_SQL + """
SELECT file_name, line_no, CASE WHEN post_type = '1' THEN post_id ELSE parent_id END AS question_id,
       post_type = '2' AS is_answer
FROM posts WHERE post_type IN ('1', '2')"""
POST_THREAD_KEYS_LENIENT_SQL = _POSTS_SQL + """
SELECT file_name, line_no, CASE WHEN post_type = '1' THEN post_id ELSE parent_id END AS question_id,
       post_type <> '1' AS is_answer
FROM lenient WHERE post_type = '1' OR parent_id <> ''"""
PHRASE_COUNTS_SQL = _POSTS_SQL + """
SELECT phrase, count(*) AS n FROM phrases GROUP BY phrase"""
PHRASE_COUNTS_QUESTIONS_ONLY_SQL = _POSTS_SQL + """
SELECT phrase, count(*) AS n FROM phrases WHERE post_type = '1' GROUP BY phrase"""
WORD_PAIR_PHRASES_SQL = _POSTS_SQL + """
SELECT file_name, line_no, phrase FROM phrases"""
TOP_PHRASES_SQL = _POSTS_SQL + """
, counts AS (SELECT phrase, count(*) AS n FROM phrases GROUP BY phrase)
SELECT CAST(row_number() OVER (ORDER BY n DESC, phrase) AS INTEGER) AS rank, phrase, n
FROM counts ORDER BY n DESC, phrase LIMIT 20"""
POSTS_LATEST_VERSION_SQL = _POSTS_SQL + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC, file_name DESC,
                                                              line_no DESC) AS rn
  FROM posts),
versions AS (SELECT post_id, count(DISTINCT line) AS versions FROM posts GROUP BY post_id)
SELECT r.post_id, r.post_type, r.parent_id, r.created, r.n_comments, r.body, r.ingested_at, v.versions
FROM ranked r JOIN versions v ON r.post_id = v.post_id WHERE r.rn = 1"""
FIRST_ANSWERS_SQL = _POSTS_SQL + """
, asked AS (SELECT post_id AS question_id, min(ingested_at) AS asked_at FROM posts WHERE post_type = '1' GROUP BY post_id),
answered AS (
  SELECT parent_id AS question_id, post_id AS answer_id, ingested_at AS answered_at FROM posts WHERE post_type = '2'
  QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY ingested_at, file_name, line_no) = 1)
SELECT question_id, answer_id, answered_at, greatest(answered_at, asked_at) AS notified_at FROM asked JOIN answered USING (question_id)"""
POST_INGEST_QUARANTINE_SQL = r"""
WITH raw AS (
  SELECT file_name, line_no, line, split_part(line, chr(9), 1) AS post_id,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS rest
  FROM post_dump),
parsed AS (SELECT *, string_split(rtrim(rest, ','), ',') AS parts FROM raw),
checked AS (
  SELECT *, coalesce(line IS NOT NULL AND len(parts) >= 4 AND length(parts[3]) >= 7, false) AS ok FROM parsed)
SELECT file_name, line_no, ok,
       CASE WHEN ok THEN post_id END AS post_id, CASE WHEN ok THEN parts[1] END AS post_type,
       CASE WHEN ok THEN parts[2] END AS parent_id, CASE WHEN ok THEN parts[3] END AS created,
       CASE WHEN ok THEN parts[4] END AS n_comments,
       CASE WHEN ok THEN (CASE WHEN len(parts) >= 5 THEN array_to_string(parts[5:], ',') ELSE '' END) END AS body
FROM checked"""


# --- Parsed inputs -----------------------------------------------------------------------

def _strict(spark: SparkSession, tables: str, columns: tuple[str, ...] = ("file_name", "line_no", "line"),
            keep: tuple[str, ...] | None = None, sep: str = "\t") -> DataFrame:
    return parse_posts_strict(lines_of(spark, tables, POST_DUMP, columns), sep, keep=keep)


def _lenient(spark: SparkSession, tables: str) -> DataFrame:
    return parse_posts_lenient(lines_of(spark, tables, POST_DUMP))


def _strict_keys(spark: SparkSession, tables: str, sep: str = "\t") -> DataFrame:
    return threads.thread_keys(_strict(spark, tables, keep=(), sep=sep))


def _lenient_keys(spark: SparkSession, tables: str, sep: str = "\t") -> DataFrame:
    return threads.thread_keys(parse_posts_lenient(lines_of(spark, tables, POST_DUMP), sep, keep=()), lenient=True)


def current_posts(spark: SparkSession, tables: str, *fields: str) -> DataFrame:
    """``post_id`` and ``fields`` of every post, from its latest landed row; a malformed line fails the job."""
    parsed = _strict(spark, tables, ("file_name", "line_no", "ingested_at", "line"))
    return latest_post_rows(parsed, fields=fields).select("post_id", *fields)


# --- Scans and parsers -------------------------------------------------------------------

def scan_post_dump_kv(spark: SparkSession, tables: str) -> DataFrame:
    """``(file_name, line_no, key, value)``: each dump line split at its first tab."""
    return split_key_value(lines_of(spark, tables, POST_DUMP), sep="\t")


def ingest_posts_strict(spark: SparkSession, tables: str) -> DataFrame:
    """The six text fields of every dump row; a malformed line fails the job."""
    return _strict(spark, tables)


def ingest_posts_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """Post id plus trimmed type and parent of every dump row."""
    return _lenient(spark, tables)


def post_thread_keys_strict(spark: SparkSession, tables: str) -> DataFrame:
    """``(file_name, line_no, question_id, is_answer)`` under the strict meaning of answer."""
    return threads.thread_keys(_strict(spark, tables), keep=("file_name", "line_no"))


def post_thread_keys_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """``(file_name, line_no, question_id, is_answer)`` under the lenient meaning of answer."""
    return threads.thread_keys(_lenient(spark, tables), lenient=True, keep=("file_name", "line_no"))


def post_ingest_quarantine(spark: SparkSession, tables: str, output: str | None = None,
                           mode: str = REPLACE) -> DataFrame:
    """Split every dump row into a post table (good rows) and a quarantine (rejected rows).

    A row is rejected when its line is lost, has fewer than four fields, or has a created
    text too short for the month report. One pass writes ``<output>/ok=true`` (the post
    table) and ``<output>/ok=false`` (the quarantine, keeping the raw line, which good
    rows leave NULL); the written table is returned, one row per input row.
    """
    path = output_folder(spark, "post_ingest", output, mode)
    src = read_table(spark, tables, POST_DUMP).select("file_name", "line_no", "line")
    classified = classify_posts(src)
    classified = classified.withColumn("line", F.when(~F.col("ok"), F.col("line")))
    write_split_table(classified, path, "ok", mode)
    return read_split_table(spark, path, classified.schema).select("file_name", "line_no", "ok", *POST_FIELDS)


# --- Thread questions --------------------------------------------------------------------

def unanswered_strict(spark: SparkSession, tables: str, sep: str = "\t") -> DataFrame:
    """Distinct question ids that no strict answer names."""
    return threads.unanswered(_strict_keys(spark, tables, sep))


def unanswered_strict_job(spark: SparkSession, tables: str, output: str | None = None,
                          mode: str = REPLACE, sep: str = "\t") -> DataFrame:
    """Strictly unanswered question ids, written one per line in byte order."""
    return write_job_result(spark, unanswered_strict(spark, tables, sep), "unanswered_strict", output,
                            ["post_id"], tsv_line(["post_id"]), mode)


def unanswered_lenient_job(spark: SparkSession, tables: str, output: str | None = None,
                           mode: str = REFUSE, sep: str = "\t") -> DataFrame:
    """Unanswered question ids under lenient answers; refuses an existing output folder."""
    result = threads.unanswered(_lenient_keys(spark, tables, sep))
    return write_job_result(spark, result, "unanswered_lenient", output, ["post_id"],
                            tsv_line(["post_id"]), mode)


def heavily_answered_strict_job(spark: SparkSession, tables: str, output: str | None = None,
                                mode: str = REPLACE, more_than: int = 20, sep: str = "\t") -> DataFrame:
    """Parent ids with more than ``more_than`` strict answers, written one per line."""
    result = threads.heavily_answered(_strict_keys(spark, tables, sep), more_than)
    return write_job_result(spark, result, "heavily_answered_strict", output, ["post_id"],
                            tsv_line(["post_id"]), mode)


def heavily_answered_lenient_job(spark: SparkSession, tables: str, output: str | None = None,
                                 mode: str = REFUSE, more_than: int = 20, sep: str = "\t") -> DataFrame:
    """Parent ids with more than ``more_than`` lenient answers; refuses an existing output folder."""
    result = threads.heavily_answered(_lenient_keys(spark, tables, sep), more_than)
    return write_job_result(spark, result, "heavily_answered_lenient", output, ["post_id"],
                            tsv_line(["post_id"]), mode)


def answers_per_question_strict(spark: SparkSession, tables: str) -> DataFrame:
    """``(question_id, n_answers)`` for every parent id named by a strict answer."""
    return threads.answers_per_question(_strict_keys(spark, tables))


MOST_ANSWERED_SQL = _POSTS_SQL + """
, counts AS (SELECT parent_id AS question_id, count(*) AS n_answers FROM posts WHERE post_type = '2'
             GROUP BY parent_id)
SELECT CAST(row_number() OVER (ORDER BY n_answers DESC, question_id) AS INTEGER) AS rank, question_id, n_answers
FROM counts ORDER BY n_answers DESC, question_id LIMIT 20"""


def most_answered(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """``(rank, question_id, n_answers)``: the 20 parent ids with the most strict answers,
    the busiest threads of the site with their counts."""
    return threads.most_answered(_strict_keys(spark, tables), k)


def answers_per_question_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """``(question_id, n_answers)`` for every trimmed parent named by a lenient answer."""
    return threads.answers_per_question(_lenient_keys(spark, tables))


def orphan_answers(spark: SparkSession, tables: str) -> DataFrame:
    """``(parent_id, n_answers)`` for parents named by strict answers that are no question."""
    return threads.orphan_answers(_strict_keys(spark, tables))


def answer_count_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """``(n_answers, n_questions)``: distribution of strict answer counts over questions."""
    return threads.answer_count_histogram(_strict_keys(spark, tables))


def approx_answer_count_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """One row ``(p50, p90, p99)`` of strict answers per question."""
    return threads.approx_answer_count_quantiles(_strict_keys(spark, tables))


def strict_vs_lenient_unanswered(spark: SparkSession, tables: str) -> DataFrame:
    """``(post_id, in_strict, in_lenient)`` for ids unanswered under either meaning."""
    return threads.strict_vs_lenient_unanswered(parse_posts_both(lines_of(spark, tables, POST_DUMP)))


# --- Months --------------------------------------------------------------------------------

def _dated(spark: SparkSession, tables: str, sep: str = "\t") -> DataFrame:
    return _strict(spark, tables, keep=(), sep=sep)


def questions_per_month(spark: SparkSession, tables: str, sep: str = "\t") -> DataFrame:
    """``(month, n)``: question rows per year-month."""
    return threads.questions_per_month(_dated(spark, tables, sep))


def questions_per_month_job(spark: SparkSession, tables: str, output: str | None = None,
                            mode: str = REPLACE, sep: str = "\t") -> DataFrame:
    """The month job: ``month<TAB>n`` lines in month order."""
    return write_job_result(spark, questions_per_month(spark, tables, sep), "questions_per_month", output,
                            ["month"], tsv_line(["month"], ["n"]), mode)


def questions_and_answers_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """``(month, n_questions, n_answers)``: monthly activity."""
    return threads.questions_and_answers_by_month(_dated(spark, tables))


COMMENTS_BY_MONTH_SQL = _POSTS_SQL + r"""
, c AS (
  SELECT substr(created, 1, 7) AS month, post_type,
         regexp_replace(n_comments, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM posts WHERE post_type IN ('1', '2')),
k AS (SELECT month, post_type,
             CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS k FROM c)
SELECT month,
       count(*) FILTER (WHERE post_type = '1') AS n_questions,
       CAST(sum(k) FILTER (WHERE post_type = '1') AS BIGINT) AS question_comments,
       count(*) FILTER (WHERE post_type = '2') AS n_answers,
       CAST(sum(k) FILTER (WHERE post_type = '2') AS BIGINT) AS answer_comments,
       count(*) FILTER (WHERE k IS NULL) AS n_unreadable
FROM k GROUP BY month"""


def comments_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Per created month: question and answer rows and the comments each drew, to see
    whether discussion moves from questions to answers over time."""
    return threads.comments_by_month(_dated(spark, tables))


def unanswered_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """``(month, n_unanswered)``: strictly unanswered questions per month asked."""
    return threads.unanswered_by_month(_dated(spark, tables))


def approx_distinct_questions_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """``(month, est_questions)``: estimated distinct question ids per month."""
    return threads.approx_distinct_questions_per_month(_dated(spark, tables))


# --- Phrases -------------------------------------------------------------------------------

def phrase_counts(spark: SparkSession, tables: str, sep: str = "\t") -> DataFrame:
    """``(phrase, n)`` over the bodies of all posts."""
    return phrase_ops.phrase_counts(_strict(spark, tables, keep=(), sep=sep))


def phrase_count_job(spark: SparkSession, tables: str, output: str | None = None,
                     mode: str = REPLACE, sep: str = "\t") -> DataFrame:
    """The phrase job: ``phrase<TAB>n`` lines in phrase order."""
    return write_job_result(spark, phrase_counts(spark, tables, sep), "phrase_count", output, ["phrase"],
                            tsv_line(["phrase"], ["n"]), mode)


def phrase_counts_questions_only(spark: SparkSession, tables: str) -> DataFrame:
    """``(phrase, n)`` over question bodies only."""
    questions = _strict(spark, tables, keep=()).where(F.col("post_type") == threads.QUESTION)
    return phrase_ops.phrase_counts(questions)


def word_pair_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """``(file_name, line_no, phrase)`` for every kept phrase occurrence."""
    return phrase_ops.word_pair_phrases(_strict(spark, tables))


def top_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """``(rank, phrase, n)``: the 20 most frequent phrases."""
    return phrase_ops.top_phrases(phrase_counts(spark, tables), 20)


def approx_top_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """``(phrase, est_n)``: phrases holding at least 0.1 % of all phrase occurrences.

    The counts are saved once, so the total and the filter both read the saved counts
    instead of extracting phrases twice.
    """
    return phrase_ops.frequent_phrases(materialize(spark, phrase_counts(spark, tables)), 0.001)


TOP_PHRASES_BY_MONTH_SQL = _POSTS_SQL + r"""
, month_tokens AS (
  SELECT substr(created, 1, 7) AS month,
         string_split(regexp_replace(lower(body), '[^A-Za-z \t\n\x0B\f\r]', '', 'g'), ' ') AS t
  FROM posts),
month_pairs AS (
  SELECT month, t[i] AS a, t[i + 1] AS b
  FROM (SELECT month, t, unnest(range(1, len(t), 2)) AS i FROM month_tokens)),
month_counts AS (
  SELECT month, a || ' ' || b AS phrase, count(*) AS n FROM month_pairs
  WHERE length(a) > 4 AND length(b) > 4 GROUP BY 1, 2),
ranked AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY n DESC, phrase) AS INTEGER) AS rank,
         phrase, n
  FROM month_counts)
SELECT month, rank, phrase, n FROM ranked WHERE rank <= 5"""


def top_phrases_by_month(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """``(month, rank, phrase, n)``: the five most frequent phrases of each created month,
    over the bodies of all posts, to follow what the site talks about over time."""
    return phrase_ops.top_phrases_by_month(_strict(spark, tables, keep=()), k)

# --- Versions ------------------------------------------------------------------------------

def posts_latest_version(spark: SparkSession, tables: str, output: str | None = None,
                         mode: str = MERGE) -> DataFrame:
    """One current row per post id, the latest landing winning; kept as a post table.

    The landing is merged into the table at ``output``, where posts of earlier landings stay
    (see :mod:`linetally.sinks.posttable`); ``mode`` can ask to replace or refuse a table instead.
    """
    src = lines_of(spark, tables, POST_DUMP, ("file_name", "line_no", "ingested_at", "line"))
    src = src.withColumn("line_digest", line_digest("line"))
    parsed = parse_posts_strict(src, keep=("file_name", "line_no", "ingested_at", "line_digest"))
    path = output_folder(spark, "posts_latest", output, mode)
    return merge_posts(spark, parsed, path, replace=mode == REPLACE)


LATE_POSTS_BY_MONTH_SQL = _POSTS_SQL + """
, timed AS (
  SELECT substr(created, 1, 7) AS month, ingested_at,
         TRY_CAST(replace(created, 'T', ' ') AS TIMESTAMP) AS created_at
  FROM posts WHERE post_type IN ('1', '2'))
SELECT month, count(*) AS n_rows,
       count(*) FILTER (WHERE ingested_at >= created_at + INTERVAL 30 DAY) AS n_late,
       CAST(max(floor(epoch(ingested_at - created_at) / 86400)) AS BIGINT) AS max_days_late
FROM timed GROUP BY month"""


def late_posts_by_month(spark: SparkSession, tables: str, late_days: int = 30) -> DataFrame:
    """Per created month: question and answer rows, how many landed ``late_days`` or more
    after they were created, and the longest delay in whole days.

    Late landings change monthly reports after the fact; this shows which months are
    still moving. Rows whose created text is not a time count in ``n_rows`` only.
    """
    parsed = _strict(spark, tables, columns=("ingested_at", "line"), keep=("ingested_at",))
    rows = parsed.where(F.col("post_type").isin(threads.QUESTION, threads.ANSWER))
    rows = rows.select(threads.month_of("created").alias("month"), "ingested_at",
                       F.col("created").try_cast("timestamp_ntz").alias("created_at"))
    late = F.col("ingested_at") >= F.col("created_at") + F.make_interval(days=F.lit(late_days))
    # Differences of wall-clock times, independent of the session time zone.
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("ingested_at"))
    whole_days = F.floor(micros / 86_400_000_000)
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_if(late).alias("n_late"),
                                     F.max(whole_days).cast("bigint").alias("max_days_late"))


FIRST_ANSWER_DELAY_BY_MONTH_SQL = _POSTS_SQL + """
, q AS (
  SELECT post_id, min(TRY_CAST(replace(created, 'T', ' ') AS TIMESTAMP)) AS asked_at,
         min(substr(created, 1, 7)) AS month
  FROM posts WHERE post_type = '1' GROUP BY post_id),
a AS (
  SELECT parent_id, min(TRY_CAST(replace(created, 'T', ' ') AS TIMESTAMP)) AS first_answer
  FROM posts WHERE post_type = '2' GROUP BY parent_id)
SELECT q.month AS month, count(*) AS n_questions, count(a.parent_id) AS n_answered,
       count(a.parent_id) - count(a.first_answer - q.asked_at) AS n_untimed,
       avg(epoch(a.first_answer) - epoch(q.asked_at)) / 3600 AS mean_hours_to_first_answer
FROM q LEFT JOIN a ON q.post_id = a.parent_id GROUP BY 1"""


def first_answer_delay_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Per month asked: questions, how many got a strict answer, and the mean hours until
    the first one arrived."""
    return threads.first_answer_delay_by_month(_dated(spark, tables))
