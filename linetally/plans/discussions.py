"""Jobs that put the current posts of the Q&A dump together: threads of any depth and bursts of answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import discussions
from linetally.plans.common import output_folder
from linetally.plans.posts import CURRENT_POSTS_SQL, current_posts
from linetally.sinks.tables import write_table
from linetally.sinks.text import REPLACE

# Every post below a question, found from the question downwards, where no circle can be met.
QUESTION_THREADS_SQL = CURRENT_POSTS_SQL.replace("WITH raw", "WITH RECURSIVE raw", 1) + r"""
, counted AS (
  SELECT *, CASE WHEN regexp_full_match(n_comments, '[0-9]+') THEN CAST(n_comments AS BIGINT) ELSE 0 END AS c FROM latest),
below AS (
  SELECT post_id AS question_id, post_id, 0 AS depth FROM counted WHERE post_type = '1'
  UNION ALL
  SELECT b.question_id, p.post_id, b.depth + 1 FROM below b JOIN counted p ON p.parent_id = b.post_id AND p.post_type <> '1')
SELECT question_id, max(created) FILTER (WHERE depth = 0) AS created, count(*) - 1 AS n_posts, max(depth) AS depth,
       CAST(sum(c) AS BIGINT) AS n_comments, max(created) AS last_created
FROM below JOIN counted USING (post_id) GROUP BY question_id"""


def question_threads(spark: SparkSession, tables: str, output: str | None = None, mode: str = REPLACE) -> DataFrame:
    """Every question with all posts below it, including answers filed under other answers.

    Writes two tables: ``<output>/threads``, which is returned, and ``<output>/no_question`` with the posts whose parents lead
    to no question, and why (a missing parent, or a circle).
    """
    path = output_folder(spark, "question_threads", output, mode)
    threads, lost = discussions.question_threads(current_posts(spark, tables, "post_type", "parent_id", "created", "n_comments"))
    write_table(lost, f"{path}/no_question", mode)
    return spark.read.schema(threads.schema).parquet(write_table(threads, f"{path}/threads", mode))


ANSWER_BURSTS_SQL = CURRENT_POSTS_SQL + """
, answers AS (
  SELECT parent_id AS question_id, CAST(replace(created, 'T', ' ') AS TIMESTAMP) AS t FROM latest WHERE post_type = '2'),
begun AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY question_id ORDER BY t) < INTERVAL 24 HOUR THEN 0 ELSE 1 END AS new FROM answers),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY question_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS burst FROM begun)
SELECT question_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS n_answers FROM numbered GROUP BY question_id, burst"""


def answer_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """When questions suddenly drew many answers: every burst of answers with its start, end and size.

    A burst ends when no answer follows for 24 hours. A post landed again counts once, at its created time, so late landings can
    join two bursts.
    """
    return discussions.answer_bursts(current_posts(spark, tables, "post_type", "parent_id", "created"))
