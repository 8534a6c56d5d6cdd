"""Jobs over exam results (``score_lines``) and published school means (``school_mean_lines``).

Each public function takes a session and the folder holding the landing tables and
returns its result as a DataFrame; jobs that publish output also take ``output``
folders. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import before_first, java_trim
from linetally.operators import difficulty
from linetally.operators.stats import (
    above_truncated_mean,
    approx_quantiles,
    best_in_group,
    grouped_mean,
    mean_against_mix,
    rank_in_group,
)
from linetally.plans.common import lines_of, materialize, output_folder, write_job_result
from linetally.sinks.tables import read_split_table, write_split_table
from linetally.sinks.text import REPLACE, tsv_line, write_sorted_text
from linetally.sources.landing import SCHOOL_MEAN_LINES, SCORE_LINES, read_table
from linetally.sources.scores import classify_scores, parse_school_means, parse_scores

# Exam rows in DuckDB: comma split by position, score trimmed Java-style.
_SCORES_SQL = r"""
WITH f AS (SELECT file_name, line_no, string_split(line, ',') AS p FROM score_lines WHERE line IS NOT NULL),
scores AS (
  SELECT file_name, line_no, CAST(p[1] AS BIGINT) AS student_id, p[2] AS school, p[3] AS subject,
         CAST(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS score,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed_subject
  FROM f),
school_means AS (
  SELECT subject, school, CAST(sum(score) // count(*) AS BIGINT) AS mean_score
  FROM scores GROUP BY subject, school)
"""

SUBJECT_MEAN_SQL = _SCORES_SQL + """
SELECT trimmed_subject AS subject, CAST(sum(score) // count(*) AS DOUBLE) AS mean_score
FROM scores GROUP BY trimmed_subject"""

SUBJECT_EXACT_MEAN_SQL = _SCORES_SQL + """
SELECT trimmed_subject AS subject, count(*) AS n_lines, CAST(sum(score) AS DOUBLE) / count(*) AS mean_score
FROM scores GROUP BY trimmed_subject"""

SUBJECT_SCHOOL_MEAN_SQL = _SCORES_SQL + "SELECT subject, school, mean_score FROM school_means"

SUBJECT_SCHOOL_EXACT_MEAN_SQL = _SCORES_SQL + """
SELECT subject, school, count(*) AS n_lines, CAST(sum(score) AS DOUBLE) / count(*) AS mean_score
FROM scores GROUP BY subject, school"""

SCAN_SCORE_ROWS_SQL = _SCORES_SQL + """
SELECT file_name, line_no, student_id, school, subject, score FROM scores"""

SCHOOL_RANKING_SQL = _SCORES_SQL + """
SELECT subject, school, mean_score,
       CAST(row_number() OVER (PARTITION BY subject ORDER BY mean_score DESC, school) AS INTEGER) AS rank
FROM school_means"""

# The best positive mean per subject, ties to the smallest school, (NULL, 0.0) when none.
_BEST_SQL = """
, ranked AS (
  SELECT subject, school, mean, row_number() OVER (PARTITION BY subject ORDER BY mean DESC, school) AS rn
  FROM candidates WHERE mean > 0 AND NOT isnan(mean))
SELECT s.subject, r.school, coalesce(r.mean, 0.0) AS mean_score
FROM (SELECT DISTINCT subject FROM candidates) s LEFT JOIN ranked r ON r.subject = s.subject AND r.rn = 1"""

EXAM_SCORES_CHAINED_SQL = _SCORES_SQL + """
, candidates AS (SELECT subject, school, CAST(mean_score AS DOUBLE) AS mean FROM school_means)""" + _BEST_SQL

BEST_SCHOOL_EXACT_SQL = _SCORES_SQL + """
, candidates AS (SELECT subject, school, CAST(sum(score) AS DOUBLE) / count(*) AS mean
                 FROM scores GROUP BY subject, school)""" + _BEST_SQL

BEST_SCHOOL_FROM_MEANS_SQL = r"""
WITH candidates AS (
  SELECT split_part(split_part(line, chr(9), 1), ',', 1) AS subject,
         split_part(split_part(line, chr(9), 1), ',', 2) AS school,
         CAST(regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
              AS DOUBLE) AS mean
  FROM school_mean_lines WHERE line IS NOT NULL)""" + _BEST_SQL

SCORE_INGEST_QUARANTINE_SQL = r"""
WITH f AS (SELECT file_name, line_no, line, string_split(line, ',') AS p FROM score_lines),
c AS (
  SELECT *, coalesce(len(p) >= 4
                     AND regexp_matches(p[1], '^[+-]?[0-9]+$')
                     AND regexp_matches(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]+$'),
                     false) AS ok
  FROM f)
SELECT file_name, line_no,
       CASE WHEN ok THEN CAST(p[1] AS BIGINT) END AS student_id,
       CASE WHEN ok THEN p[2] END AS school, CASE WHEN ok THEN p[3] END AS subject,
       CASE WHEN ok THEN CAST(regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS score,
       ok
FROM c"""


def _scores(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return parse_scores(lines_of(spark, tables, SCORE_LINES), keep=keep)


def subject_school_means(spark: SparkSession, tables: str) -> DataFrame:
    """``(subject, school, mean_score BIGINT)``: truncated integer mean per untrimmed pair."""
    return grouped_mean(_scores(spark, tables), ["subject", "school"], "score", truncate=True, as_double=False)


def subject_mean_job(spark: SparkSession, tables: str, output: str | None = None,
                     mode: str = REPLACE) -> DataFrame:
    """Truncated mean per trimmed subject, written as ``subject<TAB>mean`` lines."""
    scores = _scores(spark, tables)
    means = grouped_mean(scores, [java_trim("subject").alias("subject")], "score", truncate=True)
    return write_job_result(spark, means, "subject_mean", output, ["subject"],
                            tsv_line(["subject"], ["mean_score"]), mode)


def subject_school_mean_job(spark: SparkSession, tables: str, output: str | None = None,
                            mode: str = REPLACE) -> DataFrame:
    """First exam stage: ``subject,school<TAB>mean`` lines of truncated integer means."""
    return write_job_result(spark, subject_school_means(spark, tables), "subject_school_mean", output,
                            [F.concat_ws(",", "subject", "school")],
                            tsv_line(["subject", "school"], ["mean_score"]), mode)


def _best_lines():
    return tsv_line(["subject"], ["school", "mean_score"])


def best_school_from_means_job(spark: SparkSession, tables: str, output: str | None = None,
                               mode: str = REPLACE, sep: str = "\t") -> DataFrame:
    """Second exam stage alone: best school per subject from the published means file.

    ``sep`` stands between a line's ``subject,school`` and its mean.
    """
    means = parse_school_means(lines_of(spark, tables, SCHOOL_MEAN_LINES), sep=sep, keep=())
    return write_job_result(spark, best_in_group(means), "best_school_from_means", output, ["subject"],
                            _best_lines(), mode)


def exam_scores_chained_job(spark: SparkSession, tables: str, means_output: str | None = None,
                            best_output: str | None = None, mode: str = REPLACE) -> DataFrame:
    """Raw scores to per-school means to the best school per subject; both stages written.

    The per-school means are computed once and saved; stage 1 is written from the saved
    copy and stage 2 is computed from it, so both outputs describe the same numbers. If
    either stage fails the job raises.
    """
    means_path = output_folder(spark, "school_means", means_output, mode)
    best_path = output_folder(spark, "best_school", best_output, mode)
    means = materialize(spark, subject_school_means(spark, tables))
    write_sorted_text(means, means_path, [F.concat_ws(",", "subject", "school")],
                      tsv_line(["subject", "school"], ["mean_score"]), mode)
    best = materialize(spark, best_in_group(means))
    write_sorted_text(best, best_path, ["subject"], _best_lines(), mode)
    return best


def best_school_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Best school per subject on untruncated means."""
    means = grouped_mean(_scores(spark, tables), ["subject", "school"], "score", truncate=False)
    return best_in_group(means)


def scan_score_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Typed exam rows with their file and line; a malformed line fails the job."""
    return parse_scores(lines_of(spark, tables, SCORE_LINES), check_student_id=True)


def subject_exact_mean(spark: SparkSession, tables: str) -> DataFrame:
    """``(subject, n_lines, mean_score)`` per trimmed subject, untruncated."""
    return grouped_mean(_scores(spark, tables), [java_trim("subject").alias("subject")], "score",
                        truncate=False, count="n_lines")


def subject_school_exact_mean(spark: SparkSession, tables: str) -> DataFrame:
    """``(subject, school, n_lines, mean_score)`` per untrimmed pair, untruncated."""
    return grouped_mean(_scores(spark, tables), ["subject", "school"], "score", truncate=False, count="n_lines")


def school_ranking_by_subject(spark: SparkSession, tables: str) -> DataFrame:
    """Every school of every subject ranked by truncated mean (ties to the smaller name)."""
    return rank_in_group(subject_school_means(spark, tables))


def score_ingest_quarantine(spark: SparkSession, tables: str, output: str | None = None,
                            mode: str = REPLACE) -> DataFrame:
    """Split exam rows into a typed table and a quarantine; return every row with ``ok``.

    One pass writes ``<output>/ok=true`` (typed rows) and ``<output>/ok=false`` (the
    quarantine with the raw line, which good rows leave NULL).
    """
    path = output_folder(spark, "score_ingest", output, mode)
    src = read_table(spark, tables, SCORE_LINES).select("file_name", "line_no", "line")
    classified = classify_scores(src).withColumn("line", F.when(~F.col("ok"), F.col("line")))
    write_split_table(classified, path, "ok", mode)
    cols = ["file_name", "line_no", "student_id", "school", "subject", "score"]
    return read_split_table(spark, path, classified.schema).select(*cols, "ok")


def approx_median_score_by_subject(spark: SparkSession, tables: str) -> DataFrame:
    """``(subject, median_score)`` per trimmed subject."""
    scores = _scores(spark, tables).select(java_trim("subject").alias("subject"), "score")
    return approx_quantiles(scores, ["subject"], "score", {"median_score": 0.5}, cast="bigint")


PUBLISHED_VS_COMPUTED_MEANS_SQL = _SCORES_SQL + r"""
, published AS (
  SELECT split_part(split_part(line, chr(9), 1), ',', 1) AS subject,
         split_part(split_part(line, chr(9), 1), ',', 2) AS school,
         CAST(regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
              AS DOUBLE) AS mean
  FROM school_mean_lines WHERE line IS NOT NULL),
pub AS (SELECT subject, school, count(*) AS n_published, min(mean) AS min_published, max(mean) AS max_published
        FROM published GROUP BY subject, school)
SELECT coalesce(c.subject, p.subject) AS subject, coalesce(c.school, p.school) AS school,
       c.mean_score AS computed_mean, coalesce(p.n_published, 0) AS n_published,
       p.min_published, p.max_published
FROM school_means c FULL OUTER JOIN pub p ON c.subject = p.subject AND c.school = p.school"""


def published_vs_computed_means(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile published school means with the ones computed from the exam lines.

    One row per (subject, school) present in either source: the truncated mean computed
    from ``score_lines`` (NULL when the pair has no exam line), how many published lines
    the pair has, and the smallest and largest published mean. Both sides are aggregated
    before the join, so only one row per pair meets in the join.
    """
    computed = subject_school_means(spark, tables).withColumnRenamed("mean_score", "computed_mean")
    published = (parse_school_means(lines_of(spark, tables, SCHOOL_MEAN_LINES), keep=())
                 .groupBy("subject", "school")
                 .agg(F.count(F.lit(1)).alias("n_published"), F.min("mean_score").alias("min_published"),
                      F.max("mean_score").alias("max_published")))
    joined = computed.join(published, ["subject", "school"], "full_outer")
    return joined.select("subject", "school", "computed_mean",
                         F.coalesce(F.col("n_published"), F.lit(0)).alias("n_published"),
                         "min_published", "max_published")


ABSENCE_BY_SCHOOL_SQL = _SCORES_SQL + r"""
SELECT trimmed_subject AS subject, regexp_replace(school, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS school,
       count(*) AS n_lines, count(*) FILTER (WHERE score = -1) AS n_absent,
       CAST(count(*) FILTER (WHERE score = -1) AS DOUBLE) / count(*) AS absent_share
FROM scores GROUP BY 1, 2"""


def absence_by_school(spark: SparkSession, tables: str) -> DataFrame:
    """Per trimmed (subject, school): exam lines, absent candidates (score -1) and their share.

    Absences pull truncated means down; this report shows where they concentrate.
    """
    scores = _scores(spark, tables)
    keys = [java_trim("subject").alias("subject"), java_trim("school").alias("school")]
    absent = F.col("score") == -1
    return scores.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(absent).alias("n_absent"),
        (F.count_if(absent) / F.count(F.lit(1))).alias("absent_share"))


CANDIDATES_ABOVE_SCHOOL_MEAN_SQL = _SCORES_SQL + """
, pair_means AS (
  SELECT subject, school, count(*) AS n_lines, CAST(sum(score) // count(*) AS BIGINT) AS mean_score
  FROM scores GROUP BY subject, school)
SELECT s.subject, s.school, m.n_lines, m.mean_score, count(*) FILTER (WHERE s.score > m.mean_score) AS n_above
FROM scores s JOIN pair_means m
  ON s.subject IS NOT DISTINCT FROM m.subject AND s.school IS NOT DISTINCT FROM m.school
GROUP BY s.subject, s.school, m.n_lines, m.mean_score"""


def candidates_above_school_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Per untrimmed (subject, school): exam lines, the truncated mean the chained job
    publishes, and how many lines score strictly above it.

    Shows whether a school's mean is carried by most of its candidates or pulled up by a
    few.
    """
    return above_truncated_mean(_scores(spark, tables), ["subject", "school"], "score")


SCHOOL_LEAGUE_TABLE_SQL = _SCORES_SQL + r"""
, sat AS (
  SELECT regexp_replace(school, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS school, score,
         avg(score) OVER (PARTITION BY trimmed_subject) AS usual
  FROM scores WHERE score <> -1)
SELECT school, count(*) AS n_exams, avg(score) AS mean_score, avg(usual) AS expected_score FROM sat GROUP BY school"""


def school_league_table(spark: SparkSession, tables: str) -> DataFrame:
    """``(school, n_exams, mean_score, expected_score)``: each school's mean beside the one to expect from its subjects.

    A school whose candidates sit hard subjects isn't marked down for it. Absent candidates (score -1) are left out.
    """
    scores = parse_scores(lines_of(spark, tables, SCORE_LINES)).where("score <> -1")
    return mean_against_mix(scores.select(java_trim("school").alias("school"), java_trim("subject").alias("subject"), "score"),
                            "school", "subject", "score")


EXAM_MEAN_ROLLUP_SQL = _SCORES_SQL + r"""
, sat AS (
  SELECT trimmed_subject AS subject, regexp_replace(school, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS school, score FROM scores WHERE score <> -1)
SELECT CASE WHEN grouping(subject) = 1 AND grouping(school) = 1 THEN 'total' WHEN grouping(school) = 1 THEN 'subject'
            WHEN grouping(subject) = 1 THEN 'school' ELSE 'subject and school' END AS level,
       subject, school, count(*) AS n_exams, avg(score) AS mean_score
FROM sat GROUP BY CUBE (subject, school)"""


def exam_mean_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """``(level, subject, school, n_exams, mean_score)``: means of every subject and school, of each alone and of all exams.

    ``level`` tells which of the two a row is about; the other is NULL there. Absent candidates (score -1) are left out. All levels
    come from one pass: lines are added up by subject and school, and those sums give the rest.
    """
    scores = parse_scores(lines_of(spark, tables, SCORE_LINES)).where("score <> -1")
    cells = scores.groupBy(java_trim("subject").alias("subject"), java_trim("school").alias("school")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_sum"))
    levels = F.element_at(F.array(*map(F.lit, ("subject and school", "subject", "school", "total"))), F.grouping_id().cast("int") + 1)
    return cells.cube("subject", "school").agg(levels.alias("level"), F.sum("_n").alias("n_exams"), (F.sum("_sum") / F.sum("_n")).alias("mean_score")).select(
        "level", "subject", "school", "n_exams", "mean_score")


def subject_difficulty(spark: SparkSession, tables: str) -> DataFrame:
    """``(subject, n_exams, mean_score, candidate_level)``: which subjects are marked hard or easy.

    A subject's mean score stands beside the level that its candidates show in all their subjects; hard subjects have the smaller
    mean. Candidates are told apart by their number as written. Absent candidates (score -1) are left out.
    """
    lines = lines_of(spark, tables, SCORE_LINES).withColumn("candidate", before_first("line", ","))
    scores = parse_scores(lines, keep=("candidate",)).where("score <> -1")
    return difficulty.subject_difficulty(scores.select("candidate", java_trim("subject").alias("subject"), "score"))
