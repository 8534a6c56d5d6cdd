"""How hard exam subjects are marked, judged by the same candidates' results in other subjects."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.plans.common import materialize


def balance(weights: np.ndarray, links: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Corrections ``c`` with ``weights * c - links @ c = gaps``, adding up to 0 by weight in each linked group of subjects."""
    corrections, open_ = np.zeros(len(weights)), np.ones(len(weights), bool)
    while open_.any():
        group = np.zeros(len(weights), bool)
        group[open_.argmax()] = True
        while (wider := group | (links[group] > 0).any(0)).sum() > group.sum():
            group = wider
        w = weights[group]
        # The rows of the system add up to 0, so this further term only fixes the sum.
        system = np.diag(w) - links[np.ix_(group, group)] + np.outer(w, w) / w.sum()
        corrections[group] = np.linalg.solve(system, gaps[group])
        open_ &= ~group
    return corrections


def subject_difficulty(scores: DataFrame) -> DataFrame:
    """``(subject, n_exams, mean_score, candidate_level)`` from ``(candidate, subject, score)``.

    Each subject gets a correction, added to its scores, such that its mean corrected score equals the mean level of its
    candidates; a candidate's level is the mean of their corrected scores. Corrections add up to 0 over all exams of subjects that
    are linked by candidates. Hard subjects have a mean score below the level of their candidates.

    Exams are added up by candidate and subject, and then by pairs of subjects. Only these last sums leave Spark's tasks:
    one number for every two subjects, however many candidates there are.
    """
    own = scores.groupBy("candidate", "subject").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("sum"))
    # A candidate has at most one entry for each subject.
    sat = materialize(scores.sparkSession, own.groupBy("candidate").agg(
        F.collect_list(F.struct("subject", "n", "sum")).alias("exams"), F.sum("n").alias("n_all"), F.sum("sum").alias("sum_all")))
    each = sat.select("exams", "n_all", "sum_all", F.explode("exams").alias("exam"))
    subjects = each.groupBy("exam.subject").agg(
        F.sum("exam.n").alias("n_exams"), F.sum("exam.sum").alias("total"),
        F.sum(F.col("exam.n") * F.col("sum_all") / F.col("n_all")).alias("levels")).orderBy("subject").collect()
    pairs = each.select("exam", "n_all", F.explode("exams").alias("other")).groupBy(
        F.col("exam.subject").alias("a"), F.col("other.subject").alias("b")).agg(
        F.sum(F.col("exam.n") * F.col("other.n") / F.col("n_all")).alias("weight")).collect()
    place = {r.subject: k for k, r in enumerate(subjects)}
    links = np.zeros((len(subjects), len(subjects)))
    for r in pairs:
        links[place[r.a], place[r.b]] = r.weight
    corrections = balance(np.array([float(r.n_exams) for r in subjects]), links, np.array([r.levels - r.total for r in subjects]))
    rows = [(r.subject, r.n_exams, r.total / r.n_exams, r.total / r.n_exams + float(c)) for r, c in zip(subjects, corrections)]
    return scores.sparkSession.createDataFrame(rows, "subject string, n_exams bigint, mean_score double, candidate_level double")
