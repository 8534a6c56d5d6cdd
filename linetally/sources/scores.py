"""Parsers for exam lines (``STUDENT_ID,SCHOOL,SUBJECT,SCORE``) and published means
(``SUBJECT,SCHOOL<TAB>MEAN``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.checks import require
from linetally.functions.text import (
    after_first,
    before_first,
    decimal_number,
    field,
    split_fields,
    whole_number,
)


def parse_scores(lines: DataFrame, text: str = "line", check_student_id: bool = False,
                 keep: tuple[str, ...] | None = None) -> DataFrame:
    """Typed exam rows by position: student_id, school, subject, score.

    School and subject stay exactly as written; the score is a whole number with
    surrounding spaces allowed; fields after the fourth are ignored. NULL lines give no
    row. A line with fewer than four fields or a non-numeric score (and, with
    ``check_student_id``, a non-numeric student id) fails the job.
    """
    src = lines.where(F.col(text).isNotNull())
    carried = [c for c in src.columns if c != text] if keep is None else list(keep)
    parts = split_fields(text, ",", 5)
    score = whole_number(field(parts, 3))
    student = whole_number(field(parts, 0), trim=False)
    ok = score.isNotNull() & (student.isNotNull() if check_student_id else F.lit(True))
    checked = require(src, ok, "malformed exam line", F.col(text))
    return checked.select(*carried, student.alias("student_id"), field(parts, 1).alias("school"),
                          field(parts, 2).alias("subject"), score.alias("score"))


def classify_scores(lines: DataFrame, text: str = "line") -> DataFrame:
    """Every exam row with ``ok``; typed fields only for good rows.

    Good: non-NULL line, at least four fields, a whole-number student id (as written)
    and a whole-number (trimmed) score. Nothing fails; bad rows are meant for a quarantine.
    """
    parts = split_fields(text, ",", 5)
    score = whole_number(field(parts, 3))
    student = whole_number(field(parts, 0), trim=False)
    ok = F.coalesce(score.isNotNull() & student.isNotNull(), F.lit(False))
    carried = [c for c in lines.columns if c != text]
    return lines.select(*carried, F.col(text),
                        F.when(ok, student).alias("student_id"),
                        F.when(ok, field(parts, 1)).alias("school"),
                        F.when(ok, field(parts, 2)).alias("subject"),
                        F.when(ok, score).alias("score"),
                        ok.alias("ok"))


def parse_school_means(lines: DataFrame, text: str = "line", sep: str = "\t",
                       keep: tuple[str, ...] | None = None) -> DataFrame:
    """Published means: subject, school (both untrimmed) and mean_score (DOUBLE).

    The line splits at the first ``sep`` into a ``subject,school`` key and a decimal mean
    (``62``, ``62.0`` and ``62.5`` all read). A missing or non-numeric mean, or a key
    without a comma, fails the job.
    """
    src = lines.where(F.col(text).isNotNull())
    carried = [c for c in src.columns if c != text] if keep is None else list(keep)
    key = before_first(text, sep)
    mean = decimal_number(after_first(text, sep))
    ok = (F.instr(F.col(text), sep) > 0) & mean.isNotNull() & (F.instr(key, ",") > 0)
    checked = require(src, ok, "malformed school mean line", F.col(text))
    key_parts = split_fields(key, ",", 3)
    return checked.select(*carried, field(key_parts, 0).alias("subject"),
                          field(key_parts, 1).alias("school"), mean.alias("mean_score"))
