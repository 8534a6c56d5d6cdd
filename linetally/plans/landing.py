"""Audit of the landing tables themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators.audit import landing_file_audit as audit_files
from linetally.sources.landing import LANDING_TABLES, read_table

LANDING_FILE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, file_name, count(*) AS n_rows, count(*) - count(line) AS n_null,
       count(DISTINCT line_no) AS n_positions,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT line_no, line, ingested_at FROM {t} x
                                         WHERE x.file_name = o.file_name)) AS n_repeated,
       min(ingested_at) AS first_landed, max(ingested_at) AS last_landed
FROM {t} o GROUP BY file_name""" for t in LANDING_TABLES)


def landing_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file of all six landing tables: rows, lost lines, positions and repeats."""
    frames = {t: read_table(spark, tables, t).select("file_name", "line_no", "ingested_at", "line")
              for t in LANDING_TABLES}
    return audit_files(frames)
