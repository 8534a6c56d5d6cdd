"""Comparison helpers: DuckDB over the same tables, and order-free result equality."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

LANDING = ("post_dump", "script_lines", "score_lines", "school_mean_lines", "price_lines", "price_feed")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert df.columns == rel.columns
    got, want = bag(df.collect()), bag(rel.fetchall())
    assert len(got) == len(want)
    assert got == want


def landing_rows(spark, lines, file_name: str = "f.txt", start: str = "2024-01-01 00:00:00"):
    """A landing-table DataFrame holding ``lines`` (NULL allowed) of one file, in order."""
    from pyspark.sql import functions as F

    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    ts = F.to_timestamp_ntz(F.lit(start)) + F.make_interval(secs=F.col("line_no").cast("int"))
    return df.select("file_name", "line_no", ts.alias("ingested_at"), "line")


def write_tables(spark, folder, **tables) -> str:
    """Write landing DataFrames as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
