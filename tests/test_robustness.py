"""Odd input that must neither stop a job nor vanish from a report."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linetally.functions.text import plain_decimal, word_pairs
from linetally.operators.threads import first_answer_delay_by_month
from linetally.plans import prices
from linetally.sources.lines import stage_text_files
from tests.helpers import landing_rows, write_tables


def test_long_runs_of_short_words_and_spaces(spark):
    rows = [("a b " * 50_000 + "hello world",), (" " * 20_000 + "hello world",), ("short hello world again",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(word_pairs("t")).collect()]
    assert got == [["hello world"], ["hello world"], ["short hello", "world again"]]


def test_prices_are_written_in_decimal_digits(spark):
    texts = ["245000.50", " 12 ", "NaN", "Infinity", "0x1p3", "100d", "1f", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(plain_decimal("t")).collect()]
    assert got == [245000.5, 12.0] + [None] * 7


def test_quarantine_of_an_empty_landing_table(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), price_lines=landing_rows(spark, ["A,1"]).where("false"))
    assert prices.price_ingest_quarantine(spark, folder).count() == 0


def test_unreadable_times_still_count(spark):
    # Made-up posts: question 1 has a readable time and an answer without one, question 2 the other way round.
    rows = [("1", "1", "", "2024-01-02T00:00:00.000"), ("2", "1", "", "2024-01-xx"),
            ("3", "2", "1", "2024-01-yy"), ("4", "2", "2", "2024-01-03T00:00:00.000")]
    posts = spark.createDataFrame(rows, "post_id string, post_type string, parent_id string, created string")
    got = first_answer_delay_by_month(posts.withColumn("line", F.lit(""))).collect()
    assert [tuple(r) for r in got] == [("2024-01", 2, 2, 2, None)]


def test_staging_leaves_an_existing_table_alone(spark, tmp_path):
    source = tmp_path / "a.txt"
    source.write_text("one\ntwo\n")
    stage_text_files(spark, str(source), str(tmp_path), "script_lines")
    with pytest.raises(AnalysisException):
        stage_text_files(spark, str(source), str(tmp_path), "script_lines")
    assert spark.read.parquet(f"{tmp_path}/script_lines.parquet").count() == 2
