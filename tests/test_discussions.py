"""Threads of any depth: long chains, circles, missing parents and very large families."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linetally.operators import discussions, hotkeys
from linetally.plans import discussions as jobs
from tests.helpers import landing_rows, write_tables

SCHEMA = "post_id string, post_type string, parent_id string, created string, n_comments string"


def _posts(spark, rows):
    return spark.createDataFrame([(p, t, up, f"2020-{k:05d}", c) for k, (p, t, up, c) in enumerate(rows)], SCHEMA).repartition(3)


def test_chains_circles_and_missing_parents(spark):
    chain = [("q", "1", "", "2"), *((f"c{k}", "2", f"c{k - 1}" if k else "q", "1") for k in range(40))]
    circle = [("a", "2", "b", "0"), ("b", "3", "c", "0"), ("c", "2", "a", "0"), ("self", "2", "self", "0"), ("tail", "2", "a", "0")]
    missing = [("m", "2", "gone", "0"), ("n", "2", "m", "0"), ("o", "2", "", "0")]
    # A question's own parent is not followed, and odd comment counts are 0.
    nested = [("p", "1", "q", " 3"), ("r", "2", "p", "x"), ("s", "2", "p", "-1"), ("lone", "1", "", "9")]
    threads, lost = discussions.question_threads(_posts(spark, chain + circle + missing + nested))
    got = {r.question_id: r for r in threads.collect()}
    assert {k: (r.n_posts, r.depth, r.n_comments) for k, r in got.items()} == {
        "q": (40, 40, 42), "p": (2, 1, 0), "lone": (0, 0, 9)}
    assert got["q"].last_created == "2020-00040" and got["lone"].last_created == got["lone"].created
    assert {r.post_id: r.reason for r in lost.collect()} == dict.fromkeys(["a", "b", "c", "self", "tail"], discussions.CIRCLE) | dict.fromkeys(
        ["m", "n", "o"], discussions.MISSING)


def test_rounds_grow_with_the_logarithm_of_a_chain(spark, monkeypatch):
    saved = []
    monkeypatch.setattr(discussions, "materialize", lambda spark, df: saved.append(df) or df.checkpoint())
    length = 300
    rows = [(f"{k}", f"{k - 1}" if k else None, 1 if k else 0, None if k else "0") for k in range(length)]
    links = spark.createDataFrame(rows, "post_id string, up string, steps bigint, question_id string")
    got = discussions.follow_parents(links).collect()
    assert {(r.post_id, r.steps, r.question_id) for r in got} == {(f"{k}", k, "0") for k in range(length)}
    assert len(saved) <= math.ceil(math.log2(length)) + 1


@pytest.mark.parametrize("share", [2, 1000])
def test_join_keeps_all_rows_of_hot_and_rare_keys(spark, monkeypatch, share):
    monkeypatch.setattr(hotkeys, "HOT_SHARE", share)
    rows = spark.range(300).select(F.when(F.col("id") < 200, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 7)).alias("key"), "id")
    facts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least")).where("key <> 'k3'")
    got = hotkeys.join_hot_keys(rows, facts, "key", "n", "id")
    want = rows.join(facts, "key").select("key", "id", "n", "least")
    assert got.columns == want.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_job_writes_posts_without_a_question_to_their_own_table(spark, tmp_path):
    lines = ["1\t1,,2020-01-01,1,ask", "2\t2,1,2020-01-02,0,reply", "2\t2,9,2020-01-02,0,moved later", "3\t2,2,2020-01-03,4,below", None]
    tables = write_tables(spark, str(tmp_path / "t"), post_dump=landing_rows(spark, lines))
    out = str(tmp_path / "out")
    assert [tuple(r) for r in jobs.question_threads(spark, tables, output=out).collect()] == [("1", "2020-01-01", 0, 0, 1, "2020-01-01")]
    lost = spark.read.parquet(f"{out}/no_question").collect()
    assert {(r.post_id, r.reason) for r in lost} == {("2", discussions.MISSING), ("3", discussions.MISSING)}
    bad = write_tables(spark, str(tmp_path / "bad"), post_dump=landing_rows(spark, ["1\t1,,"]))
    with pytest.raises(PySparkException, match="malformed post line"):
        jobs.question_threads(spark, bad, output=out)


def test_no_posts(spark):
    threads, lost = discussions.question_threads(spark.createDataFrame([], SCHEMA))
    assert threads.count() == 0 and lost.count() == 0


def test_bursts_end_after_a_day_without_an_answer(spark):
    def answer(k, parent, created):
        return (f"a{k}", "2", parent, created, "0")
    rows = [answer(1, "q", "2020-01-01T10:00:00.000"), answer(2, "q", "2020-01-02 09:59:59.999"), answer(3, "q", "2020-01-03T09:59:59.998"),
            answer(4, "q", "2020-01-04T09:59:59.998"), answer(5, "q", "2020-01-04T09:59:59.998"), answer(6, "", "2020-03-01T00:00:00"),
            ("x", "1", "", "no date", "0")]
    got = {(r.question_id, str(r.started_at), str(r.ended_at), r.n_answers) for r in discussions.answer_bursts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("q", "2020-01-01 10:00:00", "2020-01-03 09:59:59.998000", 3), ("q", "2020-01-04 09:59:59.998000", "2020-01-04 09:59:59.998000", 2),
                   ("", "2020-03-01 00:00:00", "2020-03-01 00:00:00", 1)}
    with pytest.raises(PySparkException, match="without a date and time"):
        discussions.answer_bursts(spark.createDataFrame([answer(1, "q", "2020-01-01")], SCHEMA)).collect()
