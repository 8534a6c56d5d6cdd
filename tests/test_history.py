"""The post table: yearly merges, stopped merges and merged bases."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linetally.plans import history, posts
from linetally.sinks import posttable
from tests.helpers import write_tables


def _tables(spark, folder, rows):
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, ts string, line string")
    return write_tables(spark, str(folder), post_dump=df.select("file_name", "line_no", F.to_timestamp_ntz("ts").alias("ingested_at"), "line"))


ROWS = [
    ("a", 1, "2021-03-01 00:00:00", "1\t1,,D,0,one"), ("a", 2, "2021-12-31 23:59:59", "2\t1,,D,0,two"), ("a", 2, "2021-12-31 23:59:59", "2\t1,,D,0,two"),
    ("b", 1, "2022-01-01 00:00:00", "1\t1,,D,0,one edited"), ("b", 2, "2022-05-01 00:00:00", "1\t1,,D,0,one"), ("b", 3, "2022-05-01 00:00:00", "3\t2,1,D,0,x"),
    ("c", 1, "2024-02-01 00:00:00", "2\t1,,D,0,two,,"), ("c", 2, "2024-02-01 00:00:00", "3\t2,1,D,5,x"), ("c", 3, "2024-02-01 00:00:00", None)]


def test_yearly_loads_are_logged_and_can_be_merged_again(spark, tmp_path):
    out = str(tmp_path / "out")
    tables = _tables(spark, tmp_path / "t", ROWS)
    log = history.posts_yearly_merge(spark, tables, output=out)
    # Row 1 of 2022 was edited back within the year, and trailing commas are no change.
    assert [tuple(r) for r in log.collect()] == [(2021, 2, 0, 0, 2), (2022, 1, 0, 1, 3), (2024, 0, 1, 1, 3)]

    def table():
        parts = posttable.read_parts(spark, posttable.current_parts(spark, f"{out}/posts"))
        return sorted(tuple(r) for r in posts.latest_post_rows(parts).select("post_id", "n_comments", "body").collect())

    whole = table()
    assert whole == [("1", "0", "one"), ("2", "0", "two"), ("3", "5", "x")]
    again = history.posts_yearly_merge(spark, tables, output=out)
    assert {(r.n_new, r.n_changed, r.n_posts) for r in again.collect()} == {(0, 0, 3)} and table() == whole


def test_a_stopped_merge_leaves_the_table_whole(spark, tmp_path):
    out = str(tmp_path / "out")
    posts.posts_latest_version(spark, _tables(spark, tmp_path / "one", ROWS[:3]), output=out)
    # A folder that Spark hasn't marked as complete, as a stopped merge leaves it.
    os.makedirs(f"{out}/00000002-base")
    assert len(posttable.current_parts(spark, out)) == 1
    got = posts.posts_latest_version(spark, _tables(spark, tmp_path / "two", ROWS[3:]), output=out)
    assert {r.post_id: r.versions for r in got.collect()} == {"1": 2, "2": 2, "3": 2}
    assert [p.rsplit("/", 1)[1] for p in posttable.current_parts(spark, out)] == ["00000001-landing", "00000003-landing"]


def test_landings_are_merged_into_a_base_now_and_then(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(posttable, "MERGE_AFTER", 2)
    out = str(tmp_path / "out")
    for k, row in enumerate(r for r in ROWS if r[3]):
        got = posts.posts_latest_version(spark, _tables(spark, tmp_path / f"t{k}", [row]), output=out)
        assert len(posttable.current_parts(spark, out)) <= 2
    want = posts.posts_latest_version(spark, _tables(spark, tmp_path / "all", ROWS))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
