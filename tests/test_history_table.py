"""The history of posts: late landings, repeated loads, and the site at a moment."""

from __future__ import annotations

import os

import pytest

from linetally.plans import history, posts
from linetally.sinks import historytable
from tests.helpers import assert_same
from tests.test_history import ROWS, _tables


def _state(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("merge_after", [2, 20])
def test_any_order_of_landings_gives_the_same_history(spark, tmp_path, monkeypatch, merge_after):
    monkeypatch.setattr(historytable, "MERGE_AFTER", merge_after)
    want = _state(history.post_history(spark, _tables(spark, tmp_path / "all", ROWS)))
    # Post 1: one, then edited; the edit back landed last. Trailing commas of post 2 are no change.
    assert [(r[0], r[1], r[6]) for r in want] == [("1", 1, "one"), ("1", 2, "one edited"), ("1", 3, "one"), ("2", 1, "two"), ("3", 1, "x"), ("3", 2, "x")]
    out = str(tmp_path / "out")
    for k, part in enumerate((ROWS[4:6], ROWS[:3], ROWS[6:], ROWS[3:4])):
        got = history.post_history(spark, _tables(spark, tmp_path / f"t{k}", part), output=out)
    assert _state(got) == want
    folders = sorted(os.listdir(out))
    assert _state(history.post_history(spark, str(tmp_path / "all"), output=out)) == want
    assert sorted(os.listdir(out)) == folders  # nothing was written


def test_last_versions_are_the_current_posts(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    fields = ("post_id", "post_type", "parent_id", "created", "n_comments", "body")
    current = history.post_history(spark, tables).where("valid_to is null").select(*fields)
    assert _state(current) == _state(posts.posts_latest_version(spark, tables).select(*fields))


def test_the_site_can_be_rebuilt_as_it_stood(spark, tmp_path):
    out = str(tmp_path / "out")
    history.post_history(spark, _tables(spark, tmp_path / "t", ROWS), output=out)

    def bodies(moment):
        return {r.post_id: r.body for r in history.posts_as_of(spark, out, moment).collect()}

    assert bodies("2021-02-28 00:00:00") == {}
    assert bodies("2021-12-31 23:59:59") == {"1": "one", "2": "two"}
    assert bodies("2022-04-30 00:00:00") == {"1": "one edited", "2": "two"}
    assert bodies("2022-05-01 00:00:00") == {"1": "one", "2": "two", "3": "x"}


def test_of_rows_landed_together_the_last_counts(spark, tmp_path):
    rows = [("a", 2, "2021-01-01 00:00:00", "1\t1,,D,0,b"), ("a", 10, "2021-01-01 00:00:00", "1\t1,,D,0,c"), ("b", 1, "2021-01-02 00:00:00", "1\t1,,D,0,c")]
    tables = _tables(spark, tmp_path / "t", rows)
    got = history.post_history(spark, tables)
    assert [(r.version, r.body, r.valid_to) for r in got.collect()] == [(1, "c", None)]
    assert_same(got, duck_posts(tables), history.POST_HISTORY_SQL)


def duck_posts(tables):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW post_dump AS SELECT * FROM read_parquet('{tables}/post_dump.parquet/*.parquet')")
    return con
