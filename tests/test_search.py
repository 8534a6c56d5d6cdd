"""The word index: weights, searches and what a search reads."""

from __future__ import annotations

import math

import pytest

from linetally.plans import search
from tests.helpers import landing_rows, write_tables


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("search")
    lines = ["1\t1,,2020-01-01,0,old text", "1\t1,,2020-01-01,0,Well-known bread; BREAD!", "2\t2,1,2020-01-02,0,wellknown\tsoup and bread",
             "3\t5,,2020-01-03,0,12 34 é", "4\t2,1,2020-01-04,0", *(f"{k}\t2,1,2020-01-05,0,soup {'spoon ' * (k % 3)}" for k in range(10, 40))]
    tables = write_tables(spark, str(folder / "t"), post_dump=landing_rows(spark, lines))
    path = str(folder / "index")
    search.post_search_index(spark, tables, output=path)
    return path


def test_weights(spark, index):
    got = {(r.word, r.post_id): (r.n, r.n_posts, r.weight) for r in search.read_search_index(spark, index).collect()}
    assert got["wellknown", "1"] == (1, 2, pytest.approx(math.log(34 / 2)))
    assert got["bread", "1"] == (2, 2, pytest.approx(2 * math.log(34 / 2)))
    assert got["soup", "2"] == (1, 31, pytest.approx(math.log(34 / 31)))
    assert not {"old", "text", ""} & {word for word, _ in got} and not {"3", "4"} & {post for _, post in got}


def test_search_ranks_posts_by_the_weights_of_its_words(spark, index):
    found = search.search_posts(spark, index, "Bread, well-known SOUP?").collect()
    assert [r.post_id for r in found[:2]] == ["1", "2"] and found[1].n_words == 3
    assert found[0].score == pytest.approx(3 * math.log(34 / 2))
    assert len(found) == 10 and [r.post_id for r in found[2:]] == sorted(r.post_id for r in found[2:])
    assert search.search_posts(spark, index, "?!").count() == 0 and search.search_posts(spark, index, "unheard").count() == 0


def test_one_word_reads_one_folder(spark, index):
    plan = search.read_search_index(spark, index, ["bread"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(word), EqualTo(word,bread)]" in plan


def test_words_are_counted_within_their_row(spark):
    rows = spark.createDataFrame([("1", ["a", "a", "b"]), ("2", [])], "post_id string, words array<string>")
    counts = search.word_counts(rows, "post_id", "words")
    assert sorted(map(tuple, counts.where("word is not null").collect())) == [("1", "a", 2), ("1", "b", 1)]
    assert sorted(r.post_id for r in counts.where("word is null").collect()) == ["1", "2"]
    # A hash table or a shuffle over all words would grow with the posts of a task.
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
