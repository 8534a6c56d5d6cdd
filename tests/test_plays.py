"""Dialogue within and across stretches of a scene, and plays compared in blocks."""

from __future__ import annotations

import pytest

from linetally.operators import speakers, style
from tests.helpers import landing_rows

SCENE = ["before anyone", "ANN.", "hello", "BOB.", "[Exit]", "BOB.", "still me", "CAT.\nsaid in one cell\nANN.", "x", "", "BOB.", None, "ANN."]


@pytest.mark.parametrize("stretch", [1, 3, 100])
def test_dialogue_does_not_depend_on_stretches(spark, stretch):
    cells = landing_rows(spark, SCENE, "play/one").union(landing_rows(spark, ["ANN.", "DAN.", "ANN."], "play/two"))
    cells = cells.union(landing_rows(spark, ["BOB.", "alone"], "play/three")).union(landing_rows(spark, ["BOB.", "ANN."], "other"))
    got = {tuple(r) for r in speakers.dialogue_network(cells.union(cells), stretch).collect()}
    assert got == {("play", "ANN", "BOB", 1, 3), ("play", "ANN", "CAT", 1, 1), ("play", "BOB", "CAT", 1, 1), ("play", "ANN", "DAN", 1, 2), ("other", "ANN", "BOB", 1, 1)}


def test_closest_texts_do_not_depend_on_blocks(spark):
    rows = [(f"t{k:02d}", word, 1 + (k * 7 + j * j) % 5) for k in range(12) for j, word in enumerate("abcdef") if (k + j) % 4]
    counts = spark.createDataFrame([*rows, *[("twin", w, n) for t, w, n in rows if t == "t03"]], "name string, word string, n bigint")
    whole, blocks = ({r.name: (r.closest, round(r.distance, 9)) for r in style.closest_by_style(counts, 4, block).collect()} for block in (100, 2))
    assert len(whole) == 13 and whole == blocks
    assert whole["twin"] == ("t03", 0.0) and whole["t03"] == ("twin", 0.0)


def test_a_single_text_and_none_have_no_closest(spark):
    one = spark.createDataFrame([("a", "x", 2)], "name string, word string, n bigint")
    assert [tuple(r) for r in style.closest_by_style(one).collect()] == [("a", None, None)]
    assert style.closest_by_style(one.limit(0)).collect() == []
