"""Monthly vocabulary summaries against exact counts."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

from linetally.plans import vocabulary
from tests.helpers import landing_rows, write_tables


def _word(k: int) -> str:
    return "".join(chr(97 + k // 26**i % 26) for i in range(4))


def test_spans_are_estimated_from_summaries_of_several_landings(spark, tmp_path):
    draw, words, lines = random.Random(4), {}, []
    for month, n in (("2020-01", 3000), ("2020-02", 40), ("2020-04", 6000)):
        for k in range(30):
            own = [_word(draw.randrange(n)) for _ in range(n // 10)]
            words.setdefault(month, set()).update(own)
            lines.append(f"{month}{k}\t2,1,{month}-05,0,{' '.join(own).title()}!")
    lines.append("9\t1,,2020-03-01,0,12 34")
    out, halves = str(tmp_path / "out"), (lines[::2], lines[1::2], lines[::2])
    for k, half in enumerate(halves):  # the last landing comes twice
        tables = write_tables(spark, str(tmp_path / f"t{k}"), post_dump=landing_rows(spark, half))
        got = {r.month: (r.est_words, r.est_words_to_date) for r in vocabulary.distinct_words_by_period(spark, tables, output=out).collect()}
    so_far = set()
    for month in sorted(got):
        own = words.get(month, set())
        so_far |= own
        assert got[month] == (pytest.approx(len(own), rel=0.05), pytest.approx(len(so_far), rel=0.05))
    assert sorted(got) == ["2020-01", "2020-02", "2020-03", "2020-04"] and got["2020-03"][0] == 0 and len(set(got["2020-01"])) == 1
    both = words["2020-02"] | words["2020-04"]
    assert vocabulary.distinct_words_in_span(spark, out, "2020-02", "2020-04") == pytest.approx(len(both), rel=0.05)
    assert vocabulary.distinct_words_in_span(spark, out, "2021-01", "2021-02") == 0


def test_short_created_text_fails(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "t"), post_dump=landing_rows(spark, ["1\t1,,2020,0,x"]))
    with pytest.raises(PySparkException, match="too short for a month"):
        vocabulary.distinct_words_by_period(spark, tables)
