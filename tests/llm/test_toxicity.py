"""Word evidence of the two toxicity models against plain recomputation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from linetally.llm import toxicity


def _evidence(texts):
    """Different evidence values by how many texts have the word, from dictionaries."""
    counts = {c: Counter() for c in (1, 0, -1)}
    for text, kind in texts:
        counts[kind].update({w.rstrip(".,") for w in (text or "").lower().split()})
    stem = {w: w.encode()[:6] for w in counts[-1]}
    shared = Counter()
    for w, n in counts[-1].items():
        shared[stem[w]] += n

    def likelihood(kind, word):
        stems, forms = Counter(), Counter()
        for w, n in counts[kind].items():
            stems[stem[w]] += n
            forms[stem[w]] += 1
        total, s = sum(stems.values()), stem[word]
        of_stem = (max(stems[s] - 1, 0) + len(stems) * shared[s] / sum(shared.values())) / total
        rest = counts[-1][word] / shared[s]
        return of_stem * ((max(counts[kind][word] - 0.75, 0) + 0.75 * forms[s] * rest) / stems[s] if stems[s] else rest)

    return sorted((counts[-1][w], round(math.log(0.997 + 0.003 * likelihood(1, w) / likelihood(0, w)) / 0.003, 6)) for w in counts[-1])


def test_evidence_equals_plain_recomputation(spark):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("plain", "common", "spiteful", "é") for b in ("", "s", "ness", "ly.", "ED")]
    labelled = [(" ".join(draw.choices(words, k=12)), k % 3 == 0) for k in range(30)]
    texts = [(t, int(toxic)) for t, toxic in labelled] + [(t, -1) for t, _ in labelled] + [("never labelled plainer", -1), (None, -1), ("", -1)]
    got = toxicity.word_evidence(spark.createDataFrame(texts, "__text string, __class int").repartition(3)).collect()
    want = _evidence(texts)
    assert sorted((r.n_all, round(r.evidence, 6)) for r in got) == [(n, pytest.approx(e, abs=2e-6)) for n, e in want]


@pytest.mark.parametrize("frequent", [1 << 20, 8, 0])
def test_a_mild_word_counts_in_the_end_and_odd_rows_have_scores(spark, frequent, monkeypatch):
    monkeypatch.setattr(toxicity, "FREQUENT", frequent)
    # Made-up texts: no word of the toxic ones is unknown to ordinary texts, they are only more frequent there.
    draw = random.Random(8)
    ordinary = [f"word{k}" for k in range(60)]
    rows = []
    for k in range(900):
        toxic = k % 3 == 0
        mild = draw.choices(["sour", "grim", "petty", "vain"], k=9 if toxic else draw.choice((0, 0, 1)))
        rows.append((k, " ".join(draw.sample(ordinary, 25) + mild), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0), (None, "word1", None), (3, "word2", 1)], "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).collect()
    assert len(got) == docs.count()
    truth = {k: t for k, _, t in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth and r.doc_id != 3]
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.95 * len(held)
    lowest = min(r.score for r in got)
    assert all(r.score == lowest for r in got if r.doc_id in (900, 901))
