"""Source distances and favoured terms against plain recomputation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linetally.llm import divergence


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(7)
    words = ["alpha", "Beta", "gamma,", "ÉTÉ", "été", "x1y", "KK", "the", "日本"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = []
    for k in range(240):
        lang = draw.choice(["en", "en", "de", None, ""])
        own = words[k % 3:] if lang == "en" else words[:12]
        rows.append((lang, draw.choice(["a", "a", "a", "b", "ä", None]), " ".join(draw.choices(own, k=draw.choice((0, 3, 40)))), "p", "q"))
    rows += [("fr", "a", "seul", "p", "q"), ("fr", "b", None, "p", "q"), ("en", "silent", "1 2 3", "p", "q"), ("en", "a", "the " * 5000, "p", "q")]
    rows += rows[:3]
    return spark.createDataFrame(rows, "lang string, source string, text string, term string, n string").repartition(4)


def _expected(rows, least: int, top: int) -> set[tuple]:
    counts, have = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")]
        counts[r.lang or "", r.source or ""].update(terms)
        have[r.lang or ""].update(set(terms))
    kept = {lang: [t for t, n in found.items() if n >= least] for lang, found in have.items()}
    for lang, _ in counts:
        kept.setdefault(lang, [])

    def shares(lang: str, found: Counter) -> dict[str, int]:
        total = sum(found[t] for t in kept[lang])
        return {t: 1 + 1_000_000_000 * (found[t] + 5) // (total + 5 * len(kept[lang])) for t in kept[lang]}

    rows = set()
    for (lang, source), found in counts.items():
        p = shares(lang, found)
        whole = shares(lang, sum((c for (own, _), c in counts.items() if own == lang), Counter()))
        pairs = []
        for (own, other), theirs in counts.items():
            if own == lang and other != source:
                q = shares(lang, theirs)
                pairs.append((-sum(abs(p[t] - q[t]) for t in p), other.encode(), other))
        terms = sorted((whole[t] - p[t], t.encode(), t) for t in p if found[t] and p[t] > whole[t])[:top]
        for part, items in (("pair", sorted(pairs)), ("term", terms)):
            rows |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return rows


@pytest.mark.parametrize(("least", "top", "block"), [(30, 50, 256), (5, 4, 3), (1000, 50, 256)])
def test_distances_and_terms(docs, least, top, block, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    found = divergence.source_divergence(docs, least_documents=least, top_terms=top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(docs.collect(), least, top)


def test_joint_prices_in_small_tiles(monkeypatch):
    monkeypatch.setattr(divergence, "TILE_COLUMNS", 5)
    draw = np.random.default_rng(3)
    counts = draw.integers(0, 6, (9, 40))
    shares = np.cumsum(draw.integers(1, 10**8, (9, 6)), 1)[np.arange(9)[:, None], counts]
    assert (divergence.joint_prices(counts, shares) == np.abs(shares[:, None] - shares[None]).sum(2)).all()


def test_shares_stay_exact_beyond_64_bits(spark):
    df = spark.createDataFrame([(4 * 10**13, 9 * 10**13, 10**6)], "n long, total long, terms long")
    assert df.select(divergence.share("n", "total")).first()[0] == 1 + 10**9 * (4 * 10**13 + 5) // (9 * 10**13 + 5 * 10**6)


def test_empty_table(docs):
    assert divergence.source_divergence(docs.where("false")).count() == 0
