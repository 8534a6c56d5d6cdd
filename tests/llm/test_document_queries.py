"""The queries over a ``documents`` table, column by column, against plain recomputation; and the pipeline.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from linetally.llm import mixing, neardup, quality, secrets, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts() -> list[str | None]:
    draw = random.Random(11)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.choice((5, 70, 120)))) for _ in range(40)]
    texts += ["a b c " * 40, "one #two* $three%\n&four|\nfive <six>\n", "x\ny\nx\n \nx", "é" * 300, None, None, "", " \t\n"]
    texts += [
        "password: hunter22222 and PASSWD='abcdefgh' secret=short token = 12345678", "\U0001F600 api_key=AAAABBBB apikey: \"zzzzzzzz\"",
        "AKIA" + "A1" * 8 + " AKIA123 AKIA" + "Z" * 11, "f0" * 16 + " " + "ab" * 15 + " token:" + "0123456789abcdef" * 3, "Secret\t=\tabcdefgh  Secret=abcdefgh"]
    return [*texts, *texts[:6]]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(k, text, "en", ("a", "b", None, "ä")[k % 4], 0) for k, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_shards(spark, folder, rows):
    got = sharding.shard_documents(spark, folder).collect()
    data = {k: (text or "").encode() for k, text, *_ in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {k: (len(d) + 16, zlib.crc32(d)) for k, d in data.items()}
    slots = defaultdict(list)
    for r in got:
        assert r.law == "rows" and r.grown_shard is None and 0 <= r.shard < 40
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(got) == len(rows)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix(spark, folder, rows):
    sizes = {k: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for k, text, *_ in rows}
    of_source = Counter()
    for k, _, _, source, _ in rows:
        of_source[source] += sizes[k]
    # By code point, no source last; what passes twice a source's words is shared again by weight.
    sources = sorted(of_source, key=lambda s: (s is None, (s or "").encode()))
    weights, left = dict(zip(sources, (5, 2, 1, 5), strict=True)), 1.5 * sum(sizes.values())
    targets, free = {}, set(sources)
    while free:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 2 * of_source[s]}
        if not over:
            targets |= share
            break
        for s in over:
            targets[s] = 2.0 * of_source[s]
            left -= targets[s]
        free -= over
    got = mixing.mix_documents(spark, folder).collect()
    taken = Counter()
    source_of = {k: source for k, _, _, source, _ in rows}
    for r in got:
        source = source_of[r.doc_id]
        assert (r.size, r.source_size) == (sizes[r.doc_id], of_source[source]) and r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sources) and len(got) == len(rows)
    assert sorted(map(tuple, mixing.mix_documents(spark, folder).select("doc_id", "taken").collect())) == sorted((r.doc_id, r.taken) for r in got)


def test_quality(spark, folder, rows):
    got = {r.doc_id: r for r in quality.judge_documents(spark, folder).collect()}
    assert len(got) == len(rows)
    for k, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + j for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = got[k]
        assert (r.n_words, r.n_symbols, r.n_repeat_words, r.base_failed) == (
            len(words), len(re.findall(r"[#*$%&|<>]", text or "")), len(repeated), failed)
        assert isinstance(r.kept, bool) and not (failed and r.kept)
    assert any(r.kept for r in got.values())


def test_secrets(spark, folder, rows):
    kinds = (
        ("assign", r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
                   r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32))
    got = {r.doc_id: r for r in secrets.scan_document_secrets(spark, folder).collect()}
    assert len(got) == len(rows)
    for k, text, *_ in rows:
        spans = sorted((m.start(), place, m.end()) for place, (_, pattern, group, least) in enumerate(kinds)
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        listed = ",".join(f"{kinds[kind][0]}:{start}:{end}" for start, kind, end in spans)
        counts = Counter(kind for _, kind, _ in spans)
        r = got[k]
        assert (r.n_assign, r.n_access, r.n_hex) == (counts[0], counts[1], counts[2])
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and set(listed.split(",")) - {""} <= set(r.spans.split(","))


def test_near_duplicates_without_an_id_are_kept_or_not(spark, tmp_path):
    text = " ".join(f"w{k}" for k in range(30))
    docs = [(None, "alone here", "en", "a", 0), (1, text, "en", "a", 0), (None, text, "en", "a", 0)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = neardup.near_duplicate_documents(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [("1", "1", True), ("None", "1", False), ("None", "None", True)]


def test_pipeline_keeps_one_of_equal_and_good_texts(spark, tmp_path):
    draw = random.Random(6)
    good = [" ".join(draw.choices([f"word{k}" for k in range(500)], k=200)) for _ in range(12)]
    texts = [*good, *good[:4], f"{good[5]} more", "short", None, "", "same " * 300]
    docs = spark.createDataFrame([(k, t, "en", "ab"[k % 2], 0, "x", 1) for k, t in enumerate(texts)], SCHEMA + ", start string, length int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    saved = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        saved = stage(spark, saved, str(tmp_path))
        assert saved.columns == docs.columns, name
    assert len({r.text.removesuffix(" more") for r in saved.collect()}) == saved.count() == len(good)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
