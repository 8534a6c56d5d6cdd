"""Document operators against plain recomputation, on small tables with odd rows.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linetally.llm import exactdup, mixing, neardup, packing, quality, repeats, secrets, sharding, toxicity
from linetally.llm.components import connected_components
from linetally.llm.rows import word_count
from linetally.llm.textarrays import slices

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, failed string, n string"
WORDS = [f"w{k}" for k in range(400)]


def _texts(seed: int = 3) -> list[str | None]:
    """Random texts with copies, near copies, shared passages, and empty, short, NULL and very long ones."""
    draw = random.Random(seed)
    base = [" ".join(draw.choices(WORDS, k=draw.choice((3, 60, 150)))) for _ in range(30)]
    near = [re.sub(r"w7\d?\b", "Other", t) for t in base[:12]]
    passage = " ".join(draw.choices(WORDS, k=70))
    shared = [f"{a} {passage}\n{b}" for a, b in zip(base[12:18], base[18:24], strict=True)]
    return [*base, *base[:5], *near, *shared, None, None, "", " \n\t", "é", "Émile É", "ab" * 40_000, "same " * 900]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", ("a", "b", None, "ä")[k % 4], 0, "x", "y", "z") for k, t in enumerate(_texts())]
    rows += [rows[3], rows[3], (None, "no id " * 30, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _rows(docs) -> list[tuple]:
    return [(r.doc_id, r.text, r.source) for r in docs.collect()]


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (
            sharding.shuffle_into_shards(none, ["doc_id"], 4), packing.pack_sequences(none), neardup.near_duplicates(none),
            mixing.mix_sources(none, word_count(F.col("text"))), quality.quality_ledger(none), exactdup.exact_duplicates(none),
            secrets.find_secrets(none), toxicity.score_toxicity(none, labels), repeats.repeated_passages(none)):
        assert found.count() == 0


def test_shards_are_even_gapless_and_reproducible(docs):
    def deal(df):
        return sorted((str(r.doc_id), str(r.text), r.shard, r.slot) for r in sharding.shuffle_into_shards(df, ["doc_id", "text"], 7).collect())
    got = deal(docs)
    slots = defaultdict(list)
    for *_, shard, slot in got:
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert deal(docs.repartition(5)) == got


@pytest.mark.parametrize("n", [1, 2, 3, 7, 50, 1000])
def test_feistel_walk_permutes(spark, n):
    got = [r[0] for r in spark.range(n).select(sharding.permuted(spark, F.col("id"), n)).collect()]
    assert sorted(got) == list(range(n))


def test_mix_meets_targets(docs):
    got = mixing.mix_sources(docs, word_count(F.col("text"))).collect()
    assert len(got) == docs.count()
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    mixed = mixing.mixed_rows(docs, word_count(F.col("text")))
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_quality_measures(docs):
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in quality.quality_ledger(docs).collect())
    want = Counter()
    for key, text, _ in _rows(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        want[key, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)] += 1
    assert got == want
    assert quality.keep_good(docs).columns == docs.columns
    rules = {r.rule: r.failed for r in quality.ablation(quality.quality_ledger(docs)).collect()}
    assert rules["few_words"] == sum(n for (_, words, *_), n in want.items() if words < 50)


@pytest.mark.parametrize("id_bits", [64, 2])
def test_exact_duplicates(docs, id_bits):
    groups = defaultdict(list)
    for key, text, _ in _rows(docs):
        groups[text or ""].append(key)
    got = exactdup.exact_duplicates(docs, id_bits=id_bits).collect()
    want = Counter((k, max(keys, key=lambda x: -1 if x is None else x), len(keys), hashlib.sha256(text.encode()).hexdigest())
                   for text, keys in groups.items() for k in keys)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert exactdup.drop_exact_duplicates(docs).count() == len(groups)


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 8), (8, 7), (5, 5), (3, 1), *((100 + k, 101 + k) for k in range(40))]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7), (9, 7), *((100 + k, 100) for k in range(41))}


def test_shared_counts():
    draw = np.random.default_rng(2)
    a, b = ([np.unique(np.concatenate([draw.integers(0, 30, 20), draw.integers(0, 5000, 40)])).astype(np.uint64) for _ in range(n)] for n in (70, 90))
    assert (neardup.shared_counts(a, b) == [[len(np.intersect1d(x, y)) for y in b] for x in a]).all()


@pytest.mark.parametrize(("words", "small"), [(2, 50), (5, 50), (2, 1)])
def test_near_duplicates(docs, words, small, monkeypatch):
    monkeypatch.setattr(neardup, "SMALL_BUCKET", small)
    monkeypatch.setattr(neardup, "BLOCK_ROWS", 3)
    sets = []
    for key, text, _ in _rows(docs):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((key, {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()))
    root = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        a, b = sets[i][1], sets[j][1]
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            root = [root[i] if r == root[j] else r for r in root]
    least = {r: min((sets[i][0] for i in range(len(sets)) if root[i] == r and sets[i][0] is not None), default=None) for r in set(root)}
    got = neardup.near_duplicates(docs, words=words).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter(
        (key, len(s), least[r]) for (key, s), r in zip(sets, root, strict=True))
    assert neardup.drop_near_duplicates(docs, words=words).count() == len(set(root))


def test_hilbert_neighbours_touch():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    walk = points[np.argsort(packing.hilbert_keys(points, 3))]
    assert len(set(packing.hilbert_keys(points, 3))) == 512
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_sequences(docs.dropDuplicates(["doc_id"]), size=64).collect()
    filled, found = defaultdict(int), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id] and len(p.ids) == p.length
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4"))
        filled[p.sequence_id] += p.length
        found[p.doc_id].append((p.start, p.ids))
    assert max(filled.values()) == 64
    texts = {key: text for key, text, _ in _rows(docs)}
    assert {k: [i for _, ids in sorted(v) for i in ids] for k, v in found.items()} == {
        k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}


@pytest.mark.parametrize("space", [" ", "\n", "\u3000"])
def test_encoder_takes_very_long_whitespace(space):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    text = f"one{space * 1_200_000}two"
    want = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert packing.encoder()(text) == want


@pytest.mark.parametrize("text", [
    "<|endoftext|>", "a <|endoftext|> b", "a  \n<|endoftext|><|endoftext|>\n  b", "<|endoftext|", "<|<|endoftext|>|>", "é<|ENDOFTEXT|>",
    "x<|endoftext|>" + " " * 150_000 + "<|endoftext|>y"])
def test_encoder_keeps_special_tokens(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packing.encoder()(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_secrets(spark):
    key = "0123456789abcdef" * 2
    rows = [(1, f"é token = '{key}' and secret=token: abcdefghij", "a"), (2, f"API_KEY:{key} AKIA1234567890AB", "b"),
            (3, None, None), (3, None, None), (4, "password = short", "a"), (5, "ghp_" + "a1" * 15, "a")]
    got = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[1].spans == f"assign:2:{12 + len(key)},hex:11:{11 + len(key)}".replace(f":{12 + len(key)},", f":{11 + len(key)},")
    assert (got[2].n_assign, got[2].n_access, got[2].n_hex, got[2].n_copied) == (1, 1, 1, 2)
    assert got[3].spans == got[4].spans == "" and got[5].spans == "host:0:34"


def test_secrets_in_copied_texts_and_escaped_keys(spark):
    # Made-up credentials.
    token, example, body = "ghp_" + "b2" * 15, "ghp_" + "c3" * 15, "MIIE" + "Ab1+" * 12
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = [(1, f"x {token}", "a"), (2, f"x {token}", "b"), (3, f"see {example}", "a"), (4, f"as in {example}", "b"),
             (5, f"{begin}\\n{body}\\n{body}\\n{end}", "a"),
             (6, f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{body}\n{end}", "a")]
    got = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()}
    assert got[1].spans == got[1].live_spans == got[2].live_spans == "host:2:36"
    assert (got[3].spans, got[3].live_spans, got[4].spans, got[4].live_spans) == ("host:4:38", "", "host:6:40", "")
    for k in (5, 6):
        assert f"pem:0:{texts[k - 1][1].index(end)}" in got[k].live_spans.split(",")


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(5)
    rows = []
    for k in range(600):
        words = draw.choices(WORDS, k=60)
        toxic = k % 4 == 0
        rows.append((k, " ".join([*words, *(draw.choices(["meanword", "badword"], k=4) if toxic else [])]), int(toxic)))
    docs = spark.createDataFrame([*rows, (601, None, 0), (602, "", 0)], "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).collect()
    truth = {k: t for k, _, t in rows} | {601: 0, 602: 0}
    held = [r for r in got if r.held_out]
    assert held and sum(r.predicted == truth[r.doc_id] for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize("hot_rows", [20_000, 4, 1])
def test_repeated_passages(docs, hot_rows, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_ROWS", hot_rows)
    length, rows = 200, [(k, (t or "").encode()) for k, t, _ in _rows(docs)]
    seen = Counter(b[i:i + length] for _, b in rows for i in range(len(b) - length + 1))
    want = Counter()
    for key, b in rows:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        left = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        want[key, len(b), sum(gone), hashlib.sha256(left).hexdigest()] += 1
    got = repeats.repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in got) == want


def test_each_string_is_compared_once():
    draw = random.Random(7)
    texts = [" ".join(draw.choices(WORDS, k=k)) for k in (900, 3, 60, 400)] + ["ab" * 500, None, "x" * 199, "é" * 100]
    strings = Counter()
    for part in slices(pa.array(texts), 1 << 20):
        of, at, before, after, _, _ = repeats.anchors(part, 200)
        for k, start, end in zip(of.tolist(), (at - before).tolist(), (at + after).tolist(), strict=True):
            strings.update((k, i) for i in range(start, end - 199))
    assert strings == Counter((k, i) for k, t in enumerate(texts) for i in range(len((t or "").encode()) - 199))


@pytest.mark.parametrize("hot_rows", [20_000, 10])
def test_passage_with_different_surroundings(spark, hot_rows, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_ROWS", hot_rows)
    draw = random.Random(8)
    passage = "#" + " ".join(draw.choices(WORDS, k=60)) + "#"
    rows = [(k, f"{k:03}{chr(192 + k)}{passage}{chr(192 + k)}" + " ".join(draw.choices(WORDS, k=50))) for k in range(60)]
    got = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 60
    # Second bytes of the letters before it differ, and so do all bytes of those after it but the first.
    assert {(r.n_spans, r.n_removed, r.spans[0].start) for r in got} == {(1, len(passage) + 1, 5)}
