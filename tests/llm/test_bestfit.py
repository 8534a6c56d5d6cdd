"""Best-fit packing against a round trip through the tokenizer and best fit over single pieces."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from linetally.llm import bestfit

# Made up for the test: white space of all kinds, marks that join letters, special tokens and a long run of letters.
TEXTS = [None, "", " \n\t", "one", "Two words, three", "éa ́x y\x1cz\x85q", "ΣΑΣ ΟΔΟΣ", "a<|endoftext|>b <|startoftext|>", "I'm don't 1234",
         "x" * 3000, "ÀÉÎõß÷×ÿ, d'Été's ''s--'ll 'LL Œuvre, naïve's µm", "\x01ctrl\x7f <| a|> ~!@#", "e\u0301té =\u0338", "word " * 700, "İstanbul K", "日本語 テキスト", "🙂🙂 ok"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    texts = TEXTS + [" ".join(draw.choices(["lorem", "Ipsum", "dolor,", "sit"], k=draw.choice((1, 5, 30, 90)))) for _ in range(150)]
    rows = [(k, t, "x", 7) for k, t in enumerate(texts)] + [(3, "one", "y", 8), (3, "one", "y", 8), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, sequence_id int").repartition(3)


def test_pieces_give_the_ids_of_the_tokenizer(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    size = 128
    pieces = bestfit.pack_best_fit(docs, size=size).collect()
    found, filled = defaultdict(list), Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id] and p.length == len(p.ids) and p.start == p.piece * size
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4"))
        filled[p.sequence_id] += p.length
        found[p.doc_id].append((p.piece, p.ids))
    assert max(filled.values()) <= size
    want = defaultdict(list)
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, bestfit.END_ID]
        want[r.doc_id] += [(k, ids[start:start + size]) for k, start in enumerate(range(0, len(ids), size))]
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}


def _best_fit(counts: dict[int, int], size: int) -> list[int]:
    """Room left in every sequence after best fit, one piece at a time."""
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                rooms.append(size - length)
            else:
                rooms.remove(room)
                rooms.append(room - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(12))
def test_plan_equals_best_fit_piece_by_piece(seed):
    draw = random.Random(seed)
    size = draw.choice((1, 7, 32, 100))
    counts = {n: draw.choice((1, 2, 17, 60)) for n in draw.sample(range(1, size + 1), k=draw.randint(1, min(size, 25)))}
    plan = bestfit.plan_places(counts, size)
    spans, ranks = defaultdict(list), defaultdict(list)
    for length, rank, pieces, sequence, each, offset in plan.tolist():
        ranks[length] += range(rank, rank + pieces)
        for k in range(pieces):
            spans[sequence + k // each].append((offset + k % each * length, length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
    rooms = []
    for own in spans.values():
        end = 0
        for start, length in sorted(own):
            assert start == end
            end += length
        rooms.append(size - end)
    assert sorted(rooms) == _best_fit(counts, size)


def test_plan_stays_small_for_any_number_of_pieces():
    draw = random.Random(1)
    few = bestfit.plan_places({n: draw.randint(1, 50) for n in range(1, 513)}, 512)
    many = bestfit.plan_places({n: draw.randint(1, 10**9) for n in range(1, 513)}, 512)
    assert max(len(few), len(many)) <= 36 * 512


def test_empty_table(docs):
    assert bestfit.pack_best_fit(docs.where("false")).count() == 0
