"""Pack documents into few token sequences by planning over a histogram of lengths.

Best fit needs to know how many documents have each length, not which ones. There are never more lengths than
tokens in a sequence, so the plan is made once, for counts, and is small however large the corpus is. Documents then take
the planned places by their rank among those of their length.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.rows import number_rows, read_documents
from linetally.plans.common import materialize
from linetally.session import ship_package

SEQUENCE_TOKENS = 4096
#: Closes every document.
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words and chunks whose ids a worker remembers at a time, and the most characters of each.
REMEMBERED, SHORT = 1 << 20, 64
#: Lower-case letters of Latin-1 beyond ASCII; there, normalisation does nothing but put text into lower case.
LATIN = "".join(chr(code) for code in range(0xDF, 0x100) if code != 0xF7)
#: Texts of ASCII and Latin-1 letters only, and the words that the vocabulary cuts them into.
PLAIN = re.compile(rf"[\t-\r -~{LATIN}\u00C0-\u00D6\u00D8-\u00DE]*")
PLAIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LATIN}]+|[0-9]|[^\t-\r a-z0-9{LATIN}]+")
#: Rows go back to Spark once they hold about this many tokens.
FLUSH_TOKENS = 2_000_000


class TextIds(dict):
    """Token ids of texts by a ``tokenizers`` file, as little-endian 32-bit numbers; remembers those of words.

    The vocabulary drops white space and works on each word alone, so a text's ids are those of its words in turn. In plain
    texts a pattern finds the words, and only new ones go to the model. Any other text is left to the tokenizer.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        # The model's alphabet has ASCII characters as they are, and others byte by byte.
        self._alphabet = str.maketrans({c: self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in LATIN})

    def __missing__(self, word: str) -> bytes:
        """Ids of a chunk without white space: those of its words, if it has several."""
        words = PLAIN_WORDS.findall(word)
        if len(words) > 1:
            ids = b"".join(map(self.__getitem__, words))
        else:
            tokens = self._tokenizer.model.tokenize(word if word.isascii() else word.translate(self._alphabet))
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if PLAIN.fullmatch(text) and "<|" not in text:  # which begins the special tokens
            return b"".join(map(self.__getitem__, text.lower().split()))
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


_known: dict[str, TextIds] = {}


def text_ids(tokenizer_path: str | None = None) -> TextIds:
    """Ids by a ``tokenizers`` file; by default that of ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    if path not in _known:
        _known[path] = TextIds(path)
    return _known[path]


def _cut(size: int, tokenizer_path: str | None, with_ids: bool):
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = text_ids(tokenizer_path).of_text
        owners, rows, ids = [], [], []

        def flush(keys: pa.Array) -> pa.RecordBatch:
            numbers = np.array(rows, np.int64).reshape(-1, 4)
            columns = {"__id": keys.take(pa.array(owners, pa.int64()))} | {
                name: pa.array(np.ascontiguousarray(numbers[:, k])) for k, name in enumerate(("piece", "start", "length", "ids_crc32"))}
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(numbers[:, 2])]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            owners.clear(), rows.clear(), ids.clear()
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            held = 0
            for place, text in enumerate(batch.column("__text")):
                tokens = ids_of(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(tokens), 4 * size)):
                    own = tokens[start:start + 4 * size]
                    owners.append(place)
                    rows.append((piece, start // 4, len(own) // 4, zlib.crc32(own)))
                    if with_ids:
                        ids.append(own)
                held += len(tokens) // 4
                if held >= FLUSH_TOKENS:
                    held = 0
                    yield flush(batch.column("__id"))
            if rows:
                yield flush(batch.column("__id"))
    return run


def plan_places(counts: dict[int, int], size: int) -> np.ndarray:
    """Best fit, longest first, for ``counts`` pieces of each length into sequences of ``size`` tokens.

    Rows of ``(length, rank, pieces, sequence, each, offset)``: from ``rank`` on, that many pieces of the length go to the
    sequences from ``sequence`` on, ``each`` to every one, beginning at ``offset``. Sequences with the same room are planned
    together. A run of them has less than half its room left after a length has gone in, or it takes the last pieces of
    that length; so there are at most about ``36 * size`` rows, for any number of pieces.
    """
    rooms: list[int] = []  # in order, each with the runs of sequences that have it left
    runs: dict[int, list[tuple[int, int]]] = {}
    rows, opened = [], 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in runs:
                insort(rooms, room)
                runs[room] = []
            runs[room].append((first, many))

    def fill(length: int, left: int, room: int, first: int, many: int) -> int:
        """Put up to ``left`` pieces into ``many`` like sequences; the number still left."""
        each = room // length
        full = min(many, left // each)
        if full:
            rows.append((length, counts[length] - left, full * each, first, each, size - room))
            leave(room - each * length, first, full)
            left -= full * each
        if full < many:  # the last pieces don't fill the next sequence
            if left:
                rows.append((length, counts[length] - left, left, first + full, left, size - room))
            leave(room - left * length, first + full, 1)
            leave(room, first + full + 1, many - full - 1)
            left = 0
        return left

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and (at := bisect_left(rooms, length)) < len(rooms):
            room = rooms[at]
            first, many = runs[room].pop()
            if not runs[room]:
                del runs[room], rooms[at]
            left = fill(length, left, room, first, many)
        if left:
            new = -(-left // (size // length))
            fill(length, left, size, opened, new)
            opened += new
    return np.array(rows, np.int64).reshape(-1, 6)


def pack_best_fit(df: DataFrame, text: str = "text", key: str = "doc_id", size: int = SEQUENCE_TOKENS,
                  tokenizer_path: str | None = None, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document, with its place in as few sequences of at most ``size`` tokens as best fit needs.

    Columns: key, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``, ``ids_crc32`` (of little-endian
    32-bit ids), ``sequence_id``, ``offset`` in the sequence and, unless switched off, ``ids``. Only documents of more than
    ``size`` tokens are cut. A NULL or empty text is just the closing id; repeated rows are packed each on their own. Only
    key and text are read, and an empty table gives no rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    key_type = df.schema[key].dataType.simpleString()
    schema = f"__id {key_type}, piece long, start long, length long, ids_crc32 long{', ids array<int>' if with_ids else ''}"
    # Saved, so that the sample for the key ranges doesn't take all texts through the tokenizer a second time.
    pieces = materialize(spark, df.select(F.col(key).alias("__id"), F.col(text).alias("__text")).mapInArrow(
        _cut(size, tokenizer_path, with_ids), schema))
    # Very common lengths are spread over several key ranges by the checksum and the key.
    ranked = number_rows(pieces, ["length", "ids_crc32", "__id", "start"], "__rank")
    # At most one row for each length comes to the Spark driver.
    counts = {r["length"]: r["count"] for r in sorted(ranked.groupBy("length").count().collect())}
    before = dict(zip(counts, np.cumsum([0, *counts.values()]).tolist(), strict=False))
    plan = plan_places(counts, size)
    plan[:, 1] += np.array([before[length] for length in plan[:, 0].tolist()], np.int64)
    shared = spark.sparkContext.broadcast(plan[np.argsort(plan[:, 1])])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, _, sequence, each, offset = shared.value.T
        for batch in batches:
            own = batch.column("__rank").to_numpy()
            run = np.searchsorted(rank, own, "right") - 1
            nth = own - rank[run]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "__rank"}
            columns["sequence_id"] = pa.array(sequence[run] + nth // each[run])
            columns["offset"] = pa.array(offset[run] + nth % each[run] * length[run])
            yield pa.RecordBatch.from_pydict(columns)

    found = ranked.mapInArrow(placed, f"{schema}, sequence_id long, offset long")
    return found.select(F.col("__id").alias(key), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
                        "sequence_id", "offset", *(["ids"] if with_ids else []))


def pack_documents_tightly(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences of 4096 tokens as best fit needs; pieces are shown by the checksum of their ids."""
    return pack_best_fit(read_documents(spark, folder), with_ids=False)
