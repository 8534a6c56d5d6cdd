"""Pack documents into token sequences along a space-filling curve.

Every document is a vector: each of its words adds a pseudo-random direction given by the word's
hash. The few coordinates are quantised and turned into a Hilbert key, which keeps neighbours on the curve
close in content. Documents are range-sorted by that key, tokenised where they land, and laid
end to end into sequences, so a sequence holds related texts and padding only arises at the end of a
range.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linetally.llm.rows import read_documents
from linetally.llm.textarrays import LOWER_BYTE_VALUES, mix, prefix_hashes, slices, span_hashes
from linetally.session import ship_package

SEQUENCE_TOKENS = 1024
#: Closes every document.
END_ID = 0
DIMENSIONS, BITS = 3, 16
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Split pattern that belongs to the rank file.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: ``tiktoken`` fails on runs of about a million whitespace characters; texts with runs from this length on go to ``tokenizers``.
LONG_RUN = 100_000
_LONG_RUN = re.compile(rf"(?<!\s)\s{{{LONG_RUN}}}")
#: Rows go back to Spark once they hold about this many tokens.
FLUSH_TOKENS = 2_000_000

_encoders: dict[str, Callable[[str], list[int]]] = {}


def encoder(ranks_path: str | None = None) -> Callable[[str], list[int]]:
    """Text to token ids by a byte-pair rank file; by default that of ``TOKENIZER_DIR``.

    Special tokens of the vocabulary, such as ``<|endoftext|>``, keep their own id where a text contains them.
    The same vocabulary as a ``tokenizers`` file, named alike but ending in ``.json``, lies beside the rank file.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    if path not in _encoders:
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        whole = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
        special = {token.content: number for number, token in whole.get_added_tokens_decoder().items()}
        fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> list[int]:
            if len(text) >= LONG_RUN and _LONG_RUN.search(text):
                return whole.encode(text, add_special_tokens=False).ids
            return fast.encode(text, allowed_special="all")

        _encoders[path] = encode
    return _encoders[path]


def document_points(column: pa.Array) -> np.ndarray:
    """Coordinates in ``DIMENSIONS`` of every text, each from 0 to 2**BITS - 1; the middle for texts without words."""
    points = []
    for texts in slices(column):
        starts, ends, firsts = texts.words()
        words = span_hashes(prefix_hashes(texts.data, LOWER_BYTE_VALUES), starts, ends)
        counts = np.maximum(np.diff(firsts), 1)
        point = np.empty((len(texts), DIMENSIONS))
        for d in range(DIMENSIONS):
            direction = mix(words + np.uint64(d)).astype(np.int64) / float(1 << 63)
            sums = np.concatenate([[0.0], np.cumsum(direction)])
            point[:, d] = (sums[firsts[1:]] - sums[firsts[:-1]]) / counts
        points.append(np.tanh(4 * point))
    return (((np.concatenate(points) if points else np.zeros((0, DIMENSIONS))) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each grid point on the Hilbert curve through ``bits`` bits in every dimension."""
    axes = list(points.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(axes)):
            on = (axes[i] >> level) & 1 == 1
            swap = np.where(on, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = axes[0] ^ np.where(on, low, swap)
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> level) & 1
    return keys


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = hilbert_keys(document_points(batch.column("__text")))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], [*batch.schema.names, "__curve"])


def _packed(size: int, ranks_path: str | None, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path)
        sequence, filled = TaskContext.get().partitionId() << 33, 0
        keys, rows, ids, held = [], [], [], 0

        def flush(kind: pa.DataType) -> pa.RecordBatch:
            numbers = np.array(rows, np.int64).reshape(-1, 6)
            columns = {"__id": pa.array(keys, kind)} | {
                name: pa.array(np.ascontiguousarray(numbers[:, k])) for k, name in enumerate(
                    ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))}
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(numbers[:, 1])]).astype(np.int32)
                flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int32)))
            keys.clear(), rows.clear(), ids.clear()
            return pa.RecordBatch.from_pydict(columns)

        kind = None
        for batch in batches:
            kind = batch.column("__id").type
            for key, text in zip(batch.column("__id"), batch.column("__text"), strict=True):
                tokens = encode(text.as_py() or "")
                tokens.append(END_ID)
                own, start = np.array(tokens, "<u4"), 0
                while start < len(own):
                    piece = own[start:start + size - filled]
                    keys.append(key.as_py())
                    rows.append((start, len(piece), zlib.crc32(piece), len(own), sequence, filled))
                    if with_ids:
                        ids.append(piece)
                    start, filled = start + len(piece), filled + len(piece)
                    if filled == size:
                        sequence, filled = sequence + 1, 0
                held += len(own)
                if held >= FLUSH_TOKENS:
                    held = 0
                    yield flush(kind)
        if rows:
            yield flush(kind)
    return run


def pack_sequences(df: DataFrame, text: str = "text", key: str = "doc_id", size: int = SEQUENCE_TOKENS,
                   ranks_path: str | None = None, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``size`` tokens.

    Columns: key, ``start`` (the document's tokens before the piece), ``length``, ``ids_crc32``
    (little-endian 32-bit ids), ``doc_tokens`` (with the closing id), ``sequence_id``, ``offset`` in the sequence, and
    ``ids`` unless switched off. A NULL or empty text is just the closing id; repeated rows are packed each on their own.
    Only key and text are read. An empty table gives no rows.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(key).alias("__id"), F.col(text).alias("__text"))
    keyed = rows.mapInArrow(_with_keys, StructType([*rows.schema.fields, StructField("__curve", LongType())]))
    order = ["__curve", "__id", F.xxhash64("__text")]
    schema = (f"__id {df.schema[key].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, "
              f"sequence_id long, offset long{', ids array<int>' if with_ids else ''}")
    return (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_packed(size, ranks_path, with_ids), schema).withColumnRenamed("__id", key))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; pieces are shown by the checksum of their ids."""
    return pack_sequences(read_documents(spark, folder), with_ids=False)
