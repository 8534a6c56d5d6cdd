"""Remove passages that occur more than once anywhere in the corpus, to the byte.

Sorting the suffixes at every byte would cost many times the corpus, so strings of the given length are handled in stretches: each
string belongs to the smallest hash among its short grams, and neighbours that share this anchor make one stretch. Equal
strings have equal anchors, so only stretches with one anchor need a comparison.

A stretch that occurs twice repeats as a whole. The others travel with their bytes, once for each different stretch of an anchor.
The suffixes in them are sorted by the hash of their first bytes, neighbours with an equal one are found, and the outermost are
verified on the bytes. An anchor with very many different stretches is split into groups that fit a task, and what the groups have
in common is found by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.rows import keyed_rows, read_documents
from linetally.llm.textarrays import Texts, mix, powers, prefix_hashes, slices, span_hashes
from linetally.session import ship_package

LENGTH = 200
#: Bytes that an anchor's hash covers.
GRAM = 40
#: Texts are cut into stretches in slices of about this many bytes.
SLICE = 1 << 20
#: Stretches compared in one step.
STEP = 4_096
#: An anchor with more different stretches than this is compared in several groups of about this size.
HOT_ROWS = 20_000

_ROW = ["row", "check"]
_FOUND = "gram long, context long, before short, after short, places array<struct<row: long, check: int, at: int>>"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` neighbours."""
    have = 1
    while have * 2 <= width:
        values, have = np.minimum(values[:-have], values[have:]), have * 2
    return np.minimum(values[:have - width], values[width - have:]) if have < width else values


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Text number, position, bytes of the stretch before and after it, anchor and hash of the stretch.

    Every string of ``length`` bytes within one text lies in exactly one stretch.
    """
    counts = np.maximum(np.diff(texts.offsets) - length + 1, 0)
    if not counts.any():
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    n = len(texts.data) - GRAM + 1
    prefix = prefix_hashes(texts.data)
    grams = mix((prefix[GRAM:] - prefix[:-GRAM]) * powers(n)[1])
    # The upper half is the rank, the lower one the place, so that the first of equal grams wins.
    ranked = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    lowest = (_lowest(ranked, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    strings = np.arange(counts.sum()) + np.repeat(texts.offsets[:-1] - (np.cumsum(counts) - counts), counts)
    lowest = lowest[strings]
    first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    at, start, end = lowest[first], strings[first], strings[np.append(first[1:], len(strings)) - 1] + length
    of = np.searchsorted(texts.offsets, at, "right") - 1
    context = span_hashes(prefix, start, end) + mix(((at - start) << 20 | (end - at)).astype(np.uint64))
    return of, at - texts.offsets[of], at - start, end - at, grams[at], context


def _anchored(length: int):
    """One row for equal stretches of neighbouring texts, with all their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text"), SLICE):
                of, at, before, after, gram, context = anchors(texts, length)
                order = np.lexsort((context, gram))
                of, at, before, after, gram, context = (x[order] for x in (of, at, before, after, gram, context))
                new = np.ones(len(of), bool)
                new[1:] = (gram[1:] != gram[:-1]) | (context[1:] != context[:-1])
                first, rows = np.flatnonzero(new), pa.array(of + texts.first)
                places = pa.StructArray.from_arrays(
                    [*(batch.column(c).take(rows) for c in _ROW), pa.array(at.astype(np.int32))], [*_ROW, "at"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram[first].astype(np.int64)), pa.array(context[first].astype(np.int64)),
                     pa.array(before[first].astype(np.int16)), pa.array(after[first].astype(np.int16)),
                     pa.ListArray.from_arrays(pa.array(np.append(first, len(of)).astype(np.int32)), places)],
                    ["gram", "context", "before", "after", "places"])
    return run


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that must be compared."""
    for batch in batches:
        marks = batch.column("marks")
        of, marks = pc.list_parent_indices(marks), marks.flatten()
        own = marks.field("gram").is_valid()
        of, marks = of.filter(own), marks.filter(own)
        texts = batch.column("text")
        cut, last, data = [], -1, b""
        for k, start, end in zip(of.to_pylist(), marks.field("start").to_pylist(), marks.field("end").to_pylist(), strict=True):
            if k != last:
                last, data = k, memoryview(texts[k].as_buffer())
            cut.append(bytes(data[start:end]))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(of) for c in _ROW), *(marks.field(c) for c in ("gram", "part", "crowded", "start")), pa.array(cut, pa.binary())],
            [*_ROW, "gram", "part", "crowded", "start", "bytes"])


def shared_parts(contexts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch, start of its first and last string of ``length`` bytes that another stretch has too; -1 if none.

    Then, for one of each different string, the number of its stretch and its start there.
    """
    counts = np.array([len(c) - length + 1 for c in contexts])
    begin = np.cumsum(counts) - counts
    keys = np.empty(counts.sum(), np.uint64)
    for k in range(0, len(contexts), 1024):
        data = np.frombuffer(b"".join(contexts[k:k + 1024]), np.uint8)
        own = counts[k:k + 1024]
        starts = np.arange(own.sum()) + np.repeat(np.arange(len(own)) * (length - 1), own)
        keys[begin[k]:begin[k] + len(starts)] = span_hashes(prefix_hashes(data), starts, starts + length)
    order = np.argsort(keys)
    same = np.equal(keys[order[1:]], keys[order[:-1]])
    partner = np.full(len(keys), -1, np.int32)
    partner[order[1:][same]] = order[:-1][same]
    partner[order[:-1][same]] = order[1:][same]
    found = np.flatnonzero(partner >= 0)
    of = np.searchsorted(begin, found, "right") - 1
    first, last = np.full(len(contexts), -1), np.full(len(contexts), -1)
    last[of] = found - begin[of]
    first[of[::-1]] = (found - begin[of])[::-1]
    for ends in (first, last):
        mine = np.flatnonzero(ends >= 0)
        other = partner[begin[mine] + ends[mine]]
        theirs = np.searchsorted(begin, other, "right") - 1
        for i, a, j, b in zip(mine.tolist(), ends[mine].tolist(), theirs.tolist(), (other - begin[theirs]).tolist(), strict=True):
            if contexts[i][a:a + length] != contexts[j][b:b + length]:
                raise ArithmeticError("two different strings have one hash; choose another hash base")
    one_each = order[np.append(True, ~same)]
    stretch = np.searchsorted(begin, one_each, "right") - 1
    return first, last, stretch, one_each - begin[stretch]


def _compared(length: int):
    """Repeated parts of the stretches of each group; of crowded anchors also every different string, with its digest."""
    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        contexts, base = table["bytes"].to_pylist(), table["start"].to_numpy()
        first, last, stretch, start = shared_parts(contexts, length)

        def rows(of: np.ndarray, begin: np.ndarray, end: np.ndarray, digests: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [*(table[c].combine_chunks().take(pa.array(of)) for c in _ROW), pa.array((base[of] + begin).astype(np.int32)),
                 pa.array((base[of] + end).astype(np.int32)), digests], [*_ROW, "start", "end", "digest"])

        own = np.flatnonzero(first >= 0)
        yield rows(own, first[own], last[own] + length, pa.nulls(len(own), pa.binary()))
        crowded = table["crowded"].to_numpy()[stretch]
        stretch, start = stretch[crowded], start[crowded]
        for k in range(0, len(stretch), 100_000):
            of, at = stretch[k:k + 100_000], start[k:k + 100_000]
            yield rows(of, at, at + length, pa.array(
                [hashlib.blake2b(contexts[i][a:a + length], digest_size=16).digest() for i, a in zip(of.tolist(), at.tolist(), strict=True)],
                pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for k in range(0, batch.num_rows, STEP):
                part = pa.Table.from_batches([batch.slice(k, STEP)])
                held = part if held is None else pa.concat_tables([held, part])
                gram, group = held["gram"].to_numpy(), held["part"].to_numpy()
                before = np.flatnonzero((gram != gram[-1]) | (group != group[-1]))
                if len(before):
                    yield from compare(held.slice(0, before[-1] + 1))
                    held = held.slice(before[-1] + 1)
        if held is not None and len(held):
            yield from compare(held)
    return run


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks, parts = batch.column("marks"), batch.column("parts")
        of, marks = pc.list_parent_indices(marks), marks.flatten()
        full = marks.field("full")
        of, marks = of.filter(full), marks.filter(full)
        # Places of all texts in one line, far enough from each other.
        text = np.concatenate([of.to_numpy(), pc.list_parent_indices(parts).to_numpy()]).astype(np.int64) << 32
        start, end = (text + np.concatenate([x.field(c).to_numpy() for x in (marks, parts.flatten())]) for c in ("start", "end"))
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate(end[order])
        new = np.ones(len(start), bool)
        new[1:] = start[1:] > end[:-1]
        start, end = start[new], end[np.append(new[1:], True)[:len(new)]]
        bounds = np.searchsorted(start >> 32, np.arange(batch.num_rows + 1))
        start, end = start & 0xFFFFFFFF, end & 0xFFFFFFFF
        sizes, shas = [], []
        for k, value in enumerate(batch.column("text")):
            data, digest, last = memoryview(value.as_buffer()), hashlib.sha256(), 0
            for a, b in zip(start[bounds[k]:bounds[k + 1]].tolist(), end[bounds[k]:bounds[k + 1]].tolist(), strict=True):
                digest.update(data[last:a])
                last = b
            digest.update(data[last:])
            sizes.append(len(data)), shas.append(digest.hexdigest())
        gone = np.append(0, np.cumsum(end - start))
        spans = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["start", "end"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(gone[bounds[1:]] - gone[bounds[:-1]]), pa.array(np.diff(bounds)),
             pa.array(shas, pa.string()), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans)],
            ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def _marked(found: DataFrame) -> DataFrame:
    """Places of stretches that occur twice (``full``), and one place of each stretch to be compared, with its anchor and group."""
    gram, context = Window.partitionBy("gram"), Window.partitionBy("gram", "context")
    groups = F.ceil(F.col("crowd") / HOT_ROWS)
    compared = (F.col("nth") == 1) & (F.col("least") == 1) & (F.col("crowd") > 1) & (F.col("pos") == 0)
    return (found.repartition("gram")
            .withColumns({"n": F.sum(F.size("places")).over(context), "nth": F.row_number().over(context.orderBy(F.col("places")[0]["row"]))})
            .withColumns({"least": F.min("n").over(gram), "crowd": F.sum((F.col("nth") == 1).cast("int")).over(gram)})
            .where("n > 1 or crowd > 1")
            .select("*", F.posexplode("places").alias("pos", "place"))
            .select("place.row", "place.check", (F.col("place.at") - F.col("before")).alias("start"), (F.col("place.at") + F.col("after")).alias("end"),
                    (F.col("n") > 1).alias("full"), F.when(compared, F.col("gram")).alias("gram"),
                    F.when(compared, F.pmod(F.xxhash64("context"), groups).cast("int")).alias("part"), (F.col("crowd") > HOT_ROWS).alias("crowded"))
            .where("full or gram is not null"))


def repeated_passages(df: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """For each row of ``df``: key, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the removed ``spans``.

    A byte is removed when a string of ``length`` bytes that covers it also starts anywhere else, in this text or another.
    All strings are judged on the texts as given, and none spans two texts. NULL counts as empty, repeated rows
    count as further texts. Other columns play no part; an empty table gives no rows.
    """
    ship_package(df.sparkSession)
    keyed = keyed_rows(df)
    texts = keyed.select(F.xxhash64("__row").alias("row"), F.hash("__row").alias("check"), F.col(key).alias("id"),
                         F.encode(F.coalesce(text, F.lit("")), "UTF-8").alias("text"))
    found = texts.select(*_ROW, "text").mapInArrow(_anchored(length), _FOUND)
    marks = _marked(found).repartition(*_ROW).groupBy(*_ROW).agg(
        F.collect_list(F.struct("start", "end", "full", "gram", "part", "crowded")).alias("marks"))
    # With the same columns as below, so that texts are shuffled once.
    contexts = texts.join(marks, _ROW).select(*_ROW, "id", "text", "marks").mapInArrow(
        _cut_contexts, "row long, check int, gram long, part int, crowded boolean, start int, bytes binary")
    # Parts without a digest are known to repeat, and the others do if two groups have them.
    alike = Window.partitionBy("digest", F.when(F.col("digest").isNull(), F.col("row")))
    parts = (contexts.repartition("gram", "part").sortWithinPartitions("gram", "part")
             .mapInArrow(_compared(length), "row long, check int, start int, end int, digest binary")
             .withColumn("groups", F.count(F.lit(1)).over(alike)).where("digest is null or groups > 1")
             .groupBy(*_ROW).agg(F.collect_list(F.struct("start", "end")).alias("parts")))
    id_type = df.schema[key].dataType.simpleString()
    return (texts.join(marks, _ROW, "left").join(parts, _ROW, "left").select("id", "text", "marks", "parts")
            .mapInArrow(_removed, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                  "spans array<struct<start: int, end: int>>").withColumnRenamed("id", key))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice in the corpus."""
    return repeated_passages(read_documents(spark, folder)).drop("spans")
