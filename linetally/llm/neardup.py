"""Near-duplicate documents by register sketches over word shingles.

A document's sketch has one register for each hash function: the smallest hash of its shingles as an exponentially distributed
value, rounded down to a power of a base close to 1 and truncated. Registers of a union are
the larger ones of each pair, and equal registers get likelier with the similarity of the sets. Bands of registers
bring candidates together; the joint likelihood of two sketches discards pairs that can't be similar enough;
the rest is confirmed on the full shingle sets, and links become components.

No bucket is expanded into all its pairs: its members are first tested against one centre, and after that only
members of different components are compared. In a large bucket that happens inside tasks, one block of members
against another, and a task returns only the links that join components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.components import connected_components
from linetally.llm.rows import keyed_rows, read_documents, save_rows
from linetally.llm.textarrays import LOWER_BYTE_VALUES, Texts, mix, prefix_hashes, slices, span_hashes, text_of
from linetally.plans.common import materialize
from linetally.session import ship_package

BANDS, BAND_REGISTERS = 32, 5
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.001
#: Scales the exponential values so that no register of a non-empty set is truncated at 0.
RATE = 25.0
#: A pair is discarded when its sketches are e**16 times likelier below the threshold than at it.
MARGIN = 16.0
#: Buckets with more members than this are compared in blocks, not as rows of pairs.
SMALL_BUCKET = 50
#: Most members and most shingles that a block has on average.
BLOCK_ROWS, BLOCK_SHINGLES = 4096, 1 << 19

_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[:REGISTERS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_SEEDS[REGISTERS:] >> np.uint64(32)).astype(np.uint32)


def distinct_shingles(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, ordered by text, then hash.

    A text with fewer words than a shingle has is one shingle as a whole; one without words has none.
    """
    starts, ends, firsts = texts.words()
    hashes = span_hashes(prefix_hashes(texts.data, LOWER_BYTE_VALUES), starts, ends)
    owner = text_of(np.arange(len(hashes)), firsts)
    rest = firsts[owner + 1] - np.arange(len(hashes)) if len(hashes) else np.zeros(0, np.int64)
    short = (firsts[owner + 1] - firsts[owner] < words) if len(hashes) else np.zeros(0, bool)
    first = (np.arange(len(hashes)) == firsts[owner]) if len(hashes) else np.zeros(0, bool)
    shingles = hashes.copy()
    for k in range(1, words):
        follows = rest > k
        shingles[follows] = mix(shingles[follows]) + hashes[np.flatnonzero(follows) + k]
    keep = (rest >= words) | (short & first)
    owner, shingles = owner[keep], mix(shingles[keep])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return owner[new], shingles[new]


def registers(minima: np.ndarray) -> np.ndarray:
    """Registers from the smallest 32-bit hashes: truncated logarithms of exponential values."""
    values = -np.log1p(-(minima + 0.5) / float(1 << 32)) / RATE
    return np.clip(np.floor(1 - np.log(values) / np.log(BASE)), 0, 65535).astype(np.uint16)


def sketch(owner: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows of registers; 0 for empty sets."""
    out = np.zeros((n, REGISTERS), np.uint16)
    if len(owner):
        at = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        low = (shingles >> np.uint64(16)).astype(np.uint32)
        minima = np.stack([np.minimum.reduceat(low * f + s, at) for f, s in zip(_FACTORS, _SHIFTS, strict=True)], 1)
        out[owner[at]] = registers(minima)
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    parts = sketches.reshape(len(sketches), BANDS, BAND_REGISTERS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_REGISTERS):
        keys = mix(keys) + parts[:, :, k]
    return mix(keys)


def may_reach(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sketches ``a`` and ``b`` of sets with known sizes leave ``similarity`` possible, and the likeliest similarity.

    The likelihood of one register being larger, smaller or equal depends on both set sizes and the similarity jointly.
    """
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    grid = np.minimum(np.append(np.linspace(0, 1, 81), similarity)[None, :], np.minimum(u / v, v / u))

    def larger(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    p, q = larger(u - v * grid), larger(v - u * grid)
    fit = above * np.log(p) + below * np.log(q) + (REGISTERS - above - below) * np.log(np.maximum(1 - p - q, 1e-9))
    best = fit.argmax(1)
    likeliest = grid[np.arange(len(grid)), best]
    possible = (likeliest >= similarity) | (fit.max(1) - fit[:, -1] <= MARGIN)
    sizes = np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b) - 1e-9
    return np.where(possible & sizes, likeliest, -1.0)


def _sketched(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, rows = [], [], []
            for texts in slices(batch.column("__text")):
                owner, shingles = distinct_shingles(texts, words)
                count = np.bincount(owner, minlength=len(texts))
                bounds = np.concatenate([[0], np.cumsum(count)]).tolist()
                sizes.append(count)
                digests += [hashlib.sha256(shingles[a:b]).digest()[:16]
                            for a, b in zip(bounds, bounds[1:], strict=False)]
                rows.append(sketch(owner, shingles, len(texts)))
            n = batch.num_rows
            flat = np.concatenate(rows) if rows else np.zeros((0, REGISTERS), np.uint16)
            keys = band_keys(flat).astype(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column("__row"), batch.column("__id"), pa.array(np.concatenate([*sizes, []]).astype(np.int64)),
                pa.array(digests, pa.binary()), pa.array([x.tobytes() for x in flat], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(keys)),
            ], ["__row", "__id", "n", "digest", "registers", "bands"])
    return run


def _likely(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 4096):
                part = batch.slice(k, 4096)
                a, b = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
                found = may_reach(a, b, part.column("na").to_numpy().astype(float), part.column("nb").to_numpy().astype(float), similarity)
                keep = pa.array(found >= 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("a").filter(keep), part.column("b").filter(keep), pa.array(found).filter(keep)], ["a", "b", "likeliest"])
    return run


def _confirmed(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part, sets = batch.slice(k, 256), []
                for name in ("ta", "tb"):
                    own = [(texts.first, *distinct_shingles(texts, words)) for texts in slices(part.column(name))]
                    pair = np.concatenate([owner + first for first, owner, _ in own])
                    sets.append((pair, np.concatenate([s for *_, s in own])))
                size = sum(np.bincount(pair, minlength=part.num_rows) for pair, _ in sets)
                pair, shingle = (np.concatenate(x) for x in zip(*sets, strict=True))
                order = np.lexsort((shingle, pair))
                pair, shingle = pair[order], shingle[order]
                both = (pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1])
                shared = np.bincount(pair[1:][both], minlength=part.num_rows)
                keep = pa.array((shared > 0) & (100 * shared >= percent * (size - shared)))
                yield pa.RecordBatch.from_arrays([part.column("a").filter(keep), part.column("b").filter(keep)], ["a", "b"])
    return run


def _shingle_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for texts in slices(batch.column("__text")):
                owner, shingles = distinct_shingles(texts, words)
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
                sets += [shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(sets, pa.binary())], ["class", "shingles"])
    return run


def shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``a`` shares with each set of ``b``.

    Values that many sets have are counted by a matrix product, the others by listing the pairs of sets that have them.
    """
    shared = np.zeros((len(a), len(b)), np.float32)
    both = np.intersect1d(np.concatenate(a), np.concatenate(b))
    if not len(both):
        return shared
    sides = []
    for sets in (a, b):
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        at = np.minimum(np.searchsorted(both, values), len(both) - 1)
        found = both[at] == values
        order = np.argsort(at[found], kind="stable")
        sides.append((at[found][order], owner[found][order]))
    (va, oa), (vb, ob) = sides
    na, nb = np.bincount(va, minlength=len(both)), np.bincount(vb, minlength=len(both))
    common = na * nb * 500 > shared.size
    columns = np.flatnonzero(common)
    for k in range(0, len(columns), 1024):
        place = np.full(len(both), -1)
        place[columns[k:k + 1024]] = np.arange(len(columns[k:k + 1024]))
        parts = []
        for (value, owner), n in zip(sides, shared.shape, strict=True):
            matrix = np.zeros((n, 1024), np.float32)
            own = place[value] >= 0
            matrix[owner[own], place[value[own]]] = 1
            parts.append(matrix)
        shared += parts[0] @ parts[1].T
    rare = ~common[va]
    va, oa = va[rare], oa[rare]
    times, first = nb[va], np.cumsum(nb) - nb
    item = np.repeat(np.arange(len(va)), times)
    other = ob[first[va][item] + np.arange(len(item)) - (np.cumsum(times) - times)[item]]
    return shared + np.bincount(oa[item] * len(b) + other, minlength=shared.size).reshape(shared.shape)


def joining_links(a: pa.Table, b: pa.Table, percent: int) -> pa.Table:
    """Links between rows of ``a`` and ``b`` that join different roots; at most one fewer than there are roots.

    Both tables have ``class``, ``root`` and ``shingles``. Every pair is compared on its full sets.
    """
    (ca, ra, sa), (cb, rb, sb) = (
        (t["class"].to_numpy(), t["root"].to_numpy(), [np.frombuffer(x, np.uint64) for x in t["shingles"].to_pylist()]) for t in (a, b))
    found: list[tuple[int, int]] = []
    if len(ca) and len(cb):
        _, label = np.unique(np.concatenate([ra, rb]), return_inverse=True)
        size_b = np.array([len(x) for x in sb])
        for k in range(0, len(ca), 256):
            shared = shared_counts(sa[k:k + 256], sb)
            for i, row in enumerate(shared, k):
                linked = np.flatnonzero(100 * row >= percent * (len(sa[i]) + size_b - row))
                labels, one = np.unique(label[len(ca) + linked], return_index=True)
                new = labels != label[i]
                if new.any():
                    found += [(ca[i], cb[j]) for j in linked[one[new]]]
                    label[np.isin(label, labels)] = label[i]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})


def near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """For each row of ``df``: ``__row``, key, ``n_shingles``, ``component_id`` and ``kept_row``.

    Rows are linked when their sets of ``words``-word shingles (A-Z as a-z) have a Jaccard similarity of ``percent`` or
    more; ``component_id`` is the smallest key that links reach, and ``kept_row`` marks one row of each component, with
    that key. Texts that are NULL or have no words are linked with nothing; texts with the same shingles are linked. NULL keys only
    name a component that has no other. Other columns play no part; an empty table gives no rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    id_type = df.schema[key].dataType.simpleString()
    keyed = keyed_rows(df).select("__row", F.col(key).alias("__id"), F.col(text).alias("__text"))
    rows = materialize(spark, keyed.mapInArrow(
        _sketched(words), f"__row string, __id {id_type}, n long, digest binary, registers binary, bands array<bigint>"))
    # Rows with equal sets are one class, and only one of them is compared with others.
    sets = materialize(spark, rows.where("n > 0").groupBy("digest").agg(F.min("__row").alias("__row"))
                       .select("digest", "__row", F.monotonically_increasing_id().alias("class")))
    classes = materialize(spark, rows.select("__row", "n", "registers", "bands").join(sets.select("__row", "class"), "__row"))
    placed = classes.select("class", "n", F.explode("bands").alias("band"))
    centres = placed.groupBy("band").agg(F.min("class").alias("centre"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(spark, placed.join(centres.drop("size"), "band"))
    # Whole texts are fetched once, for the classes that share a bucket.
    texts = save_rows(members.select("class").distinct().join(classes.select("class", "__row"), "class")
                      .join(keyed.select("__row", "__text"), "__row").select("class", "__text"), "near-copy-texts")

    def likely(pairs: DataFrame) -> DataFrame:
        side = classes.select("class", "n", "registers")
        both = (pairs.join(side.toDF("a", "na", "ra"), "a").join(side.toDF("b", "nb", "rb"), "b"))
        return materialize(spark, both.mapInArrow(_likely(percent / 100), "a long, b long, likeliest double"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.select("a", "b").join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
        return materialize(spark, both.select("a", "b", "ta", "tb").mapInArrow(_confirmed(words, percent), "a long, b long"))

    stars = likely(members.where("class != centre").select(F.col("class").alias("a"), F.col("centre").alias("b")).distinct())
    links = confirmed(stars.groupBy("a").agg(F.max(F.struct("likeliest", "b")).alias("best")).select("a", "best.b"))
    roots = connected_components(links).withColumnRenamed("node", "class")
    # What is left: members of one bucket in different components.
    members = materialize(spark, members.select("band", "class", "n").join(roots, "class", "left")
                          .withColumn("root", F.coalesce("root", "class")))
    main = (members.groupBy("band", "root").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("n")).groupBy("band")
            .agg(F.max(F.struct("size", "root", "n")).alias("main"), F.count(F.lit(1)).alias("roots"),
                 F.sum("size").alias("size"), F.sum("n").alias("all_n")).where("roots > 1"))

    def blocks(rows: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(rows / BLOCK_ROWS, shingles / BLOCK_SHINGLES)).cast("int")

    main = main.select("band", "size", F.col("main.root").alias("main"), blocks(F.col("size"), F.col("all_n")).alias("blocks"),
                       blocks(F.col("size") - F.col("main.size"), F.col("all_n") - F.col("main.n")).alias("other_blocks"))
    open_members = materialize(spark, members.join(main, "band"))

    small = open_members.where(F.col("size") <= SMALL_BUCKET)
    others = small.where("root != main").select("band", F.col("class").alias("o"), F.col("n").alias("on"), F.col("root").alias("oroot"))
    fits = 100 * F.least("n", "on") >= percent * F.greatest("n", "on")
    pairs = (others.join(small, "band").where(fits & (F.col("root") != F.col("oroot")))
             .select(F.greatest("class", "o").alias("a"), F.least("class", "o").alias("b")).distinct())

    large = open_members.where(F.col("size") > SMALL_BUCKET)
    sets_of = (texts.join(large.select("class").distinct(), "class")
               .mapInArrow(_shingle_sets(words), "class long, shingles binary"))
    large = large.join(materialize(spark, sets_of), "class")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its block, once for every block of the other side."""
        return (side.withColumn(f"{own}_block", F.pmod(F.xxhash64("class"), own)).withColumn(
            f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - F.lit(1).cast("long"))))
            .select("band", "blocks_block", "other_blocks_block", "class", "root", "shingles")
            .toDF("band", "block", "other_block", "class", "root", "shingles").groupBy("band", "block", "other_block"))

    joining = materialize(spark, dealt(large.where("root != main"), "other_blocks", "blocks").cogroup(
        dealt(large, "blocks", "other_blocks")).applyInArrow(lambda a, b: joining_links(a, b, percent), "a long, b long"))
    # The new links join components that are known already, so only their roots take part in the last rounds.
    joins = (confirmed(likely(pairs)).union(joining).join(roots.toDF("a", "root_a"), "a", "left")
             .join(roots.toDF("b", "root_b"), "b", "left").select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    joined = connected_components(joins).toDF("root", "joined_root")
    member_of = (sets.select("digest", "class").join(roots, "class", "left").select("digest", F.coalesce("root", "class").alias("root"))
                 .join(joined, "root", "left").select("digest", F.coalesce("joined_root", "root").alias("root")))
    labelled = materialize(spark, rows.select("__row", "__id", "n", "digest").join(
        member_of, (rows["digest"] == member_of["digest"]) & (rows["n"] > 0), "left").select("__row", "__id", "n", "root"))
    least = labelled.where("root is not null").groupBy("root").agg(
        F.min(F.struct(F.col("__id").isNull(), "__id", "__row")).alias("least"))
    return labelled.join(least, "root", "left").select(
        "__row", F.col("__id").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("least").isNull(), F.col("__id")).otherwise(F.col("least.__id")).alias("component_id"),
        (F.col("least").isNull() | (F.col("__row") == F.col("least.__row"))).alias("kept_row"))


def drop_near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """One row of each component of near duplicates; columns stay as they are."""
    keyed = keyed_rows(df)
    kept = near_duplicates(keyed, text, key, words, percent)
    return keyed.join(kept.where("kept_row").select("__row"), "__row", "left_semi").select(*df.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of texts whose sets of two-word shingles overlap by 80 % or more."""
    found = near_duplicates(read_documents(spark, folder), words=2)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
