"""Equal texts found by their chunk recipes.

A text is cut where its own bytes say so, so equal texts are cut alike. Each distinct chunk
gets an identifier: a short hash, numbered further wherever a SHA-256 digest shows that one hash stands for
different chunks. A text is then the ordered list of its chunk identifiers, its recipe, and texts are
equal when their recipes are. Only hashes are shuffled; the documents themselves never move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.rows import keyed_rows, read_documents
from linetally.llm.textarrays import Texts, powers, prefix_hashes, slices
from linetally.plans.common import materialize
from linetally.session import ship_package

#: Bytes that decide on a cut, shortest chunk, and how many bytes there are for one cut on average.
CUT_WINDOW, SHORTEST, CUT_EVERY = 32, 256, 2048


def chunk_ends(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """End of every chunk in the slice's bytes, and how many chunks each text has."""
    n = len(texts.data) - CUT_WINDOW + 1
    cuts = np.zeros(0, np.int64)
    if n > 0:
        prefix = prefix_hashes(texts.data)
        window = (prefix[CUT_WINDOW:] - prefix[:-CUT_WINDOW]) * powers(n)[1]
        window *= np.uint64(0xBF58476D1CE4E5B9)
        cuts = np.flatnonzero(window < np.uint64((1 << 64) // CUT_EVERY)) + CUT_WINDOW
    ends, counts, k, cuts = [], [], 0, cuts.tolist()
    bounds = texts.offsets.tolist()
    for start, stop in zip(bounds, bounds[1:], strict=False):
        before, last = len(ends), start
        while k < len(cuts) and cuts[k] < stop:
            if cuts[k] - last >= SHORTEST and cuts[k] - start >= CUT_WINDOW:
                last = cuts[k]
                ends.append(last)
            k += 1
        if stop > start:
            ends.append(stop)
        counts.append(len(ends) - before)
    return np.array(ends, np.int64), np.array(counts, np.int64)


def _chunked(id_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shas, digests, counts = [], [], []
            for texts in slices(batch.column("__text")):
                view = memoryview(np.ascontiguousarray(texts.data))
                ends, n = chunk_ends(texts)
                counts.append(n)
                bounds = texts.offsets.tolist()
                shas += [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:], strict=False)]
                ends = ends.tolist()
                digests += [hashlib.sha256(view[a:b]).digest() for a, b in zip([0, *ends], ends, strict=False)]
            offsets = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
            flat = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 4)[:, 0] >> (64 - id_bits)
            chunks = pa.StructArray.from_arrays([pa.array(flat), pa.array(digests, pa.binary())], ["id", "digest"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("__row"), batch.column("__id"), pa.array(shas, pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets), chunks)], ["__row", "__id", "sha256", "chunks"])
    return run


def chunk_recipes(keyed: DataFrame, id_type: str, id_bits: int = 64) -> DataFrame:
    """``__row``, ``__id``, ``sha256`` and ``recipe`` (ordered chunk identifiers) for each row of ``keyed``.

    ``keyed`` has ``__row``, ``__id`` and ``__text``. Fewer ``id_bits`` shorten the hashes, and
    more chunks then need their number.
    """
    spark = keyed.sparkSession
    ship_package(spark)
    rows = materialize(spark, keyed.mapInArrow(
        _chunked(id_bits),
        f"__row string, __id {id_type}, sha256 string, chunks array<struct<id: bigint, digest: binary>>"))
    used = rows.select("__row", F.posexplode("chunks").alias("at", "chunk")).select("__row", "at", "chunk.*")
    known = used.select("id", "digest").distinct().withColumn(
        "variant", F.row_number().over(Window.partitionBy("id").orderBy("digest")))
    recipes = (used.join(known, ["id", "digest"]).groupBy("__row")
               .agg(F.sort_array(F.collect_list(F.struct("at", "id", "variant"))).alias("recipe")))
    return (rows.select("__row", "__id", "sha256").join(recipes, "__row", "left")
            .withColumn("recipe", F.coalesce("recipe", F.array().cast("array<struct<at: int, id: bigint, variant: int>>"))))


def exact_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", id_bits: int = 64) -> DataFrame:
    """For each row of ``df``: ``__row``, key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows with the same text form a group, of which the row with the largest key stays; NULL keys
    are smallest, and of repeated rows one stays. A NULL text counts as empty, and all empty texts are
    equal. Other columns play no part. An empty table gives no rows.
    """
    keyed = keyed_rows(df).select("__row", F.col(key).alias("__id"), F.col(text).alias("__text"))
    recipes = materialize(df.sparkSession, chunk_recipes(keyed, df.schema[key].dataType.simpleString(), id_bits))
    groups = recipes.groupBy("recipe").agg(
        F.max(F.struct("__id", "__row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "__row", F.col("__id").alias(key), F.col("keep.__id").alias("keep_id"), "group_size",
        (F.col("__row") == F.col("keep.__row")).alias("kept"), F.col("sha256").alias("text_sha256"))


def drop_exact_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``df`` without those whose text another kept row has; columns stay as they are."""
    keyed = keyed_rows(df)
    kept = exact_duplicates(keyed, text, key)
    return keyed.join(kept.where("kept").select("__row"), "__row", "left_semi").select(*df.columns)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return exact_duplicates(read_documents(spark, folder)).drop("__row")
