"""How the sources of a language differ in their words, and which words make the difference.

Every source of a language has a smoothed share for each kept term, which depends on the term's count there alone. So two
sources are compared through their joint table: how many terms have one count in the first and another in the second. With a
one-hot column for each (source, count), over blocks of terms, all joint tables are the exact product of that matrix with its
transpose. Pricing a table's cells by the difference of the two shares gives the distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.rows import read_documents
from linetally.plans.common import materialize
from linetally.session import ship_package

#: A term counts if at least this many documents of its language have it.
LEAST_DOCUMENTS = 30
#: Added to every count of a kept term; shares are in billionths.
SMOOTHING, WHOLE = 5, 1_000_000_000
#: Terms listed for each source.
TOP_TERMS = 50
#: Terms of a block, and about as many one-hot columns multiplied at a time.
BLOCK_TERMS, TILE_COLUMNS = 256, 2048
#: A task hands on its counts once it holds this many.
HELD_TERMS = 1 << 19

#: Bytes of terms, A-Z in lower case; all others are spaces. Characters from U+0080 on have no other bytes in UTF-8.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each (lang, source, term); the term '' marks a group and has neither."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in found.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * (len(times) + 1)), "source": pa.array([source] * (len(times) + 1)),
                "term": pa.array([b"", *times], pa.binary()).cast(pa.string()),
                "n": pa.array([0, *times.values()]), "docs": pa.array([0, *map(docs.__getitem__, times)])})
        found.clear()

    for batch in batches:
        columns = (batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text").cast(pa.binary()))
        for lang, source, text in zip(*columns, strict=True):
            times, docs = found.setdefault((lang, source), (Counter(), Counter()))
            terms = text.as_py().translate(TERM_BYTES).split()
            times.update(terms)
            docs.update(set(terms))
        if sum(len(times) for times, _ in found.values()) > HELD_TERMS:
            yield from flush()
    yield from flush()


def share(count: str, total: str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus 1; decimals keep it exact beyond 64 bits."""
    return F.expr(f"1 + cast({count} + {SMOOTHING} as decimal(20, 0)) * {WHOLE}BD div ({total} + {SMOOTHING} * terms)")


def joint_prices(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Sum over all terms of the absolute difference of two sources' shares, for every pair of sources.

    Both arrays have a row for each source and a column for each term; equal counts of a source have equal shares.
    """
    sources, terms = counts.shape
    levels = [np.unique(row, return_index=True, return_inverse=True) for row in counts]
    edges = [0]  # sources of a tile have about TILE_COLUMNS levels
    for s in range(sources):
        if sum(len(levels[k][0]) for k in range(edges[-1], s + 1)) > TILE_COLUMNS and s > edges[-1]:
            edges.append(s)
    tiles = []
    for first, last in zip(edges, [*edges[1:], sources], strict=True):
        sizes = np.array([len(levels[s][0]) for s in range(first, last)])
        starts = np.cumsum(sizes) - sizes
        one_hot = np.zeros((terms, sizes.sum()), np.float32)
        for s in range(first, last):
            one_hot[np.arange(terms), starts[s - first] + levels[s][2]] = 1
        prices = np.concatenate([shares[s, levels[s][1]] for s in range(first, last)])
        tiles.append((slice(first, last), starts, one_hot, prices))
    found = np.zeros((sources, sources), np.int64)
    for rows, row_starts, a, p in tiles:
        for columns, column_starts, b, q in tiles:
            joint = (a.T @ b).astype(np.int64)  # exact: no cell passes the number of terms
            cost = np.abs(p[:, None] - q[None, :]) * joint
            found[rows, columns] = np.add.reduceat(np.add.reduceat(cost, row_starts, 0), column_starts, 1)
    return found


def _block_distances(cells: pa.Table, groups: pa.Table) -> pa.Table:
    """Partial distances between all sources of a language over one block of terms."""
    names = groups["source"].to_pylist()
    place = {name: k for k, name in enumerate(names)}
    terms = cells["term"].combine_chunks().dictionary_encode()
    distances = np.zeros((len(names), len(names)), np.int64)
    if len(cells):
        own = np.array([place[s] for s in cells["source"].to_pylist()]), terms.indices.to_numpy()
        counts = np.zeros((len(names), len(terms.dictionary)), np.int64)
        shares = np.repeat(groups["least"].to_numpy()[:, None], counts.shape[1], 1)
        counts[own], shares[own] = cells["n"].to_numpy(), cells["p"].to_numpy()
        distances = joint_prices(counts, shares)
    a, b = (~np.eye(len(names), dtype=bool)).nonzero()
    return pa.table({"lang": pa.array([groups["of_lang"][0].as_py()] * len(a)), "source": groups["source"].combine_chunks().take(pa.array(a)),
                     "item": groups["source"].combine_chunks().take(pa.array(b)), "value": pa.array(distances[a, b])})


def source_divergence(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language (part ``pair``) and the terms that a source favours (``term``).

    Columns: lang, source, part, item (another source, or a term), value and rank within the source and part. A term is a
    run of characters that are letters or lie beyond ASCII, with A-Z lowered; kept are those that at least
    ``least_documents`` documents of the language have. A value is in billionths of all words. NULL counts as '' in all
    three columns, repeated rows count each, and a language without kept terms has distances of 0. Other columns play no
    part, and an empty table gives no rows.
    """
    ship_package(df.sparkSession)
    rows = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    parts = rows.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    of_term = Window.partitionBy("lang", "term")
    # Dealt by language and term, the counts need no other shuffle for the language's totals.
    cells = (parts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
             .select("lang", "source", "term", "n", F.sum("docs").over(of_term).alias("docs"), F.sum("n").over(of_term).alias("lang_n")))
    cells = materialize(df.sparkSession, cells.where((F.col("term") == "") | (F.col("docs") >= least_documents)))
    kept = cells.where("term != ''")

    # Groups without kept terms stay, through their row for the term ''.
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n"))
             .groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms")))
    groups = totals.join(langs, "lang", "left").na.fill(0, ["lang_total", "terms"])
    groups = materialize(df.sparkSession, groups.withColumn("least", F.when(F.col("terms") > 0, share("0", "total")).otherwise(0)))
    priced = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", "terms", share("n", "total").alias("p"),
        share("lang_n", "lang_total").alias("q"))

    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1)).cast("int")
    dealt = priced.select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "source", "term", "n", "p")
    repeated = groups.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)), "source", "least").toDF("of_lang", "of_block", "source", "least")
    pairs = (dealt.groupBy("lang", "block").cogroup(repeated.groupBy("of_lang", "of_block"))
             .applyInArrow(_block_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    favoured = priced.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    favoured = favoured.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    ranked = pairs.withColumn("rank", F.row_number().over(order))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (ranked.withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(favoured.withColumn("part", F.lit("term")).select(*columns)))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of every language of the ``documents`` table, and the 50 terms each source favours most."""
    return source_divergence(read_documents(spark, folder))
