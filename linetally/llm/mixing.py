"""Mix sources to target weights with exact word budgets.

Each source gets a share of the total budget by its weight, but never more than a given
number of passes over its words; what it can't use goes to the others. A source's budget is
then whole passes over all its documents plus a rest. For the rest, documents get hash-random
keys, are ranged by key within their source, and a prefix sum of their sizes, built from sums
per key range, tells where the rest ends: the document at the cut gives just the words missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.rows import number_rows, read_documents, word_count
from linetally.plans.common import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
PASSES = 2
SEED = 7
#: About so many documents share one key range of a source.
RANGE_ROWS = 2_000


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, passes: float) -> DataFrame:
    """``target`` words for each row of ``sources`` (source, source_size, source_rows).

    Sources in code point order, NULL last, take the ``weights`` in turn. ``share`` times all
    words are dealt by weight; a source stops at ``passes`` times its size, and the excess is
    dealt again among the others until no source is above its limit. Only sums reach the driver.
    """
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("rank") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(passes)
    ranked = ranked.withColumns({"weight": weight, "limit": limit})
    full = F.lit(False)
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, capped = None, -1
    while True:
        taken, open_weight, now = ranked.agg(
            F.coalesce(F.sum(F.when(full, F.col("limit"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)), F.count_if(full)).first()
        if now == capped or not open_weight:
            break
        level, capped = max(0.0, share * total - taken) / open_weight, now
        full = F.col("weight") * level >= F.col("limit")
    target = F.when(full, F.col("limit")).otherwise(F.col("weight") * F.lit(level or 0.0))
    return ranked.withColumn("target", target).drop("rank", "weight", "limit")


def mix_sources(df: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, passes: float = PASSES,
                seed: int = SEED) -> DataFrame:
    """One row per row of ``df``: key, source, size, source_size, target and ``taken``.

    ``taken`` is how many of the row's words the mix uses, repeats counted: whole passes times
    its size, plus what the rest of the budget takes from it. Each source's ``taken`` adds up to its
    target, rounded. The draw depends on key and seed only. Rows of a NULL source form a source of their own;
    a NULL or zero size takes nothing; NULL keys draw alike; repeated rows are separate rows. Other columns
    are not read, and an empty table gives no rows.
    """
    spark = df.sparkSession
    draw = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) / float(1 << 53)
    docs = materialize(spark, df.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"), draw.alias("draw")))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    plan = materialize(spark, source_targets(sources, weights, share, passes))
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("epochs", whole.cast("long")).withColumn(
        "rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
    ranged = docs.join(plan.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
    ranges = F.ceil(F.col("source_rows") / RANGE_ROWS)
    ranged = ranged.withColumn("range", F.floor(F.col("draw") * ranges)).drop("__source", "source_rows")
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("__source"), F.col("range").alias("__range"),
                       F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"))
    within = (Window.partitionBy("source", "range").orderBy("draw", "key", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = F.col("offset") + F.sum("size").over(within) - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - before))
    return (ranged.join(sums, F.col("source").eqNullSafe(F.col("__source")) & (F.col("range") == F.col("__range")))
            .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + part).alias("taken")))


def mixed_rows(df: DataFrame, size: Column, **options) -> DataFrame:
    """The rows of ``df`` as the mix uses them: left out, kept, or repeated whole.

    A row is repeated as often as its ``taken`` words, rounded, fill it; so a source misses its
    target by half a document at most. Rows without words are left out. Columns stay as they are.
    """
    numbered = materialize(df.sparkSession, df.withColumn("__row", F.monotonically_increasing_id()))
    options = {"key": "__row", **options}
    copies = mix_sources(numbered, size, **options).select(
        F.col(options["key"]).alias("__row"),
        F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int").alias("__copies"))
    return (numbered.join(copies.where("__copies > 0"), "__row")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*df.columns))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document: weights 5, 2, 1 in turn, 150 % of all words, two passes at most."""
    docs = read_documents(spark, folder)
    return mix_sources(docs, word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
