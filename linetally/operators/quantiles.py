"""Exact quantiles of each key, without sorting a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.hotkeys import join_hot_keys
from linetally.plans.common import materialize


def exact_quantiles(df: DataFrame, key: str, value: str, shares: dict[str, tuple[int, int]]) -> DataFrame:
    """``key``, ``n`` rows, and one column for each of ``shares``: the smallest value that ``(a, b)``, a/b of the rows, don't exceed.

    Values are counted, and the counts range-sorted by key and value. Sums over each key's ranges tell in which range a quantile
    lies, and only there are counts added up one by one. A range is as large as a task's part of the sort, so a key with very many
    different values spreads over many.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = materialize(df.sparkSession, counts.repartitionByRange(key, value).sortWithinPartitions(key, value)
                         .withColumn("_range", F.spark_partition_id()))
    of_key = Window.partitionBy(key)
    up_to = of_key.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = placed.groupBy(key, "_range").agg(F.sum("_n").alias("_own")).select(
        key, "_range", F.sum("_own").over(of_key).alias("n"), F.sum("_own").over(up_to).alias("_end"), "_own")

    def reached(rows: str, a: int, b: int) -> Column:
        return F.col(rows) * b >= F.col("n") * a

    holds = F.lit(False)
    for a, b in shares.values():
        holds = holds | reached("_end", a, b) & ((F.col("_end") - F.col("_own")) * b < F.col("n") * a)
    rows = placed.join(ranges.where(holds), [key, "_range"])
    in_order = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_up_to", F.col("_end") - F.col("_own") + F.sum("_n").over(in_order))
    return rows.groupBy(key).agg(F.first("n").alias("n"), *[
        F.min(F.when(reached("_up_to", a, b), F.col(value))).alias(name) for name, (a, b) in shares.items()])


def far_from_quartiles(df: DataFrame, key: str, value: str, spread: str, reach: float = 1.5) -> DataFrame:
    """Rows of ``df`` whose value lies beyond the quartiles of their key by more than ``reach`` times the quartiles' distance.

    ``low`` and ``high`` are the limits; a value equal to one is not beyond it. ``spread`` is a column that differs among a key's rows.
    """
    df = materialize(df.sparkSession, df)
    found = exact_quantiles(df, key, value, {"_q1": (1, 4), "_q3": (3, 4)})
    width = reach * (F.col("_q3") - F.col("_q1"))
    limits = materialize(df.sparkSession, found.select(key, "n", (F.col("_q1") - width).alias("low"), (F.col("_q3") + width).alias("high")))
    joined = join_hot_keys(df, limits, key, "n", spread).drop("n")
    return joined.where((F.col(value) < F.col("low")) | (F.col(value) > F.col("high")))
