"""Top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, numbered 1..k in ``rank``.

    ``orderBy().limit()`` plans as a take-ordered operator: every task keeps its own best
    ``k`` and only those are merged, so the full input is never sorted or gathered. The
    rank is then assigned over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered 1..k in ``rank``.

    A ``row_number() <= k`` filter over the group window is planned as a two-level
    limit: before the shuffle every task sorts its own rows and keeps its best ``k`` per
    group (Spark's partial window group limit), so a group holding most of the rows
    reaches its final task as at most ``k`` rows per input task, never whole. Spark
    applies that limit for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    (1000 by default); larger ``k`` falls back to a sort of each whole group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    best = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return best.withColumn(rank, F.col("_rn").cast("int")).drop("_rn")
