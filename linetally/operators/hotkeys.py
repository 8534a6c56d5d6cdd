"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot with more than one row in this many; so there are always fewer hot keys than this.
HOT_SHARE = 1000


def join_hot_keys(rows: DataFrame, facts: DataFrame, key: str, sizes: str, spread: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row for each ``key`` and in ``sizes`` how many rows share it.

    Facts of hot keys, fewer than ``HOT_SHARE``, are broadcast. All others come by a shuffle, in which rows of hot keys find nothing
    and are dealt by their ``spread`` column instead of all going to one task. ``facts`` is read several times, so it should be saved.
    """
    values = [c for c in facts.columns if c != key]
    total = facts.agg(F.coalesce(F.sum(sizes), F.lit(0))).first()[0]
    hot = F.col(sizes) * HOT_SHARE > F.lit(total)
    near = facts.where(hot).select(F.col(key).alias("_key"), F.struct(*values).alias("_near"))
    far = facts.where(~hot).select(F.col(key).alias("_key"), F.lit(-1).alias("_part"), F.struct(*values).alias("_far"))
    dealt = rows.join(F.broadcast(near), F.col(key) == F.col("_key"), "left").drop("_key")
    part = F.when(F.col("_near").isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64(spread), F.lit(1 << 30)).cast("int"))
    joined = dealt.withColumn("_of", part).join(far, (F.col(key) == F.col("_key")) & (F.col("_of") == F.col("_part")), "left")
    found = joined.withColumn("_found", F.coalesce("_near", "_far")).where(F.col("_found").isNotNull())
    return found.select(*rows.columns, *[F.col("_found")[c].alias(c) for c in values])
