"""Grouped statistics: means, summaries, best-in-group choices and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grouped_mean(df: DataFrame, keys: list[Column | str], value: str, truncate: bool = True,
                 as_double: bool = True, mean: str = "mean_score", count: str | None = None) -> DataFrame:
    """Mean of ``value`` per ``keys`` from a partial ``(sum, count)`` aggregate.

    With ``truncate`` the integer sum is divided by the row count with integer division
    that truncates toward zero (``-7 div 2`` is ``-3``), and the result is shown as a
    DOUBLE when ``as_double`` (``100.5`` becomes ``100.0``) or kept as BIGINT. Without
    it, the mean is an ordinary floating-point division. ``count`` names an optional
    row-count column.
    """
    agg = df.groupBy(*keys).agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    if truncate:
        m = F.expr("_sum div _n")
        m = m.cast("double") if as_double else m.cast("bigint")
    else:
        m = F.col("_sum").cast("double") / F.col("_n")
    out_keys = [c for c in agg.columns if c not in ("_sum", "_n")]
    cols = [*out_keys]
    if count:
        cols.append(F.col("_n").alias(count))
    cols.append(m.alias(mean))
    return agg.select(*cols)


def above_truncated_mean(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per ``keys``: ``n_lines``, the truncated integer ``mean_score`` and ``n_above``, the
    rows whose ``value`` is strictly above that mean.

    Everything is computed from the count of each distinct value per key, so the rows are
    read once, and a key with very many rows is as small as any other after the first count.
    """
    histogram = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    of_key = Window.partitionBy(*keys)
    totals = histogram.withColumns({"_lines": F.sum("_n").over(of_key),
                                    "_sum": F.sum(F.col(value) * F.col("_n")).over(of_key)})
    means = totals.withColumn("_mean", F.expr("_sum div _lines"))
    return means.groupBy(*keys).agg(
        F.max("_lines").alias("n_lines"), F.max("_mean").alias("mean_score"),
        F.coalesce(F.sum(F.when(F.col(value) > F.col("_mean"), F.col("_n"))), F.lit(0)).alias("n_above"))


def mean_against_mix(df: DataFrame, group: str, kind: str, value: str) -> DataFrame:
    """Per ``group``: ``n_exams``, its ``mean_score``, and ``expected_score``, the mean if every row had the mean of its ``kind``.

    Rows are added up by group and kind first; the rest works on those sums. Over all rows, both means come to the same.
    """
    cells = df.groupBy(group, kind).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    of_kind = Window.partitionBy(kind)
    usual = cells.withColumn("_usual", F.sum("_sum").over(of_kind) / F.sum("_n").over(of_kind))
    n = F.sum("_n")
    return usual.groupBy(group).agg(n.alias("n_exams"), (F.sum("_sum") / n).alias("mean_score"),
                                    (F.sum(F.col("_n") * F.col("_usual")) / n).alias("expected_score"))


def price_summary(sales: DataFrame, key: str = "area", value: str = "price") -> DataFrame:
    """Per key: ``n_sales``, ``min_price``, ``max_price`` and ``mean_price``."""
    return sales.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.min(value).cast("double").alias("min_price"),
        F.max(value).cast("double").alias("max_price"),
        (F.sum(value).cast("double") / F.count(F.lit(1))).alias("mean_price"))


def best_in_group(df: DataFrame, group: str = "subject", item: str = "school",
                  value: str = "mean_score") -> DataFrame:
    """One row per ``group``: the ``item`` with the strictly largest positive ``value``.

    Equal values go to the smallest item in byte order. A group with no value above 0.0
    (NaN and negatives included) gives ``(group, NULL, 0.0)``. The choice is one
    aggregate — the minimum of ``(-value, item)`` over positive candidates — so it merges
    partial results from every task instead of sorting whole groups.
    """
    v = F.col(value).cast("double")
    candidate = F.when((v > 0) & ~F.isnan(v), F.struct((-v).alias("neg"), F.col(item).alias("item")))
    best = df.groupBy(group).agg(F.min(candidate).alias("_best"))
    return best.select(
        group,
        F.col("_best.item").alias(item),
        F.coalesce(-F.col("_best.neg"), F.lit(0.0)).alias(value))


def rank_in_group(df: DataFrame, group: str = "subject", item: str = "school",
                  value: str = "mean_score", rank: str = "rank") -> DataFrame:
    """Number the items of each group 1, 2, 3... by descending value, then item bytes."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(item).asc())
    return df.withColumn(rank, F.row_number().over(w).cast("int"))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                     accuracy: int = 10000, cast: str | None = None) -> DataFrame:
    """Approximate quantiles of ``value`` per ``keys``, one column per entry of ``probs``.

    Each result is a value of the input whose rank lies within ``1/accuracy`` of the
    exact rank (the Greenwald-Khanna summary behind ``percentile_approx``); memory per
    group is bounded by ``accuracy``, not by the group size.
    """
    names = list(probs)
    pct = F.percentile_approx(value, [probs[n] for n in names], accuracy).alias("_q")
    agg = df.groupBy(*keys).agg(pct)
    cols = []
    for i, n in enumerate(names):
        c = F.col("_q")[i]
        cols.append((c.cast(cast) if cast else c).alias(n))
    return agg.select(*keys, *cols)
