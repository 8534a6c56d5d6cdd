"""Which texts are alike in style: by the rates of the most frequent words, which an author hardly chooses."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.plans.common import materialize

#: Texts on either side of one comparison; it takes a few MB.
BLOCK = 512


def marker_rates(counts: DataFrame, markers: int) -> DataFrame:
    """``(name, rates)`` from ``(name, word, n)``: per text, the rates of the most frequent words over their standard deviation.

    The ``markers`` most frequent words of all texts together are the markers, ties going to the smaller word. One with the same
    rate in every text counts as 0.
    """
    total = counts.groupBy("word").agg(F.sum("n").alias("_all"))
    words = [r.word for r in total.orderBy(F.desc("_all"), "word").limit(markers).collect()]
    own = F.collect_list(F.when(F.col("word").isin(words), F.struct("word", "n")))
    sizes = counts.groupBy("name").agg(F.sum("n").alias("_size"), F.map_from_entries(own).alias("_n"))
    rates = materialize(counts.sparkSession, sizes.select("name", F.transform(
        F.array(*map(F.lit, words)), lambda word: F.coalesce(F.try_element_at("_n", word), F.lit(0)) / F.col("_size")).alias("rates")))
    spread = rates.select(F.posexplode("rates")).groupBy("pos").agg(
        F.when(F.min("col") < F.max("col"), F.stddev_pop("col")).alias("deviation"))
    deviation = [r.deviation for r in spread.orderBy("pos").collect()]  # one row for each marker
    scale = F.array(*[F.lit(1 / d if d else 0.0) for d in deviation])
    return rates.select("name", F.zip_with("rates", scale, lambda rate, s: rate * s).alias("rates"))


def _closest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """For each text on the left the closest other one on the right, ties going to the smaller name."""
    right = right.sort_values("name", ignore_index=True)
    if left.empty or right.empty:
        return pd.DataFrame({"name": [], "closest": [], "distance": []})
    ours, theirs = np.stack(left["rates"]), np.stack(right["rates"])
    distance = np.zeros((len(ours), len(theirs)))
    for k in range(ours.shape[1]):
        distance += np.abs(ours[:, k, None] - theirs[None, :, k])
    distance /= ours.shape[1]
    distance[left["name"].to_numpy()[:, None] == right["name"].to_numpy()[None, :]] = np.inf
    best = distance.argmin(1)
    found = pd.DataFrame({"name": left["name"], "closest": right["name"].to_numpy()[best], "distance": distance.min(1)})
    return found[np.isfinite(found["distance"])]


def closest_by_style(counts: DataFrame, markers: int = 150, block: int = BLOCK) -> DataFrame:
    """``(name, closest, distance)`` from ``(name, word, n)``: for each text the other one with the most similar marker rates.

    The distance is the mean difference of two texts' rates, each over the marker's standard deviation. A text has no closest one if it is alone.
    Every two texts have to be compared, so they are dealt into blocks, and a task compares two blocks and returns one row for each text.
    """
    rates = materialize(counts.sparkSession, marker_rates(counts, markers))
    blocks = math.ceil(rates.count() / block) or 1
    own, every = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = rates.select("name", "rates", own.alias("a"), every.alias("b"))
    right = rates.select("name", "rates", every.alias("a"), own.alias("b"))
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(_closest, "name string, closest string, distance double")
    best = found.groupBy("name").agg(F.min(F.struct("distance", "closest")).alias("_best"))
    return rates.select("name").join(best, "name", "left").select("name", "_best.closest", "_best.distance")
