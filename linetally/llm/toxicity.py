"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary texts.

Each class predicts a word's stem (its first bytes) and then the word after the stem. Counts are numbers of different texts that have a
word, so that one text which repeats a word proves little. They are discounted, and fall back on counts of all documents, labelled or
not. So a rare expression says little, unless other words with its stem do. Since even a toxic text is mostly ordinary language, it draws
only a small share of its words from the toxic model. A document's score compares the two log-likelihoods, normalised by length, and is
calibrated on labelled documents that the counts haven't seen.

All counts are exact rows of Spark tables, so the models grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.rows import keyed_rows, read_documents
from linetally.llm.textarrays import LOWER, LOWER_BYTE_VALUES, Texts, prefix_hashes, slices, span_hashes, text_of
from linetally.plans.common import materialize
from linetally.session import ship_package
from linetally.sources.landing import read_table

STEM_BYTES = 6
#: A word's name is 40 bits of its stem's hash, which few stems share in any corpus, and 24 bits that tell the stem's words apart.
FORM_BITS = 24
#: At most this many words, the most frequent ones, are sent to every task (16 MB); all others come by a join.
FREQUENT = 1 << 20
#: What every count loses to the counts that it falls back on.
STEM_DISCOUNT, WORD_DISCOUNT = 1.0, 0.75
#: Share of a toxic text's words that come from the toxic model.
TOXIC_SHARE = 0.003
#: Folds of labelled documents by the checksum of their id: 0 is never learnt from, 4 calibrates.
FOLDS, HELD_OUT, CALIBRATION = 5, 0, 4
#: Hash slots that tell which keys may have a label.
SLOTS = 1 << 20
#: Calibration groups documents by evidence to this many decimals, and expects even odds at ``EVEN`` if there are few labels.
DECIMALS, EVEN = 2, 0.75

_EDGE = np.zeros(256, bool)
_EDGE[list(b".,;:!?\"'()[]-")] = True
CLASSES = ("toxic", "ordinary")
COUNTS = (*CLASSES, "n_all")


def different_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and name of every different word of each text, in the order of texts.

    Words are in lower case and without punctuation at their end.
    """
    starts, ends, firsts = texts.words()
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = text_of(np.arange(len(starts)), firsts)
    for _ in range(3):
        ends = ends - ((ends - starts > 1) & _EDGE[texts.data[ends - 1]])
    prefix = prefix_hashes(LOWER[texts.data], LOWER_BYTE_VALUES)
    stems, forms = span_hashes(prefix, starts, np.minimum(ends, starts + STEM_BYTES)), span_hashes(prefix, starts, ends)
    low = np.uint64((1 << FORM_BITS) - 1)
    words = (stems & ~low | forms & low).view(np.int64)
    order = np.lexsort((words, owner))
    owner, words = owner[order], words[order]
    new = np.ones(len(order), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (words[1:] != words[:-1])
    return owner[new], words[new]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        classes = batch.column("__class").to_numpy()
        for texts in slices(batch.column("__text")):
            owner, words = different_words(texts)
            found, place = np.unique(words, return_inverse=True)
            own = classes[texts.first + owner]
            counts = [np.bincount(place[own == kind], minlength=len(found)) for kind in (1, 0, -1)]
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, counts)], ["word", *COUNTS])


def word_evidence(texts: DataFrame) -> DataFrame:
    """``(word, n_all, evidence)`` from ``__text`` and ``__class``: 1 toxic, 0 ordinary, and -1 once for every text.

    ``evidence`` is the log-likelihood ratio of the word, toxic over ordinary, over the share of toxic words.
    """
    spark = texts.sparkSession
    counts = materialize(spark, texts.mapInArrow(_counted, ", ".join(f"{c} long" for c in ("word", *COUNTS)))
                         .groupBy("word").agg(*[F.sum(c).alias(c) for c in COUNTS])).withColumn("stem", F.shiftright("word", FORM_BITS))
    stems = materialize(spark, counts.groupBy("stem").agg(
        *[F.sum(c).alias(f"stem_{c}") for c in COUNTS], *[F.count_if(F.col(c) > 0).alias(f"{c}_forms") for c in CLASSES]))
    totals = stems.agg(*[F.sum(f"stem_{c}").alias(c) for c in COUNTS],
                       *[F.sum(F.least(f"stem_{c}", F.lit(STEM_DISCOUNT))).alias(f"{c}_spare") for c in CLASSES]).first()

    def likelihood(name: str) -> Column:
        total, of_stem = totals[name] or 0, F.col(f"stem_{name}")
        stem = F.col("stem_n_all") / F.lit(totals.n_all or 1)
        if total:
            stem = (F.greatest(of_stem - STEM_DISCOUNT, F.lit(0.0)) + totals[f"{name}_spare"] * stem) / total
        shared = F.col("n_all") / F.col("stem_n_all")
        own = F.greatest(F.col(name) - WORD_DISCOUNT, F.lit(0.0)) + WORD_DISCOUNT * F.col(f"{name}_forms") * shared
        return stem * F.when(of_stem > 0, own / F.greatest(of_stem, F.lit(1))).otherwise(shared)

    ratio = likelihood("toxic") / likelihood("ordinary")
    return counts.join(stems, "stem").select("word", "n_all", (F.log(1 - TOXIC_SHARE + TOXIC_SHARE * ratio) / TOXIC_SHARE).alias("evidence"))


def frequent_words(evidence: DataFrame) -> tuple[int, pa.Table]:
    """The words that most texts have, at most ``FREQUENT``, with their evidence, and how many texts each of them has at least."""
    sizes = evidence.groupBy("n_all").agg(F.count(F.lit(1)).alias("words")).toArrow().sort_by([("n_all", "descending")])
    within = np.cumsum(sizes["words"].to_numpy()) <= FREQUENT
    least = int(sizes["n_all"].to_numpy()[within].min(initial=np.iinfo(np.int64).max))
    return least, evidence.where(F.col("n_all") >= least).select("word", "evidence").toArrow().sort_by("word")


def calibrate(x: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Logistic slope and offset over ``x`` from toxic and ordinary counts at each value.

    A weak prior (slope 2, even odds at ``EVEN``) decides where there are few labels.
    """
    x = np.stack([x - EVEN, np.ones(len(x))], 1)
    prior, weight = np.array([2.0, 0.0]), np.array([0.5, 0.05])
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - (toxic + ordinary) * p) - weight * (w - prior)
        curve = (x * ((toxic + ordinary) * p * (1 - p))[:, None]).T @ x + np.diag(weight)
        w += np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(max(w[0], 0.1)), float(w[1])


def score_toxicity(df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row of ``df``: ``__row``, key, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``labels`` has key and ``toxic``; of several labels for a key the largest counts. Keys of the held-out fold are never
    learnt from. NULL and empty texts score lowest. Only the texts decide on a score; other columns play no part, and an
    empty table gives no rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    fold = F.crc32(F.coalesce(F.col("__id").cast("string"), F.lit(""))) % FOLDS
    keyed = keyed_rows(df).select("__row", F.col(key).alias("__id"), F.col(text).alias("__text"))
    known = (labels.select(F.col(key).alias("__id"), "toxic").where("toxic is not null and __id is not null")
             .groupBy("__id").agg(F.max("toxic").cast("int").alias("__class")).where(fold != HELD_OUT))
    learnt = materialize(spark, known.where(fold != CALIBRATION))
    # Most texts without a label stay out of the join: at most SLOTS hashes of labelled keys are broadcast.
    slot = F.pmod(F.xxhash64("__id"), F.lit(SLOTS))
    likely = keyed.select("__id", "__text", slot.alias("slot")).join(
        F.broadcast(learnt.select(slot.alias("slot")).distinct()), "slot", "left_semi")
    labelled = likely.join(learnt.hint("merge"), "__id").select("__text", "__class")
    evidence = materialize(spark, word_evidence(labelled.union(keyed.select("__text", F.lit(-1).alias("__class")))))
    least, frequent = frequent_words(evidence)
    shared = spark.sparkContext.broadcast((frequent["word"].to_numpy(), frequent["evidence"].to_numpy()))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, values = shared.value
        for batch in batches:
            for texts in slices(batch.column("__text")):
                owner, words = different_words(texts)
                place = np.minimum(np.searchsorted(names, words), max(len(names) - 1, 0))
                there = names[place] == words if len(names) else np.zeros(len(words), bool)
                total = np.bincount(owner[there], weights=values[place[there]], minlength=len(texts)).astype(float)  # whole numbers if there are none
                ends = np.searchsorted(owner[~there], np.arange(len(texts) + 1)).astype(np.int32)
                own = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [own.column("__row"), own.column("__id"), pa.array(np.bincount(owner, minlength=len(texts))), pa.array(total),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(words[~there]))], ["__row", "__id", "n", "total", "rare"])

    id_type = df.schema[key].dataType.simpleString()
    found = materialize(spark, keyed.mapInArrow(compared, f"__row string, __id {id_type}, n long, total double, rare array<long>")
                        .withColumn("__n", F.monotonically_increasing_id()))
    # No rare word has many rows, since a million others have more.
    rare = found.select("__n", F.explode("rare").alias("word")).join(evidence.where(F.col("n_all") < least), "word")
    sums = rare.groupBy("__n").agg(F.sum("evidence").alias("more"))
    mean = (F.col("total") + F.coalesce("more", F.lit(0.0))) / F.when(F.col("n") > 0, F.col("n"))
    # The mean is never much below -1: a text without anything that toxic texts have.
    x = F.log(F.greatest(F.coalesce(mean, F.lit(-1.0)), F.lit(-1.0)) + 1.1)
    scored = materialize(spark, found.drop("rare").join(sums, "__n", "left").select("__row", "__id", x.alias("x")))
    bins = (scored.join(known.where(fold == CALIBRATION), "__id").groupBy(F.round("x", DECIMALS).alias("value"))
            .agg(F.sum("__class").alias("toxic"), F.sum(1 - F.col("__class")).alias("ordinary")).toArrow())
    slope, offset = calibrate(*(bins[c].to_numpy().astype(float) for c in ("value", "toxic", "ordinary")))
    score = 1 / (1 + F.exp(-((F.col("x") - EVEN) * slope + offset)))
    return scored.select("__row", F.col("__id").alias(key), (fold == HELD_OUT).alias("held_out"), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the ``labels`` table outside the held-out fold."""
    return score_toxicity(read_documents(spark, folder), read_table(spark, folder, "labels")).drop("__row")
