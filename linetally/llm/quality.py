"""Quality rules kept as a ledger: every rule is evaluated once, policies are applied later.

For each document the ledger holds the measurements and one bit for each rule that it fails. A policy is a
named, versioned set of rules; a document passes when it fails none of them, which is one
bitwise test. What a rule alone removes, or a policy would keep without it, is a
bitwise aggregation over the ledger and never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linetally.llm.rows import read_documents
from linetally.llm.textarrays import SPACE, Texts, mix, prefix_hashes, slices, span_hashes, text_of
from linetally.session import ship_package

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")

#: Rules by bit: a document fails a rule when the condition holds.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 AND 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "2 * n_upper > word_chars",
}
BASE = ("few_words", "repeated_windows")
#: Policies by name and version.
POLICIES = {"base-1": BASE, "strict-1": tuple(RULES)}
DEFAULT_POLICY = "strict-1"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it is one after the first."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The measurements of every text of a slice."""
    data, offsets, n = texts.data, texts.offsets, len(texts)
    if not len(data):
        return {name: np.zeros(n, np.int64) for name in MEASURES}
    starts, ends, firsts = texts.words()
    prefix = prefix_hashes(data)
    words = span_hashes(prefix, starts, ends)
    owner = text_of(np.arange(len(words)), firsts)
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        inside = owner[2:] == owner[:-2]
        salt = mix(owner[2:].astype(np.uint64) + np.uint64(1))
        windows = mix(mix(words[:-2]) + words[1:-1]) + words[2:]
        twice, _ = _repeats(mix(windows)[inside] ^ salt[inside])
        at = np.flatnonzero(inside)[twice]
        for k in range(3):
            repeated[at + k] = True
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.concatenate([line_starts[1:], [len(data)]])
    line_ends = line_ends - ((data[line_ends - 1] == 10) & (line_ends > line_starts))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    of = np.searchsorted(offsets, line_starts, "right") - 1
    _, later = _repeats(span_hashes(prefix, line_starts, line_ends) ^ mix(of.astype(np.uint64) + np.uint64(1)))
    return {
        "n_words": np.diff(firsts),
        "word_chars": _per_text(~SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(of[later], minlength=n),
        "n_repeat_words": np.bincount(owner[repeated], minlength=n),
        "n_lines": np.bincount(of, minlength=n),
        "n_upper": _per_text(_UPPER[data], offsets),
    }


def _measured(text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(texts) for texts in slices(batch.column(text))]
            columns = [np.concatenate([x[name] for x in found] or [np.zeros(0)]).astype(np.int64) for name in MEASURES]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *MEASURES])
    return run


def quality_ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the measurements of its texts and ``failed``, one bit for each rule of ``RULES``.

    Columns of ``df`` named like a measurement or ``failed`` are replaced. A NULL or empty text has
    no words and fails ``few_words``. Repeated rows are measured alike; an empty table gives no rows.
    """
    ship_package(df.sparkSession)
    df = df.drop(*MEASURES, "failed")
    schema = StructType([*df.schema.fields, *(StructField(name, LongType()) for name in MEASURES)])
    bits = F.lit(0).cast("long")
    for k, rule in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(rule), F.lit(1 << k)).otherwise(0)
    return df.mapInArrow(_measured(text), schema).withColumn("failed", bits)


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def passes(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails none of ``rules``."""
    return F.col("failed").bitwiseAND(F.lit(mask(rules))) == 0


def ablation(ledger: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that fail nothing else in the policy."""
    own = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    counts = ledger.groupBy(own.alias("own")).count()
    return (counts.select("own", "count", rules).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("own").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("own") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_only_this")))


def keep_good(df: DataFrame, text: str = "text", policy: str = DEFAULT_POLICY) -> DataFrame:
    """The rows of ``df`` that pass a policy; columns stay as they are."""
    return quality_ledger(df.withColumn("__text", F.col(text)), "__text").where(
        passes(POLICIES[policy])).select(*df.columns)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measurements, its ledger bits and the verdict of the default policy."""
    ledger = quality_ledger(read_documents(spark, folder).select("doc_id", "text")).drop("text")
    return ledger.withColumns({"base_failed": ~passes(BASE), "kept": passes(POLICIES[DEFAULT_POLICY])})
