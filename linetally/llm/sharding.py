"""Reproducible global shuffle into shards of equal row counts.

Every row gets a global row number in key order. A Feistel network permutes these numbers,
and cycle walking keeps the permuted number below the row count. Shard and slot follow from
the permuted number alone, so the place of any row can be computed without reading the data,
and a rerun or another cluster gives the same shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.rows import number_rows, read_documents

ROUNDS = 6
SHARDS = 40
SEED = 20_240_901


def _sides(n: int) -> tuple[int, int]:
    """Two factors whose product is at least ``n`` and exceeds it by less than one factor."""
    left = max(1, math.isqrt(max(n, 1) - 1) + 1)
    return left, max(1, -(-n // left))


def _quotient(value: Column, by: int) -> Column:
    """Whole-number division of values below 2**53."""
    return ((value - value % by) / by).cast("long")


def feistel(position: Column, n: int, seed: int = SEED) -> Column:
    """Permute ``[0, a * b)``, the smallest product of two near-equal factors that covers ``n``.

    The halves are residues modulo the factors instead of bit strings, so few positions fall
    outside ``[0, n)`` and need another step.
    """
    a, b = _sides(n)
    left, right = _quotient(position, b), position % b
    for k in range(ROUNDS):
        if k % 2:
            right = (right + F.pmod(F.xxhash64(left, F.lit(k), F.lit(seed)), F.lit(b))) % b
        else:
            left = (left + F.pmod(F.xxhash64(right, F.lit(k), F.lit(seed)), F.lit(a))) % a
    return left * b + right


def longest_walk(spark: SparkSession, n: int, seed: int = SEED) -> int:
    """How many further steps bring every position that leaves ``[0, n)`` back into it.

    Follows the positions outside, fewer than the square root of ``n`` plus one, until none is
    left or those left only circle outside, where no row starts.
    """
    a, b = _sides(n)
    outside, left, steps = spark.range(n, a * b, 1, 1).toDF("p"), a * b - n, 0
    while left:
        outside = outside.select(feistel(F.col("p"), n, seed).alias("p")).where(F.col("p") >= n)
        now = outside.count()
        steps += 1
        if now == left:
            break
        left = now
    return steps


def permuted(spark: SparkSession, position: Column, n: int, seed: int = SEED) -> Column:
    """The place of row number ``position`` in the shuffle of ``n`` rows."""
    steps = longest_walk(spark, n, seed)
    first = feistel(position, n, seed)
    if not steps:
        return first
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), first,
                       lambda p, _: F.when(p < n, p).otherwise(feistel(p, n, seed)))


def shuffle_into_shards(df: DataFrame, order: list[str], shards: int, seed: int = SEED) -> DataFrame:
    """Add ``row_number``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``order`` names the columns that identify a row; NULLs come first and rows equal in all of
    them take neighbouring numbers. Row counts of shards differ by one at most. An empty table gives no
    rows. Other columns are kept; columns named like the three added ones are replaced.
    """
    spark = df.sparkSession
    numbered = number_rows(df, order, "row_number")
    n = numbered.count()
    if not n:
        return numbered.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    return (numbered.withColumn("__to", permuted(spark, F.col("row_number"), n, seed))
            .withColumns({"shard": (F.col("__to") % shards).cast("int"),
                          "slot": _quotient(F.col("__to"), shards)})
            .drop("__to"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts (law ``rows``).

    One row per document: its size (UTF-8 bytes plus 16), the checksum of its text, shard and
    slot. A NULL text counts as empty. ``grown_shard`` is NULL, since adding a shard deals anew.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number")
