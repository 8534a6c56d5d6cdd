"""Secrets in texts, told apart by how many owners share them.

Patterns find candidates with their places. Each candidate value is then counted over the whole
corpus by distinct repositories, owners and texts: a value that several owners have in different texts is a copied example. One that
stays with a single owner, or in copies of a single text, looks like a live credential. Everything runs as SQL expressions; only the candidates are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.rows import keyed_rows, read_documents
from linetally.plans.common import materialize

#: Kind, pattern, group that holds the value, and its least length. The first three kinds are the base; the
#: others are private keys (also with header lines or escaped line breaks), access tokens of code hosts and signed web tokens.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}+", 0, 32),
    ("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\s\\nr]{1,8}+[A-Z][A-Za-z-]{1,40}+:[^\n\\]{1,200}+){0,8}+[A-Za-z0-9+/=\s\\]{16,}+", 0, 16),
    ("host", r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-)[A-Za-z0-9_-]{20,}+", 0, 20),
    ("signed", r"\beyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+", 0, 20),
)
BASE_KINDS = 3
#: A value that more owners than this have, in more texts than this, is a copied example.
LIVE_OWNERS = 1


def _matches(number: int) -> Column:
    """Every match of a kind with the text before it, which gives the places later."""
    _, pattern, _, _ = KINDS[number]
    text = F.col("__text")
    found = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
        lambda match, gap: F.struct(F.lit(number).alias("kind"), match.alias("match"), F.char_length(gap).alias("gap")))
    numbered = F.transform(F.filter(found, lambda m: m["match"].isNotNull()), lambda m, i: F.struct(
        m["kind"].alias("kind"), i.alias("nth"), m["gap"].alias("gap"), m["match"].alias("match")))
    return F.when(text.rlike(pattern), numbered).otherwise(F.array().cast(
        "array<struct<kind: int, nth: int, gap: int, match: string>>"))


def find_candidates(keyed: DataFrame) -> DataFrame:
    """One row for each candidate of ``keyed`` (``__row``, ``__text`` and others): kind, value, start and end.

    Places count code points; matches of a kind don't overlap, and those that are too short are dropped.
    """
    rows = keyed.withColumn("m", F.explode(F.concat(*[_matches(k) for k in range(len(KINDS))]))).drop("__text")
    order = Window.partitionBy("__row", "m.kind").orderBy("m.nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.char_length("m.match")
    rows = rows.withColumn("end", F.sum(F.col("m.gap") + length).over(order)).withColumn("start", F.col("end") - length)
    value, least = F.col("m.match"), F.lit(0)
    for k, (_, pattern, group, shortest) in enumerate(KINDS):
        if group:
            value = F.when(F.col("m.kind") == k, F.regexp_extract("m.match", pattern, group)).otherwise(value)
        least = F.when(F.col("m.kind") == k, shortest).otherwise(least)
    return (rows.withColumns({"kind": F.col("m.kind"), "value": value, "least": least})
            .where(F.char_length("value") >= F.col("least")).drop("m", "least"))


def _listed(condition: Column) -> Column:
    """``kind:start:end`` of the spans that meet a condition, by start and then kind, comma-joined."""
    spans = F.sort_array(F.collect_list(F.when(condition, F.struct("start", "kind", "end"))))
    names = F.array(*[F.lit(name) for name, *_ in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(df: DataFrame, text: str = "text", key: str = "doc_id", owner: str = "source",
                 repository: str = "doc_id") -> DataFrame:
    """For each row of ``df``: ``__row``, key, counts by kind, span lists, and how many values look live or copied.

    ``spans`` lists all spans and ``live_spans`` those whose value looks live; ``n_live`` and ``n_copied`` count both sides. NULL owners are one owner. A NULL text counts as empty and has no
    spans. Repeated rows are reported each on their own; an empty table gives no rows.
    """
    keyed = keyed_rows(df)
    found = materialize(df.sparkSession, find_candidates(keyed.select(
        "__row", F.col(owner).alias("owner"), F.col(repository).alias("repository"), F.xxhash64(text).alias("content"), F.col(text).alias("__text"))))
    places = found.select(F.sha2("value", 256).alias("digest"), "owner", "repository").distinct()
    owners = (places.groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("repositories"))
              .groupBy("digest").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    texts = (found.select(F.sha2("value", 256).alias("digest"), "content").distinct()
             .groupBy("digest").agg(F.count(F.lit(1)).alias("texts")))
    judged = found.withColumn("digest", F.sha2("value", 256)).join(owners.join(texts, "digest"), "digest")
    live = F.least("owners", "texts") <= LIVE_OWNERS
    base = F.col("kind") < BASE_KINDS
    counts = [F.count_if(F.col("kind") == k).alias(f"n_{KINDS[k][0]}") for k in range(BASE_KINDS)]
    each = judged.groupBy("__row").agg(
        *counts, _listed(base).alias("base"), _listed(F.lit(True)).alias("spans"), _listed(live).alias("live_spans"),
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"), F.max("repositories").alias("most_repositories"))
    numbers = [f"n_{KINDS[k][0]}" for k in range(BASE_KINDS)]
    zero = F.lit(0).cast("long")
    return keyed.select("__row", F.col(key).alias(key)).join(each, "__row", "left").select(
        "__row", key, *[F.coalesce(n, zero).alias(n) for n in numbers],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("spans", "live_spans")],
        *[F.coalesce(n, zero).alias(n) for n in ("n_live", "n_copied", "most_repositories")])


def scan_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; a document is a repository, and its source the owner."""
    return find_secrets(read_documents(spark, folder)).drop("__row")
