"""From raw documents to token sequences: filter, deduplicate, mix and pack.

Each stage is saved as Parquet in the shared folder before the next one reads it, so a lost
executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm import exactdup, mixing, neardup, packing, quality
from linetally.llm.rows import read_documents, word_count
from linetally.session import new_output_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the default quality policy."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exactdup.drop_exact_duplicates(docs)


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near copies."""
    return neardup.drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out, kept or repeated so that each source meets its share of words."""
    return mixing.mixed_rows(docs, word_count(F.col("text")))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences, one row for each piece of a document with its ids."""
    return packing.pack_sequences(docs)


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", unlike_documents),
    ("source mix", mixed_documents),
    ("token sequences", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; the last stage's saved result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_output_folder(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
