"""Shared row helpers: reading documents, word counts and gapless row numbers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.plans.common import materialize
from linetally.session import new_output_folder
from linetally.sources.landing import read_table

#: A word is a maximal run of characters other than space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition here


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return read_table(spark, folder, "documents")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def save_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared one and read back: compressed, for whole texts."""
    path = new_output_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add ``name``: the row's place, from 0 and without gaps, in the global ``order``.

    The rows are range-sorted, so no task holds them all, and saved, so that the numbers stay
    the same if an executor is lost. Only one count per partition is broadcast. Rows equal in
    ``order`` follow each other in any order. An existing column ``name`` is replaced.
    """
    placed = materialize(df.sparkSession, (
        df.drop(name).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("__place", F.monotonically_increasing_id())))
    part = F.shiftright("__place", _LOCAL_BITS).alias("__part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    local = F.col("__place").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (placed.withColumn("__part", part).join(F.broadcast(offsets), "__part")
            .withColumn(name, F.col("__offset") + local)
            .drop("__part", "__offset", "__place"))


def keyed_rows(df: DataFrame) -> DataFrame:
    """Add ``__row``, a text that names each row for good, even for repeated rows.

    Rows of files are named by file and position, which costs nothing and holds for every later
    scan. Other frames are saved first, since their row order may change when they run again.
    A frame that has ``__row`` already is returned as it is.
    """
    if "__row" in df.columns:
        return df
    try:
        return df.withColumn("__row", F.concat_ws(":", F.col("_metadata.row_index"), F.col("_metadata.file_path")))
    except AnalysisException:
        return materialize(df.sparkSession, df.withColumn("__row", F.monotonically_increasing_id().cast("string")))
