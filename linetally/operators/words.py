"""Word and vowel analysis of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import VOWELS, char_count, long_words
from linetally.operators.topk import top_k, top_k_per_group


def long_word_tokens(cells: DataFrame, text: str = "line", keep: tuple[str, ...] = ("file_name", "line_no"),
                     min_len: int = 7) -> DataFrame:
    """One row per long-word occurrence, with the ``keep`` columns of its source row.

    See :func:`linetally.functions.long_words` for the tokenisation. NULL cells give no
    row; repeated rows give repeated words, so the result is a bag.
    """
    return (cells.where(F.col(text).isNotNull())
            .select(*keep, F.explode(long_words(F.col(text), min_len)).alias("word")))


def long_word_counts(cells: DataFrame, text: str = "line", min_len: int = 7,
                     by: tuple[str, ...] = ()) -> DataFrame:
    """``(by..., word, n)``: occurrences of each long word, optionally per ``by`` group.

    Counting is a hash aggregate with map-side partial counts, so a very frequent word
    costs one row per task in the shuffle, not one per occurrence.
    """
    tokens = long_word_tokens(cells, text, keep=by, min_len=min_len)
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def long_word_spread(cells: DataFrame, text: str = "line", file: str = "file_name",
                     min_len: int = 7) -> DataFrame:
    """``(word, n_files, n)``: how many files use each long word and how often it occurs.

    Counted per ``(file, word)`` first and then per word, each step a hash aggregate with
    map-side partial results, so neither a common word nor a large file is gathered whole.
    """
    per_file = long_word_counts(cells, text, min_len, by=(file,))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n"))


def signature_words(cells: DataFrame, k: int = 5, text: str = "line", file: str = "file_name",
                    min_len: int = 7) -> DataFrame:
    """``(file, rank, word, n)``: per file, the ``k`` most frequent long words no other file
    uses; ties go to the smaller word.

    The per-word aggregate that counts files also keeps the smallest file name, which for
    a word of one file is that file, so no join is needed; the per-file choice keeps at
    most ``k`` rows per task and file before it shuffles.
    """
    per_file = long_word_counts(cells, text, min_len, by=(file,))
    own = (per_file.groupBy("word")
           .agg(F.count(F.lit(1)).alias("_files"), F.min(file).alias(file), F.sum("n").alias("n"))
           .where(F.col("_files") == 1))
    best = top_k_per_group(own, [file], [F.col("n").desc(), F.col("word").asc()], k)
    return best.select(file, "rank", "word", "n")


def top_long_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, word, n)`` for the ``k`` most frequent words; ties go to the smaller word."""
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k).select("rank", "word", "n")


def approx_distinct_long_words(cells: DataFrame, text: str = "line", min_len: int = 7,
                               rsd: float = 0.02) -> DataFrame:
    """One row: ``distinct_words``, a HyperLogLog++ estimate of the distinct long words.

    ``rsd`` is the relative standard deviation of the sketch; 0.02 keeps the estimate
    within 5 % of the truth far more often than 95 % of runs. Memory per task is fixed by
    ``rsd``, whatever the corpus size.
    """
    tokens = long_word_tokens(cells, text, keep=(), min_len=min_len)
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def vowel_counts(cells: DataFrame, text: str = "line", by: tuple[str, ...] = (),
                 vowels: tuple[str, ...] = VOWELS) -> DataFrame:
    """``(by..., vowel, n)``: occurrences of each lowercase vowel, exactly as written.

    Each row contributes one partial sum per vowel (string length minus the length with the
    vowel removed), so no row per character is ever created. Vowels that never occur have
    no row.
    """
    src = cells.where(F.col(text).isNotNull())
    sums = src.groupBy(*by).agg(*[F.sum(char_count(F.col(text), v)).alias(v) for v in vowels])
    long_form = sums.unpivot(list(by), list(vowels), "vowel", "n")
    return long_form.where(F.col("n") > 0).select(*by, "vowel", F.col("n").cast("bigint").alias("n"))
