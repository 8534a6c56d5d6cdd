"""A word index over the current posts of the Q&A dump, and searches that read only the part they need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.text import plain_words
from linetally.operators.hotkeys import join_hot_keys
from linetally.plans.common import materialize, output_folder
from linetally.plans.posts import CURRENT_POSTS_SQL, current_posts
from linetally.sinks.text import REPLACE

#: Folders of the index; a word is in one of them. Part of the layout: searches need the number that the index was written with.
BUCKETS = 64
INDEX_COLUMNS = ("word", "post_id", "n", "n_posts", "weight")

# ``words`` has a row for each word occurrence in the current bodies.
_WORDS_SQL = CURRENT_POSTS_SQL + r"""
, words AS (
  SELECT post_id, unnest(string_split_regex(regexp_replace(lower(body), '[^a-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS word
  FROM latest)
"""
POST_SEARCH_INDEX_SQL = _WORDS_SQL + """
, counts AS (SELECT word, post_id, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL)
SELECT word, post_id, n, count(*) OVER (PARTITION BY word) AS n_posts,
       n * ln((SELECT count(*) FROM latest) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts"""


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def word_counts(rows: DataFrame, key: str, words: str) -> DataFrame:
    """``(key, word, n)``: how often each word is in the sorted array ``words`` of a row, and a NULL word once for each row."""
    word = F.col(words)
    # Equal words are neighbours; a run of them ends where the next one starts.
    runs = rows.withColumn("_starts", F.filter(
        F.transform(word, lambda w, i: F.when((i == 0) | (w != F.get(word, i - 1)), i)), lambda i: i.isNotNull()))
    starts = F.col("_starts")
    counted = F.transform(starts, lambda at, k: F.struct(
        F.get(word, at).alias("word"), (F.coalesce(F.get(starts, k + 1), F.size(word)) - at).cast("bigint").alias("n")))
    row = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(1).cast("bigint").alias("n")))
    return runs.select(key, F.inline(F.concat(counted, row)))


def post_search_index(spark: SparkSession, tables: str, output: str | None = None, mode: str = REPLACE) -> DataFrame:
    """``(word, post_id, n, n_posts, weight)``: how much each word tells about each post that has it.

    The index at ``output`` is partitioned by a hash of the word, and the files of each part are sorted by word. So a search opens
    one folder for each of its words, and the scan skips the row groups of other words there. A folder with a word that nearly all
    posts have is written by several tasks.
    """
    path = output_folder(spark, "post_search_index", output, mode)
    # Words are counted within their post's row, so no task holds the words of all its posts. Each post has one NULL besides its
    # words, which counts the posts.
    posts = current_posts(spark, tables, "body").select("post_id", F.sort_array(plain_words("body")).alias("words"))
    counts = materialize(spark, word_counts(posts, "post_id", "words"))
    all_posts, found = counts.where("word is null").count(), counts.where("word is not null")
    spread = materialize(spark, found.groupBy("word").agg(F.count(F.lit(1)).alias("n_posts")))
    weighted = join_hot_keys(found, spread, "word", "n_posts", "post_id").withColumns({
        "weight": F.col("n") * F.log(F.lit(all_posts) / F.col("n_posts")), "bucket": _bucket(F.col("word"))})
    (weighted.select(*INDEX_COLUMNS, "bucket").hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket", "word", "post_id")
     .write.mode(mode).partitionBy("bucket").parquet(path))
    return read_search_index(spark, path)


def read_search_index(spark: SparkSession, path: str, words: list[str] | None = None) -> DataFrame:
    """The index at ``path``, or only the rows of some ``words``, for which nothing else is read."""
    index = spark.read.schema("word string, post_id string, n bigint, n_posts bigint, weight double, bucket int").parquet(path)
    if words is not None:
        buckets = spark.range(1).select(*[_bucket(F.lit(w)) for w in words]).first() if words else []
        index = index.where(F.col("bucket").isin(*buckets) & F.col("word").isin(*words))
    return index.select(*INDEX_COLUMNS)


def search_posts(spark: SparkSession, path: str, query: str, most: int = 10) -> DataFrame:
    """``(post_id, score, n_words)``: the posts that the words of ``query`` tell most about, best first.

    Words are made of the query as of the posts; a post's score is the sum of their weights, ties going to the smaller id.
    """
    words = spark.range(1).select(F.array_distinct(plain_words(F.lit(query)))).first()[0]
    found = read_search_index(spark, path, words).groupBy("post_id").agg(F.sum("weight").alias("score"), F.count(F.lit(1)).alias("n_words"))
    return found.orderBy(F.desc("score"), "post_id").limit(most)
