"""Structured Streaming versions of the jobs: results kept current as landed lines arrive.

Every job reads a folder of landing-table Parquet files as a stream (new files are new
input), keeps its state in the query's checkpoint, and writes either an exactly-once
Parquet sink (row outputs) or a changelog of updated aggregates (see
:mod:`linetally.streaming.changelog`). Start a job with its ``start_*`` function; read
its current result with the matching ``read_*`` function. A stopped query resumes from
its checkpoint without losing or double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linetally.operators import phrases as phrase_ops
from linetally.operators import threads
from linetally.operators import words as word_ops
from linetally.operators.versions import line_digest
from linetally.sources.landing import LANDING_SCHEMA
from linetally.sources.posts import POST_FIELDS, parse_posts_strict
from linetally.sources.prices import parse_delimited_prices
from linetally.streaming.changelog import batch_writer, changelog_writer, current_rows, first_rows

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CHANGES_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

STATE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
#: State partitions of a table with few keys, such as months or areas. Each costs a commit in every micro-batch, however little it holds.
FEW_PARTITIONS = 8


def landing_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """A landing table folder read as a stream of its (file_name, line_no, ingested_at, line) rows."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _use_disk_state(spark: SparkSession) -> None:
    # Aggregation state grows with the number of keys (words, posts, threads), so keep it
    # in RocksDB on local disk rather than on the JVM heap, unless the cluster chose.
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    # A micro-batch then saves what it changed, not whole files of the store.
    if not spark.conf.get(STATE_CHANGES_CONF, None):
        spark.conf.set(STATE_CHANGES_CONF, "true")


def _start_changelog(agg: DataFrame, keys: list[str], checkpoint: str, output: str, name: str, few_keys: bool = False) -> StreamingQuery:
    spark = agg.sparkSession
    _use_disk_state(spark)
    writer = (agg.writeStream.queryName(name).outputMode("update")
              .foreachBatch(changelog_writer(output, keys))
              .option("checkpointLocation", checkpoint))
    # A query takes its number of state partitions from the session when it first starts, and keeps it.
    partitions = spark.conf.get(STATE_PARTITIONS_CONF)
    try:
        if few_keys:
            spark.conf.set(STATE_PARTITIONS_CONF, min(int(partitions), FEW_PARTITIONS))
        return writer.start()
    finally:
        spark.conf.set(STATE_PARTITIONS_CONF, partitions)


def _strict_posts(spark: SparkSession, source: str, files_per_trigger: int | None, keep: tuple[str, ...] = ()) -> DataFrame:
    return parse_posts_strict(landing_stream(spark, source, files_per_trigger), keep=keep)


# Every start function takes ``files_per_trigger``, the most files that one micro-batch reads, so that a
# backlog is worked off in bounded steps.

# --- Aggregations kept current -----------------------------------------------------------

def start_questions_per_month(spark: SparkSession, source: str, checkpoint: str, output: str,
                              files_per_trigger: int | None = None) -> StreamingQuery:
    """Question rows per created month; late rows update their own month, none is dropped."""
    agg = threads.questions_per_month(_strict_posts(spark, source, files_per_trigger))
    return _start_changelog(agg, ["month"], checkpoint, output, "questions_per_month", few_keys=True)


def read_questions_per_month(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["month"]).select("month", "n")


def _thread_state(posts: DataFrame) -> DataFrame:
    keys = threads.thread_keys(posts)
    return keys.groupBy("question_id").agg(
        F.bool_or(~F.col("is_answer")).alias("asked"),
        F.count_if(F.col("is_answer")).alias("n_answers"))


def start_unanswered_strict(spark: SparkSession, source: str, checkpoint: str, output: str,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    """Per thread key: whether a question was seen and how many answers; answers may come first."""
    return _start_changelog(_thread_state(_strict_posts(spark, source, files_per_trigger)), ["question_id"], checkpoint, output, "unanswered_strict")


def read_unanswered_strict(spark: SparkSession, output: str) -> DataFrame:
    state = current_rows(spark, output, ["question_id"])
    return state.where(F.col("asked") & (F.col("n_answers") == 0)).select(F.col("question_id").alias("post_id"))


def start_heavily_answered_strict(spark: SparkSession, source: str, checkpoint: str, output: str,
                                  files_per_trigger: int | None = None) -> StreamingQuery:
    """Strict answer counts per parent id; a parent is flagged once its count passes the threshold."""
    agg = threads.answers_per_question(threads.thread_keys(_strict_posts(spark, source, files_per_trigger)))
    return _start_changelog(agg, ["question_id"], checkpoint, output, "heavily_answered_strict")


def read_heavily_answered_strict(spark: SparkSession, output: str, more_than: int = 20) -> DataFrame:
    counts = current_rows(spark, output, ["question_id"])
    return counts.where(F.col("n_answers") > more_than).select(F.col("question_id").alias("post_id"))


def start_phrase_counts(spark: SparkSession, source: str, checkpoint: str, output: str,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Two-word phrase counts over every post body."""
    return _start_changelog(phrase_ops.phrase_counts(_strict_posts(spark, source, files_per_trigger)), ["phrase"], checkpoint, output,
                            "phrase_counts")


def read_phrase_counts(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["phrase"]).select("phrase", "n")


def start_long_word_counts(spark: SparkSession, source: str, checkpoint: str, output: str,
                           files_per_trigger: int | None = None) -> StreamingQuery:
    """Long-word counts over arriving play lines."""
    return _start_changelog(word_ops.long_word_counts(landing_stream(spark, source, files_per_trigger)), ["word"], checkpoint, output,
                            "long_word_counts")


def read_long_word_counts(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["word"]).select("word", "n")


def start_price_means(spark: SparkSession, source: str, checkpoint: str, output: str,
                      files_per_trigger: int | None = None) -> StreamingQuery:
    """Running sum and count of comma-feed prices per trimmed area."""
    sales = parse_delimited_prices(landing_stream(spark, source, files_per_trigger), keep=())
    agg = sales.groupBy("area").agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n_sales"))
    return _start_changelog(agg, ["area"], checkpoint, output, "price_means", few_keys=True)


def read_price_means(spark: SparkSession, output: str) -> DataFrame:
    state = current_rows(spark, output, ["area"])
    return state.select("area", (F.col("total") / F.col("n_sales")).alias("mean_price"))


def start_posts_latest_version(spark: SparkSession, source: str, checkpoint: str, output: str,
                               files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert arriving dump rows into a current row per post id.

    State per post: the latest row by ``(ingested_at, file_name, line_no)`` and the set of
    SHA-256 digests of its distinct line texts (the version count). Both merge
    idempotently, so replayed rows change nothing; digests keep the state small whatever
    the body length.
    """
    src = landing_stream(spark, source, files_per_trigger).withColumn("line_digest", line_digest("line"))
    posts = parse_posts_strict(src, keep=("file_name", "line_no", "ingested_at", "line_digest"))
    agg = posts.groupBy("post_id").agg(
        F.max_by(F.struct("ingested_at", *POST_FIELDS[1:]),
                 F.struct("ingested_at", "file_name", "line_no")).alias("latest"),
        F.collect_set("line_digest").alias("digests"))
    table = agg.select("post_id", *[F.col(f"latest.{c}").alias(c) for c in POST_FIELDS[1:]],
                       F.col("latest.ingested_at").alias("ingested_at"),
                       F.size("digests").cast("bigint").alias("versions"))
    return _start_changelog(table, ["post_id"], checkpoint, output, "posts_latest_version")


def read_posts_latest_version(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["post_id"]).select("post_id", *POST_FIELDS[1:], "ingested_at", "versions")


# --- Row outputs -------------------------------------------------------------------------

def start_post_ingest(spark: SparkSession, source: str, checkpoint: str, output: str,
                      files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving dump row, split into the six post fields, to a Parquet post table.

    The file sink records committed files in its own log, so each input row is written
    exactly once across stops and restarts; a malformed line stops the query.
    """
    posts = _strict_posts(spark, source, files_per_trigger, keep=("file_name", "line_no"))
    return (posts.writeStream.queryName("post_ingest").outputMode("append").format("parquet")
            .option("path", output).option("checkpointLocation", checkpoint).start())


def read_post_ingest(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("file_name", "line_no", *POST_FIELDS)


def start_daily_questions_watermarked(spark: SparkSession, source: str, checkpoint: str, output: str,
                                      lateness: str = "2 days", files_per_trigger: int | None = None) -> StreamingQuery:
    """Questions per created day; a day closes once the stream is ``lateness`` past it.

    Rows whose created time is older than the watermark when they arrive are dropped, so
    the state holds only open days. Closed days are appended once to a Parquet table.
    Questions without a readable date belong to no day; each micro-batch's progress reports
    how many there were (``observedMetrics["daily_questions"].n_undated``).
    """
    posts = _strict_posts(spark, source, files_per_trigger)
    questions = posts.where(F.col("post_type") == threads.QUESTION)
    # Event time is the created text read as a wall-clock time of the session time zone, or the start
    # of its day where only the date can be read.
    created_at = F.coalesce(F.col("created").try_cast("timestamp_ntz"),
                            F.substring("created", 1, 10).try_cast("timestamp_ntz"))
    timed = (questions.select(created_at.cast("timestamp").alias("created_at"))
             .observe("daily_questions", F.count(F.lit(1)).alias("n_questions"),
                      F.count_if(F.col("created_at").isNull()).alias("n_undated"))
             .where(F.col("created_at").isNotNull()))
    daily = (timed.withWatermark("created_at", lateness)
             .groupBy(F.window("created_at", "1 day")).agg(F.count(F.lit(1)).alias("n_questions"))
             .select(F.col("window.start").cast("timestamp_ntz").cast("date").alias("day"), "n_questions"))
    _use_disk_state(spark)
    return (daily.writeStream.queryName("daily_questions").outputMode("append").format("parquet")
            .option("path", output).option("checkpointLocation", checkpoint).start())


def read_daily_questions(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("day", "n_questions")


# --- First answers -----------------------------------------------------------------------

def start_first_answers(spark: SparkSession, source: str, checkpoint: str, output: str,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Each question once with the answer that landed first, as soon as both have landed, in either order and any time apart.

    The first answer doesn't depend on micro-batches if files arrive in landing order. The state holds, for each question, the first
    landings of both sides and the micro-batches that brought them; the later of these gives the question out. A micro-batch that is
    run again writes the same folder again, so a restarted query tells no question twice; a malformed line stops it.
    """
    posts = _strict_posts(spark, source, files_per_trigger, keep=("file_name", "line_no", "ingested_at"))
    # The time is fixed for a micro-batch, also when it is run again after a restart.
    rows = (threads.thread_keys(posts, keep=("post_id", "file_name", "line_no", "ingested_at"))
            .withColumn("batch_time", F.current_timestamp()))
    is_answer = F.col("is_answer")
    state = rows.groupBy("question_id").agg(
        F.min(F.when(~is_answer, F.col("ingested_at"))).alias("asked_at"), F.min(F.when(~is_answer, F.col("batch_time"))).alias("asked_in"),
        F.min(F.when(is_answer, F.struct("ingested_at", "file_name", "line_no", "post_id"))).alias("answer"),
        F.min(F.when(is_answer, F.col("batch_time"))).alias("answered_in"))
    both = F.col("asked_in").isNotNull() & F.col("answered_in").isNotNull()
    found = state.where(both & (F.greatest("asked_in", "answered_in") == F.current_timestamp())).select(
        "question_id", F.col("answer.post_id").alias("answer_id"), F.col("answer.ingested_at").alias("answered_at"),
        F.greatest("answer.ingested_at", "asked_at").alias("notified_at"))
    _use_disk_state(spark)
    return (found.writeStream.queryName("first_answers").outputMode("update").foreachBatch(batch_writer(output))
            .option("checkpointLocation", checkpoint).start())


def read_first_answers(spark: SparkSession, output: str) -> DataFrame:
    return first_rows(spark, output, ["question_id"]).select("question_id", "answer_id", "answered_at", "notified_at")
