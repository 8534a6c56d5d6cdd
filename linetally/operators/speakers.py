"""Who speaks in a play's scenes, and how much; a scene may be of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.text import before_first, java_trim, plain_words
from linetally.sources.lines import scan_text_lines

#: Lines of a scene that one task reads in order.
STRETCH = 100_000


def scene_lines(cells: DataFrame) -> DataFrame:
    """``(file_name, line_no, piece, line, speaker)`` for every trimmed line that isn't empty, copies of a cell once.

    ``speaker`` is set on speaker lines: ASCII capitals and spaces with one full stop at the end.
    """
    cells = cells.where("line is not null").dropDuplicates(["file_name", "line_no"])
    lines = scan_text_lines(cells).withColumn("line", java_trim("line")).where("line <> ''")
    name = F.regexp_extract("line", r"^([A-Z][A-Z ]*+)\.\z", 1)
    return lines.withColumn("speaker", F.when(name != "", name))


def is_spoken() -> Column:
    """Whether a line of a scene is neither a speaker line nor a stage direction (``[...]``)."""
    return F.col("speaker").isNull() & ~(F.col("line").startswith("[") & F.col("line").endswith("]"))


def speaking_parts(cells: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``(play, speaker, n_scenes, n_speeches, n_lines)`` of every character with a speaker line.

    A play is the part of ``file_name`` before its first ``/``, and a file is a scene. A line is spoken by the last speaker
    before it in the file; lines before the first speaker and stage directions (``[...]``) belong to nobody.

    Each file is read in stretches of line numbers. A stretch adds up its lines by speaker, those before its own first speaker
    apart; the last speaker of the stretches before it gets them. So no task needs a whole file.
    """
    lines = scene_lines(cells).withColumn("_stretch", F.floor(F.col("line_no") / stretch))
    at = F.struct("line_no", "piece")
    so_far = Window.partitionBy("file_name", "_stretch").orderBy("line_no", "piece")
    spoken = is_spoken()
    counted = lines.select("file_name", "_stretch", at.alias("_at"), "speaker", spoken.alias("_spoken"),
                           F.last("speaker", ignorenulls=True).over(so_far).alias("_who")).groupBy("file_name", "_stretch", "_who").agg(
        F.count("speaker").alias("n_speeches"), F.count_if("_spoken").alias("n_lines"), F.max("_at").alias("_last"))
    # One row for each stretch: its last speaker, if any, and the lines that wait for one from before.
    ends = counted.groupBy("file_name", "_stretch").agg(
        F.max_by("_who", F.when(F.col("_who").isNotNull(), F.col("_last"))).alias("_who"),
        F.sum(F.when(F.col("_who").isNull(), F.col("n_lines"))).alias("n_lines"))
    before = Window.partitionBy("file_name").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("file_name", F.last("_who", ignorenulls=True).over(before).alias("_who"), F.lit(0).cast("bigint").alias("n_speeches"), "n_lines")
    parts = counted.select("file_name", "_who", "n_speeches", "n_lines").unionByName(carried.where("n_lines > 0")).where("_who is not null")
    scenes = parts.groupBy("file_name", "_who").agg(F.sum("n_speeches").alias("n_speeches"), F.sum("n_lines").alias("n_lines"))
    return scenes.groupBy(before_first("file_name", "/").alias("play"), F.col("_who").alias("speaker")).agg(
        F.count(F.lit(1)).alias("n_scenes"), F.sum("n_speeches").alias("n_speeches"), F.sum("n_lines").alias("n_lines"))


def dialogue_network(cells: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``(play, speaker_a, speaker_b, n_scenes, n_exchanges)`` of every two characters who speak in the same scene.

    An exchange is a change of speaker within a scene, whatever stands between the two speaker lines. The smaller name comes first.

    Each file is read in stretches of line numbers. A stretch gives the exchanges inside it, and its first and last speaker, from
    which those across its borders follow. So no task needs a whole file. Scenes are paired up from their casts, one row for a character.
    """
    named = scene_lines(cells).where("speaker is not null").select(
        "file_name", "line_no", "piece", "speaker", F.floor(F.col("line_no") / stretch).alias("_stretch"))
    inside = Window.partitionBy("file_name", "_stretch").orderBy("line_no", "piece")
    # A stretch's rows by who spoke before: NULL for its first line, which waits for the stretch before it.
    turns = named.withColumn("_before", F.lag("speaker").over(inside)).groupBy("file_name", "_stretch", "_before", "speaker").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("line_no", "piece")).alias("_last"))
    ends = turns.groupBy("file_name", "_stretch").agg(
        F.max_by("speaker", "_last").alias("_to_next"), F.max(F.when(F.col("_before").isNull(), F.col("speaker"))).alias("speaker"))
    across = ends.select("file_name", F.lag("_to_next").over(Window.partitionBy("file_name").orderBy("_stretch")).alias("_before"),
                         "speaker", F.lit(1).cast("bigint").alias("n"))
    play = before_first("file_name", "/").alias("play")
    exchanges = turns.select("file_name", "_before", "speaker", "n").unionByName(across).where("_before <> speaker").select(
        play, F.least("_before", "speaker").alias("speaker_a"), F.greatest("_before", "speaker").alias("speaker_b"),
        F.lit(0).cast("bigint").alias("n_scenes"), F.col("n").alias("n_exchanges"))
    cast = turns.select("file_name", "speaker").distinct()
    shared = cast.withColumnRenamed("speaker", "speaker_a").join(cast.withColumnRenamed("speaker", "speaker_b"), "file_name").where(
        "speaker_a < speaker_b").select(play, "speaker_a", "speaker_b", F.lit(1).cast("bigint").alias("n_scenes"), F.lit(0).cast("bigint").alias("n_exchanges"))
    return shared.unionByName(exchanges).groupBy("play", "speaker_a", "speaker_b").agg(
        F.sum("n_scenes").alias("n_scenes"), F.sum("n_exchanges").alias("n_exchanges"))


def spoken_word_counts(cells: DataFrame) -> DataFrame:
    """``(play, word, n)``: how often each word is spoken in each play."""
    words = scene_lines(cells).where(is_spoken()).select(before_first("file_name", "/").alias("play"), F.explode(plain_words("line")).alias("word"))
    return words.groupBy("play", "word").agg(F.count(F.lit(1)).alias("n"))
