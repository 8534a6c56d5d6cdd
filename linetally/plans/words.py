"""Jobs over the play text (``script_lines``): long words and vowels.

Each public function takes a session and the folder holding the landing tables, and
returns the result as a DataFrame. Jobs that also publish text output take an
``output`` folder (a fresh one under the shared root when omitted). The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import speakers, style
from linetally.operators import words as ops
from linetally.plans.common import lines_of, materialize, output_folder, write_job_result
from linetally.sinks.text import REFUSE, REPLACE, text_of, tsv_line, with_positions, write_positioned_text
from linetally.sources.landing import POST_DUMP, SCRIPT_LINES
from linetally.sources.lines import scan_text_lines as scan_cells

# Long words in DuckDB: cells split into lines, non-letters deleted, lowercased, split at spaces.
_LONG_WORDS_SQL = r"""
WITH pieces AS (
  SELECT file_name, line_no, unnest(regexp_split_to_array(line, '\r\n|\r|\n')) AS piece
  FROM {table} WHERE line IS NOT NULL),
tokens AS (
  SELECT file_name, line_no,
         unnest(string_split(lower(regexp_replace(piece, '[^A-Za-z \t\n\x0B\f\r]', '', 'g')), ' ')) AS word
  FROM pieces)
"""

LONG_WORD_COUNTS_SQL = _LONG_WORDS_SQL.format(table="script_lines") + """
SELECT word, count(*) AS n FROM tokens WHERE length(word) >= 7 GROUP BY word
"""

LONG_WORD_COUNTS_POSTS_SQL = _LONG_WORDS_SQL.format(table="post_dump") + """
SELECT word, count(*) AS n FROM tokens WHERE length(word) >= 7 GROUP BY word
"""

LONG_WORD_TOKENS_SQL = _LONG_WORDS_SQL.format(table="script_lines") + """
SELECT file_name, line_no, word FROM tokens WHERE length(word) >= 7
"""

LONG_WORD_COUNTS_BY_FILE_SQL = _LONG_WORDS_SQL.format(table="script_lines") + """
SELECT file_name, word, count(*) AS n FROM tokens WHERE length(word) >= 7 GROUP BY file_name, word
"""

LONG_WORD_SPREAD_SQL = _LONG_WORDS_SQL.format(table="script_lines") + """
SELECT word, count(DISTINCT file_name) AS n_files, count(*) AS n FROM tokens WHERE length(word) >= 7 GROUP BY word
"""

SIGNATURE_WORDS_SQL = _LONG_WORDS_SQL.format(table="script_lines") + """
, per_word AS (
  SELECT word, min(file_name) AS file_name, count(*) AS n FROM tokens WHERE length(word) >= 7
  GROUP BY word HAVING count(DISTINCT file_name) = 1),
ranked AS (
  SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS INTEGER) AS rank,
         word, n
  FROM per_word)
SELECT file_name, rank, word, n FROM ranked WHERE rank <= 5
"""

# Lines of each scene with their speaker, copies of a cell once.
_SPOKEN_LINES_SQL = r"""
WITH cells AS (SELECT DISTINCT file_name, line_no, line FROM script_lines WHERE line IS NOT NULL),
parts AS (SELECT file_name, line_no, regexp_split_to_array(line, '\r\n|\r|\n') AS p FROM cells),
pieces AS (SELECT file_name, line_no, p, unnest(range(1, len(p) + 1)) AS i FROM parts),
lines AS (SELECT file_name, line_no, i, regexp_replace(p[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line FROM pieces),
kinds AS (
  SELECT *, CASE WHEN regexp_full_match(line, '[A-Z][A-Z ]*\.') THEN line[:-2] END AS named FROM lines WHERE line <> ''),
spoken AS (
  SELECT *, split_part(file_name, '/', 1) AS play,
         last_value(named IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no, i) AS speaker
  FROM kinds)
"""

SPEAKING_PARTS_SQL = _SPOKEN_LINES_SQL + """
SELECT play, speaker, count(DISTINCT file_name) AS n_scenes, count(named) AS n_speeches,
       count(*) FILTER (WHERE named IS NULL AND NOT (line LIKE '[%' AND line LIKE '%]')) AS n_lines
FROM spoken WHERE speaker IS NOT NULL GROUP BY play, speaker
"""

DIALOGUE_NETWORK_SQL = _SPOKEN_LINES_SQL + """
, named_lines AS (
  SELECT play, file_name, speaker, lag(speaker) OVER (PARTITION BY file_name ORDER BY line_no, i) AS before
  FROM spoken WHERE named IS NOT NULL),
roles AS (SELECT DISTINCT play, file_name, speaker FROM named_lines),
exchanges AS (
  SELECT play, least(before, speaker) AS speaker_a, greatest(before, speaker) AS speaker_b, count(*) AS n
  FROM named_lines WHERE before <> speaker GROUP BY ALL),
scenes AS (
  SELECT a.play, a.speaker AS speaker_a, b.speaker AS speaker_b, count(*) AS n_scenes
  FROM roles a JOIN roles b ON a.file_name = b.file_name AND a.speaker < b.speaker GROUP BY ALL)
SELECT play, speaker_a, speaker_b, n_scenes, coalesce(n, 0) AS n_exchanges
FROM scenes LEFT JOIN exchanges USING (play, speaker_a, speaker_b)
"""

CLOSEST_PLAY_BY_STYLE_SQL = _SPOKEN_LINES_SQL + r"""
, words AS (
  SELECT play, unnest(string_split_regex(regexp_replace(lower(line), '[^a-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS word
  FROM spoken WHERE named IS NULL AND NOT (line LIKE '[%' AND line LIKE '%]')),
counts AS (SELECT play, word, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL),
sizes AS (SELECT play, sum(n) AS size FROM counts GROUP BY play),
markers AS (SELECT word FROM counts GROUP BY word ORDER BY sum(n) DESC, word LIMIT 150),
rates AS (
  SELECT s.play, m.word, coalesce(c.n, 0) / s.size AS rate
  FROM sizes s CROSS JOIN markers m LEFT JOIN counts c ON c.play = s.play AND c.word = m.word),
spread AS (SELECT word, CASE WHEN min(rate) < max(rate) THEN stddev_pop(rate) END AS deviation FROM rates GROUP BY word),
distances AS (
  SELECT a.play, b.play AS closest, avg(coalesce(abs(a.rate - b.rate) / deviation, 0)) AS distance
  FROM rates a JOIN rates b ON a.word = b.word AND a.play <> b.play JOIN spread s ON s.word = a.word GROUP BY ALL)
SELECT play, closest, distance FROM sizes LEFT JOIN distances USING (play)
QUALIFY row_number() OVER (PARTITION BY play ORDER BY round(distance, 12), closest) = 1
"""

TOP_LONG_WORDS_SQL = _LONG_WORDS_SQL.format(table="script_lines") + """
, counts AS (SELECT word, count(*) AS n FROM tokens WHERE length(word) >= 7 GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 20
"""

EXPORT_WORD_COUNTS_SQL = _LONG_WORDS_SQL.format(table="script_lines") + """
, counts AS (SELECT word, count(*) AS n FROM tokens WHERE length(word) >= 7 GROUP BY word)
SELECT row_number() OVER (ORDER BY encode(word)) AS position, word || chr(9) || CAST(n AS VARCHAR) AS text
FROM counts
"""

SCAN_TEXT_LINES_SQL = r"""
SELECT file_name, line_no, CAST(p.i AS INTEGER) AS piece, p.parts[p.i] AS line
FROM (SELECT file_name, line_no, parts, unnest(range(1, len(parts) + 1)) AS i
      FROM (SELECT file_name, line_no, regexp_split_to_array(line, '\r\n|\r|\n') AS parts
            FROM script_lines WHERE line IS NOT NULL)) AS p
"""

VOWEL_COUNTS_SQL = """
WITH v(vowel) AS (VALUES ('a'), ('e'), ('i'), ('o'), ('u'))
SELECT vowel, CAST(sum(length(line) - length(replace(line, vowel, ''))) AS BIGINT) AS n
FROM script_lines, v WHERE line IS NOT NULL GROUP BY vowel HAVING n > 0
"""

VOWEL_COUNTS_BY_FILE_SQL = """
WITH v(vowel) AS (VALUES ('a'), ('e'), ('i'), ('o'), ('u'))
SELECT file_name, vowel, CAST(sum(length(line) - length(replace(line, vowel, ''))) AS BIGINT) AS n
FROM script_lines, v WHERE line IS NOT NULL GROUP BY file_name, vowel HAVING n > 0
"""


def _script(spark: SparkSession, tables: str) -> DataFrame:
    return lines_of(spark, tables, SCRIPT_LINES)


def long_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``(word, n)``: long-word occurrences over the whole play corpus."""
    return ops.long_word_counts(_script(spark, tables))


def long_word_count_job(spark: SparkSession, tables: str, output: str | None = None,
                        mode: str = REFUSE) -> DataFrame:
    """The word-analysis job: long-word counts written as ``word<TAB>n`` lines in word order.

    It refuses to run when the output folder already exists, so no earlier result is replaced.
    """
    counts = long_word_counts(spark, tables)
    return write_job_result(spark, counts, "long_word_count", output, ["word"],
                            tsv_line(["word"], ["n"]), mode)


def long_word_count_posts(spark: SparkSession, tables: str, output: str | None = None,
                          mode: str = REFUSE) -> DataFrame:
    """The word-analysis job run on whole post dump lines (id, tab and fields included).

    Digits are deleted but the tab after the id is kept, so a line's first word starts
    with a tab.
    """
    counts = ops.long_word_counts(lines_of(spark, tables, POST_DUMP))
    return write_job_result(spark, counts, "long_word_count_posts", output, ["word"],
                            tsv_line(["word"], ["n"]), mode)


def vowel_count_job(spark: SparkSession, tables: str, output: str | None = None,
                    mode: str = REPLACE) -> DataFrame:
    """The vowel-analysis job: ``(vowel, n)`` written as ``vowel<TAB>n`` lines in vowel order."""
    counts = ops.vowel_counts(_script(spark, tables))
    return write_job_result(spark, counts, "vowel_count", output, ["vowel"],
                            tsv_line(["vowel"], ["n"]), mode)


def scan_text_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of every scene cell, blank lines kept: ``(file_name, line_no, piece, line)``."""
    return scan_cells(_script(spark, tables))


def long_word_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per long-word occurrence with the ``file_name`` and ``line_no`` it came from."""
    return ops.long_word_tokens(_script(spark, tables))


def long_word_counts_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """``(file_name, word, n)``: long-word counts per scene file."""
    return ops.long_word_counts(_script(spark, tables), by=("file_name",))


def vowel_counts_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """``(file_name, vowel, n)``: lowercase vowel counts per scene file."""
    return ops.vowel_counts(_script(spark, tables), by=("file_name",))


def top_long_words(spark: SparkSession, tables: str) -> DataFrame:
    """``(rank, word, n)``: the 20 most frequent long words."""
    return ops.top_long_words(long_word_counts(spark, tables), 20)


def approx_distinct_long_words(spark: SparkSession, tables: str) -> DataFrame:
    """One row: estimated number of distinct long words in the play corpus."""
    return ops.approx_distinct_long_words(_script(spark, tables))


def export_word_counts_tsv(spark: SparkSession, tables: str, output: str | None = None,
                           mode: str = REPLACE) -> DataFrame:
    """Write long-word counts as sorted ``word<TAB>n`` files; return ``(position, text)`` per line."""
    path = output_folder(spark, "word_counts_tsv", output, mode)
    counts = long_word_counts(spark, tables)
    line = F.concat(F.col("word"), F.lit("\t"), text_of("n"))
    ordered, positioned = with_positions(counts, ["word"], line)
    write_positioned_text(ordered, path, mode)
    return materialize(spark, positioned)


def long_word_spread(spark: SparkSession, tables: str) -> DataFrame:
    """``(word, n_files, n)``: per long word, how many scene files use it and how often it
    occurs, to tell words common to the whole play from words of a single scene."""
    return ops.long_word_spread(_script(spark, tables))


def signature_words(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """``(file_name, rank, word, n)``: per scene file, the five most frequent long words
    that no other scene uses, which characterise a scene better than its common words."""
    return ops.signature_words(_script(spark, tables), k)


def speaking_parts(spark: SparkSession, tables: str) -> DataFrame:
    """``(play, speaker, n_scenes, n_speeches, n_lines)``: how large every part of every play is."""
    return speakers.speaking_parts(lines_of(spark, tables, SCRIPT_LINES))


def dialogue_network(spark: SparkSession, tables: str) -> DataFrame:
    """``(play, speaker_a, speaker_b, n_scenes, n_exchanges)``: who shares scenes with whom, and how often one answers the other."""
    return speakers.dialogue_network(lines_of(spark, tables, SCRIPT_LINES))


def closest_play_by_style(spark: SparkSession, tables: str) -> DataFrame:
    """``(play, closest, distance)``: for every play the one closest to it in style, as a hint at a common author."""
    counts = materialize(spark, speakers.spoken_word_counts(lines_of(spark, tables, SCRIPT_LINES)))
    return style.closest_by_style(counts.withColumnRenamed("play", "name")).withColumnRenamed("name", "play")
