"""Scans, long words, vowels and phrases on small hand-made lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from linetally.functions.text import java_trim, long_words, word_pairs
from linetally.operators.phrases import phrase_counts
from linetally.operators.words import long_word_counts, long_word_tokens, vowel_counts
from linetally.sources.keyvalue import split_key_value
from linetally.sources.lines import read_text_files, scan_text_lines
from tests.helpers import landing_rows


def test_scan_text_lines_splits_cells_and_keeps_blank_lines(spark):
    df = landing_rows(spark, ["one\r\n\r\ntwo\rthree\nfour", None, "tail\r", ""])
    rows = [(r.line_no, r.piece, r.line) for r in scan_text_lines(df).collect()]
    assert sorted(rows) == [(1, 1, "one"), (1, 2, ""), (1, 3, "two"), (1, 4, "three"), (1, 5, "four"),
                            (3, 1, "tail"), (3, 2, ""), (4, 1, "")]


def test_read_text_files_keeps_blank_lines(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a b.txt").write_bytes(b"one\r\n\r\ntwo\nthree")
    lines = [r.line for r in read_text_files(spark, str(folder)).collect()]
    assert lines == ["one", "", "two", "three"]


def test_key_value_split_at_first_separator(spark):
    df = landing_rows(spark, ["a@1", "a@1@2", "a", "@1", "", None])
    got = [(r.key, r.value) for r in split_key_value(df, sep="@").orderBy("line_no").collect()]
    assert got == [("a", "1"), ("a", "1@2"), ("a", ""), ("", "1"), ("", "")]


def test_java_trim_removes_control_characters(spark):
    df = spark.createDataFrame([(" \tab c\r\x00 ",), ("\x0bx",)], "s string")
    assert [r[0] for r in df.select(java_trim("s")).collect()] == ["ab c", "x"]


def test_long_word_tokens_follow_the_word_rules(spark):
    df = landing_rows(spark, ["Harvest, HARVEST; harvest!", "well-known orchard's edge", "garden lantern",
                              "red\tapples", "", "Éléphants 1234567", None, "KelvinK clock"])
    words = Counter(r.word for r in long_word_tokens(df).collect())
    assert words == Counter({"harvest": 3, "wellknown": 1, "orchards": 1, "lantern": 1, "red\tapples": 1,
                             "lphants": 1})


def test_long_words_break_at_line_breaks_inside_a_cell(spark):
    df = landing_rows(spark, ["abcdefg\nhijklmn", "abc\r\ndefghij  klmnopq"])
    assert sorted(r.word for r in long_word_tokens(df).collect()) == ["abcdefg", "defghij", "hijklmn", "klmnopq"]


def test_long_word_counts_sum_to_token_rows(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/script_lines.parquet")
    counts = long_word_counts(lines)
    total = counts.agg(F.sum("n")).first()[0]
    assert total == long_word_tokens(lines).count()


def test_vowel_counts_are_case_sensitive_and_skip_absent_vowels(spark):
    df = landing_rows(spark, ["Harvest, HARVEST; harvest!", "well-known orchard's edge", "garden lantern",
                              "red\tapples", "", "Éléphants 1234567"])
    got = {r.vowel: r.n for r in vowel_counts(df).collect()}
    assert got == {"a": 7, "e": 9, "o": 2}


def _phrases(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    return [r[0] for r in df.select(F.explode(word_pairs(F.col("body")))).collect()]


def test_phrases_pair_tokens_by_position(spark):
    assert _phrases(spark, ["quick brown foxes jumped"]) == ["quick brown", "foxes jumped"]
    assert _phrases(spark, ["a quick brown foxes"]) == ["brown foxes"]
    assert _phrases(spark, ["quick  brown foxes"]) == ["brown foxes"]
    assert _phrases(spark, ["Quick, brown! foxes"]) == ["quick brown"]
    assert _phrases(spark, ["four words", "single", ""]) == []


def test_phrases_lowercase_before_deleting(spark):
    # The Kelvin sign and the dotted capital I lowercase into ASCII before non-letters go.
    assert _phrases(spark, ["Kelvin İtems"]) == ["kelvin items"]


def test_phrases_drop_odd_last_token_and_keep_trailing_tabs(spark):
    assert _phrases(spark, ["alpha bravo charlie", "alpha\t bravo"]) == ["alpha bravo", "alpha\t bravo"]


def test_phrase_counts(spark):
    df = spark.createDataFrame([(b,) for b in ["quick brown foxes jumped", "a quick brown foxes",
                                               "quick  brown foxes", "Quick, brown! foxes"]], "body string")
    got = {r.phrase: r.n for r in phrase_counts(df).collect()}
    assert got == {"quick brown": 2, "brown foxes": 2, "foxes jumped": 1}


def _brute_pairs(body: str) -> list[str]:
    import re
    cleaned = re.sub(r"[^A-Za-z \t\n\x0b\f\r]", "", body.lower())
    tokens = cleaned.split(" ")
    return [f"{tokens[i]} {tokens[i + 1]}" for i in range(0, len(tokens) - 1, 2)
            if len(tokens[i]) > 4 and len(tokens[i + 1]) > 4]


def test_phrases_match_a_brute_force_pairing(spark, data_dir):
    dump = spark.read.parquet(f"{data_dir}/odd/post_dump.parquet").where("line IS NOT NULL")
    bodies = [r.line.split("\t", 1)[-1] for r in dump.limit(3000).collect()]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(F.explode(word_pairs(F.col("body")))).collect()]
    want = [p for b in bodies for p in _brute_pairs(b)]
    assert Counter(got) == Counter(want)


def test_long_words_match_a_brute_force_split(spark, data_dir):
    import re
    cells = [r.line for r in spark.read.parquet(f"{data_dir}/odd/script_lines.parquet")
             .where("line IS NOT NULL").collect()]
    want = Counter()
    for cell in cells:
        for line in re.split(r"\r\n|\r|\n", cell):
            cleaned = re.sub(r"[^A-Za-z \t\n\x0b\f\r]", "", line).lower()
            want.update(t for t in cleaned.split(" ") if len(t) >= 7)
    df = spark.createDataFrame([(c,) for c in cells], "line string")
    got = Counter(r[0] for r in df.select(F.explode(long_words(F.col("line")))).collect())
    assert got == want


def test_raw_text_files_become_a_landing_table(spark, tmp_path):
    from linetally.plans.words import long_word_count_job
    from linetally.sources.lines import landing_from_text_files, stage_text_files
    folder = tmp_path / "scenes"
    folder.mkdir()
    (folder / "act 1 scene 1.txt").write_bytes(b"Harvest harvest\r\n\r\nwellknown orchards\r\n")
    (folder / "act 1 scene 2.txt").write_bytes(b"one\ntwo\rthree lanterns")
    df = landing_from_text_files(spark, str(folder))
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.line) for r in df.collect())
    assert got == [("act 1 scene 1.txt", 1, "Harvest harvest"), ("act 1 scene 1.txt", 2, ""),
                   ("act 1 scene 1.txt", 3, "wellknown orchards"), ("act 1 scene 2.txt", 1, "one"),
                   ("act 1 scene 2.txt", 2, "two"), ("act 1 scene 2.txt", 3, "three lanterns")]
    tables = stage_text_files(spark, str(folder), str(tmp_path / "landing"), "script_lines")
    counts = {r.word: r.n for r in long_word_count_job(spark, tables, output=str(tmp_path / "out")).collect()}
    assert counts == {"harvest": 2, "wellknown": 1, "orchards": 1, "lanterns": 1}


def test_line_numbers_survive_split_files(spark, tmp_path):
    from linetally.sources.lines import landing_from_text_files
    big = tmp_path / "big.txt"
    big.write_text("".join(f"line {i}\n" for i in range(1, 20001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = landing_from_text_files(spark, str(big))
        rows = [(r.line_no, r.line) for r in df.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(rows) == [(i, f"line {i}") for i in range(1, 20001)]


def test_sorted_text_single_file_keeps_byte_order(spark, tmp_path):
    from linetally.sinks.text import tsv_line, write_sorted_text
    words = [(w, i) for i, w in enumerate(["zeta", "Alpha", "alpha", "ébène", "beta", "10", "9", ""])]
    df = spark.createDataFrame(words, "word string, n long").repartition(5)
    out = str(tmp_path / "one")
    write_sorted_text(df, out, ["word"], tsv_line(["word"], ["n"]), single_file=True)
    parts = [p for p in (tmp_path / "one").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    keys = [line.split("\t")[0] for line in parts[0].read_text(encoding="utf-8").splitlines()]
    assert keys == sorted((w for w, _ in words), key=lambda w: w.encode())


@pytest.mark.parametrize("stretch", [2, 5, 100_000])
def test_speakers_are_carried_over_stretches_of_a_scene(spark, stretch):
    from linetally.operators.speakers import speaking_parts

    lines = ["Before anyone.", "[Enter ANNA]", "ANNA.", "one", "two\r\n\tthree", "", None, "four", "[pause]", "[", "five", "six", "BEN OX.", "ANNA.", "ANNA B", "A1.", "BEN OX.."]
    rows = [("play/one.txt", k, line) for k, line in enumerate(lines)] + [("play/one.txt", 3, "one")]
    rows += [("play/two.txt", 1, "BEN OX."), ("play/two.txt", 9, " last "), ("alone", 7, "ANNA.")]
    cells = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    assert {tuple(r) for r in speaking_parts(cells, stretch).collect()} == {
        ("play", "ANNA", 1, 2, 10), ("play", "BEN OX", 2, 2, 1), ("alone", "ANNA", 1, 1, 0)}
