"""Properties: tokenisers equal a plain-Python reading of the rules on random text, and
results do not depend on how the input is partitioned."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linetally.functions.text import java_trim, long_words, word_pairs
from linetally.operators import threads
from linetally.operators.topk import top_k_per_group
from linetally.operators.words import long_word_counts, long_word_spread, signature_words
from linetally.sources.posts import POST_FIELDS, classify_posts, parse_posts_strict, strict_ok

# Random text drawn from letters, spaces, tabs, line breaks, punctuation, digits and a few
# characters that change under lowercasing (made-up strings, not real content).
ALPHABET = list("abcdeABCDE  \t\r\n\x0b\f,.;-'0123") + ["É", "ß", "K", "İ", "😀"]
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _py_long_words(cell: str) -> list[str]:
    out = []
    for line in re.split(r"\r\n|\r|\n", cell):
        cleaned = re.sub(r"[^A-Za-z \t\n\x0b\f\r]", "", line).lower()
        out += [t for t in cleaned.split(" ") if len(t) >= 7]
    return out


def _py_pairs(body: str) -> list[str]:
    cleaned = re.sub(r"[^A-Za-z \t\n\x0b\f\r]", "", body.lower())
    t = cleaned.split(" ")
    return [f"{t[i]} {t[i + 1]}" for i in range(0, len(t) - 1, 2) if len(t[i]) > 4 and len(t[i + 1]) > 4]


@SETTINGS
@given(texts)
def test_long_words_equal_the_rules(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "line string")
    got = [r[0] for r in df.select(F.explode(long_words(F.col("line")))).collect()]
    assert sorted(got) == sorted(w for c in cells for w in _py_long_words(c))


@SETTINGS
@given(texts)
def test_word_pairs_equal_the_rules(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(F.explode(word_pairs(F.col("body")))).collect()]
    assert sorted(got) == sorted(p for b in bodies for p in _py_pairs(b))


@SETTINGS
@given(st.lists(st.text(alphabet=list("ab \t\r\x00\x1f\x20!"), max_size=8), min_size=1, max_size=10))
def test_java_trim_equals_python_strip_of_low_characters(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    low = "".join(chr(c) for c in range(0x21))
    assert [r[0] for r in df.select(java_trim("s")).collect()] == [v.strip(low) for v in values]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/script_lines.parquet")
    a = sorted(map(tuple, long_word_counts(lines.repartition(1)).collect()))
    b = sorted(map(tuple, long_word_counts(lines.repartition(13, "line_no")).collect()))
    assert a == b
    dump = spark.read.parquet(f"{data_dir}/odd/post_dump.parquet")
    keys = [threads.thread_keys(parse_posts_strict(d, keep=())) for d in (dump.repartition(1), dump.repartition(7))]
    assert sorted(map(tuple, threads.unanswered(keys[0]).collect())) == \
        sorted(map(tuple, threads.unanswered(keys[1]).collect()))


@SETTINGS
@given(st.lists(st.text(max_size=60), min_size=1, max_size=10))
def test_byte_level_cleaning_equals_the_regular_expression(spark, values):
    from linetally.functions.text import letters_and_spaces
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(letters_and_spaces("s")).collect()]
    want = [r[0] for r in df.select(F.regexp_replace("s", r"[^A-Za-z\s]", "")).collect()]
    assert got == want


def _py_strict_post(line: str) -> tuple | None:
    """The strict reading of one dump line: id before the first tab, then the rest without
    trailing commas split at commas into at most five parts; None when under four."""
    tab = line.find("\t")
    post_id, rest = (line[:tab], line[tab + 1:]) if tab >= 0 else (line, "")
    parts = rest.rstrip(",").split(",", 4)
    if len(parts) < 4:
        return None
    return (post_id, *parts[:4], parts[4] if len(parts) == 5 else "")


# Made-up dump lines: ids, commas, tabs, spaces and multi-byte letters in any order.
dump_lines = st.lists(st.text(alphabet=list("ab1,,,\t é"), max_size=16), min_size=1, max_size=12)


@SETTINGS
@given(dump_lines)
def test_strict_post_fields_equal_the_rules(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no int, line string")
    want = {i: _py_strict_post(v) for i, v in enumerate(lines)}
    oks = {r[0]: r[1] for r in df.select("line_no", strict_ok("line")).collect()}
    assert oks == {i: w is not None for i, w in want.items()}
    parsed = parse_posts_strict(df.where(strict_ok("line")))
    got = {r["line_no"]: tuple(r[c] for c in POST_FIELDS) for r in parsed.collect()}
    assert got == {i: w for i, w in want.items() if w is not None}


# Made-up dump lines with a date-like created field, so that some pass the month check.
dated_lines = st.lists(st.builds(lambda a, b, c, d: a + b + c + d,
                                 st.one_of(st.sampled_from(["1\t1,,", "2\t2,1,", "\t,,", "3\t1,", "x\t"]),
                                           st.text(alphabet=list("1a\t,"), max_size=6)),
                                 st.sampled_from(["", "2019-01", "2019-0", "2019-01-02T03"]),
                                 st.sampled_from(["", ",", ",,", ",0", ",2,a,b,", ",1,x é,y"]),
                                 st.text(alphabet=list("x,, é"), max_size=6)), min_size=1, max_size=12)


@SETTINGS
@given(dated_lines)
def test_quarantine_split_equals_the_rules(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no int, line string")
    got = {r["line_no"]: (r["ok"], tuple(r[c] for c in POST_FIELDS)) for r in classify_posts(df).collect()}
    for i, line in enumerate(lines):
        fields = _py_strict_post(line)
        ok = fields is not None and len(fields[3]) >= 7
        assert got[i] == (ok, fields if ok else (None,) * len(POST_FIELDS)), line


# Made-up (group, item, n) rows: one group holds most rows, counts repeat so ties are common.
grouped_counts = st.lists(st.tuples(st.sampled_from(["big", "big", "big", "a", "b"]),
                                    st.text(alphabet=list("xyz"), min_size=1, max_size=3),
                                    st.integers(0, 4)), min_size=1, max_size=60)


@SETTINGS
@given(grouped_counts, st.integers(1, 4), st.integers(1, 9))
def test_top_k_per_group_equals_sorting_each_group(spark, rows, k, parts):
    df = spark.createDataFrame(rows, "g string, item string, n int").repartition(parts)
    got = sorted(map(tuple, top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("item").asc()], k)
                     .select("g", "rank", "item", "n").collect()))
    want = []
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1].encode()))
        want += [(g, i + 1, item, n) for i, (_, item, n) in enumerate(ordered[:k])]
    # Equal (n, item) rows are interchangeable, so compare the chosen values, not row identity.
    assert got == sorted(want)


# Made-up scene lines over three files, from a small vocabulary so words recur across files.
scene_lines = st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3"]),
                                 st.lists(st.sampled_from(["wherefore", "Wherefore,", "forestry", "shepherd",
                                                           "lovers", "banished!", "melancholy", "a"]),
                                          max_size=6).map(" ".join)), min_size=1, max_size=25)


@SETTINGS
@given(scene_lines)
def test_word_spread_and_signature_words_equal_counting_by_hand(spark, lines):
    df = spark.createDataFrame([(f, i, t) for i, (f, t) in enumerate(lines)], "file_name string, line_no int, line string")
    per_file = {}
    for f, t in lines:
        for w in _py_long_words(t):
            per_file.setdefault(w, {}).setdefault(f, 0)
            per_file[w][f] += 1
    spread = {r.word: (r.n_files, r.n) for r in long_word_spread(df).collect()}
    assert spread == {w: (len(fs), sum(fs.values())) for w, fs in per_file.items()}
    own = [(next(iter(fs)), w, sum(fs.values())) for w, fs in per_file.items() if len(fs) == 1]
    want = []
    for f in {o[0] for o in own}:
        ordered = sorted((o for o in own if o[0] == f), key=lambda o: (-o[2], o[1]))
        want += [(f, i + 1, w, n) for i, (_, w, n) in enumerate(ordered[:5])]
    got = sorted(map(tuple, signature_words(df).collect()))
    assert got == sorted(want)
