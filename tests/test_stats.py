"""Prices, exam scores, best-in-group choices, approximate answers and the user hook."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linetally.operators.keyed import keyed_transform
from linetally.operators.stats import above_truncated_mean, best_in_group, grouped_mean, rank_in_group
from linetally.plans import exams, posts, prices, words
from linetally.sources.prices import classify_delimited_prices, parse_delimited_prices, parse_keyed_prices
from linetally.sources.scores import parse_school_means, parse_scores
from tests.helpers import landing_rows, write_tables


def test_price_means_exact_and_truncated(spark):
    lines = landing_rows(spark, ["Hill,100", "Hill,101", "Vale,7", " Hill,1\r"])
    exact = {r.area: r.mean_price for r in
             grouped_mean(parse_delimited_prices(lines), ["area"], "price", truncate=False,
                          mean="mean_price").collect()}
    assert exact == {"Hill": pytest.approx(202 / 3), "Vale": 7.0}
    feed = landing_rows(spark, ["Hill@100", "Hill@101", "Vale@ 7", "Hill @1"])
    trunc = {r.area: r.mean_price for r in
             grouped_mean(parse_keyed_prices(feed, whole=True), ["area"], "price", mean="mean_price").collect()}
    assert trunc == {"Hill": 100.0, "Vale": 7.0, "Hill ": 1.0}


@pytest.mark.parametrize("bad", ["Hill", "Hill,abc"])
def test_malformed_sale_line_fails_even_when_price_is_pruned(spark, bad):
    lines = landing_rows(spark, ["Hill,1", bad])
    with pytest.raises(PySparkException, match="malformed sale line"):
        parse_delimited_prices(lines).select("area").collect()


def test_decimal_price_fails_only_the_whole_number_reader(spark):
    feed = landing_rows(spark, ["Hill@1.5"])
    assert parse_keyed_prices(feed, whole=False).first().price == 1.5
    with pytest.raises(PySparkException, match="malformed sale line"):
        parse_keyed_prices(feed, whole=True).collect()


def test_price_quarantine_puts_every_row_in_one_place(spark):
    lines = landing_rows(spark, ["Hill,1", "Hill", None, "Vale, 2.5 \r", "Dale,x"])
    got = {r.line_no: (r.ok, r.area, r.price) for r in classify_delimited_prices(lines).collect()}
    assert got == {1: (True, "Hill", 1.0), 2: (False, None, None), 3: (False, None, None),
                   4: (True, "Vale", 2.5), 5: (False, None, None)}


def _scores(spark):
    rows = ["1,Ashford,Maths,70", "2,Ashford,Maths,71", "3,Birchley,Maths,70", "4,Birchley,Maths,71",
            "5,Birchley,Maths, 71", "6,Ashford,Music,0", "7,Ashford,Latin,-3", "8,Ashford,Latin,-4",
            "9,Birchley,Latin,55,retake"]
    return parse_scores(landing_rows(spark, rows))


def test_subject_school_means_truncate_toward_zero(spark):
    means = {(r.subject, r.school): r.mean_score for r in
             grouped_mean(_scores(spark), ["subject", "school"], "score", as_double=False).collect()}
    assert means == {("Maths", "Ashford"): 70, ("Maths", "Birchley"): 70, ("Music", "Ashford"): 0,
                     ("Latin", "Ashford"): -3, ("Latin", "Birchley"): 55}


def test_subject_means_and_best_school(spark):
    scores = _scores(spark)
    subject = {r.subject: r.mean_score for r in grouped_mean(scores, ["subject"], "score").collect()}
    assert subject == {"Maths": 70.0, "Music": 0.0, "Latin": 16.0}
    means = grouped_mean(scores, ["subject", "school"], "score", as_double=False)
    best = {r.subject: (r.school, r.mean_score) for r in best_in_group(means).collect()}
    assert best == {"Maths": ("Ashford", 70.0), "Music": (None, 0.0), "Latin": ("Birchley", 55.0)}
    ranks = {(r.subject, r.school): r.rank for r in rank_in_group(means).collect()}
    assert ranks[("Maths", "Ashford")] == 1 and ranks[("Maths", "Birchley")] == 2


def test_best_school_ignores_nan_and_negative_means(spark):
    lines = landing_rows(spark, ["Art,A\tNaN", "Art,B\t-1", "Art,C\t0", "Geo,A\t62.5", "Geo,B\t62.5",
                                 "Geo,C\t62", "Geo,C\t62"])
    best = {r.subject: (r.school, r.mean_score) for r in best_in_group(parse_school_means(lines)).collect()}
    assert best == {"Art": (None, 0.0), "Geo": ("A", 62.5)}


def test_malformed_mean_line_fails(spark):
    with pytest.raises(PySparkException, match="malformed school mean line"):
        parse_school_means(landing_rows(spark, ["Art,A 62"])).collect()


def test_malformed_score_line_fails(spark):
    with pytest.raises(PySparkException, match="malformed exam line"):
        parse_scores(landing_rows(spark, ["1,Ashford,Maths"])).select("school").collect()
    with pytest.raises(PySparkException, match="malformed exam line"):
        parse_scores(landing_rows(spark, ["x,Ashford,Maths,5"]), check_student_id=True).collect()


def test_chained_job_writes_both_stages_consistently(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    means_out, best_out = str(tmp_path / "means"), str(tmp_path / "best")
    best = exams.exam_scores_chained_job(spark, tables, means_out, best_out)
    # Stage 2 equals the second job run on stage 1's text output.
    staged = spark.read.text(means_out).select(F.lit("x").alias("file_name"), F.lit(1).alias("line_no"),
                                               F.col("value").alias("line"))
    again = best_in_group(parse_school_means(staged, keep=()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, best.collect()))
    first = [r.value for r in spark.read.text(best_out).collect()]
    assert first == sorted(first)
    exams.exam_scores_chained_job(spark, tables, means_out, best_out)
    assert [r.value for r in spark.read.text(best_out).collect()] == first


def test_export_positions_follow_written_order(spark, data_dir, tmp_path):
    out = str(tmp_path / "tsv")
    result = words.export_word_counts_tsv(spark, f"{data_dir}/sf0.001", output=out)
    rows = sorted((r.position, r.text) for r in result.collect())
    files = sorted(p for p in (tmp_path / "tsv").iterdir() if p.name.startswith("part-"))
    written = [line for p in files for line in p.read_text().splitlines()]
    assert [t for _, t in rows] == written
    assert [p for p, _ in rows] == list(range(1, len(written) + 1))
    keys = [t.rsplit("\t", 1)[0].encode() for t in written]
    assert keys == sorted(keys)


def test_hook_gives_the_same_totals_with_and_without_combine(spark, data_dir):
    tables = f"{data_dir}/odd"
    with_combine = sorted(map(tuple, prices.keyed_transform_price_totals(spark, tables).collect()))
    without = sorted(map(tuple, prices.keyed_transform_price_totals(spark, tables, combine=False).collect()))
    assert with_combine == without


def test_hook_is_partitioning_independent(spark):
    df = spark.createDataFrame([(f"k{i % 3}", i) for i in range(1000)], "k string, v long")

    def mapper(b: pd.DataFrame) -> pd.DataFrame:
        return b

    def combine(b: pd.DataFrame) -> pd.DataFrame:
        return b.groupby("k", as_index=False)["v"].sum()

    def reduce(b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [b["k"].iloc[0]], "total": [int(b["v"].sum())]})

    results = []
    for parts in (1, 7):
        out = keyed_transform(df.repartition(parts), mapper, "k string, v long", ["k"], reduce,
                              "k string, total long", combine_fn=combine, flush_rows=10)
        results.append(sorted(map(tuple, out.collect())))
    assert results[0] == results[1] == [("k0", sum(range(0, 1000, 3))), ("k1", sum(range(1, 1000, 3))),
                                        ("k2", sum(range(2, 1000, 3)))]



def test_hook_reducer_sees_few_rows_of_a_hot_key(spark):
    # One key holds nine tenths of the rows, spread over many input partitions.
    rows = [("hot" if i % 10 else f"k{i}", 1) for i in range(20_000)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(16)

    def combine(b: pd.DataFrame) -> pd.DataFrame:
        return b.groupby("k", as_index=False)["v"].sum()

    def reduce(b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [b["k"].iloc[0]], "total": [int(b["v"].sum())], "seen": [len(b)]})

    out = keyed_transform(df, lambda b: b, "k string, v long", ["k"], reduce,
                          "k string, total long, seen long", combine_fn=combine)
    hot = out.where("k = 'hot'").first()
    assert hot.total == 18_000
    assert hot.seen <= 2
    assert out.count() == 2_001

def _rank_ok(values, value, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(p - target) <= slack * n for p in positions)


def test_approximate_quantiles_are_within_their_rank_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    sales = parse_delimited_prices(spark.read.parquet(f"{tables}/price_lines.parquet"), keep=())
    by_area = {}
    for r in sales.collect():
        by_area.setdefault(r.area, []).append(r.price)
    for r in prices.approx_price_quantiles_by_area(spark, tables).collect():
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(by_area[r.area], getattr(r, name), q, 0.01)


def test_answer_count_quantiles_and_distinct_estimates(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    hist = posts.answer_count_histogram(spark, tables).collect()
    values = [h.n_answers for h in hist for _ in range(h.n_questions)]
    q = posts.approx_answer_count_quantiles(spark, tables).first()
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert _rank_ok(values, getattr(q, name), p, 0.005)
    exact_words = words.long_word_counts(spark, tables).count()
    est = words.approx_distinct_long_words(spark, tables).first().distinct_words
    assert abs(est - exact_words) <= 0.05 * exact_words
    exact_months = {r.month: r.n for r in posts.questions_per_month(spark, tables)
                    .join(posts.ingest_posts_strict(spark, tables).where("post_type = '1'")
                          .select(F.substring("created", 1, 7).alias("month"), "post_id").distinct()
                          .groupBy("month").count().withColumnRenamed("count", "d"), "month")
                    .select("month", F.col("d").alias("n")).collect()}
    for r in posts.approx_distinct_questions_per_month(spark, tables).collect():
        assert abs(r.est_questions - exact_months[r.month]) <= 0.05 * exact_months[r.month]


def test_frequent_phrases_meet_their_bounds(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    counts = {r.phrase: r.n for r in posts.phrase_counts(spark, tables).collect()}
    total = sum(counts.values())
    got = {r.phrase: r.est_n for r in posts.approx_top_phrases(spark, tables).collect()}
    assert {p for p, n in counts.items() if n >= 0.001 * total} <= set(got)
    assert all(counts[p] >= 0.0005 * total and abs(got[p] - counts[p]) <= 0.0001 * total for p in got)


def test_landing_audit_counts_repeats_and_lost_lines(spark, tmp_path):
    df = landing_rows(spark, ["a", "b", None, "c"], file_name="x y.txt")
    doubled = df.unionByName(df.where("line_no IN (2, 3)"))
    tables = {"post_dump": doubled, "script_lines": landing_rows(spark, ["z"], file_name="s.txt"),
              "score_lines": df.limit(0), "school_mean_lines": df.limit(0), "price_lines": df.limit(0),
              "price_feed": df.limit(0)}
    folder = write_tables(spark, str(tmp_path / "t"), **tables)
    from linetally.plans.landing import landing_file_audit
    got = {(r.table_name, r.file_name): (r.n_rows, r.n_null, r.n_positions, r.n_repeated)
           for r in landing_file_audit(spark, folder).collect()}
    assert got == {("post_dump", "x y.txt"): (6, 2, 4, 2), ("script_lines", "s.txt"): (1, 0, 1, 0)}


def test_landing_audit_merges_copies_before_its_shuffle(spark):
    from linetally.operators.audit import landing_file_audit as audit

    # One line landed 5000 times across many partitions, beside a few ordinary lines.
    one = landing_rows(spark, ["hot", "x", None])
    copies = one.where("line_no = 1").crossJoin(spark.range(5000).select()).repartition(12)
    result = audit({"post_dump": one.unionByName(copies)})
    plan = result._jdf.queryExecution().executedPlan().toString().splitlines()
    got = [(r.n_rows, r.n_null, r.n_positions, r.n_repeated) for r in result.collect()]
    assert got == [(5003, 1, 3, 5000)]
    # No shuffle carries line text; that of its hashes sits directly above a partial count.
    assert not [line for line in plan if "Exchange" in line and ", line#" in line]
    text_exchange = [i for i, line in enumerate(plan)
                     if "Exchange hashpartitioning(table_name" in line and "text#" in line]
    assert len(text_exchange) == 1
    assert "HashAggregate" in plan[text_exchange[0] + 1] and "partial_count" in plan[text_exchange[0] + 1]

def test_student_id_must_be_digits_as_written(spark):
    from linetally.sources.scores import classify_scores
    lines = landing_rows(spark, ["1,A,Maths,5", " 2,A,Maths,5", "3,A,Maths, 6 ", "x,A,Maths,7", "4,A,Maths"])
    got = {r.line_no: (r.ok, r.student_id, r.score) for r in classify_scores(lines).collect()}
    assert got == {1: (True, 1, 5), 2: (False, None, None), 3: (True, 3, 6), 4: (False, None, None),
                   5: (False, None, None)}


def test_lines_above_truncated_mean(spark):
    got = {(r.subject, r.school): (r.n_lines, r.mean_score, r.n_above)
           for r in above_truncated_mean(_scores(spark), ["subject", "school"], "score").collect()}
    # Maths/Birchley: 70, 71, 71 -> mean 70, two above; Latin/Ashford: -3, -4 -> mean -3, none above.
    assert got == {("Maths", "Ashford"): (2, 70, 1), ("Maths", "Birchley"): (3, 70, 2),
                   ("Music", "Ashford"): (1, 0, 0), ("Latin", "Ashford"): (2, -3, 0),
                   ("Latin", "Birchley"): (1, 55, 0)}


def test_lines_above_mean_with_hot_and_null_keys(spark):
    rows = [("hot", i % 10) for i in range(3000)] + [(None, 1), (None, 4), ("none", None)]
    got = above_truncated_mean(spark.createDataFrame(rows, "k string, v long"), ["k"], "v").collect()
    assert {tuple(r) for r in got} == {("hot", 3000, 4, 1500), (None, 2, 2, 1), ("none", 1, None, 0)}


@pytest.mark.parametrize("parts", ["1", "7"])
def test_exact_quantiles_match_sorting(spark, parts):
    from linetally.operators.quantiles import exact_quantiles

    draw = random.Random(2)
    rows = [(draw.choice("aaaaab"), float(draw.choice((1, 2, 2.5, draw.randint(0, 900))))) for _ in range(1500)] + [("c", 4.0)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = exact_quantiles(spark.createDataFrame(rows, "area string, price double"), "area", "price", {"q1": (1, 4), "q3": (3, 4), "top": (1, 1)})
        got = {tuple(r) for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    own = {area: sorted(p for a, p in rows if a == area) for area in "abc"}
    assert got == {(a, len(p), *(p[-(-len(p) * k // 4) - 1] for k in (1, 3, 4))) for a, p in own.items()}


def test_both_league_means_come_to_the_same(spark):
    from linetally.operators.stats import mean_against_mix

    draw = random.Random(3)
    rows = [(draw.choice("XYZ"), draw.choice(["Maths", "Art"]), draw.randint(0, 100)) for _ in range(200)]
    got = mean_against_mix(spark.createDataFrame(rows, "school string, subject string, score bigint"), "school", "subject", "score").collect()
    assert sum(r.n_exams * r.mean_score for r in got) == pytest.approx(sum(r.n_exams * r.expected_score for r in got))
