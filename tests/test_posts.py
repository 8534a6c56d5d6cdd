"""Post parsing and thread questions on hand-made dump lines."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linetally.operators import threads
from linetally.operators.versions import latest_post_versions, line_digest
from linetally.plans import posts as post_jobs
from linetally.sources.posts import classify_posts, parse_posts_lenient, parse_posts_strict
from tests.helpers import landing_rows, write_tables


def _dump(spark, records):
    return landing_rows(spark, [f"{pid}\t{rest}" for pid, rest in records], file_name="dumps/p.txt")


def test_strict_parse_keeps_inner_commas_and_drops_trailing_ones(spark):
    df = _dump(spark, [("1", "2,8,D,3,red, green, blue"), ("2", "2,8,D,3,red,,"), ("3", "1,,D,0"),
                       ("4", "1,,D,,text")])
    got = {r.post_id: r for r in parse_posts_strict(df).collect()}
    assert got["1"].body == "red, green, blue"
    assert got["2"].body == "red"
    assert (got["3"].parent_id, got["3"].body) == ("", "")
    assert (got["4"].n_comments, got["4"].body) == ("", "text")


@pytest.mark.parametrize("select", [["post_id"], ["post_id", "body"]])
def test_strict_parse_fails_on_three_fields_even_when_pruned(spark, select):
    df = _dump(spark, [("1", "1,,D,0"), ("5", "1,,D,,")])
    with pytest.raises(PySparkException, match="malformed post line"):
        parse_posts_strict(df).select(*select).collect()


def test_strict_parse_fails_inside_an_aggregate(spark):
    df = _dump(spark, [("1", "1,,2020-01-01,0"), ("5", "2,1")])
    with pytest.raises(PySparkException, match="malformed post line"):
        threads.questions_per_month(parse_posts_strict(df, keep=())).collect()


def test_lenient_parse_trims_type_and_parent_and_needs_two_fields(spark):
    df = _dump(spark, [("7", " 1 ,,x"), ("8", "3, 7\t,x")])
    got = {r.post_id: (r.post_type, r.parent_id) for r in parse_posts_lenient(df).collect()}
    assert got == {"7": ("1", ""), "8": ("3", "7")}
    with pytest.raises(PySparkException, match="fewer than two fields"):
        parse_posts_lenient(_dump(spark, [("9", "1")])).collect()


def _thread_fixture(spark):
    records = [("1", "1,,2020-01-05T00:00:00.000,0,q"), ("2", "2,1,2020-01-06T00:00:00.000,0,a"),
               ("3", "1,,2020-01-07T00:00:00.000,0,q"), ("3", "1,,2020-01-07T00:00:00.000,0,q"),
               ("4", "1,,2020-02-01T00:00:00.000,0,q"), ("5", "3,4,2020-02-02T00:00:00.000,0,c"),
               ("6", " 1,,2020-02-03T00:00:00.000,0,q"),
               ("10", "1,,2020-03-01T00:00:00.000,0,q"), ("11", "1,,2020-03-01T00:00:00.000,0,q")]
    records += [(str(100 + i), "2,10,2020-03-02T00:00:00.000,0,a") for i in range(20)]
    records += [(str(200 + i), "2,11,2020-03-02T00:00:00.000,0,a") for i in range(21)]
    records += [(str(300 + i), "2,99,2020-03-02T00:00:00.000,0,a") for i in range(21)]
    records += [(str(400 + i), "2,,2020-03-02T00:00:00.000,0,a") for i in range(21)]
    return _dump(spark, records)


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_unanswered_and_heavily_answered_under_both_meanings(spark):
    dump = _thread_fixture(spark)
    strict_keys = threads.thread_keys(parse_posts_strict(dump))
    lenient_keys = threads.thread_keys(parse_posts_lenient(dump), lenient=True)
    assert _ids(threads.unanswered(strict_keys)) == ["3", "4"]
    assert _ids(threads.unanswered(lenient_keys)) == ["3", "6"]
    assert _ids(threads.heavily_answered(strict_keys)) == ["", "11", "99"]
    assert _ids(threads.heavily_answered(lenient_keys)) == ["11", "99"]


def test_unanswered_and_heavily_answered_never_share_a_question(spark):
    keys = threads.thread_keys(parse_posts_strict(_thread_fixture(spark)))
    assert not set(_ids(threads.unanswered(keys))) & set(_ids(threads.heavily_answered(keys)))


def test_months_histogram_orphans_and_comparison(spark):
    dump = _thread_fixture(spark)
    parsed = parse_posts_strict(dump, keep=())
    months = {r.month: r.n for r in threads.questions_per_month(parsed).collect()}
    assert months == {"2020-01": 3, "2020-02": 1, "2020-03": 2}
    keys = threads.thread_keys(parsed)
    hist = {r.n_answers: r.n_questions for r in threads.answer_count_histogram(keys).collect()}
    assert hist == {0: 2, 1: 1, 20: 1, 21: 1}
    orphans = {r.parent_id: r.n_answers for r in threads.orphan_answers(keys).collect()}
    assert orphans == {"99": 21, "": 21}
    open_by_month = {r.month: r.n_unanswered for r in threads.unanswered_by_month(parsed).collect()}
    assert open_by_month == {"2020-01": 1, "2020-02": 1}


def test_month_job_fails_on_a_short_question_date(spark):
    dump = _dump(spark, [("1", "1,,2020-0,0,q")])
    with pytest.raises(PySparkException, match="created date"):
        threads.questions_per_month(parse_posts_strict(dump, keep=())).collect()
    # An answer with a short date is not a question and does not stop the month job.
    ok = _dump(spark, [("1", "1,,2020-01-01,0,q"), ("2", "2,1,20,0,a")])
    assert threads.questions_per_month(parse_posts_strict(ok, keep=())).count() == 1


def test_quarantine_splits_every_row_once(spark):
    dump = landing_rows(spark, ["1\t1,,2020-01-01,0,q", "2\t1,,2020,0,q", "3\t1,,", None, "4"])
    got = {r.line_no: r.ok for r in classify_posts(dump).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_latest_version_prefers_latest_landing_and_counts_texts(spark):
    df = spark.createDataFrame([
        ("a.txt", 1, "2024-01-01 00:00:00", "7\t1,,2020-01-01,0,first"),
        ("a.txt", 1, "2024-01-01 00:00:00", "7\t1,,2020-01-01,0,first"),
        ("b.txt", 5, "2024-03-01 00:00:00", "7\t1,,2020-01-01,2,first edited"),
        ("c.txt", 2, "2024-03-01 00:00:00", "7\t1,,2020-01-01,3,first edited"),
        ("c.txt", 9, "2024-02-01 00:00:00", "8\t2,7,2020-01-02,0,answer"),
    ], "file_name string, line_no bigint, ts string, line string")
    df = df.select("file_name", "line_no", F.to_timestamp_ntz("ts").alias("ingested_at"), "line",
                   line_digest("line").alias("line_digest"))
    parsed = parse_posts_strict(df, keep=("file_name", "line_no", "ingested_at", "line_digest"))
    got = {r.post_id: r for r in latest_post_versions(parsed).collect()}
    assert (got["7"].n_comments, got["7"].versions) == ("3", 3)
    assert (got["8"].body, got["8"].versions) == ("answer", 1)


def test_post_table_keeps_posts_of_earlier_landings(spark, tmp_path):
    def landing(name, day, *lines):
        rows = [(f"{name}.txt", k, f"2024-01-{day:02d} 00:00:00", line) for k, line in enumerate(lines, 1)]
        df = spark.createDataFrame(rows, "file_name string, line_no long, ts string, line string")
        return write_tables(spark, str(tmp_path / name), post_dump=df.select(
            "file_name", "line_no", F.to_timestamp_ntz("ts").alias("ingested_at"), "line"))

    first = landing("first", 1, "1\t1,,2020-01-01,0,one", "2\t1,,2020-01-01,0,two")
    second = landing("second", 2, "2\t1,,2020-01-01,0,two edited", "3\t2,1,2020-01-02,0,three")
    table = str(tmp_path / "table")
    whole = {("1", "one", 1), ("2", "two edited", 2), ("3", "three", 1)}
    post_jobs.posts_latest_version(spark, first, output=table)
    for tables in (second, second, first):
        got = post_jobs.posts_latest_version(spark, tables, output=table).select("post_id", "body", "versions")
        assert sorted(map(tuple, got.collect())) == sorted(whole)
    replaced = post_jobs.posts_latest_version(spark, first, output=table, mode="overwrite")
    assert sorted(r.post_id for r in replaced.collect()) == ["1", "2"]


def test_launcher_passes_a_separator_as_text(spark, tmp_path, capsys):
    from linetally.plans.launcher import main
    means = landing_rows(spark, ["Maths,Ashford\t62", "Maths,Birchley\t71", "Latin,Ashford\t55"])
    tabs = write_tables(spark, str(tmp_path / "tabs"), school_mean_lines=means)
    zeros = write_tables(spark, str(tmp_path / "zeros"), school_mean_lines=means.withColumn("line", F.translate("line", "\t", "0")))
    shown = []
    for tables, options in ((tabs, []), (zeros, ["-D", "sep=0"])):
        assert main(["best_school_from_means_job", tables, "--output", f"{tables}/out", *options]) == 0
        shown.append(capsys.readouterr().out)
    assert shown[0] == shown[1] and "Birchley" in shown[0]


def test_refusing_job_does_not_touch_existing_output(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "tables"), post_dump=_thread_fixture(spark))
    out = tmp_path / "out"
    out.mkdir()
    with pytest.raises(FileExistsError):
        post_jobs.unanswered_lenient_job(spark, tables, output=str(out))


def test_id_output_is_sorted_by_bytes(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "tables"), post_dump=_thread_fixture(spark))
    out = str(tmp_path / "ids")
    post_jobs.unanswered_lenient_job(spark, tables, output=out)
    post_jobs.heavily_answered_strict_job(spark, tables, output=out + "2")
    post_jobs.heavily_answered_strict_job(spark, tables, output=out + "2")
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ["3", "6"]
    written = sorted(p.name for p in (tmp_path / "ids2").iterdir() if p.name.startswith("part-"))
    text = "".join((tmp_path / "ids2" / name).read_text() for name in written)
    assert text.splitlines() == ["", "11", "99"]


def test_launcher_runs_every_publishing_job(spark, data_dir, tmp_path):
    from linetally.plans.launcher import PUBLISHING_JOBS, run_jobs
    summary = {r.job: r for r in run_jobs(spark, f"{data_dir}/sf0.001", output_root=str(tmp_path)).collect()}
    assert set(summary) == set(PUBLISHING_JOBS)
    assert summary["vowel_count_job"].n_rows == 5
    assert (tmp_path / "unanswered_strict_job").is_dir()


def test_first_answer_delay(spark):
    dump = _dump(spark, [("1", "1,,2020-01-05T00:00:00.000,0,q"), ("2", "2,1,2020-01-05T06:00:00.000,0,a"),
                         ("3", "2,1,2020-01-05T03:00:00,0,a"), ("4", "1,,2020-01-09 00:00:00.000,0,q"),
                         ("5", "1,,2020-02-01T00:00:00.000,0,q"), ("6", "2,5,2020-02-03T00:00:00.000,0,a"),
                         ("7", "2,99,2020-02-03T00:00:00.000,0,a")])
    got = {r.month: (r.n_questions, r.n_answered, r.mean_hours_to_first_answer)
           for r in threads.first_answer_delay_by_month(parse_posts_strict(dump, keep=())).collect()}
    assert got == {"2020-01": (2, 1, 3.0), "2020-02": (1, 1, 48.0)}


def test_launcher_finds_every_report_by_name():
    from linetally.plans.launcher import PUBLISHING_JOBS, job_table
    names = set(job_table())
    assert set(PUBLISHING_JOBS) <= names
    assert {"top_phrases_by_month", "signature_words", "long_word_spread", "comments_by_month",
            "most_answered", "candidates_above_school_mean", "landing_file_audit"} <= names
