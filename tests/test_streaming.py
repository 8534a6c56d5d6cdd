"""Streaming jobs on small landing files: restarts, replays, late answers and bad lines."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.errors.exceptions.captured import StreamingQueryException

from linetally.streaming import changelog, jobs
from tests.helpers import landing_rows


def _land(spark, folder, lines, file_name, start):
    landing_rows(spark, lines, file_name=file_name, start=start).write.mode("append").parquet(folder)


def _dump_lines(records):
    return [f"{pid}\t{rest}" for pid, rest in records]


def test_unanswered_stream_survives_restart_and_late_answers(spark, tmp_path):
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    _land(spark, src, _dump_lines([("1", "1,,2020-01-01,0,q"), ("2", "1,,2020-01-02,0,q"),
                                   ("9", "2,3,2020-01-03,0,early answer")]), "d1.txt", "2024-01-01 00:00:00")
    q = jobs.start_unanswered_strict(spark, src, ck, out)
    q.processAllAvailable()
    assert sorted(r.post_id for r in jobs.read_unanswered_strict(spark, out).collect()) == ["1", "2"]
    q.stop()
    # Restart from the checkpoint; a late answer removes question 1, question 3 arrives answered.
    _land(spark, src, _dump_lines([("10", "2,1,2020-03-01,0,a"), ("3", "1,,2020-01-03,0,q")]),
          "d2.txt", "2024-02-01 00:00:00")
    q = jobs.start_unanswered_strict(spark, src, ck, out)
    q.processAllAvailable()
    q.stop()
    assert sorted(r.post_id for r in jobs.read_unanswered_strict(spark, out).collect()) == ["2"]


def test_latest_version_stream_ignores_replayed_rows(spark, tmp_path):
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    first = _dump_lines([("7", "1,,2020-01-01,0,first"), ("8", "2,7,2020-01-02,0,answer")])
    _land(spark, src, first, "d1.txt", "2024-01-01 00:00:00")
    _land(spark, src, _dump_lines([("7", "1,,2020-01-01,4,first edited")]), "d2.txt", "2024-03-01 00:00:00")
    q = jobs.start_posts_latest_version(spark, src, ck, out)
    q.processAllAvailable()
    before = sorted(map(tuple, jobs.read_posts_latest_version(spark, out).collect()))
    # The first landing arrives again as a new file with its original landing times.
    _land(spark, src, first, "d1.txt", "2024-01-01 00:00:00")
    q.processAllAvailable()
    q.stop()
    after = sorted(map(tuple, jobs.read_posts_latest_version(spark, out).collect()))
    assert before == after
    got = {r[0]: r for r in after}
    assert got["7"][4] == "4" and got["7"][-1] == 2


def test_ingest_stream_writes_each_row_once_across_restarts(spark, tmp_path):
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    _land(spark, src, _dump_lines([("1", "1,,2020-01-01,0,a, b,,")]), "d1.txt", "2024-01-01 00:00:00")
    q = jobs.start_post_ingest(spark, src, ck, out)
    q.processAllAvailable()
    q.stop()
    _land(spark, src, _dump_lines([("2", "2,1,2020-01-02,0,c")]), "d2.txt", "2024-01-02 00:00:00")
    q = jobs.start_post_ingest(spark, src, ck, out)
    q.processAllAvailable()
    q.stop()
    rows = sorted((r.post_id, r.body) for r in jobs.read_post_ingest(spark, out).collect())
    assert rows == [("1", "a, b"), ("2", "c")]


def test_malformed_line_stops_the_stream(spark, tmp_path):
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    _land(spark, src, _dump_lines([("1", "1,,")]), "bad.txt", "2024-01-01 00:00:00")
    q = jobs.start_questions_per_month(spark, src, ck, out)
    with pytest.raises((StreamingQueryException, PySparkException)):
        q.processAllAvailable()
    q.stop()


def test_word_and_price_streams_keep_running_totals(spark, tmp_path):
    src, ck, out = str(tmp_path / "w"), str(tmp_path / "wck"), str(tmp_path / "wout")
    _land(spark, src, ["Harvest harvest lanterns"], "s1.txt", "2024-01-01 00:00:00")
    q = jobs.start_long_word_counts(spark, src, ck, out)
    q.processAllAvailable()
    _land(spark, src, ["HARVEST!"], "s2.txt", "2024-01-02 00:00:00")
    q.processAllAvailable()
    q.stop()
    assert {r.word: r.n for r in jobs.read_long_word_counts(spark, out).collect()} == {"harvest": 3, "lanterns": 1}
    src, ck, out = str(tmp_path / "p"), str(tmp_path / "pck"), str(tmp_path / "pout")
    _land(spark, src, ["Hill,100", " Hill ,101\r"], "p1.txt", "2024-01-01 00:00:00")
    q = jobs.start_price_means(spark, src, ck, out)
    q.processAllAvailable()
    _land(spark, src, ["Vale,7"], "p2.txt", "2024-01-02 00:00:00")
    q.processAllAvailable()
    q.stop()
    assert {r.area: r.mean_price for r in jobs.read_price_means(spark, out).collect()} == {"Hill": 100.5, "Vale": 7.0}


def test_backlog_is_read_in_bounded_batches(spark, tmp_path):
    src = str(tmp_path / "in")
    for k in range(3):
        _land(spark, src, [f"{k}\t1,,2024-01-01T00:00:00.000,0,text"], f"f{k}.txt", "2024-01-01 00:00:00")
    q = jobs.start_post_ingest(spark, src, str(tmp_path / "ck"), str(tmp_path / "out"), files_per_trigger=1)
    q.processAllAvailable()
    batches = [p.numInputRows for p in q.recentProgress if p.numInputRows]
    q.stop()
    assert len(batches) >= 3 and sum(batches) == 3


def test_daily_questions_close_once_across_a_restart(spark, tmp_path):
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    _land(spark, src, _dump_lines([("1", "1,,2020-01-01T08:00:00.000,0,q"), ("2", "1,,2020-01-01T99:00:00.000,0,no such hour"),
                                   ("3", "2,1,2020-01-01T09:00:00.000,0,an answer"), ("4", "1,,someday,0,no date"),
                                   ("5", "1,,2020-01-10T08:00:00.000,0,q")]), "d1.txt", "2024-01-01 00:00:00")
    q = jobs.start_daily_questions_watermarked(spark, src, ck, out)
    q.processAllAvailable()
    undated = sum(p.observedMetrics["daily_questions"].n_undated for p in q.recentProgress if "daily_questions" in p.observedMetrics)
    q.stop()
    assert undated == 1
    assert {(str(r.day), r.n_questions) for r in jobs.read_daily_questions(spark, out).collect()} == {("2020-01-01", 2)}
    # After the restart a question for the closed day comes too late, and a newer one closes the next day.
    _land(spark, src, _dump_lines([("6", "1,,2020-01-01T10:00:00.000,0,late"), ("7", "1,,2020-01-20T08:00:00.000,0,q")]),
          "d2.txt", "2024-02-01 00:00:00")
    q = jobs.start_daily_questions_watermarked(spark, src, ck, out)
    q.processAllAvailable()
    q.stop()
    got = sorted((str(r.day), r.n_questions) for r in jobs.read_daily_questions(spark, out).collect())
    assert got == [("2020-01-01", 2), ("2020-01-10", 1)]


def test_snapshots_change_no_result_and_shorten_reads(spark, tmp_path, monkeypatch):
    src, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    results = []
    for every in (2, 1000):
        monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", every)
        source, out = f"{src}{every}", str(tmp_path / f"out{every}")
        for k in range(6):
            _land(spark, source, [f"Area{k % 4},{100 + k}"], f"d{k}.txt", "2024-01-01 00:00:00")
            if k % 3 == 0:  # Started, and started again from its checkpoint.
                q = jobs.start_price_means(spark, source, f"{ck}{every}", out)
            q.processAllAvailable()
            if k % 3 == 2:
                q.stop()
        results.append(sorted(map(tuple, jobs.read_price_means(spark, out).collect())))
        assert (changelog.last_snapshot(spark, out) is not None) == (every == 2)
    assert results[0] == results[1] == [("Area0", 102.0), ("Area1", 103.0), ("Area2", 102.0), ("Area3", 103.0)]


def test_first_answers_are_told_once_whatever_lands_first(spark, tmp_path):
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    landings = [
        [("1", "1,,D,0,asked first"), ("9", "2,2,D,0,answer before its question"), ("8", "2,2,D,0,later one"), ("7", "1,,D,0,never answered")],
        [("5", "2,1,D,0,first answer"), ("4", "2,1,D,0,second answer"), ("2", "1,,D,0,late question"), ("3", "3,7,D,0,no answer")],
        [("4", "2,1,D,7,landed again"), ("1", "1,,D,1,landed again"), ("6", "2,2,D,0,too late"), ("", "1,,D,0,no id"), ("x", "2,,D,0,no parent")]]
    for k, records in enumerate(landings):
        _land(spark, src, _dump_lines(records), f"d{k}.txt", f"2024-0{k + 1}-01 00:00:00")
        query = jobs.start_first_answers(spark, src, ck, out)
        query.processAllAvailable()
        query.stop()
    got = {(r.question_id, r.answer_id, str(r.answered_at), str(r.notified_at)) for r in jobs.read_first_answers(spark, out).collect()}
    assert got == {("1", "5", "2024-02-01 00:00:01", "2024-02-01 00:00:01"), ("2", "9", "2024-01-01 00:00:02", "2024-02-01 00:00:03"),
                   ("", "x", "2024-03-01 00:00:05", "2024-03-01 00:00:05")}
    assert jobs.read_first_answers(spark, out).count() == len(got)


def test_first_answers_need_no_call_for_each_question(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _land(spark, src, _dump_lines([("1", "1,,D,0,question"), ("2", "2,1,D,0,answer")]), "d.txt", "2024-01-01 00:00:00")
    query = jobs.start_first_answers(spark, src, str(tmp_path / "ck"), out)
    query.processAllAvailable()
    kept_by = {state.operatorName for progress in query.recentProgress for state in progress.stateOperators}
    query.stop()
    assert kept_by == {"stateStoreSave"}  # Spark's own aggregation
    assert [r.answer_id for r in jobs.read_first_answers(spark, out).collect()] == ["2"]


def test_first_row_of_a_key_stays(spark, tmp_path):
    write = changelog.batch_writer(str(tmp_path))
    for batch_id, value in ((9, "first"), (10, "again"), (9, "first")):
        write(spark.createDataFrame([("k", value)], "key string, value string"), batch_id)
    assert [tuple(r) for r in changelog.first_rows(spark, str(tmp_path), ["key"]).collect()] == [("k", "first")]


def _state_partitions(spark, start, source, folder):
    """State partitions of a job that starts in a session with many shuffle partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        query = start(spark, source, f"{folder}/ck", f"{folder}/out")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "24"
        query.processAllAvailable()
        found = {state.numShufflePartitions for progress in query.recentProgress for state in progress.stateOperators}
        query.stop()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    return found


def test_each_batch_is_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(5, numPartitions=1).mapInArrow(count, "id long")
    changelog.changelog_writer(str(tmp_path / "out"), ["id"])(rows, 0)
    assert computed.value == 5
    assert changelog.current_rows(spark, str(tmp_path / "out"), ["id"]).count() == 5


def test_price_means_keep_few_state_partitions(spark, tmp_path):
    src = str(tmp_path / "src")
    _land(spark, src, ["Area,100", "Area,200"], "p.txt", "2024-01-01 00:00:00")
    assert _state_partitions(spark, jobs.start_price_means, src, tmp_path) == {jobs.FEW_PARTITIONS}
    assert [tuple(r) for r in jobs.read_price_means(spark, str(tmp_path / "out")).collect()] == [("Area", 150.0)]


def test_questions_per_month_keep_few_state_partitions(spark, tmp_path):
    src = str(tmp_path / "src")
    _land(spark, src, ["1\t1,,2024-01-05,0,text", "2\t1,,2024-01-06,0,text"], "q.txt", "2024-02-01 00:00:00")
    assert _state_partitions(spark, jobs.start_questions_per_month, src, tmp_path) == {jobs.FEW_PARTITIONS}
    assert [tuple(r) for r in jobs.read_questions_per_month(spark, str(tmp_path / "out")).collect()] == [("2024-01", 2)]
