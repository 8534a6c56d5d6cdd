"""Physical plan checks: pruned scans, no Python in the hot path, no bodies in thread shuffles."""

from __future__ import annotations

import re

import pytest

from linetally.plans import exams, posts, prices, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [words.long_word_counts, words.long_word_counts_by_file, words.top_long_words,
            posts.unanswered_strict, posts.phrase_counts, posts.questions_per_month,
            posts.strict_vs_lenient_unanswered, posts.unanswered_by_month, posts.orphan_answers,
            prices.price_mean_both_feeds, prices.price_area_summary, exams.subject_school_means,
            exams.school_ranking_by_subject, exams.best_school_exact]


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_evaluation_and_pruned_scans(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"PythonEval|ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "ingested_at" not in schema


@pytest.mark.parametrize("query", [posts.unanswered_strict, posts.answers_per_question_strict,
                                   posts.answers_per_question_lenient, posts.answer_count_histogram],
                         ids=lambda q: q.__name__)
def test_thread_shuffles_carry_no_body(spark, data_dir, query):
    df = query(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    exchanges = [line for line in text.splitlines() if "Exchange" in line]
    assert exchanges
    assert "body" not in text
    # One shuffle per grouping, each after a map-side partial aggregate.
    assert text.count("HashAggregate") >= 2 * len(exchanges)


def test_scans_read_only_the_line_column(spark, data_dir):
    plan = _plan(posts.unanswered_strict(spark, f"{data_dir}/sf0.001"))
    assert re.findall(r"ReadSchema: struct<([^>]*)>", plan) == ["line:string"]
    assert "IsNotNull(line)" in plan


def test_top_k_takes_ordered_rows_per_task(spark, data_dir):
    plan = _plan(words.top_long_words(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("query,group", [(posts.top_phrases_by_month, "month"),
                                         (words.signature_words, "file_name")],
                         ids=["top_phrases_by_month", "signature_words"])
def test_top_k_per_group_limits_each_task_before_the_shuffle(spark, data_dir, query, group):
    lines = _plan(query(spark, f"{data_dir}/sf0.001")).splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    group_exchange = [i for i, line in enumerate(lines)
                      if re.search(r"Exchange hashpartitioning\(%s#\d+, " % group, line)]
    assert partial and group_exchange
    # The plan prints parents first: the partial limit sits below the group's shuffle.
    assert partial[0] > group_exchange[0]
