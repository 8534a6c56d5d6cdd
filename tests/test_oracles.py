"""Every query with a SQL statement of its result matches DuckDB on the small and odd tables."""

from __future__ import annotations

import pytest

from linetally.plans import discussions, exams, history, landing, posts, prices, search, words
from tests.helpers import assert_same, duck

CASES = [
    (words.long_word_counts, words.LONG_WORD_COUNTS_SQL),
    (words.long_word_count_job, words.LONG_WORD_COUNTS_SQL),
    (words.long_word_count_posts, words.LONG_WORD_COUNTS_POSTS_SQL),
    (words.long_word_tokens, words.LONG_WORD_TOKENS_SQL),
    (words.long_word_counts_by_file, words.LONG_WORD_COUNTS_BY_FILE_SQL),
    (words.top_long_words, words.TOP_LONG_WORDS_SQL),
    (words.long_word_spread, words.LONG_WORD_SPREAD_SQL),
    (words.signature_words, words.SIGNATURE_WORDS_SQL),
    (words.export_word_counts_tsv, words.EXPORT_WORD_COUNTS_SQL),
    (words.scan_text_lines, words.SCAN_TEXT_LINES_SQL),
    (words.vowel_count_job, words.VOWEL_COUNTS_SQL),
    (words.vowel_counts_by_file, words.VOWEL_COUNTS_BY_FILE_SQL),
    (posts.unanswered_strict_job, posts.UNANSWERED_STRICT_SQL),
    (posts.unanswered_lenient_job, posts.UNANSWERED_LENIENT_SQL),
    (posts.heavily_answered_strict_job, posts.HEAVILY_ANSWERED_STRICT_SQL),
    (posts.heavily_answered_lenient_job, posts.HEAVILY_ANSWERED_LENIENT_SQL),
    (posts.answers_per_question_strict, posts.ANSWERS_PER_QUESTION_STRICT_SQL),
    (posts.most_answered, posts.MOST_ANSWERED_SQL),
    (posts.answers_per_question_lenient, posts.ANSWERS_PER_QUESTION_LENIENT_SQL),
    (posts.questions_per_month_job, posts.QUESTIONS_PER_MONTH_SQL),
    (posts.questions_and_answers_by_month, posts.QUESTIONS_AND_ANSWERS_BY_MONTH_SQL),
    (posts.comments_by_month, posts.COMMENTS_BY_MONTH_SQL),
    (posts.unanswered_by_month, posts.UNANSWERED_BY_MONTH_SQL),
    (posts.orphan_answers, posts.ORPHAN_ANSWERS_SQL),
    (posts.answer_count_histogram, posts.ANSWER_COUNT_HISTOGRAM_SQL),
    (posts.strict_vs_lenient_unanswered, posts.STRICT_VS_LENIENT_UNANSWERED_SQL),
    (posts.ingest_posts_strict, posts.INGEST_POSTS_STRICT_SQL),
    (posts.ingest_posts_lenient, posts.INGEST_POSTS_LENIENT_SQL),
    (posts.scan_post_dump_kv, posts.SCAN_POST_DUMP_KV_SQL),
    (posts.post_thread_keys_strict, posts.POST_THREAD_KEYS_STRICT_SQL),
    (posts.post_thread_keys_lenient, posts.POST_THREAD_KEYS_LENIENT_SQL),
    (posts.phrase_count_job, posts.PHRASE_COUNTS_SQL),
    (posts.phrase_counts_questions_only, posts.PHRASE_COUNTS_QUESTIONS_ONLY_SQL),
    (posts.word_pair_phrases, posts.WORD_PAIR_PHRASES_SQL),
    (posts.top_phrases, posts.TOP_PHRASES_SQL),
    (posts.top_phrases_by_month, posts.TOP_PHRASES_BY_MONTH_SQL),
    (posts.posts_latest_version, posts.POSTS_LATEST_VERSION_SQL),
    (history.posts_yearly_merge, history.POSTS_YEARLY_MERGE_SQL),
    (discussions.answer_bursts, discussions.ANSWER_BURSTS_SQL),
    (exams.exam_mean_rollup, exams.EXAM_MEAN_ROLLUP_SQL),
    (discussions.question_threads, discussions.QUESTION_THREADS_SQL),
    (search.post_search_index, search.POST_SEARCH_INDEX_SQL),
    (words.speaking_parts, words.SPEAKING_PARTS_SQL),
    (words.dialogue_network, words.DIALOGUE_NETWORK_SQL),
    (words.closest_play_by_style, words.CLOSEST_PLAY_BY_STYLE_SQL),
    (history.post_history, history.POST_HISTORY_SQL),
    (prices.price_outliers, prices.PRICE_OUTLIERS_SQL),
    (exams.school_league_table, exams.SCHOOL_LEAGUE_TABLE_SQL),
    (posts.post_ingest_quarantine, posts.POST_INGEST_QUARANTINE_SQL),
    (prices.price_mean_delimited_job, prices.PRICE_MEAN_DELIMITED_SQL),
    (prices.price_mean_keyvalue_job, prices.PRICE_MEAN_KEYVALUE_SQL),
    (prices.price_truncated_mean_job, prices.PRICE_TRUNCATED_MEAN_SQL),
    (prices.price_exact_mean_feed, prices.PRICE_EXACT_MEAN_FEED_SQL),
    (prices.price_mean_both_feeds, prices.PRICE_MEAN_BOTH_FEEDS_SQL),
    (prices.price_area_summary, prices.PRICE_AREA_SUMMARY_SQL),
    (prices.scan_price_lines, prices.SCAN_PRICE_LINES_SQL),
    (prices.scan_price_feed_kv, prices.SCAN_PRICE_FEED_KV_SQL),
    (prices.price_ingest_quarantine, prices.PRICE_INGEST_QUARANTINE_SQL),
    (prices.keyed_transform_price_totals, prices.KEYED_TRANSFORM_PRICE_TOTALS_SQL),
    (prices.keyed_transform_hook, prices.KEYED_TRANSFORM_HOOK_SQL),
    (exams.subject_mean_job, exams.SUBJECT_MEAN_SQL),
    (exams.subject_school_mean_job, exams.SUBJECT_SCHOOL_MEAN_SQL),
    (exams.subject_exact_mean, exams.SUBJECT_EXACT_MEAN_SQL),
    (exams.subject_school_exact_mean, exams.SUBJECT_SCHOOL_EXACT_MEAN_SQL),
    (exams.scan_score_rows, exams.SCAN_SCORE_ROWS_SQL),
    (exams.school_ranking_by_subject, exams.SCHOOL_RANKING_SQL),
    (exams.exam_scores_chained_job, exams.EXAM_SCORES_CHAINED_SQL),
    (exams.best_school_exact, exams.BEST_SCHOOL_EXACT_SQL),
    (exams.best_school_from_means_job, exams.BEST_SCHOOL_FROM_MEANS_SQL),
    (exams.score_ingest_quarantine, exams.SCORE_INGEST_QUARANTINE_SQL),
    (landing.landing_file_audit, landing.LANDING_FILE_AUDIT_SQL),
    (exams.published_vs_computed_means, exams.PUBLISHED_VS_COMPUTED_MEANS_SQL),
    (exams.absence_by_school, exams.ABSENCE_BY_SCHOOL_SQL),
    (exams.candidates_above_school_mean, exams.CANDIDATES_ABOVE_SCHOOL_MEAN_SQL),
    (prices.price_feed_comparison, prices.PRICE_FEED_COMPARISON_SQL),
    (posts.late_posts_by_month, posts.LATE_POSTS_BY_MONTH_SQL),
    (posts.first_answer_delay_by_month, posts.FIRST_ANSWER_DELAY_BY_MONTH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_query_matches_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(query(spark, folder), duck(folder), sql)
