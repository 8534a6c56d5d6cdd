"""DataFrame-to-DataFrame operators: the analyses themselves, free of I/O."""

from linetally.operators.audit import landing_file_audit
from linetally.operators.keyed import keyed_transform
from linetally.operators.phrases import (
    frequent_phrases,
    phrase_counts,
    top_phrases,
    top_phrases_by_month,
    word_pair_phrases,
)
from linetally.operators.stats import (
    above_truncated_mean,
    approx_quantiles,
    best_in_group,
    grouped_mean,
    price_summary,
    rank_in_group,
)
from linetally.operators.threads import (
    answer_count_histogram,
    answers_per_asked_question,
    answers_per_question,
    approx_answer_count_quantiles,
    approx_distinct_questions_per_month,
    comments_by_month,
    heavily_answered,
    most_answered,
    orphan_answers,
    questions_and_answers_by_month,
    questions_per_month,
    strict_vs_lenient_unanswered,
    thread_keys,
    unanswered,
    unanswered_by_month,
)
from linetally.operators.topk import top_k, top_k_per_group
from linetally.operators.versions import latest_post_versions
from linetally.operators.words import (
    approx_distinct_long_words,
    long_word_counts,
    long_word_spread,
    long_word_tokens,
    signature_words,
    top_long_words,
    vowel_counts,
)

__all__ = [
    "above_truncated_mean", "answer_count_histogram", "answers_per_asked_question", "answers_per_question",
    "approx_answer_count_quantiles", "approx_distinct_long_words", "approx_distinct_questions_per_month",
    "approx_quantiles", "best_in_group", "comments_by_month", "frequent_phrases", "grouped_mean", "heavily_answered",
    "keyed_transform", "landing_file_audit", "latest_post_versions", "long_word_counts", "long_word_spread",
    "long_word_tokens", "most_answered", "orphan_answers", "phrase_counts", "price_summary",
    "questions_and_answers_by_month", "questions_per_month", "rank_in_group", "signature_words",
    "strict_vs_lenient_unanswered", "thread_keys", "top_k", "top_k_per_group", "top_long_words", "top_phrases",
    "top_phrases_by_month",
    "unanswered", "unanswered_by_month", "vowel_counts", "word_pair_phrases",
]
