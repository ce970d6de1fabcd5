"""Tests for the label model and the quality scorer it trains. Low-quality texts are deliberately corrupted."""

import numpy as np
import pytest

from prevalens.llm.quality import (
    LabelModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from prevalens.llm.quality_signals import GOOD, JUNK, LabellingFunction
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
)

CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(f"{word}#$%" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:6] for _ in range(12)),
]


def make_corpus(start_id: int, count: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows in which every seventh text is corrupted."""
    texts = (
        (i, generate_prose(i, 20 + i % 200)) for i in range(start_id, start_id + count)
    )
    return [
        (i, text if i % 7 else CORRUPTIONS[i % 4](text.split())) for i, text in texts
    ]


def test_expectation_maximisation_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    vote_prob_given_good = np.array([0.02, 0.1, 0.3, 0.01, 0.05, 0.9])
    vote_prob_given_junk = np.array([0.9, 0.7, 0.6, 0.8, 0.5, 0.2])
    labellers = [
        LabellingFunction(str(i), GOOD if i == 5 else JUNK, None) for i in range(6)
    ]
    is_good = rng.random(100_000) < 0.7
    has_vote = rng.random((len(is_good), 6)) < np.where(
        is_good[:, None], vote_prob_given_good, vote_prob_given_junk
    )
    votes = has_vote * [labeller.vote for labeller in labellers]
    model = LabelModel.fit(labellers, *np.unique(votes, axis=0, return_counts=True))
    true_accuracies = (
        (votes == np.where(is_good, GOOD, JUNK)[:, None]).sum(axis=0)
        / has_vote.sum(axis=0)
    ).tolist()
    assert list(model.accuracies().values()) == pytest.approx(true_accuracies, abs=0.01)
    majority_vote = votes.sum(axis=1) >= 0
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > max(
        0.98, (majority_vote == is_good).mean()
    )


def test_scorer_classifies_held_out_texts(spark):
    model = fit_quality_model(documents(spark, make_corpus(0, 700)), training_rows=300)
    held_out = make_corpus(1_000, 300)
    predictions = collect_sorted_rows(
        score_quality(documents(spark, held_out), model), "doc_id", "kept"
    )
    assert predictions == sort_rows((doc_id, doc_id % 7 > 0) for doc_id, _ in held_out)
    refitted_model = fit_quality_model(
        documents(spark, make_corpus(0, 700), partitions=7), training_rows=300
    )
    np.testing.assert_allclose(refitted_model.weights, model.weights)


def test_clean_corpus_keeps_all_rows_including_short_texts(spark):
    docs_df = documents(
        spark,
        [(i, generate_prose(i, 1 + i % 40)) for i in range(400)]
        + [(400, "Это обычный текст.")],
    )
    assert drop_low_quality(docs_df, fit_quality_model(docs_df)).count() == 401


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no words", "empty"]
)
def test_drops_only_edge_case_rows_with_null_or_blank_text(spark, rows):
    docs_df = documents(spark, rows)
    filtered_df = drop_low_quality(docs_df, fit_quality_model(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        row for row in rows if (row[1] or "").strip()
    )
