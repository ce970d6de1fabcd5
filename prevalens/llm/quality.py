"""A weakly supervised text quality classifier that needs no manual labels.

Overlapping heuristics (labelling functions) vote on every document. Spark counts each vote pattern
across the corpus, and expectation-maximisation (EM) estimates each heuristic's accuracy from their
agreement. The posteriors serve as soft labels to train a linear scorer on hashed features, which
generalises to texts on which the heuristics disagree or abstain.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.llm.bytewise import slice_by_bytes, split_batches
from prevalens.llm.corpus import (
    DOCUMENT_KEY,
    text_as_bytes,
    select_document_bytes,
    doc_id_column,
    join_by_document,
    store,
)
from prevalens.llm.quality_signals import (
    FEATURE_COUNT,
    GOOD,
    JUNK,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    QualitySignals,
    votes,
)

# Maximum sample size for training the scorer. Labeller accuracies are always estimated on all documents.
MAX_TRAINING_ROWS = 5_000
# Prior (true positive rate, false positive rate) of a labeller, keyed by the label it emits.
# The prior is weighted as _PRIOR_TEXTS pseudo-observations per class.
_PRIOR_RATES = {GOOD: (0.7, 0.4), JUNK: (0.3, 0.01)}
_PRIOR_GOOD_SHARE, _PRIOR_TEXTS = 0.8, 20
_RIDGE_PENALTY = 0.01


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class LabelModel:
    """Each labeller's vote rate on good and junk texts, assuming conditional independence given the class."""

    labellers: Sequence[LabellingFunction]
    good_share: float
    on_good: np.ndarray
    on_junk: np.ndarray

    @classmethod
    def fit(
        cls,
        labellers: Sequence[LabellingFunction],
        patterns: np.ndarray,
        counts: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to vote patterns and their counts by running EM until convergence."""
        votes_good = np.array([labeller.vote == GOOD for labeller in labellers])
        prior_tpr, prior_fpr = np.array(
            [_PRIOR_RATES[labeller.vote] for labeller in labellers]
        ).T
        good_rates = np.where(votes_good, prior_tpr, prior_fpr)
        junk_rates = np.where(votes_good, prior_fpr, prior_tpr)
        prior = model = cls(labellers, _PRIOR_GOOD_SHARE, good_rates, junk_rates)

        def estimate_rates(weights: np.ndarray, prior_rates: np.ndarray) -> np.ndarray:
            return (weights @ (patterns != 0) + _PRIOR_TEXTS * prior_rates) / (
                weights.sum() + _PRIOR_TEXTS
            )

        posterior = model.posterior(patterns)
        previous_posterior = np.inf
        while np.abs(posterior - previous_posterior).max(initial=0) > 1e-7:
            good_counts = posterior * counts
            good_share = (good_counts.sum() + _PRIOR_TEXTS * prior.good_share) / (
                counts.sum() + _PRIOR_TEXTS
            )
            good_rates = estimate_rates(good_counts, prior.on_good)
            junk_rates = estimate_rates(counts - good_counts, prior.on_junk)
            model = cls(labellers, good_share, good_rates, junk_rates)
            posterior, previous_posterior = model.posterior(patterns), posterior
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each vote pattern.

        A text with no ``JUNK`` votes has probability 1. This anchors the latent classes: otherwise, in a
        corpus without junk, EM would converge on an unrelated split, such as long versus short texts.
        """
        vote_log_ratio = np.log(self.on_good / self.on_junk)
        abstain_log_ratio = np.log((1 - self.on_good) / (1 - self.on_junk))
        log_likelihood_ratio = np.where(
            patterns != 0, vote_log_ratio, abstain_log_ratio
        ).sum(axis=1)
        log_odds = (
            np.log(self.good_share / (1 - self.good_share)) + log_likelihood_ratio
        )
        return np.where((patterns == JUNK).any(axis=1), _sigmoid(log_odds), 1.0)

    def accuracies(self) -> dict[str, float]:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint_good = self.good_share * self.on_good
        joint_junk = (1 - self.good_share) * self.on_junk
        return {
            labeller.name: float(
                (p_good if labeller.vote == GOOD else p_junk) / (p_good + p_junk)
            )
            for labeller, p_good, p_junk in zip(self.labellers, joint_good, joint_junk)
        }


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear scorer trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def scores(self, data: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good, or 0 for a text without words."""
        signals = QualitySignals(data)
        return np.where(
            signals.words > 0,
            _sigmoid(signals.features() @ self.weights + self.bias),
            0.0,
        )


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    training_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on at most ``training_rows`` of them.

    Training rows are sampled by a hash of id and text, so the model does not depend on partitioning.
    Texts without words are excluded. A model fitted on empty input accepts every text with words.
    """
    texts_df = select_document_bytes(docs, id_col, text_col)

    def apply_labellers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            signals = QualitySignals(batch["data"].to_pylist())
            patterns = [row.tobytes() for row in votes(signals, labellers)]
            yield batch.select(DOCUMENT_KEY).append_column(
                "votes", pa.array(patterns)
            ).filter(signals.words > 0)

    votes_df = store(
        texts_df.mapInArrow(
            apply_labellers, "doc_id long, text_hash long, votes binary"
        )
    )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    counts = np.array([count for _, count in pattern_counts], float)
    label_model = LabelModel.fit(
        labellers,
        _bytes_to_matrix(
            [pattern for pattern, _ in pattern_counts], np.int8, len(labellers)
        ),
        counts,
    )

    sample_df = (
        votes_df.distinct().orderBy(F.xxhash64(*DOCUMENT_KEY)).limit(training_rows)
    )
    training_df = join_by_document(
        texts_df, F.broadcast(sample_df), "inner"
    ).dropDuplicates(list(DOCUMENT_KEY))
    examples = sorted(
        training_df.mapInArrow(
            _featurize_batches, "features binary, votes binary"
        ).collect()
    )
    features = _bytes_to_matrix(
        [row.features for row in examples], np.float32, FEATURE_COUNT
    )
    targets = label_model.posterior(
        _bytes_to_matrix([row.votes for row in examples], np.int8, len(labellers))
    )
    return QualityModel(label_model, *_fit_scorer(features, targets))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    cutoff: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, a quality ``score`` from 0 to 1 for its full text, and a ``kept`` flag.

    A null, empty or blank text scores 0. Rows are scored independently, regardless of id.
    """
    scored_df = docs.select(
        doc_id_column(id_col), _score_column(model, text_col).alias("score")
    )
    return scored_df.withColumn("kept", F.col("score") >= cutoff)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, cutoff: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` keeps, preserving all columns. Requires no shuffle."""
    return docs.where(_score_column(model, text_col) >= cutoff)


def _score_column(model: QualityModel, text_col: str) -> Column:
    @F.arrow_udf("double")
    def quality_score(data: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(
                        model.scores(data[row_slice].to_pylist())
                        for row_slice in slice_by_bytes(data)
                    ),
                ]
            )
        )

    return quality_score(text_as_bytes(text_col))


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        features = [
            row.tobytes()
            for row in QualitySignals(batch["data"].to_pylist()).features()
        ]
        yield pa.record_batch({"features": features, "votes": batch["votes"]})


def _bytes_to_matrix(rows: Sequence[bytes], dtype: type, num_cols: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows), dtype).reshape(-1, num_cols)


def _fit_scorer(features: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels by Newton's method, L2-regularised towards a prior favouring "good"."""
    design_matrix = np.column_stack([features, np.ones(len(features), np.float32)])
    prior = np.append(
        np.zeros(features.shape[1]), np.log(_PRIOR_GOOD_SHARE / (1 - _PRIOR_GOOD_SHARE))
    )

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE_PENALTY / 2 * ((weights - prior) ** 2).sum()

    weights, loss_reduction = prior, np.inf
    while loss_reduction > 1e-3:
        probabilities = _sigmoid(design_matrix @ weights)
        gradient = (probabilities - targets) @ design_matrix + _RIDGE_PENALTY * (
            weights - prior
        )
        weighted_design = (
            design_matrix
            * np.sqrt(probabilities * (1 - probabilities)).astype(np.float32)[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + _RIDGE_PENALTY * np.eye(len(prior)),
            gradient,
        )
        while (loss_reduction := loss(weights) - loss(weights - step)) < 0:
            step /= 2
        weights = weights - step
    return weights[:-1], float(weights[-1])
