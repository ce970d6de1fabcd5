"""Linear support vector machines, including categorical-feature and one-vs-one multiclass variants."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import (
    to_column,
    quote_identifier,
    sql_array,
    sql_number,
    row_weight,
)
from prevalens.functions.labels import threshold_label
from prevalens.models.linear import LinearModel
from prevalens.models.solver_input import (
    mark_categorical,
    prepare_binary_examples,
    coalesce_by_row_count,
)
from prevalens.operators.encoding import Codebook
from prevalens.operators.lookup import join_lookup
from prevalens.session import run_concurrently
from prevalens.sources.scratch import Measured, checkpoint_with_metrics
from prevalens.sources.tables import create_small_df

# Number of candidate solutions evaluated per pass over the data.
_CANDIDATE_COUNT = 32
_MAX_INTERIOR_POINT_STEPS = 100


def fit_svm(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str | None = None,
    cost: float = 1.0,
    tolerance: float = 1e-7,
) -> LinearModel:
    """Minimise ``sum(w * w) / 2 + cost * total hinge loss``. The data must contain both labels, 0 and 1.

    MLlib's solver stalls on this non-smooth loss, so a cutting-plane method is used. Each aggregation over
    ``df``, which should be cached or checkpointed, computes the loss and a subgradient for a batch of
    candidates. The planes all lie below the loss, so minimising over them gives a lower bound. The search
    stops when the best candidate's relative gap to that bound is within ``tolerance``.
    """
    signed_terms = [
        f"(2 * double({quote_identifier(label)}) - 1) * {term}"
        for term in (*map(quote_identifier, features), "1")
    ]
    examples_df = df.select(
        row_weight(weight).alias("weight"),
        *(F.expr(f"{sql} AS x{i}") for i, sql in enumerate(signed_terms)),
    )
    rng = np.random.default_rng(0)
    is_feature = np.arange(len(signed_terms)) < len(features)

    # The constant classifiers (always 0, always 1) bound the intercept on both sides and give the total weight.
    candidates = np.outer([-1.0, 1.0], ~is_feature)
    planes = _compute_cutting_planes(examples_df, candidates)
    total_weight = planes[:, -1].sum()
    l2_penalty = is_feature / (cost * total_weight)
    while True:
        losses = planes[:, -1] - (planes[:, :-1] * candidates).sum(axis=1)
        objectives = np.square(candidates) @ l2_penalty / 2 + losses / total_weight
        best = candidates[objectives.argmin()]
        minimiser, lower_bound = _minimise_over_planes(
            np.unique(np.vstack([planes, 0 * planes[0]]), axis=0) / total_weight,
            l2_penalty,
        )
        if (
            objectives.min() - lower_bound <= tolerance * objectives.min()
            or (candidates == minimiser).all(axis=1).any()
        ):
            return LinearModel(float(best[-1]), dict(zip(features, best[:-1].tolist())))
        # Next batch: the cutting-plane minimiser, plus perturbations of the best candidate at decreasing scales.
        offsets = np.geomspace(1, 1e-3, _CANDIDATE_COUNT - 1)[:, None] * (
            minimiser - best
        )
        batch = np.vstack([minimiser, best + offsets * rng.normal(1, 1, offsets.shape)])
        candidates = np.vstack([candidates, batch])
        planes = np.vstack([planes, _compute_cutting_planes(examples_df, batch)])


def _compute_cutting_planes(
    examples_df: DataFrame, candidates: np.ndarray
) -> np.ndarray:
    """Return the weighted signed-feature sums, then the total weight, over each candidate's margin violations."""
    dims = range(candidates.shape[1])
    candidate_structs = (
        f"struct({candidate_idx} AS candidate, {', '.join(f'{sql_number(coefficients[i])} AS w{i}' for i in dims)})"
        for candidate_idx, coefficients in enumerate(candidates)
    )
    exploded_df = examples_df.selectExpr("*", f"inline({sql_array(candidate_structs)})")
    grouped_violations = exploded_df.where(
        f"{' + '.join(f'w{i} * x{i}' for i in dims)} < 1"
    ).groupBy("candidate")
    planes = np.zeros((len(candidates), len(dims) + 1))
    for candidate_idx, *sums in grouped_violations.agg(
        *(F.expr(f"sum(weight * x{i})") for i in dims), F.sum("weight")
    ).collect():
        planes[candidate_idx] = sums
    return planes


def _minimise_over_planes(
    planes: np.ndarray, l2_penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the L2 penalty plus the maximum of the cutting planes, using an interior-point method.

    Returns the minimiser and a lower bound on the objective.
    """
    constraints = np.column_stack([planes[:, :-1], np.ones(len(planes))])
    offsets = planes[:, -1]
    hessian = np.diag([*l2_penalty, 0])
    is_loss_var = np.arange(constraints.shape[1]) == len(l2_penalty)
    primal = (offsets.max() + 1) * is_loss_var
    duals = np.full(len(planes), 1 / len(planes))
    slacks = constraints @ primal - offsets
    for _ in range(_MAX_INTERIOR_POINT_STEPS):
        objective = primal @ hessian @ primal / 2 + primal[-1]
        if slacks @ duals <= 1e-10 * objective:
            break
        target_duals = 0.2 * (slacks @ duals) / len(planes) / slacks
        newton_matrix = hessian + constraints.T @ (
            constraints * (duals / slacks)[:, None]
        )
        scale = 1 / np.sqrt(newton_matrix.diagonal())
        rhs = target_duals @ constraints - hessian @ primal - is_loss_var
        primal_step = (
            scale
            * np.linalg.lstsq(newton_matrix * np.outer(scale, scale), scale * rhs)[0]
        )
        slack_step = constraints @ primal_step
        dual_step = target_duals - duals - duals * slack_step / slacks
        step_size = 0.99 / max(
            0.99, (-slack_step / slacks).max(), (-dual_step / duals).max()
        )
        primal = primal + step_size * primal_step
        slacks = slacks + step_size * slack_step
        duals = duals + step_size * dual_step
    # By weak duality, the dual objective is a lower bound for every candidate.
    *weight_slopes, intercept_slope, offset = duals @ planes / duals.sum()
    return primal[:-1], offset - (
        np.square(weight_slopes) / l2_penalty[:-1]
    ).sum() / 2 - abs(intercept_slope * primal[-2])


@dataclass(frozen=True)
class PairwiseSvm:
    """A one-vs-one multiclass SVM. The higher label in each pair is the positive class."""

    machines: Mapping[tuple[int, int], LinearModel]
    seen: Sequence[int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        num_classes: int,
        weight: str | None = None,
        cost: float = 1.0,
    ) -> "PairwiseSvm":
        """Fit on labels 0 to ``num_classes - 1``. A pair gets a null margin if either class has no training rows."""
        grouped = df.groupBy(
            *map(to_column, features), to_column(label).alias("_class")
        )
        counts_df = grouped.agg(F.sum(row_weight(weight)).alias("_rows"))
        examples = checkpoint_with_metrics(
            counts_df,
            **{
                f"cells{i}": F.expr(f"count_if(_class = {i})")
                for i in range(num_classes)
            },
        )
        seen_classes = [i for i in range(num_classes) if examples.metrics[f"cells{i}"]]

        def fit_pair(neg_class: int, pos_class: int) -> LinearModel:
            if neg_class not in seen_classes or pos_class not in seen_classes:
                return LinearModel(None, {})
            pair_df = examples.table.where(
                f"_class IN ({neg_class}, {pos_class})"
            ).selectExpr("*", f"_class = {pos_class} AS _is_high")
            return fit_svm(pair_df, features, "_is_high", "_rows", cost)

        pairs = list(combinations(range(num_classes), 2))
        return cls(
            dict(
                zip(
                    pairs,
                    run_concurrently(
                        df.sparkSession, *(partial(fit_pair, *pair) for pair in pairs)
                    ),
                )
            ),
            seen_classes,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``margin_<i><j>`` for each pair and a majority-vote ``prediction``, breaking ties by lowest label."""
        margin_cols = {
            (neg_class, pos_class): f"margin_{neg_class}{pos_class}"
            for neg_class, pos_class in self.machines
        }
        ranking_keys = []
        for label in self.seen:
            votes = (
                f"{name} {'>' if label == pair[1] else '<='} 0"
                for pair, name in margin_cols.items()
                if label in pair
            )
            ranking_keys.append(
                f"struct(-({' + '.join(f'IF({vote}, 1, 0)' for vote in votes)}) AS rank, {label} AS label)"
            )
        prediction_sql = (
            f"array_min({sql_array(ranking_keys)}).label"
            if ranking_keys
            else "int(NULL)"
        )
        scored_df = df.withColumns(
            {name: self.machines[pair].score() for pair, name in margin_cols.items()}
        )
        return scored_df.withColumn("prediction", F.expr(prediction_sql))


@dataclass(frozen=True)
class CategorySvm:
    """An unregularised SVM on categorical features. The margin is the intercept plus the row's category weights."""

    codebook: Codebook
    intercept: float
    weights: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        weight: str | None = None,
        max_iterations: int = 10,
    ) -> "CategorySvm":
        """Fit on labels 0 and 1. One-hot encoding drops each column's least frequent category, so its weight is 0."""
        examples = prepare_binary_examples(df, features, label, weight)
        codebook = Codebook.by_frequency(examples, features, "weight")
        code_col_map = {
            name: f"_code{i}"
            for i, name in enumerate(features)
            if codebook.sizes[name] > 1
        }
        if (
            not code_col_map
            or examples.metrics["lowest"] == examples.metrics["highest"]
        ):
            is_majority_positive = 2 * (examples.metrics["positive"] or 0) > (
                examples.metrics["total"] or 0
            )
            return cls(codebook, 1.0 if is_majority_positive else -1.0, {})

        cardinalities = {
            code_col: codebook.sizes[name] for name, code_col in code_col_map.items()
        }
        encoded_df = mark_categorical(
            codebook.encode(coalesce_by_row_count(examples), code_col_map),
            cardinalities,
        )
        one_hot_cols = [f"{code_col}_indicators" for code_col in cardinalities]
        one_hot_df = (
            OneHotEncoder(inputCols=list(cardinalities), outputCols=one_hot_cols)
            .fit(encoded_df)
            .transform(encoded_df)
        )
        assembled_df = VectorAssembler(
            inputCols=one_hot_cols, outputCol="features"
        ).transform(one_hot_df)
        model = LinearSVC(weightCol="weight", maxIter=max_iterations).fit(assembled_df)
        feature_weights = np.split(
            model.coefficients.toArray(),
            np.cumsum([cardinality - 1 for cardinality in cardinalities.values()]),
        )
        return cls(
            codebook,
            model.intercept,
            {
                name: weights.tolist()
                for name, weights in zip(code_col_map, feature_weights)
            },
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``margin`` and a ``prediction`` that is 1 when it is positive. Unseen categories contribute 0."""
        code_col_map = {name: f"_code{i}" for i, name in enumerate(self.weights)}
        weight_cols = [f"{code_col}_weight" for code_col in code_col_map.values()]
        scored_df = self.codebook.encode(df, code_col_map)
        for code_col, weight_col, weights in zip(
            code_col_map.values(), weight_cols, self.weights.values()
        ):
            lookup_df = create_small_df(
                df.sparkSession,
                enumerate(weights),
                f"{code_col} int, {weight_col} double",
            )
            scored_df = join_lookup(
                scored_df,
                Measured(lookup_df, len(weights), 16 * len(weights)),
                [code_col],
            ).drop(code_col)
        margin = F.expr(
            " + ".join(
                [
                    sql_number(self.intercept),
                    *(f"coalesce({weight_col}, 0)" for weight_col in weight_cols),
                ]
            )
        )
        return (
            scored_df.withColumn("margin", margin)
            .drop(*weight_cols)
            .withColumn("prediction", threshold_label("margin", 0.0))
        )
