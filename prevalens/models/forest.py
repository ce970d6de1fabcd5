"""Random forests on categorical features, without replicating the training rows for each tree.

Each tree uses a Poisson(1) bootstrap sample. Duplicate rows are counted first, since the sum of n such draws
is one Poisson(n) draw, and each tree's sample is aggregated by cell (a distinct combination of categories).
Each tree is trained in a single task from those aggregates, so the task holds about as many rows as a fully
grown tree has leaves. Fitted trees are stored in a DataFrame. Sampling and summation use a fixed order, so
results are deterministic across runs and clusters.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.functions.columns import to_column, row_weight
from prevalens.kernels import trees
from prevalens.operators.encoding import Codebook
from prevalens.operators.lookup import join_lookup
from prevalens.sources.scratch import Measured, checkpoint_with_metrics
from prevalens.sources.tables import create_small_df

# A tree of this depth can have about a billion leaves.
MAX_TREE_DEPTH = 30
# Approximate number of Poisson draws per batch when resampling the distinct rows.
_DRAWS_PER_BATCH = 1_000_000
_TREE_SCHEMA = (
    "_tree int, feature array<bigint>, child array<bigint>, apart array<bigint>, "
    "means array<double>, gains array<double>"
)


@dataclass(frozen=True)
class ForestSettings:
    trees: int
    max_depth: int
    seed: int


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. Feature importance is the normalised impurity decrease, averaged over the trees."""

    importances: Mapping[str, float]
    _predict_cells: Callable[[DataFrame], DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, scoring each distinct feature combination once, including unseen ones."""
        features = list(self.importances)
        return join_lookup(
            df,
            self._predict_cells(df.select(*map(to_column, features)).distinct()),
            features,
        )

    def ranked_importances(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature`` with its ``importance`` and ``position``, in descending order of importance."""
        ranked = sorted(self.importances.items(), key=lambda item: (-item[1], item[0]))
        rows = [(*item, position) for position, item in enumerate(ranked, start=1)]
        return create_small_df(
            spark, rows, "feature string, importance double, position int"
        )


def fit_forest_classifier(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    settings: ForestSettings,
    weight: str | None = None,
) -> Forest:
    """Fit a classifier on zero-based integer labels, considering sqrt(number of features) features per split.

    Tied votes and empty training data both predict the lowest label. Duplicate rows may be pre-aggregated,
    with their count as ``weight`` and their minimum ``key``, without changing the fitted forest.
    """
    return _fit(df, features, label, key, settings, classify=True, weight=weight)


def fit_forest_regressor(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    settings: ForestSettings,
) -> Forest:
    """Fit a regressor, considering all features per split. Predictions are null if the training data is empty."""
    return _fit(df, features, label, key, settings, classify=False)


def _fit(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    settings: ForestSettings,
    classify: bool,
    weight: str | None = None,
) -> Forest:
    string_cols = {
        f"_category{i}": to_column(name).cast("string")
        for i, name in enumerate(features)
    }
    code_col_map = {name: f"{name}_code" for name in string_cols}
    code_cols = list(code_col_map.values())
    grouped = df.withColumns(string_cols).groupBy(
        *string_cols, to_column(label).cast("double").alias("_label")
    )
    is_valid_label = "abs(_label) < double('inf')" + (
        " AND _label = abs(rint(_label))" if classify else ""
    )
    examples = checkpoint_with_metrics(
        grouped.agg(
            F.sum(row_weight(weight)).alias("_rows"),
            F.min(to_column(key)).alias("_key"),
        ),
        highest=F.max("_label"),
        invalid=F.expr(f"count_if(({is_valid_label}) IS NOT TRUE)"),
    )
    if examples.metrics["invalid"]:
        raise ValueError(
            f"{label} must hold only {'whole numbers from 0' if classify else 'finite numbers'}"
        )
    if examples.rows == 0:
        fallback = F.lit(0) if classify else F.lit(None).cast("double")
        return Forest(
            dict.fromkeys(features, 0.0),
            lambda cells_df: cells_df.withColumn("prediction", fallback),
        )

    codebook = Codebook.by_frequency(examples, list(string_cols), "_rows")
    num_classes = int(examples.metrics["highest"]) + 1 if classify else 0
    num_outputs = num_classes or 1
    samples_df = _bootstrap_sums(
        codebook.encode(examples.table, code_col_map),
        examples.rows,
        code_cols,
        num_classes,
        settings,
    )
    fitted_trees = _grow_trees(
        samples_df,
        code_cols,
        math.ceil(math.sqrt(len(code_cols))) if classify else len(code_cols),
        settings,
    )
    prediction_sql = (
        "int(array_position(_votes, array_max(_votes)) - 1)"
        if classify
        else f"_votes[0] / {fitted_trees.rows}"
    )

    def predict_cells(cells_df: DataFrame) -> DataFrame:
        encoded_df = codebook.encode(
            checkpoint_with_metrics(cells_df).table.withColumns(string_cols),
            code_col_map,
        )
        votes_df = _aggregate_votes(
            fitted_trees.table,
            encoded_df.select(code_cols).distinct(),
            num_outputs,
            settings,
        )
        return join_lookup(encoded_df, votes_df, code_cols).select(
            *map(to_column, features), F.expr(prediction_sql).alias("prediction")
        )

    importances = sum(
        (
            np.divide(gains, sum(gains) or 1)
            for gains in sorted(fitted_trees.metrics["gains"])
        ),
        np.zeros(len(code_cols)),
    )
    return Forest(
        dict(zip(features, (importances / (importances.sum() or 1)).tolist())),
        predict_cells,
    )


def _bootstrap_sums(
    examples_df: DataFrame,
    num_rows: int,
    code_cols: list[str],
    num_classes: int,
    settings: ForestSettings,
) -> DataFrame:
    """Aggregate each tree's bootstrap sample into ``_sums`` per cell. ``num_classes`` is 0 for regression."""
    num_trees = settings.trees
    seed = settings.seed % 2**64

    def resample(batch_pdf: pd.DataFrame) -> pd.DataFrame:
        batch_pdf = batch_pdf.sort_values(["_key", "_label", *code_cols])
        rng = np.random.default_rng([seed, 0, batch_pdf["_batch"].iloc[0]])
        cells, inverse_idx = np.unique(
            batch_pdf[code_cols].to_numpy(), axis=0, return_inverse=True
        )
        labels = batch_pdf["_label"].to_numpy()[:, None]
        row_counts = batch_pdf["_rows"].to_numpy()[:, None]
        row_stats = np.hstack(
            [
                np.ones_like(labels),
                labels == np.arange(num_classes) if num_classes else labels,
            ]
        )
        sums = np.stack(
            [
                trees.sum_by_group(
                    inverse_idx.ravel(), row_stats * rng.poisson(row_counts)
                )
                for _ in range(num_trees)
            ]
        )
        tree_idx, cell_idx = np.nonzero(sums[:, :, 0])
        return pd.DataFrame(
            {
                "_tree": tree_idx,
                **dict(zip(code_cols, cells[cell_idx].T)),
                "_sums": list(sums[tree_idx, cell_idx]),
            }
        )

    num_batches = math.ceil(num_rows * num_trees / _DRAWS_PER_BATCH)
    batch_id = F.pmod(F.xxhash64("_label", *code_cols), F.lit(num_batches)).alias(
        "_batch"
    )
    batched_df = examples_df.select(
        batch_id, "_key", "_label", "_rows", *code_cols
    ).repartition(num_batches, "_batch")
    partial_sums_df = batched_df.groupBy("_batch").applyInPandas(
        resample, f"_tree int, {_sums_schema(code_cols)}"
    )
    return partial_sums_df.groupBy("_tree", *code_cols).agg(
        _elementwise_sum(1 + (num_classes or 1)).alias("_sums")
    )


def _grow_trees(
    samples_df: DataFrame,
    code_cols: list[str],
    max_features: int,
    settings: ForestSettings,
) -> Measured:
    """Fit and checkpoint the trees, one row per non-empty bootstrap sample, collecting ``gains`` as a metric."""
    max_depth = settings.max_depth
    seed = settings.seed % 2**64

    def fit_tree(sample_pdf: pd.DataFrame) -> pd.DataFrame:
        sample_pdf, tree_id = (
            sample_pdf.sort_values(code_cols),
            sample_pdf["_tree"].iloc[0],
        )
        rng = np.random.default_rng([seed, 1, tree_id])
        tree = trees.grow_tree(
            sample_pdf[code_cols].to_numpy(),
            np.stack(sample_pdf["_sums"].to_numpy()),
            max_features,
            max_depth,
            rng,
        )
        return pd.DataFrame(
            [
                {
                    "_tree": tree_id,
                    **{name: values.ravel() for name, values in tree.items()},
                }
            ]
        )

    trees_df = (
        _repartition_by_tree(samples_df, settings)
        .groupBy("_tree")
        .applyInPandas(fit_tree, _TREE_SCHEMA)
    )
    return checkpoint_with_metrics(trees_df, gains=F.collect_list("gains"))


def _aggregate_votes(
    trees_df: DataFrame, cells_df: DataFrame, num_outputs: int, settings: ForestSettings
) -> DataFrame:
    """Compute ``_votes`` for each cell by summing its leaf means across all trees."""
    code_cols = cells_df.columns

    def predict_tree(tree_pdf: pd.DataFrame, queries_pdf: pd.DataFrame) -> pd.DataFrame:
        if tree_pdf.empty or queries_pdf.empty:
            return pd.DataFrame()
        split_features, children, split_categories, means = tree_pdf.iloc[0][
            ["feature", "child", "apart", "means"]
        ]
        leaf_idx = trees.find_leaves(
            queries_pdf[code_cols].to_numpy(),
            split_features,
            children,
            split_categories,
        )
        return queries_pdf[code_cols].assign(
            _sums=list(means.reshape(-1, num_outputs)[leaf_idx])
        )

    queries_df = cells_df.selectExpr(
        f"explode(sequence(0, {settings.trees - 1})) AS _tree", *code_cols
    )
    grouped_trees, grouped_queries = (
        _repartition_by_tree(df, settings).groupBy("_tree")
        for df in (trees_df, queries_df)
    )
    leaf_means_df = grouped_trees.cogroup(grouped_queries).applyInPandas(
        predict_tree, _sums_schema(code_cols)
    )
    return leaf_means_df.groupBy(code_cols).agg(
        _elementwise_sum(num_outputs).alias("_votes")
    )


def _repartition_by_tree(df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Repartition by tree with an explicit count, so AQE does not coalesce these small but CPU-heavy partitions."""
    return df.repartition(
        min(settings.trees, df.sparkSession.sparkContext.defaultParallelism), "_tree"
    )


def _sums_schema(code_cols: Sequence[str]) -> str:
    return ", ".join([*(f"{name} int" for name in code_cols), "_sums array<double>"])


def _elementwise_sum(length: int) -> Column:
    """Sum ``_sums`` element-wise, in sorted order so that floating-point rounding is independent of partitioning."""
    merge_sql = "(total, part) -> zip_with(total, part, (a, b) -> a + b)"
    return F.expr(
        f"aggregate(sort_array(collect_list(_sums)), array_repeat(0D, {length}), {merge_sql})"
    )
