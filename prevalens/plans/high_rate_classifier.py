"""Classifier for rates above 35 that can be saved with its encoders and used to score new records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.models.linear import LinearModel
from prevalens.models.logistic import fit_logistic, predict_logistic
from prevalens.models.solver_input import count_cells
from prevalens.operators.features import FeatureEncoder
from prevalens.plans.definitions import above_35_label
from prevalens.session import run_concurrently
from prevalens.sources.scratch import Measured, checkpoint_with_metrics
from prevalens.sources.tables import create_small_df, write_parquet

PREDICTORS = ("education", "state", "income", "race_ethnicity")
# Probability above which a rate is classified as high. Set below 0.5 to favour recall over precision.
DECISION_THRESHOLD = 0.4

_MODEL_SCHEMA = "intercept double, weights array<double>, threshold double"


def counts_with_class_weights(
    labelled_df: DataFrame, *extra_keys: str
) -> tuple[Measured, Column]:
    """Return counts (``rows``) by predictors, label and ``extra_keys``, and a row weight that balances the classes."""
    class_totals = {
        f"rows{label}": F.expr(f"sum(IF(label = {label}, rows, 0))") for label in (0, 1)
    }
    counts = checkpoint_with_metrics(
        count_cells(labelled_df, [*PREDICTORS, "label", *extra_keys]), **class_totals
    )
    negatives, positives = (total or 0 for total in counts.metrics.values())
    return counts, F.try_divide(
        F.lit((negatives + positives) / 2),
        F.expr(f"IF(label = 1, {positives}L, {negatives}L)"),
    )


@dataclass(frozen=True)
class HighRateClassifier:
    """Logistic regression on the scaled frequency codes of education, state, income and race/ethnicity."""

    encoder: FeatureEncoder
    log_odds: LinearModel
    threshold: float = DECISION_THRESHOLD

    @classmethod
    def fit(cls, cleaned_df: DataFrame) -> "HighRateClassifier":
        """Fit on all cleaned rows with balanced class weights."""
        return cls.fit_cells(
            *counts_with_class_weights(cleaned_df.withColumn("label", above_35_label()))
        )

    @classmethod
    def fit_cells(cls, counts: Measured, class_weight: Column) -> "HighRateClassifier":
        """Fit on pre-aggregated counts (``rows``) for each combination of predictors and ``label``."""
        encoder = FeatureEncoder.fit(counts, [], PREDICTORS, "rows")
        weighted_df = counts.table.withColumn("weight", class_weight * F.col("rows"))
        return cls(
            encoder,
            fit_logistic(
                encoder.apply(weighted_df), encoder.features, "label", "weight"
            ),
        )

    def predict(self, cleaned_df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns. Categories unseen during training are allowed."""
        scored_df = predict_logistic(
            self.encoder.apply(cleaned_df), self.log_odds, self.threshold
        )
        return scored_df.select(*cleaned_df.columns, "probability", "prediction")

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return self.log_odds.coefficients(spark, PREDICTORS)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the category codes, scaling parameters and weights as Parquet tables under ``model_dir``."""
        model_rows = [
            (
                self.log_odds.intercept,
                list(self.log_odds.weights.values()),
                self.threshold,
            )
        ]
        run_concurrently(
            spark,
            lambda: self.encoder.save(model_dir),
            lambda: write_parquet(
                create_small_df(spark, model_rows, _MODEL_SCHEMA), f"{model_dir}/model"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "HighRateClassifier":
        encoder = FeatureEncoder.load(spark, model_dir)
        intercept, weights, threshold = (
            spark.read.schema(_MODEL_SCHEMA).parquet(f"{model_dir}/model").first()
        )
        return cls(
            encoder,
            LinearModel(intercept, dict(zip(encoder.features, weights, strict=True))),
            threshold,
        )
