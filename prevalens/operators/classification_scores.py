"""Classification metrics. Every report is derived from the counts of (actual, predicted) pairs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import (
    to_column,
    quote_identifier,
    sql_array,
    row_weight,
)
from prevalens.operators.ranking import with_share
from prevalens.sources.scratch import checkpoint

METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")

# Per-class metrics computed from row counts. Division by zero yields 0.
_CLASS_SCORE_SQL = {
    "precision": "coalesce(try_divide(correct, predicted), 0)",
    "recall": "coalesce(try_divide(correct, support), 0)",
    "f1": "coalesce(try_divide(2 * correct, predicted + support), 0)",
}
_ACCURACY_SQL = "try_divide(sum(correct), sum(support))"


def _weighted_mean(metric: str) -> str:
    return f"try_divide(sum({metric} * support), sum(support))"


@dataclass(frozen=True)
class ClassCounts:
    """The ``row_count`` per ``actual_class`` and ``predicted_class``, for each run identified by the ``by`` columns.

    Pairs with a null class are kept for :meth:`predicted_distribution` but excluded from the metrics.
    """

    pairs: DataFrame
    by: Sequence[str]
    is_computed: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        actual_col: str,
        predicted_col: str,
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> "ClassCounts":
        run_keys = [quote_identifier(name) for name in by]
        grouped = df.groupBy(
            *run_keys,
            to_column(actual_col).alias("actual_class"),
            to_column(predicted_col).alias("predicted_class"),
        )
        return cls(grouped.agg(F.sum(row_weight(weight)).alias("row_count")), run_keys)

    def computed(self) -> "ClassCounts":
        """Materialize the counts so that multiple reports share a single scan of the input."""
        return (
            self
            if self.is_computed
            else replace(self, pairs=checkpoint(self.pairs), is_computed=True)
        )

    def metrics(self) -> DataFrame:
        """Return the accuracy and the support-weighted precision, recall and F1 of each run."""
        return (
            self._class_scores()
            .groupBy(*self.by)
            .agg(
                F.expr("coalesce(sum(support), 0) AS row_count"),
                F.expr(f"{_ACCURACY_SQL} AS accuracy"),
                *(
                    F.expr(f"{_weighted_mean(metric)} AS weighted_{metric}")
                    for metric in _CLASS_SCORE_SQL
                ),
            )
        )

    def report(self) -> DataFrame:
        """Return each run's report: one ``line`` per class, plus 'accuracy', 'macro avg' and 'weighted avg'."""
        summary_templates = {
            "accuracy": _ACCURACY_SQL,
            "macro avg": "avg({0})",
            "weighted avg": _weighted_mean("{0}"),
        }
        summary_structs = (
            f"struct('{line}' AS line, {', '.join(f'{template.format(metric)} AS {metric}' for metric in _CLASS_SCORE_SQL)})"
            for line, template in summary_templates.items()
        )
        scores_df = self._class_scores()
        summary_df = scores_df.groupBy(*self.by).agg(
            F.expr(f"{sql_array(summary_structs)} AS lines"),
            F.expr("sum(support) AS support"),
        )
        return scores_df.selectExpr(
            *self.by, "string(class) AS line", *_CLASS_SCORE_SQL, "support"
        ).unionByName(
            summary_df.where("support > 0").select(
                *self.by, F.inline("lines"), "support"
            )
        )

    def confusion_matrix(self) -> DataFrame:
        """Return each run's dense confusion matrix, including classes that occur only as actual or as predicted."""
        pairs_df = self.computed()._judged()
        classes_df = pairs_df.selectExpr(
            *self.by, "explode(array(actual_class, predicted_class)) AS class"
        )
        zero_counts_df = (
            classes_df.groupBy(*self.by)
            .agg(F.collect_set("class").alias("classes"))
            .selectExpr("*", "explode(classes) AS actual_class")
            .selectExpr(
                *self.by,
                "actual_class",
                "explode(classes) AS predicted_class",
                "0L AS row_count",
            )
        )
        cells = pairs_df.unionByName(zero_counts_df).groupBy(
            *self.by, "actual_class", "predicted_class"
        )
        return cells.agg(F.sum("row_count").alias("row_count"))

    def predicted_distribution(self) -> DataFrame:
        """Count the predictions for each class seen in a run, including rows whose actual class is null."""
        totals_df = with_share(self._class_totals(self.pairs), self.by, "predicted")
        return totals_df.selectExpr(
            *self.by, "class AS class_no", "predicted AS predicted_rows", "share"
        )

    def _judged(self) -> DataFrame:
        return self.pairs.where(
            "actual_class IS NOT NULL AND predicted_class IS NOT NULL"
        )

    def _class_totals(self, pairs_df: DataFrame) -> DataFrame:
        unpivoted_df = pairs_df.selectExpr(
            "*",
            "stack(2, true, actual_class, false, predicted_class) AS (is_actual, class)",
        )
        return (
            unpivoted_df.where("class IS NOT NULL")
            .groupBy(*self.by, "class")
            .agg(
                F.expr("sum(IF(is_actual, row_count, 0)) AS support"),
                F.expr("sum(IF(is_actual, 0, row_count)) AS predicted"),
                F.expr(
                    "sum(IF(is_actual AND actual_class = predicted_class, row_count, 0)) AS correct"
                ),
            )
        )

    def _class_scores(self) -> DataFrame:
        score_exprs = (f"{sql} AS {name}" for name, sql in _CLASS_SCORE_SQL.items())
        return self._class_totals(self._judged()).selectExpr("*", *score_exprs)
