"""k-nearest neighbours classification by majority vote, with ties broken by lowest label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import to_column
from prevalens.operators.lookup import join_lookup
from prevalens.operators.neighbours import NeighbourIndex


def vote(labels: Column) -> Column:
    """Return the most frequent element of an array. Intended for short arrays."""
    ranking_keys = F.transform(
        labels,
        lambda label: F.struct(
            F.size(F.array_remove(labels, label)).alias("against"), label.alias("label")
        ),
    )
    return F.array_min(ranking_keys)["label"]


def collect_neighbours(neighbours_df: DataFrame, key: str) -> DataFrame:
    """Group search results into one row per query, with its k ``neighbours`` in an array, nearest first."""
    neighbour = F.struct("position", "neighbour_id", "distance", "label")
    return neighbours_df.groupBy(to_column(key)).agg(
        F.sort_array(F.collect_list(neighbour)).alias("neighbours")
    )


def with_knn_predictions(
    df: DataFrame, index: NeighbourIndex, k_values: Sequence[int]
) -> DataFrame:
    """Add a ``votes`` array with the predicted label for each of ``k_values``, which must not exceed the index's k.

    A single search covers every k, and rows are deduplicated by their features before searching.
    """
    points_df = (
        df.select(*map(to_column, index.features))
        .distinct()
        .withColumn("_point", F.struct("*"))
    )
    labels = F.col("neighbours.label")
    votes_df = collect_neighbours(index.search(points_df, "_point"), "_point").select(
        "_point.*",
        F.array(*(vote(F.slice(labels, 1, k)) for k in k_values)).alias("votes"),
    )
    return join_lookup(df, votes_df, index.features)
