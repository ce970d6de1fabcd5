"""Cluster profiling and evaluation. ``by`` names the columns that identify each run in a shared log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import all_of, to_column, quote_identifier, sql_array
from prevalens.functions.numbers import is_finite
from prevalens.operators.lookup import join_lookup
from prevalens.operators.ranking import with_share
from prevalens.sources.scratch import checkpoint_with_metrics

# Distance expressions are unrolled up to this many terms (clusters * features). Spark generates code for
# unrolled expressions but interprets lambdas; the limit exists because the JVM won't compile oversized methods.
_MAX_UNROLLED_TERMS = 18


def _filter_clustered_points(
    df: DataFrame, cluster: str, features: Sequence[str]
) -> DataFrame:
    return df.where(to_column(cluster).isNotNull() & all_of(map(is_finite, features)))


def cluster_profile(
    df: DataFrame, cluster: str, means: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each cluster's ``point_count``, ``share`` of the run and feature means, aliased according to ``means``."""
    run_keys = [quote_identifier(name) for name in by]
    clusters_df = (
        _filter_clustered_points(df, cluster, list(means))
        .groupBy(*run_keys, to_column(cluster))
        .agg(
            F.count("*").alias("point_count"),
            *(F.avg(to_column(feature)).alias(name) for feature, name in means.items()),
        )
    )
    profile_df = with_share(clusters_df, run_keys, "point_count")
    return profile_df.select(
        *run_keys,
        to_column(cluster),
        "point_count",
        "share",
        *map(to_column, means.values()),
    )


def silhouette(
    df: DataFrame, cluster: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each run's mean silhouette over all points, using squared distance on features scaled to [0, 1].

    A point's mean squared distance to a cluster equals its squared distance to the centroid plus the
    cluster's variance, so each point is compared with k cluster summaries and no pairwise distances are needed.
    A point in a singleton cluster scores 0, and a run with a single cluster has a null score.
    """
    dims = range(len(features))
    points_df = _filter_clustered_points(df, cluster, features).selectExpr(
        *map(quote_identifier, by),
        f"{quote_identifier(cluster)} AS _cluster",
        *(
            f"double({quote_identifier(feature)}) AS _x{i}"
            for i, feature in enumerate(features)
        ),
    )
    summaries = checkpoint_with_metrics(
        _cluster_summaries(points_df, by, dims), most_clusters=F.max(F.size("_ids"))
    )

    def build_distance_sql(cluster_index: str) -> str:
        terms = (
            f"pow(_x{i} - get(_means{i}, {cluster_index}), 2) * _scale{i}" for i in dims
        )
        return f"{' + '.join(terms)} + get(_variances, {cluster_index})"

    cluster_indices = range(summaries.metrics["most_clusters"] or 1)
    if len(cluster_indices) * len(dims) <= _MAX_UNROLLED_TERMS:
        distances_sql = sql_array(
            build_distance_sql(str(index)) for index in cluster_indices
        )
    else:
        distances_sql = f"transform(_ids, (id, place) -> {build_distance_sql('place')})"
    distances_df = join_lookup(points_df, summaries, by).selectExpr(
        "*",
        f"{distances_sql} AS distances",
        "size(_ids) AS clusters",
        "int(array_position(_ids, _cluster)) - 1 AS own",
    )
    silhouette_terms_df = distances_df.selectExpr(
        *map(quote_identifier, by),
        "clusters",
        "get(distances, own) * get(_own_factors, own) AS inside",
        "least(array_min(slice(distances, 1, own)), array_min(slice(distances, own + 2, clusters))) AS outside",
    )
    score_sql = (
        "IF(outside <> inside, (outside - inside) / greatest(outside, inside), 0)"
    )
    return silhouette_terms_df.groupBy(*map(quote_identifier, by)).agg(
        F.expr("count(*) AS point_count"),
        F.expr("coalesce(max(clusters), 0) AS cluster_count"),
        F.expr(f"avg(IF(clusters > 1, {score_sql}, NULL)) AS silhouette"),
    )


def _cluster_summaries(
    points_df: DataFrame, by: Sequence[str], dims: range
) -> DataFrame:
    """Return one row per run, with each dimension's squared-distance ``_scale`` and arrays of per-cluster statistics.

    The arrays hold the ``_ids``, the ``_means`` in each dimension, the scaled ``_variances``, and the
    ``_own_factors`` that exclude a point from the mean distance to its own cluster.
    """
    run_keys = [quote_identifier(name) for name in by]
    agg_exprs = ["count(*) AS size"]
    for i in dims:
        # Averaging identical values can introduce a rounding error, which would appear as a nonzero distance.
        agg_exprs += [
            f"min(_x{i}) AS low{i}",
            f"max(_x{i}) AS high{i}",
            f"IF(min(_x{i}) = max(_x{i}), min(_x{i}), avg(_x{i})) AS mean{i}",
            f"IF(min(_x{i}) = max(_x{i}), 0, var_pop(_x{i})) AS variance{i}",
        ]
    summary_fields = ", ".join(f"mean{i}, variance{i}" for i in dims)
    return (
        points_df.groupBy(*run_keys, "_cluster")
        .agg(*map(F.expr, agg_exprs))
        .groupBy(*run_keys)
        .agg(
            F.expr(
                f"collect_list(struct(_cluster AS id, size, {summary_fields})) AS _summaries"
            ),
            *(
                F.expr(
                    f"coalesce(try_divide(1, pow(max(high{i}) - min(low{i}), 2)), 0) AS _scale{i}"
                )
                for i in dims
            ),
        )
        .selectExpr(
            *run_keys,
            *(f"_scale{i}" for i in dims),
            *(f"_summaries.mean{i} AS _means{i}" for i in dims),
            "_summaries.id AS _ids",
            f"transform(_summaries, c -> {' + '.join(f'c.variance{i} * _scale{i}' for i in dims)}) AS _variances",
            "transform(_summaries, c -> try_divide(c.size, c.size - 1)) AS _own_factors",
        )
    )
