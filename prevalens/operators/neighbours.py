"""Nearest-neighbour joins on low-dimensional continuous features, without a cross join.

The feature space is partitioned into regions with similar numbers of training points, much like range
partitioning on a single column. Each query first searches its own region, which gives an upper bound
on the distance to its k-th neighbour. Only queries whose search radius crosses a region boundary
are then sent to the other regions within that radius.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prevalens.functions.columns import to_column, sql_array, sql_double_array
from prevalens.functions.draws import uniform
from prevalens.kernels.nearest import (
    BoxTree,
    find_boxes_within,
    to_matrix,
    search_region,
)
from prevalens.limits import GROUP_ROWS, REGION_ROWS
from prevalens.operators.lookup import join_lookup
from prevalens.sources.scratch import (
    Measured,
    checkpoint_with_metrics,
    stage_as_parquet,
)

# As in range partitioning, boundaries come from a bounded sample. Sampling does not affect which rows are searched.
_SAMPLE_PER_REGION = 256
_SAMPLE_POINTS = 1_000_000
_CELL_KEYS = ("region", "share", "piece")


@dataclass(frozen=True)
class NeighbourIndex:
    """A spatial index of training rows for finding the ``k`` nearest neighbours by Euclidean distance."""

    training: DataFrame
    regions: "_Regions"
    pieces: Measured
    features: Sequence[str]
    k: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        key: str,
        k: int,
        label: str | None = None,
    ) -> "NeighbourIndex":
        """Build the index. Features must be finite and ``key`` unique; distance ties resolve to the smaller key."""
        label_expr = to_column(label) if label else F.lit(0)
        points_df = df.select(
            to_column(key).alias("id"), _point(features), label_expr.alias("label")
        )
        # Among duplicate points, only the k smallest keys can be returned as neighbours. Spark applies this
        # limit before the shuffle, so a heavily duplicated feature vector shuffles only k rows per task.
        point_window = Window.partitionBy(
            *(F.get("point", i) for i in range(len(features)))
        ).orderBy("id")
        capped_df = (
            points_df.withColumn("copy", F.row_number().over(point_window))
            .where(F.col("copy") <= k)
            .drop("copy")
        )
        checkpointed = checkpoint_with_metrics(capped_df)
        regions = _Regions.fit(checkpointed, len(features), k)
        return cls(*regions.settle(checkpointed.table), features, k)

    def search(self, queries: DataFrame, key: str, recall: float = 1.0) -> DataFrame:
        """Return each query's ``key`` with its neighbours' ``position``, ``neighbour_id``, ``distance`` and ``label``.

        Results are exact by default. With ``recall`` below 1, queries where only the k-th neighbour is
        uncertain skip the second pass, provided the target recall over all pairs is still guaranteed.
        """
        probes_df = queries.select(
            to_column(key).alias("id"),
            _point(self.features),
            F.lit(math.inf).alias("radius"),
        )
        neighbours_df = stage_as_parquet(
            self._merged(
                self._search(probes_df.withColumn("region", self.regions.home()))
            )
        )

        is_kth = F.col("position") == self.k
        is_uncertain = F.size(self.regions.others_within("distance")) > 0
        bounds = checkpoint_with_metrics(
            neighbours_df.where(
                is_kth if recall >= 1 else F.col("position") >= self.k - 1
            ).withColumn("in_doubt", is_uncertain),
            queries=F.count_if(is_kth),
            doubts=F.count_if(is_kth & F.col("in_doubt")),
            earlier_doubts=F.count_if(~is_kth & F.col("in_doubt")),
        )
        num_queries, num_uncertain_kth, num_uncertain_earlier = bounds.metrics.values()
        can_skip_kth = (
            num_uncertain_kth - num_uncertain_earlier
            <= (1 - recall) * self.k * num_queries
        )
        if num_uncertain_earlier if can_skip_kth else num_uncertain_kth:
            uncertain_df = bounds.table.where(
                F.col("in_doubt") & (~is_kth if can_skip_kth else is_kth)
            )
            nearby_region = F.explode(self.regions.others_within("radius")).alias(
                "region"
            )
            second_pass_df = self._search(
                uncertain_df.select("id", "point", "radius", nearby_region)
            )
            neighbours_df = self._merged(
                neighbours_df.drop("radius").unionByName(second_pass_df)
            )
        return neighbours_df.select(
            F.col("id").alias(key), "position", "neighbour_id", "distance", "label"
        )

    def _search(self, probes_df: DataFrame) -> DataFrame:
        """Find candidate neighbours for each probe in its assigned ``region``.

        To handle skew, a region with too many probes buckets them by ``share``, and one with too many training
        points buckets them by ``piece``. Each (``share``, ``piece``) pair is searched independently.
        """
        probes_df = checkpoint_with_metrics(probes_df).table
        bucket_counts_df = probes_df.groupBy("region").agg(
            F.ceil(F.count("*") / GROUP_ROWS.of(probes_df)).alias("shares")
        )
        grid = checkpoint_with_metrics(
            join_lookup(bucket_counts_df, self.pieces, ["region"]),
            cells=F.expr("sum(shares * pieces)"),
        )

        def group_by_cell(
            df: DataFrame, bucket_col: str, replica_col: str
        ) -> GroupedData:
            replicated_df = join_lookup(df, grid, ["region"]).selectExpr(
                "*",
                f"pmod(xxhash64(id), {bucket_col}s) AS {bucket_col}",
                f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
            )
            return replicated_df.repartition(
                grid.metrics["cells"] or 1, *_CELL_KEYS
            ).groupBy(*_CELL_KEYS)

        probe_types = dict(probes_df.dtypes)
        training_types = dict(self.training.dtypes)
        schema = StructType.fromDDL(
            f"id {probe_types['id']}, point array<double>, position int, "
            f"neighbour_id {training_types['id']}, distance double, label {training_types['label']}"
        )
        k, arrow_schema = self.k, to_arrow_schema(schema)
        cogrouped = group_by_cell(probes_df, "share", "piece").cogroup(
            group_by_cell(self.training, "piece", "share")
        )
        return cogrouped.applyInArrow(
            lambda probes, training: search_region(probes, training, k).cast(
                arrow_schema
            ),
            schema,
        )

    def _merged(self, candidates_df: DataFrame) -> DataFrame:
        """Keep each query's k nearest candidates, adding their maximum distance as ``radius``."""
        query_window = Window.partitionBy("id")
        ranked_df = candidates_df.withColumn(
            "position",
            F.row_number().over(query_window.orderBy("distance", "neighbour_id")),
        )
        return ranked_df.where(F.col("position") <= self.k).withColumn(
            "radius", F.max("distance").over(query_window)
        )


@dataclass(frozen=True)
class _Regions:
    """A spatial partitioning with at least k training points per region, provided that k points exist."""

    tree: BoxTree

    @classmethod
    def fit(cls, points: Measured, num_dims: int, k: int) -> "_Regions":
        """Fit boundaries on a sample, targeting one region per core, or more if regions would exceed the row limit."""
        parallelism = points.table.sparkSession.sparkContext.defaultParallelism
        num_regions = max(
            parallelism, math.ceil(points.rows / REGION_ROWS.of(points.table))
        )
        sample_fraction = min(
            _SAMPLE_POINTS, num_regions * max(_SAMPLE_PER_REGION, 4 * k)
        ) / max(points.rows, 1)
        sampled_points = (
            points.table.where(uniform("id", seed=0) < sample_fraction)
            .select("point")
            .toArrow()["point"]
        )
        sample_matrix = (
            to_matrix(sampled_points)
            if len(sampled_points)
            else np.empty((0, num_dims))
        )
        return cls(
            BoxTree(sample_matrix, math.ceil(len(sample_matrix) / num_regions), k)
        )

    def settle(self, points_df: DataFrame) -> tuple[DataFrame, "_Regions", Measured]:
        """Stage the points with their assigned ``region`` and compute each region's bucket count (``pieces``).

        The returned regions are shrunk to their points' bounding boxes, so distant queries search only a few of them.
        """
        training_df = stage_as_parquet(points_df.withColumn("region", self.home()))
        coords = [f"point[{i}]" for i in range(self.tree.low.shape[1])]
        bound_exprs = (
            F.expr(
                f"{sql_array(f'{agg_func}({coord})' for coord in coords)} AS {agg_func}"
            )
            for agg_func in ("min", "max")
        )
        num_buckets = F.ceil(F.count("*") / (2 * REGION_ROWS.of(points_df))).alias(
            "pieces"
        )
        extents = checkpoint_with_metrics(
            training_df.groupBy("region").agg(*bound_exprs, num_buckets)
        )
        region_ids, lower_bounds, upper_bounds, _ = extents.table.toArrow().columns
        tree = (
            self.tree.shrunk(
                region_ids.to_numpy(), to_matrix(lower_bounds), to_matrix(upper_bounds)
            )
            if extents.rows
            else self.tree
        )
        return training_df, _Regions(tree), extents.select("region", "pieces")

    def home(self) -> Column:
        tree = self.tree

        @F.arrow_udf("int")
        def find_region(points: pa.Array) -> pa.Array:
            return pa.array(tree.home(to_matrix(points)), pa.int32())

        return find_region("point")

    def others_within(self, radius_col: str) -> Column:
        """Return the regions within the given radius of each point, excluding the point's own region."""
        tree = self.tree

        @F.arrow_udf("array<int>")
        def find_regions_within(points: pa.Array, radii: pa.Array) -> pa.Array:
            return find_boxes_within(tree, to_matrix(points), radii.to_numpy())

        return F.array_remove(find_regions_within("point", radius_col), self.home())


def _point(features: Sequence[str]) -> Column:
    return F.expr(f"{sql_double_array(features)} AS point")
