"""k-means with restarts or custom initial centres, neither of which MLlib's ``KMeans`` supports.

Rows are deduplicated once into weighted points. Sampling an initial centre, running a Lloyd iteration
and searching for a single-point reassignment each take one aggregation over those points, which
returns a few values per cluster. All starts are processed in the same pass.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.functions.columns import (
    quote_identifier,
    sql_array,
    sql_number,
    sql_double_array,
)
from prevalens.functions.draws import uniform
from prevalens.models.solver_input import count_cells
from prevalens.sources.scratch import checkpoint
from prevalens.sources.tables import create_small_df

# A start has converged when the next update's total squared centre shift (relative to the mean feature
# variance) and its cost reduction (relative to the current cost) are both within these tolerances.
_SHIFT_TOLERANCE = 1e-4
_COST_TOLERANCE = 1e-3
# Minimum relative cost reduction required to reassign a single point.
_MIN_REASSIGNMENT_GAIN = 1e-4

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KMeans:
    """A k-means model with one row of ``centres`` per cluster. Values in ``features`` must be finite.

    ``unsettled_starts`` is the number of starts that did not converge within the iteration limit.
    """

    features: Sequence[str]
    centres: np.ndarray
    unsettled_starts: int = 0

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``cluster`` column with the index of the nearest centre, breaking ties by lowest index."""
        if len(self.centres) == 0:
            return df.selectExpr("*", "int(NULL) AS cluster")
        assigned_df = _with_nearest_centre(
            df,
            self.features,
            [list(map(sql_number, centre)) for centre in self.centres],
        )
        return assigned_df.selectExpr(
            *map(quote_identifier, df.columns), "_cluster AS cluster"
        )

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster``, with its centre coordinates in the feature columns."""
        schema = ", ".join(
            [
                "cluster int",
                *(f"{quote_identifier(name)} double" for name in self.features),
            ]
        )
        return create_small_df(
            spark,
            [(i, *centre) for i, centre in enumerate(self.centres.tolist())],
            schema,
        )


@dataclass(frozen=True)
class Step:
    """One Lloyd iteration: cluster ``sizes`` and ``cost`` under ``start``, and the updated centres in ``moved``."""

    start: KMeans
    moved: KMeans
    sizes: np.ndarray
    cost: float

    @property
    def shifts(self) -> np.ndarray:
        """The squared distance that each centre moved."""
        return np.square(self.moved.centres - self.start.centres).sum(axis=1)

    @property
    def saving(self) -> float:
        """The cost reduction from updating the centres, before any point is reassigned."""
        return self.sizes @ self.shifts

    @property
    def has_settled(self) -> bool:
        centres = self.moved.centres
        num_rows = self.sizes.sum()
        between_cluster_ss = self.sizes @ np.square(
            centres - self.sizes @ centres / num_rows
        ).sum(axis=1)
        variance = (
            (self.cost - self.saving + between_cluster_ss) / num_rows / centres.shape[1]
        )
        return (
            self.shifts.sum() <= _SHIFT_TOLERANCE * variance
            and self.saving <= _COST_TOLERANCE * self.cost
        )


def build_weighted_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the distinct points with their counts in ``rows``, checkpointed for reuse across iterations."""
    return checkpoint(count_cells(df, features))


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int,
    starts: int = 10,
    max_iterations: int = 300,
) -> KMeans:
    """Fit several k-means++ starts and return the lowest-cost model.

    With fewer than ``k`` distinct points, each point gets its own cluster.
    """
    points_df = build_weighted_points(df, features)
    initial_models = _init_kmeans_plus_plus(points_df, features, k, seed, starts)
    return (
        fit_best_of_starts(points_df, initial_models, max_iterations)
        if len(initial_models[0].centres)
        else initial_models[0]
    )


def fit_best_of_starts(
    points_df: DataFrame, starts: Sequence[KMeans], max_iterations: int = 300
) -> KMeans:
    """Run every start to convergence and return the lowest-cost model, with its centres sorted ascending.

    ``points_df`` is the output of :func:`build_weighted_points`. Rounded rates produce heavily weighted
    points that dominate their centres and trap Lloyd's algorithm in a local minimum. A converged start
    therefore resumes if reassigning a single point reduces the cost enough.
    """
    active_models = list(starts)
    converged_steps = []
    final_steps = []
    for _ in range(max_iterations):
        steps = run_lloyd_step(points_df, active_models)
        converged_steps += [step for step in steps if step.has_settled]
        active_models = [step.moved for step in steps if not step.has_settled]
        if not active_models:
            final_steps += converged_steps
            active_models = _propose_reassignments(points_df, converged_steps)
            converged_steps = []
        if not active_models:
            break
    else:
        log.warning(
            "%d of %d k-means starts did not settle in %d passes",
            len(active_models),
            len(starts),
            max_iterations,
        )
        final_steps += converged_steps + run_lloyd_step(points_df, active_models)
    best_step = min(final_steps, key=lambda step: step.cost)
    centres = best_step.start.centres[best_step.sizes > 0]
    return KMeans(
        best_step.start.features,
        centres[np.lexsort(centres.T[::-1])],
        len(active_models),
    )


def run_iterations(points_df: DataFrame, model: KMeans, iterations: int) -> Step:
    """Run ``iterations`` Lloyd steps and return the last, stopping early if the centres do not change.

    ``points_df`` is the output of :func:`build_weighted_points`.
    """
    for _ in range(iterations):
        [step] = run_lloyd_step(points_df, [model])
        if not step.shifts.any():
            break
        model = step.moved
    return step


def run_lloyd_step(points_df: DataFrame, starts: Sequence[KMeans]) -> list[Step]:
    """Run one Lloyd iteration for every start in a single pass. Empty clusters keep their centres."""
    features = starts[0].features
    means_sql = sql_array(
        f"sum(rows * {quote_identifier(name)}) / sum(rows)" for name in features
    )
    by_cluster = _assign_clusters_per_start(points_df, starts).groupBy(
        "_start", "_cluster"
    )
    cluster_stats = sorted(
        by_cluster.agg(
            *map(F.expr, ["sum(rows)", "sum(rows * _distance)", means_sql])
        ).collect()
    )
    steps = []
    for start_idx, start in enumerate(starts):
        centres = start.centres.copy()
        sizes = np.zeros(len(start.centres), int)
        cost = 0.0
        for _, cluster, size, cluster_cost, mean in (
            row for row in cluster_stats if row[0] == start_idx
        ):
            # Keep the centre if all its points coincide with it, since their mean could differ by a rounding error.
            centres[cluster], sizes[cluster], cost = (
                mean if cluster_cost else centres[cluster],
                size,
                cost + cluster_cost,
            )
        steps.append(Step(start, KMeans(features, centres), sizes, cost))
    return steps


def _init_kmeans_plus_plus(
    points_df: DataFrame, features: Sequence[str], k: int, seed: int, num_starts: int
) -> list[KMeans]:
    """Sample initial centres with probability proportional to weight times squared distance.

    Each draw selects the point with the smallest hash-based, exponentially distributed sampling key.
    """
    starts = [KMeans(features, np.empty((0, len(features))))] * num_starts
    point = F.expr(sql_double_array(features))
    initial_df = points_df.selectExpr(
        "*", f"explode(sequence(0, {num_starts - 1})) AS _start", "1D AS _distance"
    )
    for centre_idx in range(k):
        distances_df = (
            _assign_clusters_per_start(points_df, starts) if centre_idx else initial_df
        )
        sampling_key = -F.log1p(
            -uniform(F.struct("_start", F.lit(centre_idx), point), seed)
        ) / F.expr("rows * _distance")
        by_start = (
            distances_df.where("_distance > 0")
            .withColumn("_wait", sampling_key)
            .groupBy("_start")
        )
        # One min_by per coordinate allows a hash aggregate; min_by on an array would require a sort aggregate.
        for start_idx, *centre in by_start.agg(
            *(F.min_by(quote_identifier(name), "_wait") for name in features)
        ).collect():
            starts[start_idx] = KMeans(
                features, np.vstack([starts[start_idx].centres, centre])
            )
        if len(starts[0].centres) == centre_idx:
            break
    return starts


def _propose_reassignments(points_df: DataFrame, steps: Sequence[Step]) -> list[KMeans]:
    """Return a new start for each step where reassigning a point and updating both centres reduces cost enough."""
    k = len(steps[0].sizes)
    if k < 2:
        return []
    sizes = [
        {f"_size{i}": float(size) for i, size in enumerate(step.sizes)}
        for step in steps
    ]
    source_size = f"get({sql_array(sizes[0])}, _cluster)"
    insertion_costs = (
        f"IF(_cluster = {i}, NULL, _to{i} * _size{i} / (_size{i} + rows))"
        for i in range(k)
    )
    gain = f"rows * (try_divide(_distance * {source_size}, {source_size} - rows) - least({', '.join(insertion_costs)}))"
    move = f"struct({gain} AS saving, {sql_double_array(steps[0].start.features)} AS point, rows, _cluster)"
    best_moves_df = (
        _assign_clusters_per_start(points_df, [step.start for step in steps], sizes)
        .groupBy("_start")
        .agg(F.expr(f"max({move})"))
    )
    proposals = (
        _reassign_point(steps[start_idx], *move[1:])
        for start_idx, move in sorted(best_moves_df.collect())
        if move.saving is not None
    )
    return [start for start in proposals if start is not None]


def _reassign_point(
    step: Step, point: Sequence[float], weight: int, source: int
) -> KMeans | None:
    centres = step.moved.centres.copy()
    sizes = step.sizes
    distances = np.square(centres - point).sum(axis=1)
    insertion_costs = np.where(
        np.arange(len(sizes)) == source, np.inf, distances * sizes / (sizes + weight)
    )
    target = insertion_costs.argmin()
    gain = weight * (
        distances[source] * sizes[source] / (sizes[source] - weight)
        - insertion_costs[target]
    )
    if gain <= (_MIN_REASSIGNMENT_GAIN * step.cost if sizes[target] else 0):
        return None
    centres[source] += (centres[source] - point) * weight / (sizes[source] - weight)
    centres[target] += (point - centres[target]) * weight / (sizes[target] + weight)
    return KMeans(step.start.features, centres)


def _assign_clusters_per_start(
    points_df: DataFrame,
    starts: Sequence[KMeans],
    extra_cols: Sequence[Mapping[str, float]] = (),
) -> DataFrame:
    """Return one row per point and ``_start``, with that start's nearest centre and ``extra_cols``."""
    features = starts[0].features
    k = max(len(start.centres) for start in starts)
    centre_cols = [
        [f"_centre{cluster}_{axis}" for axis in range(len(features))]
        for cluster in range(k)
    ]

    def build_start_struct(start_idx: int) -> str:
        values = dict(
            zip_longest(chain(*centre_cols), starts[start_idx].centres.ravel()),
            **(extra_cols[start_idx] if extra_cols else {}),
        )
        return f"struct({start_idx} AS _start, {', '.join(f'{sql_number(v)} AS {name}' for name, v in values.items())})"

    # Pass the centres as generated rows rather than literals, so every iteration reuses the same compiled code.
    exploded_df = points_df.selectExpr(
        "*", f"inline({sql_array(map(build_start_struct, range(len(starts))))})"
    )
    return _with_nearest_centre(exploded_df, features, centre_cols)


def _with_nearest_centre(
    df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[str]]
) -> DataFrame:
    """Add the squared distance to each centre (``_to<i>``), the nearest ``_cluster`` and its ``_distance``."""
    distance_exprs = {}
    for cluster, centre in enumerate(centres):
        diffs = (
            f"({quote_identifier(name)} - {value})"
            for name, value in zip(features, centre)
        )
        distance_exprs[f"_to{cluster}"] = " + ".join(
            f"{diff} * {diff}" for diff in diffs
        )
    when_clauses = " ".join(
        f"WHEN {name} THEN {cluster}" for cluster, name in enumerate(distance_exprs)
    )
    return (
        df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in distance_exprs.items())
        )
        .selectExpr("*", f"least({', '.join(distance_exprs)}, NULL) AS _distance")
        .selectExpr("*", f"CASE _distance {when_clauses} END AS _cluster")
    )
