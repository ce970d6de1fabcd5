"""Near-duplicate detection using MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Documents with identical shingle sets are collapsed into one node. Nodes that share an LSH band are
candidates, and the band's smallest node is their centre. All bands with the same centre form a star,
so every candidate pair belongs to some star. Stars are partitioned into blocks, and a pair of blocks
is a cell of bounded size. A task filters a cell's pairs by the XOR of their odd sketches, verifies
the remaining pairs on their full shingle sets, and skips pairs that are already connected. It returns
only the edges that merge two components, so candidate pairs are never materialized as rows.

A star with multiple blocks needs a second pass, which compares the nodes outside its largest component
with all of its nodes, block by block. Nodes with too many unique shingles to reach the threshold are
pruned first. Pruning loses no edges, and a large group of near duplicates, or of different texts that
share a template, takes linear time. For the remaining nodes, the cost is their count multiplied by
the number of them outside the largest component.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.llm.bytewise import concat_ranges
from prevalens.llm.components import connected_components
from prevalens.llm.corpus import (
    DOCUMENT_KEY,
    select_document_bytes,
    join_by_document,
    broadcast_if_small,
    deduplicate_documents,
    store,
)
from prevalens.llm.minhash import MinHasher
from prevalens.operators.lookup import join_lookup
from prevalens.sources.scratch import Measured, checkpoint_with_metrics

# Approximate maximum number of shingles in one block of a star.
BLOCK_SHINGLES = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_nodes: int = 256,
) -> DataFrame:
    """Group documents that are transitively connected by a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest
    id), ``kept`` (whether that is the row's own id) and ``text_hash``. A null, empty or blank text has
    no shingles and never matches. Rows that share the smallest id are all kept; a null id is kept only
    if its group has no non-null id. Empty input returns no rows. ``block_nodes`` bounds the work per
    task and does not affect which candidates are compared.
    """
    return _assign_duplicate_groups(
        docs, hasher, threshold, id_col, text_col, block_nodes
    ).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_nodes: int = 256,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`find_near_duplicates`."""
    rows = _assign_duplicate_groups(
        docs, hasher, threshold, id_col, text_col, block_nodes
    )
    return deduplicate_documents(
        docs,
        rows.withColumn("kept", F.col("row") == F.col("first_row")),
        id_col,
        text_col,
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    hasher: MinHasher,
    threshold: float,
    id_col: str,
    text_col: str,
    block_nodes: int,
) -> DataFrame:
    """Label each row with its group's smallest id (``component_id``) and the first row with that id (``first_row``)."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_document_bytes(docs, id_col, text_col)
    schema = "doc_id long, text_hash long, n_shingles long, set_digest binary, bands array<long>"
    rows = store(
        texts.mapInArrow(hasher.sign_batches, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    # Each distinct shingle set is represented by its first row, whose row id becomes the node id.
    representative = F.min_by(
        F.struct(*DOCUMENT_KEY, F.col("row").alias("node"), "n_shingles", "bands"),
        _dedup_sort_key("row"),
    )
    distinct_sets = (
        rows.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(representative.alias("first"), F.count("*").alias("rows"))
    )
    nodes = store(distinct_sets.select("set_digest", "rows", "first.*"))

    nodes = store(
        _with_component(
            nodes.drop("bands"),
            _find_components(texts, nodes, hasher, threshold, block_nodes),
        )
    )
    groups = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        F.min_by("node", _dedup_sort_key("node")).alias("first_row"),
        F.sum("rows").alias("size"),
    )
    duplicate_nodes = join_lookup(nodes, groups.where("size > 1"), ["component"]).where(
        "size > 1"
    )
    assignments = join_lookup(
        rows.drop("bands"),
        duplicate_nodes.select("set_digest", "component_id", "first_row"),
        ["set_digest"],
    )
    return assignments.withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "first_row": F.coalesce("first_row", "row"),
        }
    )


def _dedup_sort_key(row_id_col: str) -> Column:
    """Build the sort key that picks the row to keep: id (nulls last), then text hash, then row id."""
    return F.struct(F.isnull("doc_id"), *DOCUMENT_KEY, row_id_col)


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    hasher: MinHasher,
    threshold: float,
    block_nodes: int,
) -> Measured:
    """Verify the candidate pairs in each cell and compute connected components from the resulting edges."""
    node_weight = F.greatest(
        F.lit(1 / block_nodes), F.col("n_shingles") / BLOCK_SHINGLES
    )
    members = store(_build_candidate_stars(nodes).withColumn("weight", node_weight))
    shingle_sets = store(
        _load_shingle_sets(texts, nodes.join(members, "node", "semi"), hasher)
    )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    find_edges = partial(
        _find_cell_edges, hasher.sketch_cutoff(threshold), threshold_ratio
    )

    def compute_edges(cells: DataFrame) -> DataFrame:
        grouped_cells = cells.join(shingle_sets.hint("merge"), "node").groupBy(
            "star", "left_block", "right_block"
        )
        return grouped_cells.applyInArrow(
            lambda cell: find_edges(cell), "a long, b long"
        )

    large_stars = checkpoint_with_metrics(
        members.groupBy("star")
        .agg(F.ceil(F.sum("weight")).alias("blocks"))
        .where("blocks > 1")
    )
    members = join_lookup(members, large_stars, ["star"]).fillna({"blocks": 1})
    components = connected_components(compute_edges(_blocks_with_centre(members)))
    if large_stars.rows:
        candidates = _prune_candidates(
            members.where("blocks > 1"), shingle_sets, threshold_ratio
        )
        second_pass_edges = compute_edges(
            _outsiders_against_all(_with_component(candidates, components))
        )
        components = connected_components(second_pass_edges.union(components.table))
    return components


def _build_candidate_stars(nodes: DataFrame) -> DataFrame:
    """Map each ``node`` to every ``star`` (centre node id) it belongs to, omitting nodes that share no band."""
    bands = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared_bands = (
        bands.groupBy("band")
        .agg(F.min("node").alias("star"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Both sides are freshly shuffled, so adaptive query execution can split a heavily skewed band.
    return bands.join(store(shared_bands).hint("merge"), "band").drop("band").distinct()


def _load_shingle_sets(
    texts: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Re-read the candidates' texts to compute the ``sketch`` and all ``shingles`` of each ``node``."""
    candidate_keys = broadcast_if_small(
        checkpoint_with_metrics(candidates.select(*DOCUMENT_KEY, "node"))
    )
    candidate_texts = (
        join_by_document(texts, candidate_keys, "inner")
        .select("node", "data")
        .dropDuplicates(["node"])
    )
    return candidate_texts.mapInArrow(
        hasher.shingle_batches, "node long, shingles array<long>, sketch array<long>"
    )


def _with_component(rows: DataFrame, components: Measured) -> DataFrame:
    return join_lookup(rows, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


def _assign_block(count: str) -> Column:
    return F.pmod(F.xxhash64("star", "node"), F.col(count))


def _all_block_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _blocks_with_centre(members: DataFrame) -> DataFrame:
    """Build first-pass cells: pair each block of a star with itself, replicating the centre to every block."""
    block_ids = F.when(
        F.col("node") == F.col("star"), _all_block_ids("blocks")
    ).otherwise(F.array(_assign_block("blocks")))
    return members.select(
        "star", "node", F.explode(block_ids).alias("left_block")
    ).selectExpr(
        "*",
        "left_block AS right_block",
        "node AS component",
        "true AS on_left",
        "true AS on_right",
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members whose upper bound on Jaccard similarity within their star is below the threshold.

    The bound uses ``private`` shingles, which occur in only one node. For any pair, the private
    shingles of both nodes count towards the union but not the intersection.
    """
    member_sets = shingle_sets.join(
        broadcast_if_small(checkpoint_with_metrics(members.select("node").distinct())),
        "node",
        "semi",
    )
    shingles = member_sets.select("node", F.explode("shingles").alias("shingle"))
    private_shingles = (
        shingles.groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .where("n = 1")
    )
    members = join_lookup(
        members,
        private_shingles.groupBy("node").agg(F.count("*").alias("private")),
        ["node"],
    )
    members = members.fillna({"private": 0})
    members = join_lookup(
        members, members.groupBy("star").agg(F.min("private").alias("fewest")), ["star"]
    )
    max_intersection = F.expr("n_shingles - private")
    min_union = F.expr("n_shingles + fewest")
    can_meet_threshold = (
        max_intersection * threshold.denominator >= min_union * threshold.numerator
    )
    return members.where(can_meet_threshold).drop("private", "fewest")


def _outsiders_against_all(members: DataFrame) -> DataFrame:
    """Build second-pass cells, skipping pairs whose nodes are both in the star's largest component."""
    component_weights = members.groupBy("star", "component").agg(
        F.sum("weight").alias("weight")
    )
    star_stats = component_weights.groupBy("star").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("outsider_blocks"),
    )
    members = join_lookup(members, star_stats, ["star"]).where("outsider_blocks > 0")

    def build_side(
        rows: DataFrame, left_block: Column, right_block: Column, on_left: bool
    ) -> DataFrame:
        cell_key = [
            "star",
            left_block.alias("left_block"),
            right_block.alias("right_block"),
        ]
        side_flags = {"on_left": F.lit(on_left), "on_right": F.lit(not on_left)}
        return rows.select(*cell_key, "node", "component").withColumns(side_flags)

    outside_largest = members.where("component != largest")
    return build_side(
        outside_largest,
        _assign_block("outsider_blocks"),
        F.explode(_all_block_ids("blocks")),
        True,
    ).union(
        build_side(
            members,
            F.explode(_all_block_ids("outsider_blocks")),
            _assign_block("blocks"),
            False,
        )
    )


def _find_cell_edges(cutoff: int, threshold: Fraction, cell: pa.Table) -> pa.Table:
    """Return enough verified edges to connect each left node to all similar right nodes."""
    labels = cell["component"].to_numpy().copy()
    on_right = cell["on_right"].to_numpy().copy()
    sketches = (
        cell["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(cell), -1)
    )
    shingle_sets = cell["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    shingles = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    shingle_mask = np.zeros(len(shingles), np.int32)

    for node in np.flatnonzero(cell["on_left"].to_numpy()):
        on_right[node] = False
        candidates = np.flatnonzero(on_right & (labels != labels[node]))
        candidates = candidates[
            np.bitwise_count(sketches[candidates] ^ sketches[node]).sum(axis=1)
            <= cutoff
        ]
        if not len(candidates):
            continue
        node_shingles = shingles[starts[node] : starts[node] + sizes[node]]
        candidate_sizes = sizes[candidates]
        shingle_mask[node_shingles] = 1
        matches = shingle_mask[
            shingles[concat_ranges(candidate_sizes, starts[candidates])]
        ]
        shingle_mask[node_shingles] = 0
        intersection_sizes = np.add.reduceat(
            matches, np.cumsum(candidate_sizes) - candidate_sizes, dtype=np.int64
        )
        is_similar = (
            intersection_sizes * threshold.denominator
            >= (sizes[node] + candidate_sizes - intersection_sizes)
            * threshold.numerator
        )
        if is_similar.any():
            labels_to_merge = np.append(labels[candidates[is_similar]], labels[node])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()

    edges = pa.table({"a": cell["component"], "b": labels})
    return edges.filter(cell["component"].to_numpy() != labels)
