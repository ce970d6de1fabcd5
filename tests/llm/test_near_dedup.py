"""Tests for sketches, connected components and near-duplicate groups, against a brute-force all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pytest

from prevalens.llm import near_dedup
from prevalens.llm.components import connected_components
from prevalens.llm.minhash import MinHasher
from prevalens.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from prevalens.sources.tables import create_small_df
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
)


def assert_matches_brute_force(spark, rows, **options):
    actual_df = find_near_duplicates(
        documents(spark, rows), MinHasher(shingle_words=2), **options
    ).drop("text_hash")
    assert collect_sorted_rows(actual_df, "*") == sort_rows(
        expected := find_near_duplicate_groups(rows, 2)
    )
    return expected


def test_odd_sketches_estimate_high_similarity_and_accept_pairs_at_threshold():
    hasher = MinHasher()
    rng = np.random.default_rng(0)

    def sample_hamming_distances(intersection_size: int) -> np.ndarray:
        unions = rng.integers(2**64, size=(500, 200), dtype=np.uint64)
        set_size = 100 + intersection_size // 2
        sides = list(unions[:, :set_size]), list(unions[:, -set_size:])
        left, right = (
            hasher.odd_sketches(hasher.samples(shingle_sets)) for shingle_sets in sides
        )
        return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)

    estimates = 1 + 512 / (4 * 252) * np.log(
        1 - 2 * sample_hamming_distances(190) / 512
    )
    assert abs(estimates.mean() - 0.95) < 0.003 and estimates.std() < 0.02
    assert (
        sample_hamming_distances(160).max()
        <= hasher.sketch_cutoff(0.8)
        < sample_hamming_distances(80).min()
    )


def test_connected_components_on_long_shuffled_paths(spark):
    nodes = random.Random(0).sample(range(400), 400)
    paths = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])]
    components = connected_components(
        create_small_df(spark, [*edges, *edges[:5], (7, 7)], "a long, b long")
    )
    assert dict(components.table.collect()) == {
        node: min(path) for path in paths for node in path if node != min(path)
    }


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_word_sequence(first: int, last: int) -> str:
        return " ".join(f"w{i}" for i in range(first, last + 1))

    texts = [
        make_word_sequence(0, 100),
        make_word_sequence(0, 80),
        make_word_sequence(0, 64),
        make_word_sequence(0, 51),
        make_word_sequence(1_000, 1_100),
        make_word_sequence(1_000, 1_079),
    ]
    texts += ["É a", "é A", "x", "X"]
    assert [
        group[2] for group in assert_matches_brute_force(spark, list(enumerate(texts)))
    ] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 8]


def test_splitting_large_sparse_group_into_blocks_preserves_connectivity(spark):
    original = generate_prose(0, 100)
    outliers = [replace_random_words(original, seed, 7) for seed in range(1_000, 1_030)]
    texts = (
        [replace_random_words(original, seed, 1 + seed % 6) for seed in range(200)]
        + outliers
        + [original] * 50
    )
    texts += [
        replace_random_words(text, seed, 5)
        for seed, text in enumerate(outliers, start=2_000)
    ]
    groups = assert_matches_brute_force(
        spark, list(enumerate(reversed(texts))), block_nodes=8
    )
    assert 10 < sum(group[3] for group in groups) < 60


def make_templated_text(text_id: int, num_unique_words: int) -> str:
    """Build a text with 80 shared template shingles plus one shingle per unique word."""
    return " ".join(
        [
            *(f"w{i}" for i in range(81)),
            *(f"own{text_id}x{i}" for i in range(num_unique_words)),
        ]
    )


def test_distinct_texts_sharing_a_template_skip_second_pass(spark, monkeypatch):
    compared_nodes = set()
    second_pass = near_dedup._outsiders_against_all

    def second_pass_spy(members_df):
        compared_nodes.update(collect_sorted_rows(members_df, "node"))
        return second_pass(members_df)

    monkeypatch.setattr(near_dedup, "_outsiders_against_all", second_pass_spy)
    texts = [make_templated_text(i, 25) for i in range(200)] + [
        make_templated_text(i, 26) for i in range(5)
    ]
    groups = assert_matches_brute_force(spark, list(enumerate(texts)), block_nodes=8)
    assert sum(group[3] for group in groups) == 200 and len(compared_nodes) <= 10


def test_pruning_by_unique_shingles_keeps_pairs_at_threshold(spark):
    unique_counts = {0: 0, 1: 20, 2: 21, 3: 10, 4: 10, 5: 11}
    shingle_sets = [
        (node, [*range(80), *range(100 * node, 100 * node + count)])
        for node, count in unique_counts.items()
    ]
    members = [(node // 3, node, len(shingles)) for node, shingles in shingle_sets]
    candidates_df = near_dedup._prune_candidates(
        create_small_df(spark, members, "star long, node long, n_shingles long"),
        create_small_df(spark, shingle_sets, "node long, shingles array<long>"),
        Fraction(4, 5),
    )
    assert collect_sorted_rows(candidates_df, "node") == [(0,), (1,), (3,), (4,)]


@pytest.mark.parametrize(
    "rows",
    [
        [*EDGE_CASE_ROWS, (9, replace_random_words(generate_prose(6, 120_000), 0, 99))],
        [],
    ],
    ids=["odd", "empty"],
)
def test_edge_case_rows_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_keeps_one_row_per_group_without_broadcast_joins(spark, large_data_plans):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (5, f"{generate_prose(1, 80)} more"),
            *((i, generate_prose(3, 80)) for i in range(20, 40)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        zip([1, 2, 3, 4, 5, 6, 6, None, None, -(2**63), 7, 8])
    )
