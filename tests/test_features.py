"""Tests for train/test splits, sampling, categorical encoding and feature scaling."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StringIndexer

from prevalens.functions.text import normalize_text
from prevalens.operators.cleaning import deduplicate, normalise_text
from prevalens.operators.encoding import Codebook
from prevalens.operators.features import FeatureEncoder
from prevalens.operators.sampling import exact_split, filter_test_rows, random_split
from prevalens.operators.scaling import apply_scales, fit_min_max, fit_standard
from prevalens.queries import evaluation, features
from prevalens.sources.tables import create_small_df
from tests.comparison import assert_same_rows, to_pandas, sql_to_pandas


@pytest.fixture
def letters(spark):
    return create_small_df(spark, zip("ccbbaz", range(6)), "letter string, x int")


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("query", [features.random_split, features.exact_split])
def test_splits_are_uniform_across_locations_years_and_ids(
    spark, request, folder, query
):
    data_dir = request.getfixturevalue(folder)
    rows = sql_to_pandas(
        "SELECT row_id, location_desc, year_start FROM survey_rows", data_dir
    )
    split = to_pandas(query(spark, data_dir))
    assert sorted(split.row_id) == sorted(rows.row_id)
    rows = rows.merge(split)
    for group_key in (
        rows.location_desc,
        rows.year_start,
        pd.qcut(rows.row_id, 10, labels=False),
        np.zeros(len(rows)),
    ):
        counts = (
            (rows.split == "test")
            .groupby(group_key)
            .agg(["sum", "size"])
            .query("size >= 100")
        )
        assert (
            (counts["sum"] - 0.2 * counts["size"]).abs()
            <= 2.5 * np.sqrt(counts["size"])
        ).all()


def test_random_split_assignment_is_stable_as_table_grows(spark):
    original = random_split(spark.range(500), "id", 0.2, 42)
    assert_same_rows(
        random_split(spark.range(2_000).repartition(7), "id", 0.2, 42).where(
            "id < 500"
        ),
        original,
    )
    assert random_split(spark.range(500), "id", 0.2, 43).collect() != original.collect()


@pytest.mark.parametrize("count", [0, 1, 5, 6, 15, 200_003])
def test_exact_split_rounds_test_size_up(spark, count):
    assert filter_test_rows(
        exact_split(spark.range(count), "id", 0.2, 42)
    ).count() == math.ceil(count / 5)


def test_exact_split_is_independent_of_partitioning(spark):
    assert_same_rows(
        *(
            exact_split(spark.range(999).repartition(partitions), "id", 0.3, 1)
            for partitions in (1, 7)
        )
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_scatter_sample_draws_up_to_200_points_uniformly_per_series(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    valid_predicate = (
        "cluster_no IS NOT NULL AND isfinite(edu_index) AND isfinite(obesity_rate)"
    )
    points = sql_to_pandas(
        f"SELECT * FROM scored_clusters WHERE {valid_predicate}", data_dir
    )
    sample = evaluation.scatter_sample(spark, data_dir)
    assert_same_rows(sample, evaluation.scatter_sample(spark, data_dir))
    sample_by_series = to_pandas(sample).merge(points).groupby(["run_id", "cluster_no"])
    for key, series in points.groupby(["run_id", "cluster_no"]):
        sampled = sample_by_series.get_group(key)
        assert (
            sorted(sampled.draw_no) == list(range(1, min(len(series), 200) + 1))
            and sampled.point_id.is_unique
        )
        assert set(sampled.series_rows) == {len(series)}
        assert (sampled.y == sampled.obesity_rate).all() and (
            sampled.x - sampled.edu_index
        ).abs().between(1e-9, 0.1).all()
        assert (
            abs(sampled.point_id.mean() - series.point_id.mean())
            <= series.point_id.std(ddof=0) / 2
        )


def test_frequency_codes_match_mllib_string_indexer(letters):
    encoded = Codebook.by_frequency(letters, ["letter"]).encode(
        letters, {"letter": "code"}
    )
    comparison = to_pandas(
        StringIndexer(inputCol="letter", outputCol="expected")
        .fit(letters)
        .transform(encoded)
    )
    assert (comparison.code == comparison.expected).all()


def test_unseen_category_yields_next_code_null_or_error(spark, letters):
    codebook = Codebook.alphabetical(letters, ["letter"])
    new_df = create_small_df(spark, zip(["b", "q", None]), "letter string")
    assert dict(codebook.encode(new_df, {"letter": "code"}).collect()) == {
        "b": 1,
        "q": 4,
        None: 4,
    }
    assert dict(codebook.encode(new_df, {"letter": "code"}, "null").collect()) == {
        "b": 1,
        "q": None,
        None: None,
    }
    with pytest.raises(PySparkException, match="unseen category in letter"):
        codebook.encode(new_df, {"letter": "code"}, "error").collect()


def test_one_hot_optionally_drops_last_category(spark, letters):
    codebook = Codebook.by_frequency(letters, ["letter"])
    new_df = create_small_df(spark, zip("czq"), "letter string")
    assert dict(codebook.one_hot(new_df, ["letter"], "v").collect()) == {
        "c": [0, 1, 0],
        "z": [0, 0, 0],
        "q": [0, 0, 0],
    }
    assert dict(codebook.one_hot(new_df, ["letter"], "v", drop_last=False).collect())[
        "z"
    ] == [0, 0, 0, 1]


def test_scaling_does_not_clip_and_maps_constant_feature_to_fixed_value(spark):
    train_df = create_small_df(
        spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "x double, y double"
    )
    new_df = create_small_df(spark, [(5.0, 9.0)], "x double, y double")
    assert apply_scales(new_df, fit_min_max(train_df, ["x", "y"])).first() == (2.0, 0.5)
    assert apply_scales(
        new_df, fit_standard(train_df, ["x", "y"])
    ).first() == pytest.approx((3 / (2 / 3) ** 0.5, 0.0))


def test_reloaded_encoder_produces_same_features(spark, letters, tmp_path):
    encoder = FeatureEncoder.fit(letters, ["x"], ["letter"])
    encoder.save(str(tmp_path))
    loaded = FeatureEncoder.load(spark, str(tmp_path))
    new_df = create_small_df(spark, [("q", 10), ("c", 0)], "letter string, x int")
    assert loaded.features == encoder.features == ["x_scaled", "letter_scaled"]
    encoded = loaded.apply(new_df).select(*loaded.features, "unseen_count")
    assert sorted(encoded.collect()) == [(0, 1 / 3, 0), (2, 4 / 3, 1)]


def test_deduplicate_keeps_rows_that_match_only_after_normalisation(spark):
    df = create_small_df(
        spark,
        [(3, "A", None), (1, "A", None), (2, " a", None)],
        "id int, name string, note string",
    )
    cleaned = normalise_text(deduplicate(df, "id", "copies"), normalize_text)
    assert sorted(cleaned.select("id", "name", "copies").collect()) == [
        (1, "a", 2),
        (2, "a", 1),
    ]
