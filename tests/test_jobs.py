"""End-to-end tests for the jobs and the CLI, from CSV input files to written outputs."""

import pytest

from prevalens import cli
from prevalens.operators.sampling import random_split
from prevalens.plans import file_jobs
from prevalens.plans.demographic_models import MODELS
from prevalens.queries import cleaning, files, profiles
from prevalens.sources.tables import SURVEY_FILES, SURVEY_ROWS
from tests.brute_force import read_report
from tests.comparison import assert_same_rows, to_pandas, run_sql, sql_to_pandas


@pytest.fixture(scope="module")
def csv_dir(medium_dir, tmp_path_factory):
    upload_dir = tmp_path_factory.mktemp("uploads")
    for upload in sql_to_pandas(
        "SELECT file_id, csv_text FROM survey_files", medium_dir
    ).itertuples():
        (upload_dir / f"{upload.file_id}.csv").write_bytes(upload.csv_text.encode())
    return str(upload_dir)


def test_state_statistics_job_overwrites_previous_outputs(
    spark, csv_dir, medium_dir, odd_dir, tmp_path
):
    files.state_statistics_job(spark, odd_dir, str(tmp_path))
    # Simulate the temporary directory left by an interrupted write.
    (tmp_path / "cleaned" / "_temporary" / "0").mkdir(parents=True)
    statistics = file_jobs.run_state_statistics(spark, csv_dir, str(tmp_path))
    assert_same_rows(statistics, run_sql(files.UPLOAD_STATE_STATISTICS_SQL, medium_dir))
    assert list(read_report(tmp_path, "state_statistics")) == statistics.columns
    cleaned = read_report(tmp_path, "cleaned")
    columns = read_report(tmp_path, "cleaned_columns")
    assert (
        columns.column_name.tolist()
        == list(cleaned)
        == ["year", "state", "obesity_rate", "education_level"]
    )
    assert set(columns.total_rows) == {len(cleaned)}
    accepted = sql_to_pandas(files.CSV_UPLOAD_VALIDATION_SQL, medium_dir).accepted
    assert len(read_report(tmp_path, "unusable_files")) == (~accepted).sum() > 0


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_export_splits_cleaned_rows_into_train_and_test(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    export = file_jobs.run_train_test_export(
        spark, SURVEY_FILES.path(data_dir), str(tmp_path), single_file=True
    )
    expected = run_sql(files.EXPORTED_ROWS_SQL, data_dir)
    assert_same_rows(export.cleaned, expected)
    assert_same_rows(export.both_sides().drop("split"), expected)
    assert abs(export.test.count() - 0.2 * len(expected)) <= 2 * len(expected) ** 0.5
    assert len(list((tmp_path / "train").glob("*.csv"))) == 1
    assert export.missing_values.count() == 8
    assert to_pandas(export.scaled_rates).obesity_rate_scaled.agg(
        ["min", "max"]
    ).tolist() == [0, 1]
    first_run = export.both_sides().toArrow()
    assert_same_rows(
        files.train_test_export_job(spark, data_dir, str(tmp_path)), first_run
    )


def test_upload_model_matches_for_raw_and_stored_input(spark, medium_dir, tmp_path):
    cleaned = to_pandas(files.upload_clean_job(spark, medium_dir, str(tmp_path)))
    file_id = int(cleaned.file_id.mode()[0])
    upload = file_jobs.read_cleaned_upload(spark, str(tmp_path), file_id)
    report = to_pandas(
        file_jobs.fit_model_per_file(upload, "kmeans_mixed", str(tmp_path))
    )
    assert set(report.report) == {"scores", "cluster_profile", "centres", "scatter"}
    assert (
        report.value[report.statistic == "point_count"].sum()
        == (cleaned.file_id == file_id).sum()
    )

    expected = file_jobs.fit_model_per_file(
        upload, "linear_education_levels", str(tmp_path)
    )
    uploads_path = SURVEY_FILES.path(medium_dir)
    output_dir = str(tmp_path / "direct")
    assert_same_rows(
        file_jobs.run_upload_model(
            spark, uploads_path, "linear_education_levels", output_dir, file_id
        ),
        expected,
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_batch_upload_scores_match_per_file_fits(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    files.upload_clean_job(spark, data_dir, str(tmp_path))
    rows = to_pandas(
        random_split(
            spark.read.parquet(str(tmp_path / "cleaned_uploads")), "row_id", 0.3, 42
        )
    )
    expected = {}
    for file_id, upload in rows.groupby("file_id"):
        train = upload[upload.split == "train"]
        test = upload[upload.split == "test"]
        if len(train) and len(test):
            rates_by_level = train.groupby("education").obesity_rate
            baseline = rates_by_level.mean()[rates_by_level.size()[::-1].idxmin()]
            errors = test.obesity_rate - test.education.map(
                rates_by_level.mean()
            ).fillna(baseline)
            expected[file_id] = pytest.approx(
                (len(test), errors.pow(2).mean() ** 0.5, errors.abs().mean())
            )
    assert {
        row.file_id: row[1:4]
        for row in files.upload_linear_scores(spark, data_dir).collect()
    } == expected


def test_unknown_model_raises_error_listing_valid_models(spark, tmp_path):
    with pytest.raises(ValueError, match=", ".join(MODELS)):
        file_jobs.fit_model_per_file(spark.range(1), "boosting", str(tmp_path))


@pytest.mark.parametrize(
    "model", ["logistic_balanced", "svm_high_rate", "forest_rate_band"]
)
def test_upload_classifiers_beat_chance_on_held_out_rows(spark, medium_dir, model):
    report = to_pandas(files.upload_model_job(spark, medium_dir, model=model))
    matrix_cells = report[report.report == "confusion_matrix"]
    actual, predicted = (matrix_cells["item"].str.split("/").str[i] for i in (0, 1))
    correct = (
        (matrix_cells.value * (actual == predicted)).groupby(matrix_cells.file_id).sum()
    )
    accuracies = correct / matrix_cells.groupby("file_id").value.sum()
    reported = report[report["item"] == "accuracy"].set_index("file_id").value
    assert reported.to_dict() == pytest.approx(accuracies.to_dict())
    matrix = matrix_cells.groupby([actual, predicted]).value.sum().unstack().to_numpy()
    assert (matrix.diagonal() / matrix.sum(axis=1)).mean() > 1 / len(matrix)
    cleaned_count = len(run_sql(files.CLEANED_UPLOADS_SQL, medium_dir))
    assert abs(matrix.sum() - 0.2 * cleaned_count) <= 2 * cleaned_count**0.5


def test_upload_model_job_handles_malformed_files(spark, odd_dir, tmp_path):
    report = to_pandas(files.upload_model_job(spark, odd_dir, str(tmp_path)))
    assert report.value[report.report == "scores"].between(0, 1).all()
    assert sorted(read_report(tmp_path, "unusable_files").file_id) == [7, 8, 9]


def test_exploration_job_writes_all_reports(spark, odd_dir, tmp_path):
    profiles.exploration_job(spark, odd_dir, str(tmp_path))
    missing_counts = (
        read_report(tmp_path, "missing_values").set_index("column_name").missing_count
    )
    cleaned = sql_to_pandas(cleaning.CLEAN_BASIC_SQL, odd_dir).drop(columns="row_id")
    assert missing_counts.to_dict() == cleaned.isna().sum().to_dict()
    assert len(read_report(tmp_path, "education_trend")) == len(
        run_sql(profiles.EDUCATION_TREND_SQL, odd_dir)
    )
    assert len(read_report(tmp_path, "state_ranking")) == len(
        run_sql(profiles.STATE_RANKING_SQL, odd_dir)
    )


def test_quarantine_contains_raw_rows_dropped_by_cleaning(spark, odd_dir, tmp_path):
    cleaning.rejected_rows(spark, odd_dir, str(tmp_path))
    raw = SURVEY_ROWS.read(spark, odd_dir)
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).select(raw.columns)
    assert_same_rows(
        quarantined, raw.join(cleaning.clean_robust(spark, odd_dir), "row_id", "anti")
    )


@pytest.mark.parametrize(
    ("arguments", "written", "shown"),
    [
        ("state-statistics {csv} {out}", "state_statistics", "median_rate"),
        ("export {csv} {out} --single-file", "test", "obesity_rate"),
        ("clean-uploads {csv} {out}", "cleaned_uploads", "file_id"),
        ("explore {csv} {out}", "state_ranking", "std_value"),
        (
            "model {csv}/1.csv {out} --model linear_education_levels",
            "linear_education_levels/scores",
            "rmse",
        ),
        (
            "model {csv} {out} --model svm_high_rate --file-id 1.csv",
            "svm_high_rate/scores",
            "accuracy",
        ),
        (
            "education-models {csv} {out} --models knn_rate_category",
            "knn_rate_category/scores",
            "accuracy",
        ),
        (
            "demographic-models {csv} {out} --models linear_education_levels",
            "linear_education_levels/scores",
            "mae",
        ),
        ("query rejected_rows {data} --output {out}", "quarantine", "duplicate_of"),
        ("query row_counts {data} --output {out}", "result", "total_rows"),
        ("stream scoring {data} {out}", "progress", "predicted_rate"),
        ("profile {csv}/1.csv", "", "Race/Ethnicity"),
    ],
)
def test_command_line(
    spark, csv_dir, small_dir, tmp_path, capsys, arguments, written, shown
):
    cli.main(
        [
            arg.format(csv=csv_dir, data=small_dir, out=tmp_path)
            for arg in arguments.split()
        ]
    )
    assert (tmp_path / written).exists()
    assert shown in capsys.readouterr().out
