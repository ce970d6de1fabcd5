"""Tests for reading and writing CSV. The malformed and adversarial inputs are synthetic."""

import math

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from prevalens.functions.csv_fields import NULL_TOKENS
from prevalens.operators.profiling import content_profile
from prevalens.queries.files import csv_inferred_load
from prevalens.sources.csv_tables import write_and_reload_csv, scan_csv, write_csv
from prevalens.sources.tables import SURVEY_FILES, create_small_df
from prevalens.sources.uploads import CsvFiles
from tests.comparison import assert_same_rows, run_sql
from tests.costs import measure_bytes_read
from tests.odd_tables import HEADER, make_edge_case_rows

TEXTS = st.one_of(st.none(), st.text(" \t\r\n\",\\#'Né\xa0\x00\ufeff😀", max_size=8))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(TEXTS, st.one_of(st.none(), st.floats()), TEXTS),
        min_size=60,
        max_size=100,
    )
)
@example(
    [
        (None, None, None),
        ("", math.nan, "NA"),
        ("\r", -math.inf, "\r\n"),
        ("null", 5e-324, "x" * 300_000),
    ]
)
def test_round_trip_preserves_rows(spark, tmp_path_factory, rows):
    df = create_small_df(
        spark, rows, "first string, number double, `Race/Ethnicity` string"
    )
    actual = write_and_reload_csv(df, str(tmp_path_factory.mktemp("csv"))).collect()
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, rows))


def test_single_column_null_raises_instead_of_dropping_row(spark, tmp_path):
    df = create_small_df(spark, zip([None, "", " ", "a"]), "text string")
    assert_same_rows(write_and_reload_csv(df.dropna(), str(tmp_path)), df.dropna())
    with pytest.raises(PySparkException, match="blank line"):
        write_csv(df, str(tmp_path))


def test_write_overwrites_previous_output(spark, tmp_path):
    write_csv(spark.range(0, 100, numPartitions=4), str(tmp_path))
    assert [part.read_text().split()[0] for part in tmp_path.glob("*.csv")] == [
        "id"
    ] * 4
    assert (
        write_and_reload_csv(
            spark.range(0, 10, numPartitions=4), str(tmp_path), single_file=True
        ).count()
        == 10
    )
    assert len(list(tmp_path.glob("*.csv"))) == 1


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_schema_inference_ignores_null_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'n,No. big,rate,text,none\n1,3000000000,NA,"x ""y"", z",\nNULL,2,30.0,7,N/A\n'
    )
    df = scan_csv(spark, str(tmp_path))
    assert [data_type for _, data_type in df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert df.collect() == [
        (1, 3_000_000_000, None, 'x "y", z', None),
        (None, 2, 30.0, "7", None),
    ]
    assert scan_csv(spark, str(tmp_path), "text int, n double").collect() == [
        (None, 1.0),
        (7, None),
    ]


@pytest.mark.parametrize(
    "view", [CsvFiles.load, CsvFiles.unusable, CsvFiles.validate, CsvFiles.infer_types]
)
def test_disk_and_table_sources_return_same_results(spark, odd_dir, tmp_path, view):
    for file_id, _, _, text in make_edge_case_rows()["survey_files"]:
        (tmp_path / f"upload é {file_id}.csv").write_bytes(text.encode())
    disk_df = view(CsvFiles.open(spark, str(tmp_path)))
    numeric_id_df = disk_df.withColumn(
        "file_id", F.regexp_extract("file_id", r"(\d)\.csv$", 1).cast("bigint")
    )
    assert_same_rows(
        numeric_id_df, view(CsvFiles.open(spark, SURVEY_FILES.path(odd_dir)))
    )


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir", "empty_dir"])
def test_inferred_load_profile_matches_source_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for position, (name, raw_values) in enumerate(
        run_sql("FROM survey_rows", data_dir).to_pydict().items(), start=1
    ):
        values = [
            value
            for value in raw_values
            if value is not None and value == value and value not in NULL_TOKENS
        ]
        data_type = {int: "int", float: "double", str: "string"}[
            type(values[0]) if values else str
        ]
        if data_type == "string":
            stats = [None, None, None, sum(map(len, values))]
        else:
            finite_values = list(filter(math.isfinite, values))
            stats = [
                min(finite_values),
                max(finite_values),
                pytest.approx(sum(finite_values) / len(finite_values)),
                None,
            ]
        expected.append(
            (position, name, data_type, len(raw_values), len(values), *stats)
        )
    assert sorted(csv_inferred_load(spark, data_dir).collect()) == expected


def test_inferred_load_reads_csv_files_once(spark, medium_dir, tmp_path):
    _, bytes_read = measure_bytes_read(
        spark, lambda: csv_inferred_load(spark, medium_dir, str(tmp_path)).collect()
    )
    bytes_written = sum(
        part.stat().st_size for part in tmp_path.glob("survey_rows/*.csv")
    )
    assert bytes_written <= bytes_read < 2 * bytes_written


@pytest.mark.parametrize(
    ("usual", "last", "kind"),
    [
        ("1", "NA", "int"),
        ("1", "3000000000", "bigint"),
        ("1", "30.0", "double"),
        ("1", "-Infinity", "double"),
        ("1", "\t2", "string"),
        ("1.5", "1f", "string"),
        ("", "7", "int"),
        ("", "note", "string"),
        ("note", "7", "string"),
    ],
)
def test_summary_schema_inference_includes_last_record(
    spark, tmp_path, usual, last, kind
):
    (tmp_path / "a.csv").write_text(
        "id,No. of `cases`\n" + f"1,{usual}\n" * 5_000 + f"2,{last}\n"
    )
    actual = scan_csv(spark, str(tmp_path), summary=content_profile).collect()
    assert [row.data_type for row in actual] == ["int", kind]
    assert actual == content_profile(scan_csv(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("schema", [None, "text int, id double"])
@pytest.mark.parametrize(
    "records",
    ["", ",\nNA,None\n", "a,b\n", '1,"a\n b"\n1,"a\n b"\n,7\n2,\n3\n4,x,surplus\n'],
    ids=["empty", "missing", "text", "odd"],
)
def test_scan_summary_matches_summary_of_loaded_table(spark, tmp_path, records, schema):
    for name, lines in (("a.csv", ""), ("b.csv", records), ("c.csv", records)):
        (tmp_path / name).write_text(f"id,text\n{lines}")
    loaded_df = scan_csv(spark, str(tmp_path), schema, line_end="\n")
    for summary in (content_profile, lambda df: df.groupBy("id").count()):
        actual_df = scan_csv(
            spark, str(tmp_path), schema, line_end="\n", summary=summary
        )
        assert actual_df.schema == summary(loaded_df).schema
        assert sorted(actual_df.collect(), key=repr) == sorted(
            summary(loaded_df).collect(), key=repr
        )


def test_only_line_feed_terminates_records_on_disk(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f'{HEADER}\r\n2011,2012,"A\rB",t,q,1.5,e,i,r\r\n'.encode()
    )
    files = CsvFiles.open(spark, str(tmp_path))
    assert files.load().drop("file_id").collect() == [
        (2011, 2012, "A\rB", "t", "q", 1.5, "e", "i", "r")
    ]
    assert files.validate().drop("file_id").collect() == [(True, "", 1, 0, 0)]


def test_reports_hidden_files_skipped_by_spark(spark, tmp_path):
    for name in ("plain.csv", "_under.csv", ".dot.csv"):
        (tmp_path / name).write_text(f"{HEADER}\n2011,2012,A,t,q,1.5,e,i,r")
    (tmp_path / "_SUCCESS").touch()
    files = CsvFiles.open(spark, str(tmp_path))
    assert files.load().count() == 1
    reasons_by_file = {
        path.rpartition("/")[2]: reason for path, reason in files.unusable().collect()
    }
    assert set(reasons_by_file) == {"_under.csv", ".dot.csv"} and all(
        "cannot be read" in reason for reason in reasons_by_file.values()
    )
    assert sorted(row.accepted for row in files.validate().collect()) == [
        False,
        False,
        True,
    ]
    with pytest.raises(ValueError, match="rename"):
        CsvFiles.open(spark, str(tmp_path / "_under.csv"))


def test_multi_split_read_drops_only_header(
    spark, tmp_path, large_data_plans, many_tasks
):
    path = tmp_path / "large.csv"
    path.write_text(
        "\n".join([HEADER, *(f"{year},1,A,B,C,1.5,D,E,F" for year in range(2_000))])
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4_096)
    try:
        records_df = CsvFiles.open(spark, str(path)).load()
        assert records_df.rdd.getNumPartitions() > 5
        assert sorted(row.year_start for row in records_df.collect()) == list(
            range(2_000)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_each_file_is_parsed_using_its_own_header(spark):
    texts = [
        f'\ufeff{HEADER}\r\n\r\nFY21,2020," A, b ",NA,"say ""x""",31.5%,"",back\\\r\n',
        f"Extra,{','.join(reversed(HEADER.split(',')))},Topic\nx,r,i,e,30.5,q,t,l,2012,2011,second,surplus",
        "YearStart,Topic\n2011,t",
    ]
    files = CsvFiles.from_uploads(
        create_small_df(spark, enumerate(texts), "file_id int, csv_text string")
    )
    assert sorted(files.load().collect()) == [
        (0, None, 2020, " A, b ", None, 'say "x"', None, None, "back\\", None),
        (1, 2011, 2012, "l", "t", "q", 30.5, "e", "i", "r"),
    ]
    assert sorted(row[:2] for row in files.load("record_no").collect()) == [
        (0, 1),
        (1, 1),
    ]
    missing_columns = (
        "YearEnd,LocationDesc,Question,Data_Value,Education,Income,Race/Ethnicity"
    )
    assert files.unusable().collect() == [(2, missing_columns)]
    assert sorted(files.validate().collect()) == [
        (0, True, "", 1, 1, 1),
        (1, True, "", 1, 1, 0),
        (2, False, missing_columns, 1, 0, None),
    ]
