"""Parsing of uploaded survey CSV files, which vary in columns and column order and may be malformed.

Spark's CSV source applies one schema by position to a whole directory. Here each file is parsed using
its own header, whether it is stored on disk or as text in an uploads table.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.functions.columns import sql_array, sql_string
from prevalens.functions.csv_fields import (
    FIELD_TYPES,
    try_parse_double,
    try_parse_int,
    split_fields,
    type_rank,
    missing_to_null,
    unquote,
)
from prevalens.functions.labels import level_name
from prevalens.operators.lookup import join_lookup
from prevalens.sources.filesystem import find, input_files
from prevalens.sources.scratch import checkpoint_with_metrics
from prevalens.sources.tables import SURVEY_FILES, create_small_df

# Required survey columns, mapping each CSV header to its output column name.
REQUIRED_COLUMNS = {
    "YearStart": "year_start",
    "YearEnd": "year_end",
    "LocationDesc": "location_desc",
    "Topic": "topic",
    "Question": "question",
    "Data_Value": "data_value",
    "Education": "education",
    "Income": "income",
    "Race/Ethnicity": "race_ethnicity",
}
_NUMERIC_PARSERS = {
    "year_start": try_parse_int,
    "year_end": try_parse_int,
    "data_value": try_parse_double,
}

_REQUIRED_HEADERS = sql_array(map(sql_string, REQUIRED_COLUMNS))
_IS_ACCEPTED = "array_contains(positions, 0) <=> false"
# Spark's readers skip files starting with "_" or ".", like its own markers, so these can only be reported.
_HIDDEN_FILE_GLOB = "[_.]*.[cC][sS][vV]*"
_HIDDEN_FILE_PATTERN = re.compile(r"(^|/)[_.][^/]*\.csv[^/]*$", re.IGNORECASE)
_HIDDEN_FILE_MESSAGE = sql_string(
    "unknown: a file whose name begins with _ or . cannot be read"
)
_MISSING_COLUMNS = f"""IF(positions[0] IS NULL, {_HIDDEN_FILE_MESSAGE},
    array_join(filter({_REQUIRED_HEADERS}, (name, i) -> positions[i] = 0), ','))"""
_NON_BLANK_PATTERN = sql_string(r"[^ \t\r]")
# Matches up to the end of the header: an optional byte-order mark, any blank lines and the header line.
_HEADER_PATTERN = r"^\x{FEFF}?((?:[ \t\r]*+(?:\n|\z))*+[^\n]*+)"
_BLOCK_LINES = 1_000


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files, split into lines.

    ``headers`` has one row per file, and ``lines`` one row per line, including the header. Both have the
    ``file_columns`` that identify the file, the header's field count (``width``) and the 1-based
    ``positions`` of the required columns, with 0 for a missing column. Lines from an uploads table
    also have a 1-based ``record_no``.
    """

    headers: DataFrame
    lines: DataFrame
    file_columns: Sequence[str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CsvFiles":
        """Open ``path`` as an uploads table if it ends in ``.parquet``, otherwise as a CSV file or directory."""
        if path.rstrip("/").endswith(".parquet"):
            return cls.from_uploads(
                spark.read.schema(SURVEY_FILES.schema).parquet(path)
            )
        return cls.from_folder(spark, path)

    @classmethod
    def from_uploads(
        cls, uploads: DataFrame, file_columns: Sequence[str] = ("file_id",)
    ) -> "CsvFiles":
        """Read files whose full contents are stored in the ``csv_text`` column."""
        files = uploads.withColumn(
            "first_lines",
            F.split(F.regexp_extract("csv_text", _HEADER_PATTERN, 1), "\n"),
        )
        files = _with_header_layout(
            files.withColumn("line", F.element_at("first_lines", -1))
        )
        layout_columns = [*file_columns, "positions", "width"]

        # Block 0 contains only the header; each later block contains up to _BLOCK_LINES records.
        records_sql = f"filter(split(csv_text, '\\n'), (text, i) -> i >= size(first_lines) AND text RLIKE {_NON_BLANK_PATTERN})"
        offsets_sql = f"sequence(1, size(records) + 1, {_BLOCK_LINES})"
        blocks_sql = f"array(array(line)) || transform({offsets_sql}, start -> slice(records, start, {_BLOCK_LINES}))"
        blocks = files.withColumn("records", F.expr(records_sql)).selectExpr(
            *layout_columns, f"posexplode({blocks_sql}) AS (block_no, block)"
        )
        parallelism = uploads.sparkSession.sparkContext.defaultParallelism
        if uploads.rdd.getNumPartitions() < 2 * parallelism:
            # With few input partitions the largest file would be a straggler, so repartition by block.
            blocks = blocks.repartition(parallelism, *file_columns, "block_no")
        lines = blocks.selectExpr(
            *layout_columns, "block_no", "posexplode(block) AS (place, line)"
        ).selectExpr(
            *layout_columns,
            "block_no = 0 AS is_header",
            f"(block_no - 1) * {_BLOCK_LINES}L + place + 1 AS record_no",
            "line",
        )
        return cls(files.select(layout_columns), lines, file_columns)

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> "CsvFiles":
        """Read a CSV file or directory, using each file's path as its ``file_id``. Large files are read in splits.

        LF is the only line separator. Files whose names start with ``_`` or ``.`` are reported as unusable.
        """
        if _HIDDEN_FILE_PATTERN.search(path):
            raise ValueError(
                f"Spark cannot read a file whose name begins with _ or .: rename {path}"
            )
        file_id = F.input_file_name().alias("file_id")
        text_df = spark.read.text(path, lineSep="\n")
        first_splits = text_df.where(
            f"_metadata.file_block_start = 0 AND value RLIKE {_NON_BLANK_PATTERN}"
        ).select(file_id, "value")
        hidden_files = [
            name
            for name in find(spark, path, _HIDDEN_FILE_GLOB)
            if not name.endswith(".crc")
        ]
        first_lines = (
            _get_first_line_per_file(first_splits)
            # Empty files produce no rows when scanned, but must still be reported.
            .union(input_files(text_df).withColumn("line", F.lit("")))
            .union(
                create_small_df(
                    spark,
                    ((name, None) for name in hidden_files),
                    "file_id string, line string",
                )
            )
            .groupBy("file_id")
            .agg(F.max("line").alias("line"))
        )
        headers = checkpoint_with_metrics(_with_header_layout(first_lines))
        # With newline as the field delimiter, the CSV source returns whole lines and skips each file's
        # header. It logs a harmless warning that the header does not match the column name "line".
        records = spark.read.csv(
            path, "line string", header=True, sep="\n", lineSep="\n", quote=""
        )
        records = join_lookup(
            records.select(file_id, "line"),
            headers.select("file_id", "positions", "width"),
            ["file_id"],
        )
        lines = records.selectExpr("*", "false AS is_header").unionByName(
            headers.table.selectExpr("*", "true AS is_header")
        )
        return cls(headers.table.drop("line"), lines, ("file_id",))

    def load(self, *line_columns: str) -> DataFrame:
        """Return typed records from all usable files. Missing or unparseable values become null."""
        text_df = _extract_required_columns(
            self._fields().where("accepted AND NOT is_header")
        )
        typed_df = text_df.withColumns(
            {name: F.expr(parse(name)) for name, parse in _NUMERIC_PARSERS.items()}
        )
        return typed_df.select(
            *self.file_columns, *line_columns, *REQUIRED_COLUMNS.values()
        )

    def unusable(self) -> DataFrame:
        """Return the files that :meth:`load` skips, with their ``missing_columns``."""
        files = _with_non_inlined_columns(
            self.headers, missing_columns=_MISSING_COLUMNS
        )
        return files.where("missing_columns <> ''").select(
            *self.file_columns, "missing_columns"
        )

    def validate(self) -> DataFrame:
        """Report whether each file is usable, and count records with a wrong field count or an unparseable number."""
        parse_failures = (
            f"{name} IS NOT NULL AND {parse(name)} IS NULL"
            for name, parse in _NUMERIC_PARSERS.items()
        )
        conditions = {
            "record_count": "true",
            "ragged": "size(fields) <> width",
            "bad": " OR ".join(parse_failures),
        }
        counts = (
            F.expr(f"count_if(NOT is_header AND ({condition})) AS {name}")
            for name, condition in conditions.items()
        )
        files = (
            _extract_required_columns(self._fields())
            .groupBy(*self.file_columns, "positions", "accepted")
            .agg(*counts)
        )
        return files.selectExpr(
            *self.file_columns,
            "accepted",
            f"{_MISSING_COLUMNS} AS missing_columns",
            "record_count",
            "ragged AS ragged_records",
            "IF(accepted, bad, NULL) AS bad_number_records",
        )

    def infer_types(self) -> DataFrame:
        """Return the name, non-null count and narrowest matching type of each column in each file."""
        values = (
            self._fields()
            .selectExpr(
                *self.file_columns,
                "is_header",
                "posexplode(slice(fields, 1, width)) AS (index, field)",
            )
            .selectExpr("*", f"{unquote('field')} AS text")
            .selectExpr(
                *self.file_columns,
                "index + 1 AS position",
                "IF(is_header, text, NULL) AS column_name",
                f"IF(is_header, NULL, {missing_to_null('text')}) AS value",
            )
        )
        # Group by column_name first, as aggregating a string would force a sort-based aggregation of every field.
        counts = values.groupBy(*self.file_columns, "position", "column_name").agg(
            F.expr("count(value) AS filled"),
            F.expr(f"max({type_rank('value')}) AS rank"),
        )
        return counts.groupBy(*self.file_columns, "position").agg(
            F.max("column_name").alias("column_name"),
            F.sum("filled").alias("filled_count"),
            F.coalesce(level_name(F.max("rank"), FIELD_TYPES), F.lit("string")).alias(
                "inferred_type"
            ),
        )

    def _fields(self) -> DataFrame:
        return _with_non_inlined_columns(
            _strip_trailing_cr(self.lines),
            fields=split_fields("line"),
            accepted=_IS_ACCEPTED,
        )


def _get_first_line_per_file(lines: DataFrame) -> DataFrame:
    """Keep the first row of each file during the scan, to avoid sorting or shuffling the other lines."""

    def keep_first_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_file_id = pa.array([""])
        for batch in batches:
            file_ids = pa.concat_arrays(
                [previous_file_id, batch["file_id"].cast(pa.string())]
            )
            previous_file_id = file_ids[-1:]
            yield batch.filter(pc.not_equal(file_ids[1:], file_ids[:-1]))

    return lines.toDF("file_id", "line").mapInArrow(
        keep_first_lines, "file_id string, line string"
    )


def _with_non_inlined_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add columns through a generator, so Catalyst does not inline their expressions into downstream filters."""
    fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return df.selectExpr("*", f"inline(array(struct({fields_sql})))")


def _strip_trailing_cr(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "line", F.expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)")
    )


def _with_header_layout(files: DataFrame) -> DataFrame:
    """Add ``positions`` and ``width`` by parsing the header in ``line``, which is empty if the file has none."""
    names_sql = f"IF(line = '', array(), transform({split_fields('line')}, field -> {unquote('field')}))"
    positions_sql = (
        f"transform({_REQUIRED_HEADERS}, name -> int(array_position(names, name)))"
    )
    parsed_df = _strip_trailing_cr(files).selectExpr("*", f"{names_sql} AS names")
    return parsed_df.selectExpr(
        "*", f"{positions_sql} AS positions", "size(names) AS width"
    ).drop("names")


def _extract_required_columns(lines: DataFrame) -> DataFrame:
    """Extract each required column from ``fields`` as a string, or null if it is missing."""
    names = dict(enumerate(REQUIRED_COLUMNS.values()))
    extracted_df = lines.selectExpr(
        "*", *(f"get(fields, positions[{i}] - 1) AS field{i}" for i in names)
    )
    unquoted_df = extracted_df.selectExpr(
        "*", *(f"{unquote(f'field{i}')} AS text{i}" for i in names)
    )
    return _with_non_inlined_columns(
        unquoted_df, **{name: missing_to_null(f"text{i}") for i, name in names.items()}
    )
