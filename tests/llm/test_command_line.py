"""End-to-end CLI tests, from Parquet input to Parquet output."""

import os

import pytest

from prevalens.llm.__main__ import main
from prevalens.llm.queries import VOCABULARY_FILE
from tests.llm.samples import documents


@pytest.mark.parametrize(
    ("arguments", "rows", "column"),
    [
        ("exact-dedup", 2, "text"),
        ("encode --vocabulary {vocabulary}", 3, "ids"),
        ("shard --shards 2 --map {folder}/map", 3, "shard"),
    ],
)
def test_command_writes_output(spark, tmp_path, arguments, rows, column):
    documents(spark, [(1, "one text"), (2, "one  text"), (3, "another")]).write.parquet(
        f"{tmp_path}/input"
    )
    vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    main(
        [
            *arguments.format(folder=tmp_path, vocabulary=vocabulary_path).split(),
            f"{tmp_path}/input",
            f"{tmp_path}/output",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/output")
    assert output_df.count() == rows and column in output_df.columns
