"""Spark helpers shared by the operators: reading text, staging intermediate results and filtering documents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.functions.columns import to_column
from prevalens.limits import BROADCAST_BYTES
from prevalens.sources.scratch import (
    Measured,
    checkpoint_with_metrics,
    stage_as_parquet,
)

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id_column(id_col: str) -> Column:
    return to_column(id_col).cast("long").alias("doc_id")


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(to_column(text_col).cast("string"), F.lit(""))


def text_as_bytes(text_col: str) -> Column:
    return text_or_empty(text_col).cast("binary")


def document_key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [
        doc_id_column(id_col),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    ]


def select_document_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and the text's UTF-8 bytes as ``data``, for use in Python workers.

    Arrow batches can reach 64 MB by default, and the JVM and the worker each buffer more than one.
    This sets a smaller limit on the session unless one is already configured.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_CONF, "4m")
    return docs.select(
        *document_key_columns(id_col, text_col), text_as_bytes(text_col).alias("data")
    )


def join_by_document(
    left: DataFrame, right: DataFrame, how: str, *extra_keys: str
) -> DataFrame:
    """Join on ``DOCUMENT_KEY`` and any extra join keys, using null-safe equality for ``doc_id``."""
    aliases = {key: f"_right_{key}" for key in (*DOCUMENT_KEY, *extra_keys)}
    conditions = [
        F.expr(f"{key} {'<=>' if key == 'doc_id' else '='} {alias}")
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as an action finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(df: DataFrame) -> DataFrame:
    """Stage a DataFrame in shared storage so it survives executor loss, and clean up its shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return stage_as_parquet(df)


def fits_broadcast(measured: Measured) -> bool:
    return measured.bytes <= BROADCAST_BYTES.of(measured.table)


def broadcast_if_small(measured: Measured) -> DataFrame:
    """Hint a broadcast join if the table fits the broadcast threshold, and a sort-merge join otherwise."""
    return measured.table.hint("broadcast" if fits_broadcast(measured) else "merge")


def drop_documents(
    docs: DataFrame, keys_to_drop: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Anti-join ``docs`` against ``keys_to_drop`` on ``DOCUMENT_KEY``, preserving all input columns."""
    keys_to_drop = broadcast_if_small(
        checkpoint_with_metrics(keys_to_drop.select(*DOCUMENT_KEY).distinct())
    )
    return _drop_document_key(
        join_by_document(
            _add_document_key(docs, id_col, text_col), keys_to_drop, "anti"
        ),
        docs,
    )


def deduplicate_documents(
    docs: DataFrame, keep_flags: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of ``docs`` per ``DOCUMENT_KEY`` flagged as ``kept``. ``keep_flags`` has one row per input row."""
    key_stats = keep_flags.groupBy(*DOCUMENT_KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = checkpoint_with_metrics(
        key_stats.where("NOT kept OR rows > 1").drop("rows"),
        repeated=F.count_if("kept"),
    )
    keyed_docs = _add_document_key(docs, id_col, text_col)
    result = join_by_document(keyed_docs, broadcast_if_small(affected), "anti")
    if affected.metrics["repeated"]:
        duplicates = join_by_document(
            keyed_docs, broadcast_if_small(affected.where(F.col("kept"))), "semi"
        )
        result = result.union(duplicates.dropDuplicates(list(DOCUMENT_KEY)))
    return _drop_document_key(result, docs)


def _add_document_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add the ``DOCUMENT_KEY`` columns, temporarily renaming the others by position to avoid name collisions."""
    positional_names = (f"_{i}" for i in range(len(docs.columns)))
    return docs.select(*document_key_columns(id_col, text_col), "*").toDF(
        *DOCUMENT_KEY, *positional_names
    )


def _drop_document_key(keyed_docs: DataFrame, docs: DataFrame) -> DataFrame:
    return keyed_docs.drop(*DOCUMENT_KEY).toDF(*docs.columns)
