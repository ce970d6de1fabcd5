"""Directory listing and small-file I/O on any file system that Spark supports (local, HDFS, object stores)."""

import re
import uuid
from contextlib import closing
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Matches entries created by a Spark write: data files, partition directories, markers and checksums.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?part-\d+-.*|\w+=.*|\.?_SUCCESS.*|_temporary|\.spark-staging-.*"
)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob, or an empty list if the folder does not exist."""
    filesystem, glob = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(glob) or ()
    )


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file, including empty ones, without copying the listing out of the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    jvm_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark).toDF("path")


def input_size_exceeds(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the input files total more than ``max_bytes``, stopping as soon as the limit is exceeded."""
    files = (
        _get_filesystem_and_path(df.sparkSession, unquote(uri))
        for uri in df._jdf.inputFiles()
    )
    sizes = (
        filesystem.getFileStatus(hadoop_path).getLen()
        for filesystem, hadoop_path in files
    )
    return any(total > max_bytes for total in accumulate(sizes))


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def validate_overwrite_target(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than previous Spark output.

    Spark's overwrite mode clears its target, so a mistyped path could otherwise delete unrelated files.
    """
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    if filesystem.getFileStatus(hadoop_path).isFile() or not all(
        map(_SPARK_OUTPUT_PATTERN.fullmatch, names)
    ):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output; choose another path"
        )


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. The path must not already exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
