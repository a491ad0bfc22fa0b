"""File utilities built on the Hadoop FileSystem API, so they work with any storage that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the files and directories matching a path or glob pattern, fetched lazily from the JVM."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(path) or ())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def list_hidden_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield paths at or below ``pattern`` that Spark ignores because their names start with an underscore or a dot."""
    parent_dir, _, name = pattern.rstrip("/").rpartition("/")
    if name.startswith(("_", ".")) and name not in (".", ".."):
        yield from glob_paths(spark, pattern)
    elif name.startswith("*"):
        yield from glob_paths(spark, f"{parent_dir or '.'}/[_.]{name}")
    for depth in count():
        dir_pattern = pattern + "/[^_.]*" * depth
        if not any(glob_paths(spark, f"{dir_pattern}/*")):
            return
        yield from glob_paths(spark, f"{dir_pattern}/[_.]*")


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of every input file of a scan, including empty files. The list stays in the JVM."""
    spark = scan_df.sparkSession
    file_names = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        file_names, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).selectExpr(
        r"regexp_replace(value, r'^(\w+):///', '$1:/') AS file_name"
    )


def folder_size_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files in a directory, including subdirectories."""
    fs, path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(path).getLength()


def move_if_exists(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory within the same file system. Do nothing if ``source`` does not exist."""
    (fs, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, destination)
    if fs.exists(src_path) and not (
        fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)
    ):
        raise OSError(f"Could not move {source} to {destination}")
