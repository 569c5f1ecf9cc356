"""Helpers for small metadata files on any Hadoop-compatible file system (HDFS, object store or local)."""

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path qualified with its scheme and authority, so it resolves the same way on every node."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def _glob(spark: SparkSession, pattern: str):
    fs, jvm_path = hadoop_path(spark, pattern)
    return fs.globStatus(jvm_path) or ()


def count_matches(spark: SparkSession, pattern: str) -> int:
    return len(_glob(spark, pattern))


def iter_matches(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths matching a glob pattern."""
    return (status.getPath().toString() for status in _glob(spark, pattern))


def first_match(spark: SparkSession, pattern: str) -> str | None:
    return next(iter_matches(spark, pattern), None)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising `FileExistsError` if the destination exists."""
    fs, src = hadoop_path(spark, path)
    _, dst = hadoop_path(spark, new_path)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise (
            FileExistsError(new_path)
            if fs.exists(dst)
            else OSError(f"could not create {new_path}")
        )


def replace(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within its file system, overwriting the destination if it exists."""
    (fs, src), (_, dst) = hadoop_path(spark, path), hadoop_path(spark, new_path)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(fs, src, dst, options)


def copy(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a file within or across file systems, overwriting the destination if it exists."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *hadoop_path(spark, path),
        *hadoop_path(spark, new_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write a new JSON file atomically, raising `FileExistsError` if it already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, jvm_path = hadoop_path(spark, temp_path)
    stream = fs.create(jvm_path, False)
    try:
        stream.write(json.dumps(content, ensure_ascii=False).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str):
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
