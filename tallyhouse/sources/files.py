"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def matches_any(spark: SparkSession, pattern: str) -> bool:
    fs, jvm_path = hadoop_path(spark, pattern)
    return bool(fs.globStatus(jvm_path))


def glob(spark: SparkSession, pattern: str, folders_only: bool = False) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, jvm_path = hadoop_path(spark, pattern)
    statuses = fs.globStatus(jvm_path) or []
    return sorted(
        status.getPath().toString()
        for status in statuses
        if not folders_only or status.isDirectory()
    )


def last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching path by name, or None, without fetching the others from the JVM."""
    fs, jvm_path = hadoop_path(spark, pattern)
    statuses = fs.globStatus(jvm_path)
    return statuses[-1].getPath().toString() if statuses else None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path segments below the file system root."""
    return hadoop_path(spark, qualify_path(spark, path))[1].depth()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory with a single rename, failing if the target already exists."""
    fs, target_path = hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    source_path = hadoop_path(spark, source)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}"
    fs, jvm_path = hadoop_path(spark, temp_path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
