"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under a directory that match a glob pattern. Return an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, f"{literal(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory. Return an empty list if it does not exist."""
    return [path.rpartition("/")[2] for path in matching(spark, folder, "*")]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, record: dict | list) -> None:
    """Write a small record to a new JSON file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(record).encode())


def read_json(spark: SparkSession, path: str) -> dict | list:
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def stamp(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when any file at or under ``path`` is added, deleted or modified."""
    fs, hadoop_path = resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )
