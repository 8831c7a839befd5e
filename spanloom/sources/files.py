"""Hadoop FileSystem helpers that work on any storage Spark can read and write."""

import json
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = JavaClass("org.apache.hadoop.fs.Path", sc._gateway._gateway_client)(
        path
    )
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not rename {source} to {target}")


def write_metadata(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON metadata file without triggering a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(note).encode())


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file written by :func:`write_metadata`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def remove_own(spark: SparkSession, path: str, *, at_exit: bool = False) -> None:
    """Delete a directory the caller created in this run, immediately or when Spark exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if at_exit:
        fs.deleteOnExit(hadoop_path)
    else:
        fs.delete(hadoop_path, True)
