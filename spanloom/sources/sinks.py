"""Idempotent writers that can be retried after a failure without losing or duplicating rows.

A DataFrame with a single string column named ``value`` is written as UTF-8 text. All others are
written as Parquet.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spanloom.sources import files

logger = logging.getLogger(__name__)

# Spark ships this file format, but registers the short name only with the spark-avro package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so stragglers in one don't block the others."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _format_for(rows: DataFrame) -> str:
    return "text" if rows.dtypes == [("value", "string")] else "parquet"


def _rebalance(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by ``columns`` to avoid small files. Large partitions still split across tasks."""
    return rows.hint("rebalance", *columns) if columns else rows


def write_table(
    rows: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    file_format: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored table."""
    file_format = file_format or _format_for(rows)
    writer = (
        _rebalance(rows, partition_by)
        .write.format(file_format)
        .partitionBy(*partition_by)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)
    logger.info("wrote %s", path)
    return rows.sparkSession.read.format(file_format).schema(rows.schema).load(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the named tables under ``output_dir`` concurrently, using :func:`write_table`."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, rows, f"{output_dir}/{name}")
        for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the stored table."""
    writer = _rebalance(rows, partition_by).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def publish_atomically(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> bool:
    """Publish the directory ``parent/name`` atomically. Return False if it already exists.

    ``write`` populates a hidden staging directory, which readers ignore until it is renamed.
    """
    if files.exists(spark, f"{parent}/{name}"):
        return False
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    write(staging_dir)
    files.rename(spark, staging_dir, f"{parent}/{name}")
    logger.info("published %s/%s", parent, name)
    return True


def append_batch(
    rows: DataFrame, log: str, batch_id: int, *, compression: str | None = None
) -> None:
    """Append a micro-batch to a log directory exactly once.

    Published batches are immutable, so another stream can safely read the log as it grows.
    """
    writer = rows.write.format(_format_for(rows))
    if compression:
        writer = writer.option("compression", compression)
    publish_atomically(rows.sparkSession, log, f"batch-{batch_id:012d}", writer.save)


def list_batch_folders(spark: SparkSession, log: str, last_batch_id: int) -> list[str]:
    """List the directories published by :func:`append_batch`, up to ``last_batch_id`` inclusive."""
    folders = files.glob(spark, f"{log}/batch-*")
    return [
        folder for folder in folders if int(folder.rpartition("-")[2]) <= last_batch_id
    ]
