"""Replay a stored log through a streaming job.

Stored files can be in any order, but most streaming jobs expect micro-batches in arrival order. A
log is streamed in place if order doesn't matter or it fits in one micro-batch. Otherwise it is
partitioned, in one pass, into consecutive segments that are fed to the job one at a time.
"""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_millis
from pyspark.sql.types import StructType

from spanloom.functions.time import floor_div
from spanloom.operators.running import RunningAggregate, with_running_aggregates
from spanloom.operators.skew import slice_by_range
from spanloom.settings import REPLAY_BYTES_PER_CORE
from spanloom.sources import files
from spanloom.sources.logs import read_log
from spanloom.sources.scratch import new_folder
from spanloom.sources.sizes import input_bytes
from spanloom.streaming.jobs import LiveJob


def _batch_bytes(spark: SparkSession) -> int:
    return REPLAY_BYTES_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism


def count_segments(log: DataFrame) -> int:
    """Return the number of micro-batches needed to replay a log at the cluster's batch size."""
    return max(1, math.ceil(input_bytes(log) / _batch_bytes(log.sparkSession)))


def stream_in_place(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a stored log's files in arbitrary order, limiting the bytes read per trigger."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": _batch_bytes(spark)}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def _release_slices(sliced_df: DataFrame, target: str) -> Iterator[None]:
    """Eagerly stage rows by ``slice``, then move one partition into ``target`` per iteration."""
    spark = sliced_df.sparkSession
    staging_dir = f"{new_folder(spark)}/segments"
    sliced_df.write.partitionBy("slice").parquet(staging_dir)
    partition_dirs = files.glob(spark, f"{staging_dir}/slice=*")
    sorted_dirs = enumerate(
        sorted(partition_dirs, key=lambda path: int(path.rpartition("=")[2]))
    )
    return (
        files.rename(spark, path, f"{target}/segment-{n:06d}")
        for n, path in sorted_dirs
    )


def release_segments(
    log: DataFrame, target: str, num_segments: int, order: str
) -> Iterator[None]:
    """Copy a log into directory ``target`` in equal ranges of ``order``, yielding after each."""
    return _release_slices(
        slice_by_range(log, order, "slice", slices=num_segments)[0], target
    )


def release_periods(log: DataFrame, target: str, period_ms: int) -> Iterator[None]:
    """Copy a log into directory ``target`` in periods of append time, yielding after each.

    Period boundaries depend only on the data, not on log or cluster size. Records stay in arrival
    order even if the broker's clock moves backwards.
    """
    period = floor_div(unix_millis("append_time"), period_ms)
    single_group_df = log.withColumn("log", lit(0))
    sliced_df = with_running_aggregates(
        single_group_df, ["log"], "seq", slice=RunningAggregate("max", period)
    )
    return _release_slices(sliced_df.drop("log"), target)


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    job_factory: Callable[[str | DataFrame], LiveJob],
    order: str | None = "seq",
) -> None:
    """Replay the whole log at ``path`` through the job built by ``job_factory(source)``.

    Micro-batches are ordered by column ``order``. Pass None if the job accepts unordered input.
    """
    log = read_log(spark, path, schema)
    if order is None:
        job_factory(stream_in_place(spark, path, schema)).catch_up()
    elif count_segments(log) == 1:
        job_factory(path).catch_up()
    else:
        source = new_folder(spark)
        job = job_factory(source)
        for _ in release_segments(log, source, count_segments(log), order):
            job.catch_up()
