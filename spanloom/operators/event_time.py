"""Event time and window assignment.

A span's event time is its start time. The stream clock is the maximum start time seen so far
across all traces and hosts.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, unix_millis, when

from spanloom.functions.time import floor_to, join_ns, period_start_ms, ns_to_ms
from spanloom.operators.running import PRECEDING_FRAME
from spanloom.operators.skew import slice_by_range, get_task_count
from spanloom.settings import Windowing


def with_window(spans: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Add ``window_ms``, the start of the window containing each span's start time."""
    return spans.withColumn("window_ms", period_start_ms("start_ns", windowing.size_ms))


def filter_valid_times(spans: DataFrame) -> DataFrame:
    """Keep spans with a positive start time and a non-negative duration."""
    return spans.filter("start_ns > 0 AND duration_ms >= 0")


def with_stream_clock(spans: DataFrame) -> DataFrame:
    """Add ``stream_ms``, the stream clock just before each span arrives (null for the first).

    The log is split into slices by arrival order, each seeded with the maximum start time of all
    earlier slices. This prefix maximum is computed in two levels: within each bucket of slices
    (the ``shelf`` column) and across buckets.
    """
    sliced, last_slice = slice_by_range(spans, "seq", "slice")
    bucket_size = math.isqrt(last_slice) + 1
    max_start_ns = F.max("start_ns")
    per_slice = sliced.groupBy("slice").agg(max_start_ns.alias("start_ns"))
    per_slice = per_slice.withColumn("shelf", expr(f"slice div {bucket_size}"))
    bucket_seeds = (
        per_slice.groupBy("shelf")
        .agg(max_start_ns.alias("start_ns"))
        .selectExpr(
            "-1 AS slice",
            "start_ns",
            f"explode(sequence(shelf + 1, {bucket_size})) AS shelf",
        )
    )
    preceding_slices = (
        Window.partitionBy("shelf").orderBy("slice").rowsBetween(*PRECEDING_FRAME)
    )
    slice_seeds = (
        per_slice.unionByName(bucket_seeds)
        .select("slice", max_start_ns.over(preceding_slices).alias("before_slice_ns"))
        .filter("slice >= 0")
    )
    preceding_rows = (
        Window.partitionBy("slice").orderBy("seq").rowsBetween(*PRECEDING_FRAME)
    )
    return (
        sliced.join(broadcast(slice_seeds), "slice", "left")
        .repartition(get_task_count(spans.sparkSession, last_slice + 1), "slice")
        .withColumn(
            "stream_ms",
            ns_to_ms(greatest("before_slice_ns", max_start_ns.over(preceding_rows))),
        )
        .drop("slice", "before_slice_ns")
    )


def assign_event_times(
    records: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Assign an event time and window to every span-log record, including empty ones.

    A record with no start time falls back to the stream clock (``previous_ms``), then to its
    append time. ``time_source`` records which was used. Fallback values never advance the clock.
    """
    starts = records.select(
        "seq", "append_time", join_ns("start_time").alias("start_ns")
    )
    has_start = col("start_ns").isNotNull()
    has_clock = col("stream_ms") >= 0
    event_ms = (
        when(has_start, ns_to_ms("start_ns"))
        .when(has_clock, col("stream_ms"))
        .otherwise(unix_millis("append_time"))
    )
    time_source = when(has_start, "span").when(has_clock, "previous").otherwise("clock")
    return with_stream_clock(starts).select(
        "seq",
        col("stream_ms").alias("previous_ms"),
        event_ms.alias("event_ms"),
        time_source.alias("time_source"),
        floor_to(event_ms, windowing.size_ms).alias("window_ms"),
    )
