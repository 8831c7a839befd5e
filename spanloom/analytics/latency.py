"""Operation latency metrics. Only spans with valid timestamps are counted, once per delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, struct

from spanloom.functions.time import HOUR_MS, period_start_ms
from spanloom.operators.event_time import filter_valid_times
from spanloom.operators.quantiles import MEDIAN, exact_percentiles, histogram

OPERATION_KEYS = ("app_name", "operation_name")


def compute_latency_percentiles(spans: DataFrame) -> DataFrame:
    """Compute median and tail latency per operation.

    Durations are whole milliseconds with low cardinality, so a histogram gives exact results and
    is as cheap to merge as a sketch.
    """
    durations = histogram(filter_valid_times(spans), OPERATION_KEYS, "duration_ms")
    return exact_percentiles(
        durations,
        OPERATION_KEYS,
        "duration_ms",
        max_ms=100,
        p50_ms=MEDIAN,
        p95_ms=95,
        p99_ms=99,
    ).withColumnRenamed("weight", "spans")


def detect_regressions(
    spans: DataFrame, min_spans: int = 5, min_ratio: float = 2, min_increase_ms: int = 2
) -> DataFrame:
    """Compare each operation's hourly median latency with the previous hour's.

    Both hours must have at least ``min_spans`` spans. ``regressed`` is true if the median is at
    least ``min_ratio`` times the previous median and at least ``min_increase_ms`` above it.
    """
    keys = [*OPERATION_KEYS, "hour_ms"]
    hourly = filter_valid_times(spans).withColumn(
        "hour_ms", period_start_ms("start_ns", HOUR_MS)
    )
    medians = exact_percentiles(
        histogram(hourly, keys, "duration_ms"), keys, "duration_ms", median_ms=MEDIAN
    ).filter(col("weight") >= min_spans)

    hourly_stats = struct("hour_ms", "weight", "median_ms")
    prev_stats = lag(hourly_stats).over(
        Window.partitionBy(*OPERATION_KEYS).orderBy("hour_ms")
    )
    current_ms = col("median_ms")
    prev_ms = col("before.median_ms")
    regressed = (current_ms >= prev_ms * min_ratio) & (
        current_ms >= prev_ms + min_increase_ms
    )
    return (
        medians.withColumn("before", prev_stats)
        .filter(col("before.hour_ms") == col("hour_ms") - HOUR_MS)
        .select(
            *keys,
            col("weight").alias("spans"),
            current_ms,
            col("before.weight").alias("previous_spans"),
            prev_ms.alias("previous_median_ms"),
            regressed.alias("regressed"),
        )
    )
