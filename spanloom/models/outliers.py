"""Per-operation latency baselines and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spanloom.analytics.latency import OPERATION_KEYS
from spanloom.operators.event_time import filter_valid_times
from spanloom.operators.quantiles import MEDIAN, exact_percentiles, histogram
from spanloom.operators.skew import lookup_join
from spanloom.sources.sinks import write_table
from spanloom.sources.sizes import materialize_if_large

BASELINES = "latency_baselines"


def fit_baselines(spans: DataFrame, min_spans: int = 10) -> DataFrame:
    """Compute each operation's median duration and median absolute deviation (at least 1 ms)."""
    durations = histogram(filter_valid_times(spans), OPERATION_KEYS, "duration_ms")
    medians = exact_percentiles(
        durations, OPERATION_KEYS, "duration_ms", median_ms=MEDIAN
    )
    baselines = materialize_if_large(
        medians.filter(col("weight") >= min_spans).drop("weight")
    )

    keys = [*OPERATION_KEYS, "median_ms"]
    deviations = materialize_if_large(
        lookup_join(durations, baselines, OPERATION_KEYS, spread_by=["duration_ms"])
        .groupBy(*keys, expr("abs(duration_ms - median_ms) AS distance_ms"))
        .agg(F.sum("weight").alias("weight"))
    )
    median_deviations = exact_percentiles(
        deviations, keys, "distance_ms", spread_ms=MEDIAN
    )
    return median_deviations.selectExpr(*keys, "greatest(spread_ms, 1) AS spread_ms")


def find_outliers(
    spans: DataFrame, baselines: DataFrame, min_score: float = 10
) -> DataFrame:
    """Return spans more than ``min_score`` median absolute deviations above the baseline median."""
    return (
        lookup_join(filter_valid_times(spans), baselines, OPERATION_KEYS)
        .selectExpr(
            "seq",
            "trace_id",
            *OPERATION_KEYS,
            "duration_ms",
            "median_ms",
            "spread_ms",
            "(duration_ms - median_ms) / spread_ms AS score",
        )
        .filter(col("score") > min_score)
    )


def fit_and_flag(spans: DataFrame, output: str) -> DataFrame:
    """Fit on ``spans``, write ``latency_baselines``, and return the outlier spans."""
    return find_outliers(
        spans, write_table(fit_baselines(spans), f"{output}/{BASELINES}")
    )
