"""Exact quantiles computed without holding a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from spanloom.operators.running import (
    UNBOUNDED_FRAME,
    RunningAggregate,
    with_running_aggregates,
)
from spanloom.sources.sizes import materialize_if_large

MEDIAN = 50


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each ``value_col`` value per key, as ``weight``."""
    return materialize_if_large(
        df.groupBy(*keys, value_col).agg(count("*").alias("weight"))
    )


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    **percentiles: int
) -> DataFrame:
    """Compute total ``weight``, ``extra_aggs`` and ``percentiles`` per :func:`histogram` group.

    Uses the nearest-rank method: percentile p of n ascending values has rank ``ceil(n * p / 100)``.
    The median of an even number of values is therefore the lower middle value.
    """
    cumulative_df = with_running_aggregates(
        histogram_df,
        keys,
        value_col,
        reached=RunningAggregate("sum", "weight"),
        total=RunningAggregate("sum", "weight", UNBOUNDED_FRAME),
    )
    rank_condition = "weight > 0 AND reached * 100 >= total * {}"
    percentile_aggs = [
        F.min(when(expr(rank_condition.format(percentile)), col(value_col))).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), *extra_aggs, *percentile_aggs
    )
