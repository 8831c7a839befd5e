"""Utilities for half-open spans of text positions: merging spans and extracting the gaps."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from spanloom.llm.arrays import index_range


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans within each ``key``.

    Returns one row per ``key`` with its sorted ``spans``. A key identifies one text, so the size
    of each group is bounded by that text's length.
    """
    key_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("island", count_if("after_gap").over(key_window))
        .groupBy("key", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def between(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return the segments of a sequence before, between and after its merged ``spans``.

    ``slice_fn`` extracts a segment given its 1-based start position and its length.
    """

    def extract_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["end"], lit(0))
        end = coalesce(get(spans, index)["start"], length)
        return slice_fn(start + 1, end - start)

    return transform(index_range(size(spans) + 1), extract_gap)


def total_length(spans: Column | str) -> Column:
    """Return the number of positions covered by the merged ``spans``."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
