"""Analysis of trace shapes (call patterns within a window), including late spans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
)

from spanloom.functions.records import group_for_collect
from spanloom.functions.shapes import SHAPE_FIELDS, shape_id, format_shape
from spanloom.functions.time import MINUTE_MS, floor_to
from spanloom.operators.event_time import with_window
from spanloom.operators.traces import FRAGMENT_KEYS, fragment_shapes
from spanloom.settings import Windowing
from spanloom.sources.sizes import materialize_if_large


def build_shape_catalog(
    spans: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """List each distinct shape with its first trace, frequency and time range."""
    example = struct("trace_id", "spans")
    per_window = (
        fragment_shapes(with_window(spans, windowing))
        .groupBy("shape_id", "window_ms")
        .agg(
            F.min("first_seq").alias("first_seq"),
            min_by(example, "first_seq").alias("example"),
            count("*").alias("fragments"),
        )
    )
    return (
        per_window.groupBy("shape_id")
        .agg(
            F.min("first_seq").alias("first_seq"),
            min_by("example", "first_seq").alias("example"),
            F.sum("fragments").alias("fragments"),
            count("*").alias("windows"),
            F.min("window_ms").alias("first_window_ms"),
            F.max("window_ms").alias("last_window_ms"),
        )
        .select(
            "first_seq",
            "example.trace_id",
            format_shape("example.spans").alias("shape"),
            size("example.spans").alias("span_count"),
            "fragments",
            "windows",
            "first_window_ms",
            "last_window_ms",
        )
    )


def rank_shapes_per_minute(
    spans: DataFrame, top_n: int = 10, windowing: Windowing = Windowing()
) -> DataFrame:
    """Return each minute's ``top_n`` most frequent shapes with their share of its fragments."""
    shape_counts = materialize_if_large(
        fragment_shapes(with_window(spans, windowing))
        .groupBy(
            floor_to("window_ms", MINUTE_MS).alias("minute_ms"),
            "shape_id",
            size("spans").alias("span_count"),
        )
        .agg(
            F.min("first_seq").alias("first_seq"),
            min_by("trace_id", "first_seq").alias("trace_id"),
            count("*").alias("fragments"),
        )
    )
    # When a window computes only a rank with a limit, Spark keeps each task's top N rows before
    # the shuffle. Join the totals afterwards to preserve this optimization.
    by_frequency = Window.partitionBy("minute_ms").orderBy(
        desc("fragments"), "first_seq"
    )
    ranked = shape_counts.withColumn("place", row_number().over(by_frequency))
    totals = shape_counts.groupBy("minute_ms").agg(F.sum("fragments").alias("total"))
    return (
        ranked.filter(col("place") <= top_n)
        .join(totals, "minute_ms")
        .selectExpr(
            "minute_ms",
            "place",
            "first_seq",
            "trace_id",
            "span_count",
            "fragments",
            "fragments / total AS share",
        )
    )


def reduce_by_call_set(
    spans: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Merge each window's fragments that have the same call set, ignoring arrival order.

    Returns one row per group and call. Unlike the standard reduction, this keeps calls on different
    hosts separate and sums the true request counts.
    """
    agg_exprs = [
        F.sum("requests").alias("requests"),
        F.min("start_ns").alias("start_ns"),
        F.max("end_ms").alias("end_ms"),
    ]
    call = struct(*SHAPE_FIELDS, "requests", "start_ns", "end_ms")
    calls = (
        with_window(spans, windowing)
        .withColumnRenamed("request_count", "requests")
        .groupBy(*FRAGMENT_KEYS, *SHAPE_FIELDS)
        .agg(*agg_exprs)
    )
    return (
        group_for_collect(calls, *FRAGMENT_KEYS)
        .agg(sort_array(collect_list(call)).alias("calls"))
        .withColumn("call_set", shape_id("calls"))
        .select(*FRAGMENT_KEYS, "call_set", inline("calls"))
        # Each call occurs once in every fragment of a group, so its aggregates cover the group.
        .groupBy("window_ms", "call_set", *SHAPE_FIELDS)
        .agg(
            F.min("trace_id").alias("trace_id"),
            count("*").alias("trace_count"),
            *agg_exprs
        )
        .select(
            "window_ms",
            "trace_id",
            *SHAPE_FIELDS,
            "trace_count",
            "requests",
            "start_ns",
            "end_ms"
        )
    )
