"""Reconstruction and reduction of traces, as three chained aggregations.

* A **merged call** aggregates all spans of one operation within one fragment.
* A **fragment** is the part of a trace that starts within one window. Its **shape** lists the
  (operation, host, app) of its merged calls in order of first arrival.
* A **reduced trace** aggregates all fragments of one window that have the same shape.

Each step is associative, so Spark partially aggregates hot traces and hot shapes before the
shuffle, and a stored result can be merged with newer input by rerunning the same step. The only
arrays are span lists, which scale with a fragment's distinct operations rather than its span count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from spanloom.functions.records import group_for_collect
from spanloom.functions.shapes import SHAPE_FIELDS, shape_id
from spanloom.functions.time import extent_ns

# The ids come first: Spark sorts by a prefix of the first key, and window_ms would mostly tie.
FRAGMENT_KEYS = ("trace_id", "window_ms")
SHAPE_GROUP_KEYS = ("shape_id", "window_ms")
CALL_FIELDS = (
    *SHAPE_FIELDS,
    "span_id",
    "start_ns",
    "end_ms",
    "duration_ms",
    "request_count",
    "received",
)

# DDL schema for fragments in incrementally merged tables.
ARRIVAL_TYPE = "struct<seq: bigint, span_index: int>"
CALL_LIST_TYPE = f"""array<struct<
    first_seq: {ARRIVAL_TYPE}, operation_name: string, hostname: string, app_name: string,
    span_id: string, start_ns: bigint, end_ms: bigint, duration_ms: bigint,
    request_count: bigint, received: bigint
>>"""
FRAGMENT_COLUMNS = f"""
    window_ms bigint, trace_id string, seq {ARRIVAL_TYPE}, append_time timestamp,
    start_ns bigint, end_ms bigint, duration_ns bigint, received bigint, spans {CALL_LIST_TYPE}
"""


def spans_to_calls(spans: DataFrame, *extra_keys: str) -> DataFrame:
    """Convert each windowed span to a single-span merged call.

    ``received`` counts a merged call's spans, the first at ``first_seq`` and the last at ``seq``.
    """
    return spans.withColumns(
        {
            "first_seq": col("seq"),
            "request_count": col("request_count").cast("long"),
            "received": lit(1).cast("long"),
        }
    ).select(
        *extra_keys, *FRAGMENT_KEYS, "first_seq", "seq", "append_time", *CALL_FIELDS
    )


def merge_calls(calls: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge calls by fragment and operation, regardless of host and app.

    The id, duration, host and app come from the first arrival; the time bounds cover all calls.
    Each additional span adds 1 to the first span's request count, regardless of its own count.
    ``extra_keys`` are additional grouping columns.
    """
    keys = (*FRAGMENT_KEYS, *extra_keys, "operation_name")
    merged = calls.groupBy(*keys).agg(
        F.min("first_seq").alias("first_seq"),
        F.max("seq").alias("seq"),
        F.max("append_time").alias("append_time"),
        F.min("start_ns").alias("start_ns"),
        F.max("end_ms").alias("end_ms"),
        F.sum("received").alias("received"),
        expr("min_by(struct(hostname, app_name), first_seq) AS place"),
        expr(
            "min_by(struct(span_id, duration_ms, request_count - received AS surplus), first_seq)"
            " AS first"
        ),
    )
    return merged.selectExpr(
        *keys,
        "first_seq",
        "seq",
        "append_time",
        "place.*",
        "first.span_id",
        "start_ns",
        "end_ms",
        "first.duration_ms",
        "first.surplus + received AS request_count",
        "received",
    )


def assemble_fragments(
    calls: DataFrame, *extra_keys: str, fields: Sequence[str] = CALL_FIELDS
) -> DataFrame:
    """Build one row per fragment, with its time bounds and its calls (``spans``) in arrival order.

    Spark cannot prune fields inside a collected array, so callers specify the ``fields`` they need.
    """
    return (
        group_for_collect(calls, *FRAGMENT_KEYS, *extra_keys)
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.max("seq").alias("seq"),
            F.max("append_time").alias("append_time"),
            F.min("start_ns").alias("start_ns"),
            F.max("end_ms").alias("end_ms"),
            F.sum("received").alias("received"),
            sort_array(collect_list(struct("first_seq", *fields))).alias("spans"),
        )
        .withColumn("duration_ns", extent_ns("start_ns", "end_ms"))
    )


def spans_to_fragments(spans: DataFrame) -> DataFrame:
    """Convert each windowed span to a single-span fragment."""
    return spans_to_calls(spans).withColumns(
        {
            "spans": array(struct("first_seq", *CALL_FIELDS)),
            "duration_ns": extent_ns("start_ns", "end_ms"),
        }
    )


def explode_calls(fragments: DataFrame) -> DataFrame:
    """Explode fragments back into merged calls, so that new calls can be merged in."""
    return fragments.select(*FRAGMENT_KEYS, "seq", "append_time", inline("spans"))


def reconstruct(
    spans: DataFrame, *extra_keys: str, fields: Sequence[str] = CALL_FIELDS
) -> DataFrame:
    """Reconstruct fragments from windowed spans."""
    calls = merge_calls(spans_to_calls(spans, *extra_keys), *extra_keys)
    return assemble_fragments(calls, *extra_keys, fields=fields)


def fragment_shapes(spans: DataFrame) -> DataFrame:
    """Reconstruct fragments from windowed spans using only the shape fields, and add ``shape_id``."""
    return reconstruct(spans, fields=SHAPE_FIELDS).withColumn(
        "shape_id", shape_id("spans")
    )


def fragments_to_traces(fragments: DataFrame) -> DataFrame:
    """Convert each fragment to a single-fragment reduced trace, ordered by its last span's arrival."""
    return fragments.withColumns(
        {
            "shape_id": shape_id("spans"),
            "first_seq": col("seq"),
            "trace_count": lit(1).cast("long"),
            "span_trace_id": col("trace_id"),
        }
    ).drop("received")


def merge_traces(traces: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge traces by window and shape into one representative trace with a total count.

    The id and duration come from the first trace, and the spans from the last (``span_trace_id``).
    The time bounds cover all traces. Request counts are not summed across traces.
    """
    return (
        traces.groupBy(*SHAPE_GROUP_KEYS, *extra_keys)
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.max("seq").alias("seq"),
            F.max("append_time").alias("append_time"),
            F.min("start_ns").alias("start_ns"),
            F.max("end_ms").alias("end_ms"),
            F.sum("trace_count").alias("trace_count"),
            expr("min_by(struct(trace_id, duration_ns), first_seq) AS first"),
            expr("max_by(struct(span_trace_id, spans), seq) AS last"),
        )
        .select("*", "first.*", "last.*")
        .drop("first", "last")
    )


def reduce_traces(
    spans: DataFrame, *extra_keys: str, fields: Sequence[str] = CALL_FIELDS
) -> DataFrame:
    """Aggregate windowed spans into reduced traces, counting each fragment once."""
    return merge_traces(
        fragments_to_traces(reconstruct(spans, *extra_keys, fields=fields)), *extra_keys
    )
