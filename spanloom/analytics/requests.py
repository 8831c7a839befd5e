"""Request-level analytics over complete traces, across windows and including late spans."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    min_by,
    nullif,
    pmod,
    row_number,
    struct,
    translate,
    when,
    xxhash64,
)

from spanloom.functions.time import extent_ns
from spanloom.operators.event_time import filter_valid_times, with_window
from spanloom.operators.repeats import SPAN_KEYS, deduplicate_deliveries
from spanloom.operators.skew import lookup_join
from spanloom.settings import Windowing
from spanloom.sources.layouts import span_records
from spanloom.sources.sinks import write_table
from spanloom.sources.sizes import materialize_if_large

SAMPLED_TRACES = "sampled_traces"
SAMPLED_SPANS = "sampled_spans"


def stitch_traces(spans: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Deduplicate redelivered spans and aggregate to one row per trace."""
    distinct_cols = {
        "operations": "operation_name",
        "hosts": "hostname",
        "apps": "app_name",
        "windows": "window_ms",
    }
    # Pre-aggregate repeated calls before the distinct counts expand the rows.
    calls = materialize_if_large(
        with_window(
            deduplicate_deliveries(spans.drop("append_time", "duration_ms")), windowing
        )
        .groupBy("trace_id", *distinct_cols.values())
        .agg(
            F.min(struct("start_ns", "seq")).alias("first"),
            F.max("end_ms").alias("end_ms"),
            count("*").alias("spans"),
            F.sum("request_count").alias("requests"),
        )
    )
    totals = calls.groupBy("trace_id").agg(
        F.min(struct("first.*", "operation_name", "app_name")).alias("entry"),
        F.max("end_ms").alias("end_ms"),
        F.sum("spans").alias("spans"),
        F.sum("requests").alias("requests"),
    )
    distinct_counts = calls.groupBy("trace_id").agg(
        *(count_distinct(column).alias(name) for name, column in distinct_cols.items())
    )
    return totals.join(distinct_counts, "trace_id").select(
        "trace_id",
        "entry.start_ns",
        "end_ms",
        extent_ns("entry.start_ns", "end_ms").alias("duration_ns"),
        "spans",
        "requests",
        *distinct_cols,
        col("entry.operation_name").alias("entry_operation"),
        col("entry.app_name").alias("entry_app"),
    )


def find_slowest_per_entry_operation(spans: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` slowest traces per entry operation (a trace's earliest operation)."""
    traces = (
        filter_valid_times(spans)
        .groupBy("trace_id")
        .agg(
            F.min(struct("start_ns", "seq", "operation_name")).alias("entry"),
            F.max("end_ms").alias("end_ms"),
            count_distinct("span_id").alias("spans"),
        )
        .select(
            col("entry.operation_name").alias("entry_operation"),
            "trace_id",
            "entry.start_ns",
            extent_ns("entry.start_ns", "end_ms").alias("duration_ns"),
            "spans",
        )
    )
    longest_first = Window.partitionBy("entry_operation").orderBy(
        desc("duration_ns"), "trace_id"
    )
    return traces.select(
        "entry_operation",
        row_number().over(longest_first).alias("place"),
        *traces.columns[1:],
    ).filter(col("place") <= top_n)


def _contains_ignoring_ascii_case(column: str, text: str) -> Column:
    to_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    lowercased = translate(column, string.ascii_uppercase, string.ascii_lowercase)
    return lowercased.contains(text.translate(to_lower))


def search(
    spans: DataFrame, text: str, min_duration_ms: int = 0, min_apps: int = 0
) -> DataFrame:
    """Return all spans of traces that have a matching span and at least ``min_apps`` named apps.

    A span matches (``hit``) if it lasts at least ``min_duration_ms`` and its operation name
    contains ``text``, ignoring ASCII case.
    """
    is_hit = (col("duration_ms") >= min_duration_ms) & _contains_ignoring_ascii_case(
        "operation_name", text
    )
    matching_traces = (
        spans.groupBy("trace_id")
        .agg(
            F.min("start_ns").alias("trace_start_ns"),
            bool_or(is_hit).alias("has_hit"),
            count_distinct(nullif("app_name", lit(""))).alias("apps"),
        )
        .filter(col("has_hit") & (col("apps") >= min_apps))
        .select("trace_id", "trace_start_ns")
    )
    return lookup_join(
        spans, materialize_if_large(matching_traces), ["trace_id"]
    ).select(
        "seq",
        *SPAN_KEYS,
        "operation_name",
        "app_name",
        "duration_ms",
        expr("start_ns - trace_start_ns AS offset_ns"),
        is_hit.alias("hit"),
    )


def find_repeated_calls(spans: DataFrame, min_calls: int = 10) -> DataFrame:
    """Find operations called at least ``min_calls`` times within a single trace."""
    is_looping = col("calls") >= min_calls
    worst_trace_id = min_by(
        "trace_id", when(is_looping, struct(-col("calls"), "trace_id"))
    )
    return (
        spans.groupBy("app_name", "operation_name", "trace_id")
        .agg(count_distinct("span_id").alias("calls"))
        .groupBy("app_name", "operation_name")
        .agg(
            count("*").alias("traces"),
            count_if(is_looping).alias("looping_traces"),
            F.sum(when(is_looping, col("calls"))).alias("looped_calls"),
            F.max("calls").alias("max_calls"),
            worst_trace_id.alias("worst_trace_id"),
        )
        .filter("looping_traces > 0")
    )


def sample_traces(
    spans: DataFrame, one_in: int = 10, slow_ms: int = 1_000
) -> DataFrame:
    """Select all slow traces and ``1 / one_in`` of the rest, each with its sampling ``weight``.

    Sampling hashes the trace ID, so it is deterministic across runs and data stores.
    """
    is_sampled = pmod(xxhash64("trace_id"), lit(one_in)) == 0
    return (
        spans.groupBy("trace_id")
        .agg((F.max("duration_ms") >= slow_ms).alias("slow"), count("*").alias("spans"))
        .filter(col("slow") | is_sampled)
        .selectExpr("trace_id", "slow", f"if(slow, 1, {one_in}) AS weight", "spans")
    )


def write_trace_sample(
    spans: DataFrame, output_dir: str, one_in: int = 10, slow_ms: int = 1_000
) -> DataFrame:
    """Write :func:`sample_traces` to ``sampled_traces`` and their spans to ``sampled_spans``."""
    sampled = write_table(
        sample_traces(spans, one_in, slow_ms), f"{output_dir}/{SAMPLED_TRACES}"
    )
    weighted_spans = lookup_join(
        spans, sampled.select("trace_id", "weight"), ["trace_id"]
    )
    write_table(span_records(weighted_spans, "weight"), f"{output_dir}/{SAMPLED_SPANS}")
    return sampled
