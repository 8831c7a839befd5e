"""Data loss and count errors in trace reconstruction, and the effect of other window settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    first,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    unix_millis,
)

from spanloom.functions.records import union_all
from spanloom.functions.shapes import SHAPE_FIELDS, shape_id
from spanloom.functions.time import SECOND_MS, floor_to, ns_to_ms
from spanloom.operators import event_time, lateness
from spanloom.operators.history import build_fragment_history, slice_keys
from spanloom.operators.skew import lookup_join
from spanloom.operators.traces import (
    FRAGMENT_KEYS,
    SHAPE_GROUP_KEYS,
    fragment_shapes,
    reconstruct,
)
from spanloom.settings import Windowing
from spanloom.sources.sizes import materialize_if_large


def compute_funnel(spans: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Count the rows remaining after each reconstruction stage, per window."""
    flagged_spans = lateness.mark_late(spans, windowing)
    arrival_counts = flagged_spans.groupBy("window_ms").agg(
        count("*").alias("received"), count_if("is_late").alias("late")
    )
    stage_counts = (
        fragment_shapes(flagged_spans.filter("NOT is_late"))
        .groupBy(*SHAPE_GROUP_KEYS, size("spans").alias("span_count"))
        .agg(count("*").alias("fragments"))
        .groupBy("window_ms")
        .agg(
            expr("sum(fragments * span_count) AS merged_spans"),
            F.sum("fragments").alias("fragments"),
            count("*").alias("reduced_traces"),
            F.sum("span_count").alias("published_spans"),
        )
    )
    return arrival_counts.join(stage_counts, "window_ms", "left").fillna(0)


def sweep_window_settings(
    spans: DataFrame,
    window_sizes_s: Sequence[int] = (4, 10, 60),
    grace_periods_s: Sequence[int] = (0, 2, 10, 60),
) -> DataFrame:
    """Count the spans dropped and traces split or lost for each window size and grace period.

    Stream time is independent of these settings, so all combinations are evaluated in one pass.
    """
    window_size_col = explode(lit(list(window_sizes_s))).alias("window_s")
    windowed = (
        event_time.with_stream_clock(spans.select("seq", "trace_id", "start_ns"))
        .select("*", window_size_col)
        .withColumn(
            "window_ms", floor_to(ns_to_ms("start_ns"), col("window_s") * SECOND_MS)
        )
        .withColumn(
            "past_end_ms", expr(f"stream_ms - window_ms - window_s * {SECOND_MS}")
        )
    )

    def build_grace_exprs(template: str) -> list:
        return [expr(template.format(grace=grace)) for grace in grace_periods_s]

    per_fragment = windowed.groupBy("window_s", *FRAGMENT_KEYS).agg(
        count("*").alias("spans"),
        *build_grace_exprs("count_if(past_end_ms >= {grace} * 1000) AS late_{grace}"),
    )
    per_trace = per_fragment.groupBy("window_s", "trace_id").agg(
        *build_grace_exprs("sum(late_{grace}) AS dropped_{grace}"),
        *build_grace_exprs("count_if(late_{grace} < spans) AS kept_{grace}"),
    )
    metrics = build_grace_exprs("""struct(
            {grace} AS grace_s,
            coalesce(sum(dropped_{grace}), 0) AS late_spans,
            coalesce(sum(kept_{grace}), 0) AS fragments,
            count_if(kept_{grace} > 1) AS split_traces,
            count_if(kept_{grace} = 0) AS lost_traces
        )""")
    all_window_sizes = spans.sparkSession.range(1, numPartitions=1).select(
        window_size_col
    )
    return (
        union_all([per_trace, all_window_sizes])
        .groupBy("window_s")
        .agg(array(*metrics).alias("outcomes"))
        .select("window_s", inline("outcomes"))
    )


def compute_count_inflation(
    spans: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Compare the streaming job's published trace count with the true one, per window and shape."""
    updates = build_fragment_history(lateness.accepted_spans(spans, windowing))
    shape_history = (
        updates.filter("is_update")
        .groupBy(*slice_keys(updates), "shape_id", "span_count")
        .agg(F.min("seq").alias("first_seq"), count("*").alias("updates"))
    )
    # Each fragment now has one row per (slice, shape) in its history, with only a few slices.
    latest_first = Window.partitionBy(*FRAGMENT_KEYS).orderBy(desc("first_seq"))
    return (
        shape_history.withColumn("is_final", row_number().over(latest_first) == 1)
        .groupBy(*SHAPE_GROUP_KEYS, "span_count")
        .agg(
            F.min("first_seq").alias("first_seq"),
            min_by("trace_id", "first_seq").alias("trace_id"),
            F.sum("updates").alias("published_count"),
            count_if("is_final").alias("true_count"),
        )
        .select(
            "first_seq",
            "window_ms",
            "trace_id",
            "span_count",
            "published_count",
            "true_count",
        )
    )


def map_fragments_to_reduced_traces(
    spans: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Map each fragment to the ID and trace count of the reduced trace that represents it.

    Reduction keeps one trace ID per window and shape. Use this mapping to look up the others.
    """
    fragments = fragment_shapes(lateness.accepted_spans(spans, windowing))
    members = materialize_if_large(fragments.select(*FRAGMENT_KEYS, "shape_id", "seq"))
    reduced = members.groupBy(*SHAPE_GROUP_KEYS).agg(
        min_by("trace_id", "seq").alias("representative_id"),
        count("*").alias("trace_count"),
    )
    return lookup_join(members, reduced, SHAPE_GROUP_KEYS).select(
        "window_ms", "trace_id", "representative_id", "trace_count"
    )


def compare_request_counts(
    spans: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Compare each operation's true request count with the count implied by reduced traces.

    A reduced trace retains only its last fragment's request counts, so consumers have to multiply
    them by the trace count. ``miscounted_requests`` is the sum of the absolute errors.
    """
    accepted = lateness.accepted_spans(spans, windowing)
    return (
        reconstruct(accepted, fields=(*SHAPE_FIELDS, "request_count"))
        .withColumn("shape_id", shape_id("spans"))
        .select(*SHAPE_GROUP_KEYS, "seq", inline("spans"))
        .groupBy(*SHAPE_GROUP_KEYS, "app_name", "operation_name")
        .agg(
            F.sum("request_count").alias("requests"),
            (count("*") * max_by("request_count", "seq")).alias("implied"),
        )
        .groupBy("app_name", "operation_name")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("implied").alias("implied_requests"),
            expr("sum(abs(implied - requests)) AS miscounted_requests"),
        )
    )


def find_misattributed_calls(
    spans: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Count the spans attributed to the wrong host or app when merged by operation name."""
    call_locations = (
        event_time.with_window(spans, windowing)
        .groupBy(*FRAGMENT_KEYS, "operation_name", "hostname", "app_name")
        .agg(F.min("seq").alias("first_seq"), count("*").alias("spans"))
    )
    by_arrival = Window.partitionBy(*FRAGMENT_KEYS, "operation_name").orderBy(
        "first_seq"
    )
    return (
        call_locations.select(
            "operation_name",
            first("hostname").over(by_arrival).alias("credited_host"),
            first("app_name").over(by_arrival).alias("credited_app"),
            col("hostname").alias("actual_host"),
            col("app_name").alias("actual_app"),
            "trace_id",
            "spans",
        )
        .filter("actual_host != credited_host OR actual_app != credited_app")
        .groupBy(
            "operation_name",
            "credited_host",
            "credited_app",
            "actual_host",
            "actual_app",
        )
        .agg(F.sum("spans").alias("spans"), count_distinct("trace_id").alias("traces"))
    )


def count_late_spans_by_closing_host(
    spans: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Count late spans, grouped by the host whose span closed their window.

    A positive ``max_lead_ms`` indicates clock skew: the host's clock was ahead of the broker's.
    """
    closing_spans = materialize_if_large(lateness.find_window_closers(spans, windowing))
    joined = lookup_join(
        event_time.with_window(spans, windowing), closing_spans, ["window_ms"]
    )
    span_hosts = spans.select(
        col("seq").alias("closer_seq"),
        "hostname",
        (ns_to_ms("start_ns") - unix_millis("append_time")).alias("lead_ms"),
    )
    closing_hosts = materialize_if_large(
        lookup_join(span_hosts, closing_spans, ["closer_seq"], spread_by=["closer_seq"])
    )
    late_spans = joined.filter("closer_seq < seq").select("seq", *FRAGMENT_KEYS)
    return (
        lookup_join(late_spans, closing_hosts, ["window_ms"])
        .groupBy("hostname")
        .agg(
            count_distinct("window_ms").alias("windows"),
            count("*").alias("late_spans"),
            count_distinct("trace_id").alias("traces"),
            F.max("lead_ms").alias("max_lead_ms"),
        )
    )
