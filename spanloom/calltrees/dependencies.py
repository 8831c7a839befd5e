"""Dependency graphs of apps, classes and operations, aggregated across all traces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    regexp_extract,
    unix_millis,
)

from spanloom.calltrees.spans import TIME_COLUMNS, get_child_spans, prepare_tree_spans
from spanloom.functions.time import utc_date
from spanloom.operators.graphs import page_rank, shortest_path_lengths
from spanloom.sources.scratch import materialize
from spanloom.sources.sinks import replace_partitions

APP_LINKS = "app_links"


def _calls_between(spans: DataFrame, column: str) -> DataFrame:
    """Return calls between different, non-empty ``column`` values, as ``source`` and ``target``."""
    return (
        get_child_spans(spans, column)
        .withColumns({"source": col(f"parent.{column}"), "target": col(column)})
        .filter("source != '' AND target != '' AND source != target")
    )


def _traffic_aggregates() -> list[Column]:
    return [
        count("*").alias("calls"),
        count_if("failed").alias("failed_calls"),
        count_distinct("trace_id").alias("traces"),
    ]


def aggregate_app_links(raw_spans: DataFrame) -> DataFrame:
    """Count calls, failures and traces per app pair and UTC arrival date of the callee span."""
    return (
        _calls_between(
            prepare_tree_spans(raw_spans, "app_name", "append_time", "failed"),
            "app_name",
        )
        .groupBy(
            utc_date(unix_millis("append_time")).alias("link_date"),
            col("source").alias("caller_app"),
            col("target").alias("callee_app"),
        )
        .agg(*_traffic_aggregates())
    )


def write_app_links(raw_spans: DataFrame, output: str) -> DataFrame:
    """Write :func:`aggregate_app_links` to ``app_links``, overwriting affected date partitions."""
    return replace_partitions(
        aggregate_app_links(raw_spans), f"{output}/{APP_LINKS}", ["link_date"]
    )


def aggregate_class_links(raw_spans: DataFrame) -> DataFrame:
    """Aggregate calls, failures, traces and duration between classes, within and across apps.

    The class is the operation name up to the last dot. Negative durations count as 0.
    """
    spans = prepare_tree_spans(
        raw_spans, "app_name", "operation_name", "failed", *TIME_COLUMNS
    )
    with_class = spans.withColumn(
        "class", regexp_extract("operation_name", r"(?s)^(.*)\.", 1)
    )
    return (
        get_child_spans(with_class.filter("class != ''"), "app_name", "class")
        .filter("class != parent.class OR app_name != parent.app_name")
        .groupBy(
            col("parent.app_name").alias("caller_app"),
            col("parent.class").alias("caller_class"),
            col("app_name").alias("callee_app"),
            col("class").alias("callee_class"),
        )
        .agg(
            *_traffic_aggregates(),
            expr("sum(greatest(end_ns - start_ns, 0)) AS total_ns"),
        )
    )


def build_operation_graph(raw_spans: DataFrame) -> DataFrame:
    """Build caller-to-callee edges between distinct operations, weighted by call count."""
    calls = _calls_between(
        prepare_tree_spans(raw_spans, "operation_name"), "operation_name"
    )
    return calls.groupBy("source", "target").agg(count("*").alias("weight"))


def find_transitive_dependents(raw_spans: DataFrame) -> DataFrame:
    """Return each operation's direct and transitive callers with their minimum hop counts."""
    return shortest_path_lengths(build_operation_graph(raw_spans)).selectExpr(
        "target AS operation_name", "source AS dependent_operation", "hops"
    )


def compute_centrality(raw_spans: DataFrame, *, damping: float = 0.85) -> DataFrame:
    """Compute each operation's inbound and outbound call counts and PageRank in the call graph."""
    edges = materialize(build_operation_graph(raw_spans))
    traffic = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, taken, made)"
        )
        .groupBy("node")
        .agg(F.sum("taken").alias("calls_in"), F.sum("made").alias("calls_out"))
    )
    ranked = traffic.join(page_rank(edges, damping=damping), "node")
    return ranked.withColumnRenamed("node", "operation_name")
