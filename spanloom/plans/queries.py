"""Queries that run the batch jobs with default settings on the tables in a data directory.

Each query runs its job end to end in a temporary directory and returns the output as flat rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    map_entries,
    size,
    sort_array,
    transform,
)

from spanloom.functions.attributes import APP, attribute
from spanloom.functions.records import stable_sort
from spanloom.functions.text import hex_id, format_span, format_spans
from spanloom.functions.time import epoch_ns, join_ns
from spanloom.operators import changelog, event_time, lateness, report, traces
from spanloom.operators.history import build_fragment_history
from spanloom.plans import (
    archive,
    incremental,
    reconstruction,
    retention,
    viewer,
    views,
)
from spanloom.settings import LENIENT_KEYS, Windowing
from spanloom.sources.layouts import nested_trace_records
from spanloom.sources.logs import read_spans, read_table, table_path
from spanloom.sources.scratch import new_folder
from spanloom.sources.span_store import SpanStore

INCREMENTAL_LOADS = 3

_LATE_SPAN_COLUMNS = (
    "seq",
    "trace_id",
    "span_id",
    "hostname",
    "window_ms",
    "stream_ms",
    "overdue_ms",
)


def _run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    table: str,
    **options
) -> DataFrame:
    return job(spark, table_path(data_dir, table), new_folder(spark), **options)


def span_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span-log record's event time, window and stream time at arrival."""
    return event_time.assign_event_times(read_table(spark, data_dir, "span_log"))


def late_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans that arrived after their window closed, with their lateness."""
    late_df = _run_job(reconstruction.collect_late_spans, spark, data_dir, "span_log")
    return late_df.select(*_LATE_SPAN_COLUMNS)


def guarded_late_spans(
    spark: SparkSession, data_dir: str, *, max_lead_ms: int = 0
) -> DataFrame:
    """Return the spans that are still late when clock skew cannot close windows early."""
    windowing = Windowing(max_lead_ms=max_lead_ms)
    late_df = _run_job(
        reconstruction.collect_late_spans,
        spark,
        data_dir,
        "span_log",
        windowing=windowing,
    )
    return late_df.select(*_LATE_SPAN_COLUMNS)


def merge_repeated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and count spans by window, trace and operation, including late spans."""
    spans = event_time.with_window(read_spans(spark, data_dir))
    return traces.merge_calls(traces.spans_to_calls(spans)).selectExpr(
        "window_ms",
        "trace_id",
        "operation_name",
        "span_id",
        "start_ns",
        "end_ms",
        "duration_ms",
        "request_count",
        "hostname",
        "app_name",
        "first_seq",
        "seq AS last_seq",
    )


def assemble_window_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreduced traces in each window, with merged spans sorted by start time."""
    return _run_job(
        reconstruction.assemble_span_log, spark, data_dir, "span_log"
    ).select(
        views.record_window(),
        "trace_id",
        join_ns("start_time").alias("start_ns"),
        "end_ms",
        "duration_ns",
        "overall_request_count",
        "trace_count",
        size("span_list").alias("span_count"),
        views.span_list_text(views.TIMING_FIELDS).alias("spans"),
    )


def reconstruct_reduced_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a representative trace and a trace count for each window and call pattern."""
    reduced_df = _run_job(reconstruction.reduce_span_log, spark, data_dir, "span_log")
    return views.flat_traces(reduced_df, views.TIMING_FIELDS)


def batches_to_reduced_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three pipeline stages on the collector batches and return the reduced traces."""
    reduced_df = _run_job(reconstruction.backfill, spark, data_dir, "span_batches")
    return views.flat_traces(reduced_df, views.TIMING_FIELDS)


def trace_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the updated trace fragment after each accepted span."""
    history = build_fragment_history(
        lateness.accepted_spans(read_spans(spark, data_dir))
    )
    updates = changelog.expand_blocks(
        changelog.fragment_update_blocks(history),
        lambda call: format_span(call, *views.COUNT_FIELDS),
    )
    return updates.select(
        "seq",
        "window_ms",
        "trace_id",
        "start_ns",
        "end_ms",
        "duration_ns",
        size("spans").alias("span_count"),
        array_join("spans", ",").alias("spans"),
    )


def replay_reduced_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update that streaming reconstruction publishes for each accepted span."""
    updates = _run_job(reconstruction.replay_updates, spark, data_dir, "span_log")
    return views.flat_traces(updates, views.COUNT_FIELDS, "seq")


def trace_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnostic listing lines for every finalized reduced trace."""
    return _run_job(reconstruction.list_reduced_traces, spark, data_dir, "span_log")


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window, trace ID, span count and trace count of every published update."""
    records = nested_trace_records(read_table(spark, data_dir, "trace_log"))
    return report.summarize(records, "seq", views.record_window())


def flatten_trace_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all published traces into one row per span."""
    return report.flatten_spans(read_table(spark, data_dir, "trace_log"))


def archive_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the span log to an Avro archive and read it back."""
    archived_df = _run_job(archive.archive_span_log, spark, data_dir, "span_log")
    return views.flat_spans(archived_df, "seq", "event_date", "event_hour")


def unify_trace_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both trace logs to one Avro archive with the nested schema and read it back."""
    source_paths = [
        table_path(data_dir, table) for table in ("trace_log", "flat_trace_log")
    ]
    start_times = transform(
        "span_list",
        lambda span: span["start_time"].withField("span_id", span["span_id"]),
    )
    return archive.archive_trace_logs(spark, source_paths, new_folder(spark)).select(
        "layout",
        "seq",
        "trace_id",
        col("start_time.seconds").alias("start_seconds"),
        col("start_time.nano_adjust").alias("start_nano_adjust"),
        "end_ms",
        "duration_ns",
        "overall_request_count",
        "trace_count",
        format_spans(start_times, "span_id", "seconds", "nano_adjust").alias("spans"),
    )


def compact_trace_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact published traces to one representative, with counts, per hour and call pattern."""
    return _run_job(archive.compact_trace_log, spark, data_dir, "trace_log").select(
        "first_seq",
        "hour_ms",
        "trace_id",
        "duration_ns",
        views.span_list_text(["span_id"]).alias("span_ids"),
        "records",
        "trace_count",
        join_ns("start_time").alias("start_ns"),
        "end_ms",
    )


def upsert_trace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trace log incrementally and return the latest state of every reduced trace."""
    job = incremental.load_trace_updates
    return _run_job(job, spark, data_dir, "trace_log", loads=INCREMENTAL_LOADS).select(
        "window_ms",
        "trace_id",
        "span_count",
        "seq",
        join_ns("start_time").alias("start_ns"),
        "end_ms",
        "duration_ns",
        col("trace_count").cast("long"),
        views.span_list_text(views.COUNT_FIELDS).alias("spans"),
    )


def merge_late_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the span log incrementally and return every fragment with all its spans."""
    job = incremental.load_spans
    sorted_spans = stable_sort("spans", key=lambda span: span["start_ns"])
    return _run_job(job, spark, data_dir, "span_log", loads=INCREMENTAL_LOADS).select(
        "window_ms",
        "trace_id",
        "start_ns",
        "end_ms",
        "duration_ns",
        "received",
        col("seq.seq").alias("last_seq"),
        format_spans(sorted_spans, *views.COUNT_FIELDS).alias("spans"),
    )


def expire_whole_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete traces with no span in the span store's last hour and return the remaining spans."""
    store = SpanStore(spark, new_folder(spark))
    retention.append_log(
        store, read_table(spark, data_dir, "span_log"), INCREMENTAL_LOADS
    )
    retention.expire_traces(store)
    return views.flat_spans(store.read(), "seq", "hour_ms")


def export_viewer_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw spans as JSON for a trace viewer and read them back."""
    tags = transform(
        sort_array(map_entries("tags")), lambda tag: concat_ws("=", tag.key, tag.value)
    )
    return _run_job(viewer.export_for_viewer, spark, data_dir, "raw_spans").select(
        col("traceId").alias("trace_id"),
        col("id").alias("span_id"),
        col("parentId").alias("parent_id"),
        "name",
        col("localEndpoint.serviceName").alias("service_name"),
        col("timestamp").alias("timestamp_us"),
        col("duration").alias("duration_us"),
        array_join(tags, "\n").alias("tags"),
    )
