"""Queries that run the streaming jobs over a data directory's logs with default settings.

Each query replays a full stored log through its job and returns the output as flat rows.
"""

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    decode,
    lit,
    size,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from spanloom.functions.records import union_all
from spanloom.functions.text import format_spans
from spanloom.functions.time import MINUTE_MS, join_ns
from spanloom.plans import views
from spanloom.plans.reconstruction import TRACES
from spanloom.sources import schemas, topics
from spanloom.sources.logs import open_log, read_log, read_table, table_path
from spanloom.sources.scratch import new_folder
from spanloom.streaming import (
    brokers,
    budgets,
    closed_windows,
    deliveries,
    monitoring,
    reporting,
    sessions,
    silence,
    translation,
    updates,
)
from spanloom.streaming.jobs import LiveJob
from spanloom.streaming.replay import release_periods, replay, stream_in_place


def _run_replay(
    job: Callable[..., LiveJob],
    spark: SparkSession,
    data_dir: str,
    table: str,
    order: str | None = "seq",
) -> str:
    """Replay ``table`` through ``job`` and return the sink path."""
    sink = new_folder(spark)
    job_factory = partial(job, spark, sink=sink, checkpoint=new_folder(spark))
    replay(
        spark, table_path(data_dir, table), schemas.TABLES[table], job_factory, order
    )
    return sink


def _read_sink_log(
    spark: SparkSession, sink: str, log: str, schema: StructType | str
) -> DataFrame:
    return read_log(spark, open_log(spark, f"{sink}/{log}"), schema)


def _read_published_traces(spark: SparkSession, sink: str) -> DataFrame:
    return _read_sink_log(spark, sink, TRACES, schemas.TRACE_LOG)


def reconstruct_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update that streaming reconstruction publishes for each accepted span."""
    sink = _run_replay(updates.publish_every_update, spark, data_dir, "span_log")
    return views.flat_traces(
        _read_published_traces(spark, sink), views.COUNT_FIELDS, "seq"
    )


def report_trace_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming report's lines for the nested and flat trace logs."""
    nested, flat = (
        stream_in_place(spark, table_path(data_dir, table), schemas.TABLES[table])
        for table in ("trace_log", "flat_trace_log")
    )
    sink = new_folder(spark)
    checkpoint = new_folder(spark)
    job = reporting.report_live(
        spark, nested, sink, checkpoint, flat_source=flat, index_lines=True
    )
    job.catch_up()
    lines = _read_sink_log(
        spark, sink, reporting.REPORT_LINES, reporting.REPORT_LINE_COLUMNS
    )
    return lines.drop("span_index")


def batches_to_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run collector batches through all streaming stages and return a summary per trace update."""
    sink = _run_replay(reporting.batches_to_report, spark, data_dir, "span_batches")
    return _read_sink_log(
        spark, sink, reporting.SUMMARIES, reporting.SUMMARY_COLUMNS
    ).select(
        *views.batch_position(), "window_ms", "trace_id", "span_count", "trace_count"
    )


def closed_window_trace_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reduced traces of all closed windows, each published once."""
    sink = _run_replay(closed_windows.publish_on_close, spark, data_dir, "span_log")
    return views.flat_traces(_read_published_traces(spark, sink), views.TIMING_FIELDS)


def watermark_trace_stream(
    spark: SparkSession, data_dir: str, *, batch_minutes: int = 60
) -> DataFrame:
    """Return the reduced traces finalized by the watermark, including late spans within it.

    Each micro-batch covers ``batch_minutes`` of append time, regardless of log or cluster size.
    """
    source = new_folder(spark)
    sink = new_folder(spark)
    checkpoint = new_folder(spark)
    job = closed_windows.publish_on_watermark(spark, source, sink, checkpoint)
    log = read_table(spark, data_dir, "span_log")
    for _ in release_periods(log, source, batch_minutes * MINUTE_MS):
        job.catch_up()
    return views.flat_traces(_read_published_traces(spark, sink), views.TIMING_FIELDS)


def new_shape_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first closed window in which each call pattern appears."""
    sink = _run_replay(closed_windows.alert_on_new_shapes, spark, data_dir, "span_log")
    alerts = _read_sink_log(
        spark, sink, closed_windows.SHAPE_ALERTS, closed_windows.SHAPE_ALERT_COLUMNS
    )
    return alerts.selectExpr(
        "window_ms", "trace_id", "trace_count", "size(shape) AS span_count"
    )


def open_trace_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current traces per window, each flagged as open or closed."""
    sink = _run_replay(updates.track_open_traces, spark, data_dir, "span_log")
    table = updates.live_trace_table(spark, sink).read()
    return table.select(
        "window_ms",
        "trace_id",
        "start_ns",
        "end_ms",
        "duration_ns",
        col("seq.seq").alias("last_seq"),
        format_spans("spans", *views.COUNT_FIELDS).alias("spans"),
        "closed",
    )


def coalesce_trace_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's latest state per window and commit interval."""
    sink = _run_replay(updates.publish_per_commit, spark, data_dir, "span_log")
    table = updates.committed_update_table(spark, sink).read()
    return table.select(
        "window_ms",
        "trace_id",
        "commit_ms",
        "seq.seq",
        "updates",
        "start_ns",
        "end_ms",
        format_spans("spans", *views.COUNT_FIELDS).alias("spans"),
    )


def wall_clock_commit_stream(
    spark: SparkSession, data_dir: str, *, pace: int = 900
) -> DataFrame:
    """Return the trace updates published when both stages use a 2 s processing-time trigger.

    The log is replayed in one-minute periods of append time at ``pace`` times its original speed,
    skipping idle minutes. Trigger timing determines what is coalesced, so counts vary by run.
    """
    source = new_folder(spark)
    sink = new_folder(spark)
    checkpoint = new_folder(spark)
    minutes = release_periods(
        read_table(spark, data_dir, "span_log"), source, MINUTE_MS
    )
    with updates.publish_per_trigger(spark, source, sink, checkpoint).start() as job:
        for _ in minutes:
            time.sleep(60 / pace)
        job.drain()
    return views.flat_traces(
        _read_published_traces(spark, sink), views.COUNT_FIELDS, "seq"
    )


def call_link_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw span joined to its caller, where they arrived within 30 s of each other."""
    sink = _run_replay(
        deliveries.link_calls, spark, data_dir, "raw_spans", order="append_time"
    )
    return _read_sink_log(
        spark, sink, deliveries.CALL_LINKS, deliveries.CALL_LINK_COLUMNS
    )


def session_trace_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's sessions, split on inactivity gaps of more than 4 s."""
    sink = _run_replay(sessions.track_sessions, spark, data_dir, "span_log")
    table = sessions.session_table(spark, sink).read()
    operation_count = size("operation_names").cast("long")
    return table.withColumn("operations", operation_count).drop("operation_names")


def operation_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call counts and latencies per app, operation and minute."""
    sink = _run_replay(
        monitoring.track_operation_metrics, spark, data_dir, "span_log", order=None
    )
    return monitoring.metrics_table(spark, sink).read()


def process_inventory_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitored processes with their first and last seen times and span counts."""
    sink = _run_replay(
        monitoring.track_processes, spark, data_dir, "raw_spans", order=None
    )
    return monitoring.process_table(spark, sink).read()


def silent_host_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which an app on a host sent no spans for more than a minute."""
    sink = _run_replay(
        silence.alert_on_silence, spark, data_dir, "span_log", order="append_time"
    )
    return silence.silence_table(spark, sink).read()


def error_budget_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which an app's 5- and 60-minute span error rates exceeded 1.44%."""
    sink = _run_replay(
        budgets.alert_on_burn, spark, data_dir, "raw_spans", order="append_time"
    )
    return budgets.budget_alert_table(spark, sink).read()


def publish_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish spans and reduced traces as messages keyed by trace id, and return them decoded."""
    tables = {"spans": "span_log", "traces": "trace_log"}
    sources = {topic: table_path(data_dir, table) for topic, table in tables.items()}
    sink = new_folder(spark)
    brokers.publish_logs(spark, sources, sink, new_folder(spark)).catch_up()

    def format_span(span: Column) -> Column:
        fields = {name: span[name] for name in schemas.SPAN.names}
        return concat_ws(
            ":", *(fields | {"start_time": join_ns(span.start_time)}).values()
        )

    def read_topic(
        topic: str, spans: Column, duration_col: str, *count_cols: str
    ) -> DataFrame:
        messages = _read_sink_log(
            spark, sink, topic, "seq bigint, key binary, value binary"
        )
        keyed_messages = messages.withColumn("message_key", decode("key", "UTF-8"))
        return topics.decode_messages(keyed_messages, topic).select(
            lit(topic).alias("topic"),
            "seq",
            "message_key",
            "trace_id",
            join_ns("start_time").alias("start_ns"),
            "end_ms",
            col(duration_col).alias("duration"),
            *count_cols,
            array_join(transform(spans, format_span), "\n").alias("spans"),
        )

    count_cols = ("overall_request_count", "trace_count")
    return union_all(
        [
            read_topic("traces", col("span_list"), "duration_ns", *count_cols),
            read_topic("spans", array(struct(*schemas.SPAN.names)), "duration_ms"),
        ]
    )
