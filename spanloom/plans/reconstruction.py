"""Batch backfill jobs for trace reconstruction and reporting over stored logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spanloom.operators import changelog, event_time, lateness, report, traces
from spanloom.plans import translation
from spanloom.settings import AttributeKeys, Windowing
from spanloom.sources import layouts, scratch
from spanloom.sources.logs import read_span_log, read_trace_log
from spanloom.sources.sinks import write_table, write_tables

TRACES = "traces"
FRAGMENTS = "fragments"
LISTING = "listing"
REPORT = "report"
LATE_SPANS = "late_spans"
QUARANTINED_SPANS = "quarantine/spans"


def reduce_span_log(
    spark: SparkSession, source: str, output: str, *, windowing: Windowing = Windowing()
) -> DataFrame:
    """Write and return the trace log ``traces``, one reduced trace per window and call pattern."""
    routed = lateness.route_records(read_span_log(spark, source), windowing)
    records = layouts.trace_records(traces.reduce_traces(routed.spans))
    return write_tables({TRACES: records, QUARANTINED_SPANS: routed.set_aside}, output)[
        TRACES
    ]


def replay_updates(
    spark: SparkSession, source: str, output: str, *, windowing: Windowing = Windowing()
) -> DataFrame:
    """Rebuild the trace log ``traces`` as the streaming job publishes it, one update per span."""
    routed = lateness.route_records(read_span_log(spark, source), windowing)
    with scratch.scope(spark):
        records = changelog.update_records(changelog.replay_spans(routed.spans).blocks)
        return write_tables(
            {TRACES: records, QUARANTINED_SPANS: routed.set_aside}, output
        )[TRACES]


def assemble_span_log(
    spark: SparkSession, source: str, output: str, *, windowing: Windowing = Windowing()
) -> DataFrame:
    """Write one unreduced fragment per trace and window to ``fragments``, including late spans."""
    spans = layouts.spans_from_records(read_span_log(spark, source))
    fragments = traces.fragments_to_traces(
        traces.reconstruct(event_time.with_window(spans, windowing))
    )
    return write_table(layouts.trace_records(fragments), f"{output}/{FRAGMENTS}")


def list_reduced_traces(
    spark: SparkSession, source: str, output: str, *, windowing: Windowing = Windowing()
) -> DataFrame:
    """Write the text ``listing`` of every finalized reduced trace and return its lines."""
    spans = layouts.spans_from_records(read_span_log(spark, source))
    reduced_df = traces.reduce_traces(lateness.accepted_spans(spans, windowing))
    lines = report.listing_lines().alias("lines")
    listing_df = scratch.materialize(reduced_df.select(*traces.FRAGMENT_KEYS, lines))
    write_table(report.as_text(listing_df, col("lines")), f"{output}/{LISTING}")
    return report.as_numbered_lines(listing_df, col("lines"), "window_ms", "trace_id")


def collect_late_spans(
    spark: SparkSession, source: str, output: str, *, windowing: Windowing = Windowing()
) -> DataFrame:
    """Write spans that arrived after their window closed to ``late_spans``, a replayable span log."""
    spans = layouts.spans_from_records(read_span_log(spark, source))
    late_df = lateness.overdue_spans(spans, windowing)
    records = layouts.span_records(late_df, "window_ms", "stream_ms", "overdue_ms")
    return write_table(records, f"{output}/{LATE_SPANS}")


def report_trace_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the text ``report`` for a stored trace log with the nested or flat schema."""
    records = layouts.nested_trace_records(read_trace_log(spark, source))
    return write_table(
        report.as_text(records, report.report_lines()), f"{output}/{REPORT}"
    )


def backfill(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    keys: AttributeKeys = AttributeKeys(),
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Backfill ``spans``, reduced ``traces`` and their ``report`` from stored collector batches.

    Each stage reads the previous stage's stored output. Returns the reduced traces.
    """
    translation.translate_batch_log(spark, source, output, keys=keys)
    reduced_df = reduce_span_log(
        spark, f"{output}/{translation.SPANS}", output, windowing=windowing
    )
    report_trace_log(spark, f"{output}/{TRACES}", output)
    return reduced_df
