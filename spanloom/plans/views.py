"""Flattened views of stored span and trace records for inspection and comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, transform

from spanloom.functions.text import format_spans
from spanloom.functions.time import join_ns, period_start_ms
from spanloom.settings import Windowing

COUNT_FIELDS = ("span_id", "request_count")
TIMING_FIELDS = ("span_id", "start_ns", "end_ms", "request_count")


def batch_position() -> list[Column]:
    """Return the columns that identify a span's collector batch and its index in that batch."""
    return [col("seq").alias("batch_seq"), col("span_index")]


def record_window(windowing: Windowing = Windowing()) -> Column:
    """Return the start of the window that contains a stored record's start time."""
    return period_start_ms(join_ns("start_time"), windowing.size_ms).alias("window_ms")


def span_list_text(fields: Sequence[str]) -> Column:
    """Format a trace record's spans as one line, reading only ``fields`` from storage."""
    start_times = transform("span_list.start_time", lambda start: join_ns(start))
    arrays = {
        name: start_times if name == "start_ns" else col(f"span_list.{name}")
        for name in fields
    }
    return format_spans(
        arrays_zip(*(array.alias(name) for name, array in arrays.items())), *fields
    )


def flat_spans(records: DataFrame, *leading_cols: Column | str) -> DataFrame:
    """Select ``leading_cols`` and the span columns, with the start time in epoch nanoseconds."""
    return records.select(
        *leading_cols,
        "trace_id",
        "span_id",
        join_ns("start_time").alias("start_ns"),
        "end_ms",
        "duration_ms",
        "operation_name",
        "request_count",
        "hostname",
        "app_name",
    )


def flat_traces(
    records: DataFrame, span_fields: Sequence[str], *leading_cols: str
) -> DataFrame:
    """Select ``leading_cols`` and the trace columns, with each span's ``span_fields`` as text."""
    return records.select(
        *leading_cols,
        record_window(),
        "trace_id",
        join_ns("start_time").alias("start_ns"),
        "end_ms",
        "duration_ns",
        col("trace_count").cast("long"),
        span_list_text(span_fields).alias("spans"),
    )
