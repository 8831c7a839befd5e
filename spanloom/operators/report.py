"""Formatting of traces as text reports and flat tables. None of these operators shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    col,
    concat,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from spanloom.functions.records import is_complete
from spanloom.functions.text import fill_template
from spanloom.functions.time import join_ns, ns_to_ms
from spanloom.sources.layouts import FIELDS_AFTER_START

# Line formats for the diagnostic listing and the report. Downstream consumers parse this text.
LISTING_HEADER = "Trace with id {}"
LISTING_SPAN = "{} : {} für {} mit Anzahl {}"
REPORT_HEADER = "New trace with {} spans (id: {}, traceCount: {})"
REPORT_SPAN = "{} : {} für {} mit Anzahl {} und Trace Id {}"


def listing_line(call: Column) -> Column:
    """Format a merged call as a line of the diagnostic listing."""
    fields = ("end_ms", "operation_name", "request_count")
    return fill_template(
        LISTING_SPAN, ns_to_ms(call["start_ns"]), *(call[name] for name in fields)
    )


def listing_lines(span_lines: Column | None = None) -> Column:
    """Build a reduced trace's diagnostic listing: its id, then span lines ordered by first arrival."""
    if span_lines is None:
        span_lines = transform("spans", listing_line)
    return array_prepend(span_lines, fill_template(LISTING_HEADER, col("trace_id")))


def report_lines() -> Column:
    """Build the report for a nested trace record: a header, then its spans in stored order."""

    def format_span(span: Column) -> Column:
        fields = ("end_ms", "operation_name", "request_count", "trace_id")
        return fill_template(
            REPORT_SPAN, join_ns(span["start_time"]), *(span[name] for name in fields)
        )

    header = fill_template(
        REPORT_HEADER, size("span_list"), col("trace_id"), col("trace_count")
    )
    return concat(array(header), transform("span_list", format_span))


def as_text(df: DataFrame, lines: Column) -> DataFrame:
    """Join each row's lines into one value for a text sink, so they stay together and in order."""
    return df.select(array_join(lines, "\n").alias("value"))


def as_numbered_lines(df: DataFrame, lines: Column, *keys: Column | str) -> DataFrame:
    """Explode ``lines`` into one row per line, with ``keys`` and a zero-based ``line_no``."""
    return df.select(*keys, posexplode(lines).alias("line_no", "line"))


def summarize(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Select ``keys`` followed by the report header fields for each trace record."""
    return records.select(
        *keys,
        "trace_id",
        size("span_list").alias("span_count"),
        col("trace_count").cast("long"),
    )


def flatten_spans(records: DataFrame) -> DataFrame:
    """Flatten complete nested trace records into one row per span.

    ``span_index`` is the span's stored position and ``start_rank`` is its rank by start time.
    Both are zero-based.
    """

    def with_sort_keys(span: Column, index: Column) -> Column:
        start_ns = join_ns(span["start_time"])
        return struct(
            start_ns.alias("start_ns"), index.alias("span_index"), span.alias("span")
        )

    ranked = records.filter(is_complete(records)).select(
        "seq",
        "trace_id",
        "trace_count",
        size("span_list").alias("span_count"),
        join_ns("start_time").alias("trace_start_ns"),
        posexplode(sort_array(transform("span_list", with_sort_keys))).alias(
            "start_rank", "placed"
        ),
    )
    return ranked.selectExpr(
        "seq",
        "placed.span_index",
        "trace_id",
        "trace_count",
        "span_count",
        "start_rank",
        "placed.span.trace_id AS span_trace_id",
        "placed.span.span_id",
        "placed.start_ns",
        "placed.start_ns - trace_start_ns AS offset_ns",
        *(f"placed.span.{name}" for name in FIELDS_AFTER_START),
    )
