"""Conversions between the storage schemas and the internal schemas used by operators.

Operators represent start time as a numeric ``start_ns`` and arrival order as a sortable ``seq``:
a number, or ``struct<seq, span_index>`` for spans that arrived in batches.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, transform
from pyspark.sql.types import StructType

from spanloom.functions.records import is_complete, stable_sort
from spanloom.functions.time import join_ns, split_ns
from spanloom.sources import schemas

# Span fields that follow the IDs and start time. They are the same in every schema.
FIELDS_AFTER_START = tuple(schemas.SPAN.names[3:])


def _has_composite_seq(df: DataFrame) -> bool:
    return isinstance(df.schema["seq"].dataType, StructType)


def _log_records(df: DataFrame, *cols: Column | str) -> DataFrame:
    if _has_composite_seq(df):
        return df.select("seq.seq", "append_time", *cols, "seq.span_index")
    return df.select("seq", "append_time", *cols)


def with_default_span_index(records: DataFrame) -> DataFrame:
    """Default ``span_index`` to 0 for records that did not arrive in batches."""
    existing_cols = ["span_index"] if "span_index" in records.columns else []
    return records.withColumn("span_index", coalesce(*existing_cols, lit(0)))


def arrival_order(records: DataFrame) -> Column:
    """Return a sort key for each stored record's position in its log."""
    return (
        struct("seq", "span_index") if "span_index" in records.columns else col("seq")
    )


def spans_from_records(records: DataFrame) -> DataFrame:
    """Convert span-log records to the internal span schema, dropping records that contain nulls."""
    return records.filter(is_complete(records)).select(
        arrival_order(records).alias("seq"),
        "append_time",
        "span_id",
        "trace_id",
        join_ns("start_time").alias("start_ns"),
        *FIELDS_AFTER_START,
    )


def span_records(spans: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert spans to the span-log schema, appending ``extra_cols``."""
    start_time = split_ns("start_ns").alias("start_time")
    return _log_records(
        spans, "span_id", "trace_id", start_time, *FIELDS_AFTER_START, *extra_cols
    )


def stored_span(call: Column) -> Column:
    """Convert a merged call to a ``span_list`` element, using ``span_trace_id`` as its trace ID."""
    fields = {name: call[name] for name in FIELDS_AFTER_START}
    fields["request_count"] = fields["request_count"].cast("int")
    return struct(
        call["span_id"].alias("span_id"),
        col("span_trace_id").alias("trace_id"),
        split_ns(call["start_ns"]).alias("start_time"),
        *(value.alias(name) for name, value in fields.items()),
    )


def trace_records(traces: DataFrame, span_list: Column | None = None) -> DataFrame:
    """Convert traces to the trace-log schema, each with the log position of its last span.

    ``span_list`` defaults to the trace's ``spans`` sorted by start time, with ties broken by
    order of first arrival.
    """
    if span_list is None:
        span_list = transform(
            stable_sort("spans", lambda call: call["start_ns"]), stored_span
        )
    return _log_records(
        traces,
        "trace_id",
        split_ns("start_ns").alias("start_time"),
        "end_ms",
        "duration_ns",
        lit(1).alias("overall_request_count"),
        col("trace_count").cast("int"),
        span_list.alias("span_list"),
    )


def trace_layout(schema: StructType) -> str:
    """Detect whether ``schema`` matches the ``"nested"`` or ``"flat"`` trace schema."""
    field_types = {field.name: field.dataType.simpleString() for field in schema}
    for name, expected_schema in schemas.TRACE_LAYOUTS.items():
        if all(
            field_types.get(field.name) == field.dataType.simpleString()
            for field in expected_schema
        ):
            return name
    raise ValueError(f"not a trace log in a known layout: {schema.simpleString()}")


def _with_nested_starts(
    records: DataFrame, get_start_time: Callable[[Column], Column]
) -> DataFrame:
    """Set ``start_time`` on each trace record and each of its spans using ``get_start_time``."""

    def to_nested_span(span: Column) -> Column:
        return struct(
            span["span_id"].alias("span_id"),
            span["trace_id"].alias("trace_id"),
            get_start_time(span).alias("start_time"),
            *(span[name].alias(name) for name in FIELDS_AFTER_START),
        )

    nested_cols = {
        "start_ns": get_start_time(struct("*")),
        "span_list": transform("span_list", to_nested_span),
    }
    nested_df = records.withColumns(nested_cols).drop("start_time")
    return nested_df.withColumnRenamed("start_ns", "start_time")


def nested_trace_records(records: DataFrame) -> DataFrame:
    """Normalize flat or nested trace records to the nested schema, dropping incomplete records.

    The ``layout`` column names each record's source schema. If the input has the fields of both
    schemas, the source schema is detected per row.
    """
    if {"start_ns", "start_time"} <= set(records.columns):
        tagged_df = records.selectExpr(
            "if(start_ns IS NULL, 'nested', 'flat') AS layout", "*"
        )
        tagged_df = _with_nested_starts(
            tagged_df,
            lambda record: coalesce(record.start_time, split_ns(record.start_ns)),
        )
        return tagged_df.filter(is_complete(tagged_df))
    layout = trace_layout(records.schema)
    complete_df = records.filter(is_complete(records))
    if layout == "flat":
        complete_df = _with_nested_starts(
            complete_df, lambda record: split_ns(record.start_ns)
        )
    return complete_df.select(lit(layout).alias("layout"), "*")
