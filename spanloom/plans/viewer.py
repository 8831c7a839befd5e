"""Export spans as JSON for trace viewers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    greatest,
    length,
    lit,
    map_concat,
    map_filter,
    nullif,
    struct,
    when,
    zeroifnull,
)

from spanloom.functions.attributes import APP, OPERATION, attribute
from spanloom.functions.text import hex_id
from spanloom.functions.time import epoch_ns, floor_div
from spanloom.operators.repeats import deduplicate_deliveries
from spanloom.operators.translate import SPAN_ID_BYTES, TRACE_ID_BYTES
from spanloom.sources.layouts import arrival_order
from spanloom.sources.logs import read_raw_span_log
from spanloom.sources.sinks import write_table

VIEWER_SPANS = "viewer_spans"
UNEXPORTED_SPANS = "quarantine/viewer_spans"

_NS_PER_US = 1_000


def _has_min_length(col_name: str, min_length: int) -> Column:
    return zeroifnull(length(col_name)) >= min_length


def _time_ns(col_name: str) -> Column:
    return epoch_ns(f"{col_name}.seconds", f"{col_name}.nanos")


def _rejection_reason() -> Column:
    return (
        when(~_has_min_length("trace_id", TRACE_ID_BYTES), "short_trace_id")
        .when(~_has_min_length("span_id", SPAN_ID_BYTES), "short_span_id")
        .when(_time_ns("start_time").isNull(), "no_start")
    )


def _tags() -> Column:
    """Build tags from attributes with no dedicated field, adding a nonzero status as ``error``."""
    is_error = zeroifnull("status_code") != 0

    def is_tag(key: Column, value: Column) -> Column:
        return (
            value.isNotNull()
            & ~key.isin(OPERATION, APP)
            & ~(is_error & (key == "error"))
        )

    tags = map_filter(coalesce("attributes", create_map()), is_tag)
    error_tag = create_map(lit("error"), col("status_code").cast("string"))
    return when(is_error, map_concat(tags, error_tag)).otherwise(tags)


def viewer_spans(raw_spans: DataFrame) -> DataFrame:
    """Return each valid span's first delivery in the viewer schema, with times in microseconds."""
    start_ns = _time_ns("start_time")
    end_ns = _time_ns("end_time")
    parent_id = when(
        _has_min_length("parent_span_id", SPAN_ID_BYTES), col("parent_span_id")
    )
    duration_us = greatest(floor_div(end_ns - start_ns, _NS_PER_US), lit(1))
    name, service = (nullif(attribute(key), lit("")) for key in (OPERATION, APP))
    spans = raw_spans.filter(_rejection_reason().isNull()).select(
        arrival_order(raw_spans).alias("seq"),
        hex_id("trace_id", TRACE_ID_BYTES).alias("trace_id"),
        hex_id("span_id", SPAN_ID_BYTES).alias("span_id"),
        struct(
            hex_id(parent_id, SPAN_ID_BYTES).alias("parentId"),
            name.alias("name"),
            struct(service.alias("serviceName")).alias("localEndpoint"),
            floor_div(start_ns, _NS_PER_US).alias("timestamp"),
            when(end_ns >= start_ns, duration_us).alias("duration"),
            _tags().alias("tags"),
        ).alias("fields"),
    )
    return deduplicate_deliveries(spans).selectExpr(
        "trace_id AS traceId", "span_id AS id", "fields.*"
    )


def export_for_viewer(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write stored raw spans to ``viewer_spans`` as JSON Lines that a trace viewer can load."""
    raw_spans = read_raw_span_log(spark, source)
    rejected_df = raw_spans.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    write_table(rejected_df, f"{output}/{UNEXPORTED_SPANS}")
    return write_table(
        viewer_spans(raw_spans), f"{output}/{VIEWER_SPANS}", file_format="json"
    )
