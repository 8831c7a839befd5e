"""Explicit schemas for the stored logs. Readers never infer column types from data.

Every log starts with ``seq``, the record's unique position in arrival order, and ``append_time``,
the time the broker stored it. Logs built from collector batches add ``span_index``: spans share
their batch's ``seq`` and arrive in ``(seq, span_index)`` order.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base_schemas``, followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_span_index(schema: StructType) -> StructType:
    """Add the ``span_index`` field used by logs built from collector batches."""
    return build_struct(schema, span_index=IntegerType())


def _span_schema(**start: DataType) -> StructType:
    return build_struct(
        span_id=StringType(),
        trace_id=StringType(),
        **start,
        end_ms=LongType(),
        duration_ms=LongType(),
        operation_name=StringType(),
        request_count=IntegerType(),
        hostname=StringType(),
        app_name=StringType(),
    )


def _trace_schema(**start: DataType) -> StructType:
    return build_struct(
        trace_id=StringType(),
        **start,
        end_ms=LongType(),
        duration_ns=LongType(),
        overall_request_count=IntegerType(),
        trace_count=IntegerType(),
        span_list=ArrayType(_span_schema(**start)),
    )


LOG_POSITION = build_struct(seq=LongType(), append_time=TimestampType())
AGENT_TIME = build_struct(seconds=LongType(), nanos=IntegerType())
START_TIME = build_struct(seconds=LongType(), nano_adjust=IntegerType())

RAW_SPAN = build_struct(
    trace_id=BinaryType(),
    span_id=BinaryType(),
    parent_span_id=BinaryType(),
    start_time=AGENT_TIME,
    end_time=AGENT_TIME,
    status_code=IntegerType(),
    attributes=MapType(StringType(), StringType()),
)

SPAN = _span_schema(start_time=START_TIME)
TRACE = _trace_schema(start_time=START_TIME)

# Span and trace schemas with their published field names. The field order is the same.
_PUBLISHED_TIME = build_struct(seconds=LongType(), nanoAdjust=IntegerType())
PUBLISHED_SPAN = build_struct(
    spanId=StringType(),
    traceId=StringType(),
    startTime=_PUBLISHED_TIME,
    endTime=LongType(),
    duration=LongType(),
    operationName=StringType(),
    requestCount=IntegerType(),
    hostname=StringType(),
    appName=StringType(),
)
PUBLISHED_TRACE = build_struct(
    traceId=StringType(),
    startTime=_PUBLISHED_TIME,
    endTime=LongType(),
    duration=LongType(),
    overallRequestCount=IntegerType(),
    traceCount=IntegerType(),
    spanList=ArrayType(PUBLISHED_SPAN),
)

SPAN_BATCHES = build_struct(LOG_POSITION, record_key=BinaryType(), payload=BinaryType())
RAW_SPANS = build_struct(LOG_POSITION, RAW_SPAN)
SPAN_LOG = build_struct(LOG_POSITION, SPAN)
TRACE_LOG = build_struct(LOG_POSITION, TRACE)
FLAT_TRACE_LOG = build_struct(LOG_POSITION, _trace_schema(start_ns=LongType()))
TRACE_REVIEWS = build_struct(
    trace_id=StringType(), review_time=TimestampType(), degraded=BooleanType()
)

TRACE_LAYOUTS = {"nested": TRACE_LOG, "flat": FLAT_TRACE_LOG}

# Merged schema for reading either trace layout; the other layout's start fields are null.
MERGED_TRACE_LOG = build_struct(
    LOG_POSITION, _trace_schema(start_time=START_TIME, start_ns=LongType())
)

TABLES = {
    "span_batches": SPAN_BATCHES,
    "raw_spans": RAW_SPANS,
    "span_log": SPAN_LOG,
    "trace_log": TRACE_LOG,
    "flat_trace_log": FLAT_TRACE_LOG,
    "trace_reviews": TRACE_REVIEWS,
}
