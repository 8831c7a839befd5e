"""Topic readers, and serialization between keyed messages and log records.

Span and trace messages are keyed by trace id, and their values start with the five-byte schema
registry header. ``encoding`` defaults to ``avro`` if the ``spark-avro`` package is installed, and
to ``json`` otherwise. Kafka topics require the ``spark-sql-kafka`` package.
"""

import json
from urllib.parse import parse_qsl, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline_outer,
    lit,
    struct,
    to_json,
    unix_micros,
)
from pyspark.sql.avro.functions import from_avro, to_avro
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StructType,
    TimestampType,
)

from spanloom.sources import schemas
from spanloom.sources.logs import read_log

# Wire format header: a zero magic byte followed by the four-byte big-endian schema id.
_HEADER_BYTES = 5

MESSAGE_SCHEMA = schemas.build_struct(
    partition=IntegerType(),
    offset=LongType(),
    timestamp=TimestampType(),
    key=BinaryType(),
    value=BinaryType(),
)

_AVRO_PRIMITIVES = {"string": "string", "bigint": "long", "int": "int"}
_LAYOUTS = {
    "spans": (schemas.SPAN, schemas.PUBLISHED_SPAN),
    "traces": (schemas.TRACE, schemas.PUBLISHED_TRACE),
}


def parse_address(address: str) -> tuple[str, dict[str, str]]:
    """Parse ``kafka://host:port[,host:port]/topic[?option=value]`` into topic and connector options."""
    parts = urlsplit(address)
    topic = parts.path.strip("/")
    if parts.scheme != "kafka" or not parts.netloc or not topic:
        raise ValueError("a topic's address looks like kafka://host:port/topic")
    return topic, {
        "kafka.bootstrap.servers": parts.netloc,
        **dict(parse_qsl(parts.query)),
    }


def is_kafka_address(topic: str) -> bool:
    """Return whether ``topic`` is a Kafka address rather than a directory of stored messages."""
    return topic.startswith("kafka:")


def stream_messages(
    spark: SparkSession, topic: str, max_per_trigger: int = 0
) -> DataFrame:
    """Stream a topic from the start, optionally limiting the Kafka messages or files per trigger."""
    reader = spark.readStream
    if max_per_trigger:
        limit_option = (
            "maxOffsetsPerTrigger" if is_kafka_address(topic) else "maxFilesPerTrigger"
        )
        reader = reader.option(limit_option, max_per_trigger)
    if not is_kafka_address(topic):
        return (
            reader.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(topic)
        )
    topic_name, options = parse_address(topic)
    return reader.load(
        format="kafka",
        subscribe=topic_name,
        **{"startingOffsets": "earliest"} | options,
    )


def read_messages(spark: SparkSession, topic: str, since_micros: int) -> DataFrame:
    """Batch-read the messages currently in a topic, starting at ``since_micros``."""
    if not is_kafka_address(topic):
        return read_log(spark, topic, MESSAGE_SCHEMA).filter(
            unix_micros("timestamp") >= since_micros
        )
    topic_name, options = parse_address(topic)
    start_options = {
        "startingTimestamp": max(since_micros // 1_000, 0),
        "startingOffsetsByTimestampStrategy": "latest",
    }
    return spark.read.load(
        format="kafka", subscribe=topic_name, **options | start_options
    )


def avro_schema(schema: StructType) -> str:
    """Convert a published Spark schema to an Avro JSON schema in which every field is required."""

    def to_avro_type(data_type: DataType, name: str) -> dict | str:
        if isinstance(data_type, ArrayType):
            return {"type": "array", "items": to_avro_type(data_type.elementType, name)}
        if isinstance(data_type, StructType):
            fields = [
                {
                    "name": field.name,
                    "type": to_avro_type(field.dataType, f"{name}_{field.name}"),
                }
                for field in data_type
            ]
            return {"type": "record", "name": name, "fields": fields}
        return _AVRO_PRIMITIVES[data_type.simpleString()]

    return json.dumps(to_avro_type(schema, "Record"))


def has_avro(spark: SparkSession) -> bool:
    """Return whether Spark's Avro column functions are available."""
    try:
        spark.range(0).select(to_avro(col("id")))
    except AnalysisException as error:
        if "AVRO_NOT_LOADED" not in str(error):
            raise
        return False
    return True


def _is_avro(encoding: str | None) -> bool:
    if encoding not in (None, "avro", "json"):
        raise ValueError(f"encoding must be avro or json, not {encoding!r}")
    return encoding == "avro" if encoding else has_avro(SparkSession.active())


def decode_messages(
    messages: DataFrame, content: str, encoding: str | None = None
) -> DataFrame:
    """Decode ``key`` and ``value`` into the columns of a ``batches``, ``spans`` or ``traces`` log.

    A missing or malformed span or trace has null fields, except for ``trace_id``, taken from the key.
    """
    if content == "batches":
        return messages.withColumnsRenamed({"key": "record_key", "value": "payload"})
    stored_schema, published_schema = _LAYOUTS[content]
    payload = expr(f"substring(value, {_HEADER_BYTES + 1})")
    if _is_avro(encoding):
        record = from_avro(
            payload, avro_schema(published_schema), {"mode": "PERMISSIVE"}
        )
    else:
        record = from_json(payload.cast("string"), published_schema)
    # Use a generator to decode the value once; a projection might decode it for every field.
    return (
        messages.select("*", inline_outer(array(record.cast(stored_schema))))
        .withColumn("trace_id", expr("coalesce(trace_id, string(key))"))
        .drop("key", "value")
    )


def encode_message_value(
    content: str, schema_id: int, encoding: str | None = None
) -> Column:
    """Serialize a complete ``spans`` or ``traces`` log record as a message value."""
    stored_schema, published_schema = _LAYOUTS[content]
    record = struct(*stored_schema.names).cast(published_schema)
    payload = (
        to_avro(record, avro_schema(published_schema))
        if _is_avro(encoding)
        else to_json(record)
    )
    return concat(lit(schema_id.to_bytes(_HEADER_BYTES, "big")), payload.cast("binary"))
