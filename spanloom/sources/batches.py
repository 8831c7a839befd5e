"""Decode the collector's Protocol Buffers span batches.

The ``protobuf`` runtime parses payloads inside ``mapInArrow``, so no Spark package is needed and
a corrupt payload does not affect other records.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import ArrayType, DataType, IntegerType

from spanloom.shipping import register_pickle_by_value
from spanloom.sources import schemas

register_pickle_by_value(__name__)

# Wire schema of a batch: (number, name, type) for each field of each message. Attributes are a
# protobuf map, which has the same wire encoding as the repeated entries declared here.
WIRE_SCHEMA = {
    "Batch": [(1, "spans", "repeated Span")],
    "Span": [
        (1, "trace_id", "bytes"),
        (2, "span_id", "bytes"),
        (3, "parent_span_id", "bytes"),
        (5, "start_time", "Time"),
        (6, "end_time", "Time"),
        (7, "attributes", "Attributes"),
        (11, "status", "Status"),
    ],
    "Time": [(1, "seconds", "int64"), (2, "nanos", "int32")],
    "Status": [(1, "code", "int32")],
    "Attributes": [(1, "entries", "repeated Entry")],
    "Entry": [(1, "key", "string"), (2, "value", "Value")],
    "Value": [
        (1, "text", "oneof Text"),
        (2, "integer", "oneof int64"),
        (3, "flag", "oneof bool"),
        (4, "real", "oneof double"),
    ],
    "Text": [(1, "value", "string")],
}

# Most spans share a few entries. Keep them as bytes so each distinct entry is parsed only once.
_RAW_ENTRIES_SCHEMA = {**WIRE_SCHEMA, "Attributes": [(1, "entries", "repeated bytes")]}

# Approximate bytes to parse at a time, since parsed spans use many times their serialized size.
_CHUNK_BYTES = 2**22


def _build_parser(wire_schema: dict, message_name: str) -> Callable:
    """Build a function that parses bytes as the ``message_name`` message of ``wire_schema``."""
    try:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    except ImportError as error:
        raise ImportError("decoding span batches needs the protobuf package") from error

    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="span_batch.proto", syntax="proto3"
    )
    for name, fields in wire_schema.items():
        message = file_proto.message_type.add(name=name)
        for number, field_name, declaration in fields:
            qualifier, _, type_name = declaration.rpartition(" ")
            label = (
                field_proto.LABEL_REPEATED
                if qualifier == "repeated"
                else field_proto.LABEL_OPTIONAL
            )
            field = message.field.add(name=field_name, number=number, label=label)
            if type_name in wire_schema:
                field.type, field.type_name = field_proto.TYPE_MESSAGE, f".{type_name}"
            else:
                field.type = field_proto.Type.Value(f"TYPE_{type_name.upper()}")
            if qualifier == "oneof":
                if not message.oneof_decl:
                    message.oneof_decl.add(name="kind")
                field.oneof_index = 0
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(
        pool.FindMessageTypeByName(message_name)
    ).FromString


def _parse_all(wire_schema: dict, message_name: str, encoded: pa.Array) -> list:
    """Parse each value using ``wire_schema``, returning None for null or malformed values."""
    parse = _build_parser(wire_schema, message_name)
    from google.protobuf.message import DecodeError

    def try_parse(value: bytes | None) -> object:
        try:
            return None if value is None else parse(value)
        except (DecodeError, UnicodeDecodeError):
            return None

    return list(map(try_parse, encoded.to_pylist()))


def _count_spans(payloads: pa.Array) -> pa.Array:
    """Return each payload's span count, or null if it is null or any part of it is corrupt."""
    batches = _parse_all(WIRE_SCHEMA, "Batch", payloads)
    return pa.array([batch and len(batch.spans) for batch in batches], pa.int32())


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())


def _extract_timestamps(spans: list, field_name: str) -> pa.Array:
    pairs = map(attrgetter("seconds", "nanos"), map(attrgetter(field_name), spans))
    seconds, nanos = np.fromiter(chain.from_iterable(pairs), np.int64).reshape(-1, 2).T
    # Unset timestamps default to zero, so only zero values need a field presence check.
    is_unset = (seconds == 0) & (nanos == 0)
    is_unset[is_unset] = [
        not spans[index].HasField(field_name) for index in np.flatnonzero(is_unset)
    ]
    fields = [seconds, nanos.astype(np.int32)]
    return pa.StructArray.from_arrays(
        fields, ["seconds", "nanos"], mask=pa.array(is_unset)
    )


def _decode_attributes(spans: list) -> tuple[pa.Array, np.ndarray]:
    """Return each span's attribute map and the indices of spans with a corrupt entry."""
    entries_per_span = [span.attributes.entries[:] for span in spans]
    span_indices = np.repeat(np.arange(len(spans)), list(map(len, entries_per_span)))
    entries = (
        pa.array(entries_per_span, pa.list_(pa.binary())).flatten().dictionary_encode()
    )

    distinct_entries = _parse_all(WIRE_SCHEMA, "Entry", entries.dictionary)
    is_corrupt = np.array([entry is None for entry in distinct_entries], bool)
    keys = pa.array(
        [entry.key if entry else "" for entry in distinct_entries], pa.string()
    )
    text_values = [
        entry.value.text.value if entry and entry.value.HasField("text") else None
        for entry in distinct_entries
    ]

    key_codes = keys.dictionary_encode().indices.take(entries.indices).to_numpy()
    is_last = ~pd.Index(span_indices * len(keys) + key_codes).duplicated(keep="last")
    deduped_indices = entries.indices.filter(pa.array(is_last))
    lengths = np.bincount(span_indices[is_last], minlength=len(spans))
    values = pa.array(text_values, pa.string())
    maps = pa.MapArray.from_arrays(
        _offsets(lengths), keys.take(deduped_indices), values.take(deduped_indices)
    )
    return maps, span_indices[is_corrupt[entries.indices.to_numpy()]]


def _decode_span_lists(payloads: pa.Array) -> pa.Array:
    """Return each payload's raw spans, or null if it is null or any part of it is corrupt."""
    batches = _parse_all(_RAW_ENTRIES_SCHEMA, "Batch", payloads)
    spans_per_batch = [batch.spans[:] if batch else [] for batch in batches]
    spans = list(chain.from_iterable(spans_per_batch))
    attributes, corrupt_span_indices = _decode_attributes(spans)
    status_codes = [
        span.status.code if span.HasField("status") else None for span in spans
    ]
    columns = {
        "trace_id": pa.array([span.trace_id for span in spans], pa.binary()),
        "span_id": pa.array([span.span_id for span in spans], pa.binary()),
        "parent_span_id": pa.array(
            [span.parent_span_id for span in spans], pa.binary()
        ),
        "start_time": _extract_timestamps(spans, "start_time"),
        "end_time": _extract_timestamps(spans, "end_time"),
        "status_code": pa.array(status_codes, pa.int32()),
        "attributes": attributes,
    }
    offsets = _offsets(np.fromiter(map(len, spans_per_batch), np.int64))
    is_invalid = np.array([batch is None for batch in batches], bool)
    is_invalid[np.searchsorted(offsets, corrupt_span_indices, "right") - 1] = True
    records = pa.record_batch(columns).to_struct_array()
    return pa.ListArray.from_arrays(offsets, records, mask=pa.array(is_invalid))


def _split_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        max_rows = max(1, len(chunk) * _CHUNK_BYTES // max(chunk.nbytes, 1))
        yield from (
            chunk.slice(offset, max_rows) for offset in range(0, len(chunk), max_rows)
        )


def _map_payloads(
    batches: DataFrame,
    output_col: str,
    data_type: DataType,
    decode: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Apply ``decode`` to the payloads, adding the result as ``output_col`` along with ``status``.

    Only corrupt payloads are returned from the Python worker, as they are needed for quarantine.
    """

    def decode_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_chunks(chunks):
            values = decode(chunk["payload"])
            invalid_indices = pc.if_else(values.is_null(), np.arange(len(chunk)), None)
            invalid_payloads = chunk["payload"].take(invalid_indices)
            col_index = chunk.schema.get_field_index("payload")
            yield chunk.set_column(
                col_index, "payload", invalid_payloads
            ).append_column(output_col, values)

    status = (
        when(col(output_col).isNotNull(), "ok")
        .when(col("payload").isNull(), "missing")
        .otherwise("corrupt")
    )
    schema = schemas.build_struct(
        batches.schema.toNullable(), **{output_col: data_type}
    )
    return batches.mapInArrow(decode_partition, schema).withColumn("status", status)


def decode_batches(batches: DataFrame) -> DataFrame:
    """Add each batch's ``spans`` and its ``status``: ``ok``, ``missing`` or ``corrupt``.

    A payload with any corruption yields no spans, and only corrupt payloads are retained in
    ``payload``. Duplicate attribute keys keep their last value, and non-string values become null.
    """
    return _map_payloads(
        batches, "spans", ArrayType(schemas.RAW_SPAN), _decode_span_lists
    )


def count_batch_spans(batches: DataFrame) -> DataFrame:
    """Like :func:`decode_batches`, but add ``span_count`` instead of ``spans``."""
    return _map_payloads(batches, "span_count", IntegerType(), _count_spans)
