"""Protobuf encoder and decoder for span batches, independent of the library's decoder."""

from collections import defaultdict


def encode_varint(value: int) -> bytes:
    value %= 2**64
    encoded = bytearray()
    while value > 0x7F:
        encoded.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*encoded, value])


def encode_varint_field(field: int, value: int) -> bytes:
    return encode_varint(field << 3) + encode_varint(value)


def encode_length_delimited_field(field: int, *content: bytes) -> bytes:
    body = b"".join(content)
    return encode_varint(field << 3 | 2) + encode_varint(len(body)) + body


def encode_attribute(key: str, text: str | None) -> bytes:
    """Encode one attribute, using a non-string value if ``text`` is None."""
    value = (
        encode_varint_field(2, 42)
        if text is None
        else encode_length_delimited_field(
            1, encode_length_delimited_field(1, text.encode())
        )
    )
    return encode_length_delimited_field(
        1,
        encode_length_delimited_field(1, key.encode()),
        encode_length_delimited_field(2, value),
    )


def encode_span(span: dict) -> bytes:
    parts = [
        encode_length_delimited_field(field, span[name] or b"")
        for field, name in ((1, "trace_id"), (2, "span_id"), (3, "parent_span_id"))
    ]
    for field, timestamp in ((5, span["start_time"]), (6, span["end_time"])):
        if timestamp is not None:
            seconds = timestamp["seconds"] or 0
            nanos = timestamp["nanos"] or 0
            parts.append(
                encode_length_delimited_field(
                    field,
                    encode_varint_field(1, seconds),
                    encode_varint_field(2, nanos),
                )
            )
    parts.append(
        encode_length_delimited_field(
            7, *(encode_attribute(*item) for item in (span["attributes"] or {}).items())
        )
    )
    if span["status_code"] is not None:
        parts.append(
            encode_length_delimited_field(
                11, encode_varint_field(1, span["status_code"])
            )
        )
    return b"".join(parts)


def encode_batch(spans: list[dict]) -> bytes:
    return b"".join(
        encode_length_delimited_field(1, encode_span(span)) for span in spans
    )


def _parse_fields(message: bytes) -> dict[int, list]:
    remaining = iter(message)

    def read_varint() -> int:
        value = 0
        for shift in range(0, 70, 7):
            byte = next(remaining)
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
        raise ValueError("endless number")

    fields = defaultdict(list)
    while remaining.__length_hint__():
        field, wire_type = divmod(read_varint(), 8)
        if field == 0 or wire_type not in (0, 1, 2, 5):
            raise ValueError("bad tag")
        if wire_type == 0:
            fields[field].append((read_varint() + 2**63) % 2**64 - 2**63)
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field].append(bytes([next(remaining) for _ in range(length)]))
    return fields


def _get_last_value(fields: dict, field: int, default):
    return [default, *fields[field]][-1]


def _parse_embedded_message(fields: dict, field: int) -> dict:
    return _parse_fields(b"".join(fields[field]))


def _decode_span(fields: dict) -> dict:
    def decode_timestamp(field: int) -> dict | None:
        seconds, nanos = (
            _get_last_value(_parse_embedded_message(fields, field), subfield, 0)
            for subfield in (1, 2)
        )
        return {"seconds": seconds, "nanos": nanos} if fields[field] else None

    attributes = {}
    for entry in map(_parse_fields, _parse_embedded_message(fields, 7)[1]):
        value = _parse_embedded_message(entry, 2)
        text = (
            _get_last_value(_parse_embedded_message(value, 1), 1, b"").decode()
            if value[1]
            else None
        )
        attributes[_get_last_value(entry, 1, b"").decode()] = text
    return {
        "trace_id": _get_last_value(fields, 1, b""),
        "span_id": _get_last_value(fields, 2, b""),
        "parent_span_id": _get_last_value(fields, 3, b""),
        "start_time": decode_timestamp(5),
        "end_time": decode_timestamp(6),
        "status_code": (
            _get_last_value(_parse_embedded_message(fields, 11), 1, 0)
            if fields[11]
            else None
        ),
        "attributes": attributes,
    }


def decode_batch(payload: bytes | None) -> list[dict] | None:
    """Decode a payload into raw spans, returning None if it is missing or corrupt."""
    try:
        return (
            None
            if payload is None
            else [_decode_span(_parse_fields(s)) for s in _parse_fields(payload)[1]]
        )
    except (ValueError, StopIteration):
        return None
