"""Tests for decoding collector batches into typed spans. The corrupt payloads are synthetic."""

import random

import pytest
from spanloom.settings import AttributeKeys
from spanloom.sources.batches import decode_batches
from tests.support.rows import frame, raw_span
from tests.support.wire import (
    encode_batch,
    encode_attribute,
    encode_length_delimited_field,
    encode_varint_field,
    encode_span,
)

VALID_SPAN = raw_span(1, 1, None)


def decode_payloads(spark, *payloads):
    batches_df = frame(
        spark, "span_batches", [{"payload": payload} for payload in payloads]
    )
    return decode_batches(batches_df.coalesce(1)).collect()


def test_attribute_keys_must_be_tuples():
    with pytest.raises(ValueError, match="tuple"):
        AttributeKeys(host="host")


def test_partially_corrupt_payload_yields_no_spans(spark):
    valid = encode_batch([VALID_SPAN, VALID_SPAN])
    invalid_utf8 = encode_length_delimited_field(
        1,
        encode_length_delimited_field(
            7,
            encode_length_delimited_field(
                1, encode_length_delimited_field(1, b"\xff\xfe")
            ),
        ),
    )
    truncated_timestamp = encode_length_delimited_field(
        1, encode_length_delimited_field(5, b"\x08")
    )
    corrupt_payloads = [
        valid[:-1],
        valid + b"\x00",
        valid + invalid_utf8,
        valid + truncated_timestamp,
    ]
    rows = decode_payloads(spark, None, b"", valid, *corrupt_payloads)
    assert [row.status for row in rows] == ["missing", "ok", "ok", *["corrupt"] * 4]
    assert [row.spans and len(row.spans) for row in rows] == [None, [], 2, *[None] * 4]
    assert [row.payload for row in rows[3:]] == corrupt_payloads


def test_chunked_decoding_of_large_payloads_preserves_row_alignment(spark):
    long_operation = "x" * 500_000
    valid_payloads = [
        encode_batch([raw_span(1, index, None, operation=long_operation)])
        for index in range(30)
    ]
    payloads = [
        payload[: -1 if index % 3 else None]
        for index, payload in enumerate(valid_payloads)
    ]
    for index, row in enumerate(decode_payloads(spark, *payloads)):
        if index % 3:
            assert (row.spans, row.payload) == (None, payloads[index])
        else:
            assert (row.spans[0].span_id[-1], row.payload) == (index, None)


def test_zero_timestamp_differs_from_unset_timestamp(spark):
    (row,) = decode_payloads(
        spark, encode_length_delimited_field(1, encode_length_delimited_field(5))
    )
    assert (row.spans[0].start_time, row.spans[0].end_time) == ((0, 0), None)


def test_skips_unknown_fields_and_merges_duplicates_per_protobuf_rules(spark):
    fields = (
        encode_varint_field(99, 1),
        encode_length_delimited_field(
            7,
            encode_attribute("a", "old"),
            encode_attribute("b", "text"),
            encode_attribute("c", None),
        ),
        encode_span({**VALID_SPAN, "attributes": {"a": "new", "b": None, "c": ""}}),
        encode_length_delimited_field(4, b"\xff is fine in a field that nobody reads"),
        encode_length_delimited_field(2, b"last one"),
        encode_length_delimited_field(6, encode_varint_field(1, -7)),
        encode_length_delimited_field(11),
    )
    ((merged_span, empty_span),) = [
        row.spans
        for row in decode_payloads(
            spark,
            encode_length_delimited_field(1, *fields)
            + encode_length_delimited_field(1),
        )
    ]
    assert merged_span.attributes == {"a": "new", "b": None, "c": ""}
    assert (merged_span.span_id, merged_span.end_time, merged_span.status_code) == (
        b"last one",
        (-7, 10),
        0,
    )
    assert empty_span == (b"", b"", b"", None, None, None, {})
