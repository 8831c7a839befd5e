"""Tests for Kafka ingestion and publishing, using synthetic messages. No broker is required."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, struct
from pyspark.sql.pandas.types import to_arrow_schema

from spanloom.operators import running
from spanloom.sources import schemas, scratch, topics
from spanloom.sources.layouts import nested_trace_records
from spanloom.sources.logs import read_log, read_table
from spanloom.sources.sinks import AVRO
from spanloom.streaming import brokers
from tests.support.by_hand import group_rows
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    append_file,
    ms_to_datetime,
    assign_log_positions,
    read_parquet_rows,
    span,
)

POSITION_COLUMNS = ("partition", "offset")


def test_parse_address_extracts_brokers_topic_and_options():
    assert topics.parse_address(
        "kafka://a.invalid:1,b.invalid:2/spans?minPartitions=9"
    ) == (
        "spans",
        {"kafka.bootstrap.servers": "a.invalid:1,b.invalid:2", "minPartitions": "9"},
    )


@pytest.mark.parametrize(
    "address", ["/logs/spans", "kafka://a.invalid:1", "kafka:///spans"]
)
def test_parse_address_rejects_invalid_addresses(address):
    with pytest.raises(ValueError, match="kafka://"):
        topics.parse_address(address)


def write_messages(topic_dir, file_number, positions):
    """Write a Parquet file with one message per (partition, offset, timestamp_ms) tuple.

    ``file_number`` is used as both the file name and its modification time.
    """
    messages = [
        (*position, ms_to_datetime(ms), None, str(ms).encode())
        for *position, ms in positions
    ]
    columns = list(map(list, zip(*messages, strict=True)))
    topic_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(columns, schema=to_arrow_schema(topics.MESSAGE_SCHEMA)),
        topic_dir / str(file_number),
    )
    os.utime(topic_dir / str(file_number), (file_number, file_number))


def test_low_volume_partition_is_buffered_until_lagging_partition_catches_up(
    spark, tmp_path
):
    def ingest_and_read_positions():
        topic = f"{tmp_path}/topic"
        checkpoint = f"{tmp_path}/checkpoint"
        brokers.land_topic(
            spark, topic, str(tmp_path), checkpoint, max_per_trigger=1
        ).catch_up()
        return [
            row[1:]
            for row in sorted(
                read_parquet_rows(tmp_path / "batches", "seq", *POSITION_COLUMNS)
            )
        ]

    write_messages(tmp_path / "topic", 1, [(0, 0, 1), (0, 1, 3), (1, 7, 3), (1, 8, 90)])
    write_messages(tmp_path / "topic", 2, [(0, 2, 3), (2, 0, 2), (2, 1, 50)])
    write_messages(tmp_path / "topic", 3, [(0, 3, 3), (0, 4, 60)])
    in_time_order = [
        (0, 0),
        (2, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 7),
        (2, 1),
        (0, 4),
        (1, 8),
    ]
    assert ingest_and_read_positions() == in_time_order
    assert [
        len(read_parquet_rows(batch))
        for batch in sorted(tmp_path.glob("batches/batch-*"))
    ] == [0, 2, 7]

    write_messages(tmp_path / "topic", 4, [(1, 9, 200)])
    write_messages(tmp_path / "topic", 5, [(0, 5, 100)])
    assert ingest_and_read_positions() == [*in_time_order, (0, 5), (1, 9)]


def test_messages_are_materialized_once_and_sequenced_without_sampling(
    large_spark, tmp_path, monkeypatch
):
    original_remove_own = scratch.files.remove_own
    materialized_rows = []

    def capture_rows_and_remove(spark, folder):
        materialized_rows.extend(
            row for row in read_parquet_rows(Path(folder)) if "value" in row
        )
        original_remove_own(spark, folder)

    def fail_if_called(*args):
        raise AssertionError("the messages were read for a probe")

    monkeypatch.setattr(scratch.files, "remove_own", capture_rows_and_remove)
    monkeypatch.setattr(running, "hot_keys", fail_if_called)
    monkeypatch.setattr(type(large_spark.range(0)), "approxQuantile", fail_if_called)
    high_volume = [(0, n, n) for n in range(60)]
    low_volume = [(1, n, 10 * n) for n in range(6)]
    write_messages(tmp_path / "topic", 1, high_volume[:30] + low_volume)
    write_messages(tmp_path / "topic", 2, high_volume[30:])
    paths = (f"{tmp_path}/topic", str(tmp_path), f"{tmp_path}/checkpoint")
    brokers.land_topic(large_spark, *paths, max_per_trigger=1).catch_up()

    in_time_order = sorted(
        high_volume + low_volume, key=lambda message: (message[2], message[0])
    )
    expected = [(seq, *message[:2]) for seq, message in enumerate(in_time_order, 1)]
    assert (
        sorted(read_parquet_rows(tmp_path / "batches", "seq", *POSITION_COLUMNS))
        == expected
    )
    assert len(materialized_rows) == len(expected)


def test_ingests_empty_duplicate_and_same_timestamp_messages(either_spark, tmp_path):
    tied_messages = [
        {"partition": n % 2, "offset": n // 2, "timestamp": ms_to_datetime(5)}
        for n in range(40)
    ]
    # The value is synthetic and deliberately not a valid span.
    malformed = {
        "partition": 0,
        "offset": 20,
        "timestamp": ms_to_datetime(6),
        "key": b"t",
        "value": b"?",
    }
    (tmp_path / "topic").mkdir()
    for file_number, messages in enumerate(
        [tied_messages[:20], [], tied_messages[20:], [malformed] * 2], 1
    ):
        file = tmp_path / f"topic/{file_number}"
        pq.write_table(
            pa.Table.from_pylist(messages, to_arrow_schema(topics.MESSAGE_SCHEMA)), file
        )
        os.utime(file, (file_number, file_number))
    paths = (f"{tmp_path}/topic", str(tmp_path), f"{tmp_path}/checkpoint")
    brokers.land_topic(
        either_spark, *paths, content="spans", max_per_trigger=1
    ).catch_up()

    expected = [(n + 1, n // 20, n % 20, None, None) for n in range(40)]
    expected += [(seq, 0, 20, "t", None) for seq in (41, 42)]
    assert (
        sorted(
            read_parquet_rows(
                tmp_path / "spans", "seq", *POSITION_COLUMNS, "trace_id", "span_id"
            )
        )
        == expected
    )


def test_published_spans_preserve_per_key_order_and_round_trip(either_spark, tmp_path):
    records = assign_log_positions(
        [span("hot" if n % 2 else f"t{n % 7}", "A", n) for n in range(60)]
    )
    log_path = f"{tmp_path}/log"
    topic = f"{tmp_path}/topic"
    for chunk in (records[:30], [*records[30:], {"seq": 99, "trace_id": "empty"}]):
        append_file(tmp_path / "log", "span_log", chunk[::-1])
        brokers.publish_log(
            either_spark, log_path, topic, f"{tmp_path}/out", content="spans"
        ).catch_up()
    assert read_parquet_rows(tmp_path / "quarantine/topic", "seq", "reason") == [
        (99, "incomplete")
    ]

    messages = sorted(
        read_parquet_rows(tmp_path / "topic"), key=lambda message: message["seq"]
    )
    assert [message["key"].decode() for message in messages] == [
        r["trace_id"] for r in records
    ]
    for key_group in group_rows(messages, "key"):
        assert len({message["partition"] for message in key_group}) == 1
    for partition in group_rows(messages, "partition"):
        assert [message["offset"] for message in partition] == list(
            range(len(partition))
        )

    job = brokers.land_topic(
        either_spark, topic, str(tmp_path), f"{tmp_path}/in", content="spans"
    )
    job.catch_up()
    ingested_df = read_log(either_spark, f"{tmp_path}/spans", schemas.SPAN_LOG)
    source_df = read_log(either_spark, log_path, schemas.SPAN_LOG)
    assert_same_rows(ingested_df.collect(), source_df.where("seq < 99").collect())


@pytest.fixture
def trace_records(spark, awkward_dir):
    return nested_trace_records(read_table(spark, awkward_dir, "trace_log")).drop(
        "layout"
    )


def test_traces_round_trip_through_avro_schema(spark, trace_records, tmp_path):
    schema = topics.avro_schema(schemas.PUBLISHED_TRACE)
    fields = schemas.TRACE.names
    published_df = trace_records.select(
        struct(*fields).cast(schemas.PUBLISHED_TRACE).alias("trace")
    )
    published_df.select("trace.*").write.save(
        f"{tmp_path}/avro", AVRO, avroSchema=schema
    )
    stored_df = spark.read.load(f"{tmp_path}/avro", AVRO, avroSchema=schema)
    assert "null" not in schema
    assert_same_rows(stored_df.collect(), trace_records.select(*fields).collect())


@pytest.mark.parametrize("encoding", ["avro", "json"])
def test_traces_round_trip_through_messages(spark, encoding, trace_records):
    if encoding == "avro" and not topics.has_avro(spark):
        pytest.skip("needs the spark-avro package")
    value = topics.encode_message_value("traces", 258, encoding).alias("value")
    messages_df = trace_records.select(
        "seq", "append_time", lit(b"key").alias("key"), value
    )
    assert messages_df.first().value.startswith(b"\0\0\0\1\2")
    decoded_df = topics.decode_messages(messages_df, "traces", encoding)
    assert_same_rows(decoded_df.collect(), trace_records.collect())

    for invalid_value in (None, b"\0"):
        malformed_df = messages_df.withColumn(
            "value", lit(invalid_value).cast("binary")
        )
        assert topics.decode_messages(malformed_df, "traces", encoding).first()[2:] == (
            "key",
            *[None] * 6,
        )
