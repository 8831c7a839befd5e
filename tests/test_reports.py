"""Tests for text reports, listings, archives and exports."""

import gzip

import pytest

from spanloom.catalog import QUERIES
from spanloom.plans import archive, reconstruction, views
from spanloom.settings import SMALL_INPUT_BYTES
from spanloom.sources import schemas
from spanloom.sources.logs import table_path
from spanloom.sources.sinks import AVRO
from spanloom.streaming import reporting, updates
from tests.support import by_hand
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    MS,
    SECOND,
    append_file,
    assign_log_positions,
    raw_span,
    read_parquet_rows,
    span,
    read_table_records,
    read_text_output,
)
from tests.support.sessions import create_session
from tests.support.wire import encode_batch

T = 100 * SECOND
TRACE_ID = f"{1:032x}"
CALLS = [
    raw_span(1, 2, 1, T + MS, T + 3 * MS, operation="Größe.get"),
    raw_span(1, 1, None, T + 7, T + 9 * MS, operation="Shop.buy"),
]

FIRST_LISTING = (
    f"Trace with id {TRACE_ID}\n100001 : 100003 für Größe.get mit Anzahl 1\n"
)
FINAL_LISTING = f"{FIRST_LISTING}100000 : 100009 für Shop.buy mit Anzahl 1\n"
FIRST_REPORT = (
    f"New trace with 1 spans (id: {TRACE_ID}, traceCount: 1)\n"
    f"100001000000 : 100003 für Größe.get mit Anzahl 1 und Trace Id {TRACE_ID}\n"
)
FINAL_REPORT = (
    f"New trace with 2 spans (id: {TRACE_ID}, traceCount: 1)\n"
    f"100000000007 : 100009 für Shop.buy mit Anzahl 1 und Trace Id {TRACE_ID}\n"
    f"100001000000 : 100003 für Größe.get mit Anzahl 1 und Trace Id {TRACE_ID}\n"
)


@pytest.fixture
def batches(tmp_path):
    records = assign_log_positions([{"payload": encode_batch(CALLS)}])
    return append_file(tmp_path / "batches", "span_batches", records)


def test_report_is_ordered_by_start_time_and_listing_by_arrival(
    spark, batches, tmp_path
):
    reconstruction.backfill(spark, batches, str(tmp_path))
    reconstruction.list_reduced_traces(spark, str(tmp_path / "spans"), str(tmp_path))
    assert read_text_output(tmp_path / "report") == FINAL_REPORT
    assert read_text_output(tmp_path / "listing") == FINAL_LISTING


@pytest.mark.parametrize(
    ("table", "layout"), [("trace_log", "nested"), ("flat_trace_log", "flat")]
)
def test_streaming_report_detects_layout(spark, sample_dir, tmp_path, table, layout):
    source = table_path(sample_dir, table)
    checkpoint = f"{tmp_path}/checkpoint"
    reporting.report_live(spark, source, str(tmp_path), checkpoint).catch_up()
    expected = [
        (r["seq"], layout, len(r["span_list"]))
        for r in read_table_records(sample_dir, table)
    ]
    assert (
        sorted(read_parquet_rows(tmp_path / "summaries", "seq", "layout", "span_count"))
        == expected
    )


def test_streaming_stages_write_every_update_to_listing_and_report(
    spark, batches, tmp_path
):
    job = reporting.batches_to_report(
        spark, batches, str(tmp_path), str(tmp_path / "checkpoint")
    )
    with job.start(interval_ms=100):
        job.drain()
    assert not spark.streams.active
    assert read_text_output(tmp_path / "listing") == FIRST_LISTING + FINAL_LISTING
    assert read_text_output(tmp_path / "report") == FIRST_REPORT + FINAL_REPORT


def test_span_archive_uses_published_column_names_and_utc_hour_partitions(
    spark, tmp_path
):
    records = [
        span("t", "A", 90_000 * SECOND),
        span("t", "A", -1),
        {"trace_id": "empty"},
    ]
    source = append_file(tmp_path / "log", "span_log", assign_log_positions(records))
    for _ in range(2):
        assert archive.archive_span_log(spark, source, str(tmp_path)).count() == 2

    archive_dir = tmp_path / archive.SPAN_ARCHIVE
    avro_files = sorted(archive_dir.rglob("*.avro"))
    assert [str(file.parent.relative_to(archive_dir)) for file in avro_files] == [
        "event_date=1969-12-31/event_hour=23",
        "event_date=1970-01-02/event_hour=1",
    ]
    columns = spark.read.format(AVRO).load(str(avro_files[0])).columns
    assert columns == ["seq", *schemas.PUBLISHED_SPAN.names]
    assert read_parquet_rows(
        tmp_path / reconstruction.QUARANTINED_SPANS, "seq", "reason"
    ) == [(3, "incomplete")]


def test_archive_rejects_unknown_trace_layout(spark, awkward_dir, tmp_path):
    sources = [table_path(awkward_dir, table) for table in ("trace_log", "span_log")]
    with pytest.raises(ValueError, match="known layout"):
        archive.archive_trace_logs(spark, sources, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_queries_run_on_exported_pipeline_output(either_spark, awkward_dir, tmp_path):
    reconstruction.backfill(
        either_spark, table_path(awkward_dir, "span_batches"), str(tmp_path)
    )
    exported = archive.export_tables(either_spark, str(tmp_path), f"{tmp_path}/data")
    assert list(exported) == ["span_log", "trace_log"]

    expected_spans = by_hand.translate(read_table_records(awkward_dir, "span_batches"))
    actual = exported["span_log"].select("seq", "span_id").collect()
    assert_same_rows(
        actual, enumerate((record["span_id"] for record in expected_spans), 1)
    )
    assert_same_rows(
        QUERIES["reconstruct_reduced_traces"](
            either_spark, f"{tmp_path}/data"
        ).collect(),
        views.flat_traces(exported["trace_log"], views.TIMING_FIELDS).collect(),
    )


def test_large_micro_batches_compress_listing_without_changing_content(spark, tmp_path):
    records = assign_log_positions(
        [span(f"t{n % 3}", f"Shop.step{n % 20}", n * 20 * MS) for n in range(300)]
    )
    plain_dir = tmp_path / "plain"
    gzip_dir = tmp_path / "packed"
    for session, sink in (spark, plain_dir), (
        create_session(spark, {SMALL_INPUT_BYTES.key: -1}),
        gzip_dir,
    ):
        for chunk in records[:150], records[150:]:
            source = append_file(sink / "spans", "span_log", chunk)
            updates.publish_every_update(
                session, source, str(sink), f"{sink}/state"
            ).catch_up()
    compressed = b"".join(
        file.read_bytes() for file in (gzip_dir / "listing").rglob("part-*.txt.gz")
    )
    listing = read_text_output(plain_dir / "listing")
    assert sorted(gzip.decompress(compressed).decode().split("Trace")) == sorted(
        listing.split("Trace")
    )
    assert len(compressed) < len(listing) / 10
    actual, expected = (
        {r["seq"]: r for r in read_parquet_rows(sink / "traces")}
        for sink in (gzip_dir, plain_dir)
    )
    assert actual == expected and len(actual) == len(records)
