"""Test the command-line interface."""

from pathlib import Path

import pytest

from spanloom.catalog import BATCH_JOBS, LIVE_JOBS, QUERIES
from spanloom.cli import build_parser, main
from tests.support.rows import (
    SECOND,
    append_file,
    assign_log_positions,
    raw_span,
    read_parquet_rows,
    span,
)

COMMAND_KINDS = {
    "batch": (BATCH_JOBS, 2),
    "live": (LIVE_JOBS, 3),
    "query": (QUERIES, 1),
}


@pytest.fixture
def span_log(spark, tmp_path):
    records = [
        span("t", "a.Find", SECOND),
        span("u", "a.Find", 9 * SECOND),
        span("v", "b", 10**11),
    ]
    return append_file(
        tmp_path / "span_log.parquet", "span_log", assign_log_positions(records)
    )


@pytest.mark.parametrize("kind", COMMAND_KINDS)
def test_every_job_has_a_documented_command(kind):
    parser, (jobs, num_paths) = build_parser(), COMMAND_KINDS[kind]
    catalogue = (Path(__file__).parents[1] / "docs/catalogue.md").read_text("utf-8")
    for name, job in jobs.items():
        assert parser.parse_args([kind, name, *["somewhere"] * num_paths]).job is job
        assert f"| `{name}` |" in catalogue


def test_batch_job_accepts_window_size(span_log, tmp_path):
    main(["batch", "reconstruct", span_log, str(tmp_path), "--window-ms", "10000"])
    assert sorted(
        read_parquet_rows(tmp_path / "traces", "trace_id", "trace_count")
    ) == [("t", 2), ("v", 1)]


def test_batch_job_accepts_attribute_keys(spark, tmp_path):
    record = raw_span(
        1, 1, None, attributes={"name": "op", "node": "h", "application_name": "app"}
    )
    source = append_file(tmp_path / "raw", "raw_spans", assign_log_positions([record]))
    key_args = ["--operation-keys", "name", "--host-keys", "host", "node"]
    main(["batch", "translate-raw", source, str(tmp_path), *key_args])
    assert read_parquet_rows(tmp_path / "spans", "operation_name", "hostname") == [
        ("op", "h")
    ]


def test_live_job_can_catch_up_and_stop(span_log, tmp_path):
    paths = [span_log, str(tmp_path), str(tmp_path / "checkpoint")]
    main(["live", "reconstruct-on-close", *paths, "--catch-up"])
    assert sorted(read_parquet_rows(tmp_path / "traces", "trace_id")) == [
        ("t",),
        ("u",),
    ]


def test_query_accepts_parameters_and_writes_output(span_log, tmp_path):
    search_args = ["--text", "A.find", "--min-duration-ms", "0", "--min-apps", "1"]
    main(
        [
            "query",
            "search_traces",
            str(tmp_path),
            *search_args,
            "--output",
            str(tmp_path),
        ]
    )
    assert sorted(read_parquet_rows(tmp_path / "search_traces", "trace_id")) == [
        ("t",),
        ("u",),
    ]
