"""Tests for the span store and its retention job."""

from pathlib import Path

import pytest

from spanloom.functions.time import HOUR_MS
from spanloom.plans import retention
from spanloom.sources import files
from spanloom.sources.span_store import SpanStore
from tests.support.rows import (
    append_file,
    ms_to_datetime,
    frame,
    assign_log_positions,
    read_parquet_rows,
    span,
    read_text_output,
)

CUTOFF_MS = 3 * HOUR_MS + 500
ARRIVALS = [
    ("ancient", -1),
    ("endless", 0),
    ("old", 10),
    ("endless", HOUR_MS),
    ("just-too-old", CUTOFF_MS - 1),
    ("just-in-time", CUTOFF_MS),
    ("endless", 4 * HOUR_MS),
    ("new", CUTOFF_MS + HOUR_MS),
]
RECORDS = [
    span(trace, "op", 0, append_time=ms_to_datetime(ms)) for trace, ms in ARRIVALS
]
KEPT = [2, 4, 6, 7, 8]


def create_populated_store(spark, path, loads):
    store = SpanStore(spark, str(path))
    retention.append_log(store, frame(spark, "span_log", RECORDS), loads)
    return store


def collect_seqs(df):
    return sorted(row.seq for row in df.select("seq").collect())


def test_expires_whole_traces_and_rewrites_partitions_only_when_needed(
    either_spark, tmp_path
):
    store = create_populated_store(either_spark, tmp_path, loads=len(RECORDS))
    unchanged_files = list(tmp_path.glob(f"*/hour_ms={HOUR_MS}/part-*"))
    assert sorted(retention.expire_traces(store).collect()) == [
        (-HOUR_MS, 1, 0, True),
        (0, 1, 1, True),
        (HOUR_MS, 0, 1, False),
        (3 * HOUR_MS, 1, 1, True),
        (4 * HOUR_MS, 0, 2, True),
    ]
    assert (
        collect_seqs(store.read())
        == sorted(seq for (seq,) in read_parquet_rows(tmp_path, "seq"))
        == KEPT
    )
    assert list(tmp_path.glob(f"*/hour_ms={HOUR_MS}/part-*")) == unchanged_files
    assert len(list(tmp_path.glob(f"*/hour_ms={4 * HOUR_MS}/part-*"))) == 1

    paths_before = sorted(tmp_path.rglob("*"))
    assert not any(
        partition.rewritten for partition in retention.expire_traces(store).collect()
    )
    assert sorted(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("step", ["rename", "remove_own"])
def test_interrupted_retention_run_can_be_retried(spark, tmp_path, monkeypatch, step):
    store = create_populated_store(spark, tmp_path, loads=2)
    original_step = getattr(files, step)

    def fail_on_store_path(session, path, *args, **kwargs):
        if path.startswith(store.path):
            raise OSError("made-up failure")
        original_step(session, path, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(files, step, fail_on_store_path)
        retention.expire_traces(store)
    reopened_store = SpanStore(spark, store.path)
    assert collect_seqs(reopened_store.read()) in (
        KEPT,
        list(range(1, len(RECORDS) + 1)),
    )
    retention.expire_traces(reopened_store)
    assert collect_seqs(reopened_store.read()) == KEPT


def test_lists_superseded_folders_and_does_not_reload_expired_spans(spark, tmp_path):
    log_path = append_file(tmp_path / "log", "span_log", assign_log_positions(RECORDS))
    retention.store_span_log(spark, log_path, str(tmp_path))
    retention.expire_span_store(
        spark, str(tmp_path / retention.SPAN_STORE), str(tmp_path)
    )
    superseded = [
        Path(line)
        for line in read_text_output(
            tmp_path / retention.SUPERSEDED_FOLDERS
        ).splitlines()
    ]
    assert sorted(
        seq for folder in superseded for (seq,) in read_parquet_rows(folder, "seq")
    ) == [1, 2, 3, 5, 6]

    late_span = span("straggler", "op", 0, append_time=ms_to_datetime(CUTOFF_MS))
    append_file(
        tmp_path / "log", "span_log", assign_log_positions([late_span], first_seq=9)
    )
    assert collect_seqs(retention.store_span_log(spark, log_path, str(tmp_path))) == [
        *KEPT,
        9,
    ]


def test_retention_handles_empty_store(spark, tmp_path):
    store = SpanStore(spark, str(tmp_path))
    retention.append_log(store, frame(spark, "span_log", []))
    assert retention.expire_traces(store).collect() == store.read().collect() == []
