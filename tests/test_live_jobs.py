"""Test streaming job output and state across micro-batches."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spanloom.plans.reconstruction import QUARANTINED_SPANS
from spanloom.settings import (
    HOT_KEY_ROWS,
    SMALL_INPUT_BYTES,
    STEP_BYTES_PER_CORE,
    Windowing,
)
from spanloom.sources.sinks import run_concurrently
from spanloom.sources.upserts import DEFAULT_PARTITION_MS
from spanloom.streaming import (
    closed_windows,
    deliveries,
    queries,
    sessions,
    silence,
    updates,
)
from spanloom.streaming.microbatch import MicroBatch
from tests.support.rows import (
    MS,
    SECOND,
    append_file,
    ms_to_datetime,
    assign_log_positions,
    raw_span,
    read_parquet_rows,
    span,
)
from tests.support.sessions import create_session

T = 100 * SECOND
LARGE_INPUT_SETTINGS = {SMALL_INPUT_BYTES.key: 5_000}


class LiveJobHarness:
    """Append records to a log and restart the job from its checkpoint to process them."""

    def __init__(self, spark, base_dir, job, table="span_log", settings=None):
        self.folder = base_dir
        self.table = table
        self.batches = 0
        self.next_seq = 1
        session = create_session(
            spark, {"spark.sql.shuffle.partitions": 2, **(settings or {})}
        )
        self.build = partial(
            job, session, f"{base_dir}/log", str(base_dir), f"{base_dir}/checkpoint"
        )

    def __call__(self, *records):
        append_file(
            self.folder / "log",
            self.table,
            assign_log_positions(records, self.next_seq),
        )
        self.batches, self.next_seq = self.batches + 1, self.next_seq + len(records)
        self.build().catch_up()

    def carried(self, state_name, *columns):
        state_dir = self.folder / f"checkpoint/carried/{(self.batches - 1) % 2}"
        return read_parquet_rows(state_dir / state_name, *columns)


@pytest.mark.parametrize(
    "job", [closed_windows.publish_on_close, closed_windows.publish_on_watermark]
)
def test_publishes_trace_once_on_window_close(spark, tmp_path, job):
    harness = LiveJobHarness(spark, tmp_path, job)
    harness(span("t", "A", T), span("next", "B", T + 6 * SECOND - 1))
    assert read_parquet_rows(tmp_path / "traces") == []
    harness(span("u", "A", T), span("next", "B", T + 6 * SECOND))
    harness(span("late", "A", T))
    assert read_parquet_rows(tmp_path / "traces", "trace_id", "trace_count") == [
        ("t", 2)
    ]
    assert read_parquet_rows(tmp_path / QUARANTINED_SPANS, "trace_id", "reason") == [
        ("late", "late")
    ]
    assert harness.carried("calls", "trace_id", "request_count") == [("next", 2)]


def test_max_lead_prevents_future_timestamps_from_closing_windows(spark, tmp_path):
    job = partial(closed_windows.publish_on_close, windowing=Windowing(max_lead_ms=500))
    harness = LiveJobHarness(spark, tmp_path, job)
    harness(span("ahead", "B", 9 * T, append_time=ms_to_datetime(105_499)))
    harness(
        span("t", "A", T, append_time=ms_to_datetime(105_499)),
        span("ahead", "B", 9 * T, append_time=ms_to_datetime(105_500)),
        span("late", "A", T, append_time=ms_to_datetime(105_500)),
    )
    assert read_parquet_rows(tmp_path / "traces", "trace_id", "trace_count") == [
        ("t", 1)
    ]
    assert harness.carried("calls", "trace_id", "request_count") == [("ahead", 2)]


def test_evicts_state_for_closed_windows(spark, tmp_path):
    harness = LiveJobHarness(spark, tmp_path, updates.publish_every_update)
    harness(span("t", "A", T), span("t", "A", T), {"trace_id": "empty"})
    assert harness.carried("calls", "trace_id", "request_count") == [("t", 2)]

    harness(span("next", "B", 2 * T), span("t", "A", T))
    assert harness.carried("calls", "trace_id") == [("next",)]
    assert harness.carried("shapes", "window_ms") == [(200_000,)]
    quarantined = read_parquet_rows(tmp_path / QUARANTINED_SPANS, "seq", "reason")
    assert sorted(quarantined) == [(3, "incomplete"), (5, "late")]


def count_input_scans(records, spark, base_dir, job, settings):
    """Count how many times a job scans a log of ``records``, based on ``numInputRows``."""
    log_dir = append_file(base_dir / "log", "span_log", assign_log_positions(records))
    session = create_session(spark, {"spark.sql.shuffle.partitions": 2, **settings})
    (stage,) = job(session, log_dir, str(base_dir), f"{base_dir}/checkpoint").stages
    query = stage.trigger(availableNow=True).start()
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress) / len(
        records
    )


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_SETTINGS])
def test_publish_every_update_scans_backlog_three_times(spark, tmp_path, settings):
    records = [span(f"t{n // 4}", f"op{n % 3}", T + n * 100 * MS) for n in range(600)]
    assert (
        count_input_scans(
            records, spark, tmp_path, updates.publish_every_update, settings
        )
        == 3
    )
    assert len(read_parquet_rows(tmp_path / "traces")) == len(records)


@pytest.mark.parametrize("settings", [{}, {SMALL_INPUT_BYTES.key: -1}])
def test_open_windows_resume_after_backlog_with_duplicate_and_invalid_records(
    spark, tmp_path, settings
):
    harness = LiveJobHarness(
        spark, tmp_path, updates.publish_every_update, settings=settings
    )
    duplicate = span("t", "A", 2 * T, span_id="x")
    closed_window_spans = [span("old", "A", T)] * 6
    harness(
        *closed_window_spans,
        duplicate,
        duplicate,
        span("late", "A", T),
        {},
        span(None, "A", 9 * T),
    )
    assert harness.carried("calls", "trace_id", "request_count") == [("t", 2)]
    assert harness.carried("shapes", "window_ms", "trace_count") == [(200_000, 2)]

    harness()
    harness(span("overtaken", "A", 2 * T, seq=11), duplicate)
    published = sorted(
        read_parquet_rows(tmp_path / "traces", "seq", "trace_id", "trace_count")
    )
    assert published[len(closed_window_spans) :] == [
        (7, "t", 1),
        (8, "t", 2),
        (13, "t", 3),
    ]
    assert harness.carried("calls", "trace_id", "request_count") == [("t", 3)]
    quarantined = sorted(
        read_parquet_rows(tmp_path / QUARANTINED_SPANS, "seq", "reason")
    )
    assert quarantined == [
        (9, "late"),
        (10, "incomplete"),
        (11, "incomplete"),
        (11, "out_of_order"),
    ]


@pytest.mark.parametrize(("hot_rows", "passes"), [(40, 3), (39, 4)])
def test_publish_per_commit_adds_one_hot_key_scan_if_window_exceeds_threshold(
    spark, tmp_path, hot_rows, passes
):
    records = [span(f"t{n // 4}", f"op{n % 3}", T + n * 100 * MS) for n in range(600)]
    settings = {**LARGE_INPUT_SETTINGS, HOT_KEY_ROWS.key: hot_rows}
    assert (
        count_input_scans(
            records, spark, tmp_path, updates.publish_per_commit, settings
        )
        == passes
    )


@pytest.mark.parametrize("hot_rows", [100, 2])
def test_publish_per_commit_counts_duplicates_and_tolerates_clock_rollback(
    spark, tmp_path, hot_rows
):
    def make_span(append_ms, operation="A"):
        return span(
            "t",
            operation,
            T,
            span_id=operation.lower(),
            append_time=ms_to_datetime(append_ms),
        )

    settings = {SMALL_INPUT_BYTES.key: -1, HOT_KEY_ROWS.key: hot_rows}
    harness = LiveJobHarness(
        spark, tmp_path, updates.publish_per_commit, settings=settings
    )
    harness(
        make_span(0),
        make_span(0),
        make_span(2_000, "B"),
        span(None, "A", T),
        make_span(1_999),
    )
    harness()
    harness({}, make_span(4_000), make_span(3_999, "B"))
    table_df = updates.committed_update_table(spark, str(tmp_path)).read()
    result_df = table_df.select(
        "commit_ms", "seq.seq", "updates", "spans.span_id", "spans.request_count"
    )
    assert sorted(result_df.collect()) == [
        (0, 5, 3, ["a", "b"], [3, 1]),
        (2_000, 8, 2, ["a", "b"], [4, 2]),
        (4_000, 7, 1, ["a", "b"], [4, 1]),
    ]


def test_publish_per_trigger_counts_each_updated_trace_once_per_micro_batch(
    spark, tmp_path
):
    harness = LiveJobHarness(spark, tmp_path, updates.publish_per_trigger)
    harness(span("t", "A", T), span("t", "A", T), span("u", "A", T), span("v", "B", T))
    harness(span("t", "A", T), span("t", "A", T))
    published = read_parquet_rows(tmp_path / "traces", "seq", "trace_id", "trace_count")
    assert sorted(published) == [(3, "t", 2), (4, "v", 1), (6, "t", 3)]


def test_wall_clock_commits_coalesce_updates_by_processing_time(spark, tmp_path):
    minutes = [0, 0, 0, 1, 2, 3, 4, 5, 6]
    records = assign_log_positions(
        [span("t", "A", T, append_time=ms_to_datetime(60_000 * n)) for n in minutes]
    )
    append_file(tmp_path / "span_log.parquet", "span_log", records)
    published = sorted(
        queries.wall_clock_commit_stream(spark, str(tmp_path), pace=60).collect()
    )
    assert 1 < len(published) < len(set(minutes))
    assert [row.trace_count for row in published] == list(range(1, len(published) + 1))
    assert published[-1].spans == f"1:{len(minutes)}"


def test_quarantines_out_of_order_records(spark, tmp_path):
    harness = LiveJobHarness(spark, tmp_path, updates.publish_per_trigger)
    harness.next_seq = 10
    harness(span("t", "A", T))
    harness.next_seq = 5
    harness(span("overtaken", "B", T), span("u", "C", T, seq=11))
    assert sorted(read_parquet_rows(tmp_path / "traces", "trace_id")) == [
        ("t",),
        ("u",),
    ]
    assert read_parquet_rows(tmp_path / QUARANTINED_SPANS, "seq", "reason") == [
        (5, "out_of_order")
    ]


def test_sink_rejects_mismatched_checkpoint_or_windowing(spark, tmp_path):
    harness = LiveJobHarness(spark, tmp_path, closed_windows.publish_on_close)
    harness(span("t", "A", T))
    paths = (f"{tmp_path}/log", str(tmp_path), f"{tmp_path}/another-checkpoint")
    with pytest.raises(StreamingQueryException, match="belongs to another checkpoint"):
        closed_windows.publish_on_close(spark, *paths).catch_up()
    harness.build = partial(harness.build, windowing=Windowing(size_ms=10_000))
    with pytest.raises(StreamingQueryException, match="began with windowing"):
        harness(span("t", "A", T))


def test_backlog_runs_in_steps_and_restart_replays_only_failed_step(
    spark, tmp_path, monkeypatch
):
    original_commit, positions = MicroBatch.commit, []

    def fail_once_on_second_step(batch):
        original_commit(batch)
        positions.append(batch.position)
        if positions == [0, 1]:
            raise OSError("made-up failure")

    monkeypatch.setattr(MicroBatch, "commit", fail_once_on_second_step)
    small_step_settings = {STEP_BYTES_PER_CORE.key: 1}
    harness = LiveJobHarness(
        spark, tmp_path, closed_windows.publish_on_close, settings=small_step_settings
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        harness(
            span("t", "A", T), span("u", "A", T), span("v", "A", T), span("w", "A", T)
        )
    harness(span("next", "B", 2 * T))
    assert positions == [0, 1, 1, 2, 1_000]
    assert read_parquet_rows(tmp_path / "traces", "trace_id", "trace_count") == [
        ("t", 4)
    ]


def test_rows_written_per_micro_batch_stay_bounded(spark, tmp_path):
    def count_rows_written(job, table, stride_ns):
        harness, seen_files, row_counts = (
            LiveJobHarness(spark, tmp_path / table, job),
            set(),
            [],
        )
        for batch_id in range(10):
            start_times = [1_000 * T + batch_id * stride_ns] * 5 + [0] * (batch_id == 8)
            harness(
                *(
                    span(f"{batch_id}-{n}", "A", start)
                    for n, start in enumerate(start_times)
                )
            )
            files = set((harness.folder / table).rglob("part-*"))
            row_counts.append(
                sum(pq.read_metadata(file).num_rows for file in files - seen_files)
            )
            seen_files |= files
        return row_counts

    runs = [
        partial(
            count_rows_written,
            updates.track_open_traces,
            updates.LIVE_TRACES,
            10 * SECOND,
        ),
        partial(
            count_rows_written,
            updates.publish_per_commit,
            updates.COMMITTED_UPDATES,
            10 * SECOND,
        ),
        partial(
            count_rows_written, sessions.track_sessions, sessions.SESSIONS, 200 * SECOND
        ),
    ]
    for row_counts in run_concurrently(spark, runs):
        assert 5 <= max(row_counts[4:]) <= max(row_counts[:4]) + 1


def test_known_shapes_do_not_realert_after_alerts_are_archived(spark, tmp_path):
    harness = LiveJobHarness(spark, tmp_path, closed_windows.alert_on_new_shapes)
    harness(span("t", "A", T), span("u", "A", 2 * T))
    (alerts_dir,) = (tmp_path / closed_windows.SHAPE_ALERTS).glob("batch-*")
    assert read_parquet_rows(alerts_dir.rename(tmp_path / "archived"), "trace_id") == [
        ("t",)
    ]
    harness(span("v", "B", 2 * T), span("w", "C", 3 * T))
    assert read_parquet_rows(tmp_path / closed_windows.SHAPE_ALERTS, "trace_id") == [
        ("v",)
    ]


def test_late_span_merges_two_sessions_without_leaving_stale_rows(spark, tmp_path):
    boundary_ns = DEFAULT_PARTITION_MS * MS
    harness = LiveJobHarness(spark, tmp_path, sessions.track_sessions)
    table = sessions.session_table(spark, str(tmp_path))
    harness(
        span("t", "A", boundary_ns - 4 * SECOND),
        span("t", "B", boundary_ns + 4 * SECOND),
    )
    assert [row.spans for row in table.read().collect()] == [1, 1]
    harness(span("t", "A", boundary_ns))
    assert [row.spans for row in table.read().collect()] == [3]


def test_silence_alert_opens_on_timeout_and_closes_when_spans_resume(spark, tmp_path):
    def make_span(host, append_ms):
        return span("t", "A", T, hostname=host, append_time=ms_to_datetime(append_ms))

    harness = LiveJobHarness(spark, tmp_path, silence.alert_on_silence)
    table = silence.silence_table(spark, str(tmp_path))
    harness(make_span("quiet", 1_000), make_span("busy", 61_000))
    assert table.read().collect() == []
    harness(make_span("busy", 61_001))
    assert table.read().collect() == [("app", "quiet", 1_000, None)]
    harness(make_span("quiet", 61_001))
    assert table.read().collect() == [("app", "quiet", 1_000, 61_001)]


def test_duplicate_refreshes_dedup_ttl_and_expired_state_is_evicted(spark, tmp_path):
    def make_span(span_id, append_ms):
        return span("t", "A", T, span_id=span_id, append_time=ms_to_datetime(append_ms))

    harness = LiveJobHarness(spark, tmp_path, deliveries.drop_redeliveries)
    harness(make_span("old", 0), make_span("x", 0), make_span("x", 60_000))
    harness(make_span("x", 120_000), make_span("x", 180_001))
    assert sorted(read_parquet_rows(tmp_path / "spans", "seq")) == [(1,), (2,), (5,)]
    assert harness.carried("recent", "span_id") == [("x",)]


def test_links_calls_in_either_arrival_order_and_evicts_expired_spans(spark, tmp_path):
    harness = LiveJobHarness(spark, tmp_path, deliveries.link_calls, "raw_spans")
    harness(raw_span(1, 2, 1, append_time=ms_to_datetime(0)))
    harness(
        raw_span(1, 1, None, append_time=ms_to_datetime(30_000)),
        raw_span(1, 3, 1, append_time=ms_to_datetime(60_000)),
        raw_span(1, 4, 1, append_time=ms_to_datetime(60_001)),
    )
    assert sorted(
        read_parquet_rows(tmp_path / "call_links", "callee_seq", "caller_seq")
    ) == [(1, 2), (3, 2)]
    assert sorted(harness.carried("recent", "seq")) == [(3,), (4,)]
