"""Tests for reducing spans to traces, using worked examples and a brute-force reference."""

import math

import pytest

from spanloom.operators import changelog, lateness, traces
from spanloom.operators.event_time import with_window
from spanloom.operators.history import build_fragment_history
from spanloom.plans import reconstruction, views
from spanloom.settings import Windowing
from spanloom.sources import schemas
from spanloom.sources.layouts import trace_records
from spanloom.sources.logs import read_span_log, table_path
from spanloom.sources.scratch import materialize
from tests.support import by_hand
from tests.support.answers import parametrize_queries
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    MS,
    SECOND,
    append_file,
    assign_log_positions,
    read_parquet_rows,
    span,
    create_spans_df,
    start_time,
    read_table_records,
)

T = 100 * SECOND

# Each example holds the input spans in arrival order, the expected update per accepted span, and
# the expected final traces. Traces are given as (trace_id, trace_count, "span_id:request_count,...").
EXAMPLES = {
    "repeated calls merge, and every update counts": (
        [span("t", "A", T), span("t", "A", T + 2_323)],
        [("t", 1, "1:1"), ("t", 2, "1:2")],
        [("t", 1, "1:2")],
    ),
    "a further call adds one, whatever count it carries": (
        [span("t", "A", T, request_count=5), span("t", "A", T, request_count=7)],
        [("t", 1, "1:5"), ("t", 2, "1:6")],
        [("t", 1, "1:6")],
    ),
    "spans are sorted by nanoseconds, ties by arrival": (
        [span("t", "C", T + 13), span("t", "B", T), span("t", "A", T)],
        [("t", 1, "1:1"), ("t", 1, "2:1,1:1"), ("t", 1, "2:1,3:1,1:1")],
        [("t", 1, "2:1,3:1,1:1")],
    ),
    "a window edge cuts a trace": (
        [span("t", "A", T - 1), span("t", "A", T), span("t", "B", T + 7 * SECOND)],
        [("t", 1, "1:1"), ("t", 1, "2:1"), ("t", 1, "3:1")],
        [("t", 1, "1:1"), ("t", 1, "2:1"), ("t", 1, "3:1")],
    ),
    "a reduced trace has the first id and the last spans": (
        [span("t", "A", T), span("u", "A", T + SECOND, request_count=265)],
        [("t", 1, "1:1"), ("t", 2, "2:265")],
        [("t", 2, "2:265")],
    ),
    "traces of different windows are not reduced": (
        [span("t", "A", T), span("u", "A", T + 7 * SECOND)],
        [("t", 1, "1:1"), ("u", 1, "2:1")],
        [("t", 1, "1:1"), ("u", 1, "2:1")],
    ),
    "arrival order is part of a shape": (
        [
            span("t", "A", T),
            span("t", "B", T + 1),
            span("u", "B", T + 1),
            span("u", "A", T),
        ],
        [("t", 1, "1:1"), ("t", 1, "1:1,2:1"), ("u", 1, "3:1"), ("u", 1, "4:1,3:1")],
        [("t", 1, "1:1,2:1"), ("u", 1, "4:1,3:1")],
    ),
    "only an operation's first host enters the shape": (
        [
            span("t", "A", T),
            span("t", "A", T, hostname="far"),
            span("u", "A", T, hostname="far"),
        ],
        [("t", 1, "1:1"), ("t", 2, "1:2"), ("u", 1, "3:1")],
        [("t", 1, "1:2"), ("u", 1, "3:1")],
    ),
    "names that run together alike are different shapes": (
        [span("t", "a:1:b", T, hostname="c"), span("u", "a", T, hostname="b:1:c")],
        [("t", 1, "1:1"), ("u", 1, "2:1")],
        [("t", 1, "1:1"), ("u", 1, "2:1")],
    ),
    "any trace closes a window, exactly when its grace ends": (
        [
            span("u", "B", T + 6 * SECOND - 1),
            span("t", "A", T),
            span("u", "B", T + 6 * SECOND),
            span("t", "A", T),
        ],
        [("u", 1, "1:1"), ("t", 1, "2:1"), ("u", 2, "1:2")],
        [("t", 1, "2:1"), ("u", 1, "1:2")],
    ),
    "an incomplete record closes nothing": (
        [span("u", "B", 2 * T, hostname=None), span("t", "A", T)],
        [("t", 1, "2:1")],
        [("t", 1, "2:1")],
    ),
}


def summarize_traces(df):
    rows = sorted(views.flat_traces(df, views.COUNT_FIELDS, "seq").collect())
    return [(row.trace_id, row.trace_count, row.spans) for row in rows]


@pytest.mark.parametrize(
    ("records", "updates", "finished"), EXAMPLES.values(), ids=EXAMPLES
)
def test_worked_example(spark, records, updates, finished):
    accepted_df = materialize(lateness.accepted_spans(create_spans_df(spark, records)))
    blocks_df = changelog.reduced_update_blocks(build_fragment_history(accepted_df))
    assert summarize_traces(changelog.update_records(blocks_df)) == updates
    assert (
        summarize_traces(trace_records(traces.reduce_traces(accepted_df))) == finished
    )


def test_reduction_widens_time_bounds_and_keeps_first_durations(spark):
    records = [
        span("t", "A", T + 999, end_ms=100_000),
        span("u", "A", T + MS, end_ms=100_017),
        span("u", "A", T + 5, end_ms=100_080),
    ]
    reduced_df = traces.reduce_traces(with_window(create_spans_df(spark, records)))
    (record,) = trace_records(reduced_df).drop("append_time").collect()
    assert record.asDict(recursive=True) == {
        "seq": 3,
        "trace_id": "t",
        "start_time": start_time(T + 5),
        "end_ms": 100_080,
        "duration_ns": -999,
        "overall_request_count": 1,
        "trace_count": 2,
        "span_list": [
            span("u", "A", T + 5, 100_080, span_id="2", duration_ms=16, request_count=2)
        ],
    }


@pytest.mark.parametrize(("size_ms", "grace_ms"), [(0, 0), (1, -1)])
def test_rejects_invalid_window_settings(size_ms, grace_ms):
    with pytest.raises(ValueError, match="size_ms"):
        Windowing(size_ms, grace_ms)


def test_rerun_with_different_windowing_overwrites_tables(spark, awkward_dir, tmp_path):
    records = read_table_records(awkward_dir, "span_log")
    spans = by_hand.filter_complete_spans(records)
    for size_ms, grace_ms in ((60_000, 0), (700, 9_000)):
        accepted = by_hand.drop_late_spans(spans, size_ms, grace_ms)
        source = table_path(awkward_dir, "span_log")
        windowing = Windowing(size_ms, grace_ms)
        stored_df = reconstruction.reduce_span_log(
            spark, source, str(tmp_path), windowing=windowing
        )

        assert stored_df.schema.simpleString() == schemas.TRACE_LOG.simpleString()
        assert_same_rows(
            views.flat_traces(stored_df, views.TIMING_FIELDS)
            .drop("window_ms")
            .collect(),
            [
                by_hand.flatten_trace(trace, views.TIMING_FIELDS)[1:]
                for trace in by_hand.reduced_traces(accepted)
            ],
        )
        reasons = {record["seq"]: "incomplete" for record in records}
        reasons |= {record["seq"]: "late" for record in spans}
        for record in accepted:
            del reasons[record["seq"]]
        quarantined = read_parquet_rows(
            tmp_path / reconstruction.QUARANTINED_SPANS, "seq", "reason"
        )
        assert_same_rows(quarantined, reasons.items())


def test_large_event_time_jump_closes_all_earlier_windows(spark):
    decade = 10 * 365 * 86_400 * SECOND
    start_times = [-decade, T, -decade, 20 * decade, T, 5 * decade, 20 * decade + 1]
    marked_df = lateness.mark_late(
        create_spans_df(spark, [span("t", "A", ns) for ns in start_times])
    )
    assert sorted(row.seq for row in marked_df.collect() if row.is_late) == [3, 5, 6]


def test_late_spans_are_stored_as_replayable_log(spark, tmp_path):
    records = assign_log_positions(
        [span("u", "B", 2 * T), span("t", "A", T), span("t", "A", T + 1)]
    )
    source = append_file(tmp_path / "log", "span_log", records)
    reconstruction.collect_late_spans(spark, source, str(tmp_path))
    replayed_df = read_span_log(spark, str(tmp_path / reconstruction.LATE_SPANS))
    assert replayed_df.sort("seq").toArrow().to_pylist() == records[1:]


@parametrize_queries("batches_to_reduced_traces")
def test_backfill_from_batches_matches_reference(answer):
    spans = by_hand.translate(answer.input("span_batches"))
    reduced = by_hand.reduced_traces(by_hand.drop_late_spans(spans))
    assert_same_rows(
        answer.rows,
        [by_hand.flatten_trace(trace, views.TIMING_FIELDS) for trace in reduced],
    )


@parametrize_queries("batches_to_report_stream")
def test_chained_streaming_stages_match_reference(answer):
    assert_same_rows(
        answer.rows, by_hand.update_summaries(answer.input("span_batches"))
    )


@parametrize_queries("watermark_trace_stream")
def test_watermark_drops_only_spans_in_windows_closed_by_earlier_hours(answer):
    accepted, hour, max_event_ms, watermark_ms = [], -math.inf, -math.inf, -math.inf
    spans_by_seq = {
        row["seq"]: row
        for row in by_hand.drop_late_spans(answer.input_spans(), grace_ms=math.inf)
    }
    for record in answer.input("span_log"):
        if record["append_time"].timestamp() // 3_600 > hour:
            hour = record["append_time"].timestamp() // 3_600
            watermark_ms = max_event_ms
        if row := spans_by_seq.get(record["seq"]):
            accepted += [row] * (
                row["window_ms"] + Windowing().lifetime_ms > watermark_ms
            )
            max_event_ms = max(max_event_ms, row["start_ns"] // MS)
    finalized = [
        row
        for row in accepted
        if row["window_ms"] + Windowing().lifetime_ms <= max_event_ms
    ]
    reduced = by_hand.reduced_traces(finalized)
    assert_same_rows(
        answer.rows,
        [by_hand.flatten_trace(trace, views.TIMING_FIELDS) for trace in reduced],
    )


@parametrize_queries("wall_clock_commit_stream")
def test_wall_clock_commits_emit_valid_updates_and_cover_all_final_shapes(answer):
    accepted = by_hand.drop_late_spans(answer.input_spans())
    updates_by_seq = {
        record["seq"]: record for record in by_hand.reduced_updates(accepted)
    }
    trace_counts = {}
    for row in sorted(answer.rows):
        update = updates_by_seq.pop(row.seq)
        assert row.spans == by_hand.flatten_trace(update, views.COUNT_FIELDS)[-1]
        assert row.trace_count <= update["trace_count"]
        trace_counts[row.window_ms, update["shape"]] = row.trace_count
    for final_trace in by_hand.reduced_traces(accepted):
        assert (
            trace_counts[final_trace["window_ms"], final_trace["shape"]]
            >= final_trace["trace_count"]
        )
