"""Test clock skew correction between hosts in call trees."""

from collections import defaultdict

from spanloom.calltrees.clocks import align_clocks
from tests.support import by_hand
from tests.support.answers import parametrize_queries
from tests.support.comparison import assert_same_rows
from tests.support.rows import frame, raw_span


def test_shifts_skewed_span_and_descendants_into_parent_interval(spark):
    records = [
        raw_span(1, 1, None, 0, 100, host="a"),
        raw_span(1, 2, 1, 5_020, 5_080, host="ahead"),
        raw_span(1, 3, 2, 5_030, 5_040, host="ahead"),
        raw_span(1, 4, 2, 45, 55, host="a"),
        raw_span(1, 5, 1, 10, 20, host="on time"),
        raw_span(1, 6, 1, 200, 300, host="a"),
    ]
    aligned = align_clocks(frame(spark, "raw_spans", records)).sort("seq").collect()
    assert [row.shift_ns for row in aligned] == [0, -5_000, -5_000, 0, 0, 0]


def test_sibling_spans_on_same_host_get_same_offset(spark):
    records = [
        raw_span(1, 1, None, 0, 100, host="a"),
        raw_span(1, 2, 1, 5_010, 5_020, host="ahead"),
        raw_span(1, 3, 1, 5_050, 5_090, host="ahead"),
    ]
    aligned = align_clocks(frame(spark, "raw_spans", records)).sort("seq").collect()
    assert [(row.start_ns, row.end_ns) for row in aligned] == [
        (0, 100),
        (10, 20),
        (50, 90),
    ]


def reaches_root(span):
    seen = set()
    while span and span["seq"] not in seen:
        seen.add(span["seq"])
        span = span["parent"]
    return not span


@parametrize_queries("correct_clock_skew")
def test_same_host_calls_keep_relative_timing_and_fit_within_caller_if_possible(answer):
    spans = by_hand.build_call_trees(answer.input("raw_spans"), timed=True)
    aligned_by_seq = {row.seq: row for row in answer.rows}
    assert_same_rows(
        [
            (row.seq, row.start_ns - row.shift_ns, row.end_ns - row.shift_ns)
            for row in answer.rows
        ],
        [(span["seq"], span["start_ns"], span["end_ns"]) for span in spans],
    )
    groups = defaultdict(list)
    for span in spans:
        if span["parent"] and reaches_root(span):
            groups[span["parent"]["seq"], span["host"]].append(
                aligned_by_seq[span["seq"]]
            )
        else:
            assert aligned_by_seq[span["seq"]].shift_ns == 0

    for (caller_seq, host), calls in groups.items():
        caller = aligned_by_seq[caller_seq]
        (shift_ns,) = {call.shift_ns - caller.shift_ns for call in calls}
        start_gap_ns = min(call.start_ns for call in calls) - caller.start_ns
        end_gap_ns = caller.end_ns - max(call.end_ns for call in calls)
        already_contained = start_gap_ns >= shift_ns >= -end_gap_ns
        if already_contained or not host or caller.hostname in (None, "", host):
            assert shift_ns == 0
        elif start_gap_ns + end_gap_ns >= 0:
            assert min(start_gap_ns, end_gap_ns) >= 0
