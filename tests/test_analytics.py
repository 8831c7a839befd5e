"""Test reports that have no SQL equivalent against brute-force results or error bounds."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from spanloom.analytics import requests
from spanloom.analytics.load import GRAINS_MS, aggregate_code_hierarchy
from spanloom.analytics.similarity import find_similar_patterns
from tests.support import by_hand
from tests.support.answers import parametrize_queries
from tests.support.comparison import assert_same_rows
from tests.support.rows import MS, read_parquet_rows, span, create_spans_df
from tests.support.sessions import get_query_plan


def reference_matches(traces_by_pattern):
    """Map each pattern ID to all more frequent patterns with Jaccard similarity of at least 0.8."""
    ranked = sorted(
        traces_by_pattern.items(), key=lambda item: (-len(item[1]), min(item[1]))
    )
    matches = {}
    for rank, (pattern, ids) in enumerate(ranked):
        for other_pattern, other_ids in ranked[:rank]:
            similarity = Fraction(
                len(pattern & other_pattern), len(pattern | other_pattern)
            )
            if similarity >= Fraction(4, 5):
                matches.setdefault(min(ids), {})[min(other_ids)] = (
                    len(ids),
                    float(similarity),
                )
    return matches


def assert_every_pattern_is_matched(rows, spans):
    matches = reference_matches(by_hand.group_traces_by_pattern(spans))
    assert sorted(row.pattern_id for row in rows) == sorted(matches)
    for row in rows:
        assert (row.traces, row.similarity) == matches[row.pattern_id][row.match_id]


@parametrize_queries("similar_patterns")
def test_returns_valid_match_for_every_matchable_pattern(answer):
    assert_every_pattern_is_matched(answer.rows, answer.input_spans())


def test_finds_matches_when_all_operations_are_frequent(large_spark):
    rng = random.Random(11)
    records = [
        span(f"{trace:03d}", operation, 0)
        for trace in range(300)
        for operation in rng.sample(
            "abcdefghijklmnop", rng.choice([1, 4, 5, 8, 9, 10, 13])
        )
    ]
    matches_df = find_similar_patterns(create_spans_df(large_spark, records))
    assert_every_pattern_is_matched(matches_df.collect(), records)


def test_finds_matches_when_common_overlap_is_just_below_threshold(spark):
    rng = random.Random(12)
    records = [
        span(f"{trace:03d}", str(operation), 0)
        for trace in range(300)
        for operation in [
            *range(20),
            *rng.sample(range(20, 90), rng.choice([2, *[3, 4] * 30])),
        ]
    ]
    assert_every_pattern_is_matched(
        find_similar_patterns(create_spans_df(spark, records)).collect(), records
    )


def test_finds_matches_when_large_buckets_are_split(spark):
    rng, records = random.Random(13), []
    for trace in range(600):
        operations = rng.sample(range(40), 10)
        records += [
            span(f"a{trace:03d}", str(operation), 0) for operation in operations
        ]
        records += [
            span(f"b{trace:03d}", str(operation), 0) for operation in operations[:8]
        ]
    matches_df = find_similar_patterns(create_spans_df(spark, records), large_shelf=4)
    assert_every_pattern_is_matched(matches_df.collect(), records)


@parametrize_queries("pattern_families")
def test_families_match_brute_force(answer):
    traces_by_pattern = by_hand.group_traces_by_pattern(answer.input_spans())
    edges = [
        (min(ids), min(traces_by_pattern.get(pattern - {operation}, ids)))
        for pattern, ids in traces_by_pattern.items()
        for operation in pattern
    ]
    family_ids = by_hand.connected_components(edges)
    pattern_counts = Counter(family_ids.values())
    trace_counts = Counter(
        family_ids[min(ids)] for ids in traces_by_pattern.values() for _ in ids
    )
    expected = [
        (
            min(ids),
            len(pattern),
            len(ids),
            family_id,
            pattern_counts[family_id],
            trace_counts[family_id],
        )
        for pattern, ids in traces_by_pattern.items()
        for family_id in [family_ids[min(ids)]]
    ]
    assert_same_rows(answer.rows, expected)


@parametrize_queries("distinct_trace_rollup")
def test_approx_distinct_trace_counts_are_within_tolerance_at_every_grain(answer):
    ids = defaultdict(list)
    for record in answer.input_spans():
        for grain, length_ms in GRAINS_MS.items():
            period = record["start_ns"] // MS // length_ms * length_ms
            ids[record["app_name"], grain, period].append(record["trace_id"])
    assert {row[:3]: row.spans for row in answer.rows} == {
        key: len(ids[key]) for key in ids
    }
    for row in answer.rows:
        assert row.traces == pytest.approx(len(set(ids[row[:3]])), rel=0.03)


@parametrize_queries("sample_whole_traces")
def test_samples_all_slow_traces_and_about_ten_percent_of_others(answer):
    slow, others = set(), set()
    for spans in by_hand.group_rows(answer.input_spans(), "trace_id"):
        if max(record["duration_ms"] for record in spans) >= 1_000:
            slow.add((spans[0]["trace_id"], True, 1, len(spans)))
        else:
            others.add((spans[0]["trace_id"], False, 10, len(spans)))
    sampled = set(map(tuple, answer.rows))
    assert slow <= sampled <= slow | others
    assert abs(len(sampled - slow) - len(others) / 10) <= 1 + 1.2 * math.sqrt(
        len(others)
    )


def test_sampling_writes_complete_traces_and_is_unbiased_by_leading_zeros(
    spark, tmp_path
):
    records = [
        span(f"{trace:032x}", name, 0) for trace in range(2_000) for name in "AB"
    ]
    sampled = requests.write_trace_sample(
        create_spans_df(spark, records), str(tmp_path)
    ).collect()
    assert 160 <= len(sampled) <= 240
    span_counts = Counter(
        read_parquet_rows(tmp_path / requests.SAMPLED_SPANS, "trace_id", "weight")
    )
    assert span_counts == {(row.trace_id, 10): 2 for row in sampled}


def test_code_hierarchy_counts_traces_without_grouping_by_trace_and_path(spark):
    calls = [
        ("t", "a.b"),
        ("t", "a.b"),
        ("t", "a..c"),
        ("u", "a"),
        ("u", "."),
        ("u", ""),
    ]
    hierarchy_df = aggregate_code_hierarchy(
        create_spans_df(spark, [span(trace, name, 0) for trace, name in calls])
    )
    groupings = re.findall(r"Keys \[\d+\]: (.*)", get_query_plan(hierarchy_df))
    assert groupings and not any(
        "trace_id" in keys and "path" in keys for keys in groupings
    )
    assert sorted(
        hierarchy_df.select("path", "depth", "spans", "operations", "traces").collect()
    ) == [
        ("", 1, 1, 1, 1),
        (".", 2, 1, 1, 1),
        ("a", 1, 4, 3, 2),
        ("a.", 2, 1, 1, 1),
        ("a..c", 3, 1, 1, 1),
        ("a.b", 2, 2, 1, 1),
    ]
