"""Tests that hot keys are split across tasks with identical results and plans avoid extra shuffles."""

import random
import re
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from spanloom.operators import changelog, skew
from spanloom.operators.event_time import with_stream_clock, with_window
from spanloom.operators.groups import split_off_large_groups
from spanloom.operators.history import build_fragment_history
from spanloom.operators.running import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    RunningAggregate,
    with_running_aggregates,
)
from spanloom.operators.traces import merge_calls, reduce_traces, spans_to_calls
from spanloom.settings import SMALL_INPUT_BYTES, SORT_BYTES_PER_TASK
from spanloom.sources.logs import read_spans, read_table
from spanloom.sources.scratch import materialize
from spanloom.sources.sizes import input_bytes
from tests.support.by_hand import group_rows
from tests.support.comparison import assert_same_rows
from tests.support.rows import SECOND, span, create_spans_df
from tests.support.sessions import create_session, get_query_plan

RNG = random.Random(3)
ROWS = [
    {
        "seq": seq,
        "key": "hot" if seq % 2 else f"key{seq // 18}",
        "value": RNG.randrange(-9, 9),
    }
    for seq in range(-900, 900, 3)
]


def create_skewed_df(spark):
    return spark.createDataFrame(pa.Table.from_pylist(RNG.sample(ROWS, len(ROWS))))


def count_shuffles(df):
    return len(re.findall(r"\(\d+\) Exchange", get_query_plan(df)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(large_spark, how):
    df = create_skewed_df(large_spark)
    lookup_table = pa.table({"key": ["hot", "hot", "key1", None], "note": [1, 2, 3, 4]})
    lookup_df = large_spark.createDataFrame(lookup_table)
    salted_df = skew.lookup_join(df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_query_plan(salted_df)
    assert_same_rows(salted_df.collect(), df.join(lookup_df, "key", how).collect())


def test_lookup_join_spreads_hot_key_across_partitions(large_spark):
    df = create_skewed_df(large_spark)
    joined_df = skew.lookup_join(df, df.groupBy("key").count(), ["key"])
    key_partitions = (
        joined_df.select("key", spark_partition_id().alias("task")).distinct().collect()
    )
    assert sum(row.key == "hot" for row in key_partitions) > 1
    assert sum(row.key == "key1" for row in key_partitions) == 1


def test_many_hot_keys_are_all_split(large_spark):
    df = materialize(
        large_spark.range(45_000).selectExpr("id AS seq", "id % 1500 AS key")
    )
    joined_df = skew.lookup_join(df, df.groupBy("key").count(), ["key"])
    partition_counts_df = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partition_counts_df.filter("count > 1").count() == 1_500
    numbered_df = with_running_aggregates(
        df, ["key"], "seq", number=RunningAggregate("sum", lit(1))
    )
    assert numbered_df.filter("number = seq div 1500 + 1").count() == 45_000


def test_slice_count_scales_with_input_size(spark, monkeypatch):
    df = materialize(
        spark.range(20_000).selectExpr("id AS seq", "id * 1000000 AS start_ns")
    )
    monkeypatch.setattr(skew, "input_bytes", lambda _: 500 * 2**26)
    monkeypatch.setattr(skew, "_PROBE_BYTES", 2**26)
    assert skew.slice_by_range(df, "seq", "slice")[1] == 499
    assert with_stream_clock(df).filter("stream_ms = seq - 1").count() == 19_999


def test_lookup_table_is_broadcast_only_when_known_to_be_small(spark):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    unknown_size_df = session.createDataFrame([("hot", 1)], "key string, note int")
    assert "Broadcast" not in get_query_plan(
        skew.lookup_join(create_skewed_df(session), unknown_size_df, ["key"])
    )
    assert "Broadcast" in get_query_plan(
        skew.lookup_join(
            create_skewed_df(session), materialize(unknown_size_df), ["key"]
        )
    )


def test_input_size_counts_each_table_once(spark):
    left_df = materialize(spark.range(9))
    right_df = materialize(spark.range(9))
    assert input_bytes(left_df.join(left_df, "id")) == input_bytes(left_df) > 0
    assert input_bytes(left_df.join(right_df, "id")) == input_bytes(
        left_df
    ) + input_bytes(right_df)


def test_range_slices_are_contiguous_and_balanced(spark):
    sliced_df, last_slice_id = skew.slice_by_range(
        create_skewed_df(spark), "seq", "slice", slices=6
    )
    slice_ids = [row.slice for row in sliced_df.sort("seq").collect()]
    assert slice_ids == sorted(slice_ids)
    assert all(
        50 <= slice_ids.count(slice_id) <= 150 for slice_id in range(last_slice_id + 1)
    )


@pytest.mark.parametrize("size_is_known", [True, False])
def test_materialized_group_is_split_into_balanced_slices(
    large_spark, monkeypatch, size_is_known
):
    monkeypatch.setattr(skew, "_PROBE_BYTES", 2_000)
    df = large_spark.createDataFrame([(n * n,) for n in range(12_000)], "seq bigint")
    df = materialize(df) if size_is_known else df
    group_df, row_count, (hot_keys, boundaries) = skew.materialize_group(
        df, [col("seq")]
    )
    assert row_count == 12_000 and (boundaries is not None) == size_is_known
    sliced_df, _ = skew.slice_by_range(
        group_df, "seq", "slice", only=hot_keys.is_hot, cuts=boundaries
    )
    assert all(
        500 <= size <= 1_500 for _, size in sliced_df.groupBy("slice").count().collect()
    )


def test_running_aggregates_carry_over_between_slices(either_spark):
    result_df = with_running_aggregates(
        create_skewed_df(either_spark).withColumn("slice", lit("untouched")),
        ["key"],
        "seq",
        total=RunningAggregate("sum", "value"),
        best_before=RunningAggregate("max", "value", PRECEDING_FRAME),
        least=RunningAggregate("min", "value", UNBOUNDED_FRAME),
    )
    expected = []
    for group in group_rows(ROWS, "key"):
        values = [row["value"] for row in group]
        row_aggregates = zip(
            group, accumulate(values), [None, *accumulate(values, max)], strict=False
        )
        expected += [
            (row["seq"], "untouched", *aggregates, min(values))
            for row, *aggregates in row_aggregates
        ]
    columns = ("seq", "slice", "total", "best_before", "least")
    assert_same_rows(result_df.select(*columns).collect(), expected)


def test_hot_fragment_replay_is_split_across_tasks(large_spark):
    records = [span("hot", f"op{index % 5}", index) for index in range(240)]
    history_df = build_fragment_history(
        with_window(create_spans_df(large_spark, records))
    )
    max_step, max_request_count = history_df.agg(
        F.max("step"), F.max("call.request_count")
    ).first()
    assert max_step <= 30 and max_request_count == 48


def test_splits_off_groups_too_large_for_one_task(large_spark):
    small_groups_df, large_groups_df = split_off_large_groups(
        create_skewed_df(large_spark), ["key"]
    )
    assert large_groups_df.groupBy("key").count().collect() == [("hot", 300)]
    assert small_groups_df.count() == 300


def test_reduction_uses_three_shuffles_and_no_python_udfs(spark, sample_dir):
    reduced_df = reduce_traces(with_window(read_spans(spark, sample_dir)))
    assert count_shuffles(reduced_df) == 3
    assert not re.search("Python|Arrow|SinglePartition", get_query_plan(reduced_df))


def test_per_span_updates_use_three_shuffles(spark, sample_dir):
    history_df = build_fragment_history(with_window(read_spans(spark, sample_dir)))
    assert count_shuffles(history_df.select("shape_id")) == 1
    assert (
        count_shuffles(
            changelog.update_records(changelog.reduced_update_blocks(history_df))
        )
        == 3
    )


def materialize_spans(spark, start_seconds):
    records = [
        span(f"t{n % 7}", f"op{n % 3}", start * SECOND)
        for n, start in enumerate(start_seconds)
    ]
    return materialize(with_window(create_spans_df(spark, records)).coalesce(1))


@pytest.mark.parametrize("whole_windows", [False, True])
def test_history_partition_count_scales_with_span_count(spark, whole_windows):
    session = create_session(
        spark, {SMALL_INPUT_BYTES.key: -1, SORT_BYTES_PER_TASK.key: 2_000}
    )
    small_input_partitions, large_input_partitions = (
        build_fragment_history(
            spans_df, whole_windows=whole_windows
        ).rdd.getNumPartitions()
        for spans_df in (
            materialize_spans(session, range(count)) for count in (1_000, 4_000)
        )
    )
    assert large_input_partitions >= 3 * small_input_partitions


def test_replay_uses_one_shuffle_when_windows_fit_in_one_task(spark):
    spans_df = materialize_spans(
        create_session(spark, {SMALL_INPUT_BYTES.key: -1}), range(100)
    )
    blocks_df, tallies_df = changelog.replay_spans(spans_df)
    assert blocks_df.inputFiles() == spans_df.inputFiles()
    assert count_shuffles(changelog.update_records(blocks_df)) == 1
    resumed_replay = changelog.replay_spans(
        spans_df, earlier_tallies=materialize(tallies_df)
    )
    assert count_shuffles(resumed_replay.blocks) == 2


def test_coalescing_by_commit_interval_reuses_fragment_shuffle(spark):
    spans_df = materialize_spans(
        create_session(spark, {SMALL_INPUT_BYTES.key: -1}), range(100)
    )
    previous_calls_df = materialize(
        merge_calls(spans_to_calls(spans_df.filter("seq <= 50")))
    )
    for state_df in (None, previous_calls_df):
        coalesced_df = changelog.coalesce_updates(
            spans_df.filter("seq > 50"), 2_000, state_df
        )
        assert count_shuffles(coalesced_df) == 1


def test_skewed_windows_are_split_without_changing_updates(spark, large_spark):
    start_seconds = [*range(12), *[12] * 200, *range(16, 30)]
    baseline, split_replay = (
        changelog.replay_spans(materialize_spans(s, start_seconds))
        for s in (spark, large_spark)
    )
    blocks_df = materialize(split_replay.blocks)
    assert blocks_df.filter("slice > 0").select("window_ms").distinct().collect() == [
        (12_000,)
    ]
    assert sorted(changelog.update_records(blocks_df).collect()) == sorted(
        changelog.update_records(baseline.blocks).collect()
    )
    assert sorted(split_replay.tallies.collect()) == sorted(baseline.tallies.collect())
