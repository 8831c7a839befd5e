"""Tests for sinks, upsert tables and scratch storage."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from spanloom.plans import incremental
from spanloom.sources import scratch, sinks
from spanloom.sources.logs import read_log
from spanloom.sources.upserts import UpsertTable
from tests.support.rows import SECOND, append_file, assign_log_positions, span

COLUMNS = "key bigint, total bigint"


def inject_failure(df):
    return df.withColumn("total", raise_error("made-up failure").cast("long"))


def sums_table(spark, path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return UpsertTable(spark, str(path), COLUMNS, col("key"), sum_by_key)


def create_unit_counts_df(spark, *keys):
    return spark.createDataFrame(pa.table({"key": keys, "total": [1] * len(keys)}))


def test_micro_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    with pytest.raises(SparkRuntimeException):
        sinks.append_batch(
            inject_failure(create_unit_counts_df(spark, 1)), str(tmp_path), 0
        )
    for batch_id, key in ((0, 1), (0, 1), (1, 2)):
        sinks.append_batch(create_unit_counts_df(spark, key), str(tmp_path), batch_id)
    assert sorted(read_log(spark, str(tmp_path), COLUMNS).collect()) == [(1, 1), (2, 1)]


def test_overwrites_only_partitions_present_in_input(spark, tmp_path):
    sinks.replace_partitions(
        create_unit_counts_df(spark, 1, 2, 2), str(tmp_path), ["key"]
    )
    stored_df = sinks.replace_partitions(
        create_unit_counts_df(spark, 2, 3), str(tmp_path), ["key"]
    )
    assert sorted(stored_df.collect()) == [(1, 1), (2, 1), (3, 1)]


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = sums_table(spark, tmp_path)
    assert (table.position(), table.read().collect()) == (None, [])
    table.merge(create_unit_counts_df(spark, -1, 2), -5)
    with pytest.raises(SparkRuntimeException):
        table.replace([2], inject_failure(create_unit_counts_df(spark, 2)), 7)
    assert (table.position(), sorted(table.read().collect())) == (-5, [(-1, 1), (2, 1)])

    for _ in range(2):
        sums_table(spark, tmp_path).merge(create_unit_counts_df(spark, 2, 3), 7)
    assert (table.position(), sorted(table.read().collect())) == (
        7,
        [(-1, 1), (2, 2), (3, 1)],
    )
    assert not (tmp_path / "load=7/part=-1").exists()


def test_writer_deletes_only_its_own_superseded_partitions(spark, tmp_path):
    sums_table(spark, tmp_path).merge(create_unit_counts_df(spark, 1), 0)
    table = sums_table(spark, tmp_path)
    for position, keys in enumerate([(1, 2), (1,), (1,), (1,)], 1):
        table.merge(create_unit_counts_df(spark, *keys), position)

    assert sorted(table.read().collect()) == [(1, 5), (2, 1)]
    assert table.superseded_folders() == [
        f"{tmp_path}/load={load}/part=1" for load in (0, 3)
    ]
    assert not (tmp_path / "load=2").exists()


def test_incremental_load_resumes_from_last_position(spark, tmp_path):
    input_batches = [
        [span("t", "A", SECOND), span("u", "A", 9_000 * SECOND)],
        [],
        [span("t", "A", 0)],
    ]
    for index, records in enumerate(input_batches):
        source = append_file(
            tmp_path / "log", "span_log", assign_log_positions(records, 10 * index)
        )
        stored_df = incremental.load_spans(spark, source, str(tmp_path))
    actual = sorted(stored_df.select("trace_id", "start_ns", "received").collect())
    assert actual == [("t", 0, 2), ("u", 9_000 * SECOND, 1)]
    assert incremental.fragment_table(spark, str(tmp_path)).position() == 20


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scope(spark):
        scratch_df, metrics = scratch.materialize_with_metrics(
            spark.range(4), total=F.sum("id")
        )
        (scratch_dir,) = set(checkpoint_dir.iterdir()) - paths_before
        assert all(str(scratch_dir) in file for file in scratch_df.inputFiles())
        assert metrics == {"total": 6}
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_drop_materialized_rejects_non_scratch_tables(spark, tmp_path):
    stored_df = sinks.write_table(create_unit_counts_df(spark, 1), str(tmp_path))
    with pytest.raises(KeyError):
        scratch.drop_materialized(stored_df)
    assert stored_df.count() == 1
