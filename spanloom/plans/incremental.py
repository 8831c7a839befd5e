"""Incremental loads that upsert consecutive ranges of a log into a table.

Each load reads only the records after the table's committed position. An interrupted load leaves
the table unchanged, and a rerun resumes from that position.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spanloom.operators import published, traces
from spanloom.operators.event_time import with_window
from spanloom.settings import Windowing
from spanloom.sources import schemas
from spanloom.sources.layouts import spans_from_records, with_default_span_index
from spanloom.sources.logs import compute_range_bounds, read_span_log, read_trace_log
from spanloom.sources.upserts import UpsertTable, partition_by_period

CURRENT_TRACES = "current_traces"
CURRENT_FRAGMENTS = "current_fragments"


def trace_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the upsert table that holds the current state of each reduced trace."""
    schema_ddl = f"window_ms bigint, span_count int, {schemas.TRACE_LOG.toDDL()}"
    path = f"{output}/{CURRENT_TRACES}"
    return UpsertTable(
        spark,
        path,
        schema_ddl,
        partition_by_period("window_ms"),
        published.newest_updates,
    )


def fragment_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the upsert table that holds each fragment with all spans received so far."""

    def merge_fragments(fragments: DataFrame) -> DataFrame:
        return traces.assemble_fragments(
            traces.merge_calls(traces.explode_calls(fragments))
        )

    path = f"{output}/{CURRENT_FRAGMENTS}"
    return UpsertTable(
        spark,
        path,
        traces.FRAGMENT_COLUMNS,
        partition_by_period("window_ms"),
        merge_fragments,
    )


def _filter_after_position(log_df: DataFrame, position: int | None) -> DataFrame:
    return log_df if position is None else log_df.filter(col("seq") > position)


def _load_incrementally(
    table: UpsertTable,
    log_df: DataFrame,
    build_updates: Callable[[DataFrame], DataFrame],
    loads: int,
) -> DataFrame:
    position = table.position()
    for end_seq in compute_range_bounds(
        _filter_after_position(log_df, position), col("seq"), loads
    ):
        table.merge(
            build_updates(
                _filter_after_position(log_df, position).filter(col("seq") <= end_seq)
            ),
            end_seq,
        )
        position = end_seq
    return table.read()


def load_trace_updates(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    windowing: Windowing = Windowing(),
    loads: int = 1,
) -> DataFrame:
    """Upsert new trace-log records into ``current_traces``, in ``loads`` batches."""
    build_updates = partial(published.keyed_updates, windowing=windowing)
    return _load_incrementally(
        trace_table(spark, output), read_trace_log(spark, source), build_updates, loads
    )


def load_spans(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    windowing: Windowing = Windowing(),
    loads: int = 1,
) -> DataFrame:
    """Upsert new span-log records into ``current_fragments``, including all late spans."""

    def build_updates(records: DataFrame) -> DataFrame:
        spans = spans_from_records(with_default_span_index(records))
        return traces.spans_to_fragments(with_window(spans, windowing))

    return _load_incrementally(
        fragment_table(spark, output),
        read_span_log(spark, source),
        build_updates,
        loads,
    )
