"""Streaming reconstruction that publishes incremental updates for in-progress traces.

Each job keeps state only for open windows: their merged calls and, where needed, their shapes.
Every micro-batch runs the same operators as a backfill, starting from that state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from spanloom.functions.records import union_all
from spanloom.operators import changelog, traces
from spanloom.operators.repeats import latest_per_key
from spanloom.plans.reconstruction import LISTING, TRACES
from spanloom.settings import Windowing
from spanloom.sources.layouts import trace_records
from spanloom.sources.logs import stream_span_log
from spanloom.sources.scratch import materialize
from spanloom.sources.sizes import is_small
from spanloom.sources.upserts import FinalizingTable
from spanloom.streaming.jobs import COMMIT_INTERVAL_MS, LiveJob
from spanloom.streaming.microbatch import MicroBatch, foreach_batch
from spanloom.streaming.windows import WindowedBatch, advance_windows

LIVE_TRACES = "live_traces"
COMMITTED_UPDATES = "committed_updates"

_COMMIT_KEY = (*traces.FRAGMENT_KEYS, "commit_ms")
_COMMIT_COLUMNS = f"""
    window_ms bigint, trace_id string, commit_ms bigint, updates bigint, seq {traces.ARRIVAL_TYPE},
    start_ns bigint, end_ms bigint, spans {traces.CALL_LIST_TYPE}
"""


def _current_fragments(windowed: WindowedBatch) -> DataFrame:
    """Return new and previously open fragments; ``grew`` flags those this micro-batch updated."""
    return _with_grew_flag(
        traces.assemble_fragments(windowed.merged_calls()), windowed.earlier_calls
    )


def _with_grew_flag(df: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Add ``grew``: whether a row contains a span that arrived after all those in ``previous``.

    This holds for every new span, because out-of-order records have been quarantined.
    """
    if previous is None:
        return df.withColumn("grew", lit(True))
    last_seq = previous.select(F.max("seq")).scalar()
    return df.withColumn("grew", coalesce(col("seq") > last_seq, lit(True)))


def publish_every_update(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    windowing: Windowing = Windowing(),
) -> LiveJob:
    """Append one reduced-trace update per span to ``traces``, and its lines to ``listing``.

    The listing repeats a trace's lines with every update and is many times the size of the input,
    so it is written as gzipped text for large micro-batches.
    """

    def process_batch(batch: MicroBatch) -> None:
        windowed = advance_windows(batch, windowing)
        blocks, shape_totals = changelog.replay_spans(
            windowed.spans,
            windowed.earlier_calls,
            batch.carried("shapes"),
            open_spans=windowed.open_spans,
            largest_window=windowed.largest_window,
        )
        blocks = materialize(blocks)
        compression = None if is_small(batch.rows) else "gzip"
        batch.append(TRACES, changelog.update_records(blocks))
        batch.append(
            LISTING, changelog.update_listings(blocks), compression=compression
        )
        batch.carry("shapes", shape_totals.filter(~windowed.is_closed))

    return foreach_batch(
        stream_span_log(spark, source), sink, checkpoint, process_batch, in_steps=True
    )


def publish_per_trigger(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    windowing: Windowing = Windowing(),
) -> LiveJob:
    """Append to ``traces`` only the latest state of each reduced trace per micro-batch.

    Both stages coalesce updates: a fragment is reduced and counted once for each micro-batch that
    updates it. Counts therefore depend on trigger timing, and range from one per fragment to one
    per span.
    """

    def process_batch(batch: MicroBatch) -> None:
        windowed = advance_windows(batch, windowing)
        updated = traces.fragments_to_traces(
            _current_fragments(windowed).filter("grew").drop("grew")
        )
        previous = batch.carried("traces")
        reduced = materialize(traces.merge_traces(union_all([updated, previous])))
        batch.append(
            TRACES, trace_records(_with_grew_flag(reduced, previous).filter("grew"))
        )
        batch.carry("traces", reduced.filter(~windowed.is_closed))

    return foreach_batch(
        stream_span_log(spark, source), sink, checkpoint, process_batch
    )


def live_trace_table(spark: SparkSession, sink: str) -> FinalizingTable:
    """Return the table maintained by :func:`track_open_traces`."""
    keep_latest = partial(
        latest_per_key, keys=traces.FRAGMENT_KEYS, order=["seq", "closed"]
    )
    schema = f"{traces.FRAGMENT_COLUMNS}, closed boolean"
    return FinalizingTable(spark, f"{sink}/{LIVE_TRACES}", schema, keep_latest)


def track_open_traces(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    windowing: Windowing = Windowing(),
) -> LiveJob:
    """Upsert each fragment's latest state into ``live_traces``; ``closed`` fragments are final."""
    table = live_trace_table(spark, sink)

    def process_batch(batch: MicroBatch) -> None:
        windowed = advance_windows(batch, windowing)
        fragments = _current_fragments(windowed).withColumn(
            "closed", windowed.is_closed
        )
        changes = fragments.filter("grew OR closed")
        batch.write(table.path, partial(table.merge, changes, windowed.is_closed))

    return foreach_batch(
        stream_span_log(spark, source), sink, checkpoint, process_batch, in_steps=True
    )


def committed_update_table(spark: SparkSession, sink: str) -> FinalizingTable:
    """Return the table maintained by :func:`publish_per_commit`."""

    def merge_updates(updates: DataFrame) -> DataFrame:
        state = max_by(struct("seq", "start_ns", "end_ms", "spans"), "seq")
        merged = updates.groupBy(*_COMMIT_KEY).agg(
            F.sum("updates").alias("updates"), state.alias("state")
        )
        return merged.select(*_COMMIT_KEY, "updates", "state.*")

    return FinalizingTable(
        spark, f"{sink}/{COMMITTED_UPDATES}", _COMMIT_COLUMNS, merge_updates
    )


def publish_per_commit(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    windowing: Windowing = Windowing(),
    commit_interval_ms: int = COMMIT_INTERVAL_MS,
) -> LiveJob:
    """Publish each fragment's latest state per append-time interval to ``committed_updates``.

    If a micro-batch ends mid-interval, it publishes a partial result that the next one completes.
    """
    table = committed_update_table(spark, sink)

    def process_batch(batch: MicroBatch) -> None:
        batch.insist_on("commit_interval_ms", commit_interval_ms)
        windowed = advance_windows(batch, windowing)
        changes = changelog.coalesce_updates(
            windowed.spans,
            commit_interval_ms,
            windowed.earlier_calls,
            largest_window=windowed.largest_window,
        )
        batch.write(table.path, partial(table.merge, changes, windowed.is_closed))

    return foreach_batch(
        stream_span_log(spark, source), sink, checkpoint, process_batch, in_steps=True
    )
