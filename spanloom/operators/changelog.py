"""Build the changelog of trace updates from fragment history.

Each update contains a full span list, so the output is far larger than the input. To avoid
shuffling those lists, updates are grouped into **blocks** of consecutive steps along with the call
versions they reference. Span lists are assembled from the blocks in the final stage.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    unix_millis,
    when,
)

from spanloom.functions.records import union_all
from spanloom.functions.time import floor_to
from spanloom.operators import report
from spanloom.operators.history import (
    build_call_history,
    build_fragment_history,
    slice_keys,
)
from spanloom.operators.running import (
    UNBOUNDED_FRAME,
    RunningAggregate,
    with_running_aggregates,
    with_unsliced_running_aggregates,
)
from spanloom.operators.skew import Slicing, repartition_by_size, plan_slicing, hot_keys
from spanloom.operators.traces import FRAGMENT_KEYS, SHAPE_GROUP_KEYS, spans_to_calls
from spanloom.sources.layouts import stored_span, trace_records
from spanloom.sources.sizes import is_small, materialize_if_large

_FRAGMENT_STATE_COLUMNS = (
    "seq",
    "append_time",
    "trace_id",
    "start_ns",
    "end_ms",
    "duration_ns",
)

# Span lists are built for this many consecutive steps at a time, which limits the versions that
# one task collects to this number plus the fragment's distinct operations.
_STEPS_PER_BLOCK = 32

# A window is replayed in one task if its row count is at most this multiple of the hot-key threshold.
_WINDOW_SIZE_FACTOR = 4


class ReplayResult(NamedTuple):
    """The outputs of :func:`reduced_update_blocks` and :func:`aggregate_shape_stats` for a replay."""

    blocks: DataFrame
    tallies: DataFrame


def _build_blocks(history: DataFrame, update: Column) -> DataFrame:
    """Collect each block's ``update`` values and the call versions they reference.

    No shuffle is needed if each slice of ``history`` is in a single partition.
    """
    first_block, last_block = (
        f"({name} - 1) div {_STEPS_PER_BLOCK}" for name in ("step", "last_step")
    )
    is_block_update = expr(f"is_update AND {first_block} = block")
    block_update = when(is_block_update, struct("step", update.alias("fields")))
    keys = (*slice_keys(history), "block")
    exploded = (
        history.filter("step <= last_step")
        .withColumn("block", expr(f"explode(sequence({first_block}, {last_block}))"))
        .select(*keys, "step", "last_step", "call", block_update.alias("update"))
    )
    return exploded.groupBy(*keys).agg(
        collect_list(struct("step", "last_step", "call")).alias("versions"),
        collect_list("update").alias("updates"),
    )


def expand_blocks(
    blocks: DataFrame,
    render: Callable[[Column], Column] = lambda call: call,
    order: tuple[str, ...] = ("first_seq",),
) -> DataFrame:
    """Return one row per update, with the fragment's merged calls at that step in ``spans``.

    The calls belong to trace ``span_trace_id``. They are sorted by the ``order`` fields and passed
    through ``render``. Both happen once per version rather than once per update that includes it.
    """

    def to_sortable_version(version: Column) -> Column:
        return struct(
            *(version["call"][name].alias(name) for name in order),
            version["step"].alias("step"),
            version["last_step"].alias("last_step"),
            render(version["call"]).alias("entry"),
        )

    explode_updates_sql = """
        inline(transform(updates, u -> struct(
            u.fields AS fields,
            filter(versions, v -> v.step <= u.step AND u.step <= v.last_step).entry AS spans
        )))
    """
    return (
        blocks.withColumnRenamed("trace_id", "span_trace_id")
        .withColumn("versions", sort_array(transform("versions", to_sortable_version)))
        .selectExpr("window_ms", "span_trace_id", explode_updates_sql)
        .select("window_ms", "fields.*", "span_trace_id", "spans")
    )


def update_records(blocks: DataFrame) -> DataFrame:
    """Convert :func:`reduced_update_blocks` output to records in the trace log schema."""
    updates = expand_blocks(blocks, stored_span, order=("start_ns", "first_seq"))
    return trace_records(updates, span_list=col("spans"))


def update_listings(blocks: DataFrame) -> DataFrame:
    """Format :func:`reduced_update_blocks` output as diagnostic listing text."""
    updates = expand_blocks(blocks, report.listing_line)
    return report.as_text(updates, report.listing_lines(span_lines=col("spans")))


def fragment_update_blocks(history: DataFrame) -> DataFrame:
    """Build blocks for :func:`expand_blocks` with the fragment state after each span."""
    return _build_blocks(history, struct(*_FRAGMENT_STATE_COLUMNS))


def coalesce_updates(
    spans: DataFrame,
    interval_ms: int,
    earlier_calls: DataFrame | None = None,
    *,
    largest_window: float = math.inf,
) -> DataFrame:
    """Return each fragment's latest update per commit interval, by append time of windowed spans.

    ``commit_ms`` is the interval start and ``updates`` is the number of updates coalesced.

    Intervals are nested in fragments, and fragments in windows. Hot-key detection therefore runs
    on intervals only if a fragment is hot, and on fragments only if ``largest_window`` is big
    enough to hold a hot one. A large input with no hot keys is shuffled only once.
    """
    commit_ms = floor_to(unix_millis("append_time"), interval_ms)
    calls = spans_to_calls(spans).withColumns(
        {"commit_ms": commit_ms, "is_new": lit(True)}
    )
    interval_keys = [*FRAGMENT_KEYS, "commit_ms"]
    slicing = plan_slicing(calls, FRAGMENT_KEYS, "seq", at_most=largest_window)
    hot_intervals = None if slicing.hot is None else hot_keys(calls, interval_keys)
    shuffle_once = slicing.hot is None and not is_small(calls)
    if shuffle_once:
        # Halve the rows per task, since this needs one more sort than building the history alone.
        calls = repartition_by_size(
            union_all([calls, earlier_calls]), FRAGMENT_KEYS, weight=2
        )
        earlier_calls = None
    calls = with_running_aggregates(
        calls,
        interval_keys,
        "seq",
        slicing=Slicing(hot_intervals, slicing.cuts),
        updates=RunningAggregate("sum", "received", UNBOUNDED_FRAME),
        final_seq=RunningAggregate("max", "seq", UNBOUNDED_FRAME),
    )
    calls = calls.withColumn("is_update", expr("is_new AND seq = final_seq"))
    history = build_call_history(
        calls, earlier_calls, slicing=slicing, is_dealt=shuffle_once
    )
    return expand_blocks(
        _build_blocks(history, struct(*_FRAGMENT_STATE_COLUMNS, "commit_ms", "updates"))
    )


def _to_shape_stats(history: DataFrame) -> DataFrame:
    """Add each update's contribution to the stats for its window and shape. Seed rows get nulls."""
    stat_exprs = {
        "opener": "struct(seq, trace_id, duration_ns)",
        "trace_count": "1L",
        "start_ns": "start_ns",
        "end_ms": "end_ms",
    }
    return history.withColumns(
        {
            name: expr(f"if(is_update, {value}, NULL)")
            for name, value in stat_exprs.items()
        }
    )


def aggregate_shape_stats(
    history: DataFrame, earlier_tallies: DataFrame | None = None
) -> DataFrame:
    """Compute the update count, time bounds and first update (``opener``) per window and shape."""
    return (
        union_all([_to_shape_stats(history.filter("is_update")), earlier_tallies])
        .groupBy(*SHAPE_GROUP_KEYS)
        .agg(
            F.max("seq").alias("seq"),
            F.min("opener").alias("opener"),
            F.sum("trace_count").alias("trace_count"),
            F.min("start_ns").alias("start_ns"),
            F.max("end_ms").alias("end_ms"),
        )
    )


def reduced_update_blocks(
    history: DataFrame,
    earlier_tallies: DataFrame | None = None,
    *,
    whole_windows: bool = False,
) -> DataFrame:
    """Build blocks for :func:`expand_blocks` with the reduced trace updated by each span.

    Updates are never retracted, so ``trace_count`` counts updates rather than traces, and a
    fragment's intermediate shapes keep their counts. ``earlier_tallies`` is the
    :func:`aggregate_shape_stats` output for previous updates. A large ``history`` is read several
    times unless it was built with ``whole_windows``.
    """
    aggregates = {
        "opener": RunningAggregate("min", "opener"),
        "trace_count": RunningAggregate("sum", "trace_count"),
        "start_ns": RunningAggregate("min", "start_ns"),
        "end_ms": RunningAggregate("max", "end_ms"),
    }
    if whole_windows and earlier_tallies is not None:
        # Co-partitioned DataFrames are unioned partition by partition.
        earlier_tallies = repartition_by_size(
            earlier_tallies, ["window_ms"], like=history
        )
    stats = union_all([_to_shape_stats(history), earlier_tallies])
    if whole_windows:
        running_stats = with_unsliced_running_aggregates(
            stats, SHAPE_GROUP_KEYS, "seq", **aggregates
        )
    else:
        by_shape = with_running_aggregates(
            stats, SHAPE_GROUP_KEYS, "seq", wide=True, **aggregates
        )
        running_stats = repartition_by_size(by_shape, slice_keys(history))
    update = expr(
        "struct(seq, append_time, opener.trace_id AS trace_id, start_ns, end_ms,"
        " opener.duration_ns AS duration_ns, trace_count)"
    )
    return _build_blocks(running_stats, update)


def replay_spans(
    spans: DataFrame,
    earlier_calls: DataFrame | None = None,
    earlier_tallies: DataFrame | None = None,
    *,
    open_spans: DataFrame | None = None,
    largest_window: float = math.inf,
) -> ReplayResult:
    """Produce a reduced-trace update for every windowed span, resuming from any earlier state.

    Fragments and shapes are both scoped to a window, so one shuffle by window covers all steps.
    Hot windows are instead repartitioned by fragment, by shape and by fragment again. So are small
    inputs, which may have too few windows to use all cores. Passing the ``largest_window`` size
    can skip hot-window detection.

    If ``open_spans`` (the spans of windows that are still open) is given, the shape stats avoid a
    second pass over ``spans`` and are valid only for those windows.
    """

    def replay(predicate: Column, whole_windows: bool) -> ReplayResult:
        filtered_spans, calls, stats = (
            None if df is None else df.filter(predicate)
            for df in (spans, earlier_calls, earlier_tallies)
        )
        history = build_fragment_history(
            filtered_spans, calls, whole_windows=whole_windows
        )
        is_recomputed = whole_windows or is_small(history)
        history = history if whole_windows else materialize_if_large(history)
        blocks = reduced_update_blocks(history, stats, whole_windows=whole_windows)
        if is_recomputed and open_spans is not None:
            history = build_fragment_history(
                open_spans.filter(predicate), calls, whole_windows=whole_windows
            )
        return ReplayResult(blocks, aggregate_shape_stats(history, stats))

    if is_small(spans):
        return replay(lit(True), whole_windows=False)
    hot_windows = hot_keys(
        spans, ["window_ms"], allowance=_WINDOW_SIZE_FACTOR, at_most=largest_window
    )
    if hot_windows is None:
        return replay(lit(True), whole_windows=True)
    results = replay(~hot_windows.is_hot, whole_windows=True), replay(
        hot_windows.is_hot, whole_windows=False
    )
    return ReplayResult(*map(union_all, zip(*results, strict=True)))
