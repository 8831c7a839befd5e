"""Request latency analyses: self time and critical path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    inline,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from spanloom.calltrees.ancestry import resolve_ancestry
from spanloom.calltrees.spans import (
    SIBLING_KEYS,
    TIME_COLUMNS,
    get_child_spans,
    is_root,
    prepare_tree_spans,
)
from spanloom.functions.records import group_for_collect, union_all
from spanloom.functions.text import hex_id
from spanloom.operators.groups import split_off_large_groups
from spanloom.operators.repeats import SPAN_KEYS, deduplicate_deliveries
from spanloom.operators.running import (
    PRECEDING_FRAME,
    RunningAggregate,
    with_running_aggregates,
)
from spanloom.operators.skew import lookup_join
from spanloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)
from spanloom.sources.sizes import materialize_if_large

# The scan copies its result array on every append, so callers with more callees use pointer jumping.
_MAX_SCANNED_CALLEES = 4_096

_OPERATION_KEYS = ("app_name", "operation_name")


def compute_self_times(raw_spans: DataFrame) -> DataFrame:
    """Compute each operation's total time and self time (time not covered by any callee)."""
    spans = prepare_tree_spans(raw_spans, *_OPERATION_KEYS, *TIME_COLUMNS).filter(
        "end_ns >= start_ns"
    )
    clipped = (
        get_child_spans(spans, *_OPERATION_KEYS, *TIME_COLUMNS)
        .selectExpr(
            *SIBLING_KEYS,
            "parent.app_name",
            "parent.operation_name",
            "greatest(start_ns, parent.start_ns) AS from_ns",
            "least(end_ns, parent.end_ns) AS to_ns",
        )
        .filter("from_ns < to_ns")
        .groupBy(*SIBLING_KEYS, *_OPERATION_KEYS, "from_ns")
        .agg(F.max("to_ns").alias("to_ns"))
    )
    # In start order, count only the time past the latest preceding end so overlaps count once.
    covered = with_running_aggregates(
        materialize_if_large(clipped),
        SIBLING_KEYS,
        "from_ns",
        reached_ns=RunningAggregate("max", "to_ns", PRECEDING_FRAME),
    ).selectExpr(
        *_OPERATION_KEYS,
        "greatest(to_ns - greatest(from_ns, reached_ns), 0) AS covered_ns",
    )

    durations = spans.selectExpr(*_OPERATION_KEYS, "end_ns - start_ns AS duration_ns")
    return (
        union_all([durations, covered])
        .groupBy(*_OPERATION_KEYS)
        .agg(
            count("duration_ns").alias("spans"),
            F.sum("duration_ns").alias("total_ns"),
            (F.sum("duration_ns") - zeroifnull(F.sum("covered_ns"))).alias("self_ns"),
        )
    )


def _select_critical_by_scan(children: DataFrame) -> DataFrame:
    """Select each caller's critical callees with a greedy scan in descending end time order."""
    callee = struct(
        (-col("end_ns")).alias("last_first"), "seq", "span_id", *TIME_COLUMNS
    )

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        is_disjoint = candidate.end_ns <= element_at(acc, -1).start_ns
        return when(is_disjoint, concat(acc, array(candidate))).otherwise(acc)

    return (
        group_for_collect(children, *SIBLING_KEYS)
        .agg(sort_array(collect_list(callee)).alias("callees"))
        .select(
            *SIBLING_KEYS,
            inline(aggregate("callees", F.slice("callees", 1, 1), append_if_disjoint)),
        )
        .drop("last_first")
    )


def _select_critical_by_pointer_jumping(children: DataFrame) -> DataFrame:
    """Select the same callees as the scan, for callers with too many callees for one task.

    Each callee points to the one that would be selected next. The result is the chain starting at
    the first selection; each iteration doubles both the number selected and the jump distance.
    """
    end_keys = [*SIBLING_KEYS, "end_ns"]
    candidates = materialize(
        deduplicate_deliveries(children, end_keys).drop("deliveries")
    )
    boundaries = (
        candidates.selectExpr(
            *SIBLING_KEYS, "stack(2, end_ns, end_ns, start_ns, NULL) AS (at, ended)"
        )
        .groupBy(*SIBLING_KEYS, col("at").alias("start_ns"))
        .agg(F.max("ended").alias("ended"))
    )
    latest_ends = with_running_aggregates(
        materialize(boundaries),
        SIBLING_KEYS,
        "start_ns",
        next_ns=RunningAggregate("max", "ended"),
    )
    pointers = lookup_join(candidates, latest_ends, [*SIBLING_KEYS, "start_ns"]).filter(
        "next_ns IS NOT NULL"
    )

    selected = materialize(
        candidates.groupBy(*SIBLING_KEYS).agg(F.max("end_ns").alias("end_ns"))
    )
    jumps = materialize(pointers.select(*end_keys, "next_ns"))
    while True:
        jump_targets = jumps.join(selected, end_keys, "left_semi").selectExpr(
            *SIBLING_KEYS, "next_ns AS end_ns"
        )
        jump_targets, metrics = materialize_with_metrics(jump_targets, picks=count("*"))
        if not metrics["picks"]:
            return candidates.join(selected, end_keys, "left_semi")
        selected = selected.unionByName(jump_targets)
        next_jumps = jumps.selectExpr(
            *SIBLING_KEYS, "end_ns AS next_ns", "next_ns AS further_ns"
        )
        doubled_jumps = lookup_join(
            jumps, next_jumps, [*SIBLING_KEYS, "next_ns"], spread_by=["end_ns"]
        )
        previous_jumps = jumps
        jumps = materialize(
            doubled_jumps.selectExpr(*end_keys, "further_ns AS next_ns")
        )
        drop_materialized(previous_jumps)


def find_critical_spans(raw_spans: DataFrame) -> DataFrame:
    """Return the spans on each request's critical path, with their contribution as ``own_ns``.

    Among the callees contained in a critical span, the last to end is critical, followed by the
    last to end before that one starts, and so on. Ties are broken by earliest arrival.
    """
    spans = prepare_tree_spans(raw_spans, *TIME_COLUMNS).filter("end_ns > start_ns")
    nested = get_child_spans(spans, *TIME_COLUMNS).filter(
        "start_ns >= parent.start_ns AND end_ns <= parent.end_ns"
    )
    nested = materialize_if_large(nested.drop("parent"))
    regular, large = split_off_large_groups(nested, SIBLING_KEYS, _MAX_SCANNED_CALLEES)
    selections = [
        spans.filter(is_root()),
        _select_critical_by_scan(regular),
        None if large is None else _select_critical_by_pointer_jumping(large),
    ]
    selected = materialize(union_all(selections))

    wait_times = selected.groupBy(
        "trace_id", col("parent_span_id").alias("span_id")
    ).agg(expr("sum(end_ns - start_ns) AS waiting_ns"))
    return (
        resolve_ancestry(selected)
        .filter("rooted")
        .join(wait_times, list(SPAN_KEYS), "left")
        .select(
            hex_id("trace_id").alias("trace_id"),
            hex_id("span_id").alias("span_id"),
            hex_id("top_span_id").alias("root_span_id"),
            "depth",
            expr("end_ns - start_ns - coalesce(waiting_ns, 0) AS own_ns"),
        )
    )
