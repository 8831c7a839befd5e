"""Compute each fragment's state after every span, at a constant cost per span.

The history has one narrow row per span: the fragment's time bounds and shape at that point, and
the **version** of the merged call that the span produced. A fragment's updates are numbered as
**steps**, and each version records the range of steps for which it is valid.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    first,
    lead,
    lit,
    struct,
    when,
)

from spanloom.functions.records import union_all
from spanloom.functions.shapes import entry_digest, running_shape_id
from spanloom.functions.time import extent_ns
from spanloom.operators.running import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
)
from spanloom.operators.skew import (
    Slicing,
    repartition_by_size,
    plan_slicing,
    lookup_join,
    slice_by_range,
)
from spanloom.operators.traces import (
    CALL_FIELDS,
    FRAGMENT_KEYS,
    merge_calls,
    spans_to_calls,
)
from spanloom.sources.scratch import materialize


def slice_keys(history: DataFrame) -> tuple[str, ...]:
    """Return the key columns of a slice. If no fragment is hot, each fragment is a single slice."""
    return (*FRAGMENT_KEYS, "slice") if "slice" in history.columns else FRAGMENT_KEYS


def _running_merge_columns(operation_window: WindowSpec) -> dict[str, Column]:
    """Return window expressions that merge each call with earlier ones, as in :func:`merge_calls`."""
    cumulative = operation_window.rowsBetween(*CUMULATIVE_FRAME)
    first_value_columns = (
        "first_seq",
        "hostname",
        "app_name",
        "span_id",
        "duration_ms",
    )
    count_offset = first(col("request_count") - col("received")).over(cumulative)
    received = F.sum("received").over(cumulative)
    return {
        **{name: first(name).over(cumulative) for name in first_value_columns},
        "start_ns": F.min("start_ns").over(cumulative),
        "end_ms": F.max("end_ms").over(cumulative),
        "request_count": count_offset + received,
        "received": received,
    }


def _build_seeds(sliced: DataFrame) -> DataFrame:
    """Merge the calls of all preceding slices for each slice of a hot fragment."""
    slice_calls = materialize(merge_calls(sliced, "slice"))
    last_slices = slice_calls.groupBy(*FRAGMENT_KEYS).agg(
        F.max("slice").alias("last_slice")
    )
    operation_window = Window.partitionBy(*FRAGMENT_KEYS, "operation_name").orderBy(
        "slice"
    )
    last_seeded_slice = coalesce(lead("slice").over(operation_window), "last_slice")
    return (
        lookup_join(slice_calls, last_slices, FRAGMENT_KEYS, spread_by=["slice"])
        .withColumns(
            {
                **_running_merge_columns(operation_window),
                "last_slice": last_seeded_slice,
            }
        )
        .filter("slice < last_slice")
        .withColumn("slice", expr("explode(sequence(slice + 1, last_slice))"))
        .drop("last_slice")
    )


def _slices_with_seeds(
    calls: DataFrame, earlier_calls: DataFrame | None, slicing: Slicing
) -> DataFrame:
    """Split hot fragments by arrival order into slices that can be replayed independently.

    Each slice gets **seed** rows holding the fragment's merged calls as of the start of the slice.
    """
    hot, boundaries = slicing
    if hot is None:
        return union_all([calls, earlier_calls])
    sliced, _ = slice_by_range(calls, "seq", "slice", only=hot.is_hot, cuts=boundaries)
    if earlier_calls is None:
        return union_all([sliced, _build_seeds(sliced.filter(hot.is_hot))])
    hot_calls = union_all([sliced, earlier_calls.withColumn("slice", lit(-1))]).filter(
        hot.is_hot
    )
    non_hot_seeds = earlier_calls.filter(~hot.is_hot).withColumn("slice", lit(0))
    return union_all([sliced, _build_seeds(hot_calls), non_hot_seeds])


def build_call_history(
    calls: DataFrame,
    earlier_calls: DataFrame | None = None,
    *,
    whole_windows: bool = False,
    slicing: Slicing | None = None,
    is_dealt: bool = False,
) -> DataFrame:
    """Build the version history of individual calls, with one step per ``is_update`` row.

    ``call`` is the new version, valid from ``step`` to ``last_step`` of its slice. The time bounds
    are replaced with the fragment's. ``earlier_calls`` holds the merged calls of spans that precede
    all of ``calls``. Each slice's initial versions are added as non-update rows.

    Each slice ends up in one partition. With ``whole_windows``, each window does and must fit in
    one task. Pass the fragments' ``slicing`` if it is already computed. Set ``is_dealt`` to skip
    the shuffle when the input, including earlier calls, is already partitioned by fragment.
    """
    if whole_windows:
        sliced = union_all([calls, earlier_calls])
    else:
        slicing = (
            plan_slicing(calls, FRAGMENT_KEYS, "seq") if slicing is None else slicing
        )
        sliced = _slices_with_seeds(calls, earlier_calls, slicing)
    keys = slice_keys(sliced)
    sliced = sliced.fillna({"is_update": False})
    partitioned = (
        sliced
        if is_dealt
        else repartition_by_size(sliced, ["window_ms"] if whole_windows else keys)
    )
    fragment_window = Window.partitionBy(*keys).orderBy("first_seq")
    operation_window = Window.partitionBy(*keys, "operation_name").orderBy("first_seq")
    update_count = count_if("is_update")
    # The per-fragment and per-operation window functions share one shuffle.
    numbered = partitioned.withColumns(
        {
            "step": update_count.over(fragment_window.rowsBetween(*PRECEDING_FRAME))
            + 1,
            "last_step": update_count.over(
                fragment_window.rowsBetween(*UNBOUNDED_FRAME)
            ),
            "trace_start_ns": F.min("start_ns").over(
                fragment_window.rowsBetween(*CUMULATIVE_FRAME)
            ),
            "trace_end_ms": F.max("end_ms").over(
                fragment_window.rowsBetween(*CUMULATIVE_FRAME)
            ),
        }
    )
    merged = {
        **_running_merge_columns(operation_window),
        "operation_name": col("operation_name"),
    }
    return numbered.withColumns(
        {
            "call": struct(
                *(merged[name].alias(name) for name in ("first_seq", *CALL_FIELDS))
            ),
            "last_step": coalesce(lead("step").over(operation_window) - 1, "last_step"),
            "start_ns": col("trace_start_ns"),
            "end_ms": col("trace_end_ms"),
            "duration_ns": extent_ns("trace_start_ns", "trace_end_ms"),
        }
    )


def build_fragment_history(
    spans: DataFrame,
    earlier_calls: DataFrame | None = None,
    *,
    whole_windows: bool = False,
) -> DataFrame:
    """Run :func:`build_call_history` with one update per windowed span and add fragment shapes."""
    calls = spans_to_calls(spans).withColumn("is_update", lit(True))
    history = build_call_history(calls, earlier_calls, whole_windows=whole_windows)
    cumulative = (
        Window.partitionBy(*slice_keys(history))
        .orderBy("first_seq")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    is_new_operation = col("first_seq") == col("call.first_seq")
    return (
        history.withColumn(
            "span_count", count_if(is_new_operation).over(cumulative).cast("int")
        )
        .withColumn("entry", when(is_new_operation, entry_digest("span_count")))
        .select(
            *slice_keys(history),
            *("seq", "append_time", "is_update", "step", "last_step", "call"),
            *("start_ns", "end_ms", "duration_ns", "span_count"),
            running_shape_id("entry", cumulative).alias("shape_id"),
        )
    )
