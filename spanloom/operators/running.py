"""Running sums, minima and maxima over groups of any size.

A window function processes each group in a single task. To handle skew, hot groups are
range-partitioned into slices by their sort column. Each slice is aggregated independently and then
offset by the totals of the preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from spanloom.operators.skew import (
    Slicing,
    repartition_by_size,
    hot_keys,
    lookup_join,
    slice_by_range,
)
from spanloom.sources.sizes import materialize_if_large

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINE_FUNCTIONS = {"sum": _null_safe_add, "min": least, "max": greatest}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a window ``frame`` within each row's group."""

    kind: Literal["sum", "min", "max"]
    value: Column | str
    frame: tuple[int, int] = CUMULATIVE_FRAME

    def over(self, window: WindowSpec) -> Column:
        return _AGGREGATE_FUNCTIONS[self.kind](self.value).over(
            window.rowsBetween(*self.frame)
        )


def with_unsliced_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but for groups known to fit in a single task."""
    window = Window.partitionBy(*keys).orderBy(order)
    return rows.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    wide: bool = False,
    slicing: Slicing | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates``, partitioned by ``keys`` and sorted by ``order`` ascending.

    ``order`` must be unique within a group, and neither it nor the keys may be null. Large inputs
    are scanned several times, or at most twice if ``slicing`` is provided. Set ``wide`` for wide
    rows, to derive the task count from the input size.
    """
    hot, boundaries = (hot_keys(rows, keys), None) if slicing is None else slicing
    if hot is None:
        return with_unsliced_running_aggregates(
            repartition_by_size(rows, keys) if wide else rows, keys, order, **aggregates
        )

    sliced, _ = slice_by_range(rows, order, "_slice", only=hot.is_hot, cuts=boundaries)
    slice_keys = [*keys, "_slice"]
    within_slice = Window.partitionBy(*slice_keys).orderBy(order)
    # This window processes only one row per task-sized slice of a group.
    across_slices = Window.partitionBy(*keys).orderBy("_slice")

    totals, offsets, result_cols = [], [], {}
    for name, aggregate in aggregates.items():
        offset_col = f"_offset_{name}"
        is_unbounded = aggregate.frame == UNBOUNDED_FRAME
        offset_agg = RunningAggregate(
            aggregate.kind,
            offset_col,
            UNBOUNDED_FRAME if is_unbounded else PRECEDING_FRAME,
        )
        combine = coalesce if is_unbounded else _COMBINE_FUNCTIONS[aggregate.kind]
        totals.append(
            _AGGREGATE_FUNCTIONS[aggregate.kind](aggregate.value).alias(offset_col)
        )
        offsets.append(offset_agg.over(across_slices).alias(offset_col))
        result_cols[name] = combine(col(offset_col), aggregate.over(within_slice))

    slice_totals = sliced.filter(hot.is_hot).groupBy(*slice_keys).agg(*totals)
    offset_table = materialize_if_large(slice_totals.select(*slice_keys, *offsets))
    with_offsets = lookup_join(
        sliced, offset_table, slice_keys, "left", spread_by=[order]
    )
    return (
        (repartition_by_size(with_offsets, slice_keys) if wide else with_offsets)
        .withColumns(result_cols)
        .drop("_slice", *(f"_offset_{name}" for name in aggregates))
    )
