"""Open-window state tracking, shared by all streaming reconstruction jobs.

Each micro-batch resumes the exact lateness rule from the previous one's state, and persists one
merged call per open window, trace and operation. That state stays small even for hot traces.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from spanloom.functions.records import union_all
from spanloom.operators import lateness, traces
from spanloom.plans.reconstruction import QUARANTINED_SPANS
from spanloom.settings import Windowing
from spanloom.sources.layouts import arrival_order
from spanloom.streaming.microbatch import MicroBatch


class WindowedBatch(NamedTuple):
    """A micro-batch's accepted ``spans``, and the ``earlier_calls`` of windows open at its start.

    ``is_closed`` is true if window ``window_ms`` is closed after the micro-batch. ``open_spans``
    are the spans of windows still open. No window received more than ``largest_window`` spans.
    """

    spans: DataFrame
    earlier_calls: DataFrame | None
    is_closed: Column
    open_spans: DataFrame
    largest_window: int

    def merged_calls(self) -> DataFrame:
        """Return the current merged calls of all new and previously open windows."""
        return traces.merge_calls(
            union_all([traces.spans_to_calls(self.spans), self.earlier_calls])
        )


def _split_out_of_order(batch: MicroBatch) -> tuple[DataFrame, DataFrame | None]:
    """Split a micro-batch at the high-water mark into in-order and out-of-order records."""
    position = arrival_order(batch.rows)
    state = batch.carried("reached")
    high_water_mark = None if state is None else state.first().place
    if high_water_mark is None:
        return batch.rows, None
    is_out_of_order = position <= struct(
        *(lit(v).alias(k) for k, v in high_water_mark.asDict().items())
    )
    out_of_order = batch.rows.filter(is_out_of_order).withColumn(
        "reason", lit("out_of_order")
    )
    return batch.rows.filter(~is_out_of_order), out_of_order


def _save_high_water_mark(batch: MicroBatch, window_stats: DataFrame) -> None:
    """Persist the highest log position processed so far, updating it from ``window_stats``."""
    positions = union_all(
        [window_stats.selectExpr("last_seq AS place"), batch.carried("reached")]
    )
    batch.carry("reached", positions.agg(F.max("place").alias("place")))


def advance_windows(
    batch: MicroBatch, windowing: Windowing, *, in_order: bool = True
) -> WindowedBatch:
    """Ingest span-log records, quarantine rejected ones, and persist the open-window state.

    Records are rejected if they are ``incomplete`` or ``late``, or if their file arrived
    ``out_of_order``. With ``in_order=False``, files may arrive in any order, and windows close only
    between micro-batches.
    """
    batch.insist_on("windowing", windowing)
    records, out_of_order = (
        _split_out_of_order(batch) if in_order else (batch.rows, None)
    )
    last_closed_ms = batch.carried_value("last_closed_ms")
    routed = lateness.route_records(
        records, windowing, last_closed_ms, at_once=not in_order, to_continue=True
    )
    if in_order:
        _save_high_water_mark(batch, routed.windows)
    windowed = WindowedBatch(
        routed.spans,
        batch.carried("calls"),
        routed.is_closed,
        routed.open_spans,
        routed.largest_window,
    )
    still_open = windowed._replace(spans=windowed.open_spans)
    batch.append(QUARANTINED_SPANS, union_all([routed.set_aside, out_of_order]))
    batch.carry_value("last_closed_ms", routed.last_closed_ms)
    batch.carry("calls", still_open.merged_calls().filter(~windowed.is_closed))
    return windowed
