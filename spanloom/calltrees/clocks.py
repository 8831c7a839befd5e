"""Clock skew estimation and correction based on cross-host calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, zeroifnull

from spanloom.calltrees.ancestry import resolve_ancestry
from spanloom.calltrees.spans import (
    SIBLING_KEYS,
    TIME_COLUMNS,
    get_child_spans,
    prepare_tree_spans,
)
from spanloom.functions.text import hex_id
from spanloom.functions.time import floor_div
from spanloom.operators.event_time import with_window
from spanloom.operators.quantiles import MEDIAN, exact_percentiles
from spanloom.operators.skew import lookup_join
from spanloom.settings import Windowing
from spanloom.sources.sizes import materialize_if_large

_CROSS_HOST_CONDITION = (
    "hostname != '' AND parent.hostname != '' AND hostname != parent.hostname"
)


def _midpoint_offset_ns() -> Column:
    """Return the callee's midpoint minus the caller's; 0 with synced clocks and symmetric latency."""
    return floor_div(expr("(start_ns - parent.start_ns) + (end_ns - parent.end_ns)"), 2)


def estimate_clock_offsets(raw_spans: DataFrame) -> DataFrame:
    """Compute the median clock offset per host pair and count calls that start before their caller."""
    host_keys = ["caller_host", "callee_host"]
    offsets = materialize_if_large(
        get_child_spans(
            prepare_tree_spans(raw_spans, "hostname", *TIME_COLUMNS),
            "hostname",
            *TIME_COLUMNS,
        )
        .filter(_CROSS_HOST_CONDITION)
        .groupBy(
            col("parent.hostname").alias("caller_host"),
            col("hostname").alias("callee_host"),
            _midpoint_offset_ns().alias("offset_ns"),
        )
        .agg(
            count("*").alias("weight"),
            expr("count_if(start_ns < parent.start_ns) AS early"),
        )
    )
    medians = exact_percentiles(
        offsets,
        host_keys,
        "offset_ns",
        F.sum("early").alias("early_calls"),
        median_offset_ns=MEDIAN,
    )
    return medians.withColumnRenamed("weight", "calls")


def _compute_host_shifts(spans: DataFrame) -> DataFrame:
    """Compute one ``shift_ns`` per parent span and remote host, shared by all calls to that host."""
    fits_in_caller = expr("end_ns - start_ns <= parent.end_ns - parent.start_ns")
    shift_ns = (
        when(expr("start_ns >= parent.start_ns AND end_ns <= parent.end_ns"), 0)
        .when(fits_in_caller, -_midpoint_offset_ns())
        .otherwise(expr("parent.start_ns - start_ns"))
    )
    return (
        get_child_spans(spans, "hostname", *TIME_COLUMNS)
        .filter(_CROSS_HOST_CONDITION)
        .groupBy(*SIBLING_KEYS, "hostname", "parent")
        .agg(F.min("start_ns").alias("start_ns"), F.max("end_ns").alias("end_ns"))
        .select(*SIBLING_KEYS, "hostname", shift_ns.alias("shift_ns"))
        .filter("shift_ns != 0")
    )


def align_clocks(raw_spans: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Align each span to its topmost ancestor's clock, adding ``shift_ns`` and the new window.

    A span's calls to the same remote host are shifted together to preserve their order and spacing.
    If they are not already within the caller's interval, they are centred in it (assuming symmetric
    network latency), or aligned to its start if they take longer than the caller. Shifts propagate
    to all descendants. Spans on cycles are left unchanged.
    """
    spans = prepare_tree_spans(raw_spans, "operation_name", "hostname", *TIME_COLUMNS)
    shift_ns = zeroifnull("shift_ns")
    with_shifts = lookup_join(
        spans,
        materialize_if_large(_compute_host_shifts(spans)),
        [*SIBLING_KEYS, "hostname"],
        "left",
    )
    with_shifts = materialize_if_large(with_shifts.withColumn("shift_ns", shift_ns))
    aligned = resolve_ancestry(with_shifts, inherit="shift_ns").select(
        "seq",
        *(
            hex_id(name).alias(name)
            for name in ("trace_id", "span_id", "parent_span_id")
        ),
        "operation_name",
        "hostname",
        *((col(name) + shift_ns).alias(name) for name in TIME_COLUMNS),
        shift_ns.alias("shift_ns"),
    )
    return with_window(aligned, windowing)
