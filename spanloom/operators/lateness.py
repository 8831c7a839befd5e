"""Detection of late-arriving spans.

A window's **closer** is the first span that starts at least one grace period after the window ends.
Spans that arrive after their window's closer are late. A watermark advances only once per
micro-batch, so what it drops depends on batch boundaries; this rule depends only on the log.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_first,
    expr,
    greatest,
    least,
    lit,
    struct,
    unix_millis,
    when,
)

from spanloom.functions.records import is_complete, union_all
from spanloom.functions.time import NS_PER_MS, floor_div, floor_to, join_ns, ns_to_ms
from spanloom.operators.event_time import with_stream_clock, with_window
from spanloom.operators.skew import lookup_join
from spanloom.settings import Windowing
from spanloom.sources.layouts import arrival_order, spans_from_records
from spanloom.sources.scratch import materialize, materialize_with_metrics
from spanloom.sources.sizes import materialize_if_large

# This many buckets of about 200 days on either side of 1970 cover all 64-bit nanosecond timestamps.
_NUM_TIME_BUCKETS = 512
_TIME_BUCKET_MS = 2**63 // NS_PER_MS // _NUM_TIME_BUCKETS + 1


class RoutedRecords(NamedTuple):
    """A batch of span-log records, split into windowed ``spans`` and rejects (``set_aside``).

    ``last_closed_ms`` is the latest closed window after the batch, and ``open_spans`` holds the
    spans of later windows. ``windows`` has the totals from :func:`find_window_closers`, with
    incomplete records under a null window. ``largest_window`` is an upper bound on spans per window.
    """

    spans: DataFrame
    set_aside: DataFrame
    last_closed_ms: int | None
    open_spans: DataFrame
    windows: DataFrame
    largest_window: int

    @property
    def is_closed(self) -> Column:
        """Whether window ``window_ms`` is closed after this batch."""
        return _is_at_or_before(self.last_closed_ms)


def _is_at_or_before(window_ms: int | None) -> Column:
    return lit(False) if window_ms is None else col("window_ms") <= window_ms


def _trusted_start_ns(windowing: Windowing) -> Column:
    """Return the start time that advances the stream clock, capped by ``max_lead_ms`` if set."""
    if windowing.max_lead_ms is None:
        return col("start_ns")
    return least(
        "start_ns", (unix_millis("append_time") + windowing.max_lead_ms) * NS_PER_MS
    )


def find_window_closers(
    spans: DataFrame, windowing: Windowing = Windowing(), *, with_totals: bool = False
) -> DataFrame:
    """Return ``closer_seq`` for every non-empty closed window and for the latest closed window.

    A single aggregation reduces the log to one or two rows per window. This avoids a global sort
    by arrival order, and the result scales with the time range rather than the data volume.

    ``with_totals`` adds the open windows, plus each window's ``spans`` count and ``last_seq``.
    """
    clock_ms = ns_to_ms(_trusted_start_ns(windowing))
    last_closed_ms = floor_to(clock_ms - windowing.lifetime_ms, windowing.size_ms)
    arrival_stats = (
        with_window(spans, windowing)
        .groupBy("window_ms", last_closed_ms.alias("last_closed_ms"))
        .agg(
            F.min("seq").alias("seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("spans"),
        )
    )
    # A span closes every window up to last_closed_ms, so its seq is recorded there as `mark`. A
    # window's closer is the minimum mark at or after it, in its own time bucket (`era`) or a later one.
    timeline = arrival_stats.selectExpr(
        "stack(2, last_closed_ms, seq, 0L, NULL, window_ms, NULL, spans, last_seq)"
        " AS (window_ms, mark, spans, last_seq)"
    ).withColumn("era", floor_div("window_ms", _TIME_BUCKET_MS))
    later_bucket_marks = (
        timeline.groupBy("era")
        .agg(F.min("mark").alias("mark"))
        .selectExpr(
            "NULL AS window_ms",
            "mark",
            f"explode(sequence({-_NUM_TIME_BUCKETS - 2}, era - 1)) AS era",
        )
    )
    lookahead_window = Window.partitionBy("era").orderBy(desc_nulls_first("window_ms"))
    with_closers = union_all([timeline, later_bucket_marks]).withColumn(
        "closer_seq", F.min("mark").over(lookahead_window)
    )
    if not with_totals:
        return (
            with_closers.select("era", "window_ms", "closer_seq")
            .dropna()
            .distinct()
            .drop("era")
        )
    return (
        with_closers.filter("spans IS NOT NULL")
        .groupBy("era", "window_ms", "closer_seq")
        .agg(F.sum("spans").alias("spans"), F.max("last_seq").alias("last_seq"))
        .drop("era")
    )


def mark_late(
    spans: DataFrame,
    windowing: Windowing = Windowing(),
    closers: DataFrame | None = None,
) -> DataFrame:
    """Add ``window_ms`` and ``is_late``, reusing precomputed ``closers`` if provided."""
    if closers is None:
        closers = materialize_if_large(find_window_closers(spans, windowing))
    return (
        lookup_join(with_window(spans, windowing), closers, ["window_ms"], "left")
        .withColumn("is_late", expr("coalesce(closer_seq < seq, false)"))
        .drop("closer_seq")
    )


def accepted_spans(spans: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Return the spans that arrive while their window is open, with ``window_ms`` added."""
    return mark_late(spans, windowing).filter("NOT is_late").drop("is_late")


def route_records(
    records: DataFrame,
    windowing: Windowing = Windowing(),
    last_closed_ms: int | None = None,
    *,
    at_once: bool = False,
    to_continue: bool = False,
) -> RoutedRecords:
    """Split span-log records into accepted spans and ``incomplete`` or ``late`` rejects.

    When resuming a log, pass the ``last_closed_ms`` returned for the previous batch.
    With ``at_once``, the records arrive together and close windows only for later batches.
    Set ``to_continue`` if the open spans are needed for the next batch, so that a single pass
    finds both the open spans and the rejected records.
    """
    # Null out the timestamps of incomplete records so they neither belong to nor close a window.
    wrapped_records = records.select(
        struct(*records.columns).alias("record"),
        arrival_order(records).alias("seq"),
        when(is_complete(records), col("append_time")).alias("append_time"),
        when(is_complete(records), join_ns("start_time")).alias("start_ns"),
    )
    has_window = col("window_ms").isNotNull()
    has_closer = has_window & col("closer_seq").isNotNull()
    windows, metrics = materialize_with_metrics(
        find_window_closers(wrapped_records, windowing, with_totals=True),
        closed_ms=greatest(
            F.max(when(has_closer, col("window_ms"))), lit(last_closed_ms)
        ),
        largest=coalesce(F.max(when(has_window, col("spans"))), lit(0)),
        mostly_closed=F.sum(when(has_closer, col("spans"))) > F.sum("spans") / 2,
    )
    closers = windows.filter(has_closer).select("window_ms", "closer_seq")
    is_late = (col("is_late") & lit(not at_once)) | _is_at_or_before(last_closed_ms)
    spans = spans_from_records(records)
    accepted = mark_late(spans, windowing, closers).filter(~is_late).drop("is_late")

    is_rejected = col("reason").isNotNull()
    rejected_or_open = (
        mark_late(wrapped_records, windowing, closers)
        .withColumn("reason", when(~has_window, "incomplete").when(is_late, "late"))
        .filter(is_rejected | ~_is_at_or_before(metrics["closed_ms"]))
        .select("record.*", "reason")
    )
    # While most windows are open, a materialized copy is no cheaper to read than the input.
    if to_continue and metrics["mostly_closed"]:
        rejected_or_open = materialize(rejected_or_open)
        spans = spans_from_records(rejected_or_open.filter(~is_rejected).drop("reason"))
    return RoutedRecords(
        spans=accepted,
        set_aside=rejected_or_open.filter(is_rejected),
        last_closed_ms=metrics["closed_ms"],
        open_spans=with_window(spans, windowing).filter(
            ~_is_at_or_before(metrics["closed_ms"])
        ),
        windows=windows,
        largest_window=metrics["largest"],
    )


def overdue_spans(spans: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Return late spans with ``overdue_ms``, the stream time elapsed since their window closed."""
    # Only the first on-time span of each millisecond can advance the clock. Apart from the late
    # spans, the sort input therefore scales with the time range rather than the data volume.
    late_span = when(col("is_late"), struct("window_ms", *spans.columns))
    clock_ns = ns_to_ms(_trusted_start_ns(windowing)) * NS_PER_MS
    clock_events = materialize(
        mark_late(spans, windowing)
        .groupBy(clock_ns.alias("start_ns"), late_span.alias("span"))
        .agg(F.min("seq").alias("seq"))
    )
    return (
        with_stream_clock(clock_events)
        .filter("span IS NOT NULL")
        .select("span.*", "stream_ms")
        .withColumn(
            "overdue_ms", col("stream_ms") - col("window_ms") - windowing.lifetime_ms
        )
    )
