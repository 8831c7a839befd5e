"""Deduplication and compaction of published trace updates, where later updates supersede earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, size

from spanloom.functions.records import stable_sort
from spanloom.functions.shapes import shape_id
from spanloom.functions.time import HOUR_MS, join_ns, period_start_ms, split_ns
from spanloom.operators.repeats import latest_per_key
from spanloom.settings import Windowing
from spanloom.sources import schemas
from spanloom.sources.layouts import nested_trace_records

REDUCED_TRACE_KEYS = ("window_ms", "trace_id", "span_count")


def keyed_updates(records: DataFrame, windowing: Windowing = Windowing()) -> DataFrame:
    """Return the complete records of a trace log with their reduced-trace key columns."""
    return nested_trace_records(records).select(
        period_start_ms(join_ns("start_time"), windowing.size_ms).alias("window_ms"),
        size("span_list").alias("span_count"),
        *schemas.TRACE_LOG.names,
    )


def newest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each reduced trace.

    Updates are ordered by ``trace_count`` with ``seq`` as the tiebreaker, so a redelivered stale
    update never overwrites a newer one.
    """
    return latest_per_key(updates, REDUCED_TRACE_KEYS, order=["trace_count", "seq"])


def compact_by_hour(
    records: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Compact reduced traces to one record per hour and call pattern, counted in column ``records``.

    Arrival order is not published, so patterns order spans by start time. As in the initial
    reduction, the id and duration come from the first record (``first_seq``) and the spans from
    the last.
    """
    latest_updates = newest_updates(
        keyed_updates(records, windowing).filter("span_count > 0")
    )
    sorted_spans = stable_sort(
        "span_list", key=lambda span: join_ns(span["start_time"])
    )
    return (
        latest_updates.withColumns(
            {"start_ns": join_ns("start_time"), "span_list": sorted_spans}
        )
        .withColumns(
            {
                "hour_ms": period_start_ms("start_ns", HOUR_MS),
                "pattern": shape_id("span_list"),
            }
        )
        .groupBy("hour_ms", "pattern")
        .agg(
            F.max("seq").alias("seq"),
            F.max("append_time").alias("append_time"),
            min_by("trace_id", "seq").alias("trace_id"),
            split_ns(F.min("start_ns")).alias("start_time"),
            F.max("end_ms").alias("end_ms"),
            min_by("duration_ns", "seq").alias("duration_ns"),
            min_by("overall_request_count", "seq").alias("overall_request_count"),
            F.sum("trace_count").alias("trace_count"),
            max_by("span_list", "seq").alias("span_list"),
            F.min("seq").alias("first_seq"),
            count("*").alias("records"),
        )
        .drop("pattern")
    )
