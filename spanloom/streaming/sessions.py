"""Streaming sessionization of traces by inactivity gap instead of fixed window boundaries.

A span can arrive arbitrarily late and merge two sessions. Spark's ``session_window`` could only
support that by keeping every session in its state store indefinitely, so the sink table serves as
the state, and each micro-batch rewrites only the sessions near its spans.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    posexplode,
    struct,
)

from spanloom.functions.time import MINUTE_MS, floor_div, ns_to_ms
from spanloom.operators.running import PRECEDING_FRAME
from spanloom.sources.layouts import spans_from_records
from spanloom.sources.logs import stream_span_log
from spanloom.sources.scratch import materialize
from spanloom.sources.upserts import UpsertTable
from spanloom.streaming.jobs import LiveJob
from spanloom.streaming.microbatch import MicroBatch, foreach_batch

SESSIONS = "sessions"
SESSION_GAP_MS = 4_000

_PERIOD_MS = 5 * MINUTE_MS
_COLUMNS = """
    trace_id string, first_start_ms bigint, last_start_ms bigint, end_ms bigint, spans bigint,
    operation_names array<string>
"""


def aggregate_partial_sessions(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Aggregate spans by trace and ``gap_ms`` time slot; a slot cannot contain a session break."""
    return (
        spans.withColumn("start_ms", ns_to_ms("start_ns"))
        .groupBy("trace_id", floor_div("start_ms", gap_ms).alias("slot"))
        .agg(
            F.min("start_ms").alias("first_start_ms"),
            F.max("start_ms").alias("last_start_ms"),
            F.max("end_ms").alias("end_ms"),
            count("*").alias("spans"),
            collect_set("operation_name").alias("operation_names"),
        )
        .drop("slot")
    )


def join_pieces(pieces: DataFrame, gap_ms: int) -> DataFrame:
    """Merge partial or existing sessions, of which a trace has at most two per time slot."""
    trace_window = Window.partitionBy("trace_id").orderBy(
        "first_start_ms", "last_start_ms"
    )
    prev_max_start_ms = F.max("last_start_ms").over(
        trace_window.rowsBetween(*PRECEDING_FRAME)
    )
    # The default window frame includes ties, so rows with equal bounds always share a session.
    sessionized = pieces.withColumn(
        "is_break", col("first_start_ms") - prev_max_start_ms > gap_ms
    ).withColumn("session", count_if("is_break").over(trace_window))
    return (
        sessionized.select(
            "*", posexplode("operation_names").alias("index", "operation_name")
        )
        .groupBy("trace_id", "session")
        .agg(
            F.min("first_start_ms").alias("first_start_ms"),
            F.max("last_start_ms").alias("last_start_ms"),
            F.max("end_ms").alias("end_ms"),
            expr("sum(spans) FILTER (WHERE index = 0) AS spans"),
            collect_set("operation_name").alias("operation_names"),
        )
        .drop("session")
    )


def _session_partition() -> Column:
    """Return the partition key: the start of the period a session begins in, plus its level.

    Periods grow eightfold with each level, and a session uses the lowest level whose period exceeds
    its duration. It therefore ends within two periods, and the rare long sessions do not force a
    micro-batch to scan the partitions of the many short ones.
    """
    periods = f"(last_start_ms - first_start_ms) div {_PERIOD_MS}"
    level = f"int(if({periods} = 0, 0, (length(bin({periods})) + 2) div 3))"
    period_ms = f"shiftleft({_PERIOD_MS}L, 3 * {level})"
    return expr(f"first_start_ms - pmod(first_start_ms, {period_ms}) + {level}")


def _may_overlap(reaches: list[Row], part: int) -> bool:
    """Return whether a partition may overlap any range in ``reaches``, given in base periods."""
    part_start, level = divmod(part, _PERIOD_MS)
    return any(
        part_start <= end and start < part_start + 2 * 8**level
        for start, end in reaches
    )


def session_table(
    spark: SparkSession, sink: str, gap_ms: int = SESSION_GAP_MS
) -> UpsertTable:
    """Return the table maintained by :func:`track_sessions`."""
    combine = partial(join_pieces, gap_ms=gap_ms)
    return UpsertTable(
        spark, f"{sink}/{SESSIONS}", _COLUMNS, _session_partition(), combine
    )


def _merge_sessions(
    table: UpsertTable, fresh: DataFrame, gap_ms: int, position: int
) -> None:
    """Upsert like :meth:`UpsertTable.merge`, but allow merged rows to change partition."""
    if table.position() >= position:
        return
    from_ms = col("first_start_ms") - gap_ms
    to_ms = col("last_start_ms") + gap_ms
    period_range = struct(floor_div(from_ms, _PERIOD_MS), floor_div(to_ms, _PERIOD_MS))
    fresh = materialize(fresh)
    (ranges,) = fresh.agg(collect_set(period_range)).first()
    if not ranges:
        return
    bounds = fresh.select("trace_id", from_ms, to_ms).toDF(
        "reached_id", "from_ms", "to_ms"
    )
    within_gap = expr(
        "trace_id = reached_id AND last_start_ms >= from_ms AND first_start_ms <= to_ms"
    )
    matched = table.read(partial(_may_overlap, ranges)).join(
        bounds, within_gap, "left_semi"
    )

    merged = materialize(table.combine(matched.unionByName(fresh)))
    partitions = table.partitions_of(matched.unionByName(merged))
    unmatched = table.read(lambda part: part in partitions).join(
        bounds, within_gap, "left_anti"
    )
    table.replace(partitions, unmatched.unionByName(merged), position)


def track_sessions(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    gap_ms: int = SESSION_GAP_MS,
) -> LiveJob:
    """Maintain ``sessions``: each trace's runs of spans that start at most ``gap_ms`` apart."""
    table = session_table(spark, sink, gap_ms)

    def process_batch(batch: MicroBatch) -> None:
        new_sessions = join_pieces(
            aggregate_partial_sessions(spans_from_records(batch.rows), gap_ms), gap_ms
        )
        batch.insist_on("gap_ms", gap_ms)
        if table.position() is None:
            batch.upsert(table, new_sessions)
        else:
            batch.write(
                table.path, partial(_merge_sessions, table, new_sessions, gap_ms)
            )

    return foreach_batch(
        stream_span_log(spark, source), sink, checkpoint, process_batch, in_steps=True
    )
