"""Streaming jobs that deduplicate or join spans against recently appended spans.

Only recent rows are kept as state. ``dropDuplicatesWithinWatermark`` would measure the gap from a
span's first delivery instead of its latest, and a stream-stream join would put all callees of a
hot caller into one task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    min_by,
    sequence,
    struct,
    unix_millis,
    when,
)

from spanloom.functions.attributes import APP, OPERATION, attribute_or_empty, has_ids
from spanloom.functions.records import union_all
from spanloom.functions.text import hex_id
from spanloom.functions.time import MINUTE_MS, floor_div
from spanloom.operators.repeats import SPAN_KEYS, latest_per_key
from spanloom.operators.skew import lookup_join
from spanloom.plans.translation import SPANS
from spanloom.sources import schemas
from spanloom.sources.layouts import span_records, spans_from_records
from spanloom.sources.logs import stream_log, stream_span_log
from spanloom.streaming.jobs import LiveJob
from spanloom.streaming.microbatch import MicroBatch, foreach_batch

CALL_LINKS = "call_links"
CALL_LINK_COLUMNS = """
    callee_seq bigint, caller_seq bigint, trace_id string,
    caller_operation string, callee_operation string, caller_app string, callee_app string
"""

_DELIVERY_ORDER = ("append_time", "seq")


def _filter_recent(df: DataFrame, retention_ms: int) -> DataFrame:
    """Return the rows appended within ``retention_ms`` of the latest append time."""
    append_ms = unix_millis("append_time")
    return df.filter(append_ms >= df.select(F.max(append_ms)).scalar() - retention_ms)


def deduplicate_within_gap(deliveries: DataFrame, pause_ms: int) -> DataFrame:
    """Keep each span's first delivery and any arriving over ``pause_ms`` after the previous one.

    Deliveries are grouped into time buckets of ``pause_ms``. Only the first in a bucket can
    qualify, and it only needs comparing with the last in the previous bucket. A single aggregation
    is therefore enough, regardless of the number of duplicates.
    """
    sent_ms = unix_millis("append_time")
    payload = struct(*(name for name in deliveries.columns if name not in SPAN_KEYS))
    stack_expr = (
        "stack(2, slot, rest, NULL, slot + 1, NULL, sent_ms) AS (slot, own, before_ms)"
    )
    arrival_order = when(isnotnull("own"), struct("own.append_time", "own.seq"))
    return (
        deliveries.withColumns({"rest": payload, "sent_ms": sent_ms})
        .withColumn("slot", floor_div("sent_ms", max(pause_ms, 1)))
        .selectExpr(*SPAN_KEYS, stack_expr)
        .groupBy(*SPAN_KEYS, "slot")
        .agg(
            min_by("own", arrival_order).alias("first"),
            F.max("before_ms").alias("previous_ms"),
        )
        .filter("first IS NOT NULL")
        .filter(
            f"previous_ms IS NULL OR unix_millis(first.append_time) - previous_ms > {pause_ms}"
        )
        .select(*SPAN_KEYS, "first.*")
    )


def drop_redeliveries(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    pause_ms: int = MINUTE_MS,
) -> LiveJob:
    """Append to ``spans``, dropping duplicates within ``pause_ms`` of the previous delivery."""

    def process_batch(batch: MicroBatch) -> None:
        spans = spans_from_records(batch.rows)
        deliveries = union_all(
            [spans.withColumn("is_new", lit(True)), batch.carried("recent")]
        )
        batch.append(
            SPANS,
            span_records(deduplicate_within_gap(deliveries, pause_ms).filter("is_new")),
        )

        recent_deliveries = _filter_recent(deliveries, pause_ms).select(
            *SPAN_KEYS, *_DELIVERY_ORDER
        )
        batch.carry(
            "recent", latest_per_key(recent_deliveries, SPAN_KEYS, _DELIVERY_ORDER)
        )

    return foreach_batch(
        stream_span_log(spark, source), sink, checkpoint, process_batch
    )


def _find_new_links(spans: DataFrame, patience_ms: int) -> DataFrame:
    """Join callees to callers appended within ``patience_ms``, where either side ``is_new``.

    The join key includes a time bucket, so duplicates delivered far apart are never compared.
    """

    def time_bucket(offset_ms: int) -> Column:
        return floor_div(
            unix_millis("append_time") + offset_ms, 8 * max(patience_ms, 1)
        )

    callers = spans.select(
        "trace_id",
        col("span_id").alias("parent_span_id"),
        explode(sequence(time_bucket(-patience_ms), time_bucket(patience_ms))).alias(
            "slot"
        ),
        struct("seq", "append_time", "operation_name", "app_name", "is_new").alias(
            "caller"
        ),
    )
    callees = spans.filter("length(parent_span_id) > 0 AND parent_span_id != span_id")
    return (
        lookup_join(
            callees.withColumn("slot", time_bucket(0)),
            callers,
            ["trace_id", "parent_span_id", "slot"],
        )
        .filter("is_new OR caller.is_new")
        .filter(
            f"abs(unix_millis(append_time) - unix_millis(caller.append_time)) <= {patience_ms}"
        )
        .select(
            col("seq").alias("callee_seq"),
            col("caller.seq").alias("caller_seq"),
            hex_id("trace_id").alias("trace_id"),
            col("caller.operation_name").alias("caller_operation"),
            col("operation_name").alias("callee_operation"),
            col("caller.app_name").alias("caller_app"),
            col("app_name").alias("callee_app"),
        )
    )


def link_calls(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    patience_ms: int = 30_000,
) -> LiveJob:
    """Join each raw span to its caller and append the pair to ``call_links`` once both arrive."""

    def process_batch(batch: MicroBatch) -> None:
        new_spans = batch.rows.filter(has_ids()).select(
            *_DELIVERY_ORDER,
            *SPAN_KEYS,
            "parent_span_id",
            attribute_or_empty(OPERATION).alias("operation_name"),
            attribute_or_empty(APP).alias("app_name"),
            lit(True).alias("is_new"),
        )
        spans = union_all([new_spans, batch.carried("recent")])
        batch.append(CALL_LINKS, _find_new_links(spans, patience_ms))
        batch.carry("recent", _filter_recent(spans, patience_ms).drop("is_new"))

    return foreach_batch(
        stream_log(spark, source, schemas.RAW_SPANS), sink, checkpoint, process_batch
    )
