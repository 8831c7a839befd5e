"""Streaming jobs that maintain the monitored system's operation metrics and process inventory."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    pmod,
    unix_millis,
    when,
    xxhash64,
)

from spanloom.functions import attributes
from spanloom.functions.attributes import attribute
from spanloom.functions.records import all_of
from spanloom.functions.time import MINUTE_MS, period_start_ms
from spanloom.operators.event_time import filter_valid_times
from spanloom.operators.repeats import latest_per_key
from spanloom.sources import schemas
from spanloom.sources.layouts import arrival_order, spans_from_records
from spanloom.sources.logs import stream_log, stream_span_log
from spanloom.sources.upserts import UpsertTable, partition_by_period
from spanloom.streaming.jobs import LiveJob
from spanloom.streaming.microbatch import MicroBatch, foreach_batch

OPERATION_METRICS = "operation_metrics"
PROCESSES = "processes"

_METRIC_COLUMNS = """
    minute_ms bigint, app_name string, operation_name string,
    spans bigint, requests bigint, total_ms bigint, min_ms bigint, max_ms bigint
"""

_PROCESS_KEYS = ("tenant", "app_name", "hostname", "pid")
_PROCESS_COLUMNS = """
    tenant string, app_name string, hostname string, pid string,
    first_seen_ms bigint, last_seen_ms bigint, spans bigint, host_ip string, app_language string
"""
_TENANT_BUCKETS = 16


def _merge_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("minute_ms", "app_name", "operation_name").agg(
        *(F.sum(name).alias(name) for name in ("spans", "requests", "total_ms")),
        F.min("min_ms").alias("min_ms"),
        F.max("max_ms").alias("max_ms"),
    )


def metrics_table(spark: SparkSession, sink: str) -> UpsertTable:
    """Return the table maintained by :func:`track_operation_metrics`."""
    path = f"{sink}/{OPERATION_METRICS}"
    return UpsertTable(
        spark, path, _METRIC_COLUMNS, partition_by_period("minute_ms"), _merge_metrics
    )


def track_operation_metrics(
    spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str
) -> LiveJob:
    """Upsert call counts and latencies per operation and minute into ``operation_metrics``.

    Spans are counted however late they arrive, so no watermark could evict a minute's state. Each
    micro-batch's partial aggregates are merged into the table instead, keeping the job stateless.
    """
    table = metrics_table(spark, sink)

    def process_batch(batch: MicroBatch) -> None:
        span_metrics = filter_valid_times(spans_from_records(batch.rows)).select(
            period_start_ms("start_ns", MINUTE_MS).alias("minute_ms"),
            "app_name",
            "operation_name",
            lit(1).alias("spans"),
            col("request_count").alias("requests"),
            *(
                col("duration_ms").alias(name)
                for name in ("total_ms", "min_ms", "max_ms")
            ),
        )
        batch.upsert(table, _merge_metrics(span_metrics))

    return foreach_batch(
        stream_span_log(spark, source), sink, checkpoint, process_batch
    )


def process_inventory(raw_spans: DataFrame) -> DataFrame:
    """Aggregate raw spans to one row per process, with its last reported IP and language."""

    def last_non_null(key: str) -> Column:
        value = attribute(key)
        return max_by(value, when(value.isNotNull(), arrival_order(raw_spans)))

    key_columns = {
        "tenant": attribute(attributes.TENANT),
        "app_name": attribute(attributes.APP),
        "hostname": attributes.reported_host(),
        "pid": attribute(attributes.PROCESS_ID),
    }
    return (
        raw_spans.withColumns(key_columns)
        .filter(all_of(col(name) != "" for name in _PROCESS_KEYS))
        .groupBy(*_PROCESS_KEYS)
        .agg(
            F.min(unix_millis("append_time")).alias("first_seen_ms"),
            F.max(unix_millis("append_time")).alias("last_seen_ms"),
            count("*").alias("spans"),
            last_non_null(attributes.HOST_IP).alias("host_ip"),
            last_non_null(attributes.LANGUAGE).alias("app_language"),
        )
    )


def process_table(spark: SparkSession, sink: str) -> UpsertTable:
    """Return the table maintained by :func:`track_processes`."""
    bucket = pmod(xxhash64("tenant"), lit(_TENANT_BUCKETS))
    keep_latest = partial(latest_per_key, keys=_PROCESS_KEYS, order=["spans"])
    return UpsertTable(
        spark, f"{sink}/{PROCESSES}", _PROCESS_COLUMNS, bucket, keep_latest
    )


def track_processes(
    spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str
) -> LiveJob:
    """Upsert the inventory of monitored processes into ``processes``."""
    table = process_table(spark, sink)
    raw_spans = stream_log(spark, source, schemas.with_span_index(schemas.RAW_SPANS))
    return foreach_batch(
        process_inventory(raw_spans),
        sink,
        checkpoint,
        lambda batch: batch.upsert(table, batch.rows),
        stateful_mode="update",
    )
