"""Alerts for apps that stop sending spans from a host."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_millis, unix_millis
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spanloom.functions.time import MINUTE_MS, floor_div
from spanloom.shipping import register_pickle_by_value
from spanloom.sources.layouts import spans_from_records
from spanloom.sources.logs import stream_span_log
from spanloom.sources.upserts import UpsertTable, partition_by_period
from spanloom.streaming.jobs import LiveJob
from spanloom.streaming.microbatch import foreach_batch

register_pickle_by_value(__name__)

SILENCES = "silences"

_SENDER_KEY = ["app_name", "hostname"]
_COLUMNS = "app_name string, hostname string, from_ms bigint, until_ms bigint"

# Spark drops rows exactly at the watermark, and many spans share the same append time.
_WATERMARK_DELAY_MS = 1


def _aggregate_sender_activity(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate min and max time per sender and slot to reduce the shuffle for hot senders."""
    for chunk in chunks:
        grouped = pa.table(chunk).group_by([*_SENDER_KEY, "slot"], use_threads=False)
        bounds = grouped.aggregate([("sent_ms", "min"), ("sent_ms", "max")])
        yield from bounds.select(
            [*_SENDER_KEY, "sent_ms_min", "sent_ms_max"]
        ).to_batches()


def _update_sender_state(
    limit_ms: int, sender: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Open an alert when a sender's state times out, and close it when its spans resume."""
    last_seen_ms = state.get[0] if state.exists else None
    silences = []
    if state.hasTimedOut:
        silences.append((last_seen_ms, None))
    else:
        activity = pd.concat(chunks).sort_values("sent_ms_min")
        for start_ms, end_ms in zip(
            activity["sent_ms_min"], activity["sent_ms_max"], strict=True
        ):
            if last_seen_ms is not None and start_ms - last_seen_ms > limit_ms:
                silences.append((last_seen_ms, start_ms))
            last_seen_ms = end_ms if last_seen_ms is None else max(last_seen_ms, end_ms)
        state.update((last_seen_ms,))
        state.setTimeoutTimestamp(last_seen_ms + limit_ms - _WATERMARK_DELAY_MS)
    if silences:
        alerts = pd.DataFrame(silences, columns=["from_ms", "until_ms"], dtype=object)
        yield alerts.assign(**dict(zip(_SENDER_KEY, sender, strict=True)))


def silence_table(spark: SparkSession, sink: str) -> UpsertTable:
    """Return the table maintained by :func:`alert_on_silence`."""

    def merge_alerts(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(*_SENDER_KEY, "from_ms").agg(
            F.max("until_ms").alias("until_ms")
        )

    return UpsertTable(
        spark,
        f"{sink}/{SILENCES}",
        _COLUMNS,
        partition_by_period("from_ms"),
        merge_alerts,
    )


def alert_on_silence(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    limit_ms: int = MINUTE_MS,
) -> LiveJob:
    """Upsert into ``silences`` every gap longer than ``limit_ms`` in an app's spans from one host.

    Gaps are measured in log append time. ``until_ms`` is null while a silence is ongoing.
    """
    sent_ms = unix_millis("append_time")
    alerts = (
        spans_from_records(stream_span_log(spark, source))
        .select(
            *_SENDER_KEY,
            sent_ms.alias("sent_ms"),
            floor_div(sent_ms, limit_ms).alias("slot"),
        )
        .mapInArrow(
            _aggregate_sender_activity,
            "app_name string, hostname string, sent_ms_min long, sent_ms_max long",
        )
        .withColumn("heard_at", timestamp_millis("sent_ms_max"))
        .withWatermark("heard_at", f"{_WATERMARK_DELAY_MS} milliseconds")
        .groupBy(*_SENDER_KEY)
        .applyInPandasWithState(
            partial(_update_sender_state, limit_ms),
            outputStructType=_COLUMNS,
            stateStructType="last_ms bigint",
            outputMode="update",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    table = silence_table(spark, sink)
    return foreach_batch(
        alerts,
        sink,
        checkpoint,
        lambda batch: batch.upsert(table, batch.rows),
        stateful_mode="update",
    )
