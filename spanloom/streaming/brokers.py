"""Streaming jobs that move data between keyed topics and the stored logs used by all other jobs.

A topic is either a Kafka address like ``kafka://host:port/topic`` or a directory of stored messages.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, encode, lit, pmod, struct, unix_micros

from spanloom.functions.records import is_complete, union_all
from spanloom.operators.running import RunningAggregate, with_running_aggregates
from spanloom.operators.skew import materialize_group
from spanloom.sources import schemas, topics
from spanloom.sources.layouts import arrival_order
from spanloom.sources.logs import stream_log
from spanloom.sources.scratch import materialize
from spanloom.streaming.jobs import LiveJob
from spanloom.streaming.microbatch import MicroBatch, foreach_batch

_PUBLISHED_LOGS = {"spans": schemas.SPAN_LOG, "traces": schemas.TRACE_LOG}
_INITIAL_POSITION = (-1, -(2**63))

# Maps each partition id, as a string, to (max offset, max timestamp in microseconds).
PartitionPositions = dict[str, tuple[int, int]]


def _check_content(content: str, *allowed: str) -> None:
    if content not in allowed:
        raise ValueError(
            f"content must be one of {', '.join(allowed)}, not {content!r}"
        )


def _get_end_positions(messages: DataFrame) -> PartitionPositions:
    positions_df = messages.groupBy("partition").agg(
        F.max("offset"), F.max(unix_micros("timestamp"))
    )
    return {
        str(partition): (offset, micros)
        for partition, offset, micros in positions_df.collect()
    }


def _compute_watermark(
    consumed_positions: PartitionPositions, end_positions: PartitionPositions
) -> int | None:
    """Return the earliest timestamp a lagging partition can still deliver, or None if none lag."""
    positions = {
        partition: consumed_positions.get(partition, _INITIAL_POSITION)
        for partition in end_positions
    }
    lagging_times = (
        micros
        for partition, (offset, micros) in positions.items()
        if offset < end_positions[partition][0]
    )
    return min(lagging_times, default=None)


def _release_ready_messages(
    batch: MicroBatch, read_ahead: Callable[[int], DataFrame], *, from_broker: bool
) -> DataFrame:
    """Return messages that no unread message can precede; buffer the rest for a later micro-batch."""
    pending_df = union_all([batch.rows, batch.carried("held")])
    # Fetch from the broker only once. Stored messages are as cheap to reread as a copy would be.
    if from_broker:
        pending_df = materialize(pending_df)
    consumed_positions = dict(batch.carried_value("reached", {}))
    for partition, position in _get_end_positions(pending_df).items():
        consumed_positions[partition] = max(
            position, tuple(consumed_positions.get(partition, position))
        )
    end_positions = batch.carried_value("ends", {})
    # Messages appended after a read-ahead are newer than every message it returned.
    if _compute_watermark(consumed_positions, end_positions) is None:
        since_micros = max(
            (micros for _, micros in end_positions.values()),
            default=_INITIAL_POSITION[1],
        )
        end_positions = {
            **end_positions,
            **batch.decide(
                "ends", lambda: _get_end_positions(read_ahead(since_micros))
            ),
        }
    watermark = _compute_watermark(consumed_positions, end_positions)
    is_ready = lit(True) if watermark is None else unix_micros("timestamp") < watermark
    batch.carry("held", pending_df.filter(~is_ready))
    batch.carry_value("reached", consumed_positions)
    batch.carry_value("ends", end_positions)
    return pending_df.filter(is_ready)


def land_topic(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    content: str = "batches",
    encoding: str | None = None,
    max_per_trigger: int = 0,
) -> LiveJob:
    """Ingest a ``batches``, ``spans`` or ``traces`` topic into the log of that name, in time order.

    ``seq`` is assigned by timestamp, partition and offset; partition and offset are also stored.
    ``max_per_trigger`` limits the Kafka messages or files per micro-batch. Low-volume partitions
    then run ahead in time, so messages are buffered while a lagging partition could still deliver
    earlier ones. A streaming DataFrame ``source`` must deliver all available data in each trigger.
    """
    _check_content(content, "batches", *_PUBLISHED_LOGS)
    is_stream = isinstance(source, DataFrame)
    if is_stream and max_per_trigger:
        raise ValueError(
            "max_per_trigger needs the topic's address or folder, to see its backlog"
        )
    stream = (
        source if is_stream else topics.stream_messages(spark, source, max_per_trigger)
    )

    def process_batch(batch: MicroBatch) -> None:
        read_ahead = partial(topics.read_messages, batch.spark, source)
        ready_df = batch.rows
        if max_per_trigger:
            ready_df = _release_ready_messages(
                batch, read_ahead, from_broker=topics.is_kafka_address(source)
            )
        sort_keys = [
            unix_micros("timestamp").alias("time"),
            col("partition"),
            col("offset"),
        ]
        ready_df, row_count, slicing = materialize_group(ready_df, sort_keys)
        keyed_df = ready_df.withColumns(
            {"log": lit(content), "place": struct(*sort_keys)}
        )
        row_number = RunningAggregate("sum", lit(1))
        numbered_df = with_running_aggregates(
            keyed_df, ["log"], "place", slicing=slicing, number=row_number
        )
        landed_count = batch.carried_value("landed", 0)
        position_columns = {
            "seq": col("number") + landed_count,
            "append_time": col("timestamp"),
        }
        messages = numbered_df.withColumns(position_columns).drop(
            "log", "place", "number", "timestamp"
        )
        batch.append(content, topics.decode_messages(messages, content, encoding))
        batch.carry_value("landed", landed_count + row_count)

    return foreach_batch(
        stream.select(*topics.MESSAGE_SCHEMA.names), sink, checkpoint, process_batch
    )


def _with_offsets(batch: MicroBatch, messages: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition messages by key and assign offsets in log order, as a broker would."""
    batch.insist_on("partitions", partitions)
    partitioned_df = messages.withColumn(
        "partition", pmod(F.hash("key"), lit(partitions))
    )
    numbered_df = with_running_aggregates(
        partitioned_df, ["partition"], "place", number=RunningAggregate("sum", lit(1))
    )
    base_offsets = batch.carried_value("stored", [0] * partitions)
    batch_counts = dict(partitioned_df.groupBy("partition").count().collect())
    batch.carry_value(
        "stored",
        [
            base + batch_counts.get(partition, 0)
            for partition, base in enumerate(base_offsets)
        ],
    )
    offset = lit(base_offsets)[col("partition")] + col("number") - 1
    return numbered_df.withColumn("offset", offset).select(
        *topics.MESSAGE_SCHEMA.names, "place.*"
    )


def publish_log(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    content: str = "traces",
    encoding: str | None = None,
    schema_id: int = 1,
    partitions: int = 16,
) -> LiveJob:
    """Publish a ``spans`` or ``traces`` log to the topic ``sink``, keyed by trace id, in log order.

    ``schema_id`` is the schema registry id of the published schema. Records with nulls are written
    to ``quarantine/``, next to a file-based topic or, for Kafka, in the checkpoint directory.

    A file-based topic receives each message exactly once, in one of its ``partitions`` and with the
    record's ``seq``. Kafka delivery is at-least-once. Kafka preserves per-key order only for a single
    producer, so each step encodes its messages and then sends those of a trace from one task.
    """
    _check_content(content, *_PUBLISHED_LOGS)
    if topics.is_kafka_address(sink):
        output_dir, (topic, options) = checkpoint, topics.parse_address(sink)
    else:
        output_dir, _, topic = sink.rstrip("/").rpartition("/")

    def process_batch(batch: MicroBatch) -> None:
        records = batch.rows
        incomplete_df = records.filter(~is_complete(records)).withColumn(
            "reason", lit("incomplete")
        )
        batch.append(f"quarantine/{topic}", incomplete_df)
        messages = records.filter(is_complete(records)).select(
            encode("trace_id", "UTF-8").alias("key"),
            topics.encode_message_value(content, schema_id, encoding).alias("value"),
            col("append_time").alias("timestamp"),
            arrival_order(records).alias("place"),
        )
        if topics.is_kafka_address(sink):
            sorted_df = messages.repartition("key").sortWithinPartitions("place")
            sorted_df.select("key", "value").write.save(
                format="kafka", topic=topic, **options
            )
        else:
            batch.append(topic, _with_offsets(batch, messages, partitions))

    stream = stream_log(
        spark, source, schemas.with_span_index(_PUBLISHED_LOGS[content])
    )
    return foreach_batch(
        stream, output_dir or ".", checkpoint, process_batch, in_steps=True
    )


def publish_logs(
    spark: SparkSession,
    sources: Mapping[str, str | DataFrame],
    sink: str,
    checkpoint: str,
    *,
    topic_names: Mapping[str, str] | None = None,
) -> LiveJob:
    """Publish the ``spans`` and ``traces`` logs in ``sources`` as one job, using :func:`publish_log`.

    ``sink`` is a directory or ``kafka://host:port``. Topic names default to the content type.
    """

    def build_job(content: str) -> LiveJob:
        topic = f"{sink}/{(topic_names or {}).get(content, content)}"
        locations = sources[content], topic, f"{checkpoint}/{content}"
        return publish_log(spark, *locations, content=content)

    return reduce(LiveJob.then, map(build_job, sources))
