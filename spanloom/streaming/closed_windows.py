"""Streaming reconstruction that emits on window close, so each trace is counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, min_by, struct
from pyspark.sql.types import StructType

from spanloom.functions.shapes import SHAPE_FIELDS, shape_of
from spanloom.operators import traces
from spanloom.plans.reconstruction import TRACES
from spanloom.settings import Windowing
from spanloom.sources.layouts import trace_records
from spanloom.sources.logs import open_log, stream_log, stream_span_log
from spanloom.streaming.jobs import LiveJob
from spanloom.streaming.microbatch import MicroBatch, foreach_batch
from spanloom.streaming.windows import WindowedBatch, advance_windows

SHAPE_ALERTS = "shape_alerts"
SHAPE_SIGHTINGS = "shape_sightings"

SHAPE_ALERT_COLUMNS = """
    shape_id binary, window_ms bigint, trace_id string, trace_count bigint,
    shape array<struct<operation_name: string, hostname: string, app_name: string>>
"""


def _closed_traces(
    windowed: WindowedBatch, fields: Sequence[str] = traces.CALL_FIELDS
) -> DataFrame:
    """Return the reduced traces for the windows closed by this micro-batch."""
    calls = windowed.merged_calls().filter(windowed.is_closed)
    fragments = traces.assemble_fragments(calls, fields=fields)
    return traces.merge_traces(traces.fragments_to_traces(fragments))


def publish_on_close(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    windowing: Windowing = Windowing(),
) -> LiveJob:
    """Append each reduced trace to ``traces`` once, on window close, excluding late spans."""

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            TRACES, trace_records(_closed_traces(advance_windows(batch, windowing)))
        )

    return foreach_batch(
        stream_span_log(spark, source), sink, checkpoint, process_batch, in_steps=True
    )


def publish_on_watermark(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    windowing: Windowing = Windowing(),
) -> LiveJob:
    """Append each reduced trace to ``traces`` once, when the watermark passes its window.

    The watermark only advances between micro-batches, so they need not be in arrival order, and
    results depend on batch boundaries. Given input in arrival order, this keeps every span that
    :func:`publish_on_close` keeps, plus late spans that arrive before the watermark passes their
    window. Other late spans are excluded from the traces.
    """

    def process_batch(batch: MicroBatch) -> None:
        windowed = advance_windows(batch, windowing, in_order=False)
        batch.append(TRACES, trace_records(_closed_traces(windowed)))

    return foreach_batch(
        stream_span_log(spark, source), sink, checkpoint, process_batch
    )


def alert_on_new_shapes(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    windowing: Windowing = Windowing(),
) -> LiveJob:
    """Append each call pattern to ``shape_alerts`` when it first appears in a closed window.

    The first stage logs the shapes of closed windows to ``shape_sightings``. The second tracks
    them in Spark's state store, where a micro-batch only updates the shapes it contains. Old
    alerts and sightings can therefore be deleted without losing the deduplication state.
    """

    def record_sightings(batch: MicroBatch) -> None:
        alert = struct(
            "window_ms", "trace_id", "trace_count", shape_of("spans").alias("shape")
        )
        earliest = (
            _closed_traces(advance_windows(batch, windowing), SHAPE_FIELDS)
            .groupBy("shape_id")
            .agg(min_by(alert, "window_ms").alias("alert"))
        )
        batch.append(SHAPE_SIGHTINGS, earliest.select("shape_id", "alert.*"))

    def emit_alerts(batch: MicroBatch) -> None:
        # Windows close in order, so a shape is new if its first window is past the high-water mark.
        covered_ms = lit(batch.carried_value("covered_ms"))
        is_new = coalesce(col("earliest.window_ms") > covered_ms, lit(True))
        batch.append(SHAPE_ALERTS, batch.rows.filter(is_new).select("earliest.*"))
        (latest_ms,) = batch.rows.agg(greatest(F.max("latest_ms"), covered_ms)).first()
        batch.carry_value("covered_ms", latest_ms)

    sightings_path = open_log(spark, f"{sink}/{SHAPE_SIGHTINGS}")
    shapes = (
        stream_log(spark, sightings_path, StructType.fromDDL(SHAPE_ALERT_COLUMNS))
        .withColumn("sighting", struct("*"))
        .groupBy("shape_id")
        .agg(
            min_by("sighting", "window_ms").alias("earliest"),
            F.max("window_ms").alias("latest_ms"),
        )
    )
    spans = stream_span_log(spark, source)
    return foreach_batch(
        spans, sink, f"{checkpoint}/sight", record_sightings, in_steps=True
    ).then(
        foreach_batch(
            shapes, sink, f"{checkpoint}/alert", emit_alerts, stateful_mode="update"
        )
    )
