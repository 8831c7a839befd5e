"""Streaming translation of collector batches into spans."""

from pyspark.sql import DataFrame, SparkSession

from spanloom.plans.translation import translation_tables
from spanloom.settings import AttributeKeys
from spanloom.sources import schemas
from spanloom.sources.logs import stream_log
from spanloom.streaming.jobs import LiveJob
from spanloom.streaming.microbatch import MicroBatch, foreach_batch


def translate_live(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    keys: AttributeKeys = AttributeKeys(),
) -> LiveJob:
    """Append spans from collector batches to the ``spans`` log, quarantining invalid input."""

    def process_batch(batch: MicroBatch) -> None:
        for name, df in translation_tables(batch.rows, keys).items():
            batch.append(name, df)

    collector_batches = stream_log(spark, source, schemas.SPAN_BATCHES)
    return foreach_batch(
        collector_batches, sink, checkpoint, process_batch, in_steps=True
    )
