"""Helpers for forcing physical plans through session configuration and inspecting them."""

import io
from collections.abc import Mapping
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession

from spanloom.settings import HOT_KEY_ROWS, REPLAY_BYTES_PER_CORE, SMALL_INPUT_BYTES

HOT_ROWS = 8


def create_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def micro_batch_settings(
    spark: SparkSession, batch_bytes: int = 16_000
) -> dict[str, object]:
    """Return settings that replay even a small log in multiple micro-batches."""
    return {
        REPLAY_BYTES_PER_CORE.key: batch_bytes // spark.sparkContext.defaultParallelism,
        "spark.sql.shuffle.partitions": 3,
    }


def create_large_input_session(spark: SparkSession) -> SparkSession:
    """Create a session that runs small inputs through the large-input code paths.

    Disables broadcast joins, splits hot keys, and uses many tasks and Arrow batches.
    """
    return create_session(
        spark,
        {
            **micro_batch_settings(spark),
            SMALL_INPUT_BYTES.key: -1,
            HOT_KEY_ROWS.key: HOT_ROWS,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
        },
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
