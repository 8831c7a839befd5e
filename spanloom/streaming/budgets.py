"""Multi-window burn rate alerts for apps that consume their error budget too fast.

An app is **over budget** in a minute if its span failure rate exceeds the threshold over both a
short and a long lookback window. The long window keeps brief spikes from raising an alert, and the
short one resolves it soon after recovery. Spans are pre-aggregated by app and minute, so downstream
work does not grow with traffic.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lit,
    unix_millis,
    when,
    zeroifnull,
)

from spanloom.functions.attributes import APP, attribute
from spanloom.functions.records import union_all
from spanloom.functions.time import MINUTE_MS, floor_div
from spanloom.sources import schemas
from spanloom.sources.logs import stream_log
from spanloom.sources.scratch import materialize, materialize_with_metrics
from spanloom.sources.upserts import FinalizingTable
from spanloom.streaming.jobs import LiveJob
from spanloom.streaming.microbatch import MicroBatch, foreach_batch

BUDGET_ALERTS = "budget_alerts"
UNCOUNTED_SPANS = "quarantine/budget_spans"

_ALERT_COLUMNS = "app_name string, from_ms bigint, until_ms bigint, spans bigint, failed_spans bigint"
_MIN_MINUTE = -(2**62)


def _totals() -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in ("spans", "failed_spans")]


def find_over_budget_minutes(
    counts_df: DataFrame, threshold: Fraction, short_minutes: int, long_minutes: int
) -> DataFrame:
    """Return counts for minutes where an app's failure rate exceeds ``threshold`` in both windows."""

    def exceeds_threshold(window_minutes: int) -> Column:
        window = (
            Window.partitionBy("app_name")
            .orderBy("minute")
            .rangeBetween(1 - window_minutes, 0)
        )
        failed_count, total_count = (
            F.sum(name).over(window) for name in ("failed_spans", "spans")
        )
        return failed_count * threshold.denominator > total_count * threshold.numerator

    # Fill gaps: an empty minute can be over budget too, but only while its short window has spans.
    gap_fill_df = counts_df.selectExpr(
        "app_name", f"explode(sequence(minute, minute + {short_minutes})) minute"
    )
    return (
        union_all([counts_df, gap_fill_df])
        .groupBy("app_name", "minute")
        .agg(*_totals())
        .withColumn(
            "burns", exceeds_threshold(short_minutes) & exceeds_threshold(long_minutes)
        )
        .filter("burns")
        .drop("burns")
    )


def _merge_adjacent_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each app's adjacent over-budget intervals, which run from ``first`` to ``last``."""
    window = Window.partitionBy("app_name").orderBy("first")
    return (
        intervals_df.withColumn(
            "after_gap", col("first") > lag("last").over(window) + 1
        )
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy("app_name", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *_totals())
        .drop("run")
    )


def budget_alert_table(spark: SparkSession, sink: str) -> FinalizingTable:
    """Return the alert table maintained by :func:`alert_on_burn`."""
    return FinalizingTable(spark, f"{sink}/{BUDGET_ALERTS}", _ALERT_COLUMNS)


def alert_on_burn(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    *,
    failure_share: float = 0.0144,
    short_minutes: int = 5,
    long_minutes: int = 60,
) -> LiveJob:
    """Maintain ``budget_alerts`` from raw spans, with one row per app and over-budget interval.

    Minutes are based on append time, and ``until_ms`` is null while an alert is active. The latest
    minute is evaluated on partial data and re-evaluated as more spans arrive. Late spans for
    earlier minutes are quarantined.
    """
    if not 0 < short_minutes <= long_minutes:
        raise ValueError(
            "the short look-back must be positive and no longer than the long one"
        )
    table = budget_alert_table(spark, sink)
    lookbacks = (short_minutes, long_minutes)
    threshold = Fraction(failure_share).limit_denominator(1_000_000)

    def process_batch(batch: MicroBatch) -> None:
        batch.insist_on("rule", (failure_share, *lookbacks))
        minute = floor_div(unix_millis("append_time"), MINUTE_MS)
        watermark = batch.carried_value("latest", _MIN_MINUTE)
        late_df = batch.rows.filter(minute < watermark)
        batch.append(UNCOUNTED_SPANS, late_df.withColumn("reason", lit("out_of_order")))
        on_time_df = batch.rows.filter(minute >= watermark).select(
            attribute(APP).alias("app_name"),
            minute.alias("minute"),
            lit(1).alias("spans"),
            (zeroifnull("status_code") != 0).cast("int").alias("failed_spans"),
        )
        combined_df = union_all(
            [on_time_df.filter("app_name != ''"), batch.carried("counts")]
        )
        counts_df, metrics = materialize_with_metrics(
            combined_df.groupBy("app_name", "minute").agg(*_totals()),
            latest=greatest(F.max("minute"), lit(watermark)),
        )
        latest_minute = metrics["latest"]
        end_minute = col("last")
        over_budget_df = find_over_budget_minutes(
            counts_df, threshold, *lookbacks
        ).withColumnRenamed("minute", "last")
        over_budget_df = over_budget_df.filter(
            end_minute.between(watermark, latest_minute)
        ).withColumn("first", end_minute)
        intervals_df = materialize(
            union_all([over_budget_df, batch.carried("lasting")])
        )
        alerts_df = _merge_adjacent_intervals(intervals_df).withColumns(
            {
                "from_ms": col("first") * MINUTE_MS,
                "until_ms": when(
                    end_minute < latest_minute, (end_minute + 1) * MINUTE_MS
                ),
            }
        )
        is_final = coalesce(
            floor_div("until_ms", MINUTE_MS) < latest_minute, lit(False)
        )
        batch.write(table.path, partial(table.merge, alerts_df, is_final))
        batch.carry(
            "lasting",
            _merge_adjacent_intervals(
                intervals_df.filter(end_minute < latest_minute)
            ).filter(end_minute == latest_minute - 1),
        )
        batch.carry(
            "counts", counts_df.filter(col("minute") > latest_minute - long_minutes)
        )
        batch.carry_value("latest", latest_minute)

    return foreach_batch(
        stream_log(spark, source, schemas.RAW_SPANS), sink, checkpoint, process_batch
    )
