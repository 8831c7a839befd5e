"""Detect periods with an unusually high rate of degraded requests and rank likely root causes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    max_by,
    row_number,
    session_window,
    struct,
    timestamp_millis,
)

from spanloom.functions.time import MINUTE_MS, period_start_ms
from spanloom.models import degradation
from spanloom.operators.skew import lookup_join
from spanloom.sources.scratch import materialize

SUSPECT_KINDS = ("operation_name", "hostname", "app_name")

_INCIDENT_COLUMNS = ("from_ms", "until_ms", "traces", "degraded_traces")
_SUSPECT_COLUMNS = (
    "suspect_kind",
    "place",
    "suspect",
    "blamed_traces",
    "expected_traces",
    "score",
)


def classify_traces(spans: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each trace's minute, ``degraded`` flag and likely root-cause span (``culprit``).

    Review labels take precedence over model predictions. A slow call also slows its callers, but
    by a smaller factor, so the span with the highest excess latency is treated as the root cause.
    """
    severity = struct(F.round("full_excess", 6), -col("duration_ms"), "seq")
    traces = degradation.build_trace_features(
        degradation.with_excess_latency(spans).filter("excess IS NOT NULL"),
        period_start_ms(F.min("start_ns"), MINUTE_MS).alias("minute_ms"),
        max_by(struct(*SUSPECT_KINDS), severity).alias("culprit"),
    )
    labelled = materialize(degradation.with_labels(traces, reviews))
    scored = degradation.score_traces(labelled, degradation.fit_model(labelled))
    return scored.selectExpr(
        "trace_id", "minute_ms", "coalesce(label, score > 0.5) AS degraded", "culprit"
    )


def find_incidents(
    classified: DataFrame, min_z: float = 3.0, max_gap_minutes: int = 2
) -> DataFrame:
    """Group minutes whose degraded-trace rate has a z-score of at least ``min_z`` into incidents.

    The baseline is the median per-minute rate, which is robust to incidents. Any deviation is
    significant with enough traffic, so the rate must also be at least twice the baseline.
    """
    minute_counts = classified.groupBy("minute_ms").agg(
        count("*").alias("traces"), count_if("degraded").alias("degraded_traces")
    )
    baseline = minute_counts.selectExpr(
        "percentile_approx((degraded_traces + 0.5) / (traces + 1), 0.5)"
    )
    return (
        minute_counts.withColumn("usual", baseline.scalar())
        .filter("degraded_traces >= 2 * usual * traces")
        .filter(
            f"degraded_traces - usual * traces >= {min_z} * sqrt(traces * usual * (1 - usual))"
        )
        .withColumn("minute", timestamp_millis("minute_ms"))
        .groupBy(session_window("minute", f"{max_gap_minutes + 1} minutes"))
        .agg(
            F.min("minute_ms").alias("from_ms"),
            (F.max("minute_ms") + MINUTE_MS).alias("until_ms"),
            F.sum("traces").alias("traces"),
            F.sum("degraded_traces").alias("degraded_traces"),
            collect_list("minute_ms").alias("minutes"),
        )
        .drop("session_window")
    )


def rank_suspects(
    classified: DataFrame, incidents: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` suspects per incident and kind, ranked by excess degraded traces.

    ``expected_traces`` is the number that would be attributed to a suspect at its baseline rate
    outside incidents. ``score`` is the excess as a fraction of the incident's degraded traces.
    """
    incident_minutes = materialize(
        incidents.select(*_INCIDENT_COLUMNS, explode("minutes").alias("minute_ms"))
    )
    joined = lookup_join(
        classified, incident_minutes, ["minute_ms"], "left", spread_by=["trace_id"]
    )
    baseline_total = (
        joined.filter("from_ms IS NULL").selectExpr("greatest(count(*), 1)").scalar()
    )
    suspect_counts = (
        joined.filter("degraded")
        .select(*_INCIDENT_COLUMNS, "culprit.*")
        .unpivot(
            list(_INCIDENT_COLUMNS), list(SUSPECT_KINDS), "suspect_kind", "suspect"
        )
        .groupBy(*_INCIDENT_COLUMNS, "suspect_kind", "suspect")
        .agg(count("*").alias("blamed_traces"))
    )
    # Each suspect has one row per incident, plus a baseline row with a null from_ms.
    baseline_count = F.sum(expr("if(from_ms IS NULL, blamed_traces, 0)")).over(
        Window.partitionBy("suspect_kind", "suspect")
    )
    rank_window = Window.partitionBy("from_ms", "suspect_kind").orderBy(
        desc("score"), "suspect"
    )
    return (
        suspect_counts.withColumn("blamed_when_calm", baseline_count)
        .filter("from_ms IS NOT NULL")
        .withColumn(
            "expected_traces", col("blamed_when_calm") / baseline_total * col("traces")
        )
        .withColumn(
            "score", expr("(blamed_traces - expected_traces) / degraded_traces")
        )
        .filter("score > 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*_INCIDENT_COLUMNS, *_SUSPECT_COLUMNS)
    )


def explain_incidents(
    spans: DataFrame, reviews: DataFrame, top_n: int = 5
) -> DataFrame:
    """Find incidents in ``spans`` and rank the operations, hosts and apps that best explain each."""
    classified = classify_traces(spans, reviews)
    return rank_suspects(classified, find_incidents(classified), top_n)
