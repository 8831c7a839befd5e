"""Queries that fit a model on a data directory's spans and apply it to the same spans.

Fitted models are written under ``output``, or to a scratch directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from spanloom.models import (
    clustering,
    degradation,
    forecast,
    incidents,
    outliers,
    sequences,
)
from spanloom.sources.logs import read_spans, read_table
from spanloom.sources.scratch import new_folder


def unusual_call_sequences(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score how anomalous the order of each trace's operations is."""
    return sequences.fit_and_score(
        read_spans(spark, data_dir), output or new_folder(spark)
    )


def latency_outliers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return calls whose latency is far above their operation's baseline."""
    return outliers.fit_and_flag(
        read_spans(spark, data_dir), output or new_folder(spark)
    )


def cluster_call_patterns(
    spark: SparkSession, data_dir: str, *, clusters: int = 20, output: str | None = None
) -> DataFrame:
    """Assign each trace to a cluster of similar call patterns."""
    spans = read_spans(spark, data_dir)
    return clustering.fit_and_assign(spans, output or new_folder(spark), clusters)


def forecast_app_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each app's actual and predicted spans per minute, up to one minute ahead."""
    return forecast.fit_and_predict(
        read_spans(spark, data_dir), output or new_folder(spark)
    )


def flag_degraded_traces(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the probability that each trace is degraded, whether or not it is labelled."""
    spans = read_spans(spark, data_dir)
    reviews = read_table(spark, data_dir, "trace_reviews")
    return degradation.fit_and_score(spans, reviews, output or new_folder(spark))


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of degraded requests with the most likely root causes of each."""
    reviews = read_table(spark, data_dir, "trace_reviews")
    return incidents.explain_incidents(read_spans(spark, data_dir), reviews)
