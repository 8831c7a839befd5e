"""Detect degraded requests from their spans, using on-call reviews as training labels.

Degradation shows in latency relative to each operation's baseline rather than in absolute latency.
The features summarize this excess latency and are the input to a logistic regression.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    expr,
    least,
    lit,
    right,
    signum,
    try_divide,
)

from spanloom.analytics.latency import OPERATION_KEYS
from spanloom.operators.running import (
    PRECEDING_FRAME,
    RunningAggregate,
    with_running_aggregates,
)
from spanloom.operators.skew import lookup_join
from spanloom.sources.scratch import materialize
from spanloom.sources.sinks import write_table
from spanloom.sources.sizes import materialize_if_large

MODEL = "degradation_model"
QUALITY = "held_out_quality"

# Trace-level features, aggregated from span log durations and their excess over the baseline.
FEATURES = {
    "mean_excess": "avg(excess)",
    "greatest_excess": "max(excess)",
    "weighted_excess": "try_divide(sum(excess * log_ms), sum(log_ms))",
    "slow_share": "avg(int(excess > ln(2)))",
    "longest": "max(log_ms)",
    "size": "ln(count(*))",
}

# Traces whose ID ends in one of these (25% of all traces) are held out from training.
HELD_OUT_ID_SUFFIXES = ("0", "1", "2", "3")

# For the features, clip each span at about 50 times slower or faster than its baseline.
_EXCESS_LIMIT = 4.0


def with_excess_latency(spans: DataFrame) -> DataFrame:
    """Add ``log_ms``, its ``full_excess`` over the operation's mean, and a clipped ``excess``.

    All three are null for spans with an invalid start time or duration.
    """
    log_ms = expr("if(start_ns > 0 AND duration_ms >= 0, log1p(duration_ms), NULL)")
    with_log_ms = spans.withColumn("log_ms", log_ms)
    baselines = materialize_if_large(
        with_log_ms.groupBy(*OPERATION_KEYS).agg(avg("log_ms").alias("usual_log_ms"))
    )
    full_excess = col("log_ms") - col("usual_log_ms")
    clipped_excess = signum(full_excess) * least(F.abs(full_excess), lit(_EXCESS_LIMIT))
    excess_cols = {"full_excess": full_excess, "excess": clipped_excess}
    return (
        lookup_join(with_log_ms, baselines, OPERATION_KEYS)
        .withColumns(excess_cols)
        .drop("usual_log_ms")
    )


def build_trace_features(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute :data:`FEATURES` and ``extra_aggs`` per trace from :func:`with_excess_latency`."""
    features = [
        expr(f"round(zeroifnull({sql}), 6) AS {name}") for name, sql in FEATURES.items()
    ]
    return spans.groupBy("trace_id").agg(*features, *extra_aggs)


def with_labels(traces: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``held_out`` and a ``label`` from the latest non-null verdict; ties count as degraded."""
    labels = (
        reviews.filter("degraded IS NOT NULL")
        .groupBy("trace_id")
        .agg(expr("max(struct(review_time, degraded)).degraded AS label"))
    )
    is_held_out = right("trace_id", lit(1)).isin(*HELD_OUT_ID_SUFFIXES)
    return traces.join(labels, "trace_id", "left").withColumn("held_out", is_held_out)


def fit_model(labelled_traces: DataFrame) -> DataFrame:
    """Fit the model and return a one-row table of the ``intercept`` and feature weights.

    If the training set lacks either class, all values are 0 and every trace scores 0.5.
    """
    train_df = labelled_traces.filter("label IS NOT NULL AND NOT held_out")
    weights = [0.0] * (1 + len(FEATURES))
    if train_df.agg(F.min("label") != F.max("label")).first()[0]:
        examples = train_df.select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col("label").cast("double"),
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
    named_weights = zip(["intercept", *FEATURES], weights, strict=True)
    one_row = labelled_traces.sparkSession.range(1, numPartitions=1)
    return one_row.select(
        *(lit(round(weight, 6)).alias(name) for name, weight in named_weights)
    )


def score_traces(traces: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability that each trace is degraded."""
    weights = model.first()
    log_odds = sum(
        (col(name) * weights[name] for name in FEATURES), lit(weights.intercept)
    )
    return traces.withColumn("score", 1 / (1 + exp(-log_odds)))


def evaluate_auc(scored_traces: DataFrame) -> DataFrame:
    """Return the class counts and ROC AUC for the training and held-out sets."""
    counts_by_score = materialize_if_large(
        scored_traces.filter("label IS NOT NULL")
        .groupBy("held_out", "score")
        .agg(
            count_if("label").alias("degraded"), expr("count_if(NOT label) AS healthy")
        )
    )
    cumulative_counts = with_running_aggregates(
        counts_by_score,
        ["held_out"],
        "score",
        below=RunningAggregate("sum", "healthy", PRECEDING_FRAME),
    )
    concordant_pairs = expr("sum(degraded * (coalesce(below, 0) + healthy / 2))")
    total_pairs = F.sum("degraded").cast("double") * F.sum("healthy")
    return cumulative_counts.groupBy("held_out").agg(
        F.sum("degraded").alias("degraded"),
        F.sum("healthy").alias("healthy"),
        try_divide(concordant_pairs, total_pairs).alias("area_under_roc"),
    )


def fit_and_score(spans: DataFrame, reviews: DataFrame, output_dir: str) -> DataFrame:
    """Train and save ``degradation_model``, score all traces and write evaluation metrics."""
    labelled_traces = materialize(
        with_labels(build_trace_features(with_excess_latency(spans)), reviews)
    )
    scored_traces = score_traces(
        labelled_traces,
        write_table(fit_model(labelled_traces), f"{output_dir}/{MODEL}"),
    )
    write_table(evaluate_auc(scored_traces), f"{output_dir}/{QUALITY}")
    return scored_traces.select("trace_id", "label", "held_out", "score")
