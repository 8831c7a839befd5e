"""Cluster traces into request types using k-means on the operations they call.

Each trace is a unit vector with equal entries for its operations. The algorithm runs on distinct
patterns weighted by trace count, with centres stored in a table keyed by operation name. It is
seeded with the most frequent patterns and is deterministic, so results do not depend on
partitioning. MLlib's k-means supports either weights or initial centres, but not both.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    lit,
    pmod,
    struct,
    when,
)

from spanloom.analytics.patterns import deduplicate_patterns, extract_trace_patterns
from spanloom.operators.skew import lookup_join
from spanloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)
from spanloom.sources.sinks import write_table
from spanloom.sources.sizes import materialize_if_large

CENTRES = "cluster_centres"

# Round distances so that floating-point summation order cannot affect tie-breaking.
_ROUNDING_DIGITS = 9


def _explode_features(patterns: DataFrame, *keep_cols: str) -> DataFrame:
    return patterns.selectExpr(
        *keep_cols,
        "explode(operation_names) AS operation_name",
        "1 / sqrt(operations) AS entry",
    )


def _compute_centres(
    assignments: DataFrame, sizes: list[int]
) -> tuple[DataFrame, list[float]]:
    """Return each operation's per-cluster ``means`` and the squared norm of each centre."""
    means_sql = ", ".join(
        f"sum(if(cluster_id = {cluster}, traces * entry, 0)) / {size}"
        for cluster, size in enumerate(sizes)
    )
    squared_norms_sql = ", ".join(
        f"sum(pow(means[{cluster}], 2))" for cluster in range(len(sizes))
    )
    features = _explode_features(assignments, "cluster_id", "traces")
    centres, metrics = materialize_with_metrics(
        features.groupBy("operation_name").agg(expr(f"array({means_sql}) AS means")),
        lengths=expr(f"array({squared_norms_sql})"),
    )
    return centres, list(metrics["lengths"])


def _compute_distances(
    assignments: DataFrame, centres: DataFrame, squared_norms: list[float]
) -> DataFrame:
    """Add each pattern's squared ``distance`` to its assigned centre, and ``nearest`` cluster."""
    distances_sql = ", ".join(
        f"abs(round(1 - 2 * sum(entry * means[{cluster}]) + {squared_norm!r}d, {_ROUNDING_DIGITS}))"
        for cluster, squared_norm in enumerate(squared_norms)
    )
    features = _explode_features(assignments, "pattern_id")
    distances = (
        lookup_join(features, centres, ["operation_name"], spread_by=["pattern_id"])
        .groupBy("pattern_id")
        .agg(expr(f"array({distances_sql}) AS distances"))
    )
    return assignments.join(distances, "pattern_id").selectExpr(
        *assignments.columns,
        "distances[cluster_id] AS distance",
        "if(distance = array_min(distances), cluster_id,"
        " int(array_position(distances, array_min(distances))) - 1) AS nearest",
    )


def _plan_reassignments(
    transitions: list[Row], num_clusters: int
) -> tuple[list[str], list[int], int]:
    """Return the pinned pattern IDs, the new cluster sizes and the number of reassigned traces.

    If every pattern would leave a cluster, its least frequent one is pinned to keep it non-empty.
    """
    sizes = [
        sum(t.traces for t in transitions if t.nearest == c)
        for c in range(num_clusters)
    ]
    num_reassigned = sum(t.traces for t in transitions if t.nearest != t.cluster_id)
    pinned_ids = []
    for cluster in range(num_clusters):
        outgoing = [t for t in transitions if t.cluster_id == cluster]
        if all(t.nearest != cluster for t in outgoing):
            transition = min(outgoing, key=lambda t: t.rarest)
            pinned_ids.append(transition.rarest.pattern_id)
            sizes[cluster] += transition.rarest.traces
            sizes[transition.nearest] -= transition.rarest.traces
            num_reassigned -= transition.rarest.traces
    return pinned_ids, sizes, num_reassigned


def fit_clusters(
    patterns: DataFrame, num_clusters: int = 20, tolerance: float = 0.02
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized ``patterns`` with ``cluster_id`` and ``distance``, and the centres.

    Initially the most frequent patterns get one cluster each and the rest share the last. Patterns
    are then reassigned to their nearest centre until the fraction of traces that would change
    cluster is at most ``tolerance``.
    """
    by_frequency = patterns.select("pattern_id", "traces").sort(
        desc("traces"), "pattern_id"
    )
    seeds = by_frequency.take(num_clusters)
    if not seeds:
        empty_df = patterns.selectExpr("*", "0 AS cluster_id", "0d AS distance")
        return empty_df, empty_df.selectExpr(
            "cluster_id", "'' AS operation_name", "0d AS weight"
        )
    *singleton_seeds, _ = seeds
    total_traces = patterns.agg(F.sum("traces")).first()[0]
    sizes = [seed.traces for seed in singleton_seeds] + [
        total_traces - sum(seed.traces for seed in singleton_seeds)
    ]
    seed_position = array_position(
        lit([seed.pattern_id for seed in seeds]), col("pattern_id")
    )
    assignments = patterns.withColumn(
        "cluster_id", pmod(seed_position - 1, lit(len(seeds))).cast("int")
    )

    previous_tables: tuple[DataFrame, ...] = ()
    while True:
        centres, squared_norms = _compute_centres(assignments, sizes)
        distances = materialize(_compute_distances(assignments, centres, squared_norms))
        for table in previous_tables:
            drop_materialized(table)
        previous_tables = (centres, distances)

        transitions = distances.groupBy("cluster_id", "nearest").agg(
            F.sum("traces").alias("traces"),
            F.min(struct("traces", "pattern_id")).alias("rarest"),
        )
        pinned_ids, sizes, num_reassigned = _plan_reassignments(
            transitions.take(len(seeds) ** 2), len(seeds)
        )
        if num_reassigned <= tolerance * total_traces:
            weights = centres.selectExpr(
                "*", "posexplode(means) AS (cluster_id, weight)"
            )
            return distances, weights.filter("weight > 0").drop("means")
        is_pinned = col("pattern_id").isin(pinned_ids)
        next_cluster = when(is_pinned, col("cluster_id")).otherwise(col("nearest"))
        assignments = distances.withColumn("cluster_id", next_cluster).drop(
            "distance", "nearest"
        )


def fit_and_assign(
    spans: DataFrame, output_dir: str, num_clusters: int = 20
) -> DataFrame:
    """Fit clusters on ``spans``, write ``cluster_centres`` and return each trace's cluster."""
    traces = materialize_if_large(extract_trace_patterns(spans))
    patterns, centres = fit_clusters(
        materialize(deduplicate_patterns(traces)), num_clusters
    )
    write_table(
        centres.select("cluster_id", "operation_name", "weight"),
        f"{output_dir}/{CENTRES}",
    )
    result_cols = ("operations", "cluster_id", "distance")
    return lookup_join(
        traces.select("trace_id", "pattern_key"),
        patterns.select("pattern_key", *result_cols),
        ["pattern_key"],
        spread_by=["trace_id"],
    ).select("trace_id", *result_cols)
