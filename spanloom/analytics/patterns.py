"""Call pattern analysis, where a pattern is the set of operations in a complete trace.

The analyses run on distinct patterns weighted by trace count, since there are far fewer patterns
than traces.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_append,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    product,
    size,
    sort_array,
    to_json,
)

from spanloom.functions.records import union_all
from spanloom.functions.shapes import digest
from spanloom.operators.graphs import connected_components
from spanloom.operators.skew import lookup_join
from spanloom.sources.scratch import materialize
from spanloom.sources.sizes import materialize_if_large


def extract_trace_patterns(spans: DataFrame) -> DataFrame:
    """Return each trace's sorted distinct ``operation_names`` and their hash, ``pattern_key``."""
    return (
        spans.groupBy("trace_id")
        .agg(sort_array(collect_set("operation_name")).alias("operation_names"))
        .withColumn("pattern_key", digest(to_json("operation_names")))
    )


def deduplicate_patterns(traces: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`extract_trace_patterns` to one row per pattern.

    ``pattern_id`` is the lowest trace ID with that pattern.
    """
    return (
        traces.groupBy("pattern_key")
        .agg(
            F.min("trace_id").alias("pattern_id"),
            any_value("operation_names").alias("operation_names"),
            count("*").alias("traces"),
        )
        .withColumn("operations", size("operation_names"))
    )


def materialize_patterns(spans: DataFrame) -> DataFrame:
    """Materialize the distinct patterns in ``spans``; see :func:`deduplicate_patterns`."""
    return materialize(
        deduplicate_patterns(extract_trace_patterns(spans)).drop("pattern_key")
    )


def with_overlap(
    pairs: DataFrame, patterns: DataFrame, left: str, right: str
) -> DataFrame:
    """Add the intersection size (``shared``) and union size (``union``) of each pattern pair."""
    for side, other in ((left, right), (right, left)):
        names = patterns.selectExpr(
            f"pattern_id AS {side}", f"operation_names AS {side}_names"
        )
        pairs = lookup_join(pairs, names, [side], spread_by=[other])
    return (
        pairs.withColumn(
            "shared", size(array_intersect(f"{left}_names", f"{right}_names"))
        )
        .withColumn(
            "union", size(f"{left}_names") + size(f"{right}_names") - col("shared")
        )
        .drop(f"{left}_names", f"{right}_names")
    )


def cluster_patterns(spans: DataFrame) -> DataFrame:
    """Cluster patterns into connected components, linking those that differ by one added operation.

    A set's hash is the XOR of its element hashes, so removing one operation takes a single XOR.
    Candidate edges are found by joining on that hash, then verified against the operation names.
    """
    patterns = materialize_patterns(spans)
    hashed = patterns.selectExpr(
        "pattern_id", "transform(operation_names, name -> xxhash64(name)) AS hashes"
    ).selectExpr("*", "aggregate(hashes, 0L, (sum, hash) -> sum ^ hash) AS set_hash")
    exploded = hashed.selectExpr(
        "pattern_id AS source", "set_hash", "explode(hashes) AS hash"
    )
    candidates = lookup_join(
        exploded.selectExpr("source", "set_hash ^ hash AS set_hash"),
        hashed.selectExpr("pattern_id AS target", "set_hash"),
        ["set_hash"],
        spread_by=["source"],
    )
    edges = with_overlap(materialize_if_large(candidates), patterns, "source", "target")
    components = connected_components(edges.filter("union = shared + 1"))

    members = materialize_if_large(
        patterns.join(
            components.withColumnRenamed("node", "pattern_id"), "pattern_id", "left"
        )
        .withColumn("family_id", coalesce("component", "pattern_id"))
        .select("pattern_id", "operations", "traces", "family_id")
    )
    cluster_sizes = members.groupBy("family_id").agg(
        count("*").alias("family_patterns"), F.sum("traces").alias("family_traces")
    )
    return lookup_join(
        members, cluster_sizes, ["family_id"], spread_by=["pattern_id"]
    ).select(*members.columns, "family_patterns", "family_traces")


def find_frequent_itemsets(
    spans: DataFrame, one_in: int = 100, min_traces: int = 2, max_size: int = 3
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` operations occurring in at least ``1 / one_in`` of traces.

    Itemsets grow one operation at a time, as in FP-growth. Only frequent itemsets are extended,
    and only by operations that were frequent with them at the previous level. Identical suffixes
    are merged first. MLlib's implementation has no size limit and would enumerate all subsets of
    every frequent pattern.
    """
    patterns = materialize_patterns(spans)
    total_traces = patterns.agg(F.sum("traces")).first()[0] or 1
    is_frequent = col("traces") >= max(min_traces, -(-total_traces // one_in))

    suffixes = patterns.selectExpr(
        "CAST(array() AS array<string>) AS members", "operation_names AS rest", "traces"
    )
    levels = []
    for _ in range(max_size):
        candidates = suffixes.withColumn("rest_id", digest(to_json("rest"))).select(
            "members", "rest_id", "traces", explode("rest").alias("name")
        )
        support_counts = candidates.groupBy("members", "name").agg(
            F.sum("traces").alias("traces")
        )
        levels.append(materialize(support_counts.filter(is_frequent)))
        if len(levels) < max_size:
            suffixes = materialize(
                lookup_join(
                    candidates,
                    levels[-1],
                    ["members", "name"],
                    "left_semi",
                    spread_by=["rest_id"],
                )
                .groupBy("members", "rest_id", "traces")
                .agg(sort_array(collect_list("name")).alias("names"))
                .selectExpr("*", "posexplode(names) AS (index, name)")
                .filter("index + 1 < size(names)")
                .groupBy(
                    array_append("members", col("name")).alias("members"),
                    expr("slice(names, index + 2, size(names)) AS rest"),
                )
                .agg(F.sum("traces").alias("traces"))
            )

    item_support = levels[0].select(
        "name", (col("traces") / total_traces).alias("own_support")
    )
    itemset_members = (
        union_all(levels[1:])
        .selectExpr("array_append(members, name) AS members", "traces")
        .withColumn("name", explode("members"))
    )
    support = col("traces") / total_traces
    return (
        lookup_join(itemset_members, item_support, ["name"], spread_by=["members"])
        .groupBy("members", "traces")
        .agg(product("own_support").alias("by_chance"))
        .select(
            array_join("members", "\n").alias("operations"),
            size("members").alias("set_size"),
            "traces",
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )
