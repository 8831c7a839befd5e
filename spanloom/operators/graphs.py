"""Graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

Every pass materializes its result, which truncates lineage and limits recomputation after an
executor failure to that executor's share of a single pass.
"""

from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, lit

from spanloom.functions.records import union_all
from spanloom.operators.skew import (
    hot_keys,
    join_with_hot_keys,
    lookup_join,
    shuffle_partitions,
)
from spanloom.shipping import register_pickle_by_value
from spanloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)
from spanloom.sources.sizes import is_small

register_pickle_by_value(__name__)

# Number of PageRank iterations between materializations.
_STEPS_PER_PASS = 6

# BFS increases its stride only while the stride table stays within this multiple of the edge count.
_STRIDE_GROWTH = 32

# Maximum number of Arrow batches of edges that a task contracts at a time.
_CHUNKS_PER_CONTRACTION = 100


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized, metrics["rows"]


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes and each edge's source and target indices into them."""
    endpoints = edges["source"], edges["target"]
    nodes = (
        pa.chunked_array([chunk for column in endpoints for chunk in column.chunks])
        .unique()
        .sort()
    )
    return nodes, *(pc.index_in(column, nodes).to_numpy() for column in endpoints)


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    Runs a breadth-first search (BFS) from all nodes at once. Each pass extends the frontier by all
    known paths up to a stride length, rather than by single edges. The stride doubles as long as
    the table of those paths stays small.
    """
    distinct_edges = (
        edges.filter("source != target").select("source", "target").distinct()
    )
    direct_paths, edge_count = _materialize_and_count(
        distinct_edges.withColumn("hops", lit(1))
    )
    known_paths = latest_paths = stride_paths = direct_paths
    path_count = frontier_count = edge_count
    depth = stride = 1
    while frontier_count:
        if path_count <= _STRIDE_GROWTH * edge_count:
            stride_paths, stride = known_paths, depth
        frontier = (
            latest_paths.filter(col("hops") == depth)
            .selectExpr("source", "target AS via")
            .repartition(shuffle_partitions(direct_paths.sparkSession), "source")
        )
        extensions = stride_paths.withColumnRenamed("source", "via")
        new_paths = (
            lookup_join(frontier, extensions, ["via"], spread_by=["source"])
            .filter("source != target")
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(known_paths.hint("shuffle_hash"), ["source", "target"], "left_anti")
        )
        depth += stride
        latest_paths, metrics = materialize_with_metrics(
            new_paths, found=count("*"), frontier=count_if(col("hops") == depth)
        )
        known_paths = known_paths.unionByName(latest_paths)
        path_count = path_count + metrics["found"]
        frontier_count = metrics["frontier"]
    return known_paths


def label_components(
    source: np.ndarray, target: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node, indexed from 0, with the smallest index in its connected component."""
    labels = np.arange(node_count)
    while (unmerged := labels[source] != labels[target]).any():
        source = labels[source[unmerged]]
        target = labels[target[unmerged]]
        np.minimum.at(labels, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def _contract_locally(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each bounded group of edge batches with star graphs that preserve connectivity."""
    while batches := list(islice(chunks, _CHUNKS_PER_CONTRACTION)):
        nodes, source, target = _index_nodes(pa.Table.from_batches(batches))
        roots = nodes.take(label_components(source, target, len(nodes)))
        yield pa.record_batch({"source": nodes, "target": roots})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges with its ``component``, identified by its smallest node.

    Each pass sorts the edges by node, so a task sees whole neighbourhoods while high-degree nodes
    are still split across tasks. Each task merges its local components, and the graph contracts to
    the edges between the merged nodes.
    """

    def relabel(
        df: DataFrame, column: str, spread_column: str, mapping: DataFrame
    ) -> DataFrame:
        joined = lookup_join(
            df,
            mapping.toDF(column, "merged"),
            [column],
            "left",
            spread_by=[spread_column],
        )
        return joined.withColumn(column, coalesce("merged", column)).select(*df.columns)

    active_edges = materialize(edges.select("source", "target"))
    components = None
    while True:
        star_edges = materialize(
            active_edges.selectExpr(
                "stack(2, source, target, target, source) AS (source, target)"
            )
            .sort("source", "target")
            .mapInArrow(_contract_locally, active_edges.schema)
        )
        mapping = (
            star_edges.groupBy("source").agg(F.min("target")).toDF("node", "component")
        )
        if components is None:
            components = mapping
        else:
            components = materialize(relabel(components, "component", "node", mapping))
        contracted = relabel(
            relabel(star_edges, "source", "target", mapping),
            "target",
            "source",
            mapping,
        )
        drop_materialized(active_edges)
        active_edges, edge_count = _materialize_and_count(
            contracted.filter("source != target").distinct()
        )
        if not edge_count:
            return components


def page_rank(
    edges: DataFrame, *, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``, given distinct edges with a ``weight``.

    Random jumps and the scores of dangling nodes are both distributed uniformly, so the ranks are
    the solution of ``score = 1 + damping * inflow``, normalized to sum to 1. Each iteration joins
    the edges with their sources' score deltas from the previous iteration, so nodes become inactive
    once their delta is zero. Iteration stops when the residual is within ``tolerance`` relative to
    the total score.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = materialize(
        lookup_join(edges, out_weights, ["source"], spread_by=["target"]).select(
            "source",
            "target",
            (damping * col("weight") / col("outflow")).alias("share"),
        )
    )
    hot_sources = hot_keys(transitions, ["source"])
    transitions = broadcast(transitions) if is_small(transitions) else transitions

    def propagate(nodes: DataFrame) -> DataFrame:
        active_nodes = nodes.filter("gain > 0").selectExpr("node AS source", "gain")
        return (
            join_with_hot_keys(
                transitions, active_nodes, ["source"], "inner", hot_sources, ["target"]
            )
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("share") * col("gain")).alias("gain"))
        )

    all_nodes = transitions.selectExpr(
        "explode(array(source, target)) AS node"
    ).distinct()
    scores = materialize(all_nodes.selectExpr("node", "1d AS score", "1d AS gain"))
    while True:
        # All iterations in a pass reuse a single shuffle or broadcast of the edges.
        _, *deltas, last_delta = accumulate(
            range(_STEPS_PER_PASS), lambda acc, _: propagate(acc), initial=scores
        )
        contributions = [
            scores.drop("gain"),
            *(delta.toDF("node", "score") for delta in deltas),
        ]
        grouped = union_all(
            [*contributions, last_delta.withColumn("score", col("gain"))]
        ).groupBy("node")
        previous_scores = scores
        scores, totals = materialize_with_metrics(
            grouped.agg(F.sum("score").alias("score"), F.sum("gain").alias("gain")),
            score=F.sum("score"),
            gain=F.sum("gain"),
        )
        drop_materialized(previous_scores)
        if (
            not totals["gain"]
            or totals["gain"] * damping / (1 - damping) <= tolerance * totals["score"]
        ):
            return scores.select(
                "node", (col("score") / lit(totals["score"])).alias("score")
            )
