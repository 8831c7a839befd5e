"""Cluster assignment shared by the Jaccard and cosine near-duplicate searches.

Tasks never emit links as pairs. For each linked row, a task reports its link count and one
representative of its cluster, so even a large group of near duplicates produces few rows. Members
of a clique (the ``crowd`` column) are known to be linked to each other and are never compared.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first
from pyspark.sql.types import StructType

from spanloom.llm.buffers import iter_runs
from spanloom.operators.graphs import connected_components
from spanloom.operators.groups import map_whole_groups
from spanloom.operators.skew import lookup_join, salted_join
from spanloom.shipping import register_pickle_by_value
from spanloom.sources.scratch import materialize

register_pickle_by_value(__name__)

LINK_REPORT_SCHEMA = "key binary, n_links long, classmate binary"

_MAX_CLIQUES = 64


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Return one row per non-null ``digest``, with its smallest ``key`` and number of ``copies``.

    All other columns must be functionally dependent on the digest.
    """
    other_aggs = [
        first(name).alias(name) for name in df.columns if name not in ("digest", "key")
    ]
    return materialize(
        df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("key").alias("key"), count("*").alias("copies"), *other_aggs)
    )


def map_tiles(
    df: DataFrame,
    tile_keys: Sequence[str],
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``compare`` to each tile, a bounded-size group of rows with the same ``tile_keys``."""

    def compare_tiles(table: pa.Table, group_ids: np.ndarray) -> pa.Table:
        batch = pa.concat_batches(table.to_batches())
        results = [compare(batch[start:end]) for start, end in iter_runs(group_ids)]
        return pa.Table.from_batches(results).combine_chunks()

    return map_whole_groups(df, tile_keys, compare_tiles, schema)


def build_link_report(
    keys: pa.Array, n_links: np.ndarray, roots: np.ndarray
) -> pa.RecordBatch:
    """Build a tile's link report. ``roots`` indexes each row's cluster representative in ``keys``."""
    report = pa.record_batch(
        {"key": keys, "n_links": n_links, "classmate": keys.take(roots)}
    )
    return report.filter((n_links > 0) | (roots != np.arange(len(roots))))


def find_largest_groups(adjacency: np.ndarray, min_size: float) -> list[np.ndarray]:
    """Greedily select disjoint groups of a sample, each adjacent to one row, largest first."""
    adjacency, groups = adjacency.copy(), []
    while len(adjacency) and len(groups) < _MAX_CLIQUES:
        members = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
        if len(members) < max(min_size, 3):
            break
        groups.append(members)
        adjacency[:, members] = False
    return groups


def build_clique_reports(deduplicated: DataFrame) -> DataFrame:
    """Report the links within each clique. A ``crowd`` of 0 means the row is in no clique."""
    members = deduplicated.filter("crowd > 0")
    aggs = F.sum("copies").alias("size"), F.min("key").alias("classmate")
    clique_stats = materialize(members.groupBy("crowd").agg(*aggs))
    with_stats = lookup_join(members, clique_stats, ["crowd"], spread_by=["key"])
    return with_stats.selectExpr("key", "size - copies AS n_links", "classmate")


def assign_clusters(
    df: DataFrame, deduplicated: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return each row's ``key``, ``n_links`` and ``class_key`` (the smallest key in its cluster).

    ``deduplicated`` is the output of :func:`deduplicate_by_digest`, and ``reports`` describes the
    links between its rows.
    """
    reports = materialize(reports)
    degrees = reports.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    edges = reports.filter("key != classmate").selectExpr(
        "key AS source", "classmate AS target"
    )
    digest_clusters = materialize(
        deduplicated.join(degrees, "key", "left")
        .join(connected_components(edges).toDF("key", "component"), "key", "left")
        .selectExpr(
            "digest",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component, key) AS class_key",
        )
        .filter("n_links > 0")
    )
    return salted_join(
        df, digest_clusters, ["digest"], "left", spread_by=["key"]
    ).selectExpr(
        "key",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_key, key) AS class_key",
    )
