"""Near-duplicate embedding detection: a cosine similarity self-join on an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector is indexed in one grid cell and
probes as many of its nearest cells as the target recall requires. Neighbouring cells form a cell
group (the ``shelf`` column), and a vector is shuffled once to each group that it probes. Large
groups are split into tiles of bounded size.

Vectors within half the threshold angle of the same centre are all linked to each other. Links in
such a clique (the ``crowd`` column) are counted without pairwise comparison, so large groups of
near duplicates take linear time.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    exists,
    explode,
    expr,
    forall,
    lit,
    percentile,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from spanloom.functions.records import union_all
from spanloom.llm import links
from spanloom.llm.buffers import iter_runs
from spanloom.llm.frames import extract_row_id, row_key
from spanloom.llm.links import LINK_REPORT_SCHEMA, build_link_report, map_tiles
from spanloom.llm.multi_index import MultiIndex
from spanloom.operators.graphs import label_components
from spanloom.operators.skew import lookup_join
from spanloom.shipping import register_pickle_by_value
from spanloom.sources.scratch import drop_materialized, materialize

register_pickle_by_value(__name__)

logger = logging.getLogger(__name__)

_TILE_KEYS = ["shelf", "resident_crowd", "resident_block", "visitor_block"]
_VECTORS_PER_CELL = 32
_MAX_CODEBOOK_SIZE = 4_096
_ROWS_PER_PRODUCT = 256

# Number of sampled vectors used to tune the probe count and detect cliques.
_TUNING_VECTORS = 2_048

# Ratio of query vectors to indexed vectors in a tile.
_QUERIES_PER_INDEXED_VECTOR = 8


@dataclass(frozen=True)
class CosineSearch:
    """Settings for finding pairs with cosine similarity >= ``threshold`` at a target ``recall``.

    The codebooks are fitted on at most ``sample_values`` components of sampled vectors. Recall is
    measured by comparing ``recall_queries`` sampled vectors with all rows. ``block_rows`` bounds
    memory use per task.
    """

    threshold: float = 0.9
    recall: float = 0.97
    sample_values: int = 2**22
    recall_queries: int = 512
    block_rows: int = 4_096
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.sample_values, self.recall_queries, self.block_rows)
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1 and min(sizes) > 0):
            raise ValueError(
                f"threshold and recall must lie in (0, 1], sizes above 0: {self}"
            )


class FittedIndex(NamedTuple):
    """The fitted ``grid``, the probe count per vector (``visits``) and the clique ``centres``."""

    grid: MultiIndex
    visits: int
    centres: np.ndarray


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each by a power of two to avoid overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.Table.from_batches([batch]).to_batches(4 * _ROWS_PER_PRODUCT)


def _estimate_probes_at_threshold(
    index: MultiIndex,
    unit_vectors: np.ndarray,
    search: CosineSearch,
    rng: np.random.Generator,
) -> int:
    """Estimate the probes needed to meet the recall on worst-case neighbours, at the threshold."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = _l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    cells = index.cells(
        search.threshold * unit_vectors
        + math.sqrt(1 - search.threshold**2) * orthogonal
    )
    required_probes = np.concatenate(
        list(map(index.visits_to_reach, unit_vectors, cells[:, None]))
    )
    return int(np.quantile(required_probes, search.recall, method="higher"))


def _count_exact_neighbours(
    index: MultiIndex,
    queries: pa.RecordBatch,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the true neighbours of ``queries``, grouped by the probes needed to reach them."""
    query_vectors = _l2_normalize(_to_scaled_matrix(queries["embedding"]))
    for batch in _split_batches(batches):
        unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
        self_idx = pc.index_in(batch["key"], queries["key"]).fill_null(-1).to_numpy()
        is_neighbour = (query_vectors @ unit_vectors.T >= threshold) & (
            np.arange(len(query_vectors))[:, None] != self_idx
        )
        cells = index.cells(unit_vectors)
        for query_idx in np.flatnonzero(is_neighbour.any(axis=1)):
            required_probes = index.visits_to_reach(
                query_vectors[query_idx], cells[is_neighbour[query_idx]]
            )
            yield pa.record_batch(
                list(np.unique(required_probes, return_counts=True)),
                ["visits", "pairs"],
            )


def _find_clique_centres(
    unit_vectors: np.ndarray, n_vectors: int, search: CosineSearch
) -> np.ndarray:
    """Return the centres of the largest near-duplicate groups in a sample from ``n_vectors`` rows."""
    min_group_size = (
        search.block_rows / _QUERIES_PER_INDEXED_VECTOR * len(unit_vectors) / n_vectors
    )
    groups = links.find_largest_groups(
        unit_vectors @ unit_vectors.T >= search.threshold, min_group_size
    )
    return _l2_normalize(
        np.reshape(
            [unit_vectors[group].mean(axis=0) for group in groups],
            (-1, unit_vectors.shape[1]),
        )
    )


def fit_index(
    vectors: DataFrame, n_vectors: int, dimension: int, search: CosineSearch
) -> FittedIndex:
    """Fit a grid to ``n_vectors`` distinct vectors of equal dimension and tune the probe count.

    The probe count meets the target recall both on true pairs found by brute force and on
    synthetic neighbours at the threshold. Both estimates count one direction only, whereas the
    join can find a pair from either side.
    """
    rng = np.random.default_rng(search.seed)
    codebook_size = min(
        math.ceil(math.sqrt(n_vectors / _VECTORS_PER_CELL)), _MAX_CODEBOOK_SIZE
    )
    sample_size = min(
        max(search.sample_values // dimension, 1), _TUNING_VECTORS + 64 * codebook_size
    )
    sample_hash = pmod(xxhash64(lit(search.seed), "digest"), lit(n_vectors))
    sample_df = (
        vectors.filter(sample_hash < 2 * sample_size + 32)
        .orderBy(sample_hash, "key")
        .limit(sample_size)
    )
    sample = pa.concat_batches(
        sample_df.select("key", "embedding").toArrow().to_batches()
    )
    unit_vectors = _l2_normalize(_to_scaled_matrix(sample["embedding"]))
    # Replace each clique in the sample with its centre. Otherwise it would take many codewords,
    # and every nearby vector would have to probe all of their cells.
    centres = _find_clique_centres(unit_vectors[:_TUNING_VECTORS], n_vectors, search)
    unit_vectors = np.concatenate(
        [
            centres,
            unit_vectors[(unit_vectors @ centres.T < search.threshold).all(axis=1)],
        ]
    )
    index = MultiIndex.fit(unit_vectors, min(codebook_size, len(unit_vectors)), rng)
    n_probes = _estimate_probes_at_threshold(
        index, unit_vectors[:_TUNING_VECTORS], search, rng
    )

    queries = sample.take(np.arange(min(search.recall_queries, len(sample))))
    count_neighbours = partial(
        _count_exact_neighbours, index, queries, search.threshold
    )
    true_pairs = materialize(
        vectors.select("key", "embedding")
        .mapInArrow(count_neighbours, "visits long, pairs long")
        .groupBy("visits")
        .agg(F.sum("pairs").alias("pairs"))
    )
    required_probes = true_pairs.agg(
        percentile("visits", search.recall, col("pairs"))
    ).first()[0]
    n_probes = max(n_probes, math.ceil(required_probes or 0))
    recalled_pairs = F.sum(when(col("visits") <= n_probes, col("pairs")))
    n_recalled, n_pairs = true_pairs.agg(recalled_pairs, F.sum("pairs")).first()
    logger.info(
        "visiting %d of %d cells reaches %d of %d pairs found by brute force",
        *(n_probes, index.size**2, n_recalled or 0, n_pairs or 0),
    )
    return FittedIndex(index, n_probes, centres)


def _plan_probes(
    index: FittedIndex, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the ``cells`` each vector probes and its 1-based clique id (``crowd``, 0 for none)."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    for batch in _split_batches(batches):
        unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
        cells = index.grid.traverse(unit_vectors, index.visits)
        offsets = np.arange(0, cells.size + 1, index.visits, dtype=np.int32)
        in_clique = unit_vectors @ index.centres.T >= half_angle_cosine
        clique_ids = np.column_stack([~in_clique.any(axis=1), in_clique]).argmax(axis=1)
        with_cells = batch.append_column(
            "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
        )
        yield with_cells.append_column("crowd", pa.array(clique_ids))


def _verify_tile(threshold: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Compare the vectors indexed in each cell with the queries that probe it.

    A link always counts for the query. It also counts for the indexed vector, unless that vector
    probes the query's cell and so finds the link itself.
    """
    vectors = _to_scaled_matrix(tile["embedding"])
    keys = tile["key"].dictionary_encode()
    squared_norms = (vectors**2).sum(axis=1)
    nodes = keys.indices.to_numpy()
    assigned_cells = tile["home"].to_numpy()
    copies = tile["copies"].to_numpy()
    is_indexed = tile["is_resident"].to_numpy(zero_copy_only=False)
    probe_rows = np.repeat(np.arange(len(tile)), pc.list_value_length(tile["cells"]))
    probe_keys = np.sort(
        tile["cells"].flatten().to_numpy().astype(np.int64) * len(tile) + probe_rows
    )
    cells, probe_rows = np.divmod(
        probe_keys[~is_indexed[probe_keys % len(tile)]], len(tile)
    )

    n_links = np.zeros(len(keys.dictionary), np.int64)
    roots = np.arange(len(keys.dictionary))
    for start, end in iter_runs(cells):
        indexed_rows = np.flatnonzero(is_indexed & (assigned_cells == cells[start]))
        for query_rows in np.array_split(
            probe_rows[start:end], (end - start) // _ROWS_PER_PRODUCT + 1
        ):
            norms = np.sqrt(
                squared_norms[query_rows, None] * squared_norms[indexed_rows]
            )
            is_match = (
                vectors[query_rows] @ vectors[indexed_rows].T / norms >= threshold
            )
            src, dst = np.nonzero(
                is_match & (nodes[query_rows, None] != nodes[indexed_rows])
            )
            if not len(src):
                continue
            src, dst = query_rows[src], indexed_rows[dst]
            reverse_keys = assigned_cells[src].astype(np.int64) * len(tile) + dst
            is_one_way = (
                probe_keys.take(np.searchsorted(probe_keys, reverse_keys), mode="clip")
                != reverse_keys
            )
            np.add.at(n_links, nodes[src], copies[dst])
            np.add.at(n_links, nodes[dst[is_one_way]], copies[src[is_one_way]])
            roots = label_components(roots[nodes[src]], roots[nodes[dst]], len(roots))[
                roots
            ]
    return build_link_report(keys.dictionary, n_links, roots)


def _assign_tiles(
    probe_plan: DataFrame, cells_per_group: int, block_rows: int
) -> DataFrame:
    """Replicate each vector to its tiles, with separate rows for its indexed and query roles."""
    rows = probe_plan.withColumn("home", col("cells")[0])
    cell_groups = expr(
        f"array_distinct(transform(cells, cell -> cell div {cells_per_group}))"
    )
    indexed = rows.withColumns({"shelf": cell_groups[0], "is_resident": lit(True)})
    queries = (
        rows.withColumn("shelf", explode(cell_groups))
        .withColumn("is_resident", lit(False))
        .withColumn(
            "cells", expr(f"filter(cells, cell -> cell div {cells_per_group} = shelf)")
        )
    )
    all_rows = indexed.unionByName(queries)
    is_indexed = col("is_resident")
    # A clique's indexed vectors get dedicated tiles, which queries from the same clique skip.
    n_eligible_queries = F.sum("visitors").over(Window.partitionBy("shelf")) - expr(
        "if(crowd > 0, visitors, 0)"
    )
    block_counts = materialize(
        all_rows.groupBy("shelf", "crowd")
        .agg(
            count_if(is_indexed).alias("residents"),
            count_if(~is_indexed).alias("visitors"),
        )
        .select(
            "shelf",
            col("crowd").alias("resident_crowd"),
            ceil(col("residents") / block_rows).alias("across"),
            ceil(n_eligible_queries / (_QUERIES_PER_INDEXED_VECTOR * block_rows)).alias(
                "down"
            ),
        )
        .filter("across > 0 AND down > 0")
    )
    return (
        lookup_join(all_rows, block_counts, ["shelf"], spread_by=["key"])
        .filter(
            "if(is_resident, crowd = resident_crowd, crowd = 0 OR crowd != resident_crowd)"
        )
        .withColumn("own", expr("pmod(xxhash64(key), if(is_resident, across, down))"))
        .withColumn(
            "other", expr("explode(sequence(0, if(is_resident, down, across) - 1))")
        )
        .withColumn("resident_block", expr("if(is_resident, own, other)"))
        .withColumn("visitor_block", expr("if(is_resident, other, own)"))
        .drop("crowd", "across", "down", "own", "other")
    )


def _build_link_reports(
    vectors: DataFrame, n_vectors: int, dimension: int, search: CosineSearch
) -> DataFrame:
    index = fit_index(vectors, n_vectors, dimension, search)
    projected = vectors.select("key", "copies", "embedding")
    schema = f"{projected.schema.toDDL()}, cells array<int>, crowd long"
    probe_plan = materialize(
        projected.mapInArrow(partial(_plan_probes, index, search.threshold), schema)
    )
    cells_per_group = max(search.block_rows * index.grid.size**2 // (2 * n_vectors), 1)
    tiles = _assign_tiles(probe_plan, cells_per_group, search.block_rows)
    reports = map_tiles(
        tiles, _TILE_KEYS, partial(_verify_tile, search.threshold), LINK_REPORT_SCHEMA
    )
    return (
        reports.union(links.build_clique_reports(probe_plan))
        if len(index.centres)
        else reports
    )


def near_duplicate_vectors(
    vectors: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Link rows whose ``embedding`` values have a cosine similarity >= ``search.threshold``.

    Every row is indexed, and every link is verified in double precision. Returns one row per input
    row: ``vec_id``, ``n_links`` (number of other rows linked directly) and ``component_id`` (the
    smallest id in the connected component; null ids sort last).

    A vector that is null, empty or zero, or has a null or non-finite component, is never linked.
    Only vectors of equal dimension are compared, and each dimension gets its own index. Repeated
    rows count as ordinary duplicates, extra input columns are ignored, and empty input returns an
    empty result.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    digest = struct(*(xxhash64(lit(salt), "embedding").alias(salt) for salt in "ab"))
    rows = vectors.select(
        row_key("vec_id", "embedding").alias("key"),
        when(is_valid, digest).alias("digest"),
        "embedding",
    )
    deduplicated = links.deduplicate_by_digest(rows)
    dimension_counts = (
        deduplicated.groupBy(size("embedding")).count().filter("count > 1").collect()
    )
    reports = [
        _build_link_reports(
            deduplicated.filter(size("embedding") == dimension),
            count,
            dimension,
            search,
        )
        for dimension, count in dimension_counts
    ]
    reports = union_all(
        reports or [vectors.sparkSession.createDataFrame([], LINK_REPORT_SCHEMA)]
    )
    clusters = links.assign_clusters(rows.drop("embedding"), deduplicated, reports)
    drop_materialized(deduplicated)
    return clusters.select(
        extract_row_id("key").alias("vec_id"),
        "n_links",
        extract_row_id("class_key").alias("component_id"),
    )
