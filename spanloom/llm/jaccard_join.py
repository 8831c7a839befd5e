"""Near-duplicate document detection: a self-join on the Jaccard similarity of word shingles.

Exact duplicates are removed first, and :mod:`spanloom.llm.chosen_paths` buckets the rest into
leaves. Each leaf is compared by brute force, in tiles of bounded size if it is large: sketches
select the candidates, which are then verified exactly on their full texts. A pair that shares
several leaves is evaluated only in the first, so links can be counted locally. Pairs within a large
clique of near duplicates (the ``crowd`` column) are guaranteed to match and are counted without
comparison.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    map_entries,
    map_from_entries,
    posexplode,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
)

from spanloom.llm import links
from spanloom.llm.buffers import get_string_buffers, iter_runs, iter_text_slices
from spanloom.llm.chosen_paths import SKETCH_TOKENS, PathSearch, find_leaves
from spanloom.llm.frames import (
    extract_row_id,
    never_broadcast,
    restore_columns,
    row_key,
    set_aside,
    text_or_empty,
)
from spanloom.llm.links import LINK_REPORT_SCHEMA, build_link_report, map_tiles
from spanloom.llm.shingles import find_cliques, hash_shingles, compute_minhash_sketches
from spanloom.operators.graphs import label_components
from spanloom.operators.skew import salted_join
from spanloom.shipping import register_pickle_by_value
from spanloom.sources.scratch import drop_materialized, materialize

register_pickle_by_value(__name__)

_TILE_KEYS = ["leaf", "low_block", "high_block"]

# Approximate maximum number of shingles per block of a leaf, regardless of document count.
_BLOCK_SHINGLES = 2**19

# Number of distinct values covered by each matrix product within a tile.
_COLUMNS_PER_PRODUCT = 2_048


def _get_block_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, which are identical for diagonal tiles."""
    block_ids = tile["block"].to_numpy()
    return tuple(
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in _TILE_KEYS[1:]
    )


def _compute_overlaps(
    tile: pa.RecordBatch, rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group ``values`` into sets by ``rows``; return cross-block intersection sizes and set sizes."""
    left, right = _get_block_indices(tile)
    columns = pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)
    flat_indices = np.sort(columns * len(tile) + rows)
    columns, rows = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(tile)
    )
    sizes = np.bincount(rows, minlength=len(tile))

    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = np.cumsum(is_shared)[columns[is_shared[columns]]] - 1
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for start, end in iter_runs(columns // _COLUMNS_PER_PRODUCT):
        local_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(tile), local_columns[-1] + 1), np.float32)
        incidence[rows[start:end], local_columns] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int32)
    return overlaps, sizes


def _unique_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the tile's pairs that share no earlier leaf, selecting each pair once."""
    left, right = _get_block_indices(tile)
    earlier_leaves = tile["earlier"]
    rows = np.repeat(np.arange(len(tile)), pc.list_value_length(earlier_leaves))
    n_shared_leaves, _ = _compute_overlaps(
        tile, rows, earlier_leaves.flatten().to_numpy()
    )
    return (
        np.triu(n_shared_leaves == 0, 1)
        if np.array_equal(left, right)
        else n_shared_leaves == 0
    )


def _screen_tile(min_agreement: int, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return the rows whose sketch agreement puts them in a candidate pair in this tile."""
    left, right = _get_block_indices(tile)
    tokens = get_string_buffers(tile["sketch"])[0].view(np.uint16)
    rows, positions = np.divmod(np.arange(len(tokens)), SKETCH_TOKENS)
    is_candidate = (
        _compute_overlaps(tile, rows, positions << 16 | tokens)[0] >= min_agreement
    )
    is_candidate &= _unique_pair_mask(tile)
    candidate_rows = np.union1d(
        left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
    )
    return tile.drop_columns("sketch").take(candidate_rows)


def _verify_tile(width: int, threshold: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    left, right = _get_block_indices(tile)
    hashed_chunks = [
        hash_shingles(chunk["text"], width) for chunk in iter_text_slices([tile])
    ]
    counts = np.concatenate([np.diff(offsets) for _, offsets in hashed_chunks])
    shingles = np.concatenate([hashes for hashes, _ in hashed_chunks])
    overlaps, sizes = _compute_overlaps(
        tile, np.repeat(np.arange(len(tile)), counts), shingles
    )
    is_match = overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
    src, dst = np.nonzero(is_match & _unique_pair_mask(tile))
    src = left[src]
    dst = right[dst]
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    return build_link_report(
        tile["key"], n_links, label_components(src, dst, len(tile))
    )


def _assign_tiles(
    shingle_sets: DataFrame, leaves: DataFrame, block_rows: int
) -> DataFrame:
    """Replicate each shingle set to its tiles. A leaf has one tile per pair of blocks.

    Clique members get dedicated blocks, and no tile pairs two blocks of the same clique.
    """
    members = materialize(never_broadcast(leaves).join(shingle_sets, "key"))
    members = members.select("*", posexplode("leaves").alias("pos", "leaf"))
    row_cost = greatest(lit(math.ceil(_BLOCK_SHINGLES / block_rows)), col("n_shingles"))
    n_blocks = ceil(F.sum(least(row_cost, lit(_BLOCK_SHINGLES))) / _BLOCK_SHINGLES)
    block_counts = materialize(
        members.groupBy("leaf", "crowd")
        .agg(n_blocks.alias("blocks"))
        .groupBy("leaf")
        .agg(map_from_entries(collect_list(struct("crowd", "blocks"))).alias("blocks"))
    )

    def get_paired_blocks(clique_entry: Column) -> Column:
        first_block = shiftleft(clique_entry.key, 32)
        should_compare = (clique_entry.key == 0) | (clique_entry.key != col("crowd"))
        return when(
            should_compare, sequence(first_block, first_block + clique_entry.value - 1)
        ).otherwise(array())

    paired_blocks = flatten(transform(map_entries("blocks"), get_paired_blocks))
    return (
        salted_join(members, block_counts, ["leaf"], spread_by=["key"])
        .withColumn(
            "block", expr("shiftleft(crowd, 32) + pmod(xxhash64(key), blocks[crowd])")
        )
        .withColumn("other", explode(paired_blocks))
        .selectExpr(
            "leaf",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
            "block",
            "key",
            "copies",
            "slice(leaves, 1, pos) AS earlier",
            "sketch",
        )
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, search: PathSearch, block_rows: int
) -> DataFrame:
    if shingle_words < 1 or block_rows < 1:
        raise ValueError("shingle_words and block_rows must be positive")
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    sketches = materialize(compute_minhash_sketches(texts, shingle_words, search.seed))
    shingle_sets = links.deduplicate_by_digest(sketches)
    cliques = find_cliques(texts, shingle_sets, shingle_words, search, block_rows)
    if cliques is None:
        with_cliques = shingle_sets.withColumn("crowd", lit(0).cast("long"))
    else:
        with_cliques = materialize(
            shingle_sets.join(never_broadcast(cliques), "key", "left").fillna(
                0, "crowd"
            )
        )

    tiles = _assign_tiles(with_cliques, find_leaves(shingle_sets, search), block_rows)
    screen = partial(_screen_tile, search.min_agreement)
    candidates = materialize(
        map_tiles(tiles, _TILE_KEYS, screen, tiles.drop("sketch").schema)
    )
    verify = partial(_verify_tile, shingle_words, search.threshold)
    with_texts = never_broadcast(candidates).join(texts.dropDuplicates(["key"]), "key")
    reports = map_tiles(with_texts, _TILE_KEYS, verify, LINK_REPORT_SCHEMA)
    if cliques is not None:
        reports = reports.union(links.build_clique_reports(with_cliques))
    clusters = links.assign_clusters(sketches, shingle_sets, reports)
    drop_materialized(shingle_sets)
    drop_materialized(candidates)
    return clusters


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    search: PathSearch = PathSearch(),
    block_rows: int = 1_024,
) -> DataFrame:
    """Cluster documents by linking those whose Jaccard similarity is >= ``search.threshold``.

    Similarity is computed on sets of word shingles. Words are split on ASCII whitespace and
    compared without normalization; a text with fewer than ``shingle_words`` words is one shingle.
    Every link is verified on the full texts. ``block_rows`` bounds memory use per task.

    Returns one row per input row: ``doc_id``, ``n_links`` (number of other rows linked directly)
    and ``class_id`` (the smallest id in the connected component; null ids sort last). A text that
    is null or has no words is never linked. Repeated rows count as ordinary duplicates, extra
    input columns are ignored, and empty input returns an empty result.
    """
    return _cluster_documents(docs, shingle_words, search, block_rows).select(
        extract_row_id("key").alias("doc_id"),
        "n_links",
        extract_row_id("class_key").alias("class_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    search: PathSearch = PathSearch(),
    block_rows: int = 1_024,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    All columns are preserved. Ties are broken by a hash of the text; among rows with the same id
    and text, an arbitrary one is kept.
    """
    clusters = _cluster_documents(docs, shingle_words, search, block_rows)
    duplicate_keys = never_broadcast(clusters.filter("key != class_key").select("key"))
    keyed_docs = set_aside(docs, "doc_id", "text").withColumn("key", row_key())
    return restore_columns(
        keyed_docs.dropDuplicates(["key"]).join(duplicate_keys, "key", "left_anti"),
        docs,
    )
