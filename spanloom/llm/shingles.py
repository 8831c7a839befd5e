"""Word shingle hashing, MinHash sketches, and detection of large near-duplicate cliques."""

import math
import string
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from spanloom.llm.buffers import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    iter_text_slices,
    hash_words,
)
from spanloom.llm.chosen_paths import SKETCH_TOKENS, PathSearch
from spanloom.llm.links import find_largest_groups
from spanloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Sample size for clique detection. Capping each sampled set's size also bounds the centres.
_SAMPLED_SETS = 1_024
_MAX_SAMPLED_SHINGLES = 2**14

# Number of clique members whose majority vote selects the shingles of the centre.
_CENTRE_SAMPLE_SIZE = 15


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and each text's offsets into them.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words, offsets = hash_words(texts, string.whitespace.encode())
    counts = np.diff(offsets)
    counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    padded = np.insert(words, np.repeat(offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for step in range(width):
        hashes = hashes * GOLDEN_RATIO_64 + padded[step : step + len(hashes)]
    starts = concat_ranges(offsets[:-1] + width * np.arange(len(texts)), counts)
    return mix64(hashes[starts]), counts_to_offsets(counts)


def _sketch_batches(
    width: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coeffs = (
        np.random.default_rng(seed).integers(2**64, size=SKETCH_TOKENS, dtype=np.uint64)
        | 1
    )
    for batch in iter_text_slices(batches):
        shingles, offsets = hash_shingles(batch["text"], width)
        has_words = np.diff(offsets) > 0
        min_hashes = [
            np.minimum.reduceat(shingles * c, offsets[:-1][has_words]) for c in coeffs
        ]
        tokens = np.zeros((len(batch), SKETCH_TOKENS), np.uint16)
        tokens[has_words] = np.stack(min_hashes, axis=1).astype(np.uint16)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": pa.array(digests, pa.binary(), mask=~has_words),
                "n_shingles": np.diff(offsets),
                "sketch": [row.tobytes() for row in tokens],
            }
        )


def compute_minhash_sketches(texts: DataFrame, width: int, seed: int) -> DataFrame:
    """Compute a MinHash ``sketch`` and a ``digest`` (null if the text has no words) per ``key``."""
    schema = "key binary, digest binary, n_shingles long, sketch binary"
    return texts.mapInArrow(partial(_sketch_batches, width, seed), schema)


def _compute_majority_centre(width: int, members: pa.Table) -> pa.Table:
    shingles, offsets = hash_shingles(members["text"].combine_chunks(), width)
    votes = np.concatenate([np.unique(shingles[a:b]) for a, b in pairwise(offsets)])
    distinct, counts = np.unique(votes, return_counts=True)
    return pa.table({"centre": [distinct[2 * counts > len(members)].tobytes()]})


def _assign_cliques(
    centres: list[np.ndarray],
    width: int,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocab = np.unique(np.concatenate(centres))
    for batch in iter_text_slices(batches):
        shingles, offsets = hash_shingles(batch["text"], width)
        in_vocab = vocab.take(np.searchsorted(vocab, shingles), mode="clip") == shingles
        hits = np.bincount(
            offsets_to_parent_indices(offsets)[in_vocab], minlength=len(batch)
        )
        clique_ids = np.zeros(len(batch), np.int64)
        for row in np.flatnonzero(hits > threshold * np.diff(offsets)):
            shingle_set = np.unique(shingles[offsets[row] : offsets[row + 1]])
            distances = [
                len(np.setxor1d(shingle_set, c, assume_unique=True)) for c in centres
            ]
            if min(distances) * (1 + threshold) < len(shingle_set) * (1 - threshold):
                clique_ids[row] = np.argmin(distances) + 1
        yield pa.record_batch({"key": batch["key"], "crowd": clique_ids}).filter(
            clique_ids > 0
        )


def find_cliques(
    texts: DataFrame, sets: DataFrame, width: int, search: PathSearch, block_rows: int
) -> DataFrame | None:
    """Find large groups of texts in which every pair is guaranteed to be a near-duplicate.

    Two sets have Jaccard similarity of at least ``t`` if their symmetric difference is at most
    ``(1 - t) / (1 + t)`` of their combined size. All sets that differ from one centre by at most
    that fraction of their own size therefore form a clique. Sampling only selects the centres.

    Returns each member's ``key`` and 1-based clique id (``crowd``), or None if the sample shows no
    clique large enough to justify another pass over the data.
    """
    n_sets = sets.count()
    min_clique_size = block_rows * max(1.0, math.sqrt(n_sets) / 64)
    if n_sets <= min_clique_size:
        return None
    bucket = pmod(xxhash64(lit(search.seed), "digest"), lit(n_sets))
    eligible = sets.filter(
        (bucket < _SAMPLED_SETS) & (col("n_shingles") <= _MAX_SAMPLED_SHINGLES)
    )
    sample = eligible.orderBy(bucket, "key").select("key", "sketch").take(_SAMPLED_SETS)
    tokens = np.frombuffer(b"".join(row.sketch for row in sample), np.uint16)
    match_counts = sum(
        column[:, None] == column for column in tokens.reshape(-1, SKETCH_TOKENS).T
    )
    adjacency = match_counts >= search.threshold * SKETCH_TOKENS
    groups = find_largest_groups(
        adjacency, min_clique_size * min(_SAMPLED_SETS / n_sets, 1)
    )
    if not groups:
        return None

    members = [
        (sample[i].key, n)
        for n, group in enumerate(groups)
        for i in group[:_CENTRE_SAMPLE_SIZE]
    ]
    members_df = broadcast(
        texts.sparkSession.createDataFrame(members, "key binary, crowd int")
    )
    centres_df = (
        texts.join(members_df, "key")
        .distinct()
        .groupBy("crowd")
        .applyInArrow(
            lambda group: _compute_majority_centre(width, group), "centre binary"
        )
    )
    centres = [
        np.frombuffer(centre, np.uint64) for (centre,) in sorted(centres_df.collect())
    ]
    if not any(map(len, centres)):
        return None
    assign = partial(_assign_cliques, centres, width, search.threshold)
    return texts.mapInArrow(assign, "key binary, crowd long").distinct()
