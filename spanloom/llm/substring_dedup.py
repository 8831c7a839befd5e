"""Exact substring deduplication: remove long byte strings that are repeated in the corpus.

No single task can index the whole corpus, so it is first partitioned to colocate equal strings.
A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the minimum hash
of its substrings of a shorter length, so equal windows have equal anchors. Consecutive windows with
the same anchor form a *passage*. A passage with a unique anchor contains no duplicate, so its bytes
are never shuffled. The rest are grouped by anchor and matched using small run-length indexes.

An anchor inside boilerplate can become a hot key, with too many distinct passages for one task.
Those passages are repartitioned by longer anchors, and finally by the whole window, at which point
all passages of an anchor are identical and deduplicate to one. This bounds the size of every group
without losing any match.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    inline,
    least,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    when,
)

from spanloom.llm.arrays import bind
from spanloom.llm.buffers import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    get_string_buffers,
    iter_runs,
    iter_text_slices,
)
from spanloom.llm.frames import (
    never_broadcast,
    restore_columns,
    row_key,
    set_aside,
    text_or_empty,
)
from spanloom.llm.run_index import RunLengthIndex
from spanloom.llm.spans import between, merge_spans
from spanloom.operators.skew import lookup_join, salted_join
from spanloom.shipping import register_pickle_by_value
from spanloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

register_pickle_by_value(__name__)

# Chunk sizes for computing anchors and building indexes, both chosen to fit in the CPU cache.
_WINDOWS_PER_STEP = 2**15
_BYTES_PER_INDEX = 2**15

_PASSAGE_SCHEMA = """
    key binary, start int, length int, copies int, periodic boolean, anchor long, passage binary
"""


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each window of ``width`` values by doubling; ``combine`` also gets the distance."""
    current_width = 1
    while current_width < width:
        distance = min(current_width, width - current_width)
        values = combine(values[:-distance], values[distance:], distance)
        current_width += distance
    return values


def _extend_hash(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    return left * np.uint64(pow(int(GOLDEN_RATIO_64), distance, 2**64)) + right


def _find_anchored_runs(
    data: np.ndarray, split_points: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count, anchor and periodic flag of each passage in ``data``.

    Passages are also split at ``split_points``. A periodic passage contains its anchor more than
    once, so it may match itself.
    """
    hashes_per_window = window - anchor_length + 1
    hashes = _reduce_sliding_windows(
        (data + np.uint64(1)) * GOLDEN_RATIO_64, anchor_length, _extend_hash
    )
    anchors = _reduce_sliding_windows(
        hashes, hashes_per_window, lambda left, right, _: np.minimum(left, right)
    )
    is_start = np.append(True, anchors[1:] != anchors[:-1])
    is_start[split_points[(split_points >= 0) & (split_points < len(anchors))]] = True
    starts = np.flatnonzero(is_start)
    counts = np.diff(starts, append=len(anchors))
    for start, count in zip(
        starts[counts > hashes_per_window],
        counts[counts > hashes_per_window],
        strict=True,
    ):
        is_start[start : start + count : hashes_per_window] = True
    starts = np.flatnonzero(is_start)
    anchor_repeats = (hashes[: len(anchors)] == anchors) & ~np.append(
        is_start[1:], True
    )
    is_periodic = np.logical_or.reduceat(anchor_repeats, starts)
    return starts, np.diff(starts, append=len(anchors)), anchors[starts], is_periodic


def _split_passages(
    window: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        data, offsets = get_string_buffers(batch["text"])
        split_points = np.concatenate([offsets, offsets - window + 1])
        chunk_results = []
        for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
            chunk = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + window - 1]
            starts, *rest = _find_anchored_runs(
                chunk, split_points - chunk_start, window, anchor_length
            )
            chunk_results.append((starts + chunk_start, *rest))
        if not chunk_results:
            continue
        starts, counts, anchors, is_periodic = map(
            np.concatenate, zip(*chunk_results, strict=True)
        )
        ends = starts + counts + window - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        view, bounds = memoryview(data), zip(
            starts.tolist(), ends.tolist(), strict=True
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "copies": batch["copies"].take(rows),
                "periodic": is_periodic,
                "anchor": anchors.view(np.int64),
                "passage": [
                    xxhash.xxh3_128_digest(view[start:end]) for start, end in bounds
                ],
            }
        ).filter(ends <= offsets[rows + 1])


def _match_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch["passages"]
        passages = groups.flatten()
        passage_indices = np.repeat(np.arange(len(passages)), passages.field("copies"))
        sizes = pc.binary_length(passages.field("text")).to_numpy()[passage_indices]
        group_ids = pc.list_parent_indices(groups).to_numpy()[passage_indices]
        chunk_by_group = np.cumsum(np.bincount(group_ids, sizes)) // _BYTES_PER_INDEX
        for low, high in iter_runs(chunk_by_group[group_ids]):
            chunk = passages.take(passage_indices[low:high])
            index = RunLengthIndex.build(*get_string_buffers(chunk.field("text")))
            starts, ends = index.long_matches(window)
            offsets = counts_to_offsets(sizes[low:high] + 1)
            rows = np.searchsorted(offsets, starts, "right") - 1
            is_first_copy = np.diff(passage_indices[low:high], prepend=-1) > 0
            yield pa.record_batch(
                {
                    "passage": chunk.field("passage").take(rows),
                    "from": (starts - offsets[rows]).astype(np.int32),
                    "to": (ends - offsets[rows]).astype(np.int32),
                }
            ).filter(is_first_copy[rows])


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return the locations of passages whose anchor occurs more than once."""
    split_fn = partial(_split_passages, window, anchor_length)
    passages = materialize(texts.mapInArrow(split_fn, _PASSAGE_SCHEMA))
    occurrences = F.sum(col("copies") + col("periodic").cast("int")).alias(
        "occurrences"
    )
    repeated_anchors = materialize(
        passages.groupBy("anchor").agg(occurrences).filter("occurrences > 1")
    )
    candidates = materialize(
        salted_join(
            passages,
            never_broadcast(repeated_anchors),
            ["anchor"],
            "left_semi",
            spread_by=["key"],
        )
    )
    drop_materialized(passages)
    drop_materialized(repeated_anchors)
    return candidates


def _deduplicate_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each distinct passage's bytes. Copies are capped at 2, as more only lengthen runs."""
    locations_by_key = (
        candidates.groupBy("passage", "anchor", "length")
        .agg(
            least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
            F.min(struct("key", "start")).alias("place"),
        )
        .groupBy("place.key")
        .agg(
            collect_list(struct("passage", "anchor", "copies", "place.start", "length"))
        )
        .toDF("key", "wanted")
    )

    def extract_passage(data: Column, location: Column) -> Column:
        text = substring(data, location.start + 1, location.length).alias("text")
        return struct(
            *(location[name].alias(name) for name in ("passage", "anchor", "copies")),
            text,
        )

    distinct_texts = texts.select("key", "text").dropDuplicates(["key"])
    sources = distinct_texts.join(never_broadcast(locations_by_key), "key")
    # Every read of a binary column copies it, so bind it to avoid copying a long text per passage.
    passages = bind(
        col("text"),
        lambda data: transform(
            "wanted", lambda location: extract_passage(data, location)
        ),
    )
    return materialize(sources.select(inline(passages)))


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], max_group: int
) -> DataFrame:
    """Return merged ``spans`` of repeated windows. ``texts`` must have ``key`` and ``copies``."""
    candidates = _find_candidate_passages(texts, window, anchor_lengths[0])
    passages = unskewed_passages = _deduplicate_passages(texts, candidates)
    hot_anchors, metrics = materialize_with_metrics(
        passages.groupBy("anchor").count().filter(col("count") > max_group),
        anchors=F.count("*"),
    )
    skewed_spans = None
    if metrics["anchors"] and anchor_lengths[1:]:
        unskewed_passages = lookup_join(
            passages, hot_anchors, ["anchor"], "left_anti", spread_by=["passage"]
        )
        skewed_passages = lookup_join(
            passages, hot_anchors, ["anchor"], "left_semi", spread_by=["passage"]
        )
        skewed_passages = materialize(
            skewed_passages.selectExpr("passage AS key", "text", "copies")
        )
        skewed_spans = _find_repeated_spans(
            skewed_passages, window, anchor_lengths[1:], max_group
        )
        drop_materialized(skewed_passages)

    matches = (
        unskewed_passages.groupBy("anchor")
        .agg(collect_list(struct("passage", "copies", "text")).alias("passages"))
        .mapInArrow(
            partial(_match_passages, window), "passage binary, from int, to int"
        )
    )
    if skewed_spans is not None:
        matches = matches.union(skewed_spans.select("key", inline("spans")))
    matches = materialize(matches)
    drop_materialized(passages)
    located_matches = salted_join(
        candidates, never_broadcast(matches), ["passage"], spread_by=["key"]
    )
    spans = materialize(
        merge_spans(
            located_matches.selectExpr(
                "key", "start + `from` AS start", "start + `to` AS end"
            )
        )
    )
    for table in (candidates, hot_anchors, matches):
        drop_materialized(table)
    return spans


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the merged ``spans`` from ``data``. The resulting string may not be valid UTF-8."""
    segments = between(
        spans,
        F.length(data),
        lambda pos, length: substring(data, pos, length).cast("string"),
    )
    return array_join(segments, "")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Move both ends of each span forward to the nearest UTF-8 character boundary."""

    def align(position: Column) -> Column:
        def is_char_boundary(offset: int) -> Column:
            return ~substring(data, position + (offset + 1), 1).between(
                b"\x80", b"\xbf"
            )

        shift = coalesce(
            *(when(is_char_boundary(offset), offset) for offset in range(4))
        )
        return position + coalesce(shift, lit(0))

    return transform(
        spans,
        lambda s: struct(align(s.start).alias("start"), align(s.end).alias("end")),
    )


def remove_repeated_substrings(
    docs: DataFrame, *, min_bytes: int = 400, max_group: int = 1_024
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries, but may overlap or
    occur within a single document. All occurrences are removed, including the first. Duplicates
    are detected in the input only, not in the text left after removal. ``max_group`` limits the
    passages per anchor that one task processes and does not affect the result.

    Returns every row with ``n_bytes`` (the size before removal), ``removed_spans`` (maximal byte
    ranges) and ``kept_bytes``. ``text`` stays valid UTF-8: a character is removed if its first
    byte is. Other columns pass through unless they collide with one of these names.

    Null text is treated as empty and stays null. IDs are ignored, so they may be null or
    duplicated; repeated rows count as duplicates of each other. Empty input gives empty output.
    """
    if min_bytes < 1 or max_group < 1:
        raise ValueError("min_bytes and max_group must be positive")
    short_anchor = max(min_bytes // 5, 1)
    long_anchor = min_bytes + 1 - math.isqrt(min_bytes)
    anchor_lengths = sorted({short_anchor, long_anchor, min_bytes})
    keyed_docs = set_aside(docs, "doc_id", "text").withColumn("key", row_key())
    data = text_or_empty().cast("binary")
    texts = keyed_docs.select("key", data.alias("text"), lit(1).alias("copies"))
    repeated_spans = _find_repeated_spans(texts, min_bytes, anchor_lengths, max_group)

    spans = coalesce("spans", array())
    text = bind(
        data,
        lambda raw: bind(
            _align_to_char_boundaries(raw, spans), lambda s: _remove_spans(raw, s)
        ),
    )
    result = keyed_docs.join(
        never_broadcast(repeated_spans), "key", "left"
    ).withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "removed_spans": spans,
            "kept_bytes": bind(data, lambda raw: _remove_spans(raw, spans)).cast(
                "binary"
            ),
            "text": when(col("text").isNotNull(), text),
        }
    )
    return restore_columns(result, docs, "n_bytes", "removed_spans", "kept_bytes")
