"""NumPy views of the Arrow batches that tasks receive, and hashing on them."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Text that a task works on at a time. Working arrays are some twenty times as large.
_SLICE_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_runs(labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """The start and end of every run of equal ``labels``."""
    changes = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    return pairwise([0, *changes.tolist(), len(labels)] if len(labels) else [])


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows whose ``text`` fills ``max_bytes``, give or take one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        yield from (batch[start:end] for start, end in iter_runs(ends // max_bytes))


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings back to back, and the offsets at which they start and end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive lists of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every element of consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive numbers from each of the ``starts``, back to back."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def _hash_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    eight_from = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=[1]
    )
    blocks = (lengths + 7) >> 3
    left = np.repeat(lengths, blocks) - 8 * concat_ranges(0, blocks)
    values = eight_from[np.repeat(starts + lengths, blocks) - left]
    values &= _LOW_BYTE_MASKS[np.minimum(left, 8)]
    sums = np.cumsum(mix64(values ^ left.view(np.uint64) * GOLDEN_RATIO_64))
    return np.diff(sums[np.cumsum(blocks) - 1], prepend=np.uint64(0))


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the ``texts``, and each text's offsets among them."""
    data, offsets = get_string_buffers(texts)
    is_letter = np.ones(256, bool)
    is_letter[list(separators)] = False
    inside = np.concatenate([[False], is_letter.take(data), [False]])
    joined = inside[:-1] & inside[1:]
    joined[offsets] = False
    starts = np.flatnonzero(inside[1:] & ~joined)
    ends = np.flatnonzero(inside[:-1] & ~joined)
    return _hash_substrings(data, starts, ends - starts), np.searchsorted(
        starts, offsets
    )
