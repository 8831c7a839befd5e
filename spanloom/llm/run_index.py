"""A run-length BWT index over the few kilobytes of passages that a task processes at a time.

In the Burrows-Wheeler transform (BWT), a suffix in the middle of a run has the same neighbours as
the suffix one byte longer, so its longest match is one byte shorter than that suffix's. Matches
therefore begin only at run boundaries, and the suffixes sampled there determine the longest match
at every position (Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text
Searching in BWT-Runs Bounded Space", 2020).
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spanloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Most adjacent suffixes differ early, so comparisons start with a small stride and double it.
_FIRST_STRIDE, _LAST_STRIDE = 8, 128


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``. The last symbol must be unique.

    Each pass ranks longer prefixes, by packing as many known ranks as fit into 64 bits.
    """
    ranks, depth = symbols.astype(np.uint64), 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        prefixes = ranks.copy()
        for step in range(1, 64 // bits):
            next_ranks = ranks[step * depth :]
            prefixes <<= bits
            prefixes[: len(next_ranks)] |= next_ranks
        order = np.argsort(prefixes)
        differs = np.diff(prefixes[order]) != 0
        if differs.all():
            return order
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(differs, dtype=np.uint64)
        depth *= 64 // bits


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    padded = np.append(symbols, np.zeros(_LAST_STRIDE, symbols.dtype))
    lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    stride = _FIRST_STRIDE
    while len(pending):
        windows = sliding_window_view(padded, stride)
        matched = lengths[pending]
        differs = windows[left[pending] + matched] != windows[right[pending] + matched]
        first_mismatch = differs.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | differs[:, 0]
        lengths[pending] += np.where(has_mismatch, first_mismatch, stride)
        pending = pending[~has_mismatch]
        stride = min(2 * stride, _LAST_STRIDE)
    return lengths


@dataclass(frozen=True)
class RunLengthIndex:
    """The run-length encoded BWT of ``symbols``, with suffix samples at both ends of each run."""

    symbols: np.ndarray
    run_symbols: np.ndarray
    run_lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> "RunLengthIndex":
        """Index concatenated texts, adding unique terminators so that no match spans two texts."""
        terminators = np.arange(256, 256 + len(offsets) - 1)
        symbols = data.astype(np.min_scalar_type(terminators[-1]))
        symbols = np.insert(symbols, offsets[1:], terminators)
        suffixes = build_suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        run_starts = np.flatnonzero(np.append(True, bwt[1:] != bwt[:-1]))
        run_lengths = np.diff(run_starts, append=len(bwt))
        run_ends = run_starts + run_lengths - 1
        return cls(
            symbols,
            bwt[run_starts],
            run_lengths,
            suffixes[run_starts],
            suffixes[run_ends],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position."""
        left = self.last_suffixes[:-1]
        right = self.first_suffixes[1:]
        lcp = _common_prefix_lengths(self.symbols, left, right)
        positions = np.arange(len(self.symbols))
        match_ends = positions.copy()
        match_ends[left] = left + lcp
        match_ends[right] = np.maximum(match_ends[right], right + lcp)
        return np.maximum.accumulate(match_ends) - positions

    def long_matches(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge matches of at least ``min_length`` and return the spans' starts and ends."""
        lengths = self.matching_statistics()
        starts = np.flatnonzero(lengths >= min_length)
        ends = starts + lengths[starts]
        gaps = starts[1:] > ends[:-1]
        return np.append(starts[:1], starts[1:][gaps]), np.append(
            ends[:-1][gaps], ends[-1:]
        )
