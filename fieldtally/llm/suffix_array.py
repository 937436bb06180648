"""Find maximal repeats in a bounded set of strings using an enhanced suffix array.

Suffixes with a common prefix form a longest common prefix (LCP) interval of the suffix array, and
these intervals nest like the nodes of a suffix tree. A single stack-based pass visits them all. An
interval's prefix is right-maximal; if it is also left-diverse (its suffixes are preceded by
different bytes), it is a maximal repeat (Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees
with enhanced suffix arrays", 2004).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fieldtally.llm.blocks import TextBlock, run_start_mask, expand_group_indices
from fieldtally.llm.hashing import hash_windows

# Sentinel for the preceding byte when it differs between suffixes or a suffix starts its string.
_LEFT_DIVERSE = -1
_ROW_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class SuffixArray:
    """Lexicographically sorted suffixes, with their block position, string index and string offset.

    ``common[i]`` is the LCP length of suffix ``i`` and the next suffix, and ``before[i]`` is the
    byte preceding suffix ``i``. Each suffix of a duplicated string is stored twice so that it
    counts as a repeat; ``twin`` flags the second entry.
    """

    position: np.ndarray
    string: np.ndarray
    offset: np.ndarray
    twin: np.ndarray
    common: np.ndarray
    before: np.ndarray

    @classmethod
    def of(
        cls, strings: TextBlock, has_duplicates: np.ndarray, min_length: int
    ) -> SuffixArray:
        """Build the part of the array that can hold maximal repeats of at least ``min_length``."""
        string_idx, offset = expand_group_indices(
            np.maximum(strings.sizes - min_length + 1, 0)
        )
        starts = strings.offsets[string_idx] + offset
        prev_bytes = np.where(
            offset > 0, strings.data[starts - 1].astype(np.int16), _LEFT_DIVERSE
        )
        candidates = _in_left_diverse_buckets(
            hash_windows(strings.data, min_length)[starts], prev_bytes
        )

        data = strings.data.tobytes()
        ends = strings.offsets[string_idx + 1]
        bounds = zip(
            starts[candidates].tolist(), ends[candidates].tolist(), strict=True
        )
        suffixes = [data[start:end] for start, end in bounds]
        order = candidates[sorted(range(len(suffixes)), key=suffixes.__getitem__)]
        order = np.repeat(order, 1 + has_duplicates[string_idx[order]])
        lcp = _common_prefix_lengths(strings.data, starts[order], ends[order])
        lcp[lcp < min_length] = 0
        is_duplicate = ~run_start_mask(order)
        return cls(
            starts[order],
            string_idx[order],
            offset[order],
            is_duplicate,
            lcp,
            prev_bytes[order],
        )

    def maximal_repeats(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(length, start, end, earliest)`` per maximal repeat, children before parents.

        The repeat occurs at the suffixes in ``[start, end)``; ``earliest`` is the index of the one
        with the smallest position.
        """
        open_intervals = []
        entries = np.column_stack([self.common, self.before, self.position]).tolist()
        for suffix_idx, (lcp, prev_byte, position) in enumerate(entries):
            start = suffix_idx
            earliest = (position, suffix_idx)
            while open_intervals and lcp <= open_intervals[-1][0]:
                length, start, interval_prev_byte, interval_earliest = (
                    open_intervals.pop()
                )
                prev_byte = (
                    prev_byte if prev_byte == interval_prev_byte else _LEFT_DIVERSE
                )
                earliest = min(earliest, interval_earliest)
                if length > lcp and prev_byte == _LEFT_DIVERSE:
                    yield length, start, suffix_idx + 1, earliest[1]
            if lcp:
                open_intervals.append((lcp, start, prev_byte, earliest))


def _in_left_diverse_buckets(
    prefix_hashes: np.ndarray, prev_bytes: np.ndarray
) -> np.ndarray:
    """Return the indices of suffixes whose prefix hash is not always preceded by the same byte."""
    order = np.argsort(prefix_hashes)
    is_bucket_start = run_start_mask(prefix_hashes[order])
    prev_bytes = prev_bytes[order]
    bucket = np.cumsum(is_bucket_start) - 1
    is_diverse = np.zeros(len(order), bool)
    is_diverse[
        bucket[
            (prev_bytes == _LEFT_DIVERSE)
            | (run_start_mask(prev_bytes) & ~is_bucket_start)
        ]
    ] = True
    return order[is_diverse[bucket]]


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each byte range with the next one, or 0 for the last range."""
    lengths = ends - starts
    width = lengths.max(initial=0) + 1
    rows = sliding_window_view(np.concatenate([data, np.zeros(width, np.uint8)]), width)
    lcp = np.zeros(len(starts), np.int64)
    for batch_start in range(0, len(starts) - 1, _ROW_BATCH_SIZE):
        batch = rows[starts[batch_start : batch_start + _ROW_BATCH_SIZE + 1]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, -1] = True
        lcp[batch_start : batch_start + len(mismatches)] = mismatches.argmax(axis=1)
    return np.minimum(lcp, np.minimum(lengths, np.roll(lengths, -1)))
