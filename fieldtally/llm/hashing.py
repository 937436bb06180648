"""Vectorised tokenisation, shingling and 64-bit hashing over blocks of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fieldtally.llm.blocks import (
    TextBlock,
    counts_to_offsets,
    run_start_mask,
    expand_group_indices,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# All ASCII characters except letters and digits.
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on all input bits."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:end]``. Spans must be non-empty."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) // 8
    span_idx, chunk_idx = expand_group_indices(chunk_counts)
    remaining = lengths[span_idx] - 8 * chunk_idx
    chunks = (
        _uint64_windows(data)[ends[span_idx] - remaining]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining.astype(np.uint64)),
        counts_to_offsets(chunk_counts)[:-1],
    )


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` bytes."""
    n_windows = max(len(data) - width + 1, 0)
    chunk_hashes = mix64(_uint64_windows(data) & _LOW_BYTE_MASKS[min(width, 8)])
    return _combine(
        chunk_hashes, [*range(0, width - 8, 8), max(width - 8, 0)], n_windows
    )


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` consecutive hashes."""
    return _combine(hashes, range(length), max(len(hashes) - length + 1, 0))


@dataclass(frozen=True)
class Words:
    """A block split into words. Text ``i`` covers word indices ``offsets[i]:offsets[i + 1]``."""

    lowered: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, separators: bytes) -> Words:
        """Split each text into maximal runs of non-separator bytes, with A to Z lower-cased."""
        lowered = block.data.tobytes().lower()
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(lowered.translate(word_byte_table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[block.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(lowered, starts, ends, np.searchsorted(starts, block.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(np.frombuffer(self.lowered, np.uint8), self.starts, self.ends)

    def to_arrow(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.lowered)
        )
        words_and_gaps = TextBlock(
            np.frombuffer(self.lowered, np.uint8), boundaries
        ).to_arrow()
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def shingle_hashes(block: TextBlock, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order.

    A shingle is ``width`` consecutive whitespace-delimited words. A text with fewer words is a
    single shingle, and a text without words has none.
    """
    words = Words.of(block, WHITE_SPACE)
    # Zero-pad each text so that one with fewer than ``width`` words still fills a shingle.
    padded_offsets = counts_to_offsets(words.counts + width)
    text_idx, word_idx = expand_group_indices(words.counts)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[padded_offsets[text_idx] + word_idx] = words.hashes()
    hashes = mix64(hash_runs(padded, width))
    for start, end in pairwise(padded_offsets.tolist()):
        n_words = end - start - width
        text_hashes = np.sort(
            hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        yield text_hashes[run_start_mask(text_hashes)]


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def _combine(hashes: np.ndarray, offsets, n_windows: int) -> np.ndarray:
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return combined
