"""MinHash signatures and exact Jaccard verification of a bounded set of candidate texts."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa

from fieldtally.llm.blocks import TextBlock
from fieldtally.llm.hashing import SHINGLE_WORDS, mix64, shingle_hashes

_SHINGLE_BATCH_SIZE = 512
# The signature filter rejects a true match only if its estimate is this many standard deviations
# too low.
_TOLERATED_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    With the defaults, the false negative rate is 6e-6 for a pair exactly at the threshold and 5e-8
    for a pair with similarity 0.8. There are no false positives.
    """

    threshold_percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_rows: int = 4

    @property
    def size(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """The number of matching signature values a pair needs to qualify for exact comparison."""
        threshold = self.threshold_percent / 100
        std_dev = math.sqrt(self.size * threshold * (1 - threshold))
        return math.floor(self.size * threshold - _TOLERATED_DEVIATIONS * std_dev)

    def sign(self, block: TextBlock) -> tuple[list[int], list[np.ndarray]]:
        """Compute each text's shingle count and signature, using multiply-add-shift hashing."""
        multipliers, addends = mix64(np.arange(2 * self.size)).reshape(2, -1, 1)
        counts, signatures = [], []
        for shingles in shingle_hashes(block, self.shingle_words):
            keys = shingles >> 32
            min_hashes = np.full(self.size, np.iinfo(np.uint64).max)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashes = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
                hashes += addends
                np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
            counts.append(len(shingles))
            signatures.append((min_hashes >> 32).astype(np.int32))
        return counts, signatures

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return verified edges ``(a, b)`` that form a spanning forest over the tile's components.

        Input rows are ``(id, component, n_shingles, signature, text)``. Rows that are already
        connected are never compared, so each near duplicate costs one comparison and there are
        fewer edges than rows. Connectivity is the same as with all matching pairs.
        """
        ids = tile["id"].to_numpy()
        pairs = np.array(list(self._spanning_pairs(tile)), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    def _spanning_pairs(self, tile: pa.Table) -> Iterator[tuple[int, int]]:
        components = tile["component"].to_numpy().copy()
        sizes = tile["n_shingles"].to_numpy()
        signatures = (
            tile["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, self.size)
        )
        shingle_ids = defaultdict(count().__next__)

        @cache
        def get_shingles(row: int) -> frozenset[int]:
            words = tile["text"][row].as_py().lower().split()
            shifted = (
                words[shift:] for shift in range(min(self.shingle_words, len(words)))
            )
            return frozenset(
                shingle_ids[b" ".join(shingle)]
                for shingle in zip(*shifted, strict=False)
            )

        for row in range(1, len(components)):
            min_sizes, max_sizes = (
                op(sizes[:row], sizes[row]) for op in (np.minimum, np.maximum)
            )
            is_similar_size = 100 * min_sizes >= self.threshold_percent * max_sizes
            candidates = np.flatnonzero(
                is_similar_size & (components[:row] != components[row])
            )
            match_counts = np.count_nonzero(
                signatures[candidates] == signatures[row], axis=1
            )
            order = np.argsort(-match_counts)
            pending = candidates[order[match_counts[order] >= self.min_agreement]]
            while len(pending):
                candidate, pending = int(pending[0]), pending[1:]
                if self._similar(get_shingles(row), get_shingles(candidate)):
                    yield row, candidate
                    components[components == components[row]] = components[candidate]
                    pending = pending[components[pending] != components[row]]

    def _similar(self, left: frozenset[int], right: frozenset[int]) -> bool:
        n_shared = len(left & right)
        return 100 * n_shared >= self.threshold_percent * (
            len(left) + len(right) - n_shared
        )
