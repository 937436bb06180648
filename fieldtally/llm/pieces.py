"""Task-level functions for repeat detection: split texts into pieces and scan them for repeats.

A *window* is ``min_length`` bytes of a text, and its *anchor* (minimizer) is the smallest hash
among its substrings of a third of that length. Consecutive windows with the same anchor form a
*piece*. Every window is in exactly one piece, and equal windows are in pieces with equal anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fieldtally.llm.blocks import (
    BLOCK_BYTES,
    TextBlock,
    run_start_mask,
    expand_group_indices,
)
from fieldtally.llm.hashing import hash_spans, hash_windows, mix64
from fieldtally.llm.suffix_array import SuffixArray

# Documents are keyed by id and text hash, which distinguishes rows that share an id.
DOCUMENT_KEY = ["doc", "variant"]
POSITION_KEY = [*DOCUMENT_KEY, "start"]
# Pieces are treated as equal if both their anchors and their content hashes match.
PIECE_KEY = ["anchor", "digest"]

EXTENT_FIELDS = "doc long, variant int, start long, size long"
PIECE_FIELDS = "doc long, variant int, start int, size int, anchor long, digest long, salt int, seen boolean"
REPEAT_FIELDS = (
    "anchor long, digest long, offset long, length long, "
    "first_doc long, first_variant int, first_start long"
)

_PIECE_BATCH_SIZE = 2_000

Batches = Iterator[pa.RecordBatch]


def cut_texts(batches: Batches, min_length: int) -> Batches:
    """Split ``(doc, variant, start, text)`` document segments into pieces.

    An anchor that occurs more than once in a batch, even within one piece, is marked ``seen``. One
    of its pieces stays unsalted so it can match pieces from other batches; the rest are salted to
    keep a frequent anchor from skewing one task.
    """
    for batch in batches:
        texts = TextBlock.of(batch["text"])
        parts = [
            _split_block(block, min_length) for block in texts.split(BLOCK_BYTES // 4)
        ]
        counts, start, size, anchor, digest, seen = map(
            np.concatenate, zip(*parts, strict=True)
        )
        order = np.argsort(anchor)
        is_run_start = run_start_mask(anchor[order])
        salt = np.zeros(len(order), np.int32)
        salt[order[~is_run_start]] = 1 + order[~is_run_start]
        seen[order[~(is_run_start & np.roll(is_run_start, -1))]] = True
        segments = {
            name: np.repeat(batch[name].to_numpy(), counts) for name in POSITION_KEY
        }
        yield pa.record_batch(
            {
                **segments,
                "start": segments["start"] + start.astype(np.int32),
                "size": size.astype(np.int32),
                "anchor": anchor.view(np.int64),
                "digest": digest.view(np.int64),
                "salt": salt,
                "seen": seen,
            }
        )


def list_repeats(batches: Batches, min_length: int) -> Batches:
    """Yield each maximal repeat occurrence with its earliest one, from pieces sorted by anchor."""
    for batch, sa in _build_suffix_arrays(batches, min_length):
        length, first, end, earliest = (
            np.array(list(sa.maximal_repeats()), int).reshape(-1, 4).T
        )
        repeat, index_in_group = expand_group_indices(end - first)
        suffix = first[repeat] + index_in_group
        repeat, suffix = repeat[~sa.twin[suffix]], suffix[~sa.twin[suffix]]
        first_positions = _places(batch, sa, earliest[repeat])
        yield pa.record_batch(
            {
                **{name: batch[name].take(sa.string[suffix]) for name in PIECE_KEY},
                "offset": sa.offset[suffix],
                "length": length[repeat],
                **{f"first_{name}": values for name, values in first_positions.items()},
            }
        )


def later_occurrences(batches: Batches, min_length: int) -> Batches:
    """Yield the extents of the ``list_repeats`` occurrences, except each repeat's earliest.

    Nested repeats can have very many occurrences, so those contained in another are omitted.
    """
    for batch, sa in _build_suffix_arrays(batches, min_length):
        max_length = np.zeros(len(sa.offset), int)
        for length, first, end, earliest in reversed(list(sa.maximal_repeats())):
            max_length[first:earliest] = max_length[earliest + 1 : end] = length
        suffix = np.flatnonzero((max_length > 0) & ~sa.twin)
        suffix = suffix[np.argsort(sa.position[suffix])]
        max_end = np.maximum.accumulate(sa.position[suffix] + max_length[suffix])
        suffix = suffix[run_start_mask(max_end)]
        yield pa.record_batch(
            {**_places(batch, sa, suffix), "size": max_length[suffix]}
        )


def _split_block(block: TextBlock, min_length: int) -> tuple[np.ndarray, ...]:
    """Return piece counts per text, and each piece's start, size, anchor, digest and ``seen``."""
    ngram_size = max(min_length // 3, 1)
    num_ngrams = min_length - ngram_size + 1
    hashes = mix64(hash_windows(block.data, ngram_size))
    min_hashes = _sliding_minimum(hashes, num_ngrams)
    text_idx, start = expand_group_indices(np.maximum(block.sizes - min_length + 1, 0))
    anchors = min_hashes[block.offsets[text_idx] + start]

    # Periodic text keeps one anchor indefinitely, so cap runs at the non-periodic maximum length.
    run_starts = np.flatnonzero(run_start_mask(anchors) | (start == 0))
    run, part = expand_group_indices(
        -(-np.diff(run_starts, append=len(anchors)) // num_ngrams)
    )
    first = run_starts[run] + part * num_ngrams
    size = np.diff(first, append=len(anchors)) + min_length - 1
    offsets = block.offsets[text_idx[first]] + start[first]
    counts = np.bincount(text_idx[first], minlength=len(block))
    digest = hash_spans(block.data, offsets, offsets + size)
    lookahead = sliding_window_view(
        np.pad(hashes, (0, 2 * num_ngrams)), 2 * num_ngrams
    )[offsets]
    is_repeated = np.count_nonzero(lookahead == anchors[first, None], axis=1) > 1
    return counts, start[first], size, anchors[first], digest, is_repeated


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_suffix_arrays(
    batches: Batches, min_length: int
) -> Iterator[tuple[pa.RecordBatch, SuffixArray]]:
    """Yield piece batches and their suffix arrays, sorted so that positions follow corpus order."""
    for batch in _rebatch_by_anchor(batches):
        batch = batch.sort_by([(name, "ascending") for name in POSITION_KEY])
        has_copies = batch["has_copies"].to_numpy(zero_copy_only=False)
        yield batch, SuffixArray.of(
            TextBlock.of(batch["bytes"]), has_copies, min_length
        )


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Regroup rows sorted by anchor into small batches, keeping each anchor in a single batch."""
    pending = []
    for batch in batches:
        for offset in range(0, len(batch), _PIECE_BATCH_SIZE):
            rows = pa.concat_batches([*pending, batch.slice(offset, _PIECE_BATCH_SIZE)])
            anchors = rows["anchor"].to_numpy()
            last_anchor_start = np.searchsorted(anchors, anchors[-1])
            if last_anchor_start:
                yield rows.slice(0, last_anchor_start)
            pending = [rows.slice(last_anchor_start)]
    yield from pending


def _places(batch: pa.RecordBatch, sa: SuffixArray, suffixes: np.ndarray) -> dict:
    positions = {
        name: batch[name].to_numpy()[sa.string[suffixes]] for name in POSITION_KEY
    }
    return {**positions, "start": positions["start"] + sa.offset[suffixes]}
