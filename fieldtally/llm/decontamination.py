"""Benchmark decontamination: detect and remove evaluation passages in training text.

The benchmark's word n-grams (windows) are hashed into a broadcast index. Each document's windows
are looked up within its own partition, so the corpus is never shuffled. Every hash match is
verified against the benchmark text to rule out collisions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.blocks import (
    TextBlock,
    counts_to_offsets,
    expand_group_indices,
    with_computed_columns,
)
from fieldtally.llm.columns import unique_column_name, utf8_bytes
from fieldtally.llm.hashing import NOT_ALPHANUMERIC, Words, hash_runs
from fieldtally.llm.spans import (
    SPANS_TYPE,
    split_around_spans,
    covered_length,
    merge_spans,
)
from fieldtally.sources.workspace import materialize

WINDOW_WORDS = 10
# Benchmark text size per broadcast. The resulting index is about seven times as large.
MAX_BENCHMARK_BYTES = 16 * 1024 * 1024

_BLANK_SEPARATORS = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))
_BYTES_PER_ITEM = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with its matches against a benchmark's ``(item_id, text)`` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    window is ``window_words`` consecutive words of an item, or the whole of a shorter item. Adds
    ``n_words``; ``n_hit``, the number of words covered by matching windows; ``hit_spans``, the
    UTF-8 byte ranges of those matches; ``item_ids``, distinct and sorted; and ``contaminated``.

    Null or empty text has no words in either input. Rows that share an item id count as one item
    with several texts. Items with a null id still match but are omitted from ``item_ids``. A
    benchmark larger than ``max_benchmark_bytes`` is broadcast in shards of about that size, with
    one corpus scan per shard.
    """
    items = benchmark.select("item_id", utf8_bytes("text").alias("text")).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    n_shards = math.ceil(total_bytes / max_benchmark_bytes)
    word_spans_col = unique_column_name(docs, "word_spans")
    prev_hits_col = unique_column_name(docs, "earlier")
    hit_cols = (word_spans_col, "hit_spans", "item_ids")
    for shard in range(n_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        if shard == 0:
            docs = _scan_for_matches(
                docs, text_col, shard_items, window_words, word_spans_col
            )
        else:
            docs = materialize(docs.withColumn(prev_hits_col, F.struct(*hit_cols)))
            docs = _scan_for_matches(
                docs, text_col, shard_items, window_words, word_spans_col
            )
            docs = docs.withColumns(
                {name: F.concat(name, F.col(prev_hits_col)[name]) for name in hit_cols}
            )
    return docs.withColumns(
        {
            "n_hit": covered_length(merge_spans(F.col(word_spans_col))),
            "hit_spans": merge_spans(F.col("hit_spans")),
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": F.size("hit_spans") > 0,
        }
    ).drop(word_spans_col, prev_hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Drop rows whose text contains a benchmark window. Rows with null or empty text are kept."""
    return (
        _flag_contaminated_rows(docs, benchmark, text_col)
        .where(~F.col("contaminated"))
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Return all rows with benchmark passages removed from their text. Null text stays null."""
    segments = split_around_spans(utf8_bytes("text"), F.col("hit_spans")).cast(
        "array<string>"
    )
    cleaned_text = F.when(F.col("contaminated"), F.array_join(segments, "")).otherwise(
        F.col("text")
    )
    cleaned_row = F.col("row").withField(text_col, cleaned_text).alias("row")
    return (
        _flag_contaminated_rows(docs, benchmark, text_col)
        .select(cleaned_row)
        .select("row.*")
    )


def _flag_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, text_col: str
) -> DataFrame:
    packed_docs = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return find_contamination(packed_docs, benchmark)


def _scan_for_matches(
    docs: DataFrame,
    text_col: str,
    items: DataFrame,
    window_words: int,
    word_spans_col: str,
) -> DataFrame:
    """Add match columns for ``items``, storing matched word index ranges in ``word_spans_col``."""
    table = items.toArrow()
    index = _WindowIndex.of(TextBlock.of(table["text"].combine_chunks()), window_words)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (vars(index), table["item_id"].combine_chunks())
    )

    def scan_block(block: TextBlock) -> tuple:
        index_fields, item_ids = broadcast_index.value
        return _find_block_matches(block, _WindowIndex(**index_fields), item_ids)

    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"n_words long, {word_spans_col} {SPANS_TYPE}, hit_spans {SPANS_TYPE}, item_ids array<{id_type}>"
    return with_computed_columns(docs, text_col, scan_block, schema)


@dataclass(frozen=True)
class _WindowIndex:
    """Benchmark windows sorted by hash, each with its item index and byte range in ``text``."""

    text: bytes
    lengths: list[int]
    hashes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Prefilter keyed on the low bits of each hash: one lookup rules out most corpus windows.
    occupied: np.ndarray

    @classmethod
    def of(cls, items: TextBlock, window_words: int) -> _WindowIndex:
        words = Words.of(items, NOT_ALPHANUMERIC)
        item_widths = np.minimum(words.counts, window_words)
        item_idx, positions = expand_group_indices(
            np.where(item_widths > 0, words.counts - item_widths + 1, 0)
        )
        first_word = words.offsets[item_idx] + positions
        widths = item_widths[item_idx]
        lengths = np.unique(widths).tolist()
        word_hashes = words.hashes()
        hashes = np.zeros(len(first_word), np.uint64)
        for length in lengths:
            hashes[widths == length] = hash_runs(word_hashes, length)[
                first_word[widths == length]
            ]
        occupied = np.zeros(8 << len(hashes).bit_length(), bool)
        occupied[hashes & (len(occupied) - 1)] = True
        order = np.argsort(hashes)
        starts = words.starts[first_word[order]]
        ends = words.ends[(first_word + widths - 1)[order]]
        return cls(
            words.lowered,
            lengths,
            hashes[order],
            item_idx[order],
            starts,
            ends,
            occupied,
        )

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions in ``hashes`` whose values are in the index."""
        positions = np.flatnonzero(self.occupied[hashes & (len(self.occupied) - 1)])
        nearest = self.hashes.take(
            np.searchsorted(self.hashes, hashes[positions]), mode="clip"
        )
        return positions[nearest == hashes[positions]]

    def items_with(self, window_hash: np.uint64, passage: bytes) -> set[int]:
        """Return the indices of items with a window matching the hash and the passage's words."""
        words = _split_words(passage)
        start, end = (
            np.searchsorted(self.hashes, window_hash, side)
            for side in ("left", "right")
        )
        return {
            int(self.items[entry])
            for entry in range(start, end)
            if _split_words(self.text[self.starts[entry] : self.ends[entry]]) == words
        }


def _find_block_matches(
    block: TextBlock, index: _WindowIndex, item_ids: pa.Array
) -> tuple:
    words = Words.of(block, NOT_ALPHANUMERIC)
    word_hashes = words.hashes()
    word_spans = [[] for _ in range(len(block))]
    byte_spans = [[] for _ in range(len(block))]
    items_by_doc = [set() for _ in range(len(block))]
    match_cache: dict[bytes, set[int]] = {}
    for length in index.lengths:
        hashes = hash_runs(word_hashes, length)
        positions = index.candidates(hashes)
        doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
        within_doc = positions + length <= words.offsets[doc_indices + 1]
        for position, doc_idx in zip(
            positions[within_doc], doc_indices[within_doc], strict=True
        ):
            start = words.starts[position]
            end = words.ends[position + length - 1]
            passage = words.lowered[start:end]
            if passage not in match_cache:
                match_cache[passage] = index.items_with(hashes[position], passage)
            if match_cache[passage]:
                items_by_doc[doc_idx] |= match_cache[passage]
                _append_or_merge_span(
                    word_spans[doc_idx], position - words.offsets[doc_idx], length
                )
                _append_or_merge_span(
                    byte_spans[doc_idx], start - block.offsets[doc_idx], end - start
                )
    matched_ids = item_ids.take(
        pa.array([item for items in items_by_doc for item in items], pa.int64())
    )
    offsets = pa.array(
        counts_to_offsets([len(items) for items in items_by_doc]), pa.int32()
    )
    return (
        words.counts,
        word_spans,
        byte_spans,
        pa.ListArray.from_arrays(offsets, matched_ids),
    )


def _append_or_merge_span(
    spans: list[tuple[int, int]], start: int, length: int
) -> None:
    """Append a span, or merge it into the last span if it starts inside that one or at its end."""
    if spans and spans[-1][0] <= start <= spans[-1][1]:
        spans[-1] = (spans[-1][0], max(spans[-1][1], start + length))
    else:
        spans.append((start, start + length))


def _split_words(lowered: bytes) -> list[bytes]:
    return lowered.translate(_BLANK_SEPARATORS).split()
