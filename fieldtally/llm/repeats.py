"""Exact substring deduplication of a corpus, using a partitioned suffix array.

Texts are split into overlapping *pieces* such that equal byte strings of the minimum length, the
*windows*, fall in pieces with the same *anchor* (see ``pieces``). The suffix array can then be
partitioned by anchor:

1. Shuffle only hashes and positions to find the anchors that occur more than once.
2. Deduplicate the pieces, fetching bytes only for the earliest copy of each.
3. In each task, build the suffix arrays for its anchors and scan them for maximal repeats.

A scan reports a long passage as a chain of overlapping repeats, which are merged afterwards. They
cover exactly the bytes that a single suffix array over the whole corpus would find.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm import pieces
from fieldtally.llm.blocks import BLOCK_BYTES, use_small_batches
from fieldtally.llm.columns import utf8_bytes
from fieldtally.llm.pieces import DOCUMENT_KEY, PIECE_KEY, POSITION_KEY
from fieldtally.llm.spans import (
    SPANS_TYPE,
    split_around_spans,
    covered_length,
    let,
    merge_spans,
    span,
)
from fieldtally.operators.skew import broadcast_if_small, with_group_aggregates
from fieldtally.sources.workspace import loop_tables, materialize

MIN_LENGTH = 100
# Maximum distinct pieces per anchor to sort in one task. Larger anchors use a Spark aggregation.
MAX_ANCHOR_PIECES = 2_000

_NULL_ID_SENTINEL = 2**63 - 1
_REPEAT_KEY = ["first_doc", "first_variant", "first_start", "length"]


def find_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    max_anchor_pieces: int = MAX_ANCHOR_PIECES,
) -> DataFrame:
    """Return ``(first_id, first_start, length, id, start)`` for each maximal repeat occurrence.

    The first three columns identify a group of equal byte strings by its earliest occurrence, which
    is also listed. Offsets are 0-based, in UTF-8 bytes. A passage can appear in several overlapping
    groups if part of it also occurs elsewhere. Input rows are handled as in ``remove_repeats``.
    """
    texts = _prepare_texts(docs, id_col, text_col)
    with loop_tables(docs.sparkSession) as checkpoint:
        candidates = _CandidatePieces(texts, min_length, max_anchor_pieces, checkpoint)
        scanned = candidates.scan(pieces.list_repeats, pieces.REPEAT_FIELDS)
        repeats = checkpoint(
            scanned.unionByName(candidates.crowded_repeats().drop(*POSITION_KEY))
        )
        start = (F.col("start") + F.col("offset")).alias("start")
        occurrences = candidates.places.join(repeats, PIECE_KEY).select(
            *_REPEAT_KEY, *DOCUMENT_KEY, start
        )
        return materialize(
            _merge_overlapping_repeats(checkpoint(occurrences.distinct())).select(
                F.nullif("first_doc", F.lit(_NULL_ID_SENTINEL)).alias(
                    f"first_{id_col}"
                ),
                "first_start",
                "length",
                F.nullif("doc", F.lit(_NULL_ID_SENTINEL)).alias(id_col),
                "start",
            )
        )


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    max_anchor_pieces: int = MAX_ANCHOR_PIECES,
) -> DataFrame:
    """Remove repeats and return ``(id, n_bytes, n_removed, removed_spans, kept)`` for every row.

    A byte is removed if it is in a substring of ``min_length`` bytes that also starts earlier: in a
    document with a smaller id, or earlier in the same one. ``removed_spans`` holds the merged
    removed ranges. ``kept`` is the remainder, as binary because a removal can split a character.

    Ids must be integers. Null text is treated as empty, and null ids sort last. Rows with the same
    id and text count as one document and get the same result; different texts with the same id are
    ordered by hash. Other columns are ignored, and empty input produces empty output.
    """
    texts = _prepare_texts(docs, id_col, text_col)
    with loop_tables(docs.sparkSession) as checkpoint:
        repeat_spans = materialize(
            _CandidatePieces(
                texts, min_length, max_anchor_pieces, checkpoint
            ).later_spans()
        )
    removed = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    remaining = split_around_spans(F.col("text"), removed).cast("array<string>")
    return texts.join(repeat_spans, DOCUMENT_KEY, "left").select(
        F.col("id").alias(id_col),
        F.length("text").cast("long").alias("n_bytes"),
        covered_length(removed).alias("n_removed"),
        removed.alias("removed_spans"),
        F.array_join(remaining, "").cast("binary").alias("kept"),
    )


class _CandidatePieces:
    """Pieces whose anchor occurs more than once.

    ``places`` holds every occurrence; ``distinct`` holds the deduplicated pieces with their bytes.
    """

    def __init__(
        self,
        texts: DataFrame,
        min_length: int,
        max_anchor_pieces: int,
        checkpoint: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.min_length = min_length
        self.places = checkpoint(_find_shared_anchor_pieces(texts, min_length))
        self.distinct = checkpoint(
            _with_piece_bytes(checkpoint(_get_earliest_pieces(self.places)), texts)
        )
        counts = self.distinct.groupBy("anchor").count()
        skewed_anchors = counts.where(F.col("count") > max_anchor_pieces).select(
            "anchor"
        )
        self.crowded = broadcast_if_small(checkpoint(skewed_anchors))

    def scan(self, scan_fn: Callable, schema: str) -> DataFrame:
        """Apply a scan function from ``pieces`` to the distinct pieces of non-skewed anchors."""
        return (
            self.distinct.join(self.crowded, "anchor", "left_anti")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(partial(scan_fn, min_length=self.min_length), schema)
        )

    def crowded_repeats(self) -> DataFrame:
        """Return repeats for skewed anchors: top-level intervals only, one per repeated window."""
        offset = F.col("offset")
        windows = (
            self.distinct.join(self.crowded, "anchor", "left_semi")
            .withColumn(
                "offset",
                F.explode(F.sequence(F.lit(0), F.col("size") - self.min_length)),
            )
            .withColumn("start", F.col("start") + offset)
            .withColumn(
                "bytes",
                F.unhex(F.md5(F.substring("bytes", offset + 1, self.min_length))),
            )
        )
        aggs = {
            "first": (F.min, _place()),
            "times": (F.sum, 1 + F.col("has_copies").cast("int")),
        }
        return (
            with_group_aggregates(windows, ["bytes"], ["digest"], **aggs)
            .where(F.col("times") > 1)
            .select(
                *PIECE_KEY,
                *POSITION_KEY,
                "offset",
                F.lit(self.min_length).alias("length"),
                *(F.col("first")[name].alias(f"first_{name}") for name in POSITION_KEY),
            )
        )

    def later_spans(self) -> DataFrame:
        """Return merged repeat ``spans`` per document, excluding each repeat's earliest occurrence.

        These cover the later occurrences within distinct pieces and all duplicates of those pieces.
        """
        skewed_repeats = self.crowded_repeats().where(_place() != _place("first_"))
        duplicates = (
            self.scan(pieces.later_occurrences, pieces.EXTENT_FIELDS)
            .union(skewed_repeats.select(*POSITION_KEY, "length"))
            .union(
                self.places.join(self.distinct, POSITION_KEY, "left_anti").select(
                    *POSITION_KEY, "size"
                )
            )
        )
        spans = F.collect_set(span(F.col("start"), F.col("start") + F.col("size")))
        return duplicates.groupBy(*DOCUMENT_KEY).agg(merge_spans(spans).alias("spans"))


def _prepare_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), utf8_bytes(text_col).alias("text")
    )
    return texts.withColumns(
        {"doc": F.coalesce("id", F.lit(_NULL_ID_SENTINEL)), "variant": F.hash("text")}
    )


def _place(prefix: str = "") -> Column:
    """Build a position struct that sorts in corpus order."""
    return F.struct(*(F.col(prefix + name).alias(name) for name in POSITION_KEY))


def _find_shared_anchor_pieces(texts: DataFrame, min_length: int) -> DataFrame:
    use_small_batches(texts.sparkSession)
    # Process long texts in overlapping segments, as splitting needs far more memory than the text.
    last_window = F.length("text") - min_length
    start = F.col("start")
    segments = (
        texts.where(last_window >= 0)
        .select(
            *DOCUMENT_KEY,
            "text",
            F.explode(F.sequence(F.lit(0), last_window, F.lit(BLOCK_BYTES))),
        )
        .toDF(*DOCUMENT_KEY, "text", "start")
        .withColumn(
            "text", F.substring("text", start + 1, BLOCK_BYTES + min_length - 1)
        )
    )
    all_pieces = segments.mapInArrow(
        partial(pieces.cut_texts, min_length=min_length), pieces.PIECE_FIELDS
    )
    is_shared = F.col("seen") | (
        F.count("*").over(Window.partitionBy("anchor", "salt")) > 1
    )
    return all_pieces.withColumn("seen", is_shared).where("seen").drop("salt", "seen")


def _get_earliest_pieces(occurrences: DataFrame) -> DataFrame:
    return (
        occurrences.groupBy(*PIECE_KEY, "size")
        .agg(F.min(_place()).alias("first"), F.max(_place()).alias("last"))
        .select(
            *PIECE_KEY,
            "size",
            "first.*",
            (F.col("first") != F.col("last")).alias("has_copies"),
        )
    )


def _with_piece_bytes(positions: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_bytes(text: Column) -> Column:
        return F.transform(
            "pieces",
            lambda p: p.withField(
                "bytes", F.substring(text, p["start"] + 1, p["size"])
            ),
        )

    piece = F.struct(*(name for name in positions.columns if name not in DOCUMENT_KEY))
    return (
        texts.dropDuplicates(DOCUMENT_KEY)
        .join(
            positions.groupBy(*DOCUMENT_KEY).agg(F.collect_list(piece).alias("pieces")),
            DOCUMENT_KEY,
        )
        .select(*DOCUMENT_KEY, F.inline(let(F.col("text"), extract_bytes)))
    )


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping repeats with the same ``shape``: same documents and relative offsets."""
    first = F.col("first_start")
    start = F.col("start")
    with_shift = occurrences.withColumn("shift", start - first)
    shape_hash = (F.bit_xor, F.xxhash64(*DOCUMENT_KEY, "shift"))
    return (
        with_group_aggregates(with_shift, _REPEAT_KEY, POSITION_KEY, shape=shape_hash)
        .groupBy("first_doc", "shape", *DOCUMENT_KEY, "shift")
        .agg(
            merge_spans(F.collect_list(span(first, first + F.col("length")))).alias(
                "runs"
            )
        )
        .select("first_doc", "doc", "shift", F.inline("runs"))
        .withColumns(
            {
                "first_start": start,
                "length": F.col("end") - start,
                "start": start + F.col("shift"),
            }
        )
    )
