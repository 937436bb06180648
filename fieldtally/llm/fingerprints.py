"""Document fingerprints: the ``k`` smallest hashes of a text's word shingles.

This bottom-k sketch is a uniform sample of the distinct shingles (Broder, "On the resemblance
and containment of documents", 1997). Sketches are mergeable, so they can be rolled up from pages
to books or from documents to sources without rereading the text.

All estimates are column expressions. They are exact for sets with fewer than ``k`` shingles and
otherwise have a standard error of about ``1 / sqrt(k)``. Pass the ``k`` used to build the sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.blocks import BLOCK_BYTES, TextBlock
from fieldtally.llm.columns import utf8_bytes
from fieldtally.llm.hashing import SHINGLE_WORDS, shingle_hashes
from fieldtally.llm.spans import let

SKETCH_SIZE = 128

_LARGEST_HASH = 2**63 - 1


def fingerprint(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's fingerprint as an ascending array of at most ``k`` non-negative hashes.

    Shingles are consecutive whitespace-delimited words, with A to Z lower-cased. A text with fewer
    than ``shingle_words`` words is a single shingle. Text that is null or has no words gets an
    empty fingerprint, and identical texts get identical fingerprints.
    """

    @F.arrow_udf("array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sketches = [
            (hashes[:k] >> 1).astype(np.int64)
            for block in TextBlock.of(texts).split(BLOCK_BYTES)
            for hashes in shingle_hashes(block, shingle_words)
        ]
        return pa.array(sketches, pa.list_(pa.int64()))

    return sketch(utf8_bytes(text))


def merge_fingerprint_pair(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two fingerprints into the fingerprint of the union of their shingle sets.

    For two chunks of a text, this equals the full text's fingerprint if the chunks overlap by
    ``shingle_words - 1`` words.
    """
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_fingerprints(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge each group's ``fingerprint`` values. Null keys are grouped too.

    Each task keeps only its ``k`` smallest hashes per group, so groups can be arbitrarily large.
    """
    hashes = df.select(F.struct(*keys), F.explode_outer("fingerprint")).toDF(
        "key", "hash"
    )
    return (
        hashes.distinct()
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
            ),
        )
        .where(F.col("rank") <= k)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")).alias("fingerprint"))
        .select("key.*", "fingerprint")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""

    def compute_similarity(union_sketch: Column) -> Column:
        intersection = F.array_intersect(F.array_intersect(left, right), union_sketch)
        return F.when(F.size(union_sketch) == 0, 1.0).otherwise(
            F.size(intersection) / F.size(union_sketch)
        )

    return let(merge_fingerprint_pair(left, right, k), compute_similarity)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Only query hashes small enough to appear in the reference sketch are compared. Returns 1 for an
    empty query, and null if the reference set is so much larger that no hashes are comparable.
    """
    max_hash = F.coalesce(F.get(reference, k - 1), F.lit(_LARGEST_HASH))
    n_comparable = let(
        max_hash, lambda limit: F.size(F.filter(query, lambda value: value <= limit))
    )
    n_matched = F.size(F.array_intersect(query, reference))
    return F.when(F.size(query) == 0, 1.0).otherwise(
        F.try_divide(n_matched, n_comparable)
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (KMV estimator)."""
    estimate = (k - 1) / (F.get(sketch, k - 1) / float(_LARGEST_HASH))
    return F.coalesce(F.round(estimate), F.size(sketch)).cast("long")


def to_hex(sketch: Column) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint encoded by ``to_hex``."""
    hex_hashes = F.regexp_extract_all(hex_string, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))
