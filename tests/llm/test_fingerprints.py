"""Test bottom-k sketch estimates against exact set statistics."""

import pytest
from pyspark.sql import functions as F

from fieldtally.llm import fingerprints as sketches
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, words


def with_fingerprint(docs):
    return docs.withColumn("fingerprint", sketches.fingerprint("text"))


def estimate_pair_similarity(spark, pairs: list[tuple]) -> list[tuple]:
    """Estimate ``(Jaccard similarity, containment of left in right, left shingle count)`` per pair."""
    left, right = (
        with_fingerprint(create_docs_df(spark, list(enumerate(texts))))
        for texts in zip(*pairs, strict=True)
    )
    a, b = left["fingerprint"], right["fingerprint"]
    metrics = (
        sketches.estimate_jaccard(a, b),
        sketches.estimate_containment(a, b),
        sketches.estimate_distinct_shingles(a),
    )
    return left.join(right, "doc_id").orderBy("doc_id").select(*metrics).collect()


def test_small_sets_are_compared_exactly(spark):
    tokens = words(1, 24)
    pairs = [(" ".join(tokens[:14]), " ".join(tokens)), ("A b", "a  B")]
    pairs += [(None, " "), ("", "a"), ("a", "")]
    assert estimate_pair_similarity(spark, pairs) == [
        (0.5, 1, 10),
        (1, 1, 1),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_large_sets_are_estimated_without_bias(spark):
    token_lists = [words(seed, 4004) for seed in range(30)]
    estimates = estimate_pair_similarity(
        spark,
        [(" ".join(tokens[:2004]), " ".join(tokens[1000:])) for tokens in token_lists],
    )
    for values, expected in zip(
        zip(*estimates, strict=True), (0.25, 0.5, 2000), strict=True
    ):
        assert sum(values) / len(values) == pytest.approx(expected, rel=0.08)
        assert values == pytest.approx([expected] * len(values), rel=0.55)


def test_merged_chunk_fingerprints_match_full_document(spark):
    tokens = words(1, 3000)
    chunks = [
        (1, " ".join(tokens[start : start + 504])) for start in range(0, 2996, 500)
    ]
    full_docs = [(1, " ".join(tokens)), (None, "no key"), (2, None)]
    fingerprinted = with_fingerprint(
        create_docs_df(spark, [*chunks, *chunks, (1, ""), *full_docs[1:]])
    )
    expected = with_fingerprint(create_docs_df(spark, full_docs)).drop("text").collect()
    assert_rows_equal(sketches.merge_fingerprints(fingerprinted, ["doc_id"]), expected)


def test_edge_case_rows_and_hex_round_trip(spark):
    fingerprinted = with_fingerprint(
        create_docs_df(spark, EDGE_CASE_ROWS, "fingerprint")
    )
    restored = sketches.from_hex(sketches.to_hex(F.col("fingerprint")))
    actual = fingerprinted.withColumn("restored", restored).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    for row in actual:
        n_words = len((row.text or "").encode().split())
        assert len(row.fingerprint) == min(
            max(n_words - 4, min(n_words, 1)), sketches.SKETCH_SIZE
        )
        assert row.restored == row.fingerprint == sorted(row.fingerprint)
    assert with_fingerprint(create_docs_df(spark, [])).isEmpty()
