"""Test text blocks, hashes and span expressions against naive reference implementations."""

from itertools import accumulate, groupby
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldtally.llm.blocks import TextBlock
from fieldtally.llm.hashing import (
    WHITE_SPACE,
    Words,
    hash_spans,
    hash_windows,
    shingle_hashes,
)
from fieldtally.llm.spans import SPANS_TYPE, merge_spans, prefix_sums
from tests.tables import make_dataframe

TEXTS_STRATEGY = st.lists(
    st.text("aAb \né\0", max_size=40).map(str.encode), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY, st.integers(1, 50))
def test_block_split_preserves_text_boundaries(texts, max_bytes):
    blocks = list(TextBlock.of(texts).split(max_bytes))
    assert [text for block in blocks for text in block] == texts
    assert all(len(block) == 1 or len(block.data) <= max_bytes for block in blocks)


@given(TEXTS_STRATEGY)
def test_words_do_not_cross_text_boundaries(texts):
    actual = Words.of(TextBlock.of(texts), WHITE_SPACE)
    assert actual.counts.tolist() == [len(text.split()) for text in texts]
    assert actual.to_arrow().to_pylist() == [
        word for text in texts for word in text.lower().split()
    ]


@given(TEXTS_STRATEGY)
def test_shingle_hashes_match_iff_shingles_match(texts):
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, bool(w)))}
        for w in tokenized
    ]
    hash_sets = [
        set(hashes.tolist()) for hashes in shingle_hashes(TextBlock.of(texts), 3)
    ]
    for doc_hashes, doc_shingles in zip(hash_sets, shingle_sets, strict=True):
        assert [len(doc_hashes & h) for h in hash_sets] == [
            len(doc_shingles & s) for s in shingle_sets
        ]


@given(st.text("ab\0", max_size=60).map(str.encode), st.integers(1, 20))
def test_window_and_span_hashes_match_iff_bytes_match(text, width):
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(max(len(text) - width + 1, 0))
    windows = [text[start : start + width] for start in starts]
    for hashes in (hash_windows(data, width), hash_spans(data, starts, starts + width)):
        assert (
            len({*zip(windows, hashes, strict=True)})
            == len({*windows})
            == len({*hashes})
        )


def test_merge_spans_combines_overlapping_and_adjacent_spans(spark):
    rng = Random(0)
    cases = [
        [
            (start, start + rng.randint(1, 6))
            for start in rng.choices(range(40), k=count % 12)
        ]
        for count in range(100)
    ]
    df = make_dataframe(spark, f"spans {SPANS_TYPE}", [(case,) for case in cases])
    for input_spans, merged in df.select(
        "spans", merge_spans(F.col("spans"))
    ).collect():
        covered = sorted(
            {pos for start, end in input_spans for pos in range(start, end)}
        )
        runs = [
            list(run)
            for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
        ]
        assert merged == [(run[0][1], run[-1][1] + 1) for run in runs]


def test_prefix_sums(spark):
    df = make_dataframe(
        spark, "values array<long>", [(list(range(3, 4 + size)),) for size in range(35)]
    )
    for values, sums in df.select("values", prefix_sums(F.col("values"))).collect():
        assert sums == list(accumulate(values))
