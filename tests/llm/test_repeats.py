"""Test repeated substring detection and removal against brute-force substring enumeration."""

from collections import defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldtally.llm.blocks import TextBlock
from fieldtally.llm.queries import repeated_bytes
from fieldtally.llm.repeats import find_repeats, remove_repeats
from fieldtally.llm.suffix_array import SuffixArray
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_stored_rows,
)

SUMMARY_COLUMNS = [
    "doc_id",
    "n_bytes",
    "n_removed",
    "size(removed_spans)",
    "sha2(kept, 256)",
]


def remove_repeats_brute_force(rows, min_length=100):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        span_count = sum(is_removed for is_removed, _ in groupby(removal_mask))
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(removal_mask),
            span_count,
            sha256(retained_bytes).hexdigest(),
        )
    return [results[row] for row in rows]


def make_two_letter_rows():
    rng = Random(0)
    return [(n, "".join(rng.choices("ab", k=rng.randrange(150)))) for n in range(60)]


@given(
    st.lists(st.text("ab\0", max_size=14).map(str.encode), min_size=1, max_size=4),
    st.data(),
)
def test_suffix_array_finds_all_maximal_repeats_and_occurrences(strings, data):
    min_length = data.draw(st.integers(1, 4))
    occurrences_by_substring = defaultdict(list)
    for index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_length, len(string) + 1):
                occurrences_by_substring[string[start:end]].append((index, start))

    def is_extensible(occurrences, shift):
        adjacent_bytes = {
            strings[n][offset + shift : offset + shift + 1] for n, offset in occurrences
        }
        return len(adjacent_bytes) == 1 and adjacent_bytes != {b""}

    expected = [
        (len(substring), occurrences, occurrences[0])
        for substring, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and not is_extensible(occurrences, -1)
        and not is_extensible(occurrences, len(substring))
    ]
    suffix_array = SuffixArray.of(
        TextBlock.of(strings), np.zeros(len(strings), bool), min_length
    )
    suffixes = list(
        zip(suffix_array.string.tolist(), suffix_array.offset.tolist(), strict=True)
    )
    repeats = [
        (length, sorted(suffixes[lo:hi]), suffixes[earliest])
        for length, lo, hi, earliest in suffix_array.maximal_repeats()
    ]
    assert sorted(repeats) == sorted(expected)


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    passage = generate_text(1, 60)
    other_passage = generate_text(2, 60)
    rows = [
        (5, passage),
        (6, f"<{passage[:100]}> <{passage[200:299]}>"),
        (7, "é" * 3000),
        (8, other_passage[:90]),
        (9, other_passage[90:180]),
        (10, other_passage[:180]),
        (-1, passage[250:]),
        (11, f"ä{passage[:120]}"),
        (12, f"¤{passage[:120]}"),
        (13, "xyz" * 35),
        (9999, LONG_TEXT[1000:-1000]),
        (None, passage),
        *EDGE_CASE_ROWS,
    ]
    expected = remove_repeats_brute_force(rows)
    assert [row[2] for row in expected[1:10]] == [100, 5998, 0, 0, 0, 0, 120, 121, 102]
    docs_df = create_docs_df(spark, rows, "doc", "variant", "spans", "kept")
    assert_rows_equal(remove_repeats(docs_df).selectExpr(*SUMMARY_COLUMNS), expected)


@pytest.mark.parametrize("max_anchor_pieces", [10_000, 40], ids=["scanned", "crowded"])
def test_removes_dense_repeats(spark, max_anchor_pieces):
    rows = make_two_letter_rows()
    docs_df = create_docs_df(spark, rows)
    deduplicated_df = remove_repeats(
        docs_df, min_length=14, max_anchor_pieces=max_anchor_pieces
    )
    assert_rows_equal(
        deduplicated_df.selectExpr(*SUMMARY_COLUMNS),
        remove_repeats_brute_force(rows, 14),
    )


def test_repeat_groups_have_identical_substrings_and_cover_all_occurrences(spark):
    texts = dict(make_two_letter_rows())
    repeats_df = find_repeats(
        create_docs_df(spark, list(texts.items())), min_length=14, max_anchor_pieces=40
    )
    covered_positions = set()
    for first_id, first_start, length, doc_id, start in repeats_df.collect():
        assert (first_id, first_start) <= (doc_id, start)
        assert (
            texts[doc_id][start : start + length]
            == texts[first_id][first_start:][:length]
        )
        covered_positions.update(
            (doc_id, offset) for offset in range(start, start + length - 13)
        )
    positions_by_substring = defaultdict(list)
    for doc_id, text in texts.items():
        for offset in range(len(text) - 13):
            positions_by_substring[text[offset : offset + 14]].append((doc_id, offset))
    assert covered_positions == {
        position
        for positions in positions_by_substring.values()
        if len(positions) > 1
        for position in positions
    }


def test_long_repeated_passage_forms_single_group(spark):
    passage = generate_text(1, 300)
    rows = [(1, f"<{passage}>"), (2, passage), (3, f"[[{passage}]{passage}")]
    positions = [(1, 1), (2, 0), (3, 2), (3, 3 + len(passage))]
    assert_rows_equal(
        find_repeats(create_docs_df(spark, rows)),
        [(1, 1, len(passage), *position) for position in positions],
    )


def test_handles_empty_table(spark):
    assert remove_repeats(create_docs_df(spark, [])).isEmpty()


def test_repeated_bytes_matches_brute_force_on_sample(spark, sample):
    expected = remove_repeats_brute_force(
        read_stored_rows(sample, "documents", "doc_id", "text")
    )
    assert_rows_equal(repeated_bytes(spark, sample), expected)
