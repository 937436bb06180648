"""Test benchmark contamination detection against a brute-force n-gram search."""

import re

import numpy as np
import pytest

from fieldtally.llm import decontamination
from fieldtally.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from fieldtally.llm.queries import benchmark_contamination
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    digest,
    create_docs_df,
    generate_text,
    read_stored_rows,
    words,
)
from tests.tables import make_dataframe

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = words(1, 25)
BENCHMARK = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:])),
    *[(3, "Two, Words")] * 2,
    (3, "Écu"),
    (None, "nameless item"),
    (4, None),
    (5, " ?! "),
]
ROWS = [
    (
        1,
        f"{generate_text(2, 20)} {', '.join(QUESTION).upper()}. {generate_text(3, 20)}",
    ),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:19])),
    (4, "two-words two_words écu Écu twowords"),
    (5, "a nameless item"),
    (6, f"{LONG_TEXT} two words"),
    *EDGE_CASE_ROWS,
]


def brute_force_contamination(rows, benchmark):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = {}
    for item_id, text in benchmark:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if matched_ids := ngram_index.get(
                    tuple(tokens[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield doc_id, len(tokens), len(hit_positions), sorted(item_ids - {None}), bool(
            hit_positions
        )


def run_contamination_check(spark, rows, benchmark, **options):
    docs = create_docs_df(
        spark, rows, "n_words", "n_hit", "item_ids", "contaminated", "item_id"
    )
    result = find_contamination(
        docs, make_dataframe(spark, BENCHMARK_SCHEMA, benchmark), **options
    )
    return result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@pytest.mark.parametrize(
    "options", [{}, {"max_benchmark_bytes": 150}], ids=["whole", "in parts"]
)
def test_contamination_matches_brute_force(spark, options):
    expected = list(brute_force_contamination(ROWS, BENCHMARK))
    known_hits = [(25, [2, 10]), (0, []), (10, [2]), (5, [3]), (2, [])]
    assert [row[2:4] for row in expected[:5]] == known_hits
    assert_rows_equal(
        run_contamination_check(spark, ROWS, BENCHMARK, **options), expected
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_hash = decontamination.hash_runs
    monkeypatch.setattr(
        decontamination, "hash_runs", lambda *args: original_hash(*args) & np.uint64(3)
    )
    assert_rows_equal(
        run_contamination_check(spark, ROWS[:5], BENCHMARK),
        brute_force_contamination(ROWS[:5], BENCHMARK),
    )


@pytest.mark.parametrize(("rows", "benchmark"), [([], BENCHMARK), (ROWS[:3], [])])
def test_empty_tables(spark, rows, benchmark):
    assert_rows_equal(
        run_contamination_check(spark, rows, benchmark),
        brute_force_contamination(rows, benchmark),
    )


def test_removes_contaminated_documents_or_spans(spark):
    rows = [(1, "é: two words! Écu."), (2, "clean"), (3, None)]
    docs = create_docs_df(spark, rows, "contaminated", "row")
    benchmark = make_dataframe(spark, BENCHMARK_SCHEMA, BENCHMARK)
    clean_rows = [(2, "clean", "own", "own"), (3, None, "own", "own")]
    assert_rows_equal(drop_contaminated(docs, benchmark), clean_rows)
    assert_rows_equal(
        remove_contaminated_spans(docs, benchmark),
        [(1, "é: ! .", "own", "own"), *clean_rows],
    )


def test_benchmark_contamination_on_sample_data(spark, sample):
    rows = read_stored_rows(sample, "documents", "doc_id", "text")
    expected = [
        (*row[:3], len(row[3]), digest(",".join(sorted(map(str, row[3])))), row[4])
        for row in brute_force_contamination(
            rows, read_stored_rows(sample, "benchmark", "item_id", "text")
        )
    ]
    assert_rows_equal(benchmark_contamination(spark, sample), expected)
