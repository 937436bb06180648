"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

from fieldtally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from fieldtally.llm.queries import near_duplicate_classes
from fieldtally.llm.star_components import star_components
from fieldtally.sources.workspace import loop_tables
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_docs_df,
    generate_text,
    read_stored_rows,
    words,
)
from tests.tables import make_dataframe


def label_connected_components(edges) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles if rows[row_index][0] is not None else ():
            inverted_index[shingle].append(row_index)
    overlap_counts = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    component_ids = label_connected_components(
        (rows[a][0], rows[b][0])
        for (a, b), count in overlap_counts.items()
        if 100 * count >= 75 * len(shingle_sets[a] | shingle_sets[b])
    )
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets, strict=True)
    ]


def replace_random_words(original: list[str], seed: int, n_edits: int) -> str:
    positions = Random(seed).sample(range(len(original)), n_edits)
    return " ".join(
        f"new{seed}" if pos in positions else word for pos, word in enumerate(original)
    )


def test_similarity_threshold_transitive_matches_and_edge_cases(spark):
    boundary_words = words(1, 12)
    chain_words = words(2, 200)
    rows = [
        (1, " ".join(boundary_words)),
        (2, " ".join(boundary_words[:10])),
        (3, " ".join(boundary_words[3:])),
        (4, "Only three\twords"),
        (-5, "only  THREE words\n"),
        (6, "only three"),
        (7, ""),
        (8, f"{LONG_TEXT} and a little more"),
        (9, generate_text(9102, 40)),
        *(
            (100 - step, " ".join(chain_words[10 * step : 100 + 10 * step]))
            for step in range(10)
        ),
        *EDGE_CASE_ROWS,
    ]
    expected = brute_force_near_duplicates(rows)
    assert [row[2] for row in expected[:10]] == [1, 1, 3, -5, -5, 6, 7, 8, 9, 91]
    assert_rows_equal(
        near_duplicate_groups(create_docs_df(spark, rows, "id", "digest", "kept")),
        expected,
    )


def test_dense_clusters_match_brute_force(spark):
    dense_base = words(1, 120)
    hub_base = words(2, 120)
    boilerplate = generate_text(3, 90)
    texts = [
        *(replace_random_words(dense_base, seed, 1 + seed % 5) for seed in range(80)),
        # These variants match their base text, which comes after them, but rarely each other.
        *(replace_random_words(hub_base, seed, 3) for seed in range(80)),
        " ".join(hub_base),
        *(
            f"{boilerplate} {generate_text(seed, 8 + seed % 60)}"
            for seed in range(100, 180)
        ),
        *[generate_text(4, 30)] * 100,
    ]
    rows = list(enumerate(texts))
    assert_rows_equal(
        near_duplicate_groups(create_docs_df(spark, rows), tile_weight=20_000),
        brute_force_near_duplicates(rows),
    )


def test_handles_skew_from_duplicates_and_null_ids_without_broadcast(
    spark, nothing_is_small
):
    text = generate_text(1, 50)
    rows = [
        (0, f"{text} more"),
        *((n, text) for n in range(1, 100)),
        *[(None, text)] * 50,
    ]
    rows += [(n, generate_text(n, 50)) for n in range(100, 150)]
    assert_rows_equal(
        near_duplicate_groups(create_docs_df(spark, rows)),
        brute_force_near_duplicates(rows),
    )


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 50)
    rows = [
        (2, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (3, None),
        (4, None),
        (None, text),
    ]
    deduplicated = drop_near_duplicates(create_docs_df(spark, rows, "kept"))
    assert_rows_equal(deduplicated, [(*row, "own") for row in rows[2:]])


def test_empty_table(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).isEmpty()


def test_star_components_on_path_and_star_graphs(spark):
    path = Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(400, 600)),
        (7, 7),
    ]
    with loop_tables(spark) as store:
        actual = star_components(make_dataframe(spark, "a long, b long", edges), store)
        assert_rows_equal(
            actual,
            [(a, b) for a, b in label_connected_components(edges).items() if a != b],
        )


def test_near_duplicate_classes_on_sample_data(spark, sample):
    expected = brute_force_near_duplicates(
        read_stored_rows(sample, "documents", "doc_id", "text")
    )
    assert_rows_equal(near_duplicate_classes(spark, sample), expected)
