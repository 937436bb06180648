"""Test listed URL rules against hand-written cases and mined rules against brute-force search."""

from collections import Counter
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from fieldtally.llm.queries import LISTED_URL_RULES, url_verdicts
from fieldtally.llm.url_filter import SEED_WORDS, classify_urls, mine_rules, url_tokens
from tests.compare import assert_rows_equal, max_partition_fraction
from tests.tables import make_dataframe

LABELLED_URL_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic URLs where one site and one pair of otherwise benign tokens are blocked."""
    rng = Random(0)
    rows = [(None, True), ("http://unlabelled.test/", None)]
    for index in range(400):
        site = rng.choice(["news", "shop", "free", "lottery"])
        path_segment = rng.choice(["prizes", "about", "help"])
        is_blocked = (
            site == "lottery"
            or (site, path_segment) == ("free", "prizes")
            or index % 50 == 0
        )
        rows.append((f"https://{site}.test/{path_segment}/{index}", is_blocked))
    return make_dataframe(spark, LABELLED_URL_SCHEMA, rows + rows[:60])


@pytest.fixture(scope="module")
def mined(labelled):
    return mine_rules(labelled)


def mine_rules_brute_force(labelled, longest: int) -> list[tuple]:
    support, coverage = Counter(), Counter()
    baskets_df = (
        labelled.dropna().distinct().select(url_tokens(F.col("url")), "blocked")
    )
    for tokens, is_blocked in baskets_df.collect():
        for size in range(1, longest + 1):
            coverage.update(combinations(tokens, size))
            support.update(combinations(tokens, size) if is_blocked else ())
    candidates = [
        itemset
        for itemset, count in support.items()
        if count >= 3 and count / coverage[itemset] >= 0.9
    ]
    minimal_itemsets = sorted(
        itemset
        for itemset in candidates
        if not any({*other} < {*itemset} for other in candidates)
    )
    return [
        (list(itemset), support[itemset], support[itemset] / coverage[itemset])
        for itemset in minimal_itemsets
    ]


def test_mined_rules_match_brute_force(labelled, mined):
    expected = mine_rules_brute_force(labelled, longest=10)
    assert [rule[0] for rule in expected] == [
        ["host:free", "path:prizes"],
        ["host:lottery"],
    ]
    assert_rows_equal(mined.select("tokens", "support", "confidence"), expected)


@pytest.mark.parametrize("longest", [2, 3])
def test_mines_all_rules_from_long_urls(spark, longest):
    rng, rows = Random(1), []
    for _ in range(150):
        path_segments = rng.sample(ascii_lowercase, 16)
        is_blocked = {*"am"} <= {*path_segments} or {*"cpz"} <= {*path_segments}
        rows.append((f"http://site.test/{'/'.join(path_segments)}", is_blocked))
    labelled = make_dataframe(spark, LABELLED_URL_SCHEMA, rows)
    expected = mine_rules_brute_force(labelled, longest)
    assert max(len(rule[0]) for rule in expected) == longest
    rules_df = mine_rules(labelled, max_rule_tokens=longest)
    assert_rows_equal(rules_df.select("tokens", "support", "confidence"), expected)


def test_urls_with_identical_tokens_are_spread_across_partitions(
    spark, mined, nothing_is_small
):
    pages_df = spark.range(4000).select(
        F.concat(F.lit("http://lottery.test/"), "id").alias("url")
    )
    blocked_df = classify_urls(pages_df, [], mined).where(F.col("verdict") == "block")
    assert blocked_df.count() == 4000
    assert max_partition_fraction(blocked_df) < 0.8


def test_applies_longest_listed_rule_and_falls_back_to_mined_rules(spark, mined):
    long_path = "/" + "word/" * 50_000
    expected = [
        ("http://a.NET/x?q#f", "a.net", "/x", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?to=/x", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "x://lottery.example.net/en/",
            "lottery.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
        ("://É.org/fr/\n://b.net/", "É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
        *[
            (
                "http://free.example/new/Prizes",
                "free.example",
                "/new/Prizes",
                None,
                "block",
            )
        ]
        * 2,
        ("http://prizes.example/free", "prizes.example", "/free", None, "allow"),
        (
            f"http://lottery.example{long_path}",
            "lottery.example",
            long_path,
            None,
            "block",
        ),
        *((url, "", "", None, "allow") for url in (None, "", "lottery.net/")),
    ]
    column_names = [
        "host",
        "path",
        "rule",
        "mined_rule",
        "verdict",
        "basket",
        "basket_digest",
    ]
    conflicting_columns = dict.fromkeys(column_names, F.lit(0))
    pages_df = make_dataframe(
        spark, "url string", [row[:1] for row in expected]
    ).withColumns(conflicting_columns)
    classified_df = classify_urls(pages_df, LISTED_URL_RULES, mined)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_mining_stays_tractable_with_many_shared_tokens(spark):
    path = "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    rows = [
        *((f"http://a.test/{path}/{n}", True) for n in range(5)),
        ("http://a.test/", False),
    ]
    rules = mine_rules(make_dataframe(spark, LABELLED_URL_SCHEMA, rows)).collect()
    assert [len(rule.tokens) for rule in rules] == [1] * 64


def test_handles_empty_tables(spark):
    empty_rules_df = mine_rules(make_dataframe(spark, LABELLED_URL_SCHEMA, []))
    pages_df = make_dataframe(spark, "url string", [("http://a.net/",)])
    assert classify_urls(pages_df, [], empty_rules_df).first().verdict == "allow"
    assert classify_urls(pages_df.limit(0), LISTED_URL_RULES, empty_rules_df).isEmpty()


def test_mined_rules_block_only_seeded_sites_on_sample(spark, data_dir):
    unlisted_df = url_verdicts(spark, str(data_dir / "sf0.1")).where(
        F.col("rule").isNull()
    )
    has_seed_word = F.col("host").rlike(rf"\b({'|'.join(SEED_WORDS)})\b")
    assert_rows_equal(
        unlisted_df.select(has_seed_word, "verdict").distinct(),
        [(True, "block"), (False, "allow")],
    )
