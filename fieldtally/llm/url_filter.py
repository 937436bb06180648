"""Filter URLs using allowlist/blocklist rules and association rules mined from labelled URLs.

FP-growth finds frequent itemsets of tokens in blocked URLs. Itemsets that rarely occur in allowed
URLs become rules, unless a subset is already a rule. For matching, each rule's rarest token is used
as the join key, so a URL is compared only with rules it could match.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.columns import unique_column_name, text_or_empty
from fieldtally.operators.skew import (
    broadcast_if_small,
    lookup_join,
    get_shuffle_partitions,
)
from fieldtally.sources.workspace import cached, materialize

ALLOW, BLOCK = "allow", "block"
# Hostname keywords that indicate gambling, adult, pill, advertising and spam sites.
SEED_WORDS = ("casino", "poker", "bets", "adult", "porn", "xxx", "pills", "ads", "spam")

# Longer transactions are split, since FP-growth may emit every subset of a transaction.
_TRANSACTION_TOKENS = 9


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for a host and its subdomains, for paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host with ASCII letters lower-cased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(text_or_empty(url), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path between the host and the next ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(text_or_empty(url), r"://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Return distinct host, path and query tokens, prefixed by component, e.g. ``host:shop``."""
    query = F.regexp_extract(text_or_empty(url), r"://[^?#]*\??([^#]*)", 1)

    def tokenize(component: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    token_arrays = (
        tokenize("host", url_host(url)),
        tokenize("path", url_path(url)),
        tokenize("query", query),
    )
    return F.sort_array(F.array_distinct(F.concat(*token_arrays)))


def weak_labels(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
    seed_words: Sequence[str] = SEED_WORDS,
    url_col: str = "url",
) -> DataFrame:
    """Generate weak ``(url, blocked)`` labels for an unlabelled crawl.

    A matching listed rule takes precedence; otherwise a URL is blocked if its host has a seed word.
    """
    url = F.col(url_col)
    seed_tokens = F.lit([f"host:{word}" for word in seed_words]).cast("array<string>")
    blocked = F.coalesce(
        _match_listed_rule(url, listed_rules)["verdict"] == BLOCK,
        F.arrays_overlap(url_tokens(url), seed_tokens),
    )
    return pages.select(url.alias("url"), blocked.alias("blocked"))


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 3,
    min_confidence: float = 0.9,
    max_rule_tokens: int = 3,
) -> DataFrame:
    """Mine blocking rules ``(tokens, key_token, support, confidence)`` from ``(url, blocked)``.

    A rule's ``support`` is the number of blocked URLs containing all its tokens. It must reach both
    ``min_count`` and a ``min_support`` fraction of all blocked URLs. Its ``confidence``, the
    fraction of matching labelled URLs that are blocked, must reach ``min_confidence``. Input rows
    are deduplicated, and rows with nulls are dropped.

    Every qualifying itemset of up to ``max_rule_tokens`` tokens is found regardless of URL length,
    and is returned unless a proper subset is also a rule.
    """
    urls = materialize(
        labelled_urls.select("url", F.col("blocked").cast("int"))
        .dropna()
        .distinct()
        # Fix the partition count: URL rows are small but fan out when joined to candidate rules.
        .repartition(get_shuffle_partitions(labelled_urls), "url")
        .select(
            F.xxhash64("url").alias("url"),
            "blocked",
            url_tokens(F.col("url")).alias("basket"),
        )
    )
    n_blocked = urls.where(F.col("blocked") == 1).count()
    min_support_count = max(min_count, math.ceil(min_support * n_blocked), 1)
    frequent_tokens = broadcast_if_small(
        materialize(_frequent_tokens(urls, min_support_count))
    )
    transactions = _build_transactions(
        urls, frequent_tokens, min_confidence, max_rule_tokens
    )
    strong_rules = materialize(
        _join_matching_rules(
            urls,
            _generate_candidate_rules(
                transactions, frequent_tokens, min_support_count, max_rule_tokens
            ),
        )
        .groupBy("tokens", "key_token")
        .agg(F.sum("blocked").alias("support"), F.avg("blocked").alias("confidence"))
        .where(
            (F.col("support") >= min_support_count)
            & (F.col("confidence") >= min_confidence)
        )
    )
    subset_matches = _join_matching_rules(
        strong_rules.select(F.col("tokens").alias("basket")), strong_rules
    )
    redundant_rules = subset_matches.where(F.size("basket") > F.size("tokens")).select(
        "basket"
    )
    return materialize(
        strong_rules.join(redundant_rules.toDF("tokens"), "tokens", "left_anti")
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: DataFrame,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` columns.

    ``rule`` names the longest matching listed rule (the first on ties), which sets the verdict. If
    none matches, a URL is blocked when a mined rule matches; ``mined_rule`` holds the tokens of the
    highest-confidence match. A null URL, or one without ``://``, has an empty host and path and is
    allowed.
    """
    url = F.col(url_col)
    join_key = unique_column_name(pages, "basket_digest")
    best_rule = F.max(F.struct("confidence", "support", "tokens"))["tokens"].alias(
        "mined_rule"
    )
    baskets = pages.select(url_tokens(url).alias("basket")).distinct()
    matches = materialize(
        _join_matching_rules(baskets, mined_rules)
        .groupBy(_basket_digest("basket").alias(join_key))
        .agg(best_rule)
    )
    keyed_pages = pages.drop("mined_rule").withColumn(
        join_key, _basket_digest(url_tokens(url))
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return (
        lookup_join(keyed_pages, matches, [join_key], "left", spread_by=[url_col])
        .drop(join_key)
        .withColumns(
            {
                "host": url_host(url),
                "path": url_path(url),
                "rule": _match_listed_rule(url, listed_rules),
            }
        )
        .withColumns(
            {
                "rule": F.col("rule.name"),
                "verdict": F.coalesce("rule.verdict", mined_verdict),
            }
        )
    )


def _match_listed_rule(url: Column, listed_rules: Sequence[ListedRule]) -> Column:
    dotted_host = F.concat(F.lit("."), url_host(url))
    path = url_path(url)
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _basket_digest(basket: Column | str) -> Column:
    return F.unhex(F.sha2(F.array_join(basket, " "), 256))


def _frequent_tokens(urls: DataFrame, min_support_count: int) -> DataFrame:
    """Return frequent tokens with their blocked (``support``) and total (``coverage``) URL counts."""
    return (
        urls.select("blocked", F.explode("basket").alias("token"))
        .groupBy("token")
        .agg(F.sum("blocked").alias("support"), F.count("*").alias("coverage"))
        .where(F.col("support") >= min_support_count)
    )


def _build_transactions(
    urls: DataFrame,
    frequent_tokens: DataFrame,
    min_confidence: float,
    max_rule_tokens: int,
) -> DataFrame:
    """Build size-limited transactions (``items``) from the frequent tokens of each blocked URL.

    Every rule that a URL supports is contained in at least one of its transactions. A token that is
    a rule by itself gets its own transaction, since all its supersets are redundant.
    """
    is_single_token_rule = F.col("support") / F.col("coverage") >= min_confidence
    token = F.col("token")
    baskets = (
        urls.where(F.col("blocked") == 1)
        .select("url", F.explode("basket").alias("token"))
        .join(frequent_tokens, "token")
        .groupBy("url", F.when(is_single_token_rule, token))
        .agg(F.sort_array(F.collect_set(token)).alias("basket"))
    )
    return _split_baskets(baskets, max_rule_tokens)


def _split_baskets(baskets: DataFrame, itemset_size: int) -> DataFrame:
    """Split each ``basket`` into short ``items`` arrays covering every itemset of ``itemset_size``.

    Each basket is divided into chunks, and every combination of ``itemset_size`` chunks becomes a
    row. Short baskets are therefore left intact.
    """
    chunk_size = max(_TRANSACTION_TOKENS // itemset_size, 1)
    extra_chunks = F.greatest(
        F.ceil(F.size("basket") / chunk_size).cast("int") - itemset_size, F.lit(0)
    )
    chunk_idx, chunks = F.lit(-1), []
    for i in range(itemset_size):
        col_name = f"run_{i}"
        baskets = baskets.withColumn(
            col_name, F.explode(F.sequence(chunk_idx + 1, extra_chunks + i))
        )
        chunk_idx = F.col(col_name)
        chunks.append(F.slice("basket", chunk_idx * chunk_size + 1, chunk_size))
    return baskets.select(F.concat(*chunks).alias("items"))


def _generate_candidate_rules(
    transactions: DataFrame,
    frequent_tokens: DataFrame,
    min_support_count: int,
    max_rule_tokens: int,
) -> DataFrame:
    """Return ``(tokens, key_token)`` for itemsets in at least ``min_support_count`` transactions.

    Transactions split from a long URL overlap, so some candidates may occur in too few URLs.
    """
    with cached(transactions) as itemsets:
        if n_transactions := itemsets.count():
            min_support = min((min_support_count - 0.5) / n_transactions, 1.0)
            itemsets = FPGrowth(minSupport=min_support).fit(itemsets).freqItemsets
        return materialize(
            itemsets.where(F.size("items") <= max_rule_tokens)
            .select(F.sort_array("items"), F.explode("items"))
            .toDF("tokens", "token")
            .join(frequent_tokens, "token")
            .groupBy("tokens")
            .agg(F.min(F.struct("coverage", "token"))["token"].alias("key_token"))
        )


def _join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``baskets`` to every rule whose tokens are a subset of its ``basket``."""
    return (
        baskets.withColumn("key_token", F.explode("basket"))
        .join(broadcast_if_small(rules), "key_token")
        .where(F.forall("tokens", lambda token: F.array_contains("basket", token)))
    )
