"""Detect and redact credentials using only built-in Spark functions.

Each rule's pattern is compiled to a trigram query and runs only on documents whose postings match
that query, so adding a rule is cheap regardless of corpus size. A pattern with no required trigram,
such as a run of hexadecimal digits, runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm import trigrams
from fieldtally.llm.columns import text_or_empty, utf8_bytes
from fieldtally.llm.spans import split_around_spans, let, merge_spans, prefix_sums, span
from fieldtally.operators.skew import broadcast_if_small
from fieldtally.sources.workspace import materialize

REDACTED = "[SECRET]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of a regex.

    Matches whose ``group`` has fewer than ``min_length`` characters are then dropped. The pattern
    must behave the same in Java and Python and must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus the standard formats of PEM keys, JWTs, bearer tokens and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20})PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END \1PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: bearer [\w.~+/=-]{16,}"),
    SecretRule("url_password", r"(?<=://)[^\s:/@]+:[^\s/@]+(?=@)"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of ``(start, rule, end, kind, bytes)`` sorted by start, then rule.

    ``start`` and the exclusive ``end`` are code point offsets of the whole match, ``bytes`` is the
    same span in UTF-8, and ``rule`` is the rule's index in ``rules``. Spans of different kinds may
    overlap. Null or empty text has no secrets. Ids are only used to distribute the work and may be
    null or duplicated.
    """
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("give one or more rules, each of a different kind")
    indexed = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    query_trigrams = set().union(*(query.trigrams for query in indexed.values()))

    key = F.xxhash64(id_col, text_col)
    text = text_or_empty(text_col)
    index = trigrams.build_postings(
        docs.select(key.alias("key"), text.alias("text")), query_trigrams
    )
    candidates = materialize(trigrams.candidates(index, indexed))
    lookup = broadcast_if_small(
        candidates.select(F.struct("key", "names").alias("secrets"))
    )

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        if rule.kind not in indexed:
            return _matches(text, rule_index, rule)
        return F.when(
            F.array_contains("secrets.names", rule.kind),
            _matches(text, rule_index, rule),
        )

    matches = F.array_compact(
        F.array(*(apply_rule(*entry) for entry in enumerate(rules)))
    )
    return (
        docs.drop("secrets")
        .join(lookup, key == F.col("secrets.key"), "left")
        .withColumn("secrets", F.explode(F.array(F.sort_array(F.flatten(matches)))))
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    marker: str = REDACTED,
) -> DataFrame:
    """Return all rows with each merged secret span replaced by ``marker``. Null text stays null."""
    packed = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
    )
    segments = split_around_spans(
        utf8_bytes("text"), merge_spans(F.col("secrets.bytes"))
    ).cast("array<string>")
    redacted = F.when(F.size("secrets") > 0, F.array_join(segments, marker)).otherwise(
        F.col("text")
    )
    redacted_row = F.col("row").withField(text_col, redacted).alias("row")
    return find_secrets(packed, rules, "id").select(redacted_row).select("row.*")


def _matches(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Return the secrets found by a rule, or null if its pattern does not match.

    Spark returns matches without offsets, so offsets are computed as prefix sums of the lengths of
    the matches and the gaps between them.
    """
    pattern = F.lit(rule.pattern)

    def get_spans(matches: Column, gaps: Column, length_fn) -> Column:
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        ends = prefix_sums(F.slice(lengths, 1, F.size(matches)).cast("array<long>"))
        return F.zip_with(
            ends, matches, lambda end, match: span(end - length_fn(match), end)
        )

    def build_secret(char_span: Column, byte_span: Column) -> Column:
        return F.struct(
            char_span["start"].alias("start"),
            F.lit(rule_index).alias("rule"),
            char_span["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
            byte_span.alias("bytes"),
        )

    def locate_matches(matches: Column) -> Column:
        secrets = let(
            F.split(text, rule.pattern),
            lambda gaps: F.zip_with(
                get_spans(matches, gaps, F.length),
                get_spans(matches, gaps, F.octet_length),
                build_secret,
            ),
        )
        if rule.min_length:
            values = F.regexp_extract_all(text, pattern, rule.group)
            secrets = F.array_compact(
                F.zip_with(
                    secrets,
                    values,
                    lambda s, v: F.when(F.length(v) >= rule.min_length, s),
                )
            )
        return F.when(F.size(matches) > 0, secrets)

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)
