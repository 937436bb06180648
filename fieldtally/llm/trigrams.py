"""Build a trigram inverted index and translate regular expressions into Boolean queries on it.

Every text that matches a pattern satisfies the pattern's query, so the query can prefilter the
texts to search (Cox, "Regular Expression Matching with a Trigram Index", 2012). The index and
queries are lower-cased and ASCII-only, so they work for patterns with or without ``(?i)``.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subpattern is tracked as a set of exact strings as long as it matches at most this many.
_MAX_STRINGS = 8
_CHUNK_BYTES = 16_384


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset[Query | str]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams for t in self.terms)
        )

    def holds(self, text_trigrams: Column) -> Column:
        """Return whether a text's array of trigrams satisfies the query, as a Boolean column."""
        conditions = (
            (
                F.array_contains(text_trigrams, term)
                if isinstance(term, str)
                else term.holds(text_trigrams)
            )
            for term in self.terms
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, conditions, F.lit(self.needs_all))


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that every matching text satisfies, falling back to ``MATCH_ALL``."""
    return _as_query(_analyze_sequence(regex_parser.parse(pattern)))


def build_postings(
    texts: DataFrame, trigram_filter: Collection[str] | None = None
) -> DataFrame:
    """Build distinct ``(trigram, key)`` postings from ``(key, text)`` rows.

    If ``trigram_filter`` is given, only those trigrams are indexed. An unfiltered index can be
    stored and queried later with new patterns.
    """
    data = F.col("data")
    chunks = (
        texts.select(
            "key", F.explode(F.array(F.lower("text").cast("binary"))).alias("data")
        )
        .where(F.length(data) >= 3)
        .withColumn(
            "at",
            F.explode(F.sequence(F.lit(1), F.length(data) - 2, F.lit(_CHUNK_BYTES))),
        )
        .select("key", F.substring(data, F.col("at"), _CHUNK_BYTES + 2).alias("data"))
    )
    trigrams = chunks.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length(data) - 2))
    ).select(F.substring(data, F.col("at"), 3).cast("string").alias("trigram"), "key")
    trigram = F.col("trigram")
    should_index = (
        trigram.rlike(r"\A\p{ASCII}{3}\z")
        if trigram_filter is None
        else trigram.isin(sorted(trigram_filter))
    )
    return trigrams.where(should_index).distinct()


def candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return ``(key, names)`` for each key that satisfies a query, with the matching query names.

    No query may be ``MATCH_ALL``, since it also matches texts that have no postings.
    """
    query_trigrams = set().union(*(query.trigrams for query in queries.values()))
    text_trigrams = F.col("present")
    names = F.array(
        *(F.when(query.holds(text_trigrams), name) for name, query in queries.items())
    )
    return (
        index.where(F.col("trigram").isin(sorted(query_trigrams)))
        .groupBy("key")
        .agg(F.collect_set("trigram").alias("present"))
        .select("key", F.array_compact(names.cast("array<string>")).alias("names"))
        .where(F.size("names") > 0)
    )


def _analyze_sequence(items: Iterable) -> set[str] | Query:
    """Return the exact strings a regex sequence can match if there are few, otherwise a query."""
    required, strings = [], {""}
    for item in items:
        item_result = _analyze_item(*item)
        if isinstance(item_result, Query):
            required += [_as_query(strings), item_result]
            strings = {""}
        elif len(strings) * len(item_result) > _MAX_STRINGS:
            required.append(_as_query(strings))
            strings = item_result
        else:
            strings = {prefix + suffix for prefix in strings for suffix in item_result}
    if not required:
        return strings
    return Query(True, frozenset([*required, _as_query(strings)]) - {MATCH_ALL})


def _analyze_item(opcode, argument) -> set[str] | Query:
    if opcode is syntax.LITERAL and argument < 128:
        return {chr(argument).lower()}
    if opcode in (syntax.AT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.ASSERT:
        return _as_query(_analyze_sequence(argument[1]))
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.IN:
        return _analyze_alternatives([_analyze_item(*member) for member in argument])
    if opcode is syntax.BRANCH:
        return _analyze_alternatives(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, items = argument
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternatives([{""}, _analyze_sequence(items)])
        return _as_query(_analyze_sequence(list(items) * min(min_repeats, 3)))
    return MATCH_ALL


def _analyze_alternatives(alternatives: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def _as_query(found: set[str] | Query) -> Query:
    if isinstance(found, Query):
        return found
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in found
    )


def _any_of(queries: Iterable[Query]) -> Query:
    queries = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in queries else Query(False, queries)
