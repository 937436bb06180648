"""Tests for connected components and fuzzy name matching, using brute force as a reference."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from fieldtally.operators import spelling
from fieldtally.operators.components import connected_components
from fieldtally.operators.spelling import find_closest_spellings
from fieldtally.plans.identity import near_name_matches
from fieldtally.plans.texting_sql import CONTACT_IDS
from tests.compare import assert_rows_equal, to_tuples, run_sql
from tests.tables import make_dataframe


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def find_nearest_brute_force(queries, references, max_distance):
    for group, name in queries:
        candidates = [
            (
                edit_distance(name.strip(" ").lower(), ref_name.strip(" ").lower()),
                ref_name,
            )
            for ref_group, ref_name in references
            if ref_group == group
        ]
        distance, nearest = min(candidates, default=(max_distance + 1, None))
        if distance <= max_distance:
            yield group, name, nearest, distance


def test_connected_components_of_chains_stars_cycles_and_isolated_nodes(spark):
    chain = range(-20_000, 100)
    star = range(100, 140)
    cycle = range(140, 150)
    isolated = range(150, 151)
    edges = [
        *((node, node + 1) for node in chain[:-1]),
        *((node, star[-1]) for node in star),
        *((node, cycle[(i + 1) % len(cycle)]) for i, node in enumerate(cycle)),
        (isolated[0], isolated[0]),
    ]
    labels = connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges * 2)
    )
    members = {}
    for node, component in to_tuples(labels):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == list(
        map(list, (chain, star, cycle, isolated))
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
@pytest.mark.parametrize("longest_short_name", [3, spelling.LONGEST_SHORT_NAME])
def test_closest_spellings_match_brute_force(
    spark, monkeypatch, max_distance, longest_short_name
):
    monkeypatch.setattr(spelling, "LONGEST_SHORT_NAME", longest_short_name)
    rng = random.Random(max_distance)

    def generate_names():
        spellings = (rng.choices("abÉé😀 ", k=rng.randrange(8)) for _ in range(1500))
        return sorted({(rng.randrange(300), "".join(chars)) for chars in spellings})

    queries = generate_names()
    references = generate_names()
    schema = "grp bigint, name string"
    actual = find_closest_spellings(
        make_dataframe(spark, schema, queries),
        make_dataframe(spark, schema, references),
        "grp",
        max_distance,
    )
    assert_rows_equal(
        actual, find_nearest_brute_force(queries, references, max_distance)
    )


def test_common_prefix_does_not_cause_all_pairs_comparison(spark):
    """An all-pairs comparison with 20,000 names on each side would take about 15 minutes."""
    names = spark.range(20_000).select(
        F.lit(1),
        F.concat(F.lit("mari"), F.left(F.md5(F.hex("id")), F.lit(10))).alias("name"),
    )
    misspelled = names.withColumn("name", F.concat("name", F.lit("z")))
    matches = find_closest_spellings(misspelled, names, "grp", 2)
    assert matches.where("wanted = known || 'z' AND distance = 1").count() == 20_000


@pytest.mark.parametrize("tables", ["sample", "tangled", "empty"])
def test_near_name_matches(spark, request, tables):
    source = request.getfixturevalue(tables)

    def get_recipients(relation):
        pairs = to_tuples(
            run_sql(source, f"SELECT contact_id, first_name FROM {relation}")
        )
        return {pair for pair in pairs if None not in pair}

    messaged = get_recipients(f"messages JOIN ({CONTACT_IDS}) USING (message_id)")
    unmatched = get_recipients("message_surveys") - messaged
    assert_rows_equal(
        near_name_matches(spark, source),
        find_nearest_brute_force(unmatched, messaged, 2),
    )
