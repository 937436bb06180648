"""Tests that validate the models against brute-force references or held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldtally import Campaign
from fieldtally.campaign_sql import (
    ATTEMPTS,
    LATEST_SUPPORT_ANSWERS,
    NAMED_VOTER_CONTACTS,
    SUPPORT_ANSWERS,
    SUPPORTER_ANSWERS,
)
from fieldtally.functions.times import before
from fieldtally.models import raking
from fieldtally.models.call_reach import call_reach_model
from fieldtally.models.engagement import COUNTS, engagement_clusters
from fieldtally.models.logistic import LogisticModel, traits
from fieldtally.models.paths import channel_removal_effects
from fieldtally.models.supporter_score import supporter_score_model
from fieldtally.models.uplift import channel_uplift_model
from fieldtally.settings import AUTUMN_2020
from fieldtally.sources.schemas import SCHEMAS
from tests.compare import assert_matches_sql, assert_rows_equal, to_tuples, run_sql
from tests.tables import (
    CANVASSED,
    NOT_HOME,
    OPTED_OUT,
    PHONE,
    SMS,
    STRONG,
    SUPPORT_QUESTION,
    append_parquet_file,
    at,
    make_dataframe,
    tangled_tables,
    write_tables,
)


@pytest.fixture(params=["sample", "tangled"])
def source(request):
    return request.getfixturevalue(request.param)


def compute_roc_auc(labels, scores) -> float:
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(list(scores)).rank()[labels]
    n_pos = labels.sum()
    return (ranks.sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (len(labels) - n_pos))


def load_input_tables(spark, source) -> dict:
    campaign = Campaign(spark, source, AUTUMN_2020)
    return {name: campaign[name] for name in SCHEMAS}


def test_logistic_model_recovers_per_group_rates(spark):
    rates = {"a": 0.1, "b": 0.5, None: 0.8}
    rows = [
        (group, i < 1000 * rate) for group, rate in rates.items() for i in range(1000)
    ]
    features = traits({"kind": F.col("kind")})
    model = LogisticModel.fit(
        make_dataframe(spark, "kind string, hit boolean", rows), features, F.col("hit")
    )
    groups = make_dataframe(
        spark, "kind string", [(group,) for group in (*rates, "unseen")]
    )
    probabilities = dict(to_tuples(groups.select("kind", model.chance(features))))
    assert 0.1 < probabilities.pop("unseen") < 0.8
    assert probabilities == pytest.approx(rates, abs=0.02)


def test_every_held_out_call_is_scored(spark, source):
    scored = call_reach_model(spark, source).where(F.col("score").between(0, 1))
    held_out_calls_sql = f"""
        SELECT person_id, state, touched_at AS contacted_at, reached FROM ({ATTEMPTS})
        WHERE channel = 'Phone' AND touched_at >= DATE '2020-10-20'
    """
    assert_matches_sql(scored.drop("score"), source, held_out_calls_sql)


def test_call_scores_generalize_to_held_out_calls(spark, sample):
    calls = call_reach_model(spark, sample).toArrow().to_pandas()
    assert compute_roc_auc(calls.reached, calls.score) > 0.65
    assert calls.score.mean() == pytest.approx(calls.reached.mean(), abs=0.03)


def test_call_score_has_no_leakage_from_own_or_later_outcomes(
    spark, tangled, as_if_large
):
    tables = load_input_tables(spark, tangled)
    outcome = F.when(before("contacted_at", date(2020, 11, 3)), F.col("result_id"))
    modified = tables["voter_contacts"].withColumn(
        "result_id", outcome.otherwise(CANVASSED)
    )

    def score_calls(source):
        calls = call_reach_model(spark, source).where(
            before("contacted_at", date(2020, 11, 4))
        )
        return calls.drop("reached")

    assert_rows_equal(
        score_calls(tables | {"voter_contacts": modified}),
        to_tuples(score_calls(tables)),
    )


def test_every_audience_member_is_labelled_and_scored(spark, source):
    scored = supporter_score_model(spark, source).where(F.col("score").between(0, 1))
    latest_label = (
        "first(answer_id IN (1519015, 1519016) ORDER BY responded_at DESC, answer_id)"
    )
    labels_sql = f"""
        SELECT person_id, state,
            {latest_label} FILTER (responded_at < DATE '2020-10-20') AS known_label,
            {latest_label} FILTER (responded_at >= DATE '2020-10-20') AS later_label
        FROM audience LEFT JOIN ({SUPPORT_ANSWERS}) USING (person_id, state)
        WHERE person_id IS NOT NULL AND state IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(scored.drop("score"), source, labels_sql)


def test_supporter_scores_generalize_to_held_out_respondents(spark, sample):
    voters = supporter_score_model(spark, sample).toArrow().to_pandas()
    held_out = voters[voters.known_label.isna() & voters.later_label.notna()]
    assert compute_roc_auc(held_out.later_label, held_out.score) > 0.7


def test_supporter_scores_use_only_data_before_planning_day(spark, tangled):
    tables = load_input_tables(spark, tangled)
    cutoff = AUTUMN_2020.planning_day
    pre_cutoff_tables = {
        "voter_contacts": tables["voter_contacts"].where(
            before("contacted_at", cutoff)
        ),
        "voter_responses": tables["voter_responses"].where(
            before("responded_at", cutoff)
        ),
    }
    assert_rows_equal(
        supporter_score_model(spark, tables | pre_cutoff_tables).drop("later_label"),
        to_tuples(supporter_score_model(spark, tables).drop("later_label")),
    )


def test_uplift_recovers_simulated_treatment_effects(spark, tmp_path):
    true_rates = {
        "Campus": {None: 0.05, SMS: 0.45, PHONE: 0.15},
        "Retired": {None: 0.10, SMS: 0.15, PHONE: 0.60},
    }
    rng = random.Random(0)
    tables = defaultdict(list)
    ts = at("10-25 18:00")
    for person in range(12_000):
        segment = rng.choice(list(true_rates))
        channel = rng.choice([None, SMS, PHONE])
        tables["audience"].append((person, "AZ", segment, 1, None))
        if channel:
            tables["voter_contacts"].append(
                (person, person, "AZ", ts, channel, NOT_HOME, ts)
            )
        if rng.random() < true_rates[segment][channel]:
            tables["voter_responses"].append(
                (person, "AZ", ts, SUPPORT_QUESTION, STRONG)
            )

    scored = channel_uplift_model(spark, write_tables(tmp_path, **tables)).collect()
    identified = {row[0] for row in tables["voter_responses"]}
    assert sorted(row.person_id for row in scored) == sorted(
        set(range(12_000)) - identified
    )
    contacted = {row[1] for row in tables["voter_contacts"]}
    for row in (row for row in scored if row.person_id not in contacted):
        rates = true_rates[tables["audience"][row.person_id][2]]
        assert row.text_uplift == pytest.approx(rates[SMS] - rates[None], abs=0.04)
        assert row.call_uplift == pytest.approx(rates[PHONE] - rates[None], abs=0.04)
        assert row.best_channel == (
            "Phone" if rates[PHONE] > rates[SMS] else "SMS Text"
        )


def test_texts_sent_after_answers_have_no_uplift(spark, tmp_path):
    tables = defaultdict(list)
    answered_at = at("10-20 18:00")
    sent_at = at("10-28 18:00")
    for person in range(3000):
        tables["audience"].append((person, "AZ", "New", 1, None))
        if person % 3 == 0:
            tables["voter_responses"].append(
                (person, "AZ", answered_at, SUPPORT_QUESTION, STRONG)
            )
        if person % 3 == 0 or person % 10 == 0:
            tables["voter_contacts"].append(
                (person, person, "AZ", sent_at, SMS, NOT_HOME, sent_at)
            )
    for row in channel_uplift_model(spark, write_tables(tmp_path, **tables)).collect():
        assert (
            row.text_uplift <= 0 and row.call_uplift == 0 and row.best_channel is None
        )


def test_uplift_uses_only_data_before_as_of_date(spark, tmp_path):
    source = write_tables(tmp_path, **tangled_tables(seed=1))
    as_of, cutoff = date(2020, 10, 13), at("10-13")
    baseline = to_tuples(channel_uplift_model(spark, source, as_of=as_of))
    voters = [row[:2] for row in baseline]
    append_parquet_file(
        source,
        "voter_contacts",
        [(1, *v, cutoff, SMS, OPTED_OUT, cutoff) for v in voters],
    )
    append_parquet_file(
        source,
        "voter_responses",
        [(*v, cutoff, SUPPORT_QUESTION, STRONG) for v in voters],
    )
    assert_rows_equal(channel_uplift_model(spark, source, as_of=as_of), baseline)


def test_every_unidentified_voter_gets_an_uplift_score(spark, tangled):
    uplifts = channel_uplift_model(spark, tangled).drop("best_channel")
    scored = uplifts.where(F.abs("text_uplift") < 1).dropna()
    unidentified_sql = f"""
        SELECT person_id, state FROM audience WHERE person_id NOTNULL AND state NOTNULL
        EXCEPT
        SELECT person_id, state FROM ({SUPPORTER_ANSWERS}) WHERE responded_at < DATE '2020-11-04'
    """
    assert (
        assert_matches_sql(
            scored.select("person_id", "state"), tangled, unidentified_sql
        )
        > 0
    )


def test_uplift_probabilities_predict_identification_by_later_calls(spark, sample):
    scored = (
        channel_uplift_model(spark, sample, as_of=date(2020, 10, 13))
        .toArrow()
        .to_pandas()
    )
    called_later_sql = f"""
        SELECT person_id, state, count(responded_at) > 0 AS identified
        FROM ({ATTEMPTS}) LEFT JOIN ({SUPPORTER_ANSWERS}) USING (person_id, state)
        WHERE channel = 'Phone' AND touched_at >= DATE '2020-10-13' GROUP BY ALL
    """
    voters = scored.merge(run_sql(sample, called_later_sql).to_pandas())
    assert compute_roc_auc(voters.identified, voters.chance_if_called) > 0.62


def test_engagement_clusters_are_compact_and_non_empty(spark, source):
    clustered = engagement_clusters(spark, source)
    counts_sql = f"""
        SELECT person_id, state, count(*) FILTER (channel = 'SMS Text') AS texts,
            count(*) FILTER (channel = 'Phone') AS calls, count(*) FILTER (reached) AS reached
        FROM ({ATTEMPTS}) GROUP BY ALL
    """
    assert_matches_sql(clustered.drop("cluster"), source, counts_sql)
    voters = clustered.toArrow().to_pandas()
    assert sorted(voters.cluster.unique()) == [0, 1, 2, 3, 4]
    assert (voters.groupby(COUNTS).cluster.nunique() == 1).all()
    points = np.log1p(voters[COUNTS])
    inertia = (
        ((points - points.groupby(voters.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia < 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()


def test_placeholder_voter_does_not_form_a_singleton_cluster(spark, sample):
    sizes = engagement_clusters(spark, sample).groupBy("cluster").count()
    assert min(size for _, size in to_tuples(sizes)) > 1


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    contacts = [(n, n, "AZ", at("10-01"), SMS, NOT_HOME, at("10-01")) for n in range(3)]
    clustered = engagement_clusters(
        spark, write_tables(tmp_path, voter_contacts=contacts)
    )
    assert [row.cluster for row in clustered.collect()] == [0, 0, 0]


def test_raking_matches_per_respondent_reweighting(spark, source):
    members = run_sql(
        source,
        f"""
        SELECT DISTINCT person_id, state, segment, answer_id IN (1519015, 1519016) AS supports
        FROM audience LEFT JOIN ({LATEST_SUPPORT_ANSWERS}) USING (person_id, state)
        WHERE person_id IS NOT NULL AND state IS NOT NULL AND segment IS NOT NULL
        """,
    ).to_pandas()
    respondents = members.dropna().assign(weight=1.0)
    for margin in ["state", "segment"] * 20:
        target_totals = respondents[margin].map(members[margin].value_counts())
        respondents["weight"] *= target_totals / respondents.groupby(
            margin
        ).weight.transform("sum")
    expected = [
        (
            *key,
            len(cell),
            sum(cell.supports),
            cell.weight.iloc[0],
            sum(cell.weight * cell.supports),
        )
        for key, cell in respondents.groupby(["state", "segment"])
    ]
    assert_rows_equal(raking.raked_support_estimate(spark, source), expected)


def test_raking_weights_are_independent_of_partitioning(spark, monkeypatch):
    cells = make_dataframe(
        spark,
        "a string, b string, members bigint, respondents bigint",
        [("x", "p", 50, 2), ("x", "q", 30, 9), ("y", "p", 40, 5), ("z", "q", 7, 0)],
    )
    single_partition_rows = to_tuples(raking.rake(cells, ["a", "b"], sweeps=3))
    monkeypatch.setattr(raking, "CELLS_PER_PARTITION", 0)
    assert_rows_equal(raking.rake(cells, ["a", "b"], sweeps=3), single_partition_rows)


def test_removal_effects_match_iterative_markov_chain_solution(
    spark, source, as_if_large
):
    paths_sql = f"""
        SELECT list(channel ORDER BY contacted_at, channel), first_at IS NOT NULL
        FROM (SELECT DISTINCT person_id, state, contacted_at, channel FROM ({NAMED_VOTER_CONTACTS}))
        LEFT JOIN (
            SELECT person_id, state, min(responded_at) AS first_at FROM ({SUPPORTER_ANSWERS})
            GROUP BY ALL
        ) USING (person_id, state)
        WHERE person_id NOTNULL AND state NOTNULL AND channel NOTNULL
            AND contacted_at BETWEEN DATE '2020-09-11' AND ifnull(first_at, contacted_at)
        GROUP BY person_id, state, first_at
    """
    transitions = defaultdict(Counter)
    for channels, success in to_tuples(run_sql(source, paths_sql)):
        for src, dst in pairwise(
            ["start", *channels, "success" if success else "failure"]
        ):
            transitions[src][dst] += 1

    def compute_success_prob(removed_channel=None):
        probs = Counter(success=1.0)
        for _ in range(5000):
            for src in transitions.keys() - {removed_channel}:
                outgoing = transitions[src]
                probs[src] = (
                    sum(n * probs[dst] for dst, n in outgoing.items())
                    / outgoing.total()
                )
        return probs["start"]

    baseline = compute_success_prob()
    removal_probs = {c: compute_success_prob(c) for c in transitions.keys() - {"start"}}
    assert_rows_equal(
        channel_removal_effects(spark, source),
        [
            (c, transitions[c].total(), baseline, p, 1 - p / baseline)
            for c, p in removal_probs.items()
        ],
    )


def test_removal_effect_is_null_without_supporters(spark, tmp_path):
    contacts = [(1, 1, "AZ", at("10-01"), SMS, NOT_HOME, at("10-01"))]
    effects = channel_removal_effects(
        spark, write_tables(tmp_path, voter_contacts=contacts)
    )
    assert_rows_equal(effects, [("SMS Text", 1, 0.0, 0.0, None)])


@pytest.mark.parametrize(
    "model",
    [
        call_reach_model,
        supporter_score_model,
        channel_uplift_model,
        engagement_clusters,
        raking.raked_support_estimate,
        channel_removal_effects,
    ],
)
def test_empty_inputs_return_no_rows(spark, empty, model):
    assert to_tuples(model(spark, empty)) == []
