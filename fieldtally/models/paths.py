"""Markov chain channel attribution over voters' contact paths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import safe_divide
from fieldtally.functions.times import is_on_or_after
from fieldtally.operators.ordering import (
    preceding_count,
    preceding_max,
    aggregate_timeline,
)
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY


def channel_removal_effects(
    spark: SparkSession, source: Source, settings: Settings = AUTUMN_2020
) -> DataFrame:
    """Compute how much removing each channel lowers the probability of identifying a supporter.

    A voter's path is their sequence of contacts across all channels. It ends in success at their
    first supporter answer, or in failure if they gave none. Spark counts the transitions, leaving
    the driver to invert a single matrix with one row per channel in the code table.
    """
    transitions = count_transitions(Campaign(spark, source, settings)).collect()
    return spark.createDataFrame(
        _compute_success_probabilities(transitions)
    ).withColumn("removal_effect", 1 - safe_divide("chance_without", "base_chance"))


def count_transitions(campaign: Campaign) -> DataFrame:
    """Return transition counts as ``(origin, channel, steps)``.

    A null origin is the start state, and a null channel is the success state. Transitions to
    failure are implicit: they are a channel's incoming count minus its outgoing count.
    """
    contacts = (
        campaign.with_channel(campaign.known_contacts)
        .where(
            is_on_or_after("contacted_at", campaign.settings.cutoff)
            & F.col("channel").isNotNull()
        )
        .select(
            *VOTER_KEY,
            F.col("contacted_at").alias("at"),
            F.lit(False).alias("success"),
            "channel",
        )
    )
    answers = campaign.supporter_answers.select(
        *VOTER_KEY, "responded_at", F.lit(True), F.lit(None)
    )
    transitions = aggregate_timeline(
        contacts.union(answers),
        VOTER_KEY,
        ["at", "success", "channel"],
        running={
            "previous": preceding_max(F.struct("at", "channel")),
            "earlier_successes": preceding_count(F.col("success")),
        },
    )
    return (
        transitions.where(F.col("earlier_successes") == 0)
        .groupBy(F.col("previous.channel").alias("origin"), "channel")
        .agg(F.count("*").alias("steps"))
        .dropna(how="all", subset=["origin", "channel"])
    )


def _compute_success_probabilities(steps: list[Row]) -> pa.Table:
    channels = sorted({row.channel for row in steps} - {None})
    n_channels = len(channels)
    # The extra last row is the start state, and the extra last column is the success state.
    state_index = {channel: index for index, channel in enumerate([*channels, None])}
    counts = np.zeros((n_channels + 1, n_channels + 1), dtype=np.int64)
    for row in steps:
        counts[state_index[row.origin], state_index[row.channel]] = row.steps
    touches = counts.sum(axis=0)[:n_channels]
    start_counts = counts[n_channels, :n_channels]

    # Solve touches * h = transitions @ h + successes for h, each channel's success probability.
    scaled_fundamental = np.linalg.inv(
        np.diag(touches) - counts[:n_channels, :n_channels]
    )
    start_probs = start_counts / max(start_counts.sum(), 1)
    success_probs = scaled_fundamental @ counts[:n_channels, n_channels]
    base_prob = start_probs @ success_probs
    # Removing a channel drops the paths that visit it and would have succeeded from there.
    hitting_probs = start_probs @ scaled_fundamental / np.diag(scaled_fundamental)
    return pa.table(
        {
            "channel": pa.array(channels, pa.string()),
            "touches": touches,
            "base_chance": np.full(n_channels, base_prob),
            "chance_without": np.maximum(base_prob - hitting_probs * success_probs, 0),
        }
    )
