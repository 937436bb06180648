"""Uplift model comparing the effect of texts and calls on supporter identification.

The model trains on a lookback window of the last few weeks. Voters who were unidentified at the
start of the window are assigned to a treatment arm (text, call or none) by their *first* attempt in
it, and each arm's probability of a supporter answer is fitted on pre-treatment features. Using only
the first attempt avoids bias from the follow-ups that promising voters receive.

An attempt cannot have caused an earlier answer, so voters identified before their first attempt are
excluded. Uncontacted voters get reference times sampled from the distribution of first attempts and
are filtered in the same way, so all arms have the same time to respond.

Staff chose whom to contact, so the estimates are observational and adjusted only for the features
used here. Use ``holdout_assignment`` to draw a control group and validate them.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.functions.measures import is_true
from fieldtally.functions.times import (
    before,
    hour_start,
    is_on_or_after,
    timestamp_ntz_literal,
)
from fieldtally.models.logistic import LogisticModel, log2_bucket, traits
from fieldtally.models.voters import build_voter_profiles
from fieldtally.operators.contacts import attempts, is_call, is_text, opted_out
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY
from fieldtally.sources.workspace import materialize

# Maps each treatment arm to its predicted probability column.
CHANCES = {
    "none": "chance_untouched",
    "text": "chance_if_texted",
    "call": "chance_if_called",
}

_STARTING_TIMES = 100


def channel_uplift_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    as_of: date | None = None,
    window: timedelta = timedelta(days=21),
) -> DataFrame:
    """Estimate text and call uplift for each audience voter without a supporter answer.

    Uses only events before ``as_of``, by default everything through the final day. Predictions are
    the probability of a supporter answer between an attempt and the end of a ``window`` comparable
    to the most recent one. Uplift is a channel's probability minus the no-contact baseline, and
    ``best_channel`` is null unless an uplift is positive. ``opted_out`` flags voters who must not
    be contacted regardless of uplift.
    """
    as_of = as_of or settings.final_day + timedelta(days=1)
    window_start = as_of - window
    voters = materialize(
        _build_voter_histories(Campaign(spark, source, settings), window_start, as_of)
    )

    identified = F.col("identified_at").isNotNull()
    first_text = F.col("first_text_at")
    first_call = F.col("first_call_at")
    first_attempt = F.least(first_text, first_call)
    arm = (
        F.when(first_attempt == first_text, "text")
        .when(first_attempt == first_call, "call")
        .otherwise("none")
    )
    attempt_times = voters.where(
        ~is_true(before("identified_at", window_start))
    ).select(first_attempt)
    reference_time = F.coalesce(
        first_attempt, _sample_reference_time(attempt_times, window_start)
    )
    training_set = voters.where(~is_true(F.col("identified_at") < reference_time))
    model = LogisticModel.fit(training_set, _build_features(arm, "then"), identified)

    scored = voters.where(~identified).withColumns(
        {
            column: model.chance(_build_features(F.lit(name), "now"))
            for name, column in CHANCES.items()
        }
    )
    p_text, p_call, p_baseline = (
        F.col(CHANCES[name]) for name in ("text", "call", "none")
    )
    best_channel = F.when(
        p_call > F.greatest(p_text, p_baseline), settings.call_channel
    ).when(p_text > p_baseline, settings.text_channel)
    return scored.select(
        *VOTER_KEY,
        *CHANCES.values(),
        (p_text - p_baseline).alias("text_uplift"),
        (p_call - p_baseline).alias("call_uplift"),
        best_channel.alias("best_channel"),
        is_true("opted_out").alias("opted_out"),
    )


def _sample_reference_time(times: DataFrame, default: date) -> Column:
    """Sample a reference time from ``times`` for each voter by hashing the voter key.

    Collects one row per hour to the driver.
    """
    hourly = (
        times.toDF("at")
        .dropna()
        .groupBy(hour_start("at"))
        .agg(F.min("at"), F.count("*"))
    )
    histogram = sorted(hourly.collect()) or [(None, default, 1)]
    cumulative_counts = np.cumsum([count for _, _, count in histogram])
    quantile_levels = (np.arange(_STARTING_TIMES) + 0.5) / _STARTING_TIMES
    bin_indices = np.searchsorted(
        cumulative_counts / cumulative_counts[-1], quantile_levels
    )
    candidates = F.array(
        *(timestamp_ntz_literal(histogram[index][1]) for index in bin_indices)
    )
    return candidates[F.pmod(F.hash(*VOTER_KEY), F.lit(_STARTING_TIMES))]


def _build_features(arm: Column, suffix: str) -> Column:
    """Build the features shared by all arms, plus interaction terms for the text and call arms.

    Interactions not seen in training have zero effect.
    """
    shared = {
        "segment": F.col("segment"),
        "state": F.col("state"),
        **{
            metric: log2_bucket(f"{metric}_{suffix}")
            for metric in ("texts", "calls", "reached")
        },
    }
    interactions = {
        f"arm/{name}": F.struct(arm, value) for name, value in shared.items()
    }
    return F.when(arm == "none", traits(shared)).otherwise(
        traits({"arm": arm, **shared, **interactions})
    )


def _build_voter_histories(
    campaign: Campaign, window_start: date, as_of: date
) -> DataFrame:
    settings = campaign.settings
    pre_window = before("touched_at", window_start)
    filters = {
        "texts": is_text(settings),
        "calls": is_call(settings),
        "reached": F.col("reached"),
    }
    attempt_stats = (
        attempts(campaign.named_touches.where(before("touched_at", as_of)), settings)
        .groupBy(*VOTER_KEY)
        .agg(
            *(
                F.count_if(pre_window & cond).alias(f"{name}_then")
                for name, cond in filters.items()
            ),
            *(F.count_if(cond).alias(f"{name}_now") for name, cond in filters.items()),
            F.min(F.when(~pre_window & is_text(settings), F.col("touched_at"))).alias(
                "first_text_at"
            ),
            F.min(F.when(~pre_window & is_call(settings), F.col("touched_at"))).alias(
                "first_call_at"
            ),
        )
    )
    identified = (
        campaign.supporter_answers.where(before("responded_at", as_of))
        .groupBy(*VOTER_KEY)
        .agg(F.min("responded_at").alias("identified_at"))
    )
    opt_outs = (
        campaign.with_result(campaign.known_contacts)
        .where(opted_out(settings) & ~is_true(is_on_or_after("contacted_at", as_of)))
        .select(*VOTER_KEY, F.lit(True).alias("opted_out"))
        .distinct()
    )
    return (
        build_voter_profiles(campaign["audience"])
        .join(attempt_stats, VOTER_KEY, "left")
        .join(identified, VOTER_KEY, "left")
        .join(opt_outs, VOTER_KEY, "left")
    )
