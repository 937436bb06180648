"""CRM funnel flags and credit attribution per person and state.

The CRM keys people by ID alone, while each contact gets its state from its committee, so credit
can be reassigned between states:

* A supporter answer with the same timestamp as a text earns text credit in every state that called
  the person, or in the text's own state if none did.
* A supporter answer with the same timestamp as a call earns call credit in that call's state,
  provided the person was also texted, from any state, at a different timestamp.

States are fixed in the settings, so a set of states can be encoded as a bitmask in a few integers.
Both rules then reduce to two aggregations with no join, however many contacts a person has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.codes import LabelSetEncoder, map_codes
from fieldtally.functions.measures import any_true
from fieldtally.operators.contacts import channel_flags, is_touch
from fieldtally.operators.funnel import CHANNEL_FLAGS, FLAGS, with_overall_flags
from fieldtally.operators.responses import is_qualifying_response
from fieldtally.settings import Settings


def build_state_sets(
    named_contacts: DataFrame, responses: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per person, with a bitmask of the states in which each flag is set.

    The bitmask columns are the six per-channel funnel flags, ``contacted`` (any date, any channel)
    and ``support_on_text`` (states whose text has the same timestamp as a supporter answer).
    """
    encoder = _state_set_encoder(settings)
    masks = {
        committee: encoder.of(label) for committee, label in settings.committees.items()
    }
    state_mask = map_codes(
        F.col("committee_id"), masks, encoder.of(settings.other_committee_label)
    )
    touch_flags = channel_flags(settings)
    contacts = named_contacts.select(
        "person_id",
        F.when(is_touch(settings), F.col("contacted_at")).alias("at"),
        state_mask.alias("contacted"),
        *(
            F.when(is_touch(settings) & condition, state_mask).alias(flag)
            for flag, condition in touch_flags.items()
        ),
    )
    supporter_answers = responses.where(is_qualifying_response(settings)).select(
        "person_id", F.col("responded_at").alias("at"), F.lit(True).alias("support")
    )
    union_aggs = [
        encoder.union(F.col(name)).alias(name) for name in ("contacted", *touch_flags)
    ]
    texted = F.col("texted")
    called = F.col("called")
    has_support = F.col("support")
    not_texted = texted == encoder.of()
    state_sets = (
        contacts.unionByName(supporter_answers, allowMissingColumns=True)
        .where(F.col("person_id").isNotNull())
        .groupBy("person_id", "at")
        .agg(*union_aggs, any_true("support").alias("support"))
        .groupBy("person_id")
        .agg(
            *union_aggs,
            F.count_if(texted != encoder.of()).alias("text_instants"),
            encoder.union(F.when(has_support, texted)).alias("support_on_text"),
            encoder.union(F.when(has_support, called)).alias("support_on_call"),
            encoder.union(F.when(has_support & not_texted, called)).alias(
                "support_on_call_alone"
            ),
        )
    )
    text_credit = F.when(_is_credit_reassigned(settings), called).otherwise(
        F.col("support_on_text")
    )
    return state_sets.withColumns(
        {"t_ids": text_credit, "c_ids": _call_credit(settings)}
    ).select("person_id", "contacted", "support_on_text", *CHANNEL_FLAGS)


def flags_by_state(
    state_sets: DataFrame, labels: Sequence[str], settings: Settings
) -> DataFrame:
    """Return a row of funnel flags per person and state in ``labels`` that ever contacted them."""
    flags = {
        flag: LabelSetEncoder.has(flag, F.col("state_place")) for flag in CHANNEL_FLAGS
    }
    person_states = _members(
        state_sets, "contacted", labels, "state", settings
    ).withColumns(flags)
    return with_overall_flags(person_states).select("person_id", "state", *FLAGS)


def count_text_credit_transfers(
    state_sets: DataFrame, targets: DataFrame, settings: Settings
) -> DataFrame:
    """Count people by the state whose text identified them and the state that gets the credit.

    ``reported`` counts only those included in the report: targets credited to an actual state.
    """
    mask_counts = (
        state_sets.where(F.col("support_on_text") != _state_set_encoder(settings).of())
        .join(targets.withColumn("targeted", F.lit(True)), "person_id", "left")
        .groupBy("support_on_text", "called", "t_ids")
        .agg(F.count("*").alias("people"), F.count("targeted").alias("targets"))
    )
    labels = settings.committee_labels
    by_source_state = _members(
        mask_counts, "support_on_text", labels, "from_state", settings
    )
    reported = F.when(
        F.col("to_state").isin(settings.states), F.col("targets")
    ).otherwise(0)
    return (
        _members(by_source_state, "t_ids", labels, "to_state", settings)
        .where(
            _is_credit_reassigned(settings) | (F.col("from_state") == F.col("to_state"))
        )
        .groupBy("from_state", "to_state")
        .agg(F.sum("people").alias("people"), F.sum(reported).alias("reported"))
    )


def _is_credit_reassigned(settings: Settings) -> Column:
    empty_set = _state_set_encoder(settings).of()
    earned_and_called = (F.col("support_on_text") != empty_set) & (
        F.col("called") != empty_set
    )
    return earned_and_called & F.lit(settings.calling_states_take_text_credit)


def _call_credit(settings: Settings) -> Column:
    """Return the set of states that earn call credit.

    When a text at a different timestamp is required, two distinct text timestamps qualify every
    call. With only one, a call qualifies unless it shares that timestamp.
    """
    if not settings.call_credit_needs_text:
        return F.col("support_on_call")
    return (
        F.when(F.col("text_instants") > 1, F.col("support_on_call"))
        .when(F.col("text_instants") == 1, F.col("support_on_call_alone"))
        .otherwise(_state_set_encoder(settings).of())
    )


def _state_set_encoder(settings: Settings) -> LabelSetEncoder:
    return LabelSetEncoder(settings.committee_labels)


def _members(
    df: DataFrame,
    mask_col: str,
    labels: Sequence[str],
    output_col: str,
    settings: Settings,
) -> DataFrame:
    """Explode the bitmask ``mask_col`` into one row for each of ``labels`` that it contains.

    Adds the label as ``output_col`` and its bit position as ``<output_col>_place``.
    """
    return (
        df.withColumn(output_col, F.explode(F.lit(list(labels)).cast("array<string>")))
        .withColumn(
            f"{output_col}_place", _state_set_encoder(settings).place(F.col(output_col))
        )
        .where(LabelSetEncoder.has(mask_col, F.col(f"{output_col}_place")))
    )
