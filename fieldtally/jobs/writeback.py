"""Export the texting platform's conversations and pledges for writeback to the voter file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.operators.contacts import is_text, was_reached
from fieldtally.operators.responses import get_support_answers, shows_support
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.delimited import read_csv_strict, write_csv
from fieldtally.sources.paths import SharedPath
from fieldtally.sources.schemas import VOTER_KEY, as_schema, create_empty_df
from fieldtally.sources.workspace import materialize, new_work_folder

RECORD_SCHEMA = "person_id bigint, state string, day date, kind string"
CONTACT, PLEDGE = "contact", "pledge"


def platform_writeback(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    output: str | None = None,
) -> DataFrame:
    """Export records missing from the voter file and return all records exported to date.

    Each run with new records writes CSV files to ``uploads/run=<n>/for_state=<state>``. The files
    also serve as the export log: each is written atomically, and runs skip records already in them.
    The next run therefore completes an interrupted one, and the files must be retained after upload.
    """
    uploads_dir = (
        SharedPath(spark, output or new_work_folder(spark, "writeback")) / "uploads"
    )
    missing = find_missing_records(Campaign(spark, source, settings))
    pending = materialize(
        missing.join(_read_exported_records(uploads_dir), missing.columns, "left_anti")
    )
    if not pending.isEmpty():
        run_id = 1 + max(map(int, uploads_dir.partition_values("run")), default=0)
        by_state = pending.withColumn("for_state", _state_folder_name()).hint(
            "rebalance", "for_state"
        )
        write_csv(by_state, f"{uploads_dir}/run={run_id}", divided_by=["for_state"])
    return _read_exported_records(uploads_dir)


def find_missing_records(campaign: Campaign) -> DataFrame:
    """The distinct ``(person_id, state, day, kind)`` that only the platform knows of.

    Any dated answer, however old, calls for a text conversation on its day in the contact log. A
    pledge also calls for a supporter's answer on that day.
    """
    settings = campaign.settings
    result = F.col("result")

    def to_records(df: DataFrame, time_col: str, kind: Column) -> DataFrame:
        return df.select(
            *VOTER_KEY, F.to_date(time_col).alias("day"), kind.alias("kind")
        ).dropna()

    kinds = F.array(F.lit(CONTACT), F.when(result == settings.pledge_result, PLEDGE))
    answered = campaign.platform_touches.where(result.isNotNull())
    expected = to_records(answered, "touched_at", F.explode(kinds))

    contacts = campaign.with_names(campaign.known_contacts)
    conversations = contacts.where(is_text(settings) & was_reached(settings))
    answers = get_support_answers(campaign["voter_responses"], settings)
    supporter_answers = answers.where(shows_support(F.col("answer_id"), settings))
    logged = to_records(conversations, "contacted_at", F.lit(CONTACT)).union(
        to_records(supporter_answers, "responded_at", F.lit(PLEDGE))
    )
    return (
        expected.withColumn("logged", F.lit(False))
        .union(logged.withColumn("logged", F.lit(True)))
        .groupBy(*expected.columns)
        .agg(F.bool_or("logged").alias("logged"))
        .where(~F.col("logged"))
        .drop("logged")
    )


def _read_exported_records(uploads_dir: SharedPath) -> DataFrame:
    schema = as_schema(RECORD_SCHEMA)
    if not uploads_dir.exists():
        return create_empty_df(uploads_dir.spark, schema)
    return read_csv_strict(uploads_dir.spark, uploads_dir.uri, schema)


def _state_folder_name() -> Column:
    """Return a path-safe partition value: a standard state code as is, otherwise a slug and hash."""
    state = F.col("state")
    slug = F.substring(F.regexp_replace(state, "[^A-Za-z]", ""), 1, 20)
    sanitized = F.concat_ws("-", slug, F.substring(F.sha2(state, 256), 1, 12))
    return F.when(state.rlike(r"\A[A-Z]{2}\z"), state).otherwise(sanitized)
