"""A campaign's input tables and settings, and the derived tables shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.times import to_local_date, to_local_time
from fieldtally.operators import (
    audience,
    contacts,
    crm_credit,
    funnel,
    responses,
    texting,
    voter_credit,
)
from fieldtally.session import map_concurrently
from fieldtally.settings import Settings, StoredAs
from fieldtally.sources.locations import Location, open_location
from fieldtally.sources.schemas import (
    CRM_TABLES,
    VOTER_KEY,
    VOTER_TABLES,
    InputError,
    conform_to_schema,
)

# A directory of Parquet tables, ``catalog:<database>``, or DataFrames keyed by table name. The
# settings can override the location of any table.
Source = str | Mapping[str, DataFrame]


class Campaign:
    """Applies the operators to the input tables. Each table is read and validated on first use."""

    def __init__(self, spark: SparkSession, source: Source, settings: Settings) -> None:
        self.spark = spark
        self.source = source
        self.settings = settings.at()
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return an input table conformed to its declared schema."""
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def require(self, *names: str) -> None:
        """Validate input tables concurrently and raise one ``InputError`` listing all failures."""

        def get_validation_error(name: str) -> str | None:
            try:
                self[name]
            except InputError as error:
                return str(error)
            return None

        unopened = sorted(set(names) - self._tables.keys())
        if errors := list(
            filter(None, map_concurrently(self.spark, get_validation_error, unopened))
        ):
            raise InputError("\n".join(errors))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a stream of its existing and newly arriving files."""
        table_mapping, location = self._whereabouts(name)
        if location is None:
            raise InputError(
                f"input table {name} must be stored to be read as a stream"
            )
        return location.stream_input(name, table_mapping, files_per_batch)

    def _open(self, name: str) -> DataFrame:
        table_mapping, location = self._whereabouts(name)
        if location is not None:
            return location.read_input(name, table_mapping)
        if name not in self.source:
            raise InputError(f"input table {name} was not given")
        return conform_to_schema(self.source[name], name, table_mapping.columns)

    def _whereabouts(self, name: str) -> tuple[StoredAs, Location | None]:
        table_mapping = self.settings.stored_as(name)
        source = table_mapping.location or self.source
        return table_mapping, (
            None if isinstance(source, Mapping) else open_location(self.spark, source)
        )

    @property
    def update_time(self) -> Column:
        """The run timestamp shown on reports, in ``stamp_zone``."""
        return to_local_time(self.settings.run_at, self.settings.stamp_zone)

    @property
    def snapshot_day(self) -> Column:
        """The date of the current target export."""
        return to_local_date(self.settings.run_at, self.settings.snapshot_zone)

    # Lookup joins for voter and CRM contacts

    def with_channel(self, contact_rows: DataFrame) -> DataFrame:
        return contacts.with_channel(contact_rows, self["contact_types"])

    def with_result(self, contact_rows: DataFrame) -> DataFrame:
        return contacts.with_result(contact_rows, self["results"])

    def with_names(self, contact_rows: DataFrame) -> DataFrame:
        return self.with_result(self.with_channel(contact_rows))

    def named_touches_of(self, contact_rows: DataFrame) -> DataFrame:
        """Filter contacts to texts and calls since the cutoff, adding channel and result names."""
        touches = contacts.touches(contact_rows, self["contact_types"], self.settings)
        return self.with_result(touches)

    # Voters

    @cached_property
    def eligible_rows(self) -> DataFrame:
        """Audience rows not excluded by the carve-out, including those with a null person id."""
        return self["audience"].where(audience.is_eligible(self.settings))

    def eligible_voters(self, *columns: str) -> DataFrame:
        """Return eligible voters, deduplicated on the voter key and the given audience columns."""
        return (
            contacts.filter_known_voters(self.eligible_rows)
            .select(*VOTER_KEY, *columns)
            .distinct()
        )

    @cached_property
    def crosswalk(self) -> DataFrame:
        """Distinct mappings from external id to voter key."""
        return audience.crosswalk(self["audience"])

    @cached_property
    def known_contacts(self) -> DataFrame:
        """Voter contacts with a complete voter key."""
        return contacts.filter_known_voters(self["voter_contacts"])

    @cached_property
    def touches(self) -> DataFrame:
        """Logged texts and calls to known voters since the cutoff, without result names."""
        return contacts.touches(
            self.known_contacts, self["contact_types"], self.settings
        )

    @cached_property
    def named_touches(self) -> DataFrame:
        """``touches`` with the ``result`` column added."""
        return self.with_result(self.touches)

    @cached_property
    def opt_outs(self) -> DataFrame:
        """Distinct voters who have ever opted out on any channel."""
        contact_results = self.with_result(self.known_contacts)
        return (
            contact_results.where(contacts.opted_out(self.settings))
            .select(*VOTER_KEY)
            .distinct()
        )

    @cached_property
    def supporter_answers(self) -> DataFrame:
        """Qualifying responses from known voters."""
        qualifying = self["voter_responses"].where(
            responses.is_qualifying_response(self.settings)
        )
        return contacts.filter_known_voters(qualifying)

    @cached_property
    def latest_views(self) -> DataFrame:
        """The latest support answer per respondent, with its timestamp and a ``supports`` flag."""
        answers = responses.support_answers(self["voter_responses"], self.settings)
        supports = responses.shows_support(F.col("answer_id"), self.settings)
        return responses.get_latest_answers(answers).withColumn("supports", supports)

    def platform_links(self, *group_columns: str) -> texting.RecipientLinks:
        """Map platform recipients to voters, grouped by the given message columns."""
        return texting.link_recipients(
            self["messages"],
            self["message_attributes"],
            self.crosswalk,
            self.settings,
            group_columns,
        )

    @cached_property
    def platform_touches(self) -> DataFrame:
        """Texts from the texting platform, using the column names of logged touches."""
        links = self.platform_links()
        touches = texting.platform_touches(
            links, self["message_surveys"], self.settings
        )
        return touches.withColumn("channel", F.lit(self.settings.text_channel))

    @cached_property
    def all_touches(self) -> DataFrame:
        """The union of logged texts and calls with platform texts, including duplicates."""
        platform_touches = self.platform_touches
        return self.named_touches.select(platform_touches.columns).union(
            platform_touches
        )

    @cached_property
    def voter_flags(self) -> DataFrame:
        """Per-channel funnel flags for every active voter, including those outside the audience."""
        self.require(*VOTER_TABLES)
        progress = voter_credit.progress(
            self.all_touches, self["voter_responses"], self.settings
        )
        return voter_credit.compute_progress_flags(progress, self.settings)

    def voter_funnel(self, voter_flags: DataFrame | None = None) -> DataFrame:
        """Compute the voter report's measures from the given flags, or from the inputs if None."""
        members = funnel.flag_members(
            self.eligible_rows.select(*VOTER_KEY, "segment"),
            self.voter_flags if voter_flags is None else voter_flags,
        )
        return funnel.voter_funnel(members, self.settings)

    # CRM people

    @cached_property
    def targets(self) -> DataFrame:
        """Distinct people on the current target list."""
        return audience.get_targets_for_day(
            self["target_exports"], self.snapshot_day, self.settings
        )

    @cached_property
    def crm_credit_sets(self) -> DataFrame:
        """State sets per CRM person, for attribution only: omits results and non-touch contacts."""
        touches = self.with_channel(self["crm_contacts"]).where(
            contacts.is_touch(self.settings)
        )
        touches_without_result = touches.withColumn("result", F.lit(None))
        return crm_credit.build_state_sets(
            touches_without_result, self["crm_responses"], self.settings
        )

    @cached_property
    def target_flags(self) -> DataFrame:
        """Funnel flags for each current target in each state that has ever contacted them."""
        self.require(*CRM_TABLES)
        state_sets = crm_credit.build_state_sets(
            self.with_names(self["crm_contacts"]), self["crm_responses"], self.settings
        )
        target_state_sets = state_sets.join(self.targets, "person_id", "left_semi")
        return crm_credit.flags_by_state(
            target_state_sets, self.settings.states, self.settings
        )
