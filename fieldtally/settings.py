"""Configuration for an outreach drive."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import UTC, date, datetime
from pathlib import Path

from fieldtally.sources.schemas import SCHEMAS

# The CRM committee that runs outreach in each state.
STATE_COMMITTEES = {
    56350: "IA",
    56351: "NV",
    56352: "NH",
    56354: "PA",
    57273: "NC",
    60315: "VA",
    62658: "FL",
    62659: "MI",
    62660: "WI",
    64624: "AZ",
    76878: "ME",
}

# Labels for CRM committees that are not associated with a state.
STATELESS_COMMITTEES = {85292: "DIST"}


@dataclass(frozen=True)
class CarveOut:
    """A rule that restricts outreach for one state and segment to the listed districts."""

    state: str
    segment: str
    districts: tuple[int, ...]


@dataclass(frozen=True)
class StoredAs:
    """Overrides for an input table's location, name and column names.

    ``location`` is a directory or ``catalog:<database>``. ``columns`` maps canonical column names
    to source column names.
    """

    location: str | None = None
    table: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Settings:
    """Dates, lookup values and counting rules for a drive.

    String settings must match the data exactly, except ``import_folder``, which is
    case-insensitive.
    """

    # Activity on or after the cutoff is counted. ``run_at`` is the as-of time; None means now.
    cutoff: date = date(2020, 9, 11)
    final_day: date = date(2020, 11, 3)
    run_at: datetime | None = None

    # Forecasts and models train on data available around this day and are evaluated on the rest.
    planning_day: date = date(2020, 10, 20)

    # Names in the ``contact_types`` and ``results`` lookup tables.
    text_channel: str = "SMS Text"
    call_channel: str = "Phone"
    reached_result: str = "Canvassed"
    opt_out_result: str = "Opted Out"

    # The support question id and the answer ids that identify a supporter.
    support_question: int = 369282
    support_answers: tuple[int, ...] = (1519015, 1519016)

    # Texting platform: the in-scope import folder, id attributes and pledge definition.
    import_folder: str = "Outreach"
    external_id_attribute: str = "voterbase_id"
    contact_id_attribute: str = "contact_id"
    placeholder_ids: tuple[str, ...] = ("", "UNKNOWN")
    pledge_question: str = "Pledge to vote?"
    pledge_response: str = "Yes"
    pledge_result: str = "Pledge"

    # Audience targeting.
    carve_out: CarveOut | None = CarveOut("VA", "Registered Low Turnout", (2, 5, 7))
    target_subgroup: str = "Tier 5: GOTV"
    state_committees: Mapping[int, str] = field(default_factory=STATE_COMMITTEES.copy)
    stateless_committees: Mapping[int, str] = field(
        default_factory=STATELESS_COMMITTEES.copy
    )
    other_committee_label: str = "OTHER"

    # Report labels. The report timestamp observes DST; the target list's snapshot date does not.
    total_label: str = "All States"
    crm_segment: str = "EA"
    state_width: int = 100
    stamp_zone: str = "America/Los_Angeles"
    snapshot_zone: str = "-08:00"

    # Known quirks in the reports' counting rules. ``without_quirks`` disables all of them.
    call_credit_needs_text: bool = True
    calling_states_take_text_credit: bool = True
    old_pledges_earn_credit: bool = True
    count_by_bare_id: bool = True

    # Overrides for input tables with non-default locations or names.
    inputs: Mapping[str, StoredAs] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            expected_type = type(setting.default)
            if (
                expected_type in (date, str, int, bool)
                and type(value) is not expected_type
            ):
                raise ValueError(
                    f"{setting.name} must be of type {expected_type.__name__}, not {value!r}"
                )
        if self.run_at is not None and getattr(self.run_at, "tzinfo", None) is None:
            raise ValueError("run_at needs a time zone, as in 2020-10-31T07:30:00Z")
        if self.final_day < self.cutoff:
            raise ValueError(
                f"final_day {self.final_day} is before the cutoff {self.cutoff}"
            )
        if self.text_channel == self.call_channel:
            raise ValueError("text_channel and call_channel must differ")
        for name, mapping in self.inputs.items():
            if name not in SCHEMAS:
                raise ValueError(f"inputs: there is no input table {name}")
            if unknown_cols := sorted(
                mapping.columns.keys() - set(SCHEMAS[name].names)
            ):
                raise ValueError(
                    f"inputs: {name} has no column {', '.join(unknown_cols)}"
                )

    @property
    def states(self) -> list[str]:
        """The states that have a committee."""
        return sorted(set(self.state_committees.values()))

    @property
    def committees(self) -> dict[int, str]:
        """Labels by committee id, including committees without a state."""
        return {**self.state_committees, **self.stateless_committees}

    @property
    def committee_labels(self) -> list[str]:
        """All state and non-state labels that can be assigned to a CRM contact."""
        return sorted({*self.committees.values(), self.other_committee_label})

    def stored_as(self, table: str) -> StoredAs:
        """Return the location and name overrides for an input table."""
        return self.inputs.get(table, StoredAs())

    def at(self, run_at: datetime | None = None) -> Settings:
        """Return a copy with ``run_at`` pinned, falling back to the existing value, then to now."""
        return replace(self, run_at=run_at or self.run_at or datetime.now(UTC))

    def without_quirks(self) -> Settings:
        """Return a copy with the attribution and counting quirks disabled."""
        return replace(
            self,
            call_credit_needs_text=False,
            calling_states_take_text_credit=False,
            old_pledges_earn_credit=False,
            count_by_bare_id=False,
        )

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file whose keys are field names.

        Set ``carve_out = false`` to disable the carve-out.
        """
        return cls.from_toml_text(Path(path).read_text(encoding="utf-8"))

    @classmethod
    def from_toml_text(cls, text: str) -> Settings:
        """Parse settings from a TOML string."""
        values = tomllib.loads(text)
        unknown_keys = sorted(values.keys() - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        return cls(
            **{name: _parse_toml_setting(name, value) for name, value in values.items()}
        )


def _parse_toml_setting(name: str, value):
    if name == "carve_out":
        return (
            CarveOut(**{**value, "districts": tuple(value["districts"])})
            if value
            else None
        )
    if name == "inputs":
        return {table: StoredAs(**mapping) for table, mapping in value.items()}
    if isinstance(value, dict):
        return {int(committee_id): label for committee_id, label in value.items()}
    return tuple(value) if isinstance(value, list) else value


# The autumn 2020 drive as of the start of its final weekend. Queries default to these settings for
# reproducible results; jobs and the CLI default to the current time.
AUTUMN_2020 = Settings(run_at=datetime(2020, 10, 31, 7, 30, tzinfo=UTC))

# The partners' autumn 2020 door-knocking drive, which asked whether voters had a plan to vote.
PARTNER_DOORS_2020 = replace(
    AUTUMN_2020,
    cutoff=date(2020, 10, 5),
    call_channel="Walk",
    support_question=402110,
    support_answers=(1700310, 1700311),
    pledge_question="Do you have a plan for voting?",
    import_folder="Partners",
    carve_out=CarveOut("PA", "Newly Registered", (1, 2, 3)),
)
