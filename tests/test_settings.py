"""Tests for validating settings on construction and loading them from TOML."""

from datetime import date, datetime
from pathlib import Path

import pytest

from fieldtally.settings import PARTNER_DOORS_2020, Settings, StoredAs

EXAMPLE_SETTINGS_PATH = Path(__file__).parent.parent / "examples" / "partner_doors.toml"


def load_settings_from_text(tmp_path, text: str) -> Settings:
    (tmp_path / "settings.toml").write_text(text)
    return Settings.from_toml(tmp_path / "settings.toml")


def test_example_file_matches_partner_doors_preset():
    assert (
        Settings.from_toml(EXAMPLE_SETTINGS_PATH).at(PARTNER_DOORS_2020.run_at)
        == PARTNER_DOORS_2020
    )


def test_warehouse_example_maps_only_listed_tables():
    settings = Settings.from_toml(EXAMPLE_SETTINGS_PATH.with_name("own_warehouse.toml"))
    assert settings.stored_as("audience").columns["person_id"] == "file_id"
    assert settings.stored_as("results") == StoredAs()


def test_parses_state_committees_and_disabled_carve_out(tmp_path):
    settings = load_settings_from_text(
        tmp_path, 'carve_out = false\n[state_committees]\n7 = "GA"\n8 = "GA"'
    )
    assert settings.carve_out is None
    assert settings.state_committees == {7: "GA", 8: "GA"}
    assert settings.committee_labels == ["DIST", "GA", "OTHER"]


def test_rejects_unknown_setting(tmp_path):
    with pytest.raises(ValueError, match="unknown settings: cutof"):
        load_settings_from_text(tmp_path, "cutof = 2020-09-11")


@pytest.mark.parametrize(
    "values",
    [
        {"run_at": datetime(2020, 10, 31)},
        {"cutoff": date(2020, 11, 4)},
        {"planning_day": "2020-10-20"},
        {"count_by_bare_id": "false"},
        {"call_channel": "SMS Text"},
        {"inputs": {"voters": StoredAs()}},
        {"inputs": {"audience": StoredAs(columns={"voter_id": "id"})}},
    ],
)
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings(**values)
