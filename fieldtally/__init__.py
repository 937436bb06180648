"""Outreach funnel reporting and analysis on PySpark."""

from fieldtally.campaign import Campaign
from fieldtally.session import build_session
from fieldtally.settings import CarveOut, Settings
from fieldtally.sources.schemas import InputError

__all__ = ["Campaign", "CarveOut", "InputError", "Settings", "build_session"]
