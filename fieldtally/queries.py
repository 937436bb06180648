"""Registry of read-only queries, keyed by name, for the CLI and notebooks."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fieldtally.models import (
    call_reach,
    engagement,
    paths,
    raking,
    supporter_score,
    uplift,
)
from fieldtally.plans import (
    attribution,
    audience,
    contacts,
    crm_report,
    effort,
    estimates,
    follow_up,
    identity,
    quality,
    responses,
    targets,
    texting,
    trends,
    trial,
    voter_report,
)

_MODULES = (
    voter_report,
    crm_report,
    audience,
    targets,
    contacts,
    responses,
    texting,
    identity,
    trends,
    effort,
    follow_up,
    attribution,
    trial,
    quality,
    estimates,
    paths,
    raking,
    call_reach,
    supporter_score,
    engagement,
    uplift,
)

# Register every function in these modules whose signature starts with ``spark, source, settings``.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:3]
    == ["spark", "source", "settings"]
}


def get_query_summary(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
