"""Validate contact rows before they are stored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.measures import is_true
from fieldtally.functions.times import before
from fieldtally.operators.skew import broadcast_if_small

STATUS_OK = "ok"

# Earlier dates are default values, such as the Unix epoch, rather than real contact dates.
EARLIEST_CONTACT_DAY = date(2000, 1, 1)


def with_contact_status(
    contacts: DataFrame, contact_types: DataFrame, results: DataFrame
) -> DataFrame:
    """Add a ``status`` column with each contact's first failed validation check, or ``ok``."""

    def flag_known_codes(
        rows: DataFrame, codes: DataFrame, code_col: str, flag_col: str
    ) -> DataFrame:
        lookup = broadcast_if_small(codes.select(code_col, F.lit(True).alias(flag_col)))
        return rows.join(lookup, code_col, "left")

    is_invalid_time = before("contacted_at", EARLIEST_CONTACT_DAY) | (
        F.col("contacted_at") > F.col("loaded_at")
    )
    status = (
        F.when(F.isnull("person_id"), "no_person")
        .when(~is_true(F.col("state").rlike(r"\A[A-Z]{2}\z")), "bad_state")
        .when(F.isnull("contacted_at"), "no_time")
        .when(is_invalid_time, "bad_time")
        .when(F.isnull("known_type"), "unknown_type")
        .when(
            F.col("result_id").isNotNull() & F.isnull("known_result"), "unknown_result"
        )
        .otherwise(STATUS_OK)
    )
    flagged = flag_known_codes(contacts, contact_types, "contact_type_id", "known_type")
    flagged = flag_known_codes(flagged, results, "result_id", "known_result")
    return flagged.select(*contacts.columns, status.alias("status"))
