"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_ID_TYPE = LongType()
_STRING_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()

# States reuse person IDs, so voters need a composite key. CRM people are keyed by ``person_id``.
VOTER_KEY = ["person_id", "state"]


class InputError(Exception):
    """Raised when an input table is missing or does not match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "voter_contacts": _build_schema(
        contact_id=_ID_TYPE,
        person_id=_ID_TYPE,
        state=_STRING_TYPE,
        contacted_at=_TIMESTAMP_TYPE,
        contact_type_id=_ID_TYPE,
        result_id=_ID_TYPE,
        loaded_at=_TIMESTAMP_TYPE,
    ),
    "voter_responses": _build_schema(
        person_id=_ID_TYPE,
        state=_STRING_TYPE,
        responded_at=_TIMESTAMP_TYPE,
        question_id=_ID_TYPE,
        answer_id=_ID_TYPE,
    ),
    "audience": _build_schema(
        person_id=_ID_TYPE,
        state=_STRING_TYPE,
        segment=_STRING_TYPE,
        district=IntegerType(),
        external_id=_STRING_TYPE,
    ),
    "messages": _build_schema(
        message_id=_STRING_TYPE,
        sent_at=_TIMESTAMP_TYPE,
        import_source=_STRING_TYPE,
        first_name=_STRING_TYPE,
    ),
    "message_attributes": _build_schema(
        message_id=_STRING_TYPE, name=_STRING_TYPE, value=_STRING_TYPE
    ),
    "message_surveys": _build_schema(
        contact_id=_STRING_TYPE,
        first_name=_STRING_TYPE,
        question=_STRING_TYPE,
        response=_STRING_TYPE,
        updated_at=_TIMESTAMP_TYPE,
    ),
    "crm_contacts": _build_schema(
        contact_id=_ID_TYPE,
        person_id=_ID_TYPE,
        committee_id=_ID_TYPE,
        contacted_at=_TIMESTAMP_TYPE,
        contact_type_id=_ID_TYPE,
        result_id=_ID_TYPE,
        loaded_at=_TIMESTAMP_TYPE,
    ),
    "crm_responses": _build_schema(
        person_id=_ID_TYPE,
        responded_at=_TIMESTAMP_TYPE,
        question_id=_ID_TYPE,
        answer_id=_ID_TYPE,
    ),
    "target_exports": _build_schema(
        person_id=_ID_TYPE, subgroup=_STRING_TYPE, export_date=DateType()
    ),
    "channel_trial": _build_schema(
        person_id=_ID_TYPE,
        state=_STRING_TYPE,
        assigned_on=DateType(),
        arm=_STRING_TYPE,
        answer_id=_ID_TYPE,
    ),
    "results": _build_schema(result_id=_ID_TYPE, result=_STRING_TYPE),
    "contact_types": _build_schema(contact_type_id=_ID_TYPE, channel=_STRING_TYPE),
}

CODE_TABLES = ("contact_types", "results")
PLATFORM_TABLES = ("messages", "message_attributes", "message_surveys")
VOTER_TABLES = (
    "voter_contacts",
    "voter_responses",
    "audience",
    *PLATFORM_TABLES,
    *CODE_TABLES,
)
CRM_TABLES = ("crm_contacts", "crm_responses", "target_exports", *CODE_TABLES)


def conform_to_schema(
    df: DataFrame, name: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema declared for ``name``.

    ``column_mapping`` maps declared column names to source names where they differ. Extra columns
    are dropped. IDs may be integers of any width or numeric strings. Where the schema requires it,
    dates are cast to midnight, timestamps are truncated to dates, and zoned timestamps become
    wall-clock time in the session time zone. Any other mismatch raises ``InputError``, because
    Spark would read a missing column as nulls.
    """
    expected_schema = SCHEMAS[name]
    if df.schema == expected_schema and not column_mapping:
        return df
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    columns, errors = [], []
    for field in expected_schema:
        source_name = (column_mapping or {}).get(field.name, field.name)
        source_type = source_types.get(source_name.lower())
        if source_type is None:
            errors.append(f"column {source_name} is missing")
        elif not _is_compatible_type(source_type, field.dataType):
            errors.append(
                f"column {source_name} is {source_type.simpleString()}, not {field.dataType.simpleString()}"
            )
        else:
            column = F.col(f"`{source_name}`")
            if isinstance(source_type, StringType) and isinstance(
                field.dataType, IntegralType
            ):
                column = _parse_integer_strict(
                    column, f"input table {name}: column {source_name}"
                )
            columns.append(column.cast(field.dataType).alias(field.name))
    if errors:
        raise InputError(f"input table {name}: {'; '.join(errors)}")
    return df.select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string such as ``"id bigint, name string"``, or return a ``StructType`` as is."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def extend_schema(name: str, extra_columns: str) -> StructType:
    """Return an input table's schema with extra columns appended."""
    return StructType([*SCHEMAS[name], *as_schema(extra_columns)])


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    datetime_types = (TimestampType, TimestampNTZType, DateType)
    if isinstance(expected, IntegralType):
        is_integral_decimal = isinstance(actual, DecimalType) and actual.scale == 0
        return is_integral_decimal or isinstance(
            actual, (NullType, IntegralType, StringType)
        )
    return isinstance(
        actual,
        (
            NullType,
            datetime_types if isinstance(expected, datetime_types) else StringType,
        ),
    )


def _parse_integer_strict(text: Column, context: str) -> Column:
    """Parse a string column as bigint. Blanks become null; other non-integers fail the job."""
    error = F.raise_error(
        F.concat(F.lit(f"{context} holds something other than an id: "), text)
    )
    return F.when(F.trim(text) != "", F.coalesce(text.try_cast("bigint"), error))
