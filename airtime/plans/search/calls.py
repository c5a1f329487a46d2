"""Cast the call provider's feed, in which every field is a string, to typed columns."""

from pyspark.sql import DataFrame, SparkSession

from airtime.operators.cleaning import (
    ColumnRoles,
    conform_to_schema,
    normalize_types,
    prepare_output,
)
from airtime.sources.schema_files import load_bundled_schema, read_schema_file
from airtime.sources.tables import RawTables

LEAD_COLUMNS = (
    "call_id",
    "start_time_utc",
    "total_calls",
    "lead_value",
    "answered",
    "note",
)
LEAD_ROLES = ColumnRoles(
    dates=("start_time_utc",),
    integers=("total_calls",),
    floats=("lead_value",),
    booleans=("answered",),
)


def call_schema_conform(
    spark: SparkSession, source: str, *, schema_file: str | None = None
) -> DataFrame:
    """Conform call records to the declared schema, with sentinels for invalid or missing values."""
    schema = (
        read_schema_file(spark, schema_file)
        if schema_file
        else load_bundled_schema("calls")
    )
    return conform_to_schema(RawTables(spark, source)["phone_calls"], schema)


def call_times_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Parse the call records' time columns, identified by name, as UTC timestamps."""
    return normalize_types(RawTables(spark, source)["phone_calls"])


def call_leads_extract(
    spark: SparkSession, source: str, *, roles: ColumnRoles = LEAD_ROLES
) -> DataFrame:
    """Extract distinct leads from the call feed, keeping only the columns used in sales reports."""
    return prepare_output(
        RawTables(spark, source)["phone_calls"], LEAD_COLUMNS, roles
    ).distinct()
