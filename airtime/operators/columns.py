"""Helpers for renaming and flattening columns, unioning DataFrames and adding audit columns."""

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from airtime.functions.codes import length_in_seconds
from airtime.functions.nested import stringify_leaves
from airtime.functions.numbers import nan_to_null


@dataclass(frozen=True)
class RunMetadata:
    """The run ID and UTC timestamp shared by all rows written in one job run."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))


def add_audit_columns(
    df: DataFrame, prefix: str, run: RunMetadata | None = None
) -> DataFrame:
    """Add `<prefix>_last_audit_id` and `<prefix>_last_updated` from `run` (default: a new run)."""
    run = run or RunMetadata()
    return df.withColumns(
        {
            f"{prefix}_last_audit_id": F.lit(run.run_id),
            f"{prefix}_last_updated": F.lit(run.run_time),
        }
    )


def flatten_attributes(
    df: DataFrame, column: str = "attributes", fields: Sequence[str] | None = None
) -> DataFrame:
    """Flatten a nested column into `<column>_<field>` columns and normalize all column names.

    The column may be a struct or, if `fields` is given, a map or JSON string. Names are lowercased
    and spaces become underscores. If there is a `length` field, `length_in_seconds` is also added.
    """
    data_type = df.schema[column].dataType
    nested = F.col(column)
    if isinstance(data_type, StructType):
        fields = fields or data_type.names
    elif not fields:
        raise ValueError(f"{column} is not a struct, so its fields have to be named")
    elif not isinstance(data_type, MapType):
        nested = F.from_json(nested, MapType(StringType(), StringType()))

    flattened_df = df.select(
        *(
            df[name].alias(_normalize_name(name))
            for name in df.columns
            if name != column
        ),
        *(nested[name].alias(_normalize_name(f"{column}_{name}")) for name in fields),
    )
    if "length" not in fields:
        return flattened_df
    name = _normalize_name(f"{column}_length")
    length = F.col(name)
    if isinstance(flattened_df.schema[name].dataType, NumericType):
        length = length.try_cast("bigint").cast("string")
    return flattened_df.withColumn("length_in_seconds", length_in_seconds(length))


def prefix_columns(df: DataFrame, prefix: str, keep: Collection[str] = ()) -> DataFrame:
    """Rename columns to `<prefix>_<name>`, skipping those already prefixed or listed in `keep`."""
    return df.toDF(
        *(
            name if name in keep or name.startswith(prefix) else f"{prefix}_{name}"
            for name in df.columns
        )
    )


def normalize_crm_names(df: DataFrame, id_column: str, name_column: str) -> DataFrame:
    """Lowercase CRM field names, remove `__c`, and rename ID and name fields for use in joins."""
    rename_map = {
        "id": id_column,
        "name": name_column,
        "account": "sfdc_account_id",
        "related_rate_card": "sfdc_rate_card_id",
    }
    normalized_names = (name.lower().replace("__c", "") for name in df.columns)
    return df.toDF(*(rename_map.get(name, name) for name in normalized_names))


def select_schema(
    df: DataFrame, schema: StructType, allow_missing: bool = False
) -> DataFrame:
    """Project `df` to the columns, order and types of `schema` without cleaning any values.

    Missing columns raise ValueError, or are filled with nulls if `allow_missing` is set.
    """
    missing_cols = set(schema.names) - set(df.columns)
    if missing_cols and not allow_missing:
        raise ValueError(f"the declared columns {sorted(missing_cols)} are missing")
    return df.to(schema)


def map_outbound_fields(
    df: DataFrame, field_map: Mapping[str, str], digits_only: Collection[str] = ()
) -> list[Column]:
    """Return the columns in `field_map`, aliased to the external system's field names.

    NaN becomes null, as does any value in a `digits_only` column that is not entirely digits.
    """
    fields = []
    for name, outbound_name in field_map.items():
        value = F.col(name)
        if isinstance(df.schema[name].dataType, FloatType | DoubleType):
            value = nan_to_null(value)
        if name in digits_only:
            value = F.when(value.cast("string").rlike(r"\A[0-9]+\z"), value)
        fields.append(value.alias(outbound_name))
    return fields


def stringify_columns(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Cast the leaf values of all columns not in `exclude` to strings, preserving nesting."""
    return df.withColumns(
        {
            column.name: stringify_leaves(F.col(column.name), column.dataType)
            for column in df.schema
            if column.name not in exclude
        }
    )


def union_by_name(dfs: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return union_df.distinct() if distinct else union_df


def _normalize_name(name: str) -> str:
    return name.lower().replace(" ", "_")
