"""Turning loosely typed feeds into typed tables, with sentinels for what is bad or missing."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from airtime.functions.numbers import nan_to_null
from airtime.functions.text import placeholder_to_null, or_empty, strip
from airtime.functions.times import floor_timestamp, parse_utc_timestamp, to_utc_date
from airtime.operators.columns import flatten_attributes

# The key of a field's metadata that overrides the sentinel of its type.
FILL_VALUE_METADATA_KEY = "null_fill_value"

# Parts of a column name that mark it as holding times.
TIME_NAME_PARTS = ("stamp", "date", "_updated")

NUMBER_SENTINEL = -1
TIMESTAMP_SENTINEL = datetime(1971, 1, 1, tzinfo=UTC)

_TIMESTAMP_CASTABLE_TYPES = StringType | DateType | TimestampType | TimestampNTZType
_NUMBER_PATTERN = r"\A-?[0-9]{1,18}(\.[0-9]+)?\z"


@dataclass(frozen=True)
class ColumnRoles:
    """What each column of a raw table holds.

    `epochs` are the `dates` that also get a `<name>_epoch` column, `lowercase` are text columns to
    fold, and `sentinels` replaces the usual fill of single columns.
    """

    dates: Sequence[str] = ()
    epochs: Sequence[str] = ()
    integers: Sequence[str] = ()
    floats: Sequence[str] = ()
    booleans: Sequence[str] = ()
    strings: Sequence[str] = ()
    lowercase: Sequence[str] = ()
    structs: Sequence[str] = ()
    sentinels: Mapping[str, object] = field(default_factory=dict)

    def types(self) -> dict[str, DataType]:
        """The type of each column whose role is not text."""
        return {
            **dict.fromkeys(self.dates, TimestampType()),
            **dict.fromkeys(self.integers, LongType()),
            **dict.fromkeys(self.floats, DoubleType()),
            **dict.fromkeys(self.booleans, BooleanType()),
        }


def conform_to_schema(
    rows: DataFrame, schema: StructType, keep_extra: bool = False
) -> DataFrame:
    """Coerce `rows` to a declared schema without losing a row.

    Text is stripped first. What is missing or cannot be read becomes the field's declared fill,
    else -1, false or empty text; times stay null. Declared columns that `rows` lack are added, and
    undeclared ones are dropped unless `keep_extra` is set.
    """
    present = {column.name: column.dataType for column in rows.schema}
    texts = [name for name in schema.names if isinstance(present.get(name), StringType)]
    stripped = rows.withColumns(
        {name: placeholder_to_null(strip(name)) for name in texts}
    )

    columns = []
    for declared in schema:
        value = _get_fill_value(declared)
        if declared.name in present:
            coerced = coerce_type(
                F.col(declared.name), present[declared.name], declared.dataType
            )
            value = F.coalesce(coerced, value)
        columns.append(value.alias(declared.name))
    extra = [name for name in present if keep_extra and name not in schema.names]
    return stripped.select(*columns, *extra)


def prepare_output(
    rows: DataFrame, keep: Sequence[str], roles: ColumnRoles
) -> DataFrame:
    """`conform` to the columns in `keep`, typed by their roles and as text without one."""
    types = roles.types()
    fills = {
        name: {FILL_VALUE_METADATA_KEY: str(value)}
        for name, value in roles.sentinels.items()
    }
    fields = [
        StructField(name, types.get(name, StringType()), metadata=fills.get(name))
        for name in keep
    ]
    return conform_to_schema(rows, StructType(fields))


def preprocess(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Type the columns that have a role and fill their nulls; leave the other columns alone."""
    cleaned = {}
    for name, data_type in roles.types().items():
        usual = TIMESTAMP_SENTINEL if name in roles.dates else _get_sentinel(data_type)
        fill = F.lit(roles.sentinels.get(name, usual)).cast(data_type)
        cleaned[name] = F.coalesce(
            coerce_type(F.col(name), rows.schema[name].dataType, data_type), fill
        )
    cleaned |= {f"{name}_epoch": F.unix_seconds(cleaned[name]) for name in roles.epochs}
    cleaned |= {name: or_empty(name) for name in roles.strings}
    cleaned |= {name: F.lower(or_empty(name)) for name in roles.lowercase}
    rows = rows.withColumns(cleaned)
    for name in roles.structs:
        rows = flatten_attributes(rows, name)
    return rows


def normalize_types(rows: DataFrame) -> DataFrame:
    """Make every text, date or time column that is named like a time a UTC instant in seconds."""
    return rows.withColumns(
        {
            column.name: coerce_type(
                F.col(column.name), column.dataType, TimestampType()
            )
            for column in rows.schema
            if any(part in column.name.lower() for part in TIME_NAME_PARTS)
            and isinstance(column.dataType, _TIMESTAMP_CASTABLE_TYPES)
        }
    )


def apply_defaults(
    rows: DataFrame,
    fills: Mapping[str, object],
    overrides: Mapping[str, Collection[object]] | None = None,
) -> DataFrame:
    """Replace nulls by each column's fill, and also the values that `overrides` lists for it."""
    filled = {}
    for name, fill in fills.items():
        is_unset = F.col(name).isNull() | F.col(name).isin(
            *(overrides or {}).get(name, ())
        )
        filled[name] = F.when(is_unset, fill).otherwise(F.col(name))
    return rows.withColumns(filled)


def coerce_type(value: Column, source: DataType, target: DataType) -> Column:
    """`value` in the `target` type, or null if it has no such reading."""
    if isinstance(source, FloatType | DoubleType):
        value = nan_to_null(value)
    if isinstance(target, TimestampType):
        return (
            floor_timestamp(value)
            if source == target
            else parse_utc_timestamp(value.cast("string"))
        )
    if source == target:
        return value
    if isinstance(target, DateType):
        return to_utc_date(coerce_type(value, source, TimestampType()))
    if isinstance(target, BooleanType):
        return value == ("1" if isinstance(source, StringType) else 1)
    if isinstance(source, StringType) and isinstance(target, NumericType):
        digits = (
            F.substring_index(value, ".", 1)
            if isinstance(target, IntegralType)
            else value
        )
        return F.when(value.rlike(_NUMBER_PATTERN), digits.try_cast(target))
    return value.try_cast(target)


def _get_fill_value(declared: StructField) -> Column:
    if FILL_VALUE_METADATA_KEY not in declared.metadata:
        return F.lit(_get_sentinel(declared.dataType)).cast(declared.dataType)
    text = F.lit(declared.metadata[FILL_VALUE_METADATA_KEY])
    is_time = isinstance(declared.dataType, TimestampType)
    return parse_utc_timestamp(text) if is_time else text.cast(declared.dataType)


def _get_sentinel(data_type: DataType) -> object:
    if isinstance(data_type, IntegralType | FractionalType):
        return NUMBER_SENTINEL
    if isinstance(data_type, BooleanType):
        return False
    return "" if isinstance(data_type, StringType) else None
