"""Column expressions and DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName, as_column


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates an expression inside a higher-order function for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a column, replacing any column of the same name."""
    temp_name = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_name, struct)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
