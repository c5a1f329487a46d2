"""Numeric column helpers shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,4)"


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 if there is nothing to sum."""
    return null_to_zero(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.when(~F.isnan(value), as_column(value))
