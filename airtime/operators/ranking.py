"""Deduplication, sorting and top-k operators.

The per-group operators filter on a row number. This lets Spark keep only the top rows of each
group in every input partition before the shuffle, so a huge group costs no more than a small one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName, as_column
from airtime.operators.joins import lookup_join


def group_window(keys: Sequence[str], order_by: Sequence[ColumnOrName]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by `order_by`.

    Spark's sort compares an eight-byte prefix of the first key before comparing whole rows. With
    several keys, a leading hash lets the prefix decide most comparisons even if the first key has
    low cardinality.
    """
    hash_prefix = [F.xxhash64(*keys)] if len(keys) > 1 else []
    return Window.partitionBy(*hash_prefix, *keys).orderBy(*order_by)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by`. Null keys form a group.

    The result is deterministic if `order_by` breaks all ties between distinct rows of a group.
    """
    row_number = F.row_number().over(group_window(keys, order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_earliest(df: DataFrame, keys: Sequence[str], order_column: str) -> DataFrame:
    """Return the distinct rows with the minimum `order_column` per non-null key, including ties."""
    earliest_df = df.groupBy(*keys).agg(F.min(order_column).alias(order_column))
    return lookup_join(df.distinct(), earliest_df, [order_column, *keys], "left_semi")


def select_min_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one combination of `columns` per key, choosing the lowest for determinism."""
    return deduplicate(df.select(*keys, *columns), keys, columns)


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by the named columns with nulls last; prefix a name with `-` for descending order."""
    return df.orderBy(*_parse_sort_order(order_by))


def top_k(df: DataFrame, order_by: Sequence[str], k: int, offset: int = 0) -> DataFrame:
    """Return the top `k` rows after skipping `offset`. See `sort_rows` for `order_by` syntax."""
    return sort_rows(df, order_by).offset(offset).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int, offset: int = 0
) -> DataFrame:
    """Apply `top_k` within each group, adding each row's 1-based rank as `rank_no`."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*_parse_sort_order(order_by))
    )
    rank = F.col("rank_no")
    return df.withColumn("rank_no", row_number).filter(
        (rank <= offset + k) & (rank > offset)
    )


def nulls_last_sort_key(*columns: ColumnOrName) -> Column:
    """Build a struct sort key that orders rows by `columns`, ascending with nulls last."""
    fields = []
    for index, column in enumerate(map(as_column, columns)):
        fields += [
            column.isNull().alias(f"missing_{index}"),
            column.alias(f"value_{index}"),
        ]
    return F.struct(*fields)


def _parse_sort_order(order_by: Sequence[str]) -> list[Column]:
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in order_by
    ]
