"""Skew-tolerant joins from fact tables to dimension tables.

No broadcast is forced without a size check. Spark broadcasts a dimension when its size allows and
otherwise shuffles both sides, in which case adaptive query execution (AQE) splits the skewed
partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A column name, several names, or a mapping from fact column names to dimension column names.
JoinKeys = str | Sequence[str] | Mapping[str, str]

# Maximum number of keys to broadcast in order to avoid shuffling a large table.
MOST_BROADCAST_KEYS = 500_000

# Number of salt buckets per key in streaming joins.
STREAM_SALT_BUCKETS = 8


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    where: Column | None = None,
    suffix: str | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `dim_df` to `fact_df` on equal keys and the optional `where` condition.

    A dimension column whose name collides with a fact column gets `suffix`, or is dropped if no
    suffix is given.
    """
    keys = _normalize_join_keys(on)
    fact_columns = set(fact_df.columns)
    used_names = {name.lower() for name in (*fact_columns, *dim_df.columns)}
    aliases = dict(
        zip(keys, (f"_key_{n}" for n in count() if f"_key_{n}" not in used_names))
    )
    dim_exprs = [
        f"`{name}` AS `{name}{suffix}`" if name in fact_columns else f"`{name}`"
        for name in dim_df.columns
        if name not in fact_columns or (suffix and keys.get(name) != name)
    ]
    right_df = dim_df.selectExpr(
        *(f"{skew_join_key(keys[left])} AS {alias}" for left, alias in aliases.items()),
        *dim_exprs,
    )
    equality_op = "<=>" if nulls_match else "="
    predicates = (
        f"{skew_join_key(left)} {equality_op} {alias}"
        for left, alias in aliases.items()
    )
    condition = F.expr(" AND ".join(predicates))
    joined_df = fact_df.join(
        right_df, condition if where is None else condition & where, how
    )
    return joined_df.drop(*aliases.values())


def salted_lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: JoinKeys,
    salt_columns: Sequence[str],
    num_buckets: int,
    *,
    where: Column | None = None,
) -> DataFrame:
    """Run a salted inner `lookup_join` for streams, where AQE does not split skewed keys.

    Fact rows are hashed on `salt_columns` into `num_buckets` buckets, and every dimension row is
    replicated to each bucket.
    """
    if num_buckets == 1:
        return lookup_join(fact_df, dim_df, on, "inner", where=where)
    salted_df = fact_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), num_buckets).cast("int")
    )
    replicated_df = dim_df.withColumn(
        "_salt", F.explode(F.lit(list(range(num_buckets))))
    )
    keys = {**_normalize_join_keys(on), "_salt": "_salt"}
    return lookup_join(salted_df, replicated_df, keys, "inner", where=where).drop(
        "_salt"
    )


def semi_join(df: DataFrame, other_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of `df` whose join key exists in `other_df`."""
    return lookup_join(df, _distinct_keys(other_df, on), on, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of `df` whose join key is null or does not exist in `other_df`."""
    return lookup_join(df, _distinct_keys(other_df, on), on, "left_anti")


def flag_matches(
    df: DataFrame, other_df: DataFrame, on: JoinKeys, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether each row's join key exists in `other_df`."""
    flagged_df = lookup_join(
        df, _distinct_keys(other_df, on).withColumn(flag_column, F.lit(True)), on
    )
    return flagged_df.select(
        *df.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )


def broadcast_if_small(
    keys_df: DataFrame, row_count: int, limit: int = MOST_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `limit`. Assumes `keys_df` has narrow rows."""
    return F.broadcast(keys_df) if row_count <= limit else keys_df


def with_group_totals(
    df: DataFrame, aggregates_by_keys: Mapping[tuple[str, ...], Sequence[Column]]
) -> DataFrame:
    """Join group-level aggregates back onto each row, for every set of grouping keys.

    This avoids a window, which would send each group to a single task. Null keys form a group.
    """
    result_df = df
    for keys, aggregates in aggregates_by_keys.items():
        result_df = lookup_join(
            result_df, df.groupBy(*keys).agg(*aggregates), keys, nulls_match=True
        )
    return result_df


def skew_join_key(name: str) -> str:
    """Wrap a join key in a no-op SQL expression so the join shares no adjacent step's partitioning.

    AQE splits a skewed join only if the join introduces its own shuffle on both sides. If the
    dimension was just deduplicated on the same key, the join would reuse that partitioning and
    the hot key would stay in a single task.
    """
    return f"CASE WHEN `{name}` IS NOT NULL THEN `{name}` END"


def _normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    if isinstance(on, str):
        return {on: on}
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _distinct_keys(df: DataFrame, on: JoinKeys) -> DataFrame:
    return df.select(*_normalize_join_keys(on).values()).distinct()
