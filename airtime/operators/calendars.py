"""Join rows to the broadcast calendar and compute the date ranges that a load must cover."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.times import to_utc_date
from airtime.operators.joins import lookup_join

WEEK_COLUMNS = ("bcw_index", "bcm_index")


def join_broadcast_calendar(
    df: DataFrame,
    timestamp_col: str,
    weeks_df: DataFrame,
    columns: Sequence[str] = WEEK_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Add `columns` from the broadcast week that contains each row's `timestamp_col`.

    Rows outside the calendar are dropped, or kept with nulls when `how` is `left`. If weeks
    overlap, the lowest `bcw_id` takes precedence. Overlaps are resolved in the calendar before the
    join, so `df` needs only one equi-join on the date and its rows never fan out.
    """
    in_span = (F.col(timestamp_col) >= F.col("_from")) & (
        F.col(timestamp_col) < F.col("_until")
    )
    dated_df = df.withColumn("_day", to_utc_date(timestamp_col))
    joined_df = lookup_join(
        dated_df, _build_day_spans(weeks_df, columns), "_day", how, where=in_span
    )
    return joined_df.drop("_day", "_from", "_until")


def broadcast_year_columns() -> dict[str, Column]:
    """Return the years of the broadcast week and month, which can differ from the calendar year."""
    return {
        "bcw_year": F.floor("bcw_index").cast("int"),
        "broadcast_year": F.floor("bcm_index").cast("int"),
    }


def daily_counts(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Count rows per UTC date, returning `day` and `row_count`."""
    return df.groupBy(to_utc_date(timestamp_col).alias("day")).agg(
        F.count("*").alias("row_count")
    )


def roll_up_periods(
    daily_df: DataFrame, grain: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `daily_counts` into half-open day, week or month periods, omitting empty ones."""
    start = F.col("day") if grain == "day" else F.trunc("day", grain)
    end_by_grain = {
        "day": F.date_add(start, 1),
        "week": F.date_add(start, 7),
        "month": F.add_months(start, 1),
    }
    grouped = daily_df.groupBy(
        *keys, start.alias("period_start"), end_by_grain[grain].alias("period_end")
    )
    return grouped.agg(F.sum("row_count").alias("row_count"))


def get_weeks_in_range(
    daily_df: DataFrame, weeks_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the broadcast weeks in the date range of `daily_counts`, including empty weeks."""
    range_df = daily_df.groupBy(*keys).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    epoch_days = F.sequence(
        F.unix_date(F.trunc("first", "week")), F.unix_date("last"), F.lit(7)
    )
    mondays_df = range_df.select(*keys, F.explode(epoch_days).alias("number")).select(
        *keys, F.date_from_unix_date("number").alias("day"), F.lit(0).alias("row_count")
    )
    weekly_df = roll_up_periods(daily_df.unionByName(mondays_df), "week", keys)
    week_starts_df = weeks_df.select(F.col("bcw_start_date").alias("period_start"))
    return weekly_df.join(week_starts_df, "period_start", "left_semi")


def get_incremental_load_range(
    loaded_df: DataFrame | None, date_col: str, run_date: date, lookback_days: int = 0
) -> tuple[date | None, date]:
    """Return the half-open date range to load for a run on `run_date`.

    The range starts the day after the latest `date_col` in `loaded_df`, minus `lookback_days` to
    pick up late-arriving rows. On an initial load the start is None, meaning the earliest date in
    the source. The run date is excluded because its data is still incomplete.
    """
    last_loaded_date = (
        None if loaded_df is None else loaded_df.agg(F.max(date_col)).first()[0]
    )
    if last_loaded_date is None:
        return None, run_date
    next_date = last_loaded_date + timedelta(days=1)
    return next_date - timedelta(days=lookback_days), max(run_date, next_date)


def _build_day_spans(weeks_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a per-day lookup of non-overlapping time spans, each mapped to one broadcast week."""
    start = F.col("bcw_start_datetime_match")
    end = F.col("bcw_end_datetime_match")
    inclusive_end = F.timestamp_micros(F.unix_micros(end) - 1)
    week = F.struct(
        F.col("bcw_id").alias("id"), start.alias("start"), end.alias("end"), *columns
    )
    weeks_by_day_df = (
        weeks_df.filter(start < end)
        .withColumn(
            "_day",
            F.explode(F.sequence(to_utc_date(start), to_utc_date(inclusive_end))),
        )
        .groupBy("_day")
        .agg(F.sort_array(F.collect_list(week)).alias("weeks"))
        .withColumn("edges", F.sort_array(F.array_union("weeks.start", "weeks.end")))
    )
    spans_df = weeks_by_day_df.select("*", F.posexplode("edges").alias("edge", "_from"))
    span_start = F.col("_from")
    matching_weeks = F.filter(
        "weeks", lambda w: (w["start"] <= span_start) & (span_start < w["end"])
    )
    span_end = F.get("edges", F.col("edge") + 1).alias("_until")
    spans_df = spans_df.select(
        "_day", "_from", span_end, F.inline(F.slice(matching_weeks, 1, 1))
    )
    return spans_df.select("_day", "_from", "_until", *columns)
