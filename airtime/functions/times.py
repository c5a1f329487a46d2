"""Timestamp, date and reporting period helpers. All use UTC regardless of the session time zone."""

import re
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_MONTH_PATTERN = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_MONTH_PATTERN}-[0-9]{{2}}"
    rf"(?:[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)


def floor_timestamp(timestamp: ColumnOrName, seconds: int = 1) -> Column:
    """Round `timestamp` down to a multiple of `seconds`."""
    epoch = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch if seconds == 1 else epoch - F.pmod(epoch, F.lit(seconds))
    )


def epoch_to_date(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(seconds) / SECONDS_PER_DAY).cast("int")
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_to_date(F.unix_seconds(timestamp))


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def in_date_range(
    timestamp: ColumnOrName, start: date | None, end: date | None
) -> Column:
    """Check whether `timestamp` is in the date range [`start`, `end`). None means unbounded.

    The column is compared directly so that the predicate is pushed down to the Parquet scan.
    """
    condition = F.lit(True)
    if start is not None:
        condition &= as_column(timestamp) >= F.lit(start_of_day(start))
    if end is not None:
        condition &= as_column(timestamp) < F.lit(start_of_day(end))
    return condition


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp, truncated to the second, returning null if it is invalid.

    Strings without an offset are interpreted as UTC.
    """
    local_time = F.substring(F.concat(text, F.lit(" 00:00:00")), 1, 19)
    local_seconds = F.unix_seconds(
        F.concat(local_time, F.lit("Z")).try_cast("timestamp")
    )
    offset = F.substring(text, -6, 6)
    minutes = offset.substr(2, 2).try_cast("int") * 60 + offset.substr(5, 2).try_cast(
        "int"
    )
    offset_minutes = F.when(offset.like("+__:__"), minutes).when(
        offset.like("-__:__"), -minutes
    )
    timestamp = F.timestamp_seconds(local_seconds - offset_minutes.otherwise(0) * 60)
    return F.when(as_column(text).rlike(_ISO_TIMESTAMP_PATTERN), timestamp)


def format_timestamp(timestamp: ColumnOrName, style: str = "seconds") -> Column:
    """Format a timestamp as a UTC string, truncated to the precision of `style`.

    `seconds` gives `2024-11-27 08:15:00`, and `millis` appends `.250`. `offset` appends `+00:00`
    and returns an empty string for null, as ad platforms expect.
    """
    unix_epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    text = F.timestamp_add("SECOND", F.unix_seconds(timestamp), unix_epoch).cast(
        "string"
    )
    if style == "seconds":
        return text
    if style == "millis":
        millis = F.pmod(F.unix_millis(timestamp), F.lit(1000))
        return F.concat(text, F.lit("."), F.lpad(millis.cast("string"), 3, "0"))
    if style == "offset":
        return F.coalesce(F.concat(text, F.lit("+00:00")), F.lit(""))
    raise ValueError(f"unknown time style {style!r}")


def drop_subseconds(text: ColumnOrName) -> Column:
    """Remove fractional seconds from a timestamp string, keeping any offset."""
    return F.regexp_replace(text, r"(?<=:[0-9]{2})\.[0-9]+", "")


def parse_duration_seconds(text: ColumnOrName) -> Column:
    """Parse an `S`, `M:S` or `H:M:S` duration into seconds, returning null for other formats."""
    padded = F.concat(F.lit("0:0:"), text)
    hours, minutes, seconds = (
        F.substring_index(F.substring_index(padded, ":", -num_parts), ":", 1).try_cast(
            "bigint"
        )
        for num_parts in (3, 2, 1)
    )
    is_valid = as_column(text).rlike(r"\A[0-9]{1,6}(:[0-9]{1,6}){0,2}\z")
    return F.when(is_valid, hours * SECONDS_PER_HOUR + minutes * 60 + seconds)


def week_within_month(day: ColumnOrName, first_week_days: int = 4) -> Column:
    """Return the week-of-month partition value. By default weeks start on days 1, 5, 12, 19, 26."""
    return ((F.dayofmonth(day) + (6 - first_week_days)) / 7).cast("int") + 1


def date_partition_columns(day: ColumnOrName) -> dict[str, Column]:
    """Return the date partition columns used by lake tables."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "week_within_month": week_within_month(day),
    }


def date_segments(day: ColumnOrName) -> dict[str, Column]:
    """Return the start dates and labels of the reporting periods that contain `day`."""
    week_start = F.trunc(day, "week")
    return {
        "segments_date": as_column(day),
        "segments_day_of_week": F.date_format(day, "EEEE"),
        "segments_week": week_start,
        "segments_month": F.trunc(day, "month"),
        "segments_quarter": F.trunc(day, "quarter"),
        "segments_year": F.year(day),
        "segments_week_label": F.concat(
            week_start, F.lit("/"), F.date_add(week_start, 6)
        ),
        "segments_month_label": format_month(day),
        "segments_quarter_label": F.concat(F.year(day), F.lit("Q"), F.quarter(day)),
    }


def format_month(day: ColumnOrName) -> Column:
    """Format a date as `YYYY-MM`."""
    return F.substring_index(as_column(day).cast("string"), "-", 2)


def format_month_index(month_index: ColumnOrName) -> Column:
    """Format a broadcast month index such as 2024.10 as `2024-10`."""
    return F.translate(
        as_column(month_index).cast("decimal(6,2)").cast("string"), ".", "-"
    )


def billing_period(month: ColumnOrName) -> dict[str, Column]:
    """Return the start date, end date and name of a `YYYY-MM` month, all null if it is invalid."""
    month_start = F.concat(month, F.lit("-01")).try_cast("date")
    month_start = F.when(as_column(month).rlike(rf"\A{_MONTH_PATTERN}\z"), month_start)
    return {
        "billing_start_date": month_start,
        "billing_end_date": F.last_day(month_start),
        "month_name": F.date_format(month_start, "MMMM-yyyy"),
    }


def normalize_months(months: str | Iterable[str | Decimal]) -> list[str]:
    """Validate and normalize one or more `YYYY-MM` months or `YYYY.MM` indexes to `YYYY-MM`."""
    raw_months = [months] if isinstance(months, str) else months
    labels = [str(month).replace(".", "-") for month in raw_months]
    for label in labels:
        if not re.fullmatch(_MONTH_PATTERN, label):
            raise ValueError(
                f"{label!r} is not a month: expected YYYY-MM with MM from 01 to 12"
            )
    return labels


def to_month_indexes(months: str | Iterable[str | Decimal]) -> list[Decimal]:
    """Convert one or more months to the broadcast calendar's `YYYY.MM` indexes."""
    return [Decimal(label.replace("-", ".")) for label in normalize_months(months)]


def next_month_start(day: date) -> date:
    """Return the first day of the month following `day`."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def month_ranges(start: date, end: date) -> list[tuple[date, date]]:
    """Return the consecutive calendar months covering [`start`, `end`) as half-open ranges."""
    ranges = []
    month_start = start.replace(day=1)
    while max(month_start, start) < end:
        ranges.append((month_start, next_month_start(month_start)))
        month_start = next_month_start(month_start)
    return ranges
