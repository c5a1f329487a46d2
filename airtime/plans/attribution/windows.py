"""Select the airings and sessions used for attribution.

Both also include their timestamps as epoch seconds (`start`, `end` and `second`), which the
interval joins use.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName, as_column
from airtime.functions.codes import length_in_seconds
from airtime.functions.times import SECONDS_PER_DAY, in_date_range
from airtime.operators.joins import lookup_join, salted_lookup_join, anti_join
from airtime.plans.airings.detections import (
    MAX_LOCAL_MARKET_ID,
    SATELLITE_CARRIERS,
    get_latest_detections_by_date,
    get_primary_channels,
)
from airtime.plans.catalogue.advertisers import matched_encodings
from airtime.plans.locations.geos import COUNTRY_CODES, in_countries
from airtime.plans.web.sessions import get_latest_reports
from airtime.session import checkpoint
from airtime.sources.tables import RawTables

ADVERTISER_KEY = "sfdc_advertiser_id"

# Airings with the same values in these columns join to the same surrounding sessions.
START_KEY = ("start", ADVERTISER_KEY)

# The default for a missing ad length, and how long after an ad ends a session is still attributed.
DEFAULT_AD_SECONDS = 30
RESPONSE_SECONDS = 300


@dataclass(frozen=True)
class AiringFilter:
    """Criteria for selecting airings. `start` and `end` are a half-open range of UTC dates."""

    advertiser: str | None = None
    start: date | None = None
    end: date | None = None
    origin: str = "L"
    excluded_markets: Collection[str] = SATELLITE_CARRIERS
    national_only: bool = False


NATIONAL_FILTER = AiringFilter(national_only=True)


def ad_length(seconds: ColumnOrName) -> Column:
    """Return the ad length, defaulting to `DEFAULT_AD_SECONDS` when it is null or 0."""
    return F.coalesce(F.nullifzero(as_column(seconds)), F.lit(DEFAULT_AD_SECONDS))


def get_advertiser_creatives(tables: RawTables) -> DataFrame:
    """Return the encodings matched to an advertiser, with their `ad_length`."""
    advertiser_encodings = matched_encodings(tables).filter(
        F.col(ADVERTISER_KEY).isNotNull()
    )
    return advertiser_encodings.select(
        "encoding_id", ADVERTISER_KEY, ad_length("length_in_seconds").alias("ad_length")
    )


def select_airings(
    detections: DataFrame,
    channels: DataFrame,
    creatives: DataFrame,
    airing_filter: AiringFilter = AiringFilter(),
    response_seconds: int = RESPONSE_SECONDS,
    *,
    salts: int = 1,
) -> DataFrame:
    """Filter detections by `airing_filter` and add their advertiser, market and response window.

    Rows are processed independently, so `detections` may be a stream. A stream needs `salts` to
    handle skew from frequently aired creatives. Satellite carriers are excluded by default because
    they rebroadcast a network's signal.
    """
    market = F.col("dma_name")
    markets = (
        get_primary_channels(channels)
        .filter(market.isNotNull() & ~market.isin(*airing_filter.excluded_markets))
        .select(
            "broadcaster_id",
            F.col("neustar_id").alias("market_id"),
            (F.col("neustar_id") > MAX_LOCAL_MARKET_ID).alias("is_national"),
        )
    )
    if airing_filter.national_only:
        markets = markets.filter("is_national")
    if airing_filter.advertiser is not None:
        creatives = creatives.filter(F.col(ADVERTISER_KEY) == airing_filter.advertiser)

    filtered_detections = detections.filter(
        (F.col("origin") == airing_filter.origin)
        & in_date_range("date_time", airing_filter.start, airing_filter.end)
    )
    airings = lookup_join(filtered_detections, markets, "broadcaster_id", "inner")
    airings = salted_lookup_join(
        airings, creatives, "encoding_id", ["occurrence_id"], salts
    )
    start = F.unix_seconds("date_time")
    end = start + F.col("ad_length") + response_seconds
    return airings.select(
        "occurrence_id",
        ADVERTISER_KEY,
        "broadcaster_id",
        "cost",
        "market_id",
        "is_national",
        F.timestamp_seconds(start).alias("start_time"),
        "ad_length",
        F.timestamp_seconds(end).alias("end_time"),
        start.alias("start"),
        end.alias("end"),
    )


def get_latest_airings(
    tables: RawTables, airing_filter: AiringFilter = AiringFilter()
) -> DataFrame:
    """Apply `select_airings` to the latest version of each detection."""
    latest_detections = get_latest_detections_by_date(
        tables["detections"], airing_filter.start, airing_filter.end
    )
    return select_airings(
        latest_detections,
        tables["channels"],
        get_advertiser_creatives(tables),
        airing_filter,
    )


def get_attribution_end_date(tables: RawTables, end: date | None) -> date | None:
    """Return the exclusive end date that covers the response windows of all airings before `end`."""
    if end is None:
        return None
    max_ad_length = F.max(ad_length(length_in_seconds("attributes.length")))
    max_window_seconds = (
        tables["encodings"].agg(max_ad_length).first()[0] or 0
    ) + RESPONSE_SECONDS
    return end + timedelta(
        days=min(max_window_seconds // SECONDS_PER_DAY + 1, (date.max - end).days)
    )


def get_national_airings(tables: RawTables) -> DataFrame:
    """Return the national airings, checkpointed for jobs that read them several times."""
    return checkpoint(
        get_latest_airings(tables, NATIONAL_FILTER).drop(
            "cost", "market_id", "end_time"
        )
    )


def select_sessions(
    reports: DataFrame,
    *,
    advertiser: str | None = None,
    start: date | None = None,
    end: date | None = None,
    countries: Sequence[str] | None = COUNTRY_CODES,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Return the sessions whose latest report has an advertiser and passes the filters.

    None disables a filter. Both date bounds are pushed down to the scan. Reports from `end` onward
    supersede earlier ones, so their sessions are dropped by an anti join that reads only the ids.
    """
    columns = [
        ADVERTISER_KEY,
        "calculated_source",
        "url",
        "gclid",
        "neustar_dma_id",
        "neustar_country",
    ]
    sessions = get_latest_reports(
        reports.filter(in_date_range("created_time", start, end)), columns
    )
    sessions = sessions.dropna(subset=[ADVERTISER_KEY])
    if end is not None:
        later_reports = reports.filter(in_date_range("created_time", end, None))
        sessions = anti_join(sessions, later_reports, "activity_session_id")
    if advertiser is not None:
        sessions = sessions.filter(F.col(ADVERTISER_KEY) == advertiser)
    if countries is not None:
        sessions = sessions.filter(in_countries(countries))
    if sources is not None:
        sessions = sessions.filter(F.col("calculated_source").isin(*sources))
    return sessions.withColumn("second", F.unix_seconds("created_time"))


def count_sessions_per_second(
    sessions: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Count sessions per advertiser, second and any additional `group_cols`.

    Downstream jobs join these counts instead of individual sessions, so an airing matches at most
    one row per second and group, regardless of the advertiser's traffic volume.
    """
    return sessions.groupBy(ADVERTISER_KEY, "second", *group_cols).agg(
        F.count("*").alias("sessions")
    )


def count_airings_per_second(
    airings: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Count airings per advertiser, start second and any additional `group_cols`."""
    return airings.groupBy(ADVERTISER_KEY, "start", *group_cols).agg(
        F.count("*").alias("airings")
    )


def airing_windows(spark: SparkSession, source: str) -> DataFrame:
    """Return the airings used for attribution, with advertiser, market and response window."""
    return get_latest_airings(RawTables(spark, source)).drop("start", "end")
