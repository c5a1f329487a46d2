"""Traffic source attribution for web sessions: landing URL, click ID, referrer and channel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.traffic import (
    PLATFORMS,
    TRACKING_PARAMETERS,
    Platform,
    get_platforms,
    extract_raw_query,
    tracking_id,
    tracking_type,
    classify_traffic_source,
)
from airtime.functions.urls import base_domain, base_url, parse_query_parameters
from airtime.operators.ranking import deduplicate
from airtime.plans.web.sessions import get_latest_reports
from airtime.sources.tables import RawTables

FEED_PLATFORMS = get_platforms(settings.PLATFORM_SUFFIX)

# Maps each output column to the landing URL query parameters that populate it, in priority order.
URL_FIELD_PARAMS = {
    "utm_source": ("utm_source",),
    "utm_medium": ("utm_medium",),
    "utm_campaign": ("utm_campaign",),
    "utm_content": ("utm_content",),
    "utm_term": ("utm_term",),
    "url_gclid": ("gclid",),
    "url_gbraid": ("gbraid",),
    "url_wbraid": ("wbraid",),
    "url_fbclid": ("fbclid",),
    "url_msclkid": ("msclkid",),
    "dclid": ("dclid",),
    "cid": ("cid",),
    "pid": ("pid",),
    "affid": ("affid",),
    "url_ref": ("ref",),
    "search_keywords": ("q", "query"),
    "order_id": ("order_id",),
    "product_id": ("product_id",),
    "url_session_id": ("session_id",),
    "user_id": ("user_id",),
}


def add_url_fields(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add `base_url` and the decoded campaign, click and commerce parameters of a URL."""
    parsed_df = df.withColumns(
        {"base_url": base_url(url_col), "_given": parse_query_parameters(url_col)}
    )
    params_df = parsed_df.withColumns(
        {"_names": F.col("_given.name"), "_values": F.col("_given.value")}
    )

    def get_first_value(name: str) -> Column:
        return F.expr(f"get(_values, int(array_position(_names, '{name}')) - 1)")

    fields = {
        column: F.coalesce(*map(get_first_value, names))
        for column, names in URL_FIELD_PARAMS.items()
    }
    return params_df.withColumns(fields).drop("_given", "_names", "_values")


def add_tracking_info(
    df: DataFrame, url_col: str = "url", suffix: str = ""
) -> DataFrame:
    """Add the value (`tracking_id`) and name (`tracking_type`) of the highest-priority click ID.

    If a parameter is missing from the URL, fall back to the `<parameter><suffix>` column, if any.
    """
    existing_cols = set(df.columns)
    fallback_cols = {
        name: name + suffix
        for name in TRACKING_PARAMETERS
        if name + suffix in existing_cols
    }
    return (
        df.withColumn("_pieces", extract_raw_query(url_col))
        .withColumn("tracking_type", tracking_type("_pieces", fallback_cols))
        .withColumn(
            "tracking_id", tracking_id("_pieces", "tracking_type", fallback_cols)
        )
        .drop("_pieces")
    )


def add_landing_referrer(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Add the time, referrer and base domain of the first page view; drop sessions without one."""
    views_df = pageviews.select(
        "activity_session_id", F.col("view_time").alias("landing_time"), "referrer"
    )
    first_views_df = deduplicate(
        views_df, ["activity_session_id"], ["landing_time", "referrer"]
    )
    joined_df = sessions.join(first_views_df, "activity_session_id")
    return joined_df.withColumn("base_domain", base_domain("referrer"))


def classify_traffic(
    sessions: DataFrame, pageviews: DataFrame, platforms: Sequence[Platform] = PLATFORMS
) -> DataFrame:
    """Add the click ID and channel (`activity_source`); drop sessions without page views."""
    tracking_df = add_tracking_info(add_landing_referrer(sessions, pageviews))
    traffic_source = classify_traffic_source(
        "referrer", "base_domain", "url", "tracking_type", platforms
    )
    return tracking_df.withColumn("activity_source", traffic_source)


def session_url_fields(spark: SparkSession, source: str) -> DataFrame:
    """Return the landing page and parsed URL parameters of every session report."""
    reports = RawTables(spark, source)["web_sessions"]
    return add_url_fields(
        reports.select("activity_session_id", "created_time", "url")
    ).drop("url")


def session_tracking_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the highest-priority ad click ID of every session report."""
    return add_tracking_info(RawTables(spark, source)["web_sessions"]).select(
        "activity_session_id", "created_time", "tracking_id", "tracking_type"
    )


def session_landing_referrer(spark: SparkSession, source: str) -> DataFrame:
    """Return the referrer of each session's first page view."""
    tables = RawTables(spark, source)
    sessions = tables["web_sessions"].select("activity_session_id").distinct()
    return add_landing_referrer(sessions, tables["pageviews"])


def session_traffic_source(
    spark: SparkSession, source: str, *, platforms: Sequence[Platform] = FEED_PLATFORMS
) -> DataFrame:
    """Classify each session's channel from its referrer, landing URL and click ID."""
    tables = RawTables(spark, source)
    sessions = get_latest_reports(tables["web_sessions"], ["url", "gclid"])
    return classify_traffic(sessions, tables["pageviews"], platforms).select(
        "activity_session_id", "tracking_type", "activity_source"
    )
