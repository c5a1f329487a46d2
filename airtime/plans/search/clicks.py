"""Join paid clicks to the web sessions and phone calls they led to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.text import NULL_PLACEHOLDER, is_valid_id, extract_resource_id
from airtime.functions.times import to_utc_date
from airtime.operators.columns import union_by_name
from airtime.operators.joins import lookup_join, semi_join
from airtime.operators.ranking import keep_earliest, deduplicate
from airtime.plans.crm.objects import select_crm_object
from airtime.sources.tables import RawTables

# Join keys shared by the click, keyword and query reports.
REPORT_KEYS = (
    "customer_id campaign_id ad_group_id segments_date segments_ad_network_type segments_device"
).split()

MATCH_COLUMNS = (
    "click_view_gclid customer_id campaign_id ad_group_id segments_date segments_ad_network_type "
    "segments_click_type segments_device kw_criteria_id ad_id city_id click_session_id call_id "
    "view_timestamp"
).split()


def report(ad_reports: DataFrame, report_type: str) -> DataFrame:
    """Filter to one daily report type: `click`, `keyword` or `query`."""
    return ad_reports.filter(F.col("report_type") == report_type)


def filter_managed_clicks(ad_reports: DataFrame, crm_records: DataFrame) -> DataFrame:
    """Return the clicks of managed ad accounts, with IDs extracted from resource names."""
    managed_accounts = select_crm_object(crm_records, "ad_account", "ad_customer_id__c")
    clicks = semi_join(
        report(ad_reports, "click"),
        managed_accounts,
        {"customer_id": "ad_customer_id__c"},
    )
    return clicks.select(
        "click_view_gclid",
        *REPORT_KEYS,
        "segments_click_type",
        extract_resource_id("click_view_keyword", "~").alias("kw_criteria_id"),
        extract_resource_id("click_view_ad_group_ad", "~").alias("ad_id"),
        extract_resource_id("click_view_location_of_presence_city", "/").alias(
            "city_id"
        ),
        extract_resource_id("click_view_location_of_presence_metro", "/").alias(
            "metro_id"
        ),
        extract_resource_id("click_view_location_of_presence_most_specific", "/").alias(
            "location_id"
        ),
    )


def get_first_touches(session_reports: DataFrame) -> DataFrame:
    """Return the earliest session report for each click ID, keeping ties."""
    touches = session_reports.select(
        "gclid",
        F.col("activity_session_id").alias("click_session_id"),
        F.col("created_time").alias("click_timestamp"),
    )
    earliest = keep_earliest(
        touches.dropna(subset=["gclid"]), ["gclid"], "click_timestamp"
    )
    return earliest.withColumn("click_date", to_utc_date("click_timestamp"))


def get_latest_calls(calls: DataFrame) -> DataFrame:
    """Return the latest call for each click ID."""
    order_by = [F.desc("start_time_utc"), F.desc("call_id"), F.desc("duration")]
    calls_with_gclid = calls.filter(F.col("gclid") != NULL_PLACEHOLDER)
    latest = deduplicate(calls_with_gclid, ["gclid"], order_by)
    return latest.select("gclid", "call_id", "start_time_utc", "duration")


def attach_click_sessions(clicks: DataFrame, touches: DataFrame) -> DataFrame:
    """Join each click's first touch if it is on the same day or, to span midnight, the next."""
    is_same_or_next_day = F.datediff("click_date", "segments_date").between(0, 1)
    joined = lookup_join(
        clicks, touches, {"click_view_gclid": "gclid"}, where=is_same_or_next_day
    )
    return joined.drop("gclid", "click_date")


def attach_calls(clicks: DataFrame, calls: DataFrame) -> DataFrame:
    """Join each click's latest call and infer the ad view time.

    `view_timestamp` is one second before the session or, if there is none, before the call.
    """
    joined = lookup_join(clicks, get_latest_calls(calls), {"click_view_gclid": "gclid"})
    touch_micros = F.unix_micros(F.coalesce("click_timestamp", "start_time_utc"))
    with_view_time = joined.withColumn(
        "view_timestamp", F.timestamp_micros(touch_micros - 1_000_000)
    )
    return with_view_time.drop("gclid").withColumnsRenamed(
        {"start_time_utc": "call_timestamp", "duration": "call_duration"}
    )


def build_matched_clicks(tables: RawTables) -> DataFrame:
    """Join distinct managed clicks to their first sessions and latest call."""
    clicks = filter_managed_clicks(
        tables["ad_reports"], tables["crm_records"]
    ).distinct()
    with_sessions = attach_click_sessions(
        clicks, get_first_touches(tables["web_sessions"])
    )
    return attach_calls(with_sessions, tables["phone_calls"])


def click_first_touch(spark: SparkSession, source: str) -> DataFrame:
    """Return the earliest web session for each ad click ID."""
    return get_first_touches(RawTables(spark, source)["web_sessions"])


def click_session_call_match(spark: SparkSession, source: str) -> DataFrame:
    """Return each managed click with its first session, latest call and ad view time."""
    return (
        build_matched_clicks(RawTables(spark, source)).select(*MATCH_COLUMNS).distinct()
    )


def click_touch_union(spark: SparkSession, source: str) -> DataFrame:
    """Union all clicks, sessions and calls with a valid click ID into one touch event table."""
    tables = RawTables(spark, source)
    clicks = report(tables["ad_reports"], "click").select(
        F.col("click_view_gclid").alias("gclid"),
        F.lit("click").alias("touch_kind"),
        F.col("segments_date").alias("touch_date"),
        "campaign_id",
    )
    session_reports = tables["web_sessions"]
    sessions = _to_touch_events(
        session_reports,
        "session",
        "activity_session_id",
        "created_time",
        "calculated_source",
    )
    calls = _to_touch_events(
        tables["phone_calls"], "call", "call_id", "start_time_utc", "duration"
    )
    touches = union_by_name([clicks, sessions, calls], distinct=True).filter(
        is_valid_id("gclid")
    )
    return touches.select(
        "gclid",
        "touch_kind",
        "touch_id",
        "touch_date",
        "touch_time",
        "campaign_id",
        "calculated_source",
        "duration",
    )


def _to_touch_events(
    df: DataFrame, kind: str, id_col: str, time_col: str, detail_col: str
) -> DataFrame:
    return df.select(
        "gclid",
        F.lit(kind).alias("touch_kind"),
        F.col(id_col).alias("touch_id"),
        to_utc_date(time_col).alias("touch_date"),
        F.col(time_col).alias("touch_time"),
        detail_col,
    )
