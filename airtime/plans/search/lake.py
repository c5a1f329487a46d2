"""Build the click lake table: one row per click ID with its keyword metrics and search query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.numbers import nan_to_null, total
from airtime.functions.text import extract_resource_id
from airtime.functions.times import date_partition_columns
from airtime.operators.joins import lookup_join
from airtime.operators.ranking import deduplicate
from airtime.plans.search.clicks import REPORT_KEYS, build_matched_clicks, report
from airtime.session import resolve_output_dir
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables

KEYWORD_METRICS = (
    "metrics_active_view_impressions",
    "metrics_average_cpc",
    "metrics_ctr",
)

# Duplicate rows for a click ID are sorted by these columns, descending, and the first is kept.
CLICK_DEDUP_ORDER = (
    "view_timestamp metrics_active_view_impressions metrics_average_cpc metrics_ctr "
    "query_impressions customer_id campaign_id ad_group_id segments_date kw_criteria_id ad_id "
    "click_session_id call_id search_term segments_ad_network_type segments_click_type "
    "segments_device city_id metro_id location_id"
).split()

RESULT_COLUMNS = (
    "click_view_gclid customer_id campaign_id ad_group_id segments_date kw_criteria_id ad_id "
    "click_session_id call_id search_term view_timestamp metrics_active_view_impressions "
    "metrics_average_cpc metrics_ctr query_impressions"
).split()

MICROS_PER_UNIT = 1_000_000


def attach_search_stats(
    clicks: DataFrame, keywords: DataFrame, queries: DataFrame
) -> DataFrame:
    """Join each click to the keyword and query report rows with the most impressions.

    Each report is deduplicated on its join keys first, so a keyword with many search terms does
    not fan out its clicks.
    """
    query_keys = [*REPORT_KEYS, "kw_criteria_id"]
    keyword_keys = [*query_keys, "segments_click_type"]
    keywords = keywords.withColumns(
        {
            "kw_criteria_id": F.col("ad_group_criterion_criterion_id"),
            "metrics_average_cpc": nan_to_null("metrics_average_cpc"),
            "metrics_ctr": nan_to_null("metrics_ctr"),
        }
    )
    queries = queries.withColumns(
        {
            "kw_criteria_id": extract_resource_id(
                "segments_keyword_ad_group_criterion", "~"
            ),
            "query_impressions": F.col("metrics_impressions"),
        }
    )
    for stats, join_keys, value_columns in (
        (keywords, keyword_keys, KEYWORD_METRICS),
        (queries, query_keys, ("query_impressions", "search_term")),
    ):
        top_rows = deduplicate(
            stats.select(*join_keys, *value_columns),
            join_keys,
            [F.desc(name) for name in value_columns],
        )
        clicks = lookup_join(clicks, top_rows, join_keys)
    return clicks


def build_clicks(tables: RawTables) -> DataFrame:
    """Build one row per managed click ID with its session, call, keyword metrics and query."""
    ad_reports = tables["ad_reports"]
    clicks = build_matched_clicks(tables).filter(F.col("click_view_gclid").isNotNull())
    enriched = attach_search_stats(
        clicks, report(ad_reports, "keyword"), report(ad_reports, "query")
    )
    return deduplicate(
        enriched, ["click_view_gclid"], [F.desc(name) for name in CLICK_DEDUP_ORDER]
    )


def ad_click_lake_load(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write the click lake table, overwriting the daily partitions that the click report covers.

    A covered partition is cleared if deduplication now assigns all its clicks to other days.
    """
    tables = RawTables(spark, source, verify=True)
    lake = LakeTable(
        spark,
        resolve_output_dir(spark, target, "clicks"),
        partition_by=["year", "month", "day"],
        sort_by=["customer_id", "click_view_gclid"],
    )
    partition_columns = date_partition_columns("segments_date")
    click_report = report(tables["ad_reports"], "click").withColumns(partition_columns)
    covered_partitions = lake.partitions_of(click_report) if lake.exists() else ()
    lake.replace_periods(
        build_clicks(tables).withColumns(partition_columns), covered_partitions
    )
    return lake.read().select(*RESULT_COLUMNS)


def keyword_call_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute click, landing and call counts and cost per call for each campaign and keyword."""
    keyword_id = F.coalesce("kw_criteria_id", F.lit("none")).alias("kw_criteria_id")
    counts = (
        build_clicks(RawTables(spark, source))
        .groupBy("customer_id", "campaign_id", keyword_id)
        .agg(
            F.count("*").alias("click_count"),
            F.count("click_session_id").alias("landed_clicks"),
            F.count("call_id").alias("called_clicks"),
            (total("metrics_average_cpc") / MICROS_PER_UNIT).alias("estimated_cost"),
        )
    )
    return counts.withColumns(
        {
            "call_rate": F.col("called_clicks") / F.col("click_count"),
            "cost_per_call": F.try_divide("estimated_cost", "called_clicks"),
        }
    )
