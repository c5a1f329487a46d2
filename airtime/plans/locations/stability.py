"""Measure the days until an IP address changes postal code, and recommend cache TTLs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName, as_column
from airtime.functions.numbers import total
from airtime.functions.text import normalize_postal_code
from airtime.functions.times import SECONDS_PER_DAY
from airtime.operators.distributions import scale_min_max
from airtime.operators.sequences import pair_consecutive_rows
from airtime.plans.locations.geos import (
    in_countries,
    filter_measured_geos,
    deduplicate_geos_by_postal_code,
)
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.catalog import write_csv
from airtime.sources.tables import RawTables

# Cache TTL as a fraction of the mean time to a postal code change.
CACHE_FACTOR = 0.8

# Grouping columns for each geographic level of the volatility maps.
GEO_LEVELS = {
    "city": ("geo_city", "geo_country", "geo_latitude", "geo_longitude"),
    "state_point": ("geo_state", "geo_country", "geo_latitude", "geo_longitude"),
    "state": ("geo_state", "geo_country"),
}


def select_pageview_locations(pageviews: DataFrame) -> DataFrame:
    """Select the IP, time and normalized postal code of page views from the measured countries."""
    views = pageviews.filter(F.col("ip_address").isNotNull() & in_countries())
    return views.select(
        "ip_address", "view_time", normalize_postal_code("zip_code").alias("zip_code")
    )


def compute_location_transitions(
    pageviews: DataFrame, changes_only: bool = False
) -> DataFrame:
    """Pair each page view with the previous one from its IP and add the whole days elapsed."""
    views = select_pageview_locations(pageviews)
    order_by = ["view_time", "zip_code"]
    pairs = pair_consecutive_rows(
        views, ["ip_address"], order_by, repeats=not changes_only
    )
    elapsed_micros = F.unix_micros("view_time") - F.unix_micros("prev_view_time")
    transitions = pairs.withColumns(
        {
            "stability_days": F.call_function(
                "div", elapsed_micros, F.lit(SECONDS_PER_DAY * 10**6)
            ),
            "has_changed": ~F.col("zip_code").eqNullSafe(F.col("prev_zip_code")),
        }
    )
    return transitions.filter("has_changed") if changes_only else transitions


def compute_stability(
    pageviews: DataFrame, keys: Sequence[str] = ("ip_address",)
) -> DataFrame:
    """Compute the mean, max and min gap before a postal code change, and change count, per key."""
    changes = compute_location_transitions(pageviews, changes_only=True)
    return changes.groupBy(*keys).agg(
        F.avg("stability_days").alias("avg_stability_days"),
        F.max("stability_days").alias("max_stability_days"),
        F.min("stability_days").alias("min_stability_days"),
        F.count("*").alias("change_count"),
    )


def compute_cache_ttl(
    ip_stability: DataFrame, factor: float = CACHE_FACTOR
) -> DataFrame:
    """Compute one global cache TTL, weighting all IPs equally regardless of their activity."""
    mean_days = F.avg("avg_stability_days")
    return ip_stability.agg(
        F.count("*").alias("addresses"),
        total("change_count").alias("changes"),
        mean_days.alias("avg_stability_days"),
        F.max("max_stability_days").alias("max_stability_days"),
        F.min("min_stability_days").alias("min_stability_days"),
        F.floor(_ttl_days(mean_days, factor)).alias("recommended_cache_days"),
    )


def compute_geo_volatility(
    ip_zip_stats: DataFrame, geos: DataFrame, level: str, factor: float = CACHE_FACTOR
) -> DataFrame:
    """Compute the mean stability and cache TTL of the IPs that moved to each location.

    IPs are pre-aggregated by postal code, so only one row per code is joined to the geo table.
    """
    zip_stats = ip_zip_stats.groupBy(F.col("zip_code").alias("geo_location")).agg(
        F.sum("avg_stability_days").alias("days"),
        F.count("*").alias("pairs"),
        F.sum("change_count").alias("changes"),
    )
    group_columns = GEO_LEVELS[level]
    zip_geos = deduplicate_geos_by_postal_code(filter_measured_geos(geos)).dropna(
        subset=list(group_columns)
    )
    mean_days = F.sum("days") / F.sum("pairs")
    return (
        zip_stats.join(zip_geos, "geo_location")
        .groupBy(*group_columns)
        .agg(
            mean_days.alias("avg_stability_duration"),
            F.sum("pairs").alias("total_ip_count"),
            F.sum("changes").alias("total_change_count"),
            F.bround(_ttl_days(mean_days, factor))
            .cast("bigint")
            .alias("recommended_cache_duration"),
        )
    )


def ip_location_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Compare each page view with the previous one from the same IP address."""
    return compute_location_transitions(RawTables(spark, source)["pageviews"])


def ip_stability_report(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Export stability statistics as CSV for each IP with at least one postal code change."""
    report = checkpoint(compute_stability(RawTables(spark, source)["pageviews"]))
    write_csv(report, resolve_output_dir(spark, target, "ip-stability"))
    return report


def ip_zip_stability(spark: SparkSession, source: str) -> DataFrame:
    """Compute stability statistics per IP address and destination postal code."""
    return compute_stability(
        RawTables(spark, source)["pageviews"], ["ip_address", "zip_code"]
    )


def ip_cache_age(
    spark: SparkSession, source: str, *, factor: float = CACHE_FACTOR
) -> DataFrame:
    """Recommend a global TTL for cached IP-to-postal-code lookups."""
    return compute_cache_ttl(
        compute_stability(RawTables(spark, source)["pageviews"]), factor
    )


def city_ip_volatility(spark: SparkSession, source: str) -> DataFrame:
    """Compute cache TTLs per city, with a min-max scaled `shade` from 0 to 1 for map rendering."""
    return scale_min_max(
        _build_volatility_report(spark, source, "city"),
        "recommended_cache_duration",
        "shade",
    )


def state_point_ip_volatility(spark: SparkSession, source: str) -> DataFrame:
    """Compute cache TTLs and `shade` per state and coordinate, including geos without a city."""
    points = _build_volatility_report(spark, source, "state_point")
    return scale_min_max(points, "recommended_cache_duration", "shade")


def state_ip_volatility(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Export cache TTLs per state or province as CSV."""
    summary = _build_volatility_report(spark, source, "state")
    write_csv(summary, resolve_output_dir(spark, target, "state-volatility"))
    return summary


def _build_volatility_report(spark: SparkSession, source: str, level: str) -> DataFrame:
    geos = RawTables(spark, source)["geos"]
    return checkpoint(
        compute_geo_volatility(ip_zip_stability(spark, source), geos, level)
    )


def _ttl_days(mean_days: ColumnOrName, factor: float) -> Column:
    """Return the TTL in days, rounded to nine decimals.

    This removes floating-point error due to summation order before callers round to whole days.
    """
    return F.round(as_column(mean_days) * factor, 9)
