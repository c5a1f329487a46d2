"""Approximate IP address aggregates, using sketches whose size is independent of cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName
from airtime.functions.times import format_month, to_utc_date
from airtime.plans.locations.geos import in_countries
from airtime.plans.locations.stability import compute_stability
from airtime.sources.tables import RawTables

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Bounds the rank error at 0.01 percent.
QUANTILE_ACCURACY = 10_000

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
REACH_PRECISION = 14


def approx_ip_stability_quantiles(
    spark: SparkSession, source: str, *, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of mean stability days per IP, overall and by change count band."""
    change_count = F.col("change_count")
    band = F.when(change_count == 1, "1").when(change_count < 5, "2-4").otherwise("5+")
    ip_stability = compute_stability(RawTables(spark, source)["pageviews"])
    quantiles = F.percentile_approx(
        "avg_stability_days",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    band_stats = (
        ip_stability.withColumn("change_band", _explode_with_subtotal(band))
        .groupBy("change_band")
        .agg(F.count("*").alias("addresses"), quantiles.alias("days"))
    )
    days_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "days")
    exploded = band_stats.select(
        "*", F.explode(days_by_percentile).alias("percentile_no", "stability_days")
    )
    return exploded.select(
        "change_band", "percentile_no", "addresses", "stability_days"
    )


def approx_market_reach(spark: SparkSession, source: str) -> DataFrame:
    """Count page views and estimate distinct IPs per state and month, with subtotals.

    One HyperLogLog sketch is built per state and month; subtotals merge those sketches.
    """
    views = RawTables(spark, source)["pageviews"].dropna(
        subset=["ip_address", "neustar_state"]
    )
    month = F.trunc(to_utc_date("view_time"), "month").alias("month")
    sketches = (
        views.filter(in_countries())
        .groupBy("neustar_country", "neustar_state", month)
        .agg(
            F.count("*").alias("page_views"),
            F.hll_sketch_agg(F.xxhash64("ip_address"), REACH_PRECISION).alias("sketch"),
        )
    )
    return (
        sketches.withColumn(
            "area",
            _explode_with_subtotal(
                F.concat_ws("/", "neustar_country", "neustar_state")
            ),
        )
        .withColumn("view_month", _explode_with_subtotal(format_month("month")))
        .groupBy("area", "view_month")
        .agg(
            F.sum("page_views").alias("page_views"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("addresses"),
        )
    )


def _explode_with_subtotal(label: ColumnOrName) -> Column:
    """Explode each row into two: one with its own label and one with the subtotal label `all`."""
    return F.explode(F.array(label, F.lit("all")))
