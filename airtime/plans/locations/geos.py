"""Geo lookups by postal code and market (DMA)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.operators.joins import lookup_join
from airtime.operators.ranking import deduplicate

# The measured countries. The session feed uses codes and the geo table uses names.
COUNTRY_CODES = ("us", "ca")
COUNTRY_NAMES = ("United States", "Canada")


def in_countries(codes: Sequence[str] = COUNTRY_CODES) -> Column:
    """Return a predicate that matches sessions or page views from the given countries."""
    return F.col("neustar_country").isin(*codes)


def filter_measured_geos(geos: DataFrame) -> DataFrame:
    """Filter the geo table to the measured countries."""
    return geos.filter(F.col("geo_country").isin(*COUNTRY_NAMES))


def deduplicate_geos_by_postal_code(geos: DataFrame) -> DataFrame:
    """Return the `zip` rows, which are assumed to be unique by postal code (`geo_location`)."""
    return geos.filter(F.col("geo_type") == "zip")


def deduplicate_geos_by_market(geos: DataFrame) -> DataFrame:
    """Return one `dma` row per market ID (`geo_neustar_id`)."""
    return deduplicate(
        geos.filter(F.col("geo_type") == "dma"), ["geo_neustar_id"], ["geo_location"]
    )


def attach_geo(sessions: DataFrame, geos: DataFrame) -> DataFrame:
    """Join geo columns to each session by postal code, falling back to its market.

    All `geo_` columns come from the same geo row and are null for unmatched sessions.
    """
    measured_geos = filter_measured_geos(geos)
    geo_struct = F.struct(*geos.columns)
    zips = deduplicate_geos_by_postal_code(measured_geos).select(
        F.col("geo_location").alias("zip_code"), geo_struct.alias("_zip")
    )
    markets = deduplicate_geos_by_market(measured_geos).select(
        F.col("geo_neustar_id").alias("neustar_dma_id"), geo_struct.alias("_market")
    )
    joined = lookup_join(
        lookup_join(sessions, zips, "zip_code"), markets, "neustar_dma_id"
    )
    resolved_geo = F.coalesce("_zip", F.when(in_countries(), F.col("_market")))
    return joined.withColumn("_place", resolved_geo).select(
        *sessions.columns, "_place.*"
    )
