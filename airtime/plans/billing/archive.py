"""Archive billable airings by broadcast month and aggregate their gross detection counts."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.numbers import total
from airtime.functions.times import to_month_indexes
from airtime.operators.joins import flag_matches, lookup_join, with_group_totals
from airtime.plans.airings.detections import (
    SATELLITE_CARRIERS,
    get_airings_with_broadcast_week,
)
from airtime.plans.billing.encodings import (
    DELETED_FLAGS,
    add_encoding_owners,
    build_rated_encodings,
    rated_encodings_table,
)
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.lake import LakeTable, Partition
from airtime.sources.tables import RawTables

AIRING_COLUMNS = (
    "occurrence_id encoding_id date_time broadcaster_id bcw_index bcm_index".split()
)
RATE_COLUMNS = "sfdc_account_id sfdc_advertiser_id sfdc_rate_card_id unit_rate".split()

# Aggregation levels for monthly gross airing totals, mapped to their grouping columns.
TOTAL_LEVELS = {
    "advertiser": "sfdc_advertiser_id",
    "format": "format_id",
    "account": "sfdc_account_id",
}


def is_active() -> Column:
    """Check that the format, customer and profile deleted flags are all false (not null)."""
    return reduce(and_, (F.col(flag).eqNullSafe(False) for flag in DELETED_FLAGS))


def flag_satellite(airings: DataFrame, channels: DataFrame) -> DataFrame:
    """Add `is_satellite`, true if any of the broadcaster's channels is on a satellite carrier."""
    satellite_channels = channels.filter(F.col("dma_name").isin(*SATELLITE_CARRIERS))
    return flag_matches(airings, satellite_channels, "broadcaster_id", "is_satellite")


def gross_detections(counts: DataFrame) -> DataFrame:
    """Sum active encodings' `airings` by month, account, advertiser, format and satellite flag."""
    keys = (
        "bcm_index",
        "sfdc_account_id",
        "sfdc_advertiser_id",
        "format_id",
        "is_satellite",
    )
    return (
        counts.filter(is_active())
        .groupBy(*keys)
        .agg(F.sum("airings").alias("gross_detections"))
    )


def add_detection_totals(gross_counts: DataFrame) -> DataFrame:
    """Add monthly totals by advertiser, format and account, with and without satellite airings."""
    gross_counts = checkpoint(gross_counts)
    is_terrestrial = ~F.col("is_satellite")
    aggregations = {
        ("bcm_index", key): [
            total("gross_detections").alias(f"{level}_total"),
            total("gross_detections", is_terrestrial).alias(
                f"{level}_total_no_satellite"
            ),
        ]
        for level, key in TOTAL_LEVELS.items()
    }
    total_columns = (
        f"{level}_total{suffix}"
        for suffix in ("", "_no_satellite")
        for level in TOTAL_LEVELS
    )
    return with_group_totals(gross_counts, aggregations).select(
        *gross_counts.columns, *total_columns
    )


def get_billable_airings(
    tables: RawTables,
    rated_encodings: DataFrame,
    months: Sequence[Decimal] | None = None,
) -> DataFrame:
    """Return airings in the given broadcast months, inner joined to encoding owners and rates."""
    owners = rated_encodings.select(
        "encoding_id", "format_id", *RATE_COLUMNS, *DELETED_FLAGS
    )
    return lookup_join(
        get_airings_with_broadcast_week(tables, months), owners, "encoding_id", "inner"
    )


def archive_billing(
    tables: RawTables,
    rated_encodings: DataFrame,
    output_dir: str,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite `months`, or all months, in the archive and gross summary; return the archive.

    The partition of a month without airings is cleared. If a correction moves an airing into a
    loaded month, it is removed from its previous partition, which is otherwise not restated. The
    working table is overwritten with the last month loaded.
    """
    spark = tables.spark
    archive = LakeTable(
        spark, f"{output_dir}/archive", ["bcm_index"], sort_by=["occurrence_id"]
    )
    summary = LakeTable(spark, f"{output_dir}/gross_summary", ["bcm_index"])

    def write_summary(airings: DataFrame, partitions: set[Partition]) -> None:
        counts = flag_satellite(airings, tables["channels"]).withColumn(
            "airings", F.lit(1)
        )
        summary.replace_periods(
            add_detection_totals(gross_detections(counts)), partitions
        )

    if months is None:
        archive.replace(get_billable_airings(tables, rated_encodings))
        write_summary(archive.read(), summary.partitions())
        last_partition = sorted(archive.partitions())[-1:]
    else:
        month_indexes = to_month_indexes(months)
        partitions = [(index,) for index in month_indexes]
        loaded_partitions = archive.replace_periods(
            get_billable_airings(tables, rated_encodings, month_indexes), partitions
        )
        remaining_rows, stale_partitions = archive.without_moved(
            loaded_partitions, "occurrence_id"
        )
        write_summary(
            archive.read(loaded_partitions).unionByName(remaining_rows),
            loaded_partitions | stale_partitions,
        )
        if stale_partitions:
            archive.replace_periods(remaining_rows, stale_partitions)
        last_partition = partitions[-1:]
    LakeTable(spark, f"{output_dir}/working").replace(archive.read(last_partition))
    return archive.read()


def billing_archive_load(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    months: Sequence[str] | None = None,
    restate: Sequence[str] = settings.RESTATED_MONTHS,
    encodings: str | None = None,
) -> DataFrame:
    """Archive the airings of the given broadcast `months`, overwriting their partitions.

    Without `months`, run a full load and then reload the `restate` months. `encodings` is an
    output directory of `billing_encodings_rebuild` to read instead of matching the encodings
    again.
    """
    tables = RawTables(spark, source)
    output_dir = resolve_output_dir(spark, target, "billing-archive")
    if encodings:
        rated_encodings = rated_encodings_table(spark, encodings).read()
    else:
        rated_encodings = rated_encodings_table(spark, output_dir).replace(
            build_rated_encodings(tables)
        )

    archive = archive_billing(tables, rated_encodings, output_dir, months)
    if months is None and restate:
        archive = archive_billing(tables, rated_encodings, output_dir, restate)
    return archive.select(*AIRING_COLUMNS, *RATE_COLUMNS)


def gross_detection_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count gross airings by broadcast month, account, advertiser and format, and add totals."""
    tables = RawTables(spark, source)
    counts = (
        flag_satellite(get_airings_with_broadcast_week(tables), tables["channels"])
        .groupBy("bcm_index", "encoding_id", "is_satellite")
        .agg(F.count("*").alias("airings"))
    )
    counts_with_owners = lookup_join(
        counts, add_encoding_owners(tables), "encoding_id", "inner"
    )
    return add_detection_totals(gross_detections(counts_with_owners))
