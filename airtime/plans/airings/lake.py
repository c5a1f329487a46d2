"""The airings fact table: airings and their clones with channel, market, creative and week."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.times import (
    date_segments,
    next_month_start,
    date_partition_columns,
    to_utc_date,
)
from airtime.operators.calendars import join_broadcast_calendar, broadcast_year_columns
from airtime.operators.cleaning import apply_defaults
from airtime.operators.columns import select_schema, add_audit_columns
from airtime.operators.joins import lookup_join
from airtime.plans.airings.detections import (
    AIRING_DEFAULTS,
    SOURCE_ENCODING_COLUMN,
    build_clone_mapping,
    expand_clones,
    get_latest_detections_by_date,
    get_primary_channels,
    deduplicate_shows,
)
from airtime.plans.catalogue.lake import build_encodings, catalogue_table
from airtime.plans.locations.geos import deduplicate_geos_by_market
from airtime.session import resolve_output_dir, setting
from airtime.sources.lake import Replica, LakeTable, Partition, publish
from airtime.sources.schema_files import load_bundled_schema, read_schema_file
from airtime.sources.tables import RawTables

MEDIA = "TV"

# Target shuffle partition size per write task, unless the session already sets one. Rows grow
# severalfold between the shuffle and the task's sort, which should not spill to disk.
TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
TASK_BYTES = "32m"

WEEK_COLUMNS = ("bcw_id", "bcw_index", "bcm_index", "bcw_start_date", "bcw_end_date")

RESULT_COLUMNS = (
    "occurrence_id clone_seq encoding_id date_time cost tv_show_id group_occurrence_id callsign "
    "dma_name dma_rank neustar_id geo_country isci sfdc_account_id sfdc_advertiser_id "
    "length_in_seconds bcw_index bcm_index segments_date week_within_month"
).split()


def airings_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the fact table, partitioned by year, month and week and sorted by day and airing."""
    return LakeTable(
        spark,
        path,
        partition_by=["year", "month", "week_within_month"],
        sort_by=["segments_date", "occurrence_id", "clone_seq"],
    )


def add_airing_periods(airings_df: DataFrame) -> DataFrame:
    """Derive reporting periods and partition columns from `date_time`; apply sentinel defaults."""
    day = to_utc_date("date_time")
    derived_columns = {
        **date_segments(day),
        **date_partition_columns(day),
        "segments_media": F.lit(MEDIA),
    }
    return apply_defaults(airings_df, AIRING_DEFAULTS).withColumns(derived_columns)


def join_airings_to_catalogue(
    tables: RawTables,
    catalogue: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the airings dated in [`start`, `end`) and their clones, joined to the catalogue.

    The catalogue is joined to the clone mapping first, so the airings are shuffled by encoding
    only once.
    """
    joined_df = build_clone_mapping(tables["encodings"]).join(
        catalogue, "encoding_id", "full"
    )
    clone_mapping_df = joined_df.withColumn(
        SOURCE_ENCODING_COLUMN, F.coalesce(SOURCE_ENCODING_COLUMN, "encoding_id")
    )
    return expand_clones(
        get_latest_detections_by_date(tables["detections"], start, end),
        clone_mapping_df,
    )


def enrich_airings(airings_df: DataFrame, tables: RawTables) -> DataFrame:
    """Add channel, market, week and reporting periods, dropping airings outside the calendar."""
    markets_df = deduplicate_geos_by_market(tables["geos"])
    channels_df = lookup_join(
        get_primary_channels(tables["channels"]),
        markets_df,
        {"neustar_id": "geo_neustar_id"},
    )
    airings_df = lookup_join(airings_df, channels_df, "broadcaster_id")
    airings_df = join_broadcast_calendar(
        airings_df, "date_time", tables["broadcast_weeks"], WEEK_COLUMNS
    )
    return add_airing_periods(airings_df.withColumns(broadcast_year_columns()))


def detections_lake_load(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    target_without_geo: str | None = None,
    optional_targets: Sequence[str] = (),
    start: date | None = None,
    end: date | None = None,
    catalogue: str | None = None,
    with_shows: bool = False,
    schema_file: str | None = None,
    schema_folder: str | None = None,
) -> DataFrame:
    """Publish the airings fact table, a replica without geo columns, and any optional replicas.

    Month partitions are overwritten in full, so the range [`start`, `end`) is widened to whole
    months, and an airing that has moved into the range is deleted from its old month. `catalogue`
    is the path of a published catalogue to use instead of rebuilding it. `schema_file` overrides
    the output schema, which may include show columns if `with_shows` is true.
    """
    start = start and start.replace(day=1)
    end = end and next_month_start(end - timedelta(days=1))
    tables = RawTables(spark, source, verify=True, schema_folder=schema_folder)
    catalogue_df = (
        catalogue_table(spark, catalogue).read()
        if catalogue
        else build_encodings(tables)
    )
    airings_df = join_airings_to_catalogue(tables, catalogue_df, start, end)
    if with_shows:
        airings_df = lookup_join(
            airings_df, deduplicate_shows(tables["shows"]), "tv_show_id"
        )

    # Half of the columns come from small tables or the date, so add them after the last shuffle.
    lake_table = airings_table(spark, resolve_output_dir(spark, target, "airings"))
    clustered_df = lake_table.cluster(
        airings_df.withColumns(date_partition_columns(to_utc_date("date_time")))
    )
    output_df = enrich_airings(clustered_df, tables)

    schema = (
        read_schema_file(spark, schema_file)
        if schema_file
        else load_bundled_schema("airings")
    )
    replicas = [
        Replica(
            target_without_geo or f"{lake_table.path}_without_geo", omit_prefix="geo_"
        ),
        *(Replica(path, optional=True) for path in optional_targets),
    ]
    output_df = select_schema(add_audit_columns(output_df, "billing"), schema)
    month_partitions = _list_month_partitions(lake_table, start, end)
    with setting(
        spark, TASK_BYTES_SETTING, spark.conf.get(TASK_BYTES_SETTING, TASK_BYTES)
    ):
        publish(
            lake_table,
            output_df,
            replicas,
            periods=month_partitions,
            depth=2,
            clustered=True,
        )
    if start or end:
        remaining_df, stale_partitions = lake_table.without_moved(
            _list_month_partitions(lake_table, start, end), "occurrence_id"
        )
        if stale_partitions:
            publish(
                lake_table, remaining_df, replicas, periods=stale_partitions, depth=2
            )
    return lake_table.read().select(*(schema.names if schema_file else RESULT_COLUMNS))


def _list_month_partitions(
    lake_table: LakeTable, start: date | None, end: date | None
) -> set[Partition]:
    return {
        (year, month)
        for year, month in lake_table.partitions(depth=2)
        if (start or date.min) <= date(int(year), int(month), 1) < (end or date.max)
    }
