"""Build the billing master (every airing in the lake with its rate) and purchase order usage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.numbers import total
from airtime.functions.times import normalize_months, to_month_indexes, to_utc_date
from airtime.operators.columns import RunMetadata, add_audit_columns
from airtime.operators.joins import lookup_join
from airtime.plans.airings.detections import get_latest_detections
from airtime.plans.airings.lake import (
    airings_table,
    join_airings_to_catalogue,
    enrich_airings,
)
from airtime.plans.catalogue.advertisers import matched_encodings
from airtime.plans.catalogue.lake import build_encodings, catalogue_table
from airtime.plans.crm.objects import (
    get_advertiser_rules,
    purchase_orders,
    get_rate_cards,
)
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables

MASTER_ROWS_PER_FILE = 10_000_000

AIRING_COLUMNS = (
    "occurrence_id clone_seq bcm_index bcw_index encoding_id date_time affiliate callsign dma_name "
    "isci format_id sfdc_account_id sfdc_advertiser_id"
).split()

ENCODING_COLUMNS = (
    "encoding_id encoded_timestamp encoder_group_id encoder_id isci format_id sfdc_account_id "
    "sfdc_advertiser_id segments_month_label"
).split()

RESULT_COLUMNS = (
    "occurrence_id clone_seq bcm_index encoding_id date_time callsign isci sfdc_account_id "
    "sfdc_advertiser_id match_type sfdc_rate_card_id rate_card_name currency billing_type "
    "unit_rate record_last_audit_id"
).split()


def build_billing_master(airings: DataFrame, crm_records: DataFrame) -> DataFrame:
    """Join each row of the airings fact table to its advertiser's match type and rate card."""
    rules = get_advertiser_rules(crm_records).select(
        "sfdc_advertiser_id", "match_type", "sfdc_rate_card_id"
    )
    rate_cards = (
        get_rate_cards(crm_records).drop("tiers").withColumnRenamed("rate", "unit_rate")
    )
    advertiser_rates = lookup_join(rules, rate_cards, "sfdc_rate_card_id")
    return lookup_join(
        airings.select(*AIRING_COLUMNS), advertiser_rates, "sfdc_advertiser_id"
    )


def add_order_usage(
    orders: DataFrame, airings: DataFrame, encodings: DataFrame
) -> DataFrame:
    """Add an `airings` count to each purchase order, matching on advertiser, format and date range.

    Airings are pre-aggregated by day, once under their format and once under an "any" wildcard, so
    an order joins to at most one row per day however many formats and airings its advertiser has.
    """
    advertiser_key = "sfdc_advertiser_id"
    day = F.col("day")
    encoding_counts = airings.groupBy(
        "encoding_id", to_utc_date("date_time").alias("day")
    ).count()
    encoding_advertisers = encodings.select(
        "encoding_id", advertiser_key, "format_id"
    ).dropna(subset=[advertiser_key])
    any_format = F.lit("any")
    format_key = F.col("format_id").cast("string")
    daily_counts = (
        lookup_join(encoding_counts, encoding_advertisers, "encoding_id", "inner")
        .withColumn(
            "scope", F.explode(F.array_compact(F.array(any_format, format_key)))
        )
        .groupBy(advertiser_key, "scope", day)
        .agg(F.sum("count").alias("count"))
    )
    in_date_range = day.between(
        F.coalesce("start_date", day), F.coalesce("end_date", day)
    )
    scoped_orders = orders.withColumn("scope", F.coalesce(format_key, any_format))
    daily_usage = lookup_join(
        scoped_orders, daily_counts, [advertiser_key, "scope"], where=in_date_range
    )
    return daily_usage.groupBy(*orders.columns).agg(total("count").alias("airings"))


def billing_master_build(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    months: Sequence[str] | None = None,
    catalogue: str | None = None,
    airings: str | None = None,
) -> DataFrame:
    """Overwrite the given broadcast `months` of the billing master, or the whole table.

    An airing that has moved into those months is removed from its previous partition. Also writes
    the encodings, partitioned by calendar month of encoding, and the active purchase orders.
    `catalogue` and `airings` are directories of published lake tables to read instead of
    rebuilding them.
    """
    tables = RawTables(spark, source)
    crm_records = tables["crm_records"]
    output_dir = resolve_output_dir(spark, target, "billing")
    run_metadata = RunMetadata()
    encodings = (
        catalogue_table(spark, catalogue).read()
        if catalogue
        else build_encodings(tables)
    )
    encodings = checkpoint(encodings.select(*ENCODING_COLUMNS))
    if airings:
        airings_fact = airings_table(spark, airings).read()
    else:
        airings_fact = enrich_airings(
            join_airings_to_catalogue(tables, encodings), tables
        )

    monthly_encodings = encodings.withColumnRenamed(
        "segments_month_label", "encoded_month"
    )
    month_labels = normalize_months(months or ())
    month_indexes = to_month_indexes(months or ())
    if months is not None:
        airings_fact = airings_fact.filter(F.col("bcm_index").isin(month_indexes))
        monthly_encodings = monthly_encodings.filter(
            F.col("encoded_month").isin(month_labels)
        )

    master_table = LakeTable(
        spark,
        f"{output_dir}/master",
        partition_by=["bcm_index"],
        sort_by=["sfdc_account_id", "sfdc_advertiser_id", "occurrence_id", "clone_seq"],
        max_rows_per_file=MASTER_ROWS_PER_FILE,
    )
    master_rows = add_audit_columns(
        build_billing_master(airings_fact, crm_records), "record", run_metadata
    )
    encodings_table = LakeTable(spark, f"{output_dir}/encodings", ["encoded_month"])
    if months is None:
        master_table.replace(master_rows)
        encodings_table.replace(
            add_audit_columns(monthly_encodings, "record", run_metadata)
        )
    else:
        loaded_partitions = master_table.replace_periods(
            master_rows, [(index,) for index in month_indexes]
        )
        remaining_rows, stale_partitions = master_table.without_moved(
            loaded_partitions, "occurrence_id"
        )
        if stale_partitions:
            master_table.replace_periods(remaining_rows, stale_partitions)
        encodings_table.replace_periods(
            add_audit_columns(monthly_encodings, "record", run_metadata),
            [(label,) for label in month_labels],
        )
    orders = add_audit_columns(purchase_orders(crm_records), "record", run_metadata)
    LakeTable(spark, f"{output_dir}/purchase_orders").replace(orders)
    return master_table.read().select(*RESULT_COLUMNS)


def active_purchase_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the active purchase orders with the number of airings each one covers."""
    tables = RawTables(spark, source)
    orders = purchase_orders(tables["crm_records"])
    return add_order_usage(
        orders, get_latest_detections(tables["detections"]), matched_encodings(tables)
    )
