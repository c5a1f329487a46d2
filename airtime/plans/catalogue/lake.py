"""Full and incremental loads of the creative catalogue lake table."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.codes import id_bucket
from airtime.functions.text import placeholder_to_null
from airtime.functions.times import date_segments, to_utc_date
from airtime.operators.changes import filter_new_or_changed
from airtime.operators.columns import RunMetadata, flatten_attributes, add_audit_columns
from airtime.operators.joins import lookup_join
from airtime.plans.catalogue.accounts import link_accounts
from airtime.plans.catalogue.advertisers import MATCH_COLUMNS, match_codes_to_rules
from airtime.plans.catalogue.encodings import (
    derive_codes,
    filter_encoded_versions,
    get_latest_versions,
    version_order,
)
from airtime.plans.crm.objects import get_advertiser_rules
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables

log = logging.getLogger(__name__)

NOT_A_CLONE = -11
DEFAULT_MEDIA = "TV"

FORMAT_COLUMNS = (
    "format_id format_name format_deleted customer_id customer_name customer_deleted "
    "profile_id profile_name profile_deleted"
).split()

RESULT_COLUMNS = (
    "encoding_id format_id format_name profile_name sfdc_account_id sfdc_advertiser_id isci "
    "product_code advertiser ad_prod_campaign length_in_seconds aeis_id clone_of segments_month "
    "segments_media format_id_group billing_last_audit_id"
).split()


def catalogue_table(spark: SparkSession, path: str) -> LakeTable:
    """Return the catalogue table, partitioned by format ID bucket and sorted by year and format."""
    return LakeTable(
        spark,
        path,
        partition_by=["format_id_group"],
        sort_by=["segments_year", "format_id", "encoding_id"],
    )


def build_encoding_attributes(versions: DataFrame) -> DataFrame:
    """Return the latest version of each encoding with the derived columns that need no join."""
    flattened = flatten_attributes(derive_codes(versions)).withColumns(
        {
            "aeis_id": F.array_min("aeis_ids"),
            "clone_of": F.coalesce("clone_of", F.lit(NOT_A_CLONE)),
        }
    )
    media = F.coalesce(
        placeholder_to_null("attributes_media_type"), F.lit(DEFAULT_MEDIA)
    )
    return get_latest_versions(flattened.drop("aeis_ids")).withColumns(
        {
            **date_segments(to_utc_date("encoded_timestamp")),
            "segments_media": media,
            "format_id_group": id_bucket("format_id"),
        }
    )


def build_catalogue_rows(
    versions: DataFrame, formats: DataFrame, crm: DataFrame
) -> DataFrame:
    """Enrich `build_encoding_attributes` output with format, account and account-scoped advertiser.

    Lookups run on the distinct code combinations, so the wide rows are joined only once.
    """
    codes = derive_codes(versions).select(*MATCH_COLUMNS).distinct()
    with_accounts = lookup_join(
        codes, link_accounts(formats.select(*FORMAT_COLUMNS), crm), "format_id"
    )
    with_advertisers = match_codes_to_rules(
        with_accounts, get_advertiser_rules(crm), account_scoped=True
    ).drop("rule_account_id")
    return lookup_join(
        build_encoding_attributes(versions),
        with_advertisers,
        MATCH_COLUMNS,
        nulls_match=True,
    )


def build_encodings(tables: RawTables) -> DataFrame:
    """Build the catalogue: one row per encoded ad with its codes, format, account and advertiser."""
    versions = filter_encoded_versions(tables["encodings"])
    return build_catalogue_rows(versions, tables["formats"], tables["crm_records"])


def reconcile_matches(catalogue: DataFrame, encodings: DataFrame) -> None:
    """Raise unless matched and unmatched `catalogue` rows sum to the number of encoded ads."""
    has_advertiser = F.col("sfdc_advertiser_id").isNotNull()
    counts = catalogue.agg(F.count_if(has_advertiser), F.count_if(~has_advertiser))
    count_subquery = (
        filter_encoded_versions(encodings)
        .select(F.count_distinct("encoding_id"))
        .scalar()
    )
    matched_count, unmatched_count, expected_count = counts.withColumn(
        "kept", count_subquery
    ).first()
    log.info(
        "catalogue: %d encodings with an advertiser, %d without",
        matched_count,
        unmatched_count,
    )
    if matched_count + unmatched_count != expected_count:
        raise RuntimeError(
            f"{matched_count} rows matched and {unmatched_count} not, but {expected_count} encodings"
        )


def merge_new_encodings(
    lake: LakeTable, encodings: DataFrame, run: RunMetadata
) -> None:
    """Upsert into `lake` the encodings that are new or have changed since they were loaded.

    The first run is a full load. Later runs skip versions with a null `encoded_timestamp`. Each row
    records the `load_action` of the run that wrote it, and an interrupted run is safe to retry.
    """
    versions = filter_encoded_versions(encodings)
    if lake.was_completed():
        timestamped_versions = versions.filter(F.col("encoded_timestamp").isNotNull())
        changes = filter_new_or_changed(
            timestamped_versions,
            lake.read(),
            "encoding_id",
            "last_updated",
            "billing_last_updated",
        )
    else:
        changes = versions.withColumn("was_loaded", F.lit(False))
    action = F.when(F.col("was_loaded"), "updated").otherwise("inserted")
    rows = build_encoding_attributes(
        changes.withColumn("load_action", action).drop("was_loaded")
    )
    lake.replace_keys(add_audit_columns(rows, "billing", run), "encoding_id")


def update_catalogue(
    lake: LakeTable, encodings: DataFrame, formats: DataFrame, crm: DataFrame
) -> DataFrame:
    """Upsert encodings that are missing or outdated in `lake`, and return each row's load action.

    Incoming versions are compared with the stored version rather than the load time, so
    late-arriving versions are still picked up.
    """
    versions = filter_encoded_versions(encodings)
    stored_versions = lake.read_or(versions.limit(0)).select(
        "encoding_id", version_order().alias("_stored")
    )
    is_new = F.col("_stored").isNull()
    is_newer = version_order() > F.col("_stored")
    changes = lookup_join(versions, stored_versions, "encoding_id").filter(
        is_new | is_newer
    )
    changes = changes.withColumn(
        "load_action", F.when(is_new, "inserted").otherwise("updated")
    )
    run = RunMetadata()
    rows = build_catalogue_rows(checkpoint(changes.drop("_stored")), formats, crm)
    lake.replace_keys(add_audit_columns(rows, "billing", run), "encoding_id")
    return _get_load_actions(lake, run)


def encodings_lake_load(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    schema_folder: str | None = None,
) -> DataFrame:
    """Rebuild the creative catalogue and publish it as a partitioned table."""
    tables = RawTables(spark, source, verify=True, schema_folder=schema_folder)
    lake = catalogue_table(spark, resolve_output_dir(spark, target, "catalogue"))
    rows = build_encodings(tables).withColumn("load_action", F.lit("inserted"))
    validate = partial(reconcile_matches, encodings=tables["encodings"])
    return lake.replace(add_audit_columns(rows, "billing"), validate).select(
        *RESULT_COLUMNS
    )


def encodings_lake_update(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Upsert new and changed encodings, with accounts and advertisers, into the catalogue."""
    tables = RawTables(spark, source, verify=True)
    lake = catalogue_table(spark, resolve_output_dir(spark, target, "catalogue"))
    return update_catalogue(
        lake, tables["encodings"], tables["formats"], tables["crm_records"]
    )


def encodings_incremental_load(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    first_load: datetime = settings.FIRST_CATALOGUE_LOAD_TIME,
) -> DataFrame:
    """Incrementally load an encodings-only lake table and return each row's action for this run.

    If the table does not exist yet, it is initialized with the encodings as of `first_load`.
    """
    encodings = RawTables(spark, source, verify=True)["encodings"]
    lake = catalogue_table(spark, resolve_output_dir(spark, target, "encodings"))
    if not lake.was_completed():
        initial_encodings = encodings.filter(F.col("last_updated") <= F.lit(first_load))
        merge_new_encodings(lake, initial_encodings, RunMetadata(run_time=first_load))
    run = RunMetadata()
    merge_new_encodings(lake, encodings, run)
    return _get_load_actions(lake, run)


def _get_load_actions(lake: LakeTable, run: RunMetadata) -> DataFrame:
    is_current_run = F.col("billing_last_audit_id") == run.run_id
    action = F.when(is_current_run, F.col("load_action")).otherwise("kept")
    return lake.read().select(
        "encoding_id",
        "format_id",
        "last_updated",
        "last_audit_id",
        action.alias("load_action"),
    )
