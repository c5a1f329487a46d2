"""Enrich encodings with the account, advertiser and rate used to bill them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.joins import lookup_join
from airtime.plans.catalogue.accounts import link_accounts
from airtime.plans.catalogue.advertisers import matched_encodings
from airtime.plans.crm.objects import get_rate_cards
from airtime.session import resolve_output_dir
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables

log = logging.getLogger(__name__)

DELETED_FLAGS = ("format_deleted", "customer_deleted", "profile_deleted")

MATCHED_COLUMNS = (
    "encoding_id format_id encoder_id status encoded_timestamp isci product_code advertiser "
    "ad_prod_campaign sfdc_advertiser_id sfdc_advertiser_name match_type sfdc_rate_card_id "
    "rule_account_id"
).split()

RESULT_COLUMNS = (
    "encoding_id format_id sfdc_account_id sfdc_advertiser_id sfdc_rate_card_id currency "
    "billing_type unit_rate format_deleted customer_deleted profile_deleted"
).split()


def add_encoding_owners(tables: RawTables) -> DataFrame:
    """Return every encoding with its advertiser and the account linked to its format.

    Advertisers are matched using the rules of all accounts.
    """
    formats = tables["formats"].select("format_id", "customer_id", *DELETED_FLAGS)
    format_accounts = link_accounts(formats, tables["crm_records"]).drop(
        "linked_accounts"
    )
    return lookup_join(
        matched_encodings(tables).select(*MATCHED_COLUMNS), format_accounts, "format_id"
    )


def attach_rates(encodings: DataFrame, crm_records: DataFrame) -> DataFrame:
    """Join rate card terms, but only where the matched rule belongs to the billed account."""
    rate_cards = get_rate_cards(crm_records).select(
        F.col("sfdc_rate_card_id").alias("_card"),
        "currency",
        "billing_type",
        F.col("rate").alias("unit_rate"),
    )
    is_same_account = F.col("rule_account_id") == F.col("sfdc_account_id")
    join_key = F.when(is_same_account, F.col("sfdc_rate_card_id"))
    return lookup_join(
        encodings.withColumn("_card", join_key), rate_cards, "_card"
    ).drop("_card")


def build_rated_encodings(tables: RawTables) -> DataFrame:
    """Return every encoding with its account, advertiser and rate."""
    return attach_rates(add_encoding_owners(tables), tables["crm_records"])


def rated_encodings_table(spark: SparkSession, base_dir: str) -> LakeTable:
    """Return the rated encodings table that `billing_encodings_rebuild` writes under `base_dir`."""
    return LakeTable(spark, f"{base_dir}/rated")


def billing_encodings_rebuild(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite the matched and rated encodings tables, and log the unmatched counts."""
    tables = RawTables(spark, source)
    output_dir = resolve_output_dir(spark, target, "billing-encodings")
    encodings = LakeTable(spark, f"{output_dir}/matched").replace(
        add_encoding_owners(tables)
    )
    rated_encodings = rated_encodings_table(spark, output_dir).replace(
        attach_rates(encodings, tables["crm_records"])
    )

    unmatched_counts = encodings.agg(
        F.count_if(F.col("sfdc_advertiser_id").isNull()),
        F.count_if(F.col("sfdc_account_id").isNull()),
    )
    log.info(
        "%d encodings have no advertiser and %d have no account",
        *unmatched_counts.first(),
    )
    return rated_encodings.select(*RESULT_COLUMNS)
