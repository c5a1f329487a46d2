"""Select objects from the CRM snapshot and map them to the library's column names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.columns import normalize_crm_names, prefix_columns
from airtime.operators.joins import lookup_join
from airtime.sources.tables import RawTables


def select_crm_object(crm: DataFrame, object_name: str, *fields: str) -> DataFrame:
    """Select `id` and `fields` from one object's records, keeping the CRM field names."""
    return crm.filter(F.col("object_name") == object_name).select("id", *fields)


def get_accounts(crm: DataFrame) -> DataFrame:
    """Return the billing accounts."""
    records = select_crm_object(crm, "account", "name")
    return normalize_crm_names(records, "sfdc_account_id", "sfdc_account_name")


def get_advertiser_rules(crm: DataFrame) -> DataFrame:
    """Return the advertiser records, each of which defines a rule for matching encodings."""
    records = select_crm_object(
        crm,
        "advertiser",
        "name",
        "account__c",
        "match_type__c",
        "format_id__c",
        "enc_product_code__c",
        "enc_advertiser__c",
        "product_code_list__c",
        "related_rate_card__c",
    )
    return normalize_crm_names(records, "sfdc_advertiser_id", "sfdc_advertiser_name")


def get_rate_cards(crm: DataFrame) -> DataFrame:
    """Return the rate cards with their `currency`, `billing_type`, unit `rate` and `tiers`."""
    fields = ("name", "currency__c", "billing_type__c", "rate__c", "tiers__c")
    records = select_crm_object(crm, "rate_card", *fields)
    return normalize_crm_names(records, "sfdc_rate_card_id", "rate_card_name")


def purchase_orders(crm: DataFrame) -> DataFrame:
    """Return the active purchase orders."""
    return crm.filter(
        (F.col("object_name") == "purchase_order") & F.col("active_po__c")
    ).select(
        F.col("id").alias("purchase_order_id"),
        F.col("name").alias("po_number"),
        F.col("account__c").alias("sfdc_account_id"),
        F.col("advertiser__c").alias("sfdc_advertiser_id"),
        F.col("format_id__c").alias("format_id"),
        F.col("start_date__c").alias("start_date"),
        F.col("end_date__c").alias("end_date"),
    )


def crm_advertiser_view(spark: SparkSession, source: str) -> DataFrame:
    """Return every advertiser with its match rule, account name and rate card."""
    crm = RawTables(spark, source)["crm_records"]
    rate_cards = prefix_columns(
        get_rate_cards(crm).drop("tiers"), "rate_card_", keep=["sfdc_rate_card_id"]
    )
    view = lookup_join(get_advertiser_rules(crm), get_accounts(crm), "sfdc_account_id")
    view = lookup_join(view, rate_cards, "sfdc_rate_card_id")
    leading_columns = [
        "sfdc_advertiser_id",
        "sfdc_advertiser_name",
        "sfdc_account_id",
        "sfdc_account_name",
    ]
    return view.select(
        *leading_columns,
        *(name for name in view.columns if name not in leading_columns)
    )
