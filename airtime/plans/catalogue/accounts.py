"""Link formats to CRM accounts and find encodings with no billable account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.joins import lookup_join, anti_join
from airtime.plans.catalogue.encodings import get_latest_versions
from airtime.plans.crm.objects import get_accounts, select_crm_object
from airtime.session import resolve_output_dir
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables


def link_accounts(formats: DataFrame, crm: DataFrame) -> DataFrame:
    """Add each format's CRM account and a `linked_accounts` count, joining on customer ID.

    If a customer is linked to multiple accounts, the one with the highest ID is used.
    """
    customers = (
        select_crm_object(crm, "customer", "customer_id__c", "account__c")
        .drop("id")
        .distinct()
    )
    links = lookup_join(
        customers, get_accounts(crm), {"account__c": "sfdc_account_id"}, "inner"
    )
    customer_accounts = links.groupBy(F.col("customer_id__c").alias("customer_id")).agg(
        F.max(F.struct("sfdc_account_id", "sfdc_account_name")).alias("owner"),
        F.count("*").alias("links"),
    )
    return lookup_join(formats, customer_accounts, "customer_id").select(
        *formats.columns,
        "owner.*",
        F.coalesce("links", F.lit(0)).alias("linked_accounts")
    )


def find_unmatched_accounts(
    encodings: DataFrame, formats: DataFrame, crm: DataFrame
) -> DataFrame:
    """Return one row per encoding whose customer is missing from the CRM.

    Only formats with both a customer and a profile are considered.
    """
    complete_formats = formats.dropna(subset=["customer_id", "profile_id"]).select(
        "format_id", "format_name", "customer_id", "customer_name", "profile_name"
    )
    crm_customers = select_crm_object(crm, "customer", "customer_id__c")
    unmatched_formats = anti_join(
        complete_formats, crm_customers, {"customer_id": "customer_id__c"}
    )
    return lookup_join(
        encodings.select("encoding_id", "format_id"),
        unmatched_formats,
        "format_id",
        "inner",
    )


def format_account_links(spark: SparkSession, source: str) -> DataFrame:
    """Return every format with its CRM account."""
    tables = RawTables(spark, source)
    formats = tables["formats"].select("format_id", "customer_id")
    return link_accounts(formats, tables["crm_records"])


def unmatched_account_encodings(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write the encodings that cannot be billed because their customer is missing from the CRM."""
    tables = RawTables(spark, source)
    encodings = get_latest_versions(tables["encodings"])
    unmatched = find_unmatched_accounts(
        encodings, tables["formats"], tables["crm_records"]
    )
    return LakeTable(
        spark, resolve_output_dir(spark, target, "unmatched-encodings")
    ).replace(unmatched)
