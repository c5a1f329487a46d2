"""Maintain the register of issued invoices and backfill its links from the CRM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.text import or_empty
from airtime.operators.joins import lookup_join
from airtime.operators.ranking import deduplicate
from airtime.plans.invoicing.review import (
    get_crm_opportunities,
    get_crm_tasks,
    add_invoice_number,
)
from airtime.sources.keyed import UpsertTable


def invoice_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the upsert table at `path`, keyed by `invoice_id`."""
    return UpsertTable(spark, path, ["invoice_id"])


def get_issued_invoices(priced_lines: DataFrame) -> DataFrame:
    """Return each invoice's month, account, advertiser and billing type from its first row."""
    return deduplicate(priced_lines, ["invoice_id"], ["line_id"]).select(
        "invoice_id",
        "billing_month",
        "sfdc_account_id",
        "sfdc_advertiser_id",
        F.col("invoice_kind").alias("billing_type"),
    )


def register_invoices(register: UpsertTable, priced_lines: DataFrame) -> None:
    """Upsert issued invoices into the register, preserving columns maintained by other writers."""
    register.upsert(get_issued_invoices(priced_lines))


def backfill_links(headers_table: UpsertTable, crm_records: DataFrame) -> None:
    """Backfill blank `short_link` values and set `opportunity_id` on stored headers from the CRM.

    The link comes from the invoice's first task that matches the account and has a preview link.
    Existing links are never overwritten. Only partitions containing a changed header are rewritten.
    """
    previews = (
        add_invoice_number(get_crm_tasks(crm_records), "invoice_id__c")
        .filter(F.col("draft_invoice_preview__c") != "")
        .groupBy("invoice_number", F.col("account__c").alias("sfdc_account_id"))
        .agg(F.min_by("draft_invoice_preview__c", "id").alias("preview"))
    )
    opportunities = (
        get_crm_opportunities(crm_records)
        .groupBy("invoice_number")
        .agg(F.min("id").alias("posted_as"))
    )
    headers = add_invoice_number(headers_table.read())
    headers = lookup_join(headers, previews, ["invoice_number", "sfdc_account_id"])
    headers = lookup_join(headers, opportunities, "invoice_number")

    link = F.col("short_link")
    opportunity_id = F.col("opportunity_id")
    new_link = F.coalesce(F.when(or_empty(link) == "", F.col("preview")), link)
    new_opportunity_id = F.coalesce("posted_as", opportunity_id)
    changed = headers.filter(
        ~new_link.eqNullSafe(link) | ~new_opportunity_id.eqNullSafe(opportunity_id)
    )
    headers_table.update_from(
        changed.select(
            *headers_table.keys,
            new_link.alias("link"),
            new_opportunity_id.alias("opportunity")
        ),
        {"short_link": "link", "opportunity_id": "opportunity"},
    )
