"""Manage the CRM tasks that account managers use to review and approve invoices.

Invoice IDs are entered manually in the CRM, so `7.0` must match invoice `7`. Both sides are joined
on `invoice_number`, the normalized numeric form of the ID.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.text import format_template, normalize_numeric_key
from airtime.operators.changes import build_change_set
from airtime.operators.columns import map_outbound_fields
from airtime.plans.crm.objects import select_crm_object
from airtime.plans.invoicing.lines import build_invoice_headers, build_line_items
from airtime.plans.invoicing.usage import (
    INVOICE_KEY,
    InvoicePolicy,
    filter_billing_months,
)
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.keyed import UpsertTable
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables

REVIEW_RECORD_TYPE = "invoice_review"

# The initial task status, the two review decisions (lowercased), and their status transitions.
IN_REVIEW = "Review Invoice"
APPROVED = "approve to bill"
REJECTED = "not approved"
NEXT_STATUS = {
    REJECTED: "Review Invoice - adjustments made",
    APPROVED: "Opportunity Created",
}

# Mapping from review task columns to CRM field names.
TASK_FIELDS = {
    "sync_action": "sync_action",
    "task_id": "id",
    "subject": "subject",
    "status": "status",
    "record_type_id": "record_type_id",
    "invoice_kind": "billing_type__c",
    "invoice_id": "invoice_id__c",
    "billing_month": "broadcast_month__c",
    "sfdc_account_id": "account__c",
    "sfdc_advertiser_id": "advertiser__c",
    "invoice_total": "invoice_total__c",
}


def get_crm_tasks(crm_records: DataFrame) -> DataFrame:
    """Return all tasks, using CRM field names."""
    fields = (
        "account__c",
        "invoice_id__c",
        "status",
        "record_type_id",
        "draft_invoice_preview__c",
    )
    return select_crm_object(crm_records, "task", *fields, "last_updated__c")


def add_invoice_number(df: DataFrame, id_col: str = "invoice_id") -> DataFrame:
    """Add the normalized `invoice_number` join key, which is null for non-numeric IDs."""
    return df.withColumn("invoice_number", normalize_numeric_key(id_col))


def get_crm_opportunities(crm_records: DataFrame) -> DataFrame:
    """Return the opportunity `id` and `invoice_number` of invoices already posted to the CRM."""
    opportunities = add_invoice_number(
        select_crm_object(crm_records, "opportunity", "invoice_id__c"), "invoice_id__c"
    )
    return opportunities.select("id", "invoice_number")


def review_tasks(headers: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build a change set that inserts each invoice's review task or updates all existing ones."""
    subject = format_template(
        "Review %s invoice %s for %s", *INVOICE_KEY, "sfdc_account_name"
    )
    desired_tasks = add_invoice_number(headers).withColumn("subject", subject)
    existing_tasks = add_invoice_number(tasks, "invoice_id__c").select(
        "invoice_number", F.col("id").alias("task_id"), "status", "record_type_id"
    )
    is_new = F.col("sync_action") == "insert"
    return build_change_set(
        desired_tasks, existing_tasks, "invoice_number", "task_id"
    ).withColumns(
        {
            "status": F.when(is_new, IN_REVIEW).otherwise(F.col("status")),
            "record_type_id": F.when(is_new, REVIEW_RECORD_TYPE).otherwise(
                F.col("record_type_id")
            ),
        }
    )


def get_task_transitions(tasks: DataFrame) -> DataFrame:
    """Return approved and rejected review tasks with their `new_status`."""
    current_status = F.lower("status")
    transitions = (
        F.when(current_status == status, next_status)
        for status, next_status in NEXT_STATUS.items()
    )
    reviews = tasks.filter(F.col("record_type_id") == REVIEW_RECORD_TYPE)
    return reviews.withColumn("new_status", F.coalesce(*transitions)).dropna(
        subset=["new_status"]
    )


def get_approved_tasks(tasks: DataFrame) -> DataFrame:
    """Return approved review tasks with their `invoice_number` and `new_status`."""
    approved_tasks = get_task_transitions(tasks).filter(F.lower("status") == APPROVED)
    return add_invoice_number(approved_tasks, "invoice_id__c")


def review_task_sync(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    months: str | Sequence[str] | None = None,
    policy: InvoicePolicy = InvoicePolicy(),
) -> DataFrame:
    """Write the change set that upserts a review task, with the invoice total, for each invoice."""
    tables = RawTables(spark, source)
    headers = build_invoice_headers(
        build_line_items(filter_billing_months(tables["priced_lines"], months), policy)
    )
    changes = review_tasks(checkpoint(headers), get_crm_tasks(tables["crm_records"]))
    outbound = changes.select(map_outbound_fields(changes, TASK_FIELDS))
    stored = LakeTable(
        spark, resolve_output_dir(spark, target, "review-tasks")
    ).replace(outbound)
    return stored.toDF(*TASK_FIELDS).select(
        *INVOICE_KEY,
        "task_id",
        "sync_action",
        "billing_month",
        "sfdc_account_id",
        "invoice_total",
        "subject",
    )


def review_task_advance(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Advance approved and rejected review tasks in a stored copy and return the status changes."""
    tasks = get_crm_tasks(RawTables(spark, source)["crm_records"])
    tasks_table = UpsertTable(spark, resolve_output_dir(spark, target, "tasks"), ["id"])
    tasks_table.replace(tasks)
    transitions = get_task_transitions(tasks)
    tasks_table.update_from(transitions, {"status": "new_status"})
    return transitions.select(
        F.col("id").alias("task_id"),
        F.col("invoice_id__c").alias("invoice_id"),
        F.col("status").alias("old_status"),
        "new_status",
    )
