"""Send invoice review tasks to the CRM and update their statuses after manager review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.text import or_empty
from airtime.operators.columns import map_outbound_fields
from airtime.operators.joins import semi_join, anti_join
from airtime.plans.invoicing.opportunities import OpportunityStore
from airtime.plans.invoicing.review import (
    APPROVED,
    NEXT_STATUS,
    TASK_FIELDS,
    get_task_transitions,
    review_tasks,
    add_invoice_number,
)
from airtime.plans.invoicing.usage import INVOICE_KEY
from airtime.sources.delivery import Sender, deliver_once, record_key
from airtime.sources.keyed import UpsertTable
from airtime.sources.lake import LakeTable

# Default task owner for invoices without an account manager.
UNKNOWN_OWNER = "unknown"

OWNED_TASK_FIELDS = {
    **TASK_FIELDS,
    "task_owner": "owner",
    "statement_link": "draft_invoice_preview__c",
}

_TASK_OBJECT = "task"


class TaskStore:
    """Tables for the latest run's tasks and status updates, and all runs' delivery outcomes."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.tasks = LakeTable(spark, f"{base_dir}/tasks")
        self.statuses = LakeTable(spark, f"{base_dir}/statuses")
        self.task_outcomes = UpsertTable(
            spark, f"{base_dir}/task_outcomes", ["record_key"]
        )
        self.status_outcomes = UpsertTable(
            spark, f"{base_dir}/status_outcomes", ["record_key"]
        )


def send_review_tasks(
    statements: DataFrame, tasks: DataFrame, sender: Sender, store: TaskStore
) -> DataFrame:
    """Upsert a task with the owner and link of each registered statement, and return the tasks.

    Each invoice's task is inserted at most once. An update is resent only if its payload differs.
    """
    manager = F.col("account_manager")
    with_owner = statements.withColumn(
        "task_owner", F.when(manager != "", manager).otherwise(UNKNOWN_OWNER)
    )
    changes = store.tasks.replace(
        review_tasks(with_owner, tasks).select(*OWNED_TASK_FIELDS)
    )
    field_map = {
        column: crm_field
        for column, crm_field in OWNED_TASK_FIELDS.items()
        if column != "sync_action"
    }
    payload = F.struct(
        F.lit(_TASK_OBJECT).alias("object_name"),
        *map_outbound_fields(changes, field_map),
    )
    update_values = F.when(F.col("sync_action") == "update", payload).alias("values")
    records = changes.select(
        *INVOICE_KEY,
        "task_id",
        "sync_action",
        record_key(F.lit(_TASK_OBJECT), *INVOICE_KEY, update_values).alias(
            "record_key"
        ),
        payload.alias("payload"),
    )
    deliver_once(records, sender, store.task_outcomes)
    return changes


def fill_header_links(statements: DataFrame, opportunities: OpportunityStore) -> None:
    """Backfill blank links on stored opportunity headers with the matching statement's link."""
    if opportunities.headers.exists():
        links = statements.select(*INVOICE_KEY, "statement_link")
        is_blank = or_empty("short_link") == ""
        opportunities.headers.update_from(
            links, {"short_link": "statement_link"}, is_blank
        )


def send_task_statuses(
    tasks: DataFrame,
    invoices: DataFrame | None,
    unposted_invoices: DataFrame,
    sender: Sender,
    store: TaskStore,
) -> DataFrame:
    """Send the next status of each reviewed task, optionally limited to `invoices`.

    Approved tasks are skipped while their invoice is in `unposted_invoices`, so a later run retries
    them. Returns the `task_id` and `new_status` of the updates that the CRM has accepted.
    """
    transitions = add_invoice_number(get_task_transitions(tasks), "invoice_id__c")
    if invoices is not None:
        transitions = semi_join(
            transitions, add_invoice_number(invoices), "invoice_number"
        )
    deferred = add_invoice_number(unposted_invoices).withColumn(
        "new_status", F.lit(NEXT_STATUS[APPROVED])
    )
    payload = F.struct(
        F.lit(_TASK_OBJECT).alias("object_name"),
        "id",
        F.col("new_status").alias("status"),
    )
    records = anti_join(transitions, deferred, ["invoice_number", "new_status"]).select(
        F.col("id").alias("task_id"),
        "new_status",
        F.lit("update").alias("sync_action"),
        record_key(payload.alias("values"), "last_updated__c").alias("record_key"),
        payload.alias("payload"),
    )
    deliver_once(records, sender, store.status_outcomes)
    accepted = store.status_outcomes.read(records).filter(F.col("outcome") == "sent")
    return store.statuses.replace(accepted.select("task_id", "new_status"))
