"""Run the end-to-end billing close, including statements, review tasks and opportunities."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.times import normalize_months
from airtime.operators.joins import lookup_join, semi_join
from airtime.plans.billing.close import CloseLog, Stage, build_shared_stages
from airtime.plans.billing.encodings import rated_encodings_table
from airtime.plans.catalogue.accounts import unmatched_account_encodings
from airtime.plans.catalogue.advertisers import unmatched_advertiser_formats
from airtime.plans.crm.full_sync import crm_full_sync
from airtime.plans.invoicing.lines import Invoices, build_invoices
from airtime.plans.invoicing.opportunities import (
    OpportunityDefaults,
    OpportunityStore,
    approved_invoice_posting,
    filter_due_for_posting,
    opportunity_export,
)
from airtime.plans.invoicing.review import get_crm_tasks
from airtime.plans.invoicing.statements import (
    INVOICE_COUNTS,
    invoice_statement_export,
    statement_register,
)
from airtime.plans.invoicing.tasks import (
    TaskStore,
    fill_header_links,
    send_review_tasks,
    send_task_statuses,
)
from airtime.plans.invoicing.usage import (
    INVOICE_KEY,
    InvoicePolicy,
    filter_billing_months,
)
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.delivery import Sender, make_dry_run_sender
from airtime.sources.keyed import UpsertTable
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables

REPORT_SCHEMA = """
    invoice_kind string, invoice_id string, task_id string, sync_action string,
    invoice_total decimal(28,4), task_owner string, statement_link string, task_status string,
    invoice_iscis bigint, invoice_detections bigint, posted_lines bigint
"""

# These stages take the same invoices as input, so the invoices are built only once per attempt.
_INVOICE_STAGES = (
    "encoder_invoice_run weekly_invoice_run monthly_invoice_run opportunity_export "
    "invoice_statement_export"
).split()


@dataclass(frozen=True)
class FullStageFlags:
    """Flags that enable each stage of the full close. Field order defines execution order."""

    crm_full_sync: bool = True
    billing_encodings_rebuild: bool = True
    unmatched_advertiser_formats: bool = True
    unmatched_account_encodings: bool = True
    billing_archive_load: bool = True
    encoder_invoice_run: bool = True
    weekly_invoice_run: bool = True
    monthly_invoice_run: bool = True
    opportunity_export: bool = True
    invoice_statement_export: bool = True
    review_tasks: bool = True
    approved_invoice_posting: bool = True
    task_statuses: bool = True


def close_books(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    months: Sequence[str] | None = None,
    policy: InvoicePolicy = InvoicePolicy(),
    stages: FullStageFlags = FullStageFlags(),
    stop_after: str | None = None,
    defaults: OpportunityDefaults = OpportunityDefaults(),
    site: str = settings.STATEMENT_BASE_URL,
    sender: Sender | None = None,
) -> DataFrame:
    """Run one attempt at the full close of `months` and report on each review task sent so far.

    Stages completed by an earlier attempt with the same months and run date are skipped, and no
    record is sent twice. Every stage reads the source tables, regardless of what other stages have
    sent. Review tasks depend on the statements from this attempt or an earlier one. Without a
    `sender` this is a dry run, which writes all output under `<target>/dry_run`.
    """
    months = None if months is None else normalize_months(months)
    output_dir, send = (
        (target, sender) if sender else (f"{target}/dry_run", make_dry_run_sender())
    )
    tables = RawTables(spark, source)
    priced_lines = filter_billing_months(tables["priced_lines"], months)
    crm_records = tables["crm_records"]
    register = statement_register(spark, f"{output_dir}/statements")
    opportunity_store = OpportunityStore(spark, f"{output_dir}/opportunities")
    task_store = TaskStore(spark, f"{output_dir}/reviews")

    @cache
    def get_invoices() -> Invoices:
        headers, lines = build_invoices(priced_lines, tables["broadcast_weeks"], policy)
        return Invoices(headers, checkpoint(lines))

    def with_invoices(stage: Callable[..., DataFrame]) -> Stage:
        return lambda: stage(invoices=get_invoices())

    def write_unmatched_formats() -> DataFrame:
        matches = None
        if "billing_encodings_rebuild" in close_log.will_have(stages):
            rated_encodings = rated_encodings_table(
                spark, f"{output_dir}/billing_encodings_rebuild"
            ).read()
            matches = rated_encodings.select(
                "encoding_id", "format_id", "sfdc_advertiser_id"
            ).distinct()
        table = LakeTable(spark, f"{output_dir}/unmatched_advertiser_formats")
        return table.replace(
            unmatched_advertiser_formats(spark, source, matched=matches)
        )

    def request_reviews() -> DataFrame:
        fill_header_links(register.read(priced_lines), opportunity_store)
        return send_review_tasks(
            register.read(priced_lines), get_crm_tasks(crm_records), send, task_store
        )

    def update_task_statuses() -> DataFrame:
        unposted = filter_due_for_posting(priced_lines, crm_records, opportunity_store)
        if register.exists():
            unposted = semi_join(unposted, register.read(), INVOICE_KEY)
        invoices = None if months is None else priced_lines
        return send_task_statuses(
            get_crm_tasks(crm_records), invoices, unposted, send, task_store
        )

    def make_stage(
        job: Callable[..., DataFrame], place: str, **options: object
    ) -> Stage:
        return partial(job, spark, source, target=f"{output_dir}/{place}", **options)

    close_log = CloseLog(
        spark, output_dir, months, policy.run_date, is_dry=sender is None
    )
    common_options = {"months": months, "policy": policy}
    export_options = {"place": "opportunities", "defaults": defaults, **common_options}
    jobs = build_shared_stages(
        spark, source, output_dir, months, policy, close_log.will_have(stages)
    ) | {
        "crm_full_sync": make_stage(crm_full_sync, "crm_full_sync", sender=sender),
        "unmatched_advertiser_formats": write_unmatched_formats,
        "unmatched_account_encodings": make_stage(
            unmatched_account_encodings, "unmatched_encodings"
        ),
        "opportunity_export": make_stage(opportunity_export, **export_options),
        "invoice_statement_export": make_stage(
            invoice_statement_export, "statements", site=site, **common_options
        ),
        "review_tasks": request_reviews,
        "approved_invoice_posting": make_stage(
            approved_invoice_posting, sender=send, **export_options
        ),
        "task_statuses": update_task_statuses,
    }
    jobs |= {stage: with_invoices(jobs[stage]) for stage in _INVOICE_STAGES}
    close_log.run(stages, jobs, stop_after)
    return _build_close_report(task_store, register, opportunity_store)


def full_billing_close(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    months: Sequence[str] | None = None,
    policy: InvoicePolicy = InvoicePolicy(),
    stages: FullStageFlags = FullStageFlags(),
    sender: Sender | None = None,
) -> DataFrame:
    """Run the full close in two attempts: stop after the statement export, then resume."""
    output_dir = resolve_output_dir(spark, target, "full-close")
    options = {"months": months, "policy": policy, "stages": stages, "sender": sender}
    run_attempt = partial(close_books, spark, source, target=output_dir, **options)
    run_attempt(stop_after="invoice_statement_export")
    return run_attempt()


def _build_close_report(
    task_store: TaskStore, register: UpsertTable, opportunity_store: OpportunityStore
) -> DataFrame:
    """Return each stored task with its current status, statement counts and posted line count."""
    empty_report = task_store.tasks.spark.createDataFrame([], REPORT_SCHEMA)
    if not task_store.tasks.exists():
        return empty_report
    was_sent = F.col("outcome") == "sent"
    statement_counts = register.read().select(*INVOICE_KEY, *INVOICE_COUNTS)
    report = lookup_join(task_store.tasks.read(), statement_counts, INVOICE_KEY)
    status, posted_count = F.col("status"), F.lit(0)
    if task_store.statuses.exists():
        report = lookup_join(report, task_store.statuses.read(), "task_id")
        status = F.coalesce("new_status", status)
    if opportunity_store.line_outcomes.exists():
        line_counts = (
            opportunity_store.line_outcomes.read()
            .filter(was_sent)
            .groupBy(*INVOICE_KEY)
            .count()
        )
        report = lookup_join(report, line_counts, INVOICE_KEY)
        posted_count = F.zeroifnull("count")
    derived_columns = {
        "task_status": status,
        "posted_lines": posted_count.cast("bigint"),
    }
    return report.withColumns(derived_columns).select(*empty_report.columns)
