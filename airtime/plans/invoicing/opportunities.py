"""Build CRM opportunities from invoices and post the approved ones exactly once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.text import format_template
from airtime.functions.times import billing_period, format_month_index
from airtime.operators.changes import update_from
from airtime.operators.columns import map_outbound_fields, union_by_name
from airtime.operators.joins import flag_matches, lookup_join, semi_join, anti_join
from airtime.operators.ranking import deduplicate
from airtime.plans.invoicing.lines import Invoices, build_invoices
from airtime.plans.invoicing.review import (
    get_approved_tasks,
    get_crm_opportunities,
    get_crm_tasks,
    add_invoice_number,
)
from airtime.plans.invoicing.usage import (
    ENCODER,
    INVOICE_KEY,
    InvoicePolicy,
    filter_billing_months,
)
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.delivery import (
    Sender,
    deliver_once,
    make_dry_run_sender,
    record_key,
)
from airtime.sources.keyed import UpsertTable
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables

# Mappings from opportunity header and line item columns to CRM field names.
HEADER_FIELDS = {
    "op_name": "name",
    "invoice_id": "invoice_id__c",
    "sfdc_account_id": "account__c",
    "sfdc_advertiser_id": "advertiser__c",
    "billing_start_date": "billing_start_date__c",
    "billing_end_date": "billing_end_date__c",
    "close_date": "close_date",
    "terms": "invoice_terms__c",
    "short_link": "invoice_summary_preview__c",
    "owner_id": "owner_id",
    "stage_name": "stage_name",
    "opportunity_type": "type",
    "pricebook_id": "pricebook_id",
}
LINE_FIELDS = {
    "opportunity_id": "opportunity_id",
    "sfdc_product_code": "product_code",
    "line_desc": "description",
    "quantity": "quantity",
    "unit_price": "unit_price",
    "total_price": "total_price",
}

EXPORT_COLUMNS = (
    "invoice_kind invoice_id sfdc_account_id op_name month_name billing_start_date "
    "billing_end_date close_date terms export_lines"
).split()

POSTED_COLUMNS = (
    "invoice_kind invoice_id line_no line_desc sfdc_account_id sfdc_advertiser_id quantity "
    "unit_price total_price"
).split()


@dataclass(frozen=True)
class OpportunityDefaults:
    """Field values shared by all opportunities in a run; None defers to the CRM's default."""

    owner_id: str | None = None
    stage_name: str | None = None
    opportunity_type: str | None = None
    pricebook_id: str | None = None


def build_opportunities(
    invoices: Invoices,
    weeks: DataFrame,
    policy: InvoicePolicy,
    defaults: OpportunityDefaults,
) -> Invoices:
    """Build one opportunity header per invoice and one line item per invoice and description.

    Total-price accounts get line totals and no advertiser; all others get unit prices.
    """
    uses_total_price = (
        F.col("sfdc_account_id").isin(*policy.total_price_accounts).eqNullSafe(True)
    )
    null_string = F.lit(None).cast("string")
    advertiser_id = F.when(~uses_total_price, F.col("sfdc_advertiser_id"))

    lines = deduplicate(
        invoices.lines, [*INVOICE_KEY, "line_desc"], ["line_no"]
    ).withColumns(
        {
            "sfdc_advertiser_id": advertiser_id,
            "unit_price": F.when(~uses_total_price, F.col("price")),
            "total_price": F.when(uses_total_price, F.col("total")),
            "opportunity_id": null_string,
        }
    )
    lines = checkpoint(
        lines.select(*POSTED_COLUMNS, "sfdc_product_code", "opportunity_id")
    )

    line_counts = lines.groupBy(*INVOICE_KEY).agg(F.count("*").alias("export_lines"))
    named_headers = _add_opportunity_names(invoices.headers, weeks, policy.run_date)
    headers = named_headers.join(line_counts, list(INVOICE_KEY)).select(
        *EXPORT_COLUMNS,
        advertiser_id.alias("sfdc_advertiser_id"),
        *(
            F.lit(value).cast("string").alias(name)
            for name, value in vars(defaults).items()
        ),
        *(null_string.alias(name) for name in ("short_link", "opportunity_id")),
    )
    return Invoices(headers, lines)


class OpportunityStore:
    """Tables for opportunity headers, line items and their posting state.

    Posting state is stored separately, so re-exporting an invoice never resets it to unposted.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.headers = UpsertTable(spark, f"{base_dir}/headers", INVOICE_KEY)
        self.lines = UpsertTable(
            spark, f"{base_dir}/lines", INVOICE_KEY, sort_by=["line_no"]
        )
        self.header_outcomes = UpsertTable(
            spark, f"{base_dir}/header_outcomes", ["record_key"]
        )
        self.line_outcomes = UpsertTable(
            spark, f"{base_dir}/line_outcomes", ["record_key"]
        )
        self.completed = UpsertTable(spark, f"{base_dir}/completed", INVOICE_KEY)
        self.tasks = LakeTable(spark, f"{base_dir}/tasks")

    def replace(self, opportunities: Invoices) -> None:
        """Overwrite the stored headers and lines of the given invoices."""
        self.lines.replace_by_key(opportunities.lines)
        self.headers.replace_by_key(opportunities.headers)

    def accepted_headers(self) -> DataFrame:
        """Return the invoices whose header the CRM accepted, with the assigned `remote_id`."""
        return self.header_outcomes.read().filter(F.col("outcome") == "sent")


def filter_due_for_posting(
    priced_lines: DataFrame, crm_records: DataFrame, store: OpportunityStore
) -> DataFrame:
    """Return the priced rows of approved invoices that have not been fully posted.

    An invoice partially posted by an earlier run is included even if its header is already in the
    CRM. A completed invoice is excluded even if the CRM snapshot is too stale to contain it.
    """
    approvals = get_approved_tasks(get_crm_tasks(crm_records)).select("invoice_number")
    approved_invoices = (
        union_by_name([approvals, get_crm_opportunities(crm_records)])
        .groupBy("invoice_number")
        .agg(F.count("id").alias("opportunities"), F.count("*").alias("records"))
        .filter(F.col("records") > F.col("opportunities"))
    )
    df = lookup_join(
        add_invoice_number(priced_lines), approved_invoices, "invoice_number", "inner"
    )
    is_due = F.col("opportunities") == 0
    if store.header_outcomes.exists():
        df = flag_matches(df, store.accepted_headers(), INVOICE_KEY, "was_begun")
        is_due |= F.col("was_begun")
    if store.completed.exists():
        df = anti_join(df, store.completed.read(), INVOICE_KEY)
    return df.filter(is_due).select(*priced_lines.columns)


def post_opportunities(
    opportunities: Invoices, sender: Sender, store: OpportunityStore
) -> None:
    """Send the headers, then the lines of accepted headers, and store the returned IDs.

    Previously accepted records are not resent, so an interrupted run is safe to retry.
    """
    headers = opportunities.headers
    if store.headers.exists():
        link_mapping = {"short_link": "short_link"}
        headers = update_from(headers, store.headers.read(), INVOICE_KEY, link_mapping)
    headers = checkpoint(headers)

    header_records = _to_delivery_records(
        headers, "opportunity", HEADER_FIELDS, INVOICE_KEY
    )
    deliver_once(header_records, sender, store.header_outcomes)
    accepted_headers = store.accepted_headers()
    id_mapping = {"opportunity_id": "remote_id"}
    headers = update_from(headers, accepted_headers, INVOICE_KEY, id_mapping)
    lines = update_from(opportunities.lines, accepted_headers, INVOICE_KEY, id_mapping)

    has_opportunity_id = F.col("opportunity_id").isNotNull()
    line_key = (*INVOICE_KEY, "line_desc")
    line_records = _to_delivery_records(
        lines.filter(has_opportunity_id), "line_item", LINE_FIELDS, line_key
    )
    line_outcomes = deliver_once(line_records, sender, store.line_outcomes)
    failed_lines = line_outcomes.filter(F.col("outcome") == "failed")

    store.replace(Invoices(headers, lines))
    posted_headers = headers.filter(has_opportunity_id).select(
        *INVOICE_KEY, "opportunity_id"
    )
    store.completed.insert_new(anti_join(posted_headers, failed_lines, INVOICE_KEY))


def mark_posted_tasks(tasks: DataFrame, completed_invoices: DataFrame) -> DataFrame:
    """Return `tasks` with the status advanced on those that approved a completed invoice."""
    posted_tasks = semi_join(
        get_approved_tasks(tasks),
        add_invoice_number(completed_invoices),
        "invoice_number",
    )
    return update_from(tasks, posted_tasks, ["id"], {"status": "new_status"})


def opportunity_export(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    months: str | Sequence[str] | None = None,
    policy: InvoicePolicy = InvoicePolicy(),
    defaults: OpportunityDefaults = OpportunityDefaults(),
    invoices: Invoices | None = None,
) -> DataFrame:
    """Write an opportunity header and line items for every invoice, and return the headers.

    Pass `invoices` built for the same months and policy to avoid recomputing them.
    """
    tables = RawTables(spark, source)
    priced_lines = filter_billing_months(tables["priced_lines"], months)
    weeks = tables["broadcast_weeks"]
    invoices = invoices or build_invoices(priced_lines, weeks, policy)
    store = OpportunityStore(spark, resolve_output_dir(spark, target, "opportunities"))
    store.replace(build_opportunities(invoices, weeks, policy, defaults))
    return store.headers.read().select(*EXPORT_COLUMNS)


def approved_invoice_posting(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    months: str | Sequence[str] | None = None,
    policy: InvoicePolicy = InvoicePolicy(),
    defaults: OpportunityDefaults = OpportunityDefaults(),
    sender: Sender | None = None,
) -> DataFrame:
    """Post approved invoices that have not been posted yet, and return their line items.

    Without a `sender` this is a dry run, which keeps separate posting state so that it does not
    cause a real run to skip invoices.
    """
    tables = RawTables(spark, source)
    crm_records = tables["crm_records"]
    weeks = tables["broadcast_weeks"]
    output_dir = resolve_output_dir(spark, target, "opportunities")
    store = OpportunityStore(spark, output_dir if sender else f"{output_dir}/dry_run")

    due_lines = filter_due_for_posting(
        filter_billing_months(tables["priced_lines"], months), crm_records, store
    )
    opportunities = build_opportunities(
        build_invoices(due_lines, weeks, policy), weeks, policy, defaults
    )
    post_opportunities(opportunities, sender or make_dry_run_sender(), store)
    store.tasks.replace(
        mark_posted_tasks(get_crm_tasks(crm_records), store.completed.read())
    )
    return opportunities.lines.select(*POSTED_COLUMNS)


def _add_opportunity_names(
    headers: DataFrame, weeks: DataFrame, run_date: date
) -> DataFrame:
    """Add the opportunity name, billing period, close date and terms to each header.

    Names use the calendar month for encoder invoices and the broadcast month for all other kinds,
    matching how each is billed.
    """
    broadcast_months = weeks.groupBy(
        format_month_index("bcm_index").alias("billing_month")
    ).agg(
        F.min("bcw_start_date").alias("first_day"),
        F.max("bcw_end_date").alias("last_day"),
    )
    with_dates = lookup_join(headers, broadcast_months, "billing_month").withColumns(
        billing_period("billing_month")
    )

    def format_name(*label_and_date_cols: str) -> Column:
        return format_template(
            "%s - %s (%s - %s)", "sfdc_account_name", *label_and_date_cols
        )

    encoder_op_name = F.when(
        ENCODER.applies(),
        format_name("month_name", "billing_start_date", "billing_end_date"),
    )
    return with_dates.withColumns(
        {
            "op_name": encoder_op_name.otherwise(
                format_name("invoice_title", "first_day", "last_day")
            ),
            "close_date": F.lit(run_date),
            "terms": F.col("description"),
        }
    )


def _to_delivery_records(
    df: DataFrame,
    object_name: str,
    field_map: Mapping[str, str],
    key_cols: Sequence[str],
) -> DataFrame:
    object_name_col = F.lit(object_name).alias("object_name")
    return df.select(
        *key_cols,
        record_key(object_name_col, *key_cols).alias("record_key"),
        F.lit("insert").alias("sync_action"),
        F.struct(object_name_col, *map_outbound_fields(df, field_map)).alias("payload"),
    )
