"""Build the lines and totals of all invoices in a single batch."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.numbers import MONEY_TYPE, null_to_zero, total
from airtime.functions.text import format_template
from airtime.operators.columns import union_by_name
from airtime.operators.joins import lookup_join, semi_join
from airtime.operators.ranking import deduplicate, nulls_last_sort_key
from airtime.operators.sequences import add_row_numbers
from airtime.plans.invoicing.details import EXCLUSION_COLUMNS, exclusion_rows
from airtime.plans.invoicing.usage import (
    ENCODER,
    INVOICE_KEY,
    INVOICE_KINDS,
    MONTHLY,
    WEEKLY,
    InvoiceKind,
    InvoicePolicy,
    filter_billable_rows,
    build_columns_by_kind,
    month_has_ended,
    filter_billing_months,
    deduplicate_by_grain,
)
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.keyed import UpsertTable
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables

log = logging.getLogger(__name__)

DEFAULT_CURRENCY = "USD"
MINIMUM_LABEL = "Monthly Minimum Adjustment"
MAXIMUM_LABEL = "Monthly Maximum Adjustment"

# Header columns, taken from the priced row of each invoice's first line.
HEADER_COLUMNS = (
    "billing_month invoice_title sfdc_account_id sfdc_account_name sfdc_advertiser_id "
    "account_manager description currency min_value max_value min_applied_at max_applied_at"
).split()

# Non-amount columns that each line carries from its priced row to statements and opportunities.
ITEM_COLUMNS = (
    "line_id li_label sfdc_product_code bcw_index encoder_type encoder_device_name "
    "encoder_device_location"
).split()

LINE_COLUMNS = (
    "invoice_id line_no line_id line_desc quantity price total currency".split()
)
TOTAL_COLUMNS = (
    "invoice_kind invoice_id billing_month sfdc_account_id currency line_count total_quantity "
    "adjustment invoice_total"
).split()


class Invoices(NamedTuple):
    """Invoice headers (one row per invoice) and numbered lines, including adjustment lines."""

    headers: DataFrame
    lines: DataFrame


def build_line_items(
    priced_lines: DataFrame, policy: InvoicePolicy = InvoicePolicy()
) -> DataFrame:
    """Deduplicate billable rows to one per line, with a `position` sort key within the invoice."""
    dedup_order = [
        column.asc_nulls_last()
        for column in build_columns_by_kind(lambda kind: kind.line_pick)
    ]
    items = deduplicate_by_grain(
        filter_billable_rows(priced_lines, policy),
        lambda kind: kind.line_key,
        dedup_order,
    )
    return items.select(
        *INVOICE_KEY,
        nulls_last_sort_key(
            *build_columns_by_kind(lambda kind: kind.line_order), "line_id"
        ).alias("position"),
        F.struct(*HEADER_COLUMNS).alias("header"),
        *ITEM_COLUMNS,
        F.col("li_quantity").alias("quantity"),
        F.col("li_price").alias("price"),
        F.col("li_total").alias("total"),
    )


def build_invoice_headers(items: DataFrame) -> DataFrame:
    """Aggregate line items into invoice headers, adjusting totals to the account's limits.

    A null or zero limit is ignored, and the minimum takes precedence over the maximum. Line numbers
    are not needed, so totals require only one aggregation.
    """
    aggregated = items.groupBy(*INVOICE_KEY).agg(
        F.min_by("header", "position").alias("header"),
        F.count("*").alias("item_count"),
        total("quantity").alias("item_quantity"),
        total("total").alias("raw_total"),
    )
    raw_total = F.col("raw_total")
    minimum = _account_limit("min")
    maximum = _account_limit("max")
    below_min = raw_total < minimum
    above_max = raw_total > maximum
    applied_limit = F.when(below_min, minimum).when(above_max, maximum)
    adjustment_count = applied_limit.isNotNull().cast("int")
    headers = aggregated.select("*", "header.*").withColumns(
        {
            "currency": F.upper(F.coalesce("currency", F.lit(DEFAULT_CURRENCY))),
            "adjustment_label": F.when(below_min, MINIMUM_LABEL).when(
                above_max, MAXIMUM_LABEL
            ),
            "line_count": F.col("item_count") + adjustment_count,
            "total_quantity": (F.col("item_quantity") + adjustment_count).cast(
                "decimal(28,4)"
            ),
            "adjustment": null_to_zero(applied_limit - raw_total).cast("decimal(28,4)"),
            "invoice_total": F.coalesce(applied_limit, raw_total).cast("decimal(28,4)"),
        }
    )
    return headers.drop("header", "item_count", "item_quantity")


def build_invoices(
    priced_lines: DataFrame, weeks: DataFrame, policy: InvoicePolicy = InvoicePolicy()
) -> Invoices:
    """Build invoice headers and lines for every invoice kind in `priced_lines`."""
    items = checkpoint(build_line_items(priced_lines, policy))
    headers = checkpoint(build_invoice_headers(items))

    numbered = add_row_numbers(
        items.drop("header"), INVOICE_KEY, ["position"], "line_no"
    )
    header_cols = (*INVOICE_KEY, "currency", "sfdc_account_id", "sfdc_advertiser_id")
    lines = lookup_join(
        _add_line_description(numbered, weeks),
        headers.select(*header_cols),
        INVOICE_KEY,
    )
    adjustments = headers.filter(F.col("adjustment_label").isNotNull()).select(
        *header_cols,
        F.col("line_count").alias("line_no"),
        F.col("adjustment_label").alias("li_label"),
        F.col("adjustment_label").alias("line_desc"),
        F.lit(1).cast(MONEY_TYPE).alias("quantity"),
        F.col("adjustment").cast(MONEY_TYPE).alias("price"),
        F.col("adjustment").cast(MONEY_TYPE).alias("total"),
    )
    lines = union_by_name([lines.drop("position"), adjustments])
    return Invoices(headers, lines.withColumn("line_no", F.col("line_no").cast("int")))


def get_week_dates(weeks: DataFrame) -> DataFrame:
    """Return the start and end date of each broadcast week index."""
    unique_weeks = deduplicate(weeks, ["bcw_index"], ["bcw_id"])
    return unique_weeks.select("bcw_index", "bcw_start_date", "bcw_end_date")


def issue_invoices(
    tables: RawTables,
    kind: InvoiceKind,
    output_dir: str,
    months: str | Sequence[str] | None,
    policy: InvoicePolicy,
    invoices: Invoices | None = None,
) -> DataFrame:
    """Write and return the lines of one invoice kind, and write its exclusions or skipped invoices.

    Every invoice with priced rows is overwritten, so stale lines from earlier runs are deleted even
    if the invoice no longer has billable usage. Pass `invoices` built for the same months and
    policy to avoid recomputing them; they may include other kinds.
    """
    spark = tables.spark
    priced_lines = filter_billing_months(
        tables["priced_lines"].filter(kind.applies()), months
    )
    invoice_ids = priced_lines.select("invoice_id")

    invoices = invoices or build_invoices(
        priced_lines, tables["broadcast_weeks"], policy
    )
    lines = invoices.lines.filter(kind.applies()).select(*LINE_COLUMNS)
    lines_table = UpsertTable(
        spark, f"{output_dir}/lines", ["invoice_id"], sort_by=["line_no"]
    )
    lines_table.replace_by_key(lines, scope=invoice_ids)

    if kind.exclusion_key:
        exclusions = exclusion_rows(priced_lines).select(*EXCLUSION_COLUMNS)
        UpsertTable(spark, f"{output_dir}/exclusions", ["invoice_id"]).replace_by_key(
            exclusions, invoice_ids
        )
    else:
        skipped = LakeTable(spark, f"{output_dir}/skipped").replace(
            find_skipped_invoices(priced_lines, policy)
        )
        log.info(
            "%d %s invoices wait for a valid, finished month",
            skipped.count(),
            kind.name,
        )
    return (
        lines_table.read()
        if months is None
        else semi_join(lines_table.read(), invoice_ids, "invoice_id")
    )


def find_skipped_invoices(priced_lines: DataFrame, policy: InvoicePolicy) -> DataFrame:
    """Return invoices with usage in an invalid or unfinished billing month, with the `reason`."""
    invoice_months = priced_lines.select("invoice_id", "billing_month")
    has_ended = month_has_ended(policy.run_date)
    reason = F.when(has_ended.isNull(), "invalid month").when(
        ~has_ended, "unfinished month"
    )
    return (
        invoice_months.withColumn("reason", reason).dropna(subset=["reason"]).distinct()
    )


def encoder_invoice_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    months: str | Sequence[str] | None = None,
    policy: InvoicePolicy = InvoicePolicy(),
    invoices: Invoices | None = None,
) -> DataFrame:
    """Issue encoder invoices for finished months, with one line per device or item.

    Totals are adjusted to the account's limits.
    """
    output_dir = resolve_output_dir(spark, target, "encoder-invoices")
    return issue_invoices(
        RawTables(spark, source), ENCODER, output_dir, months, policy, invoices
    )


def weekly_invoice_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    months: str | Sequence[str] | None = None,
    policy: InvoicePolicy = InvoicePolicy(),
    invoices: Invoices | None = None,
) -> DataFrame:
    """Issue weekly invoices: one line per broadcast week and category, omitting excluded usage."""
    output_dir = resolve_output_dir(spark, target, "weekly-invoices")
    return issue_invoices(
        RawTables(spark, source), WEEKLY, output_dir, months, policy, invoices
    )


def monthly_invoice_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    months: str | Sequence[str] | None = None,
    policy: InvoicePolicy = InvoicePolicy(),
    invoices: Invoices | None = None,
) -> DataFrame:
    """Issue monthly invoices, omitting excluded usage and applying the account's limits."""
    output_dir = resolve_output_dir(spark, target, "monthly-invoices")
    return issue_invoices(
        RawTables(spark, source), MONTHLY, output_dir, months, policy, invoices
    )


def invoice_totals(
    spark: SparkSession, source: str, *, policy: InvoicePolicy = InvoicePolicy()
) -> DataFrame:
    """Return each invoice's line count, total quantity and total amount, including adjustments."""
    headers = build_invoice_headers(
        build_line_items(RawTables(spark, source)["priced_lines"], policy)
    )
    return headers.select(*TOTAL_COLUMNS)


def _account_limit(bound: str) -> Column:
    """Return the invoice's account-level `min` or `max` limit, or null if none applies."""
    has_limits = F.col("invoice_kind").isin(
        [kind.name for kind in INVOICE_KINDS if kind.has_limits]
    )
    limit_applies = has_limits & (F.col(f"{bound}_applied_at") == "account")
    return F.when(limit_applies, F.nullifzero(f"{bound}_value"))


def _add_line_description(items: DataFrame, weeks: DataFrame) -> DataFrame:
    device_cols = ("encoder_type", "encoder_device_name", "encoder_device_location")
    week_cols = ("bcw_index", "bcw_start_date", "bcw_end_date")
    description = (
        F.when(
            ENCODER.applies(),
            format_template("%s : %s : %s - %s", *device_cols, "li_label"),
        )
        .when(
            WEEKLY.applies(),
            format_template("%s : %s - %s : %s", *week_cols, "li_label"),
        )
        .otherwise(F.col("li_label"))
    )
    return lookup_join(items, get_week_dates(weeks), "bcw_index").withColumn(
        "line_desc", description
    )
