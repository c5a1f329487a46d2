"""Export customer statements containing each invoice's summary, details and exclusions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.numbers import total
from airtime.functions.text import sanitize_filename
from airtime.operators.columns import union_by_name
from airtime.operators.joins import lookup_join, anti_join
from airtime.operators.ranking import nulls_last_sort_key
from airtime.operators.sequences import add_row_numbers
from airtime.plans.invoicing.details import annotate_detail, detail_rows, exclusion_rows
from airtime.plans.invoicing.lines import Invoices, build_invoices, get_week_dates
from airtime.plans.invoicing.usage import (
    ENCODER,
    INVOICE_KEY,
    INVOICE_KINDS,
    MONTHLY,
    InvoicePolicy,
    build_columns_by_kind,
    filter_billing_months,
)
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.documents import (
    ROWS_PER_FILE,
    withdraw_files,
    write_document_files,
)
from airtime.sources.keyed import UpsertTable
from airtime.sources.tables import RawTables

# Mapping from statement section to the register column that holds its row count.
SECTION_COUNT_COLUMNS = {
    "Summary": "summary_rows",
    "Details": "detail_rows",
    "Exclusions": "exclusion_rows",
}

# Invoice header columns and monthly statement counts that are also stored in the register.
REGISTER_COLUMNS = (
    "billing_month sfdc_account_id sfdc_account_name sfdc_advertiser_id account_manager "
    "invoice_total"
).split()
INVOICE_COUNTS = ("invoice_iscis", "invoice_detections")

_HEADER_LABELS = {
    "invoice_id": "Invoice ID",
    "invoice_date": "Invoice Date",
    "sfdc_account_name": "Account",
    "billing_month": "Billing Month",
    "description": "Description",
}
_DEVICE_LABELS = {
    "encoder_device_location": "Encoder Location",
    "encoder_device_name": "Encoder Name",
}
_CREATIVE_LABELS = {"encoding_id": "Encoding ID", "isci": "ISCI"}
_WEEK_LABELS = {
    "bcw_index": "Broadcast Week Index",
    "bcw_start_date": "Start Date",
    "bcw_end_date": "End Date",
}
_SPOT_LABELS = {
    "affiliate": "Affiliate",
    "callsign": "Callsign",
    "li_price": "Rate",
    **_CREATIVE_LABELS,
    "spot_estimate": "Spot Estimate",
    "cable_estimate": "Cable Estimate",
}
_EXCLUSION_LABELS = {
    "exclusion_type": "Exclusion Type",
    "exclusion_task_id": "Exclusion Task ID",
}
_AMOUNT_LABELS = {
    "quantity": "Quantity",
    "price": "Rate",
    "total": "Total",
    "currency": "Currency",
}

# Section -> invoice kind -> column -> display header, with sections in output order.
LAYOUTS = {
    "Invoice": {
        "encoder": _HEADER_LABELS,
        "weekly": _HEADER_LABELS,
        "monthly": _HEADER_LABELS,
    },
    "Summary": {
        "encoder": {**_DEVICE_LABELS, "li_label": "Item", **_AMOUNT_LABELS},
        "weekly": {**_WEEK_LABELS, "li_label": "Category", **_AMOUNT_LABELS},
        "monthly": {"li_label": "Item", **_AMOUNT_LABELS, "price": "Price"},
    },
    "Details": {
        "encoder": {
            **_DEVICE_LABELS,
            **_CREATIVE_LABELS,
            "sfdc_advertiser_name": "Encoded For",
        },
        "weekly": {**_WEEK_LABELS, "li_label": "Category", **_SPOT_LABELS},
        "monthly": {
            "sfdc_advertiser_name": "Advertiser",
            **_CREATIVE_LABELS,
            "isci_detections": "Airings",
            "advertiser_iscis": "Advertiser Creatives",
            "invoice_iscis": "Invoice Creatives",
            "invoice_detections": "Invoice Airings",
        },
    },
    "Exclusions": {
        "weekly": {
            **_WEEK_LABELS,
            **_EXCLUSION_LABELS,
            "li_label": "Category",
            "category_orig": "Original Category",
            **_SPOT_LABELS,
        },
        "monthly": {
            "sfdc_advertiser_name": "Advertiser Name",
            **_CREATIVE_LABELS,
            **_EXCLUSION_LABELS,
        },
    },
}

# Sort columns for the details and exclusions sections, by invoice kind.
DETAIL_SORT_COLUMNS = {
    "encoder": ("encoder_device_location", "encoder_device_name", "encoding_id"),
    "weekly": ("bcw_index", "li_label", "affiliate", "callsign", "isci"),
    "monthly": ("sfdc_advertiser_name", "isci"),
}


def invoice_paths() -> dict[str, Column]:
    """Return columns for a statement's sanitized file name, main path and account manager path."""
    month = sanitize_filename("billing_month")
    title = F.when(~ENCODER.applies(), sanitize_filename("invoice_title"))
    file_name = F.concat_ws(
        "_",
        F.lit("invoice"),
        month,
        sanitize_filename("sfdc_account_name"),
        title,
        sanitize_filename("invoice_id"),
    )
    kind_dir = F.when(ENCODER.applies(), "encoders").otherwise(F.col("invoice_kind"))
    manager_dir = F.concat(F.lit("for_csms/"), sanitize_filename("account_manager"))
    return {
        "file_name": file_name,
        "main_path": F.format_string("invoices/%s/%s/%s", month, kind_dir, file_name),
        "manager_path": F.format_string(
            "invoices/%s/%s/%s/%s", month, manager_dir, kind_dir, file_name
        ),
    }


def build_statement_rows(
    invoices: Invoices,
    details: DataFrame,
    exclusions: DataFrame,
    weeks: DataFrame,
    policy: InvoicePolicy,
) -> DataFrame:
    """Build all statement rows as string `cells`, numbered within each statement by `row_no`."""
    grand_totals = invoices.headers.select(
        *INVOICE_KEY,
        "currency",
        (F.col("line_count") + 1).alias("line_no"),
        F.lit("Grand Total").alias("li_label"),
        F.col("total_quantity").alias("quantity"),
        F.col("invoice_total").alias("total"),
        F.lit(True).alias("is_footer"),
    )
    headers = invoices.headers.withColumn("invoice_date", F.lit(policy.run_date))
    week_dates = get_week_dates(weeks)
    details, exclusions = (
        lookup_join(df, week_dates, "bcw_index") for df in (details, exclusions)
    )
    sort_key = nulls_last_sort_key(
        *build_columns_by_kind(lambda kind: DETAIL_SORT_COLUMNS[kind.name]), "line_id"
    )
    statement_rows = union_by_name(
        [
            _build_section(headers, "Invoice"),
            _build_section(
                union_by_name([invoices.lines, grand_totals]),
                "Summary",
                "line_no",
                "is_footer",
            ),
            _build_section(details, "Details", sort_key.alias("position")),
            _build_section(exclusions, "Exclusions", sort_key.alias("position")),
        ]
    )
    order_by = ["section_no", "line_no", "position"]
    return add_row_numbers(
        checkpoint(statement_rows), INVOICE_KEY, order_by, "row_no"
    ).drop(*order_by)


def statement_register(spark: SparkSession, base_dir: str) -> UpsertTable:
    """Return the register table that tracks each statement's paths, link, counts and `files`."""
    return UpsertTable(spark, f"{base_dir}/register", INVOICE_KEY)


def invoice_statement_export(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    months: str | Sequence[str] | None = None,
    policy: InvoicePolicy = InvoicePolicy(),
    rows_per_file: int = ROWS_PER_FILE,
    site: str = settings.STATEMENT_BASE_URL,
    invoices: Invoices | None = None,
) -> DataFrame:
    """Write each invoice's statement to its main and manager paths, and update the register.

    Each path is a directory of numbered CSV part files, all of which are listed in the register.
    Stale files from earlier runs are removed when an invoice is shortened, renamed, reassigned or
    cancelled. A statement's link is `site` followed by its main path. Pass `invoices` built for the
    same months and policy to avoid recomputing them.
    """
    tables = RawTables(spark, source)
    output_dir = resolve_output_dir(spark, target, "statements")
    priced_lines = filter_billing_months(tables["priced_lines"], months)
    weeks = tables["broadcast_weeks"]

    invoices = invoices or build_invoices(priced_lines, weeks, policy)
    details = checkpoint(_select_detail_columns(detail_rows(priced_lines, policy)))
    monthly_counts = checkpoint(annotate_detail(details.filter(MONTHLY.applies())))
    details = lookup_join(details, monthly_counts, "line_id")
    statement_rows = build_statement_rows(
        invoices, details, exclusion_rows(priced_lines), weeks, policy
    )

    path_cols = invoice_paths()
    headers = invoices.headers.withColumns(path_cols).select(
        *INVOICE_KEY, *path_cols, *REGISTER_COLUMNS
    )
    invoice_counts = details.filter("row_no = 1").select(*INVOICE_KEY, *INVOICE_COUNTS)
    entries = lookup_join(
        headers,
        _write_statements(statement_rows, headers, output_dir, rows_per_file),
        INVOICE_KEY,
    )
    entries = lookup_join(entries, invoice_counts, INVOICE_KEY)
    entries = checkpoint(
        entries.withColumn("statement_link", F.concat(F.lit(site), "main_path"))
    )

    register = statement_register(spark, output_dir)
    if register.exists():
        file_col = F.explode("files").alias("file")
        previous_files = register.read(priced_lines).select(file_col)
        current_files = entries.select(file_col)
        withdraw_files(anti_join(previous_files, current_files, "file"), output_dir)
    register.replace_by_key(entries, scope=priced_lines)
    return entries.select(*INVOICE_KEY, *path_cols, *SECTION_COUNT_COLUMNS.values())


def _select_detail_columns(details: DataFrame) -> DataFrame:
    """Select only the columns that statements display, count or sort by.

    Columns are pruned up front because a checkpoint materializes all of them.
    """
    required_cols = {*INVOICE_KEY, "line_id", "count_detections"}
    required_cols = required_cols.union(
        *LAYOUTS["Details"].values(), *DETAIL_SORT_COLUMNS.values()
    )
    return details.select(*(name for name in details.columns if name in required_cols))


def _write_statements(
    statement_rows: DataFrame, headers: DataFrame, output_dir: str, rows_per_file: int
) -> DataFrame:
    """Write the statements and return each one's `SECTION_COUNT_COLUMNS` and `files`."""
    path_cols = ["main_path", "manager_path"]
    with_paths = lookup_join(
        statement_rows, headers.select(*INVOICE_KEY, *path_cols), INVOICE_KEY, "inner"
    )
    with_paths = with_paths.withColumn("layout", F.col("invoice_kind"))
    headings = {
        (kind, section): list(columns.values())
        for section, layouts in LAYOUTS.items()
        for kind, columns in layouts.items()
    }
    part_files = write_document_files(
        with_paths, output_dir, INVOICE_KEY, path_cols, headings, rows_per_file
    )
    return part_files.groupBy(*INVOICE_KEY).agg(
        *(
            total(F.col("rows")[section]).alias(name)
            for section, name in SECTION_COUNT_COLUMNS.items()
        ),
        F.sort_array(F.flatten(F.collect_list("files"))).alias("files"),
    )


def _build_section(df: DataFrame, section: str, *extra_cols: Column | str) -> DataFrame:
    layouts = LAYOUTS[section]
    kinds = (kind for kind in INVOICE_KINDS if kind.name in layouts)
    cells_by_kind = (
        F.when(kind.applies(), _format_cells(layouts[kind.name])) for kind in kinds
    )
    return df.select(
        *INVOICE_KEY,
        F.lit(section).alias("section"),
        F.lit(list(LAYOUTS).index(section)).alias("section_no"),
        F.coalesce(*cells_by_kind).alias("cells"),
        *extra_cols,
    )


def _format_cells(layout: Mapping[str, str]) -> Column:
    return F.array(*(F.expr(f"CAST({name} AS STRING)") for name in layout))
