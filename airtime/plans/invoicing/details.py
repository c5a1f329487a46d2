"""Creative-level invoice details for billed and excluded usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.numbers import null_to_zero
from airtime.operators.joins import with_group_totals
from airtime.operators.ranking import nulls_last_sort_key
from airtime.operators.sequences import add_row_numbers
from airtime.plans.invoicing.usage import (
    MONTHLY,
    InvoicePolicy,
    filter_billable_rows,
    get_excluded_usage,
    deduplicate_by_grain,
)
from airtime.session import checkpoint
from airtime.sources.tables import RawTables

DETAIL_COLUMNS = (
    "line_id invoice_kind invoice_id sfdc_advertiser_id encoding_id isci li_label li_price "
    "bcw_index affiliate callsign encoder_id"
).split()

EXCLUSION_COLUMNS = (
    "line_id invoice_kind invoice_id sfdc_advertiser_id encoding_id isci bcw_index li_label "
    "category_orig callsign exclusion_type exclusion_task_id"
).split()


def detail_rows(
    priced_lines: DataFrame, policy: InvoicePolicy = InvoicePolicy()
) -> DataFrame:
    """Return the first billable row per creative, at the detail grain of its invoice kind."""
    return deduplicate_by_grain(
        filter_billable_rows(priced_lines, policy), lambda kind: kind.detail_key
    )


def exclusion_rows(priced_lines: DataFrame) -> DataFrame:
    """Return the first excluded row per creative, at the exclusion grain of its invoice kind."""
    return deduplicate_by_grain(
        get_excluded_usage(priced_lines), lambda kind: kind.exclusion_key
    )


def annotate_detail(details: DataFrame) -> DataFrame:
    """Add row numbers and advertiser- and invoice-level counts to monthly invoice details.

    Each count is populated only on the first row of its group.
    """
    advertiser_col = "sfdc_advertiser_name"
    output_cols = ["line_id", advertiser_col, "isci", "isci_detections"]
    df = details.withColumn("isci_detections", null_to_zero("count_detections"))
    df = checkpoint(df.select("invoice_id", *output_cols))
    order_by = [nulls_last_sort_key(advertiser_col, "isci", "line_id")]
    numbered = checkpoint(add_row_numbers(df, ["invoice_id"], order_by, "row_no"))

    creative_count = F.count_distinct("isci")
    with_counts = with_group_totals(
        numbered,
        {
            ("invoice_id", advertiser_col): [
                creative_count.alias("advertiser_iscis"),
                F.min("row_no").alias("advertiser_row"),
            ],
            ("invoice_id",): [
                creative_count.alias("invoice_iscis"),
                F.sum("isci_detections").alias("invoice_detections"),
            ],
        },
    )
    row_no = F.col("row_no")
    display_rows = {
        "advertiser_iscis": F.col("advertiser_row"),
        "invoice_iscis": F.lit(1),
        "invoice_detections": F.lit(1),
    }
    count_cols = (
        F.when(row_no == row, F.col(name)).alias(name)
        for name, row in display_rows.items()
    )
    return with_counts.select(
        "invoice_id", row_no.cast("int"), *output_cols, *count_cols
    )


def invoice_details(
    spark: SparkSession, source: str, *, policy: InvoicePolicy = InvoicePolicy()
) -> DataFrame:
    """Return the billed creatives of encoder, weekly and monthly invoices in one DataFrame."""
    return detail_rows(RawTables(spark, source)["priced_lines"], policy).select(
        *DETAIL_COLUMNS
    )


def invoice_exclusions(spark: SparkSession, source: str) -> DataFrame:
    """Return usage excluded from weekly and monthly invoices, with its reason and approval task."""
    return exclusion_rows(RawTables(spark, source)["priced_lines"]).select(
        *EXCLUSION_COLUMNS
    )


def monthly_detail_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly invoice details with creative counts and total airings."""
    monthly_lines = RawTables(spark, source)["priced_lines"].filter(MONTHLY.applies())
    return annotate_detail(detail_rows(monthly_lines))
