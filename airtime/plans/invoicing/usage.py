"""Billable row filters and grain definitions for each invoice kind.

A priced row describes one creative and repeats the quantity, price and total of the item it was
billed under. Rows must therefore be deduplicated to one per item, never summed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.times import billing_period, normalize_months
from airtime.operators.ranking import deduplicate

INVOICE_KEY = ("invoice_kind", "invoice_id")


@dataclass(frozen=True)
class InvoicePolicy:
    """The billing run date and the accounts with special billing rules."""

    run_date: date = settings.RUN_DATE
    per_device_accounts: Sequence[str] = settings.PER_DEVICE_ACCOUNTS
    total_price_accounts: Sequence[str] = settings.TOTAL_PRICE_ACCOUNTS


@dataclass(frozen=True)
class InvoiceKind:
    """Deduplication keys and sort orders for one invoice kind.

    Rows are deduplicated into lines on `line_key`, keeping the first by `line_pick`, and lines are
    numbered by `line_order`. `detail_key` and `exclusion_key` are the grains of the invoice backup.
    """

    name: str
    line_key: tuple[str, ...]
    line_pick: tuple[str, ...]
    line_order: tuple[str, ...]
    detail_key: tuple[str, ...]
    exclusion_key: tuple[str, ...]
    has_limits: bool

    def applies(self) -> Column:
        """Return a predicate that matches rows of this invoice kind."""
        return F.col("invoice_kind") == self.name


ENCODER = InvoiceKind(
    "encoder",
    line_key=("encoder_item",),
    line_pick=("encoder_device_location", "encoder_device_name", "encoding_id"),
    line_order=("encoder_device_location", "encoder_device_name", "encoding_id"),
    detail_key=("encoder_item", "encoding_id", "isci"),
    exclusion_key=(),
    has_limits=True,
)
WEEKLY = InvoiceKind(
    "weekly",
    line_key=("bcw_index", "li_label"),
    line_pick=("affiliate", "callsign"),
    line_order=("bcw_index", "li_label"),
    detail_key=("bcw_index", "li_label", "affiliate", "callsign", "isci"),
    exclusion_key=(
        "bcw_index",
        "li_label",
        "category_orig",
        "affiliate",
        "callsign",
        "isci",
        "spot_estimate",
        "cable_estimate",
    ),
    has_limits=False,
)
MONTHLY = InvoiceKind(
    "monthly",
    line_key=("li_label", "li_total", "li_quantity"),
    line_pick=("sfdc_advertiser_name", "isci"),
    line_order=("sfdc_advertiser_name", "isci"),
    detail_key=("billing_month", "sfdc_account_id", "sfdc_advertiser_id", "isci"),
    exclusion_key=("billing_month", "sfdc_account_id", "sfdc_advertiser_id", "isci"),
    has_limits=True,
)
INVOICE_KINDS = (ENCODER, WEEKLY, MONTHLY)


def build_columns_by_kind(
    get_columns: Callable[[InvoiceKind], Sequence[str]],
) -> list[Column]:
    """Return the column expressions of each invoice kind, which are null on rows of other kinds.

    Grouping or sorting by these applies each kind's own keys in a single pass over the data.
    """
    return [
        F.expr(f"CASE WHEN invoice_kind = '{kind.name}' THEN {name} END")
        for kind in INVOICE_KINDS
        for name in get_columns(kind)
    ]


def deduplicate_by_grain(
    usage: DataFrame,
    get_grain: Callable[[InvoiceKind], Sequence[str]],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Keep the first row per invoice and grain, ordered by `order_by` and then `line_id`."""
    with_grain = usage.withColumn("_grain", F.struct(*build_columns_by_kind(get_grain)))
    return deduplicate(
        with_grain, [*INVOICE_KEY, "_grain"], [*order_by, "line_id"]
    ).drop("_grain")


def filter_billing_months(
    priced_lines: DataFrame, months: str | Sequence[str] | None
) -> DataFrame:
    """Filter to one or more billing months, or return all rows if `months` is None."""
    if months is None:
        return priced_lines
    return priced_lines.filter(F.col("billing_month").isin(normalize_months(months)))


def month_has_ended(run_date: date) -> Column:
    """Return whether `billing_month` ended before `run_date`, or null for an invalid month."""
    return billing_period("billing_month")["billing_end_date"] < F.lit(run_date)


def filter_billable_rows(
    priced_lines: DataFrame, policy: InvoicePolicy = InvoicePolicy()
) -> DataFrame:
    """Return the billable rows with an added `encoder_item` key.

    Encoder usage ignores the `excluded` flag but is billable only after its month has ended.
    `encoder_item` identifies the device for per-device accounts and the label for all others.
    """
    is_per_device = (
        F.col("sfdc_account_id").isin(*policy.per_device_accounts).eqNullSafe(True)
    )
    is_priced = is_per_device | F.col("li_total").isNotNull()
    is_included = ~F.col("excluded").eqNullSafe(True)
    billable = priced_lines.filter(
        (ENCODER.applies() & month_has_ended(policy.run_date) & is_priced)
        | (WEEKLY.applies() & is_included)
        | (MONTHLY.applies() & is_included & F.col("li_quantity").isNotNull())
    )
    item_key = F.struct(
        is_per_device.alias("per_device"),
        F.when(is_per_device, F.col("encoder_id")).alias("device"),
        F.when(~is_per_device, F.col("li_label")).alias("label"),
    )
    return billable.withColumn("encoder_item", item_key)


def get_excluded_usage(priced_lines: DataFrame) -> DataFrame:
    """Return excluded weekly and monthly rows with the exclusion reason and authorizing task."""
    excluded = priced_lines.filter(
        F.col("excluded") & (WEEKLY.applies() | MONTHLY.applies())
    )
    return excluded.select("*", "exclusion_details.*")
