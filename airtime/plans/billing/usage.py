"""Meter billable usage per creative and reconcile invoices against airings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.times import (
    format_month_index,
    to_month_indexes,
    format_month,
    to_utc_date,
)
from airtime.operators.columns import union_by_name
from airtime.operators.joins import lookup_join
from airtime.plans.airings.detections import (
    deduplicate_shows,
    get_airings_with_broadcast_week,
)
from airtime.plans.billing.archive import is_active
from airtime.plans.billing.encodings import add_encoding_owners, build_rated_encodings
from airtime.plans.invoicing.usage import (
    ENCODER,
    MONTHLY,
    WEEKLY,
    filter_billing_months,
)
from airtime.session import checkpoint
from airtime.sources.tables import RawTables

# Show flags mapped to weekly categories in order of precedence, followed by the fallback category.
SHOW_CATEGORIES = {
    "is_hispanic": "Hispanic",
    "is_canadian": "Canadian",
    "is_network": "Network",
    "is_cable": "Cable",
}
DEFAULT_CATEGORY = "Spot"

USAGE_COLUMNS = (
    "encoding_id billing_month li_label bcw_index broadcaster_id encoder_id invoice_kind "
    "sfdc_account_id sfdc_advertiser_id sfdc_rate_card_id units"
).split()

_CREATIVE_COLUMNS = (
    "encoding_id isci encoder_id encoded_timestamp sfdc_account_id sfdc_account_name "
    "sfdc_advertiser_id sfdc_advertiser_name sfdc_rate_card_id currency"
).split()


def show_category() -> Column:
    """Return the weekly category of the first show flag that is set, or null if none is."""
    return F.coalesce(
        *(F.when(F.col(flag), category) for flag, category in SHOW_CATEGORIES.items())
    )


def build_metered_usage(
    tables: RawTables,
    months: str | Sequence[str] | None,
    per_device_accounts: Sequence[str],
) -> DataFrame:
    """Build the `billable_usage` rows, including ISCI, currency, and account and advertiser names.

    Airings are aggregated before the join to encodings, so even a heavily aired creative
    contributes only a few rows per station and week.
    """
    invoice_kind = F.col("billing_type").alias("invoice_kind")
    billable = (
        build_rated_encodings(tables)
        .filter(is_active())
        .select(*_CREATIVE_COLUMNS, invoice_kind)
    )
    billable = checkpoint(billable.dropna(subset=["invoice_kind"]))

    shows = deduplicate_shows(tables["shows"]).select(
        "tv_show_id", show_category().alias("category")
    )
    airings = get_airings_with_broadcast_week(
        tables, None if months is None else to_month_indexes(months)
    )
    weekly_keys = ("bcw_index", "broadcaster_id", "category")
    grouped_airings = lookup_join(airings, shows, "tv_show_id").groupBy(
        "encoding_id", "bcm_index", *weekly_keys
    )
    monitored = billable.filter(WEEKLY.applies() | MONTHLY.applies())
    monitored = monitored.drop("encoder_id", "encoded_timestamp")
    category = F.coalesce("category", F.lit(DEFAULT_CATEGORY))
    grouped_usage = lookup_join(
        grouped_airings.count(), monitored, "encoding_id", "inner"
    ).groupBy(
        *monitored.columns,
        format_month_index("bcm_index").alias("billing_month"),
        F.when(WEEKLY.applies(), category).otherwise("Detections").alias("li_label"),
        *(
            F.when(WEEKLY.applies(), F.col(name)).alias(name)
            for name in weekly_keys[:2]
        ),
    )

    is_per_device = F.col("sfdc_account_id").isin(*per_device_accounts)
    encoder_billed = billable.filter(ENCODER.applies()).dropna(
        subset=["encoded_timestamp"]
    )
    encoder_usage = encoder_billed.select(
        *monitored.columns,
        F.when(is_per_device, F.col("encoder_id")).alias("encoder_id"),
        format_month(to_utc_date("encoded_timestamp")).alias("billing_month"),
        F.lit("Encodes").alias("li_label"),
        F.lit(1).cast("bigint").alias("units"),
    )
    return union_by_name(
        [
            grouped_usage.agg(F.sum("count").alias("units")),
            filter_billing_months(encoder_usage, months),
        ]
    )


def billable_usage(
    spark: SparkSession,
    source: str,
    *,
    months: str | Sequence[str] | None = None,
    per_device_accounts: Sequence[str] = settings.PER_DEVICE_ACCOUNTS,
) -> DataFrame:
    """Return each active creative's billable units per month, by its rate card's billing type.

    `encoder` counts one unit in the calendar month of encoding, and includes the device for
    `per_device_accounts`. `monthly` counts airings by broadcast month. `weekly` breaks those counts
    down further by week, station and show category.
    """
    return build_metered_usage(
        RawTables(spark, source), months, per_device_accounts
    ).select(*USAGE_COLUMNS)


def invoice_usage_audit(
    spark: SparkSession, source: str, *, months: str | Sequence[str] | None = None
) -> DataFrame:
    """Reconcile each creative's monthly airings against the invoices that bill or exclude it.

    `finding` is `not_aired` or `billed_repeatedly` for an incorrect charge and `billed` for a
    correct one. If there is no charge, it gives the reason: `excluded`, `unpriced` or `unbilled`.
    """
    tables = RawTables(spark, source)
    join_keys = ["billing_month", "encoding_id"]
    airings = get_airings_with_broadcast_week(
        tables, None if months is None else to_month_indexes(months)
    )
    grouped_airings = airings.groupBy(
        format_month_index("bcm_index").alias("billing_month"), "encoding_id"
    )
    owners = add_encoding_owners(tables).select(
        "encoding_id", "sfdc_account_id", "sfdc_advertiser_id"
    )
    airing_counts = lookup_join(
        grouped_airings.agg(F.count("*").alias("airings")),
        owners,
        "encoding_id",
        "inner",
    )

    lines = filter_billing_months(tables["priced_lines"], months).dropna(
        subset=["encoding_id"]
    )
    is_excluded = F.col("excluded").eqNullSafe(True)
    invoice_counts = (
        lines.filter(WEEKLY.applies() | MONTHLY.applies())
        .groupBy(*join_keys, "invoice_id")
        .agg(
            F.bool_or(~is_excluded & F.col("li_quantity").isNotNull()).alias("billed"),
            F.bool_or(is_excluded).alias("excluded"),
        )
        .groupBy(*join_keys)
        .agg(
            *(
                F.count_if(flag).alias(f"{flag}_invoices")
                for flag in ("billed", "excluded")
            )
        )
    )
    billed_count = F.col("billed_invoices")
    finding = (
        F.when((billed_count > 0) & F.col("airings").isNull(), "not_aired")
        .when(billed_count > 1, "billed_repeatedly")
        .when(billed_count == 1, "billed")
        .when(F.col("excluded_invoices") > 0, "excluded")
        .when(billed_count == 0, "unpriced")
        .otherwise("unbilled")
    )
    count_columns = (
        F.zeroifnull(name).alias(name)
        for name in ("airings", "billed_invoices", "excluded_invoices")
    )
    joined = airing_counts.join(invoice_counts, join_keys, "full")
    return joined.select(
        *join_keys, *owners.columns[1:], *count_columns, finding.alias("finding")
    )
