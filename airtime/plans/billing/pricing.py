"""Price metered usage by rate card to produce the `priced_lines` table that invoicing reads.

An invoice covers one advertiser's usage in one month. Its items are the month's airings, each
week's airings in a category, or its encodings, which are split by device for per-device accounts.

Tiers apply to every rate card that defines them. Pricing is graduated over the whole invoice: units
accumulate across items ordered by week, category and device, and each tier prices the units from
its `from_quantity` up to the next tier. Units below the first tier cost the unit rate. A weekly
category with its own rate is charged that rate, less the tier's percentage discount on the unit
rate. A device has only one line, so it is charged the average price of its units.

Usage without a price is kept with null amounts so that it shows up in review.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtime.functions.numbers import MONEY_TYPE
from airtime.functions.text import format_template, strip
from airtime.functions.times import normalize_months
from airtime.operators.columns import select_schema
from airtime.operators.joins import lookup_join
from airtime.operators.ranking import deduplicate
from airtime.operators.sequences import add_row_numbers
from airtime.plans.airings.detections import get_primary_channels
from airtime.plans.billing.usage import (
    DEFAULT_CATEGORY,
    SHOW_CATEGORIES,
    build_metered_usage,
)
from airtime.plans.crm.objects import select_crm_object, get_rate_cards
from airtime.plans.invoicing.lines import (
    TOTAL_COLUMNS,
    build_invoice_headers,
    build_line_items,
)
from airtime.plans.invoicing.usage import ENCODER, MONTHLY, WEEKLY, InvoicePolicy
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.lake import LakeTable
from airtime.sources.tables import SCHEMAS, RawTables

# Invoice and line IDs are prefixed with their month, so they stay stable when other months change.
LINE_IDS_PER_MONTH = 10**12

# Maps each weekly category to its rate column in the rate card terms.
CATEGORY_RATES = {
    category: f"weekly_{category.lower()}_rate"
    for category in (*SHOW_CATEGORIES.values(), DEFAULT_CATEGORY)
}
LINE_TERMS = (
    "sfdc_product_code",
    "min_value",
    "max_value",
    "min_applied_at",
    "max_applied_at",
)

_RATE_CARD_KEY = "sfdc_rate_card_id"
_INVOICE_GROUP_KEY = ("invoice_kind", "billing_month", "sfdc_advertiser_id")
_ITEM_KEY = ("bcw_index", "item", "encoder_id")


def get_latest_rate_card_terms(extra_records: DataFrame) -> DataFrame:
    """Return each rate card's latest additional terms: product code, category rates and limits."""
    fields = (_RATE_CARD_KEY, *CATEGORY_RATES.values(), *LINE_TERMS)
    terms = select_crm_object(extra_records, "rate_card_terms", *fields)
    return deduplicate(terms, [_RATE_CARD_KEY], [F.desc("id")]).drop("id")


def get_account_managers(priced_lines: DataFrame) -> DataFrame:
    """Return the latest non-empty `account_manager` in the priced lines for each account."""
    lines_with_manager = priced_lines.filter(F.col("account_manager") != "")
    latest_manager = F.max_by("account_manager", "line_id").alias("account_manager")
    return lines_with_manager.groupBy("sfdc_account_id").agg(latest_manager)


def price_items(
    usage: DataFrame,
    rate_cards: DataFrame,
    terms: DataFrame,
    category_rates: Mapping[str, Decimal],
) -> DataFrame:
    """Price each item in `usage`, returning one line per tier it spans, or one line per device."""
    keys = [*_INVOICE_GROUP_KEY, _RATE_CARD_KEY, *_ITEM_KEY]
    items = usage.groupBy(*keys, "per_device").agg(F.sum("units").alias("units"))
    invoice_window = Window.partitionBy(*_INVOICE_GROUP_KEY).orderBy(*_ITEM_KEY)
    items = lookup_join(
        items.withColumn("reached", F.sum("units").over(invoice_window)),
        terms,
        _RATE_CARD_KEY,
    )

    overlap_start = F.greatest(
        F.col("reached") - F.col("units") + 1, F.col("first_unit")
    )
    item_bands = lookup_join(
        items, _build_price_bands(rate_cards), _RATE_CARD_KEY
    ).withColumns(
        {
            "quantity": F.least("reached", "last_unit") - overlap_start + 1,
            "price": _unit_price(category_rates),
            "tier": F.when(~F.col("per_device") & (F.col("tier") > 0), F.col("tier")),
        }
    )
    quantity = F.sum("quantity").cast("decimal(14,0)")
    cost = F.sum(F.col("quantity").cast("decimal(14,0)") * F.col("price")).cast(
        MONEY_TYPE
    )
    avg_price = (cost / quantity).cast(MONEY_TYPE)
    grouped_lines = item_bands.filter("quantity > 0").groupBy(
        *keys, "tier", *LINE_TERMS
    )
    return grouped_lines.agg(
        F.concat_ws(", ", "item", F.concat(F.lit("tier "), "tier")).alias("li_label"),
        quantity.cast(MONEY_TYPE).alias("li_quantity"),
        avg_price.alias("li_price"),
        (quantity * avg_price).cast(MONEY_TYPE).alias("li_total"),
    )


def price_usage(
    tables: RawTables,
    months: str | Sequence[str] | None,
    category_rates: Mapping[str, Decimal],
    policy: InvoicePolicy,
) -> DataFrame:
    """Build the priced lines for `months`, joining each usage row to every line of its item."""
    is_per_device = (
        F.col("sfdc_account_id").isin(*policy.per_device_accounts) & ENCODER.applies()
    )
    usage = build_metered_usage(tables, months, policy.per_device_accounts)
    usage = usage.withColumnRenamed("li_label", "item").withColumn(
        "per_device", is_per_device
    )
    usage = checkpoint(usage)
    rate_cards = get_rate_cards(tables["crm_records"])
    terms = get_latest_rate_card_terms(tables["crm_extra_records"])
    items = price_items(usage, rate_cards, terms, category_rates)
    priced_lines = _add_line_details(
        lookup_join(usage, items, [*_INVOICE_GROUP_KEY, *_ITEM_KEY], nulls_match=True),
        tables,
    )

    month_prefix = F.replace("billing_month", F.lit("-"))
    key_hash = F.conv(
        F.sha2(F.concat_ws("/", *_INVOICE_GROUP_KEY), 256).substr(1, 15), 16, 10
    )
    priced_lines = priced_lines.withColumn(
        "invoice_id", F.concat(month_prefix, F.lpad(key_hash, 19, "0"))
    )
    schema = StructType.fromDDL(SCHEMAS["priced_lines"])
    sort_keys = ["invoice_id", *_ITEM_KEY, "tier", "encoding_id", "broadcaster_id"]
    numbered_lines = add_row_numbers(
        checkpoint(priced_lines), ["billing_month"], sort_keys, "place"
    )
    line_id = month_prefix.cast("bigint") * LINE_IDS_PER_MONTH + F.col("place")
    return select_schema(
        numbered_lines.withColumn("line_id", line_id), schema, allow_missing=True
    )


def rate_card_pricing(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    months: str | Sequence[str] | None = None,
    category_rates: Mapping[str, Decimal] | None = None,
    policy: InvoicePolicy = InvoicePolicy(),
) -> DataFrame:
    """Price airings and encodings for `months`, or all months, and write `priced_lines.parquet`.

    Partitions for other months are left unchanged. `category_rates` provides fallback rates for
    weekly categories that have none in the rate card terms.
    """
    lines = price_usage(RawTables(spark, source), months, category_rates or {}, policy)
    output_dir = resolve_output_dir(spark, target, "pricing")
    table = LakeTable(spark, f"{output_dir}/priced_lines.parquet", ["billing_month"])
    if months is None:
        return table.replace(lines)
    return table.read(
        table.replace_periods(lines, [(month,) for month in normalize_months(months)])
    )


def rate_card_invoice_totals(
    spark: SparkSession,
    source: str,
    *,
    months: str | Sequence[str] | None = None,
    policy: InvoicePolicy = InvoicePolicy(),
) -> DataFrame:
    """Compute what each advertiser would be invoiced per month under rate card pricing."""
    priced_lines = rate_card_pricing(spark, source, months=months, policy=policy)
    return build_invoice_headers(build_line_items(priced_lines, policy)).select(
        *TOTAL_COLUMNS, "sfdc_advertiser_id"
    )


def _build_price_bands(rate_cards: DataFrame) -> DataFrame:
    """Explode each rate card into price bands, each with a unit range and a price.

    Tier 0 is the unit rate, and the last band has no upper bound. A missing unit rate falls back to
    the first tier's price.
    """
    valid_tiers = F.filter(
        "tiers", lambda t: t["from_quantity"].isNotNull() & t["price"].isNotNull()
    )
    tiers = F.coalesce(F.sort_array(valid_tiers), F.array())
    unit_rate = F.coalesce("rate", F.get(tiers, 0)["price"])
    base_tier = F.struct(
        F.lit(1).cast("bigint").alias("from_quantity"), unit_rate.alias("price")
    )
    tiered_cards = rate_cards.withColumns(
        {"unit_rate": unit_rate, "ladder": F.array_prepend(tiers, base_tier)}
    )
    exploded_tiers = tiered_cards.select(
        "*", F.posexplode("ladder").alias("tier", "step")
    )
    return exploded_tiers.select(
        _RATE_CARD_KEY,
        "tier",
        "unit_rate",
        F.greatest("step.from_quantity", F.lit(1)).alias("first_unit"),
        (F.get("ladder", F.col("tier") + 1)["from_quantity"] - 1).alias("last_unit"),
        F.col("step.price").alias("band_price"),
    )


def _unit_price(category_rates: Mapping[str, Decimal]) -> Column:
    """Return an item's unit price in a band: its tier-adjusted category rate or the band price."""
    rate_cases = (
        F.when(
            F.col("item") == category,
            F.coalesce(rate_column, F.lit(category_rates.get(category))),
        )
        for category, rate_column in CATEGORY_RATES.items()
    )
    category_rate = F.coalesce(*rate_cases).cast(MONEY_TYPE)
    tier_ratio = F.try_divide("band_price", "unit_rate").try_cast("decimal(19,10)")
    return F.coalesce(
        (category_rate * tier_ratio).cast(MONEY_TYPE), category_rate, "band_price"
    )


def _add_line_details(lines: DataFrame, tables: RawTables) -> DataFrame:
    """Add the station, device and manager details shown on statements and opportunities."""
    lines = lookup_join(
        lines, get_primary_channels(tables["channels"]), "broadcaster_id"
    )
    lines = lookup_join(lines, tables["encoders"], "encoder_id")
    # Append the ID: device names can be missing or shared, and exports deduplicate by description.
    device_name = strip(format_template("%s #%s", strip("encoder_name"), "encoder_id"))
    return lookup_join(
        lines, get_account_managers(tables["priced_lines"]), "sfdc_account_id"
    ).withColumns(
        {
            "invoice_title": F.when(ENCODER.applies(), "Encoding").otherwise(
                "Monitoring"
            ),
            "encoder_device_name": F.when(F.col("encoder_id").isNotNull(), device_name),
            "encoder_device_location": F.col("encoder_location"),
            "excluded": F.lit(False),
            "category_orig": F.when(WEEKLY.applies(), F.col("item")),
            "count_detections": F.when(MONTHLY.applies(), F.col("units")),
        }
    )
