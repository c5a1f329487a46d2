"""Convert invoice totals to US dollars."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.times import billing_period
from airtime.operators.joins import lookup_join
from airtime.plans.crm.objects import select_crm_object
from airtime.plans.invoicing.lines import build_invoice_headers, build_line_items
from airtime.plans.invoicing.usage import INVOICE_KEY, InvoicePolicy
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.keyed import UpsertTable
from airtime.sources.tables import RawTables

RATE_LIFETIME_DAYS = 30
RATE_KEY = ("currency", "rate_date")


def add_exchange_rate_as_of(
    df: DataFrame,
    crm_records: DataFrame,
    quotes: Mapping[str, float],
    max_age_days: int = RATE_LIFETIME_DAYS,
) -> DataFrame:
    """Add `rate_source` and `usd_rate` for each row's `currency` as of its `rate_date`.

    Uses the latest CRM rate if it is at most `max_age_days` old, and otherwise falls back to
    `quotes` (currency units per USD). Each rate is exploded to one row per day of validity, which
    turns the as-of join into an equi-join.
    """
    rates = select_crm_object(
        crm_records, "exchange_rate", "currency__c", "start_date__c", "rate__c"
    ).dropna()
    exploded = rates.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max_age_days)))
    )
    rate_date = F.date_add("start_date__c", "age").alias("rate_date")
    latest_rate = (
        F.max_by("rate__c", F.struct("start_date__c", "id"))
        .cast("double")
        .alias("_stored")
    )
    daily_rates = exploded.groupBy(
        F.col("currency__c").alias("currency"), rate_date
    ).agg(latest_rate)

    currency = F.col("currency")
    quoted_rates = [
        F.when(currency == code, 1 / quote) for code, quote in quotes.items()
    ]
    rates_by_source = {
        "par": F.when(currency == "USD", 1.0),
        "stored": F.col("_stored"),
        "quoted": F.coalesce(*quoted_rates, F.lit(None).cast("double")),
    }
    source_names = (
        F.when(rate.isNotNull(), name) for name, rate in rates_by_source.items()
    )
    return lookup_join(df, daily_rates, RATE_KEY).select(
        *df.columns,
        F.coalesce(*source_names, F.lit("missing")).alias("rate_source"),
        F.coalesce(*rates_by_source.values()).alias("usd_rate"),
    )


def invoice_usd_rates(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    quotes: Mapping[str, float] = settings.USD_EXCHANGE_RATES,
    policy: InvoicePolicy = InvoicePolicy(),
) -> DataFrame:
    """Convert each invoice total to USD at its month-end rate, and store the quoted rates used."""
    tables = RawTables(spark, source)
    month_end = billing_period("billing_month")["billing_end_date"]
    invoices = build_invoice_headers(
        build_line_items(tables["priced_lines"], policy)
    ).select(*INVOICE_KEY, "currency", month_end.alias("rate_date"), "invoice_total")
    with_rates = add_exchange_rate_as_of(
        invoices.dropna(subset=["rate_date"]), tables["crm_records"], quotes
    )
    total_usd = F.col("invoice_total").cast("double") * F.col("usd_rate")
    converted = checkpoint(
        with_rates.withColumn("total_usd", total_usd).drop("invoice_total")
    )

    quoted_rates = converted.filter(F.col("rate_source") == "quoted").select(
        *RATE_KEY, "usd_rate"
    )
    rates_table = UpsertTable(
        spark, resolve_output_dir(spark, target, "quoted-rates"), RATE_KEY
    )
    rates_table.insert_new(quoted_rates.distinct())
    return converted
