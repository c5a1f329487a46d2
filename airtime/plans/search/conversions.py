"""Upload clicks that led to a qualifying phone call to the ad platform as offline conversions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.numbers import MONEY_TYPE
from airtime.functions.text import is_valid_id
from airtime.functions.times import format_timestamp
from airtime.operators.joins import lookup_join
from airtime.plans.search.clicks import get_latest_calls, filter_managed_clicks
from airtime.session import resolve_output_dir
from airtime.sources.delivery import (
    Sender,
    deliver_once,
    make_dry_run_sender,
    record_key,
)
from airtime.sources.keyed import UpsertTable
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables

# Minimum qualifying call duration (inclusive) and the platform's click age limit (exclusive).
MIN_CALL_SECONDS = 60
CLICK_LIFETIME_DAYS = 90

# Click identifiers in priority order. An upload record sets only the first valid one.
CLICK_IDS = ("gclid", "gbraid", "wbraid")


@dataclass(frozen=True)
class UploadOptions:
    """Optional fields applied to every record in an upload. None leaves a field unset."""

    conversion_action: str | None = None
    custom_variable_id: str | None = None
    custom_variable_value: str | None = None
    order_id: str | None = None
    ad_user_data_consent: str | None = None


def build_call_conversions(
    clicks: DataFrame,
    calls: DataFrame,
    run_date: date,
    value: Decimal = Decimal(1),
    currency: str = "USD",
) -> DataFrame:
    """Build one conversion per ad account and recent click ID whose latest call is long enough."""
    recent_clicks = clicks.filter(
        F.col("segments_date") > run_date - timedelta(CLICK_LIFETIME_DAYS)
    )
    click_keys = recent_clicks.select(
        "customer_id", F.col("click_view_gclid").alias("gclid")
    ).distinct()
    latest_calls = get_latest_calls(calls.filter(is_valid_id("gclid")))
    qualifying_calls = latest_calls.filter(F.col("duration") >= MIN_CALL_SECONDS)
    return lookup_join(click_keys, qualifying_calls, "gclid", "inner").select(
        "customer_id",
        "gclid",
        "call_id",
        format_timestamp("start_time_utc", "offset").alias("conversion_date_time"),
        F.lit(value).cast(MONEY_TYPE).alias("conversion_value"),
        F.lit(currency).alias("currency_code"),
    )


def build_upload_records(
    conversions: DataFrame, options: UploadOptions = UploadOptions()
) -> DataFrame:
    """Build upload records from conversions. A custom variable requires both an ID and a value."""
    fields, has_id = {}, F.lit(False)
    for name in CLICK_IDS:
        click_id = (
            F.col(name) if name in conversions.columns else F.lit(None).cast("string")
        )
        fields[name] = F.when(~has_id & is_valid_id(click_id), click_id)
        has_id |= is_valid_id(click_id)

    option_values = dict(vars(options))
    if not (options.custom_variable_id and options.custom_variable_value):
        option_values.update(custom_variable_id=None, custom_variable_value=None)
    fields |= {
        name: F.lit(value).cast("string") for name, value in option_values.items()
    }

    payload = F.struct(
        "customer_id",
        "conversion_date_time",
        "conversion_value",
        "currency_code",
        *(value.alias(name) for name, value in fields.items()),
    )
    key_fields = (
        "customer_id",
        *CLICK_IDS,
        "conversion_action",
        "conversion_date_time",
    )
    return conversions.select(
        "customer_id", "call_id", payload.alias("payload")
    ).withColumns(
        {
            "record_key": record_key(*(f"payload.{name}" for name in key_fields)),
            "sync_action": F.lit("insert"),
        }
    )


def call_conversion_upload(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_date: date = settings.RUN_DATE,
    customer_ids: Sequence[int] | None = None,
    options: UploadOptions = UploadOptions(),
    sender: Sender | None = None,
) -> DataFrame:
    """Store the offline conversions, upload new ones through `sender` and record each outcome.

    Without a sender this is a dry run. `customer_ids` selects a subset of the managed accounts.
    """
    tables = RawTables(spark, source)
    output_dir = resolve_output_dir(spark, target, "conversions")
    clicks = filter_managed_clicks(tables["ad_reports"], tables["crm_records"])
    if customer_ids is not None:
        clicks = clicks.filter(F.col("customer_id").isin(*customer_ids))

    conversions = build_call_conversions(clicks, tables["phone_calls"], run_date)
    stored = LakeTable(spark, f"{output_dir}/records").replace(conversions)
    outcomes = UpsertTable(
        spark, f"{output_dir}/{'outcomes' if sender else 'dry_run'}", ["record_key"]
    )
    deliver_once(
        build_upload_records(stored, options), sender or make_dry_run_sender(), outcomes
    )
    return stored
