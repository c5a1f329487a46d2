"""Deduplicate encoding versions and derive columns from client-entered attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.codes import (
    CODE_RULES,
    CodeRule,
    build_campaign_key,
    derive_code,
    length_in_seconds,
)
from airtime.operators.cleaning import ColumnRoles, preprocess
from airtime.operators.columns import flatten_attributes
from airtime.operators.lineage import resolve_roots
from airtime.operators.ranking import deduplicate
from airtime.sources.tables import RawTables

VERSION_KEY = ("encoding_id", "last_audit_id")

ENCODING_ROLES = ColumnRoles(
    dates=("encoded_timestamp", "detection_end_date", "last_updated"),
    epochs=("encoded_timestamp",),
    integers=("format_id", "encoder_group_id", "encoder_id", "clone_of"),
    lowercase=("status",),
    sentinels={"clone_of": 0},
)


def get_latest_versions(encodings: DataFrame) -> DataFrame:
    """Return the latest version of each encoding, treating a null `last_updated` as newest."""
    newest_first = [F.desc_nulls_first("last_updated"), F.desc("last_audit_id")]
    return deduplicate(encodings, ["encoding_id"], newest_first)


def version_order() -> Column:
    """Return a sort key that is highest for the version `get_latest_versions` selects."""
    return F.struct(
        F.isnull("last_updated").alias("undated"), "last_updated", "last_audit_id"
    )


def filter_encoded_versions(encodings: DataFrame) -> DataFrame:
    """Keep the versions that were successfully watermarked and assigned to a format."""
    return encodings.filter((F.col("status") == "encoded") & (F.col("format_id") != 0))


def derive_codes(
    encodings: DataFrame, rules: Sequence[CodeRule] = CODE_RULES
) -> DataFrame:
    """Add the codes extracted by `rules`, the campaign key and the length in seconds.

    Call this before `get_latest_versions` to keep long descriptions out of the shuffle.
    """
    with_codes = encodings.withColumns(
        {rule.name: derive_code("attributes", rule) for rule in rules}
    )
    return with_codes.withColumns(
        {
            "ad_prod_campaign": build_campaign_key(
                "advertiser", "product_code", "attributes.campaign"
            ),
            "length_in_seconds": length_in_seconds("attributes.length"),
        }
    )


def encoding_attributes_flatten(spark: SparkSession, source: str) -> DataFrame:
    """Return every encoding version with its flattened attributes and length in seconds."""
    versions = RawTables(spark, source)["encodings"].select(*VERSION_KEY, "attributes")
    return flatten_attributes(versions).distinct()


def encoding_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return every encoding version with its product, creative and advertiser codes."""
    with_codes = derive_codes(RawTables(spark, source)["encodings"])
    code_columns = ("product_code", "isci", "advertiser", "ad_prod_campaign")
    return with_codes.select(*VERSION_KEY, *code_columns).distinct()


def encodings_preprocess(
    spark: SparkSession, source: str, *, roles: ColumnRoles = ENCODING_ROLES
) -> DataFrame:
    """Clean each version's scalar columns per `roles`, for consumers that cannot handle nulls."""
    versions = (
        RawTables(spark, source)["encodings"].drop("attributes", "aeis_ids").distinct()
    )
    columns = list(VERSION_KEY)
    for name in versions.drop(*VERSION_KEY).columns:
        columns += [name, f"{name}_epoch"] if name in roles.epochs else [name]
    return preprocess(versions, roles).select(*columns)


def clone_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each encoding's clone chain to its root, flagging broken links and cycles."""
    latest_versions = get_latest_versions(RawTables(spark, source)["encodings"])
    return resolve_roots(latest_versions, "encoding_id", "clone_of").select(
        "encoding_id",
        "lineage",
        F.col("root").alias("root_encoding_id"),
        F.col("depth").cast("int"),
    )
