"""CRM maintenance: insert missing codes, repair unset lookups and purge orphaned records."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.numbers import total
from airtime.functions.text import strip
from airtime.operators.changes import high_water_mark, resolve_lookup
from airtime.operators.columns import map_outbound_fields, union_by_name
from airtime.operators.joins import lookup_join, anti_join
from airtime.plans.catalogue.encodings import derive_codes, get_latest_versions
from airtime.plans.crm.objects import select_crm_object
from airtime.plans.crm.sync import CUSTOMER, FORMAT, PROFILE
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.keyed import UpsertTable
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables

# Maps each CRM code object to the encoding column that supplies its codes.
CODE_OBJECTS = {"product_code": "product_code", "advertiser_code": "advertiser"}
CODE_FIELDS = {
    "object_name": "object_name",
    "customer_id": "customer_id__c",
    "code": "name",
}


def new_codes(encodings: DataFrame, formats: DataFrame, crm: DataFrame) -> DataFrame:
    """Return each customer's codes in `encodings` that are missing from the CRM, with usage counts."""
    format_customers = formats.select("format_id", "customer_id").dropna()
    codes_by_object = F.map_from_arrays(
        F.lit(list(CODE_OBJECTS)), F.array(*map(strip, CODE_OBJECTS.values()))
    )
    used_codes = (
        lookup_join(encodings, format_customers, "format_id", "inner")
        .select("customer_id", F.explode(codes_by_object).alias("object_name", "code"))
        .filter(F.col("code") != "")
        .groupBy(*CODE_FIELDS)
        .agg(F.count("*").alias("encodings"))
    )
    existing_codes = crm.filter(F.col("object_name").isin(*CODE_OBJECTS)).select(
        "object_name",
        F.col("customer_id__c").alias("customer_id"),
        strip("name").alias("code"),
    )
    return anti_join(used_codes, existing_codes, list(CODE_FIELDS))


def find_unset_lookups(crm: DataFrame) -> DataFrame:
    """Return the unset customer and profile lookups on CRM formats, with the parent ID if unique."""
    child_dfs, parent_dfs = [], []
    for parent in (CUSTOMER, PROFILE):
        lookup_field = f"{parent.name}__c"
        key_columns = (
            F.lit(parent.name).alias("parent_object"),
            F.col(parent.key_field).alias("key"),
        )
        unlinked_formats = select_crm_object(
            crm, FORMAT.name, parent.key_field, lookup_field
        ).filter(F.col(lookup_field).isNull())
        child_dfs.append(
            unlinked_formats.select(F.col("id").alias("crm_id"), *key_columns)
        )
        parent_records = select_crm_object(crm, parent.name, parent.key_field)
        parent_dfs.append(
            parent_records.select(F.col("id").alias("parent_id"), *key_columns)
        )
    join_keys = ["parent_object", "key"]
    resolved = resolve_lookup(
        union_by_name(child_dfs), union_by_name(parent_dfs), join_keys, "parent_id"
    )
    return resolved.select(
        "crm_id", "parent_object", "candidates", "outcome", "parent_id"
    )


def is_orphan() -> Column:
    """Return a predicate for CRM customer, profile and format records with a null source ID."""
    null_key_conditions = (
        (F.col("object_name") == crm_object.name) & F.col(crm_object.key_field).isNull()
        for crm_object in (CUSTOMER, PROFILE, FORMAT)
    )
    return reduce(or_, null_key_conditions)


def crm_new_codes(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write inserts for the advertiser and product codes that are in use but not in the CRM."""
    tables = RawTables(spark, source)
    encodings = get_latest_versions(derive_codes(tables["encodings"]))
    codes = checkpoint(new_codes(encodings, tables["formats"], tables["crm_records"]))
    action = F.lit("insert").alias("sync_action")
    inserts = codes.select(action, *map_outbound_fields(codes, CODE_FIELDS))
    LakeTable(spark, resolve_output_dir(spark, target, "new-codes")).replace(inserts)
    return codes


def crm_lookup_repair(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write updates for the format lookups that can be resolved, and return all unset lookups."""
    lookups = checkpoint(find_unset_lookups(RawTables(spark, source)["crm_records"]))
    updates = lookups.filter(F.col("outcome") == "linked").select(
        F.lit("update").alias("sync_action"),
        F.col("crm_id").alias("id"),
        F.concat("parent_object", F.lit("__c")).alias("field"),
        F.col("parent_id").alias("value"),
    )
    LakeTable(spark, resolve_output_dir(spark, target, "lookup-repairs")).replace(
        updates
    )
    return lookups


def crm_orphan_purge(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Delete orphans from a stored CRM copy; return row counts and the high-water mark per object."""
    output_dir = resolve_output_dir(spark, target, "crm-purge")
    snapshot = UpsertTable(spark, f"{output_dir}/snapshot", ["id"])
    snapshot.replace(RawTables(spark, source)["crm_records"])
    orphans = snapshot.read().filter(is_orphan()).select("object_name", "id")
    deleted = LakeTable(spark, f"{output_dir}/deleted").replace(orphans)
    snapshot.delete_where(is_orphan())

    flag = F.lit(1)
    all_records = union_by_name(
        [deleted.withColumn("deleted", flag), snapshot.read().withColumn("kept", flag)]
    )
    return all_records.groupBy("object_name").agg(
        total("deleted").alias("deleted_rows"),
        total("kept").alias("remaining_rows"),
        high_water_mark("last_updated__c").alias("high_water_mark"),
    )
