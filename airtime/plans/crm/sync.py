"""Sync customers, profiles, formats and encoders to the CRM."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.nested import structs_to_json
from airtime.functions.times import format_timestamp
from airtime.operators.changes import build_change_set, coalesce_updated_at, upsert
from airtime.operators.columns import (
    map_outbound_fields,
    union_by_name,
    stringify_columns,
)
from airtime.operators.joins import flag_matches
from airtime.operators.ranking import deduplicate
from airtime.plans.crm.objects import select_crm_object
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.delivery import (
    Sender,
    summarize_outcomes,
    deliver_once,
    make_dry_run_sender,
    record_key,
)
from airtime.sources.keyed import UpsertTable
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncedObject:
    """A CRM object synced from a source entity with columns `<name>_id`, `<name>_name`, etc.

    `details` lists additional source columns, each mapped to the CRM field `<column>__c`.
    """

    name: str
    details: tuple[str, ...] = ()

    @property
    def key_field(self) -> str:
        """The CRM field that holds the source ID."""
        return f"{self.name}_id__c"

    @property
    def fields(self) -> dict[str, str]:
        """The mapping from source columns to CRM field names."""
        return {
            f"{self.name}_id": self.key_field,
            f"{self.name}_name": "name",
            f"{self.name}_deleted": "is_deleted__c",
            f"{self.name}_last_updated": "last_updated__c",
            **{column: f"{column}__c" for column in self.details},
        }


CUSTOMER = SyncedObject("customer")
PROFILE = SyncedObject("profile", ("attributes",))
FORMAT = SyncedObject("format", ("customer_id", "profile_id", "report_breakup"))
ENCODER_GROUP = SyncedObject("encoder_group", ("last_audit_id",))
ENCODER_DEVICE = SyncedObject("encoder", ("encoder_group_id", "last_audit_id"))

# Maps each required format field to the error the CRM returns when it is missing.
REQUIRED_FORMAT_FIELDS = {"name": "missing name", "profile_id__c": "missing profile"}


def extract_entities(formats: DataFrame, crm_object: SyncedObject) -> DataFrame:
    """Deduplicate `formats` to one row per customer or profile, keeping the lowest `format_id`."""
    key = f"{crm_object.name}_id"
    return deduplicate(formats.dropna(subset=[key]), [key], ["format_id"])


def serialize_profiles(formats: DataFrame) -> DataFrame:
    """Return one row per profile, with its attribute list serialized to JSON in `attributes`."""
    element_type = formats.schema["profile_attributes"].dataType.elementType
    attributes_json = structs_to_json(F.col("profile_attributes"), element_type)
    return extract_entities(formats, PROFILE).withColumn("attributes", attributes_json)


def get_dimension_sources(formats: DataFrame) -> dict[SyncedObject, DataFrame]:
    """Return the customer, profile and format source DataFrames, keyed by CRM object."""
    profiles = serialize_profiles(formats)
    return {
        CUSTOMER: extract_entities(formats, CUSTOMER),
        PROFILE: profiles,
        FORMAT: formats,
    }


def get_encoder_sources(tables: RawTables) -> dict[SyncedObject, DataFrame]:
    """Return the encoder group and device source DataFrames, keyed by CRM object."""
    return {
        crm_object: tables[f"{crm_object.name}s"].withColumnsRenamed(
            {name: f"{crm_object.name}_{name}" for name in ("deleted", "last_updated")}
        )
        for crm_object in (ENCODER_GROUP, ENCODER_DEVICE)
    }


def sync_dimensions(
    sources: Mapping[SyncedObject, DataFrame], crm: DataFrame
) -> DataFrame:
    """Compute the inserts and updates for all objects in a single join, using CRM field names."""
    source_dfs, external_id_exprs = [], []
    for crm_object, df in sources.items():
        object_name = F.lit(crm_object.name).alias("object_name")
        source_id = F.col(f"{crm_object.name}_id").alias("external_id")
        source_dfs.append(
            df.select(
                object_name, source_id, *map_outbound_fields(df, crm_object.fields)
            )
        )
        external_id_exprs.append(
            F.when(F.col("object_name") == crm_object.name, F.col(crm_object.key_field))
        )
    existing = crm.select(
        "object_name",
        F.coalesce(*external_id_exprs).alias("external_id"),
        F.col("id").alias("crm_id"),
        F.col("last_updated__c").alias("copy_updated"),
    )
    return build_change_set(
        union_by_name(source_dfs),
        existing.dropna(subset=["external_id"]),
        ["object_name", "external_id"],
        "crm_id",
        versions=("last_updated__c", "copy_updated"),
    )


def apply_changes(crm: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the snapshot with `changes` upserted. New records get a provisional ID.

    IDs in the result are strings and are unique within each object.
    """
    provisional_id = F.concat_ws(":", F.lit("new"), "object_name", "external_id")
    records = changes.withColumn(
        "id", F.coalesce(F.col("crm_id").cast("string"), provisional_id)
    )
    records = records.drop("crm_id", "external_id", "sync_action")
    with_all_fields = union_by_name(
        [crm.withColumn("id", F.col("id").cast("string")), records.limit(0)]
    )
    return upsert(with_all_fields, records, ["id", "object_name"])


def store_changes(
    sources: Mapping[SyncedObject, DataFrame], crm: DataFrame, output_dir: str
) -> DataFrame:
    """Write each object's change set and the updated snapshot, and return all changes."""
    spark = crm.sparkSession
    changes = checkpoint(sync_dimensions(sources, crm))
    stored_changes = []
    for crm_object in sources:
        object_changes = changes.filter(F.col("object_name") == crm_object.name)
        outbound = object_changes.select(
            "sync_action", F.col("crm_id").alias("id"), *crm_object.fields.values()
        )
        change_table = LakeTable(
            spark, f"{output_dir}/{crm_object.name}_changes"
        ).replace(outbound)
        key_columns = {
            "object_name": F.lit(crm_object.name),
            "external_id": F.col(crm_object.key_field),
        }
        stored_changes.append(change_table.withColumns(key_columns))
    LakeTable(spark, f"{output_dir}/snapshot").replace(apply_changes(crm, changes))

    counts = changes.groupBy("object_name", "sync_action").count()
    for object_name, action, count in counts.take(2 * len(sources)):
        log.info("%s: %d to %s", object_name, count, action)
    return union_by_name(stored_changes).select(
        "object_name",
        "external_id",
        F.col("id").alias("crm_id"),
        "sync_action",
        F.col("name").alias("record_name"),
        F.col("is_deleted__c").alias("is_deleted"),
        format_timestamp(coalesce_updated_at("last_updated__c"), "millis").alias(
            "last_updated_text"
        ),
    )


def crm_dimension_sync(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write change sets for customers, profiles and formats missing or outdated in the CRM."""
    tables = RawTables(spark, source)
    sources = get_dimension_sources(tables["formats"])
    return store_changes(
        sources, tables["crm_records"], resolve_output_dir(spark, target, "crm-sync")
    )


def crm_encoder_sync(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write change sets for encoder groups and devices missing or outdated in the CRM."""
    tables = RawTables(spark, source)
    output_dir = resolve_output_dir(spark, target, "crm-encoder-sync")
    return store_changes(
        get_encoder_sources(tables), tables["crm_extra_records"], output_dir
    )


def crm_batch_delivery(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    sender: Sender | None = None,
) -> DataFrame:
    """Send every format to the CRM in size-limited batches and persist each record's outcome.

    A previously accepted format is resent only if it has changed. Without a sender, this is a dry
    run that simulates the CRM's required-field validation.
    """
    tables = RawTables(spark, source)
    output_dir = resolve_output_dir(spark, target, "crm-delivery") + (
        "" if sender else "/dry_run"
    )
    crm_formats = select_crm_object(
        tables["crm_records"], FORMAT.name, FORMAT.key_field
    )
    join_keys = {"format_id": FORMAT.key_field}
    formats = flag_matches(tables["formats"], crm_formats, join_keys, "is_known")
    records = formats.select(
        "format_id",
        F.when(F.col("is_known"), "update").otherwise("insert").alias("sync_action"),
        record_key(*FORMAT.fields).alias("record_key"),
        F.struct(*map_outbound_fields(formats, FORMAT.fields)).alias("payload"),
    )
    outcomes = UpsertTable(spark, f"{output_dir}/outcomes", ["format_id"])
    delivery_results = deliver_once(
        records, sender or make_dry_run_sender(REQUIRED_FORMAT_FIELDS), outcomes
    )
    LakeTable(spark, f"{output_dir}/batches").append(
        summarize_outcomes(delivery_results)
    )
    return outcomes.read().select(
        "format_id", "sync_action", "outcome", "error_text", "batch_id"
    )


def profile_text_export(spark: SparkSession, source: str) -> DataFrame:
    """Return every profile with its deleted flag and attributes as strings, for text-only systems."""
    profiles = serialize_profiles(RawTables(spark, source)["formats"]).select(
        "profile_id",
        F.col("profile_deleted").alias("deleted_text"),
        F.col("profile_attributes").alias("attributes_as_strings"),
        F.col("attributes").alias("attributes_json"),
    )
    return stringify_columns(profiles, exclude=["profile_id", "attributes_json"])
