"""Run a full CRM sync, delivering all change sets with parent objects before their children."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.changes import update_from
from airtime.operators.columns import map_outbound_fields, union_by_name
from airtime.operators.joins import lookup_join
from airtime.plans.catalogue.encodings import derive_codes, get_latest_versions
from airtime.plans.crm.sync import (
    CUSTOMER,
    ENCODER_DEVICE,
    ENCODER_GROUP,
    FORMAT,
    PROFILE,
    apply_changes,
    get_dimension_sources,
    get_encoder_sources,
    sync_dimensions,
)
from airtime.plans.crm.upkeep import (
    CODE_FIELDS,
    CODE_OBJECTS,
    new_codes,
    find_unset_lookups,
)
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources.delivery import (
    Record,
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

# Other objects reference these, so they are sent first.
PARENT_OBJECTS = (CUSTOMER, PROFILE, ENCODER_GROUP)

# Maps each stage that links a format to a parent to the lookup field it sets.
LOOKUP_STAGES = {
    f"{parent.name}_lookup": f"{parent.name}__c" for parent in (CUSTOMER, PROFILE)
}

# Payload fields for each stage, in addition to `object_name` and the `id` to update.
STAGE_FIELDS = {
    **{
        crm_object.name: [*crm_object.fields.values()]
        for crm_object in (*PARENT_OBJECTS, FORMAT, ENCODER_DEVICE)
    },
    **{name: [*CODE_FIELDS.values()] for name in CODE_OBJECTS},
    **{stage: [field] for stage, field in LOOKUP_STAGES.items()},
}

_ID_COLUMNS = ("stage", "external_id", "code", "crm_id")


def build_all_changes(tables: RawTables, crm: DataFrame) -> DataFrame:
    """Union the seven change sets, using CRM field names and tagging each row with its `stage`."""
    formats = tables["formats"]
    dimension_changes = sync_dimensions(
        get_dimension_sources(formats) | get_encoder_sources(tables), crm
    )
    codes = new_codes(
        get_latest_versions(derive_codes(tables["encodings"])), formats, crm
    )
    code_inserts = codes.select(
        F.col("customer_id").alias("external_id"),
        "code",
        F.lit("insert").alias("sync_action"),
        *map_outbound_fields(codes, CODE_FIELDS),
    )
    all_changes = union_by_name([dimension_changes, code_inserts])
    return _add_record_key(
        all_changes.withColumns({"stage": F.col("object_name"), "id": F.col("crm_id")})
    )


def build_lookup_changes(crm: DataFrame, previous_crm: DataFrame) -> DataFrame:
    """Build an update for each unset format lookup that can be resolved.

    Formats missing from `previous_crm` are new and have a null `crm_id`.
    """
    is_format = F.col("object_name") == FORMAT.name
    resolved_lookups = (
        find_unset_lookups(crm)
        .filter("outcome = 'linked'")
        .withColumnRenamed("crm_id", "id")
    )
    formats = crm.filter(is_format).select("id", "object_name", FORMAT.key_field)
    existing_formats = previous_crm.filter(is_format).select(
        "id", F.col("id").alias("crm_id")
    )
    stage = F.concat("parent_object", F.lit("_lookup"))
    parent_id = F.col("parent_id")
    updates = lookup_join(
        lookup_join(resolved_lookups, formats, "id"), existing_formats, "id"
    ).select(
        stage.alias("stage"),
        F.col(FORMAT.key_field).alias("external_id"),
        F.lit(None).cast("string").alias("code"),
        "crm_id",
        F.lit("update").alias("sync_action"),
        "object_name",
        "id",
        *(
            F.when(stage == name, parent_id).alias(field)
            for name, field in LOOKUP_STAGES.items()
        ),
    )
    return _add_record_key(updates)


def crm_full_sync(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    sender: Sender | None = None,
) -> DataFrame:
    """Deliver all change sets, then link formats to their parents; return a row per record sent.

    Accepted changes are applied to a copy of the snapshot at `<target>/crm`, so a format can be
    linked to a newly inserted parent. Outcomes are persisted, so a later or resumed run sends only
    failed or changed records. Without a sender, this is a dry run that rejects records with no name.
    """
    tables = RawTables(spark, source)
    output_dir = resolve_output_dir(spark, target, "crm-full-sync") + (
        "" if sender else "/dry_run"
    )
    stage_sender = _make_stage_sender(
        sender or make_dry_run_sender({"name": "missing name"})
    )
    outcomes = UpsertTable(spark, f"{output_dir}/outcomes", ["record_key"])

    def filter_accepted(changes: DataFrame) -> DataFrame:
        sent = (
            outcomes.read()
            .filter(F.col("outcome") == "sent")
            .select("record_key", "remote_id")
        )
        return lookup_join(changes, sent, "record_key", "inner")

    extra_records = tables["crm_extra_records"]
    previous_crm = union_by_name(
        [
            tables["crm_records"],
            extra_records.withColumn("id", F.col("id").cast("string")),
        ]
    )
    changes = checkpoint(build_all_changes(tables, previous_crm))
    is_parent = F.col("stage").isin([parent.name for parent in PARENT_OBJECTS])
    record_groups = (
        _to_delivery_records(changes.filter(condition))
        for condition in (is_parent, ~is_parent)
    )
    delivery_results = [
        deliver_once(records, stage_sender, outcomes) for records in record_groups
    ]

    accepted_changes = filter_accepted(changes).withColumn(
        "crm_id", F.coalesce("crm_id", "remote_id")
    )
    accepted_changes = accepted_changes.drop("stage", "code", "record_key", "remote_id")
    crm = checkpoint(apply_changes(previous_crm, accepted_changes))
    lookup_changes = checkpoint(build_lookup_changes(crm, previous_crm))
    delivery_results.append(
        deliver_once(_to_delivery_records(lookup_changes), stage_sender, outcomes)
    )
    accepted_lookups = checkpoint(filter_accepted(lookup_changes))
    for field in LOOKUP_STAGES.values():
        crm = update_from(
            crm,
            accepted_lookups.dropna(subset=[field]),
            ["object_name", "id"],
            {field: field},
        )
    LakeTable(spark, f"{output_dir}/crm").replace(crm)

    report = LakeTable(spark, f"{output_dir}/report").replace(
        summarize_outcomes(union_by_name(delivery_results), ["stage"])
    )
    for counts in report.take(len(STAGE_FIELDS)):
        log.info("%s: %d sent, %d failed", *counts)
    return union_by_name(delivery_results).select(
        *_ID_COLUMNS, "sync_action", "outcome"
    )


def _add_record_key(changes: DataFrame) -> DataFrame:
    """Add the idempotency key `record_key`. Insert keys omit field values to avoid duplicates."""
    values = F.when(F.col("sync_action") == "update", F.struct("*"))
    return changes.withColumn(
        "record_key", record_key(*_ID_COLUMNS, values.alias("values"))
    )


def _to_delivery_records(changes: DataFrame) -> DataFrame:
    return changes.select(
        *_ID_COLUMNS, "sync_action", "record_key", F.struct("*").alias("payload")
    )


def _make_stage_sender(sender: Sender) -> Sender:
    """Wrap `sender` to project each record from the shared wide schema to its stage's fields."""

    def select_stage_fields(record: Record) -> Record:
        field_names = ("object_name", "id", *STAGE_FIELDS[record.fields["stage"]])
        return Record(record.key, {name: record.fields[name] for name in field_names})

    return lambda action, records: sender(
        action, [select_stage_fields(record) for record in records]
    )
