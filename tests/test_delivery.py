"""Tests for record delivery and persisted CRM change sets."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from airtime.plans.crm.full_sync import crm_full_sync
from airtime.plans.crm.sync import (
    crm_batch_delivery,
    crm_dimension_sync,
    crm_encoder_sync,
)
from airtime.plans.crm.upkeep import crm_lookup_repair, crm_orphan_purge
from airtime.plans.search.conversions import (
    UploadOptions,
    call_conversion_upload,
    build_upload_records,
)
from airtime.sources.delivery import summarize_outcomes, send_records, record_key
from airtime.sources.keyed import UpsertTable
from airtime.sources.lake import LakeTable
from tests.build import at, make_encoding, make_df, record
from tests.compare import records, values
from tests.senders import read_received_records, make_recording_sender


def test_limits_batch_size_and_isolates_failed_records(spark, tmp_path):
    outgoing_df = spark.range(1500, numPartitions=1).select(
        "id",
        record_key("id").alias("record_key"),
        F.when(F.col("id") % 2 == 0, "insert").otherwise("update").alias("sync_action"),
        F.struct("id").alias("payload"),
    )
    sender = make_recording_sender(
        tmp_path / "sent", lambda fields: fields["id"] in (10, 11, 12)
    )
    outcomes_df = send_records(outgoing_df, sender)

    assert values(outcomes_df.filter("outcome = 'failed'"), "id", "error_text") == [
        (record_id, "refused") for record_id in (10, 11, 12)
    ]
    batch_sizes_df = summarize_outcomes(outcomes_df).selectExpr(
        "sync_action", "successes + failures"
    )
    assert Counter(values(batch_sizes_df)) == {
        ("insert", 500): 1,
        ("insert", 250): 1,
        ("update", 200): 3,
        ("update", 150): 1,
    }
    assert len(read_received_records(tmp_path / "sent")) == 1497


@pytest.mark.parametrize("outage, calls, outcome", [(2, 5, "sent"), (99, 3, "failed")])
def test_limits_retries_during_receiver_outage(spark, tmp_path, outage, calls, outcome):
    def sender(action, batch):
        call_count = len(list(tmp_path.iterdir()))
        (tmp_path / str(call_count)).touch()
        if call_count < outage:
            raise TimeoutError("no answer")
        return ["id"] * len(batch)

    outgoing_df = spark.range(1500, numPartitions=1).selectExpr(
        "string(id) AS record_key", "'insert' AS sync_action", "struct(id) AS payload"
    )
    assert (
        values(send_records(outgoing_df, sender, pauses=(0, 0)), "outcome")
        == [outcome] * 1500
    )
    assert len(list(tmp_path.iterdir())) == calls


def test_resends_only_changed_and_failed_formats(spark, source, target, tmp_path):
    formats = [
        {"format_id": format_id, "format_name": "old"} for format_id in (1, 2, 3)
    ]
    rejecting_sender = make_recording_sender(
        tmp_path / "first", lambda fields: fields["format_id__c"] == 2
    )
    crm_batch_delivery(
        spark, source(formats=formats), target=target, sender=rejecting_sender
    )

    formats[2]["format_name"] = "new"
    sender = make_recording_sender(tmp_path / "second")
    outcomes_df = crm_batch_delivery(
        spark, source(formats=formats), target=target, sender=sender
    )
    assert sorted(
        fields["format_id__c"] for fields in read_received_records(tmp_path / "second")
    ) == [2, 3]
    assert values(outcomes_df, "outcome") == ["sent"] * 3


def test_conversion_is_uploaded_once_even_after_dry_run(
    spark, source, target, tmp_path
):
    click = {
        "report_type": "click",
        "customer_id": 1,
        "campaign_id": 1,
        "click_view_gclid": "g",
    }
    call = {
        "call_id": "c",
        "gclid": "g",
        "start_time_utc": at("2025-01-02"),
        "duration": 60,
    }
    source_dir = source(
        ad_reports=[click | {"segments_date": date(2025, 1, 1)}],
        phone_calls=[call],
        crm_records=[record("AD", "ad_account", ad_customer_id__c=1)],
    )
    options = UploadOptions(
        "calls", custom_variable_id="7", ad_user_data_consent="GRANTED"
    )
    sender = make_recording_sender(tmp_path / "sent")
    for current_sender in (None, sender, sender):
        call_conversion_upload(
            spark, source_dir, target=target, options=options, sender=current_sender
        )

    (fields,) = read_received_records(tmp_path / "sent")
    assert {name: value for name, value in fields.items() if value is not None} == {
        "customer_id": 1,
        "gclid": "g",
        "conversion_date_time": "2025-01-02 00:00:00+00:00",
        "conversion_value": "1.0000",
        "currency_code": "USD",
        "conversion_action": "calls",
        "ad_user_data_consent": "GRANTED",
    }


def test_upload_record_has_exactly_one_click_id(spark):
    schema = (
        "gclid string, gbraid string, wbraid string, customer_id int, call_id string, "
        "conversion_date_time string, conversion_value int, currency_code string"
    )
    conversions_df = make_df(
        schema, ("g", "b", "w"), ("", "b", "w"), (None, "None", "w")
    )
    click_ids = values(
        build_upload_records(conversions_df),
        "payload.gclid",
        "payload.gbraid",
        "payload.wbraid",
    )
    assert click_ids == [(None, None, "w"), (None, "b", None), ("g", None, None)]


def test_dimension_sync_finds_no_changes_against_updated_snapshot(
    spark, awkward, source, target
):
    changes_df = crm_dimension_sync(spark, awkward, target=target)
    stored_df = LakeTable(spark, f"{target}/profile_changes").read()
    assert stored_df.count() == changes_df.filter("object_name = 'profile'").count() > 0
    assert {"profile_id__c", "attributes__c"} < set(stored_df.columns)

    crm_columns = make_df("crm_records").columns
    snapshot = records(
        LakeTable(spark, f"{target}/snapshot").read().select(crm_columns)
    )
    formats = records(spark.read.parquet(f"{awkward}/formats.parquet"))
    assert crm_dimension_sync(
        spark, source(formats=formats, crm_records=snapshot)
    ).isEmpty()


def test_encoder_sync_upserts_and_is_idempotent(spark, source, target):
    def make_encoder(encoder_id: int, name: str) -> dict:
        return {
            "encoder_id": encoder_id,
            "encoder_name": name,
            "last_updated": at("2024-07-01"),
        }

    def make_crm_encoder(crm_id: int, encoder_id: int, offset_seconds: float) -> dict:
        last_updated = at("2024-07-01", offset_seconds)
        return record(
            crm_id, "encoder", encoder_id__c=encoder_id, last_updated__c=last_updated
        )

    input_tables = {
        "encoder_groups": [(5, "Studio")],
        "encoders": [
            make_encoder(5, "Stale"),
            make_encoder(6, "Current"),
            make_encoder(7, "New"),
        ],
    }
    source_dir = source(
        **input_tables,
        crm_extra_records=[
            make_crm_encoder(1, 5, -0.001),
            make_crm_encoder(2, 6, 0),
            make_crm_encoder(3, 99, 0),
        ],
    )
    changes_df = crm_encoder_sync(spark, source_dir, target=target)
    assert values(changes_df, "record_name", "crm_id", "sync_action") == [
        ("New", None, "insert"),
        ("Stale", 1, "update"),
        ("Studio", None, "insert"),
    ]
    snapshot = records(LakeTable(spark, f"{target}/snapshot").read())
    snapshot_with_ids = [row | {"id": crm_id} for crm_id, row in enumerate(snapshot)]
    assert crm_encoder_sync(
        spark, source(**input_tables, crm_extra_records=snapshot_with_ids)
    ).isEmpty()


def test_full_sync_links_new_records_and_resends_only_rejected_records(
    spark, source, target, tmp_path
):
    names = {"format_name": "F", "customer_name": "C", "profile_name": "P"}
    source_dir = source(
        formats=[{"format_id": 1, "customer_id": 2, "profile_id": 3, **names}],
        encodings=[make_encoding(1, attributes={"product_code": "SOAP"})],
    )

    def run_sync(run_name: str, **sender_options) -> list[tuple]:
        sender = make_recording_sender(tmp_path / run_name, **sender_options)
        outcomes_df = crm_full_sync(spark, source_dir, target=target, sender=sender)
        return values(outcomes_df, "stage", "outcome")

    assert run_sync(
        "first", refuses=lambda fields: fields["object_name"] == "profile"
    ) == [
        ("customer", "sent"),
        ("customer_lookup", "sent"),
        ("format", "sent"),
        ("product_code", "sent"),
        ("profile", "failed"),
    ]
    assert run_sync("second") == [("profile", "sent"), ("profile_lookup", "sent")]

    crm_by_object = {
        row["object_name"]: row
        for row in records(LakeTable(spark, f"{target}/crm").read())
    }
    lookup_fields = {
        f"{parent}__c": crm_by_object[parent]["id"]
        for parent in ("customer", "profile")
    }
    assert lookup_fields.items() <= crm_by_object["format"].items()
    expected_update = {
        "object_name": "format",
        "id": crm_by_object["format"]["id"],
        "profile__c": lookup_fields["profile__c"],
    }
    assert expected_update in read_received_records(tmp_path / "second")


def test_lookup_repair_and_orphan_purge_write_side_outputs(spark, source, target):
    crm_records = [
        record("C1", "customer", customer_id__c=1),
        record("C2", "customer"),
        record("F1", "format", format_id__c=1, customer_id__c=1, profile_id__c=9),
    ]
    source_dir = source(crm_records=crm_records)
    crm_lookup_repair(spark, source_dir, target=f"{target}/repairs")
    updates_df = LakeTable(spark, f"{target}/repairs").read()
    assert values(updates_df) == [("update", "F1", "customer__c", "C1")]

    crm_orphan_purge(spark, source_dir, target=target)
    assert values(LakeTable(spark, f"{target}/deleted").read(), "id") == ["C2"]
    assert values(UpsertTable(spark, f"{target}/snapshot", ["id"]).read(), "id") == [
        "C1",
        "F1",
    ]
