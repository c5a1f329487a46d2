"""Tests for data lake loads: reruns, date-range reloads and recovery from interrupted runs."""

import logging
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airtime.operators.columns import RunMetadata
from airtime.plans.airings.backfill import backfill_detections
from airtime.plans.airings.incremental import load_new_days
from airtime.plans.airings.lake import detections_lake_load
from airtime.plans.billing.master import billing_master_build
from airtime.plans.catalogue.lake import (
    catalogue_table,
    encodings_lake_load,
    encodings_lake_update,
    merge_new_encodings,
    reconcile_matches,
)
from airtime.plans.search.lake import ad_click_lake_load
from airtime.plans.web.lake import sessions_lake_load
from airtime.sources.journal import Journal
from airtime.sources.lake import LakeTable
from airtime.sources.schema_files import (
    load_bundled_schema,
    describe_schema,
    write_schema_file,
)
from tests.build import (
    at,
    make_calendar,
    make_detection,
    make_encoding,
    make_df,
    make_single_advertiser_tables,
    record,
    report,
)
from tests.compare import values

OCTOBER = at("2024-10-10")
NOVEMBER = at("2024-11-10")
DECEMBER = at("2024-12-10")


@pytest.mark.parametrize(
    "job, folders, order",
    [
        (
            encodings_lake_load,
            "format_id_group=*",
            "segments_year format_id encoding_id",
        ),
        (
            detections_lake_load,
            "year=*/month=*/week_within_month=*",
            "segments_date occurrence_id",
        ),
        (
            billing_master_build,
            "master/bcm_index=*",
            "sfdc_account_id sfdc_advertiser_id occurrence_id",
        ),
    ],
)
def test_rows_are_sorted_within_parquet_files(
    spark, sample, target, job, folders, order
):
    job(spark, sample, target=target)
    files = list(Path(target).glob(f"{folders}/*.parquet"))
    assert files
    for path in files:
        table = pq.ParquetFile(path).read(order.split())
        sort_keys = [(name, "ascending") for name in order.split()]
        assert table.equals(table.sort_by(sort_keys, null_placement="at_start"))


def test_catalogue_load_overwrites_and_update_upserts(spark, source, target):
    base_tables = make_single_advertiser_tables()
    first_source = source(
        **base_tables
        | {"encodings": [make_encoding(1), make_encoding(9, format_id=5000)]}
    )
    second_source = source(
        **base_tables
        | {"encodings": [make_encoding(1), make_encoding(2, format_id=2500)]}
    )
    encodings_lake_load(spark, first_source, target=target)
    stored_df = encodings_lake_load(spark, second_source, target=target)
    assert values(stored_df, "encoding_id", "format_id_group") == [(1, 1), (2, 3)]
    assert len(set(values(stored_df, "billing_last_audit_id"))) == 1

    updated_encoding = make_encoding(2, "b", last_updated=NOVEMBER)
    third_source = source(
        **base_tables
        | {"encodings": [make_encoding(1), updated_encoding, make_encoding(3)]}
    )
    actions_df = encodings_lake_update(spark, third_source, target=target)
    assert values(actions_df, "encoding_id", "load_action") == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]
    assert (
        values(catalogue_table(spark, target).read(), "sfdc_advertiser_id")
        == ["ADV"] * 3
    )


def test_catalogue_update_applies_late_and_undated_versions_but_not_stale_ones(
    spark, source, target
):
    existing = [make_encoding(n, "m", last_updated=OCTOBER) for n in (1, 2, 3, 4)]
    encodings_lake_update(spark, source(encodings=existing), target=target)
    incoming = [
        make_encoding(1, "a", last_updated=NOVEMBER),
        make_encoding(2, "a", last_updated=None),
        make_encoding(3, "z", last_updated=OCTOBER),
        make_encoding(4, "z"),
    ]
    actions_df = encodings_lake_update(spark, source(encodings=incoming), target=target)
    assert values(actions_df, "encoding_id", "last_audit_id", "load_action") == [
        (1, "a", "updated"),
        (2, "a", "updated"),
        (3, "z", "updated"),
        (4, "m", "kept"),
    ]


def test_catalogue_merge_can_be_retried_after_writing_only_some_partitions(
    spark, target
):
    table = catalogue_table(spark, target)
    originals = [make_encoding(1), make_encoding(2, format_id=2000)]
    updates = [
        row | {"last_audit_id": "b", "last_updated": NOVEMBER} for row in originals
    ]
    merge_new_encodings(
        table, make_df("encodings", *originals), RunMetadata(run_time=OCTOBER)
    )
    merge_new_encodings(
        table, make_df("encodings", updates[0]), RunMetadata(run_time=DECEMBER)
    )
    merge_new_encodings(
        table,
        make_df("encodings", *originals, *updates),
        RunMetadata(run_time=DECEMBER),
    )
    assert values(table.read(), "encoding_id", "last_audit_id") == [(1, "b"), (2, "b")]


def test_reconcile_matches_raises_on_row_count_mismatch(spark):
    catalogue_df = make_df("sfdc_advertiser_id string", ("ADV",))
    with pytest.raises(RuntimeError, match="but 2 encodings"):
        reconcile_matches(
            catalogue_df, make_df("encodings", make_encoding(1), make_encoding(2))
        )


def test_airings_reload_overwrites_full_months_in_all_targets(spark, source, tmp_path):
    base_tables = make_single_advertiser_tables()
    primary_path = str(tmp_path / "main")
    replica_path = str(tmp_path / "spare")
    detections = [
        make_detection(1, OCTOBER),
        make_detection(2, at("2024-11-02")),
        make_detection(3, at("2024-11-28")),
    ]
    detections.append(make_detection(4, at("2024-10-30")))
    targets = {"target": primary_path, "optional_targets": [replica_path]}
    detections_lake_load(spark, source(**base_tables, detections=detections), **targets)

    corrected = [
        *detections[1:],
        make_detection(3, DECEMBER, "b"),
        make_detection(4, NOVEMBER, "b"),
    ]
    date_range = {"start": date(2024, 11, 15), "end": date(2024, 11, 16)}
    detections_lake_load(
        spark, source(**base_tables, detections=corrected), **targets, **date_range
    )

    all_columns = load_bundled_schema("airings").names
    non_geo_columns = [name for name in all_columns if not name.startswith("geo_")]
    for path, columns in {
        primary_path: all_columns,
        replica_path: all_columns,
        f"{primary_path}_without_geo": non_geo_columns,
    }.items():
        stored_df = LakeTable(spark, path).read()
        assert stored_df.columns == columns
        assert values(stored_df, "occurrence_id", "month") == [
            (1, 10),
            (2, 11),
            (4, 11),
        ]
        assert set(values(stored_df, "segments_media")) == {"TV"}


def test_custom_schema_file_adds_columns_from_shows_table(spark, source, tmp_path):
    schema_file = str(tmp_path / "airings.json")
    show_fields = describe_schema(
        make_df("show_name string, show_length bigint").schema
    )
    write_schema_file(
        spark,
        schema_file,
        describe_schema(load_bundled_schema("airings")) + show_fields,
    )

    detections = [make_detection(1, OCTOBER, tv_show_id=5), make_detection(2, OCTOBER)]
    source_dir = source(
        detections=detections,
        shows=[(1, 5, "News"), (2, 5, "Other"), (5, None, "None")],
    )
    fact_df = detections_lake_load(
        spark, source_dir, with_shows=True, schema_file=schema_file
    )
    columns = ("tv_show_id", "show_name", "show_length")
    assert values(fact_df, *columns) == [(-10, None, None), (5, "News", 0)]


def test_sessions_load_logs_counts_and_reload_clears_stale_days(
    spark, source, target, caplog
):
    sessions = [
        report("a", OCTOBER),
        report("b", NOVEMBER),
        report("c", at("2005-01-01")),
    ]
    with caplog.at_level(logging.INFO, "airtime"):
        sessions_lake_load(spark, source(web_sessions=sessions), target=target)
    assert "3 before the calendar match, 2 after" in caplog.text

    november_range = {"start": date(2024, 11, 1), "end": date(2024, 12, 1)}
    updated_source = source(
        web_sessions=[report("b", at("2024-11-11")), report("d", DECEMBER)]
    )
    stored_df = sessions_lake_load(
        spark, updated_source, target=target, **november_range
    )
    assert values(stored_df, "activity_session_id", "segments_date") == [
        ("a", date(2024, 10, 10)),
        ("b", date(2024, 11, 11)),
    ]


def test_ad_click_load_deduplicates_clicks_across_days(spark, source, target):
    click = {
        "report_type": "click",
        "customer_id": 1,
        "campaign_id": 1,
        "click_view_gclid": "g",
    }
    daily_reports = [click | {"segments_date": date(2024, 11, day)} for day in (1, 2)]
    ad_accounts = [record("AD", "ad_account", ad_customer_id__c=1)]
    ad_click_lake_load(
        spark,
        source(ad_reports=daily_reports[:1], crm_records=ad_accounts),
        target=target,
    )
    stored_df = ad_click_lake_load(
        spark, source(ad_reports=daily_reports, crm_records=ad_accounts), target=target
    )
    assert values(stored_df, "segments_date") == [date(2024, 11, 2)]


def test_incremental_load_resumes_with_date_range_of_interrupted_run(spark, target):
    detections_df = make_df(
        "detections",
        make_detection(1, OCTOBER),
        make_detection(2, NOVEMBER),
        make_detection(3, DECEMBER),
    )
    table = load_new_days(detections_df, target, date(2024, 11, 1))

    # Simulate a second run that was interrupted after writing only its last month.
    journal = Journal(spark, f"{target}/journal")
    journal.add(
        {"run_no": 2, "start": "2024-10-11", "end": "2025-01-01", "state": "started"}
    )
    december_overrides = {"occurrence_id": F.lit(3).cast("bigint"), "month": F.lit(12)}
    table.append(
        table.read().withColumns(
            december_overrides | {"segments_date": F.lit(DECEMBER.date())}
        )
    )

    load_new_days(detections_df, target, date(2025, 1, 1))
    assert values(table.read(), "occurrence_id", "run_no") == [(1, 1), (2, 2), (3, 2)]
    assert journal.last()["months"] == ["2024-11", "2024-12"]


def test_late_arriving_rows_require_lookback_or_full_reload(spark, target):
    on_time_row = make_detection(1, DECEMBER)
    today = date(2025, 1, 1)
    load_new_days(make_df("detections", on_time_row), target, today)
    with_late_df = make_df(
        "detections",
        on_time_row,
        make_detection(2, NOVEMBER),
        make_detection(3, OCTOBER),
    )
    assert load_new_days(with_late_df, target, today).read().count() == 1
    assert load_new_days(with_late_df, target, today, look_back=31).read().count() == 2
    assert load_new_days(with_late_df, target, today, reload=True).read().count() == 3


def test_backfill_preserves_archived_channel_and_overwrites_selected_months(
    spark, target
):
    def make_archive_df(*rows: dict, callsign: str):
        channel_columns = dict.fromkeys(
            ("affiliate", "callsign", "dma_id"), F.lit(callsign)
        )
        parent_id = F.when(F.col("encoding_id") == 2, 1)
        return make_df("detections", *rows).withColumns(
            channel_columns | {"clone_of": parent_id}
        )

    detections = [
        make_detection(1, OCTOBER),
        make_detection(2, NOVEMBER),
        make_detection(3, NOVEMBER, encoding_id=2),
    ]
    backfill_detections(make_archive_df(*detections, callsign="OLD"), target)
    stored_df = backfill_detections(
        make_archive_df(*detections, callsign="NEW"),
        target,
        days=(date(2024, 11, 20), date(2024, 11, 21)),
        catalogue=make_df("encoding_id bigint, isci string", (1, "SPOT1")),
        weeks=make_df("broadcast_weeks", *make_calendar()),
    )
    assert stored_df.columns == load_bundled_schema("airings").names
    assert (Path(target) / "year=2024" / "month=11").is_dir()
    assert values(
        stored_df, "occurrence_id", "callsign", "tv_show_id", "isci", "bcm_index"
    ) == [
        (1, "OLD", -10, None, None),
        (2, "NEW", -10, "SPOT1", Decimal("2024.11")),
    ]
