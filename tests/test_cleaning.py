"""Tests for schema conformance, column transformations, upserts and updates."""

import re
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airtime.operators import changes, columns
from airtime.operators.cleaning import (
    ColumnRoles,
    conform_to_schema,
    normalize_types,
    preprocess,
)
from airtime.plans.catalogue.schemas import schema_catalog
from airtime.plans.search.calls import (
    call_leads_extract,
    call_schema_conform,
    call_times_normalize,
)
from airtime.sources.schema_files import parse_schema, read_schema_file
from airtime.sources.tables import RawTables
from tests.build import at, make_encoding, make_df
from tests.compare import assert_same_rows, records, values

pytestmark = pytest.mark.usefixtures("spark")


def parse_timestamp(text: str) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    try:
        parsed = datetime.fromisoformat(re.fullmatch(pattern, text)[0]).replace(
            microsecond=0
        )
    except (TypeError, ValueError):
        return None
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def conformed_by_hand(call: dict) -> dict:
    def clean_text(name: str) -> str:
        stripped = (call[name] or "").strip()
        return "" if stripped == "None" else stripped

    def clean_number(name: str) -> str:
        return (
            clean_text(name)
            if re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]+)?", clean_text(name))
            else "-1"
        )

    return {
        "call_id": clean_text("call_id"),
        "gclid": clean_text("gclid"),
        "duration": -1 if call["duration"] is None else call["duration"],
        "logged_timestamp": parse_timestamp(clean_text("logged_timestamp")),
        "follow_up_date": parse_timestamp(clean_text("follow_up_date")),
        "total_calls": int(clean_number("total_calls").partition(".")[0]),
        "lead_value": float(clean_number("lead_value")),
        "answered": clean_text("answered") == "1",
        "note": clean_text("note"),
        "tracker_name": "",
        "agent_id": -1,
        "is_spam": False,
    }


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_call_feed_casting_matches_reference_implementation(spark, request, tables):
    source = request.getfixturevalue(tables)
    calls = records(RawTables(spark, source)["phone_calls"])
    expected = list(map(conformed_by_hand, calls))
    assert_same_rows(records(call_schema_conform(spark, source)), expected)

    shared_columns = ("call_id", "total_calls", "lead_value", "answered", "note")
    leads = set(values(call_leads_extract(spark, source), *shared_columns))
    assert leads == {tuple(row[name] for name in shared_columns) for row in expected}

    timestamp_columns = ("logged_timestamp", "follow_up_date")
    normalized = [
        call | {name: parse_timestamp(call[name]) for name in timestamp_columns}
        for call in calls
    ]
    assert_same_rows(records(call_times_normalize(spark, source)), normalized)


def test_schema_file_defines_column_names_order_types_and_fill_values(
    spark, awkward, tmp_path
):
    path = tmp_path / "calls.json"
    path.write_text(
        '[{"name": "region", "type": "string", "null_fill_value": "east"},'
        ' {"name": "duration", "type": "double"}]'
    )
    calls_df = call_schema_conform(spark, awkward, schema_file=str(path))
    assert set(values(calls_df)) == {
        ("east", seconds) for seconds in (-1.0, 59.0, 60.0, 61.0)
    }


def test_parse_schema_rejects_unknown_type():
    with pytest.raises(ValueError, match="unknown type"):
        parse_schema([{"name": "a", "type": "complex"}])


def test_yaml_file_supports_multiple_schemas_and_pandas_dtypes(spark, tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "tables.yaml"
    path.write_text(
        "other: []\n"
        "calls:\n"
        "  - {name: agent, type: Int64, null_fill_value: 0}\n"
        "  - {name: is_new, type: bool, null_fill_value: True}\n"
        "  - {name: seen, type: 'datetime64[us, UTC]', null_fill_value: }\n"
    )
    schema = read_schema_file(spark, f"{path}#calls")
    assert values(conform_to_schema(make_df("n int", (1,)), schema)) == [
        (0, True, None)
    ]


def test_conform_casts_non_string_columns_and_can_keep_extra_columns():
    df = make_df(
        "a double, b int, c string, extra int", (float("nan"), 1, "2024-03-01", 5)
    )
    types = {"a": "bigint", "b": "boolean", "c": "date"}
    schema = parse_schema(
        [{"name": name, "type": data_type} for name, data_type in types.items()]
    )
    assert values(conform_to_schema(df, schema, keep_extra=True)) == [
        (-1, True, date(2024, 3, 1), 5)
    ]


def test_normalize_types_casts_only_temporal_columns():
    row = (date(2024, 3, 1), 2, "2024-03-01")
    df = make_df("Due_Date date, update_count int, name string", row)
    assert values(normalize_types(df)) == [(at("2024-03-01"), 2, "2024-03-01")]


def test_preprocess_is_idempotent():
    roles = ColumnRoles(
        dates=["t"],
        epochs=["t"],
        floats=["x"],
        booleans=["b"],
        strings=["s"],
        lowercase=["l"],
    )
    row = ("soon", "1.5", None, None, "A")
    df = make_df("t string, x string, b boolean, s string, l string", row)
    preprocessed_df = preprocess(df, roles)
    assert values(preprocessed_df) == [
        (at("1971-01-01"), 1.5, False, "", "a", 365 * 86_400)
    ]
    assert values(preprocess(preprocessed_df, roles)) == values(preprocessed_df)


@pytest.mark.parametrize(
    "data_type, attributes",
    [
        ("string", '{"length": "1:30", "Media Type": "TV"}'),
        ("map<string, string>", {"length": "90", "Media Type": "TV"}),
        (
            "struct<length: double, `Media Type`: string>",
            {"length": 90.9, "Media Type": "TV"},
        ),
    ],
)
def test_attributes_flatten_from_json_maps_and_structs(data_type, attributes):
    df = make_df(f"`Ad Id` int, attributes {data_type}", (1, attributes), (2, None))
    flattened_df = columns.flatten_attributes(df, fields=["length", "Media Type"])
    checked_columns = ("ad_id", "attributes_media_type", "length_in_seconds")
    assert values(flattened_df, *checked_columns) == [(1, "TV", 90), (2, None, 0)]


def test_outbound_fields_replace_invalid_values_with_null():
    df = make_df("year string, score double", ("2024", 1.0), ("n/a", float("nan")))
    fields = columns.map_outbound_fields(
        df, {"year": "Year__c", "score": "Score__c"}, ["year"]
    )
    assert values(df.select(fields), "Year__c", "Score__c") == [
        (None, None),
        ("2024", 1.0),
    ]


def test_stringify_converts_nested_map_values():
    df = make_df("id int, flags map<string, array<boolean>>", (1, {"a": [True, None]}))
    assert values(columns.stringify_columns(df, exclude=["id"])) == [
        (1, [("a", ["True", ""])])
    ]


def test_upsert_overwrites_with_nulls_and_preserves_other_columns():
    existing_df = make_df(
        "k int, a string, b string", (1, "old", "kept"), (2, "old", "kept")
    )
    merged_df = changes.upsert(
        existing_df, make_df("k int, a string", (1, None), (3, "new")), ["k"]
    )
    assert values(merged_df) == [
        (1, None, "kept"),
        (2, "old", "kept"),
        (3, "new", None),
    ]
    with pytest.raises(ValueError, match="no columns named"):
        changes.upsert(existing_df, make_df("k int, c string"), ["k"])


def test_update_from_respects_condition():
    existing_df = make_df("k int, link string", (1, None), (2, "existing"), (3, None))
    updates_df = make_df("k int, url string", (1, "a"), (2, "b"), (4, "c"))
    result_df = changes.update_from(
        existing_df, updates_df, ["k"], {"link": "url"}, F.col("link").isNull()
    )
    assert values(result_df) == [(1, "a"), (2, "existing"), (3, None)]


def test_schema_catalog_writes_loadable_schema_files(spark, sample, target):
    catalog_df = schema_catalog(spark, sample, target=target)
    column_metadata = {row[:2]: row[2:] for row in values(catalog_df)}
    assert len(column_metadata) == 37
    assert column_metadata["detections", "occurrence_id"] == (
        1,
        "INT64",
        "NULLABLE",
        "0",
    )
    assert column_metadata["detections", "cost"] == (5, "FLOAT64", "NULLABLE", "0.0")
    assert column_metadata["web_sessions", "is_bot"] == (
        15,
        "BOOL",
        "NULLABLE",
        "False",
    )
    assert column_metadata["encodings", "attributes"] == (9, "STRING", "NULLABLE", "")

    encodings_df = RawTables(spark, sample, verify=True, schema_folder=target)[
        "encodings"
    ]
    assert encodings_df.dtypes == RawTables(spark, sample)["encodings"].dtypes
    schema = read_schema_file(spark, str(Path(target) / "encodings.json"))
    filled_df = conform_to_schema(
        make_df("encodings", make_encoding(1, last_updated=None)), schema
    )
    checked_columns = ("clone_of", "last_updated", "detection_end_date")
    assert values(filled_df, *checked_columns) == [
        (0, at("1970-01-01"), at("2079-01-01 05:00"))
    ]
