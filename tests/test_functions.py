"""Example-based and property-based tests for column expression helpers."""

from datetime import date
from decimal import Decimal
from urllib.parse import parse_qsl

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions import codes, text, times, traffic, urls
from airtime.plans.catalogue.encodings import derive_codes
from airtime.plans.web.traffic import (
    URL_FIELD_PARAMS,
    session_url_fields,
    add_tracking_info,
    add_url_fields,
)
from airtime.sources.tables import RawTables
from tests.build import at, make_encoding, make_df
from tests.compare import assert_same_rows, records, values

pytestmark = pytest.mark.usefixtures("spark")


def assert_expression_results(
    expression: Column, cases: dict, data_type: str = "string"
) -> None:
    df = make_df(f"x {data_type}", *((value,) for value in cases)).withColumn(
        "y", expression
    )
    assert {row["x"]: row["y"] for row in records(df)} == cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace():
    padded = "\t\N{NO-BREAK SPACE} a b\n\N{IDEOGRAPHIC SPACE}"
    zero_width = "\N{ZERO WIDTH SPACE}a"
    assert_expression_results(
        text.strip("x"), {padded: "a b", zero_width: zero_width, " ": "", None: None}
    )


def test_extract_resource_id_returns_second_token():
    assert_expression_results(
        text.extract_resource_id("x", "~"),
        {"a~b~c": "b", "a~": "", "a": None, None: None},
    )


def test_split_code_list_preserves_spaces_and_empty_elements():
    assert_expression_results(
        text.split_code_list("x"),
        {'"A", B,,': ["A", " B", "", ""], "": [""], None: None},
    )


def test_sanitize_filename_preserves_unicode_letters():
    assert_expression_results(
        text.sanitize_filename("x"),
        {"Télé/東京 v1.0-a": "Télé_東京_v1.0-a", "": "unknown", None: "unknown"},
    )


def test_normalize_numeric_key_maps_equivalent_numbers_to_same_key():
    long_number = "1" * 45
    equivalent = dict.fromkeys(["70", "070", "70.0", "70.00"], "70.")
    invalid = dict.fromkeys(["70.", " 70", "70\n", "-1", "tbd", "", "٧"])
    assert_expression_results(
        text.normalize_numeric_key("x"),
        {**equivalent, **invalid, "7.50": "7.5", long_number: f"{long_number}."},
    )


def test_parse_duration_seconds():
    valid = {
        "45": 45,
        "1:30": 90,
        "01:02:03": 3723,
        "0:99": 99,
        "999999:0:0": 3_599_996_400,
    }
    invalid = dict.fromkeys(
        [":30", "1.5", "", " 30", "30\n", "1:2:3:4", "1234567", None]
    )
    assert_expression_results(times.parse_duration_seconds("x"), valid | invalid)


def test_parse_utc_timestamp():
    valid = {
        "2024-11-27": at("2024-11-27"),
        "2024-11-27 08:15:59.999999999": at("2024-11-27 08:15:59"),
        "2024-11-27T08:15:00Z": at("2024-11-27 08:15"),
        "2024-11-27T08:15:00.5-05:30": at("2024-11-27 13:45"),
        "2024-11-27T00:15:00+01:00": at("2024-11-26 23:15"),
        "1969-12-31 23:59:59.5": at("1969-12-31 23:59:59"),
    }
    invalid = "2024-02-30 2024-11-27T24:00:00 2024-11-27T08:15 2024-11-27Z 2024-1-1 0000-01-01"
    assert_expression_results(
        times.parse_utc_timestamp("x"), valid | dict.fromkeys(invalid.split())
    )


def test_format_timestamp_uses_utc_during_session_timezone_dst_gap():
    timestamp = at("2024-09-29 03:00:00.0129")
    assert_expression_results(
        times.format_timestamp("x"),
        {timestamp: "2024-09-29 03:00:00", None: None},
        "timestamp",
    )
    assert_expression_results(
        times.format_timestamp("x", "millis"),
        {timestamp: "2024-09-29 03:00:00.012"},
        "timestamp",
    )
    with_offset = {timestamp: "2024-09-29 03:00:00+00:00", None: ""}
    assert_expression_results(
        times.format_timestamp("x", "offset"), with_offset, "timestamp"
    )


def test_drop_subseconds_preserves_utc_offset():
    assert_expression_results(
        times.drop_subseconds("x"),
        {"08:15:00.25-05:00": "08:15:00-05:00", "1.5": "1.5"},
    )


def test_week_within_month():
    weeks = {
        date(2024, 1, day): week
        for day, week in {4: 1, 5: 2, 11: 2, 12: 3, 26: 5}.items()
    }
    assert_expression_results(times.week_within_month("x"), weeks, "date")
    assert_expression_results(
        times.week_within_month("x", 7),
        {date(2024, 1, 7): 1, date(2024, 1, 8): 2},
        "date",
    )


def test_billing_period():
    period = times.billing_period("x")
    end_dates = {"2024-02": date(2024, 2, 29), "2024-13": None, "2024-2": None}
    assert_expression_results(period["billing_end_date"], end_dates)
    assert_expression_results(
        period["month_name"], {"2024-10": "October-2024", None: None}
    )


def test_month_parameters_are_validated():
    assert times.to_month_indexes(["2024-10", Decimal("2024.01")]) == [
        Decimal("2024.10"),
        Decimal("2024.01"),
    ]
    for month in ("2024-13", "2024-00", "2024.1"):
        with pytest.raises(ValueError, match="not a month"):
            times.normalize_months(month)


def test_month_ranges_are_contiguous():
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    ranges = times.month_ranges(date(2024, 12, 20), february)
    assert ranges == [(december, january), (january, february)]
    assert times.month_ranges(date(2024, 12, 20), date(2024, 12, 20)) == []


def test_id_bucket():
    assert_expression_results(
        codes.id_bucket("x"),
        {-1: 1, 1000: 1, 1001: 2, 2**63 - 1: 2**63 // 1000 + 1},
        "bigint",
    )


def test_derive_codes_falls_back_to_description():
    campaign = {"campaign": "a b"}
    encodings_df = make_df(
        "encodings",
        make_encoding(1, attributes={"description": "TVACMEPR01--------SPOT0001"}),
        make_encoding(
            2, attributes={"description": "JOB0001 SPOT0002   HD ACMEPR02", **campaign}
        ),
        make_encoding(3, attributes={"description": "TVACMEPR01-", "product_name": ""}),
        make_encoding(4, attributes={"description": "TVACMEPR01"}),
    )
    columns = ("encoding_id", "advertiser", "product_code", "isci", "ad_prod_campaign")
    assert values(derive_codes(encodings_df), *columns) == [
        (1, "ACME", "PR01", "SPOT0001", "ACME-PR01-"),
        (2, "ACME", "PR02", "SPOT0002", "ACME-PR02-a_b"),
        (3, "ACME", "", "", "ACME--"),
        (4, None, None, None, "--"),
    ]


def test_base_domain():
    cases = {
        "https://shop.example.co.uk/a": "co.uk",
        "a.b.C:80/x//d.e": "d.e",
        "host": "host",
    }
    assert_expression_results(urls.base_domain("x"), {**cases, "": "", None: None})


def test_classify_traffic_source_with_real_domains():
    visits_df = make_df(
        "referrer string, url string, kind string, expected string",
        (" ", "https://shop.example", "gclid", "direct"),
        ("https://www.bing.com", None, None, "bing-organic"),
        ("https://www.bing.com", None, "uid", "bing-paid"),
        ("https://www.bing.com", None, "aff_id", "affiliate-paid"),
        ("task.com", None, None, "ask-organic"),
        ("https://twitch.tv/x", None, None, "twitch"),
        ("https://blog.shop.example", "https://shop.example", None, "direct"),
        ("https://news.example", "https://shop.example", None, "news.example"),
    )
    traffic_source = traffic.classify_traffic_source(
        "referrer", urls.base_domain("referrer"), "url", "kind"
    )
    assert (
        records(visits_df.filter(~traffic_source.eqNullSafe(F.col("expected")))) == []
    )


def test_add_tracking_info_selects_id_by_priority_from_url_or_columns():
    visits_df = make_df(
        "n int, url string, fbc_cookie string",
        (1, "?fbclid=1&gclid=2#x", None),
        (2, "?uid=1", "stored"),
        (3, "?uid=&uid=2", ""),
        (4, "", "stored"),
    )
    assert values(
        add_tracking_info(visits_df, suffix="_cookie"),
        "n",
        "tracking_type",
        "tracking_id",
    ) == [
        (1, "gclid", "2#x"),
        (2, "fbc", "stored"),
        (3, "uid", ""),
        (4, None, None),
    ]


def parse_with_urllib(url: str | None) -> dict:
    if url is None:
        return dict.fromkeys(["base_url", *URL_FIELD_PARAMS])
    base_url, _, query = url.partition("#")[0].partition("?")
    first_values = dict(reversed(parse_qsl(query)))
    fields = {
        c: next(filter(None, map(first_values.get, names)), None)
        for c, names in URL_FIELD_PARAMS.items()
    }
    return {"base_url": base_url, **fields}


# Hypothesis strategies for query strings, most of which are intentionally malformed.
PARAM_NAMES = st.sampled_from(
    "q query ref %72e%66 utm%5fterm Q %51 xq cid+ ".split(" ")
)
HEX_BYTES = st.sampled_from(
    "25 26 2B 41 80 90 9f A0 bf C0 C3 E0 e2 ED F0 F4 FF".split()
)
ESCAPES = HEX_BYTES.map("%{}".format)
PARAM_VALUES = st.lists(ESCAPES | st.sampled_from("a+=%?# é\n-1"), max_size=6).map(
    "".join
)
QUERY_STRINGS = st.lists(
    st.tuples(PARAM_NAMES, PARAM_VALUES).map("=".join) | PARAM_NAMES, max_size=4
).map("&".join)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(QUERY_STRINGS, min_size=60, max_size=60))
def test_add_url_fields_matches_urllib_on_generated_queries(queries):
    input_urls = [f"https://shop.example/a?{query}" for query in queries]
    actual_df = add_url_fields(make_df("url string", *((url,) for url in input_urls)))
    assert_same_rows(
        records(actual_df),
        [{"url": url, **parse_with_urllib(url)} for url in input_urls],
    )


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_session_url_fields_matches_urllib(spark, request, tables):
    source = request.getfixturevalue(tables)
    sessions_df = RawTables(spark, source)["web_sessions"][
        "url", "activity_session_id", "created_time"
    ]
    expected = []
    for row in records(sessions_df):
        fields = parse_with_urllib(row.pop("url"))
        expected.append(row | fields)
    assert_same_rows(records(session_url_fields(spark, source)), expected)
