"""Edge-case tests for reports, using small inputs and hand-calculated expected results."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from airtime.plans.airings.reports import (
    detection_load_reconciliation,
    show_airing_report,
)
from airtime.plans.attribution.credit import (
    advertiser_weekly_performance,
    credit_by_source,
)
from airtime.plans.attribution.overlaps import airing_overlap_details
from airtime.plans.attribution.peaks import peak_lag_by_ad_length
from airtime.plans.attribution.response import (
    airing_response_lift,
    market_response_curve,
    response_histograms,
    response_stats,
)
from airtime.plans.billing.archive import gross_detection_summary
from airtime.plans.billing.master import active_purchase_orders
from airtime.plans.invoicing.details import monthly_detail_counts
from airtime.plans.invoicing.lines import weekly_invoice_run
from airtime.plans.invoicing.review import review_task_sync
from airtime.plans.locations.stability import (
    city_ip_volatility,
    ip_cache_age,
    state_ip_volatility,
)
from airtime.plans.search.clicks import click_session_call_match
from airtime.plans.search.lake import keyword_call_performance
from airtime.plans.web.sessions import session_latest
from tests.build import (
    at,
    make_detection,
    make_encoding,
    make_single_advertiser_tables,
    make_priced_line,
    record,
    report,
)
from tests.compare import values

SUNDAY = "2024-11-10 12:00"
HOUR, DAY = 3_600, 86_400


@pytest.fixture
def one_airing(source) -> str:
    """Create one national airing with sessions just inside and outside each window boundary."""
    offsets = (-601, -600, -1, 0, 330, 331, 599, 600, 601)
    sessions = [report(str(offset), at(SUNDAY, offset)) for offset in offsets]
    sessions.append(report("unlabelled", at(SUNDAY, 100), calculated_source=None))
    return source(
        **make_single_advertiser_tables(),
        web_sessions=sessions,
        detections=[make_detection(1, at(SUNDAY))],
    )


def test_credit_by_source_window_bounds_are_inclusive(spark, one_airing):
    assert values(credit_by_source(spark, one_airing)) == [
        ("ADV", "direct", 2, 2, 1, approx(1 + math.exp(-3.3))),
        ("ADV", "unknown", 1, 1, 1, approx(math.exp(-1))),
    ]


def test_response_stats_cover_ten_minutes_before_and_after_airing(spark, one_airing):
    # The lags are -600, -1, 0, 330, 331, 599 and 600: sum = 1259, sum of squares = 1297263.
    expected_stats = (
        7,
        approx(1259 / 7),
        approx(math.sqrt((1_297_263 - 1259**2 / 7) / 6)),
    )
    assert values(response_stats(spark, one_airing)) == [
        ("ADV", "direct", "all", *expected_stats),
        ("ADV", "direct", "isolated", *expected_stats),
    ]


def test_last_histogram_bin_includes_upper_bound(spark, one_airing):
    histogram_df = response_histograms(spark, one_airing).filter("breakdown = 'source'")
    bins = values(histogram_df, "bin_start", "pairs", "density")
    non_empty_bins = [(-600, 1), (-10, 1), (0, 1), (330, 2), (590, 2)]
    assert len(bins) == 120
    assert [row for row in bins if row[1]] == [
        (start, n, approx(n / 70)) for start, n in non_empty_bins
    ]


def test_lift_compares_equal_length_windows(spark, one_airing):
    assert values(airing_response_lift(spark, one_airing)) == [
        ("ADV", 1, 1, 2, 5, 3.0, 2.5)
    ]


def test_local_airings_match_only_same_market_sessions_across_weeks(spark, source):
    last_minute = "2024-11-10 23:59"
    detections = [
        make_detection(n, at(last_minute), broadcaster_id=2, cost=Decimal(n))
        for n in (4, 6)
    ]
    sessions = [
        report("home", at(last_minute, 59.9), neustar_dma_id=501),
        report("away", at(last_minute, 59), neustar_dma_id=502),
        report("monday", at(last_minute, 60), neustar_dma_id=501),
        report("nowhere", at(last_minute, 60)),
    ]
    source_dir = source(
        **make_single_advertiser_tables(), detections=detections, web_sessions=sessions
    )
    assert values(market_response_curve(spark, source_dir)) == [
        ("ADV", 59, 2),
        ("ADV", 60, 2),
    ]
    assert values(advertiser_weekly_performance(spark, source_dir)) == [
        ("ADV", date(2024, 11, 4), 2, 10, 2, 1, 10.0),
        ("ADV", date(2024, 11, 11), 0, 0, 2, 1, 0.0),
    ]


def test_overlaps_include_simultaneous_airings_and_exclude_window_end(spark, source):
    detections = [
        make_detection(n, at(SUNDAY, offset))
        for n, offset in enumerate([0, 0, 90, 330])
    ]
    details_df = airing_overlap_details(
        spark, source(**make_single_advertiser_tables(), detections=detections)
    )
    array_columns = ("overlap_details.overlap_id", "overlap_details.overlap_gap")
    assert values(details_df, "occurrence_id", *array_columns) == [
        (0, [1, 2], [0, 1.5]),
        (1, [0, 2], [0, 1.5]),
        (2, [3], [4]),
        (3, [], []),
    ]


def test_max_peak_lag_falls_in_last_bin(spark, source):
    detections = [make_detection(n, at(SUNDAY, n * HOUR)) for n in range(3)]
    sessions = [report(str(n), at(SUNDAY, n * HOUR + n * 30)) for n in range(3)]
    source_dir = source(
        **make_single_advertiser_tables(), detections=detections, web_sessions=sessions
    )
    rows = values(peak_lag_by_ad_length(spark, source_dir))
    assert len(rows) == 30
    assert [row for row in rows if row[2]] == [
        (30, bin_index, 1, approx(1 / 6), 3, 30, 30) for bin_index in (0, 15, 29)
    ]


def test_gross_summary_separates_satellite_airings_and_groups_null_keys(spark, source):
    tables = make_single_advertiser_tables()
    tables["channels"].append(
        {"channel_id": 3, "broadcaster_id": 2, "dma_name": "DISH"}
    )
    base_format = tables["formats"][0]
    tables["formats"] += [
        base_format | {"format_id": 2},
        base_format | {"format_id": 3, "format_deleted": None},
    ]
    tables["encodings"] += [
        make_encoding(2, format_id=2),
        make_encoding(3, format_id=3),
    ]
    id_pairs = enumerate([(1, 1), (1, 1), (1, 2), (2, 2), (3, 1)])
    detections = [
        make_detection(n, at(SUNDAY), encoding_id=e, broadcaster_id=b)
        for n, (e, b) in id_pairs
    ]
    summary_df = gross_detection_summary(spark, source(**tables, detections=detections))
    assert values(summary_df.drop("bcm_index", "sfdc_account_id")) == [
        (None, 2, True, 1, 1, 1, 4, 0, 0, 2),
        ("ADV", 1, False, 2, 3, 3, 4, 2, 2, 2),
        ("ADV", 1, True, 1, 3, 3, 4, 2, 2, 2),
    ]


def test_show_report_counts_clones_and_keeps_airings_without_show(spark, source):
    tables = make_single_advertiser_tables()
    tables["encodings"].append(
        make_encoding(2, clone_of=1, attributes={"length": "15"})
    )
    tables["channels"][0]["callsign"] = "KAAA"
    detections = [
        make_detection(n, at(SUNDAY), tv_show_id=7, broadcaster_id=n) for n in (1, 2)
    ]
    shows = [(2, 7, "Late", 60), (1, 7, "News")]
    source_dir = source(
        **tables, detections=[*detections, make_detection(3, at(SUNDAY))], shows=shows
    )
    assert values(show_airing_report(spark, source_dir).drop("bcm_index")) == [
        ("ADV", -10, None, None, None, 2, 2, 1, 45),
        ("ADV", 7, 1, "News", 0, 4, 2, 1, 90),
    ]


def test_purchase_order_date_range_is_inclusive(spark, source):
    def make_order(order_id: str, **overrides: object) -> dict:
        defaults = {"active_po__c": True, "advertiser__c": "ADV"}
        return record(order_id, "purchase_order", **defaults | overrides)

    tables = make_single_advertiser_tables()
    day = date(2024, 11, 10)
    tables["crm_records"] += [
        make_order("any"),
        make_order("closed", active_po__c=False),
        make_order("day", start_date__c=day, end_date__c=day),
        make_order("nobody", advertiser__c=None),
        make_order("other format", format_id__c=2),
    ]
    detections = [
        make_detection(n, at("2024-11-10", s))
        for n, s in enumerate([-1, 0, DAY - 1, DAY])
    ]
    orders_df = active_purchase_orders(spark, source(**tables, detections=detections))
    counts = values(orders_df, "purchase_order_id", "airings")
    assert counts == [("any", 4), ("day", 2), ("nobody", 0), ("other format", 0)]


def test_reconciliation_assigns_each_detection_to_first_matching_category(
    spark, source
):
    aired_at = at(SUNDAY)
    detections = [
        make_detection(1, aired_at),
        make_detection(1, aired_at),
        make_detection(1, at("2005-01-31"), "b"),
    ]
    detections += [make_detection(2, at("2005-01-01"), encoding_id=None)]
    detections += [make_detection(3, aired_at, encoding_id=9, broadcaster_id=9)]
    detections += [make_detection(4, aired_at, broadcaster_id=None)]
    result_df = detection_load_reconciliation(
        spark, source(**make_single_advertiser_tables(), detections=detections)
    )
    assert values(result_df) == [
        (date(2005, 1, 1), 2, 1, 1, 0, 0, 0),
        (date(2024, 11, 1), 4, 1, 0, 1, 1, 1),
    ]


def test_weekly_invoice_line_uses_first_row_instead_of_sum(spark, source):
    spot_fields = {
        "invoice_kind": "weekly",
        "bcw_index": Decimal("2024.40"),
        "li_label": "Spot",
    }
    lines = [
        make_priced_line(1, "7", 1, **spot_fields),
        make_priced_line(2, "7", 2, affiliate="B", currency="cad", **spot_fields),
        make_priced_line(3, "7", 3, affiliate="A", excluded=True, **spot_fields),
        make_priced_line(4, "7", 4, invoice_kind="weekly", li_label=None),
    ]
    assert values(weekly_invoice_run(spark, source(priced_lines=lines))) == [
        ("7", 1, 2, "2024.40 : 2024-09-30 - 2024-10-06 : Spot", 1, 2, 2, "CAD"),
        ("7", 2, 4, " :  -  : ", 1, 4, 4, "CAD"),
    ]


def test_detail_counts_appear_once_per_advertiser_and_invoice(spark, source):
    rows = [
        ("A", "x", 1),
        ("A", "x", 50),
        ("A", "y", None),
        (None, "x", 4),
        (None, None, 8),
    ]
    columns = ("sfdc_advertiser_id", "sfdc_advertiser_name", "isci", "count_detections")
    lines = [
        make_priced_line(n, "7", **dict(zip(columns, (row[0], *row))))
        for n, row in enumerate(rows)
    ]
    assert values(monthly_detail_counts(spark, source(priced_lines=lines))) == [
        ("7", 1, 0, "A", "x", 1, 2, 2, 13),
        ("7", 2, 2, "A", "y", 0, None, None, None),
        ("7", 3, 3, None, "x", 4, 1, None, None),
        ("7", 4, 4, None, None, 8, None, None, None),
    ]


def test_tasks_match_invoices_on_exact_numeric_id(spark, source):
    raw_invoice_ids = {"T1": "7.0", "T2": "007", "T3": "7.5", "T4": "tbd"}
    tasks = [
        record(task_id, "task", invoice_id__c=raw_id)
        for task_id, raw_id in raw_invoice_ids.items()
    ]
    source_dir = source(
        priced_lines=[make_priced_line(1, "7", 5), make_priced_line(2, "tbd", 6)],
        crm_records=tasks,
    )
    columns = ("invoice_id", "task_id", "sync_action", "invoice_total")
    assert values(review_task_sync(spark, source_dir), *columns) == [
        ("7", "T1", "update", 5),
        ("7", "T2", "update", 5),
        ("tbd", None, "insert", 6),
    ]


def test_click_matches_session_through_next_day_and_latest_call(spark, source):
    common_fields = {
        "customer_id": 1,
        "campaign_id": 2,
        "ad_group_id": 3,
        "segments_date": date(2024, 11, 9),
    }
    common_fields |= {
        f"segments_{name}": "x" for name in ("ad_network_type", "click_type", "device")
    }
    click = common_fields | {"report_type": "click", "click_view_keyword": "k~5"}
    keyword = {"report_type": "keyword", "ad_group_criterion_criterion_id": "5"}
    source_dir = source(
        ad_reports=[
            click | {"click_view_gclid": gclid} for gclid in ("in time", "late", "lost")
        ]
        + [common_fields | keyword | {"metrics_average_cpc": 1_500_000.0}],
        web_sessions=[
            report("s1", at("2024-11-11", -1), gclid="in time"),
            report("s2", at("2024-11-11"), gclid="late"),
        ],
        phone_calls=[
            ("c1", "late", at(SUNDAY)),
            ("c2", "late", at(SUNDAY)),
            ("c3", "late", None),
        ],
        crm_records=[record("AD", "ad_account", ad_customer_id__c=1)],
    )
    columns = ("click_view_gclid", "click_session_id", "call_id", "view_timestamp")
    assert values(click_session_call_match(spark, source_dir), *columns) == [
        ("in time", "s1", None, at("2024-11-11", -2)),
        ("late", None, "c2", at(SUNDAY, -1)),
        ("lost", None, None, None),
    ]
    performance = values(keyword_call_performance(spark, source_dir))
    assert performance == [(1, 2, "5", 3, 1, 1, 4.5, 1 / 3, 4.5)]


def test_latest_session_breaks_ties_by_whole_row_without_mixing_columns(spark, source):
    reports = [
        report("s", at(SUNDAY, 0.5), url="b"),
        report("s", at(SUNDAY, 0.5), url="a", gclid="g"),
        report("s", at(SUNDAY, 0.5), gclid="z"),
        report("s", at(SUNDAY), url="z"),
    ]
    latest_df = session_latest(spark, source(web_sessions=reports))
    columns = ("session_timestamp", "url", "gclid", "reports")
    assert values(latest_df, *columns) == [(at(SUNDAY), "b", None, 4)]


def test_cache_ttl_weights_ips_equally_and_rounds_half_to_even(spark, source):
    # Transitions to zip code A average 25 / 8 days and to B 35 / 8; times 0.8, that is 2.5 and 3.5.
    transitions = (
        [("A", 3)] * 7 + [("A", 4)] + [("B", 4)] * 5 + [("B", 5)] * 3 + [("C", 8)]
    )
    pageviews = [
        {
            "ip_address": str(n),
            "neustar_country": "us",
            "zip_code": zip_code,
            "view_time": view_time,
        }
        for n, (new_zip_code, days) in enumerate(transitions)
        for zip_code, view_time in (
            ("old", at(SUNDAY)),
            (new_zip_code, at(SUNDAY, (days + 1) * DAY - 1)),
        )
    ]
    locations = [("A", "Ash", "North"), ("B", "Elm", "South"), ("C", None, None)]
    geos = [
        (zip_code, "zip", 1.0, 2.0, city, state, "Canada")
        for zip_code, city, state in locations
    ]
    source_dir = source(pageviews=pageviews, geos=geos)
    assert values(ip_cache_age(spark, source_dir)) == [(17, 17, 4.0, 8, 3, 3)]
    assert values(state_ip_volatility(spark, source_dir)) == [
        ("North", "Canada", 3.125, 8, 8, 2),
        ("South", "Canada", 4.375, 8, 8, 4),
    ]
    columns = ("geo_city", "recommended_cache_duration", "shade")
    assert values(city_ip_volatility(spark, source_dir), *columns) == [
        ("Ash", 2, 0),
        ("Elm", 4, 1),
    ]
