"""Tests for TV attribution, using small datasets with hand-computed expected results."""

import math
from collections import Counter
from datetime import date

import pytest

from airtime.plans.attribution.credit import market_tv_attribution, tv_attribution
from airtime.plans.attribution.overlaps import airing_overlap_flags
from airtime.plans.attribution.response import fit_decay, response_decay_fit
from airtime.plans.definitions import load_sql_definition
from tests.build import (
    at,
    make_detection,
    make_df,
    make_single_advertiser_tables,
    report,
)
from tests.compare import assert_same_rows, query, records, values

START = "2024-11-10 23:58:00"


def make_session_tables(*reports: dict) -> dict[str, list[dict]]:
    pageviews = [
        {
            "activity_session_id": row["activity_session_id"],
            "view_time": row["created_time"],
        }
        for row in reports
    ]
    return {"web_sessions": list(reports), "pageviews": pageviews}


def collect_session_credits(attribution_df) -> dict[int, list[tuple]]:
    return {
        row["occurrence_id"]: [
            (session["activity_session_id"], round(session["credit_weight"], 6))
            for session in row["attributed_sessions"]
        ]
        for row in records(attribution_df)
    }


@pytest.mark.parametrize("broadcast", [0, 100])
def test_credit_decays_over_ad_length_plus_five_minutes(
    spark, source, monkeypatch, broadcast
):
    monkeypatch.setattr(
        "airtime.plans.attribution.credit.MOST_BROADCAST_KEYS", broadcast
    )
    session_tables = make_session_tables(
        *(report(f"at {s}", at(START, s)) for s in (-1, 0, 100, 330, 331))
    )
    source_dir = source(
        **make_single_advertiser_tables(),
        **session_tables,
        detections=[make_detection(1, at(START))],
    )
    assert collect_session_credits(tv_attribution(spark, source_dir)) == {
        1: [("at 0", 1.0), ("at 100", 0.367879), ("at 330", 0.036883)]
    }


def test_attribution_options(spark, source):
    session_tables = make_session_tables(
        report(
            "at home", at(START, 200), neustar_dma_id=501, calculated_source="print"
        ),
        report("away", at(START, 200), neustar_dma_id=502, calculated_source="print"),
        report("untargeted", at(START, 200)),
    )
    detections = [
        make_detection(1, at(START)),
        make_detection(2, at(START), broadcaster_id=2),
        make_detection(3, at(START, 120)),
    ]
    source_dir = source(
        **make_single_advertiser_tables(), **session_tables, detections=detections
    )
    options = {"start": date(2024, 11, 10), "end": date(2024, 11, 11), "decay": 0.0}
    result_df = tv_attribution(
        spark,
        source_dir,
        advertiser="ADV",
        targeted_sources=["print"],
        national_only=False,
        **options,
    )
    assert collect_session_credits(result_df) == {
        1: [("at home", 1.0), ("away", 1.0)],
        2: [("at home", 1.0)],
    }
    assert tv_attribution(spark, source_dir, advertiser="somebody else").isEmpty()


def test_date_range_run_matches_full_run(spark, source):
    session_versions = [
        report("moved", at(START, 10)),
        report("moved", at(START, 900_000)),
    ]
    detections = [make_detection(1, at(START)), make_detection(2, at(START, 120))]
    detections += [
        make_detection(3, at(START, 5)),
        make_detection(3, at(START, 900_000), "b"),
    ]
    session_tables = make_session_tables(
        report("next day", at(START, 200)), *session_versions
    )
    source_dir = source(
        **make_single_advertiser_tables(), **session_tables, detections=detections
    )
    range_df = tv_attribution(
        spark, source_dir, start=date(2024, 11, 10), end=date(2024, 11, 11)
    )
    assert values(range_df, "occurrence_id", "window_overlaps", "has_overlap") == [
        (1, True, True)
    ]
    assert collect_session_credits(range_df) == {1: [("next day", 0.135335)]}
    assert records(range_df) == records(
        tv_attribution(spark, source_dir).filter("occurrence_id = 1")
    )


def test_airings_overlap_only_in_shared_markets(spark, source):
    input_tables = make_single_advertiser_tables()
    other_market_channel = {
        "channel_id": 3,
        "broadcaster_id": 3,
        "dma_name": "Elsewhere",
        "neustar_id": 502,
    }
    input_tables["channels"].append(other_market_channel)
    national, market_a, market_b = 1, 2, 3
    cases = {
        (market_a, market_b, 150): (False, False),
        (market_a, market_b, 0): (False, False),
        (market_a, market_a, 150): (True, True),
        (market_a, national, 150): (True, True),
        (market_a, national, 0): (True, False),
        (national, market_b, 310): (True, False),
    }
    detections = []
    for i, (first_broadcaster, second_broadcaster, gap) in enumerate(cases):
        start = i * 172_800
        detections.append(
            make_detection(i, at(START, start), broadcaster_id=first_broadcaster)
        )
        detections.append(
            make_detection(
                -1 - i, at(START, start + gap), broadcaster_id=second_broadcaster
            )
        )
    result_df = market_tv_attribution(
        spark, source(**input_tables, detections=detections)
    )
    flags = values(result_df, "occurrence_id", "window_overlaps", "has_overlap")[
        len(cases) :
    ]
    assert [row[1:] for row in flags] == list(cases.values())


def test_overlap_flags_look_ahead_across_midnight(spark, source):
    start_offsets = {1: 0, 2: 0, 3: 300, 4: 599, 5: 929}
    detections = [
        make_detection(occurrence_id, at(START, seconds))
        for occurrence_id, seconds in start_offsets.items()
    ]
    flags_df = airing_overlap_flags(
        spark, source(**make_single_advertiser_tables(), detections=detections)
    )
    assert values(flags_df, "occurrence_id", "window_overlaps", "has_overlap") == [
        (1, True, False),
        (2, True, False),
        (3, True, True),
        (4, False, False),
        (5, False, False),
    ]


def compute_mean_lag(rate: float) -> float:
    weights = [math.exp(-rate * t) for t in range(601)]
    return sum(t * weight for t, weight in enumerate(weights)) / sum(weights)


def test_decay_fit_recovers_known_rate_and_clamps_out_of_range_rates(spark):
    background = [(1, t, 500) for t in range(-600, 601)]
    response = [(1, t, round(1e9 * math.exp(-0.02 * t))) for t in range(601)]
    flat = [(2, t, 1) for t in range(-600, 601)]
    rows = [*background, *response, *flat, (3, 0, 5), (4, 300, 5)]
    fitted_df = fit_decay(
        make_df("k int, time_diff bigint, pairs bigint", *rows), ["k"]
    )
    assert values(fitted_df, "k", "baseline", "decay_rate") == [
        (1, 500, pytest.approx(0.02)),
        (2, 1, None),
        (3, 0, 1),
        (4, 0, 0),
    ]


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_decay_fit_matches_reference_implementation(spark, request, tables):
    source = request.getfixturevalue(tables)
    pairs = query(source, load_sql_definition("sessions_around_airings"))
    counts = Counter((pair["ad_length"], pair["time_diff"]) for pair in pairs)

    def compute_expected_fit(ad_length: int) -> dict:
        baseline = sum(counts[ad_length, t] for t in range(-600, 0)) / 600
        excess = [counts[ad_length, t] - baseline for t in range(601)]
        mean_lag = rate = None
        if sum(excess) > 1e-6:
            mean_lag = sum(t * n for t, n in enumerate(excess)) / sum(excess)
            rate = 0.0
            for step in range(1, 50):
                rate += 0.5**step * (compute_mean_lag(rate + 0.5**step) >= mean_lag)
        fit = {"excess_sessions": sum(excess), "mean_lag": mean_lag, "decay_rate": rate}
        return {"ad_length": ad_length, "baseline": baseline, **fit}

    expected = map(compute_expected_fit, {pair["ad_length"] for pair in pairs})
    assert_same_rows(records(response_decay_fit(spark, source)), expected)
