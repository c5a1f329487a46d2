"""Tests that compare sketch estimates with exact results and evaluate models on held-out data."""

import json
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from airtime.plans.attribution.forecast import (
    airing_response_model,
    fit_factors,
    predict_sessions,
)
from airtime.plans.definitions import load_sql_definition
from airtime.plans.locations.estimates import (
    approx_ip_stability_quantiles,
    approx_market_reach,
)
from airtime.plans.web.bots import bot_session_model
from airtime.sources.tables import RawTables
from tests.build import at, make_df, report
from tests.compare import query, records, values

CUTOFF = at("2024-12-01")


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_approx_reach_is_close_to_exact_distinct_count(spark, request, tables):
    source = request.getfixturevalue(tables)
    ips_by_group: dict[tuple, list] = {}
    for view in records(RawTables(spark, source)["pageviews"]):
        country = view["neustar_country"]
        state = view["neustar_state"]
        ip_address = view["ip_address"]
        if country in ("us", "ca") and None not in (state, ip_address):
            for area in (f"{country}/{state}", "all"):
                for month in (f"{view['view_time']:%Y-%m}", "all"):
                    ips_by_group.setdefault((area, month), []).append(ip_address)

    assert values(approx_market_reach(spark, source)) == [
        (*group_key, len(ips), pytest.approx(len(set(ips)), rel=0.03))
        for group_key, ips in sorted(ips_by_group.items())
    ]


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_approx_quantile_rank_error_is_within_one_percent(spark, request, tables):
    source = request.getfixturevalue(tables)
    days_by_bucket: dict[str, list] = {}
    for row in query(source, load_sql_definition("ip_stability_report")):
        change_count = row["change_count"]
        for bucket in (
            "1" if change_count == 1 else "2-4" if change_count < 5 else "5+",
            "all",
        ):
            days_by_bucket.setdefault(bucket, []).append(row["avg_stability_days"])

    estimates = values(approx_ip_stability_quantiles(spark, source))
    assert len(estimates) == 6 * len(days_by_bucket)
    for bucket, percentile, ip_count, days in estimates:
        exact_days = days_by_bucket[bucket]
        assert ip_count == len(exact_days) and pytest.approx(days) in exact_days
        assert (
            fmean(value <= days + 1e-9 for value in exact_days)
            >= (percentile - 1) / 100
        )
        assert (
            fmean(value < days - 1e-9 for value in exact_days) <= (percentile + 1) / 100
        )


def test_bot_model_detects_bots_without_label_leakage(spark, sample, source, target):
    scored = values(bot_session_model(spark, sample, target=target))
    bot_scores = [score for _, is_bot, score in scored if is_bot]
    human_scores = [score for _, is_bot, score in scored if is_bot is False]
    auc = fmean(
        (bot > human) + (bot == human) / 2
        for bot in bot_scores
        for human in human_scores
    )
    assert auc > 0.85
    assert all(0 <= score <= 1 for *_, score in scored)
    metrics = json.loads((Path(target) / "quality.json").read_text())
    assert metrics["auc"] == pytest.approx(auc, abs=0.005)

    tables = RawTables(spark, sample)
    is_holdout = F.col("created_time") >= F.lit(CUTOFF)
    flipped_labels_df = tables["web_sessions"].withColumn(
        "is_bot", F.col("is_bot") != is_holdout
    )
    reordered_dir = source(
        web_sessions=records(flipped_labels_df)[::-1],
        pageviews=records(tables["pageviews"]),
    )
    rescored_df = bot_session_model(spark, reordered_dir, target=target)
    assert values(rescored_df, "activity_session_id", "bot_score") == [
        (s, x) for s, _, x in scored
    ]


def test_bot_score_defaults_to_half_without_enough_training_data(spark, source):
    sessions = [report("early", at("2024-10-01"), is_bot=False), report("late", CUTOFF)]
    assert values(bot_session_model(spark, source(web_sessions=sessions))) == [
        ("late", None, 0.5)
    ]


@pytest.mark.parametrize("size, error_share", [("sf0.01", 1.0), ("sf0.1", 0.8)])
def test_response_model_beats_training_mean_baseline(
    spark, sample, target, size, error_share
):
    """Responses are bursty, so require a margin over the baseline only with thousands of airings."""
    source = str(Path(sample).with_name(size))
    airings = query(
        source,
        f"""
        SELECT occurrence_id, start_time, count(*) FILTER (time_diff BETWEEN 0 AND 300) AS sessions
        FROM ({load_sql_definition("airing_windows")})
        LEFT JOIN ({load_sql_definition("sessions_around_airings")}) USING (occurrence_id)
        WHERE is_national GROUP BY ALL ORDER BY ALL
        """,
    )
    training_mean = fmean(
        row["sessions"] for row in airings if row["start_time"] < CUTOFF
    )
    holdout = [
        (r["occurrence_id"], r["sessions"])
        for r in airings
        if r["start_time"] >= CUTOFF
    ]

    predictions = values(airing_response_model(spark, source, target=target))
    assert [row[:2] for row in predictions] == holdout
    model_mse = fmean(
        (predicted - observed) ** 2 for _, observed, predicted in predictions
    )
    baseline_mse = fmean((training_mean - observed) ** 2 for _, observed in holdout)
    assert model_mse < error_share * baseline_mse
    assert json.loads((Path(target) / "quality.json").read_text()) == {
        "airings": len(holdout),
        "model_error": pytest.approx(model_mse),
        "training_mean_error": pytest.approx(baseline_mse),
    }


def test_predicts_mean_for_unseen_levels_and_zero_without_training_data(spark):
    schema = (
        "sfdc_advertiser_id string, broadcaster_id bigint, ad_length bigint, time_of_day bigint, "
        "observed_sessions bigint"
    )
    unseen_df = make_df(schema, ("new", 9, 9, 9))
    for training_rows, expected in (
        ([("a", 1, 30, 0, 6), ("b", 1, 30, 0, 0)], 3.0),
        ([], 0.0),
    ):
        model = fit_factors(make_df(schema, *training_rows))
        assert values(predict_sessions(unseen_df, model), "predicted_sessions") == [
            expected
        ]
