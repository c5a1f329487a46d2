"""Attribute sessions to the airings whose response windows contain them.

Credit is not split: every matching airing receives the session's full time-decayed weight.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.numbers import total
from airtime.functions.times import epoch_to_date, in_date_range
from airtime.functions.traffic import Platform
from airtime.operators.columns import union_by_name
from airtime.operators.intervals import join_intervals
from airtime.operators.joins import MOST_BROADCAST_KEYS, lookup_join
from airtime.plans.attribution.overlaps import flag_overlaps
from airtime.plans.attribution.response import TARGETED_SOURCES
from airtime.plans.attribution.windows import (
    ADVERTISER_KEY,
    NATIONAL_FILTER,
    AiringFilter,
    count_airings_per_second,
    get_latest_airings,
    get_attribution_end_date,
    select_sessions,
    count_sessions_per_second,
)
from airtime.plans.web.sessions import get_latest_reports
from airtime.plans.web.traffic import FEED_PLATFORMS, classify_traffic
from airtime.session import checkpoint, checkpoint_with_aggregate
from airtime.sources.tables import RawTables

DECAY_PER_SECOND = 0.01


def credit_weight(seconds: Column, decay: float = DECAY_PER_SECOND) -> Column:
    """Return the exponential decay weight of a session `seconds` after an airing starts."""
    return F.exp(seconds * -decay)


def join_sessions_in_window(
    airings: DataFrame,
    sessions: DataFrame,
    *,
    by_market: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Join sessions to the same advertiser's airings on the response window, bounds inclusive.

    With `by_market`, a local airing matches only sessions in its own market. The audience is
    part of the join key, so airings in other markets are never compared.
    """
    keys = [ADVERTISER_KEY]
    if by_market:
        national = F.lit("national")
        market = F.col("market_id").cast("string")
        airing_audience = F.when(F.col("is_national"), national).otherwise(market)
        session_audiences = F.array_compact(
            F.array(national, F.col("neustar_dma_id").cast("string"))
        )
        airings = airings.withColumn("_audience", airing_audience)
        sessions = sessions.withColumn("_audience", F.explode(session_audiences))
        keys.append("_audience")
    pairs = join_intervals(
        sessions, airings, keys, at="second", start="start", end="end", how=how
    )
    return pairs.drop("_audience")


def compute_decay_credit(
    pairs: DataFrame, decay: float = DECAY_PER_SECOND
) -> DataFrame:
    """Aggregate `pairs` per airing into time-ordered `attributed_sessions` and `total_credit`."""
    session_cols = ["activity_session_id", "calculated_source", "activity_source"]
    visit_struct = F.struct("time_diff", *session_cols)
    visits = pairs.groupBy("occurrence_id").agg(
        F.sort_array(F.collect_list(visit_struct)).alias("visits")
    )
    weighted_visits = F.transform(
        "visits",
        lambda visit: F.struct(
            *(visit[name].alias(name) for name in (*session_cols, "time_diff")),
            credit_weight(visit["time_diff"], decay).alias("credit_weight"),
        ),
    )
    total_credit = F.aggregate(
        "attributed_sessions.credit_weight", F.lit(0.0), lambda acc, x: acc + x
    )
    attributed = visits.select(
        "occurrence_id", weighted_visits.alias("attributed_sessions")
    )
    return attributed.withColumn("total_credit", total_credit)


def classify_attributed_sessions(
    pairs: DataFrame,
    reports: DataFrame,
    pageviews: DataFrame,
    platforms: Sequence[Platform],
) -> DataFrame:
    """Add `activity_source` to `pairs`, keeping only sessions that have page views.

    Only sessions in `pairs` are classified. If their ids are few enough to broadcast, reports and
    page views are filtered with a broadcast semi join as they are read. Otherwise each is reduced
    to one row per session before the shuffle.
    """
    key = "activity_session_id"
    pairs, pair_count = checkpoint_with_aggregate(pairs, F.count("*"))
    if pair_count <= MOST_BROADCAST_KEYS:
        session_ids = F.broadcast(pairs.select(key))
        reports, pageviews = (
            df.join(session_ids, key, "left_semi") for df in (reports, pageviews)
        )
        sessions = get_latest_reports(reports, ["url", "gclid"])
    else:
        session_ids = pairs.select(key).distinct()
        sessions = get_latest_reports(reports, ["url", "gclid"]).join(
            session_ids, key, "left_semi"
        )
    classified = classify_traffic(sessions, pageviews, platforms)
    return lookup_join(pairs, classified.select(key, "activity_source"), key, "inner")


def attribute_airings(flagged_airings: DataFrame, credit: DataFrame) -> DataFrame:
    """Left join credit to overlap-flagged airings, defaulting to no sessions and zero credit."""
    return flagged_airings.join(credit, "occurrence_id", "left").select(
        "occurrence_id",
        ADVERTISER_KEY,
        "start_time",
        "end_time",
        "window_overlaps",
        "has_overlap",
        F.coalesce("attributed_sessions", F.array()).alias("attributed_sessions"),
        F.coalesce("total_credit", F.lit(0.0)).alias("total_credit"),
    )


def aggregate_credit_by_source(
    airings: DataFrame, sessions: DataFrame, decay: float = DECAY_PER_SECOND
) -> DataFrame:
    """Aggregate pairs, distinct sessions, distinct airings and credit per advertiser and source.

    Identical windows and same-second sessions are pre-aggregated before the join. Grouping sets
    then group the result by second and by window in one pass, which avoids double counting.
    """
    windows = checkpoint(count_airings_per_second(airings, "end"))
    traffic_source = F.coalesce("calculated_source", F.lit("unknown")).alias(
        "calculated_source"
    )
    joined = join_sessions_in_window(
        windows, count_sessions_per_second(sessions, traffic_source)
    )

    keys = [ADVERTISER_KEY, "calculated_source"]
    second_cols = ["second", "sessions"]
    window_cols = ["start", "end", "airings"]
    pair_count = F.col("airings") * F.col("sessions")
    weighted = joined.withColumns(
        {
            "pairs": pair_count,
            "credit": pair_count
            * credit_weight(F.col("second") - F.col("start"), decay),
        }
    )
    subtotals = weighted.groupingSets(
        [keys + second_cols, keys + window_cols], *keys, *second_cols, *window_cols
    ).agg(F.sum("pairs").alias("pairs"), F.sum("credit").alias("credit"))
    is_grouped_by_second = F.col("second").isNotNull()
    return subtotals.groupBy(*keys).agg(
        total("pairs", where=is_grouped_by_second).alias("pairs"),
        total("sessions").alias("sessions"),
        total("airings").alias("airings"),
        total("credit", where=is_grouped_by_second).alias("credit"),
    )


def compute_weekly_performance(airings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate airings, spend, sessions and attributed sessions per advertiser and week."""
    windows = airings.groupBy(
        ADVERTISER_KEY, "is_national", "market_id", "start", "end"
    ).agg(F.count("*").alias("airings"), F.sum("cost").alias("spend"))
    windows = checkpoint(windows)
    session_counts = count_sessions_per_second(sessions, "neustar_dma_id")
    attributed = join_sessions_in_window(
        windows, session_counts, by_market=True, how="left_semi"
    ).distinct()

    activity = union_by_name(
        [
            windows.select(
                ADVERTISER_KEY, F.col("start").alias("second"), "airings", "spend"
            ),
            session_counts,
            attributed.withColumnRenamed("sessions", "attributed_sessions"),
        ]
    )
    week_start = F.trunc(epoch_to_date("second"), "week").alias("week_start")
    weekly_totals = activity.groupBy(ADVERTISER_KEY, week_start).agg(
        total("airings").alias("airings"),
        total("spend").cast("decimal(28,4)").alias("spend"),
        total("sessions").alias("sessions"),
        total("attributed_sessions").alias("attributed_sessions"),
    )
    unit_cost = F.try_divide(F.col("spend").cast("double"), "attributed_sessions")
    return weekly_totals.withColumn("spend_per_attributed", unit_cost)


def tv_attribution(
    spark: SparkSession,
    source: str,
    *,
    advertiser: str | None = None,
    start: date | None = None,
    end: date | None = None,
    decay: float = DECAY_PER_SECOND,
    targeted_sources: Sequence[str] = TARGETED_SOURCES,
    national_only: bool = True,
    platforms: Sequence[Platform] = FEED_PLATFORMS,
) -> DataFrame:
    """Attribute sessions from the targeted sources to airings in the date range [`start`, `end`).

    Sessions and overlapping airings just after `end` still count for the last airings, so a date
    range produces the same rows as a full run. If `national_only` is false, local airings are
    included. They are credited with sessions in their own market, and overlap only with national
    airings and airings in that market.
    """
    tables = RawTables(spark, source)
    by_market = not national_only
    attribution_end = get_attribution_end_date(tables, end)
    in_range = in_date_range("start_time", None, end)
    airing_filter = AiringFilter(
        advertiser, start, attribution_end, national_only=national_only
    )
    airings = checkpoint(get_latest_airings(tables, airing_filter))

    reports = tables["web_sessions"]
    sessions = select_sessions(
        reports,
        advertiser=advertiser,
        start=start,
        end=attribution_end,
        sources=targeted_sources,
    )
    pairs = join_sessions_in_window(
        airings.filter(in_range), sessions, by_market=by_market
    ).selectExpr(
        "occurrence_id",
        "activity_session_id",
        "calculated_source",
        "second - start AS time_diff",
    )
    reports_in_range = reports.filter(
        in_date_range("created_time", start, attribution_end)
    )
    pairs = classify_attributed_sessions(
        pairs, reports_in_range, tables["pageviews"], platforms
    )
    flagged_airings = flag_overlaps(airings, by_market=by_market).filter(in_range)
    return attribute_airings(flagged_airings, compute_decay_credit(pairs, decay))


def market_tv_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute sessions to national airings and to local airings in the session's market."""
    return tv_attribution(spark, source, national_only=False)


def credit_by_source(
    spark: SparkSession, source: str, *, decay: float = DECAY_PER_SECOND
) -> DataFrame:
    """Compute the credit for national airings per advertiser and traffic source."""
    tables = RawTables(spark, source)
    sessions = select_sessions(tables["web_sessions"])
    return aggregate_credit_by_source(
        get_latest_airings(tables, NATIONAL_FILTER), sessions, decay
    )


def advertiser_weekly_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly airings, spend, sessions and spend per attributed session by advertiser."""
    tables = RawTables(spark, source)
    return compute_weekly_performance(
        get_latest_airings(tables), select_sessions(tables["web_sessions"])
    )
