"""Measure the web traffic response in the minutes around an airing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.numbers import total
from airtime.operators.columns import union_by_name
from airtime.operators.distributions import (
    build_histogram,
    weighted_mean,
    weighted_stddev,
)
from airtime.operators.intervals import join_intervals
from airtime.plans.attribution.overlaps import flag_overlaps
from airtime.plans.attribution.windows import (
    ADVERTISER_KEY,
    NATIONAL_FILTER,
    count_airings_per_second,
    get_latest_airings,
    get_national_airings,
    select_sessions,
    count_sessions_per_second,
)
from airtime.session import checkpoint
from airtime.sources.tables import RawTables

# Seconds of sessions to include before and after an airing, and the response curve's bin width.
WINDOW_RADIUS_SECONDS = 600
BIN_SECONDS = 10

# The tracker's labels for the traffic sources through which TV viewers reach a site.
TARGETED_SOURCES = ("google-ppc", "direct", "other", "bing", "google-organic", "yahoo")

_BISECTION_ITERATIONS = 60


def join_sessions_around_airings(
    airings: DataFrame,
    sessions: DataFrame,
    before: int = WINDOW_RADIUS_SECONDS,
    after: int = WINDOW_RADIUS_SECONDS,
) -> DataFrame:
    """Join airings to their advertiser's sessions from `start - before` to `start + after` seconds.

    Both bounds are inclusive. `time_diff` is negative before the airing. Either side may be
    pre-aggregated to counts.
    """
    start = F.col("start")
    windows = airings.withColumns({"_from": start - before, "_to": start + after})
    pairs = join_intervals(
        sessions,
        windows,
        [ADVERTISER_KEY],
        at="second",
        start="_from",
        end="_to",
        longest=before + after,
    )
    return pairs.withColumn("time_diff", F.col("second") - start).drop("_from", "_to")


def count_airing_session_pairs(
    airings: DataFrame,
    sessions: DataFrame,
    airing_columns: Sequence[str] = (),
    session_columns: Sequence[str] = (),
) -> DataFrame:
    """Run `join_sessions_around_airings` on counts and add the number of `pairs` per row.

    Airings and sessions are pre-aggregated by advertiser, second and the given columns, so a burst
    on either side increases a count instead of causing a row explosion in the join.
    """
    airing_counts = count_airings_per_second(airings, *airing_columns)
    pairs = join_sessions_around_airings(
        airing_counts, count_sessions_per_second(sessions, *session_columns)
    )
    return pairs.withColumn("pairs", F.col("airings") * F.col("sessions"))


def compute_timing_stats(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's pair count and weighted mean and standard deviation of `time_diff`."""
    return pairs.groupBy(*group_cols).agg(
        F.sum("pairs").alias("pairs"),
        weighted_mean("time_diff", "pairs").alias("mean_seconds"),
        weighted_stddev("time_diff", "pairs").alias("stddev_seconds"),
    )


def build_response_histogram(
    pairs: DataFrame, group_cols: Sequence[str], bin_width: int = BIN_SECONDS
) -> DataFrame:
    """Build a `time_diff` histogram per group, with each bin's start, pair count and density."""
    bin_no = F.floor((F.col("time_diff") + WINDOW_RADIUS_SECONDS) / bin_width)
    return build_histogram(
        pairs, group_cols, bin_no, "pairs", 2 * WINDOW_RADIUS_SECONDS // bin_width
    ).select(
        *group_cols,
        (F.col("bin_no") * bin_width - WINDOW_RADIUS_SECONDS).alias("bin_start"),
        F.col("bin_count").alias("pairs"),
        (F.col("bin_count") / (F.col("group_count") * bin_width)).alias("density"),
    )


def build_response_curve(airings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count same-market airing-session pairs per advertiser and second of the response window."""
    keys = [ADVERTISER_KEY, "market_id"]
    windows = checkpoint(count_airings_per_second(airings, "market_id", "end"))
    session_counts = count_sessions_per_second(
        sessions, F.col("neustar_dma_id").alias("market_id")
    )
    pairs = join_intervals(
        session_counts, windows, keys, at="second", start="start", end="end"
    )
    elapsed = (F.col("second") - F.col("start")).alias("seconds_since_airing")
    return pairs.groupBy(ADVERTISER_KEY, elapsed).agg(
        F.sum(F.col("airings") * F.col("sessions")).alias("pairs")
    )


def fit_decay(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit an exponential decay to the sessions in excess of the pre-airing baseline.

    The rate is chosen so that a decay truncated at `WINDOW_RADIUS_SECONDS` has the observed mean
    lag. Sums are scaled by that radius to remain integers, so the check for zero excess is exact.
    """
    lag = F.col("time_diff")
    totals = pairs.groupBy(*group_cols).agg(
        total("pairs", where=lag < 0).alias("before"),
        total("pairs", where=lag >= 0).alias("after"),
        total(F.col("pairs") * lag, where=lag >= 0).cast("double").alias("lags"),
    )
    before = F.col("before")
    excess = F.col("after") * WINDOW_RADIUS_SECONDS - before * (
        WINDOW_RADIUS_SECONDS + 1
    )
    excess_lags = F.col("lags") * WINDOW_RADIUS_SECONDS - before * (
        WINDOW_RADIUS_SECONDS * (WINDOW_RADIUS_SECONDS + 1) / 2
    )
    fitted = totals.select(
        *group_cols,
        (before / WINDOW_RADIUS_SECONDS).alias("baseline"),
        (excess / WINDOW_RADIUS_SECONDS).alias("excess_sessions"),
        F.when(excess > 0, excess_lags / excess).alias("mean_lag"),
    )
    return fitted.withColumn("decay_rate", _solve_decay_rate(F.col("mean_lag")))


def sessions_around_airings(spark: SparkSession, source: str) -> DataFrame:
    """Join national airings to their advertiser's sessions within ten minutes before or after."""
    tables = RawTables(spark, source)
    airings = get_latest_airings(tables, NATIONAL_FILTER)
    sessions = select_sessions(tables["web_sessions"])
    return join_sessions_around_airings(airings, sessions).select(
        "occurrence_id",
        "activity_session_id",
        ADVERTISER_KEY,
        "calculated_source",
        "ad_length",
        "time_diff",
    )


def response_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute response timing per advertiser, source and cohort (all, isolated or overlapping)."""
    tables = RawTables(spark, source)
    airings = flag_overlaps(get_national_airings(tables))
    sessions = select_sessions(tables["web_sessions"]).dropna(
        subset=["calculated_source"]
    )
    pairs = count_airing_session_pairs(
        airings, sessions, ["has_overlap"], ["calculated_source"]
    )
    cohorts = pairs.withColumn("cohort", F.explode(F.array(F.lit("all"), _cohort())))
    return compute_timing_stats(
        cohorts, [ADVERTISER_KEY, "calculated_source", "cohort"]
    )


def response_histograms(
    spark: SparkSession,
    source: str,
    *,
    targeted_sources: Sequence[str] = TARGETED_SOURCES
) -> DataFrame:
    """Build response histograms for national airings by source, cohort, targeting and ad length."""
    tables = RawTables(spark, source)
    airings = flag_overlaps(get_national_airings(tables))
    airing_columns = ["has_overlap", "ad_length"]
    traffic_source = F.col("calculated_source")
    pairs = count_airing_session_pairs(
        airings,
        select_sessions(tables["web_sessions"]),
        airing_columns,
        ["calculated_source"],
    )
    bin_start = F.floor(F.col("time_diff") / BIN_SECONDS) * BIN_SECONDS
    binned = pairs.groupBy(
        *airing_columns, traffic_source, bin_start.alias("time_diff")
    ).agg(F.sum("pairs").alias("pairs"))

    targeting = F.when(traffic_source.isin(*targeted_sources), "targeted").otherwise(
        "untargeted"
    )
    curve_labels = {
        "source": traffic_source,
        "cohort_source": F.concat(_cohort(), F.lit("/"), traffic_source),
        "cohort_targeting": F.concat(_cohort(), F.lit("/"), targeting),
        "ad_length": F.col("ad_length").cast("string"),
    }
    breakdown_map = F.map_from_arrays(
        F.lit(list(curve_labels)), F.array(*curve_labels.values())
    )
    labelled = binned.select("*", F.explode(breakdown_map).alias("breakdown", "curve"))
    return build_response_histogram(
        labelled.dropna(subset=["curve"]), ["breakdown", "curve"]
    )


def market_response_curve(spark: SparkSession, source: str) -> DataFrame:
    """Build the local advertising response curve: sessions per second in the airing's market."""
    tables = RawTables(spark, source)
    sessions = select_sessions(tables["web_sessions"], countries=None)
    return build_response_curve(get_latest_airings(tables), sessions)


def airing_response_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compare sessions before and after isolated national airings, by advertiser and network."""
    tables = RawTables(spark, source)
    keys = [ADVERTISER_KEY, "broadcaster_id"]
    lag = F.col("time_diff")
    flagged_airings = flag_overlaps(get_national_airings(tables))
    isolated = checkpoint(
        flagged_airings.filter(~F.col("has_overlap")).select(*keys, "start")
    )
    pairs = count_airing_session_pairs(
        isolated, select_sessions(tables["web_sessions"]), ["broadcaster_id"]
    )

    combined = union_by_name(
        [pairs.select(*keys, lag, "pairs"), isolated.withColumn("airings", F.lit(1))]
    )
    totals = combined.groupBy(*keys).agg(
        total("airings").alias("airings"),
        total("pairs", where=lag < 0).alias("pairs_before"),
        total("pairs", where=lag.between(0, WINDOW_RADIUS_SECONDS - 1)).alias(
            "pairs_after"
        ),
    )
    return totals.withColumns(
        {
            "lift_per_airing": (F.col("pairs_after") - F.col("pairs_before"))
            / F.col("airings"),
            "lift_ratio": F.try_divide("pairs_after", "pairs_before"),
        }
    )


def response_decay_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit the observed response decay rate per ad length, to validate the rate used for credit."""
    tables = RawTables(spark, source)
    airings = get_latest_airings(tables, NATIONAL_FILTER)
    sessions = select_sessions(tables["web_sessions"])
    return fit_decay(
        count_airing_session_pairs(airings, sessions, ["ad_length"]), ["ad_length"]
    )


def _cohort() -> Column:
    return F.when(F.col("has_overlap"), "overlapping").otherwise("isolated")


def _solve_decay_rate(mean_lag: Column) -> Column:
    """Find the rate in [0, 1] by bisection; the truncated decay's mean falls as the rate grows."""

    def truncated_mean(rate: Column) -> Column:
        return 1 / F.expm1(rate) - (WINDOW_RADIUS_SECONDS + 1) / F.expm1(
            rate * (WINDOW_RADIUS_SECONDS + 1)
        )

    def bisection_step(lower_bound: Column, iteration: Column) -> Column:
        midpoint = lower_bound + F.pow(0.5, iteration)
        return F.when(truncated_mean(midpoint) >= mean_lag, midpoint).otherwise(
            lower_bound
        )

    rate = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)), F.lit(0.0), bisection_step
    )
    return F.when(mean_lag >= WINDOW_RADIUS_SECONDS / 2, 0.0).when(
        mean_lag.isNotNull(), rate
    )
