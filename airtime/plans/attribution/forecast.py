"""Predict the number of sessions after a national airing, to plan future media buys.

The model is a multiplicative Poisson rate: an overall mean times one factor each for advertiser,
network, ad length and time of day. The factors are stored as table rows, so the model supports
any number of advertisers. Levels not seen in training default to a factor of 1.
"""

import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.numbers import null_to_zero
from airtime.functions.times import SECONDS_PER_HOUR, start_of_day
from airtime.operators.columns import union_by_name
from airtime.operators.joins import lookup_join
from airtime.plans.attribution.response import join_sessions_around_airings
from airtime.plans.attribution.windows import (
    ADVERTISER_KEY,
    RESPONSE_SECONDS,
    START_KEY,
    get_national_airings,
    select_sessions,
    count_sessions_per_second,
)
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources import files
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables

log = logging.getLogger(__name__)

CONTEXT_EFFECTS = ("broadcaster_id", "ad_length", "time_of_day")
EFFECTS = (*CONTEXT_EFFECTS, ADVERTISER_KEY)
OVERALL = "overall"

# Session pseudo-counts that shrink each factor toward 1. Advertisers vary far more than
# contexts do, so they get a much weaker prior.
CONTEXT_PRIOR = 50
ADVERTISER_PRIOR = 1

HOURS_PER_DAYPART = 3


def compute_observed_response(airings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each airing with its model features and session count in the first five minutes."""
    starts = airings.select(*START_KEY).distinct()
    session_counts = count_sessions_per_second(sessions)
    pairs = join_sessions_around_airings(
        starts, session_counts, before=0, after=RESPONSE_SECONDS
    )
    observed_counts = pairs.groupBy(*START_KEY).agg(
        F.sum("sessions").alias("observed_sessions")
    )
    hour = F.pmod(F.floor(F.col("start") / SECONDS_PER_HOUR), F.lit(24))
    return lookup_join(airings, observed_counts, START_KEY).withColumns(
        {
            "observed_sessions": null_to_zero("observed_sessions"),
            "time_of_day": F.floor(hour / HOURS_PER_DAYPART),
        }
    )


def fit_factors(training: DataFrame) -> DataFrame:
    """Fit the model and return one row per `level`, such as `ad_length=30`, with its `factor`.

    A factor is the smoothed ratio of a level's observed to expected sessions. Context levels use
    the overall mean as the expectation; advertisers use the mean adjusted by the context factors.
    """
    cells = training.groupBy(*EFFECTS).agg(
        F.count("*").alias("airings"), F.sum("observed_sessions").alias("observed")
    )
    mean = training.agg(F.avg("observed_sessions")).first()[0] or 0.0
    cells = cells.withColumn("expected", F.col("airings") * mean)

    context_factors = checkpoint(
        _compute_smoothed_ratios(cells, CONTEXT_EFFECTS, CONTEXT_PRIOR)
    )
    adjusted_cells = _apply_factors(cells, "expected", context_factors, CONTEXT_EFFECTS)
    advertiser_factors = _compute_smoothed_ratios(
        adjusted_cells, [ADVERTISER_KEY], ADVERTISER_PRIOR
    )
    overall_factor = training.sparkSession.range(1).select(
        F.lit(OVERALL).alias("level"), F.lit(mean).alias("factor")
    )
    return union_by_name([overall_factor, context_factors, advertiser_factors])


def predict_sessions(airings: DataFrame, model: DataFrame) -> DataFrame:
    """Add the model's `predicted_sessions`, and its overall mean as `mean_sessions`."""
    mean = F.lit(model.filter(F.col("level") == OVERALL).first()["factor"])
    predictions = airings.withColumns(
        {"mean_sessions": mean, "predicted_sessions": mean}
    )
    return _apply_factors(predictions, "predicted_sessions", model, EFFECTS)


def airing_response_model(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    train_before: date = settings.TRAINING_CUTOFF,
) -> DataFrame:
    """Train on national airings before `train_before` and predict the response to later ones.

    The model is saved under `target`, along with its mean squared error on the held-out airings
    and that of a baseline that always predicts the training mean.
    """
    tables = RawTables(spark, source)
    output_dir = resolve_output_dir(spark, target, "response-model")
    sessions = select_sessions(tables["web_sessions"])
    airings = checkpoint(
        compute_observed_response(get_national_airings(tables), sessions)
    )
    is_training = F.col("start_time") < F.lit(start_of_day(train_before))

    model = LakeTable(spark, f"{output_dir}/model").replace(
        fit_factors(airings.filter(is_training))
    )
    predictions = predict_sessions(airings.filter(~is_training), model)

    observed = F.col("observed_sessions")
    errors = predictions.agg(
        F.count("*").alias("airings"),
        F.avg((F.col("predicted_sessions") - observed) ** 2).alias("model_error"),
        F.avg((F.col("mean_sessions") - observed) ** 2).alias("training_mean_error"),
    )
    metrics = errors.first().asDict()
    files.write_text(spark, f"{output_dir}/quality.json", json.dumps(metrics))
    log.info("response model on the held-out period: %s", metrics)
    return predictions.select(
        "occurrence_id", "observed_sessions", "predicted_sessions"
    )


def _level_key(effect: str) -> Column:
    return F.concat(F.lit(f"{effect}="), effect)


def _compute_smoothed_ratios(
    cells: DataFrame, effects: Sequence[str], prior: float
) -> DataFrame:
    """Compute each level's factor, summing expected counts as decimals to be order-independent."""
    expected = F.sum(F.col("expected").cast("decimal(28,8)")).cast("double")
    levels = cells.withColumn("level", F.explode(F.array(*map(_level_key, effects))))
    factor = (F.sum("observed") + prior) / (expected + prior)
    return levels.groupBy("level").agg(factor.alias("factor"))


def _apply_factors(
    df: DataFrame, column: str, model: DataFrame, effects: Sequence[str]
) -> DataFrame:
    """Multiply `column` by each row's factor for each of `effects`."""
    scaled = F.col(column) * F.coalesce("factor", F.lit(1.0))
    for effect in effects:
        df = lookup_join(df.withColumn("level", _level_key(effect)), model, "level")
        df = df.withColumn(column, scaled).drop("level", "factor")
    return df
