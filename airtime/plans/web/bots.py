"""Detect bot sessions so they can be excluded from attribution."""

import json
import logging
from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.text import is_valid_id, or_empty, strip
from airtime.functions.times import SECONDS_PER_HOUR, start_of_day
from airtime.plans.web.sessions import get_latest_reports
from airtime.session import checkpoint, resolve_output_dir
from airtime.sources import files
from airtime.sources.tables import RawTables

log = logging.getLogger(__name__)

# A fixed number of hash buckets bounds the model size regardless of feature cardinality.
NUM_HASH_FEATURES = 4096

# Scores are binned at this precision for evaluation, so at most 10,001 rows are collected.
SCORE_DECIMALS = 4

_NON_FEATURE_COLUMNS = ("activity_session_id", "session_timestamp", "is_bot")


def build_session_features(
    session_reports: DataFrame, pageviews: DataFrame
) -> DataFrame:
    """Return each session's ID, timestamp, label and categorical session and page view features."""
    view_millis = F.unix_millis("view_time")
    view_stats = pageviews.groupBy("activity_session_id").agg(
        F.count("*").alias("views"),
        ((F.max(view_millis) - F.min(view_millis)) / 1000).alias("seconds"),
        F.count_if(strip(or_empty("referrer")) == "").alias("unreferred"),
    )
    sessions = get_latest_reports(session_reports).join(
        view_stats, "activity_session_id", "left"
    )
    features = {
        "device": F.col("device_type"),
        "country": F.col("neustar_country"),
        "origin": F.concat_ws("/", "calculated_source", is_valid_id("gclid")),
        "has_zip": F.col("zip_code").isNotNull(),
        "time_of_day": F.pmod(
            F.floor(F.unix_seconds("created_time") / (4 * SECONDS_PER_HOUR)), 6
        ),
        "views": _log_bucket(F.col("views")),
        "pace": _log_bucket(F.try_divide("seconds", F.col("views") - 1)),
        "unreferred": F.col("unreferred") > 1,
    }
    return sessions.select(
        *_NON_FEATURE_COLUMNS,
        *(or_empty(c).alias(name) for name, c in features.items()),
    )


def score_sessions(
    training: DataFrame, sessions: DataFrame, model_path: str
) -> DataFrame:
    """Fit a model on labelled `training` rows, save it, and score `sessions` with the saved model.

    Naive Bayes trains on counts in a single pass, so scores are deterministic regardless of
    partitioning. If the training data lacks either class, no model is fitted and all scores are 0.5.
    """
    labelled = training.filter(F.col("is_bot").isNotNull())
    if labelled.select("is_bot").distinct().count() < 2:
        log.warning("the training period lacks bots or people, so no model was fitted")
        return sessions.withColumn("bot_score", F.lit(0.5))

    feature_columns = [
        name for name in training.columns if name not in _NON_FEATURE_COLUMNS
    ]
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=feature_columns, outputCol="features"
    )
    examples = hasher.transform(
        labelled.withColumn("label", F.col("is_bot").cast("double"))
    )
    NaiveBayes(smoothing=0.1).fit(examples).write().overwrite().save(model_path)

    scored = NaiveBayesModel.load(model_path).transform(hasher.transform(sessions))
    return scored.select(
        *sessions.columns, vector_to_array("probability")[1].alias("bot_score")
    )


def evaluate_scores(scored: DataFrame) -> dict:
    """Return the class counts and ROC AUC of the labelled sessions."""
    score_bins = scored.groupBy(F.round("bot_score", SCORE_DECIMALS)).agg(
        F.count_if(F.col("is_bot")), F.count_if(~F.col("is_bot"))
    )
    bot_count = human_count = concordant_pairs = 0
    for _, bots_in_bin, humans_in_bin in sorted(score_bins.collect()):
        concordant_pairs += bots_in_bin * (human_count + humans_in_bin / 2)
        bot_count = bot_count + bots_in_bin
        human_count = human_count + humans_in_bin
    auc = (
        concordant_pairs / (bot_count * human_count)
        if bot_count and human_count
        else None
    )
    return {"bots": bot_count, "people": human_count, "auc": auc}


def bot_session_model(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    train_before: date = settings.TRAINING_CUTOFF,
) -> DataFrame:
    """Train on sessions before `train_before` and assign the rest a bot score from 0 to 1.

    The model and its evaluation metrics on the held-out sessions are saved under `target`.
    """
    tables = RawTables(spark, source)
    output_dir = resolve_output_dir(spark, target, "bot-model")
    sessions = checkpoint(
        build_session_features(tables["web_sessions"], tables["pageviews"])
    )
    is_training = F.col("session_timestamp") < F.lit(start_of_day(train_before))
    scored = score_sessions(
        sessions.filter(is_training),
        sessions.filter(~is_training),
        f"{output_dir}/model",
    )

    metrics = evaluate_scores(scored)
    files.write_text(spark, f"{output_dir}/quality.json", json.dumps(metrics))
    log.info("bot model on the held-out period: %s", metrics)
    return scored.select("activity_session_id", "is_bot", "bot_score")


def _log_bucket(value: Column) -> Column:
    """Bucket a value on a base-1.5 log scale, so there are no thresholds to tune."""
    return F.floor(F.log(1.5, value + 1))
