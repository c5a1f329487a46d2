"""URL filtering using explicit allow/block rules, with a trained classifier as the fallback.

The model is a logistic regression on hashed character n-grams of the host and path. Parsing,
hashing and scoring all run in the JVM without a shuffle, so skew by host adds no cost.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.columns import (
    ascii_lower,
    bind_once,
    unique_column_name,
    sanitize_utf8,
)
from airtime.session import resolve_output_dir

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A `verdict` for a lowercase `host` and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str


def fit_url_model(
    labelled_df: DataFrame,
    *,
    target: str | None = None,
    num_features: int = 1 << 16,
    reg_param: float = 0.001,
) -> LogisticRegressionModel | None:
    """Train a classifier on `url` and `verdict`, and save it to the new directory `target`.

    Rows with a verdict other than `allow` or `block` are ignored. Returns None if no rows remain,
    in which case only rules can block URLs.
    """
    valid_df = labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "url", "verdict"
    )
    if valid_df.isEmpty():
        return None
    train_df = _with_features(_with_host_and_path(valid_df), "features", num_features)
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=25
    )
    model = estimator.fit(
        train_df.withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    )
    # Save and reload: a newly fitted model references its training data and session, which cannot
    # be serialized into tasks.
    model_dir = resolve_output_dir(labelled_df.sparkSession, target, "url-model")
    model.save(model_dir)
    return LogisticRegressionModel.load(model_dir)


def classify_urls(
    pages: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `block_score` and `verdict` of each row's `url`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`. The longest
    matching rule takes precedence, with ties going to the first listed. If no rule matches, `rule`
    is null and the URL is blocked when its score is at least `threshold`.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(ALLOW)
    verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(verdict)
    if rules:
        sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        rules_array = F.array(*(_rule_to_struct(rule) for rule in sorted_rules))
        best_match = F.get(F.filter(rules_array, _matches_rule), 0)
        rule = F.concat(best_match["host"], best_match["path"])
        verdict = F.coalesce(best_match["verdict"], verdict)
    return _with_score(_with_host_and_path(pages), model).withColumns(
        {"rule": rule, "verdict": verdict}
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(sanitize_utf8("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return df.withColumns({"host": ascii_lower(host), "path": path})


def _rule_to_struct(rule: UrlRule) -> Column:
    return F.struct(
        *(F.lit(value).alias(name) for name, value in rule._asdict().items())
    )


def _matches_rule(rule: Column) -> Column:
    dotted_host, rule_suffix = (
        F.concat(F.lit("."), host) for host in (F.col("host"), rule["host"])
    )
    return dotted_host.endswith(rule_suffix) & F.col("path").startswith(rule["path"])


def _with_features(df: DataFrame, output_col: str, num_features: int) -> DataFrame:
    ngrams_col = unique_column_name(df, "grams")
    ngrams_df = df.withColumn(
        ngrams_col, F.concat(_char_ngrams("host"), _char_ngrams("path"))
    )
    hashing_tf = HashingTF(
        inputCol=ngrams_col, outputCol=output_col, numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(ngrams_df).drop(ngrams_col)


def _char_ngrams(col_name: str) -> Column:
    """Return a column's character n-grams, each prefixed with the column name.

    The value is lowercased and wrapped in boundary markers, and all digits are normalised to 0.
    """

    def extract_ngrams(text: Column) -> Column:
        # A lookahead finds overlapping n-grams in one pass, regardless of text length.
        ngrams = (
            F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in NGRAM_SIZES
        )
        return F.transform(
            F.concat(*ngrams), lambda ngram: F.concat(F.lit(col_name), ngram)
        )

    return bind_once(
        F.concat(
            F.lit("^"), F.regexp_replace(F.lower(col_name), r"\d", "0"), F.lit("$")
        ),
        extract_ngrams,
    )


def _with_score(df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    if model is None:
        return df.withColumn("block_score", F.lit(0.0))
    features_col = unique_column_name(df, "features")
    probability_col = unique_column_name(df, "chances")
    scorer = (
        model.copy().setFeaturesCol(features_col).setProbabilityCol(probability_col)
    )
    scorer.setRawPredictionCol("").setPredictionCol("")
    scored_df = scorer.transform(_with_features(df, features_col, model.numFeatures))
    return scored_df.withColumn(
        "block_score", vector_to_array(probability_col)[1]
    ).drop(features_col, probability_col)
