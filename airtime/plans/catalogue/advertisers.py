"""Match encodings to advertisers using the CRM's advertiser rules."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.numbers import total
from airtime.functions.text import split_code_list
from airtime.operators.joins import lookup_join
from airtime.plans.catalogue.accounts import link_accounts
from airtime.plans.catalogue.encodings import derive_codes, get_latest_versions
from airtime.plans.crm.objects import get_advertiser_rules
from airtime.sources.tables import RawTables


class MatchTier(NamedTuple):
    """A match type and its equality conditions, mapping encoding columns to rule columns."""

    match_type: str
    compares: dict[str, str]


# Match types in descending order of priority. Rules of any other type are ignored.
# `listed_code` is an element of the rule's exploded product code list.
MATCH_TIERS = (
    MatchTier(
        "encoding_product_code_multiple",
        {"format_id": "format_id", "product_code": "listed_code"},
    ),
    MatchTier(
        "encoding_product_code",
        {"format_id": "format_id", "product_code": "enc_product_code"},
    ),
    MatchTier(
        "encoding_product_code_ignore_format", {"product_code": "enc_product_code"}
    ),
    MatchTier(
        "encoding_advertiser",
        {"format_id": "format_id", "advertiser": "enc_advertiser"},
    ),
    MatchTier("encoding_advertiser_ignore_format", {"advertiser": "enc_advertiser"}),
    MatchTier("encoding_format", {"format_id": "format_id"}),
)

# The distinct sets of encoding columns that the tiers match on, and the union of those sets.
_MATCH_COLUMN_SETS = tuple(dict.fromkeys(tuple(tier.compares) for tier in MATCH_TIERS))
MATCH_COLUMNS = tuple(
    dict.fromkeys(name for column_set in _MATCH_COLUMN_SETS for name in column_set)
)


def match_advertisers(
    encodings: DataFrame,
    rules: DataFrame,
    account_scoped: bool = False,
    *,
    codes_from: DataFrame | None = None,
) -> DataFrame:
    """Add the advertiser from each encoding's highest-priority matching rule, or nulls if none.

    Matching runs on distinct code combinations, which are then joined back to the encodings once.
    `codes_from` is an optional superset of the encodings that is cheaper to scan for those codes.
    """
    keys = ["sfdc_account_id", *MATCH_COLUMNS] if account_scoped else MATCH_COLUMNS
    codes = (encodings if codes_from is None else codes_from).select(*keys).distinct()
    return lookup_join(
        encodings,
        match_codes_to_rules(codes, rules, account_scoped),
        keys,
        nulls_match=True,
    )


def match_codes_to_rules(
    codes: DataFrame, rules: DataFrame, account_scoped: bool = False
) -> DataFrame:
    """Add the highest-priority matching rule's advertiser to distinct rows with `MATCH_COLUMNS`.

    Ties within a tier go to the lowest ID. With `account_scoped`, only rules for the row's own
    `sfdc_account_id` apply. The selected rule's account is added as `rule_account_id`. Rules are
    deduplicated by join key first, then all tiers are matched in a single join.
    """
    scope_columns = ["sfdc_account_id"] if account_scoped else []
    join_keys = (
        F.expr(_build_join_key_sql(index, scope_columns, columns))
        for index, columns in enumerate(_MATCH_COLUMN_SETS)
    )
    exploded_keys = F.posexplode_outer(F.array_compact(F.array(*join_keys))).alias(
        "_probe", "key"
    )
    candidates = lookup_join(
        codes.select("*", exploded_keys),
        _select_best_rule_per_key(rules, scope_columns),
        "key",
    )

    # Keeping the first exploded row is enough to preserve codes that match no rule.
    candidates = candidates.filter(
        F.col("rule").isNotNull() | (F.zeroifnull("_probe") == 0)
    )
    best_matches = candidates.groupBy(*codes.columns).agg(F.min("rule").alias("rule"))
    return best_matches.select(*codes.columns, "rule.*").drop("_tier")


def matched_encodings(tables: RawTables) -> DataFrame:
    """Return each encoding's latest version with its codes and advertiser, regardless of status."""
    versions = derive_codes(tables["encodings"])
    rules = get_advertiser_rules(tables["crm_records"])
    return match_advertisers(get_latest_versions(versions), rules, codes_from=versions)


def compute_rule_match_stats(rules: DataFrame, matched: DataFrame) -> DataFrame:
    """Count rules, applied rules and matched encodings per match type, plus the total rule count."""
    match_counts = matched.groupBy("sfdc_advertiser_id").agg(F.count("*").alias("won"))
    stats = (
        rules.join(match_counts, "sfdc_advertiser_id", "left")
        .groupBy("match_type")
        .agg(
            F.count("*").alias("rules"),
            F.count("won").alias("winning_rules"),
            total("won").alias("encodings_won"),
        )
    )
    total_rules = rules.select(F.count("*")).scalar().alias("total_rules")
    return stats.select(
        "match_type", "rules", total_rules, "winning_rules", "encodings_won"
    )


def find_unmatched_advertisers(
    matched: DataFrame, linked_formats: DataFrame
) -> DataFrame:
    """Count unmatched encodings per format, with the format's account and lowest unmatched ID."""
    unmatched = matched.filter(
        F.col("sfdc_advertiser_id").isNull() & F.col("format_id").isNotNull()
    )
    unmatched_counts = unmatched.groupBy("format_id").agg(
        F.count("*").alias("unmatched_encodings"),
        F.min("encoding_id").alias("first_encoding_id"),
    )
    format_accounts = linked_formats.select(
        "format_id", "format_name", "sfdc_account_id", "sfdc_account_name"
    )
    return unmatched_counts.join(format_accounts, "format_id", "left").select(
        *format_accounts.columns, "unmatched_encodings", "first_encoding_id"
    )


def advertiser_match(spark: SparkSession, source: str) -> DataFrame:
    """Return every encoding with the advertiser, match type and rate card of its matching rule."""
    return matched_encodings(RawTables(spark, source)).select(
        "encoding_id",
        "format_id",
        "product_code",
        "advertiser",
        "sfdc_advertiser_id",
        "sfdc_advertiser_name",
        "match_type",
        "sfdc_rate_card_id",
    )


def advertiser_rule_census(spark: SparkSession, source: str) -> DataFrame:
    """Report how many rules each match type has and how many were applied to an encoding."""
    tables = RawTables(spark, source)
    return compute_rule_match_stats(
        get_advertiser_rules(tables["crm_records"]), matched_encodings(tables)
    )


def unmatched_advertiser_formats(
    spark: SparkSession, source: str, *, matched: DataFrame | None = None
) -> DataFrame:
    """Return the formats that need an advertiser rule before they can be billed.

    Pass `matched` to reuse existing match results instead of recomputing them.
    """
    tables = RawTables(spark, source)
    linked_formats = link_accounts(tables["formats"], tables["crm_records"])
    return find_unmatched_advertisers(
        matched_encodings(tables) if matched is None else matched, linked_formats
    )


def _build_join_key_sql(
    column_set_index: int, scope_columns: Sequence[str], columns: Iterable[str]
) -> str:
    """Build SQL for a composite key of `scope_columns` and `columns`, null if any part is null.

    Keys cannot collide: scope values are length-prefixed and the only other free text comes last.
    """
    parts = [
        column_set_index,
        *(f"length({name})" for name in scope_columns),
        *scope_columns,
        *columns,
    ]
    return "concat({})".format(", ':', ".join(f"string({part})" for part in parts))


def _select_best_rule_per_key(
    rules: DataFrame, scope_columns: Sequence[str]
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{tier.match_type}' THEN named_struct('tier', {rank}, 'key', "
        f"{_build_join_key_sql(_MATCH_COLUMN_SETS.index(tuple(tier.compares)), scope_columns, tier.compares.values())})"
        for rank, tier in enumerate(MATCH_TIERS)
    )
    exploded_rules = rules.withColumn(
        "listed_code", F.explode_outer(split_code_list("product_code_list"))
    )
    keyed_rules = exploded_rules.withColumn(
        "claim", F.expr(f"CASE match_type {when_clauses} END")
    )
    rule = F.struct(
        F.col("claim.tier").alias("_tier"),
        "sfdc_advertiser_id",
        "sfdc_advertiser_name",
        "match_type",
        "sfdc_rate_card_id",
        F.col("sfdc_account_id").alias("rule_account_id"),
    )
    return keyed_rules.groupBy("claim.key").agg(F.min(rule).alias("rule"))
