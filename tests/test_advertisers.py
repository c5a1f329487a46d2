"""Test advertiser matching against a brute-force evaluation of every rule on every encoding."""

import random
from itertools import product

import pytest

from airtime.plans.catalogue.advertisers import match_advertisers
from airtime.plans.crm.objects import get_advertiser_rules
from tests.build import make_df, record
from tests.compare import values

FORMATS = [1, 11, 2, 3, None]
ACCOUNTS = ["A", "1", None]

# Codes that would collide with each other, or with a format ID, if join keys were naively concatenated.
CODES = ["", "1", ":1:1", "1:1:", "a", "A", " a", None]


def get_match_tier(
    rule: dict, format_id: int, product_code: str, advertiser: str
) -> int | None:
    def field_matches(field: str, value: object) -> bool:
        return value is not None and rule[field] == value

    by_format = field_matches("format_id__c", format_id)
    code_list = rule["product_code_list__c"]
    by_list = code_list is not None and product_code in code_list.replace(
        '"', ""
    ).split(",")
    by_product = field_matches("enc_product_code__c", product_code)
    by_advertiser = field_matches("enc_advertiser__c", advertiser)
    tiers = {
        "encoding_product_code_multiple": by_format and by_list,
        "encoding_product_code": by_format and by_product,
        "encoding_product_code_ignore_format": by_product,
        "encoding_advertiser": by_format and by_advertiser,
        "encoding_advertiser_ignore_format": by_advertiser,
        "encoding_format": by_format,
    }
    return (
        list(tiers).index(rule["match_type__c"])
        if tiers.get(rule["match_type__c"])
        else None
    )


@pytest.mark.parametrize("account_scoped", [False, True])
def test_selects_highest_priority_tier_then_lowest_rule_id(spark, account_scoped):
    rng = random.Random(5)
    match_types = (
        "encoding_product_code_multiple encoding_product_code encoding_product_code_ignore_format "
        "encoding_advertiser encoding_advertiser_ignore_format encoding_format Clone"
    ).split()
    rules = [
        record(
            f"R{rng.random()}",
            "advertiser",
            match_type__c=match_type,
            account__c=rng.choice(ACCOUNTS),
            format_id__c=rng.choice(FORMATS),
            enc_product_code__c=rng.choice(CODES),
            enc_advertiser__c=rng.choice(CODES),
            product_code_list__c=rng.choice(['"a", a', "1,", "A,A", None]),
        )
        for match_type in [*match_types, None] * 5
    ]
    encodings = list(enumerate(product(ACCOUNTS, FORMATS, CODES, CODES)))

    best_matches = []
    for _, (account, *codes) in encodings:
        scoped_rules = (
            r
            for r in rules
            if not account_scoped or (account and r["account__c"] == account)
        )
        candidates = [
            (get_match_tier(rule, *codes), rule["id"]) for rule in scoped_rules
        ]
        best_matches.append(
            min((c for c in candidates if c[0] is not None), default=(None, None))
        )
    assert {tier for tier, _ in best_matches} == {None, *range(6)}

    schema = "n int, sfdc_account_id string, format_id long, product_code string, advertiser string"
    matched_df = match_advertisers(
        make_df(schema, *((n, *columns) for n, columns in encodings)),
        get_advertiser_rules(make_df("crm_records", *rules)),
        account_scoped,
    )
    expected = [(n, rule_id) for n, (_, rule_id) in enumerate(best_matches)]
    assert values(matched_df, "n", "sfdc_advertiser_id") == expected
