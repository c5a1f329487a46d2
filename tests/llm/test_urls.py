"""Test rule-based and model-based URL classification. All sites are fictitious."""

import random

import pytest

from airtime.llm.queries import URL_RULES
from airtime.llm.urls import UrlRule, fit_url_model, classify_urls
from tests.build import make_df
from tests.compare import values
from tests.llm.corpus import (
    assert_preserves_columns,
    collect_ordered,
    get_physical_plan,
    words,
)

LABELLED_URLS_SCHEMA = "url string, verdict string"


def pages(urls):
    return make_df("page_id long, url string", *enumerate(urls))


def generate_labelled_urls(rng: random.Random, count: int) -> list[tuple[str, str]]:
    rows = []
    for _ in range(count):
        parts = words(rng, 3)
        verdict = rng.choice(["allow", "block"])
        if verdict == "block":
            parts[rng.randrange(3)] += rng.choice(["casino", "pills"])
        rows.append(("https://{}-{}.example/{}/7".format(*parts), verdict))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "allow"), ("http://casino.example", None), ("", "maybe")]
    return fit_url_model(
        make_df(
            LABELLED_URLS_SCHEMA,
            *generate_labelled_urls(random.Random(1), 300),
            *edge_cases,
        ).coalesce(1)
    )


def test_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://example.com/de/#/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://org/fr/a://b": ("org", "/fr/a://b", "org/fr/", "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://É.planet/\n": ("É.planet", "/\n", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(pages(cases), None, URL_RULES)
    actual = values(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == list(cases.values())


def test_model_classifies_unseen_urls(model):
    urls, verdicts = zip(*generate_labelled_urls(random.Random(2), 400))
    classified_df = classify_urls(pages(urls), model)
    assert (
        sum(
            a == b
            for a, b in zip(
                collect_ordered(classified_df, "verdict", "page_id"), verdicts
            )
        )
        >= 390
    )
    assert "Exchange" not in get_physical_plan(
        classified_df
    ) and "Python" not in get_physical_plan(classified_df)


def test_rules_override_model_and_first_rule_wins_ties(model):
    rules = [UrlRule("allow", "example", "/ok"), UrlRule("block", "example", "/ok")]
    input_df = pages(
        ["http://pills-casino.example/ok", "http://pills-casino.example/no"]
    )
    assert collect_ordered(
        classify_urls(input_df, model, rules), "verdict", "page_id"
    ) == ["allow", "block"]


def test_scores_edge_case_urls(model):
    input_df = pages([None, None, "", "://", "http://é.example/" + "é/" * 200_000])
    assert all(
        0 <= score <= 1
        for score in values(classify_urls(input_df, model), "block_score")
    )
    assert values(classify_urls(pages([]), model)) == []
    column_names = "features grams chances label prediction probability rawPrediction"
    assert_preserves_columns(
        lambda df: classify_urls(df, model, URL_RULES), pages(["a://b"]), column_names
    )


@pytest.mark.parametrize("verdicts", [[], ["block"]])
def test_empty_or_single_class_labels_yield_constant_verdict(spark, verdicts):
    model = fit_url_model(
        make_df(LABELLED_URLS_SCHEMA, *(("a://b", verdict) for verdict in verdicts))
    )
    assert values(classify_urls(pages(["c://d"]), model), "verdict") == (
        verdicts or ["allow"]
    )
