"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtime.llm.jaccard import JaccardJoin, drop_near_duplicates
from airtime.llm.queries import text_duplicates
from airtime.llm.signatures import signatures
from tests.build import make_df
from tests.compare import values
from tests.llm.brute_force import classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    get_physical_plan,
    count_shuffles,
    table,
    words,
)


def make_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def linked(sets: dict[int, set], threshold: str) -> dict[tuple[int, int], float]:
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    overlaps = (
        ((a, b), len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    sizes = (
        ((a, b), n, len(sets[a]) + len(sets[b]) - n) for (a, b), n in overlaps if n
    )
    return {
        pair: n / union
        for pair, n, union in sizes
        if n * denominator >= union * numerator
    }


def generate_near_duplicates() -> list[str | None]:
    """Generate near-duplicate groups large enough for every arity, with boilerplate and short texts."""
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, "A b", "a\tB ", "a b c", "É x", "é x"]
    footer = words(rng, 12)
    for length, count in [
        (3, 20),
        (8, 30),
        (33, 25),
        (66, 320),
        (130, 40),
        (600, 3),
        (20, 2),
    ]:
        base = words(rng, length)
        for _ in range(count):
            tokens = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                position = rng.randrange(len(tokens) + 1)
                tokens[position : position + rng.randint(0, 1)] = words(
                    rng, rng.randint(0, 1)
                )
            texts.append(" ".join(tokens + footer * (rng.random() < 0.3)))
    return texts + [" ".join(words(rng, 5) + footer) for _ in range(50)]


@pytest.mark.parametrize("width, threshold", [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_edges_and_components_match_brute_force(spark, width, threshold):
    texts = generate_near_duplicates()
    sets = {n: make_shingles(text, width) for n, text in enumerate(texts)}
    expected = linked(sets, threshold)
    join = JaccardJoin(
        documents(texts),
        width,
        float(threshold),
        chunk_bytes=30_000,
        tile_weight=50_000,
    )
    result_df = join.classes()
    assert values(result_df, "doc_id", "n_links", "component_id") == classes(
        list(sets), expected
    )
    assert values(result_df, "doc_id", "n_shingles") == [
        (n, len(shingles)) for n, shingles in sets.items()
    ]
    assert values(join.components()) == values(result_df.drop("n_links"))

    representatives = dict(values(join.members(), "doc_id", "representative_id"))
    expected_pairs = {
        (*sorted((representatives[a], representatives[b])), similarity)
        for (a, b), similarity in expected.items()
    }
    assert values(join.pairs()) == sorted(
        pair for pair in expected_pairs if pair[0] != pair[1]
    )


@settings(max_examples=400, deadline=None)
@given(st.integers(1, 300), st.integers(30, 100), st.integers(1, 12), st.randoms())
def test_sets_barely_meeting_threshold_share_a_signature(
    n_common, percent, min_level, rng
):
    threshold = Fraction(percent, 100)
    n_different = int(n_common / threshold) - n_common
    np_rng = np.random.default_rng(rng.getrandbits(32))
    tokens = np.sort(np_rng.integers(0, 1 << 64, n_common + n_different, np.uint64))
    levels = np.sort(np_rng.integers(min_level, 13, len(tokens)))
    # Worst case: the sets differ only in their rarest tokens.
    side = np.append(
        1 + (np_rng.random(n_different) < rng.random()), np.zeros(n_common)
    )
    signature_sets = [
        set(signatures(tokens[mask], levels[mask], int(mask.sum()), threshold))
        for mask in (side != 1, side != 2)
    ]
    assert signature_sets[0] & signature_sets[1]


def test_frequent_tokens_match_only_in_combination_and_at_linear_cost():
    rng = np.random.default_rng(0)
    left, right = np.sort(rng.integers(1, 1 << 64, (2, 20_000), np.uint64))
    left[0] = right[0] = 0
    for level, should_match in [(1, True), (6, False), (12, False)]:
        levels = np.full(20_000, level)
        a, b = (
            signatures(tokens, levels, 20_000, Fraction(9, 10))
            for tokens in (left, right)
        )
        assert bool(set(a) & set(b)) == should_match and len(a) < 20_000


def test_clusters_near_duplicates_without_all_pairs_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("tiles have met")

    rng = random.Random(9)
    base, texts = words(rng, 400), []
    for _ in range(3000):
        edits = dict(zip(rng.sample(range(400), 3), words(rng, 3)))
        texts.append(
            " ".join(edits.get(position, word) for position, word in enumerate(base))
        )
    monkeypatch.setattr("airtime.llm.jaccard._verify", fail_if_called)
    assert (
        values(JaccardJoin(documents(texts), 3, 0.9).components(), "component_id")
        == [0] * 3000
    )


def test_jaccard_threshold_is_inclusive(spark):
    texts = [" ".join("abcdefghijkl"[:size]) for size in (9, 10, 12)]
    result_df = JaccardJoin(documents(texts), 1, 0.9).classes()
    assert values(result_df) == [
        (0, 9, 1, 0, True),
        (1, 10, 1, 0, False),
        (2, 12, 0, 2, True),
    ]


def test_compares_long_texts_without_truncation(spark):
    rng = random.Random(2)
    prefix, suffix, other_suffix = (
        words(rng, count) for count in (150_000, 50_000, 50_000)
    )
    texts = [
        " ".join(tokens)
        for tokens in (prefix + suffix, prefix + suffix[5:], prefix + other_suffix)
    ]
    assert values(drop_near_duplicates(documents(texts)), "doc_id") == [0, 2]


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (3, None),
        (4, None),
        (None, "a"),
        (None, "a"),
    ]
    input_df = make_df("doc_id long, text string", *rows)
    expected = [(None, "a"), (None, "a"), (1, "a"), (3, None), (4, None)]
    assert values(drop_near_duplicates(input_df)) == expected
    assert_preserves_columns(
        drop_near_duplicates, input_df, "stays count place kept chunk key n_shingles"
    )
    assert values(drop_near_duplicates(documents([]))) == []


def test_texts_with_unique_ids_are_filtered_without_a_shuffle(spark):
    deduplicated_df = drop_near_duplicates(documents(["a", "A", "b"]))
    assert count_shuffles(deduplicated_df, "text") == 0
    assert values(deduplicated_df) == [(0, "a"), (2, "b")]


def test_partially_deduplicates_before_shuffle_with_broadcast_disabled(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_df = make_df(
        "doc_id long, text string", *[(1, "a")] * 500, (1, "c"), (2, "a"), (3, "b")
    )
    deduplicated_df = drop_near_duplicates(input_df, broadcast_limit=0)
    assert re.search("WindowGroupLimit.*Partial", get_physical_plan(deduplicated_df))
    assert "Broadcast" not in get_physical_plan(deduplicated_df)
    assert values(deduplicated_df) == [(1, "a"), (1, "c"), (3, "b")]


def test_query_matches_brute_force_on_sample(spark, sample):
    sets = {
        row["doc_id"]: make_shingles(row["text"], 3)
        for row in table(sample, "documents")
    }
    expected = classes(list(sets), linked(sets, "0.9"))
    actual = values(text_duplicates(spark, sample))
    assert actual == [
        (n, len(sets[n]), min_id, n == min_id) for n, _, min_id in expected
    ]
