"""Tests for join, sequence, interval and statistics operators against brute-force results."""

import math
import random
import statistics
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from airtime.operators.calendars import join_broadcast_calendar
from airtime.operators.distributions import kde_mode, build_histogram, scale_min_max
from airtime.operators.intervals import join_intervals
from airtime.operators.joins import lookup_join, semi_join, anti_join, with_group_totals
from airtime.operators.lineage import resolve_roots
from airtime.operators.ranking import keep_earliest, sort_rows, top_k, top_k_per_group
from airtime.operators.sequences import pair_consecutive_rows, add_row_numbers
from tests.build import at, make_calendar, make_df
from tests.compare import records, values

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(params=[0.0, 0.02, 1.0], ids=["no cuts", "a few cuts", "many cuts"])
def any_cuts(request, monkeypatch):
    monkeypatch.setattr("airtime.operators.sequences.DRAW_RATE", request.param)


def nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def test_lookup_join_suffixes_or_drops_conflicting_columns():
    fact_df = make_df(
        "k int, name string", (1, "fact"), (2, "lonely"), (None, "keyless")
    )
    dimension_df = make_df(
        "k int, name string", (1, "dimension"), (None, "never matched")
    )
    assert lookup_join(fact_df, dimension_df, "k").columns == ["k", "name"]
    assert values(lookup_join(fact_df, dimension_df, "k", suffix="_2")) == [
        (None, "keyless", None),
        (1, "fact", "dimension"),
        (2, "lonely", None),
    ]


def test_semi_and_anti_joins_treat_null_keys_as_unmatched():
    left_df = make_df("k int", (1,), (2,), (None,))
    right_df = make_df("j int", (1,), (1,), (None,))
    assert values(semi_join(left_df, right_df, {"k": "j"}), "k") == [1]
    assert values(anti_join(left_df, right_df, {"k": "j"}), "k") == [None, 2]


def test_group_totals_treat_null_as_a_group():
    df = make_df("k int, n int", (1, 1), (None, 2), (None, 3))
    totals_df = with_group_totals(df, {("k",): [F.sum("n").alias("total")]})
    assert values(totals_df) == [(None, 2, 5), (None, 3, 5), (1, 1, 1)]


def test_keep_earliest_retains_ties_and_drops_exact_duplicates():
    df = make_df(
        "k int, t int, v int", (1, 1, 1), (1, 1, 1), (1, 1, 2), (1, 2, 3), (None, 0, 4)
    )
    assert values(keep_earliest(df, ["k"], "t"), "v") == [1, 2]


def test_sorting_and_pagination_put_nulls_last():
    df = make_df("k int, n int", (1, None), (1, 3), (1, 2), (2, 1))
    assert [row["n"] for row in records(sort_rows(df, ["n"]))] == [1, 2, 3, None]
    assert values(top_k(df, ["-n"], k=2, offset=1), "n") == [1, 2]
    assert values(top_k_per_group(df, ["k"], ["-n"], k=5, offset=1)) == [
        (1, None, 3),
        (1, 2, 2),
    ]


@pytest.mark.usefixtures("any_cuts")
def test_row_numbers_are_independent_of_chunk_boundaries():
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, None, n]), rng.choice(["a", "b", None]), n)
        for n in range(900)
    ]
    key_counts, expected = Counter(), {}
    for key, _, n in sorted(rows, key=lambda row: nulls_first(row[1:])):
        key_counts[key] += 1
        expected[n] = key_counts[key]

    df = make_df("k int, name string, n int", *rows)
    numbered_df = add_row_numbers(df, ["k"], ["name", "n"], "place")
    assert values(numbered_df, "n", "place") == sorted(expected.items())


@pytest.mark.usefixtures("any_cuts")
@pytest.mark.parametrize("repeats", [True, False])
def test_consecutive_pairs_are_independent_of_chunk_boundaries(repeats):
    rng = random.Random(2)
    column_choices = (
        [1] * 20 + [None] * 10 + list(range(10)),
        [None, *range(60)],
        ["a", None],
    )
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(600)]
    rows += [(1, 30, "a")] * 300
    expected = [
        (*row, *previous[1:])
        for _, group in groupby(sorted(rows, key=nulls_first), lambda row: row[0])
        for previous, row in pairwise(group)
        if repeats or previous != row
    ]
    df = make_df("k int, t int, v string", *rows)
    pairs_df = pair_consecutive_rows(df, ["k"], ["t", "v"], repeats=repeats)
    assert Counter(values(pairs_df)) == Counter(expected)


def test_consecutive_pairs_are_preserved_when_duplicates_exceed_chunk_size(spark):
    duplicates_df = spark.range(250_001).select(
        F.lit("gateway").alias("k"), (F.col("id") * 0).alias("t")
    )
    assert pair_consecutive_rows(duplicates_df, ["k"], ["t"]).count() == 250_000


def test_interval_join_matches_nested_loop_join():
    rng = random.Random(3)
    lengths = [-1, 0, 1, 511, 512, 2**15, 2**15 + 1, 2**22, 2**32]
    starts = [rng.randint(-2000, 2000) for _ in range(60)]
    intervals = [(rng.choice([1, 2, None]), s, s + rng.choice(lengths)) for s in starts]
    points = [
        (k, bound + offset)
        for k, *bounds in intervals
        for bound in bounds
        for offset in (-1, 0, 1)
    ]
    expected = [
        (key, time, start, end)
        for key, time in points
        for interval_key, start, end in intervals
        if key is not None and key == interval_key and start <= time <= end
    ]
    joined_df = join_intervals(
        make_df("k int, t bigint", *points),
        make_df("k int, a bigint, z bigint", *intervals),
        ["k"],
        at="t",
        start="a",
        end="z",
    )
    assert values(joined_df) == sorted(expected)


def test_broadcast_week_ends_just_before_monday():
    timestamps = [
        at("2024-01-07 23:59:59.999999"),
        at("2024-01-08"),
        at("2005-01-01"),
        None,
    ]
    df = make_df("n int, t timestamp", *enumerate(timestamps))
    weeks_df = make_df("broadcast_weeks", *make_calendar())
    joined_df = join_broadcast_calendar(df, "t", weeks_df, ["bcw_id"], how="left")
    assert values(joined_df, "n", "bcw_id") == [
        (0, "w00"),
        (1, "w01"),
        (2, None),
        (3, None),
    ]


def test_resolve_roots_handles_long_chains_missing_parents_and_cycles():
    chain = [(0, None)] + [(n, n - 1) for n in range(1, 70)]
    unrooted = [
        (100, 999),
        (101, 100),
        (200, 200),
        (300, 301),
        (301, 302),
        (302, 300),
        (303, 300),
    ]
    resolved_df = resolve_roots(
        make_df("id bigint, parent bigint", *chain, *unrooted), "id", "parent"
    )
    assert values(resolved_df) == [
        *((n, "rooted", 0, n) for n in range(70)),
        (100, "broken", 100, 0),
        (101, "broken", 100, 1),
        *((n, "loop", None, None) for n in (200, 300, 301, 302, 303)),
    ]


def test_histogram_includes_empty_bins_and_last_bin_is_right_inclusive():
    df = make_df("k int, bin int, n int", (1, 0, 2), (1, 2, 1), (1, 3, 4))
    assert values(
        build_histogram(df, ["k"], F.col("bin"), "n", 3), "bin_no", "bin_count"
    ) == [
        (0, 2),
        (1, 0),
        (2, 5),
    ]


def test_scale_min_max_returns_zero_for_constant_column():
    assert values(scale_min_max(make_df("n int", (2,), (3,), (6,)), "n", "s"), "s") == [
        0,
        0.25,
        1,
    ]
    assert values(scale_min_max(make_df("n int", (2,), (2,)), "n", "s"), "s") == [0, 0]


def peak_on_the_whole_grid(sample: list[int]) -> float:
    if len(set(sample)) == 1:
        return sample[0]
    twice_kernel_variance = 2 * (statistics.stdev(sample) * len(sample) ** -0.2) ** 2
    grid = [-600 + k * 1200 / 1199 for k in range(1200)]
    densities = [
        sum(math.exp(-((x - value) ** 2) / twice_kernel_variance) for value in sample)
        for x in grid
    ]
    max_density = max(densities)
    return next(
        x for x, density in zip(grid, densities) if density >= max_density * (1 - 1e-9)
    )


def compute_density_peaks(*samples: dict[int, int]) -> list[float]:
    rows = [(n, list(sample.items())) for n, sample in enumerate(samples)]
    df = make_df("n int, sample array<struct<value: bigint, count: bigint>>", *rows)
    return [
        peak for _, peak in values(df.select("n", kde_mode("sample", -600, 600, 1200)))
    ]


def test_kde_mode_matches_exhaustive_grid_search():
    rng = random.Random(4)
    samples = [
        [7],
        [7, 7],
        [-300, 300],
        [-600, -599],
        [600, 600, 599],
        [-400] * 9 + [400] * 9,
    ]
    for _ in range(150):
        centres, width = rng.choices(range(-550, 550), k=rng.randint(1, 3)), rng.choice(
            [1, 50]
        )
        size = rng.randint(2, 12)
        samples.append(
            [rng.choice(centres) + rng.randint(-width, width) for _ in range(size)]
        )
    assert compute_density_peaks(*map(Counter, samples)) == list(
        map(peak_on_the_whole_grid, samples)
    )


def test_kde_mode_with_tiny_bandwidth_returns_grid_point_nearest_any_value():
    peaks = compute_density_peaks({100: 10**9, 99: 1}, {100: 10**9, 101: 1})
    assert peaks == pytest.approx([99.583, 100.584], abs=1e-3)
