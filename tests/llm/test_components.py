"""Test connected components against a union-find reference implementation."""

import random

import pytest

from airtime.llm.components import connected_components
from tests.build import make_df
from tests.compare import values
from tests.llm.brute_force import classes


@pytest.mark.parametrize("merge_partitions", ["true", "false"])
def test_assigns_min_id_in_chain_star_and_random_graphs(
    spark, configure, merge_partitions
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": merge_partitions})
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(-50, 100)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2500, n) for n in range(2000, 3000)] + [(7, 8)] * 3
    edges += [
        (rng.randrange(4000, 4300), rng.randrange(4000, 4300)) for _ in range(200)
    ]
    expected = classes(list({node for edge in edges for node in edge}), edges)
    result_df = connected_components(
        make_df("a long, b long", *edges, (None, 5000), (5001, 5001))
    )
    assert values(result_df) == [
        (node, min_id) for node, _, min_id in expected if min_id < node
    ]


def test_empty_edge_list_returns_no_rows(spark):
    assert values(connected_components(make_df("a long, b long"))) == []
