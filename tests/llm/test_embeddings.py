"""Test near-duplicate vector detection against the full cosine similarity matrix."""

import numpy as np
import pytest

from airtime.llm.embeddings import find_near_duplicate_vectors, find_similar_pairs
from airtime.llm.queries import embedding_duplicates
from tests.build import make_df
from tests.compare import values
from tests.llm.brute_force import classes
from tests.llm.corpus import table

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_duplicates(
    ids: list[int], vectors: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels == labels[:, None]
    )
    components = classes(
        ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(is_similar, 1))))
    )
    return [
        (node, degree, min_id, node == min_id) for node, degree, min_id in components
    ]


@pytest.mark.parametrize("length, tile_rows", [(48, 100), (48, 4096), (2, 150)])
def test_edges_and_components_match_brute_force(spark, length, tile_rows):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(150, length)) * np.linspace(2, 0.2, length)
    # A third of the vectors share one centroid, and about half of the nearby pairs meet the threshold.
    vectors = centroids[rng.integers(-75, 150, 1500).clip(0)]
    vectors += rng.normal(size=vectors.shape) * 0.17
    vectors[:100] = vectors[100:110].repeat(10, axis=0)
    labels = (rng.random(1500) < 0.2).astype(int)
    ids = rng.permutation(1500).tolist()
    input_df = make_df(SCHEMA, *zip(ids, vectors.tolist(), labels.tolist()))
    result_df = find_near_duplicate_vectors(
        input_df, within="label", tile_rows=tile_rows
    )
    assert values(result_df) == brute_force_duplicates(ids, vectors, labels)


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    rows = [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0] * 200_000, 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 1e-302], 1),
        (31, [1e-300, 1e-302], 1),
    ]
    rows += [(40, [1.0, 0.0, 0.0], 1), (41, [5.0, 0.0, 0.1], 1), (None, [1.0, 0.0], 1)]
    input_df = make_df(SCHEMA, *rows).selectExpr(
        "*", "1 AS key", "2 AS block", "3 AS vector"
    )
    assert values(find_near_duplicate_vectors(input_df, within="label")) == [
        (None, 0, None, True),
        *singletons,
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert values(find_near_duplicate_vectors(make_df(SCHEMA))) == []


def test_cosine_threshold_is_inclusive():
    left = np.array([[1.0, 0.0]])
    right = np.array([[3.0, 4.0], [3.0, 4.0000001]])
    assert [
        indices.tolist() for indices in find_similar_pairs(left, right, np.eye(2), 0.6)
    ] == [[0], [0]]


def test_early_pruning_keeps_vectors_similar_only_in_trailing_dimensions():
    vectors = np.zeros((3, 100))
    vectors[:2, 99], vectors[0, 0], vectors[2, 98] = 1, 0.1, 1
    pair_indices = find_similar_pairs(vectors[:1], vectors[1:], np.eye(100), 0.98)
    assert [indices.tolist() for indices in pair_indices] == [[0], [0]]


def test_query_matches_brute_force_on_sample(spark, sample):
    ids, vectors, labels = zip(*(row.values() for row in table(sample, "embeddings")))
    expected = brute_force_duplicates(ids, np.array(vectors), np.array(labels))
    assert values(embedding_duplicates(spark, sample)) == expected
