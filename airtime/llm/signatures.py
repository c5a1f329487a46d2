"""Prefix-filter signatures from token combinations (Wang, Xiao, Qin et al., SIGMOD 2016).

Tokens are sorted by ascending frequency. At similarity threshold t, at most n - ceil(t * n) of a
set's n tokens can be missing from a similar set. Tokens are partitioned into groups, each with an
arity k: 1 for rare tokens, and 2 or 3 for frequent ones, which alone would generate too many
candidates. Two sets that share fewer than k tokens of a group differ in all but at most k - 1 of
its tokens. The prefix is therefore extended until its groups account for more than n - ceil(t * n)
differences, which guarantees that similar sets share a full k-token combination. These combinations
are the signatures.
"""

import math
from fractions import Fraction

import numpy as np

from airtime.llm.batches import offsets, parent_indices, concat_ranges, mix64

# Tokens above these frequency levels (over 16 and 256 documents) use arity 2 and 3, respectively.
ARITY_LEVELS = (4, 8)


def min_overlap(size: int | np.ndarray, threshold: Fraction) -> int | np.ndarray:
    """Return the minimum number of tokens a set of `size` must share with any similar set."""
    return -(-size * threshold.numerator // threshold.denominator)


def signatures(
    tokens: np.ndarray, levels: np.ndarray, size: int, threshold: Fraction
) -> np.ndarray:
    """Compute the signatures of a set of `size` tokens, of which only `tokens` occur in other sets.

    `tokens` must be sorted by `levels`, then by value. Two sets are matched in the power-of-two
    size band of the smaller one, so a set just above a band boundary also emits signatures for the
    band below.
    """
    overlap = min_overlap(size, threshold)
    bands = (1 << power for power in range(overlap.bit_length() - 1, size.bit_length()))
    required_coverage = len(tokens) - overlap + 1
    return np.concatenate(
        [
            _band_signatures(tokens, levels, required_coverage, band, threshold)
            for band in bands
        ]
    )


def _band_signatures(
    tokens: np.ndarray,
    levels: np.ndarray,
    required_coverage: int,
    band: int,
    threshold: Fraction,
) -> np.ndarray:
    # Larger sets use more groups, which keeps the number of combinations proportional to set size.
    # Arity is capped so that even the smallest set in the band has a long enough prefix.
    num_groups = max(1, math.floor((1 - threshold) * band))
    slack = min_overlap(band, threshold) - 1
    max_arity = max(
        k
        for k in range(1, len(ARITY_LEVELS) + 2)
        if num_groups * math.comb(k, 2) <= slack
    )
    arity = np.minimum(np.searchsorted(ARITY_LEVELS, levels) + 1, max_arity)
    salted = mix64(tokens + band)
    if arity[required_coverage - 1] == 1:
        return salted[:required_coverage]

    group_ids = arity * num_groups + (salted % num_groups).astype(np.int64)
    group_order = np.argsort(group_ids, kind="stable")
    rank_in_group = np.empty(len(tokens), np.int64)
    rank_in_group[group_order] = (
        np.arange(len(tokens)) - offsets(np.bincount(group_ids))[group_ids[group_order]]
    )
    last_idx = np.flatnonzero(rank_in_group >= arity - 1)[required_coverage - 1]
    prefix = group_order[group_order <= last_idx]
    return _combination_sums(salted[prefix], group_ids[prefix], arity[prefix])


def _combination_sums(
    tokens: np.ndarray, group_ids: np.ndarray, arity: np.ndarray
) -> np.ndarray:
    """Sum each combination of `arity` tokens within a group. Tokens must be sorted by group."""
    remaining_in_group = (
        np.searchsorted(group_ids, group_ids, side="right")
        - np.arange(len(group_ids))
        - 1
    )
    sums = tokens
    last_idx = np.arange(len(tokens))
    results = []
    for k in range(1, arity.max() + 1):
        results.append(sums[arity[last_idx] == k])
        num_extensions = remaining_in_group[last_idx] * (arity[last_idx] > k)
        sums = sums[parent_indices(num_extensions)]
        last_idx = concat_ranges(last_idx + 1, num_extensions)
        sums = sums + tokens[last_idx]
    return np.concatenate(results)
