"""Probabilistic automata for string formats, inferred from examples.

The examples are loaded into a prefix tree. Level by level, two states are merged if a Hoeffding
test cannot distinguish their suffix distributions (Carrasco and Oncina, 1994). Only states of equal
depth are merged (Ron, Singer and Tishby, 1995), so an automaton preserves the fixed prefixes,
separators and lengths of its format while generalising over the random parts.

States at `LOOP_DEPTH` have self-loops that count and score all remaining characters. This allows
examples of any length while keeping the automaton size and recursion depth bounded.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Classes of interchangeable characters. Every other ASCII character forms its own class.
CHAR_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)

# Number of leading characters modelled with position-specific states.
LOOP_DEPTH = 200

_CLASS_BY_CHAR = {chr(code): chr(code) for code in range(128)} | {
    c: s for s in CHAR_CLASSES for c in s
}
_END_SYMBOL = ""


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton stored as transition tables indexed by state and ASCII code.

    `successors` holds the next state and `bits` the transition's log2 probability. `end_bits` holds
    the log2 probability of ending in each state. State 0 is the start state. `lengths` ranges from
    the shortest example length to the longest.
    """

    successors: np.ndarray
    bits: np.ndarray
    end_bits: np.ndarray
    lengths: range

    def likelihoods(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log2 probability of each span of ASCII `codes`, vectorized across spans."""
        result = np.full(len(starts), -np.inf)
        active, pos = np.arange(len(starts)), starts
        state, log_prob = np.zeros(len(starts), np.int64), np.zeros(len(starts))
        for _ in range(LOOP_DEPTH):
            if not len(active):
                break
            ended = pos == ends[active]
            result[active[ended]] = log_prob[ended] + self.end_bits[state[ended]]
            still_active = ~ended & (log_prob > -np.inf)
            active, pos, state, log_prob = (
                values[still_active] for values in (active, pos, state, log_prob)
            )
            log_prob = log_prob + self.bits[state, codes[pos]]
            state, pos = self.successors[state, codes[pos]], pos + 1
        for index, suffix_start, loop_state, prefix_log_prob in zip(
            active, pos, state, log_prob
        ):
            suffix_log_prob = self.bits[
                loop_state, codes[suffix_start : ends[index]]
            ].sum(dtype=float)
            result[index] = (
                prefix_log_prob + suffix_log_prob + self.end_bits[loop_state]
            )
        return result


class _State:
    """A prefix tree node with next-symbol counts (including end of string) and child states."""

    __slots__ = ("counts", "children")

    def __init__(self) -> None:
        self.counts: Counter[str] = Counter()
        self.children: dict[str, _State] = {}

    def resembles(self, other: "_State", margin: float) -> bool:
        """Check recursively that character and class frequencies are within the Hoeffding bound."""
        self_total = self.counts.total()
        other_total = other.counts.total()
        bound = margin * (self_total**-0.5 + other_total**-0.5)
        if bound >= 1:
            return True
        frequency_diffs: Counter[str] = Counter()
        for symbol in self.counts | other.counts:
            for group in {symbol, _CLASS_BY_CHAR.get(symbol, _END_SYMBOL)}:
                frequency_diffs[group] += (
                    self.counts[symbol] / self_total
                    - other.counts[symbol] / other_total
                )
        shared_symbols = self.children.keys() & other.children.keys()
        return all(abs(diff) <= bound for diff in frequency_diffs.values()) and all(
            self.children[symbol].resembles(other.children[symbol], margin)
            for symbol in shared_symbols
        )

    def absorb(self, other: "_State") -> None:
        """Merge the subtree of `other` into this state."""
        self.counts.update(other.counts)
        for symbol, child in other.children.items():
            if self.children.setdefault(symbol, child) is not child:
                self.children[symbol].absorb(child)


def infer_automaton(examples: Sequence[str], significance: float = 0.001) -> Automaton:
    """Infer an automaton from ASCII `examples`. A lower `significance` merges more states."""
    root = _State()
    for example in examples:
        state = root
        for symbol in example[:LOOP_DEPTH]:
            state.counts[symbol] += 1
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.counts.update(example[LOOP_DEPTH:])
        state.counts[_END_SYMBOL] += 1

    margin = math.sqrt(math.log(2 / significance) / 2)
    states, level = [], [root]
    while level:
        states += level
        level = _merge_children(level, margin)
    for state in states:
        if not state.children:
            state.children = {
                symbol: state for symbol in state.counts if symbol != _END_SYMBOL
            }
    lengths = [len(example) for example in examples]
    return _build_automaton(
        states, range(min(lengths, default=0), max(lengths, default=-1) + 1)
    )


def _merge_children(parents: list[_State], margin: float) -> list[_State]:
    """Merge compatible children of `parents`, most frequent first, and return the merged states."""
    edges = [
        (parent, symbol) for parent in parents for symbol in sorted(parent.children)
    ]
    merged_states: list[_State] = []
    for parent, symbol in sorted(edges, key=lambda edge: -edge[0].counts[edge[1]]):
        child = parent.children[symbol]
        if merge_target := next(
            (state for state in merged_states if state.resembles(child, margin)), None
        ):
            merge_target.absorb(child)
            parent.children[symbol] = merge_target
        else:
            merged_states.append(child)
    return merged_states


def _build_automaton(states: list[_State], lengths: range) -> Automaton:
    """Convert state counts to transition tables.

    When several characters of a class were observed, additive smoothing gives the unseen characters
    of that class a nonzero probability.
    """
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    successors = np.zeros((len(states), 128), np.int32)
    weights = np.zeros((len(states), 128))
    for state, state_id in state_ids.items():
        for char_class in {_CLASS_BY_CHAR[symbol] for symbol in state.children}:
            observed = [symbol for symbol in char_class if symbol in state.children]
            default_child = state.children[max(observed, key=state.counts.get)]
            pseudocount = (len(observed) - 1) / len(char_class)
            for symbol in char_class:
                successors[state_id, ord(symbol)] = state_ids[
                    state.children.get(symbol, default_child)
                ]
                weights[state_id, ord(symbol)] = state.counts[symbol] + pseudocount
    end_counts = np.array([state.counts[_END_SYMBOL] for state in states])
    totals = np.maximum(weights.sum(axis=1) + end_counts, 1)
    with np.errstate(divide="ignore"):
        log_probs = np.log2(weights / totals[:, None]).astype(np.float32)
        return Automaton(successors, log_probs, np.log2(end_counts / totals), lengths)
