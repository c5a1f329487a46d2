"""Vectorised character operations on a batch of texts stored as one array of code points."""

import unicodedata
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from airtime.llm.batches import offsets, mix64

# Character classes. Classes up to DIGIT are word characters; caseless letters count as LOWER.
LOWER, UPPER, DIGIT, STOP, PUNCTUATION, SYMBOL, SPACE, NEWLINE = KINDS = range(8)

# Sentence terminators, and the other ASCII punctuation used in ordinary prose.
_SENTENCE_TERMINATORS = ".!?…。！？।؟"
_PROSE_PUNCTUATION = ",;:'\"()-"

_BMP_SIZE = 0x10000
_HASH_BASE = 0x9E3779B97F4A7C15


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    if category[0] in "LM":
        return UPPER if character.isupper() else LOWER
    if category[0] == "N":
        return DIGIT
    if character in _SENTENCE_TERMINATORS:
        return STOP
    is_prose = (
        character in _PROSE_PUNCTUATION if character.isascii() else category[0] == "P"
    )
    return PUNCTUATION if is_prose else SYMBOL


_CHAR_KIND_TABLE = np.array(
    [_classify_char(chr(code)) for code in range(_BMP_SIZE)], np.uint8
)
_LOWERCASE_TABLE = np.array(
    [ord(chr(code).lower()[0]) for code in range(_BMP_SIZE)], np.uint16
)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


class CharacterBatch:
    """The concatenated code points of several texts, each followed by a newline.

    Characters outside the Basic Multilingual Plane, such as emoji, all count as the same symbol.
    """

    def __init__(self, texts: Sequence[str]):
        self.count = len(texts)
        self.starts = offsets([len(text) + 1 for text in texts])
        self.codes = to_code_points("\n".join([*texts, ""]))

    @cached_property
    def kinds(self) -> np.ndarray:
        """The character class of each code point."""
        return _CHAR_KIND_TABLE.take(self.codes, mode="clip")

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of letters and digits."""
        return find_runs(self.kinds <= DIGIT)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive rolling hash of each span, in constant time per span."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.codes)
        terms = np.full(size + 1, _HASH_BASE, np.uint64).cumprod()
        terms[1:] *= _LOWERCASE_TABLE.take(self.codes, mode="clip")
        return (
            terms.cumsum(),
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod(),
        )
