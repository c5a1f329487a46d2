"""Secret detection using regex rules and token formats inferred from labelled examples.

The rules rely on a keyword or a known prefix. The automata also detect standalone tokens: every
long run of token characters is a candidate, and is flagged if it is far more likely under a learned
format than under a background model of ordinary words, numbers and identifiers.
"""

import pickle
import re
import string
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.automata import CHAR_CLASSES, Automaton, infer_automaton
from airtime.llm.batches import apply_in_batches, offsets, concat_ranges
from airtime.llm.characters import CharacterBatch, to_code_points, find_runs
from airtime.llm.columns import sanitize_utf8
from airtime.llm.credentials import generate_fake_credentials
from airtime.operators.ranking import top_k_per_group


class SecretRule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    The secret is the last capture group of `pattern`, or the full match if there are no groups, and
    must be at least `shortest` characters long. `hint` is a cheap prefilter regex that must match
    every text containing such a secret.
    """

    kind: str
    pattern: str
    shortest: int
    hint: str


class SecretSpan(NamedTuple):
    """The location of a secret as code point offsets, with `end` exclusive."""

    kind: str
    start: int
    end: int


_KEYWORD_PATTERN = "(?i)(password|passwd|secret|token|api_?key)"

# Match values assigned to credential keywords, access key IDs, and long hexadecimal strings.
SECRET_RULES = (
    SecretRule(
        "assign",
        _KEYWORD_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        _KEYWORD_PATTERN,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 18, "AKIA"),
    SecretRule("hex", "[0-9a-f]{16,}", 16, "[0-9a-f]{16}"),
)

# Alphabet and minimum length for candidate tokens and training examples.
TOKEN_CHARACTERS = string.digits + string.ascii_letters + "+/_-"
MIN_TOKEN_LENGTH = 16

# Transition probabilities (in percent) between digits, lowercase, uppercase and symbols in ordinary
# text. The first matrix models plain words and numbers, and the second models camel case.
_BACKGROUND_MODELS = (
    ((90, 3, 3, 4), (3, 90, 3, 4), (3, 3, 90, 4), (20, 50, 20, 10)),
    ((90, 2, 6, 2), (1, 82, 15, 2), (1, 93, 5, 1), (10, 20, 65, 5)),
)

# Under the background models, words and identifiers cost fewer bits per character than this.
_MAX_BACKGROUND_BITS_PER_CHAR = 5.7

_IS_TOKEN_CHAR = np.isin(np.arange(129), to_code_points(TOKEN_CHARACTERS))
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

Formats = Mapping[str, Automaton]


def learn_formats(
    credentials: DataFrame, *, max_examples: int = 400, min_examples: int = 20
) -> Formats:
    """Infer one automaton per `kind` from the `value` column of labelled credentials.

    Each kind is fitted on the executors to at most `max_examples` distinct values, sampled by hash.
    Nulls, values that are not valid candidate tokens, and kinds with fewer than `min_examples` are
    ignored. Empty input yields no formats, in which case detection uses only the regex rules.
    """

    def fit_batch(examples: pa.Array) -> pa.Array:
        automata = map(infer_automaton, examples.to_pylist())
        # Serialize only the fields, because an executor may be unable to import the class.
        return pa.array(
            [pickle.dumps(vars(automaton)) for automaton in automata], pa.binary()
        )

    token_pattern = f"\\A[{TOKEN_CHARACTERS}]{{{MIN_TOKEN_LENGTH},}}\\z"
    valid_df = (
        credentials.select("kind", "value")
        .dropna()
        .filter(F.col("value").rlike(token_pattern))
    )
    hashed_df = valid_df.distinct().withColumn("draw", F.xxhash64("value"))
    sampled_df = top_k_per_group(hashed_df, ["kind"], ["draw", "value"], max_examples)
    grouped_df = sampled_df.groupBy("kind").agg(
        F.sort_array(F.collect_list("value")).alias("values")
    )
    eligible_df = grouped_df.filter(F.size("values") >= min_examples)
    fitted_df = eligible_df.select(
        "kind", apply_in_batches(fit_batch, F.col("values"), "binary")
    )
    return {
        kind: Automaton(**pickle.loads(fields))
        for kind, fields in sorted(fitted_df.collect())
    }


def learn_corpus_formats(documents: DataFrame) -> Formats:
    """Learn the formats of well-known credentials and of those the rules find in `documents`."""
    return learn_formats(
        generate_fake_credentials(documents.sparkSession).union(
            extract_labelled_secrets(documents)
        )
    )


def extract_labelled_secrets(documents: DataFrame) -> DataFrame:
    """Extract assigned values and access keys as training examples for `learn_formats`.

    Each `value` gets a `kind` made of its rule and length, such as `assign_40`. Training on these
    lets corpus-specific tokens be detected even without a keyword. Low-entropy values such as
    `your_password_here` are excluded so that plain words are not learned as a format.
    """

    def extract_batch(texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        examples: list[list[tuple[str, str]]] = [[] for _ in strings]
        for row, (kind, start, end) in _match_rules(texts, strings, SECRET_RULES[:2]):
            if _is_high_entropy(value := strings[row][start:end]):
                examples[row].append((f"{kind}_{len(value)}", value))
        return pa.array(
            examples, pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
        )

    schema = "array<struct<kind: string, value: string>>"
    examples_df = documents.select(
        apply_in_batches(extract_batch, sanitize_utf8("text"), schema).alias("found")
    )
    return examples_df.select(F.inline("found"))


def scan_secrets(
    documents: DataFrame,
    formats: Formats,
    min_bits: float = 20.0,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace a `secrets` column listing the secrets found in each row's full `text`.

    Each entry is a `SecretSpan`. Spans are sorted by start, then in `SECRET_RULES` order, and spans
    from different rules may overlap. A candidate token is reported under its most likely format if
    that format is at least 2 ** `min_bits` times as likely as the background model and no rule
    match covers the token. Null text yields no secrets. Does not trigger a shuffle.

    With `whole_matches`, a rule's span covers the full regex match, so an assignment's span starts
    at the keyword rather than at the value.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _find_secret_spans(
                texts, texts.to_pylist(), formats, min_bits, whole_matches
            ),
            _SPANS_TYPE,
        )

    schema = "array<struct<kind: string, start: int, end: int>>"
    return documents.withColumn(
        "secrets", apply_in_batches(scan_batch, sanitize_utf8("text"), schema)
    )


def redact_secrets(
    documents: DataFrame,
    formats: Formats,
    min_bits: float = 20.0,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret that `scan_secrets` detects in `text` with `replacement`.

    Overlapping spans are merged and replaced once. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        spans_by_row = _find_secret_spans(texts, strings, formats, min_bits)
        return pa.array(
            [_redact_spans(*pair, replacement) for pair in zip(strings, spans_by_row)],
            pa.string(),
        )

    # The UDF returns null for unchanged texts to avoid serializing them back from Python.
    redacted_text = apply_in_batches(redact_batch, sanitize_utf8("text"), "string")
    return documents.withColumn("text", F.coalesce(redacted_text, "text"))


def _find_secret_spans(
    texts: pa.Array,
    strings: Sequence[str],
    formats: Formats,
    min_bits: float,
    whole_matches: bool = False,
) -> list[list[SecretSpan]]:
    batch = CharacterBatch(strings)
    spans_by_row: list[list[SecretSpan]] = [[] for _ in strings]
    covered = np.zeros(len(batch.codes), bool)
    for row, span in _match_rules(texts, strings, SECRET_RULES, whole_matches):
        spans_by_row[row].append(span)
        covered[batch.starts[row] :][span.start : span.end] = True
    for kind, start, end in _match_formats(batch.codes, formats, min_bits):
        if not covered[start:end].all():
            row = batch.text_at(start)
            spans_by_row[row].append(
                SecretSpan(kind, start - batch.starts[row], end - batch.starts[row])
            )
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _match_rules(
    texts: pa.Array,
    strings: Sequence[str],
    rules: Sequence[SecretRule],
    whole_matches: bool = False,
) -> Iterator[tuple[int, SecretSpan]]:
    for rule in rules:
        pattern = re.compile(rule.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.hint)
        ).to_pylist():
            for match in pattern.finditer(strings[row]):
                start, end = match.span(pattern.groups)
                if end - start >= rule.shortest:
                    yield row, SecretSpan(
                        rule.kind, match.start() if whole_matches else start, end
                    )


def _match_formats(
    codes: np.ndarray, formats: Formats, min_bits: float
) -> Iterator[SecretSpan]:
    starts, ends = find_runs(_IS_TOKEN_CHAR.take(codes, mode="clip"))
    starts, ends = (
        bounds[ends - starts >= MIN_TOKEN_LENGTH] for bounds in (starts, ends)
    )
    if not formats or not len(starts):
        return
    kinds, log_probs = _most_likely_format(codes, starts, ends, formats)
    for idx in np.flatnonzero(
        log_probs - _background_log_prob(codes, starts, ends) >= min_bits
    ):
        yield SecretSpan(kinds[idx], starts[idx], ends[idx])


def _most_likely_format(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, formats: Formats
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's best kind and log2 probability among formats allowing its length."""
    kinds = np.empty(len(starts), object)
    best_log_probs = np.full(len(starts), -np.inf)
    length_order = np.argsort(ends - starts)
    length_bounds = [
        (automaton.lengths.start, automaton.lengths.stop)
        for automaton in formats.values()
    ]
    for kind, (lo, hi) in zip(
        formats, np.searchsorted((ends - starts)[length_order], length_bounds)
    ):
        if lo < hi:
            indices = length_order[lo:hi]
            log_probs = formats[kind].likelihoods(codes, starts[indices], ends[indices])
            kinds[indices[log_probs > best_log_probs[indices]]] = kind
            best_log_probs[indices] = np.maximum(best_log_probs[indices], log_probs)
    return kinds, best_log_probs


def _background_log_prob(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each candidate's log2 probability under the best-fitting background model."""
    classes = [*CHAR_CLASSES, TOKEN_CHARACTERS.lstrip("".join(CHAR_CLASSES))]
    class_lookup = np.zeros(128, np.int8)
    for class_id, chars in enumerate(classes):
        class_lookup[to_code_points(chars)] = class_id
    class_ids = class_lookup[codes[concat_ranges(starts, ends - starts)]]
    token_offsets = offsets(ends - starts)[:-1]
    class_sizes = np.array([len(chars) for chars in classes])
    log_probs = np.log2(np.array(_BACKGROUND_MODELS) / 100 / class_sizes)[
        :, np.roll(class_ids, 1), class_ids
    ]
    log_probs[:, token_offsets] = -np.log2(
        len(classes) * class_sizes[class_ids[token_offsets]]
    )
    return np.add.reduceat(log_probs, token_offsets, axis=1).max(axis=0)


def _is_high_entropy(value: str) -> bool:
    (log_prob,) = _background_log_prob(
        to_code_points(value), np.array([0]), np.array([len(value)])
    )
    return -log_prob > _MAX_BACKGROUND_BITS_PER_CHAR * len(value)


def _redact_spans(
    text: str, spans: Sequence[SecretSpan], replacement: str
) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None
