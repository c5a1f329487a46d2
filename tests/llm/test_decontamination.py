"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from airtime.llm.decontamination import drop_contaminated, mark_contamination
from airtime.llm.queries import benchmark_overlap
from tests.build import make_df
from tests.compare import records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    get_physical_plan,
    table,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen"


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_matches(texts: list[tuple], items: list[tuple]) -> list[tuple]:
    windows = defaultdict(set)
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            windows[tokens[start : start + 13]].add(item_id)
    lengths, results = set(map(len, windows)), []
    for doc_id, text in texts:
        tokens, hits, ids = split(text), set(), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if matched_ids := windows.get(tokens[start : start + length]):
                    hits.update(range(start, start + length))
                    ids |= matched_ids - {None}
        results.append(
            (
                doc_id,
                len(tokens),
                len(hits),
                sorted(ids),
                20 * len(hits) >= max(len(tokens), 1),
            )
        )
    return sorted(results)


@pytest.mark.parametrize("broadcast_limit", [0, 100_000])
def test_finds_all_window_occurrences(spark, broadcast_limit):
    rng = random.Random(8)
    items = [words(rng, length) for length in [*range(16), 25, 60]]
    # With a tiny vocabulary, k-grams repeat and tie for the minimum hash.
    items += [rng.choices("ab", k=length) for length in (11, 13, 14, 40)] + [["c"] * 20]
    texts = [*EDGE_CASE_TEXTS, "c " * 12, "C," * 50]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(20)]
    for _ in range(300):
        tokens = []
        for item in rng.choices(items, k=rng.randint(1, 3)):
            start = rng.choice([0, 0, rng.randint(0, len(item))])
            tokens += words(rng, rng.choice([0, 1, 200]))
            tokens += item[start : start + rng.randint(9, 30)]
        texts.append(rng.choice([" ", "_", ", \n"]).join(tokens).title())
    rows = [(n, " ".join(item)) for n, item in enumerate(items)]
    rows += [(3, PASSAGE), (99, None), rows[14], (None, "é")]
    marked_df = mark_contamination(
        documents(texts), make_df(ITEMS_SCHEMA, *rows), broadcast_limit=broadcast_limit
    )
    actual = values(marked_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert actual == brute_force_matches(list(enumerate(texts)), rows)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    texts = [f"{PASSAGE} {'x ' * 247}", f"{PASSAGE} {'x ' * 248}", PASSAGE[4:], None]
    clean_df = drop_contaminated(documents(texts), make_df(ITEMS_SCHEMA, (1, PASSAGE)))
    assert clean_df.columns == ["doc_id", "text"] and values(clean_df, "doc_id") == [
        1,
        2,
        3,
    ]


def test_merges_adjacent_spans_and_matches_at_end_of_long_text(spark):
    text = f"{PASSAGE} {PASSAGE} {' '.join(words(random.Random(1), 300_000))} {PASSAGE}"
    marked_df = mark_contamination(
        documents([text]), make_df(ITEMS_SCHEMA, (1, PASSAGE), (2, PASSAGE))
    )
    spans = [{"start": 0, "end": 26}, {"start": 300_026, "end": 300_039}]
    assert records(marked_df.select("spans", "item_ids")) == [
        {"spans": spans, "item_ids": [1, 2]}
    ]


def test_handles_duplicate_rows_empty_tables_and_extra_columns(spark):
    items_df = make_df(ITEMS_SCHEMA, (1, PASSAGE))
    rows = [(None, PASSAGE), (None, "x"), (1, PASSAGE), (1, PASSAGE), (1, "x")]
    input_df = make_df("doc_id long, text string", *rows)
    hits = values(mark_contamination(input_df, items_df), "doc_id", "n_hit")
    assert hits == [(None, 0), (None, 13), (1, 0), (1, 13), (1, 13)]
    assert (
        values(mark_contamination(input_df, make_df(ITEMS_SCHEMA)), "n_hit") == [0] * 5
    )
    assert values(mark_contamination(documents([]), items_df)) == []
    assert_preserves_columns(
        lambda df: mark_contamination(df, items_df),
        input_df,
        "document shared _key_0 fields",
    )
    assert_preserves_columns(
        lambda df: drop_contaminated(df, items_df), input_df, "row n_words contaminated"
    )


def test_query_matches_brute_force_on_sample_without_python_udfs(spark, sample):
    texts = [(row["doc_id"], row["text"]) for row in table(sample, "documents")]
    items = [tuple(row.values()) for row in table(sample, "benchmark")]

    def hash_ids(ids: list[int]) -> str:
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    expected = [
        (*row, len(ids), hash_ids(ids), contaminated)
        for *row, ids, contaminated in brute_force_matches(texts, items)
    ]
    result_df = benchmark_overlap(spark, sample)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    assert values(result_df) == expected and any(row[-1] for row in expected)
