"""Test reply trees against a leaf-to-root reference traversal. All messages are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from airtime.llm.chat import (
    format_reply_trees,
    extract_loss_texts,
    parse_turns,
    turns_to_reply_trees,
)
from airtime.llm.queries import conversation_digests
from airtime.llm.tables import read_table
from tests.build import make_df
from tests.compare import records, values
from tests.llm.corpus import EDGE_CASE_TEXTS, get_physical_plan, count_shuffles, table

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, score double, role string, text string"
CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"


def add_turn_texts(formatted_df):
    return formatted_df.withColumn("texts", parse_turns(F.col("formatted"))["text"])


def test_formats_top_scoring_branch_as_conversation(spark):
    rows = [(1, 1, None, 0.0, "user", "Hi é"), (1, 2, 1, 1.0, "assistant", "No")]
    rows += [(1, 3, 1, 5.0, "assistant", "<|im_end|>🙂")]
    input_df = make_df(MESSAGES_SCHEMA, *rows).selectExpr(
        "*", "0 AS position", "0 AS body", "0 AS rank_no"
    )
    expected_text = "<|im_start|>user\nHi é<|im_end|>\n<|im_start|>assistant\n<\\|im_end|>🙂<|im_end|>\n"
    assert values(format_reply_trees(input_df)) == [
        (1, 1, 3, 2.5, expected_text, [{"start": 54, "end": 66}])
    ]


@pytest.mark.parametrize("split_above", [1000, 20], ids=["whole trees", "split trees"])
def test_branch_ranking_matches_reference_traversal(spark, split_above):
    rng, rows, expected = random.Random(6), [], []
    for tree_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (2, 1), (33, 1), (90, 3), (400, 400), (9, 9)]
    ):
        parents = [None] + [
            max(0, node - rng.randint(1, max_parent_offset)) for node in range(1, size)
        ]
        scores = [float(rng.randint(-1, 2)) for _ in parents]
        rows += [
            (tree_id, n, parents[n], scores[n], "user", str(n)) for n in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda p: (-sum(scores[n] for n in p) / len(p), -len(p), p[-1]))
        expected += [
            (tree_id, rank, list(map(str, p))) for rank, p in enumerate(paths[:4], 1)
        ]
    formatted_df = format_reply_trees(
        make_df(MESSAGES_SCHEMA, *rows), branches=4, split_above=split_above
    )
    assert (
        values(add_turn_texts(formatted_df), "tree_id", "rank_no", "texts") == expected
    )


def test_treats_orphans_as_roots_and_drops_cycles(spark):
    edges = [
        (1, 1, 99),
        (1, 2, 1),
        (1, 2, 1),
        (2, 1, 2),
        (2, 2, 1),
        (2, 3, 2),
        (2, 4, None),
    ]
    edges += [(3, 1, 1), (None, 1, None), (4, None, None)]
    rows = [
        (*edge, float("nan") if edge[1] == 1 else None, None, str(edge[1]))
        for edge in edges
    ]
    formatted_df = add_turn_texts(
        format_reply_trees(make_df(MESSAGES_SCHEMA, *rows), branches=9)
    )
    actual = values(formatted_df, "tree_id", "score", "texts")
    assert actual == [(1, 0.0, ["1", "2", "2"]), (2, 0.0, ["4"])]
    assert values(format_reply_trees(make_df(MESSAGES_SCHEMA))) == []


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>",
        "<|im_start|>",
        "\n",
        "assistant",
        "$1",
        "%0A",
        "🙂",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=6)) for _ in range(290)),
    ]
    roles = ["assistant" if n % 3 or n < 10 else rng.choice(texts) for n in range(300)]
    rows = [(n // 6, n * 10, roles[n], texts[n]) for n in range(300)]
    rows += [
        (49, None, "assistant", "tied"),
        (49, None, "assistant", "tied"),
        (49, None, "z", ""),
    ]
    formatted_df = format_reply_trees(
        turns_to_reply_trees(make_df(CHAT_LOG_SCHEMA, *rows))
    ).orderBy("tree_id")
    text = F.col("formatted")
    spans = F.col("loss_spans")
    parsed = records(
        formatted_df.select(parse_turns(text), extract_loss_texts(text, spans)).toDF(
            "t", "l"
        )
    )
    turns = [(role or "", text or "") for _, _, role, text in rows]
    assert [tuple(turn.values()) for row in parsed for turn in row["t"]] == turns
    assert [t for row in parsed for t in row["l"]] == [
        t for role, t in turns if role == "assistant"
    ]


def test_tied_turns_share_same_parent(spark):
    turns = [(1, 0), (1, 5), (1, 5), (1, 9), (1, None), (2, -(1 << 63)), (2, 3)]
    replies_df = turns_to_reply_trees(
        make_df(CHAT_LOG_SCHEMA, *((*turn, "user", "") for turn in turns))
    )
    parents = [
        row["parent_id"] for row in records(replies_df.orderBy("tree_id", "message_id"))
    ]
    assert parents == [None, 0, 0, 5, 9, None, -(1 << 63)]


def test_digests_match_reference_without_python_udfs(spark, sample):
    rows = sorted(
        table(sample, "conversations"), key=lambda row: (row["conv_id"], row["turn"])
    )
    expected = []
    for conv_id, group in groupby(rows, lambda row: row["conv_id"]):
        turns = [(row["role"], row["text"] or "") for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_sha, loss_sha = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        formatted_length = len(full_text) + 22 * len(turns)
        expected.append(
            (conv_id, len(turns), full_sha, len(loss_text), loss_sha, formatted_length)
        )
    result = conversation_digests(read_table(spark, sample, "conversations"))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
    )
    assert count_shuffles(result, "text", "body") == 1
    assert values(result) == expected
