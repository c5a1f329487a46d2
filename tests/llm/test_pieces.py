"""Test token encoding and decoding against the sentencepiece library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from airtime.llm import pieces
from airtime.llm.piece_files import DEFAULT_MODEL, read_piece_model
from airtime.llm.pieces import decode_ids, encode_texts
from airtime.llm.queries import token_round_trip
from tests.build import make_df
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    collect_ordered,
    get_physical_plan,
    table,
)

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "a",
    "aa",
    "the",
    "\n",
    "\t",
    "=",
    "-",
    "<s>",
    "é",
    "語",
    "\U0010ffff",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=40).map(
    "".join
)
TOKEN_IDS = st.sampled_from(
    [0, 1, 2, 35, 259, 264, 28705, 198, 172, 229, 153, 132]
) | st.integers(0, 300)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def model() -> pieces.PieceModel:
    return read_piece_model()


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, max_size=5), bos=st.booleans(), eos=st.booleans())
def test_encode_matches_sentencepiece(model, library, texts, bos, eos):
    expected = [library.encode(text, add_bos=bos, add_eos=eos) for text in texts]
    assert model.encode(pa.array(texts, pa.string()), bos, eos).to_pylist() == expected


@settings(max_examples=300, deadline=None)
@given(lists=st.lists(st.lists(TOKEN_IDS, max_size=8), max_size=5))
def test_decode_matches_sentencepiece(model, library, lists):
    decoded = model.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in lists]


@pytest.mark.parametrize("longest", [0, 512, 10_000])
def test_round_based_and_heap_based_merges_agree_on_long_runs(
    model, library, monkeypatch, longest
):
    monkeypatch.setattr(pieces, "LONGEST_IN_ROUNDS", longest)
    random_text = "".join(random.Random(1).choices("aeinrst", k=3000))
    texts = [
        " " * 1001,
        "a" * 1003,
        "=" * 700 + "-" * 701,
        random_text,
        "x" + " " * 600 + "the",
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_edge_case_and_long_texts_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, " " * 100_000, "the words go on " * 70_000, "x", "x"]
    result_df = decode_ids(encode_texts(documents(texts), model), model)
    assert collect_ordered(result_df, "ids") == library.encode(
        [text or "" for text in texts], add_eos=True
    )
    assert collect_ordered(result_df, "decoded") == [text or "" for text in texts]
    assert decode_ids(encode_texts(documents([]), model), model).collect() == []
    assert_preserves_columns(
        lambda df: encode_texts(df, model), documents(["a"]), "decoded fields"
    )


def test_invalid_token_ids_decode_to_null(spark, model):
    id_lists = [None, [], [264, None], [32_000], [-1], [264]]
    decoded_df = decode_ids(
        make_df("doc_id long, ids array<long>", *enumerate(id_lists)), model
    )
    assert collect_ordered(decoded_df, "decoded") == ["", "", None, None, None, "a"]


def test_rejects_model_with_unsupported_normalizer_settings(library, tmp_path):
    modified_proto = ModelProto.FromString(library.serialized_model_proto())
    modified_proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "changed.model").write_bytes(modified_proto.SerializeToString())
    with pytest.raises(ValueError, match="keep repeated spaces"):
        read_piece_model(str(tmp_path / "changed.model"))


def test_query_hashes_match_sentencepiece_on_sample(spark, sample, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode(row["text"] or "", add_eos=True)
        texts = (" ".join(map(str, ids)), library.decode(ids))
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    result_df = token_round_trip(spark, sample)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 2 and "Exchange" not in get_physical_plan(result_df)
    assert values(result_df) == sorted(
        map(build_expected_row, table(sample, "documents"))
    )
