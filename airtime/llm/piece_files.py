"""Load a SentencePiece model file into lookup tables for encoding and decoding."""

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from airtime.llm.pieces import NO_MERGE, SPACE_MARKER, PieceModel, pack_pair

DEFAULT_MODEL = "piece_bpe_32k.model"

_Piece = ModelProto.SentencePiece


def read_piece_model(path: str | None = None) -> PieceModel:
    """Read a `.model` file, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    The file is only needed on the driver. Raises `ValueError` if the model uses features that
    `PieceModel` does not support.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    model = ModelProto.FromString(Path(path).read_bytes())
    _validate_model(model)
    piece_ids = {
        (piece.type, piece.piece): piece_id
        for piece_id, piece in enumerate(model.pieces)
    }
    vocab = {
        text: piece_id
        for (kind, text), piece_id in piece_ids.items()
        if kind == _Piece.NORMAL
    }
    vocab_size = len(model.pieces)

    def to_symbol(text: str) -> int | None:
        return vocab.get(text, vocab_size + ord(text) if len(text) == 1 else None)

    splits = (
        (to_symbol(text[:i]), to_symbol(text[i:]), piece_id)
        for text, piece_id in vocab.items()
        for i in range(1, len(text))
    )
    left, right, merged = np.array([split for split in splits if None not in split]).T
    ranks = np.unique([-piece.score for piece in model.pieces], return_inverse=True)[1]
    char_ids = {
        ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
    }
    return PieceModel(
        size=vocab_size,
        bos_id=model.trainer_spec.bos_id,
        eos_id=model.trainer_spec.eos_id,
        adds_space=model.normalizer_spec.add_dummy_prefix,
        characters=np.array(list(char_ids)),
        character_ids=np.array(list(char_ids.values())),
        neighbours=np.unique(
            [pack_pair(ord(a), ord(b)) for text in vocab for a, b in pairwise(text)]
        ),
        pairs=pack_pair(left, right),
        ranks=np.append(ranks[merged], NO_MERGE),
        merged=merged,
        byte_ids=np.array(
            [piece_ids[_Piece.BYTE, f"<0x{byte:02X}>"] for byte in range(256)]
        ),
        surfaces=_build_surface_table(model),
    )


def _validate_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    types = {piece.type for piece in model.pieces}
    requirements = {
        "be of type BPE": trainer.model_type == TrainerSpec.BPE,
        "have byte fallback": trainer.byte_fallback,
        "leave characters as they are": not normaliser.precompiled_charsmap,
        "keep repeated spaces": not normaliser.remove_extra_whitespaces,
        "have no user-defined or unused pieces": not types
        & {_Piece.USER_DEFINED, _Piece.UNUSED},
        "have spaces only at the start of a piece": not any(
            SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER) for piece in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")


def _build_surface_table(model: ModelProto) -> pa.Array:
    """Build the decoding table: all pieces' bytes, then their start-of-text forms, then U+FFFD."""

    def decode_piece(piece: _Piece, prefix: str) -> bytes:
        if piece.type == _Piece.BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        special_surfaces = {
            _Piece.CONTROL: "",
            _Piece.UNKNOWN: model.trainer_spec.unk_surface,
        }
        text = piece.piece.removeprefix(prefix).replace(SPACE_MARKER, " ")
        return special_surfaces.get(piece.type, text).encode()

    dummy_prefix = SPACE_MARKER * model.normalizer_spec.add_dummy_prefix
    surfaces = [
        decode_piece(piece, prefix)
        for prefix in ("", dummy_prefix)
        for piece in model.pieces
    ]
    return pa.array([*surfaces, "�".encode()])
