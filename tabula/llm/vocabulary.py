"""The pieces of a public SentencePiece vocabulary, as plain values for tasks."""

from __future__ import annotations

import os
from typing import NamedTuple

MODEL_FILE = "piece_bpe_32k.model"
#: How SentencePiece writes a blank.
BLANK = "▁"


class Vocabulary(NamedTuple):
    """Pieces by id, their scores (higher merges first), and the ids of the 256 single bytes."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    ordinary: list[bool]


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Read a model file on the driver; by default the one in the folder TOKENIZER_DIR names."""
    import sentencepiece

    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    return Vocabulary(
        [model.id_to_piece(i) for i in ids],
        [model.get_score(i) for i in ids],
        [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
        [not s for s in special],
    )
