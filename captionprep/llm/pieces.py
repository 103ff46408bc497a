"""The vocabulary of a SentencePiece model file."""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple

SPACE = "▁"  # stands for a space inside pieces


class Vocabulary(NamedTuple):
    ids: dict[str, int]  # of the ordinary pieces
    scores: list[float]  # by id
    pieces: list[str]  # by id
    first_byte: int  # id of byte 0; the other 255 follow


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Contents of a model file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_proto=model)
    pieces = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
    ordinary = {
        piece: i for i, piece in enumerate(pieces)
        if not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i))
    }
    scores = [loaded.get_score(i) for i in range(len(pieces))]
    return Vocabulary(ordinary, scores, pieces, pieces.index("<0x00>"))
