"""Load a pretrained SentencePiece vocabulary."""

import os
from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """Ids of the text pieces (with space markers decoded) and the 256 fallback bytes, plus a score for each id."""

    pieces: dict[str, int]
    byte_ids: np.ndarray
    scores: np.ndarray

    def spellings(self) -> list[bytes]:
        """Return the bytes that each id decodes to. Control pieces decode to empty bytes."""
        id_to_bytes = [b""] * len(self.scores)
        for value, piece_id in enumerate(self.byte_ids):
            id_to_bytes[piece_id] = bytes([value])
        for piece, piece_id in self.pieces.items():
            id_to_bytes[piece_id] = piece.encode()
        return id_to_bytes


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback. Defaults to the model in the TOKENIZER_DIR directory.

    The file is read in the calling process; executors receive the vocabulary by broadcast.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a SentencePiece model, or set TOKENIZER_DIR")
    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            "the model has no byte fallback, so it cannot spell every text"
        )
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    text_piece_ids = (
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_token_checks)
    )
    pieces = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
        for piece_id in text_piece_ids
    }
    return Vocabulary(
        pieces,
        np.array(byte_ids, np.int32),
        np.array([model.get_score(piece_id) for piece_id in ids]),
    )
