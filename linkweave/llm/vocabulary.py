"""Unigram weights of the pieces in an existing SentencePiece vocabulary."""

from __future__ import annotations

import math
import os

from sentencepiece import sentencepiece_model_pb2 as model_pb2

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default ``MODEL_FILE`` in the folder ``TOKENIZER_DIR`` names.

    The caller's process reads the file once and Spark sends its bytes to the
    tasks, so executors need no such folder.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def parse_model(model: bytes) -> model_pb2.ModelProto:
    """The parsed protobuf of a SentencePiece model."""
    parsed = model_pb2.ModelProto()
    parsed.ParseFromString(model)
    return parsed


def unigram_scores(model: bytes) -> dict[str, float]:
    """The natural log-probability of every ordinary piece.

    A unigram model stores them. A BPE model stores the rank of each merge
    instead, which stands for a frequency: ranks are turned into probabilities
    by Zipf's law. Byte pieces appear as ``<0x00>`` to ``<0xFF>`` with the
    smallest weight.
    """
    parsed = parse_model(model)
    piece_type = model_pb2.ModelProto.SentencePiece
    pieces = [p for p in parsed.pieces if p.type in (piece_type.NORMAL, piece_type.USER_DEFINED, piece_type.BYTE)]
    if parsed.trainer_spec.model_type == model_pb2.TrainerSpec.UNIGRAM:
        lowest = min(p.score for p in pieces)
        return {p.piece: lowest if p.type == piece_type.BYTE else p.score for p in pieces}
    ranked = sorted(pieces, key=lambda p: (p.type == piece_type.BYTE, -p.score))
    total = math.log(sum(1 / rank for rank in range(1, len(ranked) + 1)))
    return {p.piece: -math.log(rank) - total for rank, p in enumerate(ranked, 1)}
