"""SentencePiece encoding and decoding."""

from saldo.llm.pieces.codec import decode, encode
from saldo.llm.pieces.model import read_model

__all__ = ["decode", "encode", "read_model"]
