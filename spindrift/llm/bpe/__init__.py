"""Byte-level BPE encoding and decoding, with merges vectorised over batches of words."""

from spindrift.llm.bpe.coding import decode_tokens, encode_texts
from spindrift.llm.bpe.vocabulary import Vocabulary

__all__ = ["Vocabulary", "decode_tokens", "encode_texts"]
