"""An array-backed byte-level BPE vocabulary with vectorised merges over batches of words."""

import base64
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from spindrift.llm.common.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    get_positions_in_runs,
    get_run_offsets,
)

_NO_MERGE = np.iinfo(np.int32).max

# Tokenizer files map these bytes to the code point of the same value, and all other bytes, in
# ascending order, to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code_point): byte
    for code_point, byte in enumerate(
        sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256
    )
}


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The tokens and merges of a tokenizer. Its size does not depend on the corpus."""

    token_bytes: pa.Array
    added_ids: dict[bytes, int]
    id_of_byte: np.ndarray
    id_of_rank: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a JSON file from the tokenizers library, ignoring truncation and padding settings."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(tokenizer)
        ids = tokenizer["model"]["vocab"]
        added_ids = {
            token["content"].encode(): token["id"]
            for token in tokenizer["added_tokens"]
        }
        tokens = {token_id: _token_to_bytes(token) for token, token_id in ids.items()}
        tokens |= {
            token_id: _token_to_bytes(content.decode())
            for content, token_id in added_ids.items()
        }

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        ]
        pairs = [
            (ids[left], ids[right], rank) for rank, (left, right) in enumerate(merges)
        ]
        byte_alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        id_of_byte = [ids[character] for character in byte_alphabet]
        id_of_rank = [ids[left + right] for left, right in merges]
        return cls._of(tokens, added_ids, pairs, id_of_byte, id_of_rank)

    @classmethod
    def load_ranks(
        cls, path: str | Path, special_tokens: Mapping[str, int] | None = None
    ) -> "Vocabulary":
        """Load a tiktoken rank file, which has one base64-encoded token and its id per line.

        Two tokens merge if their concatenation is a token, whose id is the merge rank. The file has
        no split pattern; it must have been trained with the one used by find_word_boundaries.
        """
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ids = {
            base64.b64decode(token): int(token_id)
            for token, token_id in filter(None, lines)
        }
        added_ids = {
            content.encode(): token_id
            for content, token_id in (special_tokens or {}).items()
        }
        tokens = {
            token_id: token for token, token_id in [*ids.items(), *added_ids.items()]
        }
        pairs = [
            (ids[token[:split_at]], ids[token[split_at:]], token_id)
            for token, token_id in ids.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ids and token[split_at:] in ids
        ]
        id_of_byte = [ids[bytes([byte])] for byte in range(256)]
        return cls._of(tokens, added_ids, pairs, id_of_byte, range(max(tokens) + 1))

    @classmethod
    def _of(
        cls,
        tokens: Mapping[int, bytes],
        added_ids: dict[bytes, int],
        pairs: Sequence[tuple[int, int, int]],
        id_of_byte: Sequence[int],
        id_of_rank: Sequence[int],
    ) -> "Vocabulary":
        """Build a vocabulary. pairs holds one (left id, right id, rank) tuple per merge."""
        left, right, ranks = np.array(pairs, np.int32).reshape(-1, 3).T
        # A sentinel key greater than all others keeps every binary search result in bounds.
        keys = np.append(_pair_key(left, right), np.iinfo(np.int64).max)
        order = np.argsort(keys, kind="stable")
        return cls(
            token_bytes=pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
            ),
            added_ids=added_ids,
            id_of_byte=np.array(id_of_byte, np.int32),
            id_of_rank=np.array(id_of_rank, np.int32),
            pair_keys=keys[order],
            pair_ranks=np.append(ranks, _NO_MERGE).astype(np.int32)[order],
        )

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to words given as bytes and offsets, returning token ids and their offsets.

        Each iteration merges all occurrences of each word's lowest-ranked pair. Finished words are
        dropped from the working arrays, and only pairs adjacent to a merge are looked up again.
        """
        symbols = self.id_of_byte[data]
        word_ids = get_parent_indices(offsets)
        positions = np.arange(len(data))
        ranks = self._ranks(symbols, word_ids, positions)
        result = np.full(len(data), -1, np.int32)
        while len(symbols):
            word_offsets = get_run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            active = min_ranks != _NO_MERGE
            result[positions[~active]] = symbols[~active]

            pair_starts = np.flatnonzero(active & (ranks == min_ranks))
            # When pairs overlap, as in "aaaaa", merge every other one starting from the left.
            pair_starts = pair_starts[
                get_positions_in_runs(pair_starts - np.arange(len(pair_starts))) % 2
                == 0
            ]
            symbols[pair_starts] = self.id_of_rank[ranks[pair_starts]]
            ranks[pair_starts] = -1
            active[pair_starts + 1] = False

            symbols = symbols[active]
            word_ids = word_ids[active]
            positions = positions[active]
            ranks = ranks[active]
            stale = ranks < 0
            stale[:-1] |= ranks[1:] < 0
            ranks[stale] = self._ranks(symbols, word_ids, np.flatnonzero(stale))
        is_token = result >= 0
        return result[is_token], lengths_to_offsets(is_token)[offsets]

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index in left, using binary search."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = _pair_key(symbols[left], symbols[right])
        indices = np.searchsorted(self.pair_keys, keys)
        mergeable = (
            (self.pair_keys[indices] == keys)
            & (word_ids[left] == word_ids[right])
            & (left < right)
        )
        return np.where(mergeable, self.pair_ranks[indices], _NO_MERGE)


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _token_to_bytes(token: str) -> bytes:
    if all(character in _CHAR_TO_BYTE for character in token):
        return bytes(map(_CHAR_TO_BYTE.get, token))
    return token.encode()


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    is_supported = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer.get("normalizer")
        and not any(map(model.get, model_options))
        and not any(
            any(map(token.get, token_options)) for token in tokenizer["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE without normalising or added spaces is supported"
        )
