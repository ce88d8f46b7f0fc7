"""BPE encoding and decoding of DataFrame text columns. Neither requires a shuffle."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindrift.llm.bpe.vocabulary import Vocabulary
from spindrift.llm.bpe.words import find_word_boundaries
from spindrift.llm.common.arrays import (
    to_binary_array,
    flatten_binary_array,
    concat_ranges,
)
from spindrift.llm.common.columns import with_arrow_columns

# The binary format of token_ids, which training code can read with numpy.frombuffer.
TOKEN_ID_DTYPE = np.dtype("<u4")


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add token_ids, packed as little-endian 32-bit integers, and n_tokens for the whole text.

    The ids match the tokenizers library without special tokens around the text; added tokens that
    appear in the text map to their ids. Null text is treated as empty, and invalid UTF-8 as U+FFFD.
    Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are replaced; all others are kept.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> list:
        packed = encode_batch(texts, broadcast_vocab.value)
        return [
            packed,
            np.asarray(pc.binary_length(packed), np.int64) // TOKEN_ID_DTYPE.itemsize,
        ]

    schema = "token_ids binary, n_tokens long"
    return with_arrow_columns(documents, encode, schema, F.make_valid_utf8("text"))


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the packed token_ids into a decoded column, keeping special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. An existing decoded column is replaced; all others are kept.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(packed: pa.Array) -> list:
        return [decode_batch(packed, broadcast_vocab.value)]

    return with_arrow_columns(encoded, decode, "decoded string", F.col("token_ids"))


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text as packed token ids, running BPE once per distinct word in the batch."""
    data, offsets = flatten_binary_array(texts)
    starts, ends, added_indices = _find_added_tokens(
        data.tobytes(), offsets, list(vocabulary.added_ids)
    )
    is_boundary = find_word_boundaries(data, np.concatenate([offsets, starts, ends]))
    is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
    word_offsets = np.flatnonzero(is_boundary)

    words = to_binary_array(data, word_offsets).dictionary_encode()
    ids, id_offsets = vocabulary.merge(*flatten_binary_array(words.dictionary))
    encodings = to_binary_array(ids.astype(TOKEN_ID_DTYPE), id_offsets)
    added_ids = np.array(list(vocabulary.added_ids.values()), TOKEN_ID_DTYPE)
    encoding_indices = np.array(words.indices)
    encoding_indices[np.searchsorted(word_offsets, starts)] = (
        len(encodings) + added_indices
    )
    encodings = pa.concat_arrays(
        [encodings, to_binary_array(added_ids, np.arange(len(added_ids) + 1))]
    )
    return _concat_pieces(
        encodings.take(encoding_indices), np.searchsorted(word_offsets, offsets)
    )


def decode_batch(packed: pa.Array, vocabulary: Vocabulary) -> list[str]:
    """Decode each sequence of packed token ids to a string."""
    data, offsets = flatten_binary_array(packed)
    if (offsets % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError("token_ids must hold whole 32-bit integers")
    ids = data.view(TOKEN_ID_DTYPE)
    tokens = vocabulary.token_bytes.take(
        pa.array(ids, mask=ids >= len(vocabulary.token_bytes))
    )
    texts = _concat_pieces(tokens, offsets // TOKEN_ID_DTYPE.itemsize)
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _find_added_tokens(
    data: bytes, offsets: np.ndarray, added_tokens: list[bytes]
) -> np.ndarray:
    """Return the starts, ends and indices of added tokens, using leftmost-longest matching."""
    matches = []
    if any(token in data for token in added_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
        )
        matches = [
            (*match.span(), added_tokens.index(match[0]))
            for start, end in zip(offsets, offsets[1:])
            for match in pattern.finditer(data, start, end)
        ]
    return np.array(matches, np.int64).reshape(-1, 3).T


def _concat_pieces(pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the pieces between each pair of consecutive offsets."""
    data, piece_offsets = flatten_binary_array(pieces)
    return to_binary_array(data, piece_offsets[offsets])
