"""Test BPE round trips and compare results with the tokenizers and tiktoken libraries."""

import base64
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spindrift.llm.bpe import Vocabulary, decode_tokens, encode_texts
from spindrift.llm.bpe.coding import TOKEN_ID_DTYPE, decode_batch, encode_batch
from spindrift.llm.queries import TOKENIZER_FILE, load_default_vocabulary
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, get_physical_plan

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "'",
    "s",
    "ll",
    "re",
    "S",
    "a",
    "é",
    "7",
    "½",
]
FRAGMENTS += ["!", "😀", "\x00", "<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_ID_DTYPE
    ).tobytes()


def assert_matches_reference(
    texts: list[str], vocabulary: Vocabulary, tokenizer: Tokenizer
) -> None:
    packed = encode_batch(pa.array(texts, pa.string()), vocabulary)
    assert packed.to_pylist() == [
        encode_with_reference(tokenizer, text) for text in texts
    ]
    assert decode_batch(packed, vocabulary) == texts


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=8
    )
)
def test_arbitrary_batches_match_reference(vocabulary, library, texts):
    assert_matches_reference(texts, vocabulary, library)


def test_repeated_characters_long_words_and_unicode_match_reference(
    vocabulary, library
):
    runs = [character * size for character in "a=0 \n" for size in (2, 3, 7, 1001)]
    long_word = "".join(random.Random(1).choices("etaoinsr", k=20_000))
    code_points = [*range(0, 0xD800, 5), *range(0xE000, 0x32400, 11)]
    unicode_texts = [
        f"{chr(point)}'s 1{chr(point)}  {chr(point)}" for point in code_points
    ]
    assert_matches_reference([*runs, long_word, *unicode_texts], vocabulary, library)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    special_tokens = {"<|endoftext|>": 50_256}
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens
    )
    rng = random.Random(2)
    words = [token.decode(errors="ignore") for token in ranks]
    texts = ["".join(rng.choices(parts, k=40)) for parts in (FRAGMENTS, words) * 1000]

    vocabulary = Vocabulary.load_ranks(path, special_tokens)
    packed = encode_batch(pa.array(texts), vocabulary)
    actual = [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in packed.to_pylist()]
    assert actual == [reference.encode(text, allowed_special="all") for text in texts]
    assert decode_batch(packed, vocabulary) == texts


def test_decoding_arbitrary_ids_matches_reference(vocabulary, library):
    ids = np.random.default_rng(1).choice([*range(90, 260), 50_256, 60_000], (200, 6))
    packed = pa.array([row.astype(TOKEN_ID_DTYPE).tobytes() for row in ids])
    expected = library.decode_batch(ids.tolist(), skip_special_tokens=False)
    assert decode_batch(packed, vocabulary) == expected
    assert decode_batch(pa.array([None], pa.binary()), vocabulary) == [""]


def test_handles_edge_case_rows_and_clashing_columns(spark, vocabulary, library):
    long_text = random_text(random.Random(1), 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "It's 2 a.m."),
        (3, "It's 2 a.m."),
        (None, "x"),
        (4, long_text),
    ]
    input_df = with_clashing_columns(
        documents(spark, rows), "token_ids", "n_tokens", "decoded"
    )
    decoded_df = decode_tokens(encode_texts(input_df, vocabulary), vocabulary)
    packed = [encode_with_reference(library, text) for _, text in rows]
    expected = [
        (doc_id, ids, len(ids) // 4, text or "")
        for (doc_id, text), ids in zip(rows, packed)
    ]
    assert_rows(
        decoded_df.select("doc_id", "token_ids", "n_tokens", "decoded"), expected
    )
    assert_clashing_columns_kept(decoded_df)
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert decode_tokens(
        encode_texts(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
