r"""Vectorised pre-tokenization that splits a batch of text into words for byte-level BPE.

Word boundaries are computed from character classes and match the standard byte-level BPE regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spindrift.llm.common.arrays import to_binary_array

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def find_word_boundaries(data: np.ndarray, forced_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, with one entry per byte of valid UTF-8 plus one for the end.

    forced_boundaries are byte offsets that no word may cross, and must include the start and end.
    """
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    byte_offsets = _character_offsets(data)
    is_forced = np.zeros(len(code_points) + 1, bool)
    is_forced[np.searchsorted(byte_offsets, forced_boundaries)] = True

    classes = _character_classes()[code_points]
    is_word_start = is_forced.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. A plain space becomes the word's prefix.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_forced[1:-1]
    )
    is_word_start[last_whitespace] = True
    is_word_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_forced[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[byte_offsets[is_word_start]] = True
    return is_boundary


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class using Arrow's Unicode tables."""
    all_characters = str(np.arange(0x110000, dtype="<u4"), "utf-32-le", "replace")
    data = np.frombuffer(all_characters.encode(), np.uint8)
    characters = to_binary_array(data, _character_offsets(data)).cast(pa.string())
    classes = np.full(len(characters), _OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = _LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = _NUMBER
    classes[np.asarray(pc.utf8_is_space(characters))] = _SPACE
    # Arrow treats the four information separators as whitespace; Unicode does not.
    classes[0x1C:0x20] = _OTHER
    return classes
