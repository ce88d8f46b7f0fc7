"""Word shingling and the overlap bounds implied by a Jaccard similarity threshold."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spindrift.llm.common.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    splitmix64_mix,
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, where n is width.

    Texts are ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than
    width words yields a single shingle.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pc.list_flatten(word_lists).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_pylist()
    word_ids = np.asarray(words.indices)
    is_word = np.asarray(pc.binary_length(words.dictionary))[word_ids] > 0
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        word_ids[is_word]
    ]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(np.asarray(pc.list_value_length(word_lists)))
    ].tolist()

    hashes_by_width = [word_hashes[:0], word_hashes]
    for shift in range(1, width):
        hashes_by_width.append(
            splitmix64_mix(hashes_by_width[-1][:-1]) + word_hashes[shift:]
        )
    shingle_sets = []
    for start, end in zip(offsets, offsets[1:]):
        ngram_size = min(width, end - start)
        shingles = np.sort(
            hashes_by_width[ngram_size][start : end - ngram_size + 1].view(np.int64)
        )
        shingle_sets.append(shingles[mark_run_starts(shingles)])
    return shingle_sets


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity, stored as a fraction so comparisons use integer arithmetic."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        fraction = Fraction(similarity).limit_denominator(1_000_000)
        if not 0 < fraction <= 1:
            raise ValueError(
                f"the similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(fraction.numerator, fraction.denominator)

    def overlap(self, size):
        """Return the minimum overlap between a set of this size and any matching set."""
        return -(-size * self.numerator // self.denominator)

    def pair_overlap(self, size, other_size):
        """Return the overlap that two sets of these sizes need to meet the threshold."""
        return -(
            -(size + other_size) * self.numerator // (self.numerator + self.denominator)
        )

    def prefix_length(self, size):
        """Return the prefix length 2d + 1, where d is the number of shingles a match may lack.

        The standard prefix length of d + 1 would guarantee only one shared shingle.
        """
        return 2 * (size - self.overlap(size)) + 1

    def prefix_overlap(self, size):
        """Return the minimum prefix overlap between a set of this size and any matching set."""
        min_match_size = self.overlap(size)
        return min_match_size - self.overlap(min_match_size) + 1
