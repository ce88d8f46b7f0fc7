"""Scan a DataFrame's text column for license template matches, without a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindrift.llm.common.arrays import (
    to_binary_array,
    flatten_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from spindrift.llm.common.columns import with_arrow_columns
from spindrift.llm.licenses.automata import (
    END_OF_TEXT,
    FIRST_WORD,
    OTHER_WORD,
    WORD_BYTES,
    Automaton,
    Template,
)
from spindrift.llm.licenses.templates import LICENSES

_RESULT_SCHEMA = "n_words long, matches array<struct<label: string, start: long, end: long>>, coverage double"


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = LICENSES
) -> DataFrame:
    """Scan each full text for licenses and add n_words, matches and coverage columns.

    A word is a sequence of letters, digits and non-ASCII characters, with A-Z lowercased. A
    template matches when all its mandatory words appear in order, separated only by what its markup
    allows. matches lists (label, start, end) in zero-based word offsets, sorted by start. Matches
    from different templates may overlap. coverage is the fraction of words in any match.

    Null and empty texts have no words, no matches and zero coverage. Rows are scanned
    independently, so duplicates are preserved and empty input produces an empty result. Existing
    columns with the output names are overwritten; all others are preserved.
    """
    scanner = documents.sparkSession.sparkContext.broadcast(LicenseScanner(templates))
    return with_arrow_columns(
        documents,
        lambda texts: scanner.value.scan(texts),
        _RESULT_SCHEMA,
        F.col("text"),
    )


class LicenseScanner:
    """Matches texts against templates compiled into automata with a shared vocabulary."""

    def __init__(self, templates: Sequence[Template]):
        vocabulary: dict[bytes, int] = {}
        self._automata = [Automaton(template, vocabulary) for template in templates]
        self._words = pa.array(list(vocabulary), pa.binary())

    def scan(self, texts: pa.Array) -> list:
        """Return the word counts, matches and coverage for a batch of texts."""
        tokens, offsets = self._tokenize(texts)
        n_words = np.diff(offsets) - 1

        def to_text_indices(positions: np.ndarray) -> np.ndarray:
            return np.searchsorted(offsets, positions, "right") - 1

        token_counts = np.bincount(tokens, minlength=FIRST_WORD + len(self._words))
        match_arrays = [np.empty((0, 3), np.int64)]
        for template_index, automaton in enumerate(self._automata):
            # Prefilter: only texts containing the template's rarest mandatory word can match.
            rarest_token = min(automaton.mandatory, key=token_counts.item)
            if token_counts[rarest_token]:
                candidates = np.unique(
                    to_text_indices(np.flatnonzero(tokens == rarest_token))
                )
                spans = automaton.matches(
                    tokens, concat_ranges(offsets[candidates], n_words[candidates])
                )
                match_arrays.append(
                    np.column_stack([spans, np.full(len(spans), template_index)])
                )

        start, end, template_index = np.unique(np.concatenate(match_arrays), axis=0).T
        text_start = offsets[to_text_indices(start)]
        labels = pa.array(
            [automaton.label for automaton in self._automata], pa.string()
        )
        matches = pa.StructArray.from_arrays(
            [labels.take(template_index), start - text_start, end - text_start],
            ["label", "start", "end"],
        )
        n_matched_words = np.bincount(
            to_text_indices(np.unique(concat_ranges(start, end - start))),
            minlength=len(texts),
        )
        coverage = n_matched_words / np.maximum(n_words, 1)
        return [
            n_words,
            to_list_array(matches, np.searchsorted(start, offsets)),
            coverage,
        ]

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat word token IDs, with END_OF_TEXT after each text, and per-text offsets."""
        data, offsets = flatten_binary_array(texts)
        data = np.insert(
            np.frombuffer(data.tobytes().translate(WORD_BYTES), np.uint8), offsets, 32
        )
        in_word = data != ord(" ")
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        vocabulary_indices = pc.index_in(
            to_binary_array(data[in_word], lengths_to_offsets(ends - starts)),
            self._words,
        )
        tokens = np.asarray(
            pc.fill_null(pc.add(vocabulary_indices, FIRST_WORD), OTHER_WORD)
        )
        separator_counts = np.arange(len(offsets))
        word_offsets = np.searchsorted(starts, offsets + separator_counts)
        return (
            np.insert(tokens, word_offsets[1:], END_OF_TEXT),
            word_offsets + separator_counts,
        )
