"""Compile template markup into word-level automata, with matching vectorized over start positions.

The markup is based on SPDX license templates, but its quantifiers count words:

    <<beginOptional>> ... <<endOptional>>      optional section; may be nested
    <<var;name="bullet";match=".{0,2}">>       any 0 to 2 words
    <<var;name="holder";match=".+">>           one or more words, up to the next literal phrase
    <<var;name="work";match="work|web page">>  one of the listed alternatives

Everything else is mandatory. Case, punctuation and line breaks are ignored.
"""

import re
import string
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

# Reserved token IDs. Template words are assigned IDs starting at FIRST_WORD.
END_OF_TEXT, OTHER_WORD, FIRST_WORD = range(3)
# Special transitions: single-word wildcard, epsilon, and skip to a phrase.
_ANY, _NOTHING, _UP_TO = -1, -2, -3

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
WORD_BYTES = bytes(
    (
        byte
        if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()

_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE_PATTERN = re.compile(r'var;.*\bmatch="([^"]*)"', re.DOTALL)
_WILDCARD_PATTERN = re.compile(r"\.\{(\d+),(\d+)\}")


@dataclass(frozen=True)
class Template:
    """Template markup and the label reported for its matches. Templates may share a label."""

    label: str
    markup: str


class Automaton:
    """A word-level NFA with states numbered in topological order. The last state is accepting."""

    def __init__(self, template: Template, vocabulary: dict[bytes, int]):
        """Compile a template, adding its words to the vocabulary shared by all automata."""
        self.label = template.label
        self.mandatory: set[int] = set()
        self._edges: list[list[tuple[int, int]]] = [[]]
        self._awaited: dict[int, list[int]] = {}
        optional_starts = []
        parts = _TAG_PATTERN.split(template.markup)
        for index, part in enumerate(parts):
            if index % 2 == 0:
                token_ids = _encode_phrase(part, vocabulary)
                self._chain(self._last, token_ids)
                self.mandatory.update([] if optional_starts else token_ids)
            elif part.startswith("beginOptional"):
                optional_starts.append(self._last)
            elif part == "endOptional" and optional_starts:
                self._join([optional_starts.pop(), self._last])
            elif variable_match := _VARIABLE_PATTERN.match(part):
                self._replaceable(variable_match[1], parts[index + 1], vocabulary)
            else:
                raise ValueError(f"{self.label}: unexpected markup <<{part}>>")
        if optional_starts or not self.mandatory:
            raise ValueError(
                f"{self.label}: optional regions must end, and leave mandatory words"
            )

    @property
    def _last(self) -> int:
        return len(self._edges) - 1

    def _chain(self, state: int, labels: list[int]) -> int:
        """Add a chain of transitions from the given state and return its final state."""
        for label in labels:
            self._edges[state].append((label, len(self._edges)))
            self._edges.append([])
            state = self._last
        return state

    def _join(self, states: list[int]) -> None:
        for state in states:
            self._edges[state].append((_NOTHING, len(self._edges)))
        self._edges.append([])

    def _replaceable(
        self, pattern: str, next_literal: str, vocabulary: dict[bytes, int]
    ) -> None:
        start = self._last
        if bounds := _WILDCARD_PATTERN.fullmatch(pattern):
            min_words, max_words = sorted(map(int, bounds.groups()))
            self._join(
                list(
                    range(start + min_words, self._chain(start, [_ANY] * max_words) + 1)
                )
            )
        elif pattern == ".+":
            state = self._chain(start, [_ANY])
            self._awaited[state] = _encode_phrase(next_literal, vocabulary)
            if not self._awaited[state]:
                raise ValueError(f"{self.label}: plain words must follow .+")
            self._chain(state, [_UP_TO])
        elif re.search(r"[*+?(){}\[\]\\]", pattern):
            raise ValueError(
                f"{self.label}: match is .+, .{{m,n}} or wordings, not {pattern}"
            )
        else:
            alternatives = [
                _encode_phrase(phrase, vocabulary) for phrase in pattern.split("|")
            ]
            self._join([self._chain(start, phrase) for phrase in alternatives])

    def matches(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a (start, end) row for each matching span that begins at a position in starts.

        Spans contained in another span are dropped. The last token must be END_OF_TEXT.
        """
        # Each cursor packs a partial match into an int64: start in the high 32 bits, current
        # position in the low 32 bits.
        active_states = defaultdict(list, {0: [starts << 32 | starts]})
        for state, edges in enumerate(self._edges[:-1]):
            if not active_states:
                break
            if state not in active_states:
                continue
            incoming = active_states.pop(state)
            cursors = (
                incoming[0]
                if len(incoming) == 1
                else np.unique(np.concatenate(incoming))
            )
            next_tokens = tokens[cursors & 0xFFFFFFFF]
            for label, target in edges:
                if label == _NOTHING:
                    advanced = cursors
                elif label == _UP_TO:
                    advanced = _advance_to_phrase(self._awaited[state], tokens, cursors)
                else:
                    advanced = (
                        cursors[
                            (
                                next_tokens != END_OF_TEXT
                                if label == _ANY
                                else next_tokens == label
                            )
                        ]
                        + 1
                    )
                if len(advanced):
                    active_states[target].append(advanced)

        accepted = np.concatenate([starts[:0], *active_states[self._last]])
        start, end = accepted >> 32, accepted & 0xFFFFFFFF
        spans = np.column_stack([start, end])[np.lexsort([-end, start])]
        running_max_end = np.maximum.accumulate(np.append(0, spans[:, 1]))
        return spans[spans[:, 1] > running_max_end[:-1]]


def _advance_to_phrase(
    phrase: list[int], tokens: np.ndarray, cursors: np.ndarray
) -> np.ndarray:
    """Advance each cursor to the next full occurrence of the phrase, or to the end of its text.

    When several cursors reach the same position, only the nearest are kept. This prevents a match
    that starts in a truncated license from absorbing a complete license later in the text.
    """
    phrase_starts = np.flatnonzero(tokens == phrase[0])
    for offset, token_id in enumerate(phrase[1:], 1):
        phrase_starts = phrase_starts[tokens[phrase_starts + offset] == token_id]
    targets = np.union1d(phrase_starts, np.flatnonzero(tokens == END_OF_TEXT))
    positions = cursors & 0xFFFFFFFF
    target_indices = np.searchsorted(targets, positions)
    nearest = np.zeros(len(targets), np.int64)
    np.maximum.at(nearest, target_indices, positions)
    return (cursors - positions + targets[target_indices])[
        positions == nearest[target_indices]
    ]


def _encode_phrase(phrase: str, vocabulary: dict[bytes, int]) -> list[int]:
    words = phrase.encode().translate(WORD_BYTES).split()
    return [vocabulary.setdefault(word, FIRST_WORD + len(vocabulary)) for word in words]
