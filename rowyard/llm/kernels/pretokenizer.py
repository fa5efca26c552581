r"""Regex-free pre-tokenization for byte-level BPE.

Texts are split into pieces equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is classified using two characters of lookahead. Each class defines a transition
function on the scanner's state. Function composition is associative, so a parallel prefix scan
computes the state at every position in a few vectorised operations.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowyard.llm.kernels import arrays

Kind = IntEnum(
    "Kind",
    [
        "LETTER",
        "NUMBER",
        "OTHER",
        "BLANK",  # whitespace followed by more whitespace or the end of the text
        "LEADING_SPACE",  # an ASCII space before non-whitespace, included in the next piece
        "LAST_BLANK",  # any other whitespace before non-whitespace
        "SHORT_CONTRACTION",  # the apostrophe of 's, 't, 'm or 'd
        "LONG_CONTRACTION",  # the apostrophe of 're, 've or 'll
    ],
    start=0,
)
State = IntEnum(
    "State",
    [
        "BETWEEN",
        "LETTERS",
        "NUMBERS",
        "OTHERS",
        "BLANKS",
        "AFTER_SPACE",
        "ONE_MORE",
        "TWO_MORE",
    ],
    start=0,
)

_RUN_STATE_BY_KIND = {
    Kind.LETTER: State.LETTERS,
    Kind.NUMBER: State.NUMBERS,
    Kind.OTHER: State.OTHERS,
    Kind.BLANK: State.BLANKS,
}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]


def split_pieces(texts: pa.Array) -> pa.ListArray:
    """Split each text into pieces that concatenate back to the original text."""
    utf8 = b"".join(arrays.as_bytes(texts))
    text_offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    points = arrays.code_points(utf8.decode())
    is_text_start = np.zeros(len(points) + 2, bool)
    is_text_start[text_offsets] = True

    starts = _get_scanner().piece_starts(
        _classify(points, is_text_start), is_text_start[: len(points)]
    )
    byte_offsets = arrays.character_starts(utf8)[np.append(starts, len(points))]
    return arrays.to_list_array(
        arrays.slice_strings(utf8, byte_offsets), np.searchsorted(starts, text_offsets)
    )


@cache
def _base_kind_table() -> np.ndarray:
    characters = arrays.all_characters()
    kinds = np.full(len(characters), Kind.OTHER, np.uint8)
    kinds[np.asarray(pc.utf8_is_alpha(characters))] = Kind.LETTER
    kinds[np.asarray(pc.utf8_is_numeric(characters))] = Kind.NUMBER
    kinds[_WHITE_SPACE] = Kind.BLANK
    return kinds


def _classify(points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return the class of each character. Lookahead does not cross text boundaries."""
    kinds = _base_kind_table().take(points)
    is_blank = kinds == np.uint8(Kind.BLANK)
    last_blanks = np.flatnonzero(
        is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1 : len(points)]
    )
    kinds[last_blanks] = np.where(
        points[last_blanks] == ord(" "), Kind.LEADING_SPACE, Kind.LAST_BLANK
    )

    apostrophes = np.flatnonzero(points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[points[matches + offset] == ord(letter)]
        kinds[matches] = (
            Kind.SHORT_CONTRACTION if len(suffix) == 1 else Kind.LONG_CONTRACTION
        )
    return kinds


def _transition(state: State, kind: Kind) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if kind == Kind.LETTER and state in (State.ONE_MORE, State.TWO_MORE):
        return (State.BETWEEN if state == State.ONE_MORE else State.ONE_MORE), False
    if kind in _RUN_STATE_BY_KIND:
        return _RUN_STATE_BY_KIND[kind], state not in (
            _RUN_STATE_BY_KIND[kind],
            State.AFTER_SPACE,
        )
    if kind in (Kind.LEADING_SPACE, Kind.LAST_BLANK):
        return (
            State.AFTER_SPACE if kind == Kind.LEADING_SPACE else State.BETWEEN
        ), True
    if state in (State.OTHERS, State.AFTER_SPACE):
        return State.OTHERS, False
    return (State.ONE_MORE if kind == Kind.SHORT_CONTRACTION else State.TWO_MORE), True


class _Scanner:
    """Enumerates the transition functions of character sequences and tabulates their compositions.

    Constant functions come first, so the index of each one equals the state it returns.
    """

    def __init__(self) -> None:
        kind_functions = [
            tuple(_transition(state, kind)[0] for state in State) for kind in Kind
        ]
        functions = list(
            dict.fromkeys(
                [*((state,) * len(State) for state in State), *kind_functions]
            )
        )
        for first in functions:
            extended = dict.fromkeys(
                self._then(first, second) for second in kind_functions
            )
            functions.extend(
                function for function in extended if function not in functions
            )

        composed = [
            [functions.index(self._then(f, g)) for g in functions] for f in functions
        ]
        self._composed = np.array(composed, np.uint16)
        self._of_kind = np.array(
            [functions.index(function) for function in kind_functions], np.uint16
        )
        self._starts_piece = np.array(
            [[_transition(state, kind)[1] for kind in Kind] for state in State]
        )

    @staticmethod
    def _then(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    def piece_starts(self, kinds: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        text_starts = np.flatnonzero(is_text_start)
        scanned = self._of_kind.take(kinds)
        scanned[text_starts] = self._composed[State.BETWEEN, scanned[text_starts]]
        stride = 1
        while scanned.max(initial=0) >= len(State):
            pairs = scanned[:-stride] * len(self._composed) + scanned[stride:]
            scanned[stride:] = self._composed.take(pairs)
            stride *= 2
        prev_states = np.roll(scanned, 1)
        prev_states[text_starts] = State.BETWEEN
        return np.flatnonzero(self._starts_piece.take(prev_states * len(Kind) + kinds))


_get_scanner = cache(_Scanner)
