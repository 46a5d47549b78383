r"""Regex-free pre-tokenization: split texts into the pieces within which BPE merges are applied.

The pieces are the matches of the standard byte-level pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which encodes the two characters of lookahead that
the pattern needs. Each class defines a transition function of a small finite automaton. Function
composition is associative, so one prefix scan gives the state before every character without a
per-character loop.
"""

import sys
import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np

from footfall.llm.arrays import decode_code_points

# Code points with the Unicode property White_Space.
_WHITE_SPACE = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"

# Letters and numbers added in Unicode 16.0, which `unicodedata` lacks before Python 3.14.
_NEW_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389
    1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C
    18CFF 1E5D0-1E5ED 1E5F0
"""
_NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"


class CharClass(IntEnum):
    """Character classes that form the automaton's input alphabet."""

    LETTER = 0
    NUMBER = 1
    SYMBOL = 2
    SPACE = 3  # Whitespace followed by more whitespace or the end of the text.
    LEADING_BLANK = 4  # U+0020 before non-whitespace; becomes the prefix of that piece.
    LONE_SPACE = 5  # Any other whitespace before non-whitespace.
    SHORT_CONTRACTION = 6  # An apostrophe before s, t, m or d.
    LONG_CONTRACTION = 7  # An apostrophe before re, ve or ll.


class State(IntEnum):
    """Automaton states. The first four represent runs of the `CharClass` with the same value."""

    LETTERS = 0
    NUMBERS = 1
    SYMBOLS = 2
    SPACES = 3
    BLANK = 4
    WHOLE_PIECE = 5
    ONE_LETTER_DUE = 6
    TWO_LETTERS_DUE = 7


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if char_class == CharClass.LETTER and state == State.TWO_LETTERS_DUE:
        return State.ONE_LETTER_DUE, False
    if char_class == CharClass.LETTER and state == State.ONE_LETTER_DUE:
        return State.WHOLE_PIECE, False
    match char_class:
        case CharClass.LETTER | CharClass.NUMBER | CharClass.SYMBOL:
            return State(char_class), state not in (State(char_class), State.BLANK)
        case CharClass.SPACE:
            return State.SPACES, state != State.SPACES
        case CharClass.LEADING_BLANK:
            return State.BLANK, True
        case CharClass.LONE_SPACE:
            return State.WHOLE_PIECE, True
    if state in (State.SYMBOLS, State.BLANK):
        return State.SYMBOLS, False
    return (
        State.ONE_LETTER_DUE
        if char_class == CharClass.SHORT_CONTRACTION
        else State.TWO_LETTERS_DUE
    ), True


class _Automaton:
    """Enumerates all compositions of the transition functions and builds a composition table."""

    def __init__(self) -> None:
        inner = [
            tuple(_transition(state, char_class)[0] for state in State)
            for char_class in CharClass
        ]
        # The first character of a text resets the state, so many texts can share a single scan.
        first = [(function[State.WHOLE_PIECE],) * len(State) for function in inner]
        functions = list(dict.fromkeys(inner + first))
        for prefix in functions:
            composed = dict.fromkeys(
                tuple(step[state] for state in prefix) for step in inner
            )
            functions += [
                function for function in composed if function not in functions
            ]
        function_ids = {function: index for index, function in enumerate(functions)}
        self.inner = np.array([function_ids[function] for function in inner], np.uint8)
        self.first = np.array([function_ids[function] for function in first], np.uint8)
        self.outcome = np.array(
            [function[State.WHOLE_PIECE] for function in functions], np.uint8
        )
        self.cuts = np.array(
            [
                [_transition(state, char_class)[1] for char_class in CharClass]
                for state in State
            ]
        )
        self.table = np.array(
            [
                [function_ids[tuple(g[state] for state in f)] for g in functions]
                for f in functions
            ],
            np.uint8,
        )

    def _compose(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        return self.table.take(earlier.astype(np.uint16) * len(self.table) + later)

    def scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan under composition, in O(n) work and O(log n) steps."""
        prefixes = function_ids.copy()
        if len(function_ids) > 1:
            prefixes[1::2] = self.scan(
                self._compose(function_ids[:-1:2], function_ids[1::2])
            )
            prefixes[2::2] = self._compose(prefixes[1:-1:2], function_ids[2::2])
        return prefixes

    def piece_starts(
        self, char_classes: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a piece, given each text's start index."""
        function_ids = self.inner.take(char_classes)
        function_ids[text_starts] = self.first.take(char_classes[text_starts])
        prev_states = np.roll(self.outcome.take(self.scan(function_ids)), 1)
        is_start = self.cuts.take(prev_states * len(CharClass) + char_classes)
        is_start[text_starts] = True
        return is_start


_get_automaton = cache(_Automaton)


@cache
def _kind_table() -> np.ndarray:
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    major_categories = np.frombuffer(categories.encode(), np.uint8)[::2]
    table = np.full(len(major_categories), CharClass.SYMBOL, np.uint8)
    table[major_categories == ord("L")] = CharClass.LETTER
    table[major_categories == ord("N")] = CharClass.NUMBER
    overrides = {
        CharClass.SPACE: _WHITE_SPACE,
        CharClass.LETTER: _NEW_LETTERS,
        CharClass.NUMBER: _NEW_NUMBERS,
    }
    for char_class, hex_ranges in overrides.items():
        for hex_range in hex_ranges.split():
            bounds = [int(bound, 16) for bound in hex_range.split("-")]
            table[bounds[0] : bounds[-1] + 1] = char_class
    return table


def _classify_code_points(
    code_points: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    char_classes = _kind_table().take(code_points)
    has_next = np.ones(len(code_points), bool)
    has_next[text_starts - 1] = False

    is_space = char_classes == CharClass.SPACE.value
    last_spaces = np.flatnonzero(is_space & has_next & ~np.roll(is_space, -1))
    is_blank = code_points[last_spaces] == ord(" ")
    char_classes[last_spaces] = np.where(
        is_blank, CharClass.LEADING_BLANK, CharClass.LONE_SPACE
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in ("s", "t", "re", "ve", "m", "ll", "d"):
        matches = apostrophes
        for offset, letter in enumerate(suffix):
            matches = matches[has_next[matches + offset]]
            matches = matches[code_points[matches + offset + 1] == ord(letter)]
        char_classes[matches] = (
            CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else CharClass.LONG_CONTRACTION
        )
    return char_classes


def piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each piece, then the end offset. Texts must be valid UTF-8."""
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    text_starts = np.searchsorted(char_offsets, offsets[offsets < len(data)])
    is_start = _get_automaton().piece_starts(
        _classify_code_points(decode_code_points(data), text_starts), text_starts
    )
    return np.append(char_offsets[is_start], len(data))
