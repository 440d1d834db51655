"""Vectorized pre-tokenization for byte-level BPE, without a regular expression.

Texts are split into pieces that match the split pattern of the GPT-2 family of vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point is mapped to a character class. A backward automaton computes the lookahead for each
character, and a forward automaton tracks the type of the current piece. Neither runs one character
at a time: each character is a state transition function, and function composition is associative,
so a prefix scan computes all states in a few vectorized passes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letters that appear in contractions get their own character classes.
Class = IntEnum(
    "Class", "OTHER APOSTROPHE SPACE BLANK NUMBER LETTER STMD RV E L", start=0
)
Ahead = IntEnum(
    "Ahead", "BLANK_OR_END VISIBLE E L SHORT_SUFFIX LONG_SUFFIX DOUBLE_L", start=0
)
Open = IntEnum(
    "Open",
    "NOTHING BLANKS LEADING_SPACE LETTERS NUMBERS OTHERS ONE_MORE TWO_MORE",
    start=0,
)

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_EXPLICIT_CHAR_CLASSES = {
    " ": Class.SPACE,
    "'": Class.APOSTROPHE,
    "stmd": Class.STMD,
    "rv": Class.RV,
    "e": Class.E,
    "l": Class.L,
}


def _propagate_lookahead(char_class: Class, lookahead: Ahead) -> Ahead:
    """Return the previous character's lookahead, given the current character's class and lookahead."""
    match char_class:
        case Class.SPACE | Class.BLANK:
            return Ahead.BLANK_OR_END
        case Class.STMD:
            return Ahead.SHORT_SUFFIX
        case Class.RV if lookahead == Ahead.E:
            return Ahead.LONG_SUFFIX
        case Class.L:
            return Ahead.DOUBLE_L if lookahead in (Ahead.L, Ahead.DOUBLE_L) else Ahead.L
        case Class.E:
            return Ahead.E
    return Ahead.VISIBLE


def _read(char_class: Class, lookahead: Ahead, state: Open) -> tuple[Open, bool]:
    """Return the state after consuming a character, and whether that character starts a new piece."""
    if char_class >= Class.LETTER and state in (Open.ONE_MORE, Open.TWO_MORE):
        return Open.NOTHING if state == Open.ONE_MORE else Open.ONE_MORE, False
    if char_class in (Class.SPACE, Class.BLANK):
        if lookahead == Ahead.BLANK_OR_END:
            return Open.BLANKS, state != Open.BLANKS
        return Open.LEADING_SPACE if char_class == Class.SPACE else Open.NOTHING, True
    run_state = (
        Open.LETTERS
        if char_class >= Class.LETTER
        else Open.NUMBERS if char_class == Class.NUMBER else Open.OTHERS
    )
    if state in (run_state, Open.LEADING_SPACE):
        return run_state, False
    if char_class == Class.APOSTROPHE and lookahead >= Ahead.SHORT_SUFFIX:
        return Open.ONE_MORE if lookahead == Ahead.SHORT_SUFFIX else Open.TWO_MORE, True
    return run_state, True


@dataclass(frozen=True)
class Automaton:
    """A finite automaton with initial state 0, stored as indexed transition functions closed under composition."""

    of_symbol: np.ndarray
    of_first_symbol: np.ndarray
    composed: np.ndarray
    result: np.ndarray

    @classmethod
    def of(
        cls, n_symbols: int, n_states: int, transition: Callable[[int, int], int]
    ) -> Self:
        """Build the lookup tables for the automaton whose next state is ``transition(symbol, state)``."""
        symbol_functions = [
            tuple(transition(symbol, state) for state in range(n_states))
            for symbol in range(n_symbols)
        ]
        # The first symbol of a sequence ignores the incoming state, so one scan can process many sequences.
        first_symbol_functions = [
            (function[0],) * n_states for function in symbol_functions
        ]

        def compose(pair: tuple[tuple, tuple]) -> tuple:
            return tuple(pair[1][state] for state in pair[0])

        functions = {*symbol_functions, *first_symbol_functions}
        while (
            new_functions := set(map(compose, product(functions, repeat=2))) - functions
        ):
            functions |= new_functions
        function_ids = {
            function: index for index, function in enumerate(sorted(functions))
        }

        def to_ids(function_list: list[tuple]) -> np.ndarray:
            return np.array(
                [function_ids[function] for function in function_list], np.uint8
            )

        composed = to_ids([compose(pair) for pair in product(function_ids, repeat=2)])
        return cls(
            to_ids(symbol_functions),
            to_ids(first_symbol_functions),
            composed,
            np.array([f[0] for f in function_ids], np.uint8),
        )

    def states_before(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the state before each symbol, for concatenated sequences that begin at ``starts``."""
        functions = self.of_symbol.take(symbols)
        functions[starts] = self.of_first_symbol.take(symbols[starts])
        states = np.roll(self.result.take(self._prefixes(functions)), 1)
        states[starts] = 0
        return states

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.composed.take(first.astype(np.uint16) * len(self.result) + second)

    def _prefixes(self, functions: np.ndarray) -> np.ndarray:
        """Compose every prefix of ``functions`` with a pairwise prefix scan (Ladner and Fischer, 1980)."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._prefixes(
            self._compose(functions[:-1:2], functions[1::2])
        )
        prefixes[2::2] = self._compose(prefixes[1:-1:2], functions[2::2])
        return prefixes


@dataclass(frozen=True)
class Pretokenizer:
    """Lookup tables for finding piece boundaries. Use :func:`pretokenizer` to get an instance."""

    classes: np.ndarray
    n_lookaheads: int
    backward: Automaton
    forward: Automaton
    begins_piece: np.ndarray

    def piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pieces of the UTF-8 texts stored in ``data`` at ``text_offsets``."""
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        classes = self.classes.take(
            np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
        )
        text_bounds = np.unique(np.searchsorted(char_offsets, text_offsets))
        lookaheads = self.backward.states_before(
            classes[::-1], len(classes) - text_bounds[1:]
        )[::-1]
        symbols = classes * self.n_lookaheads + lookaheads
        states = self.forward.states_before(symbols, text_bounds[:-1])
        is_piece_start = self.begins_piece.take(
            symbols.astype(np.uint16) * self.begins_piece.shape[1] + states
        )
        return np.append(char_offsets[is_piece_start], len(data))


def _code_point_classes() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    classes = np.full(0x110000, Class.OTHER, np.uint8)
    for chunk in np.array_split(code_points, 17):
        characters = pa.array(list(chunk.tobytes().decode("utf-32-le")))
        classes[chunk[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = (
            Class.LETTER
        )
        classes[
            chunk[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
        ] = Class.NUMBER
    classes[_WHITESPACE_CODE_POINTS] = Class.BLANK
    for characters, char_class in _EXPLICIT_CHAR_CLASSES.items():
        classes[list(map(ord, characters))] = char_class
    return classes


@cache
def pretokenizer() -> Pretokenizer:
    """Build the pretokenizer's lookup tables, cached per process."""
    transitions = np.array(
        [
            [_read(char_class, lookahead, state) for state in Open]
            for char_class, lookahead in product(Class, Ahead)
        ]
    )
    return Pretokenizer(
        classes=_code_point_classes(),
        n_lookaheads=len(Ahead),
        backward=Automaton.of(
            len(Class),
            len(Ahead),
            lambda char_class, lookahead: int(
                _propagate_lookahead(char_class, lookahead)
            ),
        ),
        forward=Automaton.of(
            len(transitions),
            len(Open),
            lambda symbol, state: int(transitions[symbol, state, 0]),
        ),
        begins_piece=transitions[:, :, 1].astype(bool),
    )


def find_safe_split_offsets(data: np.ndarray, chunk_size: int) -> np.ndarray:
    """Return offsets about ``chunk_size`` bytes apart at which UTF-8 text can be split without changing any piece.

    The offsets include 0 and the end of the data. Splitting between a visible character and
    the whitespace after it is safe because no piece spans that boundary.
    """
    candidates = 1 + np.flatnonzero(
        (data[:-1] > 0x20)
        & (data[:-1] < 0x7F)
        & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    )
    indices = np.searchsorted(candidates, np.arange(chunk_size, len(data), chunk_size))
    return np.r_[
        0, np.unique(candidates[indices[indices < len(candidates)]]), len(data)
    ]
