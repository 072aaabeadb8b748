"""Splitting texts into pieces whose tokens do not depend on the rest of the text.

Byte-level vocabularies split a text with this pattern before they merge
anything. A match never spans the place before a space that follows something
other than white space, so a text can be cut there, which is much cheaper than
running the pattern; the tokens of a piece are worked out once and kept.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable
from contextlib import contextmanager

import regex

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT_RE = regex.compile(SPLIT)
# A space after something other than white space.
CUT = re.compile(r" (?<=\S )")

# Pieces kept in a generation of a store, about 80 MB.
KEPT_PIECES = 400_000
# A longer piece is worked out each time, so that odd texts cannot fill the memory.
KEPT_LENGTH = 200


class PieceStore(dict):
    """What ``work_out`` returns for a piece, remembered up to a bound.

    A full store becomes the older generation; pieces that are asked for
    again move from there to the new one, so common words stay.
    """

    def __init__(self, work_out: Callable[[str], object], kept: int = KEPT_PIECES):
        super().__init__()
        self.work_out, self.kept = work_out, kept
        self.older: dict[str, object] = {}

    def __missing__(self, piece: str):
        value = self.older.get(piece)
        if value is None:
            value = self.work_out(piece)
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= self.kept:
                self.older = dict(self)
                self.clear()
            self[piece] = value
        return value


@contextmanager
def many_objects():
    """Pause the cycle collector, which would walk through all remembered pieces again and again."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


class TextCodes:
    """Concatenated codes (bytes) of a text's pieces, for ``encode`` from a pattern match to bytes."""

    def __init__(self, encode: Callable[[str], bytes], kept: int = KEPT_PIECES):
        def several(s: str) -> bytes:
            return b"".join(map(self.whole.__getitem__, SPLIT_RE.findall(s)))

        self.whole = PieceStore(encode, kept)
        self.several = several

        def one_word(word: str) -> bytes:
            # Letters alone are one match, together with the space before them; a closing mark is the next.
            if word.isalpha():
                return encode(" " + word)
            if word[-1:] in (".", ",") and word[:-1].isalpha():
                return self.after_space[word[:-1]] + self.whole[word[-1]]
            return several(" " + word)

        self.after_space = PieceStore(one_word, kept)

    def __call__(self, text: str) -> bytes:
        first, *rest = CUT.split(text)
        return self.several(first) + b"".join(map(self.after_space.__getitem__, rest))
