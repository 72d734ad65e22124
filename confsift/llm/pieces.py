"""Cut texts where no token of a byte-level BPE tokenizer can cross.

These tokenizers first split a text by a pattern in which only white space before a word joins
it: after a word or mark, white space always begins a new match. So a text can be cut there, and
the tokens of the pieces are the tokens of the whole. Long texts become short pieces, and as
most pieces (a word and the blank before it) occur again and again, each is encoded once for
many texts.
"""

from __future__ import annotations

import re
import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa

# Python counts U+001C to U+001F as white space, the tokenizers' patterns don't.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")

# Text of one call to the tokenizer, and pieces remembered by a worker.
CALL_CHARS = 1 << 20
REMEMBERED = 800_000

# Longer pieces aren't remembered.
LONG_PIECE = 64


def kept_in_worker(key: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once for each Python worker: Spark sends functions anew with
    each task, but its workers live on, and so do their modules."""
    store = sys.modules.setdefault("confsift_worker", types.ModuleType("confsift_worker")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]


class PieceEncoder:
    """Encodes texts piece by piece and remembers the results of short pieces.

    ``encode`` maps a list of pieces to a list of results, in one call to the tokenizer."""

    def __init__(self, encode: Callable[[list[str]], list]):
        self.encode = encode
        self.known: dict[str, object] = {}

    def __call__(self, texts: list[str]) -> Iterator[tuple[list[str], list]]:
        """For each text, its pieces in order and their results."""
        for group in by_size(texts):
            cut = [PIECE.findall(t) for t in group]
            here = set().union(*cut)
            if len(self.known) > REMEMBERED:  # what occurs here as well is worth keeping
                self.known = {p: self.known[p] for p in here if p in self.known}
            new = list(here.difference(self.known))
            for call in by_size(new):
                self.known.update(zip(call, self.encode(call)))
            for pieces in cut:
                yield pieces, list(map(self.known.__getitem__, pieces))
            for piece in new:
                if len(piece) > LONG_PIECE:
                    del self.known[piece]


def by_size(texts: list[str], chars: int = CALL_CHARS) -> Iterator[list[str]]:
    """Groups of neighbouring texts of at most ``chars`` together, or of a single longer one."""
    group, held = [], 0
    for text in texts:
        if group and held + len(text) > chars:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def strings(column: pa.Array) -> list[str]:
    """The texts, NULL as empty."""
    return [t or "" for t in column.to_pylist()]
