"""Cutting texts into pieces that a byte-level tokenizer encodes independently.

The split patterns of byte-level BPE tokenizers never let a token run from a
visible character into white space. A text may therefore be cut in front of
every run of white space, and the ids of the pieces, joined, are the ids of
the text. Nor does a token run from a letter into a punctuation mark, so a word
and the comma after it are two pieces. Pieces repeat a lot, so each is encoded
once and then looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import Any

WHITE = "\t-\r \x85\xa0  -     　"
LETTERS = "A-Za-zÀ-ÖØ-öø-ʯ"
PIECES = re.compile(f"[{WHITE}]*+(?:[{LETTERS}]++(?![^.,;:!?{WHITE}])|[^{WHITE}]+)|[{WHITE}]+")
CACHE_ENTRIES = 600_000
LONGEST_KEPT = 64  # characters; longer pieces rarely repeat and would make the size of a full cache unknown


class PieceCache:
    """Looks pieces up and encodes those not seen yet.

    Long pieces are never kept, and everything is forgotten when ``entries``
    pieces are, so memory stays bounded.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Sequence[Any]], entries: int = CACHE_ENTRIES):
        self.encode, self.entries, self.known = encode, entries, {}

    def __call__(self, text: str) -> list[Any]:
        """What ``encode`` gives for each piece of the text, in order."""
        pieces = PIECES.findall(text)
        known, once = self.known, {}
        new = list({p for p in pieces if p not in known})
        if new:
            if len(known) + len(new) > self.entries:
                known.clear()
                new = list(set(pieces))
            for piece, found in zip(new, self.encode(new)):
                (known if len(piece) <= LONGEST_KEPT else once)[piece] = found
        return [known[p] if p in known else once[p] for p in pieces] if once else [known[p] for p in pieces]
