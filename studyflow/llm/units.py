"""Cached tokenization of whole texts by space-delimited units.

A byte-level BPE split pattern never lets a token cross from one word into the
next: a single space belongs to the word after it, and a line break stands
alone. So ``" word"`` or ``"\\nWord"`` has the same tokens wherever it occurs,
and most of a corpus is served from a dictionary of such units. Texts with
other white space between words are tokenized as one unit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

IRREGULAR = b"irregular"  # no multiple of four bytes, so never a sequence of ids


class UnitEncoder:
    """Encodes texts with ``encode_units`` (texts to little-endian uint32 ids), once for each unit.

    ``max_units`` and ``LONGEST`` bound the memory of the dictionary: it is
    emptied when full, and a text with a longer unit is encoded as a whole.
    Neither changes a result.
    """

    LONGEST = 64

    def __init__(self, encode_units: Callable[[list[str]], list[bytes]], max_units: int = 400_000):
        self.encode_units = encode_units
        self.max_units = max_units
        self.known: dict[str, bytes] = {}

    def _learn(self, units: list[str]) -> None:
        # A unit is written without its leading space; one led by a line break has none.
        regular = [u for u in units if u.strip() and not u[-1].isspace() and not u[1 if u[0] == "\n" else 0].isspace()]
        self.known.update(dict.fromkeys(units, IRREGULAR))
        self.known.update(zip(regular, self.encode_units([u if u[0] == "\n" else " " + u for u in regular])))

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of each text (uint32); a null text has none.

        New units are gathered over all given texts and encoded together.
        """
        texts = [text or "" for text in texts]
        split = [text.replace("\n", " \n").split(" ") for text in texts]
        wanted = set().union(*(units[1:] for units in split))
        if len(self.known) + len(wanted) > self.max_units:
            self.known.clear()
        self._learn([unit for unit in wanted.difference(self.known) if len(unit) <= self.LONGEST])
        out: list[bytes | None] = []
        whole = []
        for text, (first, *rest) in zip(texts, split):
            found = list(map(self.known.get, rest))
            if None in found or IRREGULAR in found or (rest and (not first or first[-1].isspace())):
                out.append(None)
                whole.append(text)
            else:
                out.append(b"".join(found))
                whole.append(first)
        return [np.frombuffer(head + (tail or b""), "<u4") for head, tail in zip(self.encode_units(whole), out)]
