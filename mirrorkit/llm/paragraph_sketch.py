"""Comparing versions of documents by invertible Bloom lookup sketches.

A sketch sums up the digests of a text's paragraphs in a fixed number of
cells. Subtracting the sketch of another version cancels what both have, and
peeling the rest yields the digests of the paragraphs that differ. If too
many differ for the cells, larger sketches are made.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS = 24
GROWTH = 16
MIXER = np.uint64(0x9E3779B97F4A7C15)
#: Paragraphs are cut after sentences, and longer ones after words that the words themselves select.
_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+\s*|\n\s*|$)")
LONG_CHARS = 160
WORDS_PER_PART = 16


def paragraphs(text: str) -> Iterator[str]:
    """Parts of a text, in order, nothing left out. An edit changes only the parts that it touches."""
    for part in _SENTENCE.findall(text):
        if len(part) <= LONG_CHARS:
            if part:
                yield part
            continue
        held: list[str] = []
        for word in part.split(" "):
            held.append(word)
            if crc32(word.encode()) % WORDS_PER_PART == 0:
                yield " ".join(held)
                held = []
        if held:
            yield " ".join(held)


def digests(text: str) -> np.ndarray:
    """A 64-bit digest for each paragraph; repeats are numbered and so digests of their own."""
    times: dict[str, int] = {}
    found = []
    for part in paragraphs(text):
        times[part] = n = times.get(part, 0) + 1
        found.append(xxhash.xxh64_intdigest(part, n))
    return np.unique(np.array(found, np.uint64))


def _checks(keys: np.ndarray) -> np.ndarray:
    """32 bits that tell one digest from the exclusive or of several."""
    return keys * MIXER >> np.uint64(32)


@dataclass
class Sketch:
    """In each cell, the number of digests and the exclusive or of them and of their check bits."""

    counts: np.ndarray
    keys: np.ndarray
    checks: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, size: int = CELLS) -> Sketch:
        empty = cls(np.zeros(size, np.int64), np.zeros(size, np.uint64), np.zeros(size, np.uint64))
        empty.add(keys, np.ones(len(keys), np.int64))
        return empty

    def add(self, keys: np.ndarray, times: np.ndarray) -> None:
        """Put digests into one cell in each third; adding one again with its negative count takes it out."""
        third, checks = np.uint64(len(self.counts) // 3), _checks(keys)
        for n in range(3):
            cells = ((keys >> np.uint64(20 * n)) % third + np.uint64(n) * third).astype(np.int64)
            np.add.at(self.counts, cells, times)
            np.bitwise_xor.at(self.keys, cells, keys)
            np.bitwise_xor.at(self.checks, cells, checks)

    def __sub__(self, other: Sketch) -> Sketch:
        return Sketch(self.counts - other.counts, self.keys ^ other.keys, self.checks ^ other.checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Empty a difference: the digests only the first and only the second has, or None if too many are left."""
        only = {1: [], -1: []}
        while (single := np.flatnonzero((np.abs(self.counts) == 1) & (_checks(self.keys) == self.checks))).size:
            keys, at = np.unique(self.keys[single], return_index=True)
            signs = self.counts[single[at]]
            for sign, found in only.items():
                found.append(keys[signs == sign])
            self.add(keys, -signs)
        if self.counts.any() or self.keys.any():
            return None
        return tuple(np.sort(np.concatenate([*found, np.zeros(0, np.uint64)])) for found in only.values())

    def __str__(self) -> str:
        cells = np.rec.fromarrays((self.counts, self.keys, self.checks), dtype="<u2,<u8,<u4")
        return b64encode(cells.tobytes()).decode()


def differing(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digests only one of them has, from sketches of growing size."""
    size = CELLS
    while (found := (Sketch.of(first, size) - Sketch.of(second, size)).peel()) is None:
        size *= GROWTH
    return found


def compare(text: Column | str, *versions: Column | str) -> Column:
    """Fingerprints of each whole text and of its other versions, and what they share.

    A struct of ``fingerprints``, the smallest sketch of the text and of each
    version as strings, which are equal for equal texts, and for each
    version: ``likeness``, the share of both texts' paragraphs that the other
    has too (0 to 1; two empty texts: 1), and the digests of paragraphs that
    were ``removed`` from the text and ``added`` to it. Null counts as empty.
    """

    def compared(*texts: pd.Series) -> pd.DataFrame:
        rows = []
        for own, *others in zip(*texts):
            own, *others = (digests(t or "") for t in (own, *others))
            changes = [differing(own, other) for other in others]
            likeness = [
                1 - (len(removed) + len(added)) / max(len(own) + len(other), 1) for other, (removed, added) in zip(others, changes)
            ]
            removed, added = ([change[side].view(np.int64) for change in changes] for side in (0, 1))
            rows.append(([str(Sketch.of(keys)) for keys in (own, *others)], likeness, removed, added))
        return pd.DataFrame(rows, columns=["fingerprints", "likeness", "removed", "added"])

    kind = "fingerprints array<string>, likeness array<double>, removed array<array<bigint>>, added array<array<bigint>>"
    return F.pandas_udf(compared, kind).asNondeterministic()(text, *versions)
