"""SentencePiece BPE encoding through a table of prefixes.

For every prefix of a word the table holds the last token of the prefix's
encoding, which is unique: of the vocabulary's pieces that end there, it is
the one that merging would leave beside the last token before it. The ids
are then read off backwards. Time grows with the length of a word, however
long, not with its square.

For models of type BPE with byte fallback whose text gets one leading space
and is otherwise left as it is. No piece of such a vocabulary has a space
after another character, so the words of a text are encoded on their own.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_WORDS = 1 << 18


class _Words(dict):
    """The ids, as bytes, of words encoded so far; starts anew when full."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = array("i", self.encode(word)).tobytes()
        return ids


class PieceCodec:
    """Encodes texts as the model's own library does; see the module's text."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.pieces = {lib.id_to_piece(i): i for i in plain}
        self.names = {i: piece for piece, i in self.pieces.items()}
        self.scores = {piece: lib.get_score(i) for piece, i in self.pieces.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("the vocabulary has pieces that go beyond a word")
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.lengths = [len(self.names.get(i, "")) for i in range(size)]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, i in self.pieces.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.words = _Words(self._encode_word)
        #: For each token before (-1: none), the pieces that may follow it and those that may not.
        self.followers: dict[int, dict[int, bool]] = {i: {} for i in range(-1, size)}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text without begin and end ids; null and empty texts have none."""
        words = _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def _encode_word(self, word: str) -> list[int]:
        lengths, followers = self.lengths, self.followers
        last = [-1] * (len(word) + 1)
        done = -1
        for end, piece in self.automaton.iter(word):
            if end == done:
                continue
            before = last[end + 1 - lengths[piece]]
            if (fits := followers[before].get(piece)) is None:
                fits = followers[before][piece] = self._fits(before, piece)
            if fits:
                last[end + 1] = piece
                done = end
        ids, end = [], len(word)
        while end:
            if (piece := last[end]) < 0:  # no piece has this character: its bytes stand for it
                ids += [self.bytes[b] for b in reversed(word[end - 1].encode())]
                end -= 1
            else:
                ids.append(piece)
                end -= lengths[piece]
        ids.reverse()
        return ids

    def _fits(self, before: int, piece: int) -> bool:
        """Whether merging the characters of both leaves exactly these two (or ``piece`` alone, after none)."""
        tokens = [self.names[i] for i in (before, piece) if i >= 0]
        return self._merge("".join(tokens)) == tokens

    def _merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until no two make a piece."""
        tokens = list(text)
        while pairs := [(-self.scores[p], i) for i in range(len(tokens) - 1) if (p := tokens[i] + tokens[i + 1]) in self.scores]:
            i = min(pairs)[1]
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return tokens


@lru_cache(1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the 32k BPE model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode(text: Column | str, model: bytes) -> Column:
    """The ids of each text, ``array<int>``. ``model`` is shipped to the workers."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        rows = [codec.encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *rows]))

    # Else Spark would encode again for every place in which the ids are used.
    return ids.asNondeterministic()(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """The text each list of ids stands for; a null list gives an empty text."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        library = _codec(model).library
        return pa.array([library.decode(i.values.to_numpy().tolist() if i.is_valid else []) for i in lists], pa.string())

    return texts(ids)
