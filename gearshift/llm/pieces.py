"""Texts to token ids and back with merge-type SentencePiece vocabularies.

A text is first a row of characters, spaces written as ``▁``.  An agenda
holds every pair of neighbours that form a piece of the vocabulary, best score
first, then leftmost; the best pair is merged and its new neighbours enter the
agenda, until none is left.  Characters without a piece become bytes.

No piece goes on past the space that begins the next word, which is checked
when the vocabulary is read.  Words are therefore merged apart from each other, as are
their parts between two characters that no piece holds side by side, and
remembered, up to ``REMEMBERED`` of them in a worker.  Every word new to a
slice of an Arrow batch is also encoded by the sentencepiece library, and a
difference is an error: such a vocabulary needs rules that this module lacks.

A null text is empty.
"""

from __future__ import annotations

import codecs
import functools
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession, functions as F

from gearshift.llm.text import bounded_slices
from gearshift.session import ship_package

SPACE = "▁"
#: Words that a worker remembers; longer ones than ``LONG`` characters are merged anew each time.
REMEMBERED, LONG = 300_000, 64
#: Bytes of text that are encoded at a time.
SLICE = 1 << 21

codecs.register_error("mark per byte", lambda error: ("�" * (error.end - error.start), error.end))


def merged(word: str, order: dict[str, float]) -> list[str]:
    """Pieces of a word: neighbours are joined by rising ``order`` (falling score), from the left where it is equal."""
    agenda = [(order[pair], k, pair) for k, pair in enumerate(map(add, word, word[1:])) if pair in order]
    if not agenda:
        return list(word)
    heapify(agenda)
    parts, n = list(word), len(word)
    before, after = list(range(-1, n)), list(range(1, n + 2))
    while agenda:
        _, left, piece = heappop(agenda)
        right = after[left]
        # Pairs of which a side has been merged with others since are void.
        if right >= n or not parts[left] or parts[left] + parts[right] != piece:
            continue
        parts[left], parts[right] = piece, ""
        after[left] = right = after[right]
        before[right] = left
        if right < n:
            pair = piece + parts[right]
            if pair in order:
                heappush(agenda, (order[pair], left, pair))
        left = before[left]
        if left >= 0:
            pair = parts[left] + piece
            if pair in order:
                heappush(agenda, (order[pair], left, pair))
    return [part for part in parts if part]


class Vocabulary(dict):
    """Pieces, merge order and ids of a model file; as a mapping, the ids of words as little-endian bytes."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        self.control = np.array([library.is_control(k) for k in every])
        self.byte = [k for k in every if library.is_byte(k)]
        named = {library.id_to_piece(k): k for k in every
                 if not (self.control[k] or library.is_byte(k) or library.is_unknown(k))}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in named):
            raise ValueError("pieces of this vocabulary reach past the end of a word")
        #: Characters that stand next to each other in some piece; no merge crosses any other two.
        self.pairs = {pair for piece in named for pair in map(add, piece, piece[1:])}
        self.order = {piece: -library.get_score(k) for piece, k in named.items()}
        self.ids = {piece: k.to_bytes(4, "little") for piece, k in named.items()}
        self.starts_word = np.zeros(len(every), bool)
        self.starts_word[[k for piece, k in named.items() if piece.startswith(SPACE)]] = True
        self.surface = [b""] * len(every)
        for piece, k in named.items():
            self.surface[k] = piece.replace(SPACE, " ").encode()
        for value, k in enumerate(self.byte):
            self.surface[k] = bytes([value])
        if library.unk_id() >= 0:
            self.surface[library.unk_id()] = " ⁇ ".encode()
        self.new: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if word in self.older:
            self[word] = ids = self.older[word]
            return ids
        pairs = self.pairs
        cuts = [k for k, pair in enumerate(map(add, word, word[1:]), 1) if pair not in pairs]
        if cuts:
            ids = b"".join([self[word[a:b]] for a, b in zip([0, *cuts], [*cuts, len(word)])])
        else:
            ids = b"".join([self.ids[part] if part in self.ids else self._spelled(part) for part in merged(word, self.order)])
        if word[0] == SPACE:
            self.new[word] = ids
        if len(word) <= LONG:
            self[word] = ids
        return ids

    def _spelled(self, character: str) -> bytes:
        ids = [self.byte[b] for b in character.encode()] if self.byte else [self.library.unk_id()]
        return b"".join(k.to_bytes(4, "little") for k in ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text, four bytes each."""
        return b"".join(map(self.__getitem__, re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)))
                        ) if text else b""

    def check(self) -> None:
        """Compare the words met since the last check with the library, which puts a space before each text."""
        words = [word for word in self.new if word != SPACE]
        for word, ids in zip(words, self.library.encode([word[1:].replace(SPACE, " ") for word in words], num_threads=1)):
            if self.new[word] != array("i", ids).tobytes():
                raise ValueError(f"the library splits {word[:80]!r} in another way")
        self.new.clear()
        # Words that aren't met again before as many others are forgotten.
        if len(self) > REMEMBERED // 2:
            self.older = dict(self)
            self.clear()

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids.  Control ids are silent; bytes that form no character give one mark each."""
        cuts = np.flatnonzero(self.control[ids])
        parts = [part[~self.control[part]] for part in np.split(ids, cuts)]
        text = "".join(b"".join(map(self.surface.__getitem__, part.tolist())).decode("utf-8", "mark per byte")
                       for part in parts)
        said = next((part for part in parts if len(part)), None)
        return text[1:] if said is not None and self.starts_word[said[0]] else text


@functools.lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary per worker process, with the words that it remembers."""
    return Vocabulary(model)


def _encode(texts: pa.Array, known: Vocabulary, end: bool) -> pa.Array:
    last = known.library.eos_id().to_bytes(4, "little") if end else b""
    rows = [known.encode(value.as_py() or "") + last for value in texts]
    known.check()
    starts = np.cumsum([0] + [len(row) // 4 for row in rows])
    values = pa.Array.from_buffers(pa.int32(), int(starts[-1]), [None, pa.py_buffer(b"".join(rows))])
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)


def _decode(rows: pa.Array, known: Vocabulary) -> pa.Array:
    return pa.array([known.decode(np.asarray(row.values, dtype=np.int64)) if row.is_valid else None for row in rows], pa.string())


def encoded(text: Column, model: bytes, end: bool = True) -> Column:
    """Token ids (array<int>) of a text, with the vocabulary's end id last if ``end``.

    ``model`` is the content of a model file.
    """
    ship_package(SparkSession.active())

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for part in bounded_slices(column, SLICE):
                yield _encode(part, vocabulary(model), end)

    return F.arrow_udf(run, "array<int>")(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The text that token ids (array<int>) stand for; null for null."""
    ship_package(SparkSession.active())

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield _decode(column, vocabulary(model))

    return F.arrow_udf(run, "string")(ids)


def round_trip(text: Column, model: bytes, end: bool = True) -> Column:
    """Struct of ``ids`` as from ``encoded`` and the ``text`` decoded from them, both made in one worker."""
    ship_package(SparkSession.active())

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for part in bounded_slices(column, SLICE):
                ids = _encode(part, vocabulary(model), end)
                yield pa.StructArray.from_arrays([ids, _decode(ids, vocabulary(model))], ["ids", "text"])

    return F.arrow_udf(run, "struct<ids: array<int>, text: string>")(text)
