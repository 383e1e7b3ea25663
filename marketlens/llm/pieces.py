"""SentencePiece merge encoding by a table of prefixes.

A merge encoding is settled piece by piece: whether two pieces can stand side by
side depends on these two alone, and every prefix of a text has exactly one
encoding.  So it is enough to store, for each prefix, the last piece of its
encoding.  An automaton finds the pieces that end at a place; the one that is
compatible with the last piece of the prefix before it is entered.  The ids are
then recovered from the end backwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
NEVER = 1 << 60
RECENT_BYTES = 32 << 20
RECENT_PAIRS = 1 << 17


class RecentWords:
    """The ids of words met lately, so that frequent words are encoded once and rare ones are forgotten.

    Words are held in two parts.  When the newer one is full it takes the place
    of the older, whose words are gone unless they were met again meanwhile.
    """

    def __init__(self, encode: Callable[[str], bytes], before: str = ""):
        self.encode, self.before = encode, before
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    def ids(self, words: list[str]) -> bytes:
        for word in set(words).difference(self.newer):
            self.newer[word] = self.older.get(word) or self.encode(self.before + word)
            self.held += len(word) + 150
        ids = b"".join(map(self.newer.__getitem__, words))
        if self.held > RECENT_BYTES:
            self.newer, self.older, self.held = {}, self.newer, 0
        return ids


class PieceTable:
    """Encodes texts as the model's library does, for merge models that keep white space as it is."""

    def __init__(self, model_file: str):
        self.model = model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        usable = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.piece = {i: model.id_to_piece(i) for i in usable}
        self.ids = {piece: i for i, piece in self.piece.items()}
        if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece reaches over the border of a word")
        self.rank = {piece: rank for rank, piece in enumerate(sorted(self.ids, key=lambda p: -model.get_score(self.ids[p])))}
        # What stood at a piece's left and right edge while it was built, and the rank of the merge that ended it.
        self.left: dict[int, list[tuple[str, int]]] = {}
        self.right: dict[int, list[tuple[str, int]]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(self.ids, key=len):
            self._add(piece)
        self.automaton.make_automaton()
        letters = "".join(re.escape(piece) for piece in self.ids if len(piece) == 1)
        self.unknown = re.compile(f"([^{letters}]+)")
        self.pair_fits = lru_cache(RECENT_PAIRS)(self._pair_fits)
        self.raw = [np.array([i], "<u4").tobytes() for i in range(size)]
        self.spaced = RecentWords(self._encode_unit, SPACE)
        self.plain = RecentWords(self._encode_unit)

    def _add(self, piece: str) -> None:
        number = self.ids[piece]
        if len(piece) == 1:
            self.left[number] = self.right[number] = [(piece, NEVER)]
        else:
            built = self._merge(piece)
            if built is None:
                return  # no sequence of merges makes it, so no text contains it
            first, second = (self.ids[part] for part in built)
            rank = self.rank[piece]
            self.left[number] = [*self.left[first][:-1], (self.piece[first], rank), (piece, NEVER)]
            self.right[number] = [*self.right[second][:-1], (self.piece[second], rank), (piece, NEVER)]
        self.automaton.add_word(piece, (number, len(piece)))

    def _merge(self, piece: str) -> tuple[str, str] | None:
        """The last two parts from which merging makes the piece, if it does."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[best] == NEVER:
                return None
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _pair_fits(self, first: int, second: int) -> bool:
        """Whether merging leaves the border between two pieces alone.

        Follows both edges through time: a merge across the border happens if
        it ranks before the merges that would replace its parts.  Of equal
        merges the leftmost comes first.
        """
        ends, begins = self.right[first], self.left[second]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], begins[j]
            across = self.rank.get(a + b, NEVER)
            if across < a_until and across <= b_until and across < NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _encode_known(self, text: str) -> bytes | None:
        """The ids of a text, or nothing if it has characters that are in no piece."""
        last = [0] * (len(text) + 1)
        length = last.copy()
        for end, (number, size) in self.automaton.iter(text):
            end += 1
            start = end - size
            if not length[end] and (not start or (length[start] and self.pair_fits(last[start], number))):
                last[end], length[end] = number, size
        out, end = [], len(text)
        while end:
            if not length[end]:
                return None
            out.append(self.raw[last[end]])
            end -= length[end]
        return b"".join(reversed(out))

    def _encode_unit(self, text: str) -> bytes:
        ids = self._encode_known(text)
        if ids is None:  # characters that are in no piece never merge; they become their bytes
            parts = enumerate(self.unknown.split(text))
            ids = b"".join(
                b"".join(self.raw[self.bytes[b]] for b in part.encode()) if i % 2 else self._encode_known(part)
                for i, part in parts
            )
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, 32-bit little-endian, between the begin and end ids.

        Pieces hold white space only in front and no line break, so words are
        encoded one by one, those met lately only once.
        """
        out = [self.raw[self.model.bos_id()]]
        if text:
            for i, line in enumerate((" " + text.replace(SPACE, " ")).split("\n")):
                if i:
                    out.append(self.plain.ids(["\n"]))
                if "  " in line or line.endswith(" "):
                    runs = re.findall(" +[^ ]*|[^ ]+", line)
                    out.append(self.plain.ids([run.replace(" ", SPACE) for run in runs]))
                else:
                    first, *words = line.split(" ")
                    out.append(self.plain.ids([first] if first else []))
                    out.append(self.spaced.ids(words))
        out.append(self.raw[self.model.eos_id()])
        return b"".join(out)


@cache
def piece_table(model_file: str) -> PieceTable:
    """One table for each worker process, kept for its later tasks."""
    return PieceTable(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text with begin and end ids, and decode the ids again.

    Returns doc_id, ids (32-bit little-endian) and decoded.  A missing text
    counts as empty and has the two outer ids alone.  Every row is encoded by
    itself, so repeated rows and missing ids need no care.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model_file)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                ids = [table.encode(text.as_py() or "") for text in rows["text"]]
                decoded = [table.model.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.string())}
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id long, ids binary, decoded string")
