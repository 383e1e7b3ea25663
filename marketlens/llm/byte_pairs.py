"""Byte-level pair encoding by replaying the merges over all new words of a batch of documents.

The words that a batch adds to those already known are laid out one after
another as bytes.  An index leads from each token that two neighbours can form
to the places where they stand.  Tokens are then formed in the order of their
ranks, each at all its places at once; only the neighbours of a formed token
are looked at again.  Every distinct word is encoded once.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import text_blocks

# How the vocabulary's texts were split into words before its merges were learned.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Two and more characters of the Unicode property White_Space.
WIDE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]{2,}")
CACHE_BYTES = 250 << 20
REPLAY_BYTES = 4 << 20
BATCH_BYTES = 8 << 20
GONE = -1


def read_ranks(content: bytes) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank on each line), by rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines()) if token}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


class MergeReplay:
    """Turns words into token ids by merging neighbours, lowest rank first.

    The vocabulary must come from merges, so that every token ranks after the
    two parts it was made from; then all places of a token can be formed at once.
    """

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        self.bytes = np.array([*(ids[bytes([b])] for b in range(256)), GONE])
        self.lengths = [len(token) for token in tokens]
        self.size = len(tokens)
        # Every way to form a token from two others.
        merges = {
            ids[token[:cut]] * self.size + ids[token[cut:]]: i
            for i, token in enumerate(tokens)
            for cut in range(1, len(token))
            if token[:cut] in ids and token[cut:] in ids
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.formed = np.array([merges[pair] for pair in self.pairs.tolist()], np.int64)

    def _index(self, index: dict[int, list[np.ndarray]], places: np.ndarray, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Enter the places whose neighbours can form a token; returns the tokens that are new to the index."""
        wanted = first * self.size + second
        at = self.pairs.searchsorted(wanted)
        hit = (self.pairs.take(at, mode="clip") == wanted) & (first >= 0) & (second >= 0)
        if not hit.any():
            return []
        tokens, places = self.formed[at[hit]], places[hit]
        order = tokens.argsort(kind="stable")
        tokens, places = tokens[order], places[order]
        starts = [0, *(np.flatnonzero(tokens[1:] != tokens[:-1]) + 1).tolist()]
        new = []
        for token, start, end in zip(tokens[starts].tolist(), starts, [*starts[1:], len(tokens)]):
            if token not in index:
                index[token] = []
                new.append(token)
            index[token].append(places[start:end])
        return new

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, 32-bit little-endian."""
        # A gone place behind each word keeps neighbours of different words apart.
        ends = np.cumsum([len(word) + 1 for word in words])
        letters = np.frombuffer(b"\0".join([*words, b""]), np.uint8).astype(np.int64)
        letters[ends - 1] = 256
        ids = self.bytes[letters]
        before, after = np.arange(-1, len(ids)), np.arange(1, len(ids) + 2)
        index: dict[int, list[np.ndarray]] = {}
        waiting = self._index(index, np.arange(len(ids) - 1), ids[:-1], ids[1:])
        heapify(waiting)
        while waiting:
            token = heappop(waiting)
            places = np.concatenate(index.pop(token))
            if len(places) > 1:
                places.sort()
                places = places[np.concatenate([[True], places[1:] != places[:-1]])]
            # The token is still to be formed where two whole neighbours fill its length.
            second = after[places]
            right = after[second]
            free = (ids[places] >= 0) & (right == places + self.lengths[token]) & (second < right)
            places, second, right = places[free], second[free], right[free]
            if len(places) > 1 and (places[1:] == second[:-1]).any():  # of overlapping places the leftmost counts
                kept, last = [], -1
                for i, (place, other) in enumerate(zip(places.tolist(), second.tolist())):
                    if place != last:
                        kept.append(i)
                        last = other
                places, second, right = places[kept], second[kept], right[kept]
            ids[places], ids[second] = token, GONE
            after[places], before[right] = right, places
            left = before[places]
            new = self._index(
                index,
                np.concatenate([left, places]),
                np.concatenate([ids[left], ids[places]]),
                np.concatenate([ids[places], ids[right]]),
            )
            for formed in new:
                if formed <= token:
                    raise ValueError("a token ranks before one of its parts")
                heappush(waiting, formed)
        kept = ids >= 0
        sums = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])] * 4
        out = ids[kept].astype("<u4").tobytes()
        return [out[a:b] for a, b in zip(sums[:-1].tolist(), sums[1:].tolist())]


class ByteEncoder:
    """Encodes texts as the vocabulary's library does, without special tokens."""

    def __init__(self, rank_file: bytes):
        self.tokens = read_ranks(rank_file)
        self.replay = MergeReplay(self.tokens)
        self.split = regex.compile(SPLIT)
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.held = 0

    @staticmethod
    def chunks_of(text: str) -> list[str]:
        """Cut a text at places where a word ends whatever stands on the other side.

        That is before every single white-space character; of a longer run, all
        but its last character are a word of their own.
        """
        out, start = [], 0
        for run in WIDE_SPACE.finditer(text):
            out += ByteEncoder._cut(text[start : run.start()])
            start = run.end() - (run.end() < len(text))
            out.append(text[run.start() : start])
        return out + ByteEncoder._cut(text[start:])

    @staticmethod
    def _cut(text: str) -> list[str]:
        first, *others = text.replace("\n", " \n").split(" ")
        return [*([first] if first else []), *[" " + x if x[:1] != "\n" else x for x in others]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, 32-bit little-endian."""
        if self.held > CACHE_BYTES:
            self.chunks, self.words, self.held = {}, {}, 0
        cut = [self.chunks_of(text) for text in texts]
        chunks = self.chunks
        if new := set().union(*cut).difference(chunks):
            split = {chunk: self.split.findall(chunk) for chunk in new}
            self._learn({word for words in split.values() for word in words}.difference(self.words))
            chunks.update((chunk, b"".join(map(self.words.__getitem__, words))) for chunk, words in split.items())
            self.held += sum(map(len, new)) + 150 * len(new)
        return [b"".join(map(chunks.__getitem__, own)) for own in cut]

    def _learn(self, words: set[str]) -> None:
        block, size = [], 0
        for word in words:
            block.append(word)
            size += len(word)
            if size > REPLAY_BYTES:
                self.words.update(zip(block, self.replay([w.encode() for w in block])))
                block, size = [], 0
        self.words.update(zip(block, self.replay([w.encode() for w in block])))
        self.held += sum(map(len, words)) + 150 * len(words)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def byte_encoder(rank_file: str) -> ByteEncoder:
    """One encoder for each worker process, kept for its later tasks."""
    with open(rank_file, "rb") as file:
        return ByteEncoder(file.read())


def encode_byte_pairs(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text by the ranks in ``rank_file`` and decode the ids again.

    Returns doc_id, ids (32-bit little-endian) and decoded (bytes).  A missing
    or empty text has no ids.  Every row is encoded by itself, so repeated rows
    and missing ids need no care.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(rank_file)
        for batch in batches:
            for first, end, _, _ in text_blocks(batch["text"], BATCH_BYTES):
                rows = batch.slice(first, end - first)
                ids = encoder.encode([text or "" for text in rows["text"].to_pylist()])
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "ids": pa.array(ids, pa.binary()), "decoded": pa.array(map(encoder.decode, ids), pa.binary())}
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id long, ids binary, decoded binary")
