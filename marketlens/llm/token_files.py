"""Token-id files: flat unsigned integers with 64-bit document offsets, for memory-mapped training input.

Each part has three files: ``<part>.ids`` (all token ids, 16 bits wide if the
vocabulary fits, else 32), ``<part>.ends`` (where each document ends in them)
and ``<part>.docs`` (the document ids).  Parts hold ascending ranges of document
ids.  A table beside them, the manifest, lists the files of the attempts that
succeeded and, by prefix sums over the parts, how many tokens come before each.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.tables import NO_ID, settled
from marketlens.llm.words import text_blocks

MANIFEST = "part int, name string, width int, n_docs long, n_tokens long"
CACHE_BYTES = 250 << 20
BATCH_BYTES = 4 << 20


class WordEncoder:
    """The tokenizer's ids of whole texts, each distinct word being encoded once.

    For tokenizers that drop white space, ignore case and split letters from
    signs, the ids of a text are those of its words in turn.
    """

    def __init__(self, tokenizer_file: str, width: int):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype(f"<u{width}")
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; the library is called once for all words that are new."""
        if self.held > CACHE_BYTES:
            self.words, self.parts, self.held = {}, {}, 0
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        if new := set().union(*cut).difference(self.words):
            split = {word: self._parts(word) for word in new}
            if unseen := list({part for parts in split.values() for part in parts}.difference(self.parts)):
                found = self.tokenizer.encode_batch_fast(unseen, add_special_tokens=False)
                self.parts.update((part, np.array(x.ids, self.dtype).tobytes()) for part, x in zip(unseen, found))
                self.held += sum(map(len, unseen)) + 150 * len(unseen)
            self.words.update((word, b"".join([self.parts[part] for part in parts])) for word, parts in split.items())
            self.held += sum(map(len, new)) + 150 * len(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]

    @staticmethod
    def _parts(word: str) -> tuple[str, ...]:
        """A word of letters and the stops behind it are encoded apart; anything else stays whole."""
        stem = word.rstrip(".,")
        if not stem.lower().isalpha():  # a lower-cased letter may end in a mark, which joins the stop
            return (word,)
        # The tokenizer lowers letter by letter; only a final sigma would come out otherwise here.
        stem_parts = (stem if "Σ" in stem else stem.lower(),)
        return stem_parts if len(stem) == len(word) else (*stem_parts, word[len(stem) :])


@cache
def word_encoder(tokenizer_file: str, width: int) -> WordEncoder:
    """One encoder for each worker process, kept for its later tasks."""
    return WordEncoder(tokenizer_file, width)


def id_width(tokenizer_file: str, end_id: int) -> int:
    """Bytes of the narrowest unsigned integer that holds every id."""
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
    return 2 if max(end_id, *vocabulary.values()) < 1 << 16 else 4


def _write_parts(folder: str, tokenizer_file: str, end_id: int, width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        store, path = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"  # an attempt never touches the files of another
        encoder = word_encoder(tokenizer_file, width)
        end = np.array([end_id], encoder.dtype).tobytes()
        ends, docs, total = [], [], 0
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                docs.append(batch["doc_id"].fill_null(NO_ID).to_numpy())
                for first, last, _, _ in text_blocks(batch["text"], BATCH_BYTES):
                    texts = batch["text"].slice(first, last - first).to_pylist()
                    for ids in encoder.encode([text or "" for text in texts]):
                        out.write(ids + end)
                        total += len(ids) // width + 1
                        ends.append(total)
        for kind, values in (("ends", np.array(ends, "<u8")), ("docs", np.concatenate([np.empty(0, "<i8"), *docs]))):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(values.astype("<i8" if kind == "docs" else "<u8").tobytes())
        if ends:
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "name": name, "width": width, "n_docs": len(ends), "n_tokens": total}],
                pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
            )

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every text, add ``end_id`` to each document, and write the ids in ascending doc_id order.

    ``folder`` must be reachable from all executors.  Returns the manifest: a
    row for each part with its files' ``name``, ``width`` in bytes, ``n_docs``,
    ``n_tokens`` and ``base``, the tokens before it.  Missing texts count as
    empty.  Rows without an id come first; repeated ids follow each other.  An
    empty table gives an empty manifest.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    width = id_width(tokenizer_file, end_id)
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    parts = settled(ordered.mapInArrow(_write_parts(folder, tokenizer_file, end_id, width), MANIFEST), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def open_values(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's integers: mapped into memory from a local or mounted disk, else read."""
    if not store.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def read_documents(folder: str, name: str, width: int) -> Iterable[tuple[int | None, int, np.ndarray]]:
    """(doc_id, first position in the part, ids) of each document of a part."""
    store, path = fs.FileSystem.from_uri(folder)
    ids = open_values(store, f"{path}/{name}.ids", f"<u{width}")
    ends = open_values(store, f"{path}/{name}.ends", "<u8")
    docs = open_values(store, f"{path}/{name}.docs", "<i8")
    start = 0
    for doc, end in zip(docs.tolist(), ends.tolist()):
        yield (None if doc == NO_ID else doc), start, ids[start:end]
        start = end


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """The documents in the files: doc_id, start (tokens before it in all parts) and ids (32-bit little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows, size = [], 0
                for doc, start, ids in read_documents(folder, part["name"], part["width"]):
                    rows.append((doc, part["base"] + start, ids.astype("<u4").tobytes()))
                    size += len(rows[-1][2])
                    if size > 8 << 20:
                        yield _document_batch(rows)
                        rows, size = [], 0
                yield _document_batch(rows)

    parts = max(1, manifest.count())
    return manifest.repartitionByRange(parts, "part").mapInArrow(read, "doc_id long, start long, ids binary")


def _document_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())]
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], [n for n, _ in kinds])
