"""Lexical search, resampling and byte-pair encoding against plain Python on made-up documents."""

import base64
import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from marketlens.llm.byte_pairs import SPLIT, MergeReplay, byte_encoder, encode_byte_pairs, read_ranks
from marketlens.llm.lexical import ranked_documents
from marketlens.llm.resampling import resample
from marketlens.llm.run_hashes import run_checksums
from marketlens.llm.words import text_blocks
from tests.llm.rows import corpus, frame, sentence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LAST = 2**63 - 1


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def ranked(rows, items, k):
    """Every document scored for every item."""
    counts = [collections.Counter(terms(text)) for _, text, *_ in rows]
    held = collections.Counter(term for own in counts for term in own)
    n_docs, n_terms = sum(bool(own) for own in counts), sum(own.total() for own in counts)
    out = []
    for item, text in items:
        scored = []
        for (i, *_), own in zip(rows, counts):
            m = 10 + 90 * own.total() * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1))) * (10**9 * own[term] // (1000 * own[term] + 8 * m))
                for term in set(terms(text))
                if own[term]
            )
            if score > 0:
                scored.append((-score, LAST if i is None else i))
        out += [(item, rank, None if i == LAST else i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return collections.Counter(out)


@pytest.mark.parametrize("block_chars", [4 << 20, 400])
def test_documents_are_ranked_for_items(spark, block_chars):
    rng = random.Random(8)
    rows = corpus(size=80)
    texts = [text for _, text, *_ in rows if text and len(text) > 300]
    items = [(n, " ".join(rng.sample(texts[n].split(), 12)) + ", " + sentence(rng, 5)) for n in range(12)]
    items += [(20, None), (21, " ,.-"), (22, "nothinghasthis"), (23, "TWO"), (None, "two words"), (23, "TWO"), (24, texts[0])]
    table = spark.createDataFrame([(*item, "kept") for item in items], "item_id long, text string, score string")
    found = ranked_documents(frame(spark, rows), table, 10, block_chars)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert collections.Counter(map(tuple, found.collect())) == ranked(rows, items, 10)


def test_search_of_empty_tables(spark):
    docs, items = frame(spark, corpus(size=5)), spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).isEmpty()
    assert ranked_documents(docs, items.limit(0)).isEmpty()


def test_run_checksums_equal_zlib():
    import pyarrow as pa

    rng = random.Random(3)
    texts = ["".join(rng.choice("abcXYZ  ,.-0é日") for _ in range(rng.randint(0, 60))) for _ in range(500)]
    texts += ["", None, "x" * 64, "x" * 65 + " b c", "a " + "y" * 3000 + " c d", "a b", "Z"]
    for limit in (200, 1 << 20):
        for first, end, data, offsets in text_blocks(pa.array(texts), limit):
            for width, (checksums, ends) in enumerate(run_checksums(data, offsets, 3), 1):
                for row, text in enumerate(texts[first:end]):
                    words = terms(text)
                    expected = [zlib.crc32(" ".join(words[j : j + width]).encode()) for j in range(len(words) - width + 1)]
                    assert checksums[ends[row] : ends[row + 1]].tolist() == expected


def drawn(rows, target, percent, min_words):
    def features(text):
        words = terms(text)
        return [zlib.crc32(" ".join(words[j : j + n]).encode()) % 10000 for n in (1, 2, 3) for j in range(len(words) - n + 1)]

    own = [features(text) for _, text, *_ in rows]
    s, t = collections.Counter(x for f in own for x in f), collections.Counter(x for text in target for x in features(text))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in range(10000)]
    out, eligible = [], []
    for (i, text, *_), f in zip(rows, own):
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(f), weight, score, None])
        if len(terms(text)) >= min_words:
            eligible.append((-score, LAST if i is None else i, len(out) - 1))
    for rank, (*_, row) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1):
        out[row][4] = rank
    return collections.Counter(map(tuple, out))


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_draw_equals_a_full_sort(spark, percent):
    rows = corpus(size=150)
    rows += [rows[10]] * 30  # equal keys
    target = [text for _, text, *_ in rows[:9]] + [None, ""]
    table = spark.createDataFrame([(text,) for text in target], "text string")
    found = resample(frame(spark, rows), table, percent)
    assert collections.Counter(map(tuple, found.collect())) == drawn(rows, target, percent, 20)


def test_draw_from_empty_tables(spark):
    docs = frame(spark, corpus(size=5))
    assert resample(docs.limit(0), docs).isEmpty()
    assert resample(docs, docs.limit(0)).where("rank IS NOT NULL").count() == docs.where("size(split(text, ' ')) >= 20").count() * 5 // 100


def test_byte_pairs_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    odd = ["a" * 3000, "ab" * 2000, " " * 300 + "x", "\n\n \n x\n", "a  b   c ", "I'll   go\x85 \x1c<|endoftext|>", "日本 𝔘 \x00 \t"]
    odd += ["".join(rng.choice("aabcdeinorst  \n\t'.,1\xa0é日") for _ in range(rng.randint(0, 50))) for _ in range(3000)]
    rows = corpus() + [(900 + n, text, None, None) for n, text in enumerate(odd)]
    expected = [(i, tuple(library.encode_ordinary(text or "")), (text or "").encode()) for i, text, *_ in rows]
    found = encode_byte_pairs(frame(spark, rows), path).collect()
    got = [(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in found]
    assert collections.Counter(got) == collections.Counter(expected)
    assert encode_byte_pairs(frame(spark, []), path).select(F.length("ids")).isEmpty()


def test_every_token_comes_from_merges():
    """The replay forms all places of a token at once, which is right only if each token is reached from its parts."""
    tokens = byte_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).tokens
    assert MergeReplay(tokens)(tokens) == [np.array([i], "<u4").tobytes() for i in range(len(tokens))]


def test_rank_files_without_gaps_only():
    with pytest.raises(ValueError):
        read_ranks(b"YQ== 0\nYg== 2\n")
