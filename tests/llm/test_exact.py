"""Corpus operators against plain Python on made-up documents."""

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from corpus_pipeline import drop_copies
from marketlens.llm import pieces
from marketlens.llm.leaks import leaked_items, without_leaks
from marketlens.llm.line_runs import drop_repeated_lines
from marketlens.llm.near_duplicates import BLOCK_ROWS, _open_blocks, near_duplicate_groups
from marketlens.llm.pieces import encode_pieces
from marketlens.llm.repeats import merged_intervals, remove_repeats
from marketlens.llm.shards import assign_shards, greedy_cuts, minimax_cuts
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.top_k import top_inner_products
from tests.llm.rows import SCHEMA, corpus, frame

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LAST = 2**63 - 1


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def counted(rows):
    return collections.Counter(map(tuple, rows))


@pytest.mark.parametrize("rows", [corpus(), []], ids=["odd", "empty"])
def test_lines_stay_in_the_first_document(spark, rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    number = lambda i: LAST if i is None else i
    owner = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(owner.get(key(line), LAST), number(i))
    expected = []
    for i, text, lines, band in rows:
        own = (text or "").split("\n")
        kept = [line for line in own if len(key(line)) < 10 or owner[key(line)] == number(i)]
        expected.append((i, "\n".join(kept), lines, band, len(own), len(own) - len(kept)))
    found = drop_repeated_lines(frame(spark, rows)).select("doc.*", "n_lines", F.col("n_dropped").alias("gone")).collect()
    assert counted(found) == counted(expected)


def test_lines_of_documents_without_ids(spark):
    rows = [(None if n % 2 else n, f"line number {n % 5}\nown line {n}", None, None) for n in range(40)]
    found = {(r.doc_id, r.text) for r in drop_repeated_lines(frame(spark, rows)).select("doc.doc_id", "doc.text").collect()}
    assert (2, "line number 2\nown line 2") in found and (12, "own line 12") in found
    assert {(None, f"own line {n}") for n in range(1, 40, 2)} <= found


@pytest.mark.parametrize("rows", [corpus(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("group_bytes", [6 << 20, 3000])
def test_repeated_strings_go(spark, rows, group_bytes):
    length = 200
    texts = [(text or "").encode() for _, text, *_ in rows]
    seen = collections.Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    expected = []
    for (i, *_), text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = True
        runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(text) else 0
        expected.append((i, len(text), int(gone.sum()), runs, bytes(b for b, g in zip(text, gone) if not g)))
    found = remove_repeats(frame(spark, rows), length, group_bytes).collect()
    assert counted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == counted(expected)


@pytest.mark.parametrize("length", [8, 13, 24])
def test_merged_shards_tell_equal_strings_apart_from_others(length):
    """Shards of made-up letters, cut from few passages, so that strings recur within and between shards."""
    draw = random.Random(length)
    passages = ["".join(draw.choices("ab", k=40)) for _ in range(12)]
    shards = ["\0".join(draw.choices(passages, k=5)) + "\0" for _ in range(7)]
    joined = "".join(shards)
    places = [k for k in range(len(joined)) if "\0" not in joined[k : k + length]]
    codes = [np.frombuffer(shard.encode(), np.uint8) for shard in shards]
    found = merged_intervals(codes, np.array(places), length).tolist()
    strings = [joined[k : k + length] for k in places]
    assert len(set(zip(found, strings))) == len(set(found)) == len(set(strings))


@pytest.mark.parametrize("rows", [corpus(), []], ids=["odd", "empty"])
def test_near_duplicates_are_linked(spark, rows):
    sets = [(i, shingles(text, 4)) for i, text, *_ in rows]
    parent = {i: i for i, _ in sets if i is not None}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if i is not None and j is not None and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    expected = [(i, len(s), None if i is None else root(i), i is None or root(i) == i) for i, s in sets]
    assert counted(near_duplicate_groups(frame(spark, rows), 4).collect()) == counted(expected)


def test_a_linked_group_is_not_compared_with_itself(spark):
    """Nearly all documents of a band are linked: rows sent stay in proportion to the documents."""
    for size in (4000, 16000):
        rows = [(1, node, 900, 0 if node else 1) for node in range(size)]
        sent = _open_blocks(spark.createDataFrame(rows, "band long, node long, n_chars long, label long"))
        assert sent.count() <= size + math.ceil(size / BLOCK_ROWS)


def test_benchmark_items_are_found_in_documents(spark):
    rows = corpus()
    texts = [text for _, text, *_ in rows if text and len(text) > 300][:6]
    items = [(n, " ".join(text.split(" ")[3:23])) for n, text in enumerate(texts)] + [(90, None), (91, "two words"), (None, texts[0][:100])]
    items += [(92 + size, " ".join(texts[size].split()[10 : 10 + size])) for size in (2, 3, 4)]

    def shared(item, text):
        """Shingles of the item, as long as a short item is, and how many of them the text has."""
        width = min(5, len((item or "").split()))
        own = shingles(item, width) if width else set()
        return len(own), len(own & shingles(text, width)) if width else 0

    expected = [
        (i, n, *shared(item, text))
        for i, text, *_ in rows
        for n, item in items
        if shared(item, text)[0] and 100 * shared(item, text)[1] >= 80 * shared(item, text)[0]
    ]
    assert all(any(n == 92 + size for _, n, *_ in expected) for size in (2, 3, 4))
    docs, table = frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    for block in (32 << 20, 100):
        found = leaked_items(docs, table, block_chars=block).drop("containment").collect()
        assert counted(found) == counted(expected)
    clean = without_leaks(docs, table)
    assert clean.schema == docs.schema
    assert len(expected) > 5 and clean.count() == len(rows) - sum(
        any(100 * shared(item, t)[1] >= 80 * shared(item, t)[0] for _, item in items if shared(item, t)[0])
        for _, t, *_ in rows
    )
    assert leaked_items(docs, table.limit(0)).isEmpty()


def test_documents_sharing_an_id_stay_unless_alike(spark):
    """The documents are made up for the test."""
    words = [" ".join(f"{letter}{n}" for n in range(40)) for letter in "abcd"]
    rows = [(5, words[0]), (5, words[1]), (5, words[1]), (7, words[1] + " more"), (3, words[2]), (9, words[0]), (None, words[3]), (None, words[3])]
    docs = spark.createDataFrame([(i, text, "kept", 7) for i, text in rows], SCHEMA)
    found = drop_copies(spark, docs, "")
    assert found.schema == docs.schema
    expected = [(5, words[0]), (5, words[1]), (3, words[2]), (None, words[3]), (None, words[3])]
    assert counted((r.doc_id, r.text) for r in found.collect()) == counted(expected)


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rows = corpus(size=400)
    found = assign_shards(frame(spark, rows), 8).collect()
    assert len(found) == len(rows)
    slots, sizes, shard_of = collections.defaultdict(list), collections.Counter(), collections.defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        shard_of[r.size, r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    largest = max(r.size for r in found)
    assert max(sizes.values()) <= sum(sizes.values()) / 8 + largest
    assert assign_shards(frame(spark, []), 8).isEmpty()


def test_minimax_cuts_are_the_best_possible():
    rng = np.random.default_rng(3)
    for _ in range(200):
        sizes = rng.integers(0, 20, rng.integers(1, 12)).tolist()
        sums = np.concatenate([[0], np.cumsum(sizes)]).tolist()
        shards = int(rng.integers(1, 5))
        ends = minimax_cuts(sums, 0, len(sizes), shards)
        assert len(ends) <= shards and ends[-1] == len(sizes)
        largest = max(sums[b] - sums[a] for a, b in zip([0, *ends], ends))
        smaller = largest - 1
        assert largest == max(sizes) or len(greedy_cuts(sums, 0, len(sizes), smaller)) > shards


def test_token_files_round_trip(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = corpus() + [(500, "It's <|endoftext|>here, ΑΣ. İ x\x1cy\xa0z", None, None)]
    rng = random.Random(9)
    rows += [(600 + n, "".join(rng.choice("aBİΣς\u0301\u0307.,' \n1é日") for _ in range(30)), None, None) for n in range(400)]
    manifest = write_token_files(frame(spark, rows), scratch, path, end_id=2)
    found = read_token_files(manifest, scratch).collect()
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = [(i, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])) for i, text, *_ in rows]
    assert counted((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == counted(expected)
    end = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == end
        end += len(r.ids) // 4
    in_order = [r.doc_id for r in sorted(found, key=lambda r: r.start) if r.doc_id is not None]
    assert in_order == sorted(in_order)


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = [" a", "a ", "a  b   c", "\n\n x\n", "▁a ▁▁b", "日本 𝔘 \x00 \t", "a" * 70 + " " + "ab" * 50]
    rows = corpus() + [(900 + n, text, None, None) for n, text in enumerate(odd)]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = []
    for i, text, *_ in rows:
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        expected.append((i, hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), model.decode(ids)))
    found = encode_pieces(frame(spark, rows), path).select("doc_id", F.sha2("ids", 256), "decoded").collect()
    assert counted(found) == counted(expected)


def test_piece_encoding_forgets_rare_words(monkeypatch):
    """One text of many made-up words needs no more memory than the words met lately."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    monkeypatch.setattr(pieces, "RECENT_BYTES", 20_000, raising=False)
    table = pieces.PieceTable(path)
    text = "\n".join(f"the w{n} of  x{n} and the rest" for n in range(5000))
    tracemalloc.start()
    ids = table.encode(text)
    expected = table.model.encode(text, add_bos=True, add_eos=True)
    assert ids == np.array(expected, "<u4").tobytes()
    del ids, expected
    table.pair_fits.cache_clear()
    held = sum(trace.size for trace in tracemalloc.take_snapshot().filter_traces([tracemalloc.Filter(True, pieces.__file__)]).traces)
    tracemalloc.stop()
    assert held < 1 << 20


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(n, v) for n, v in enumerate((rng.standard_normal((700, 12)) + rng.integers(-2, 3, (700, 1))).tolist())]
    vectors += [(700 + n, vectors[n][1]) for n in range(60)]  # ties
    odd = [(900, None), (1000, [None] * 12), (901, [float("nan")] * 12), (902, [float("inf")] + [0.0] * 11), (None, [1.0] * 12)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    points = np.floor(np.array([v for _, v in vectors]) * 1024).astype(np.int64)
    ids = np.array([i for i, _ in vectors])
    expected = set()
    for query in ids[ids % 100 == 0]:
        scores = points @ points[query]
        best = [n for n in np.lexsort((ids, -scores)) if ids[n] != query][:10]
        expected |= {(int(query), rank, int(ids[n]), int(scores[n])) for rank, n in enumerate(best, 1)}
    for block, seeds in ((8192, 4096), (3, 15)):
        found = top_inner_products(table, table.where("vec_id % 100 = 0"), 10, block, seeds).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    few = table.where("vec_id < 4")
    assert top_inner_products(few, few.where("vec_id = 0")).count() == 3
    assert top_inner_products(table.limit(0), table.limit(0)).isEmpty()


def test_large_components_and_repeated_queries(spark):
    rows = [(0, [200000.0, 1.0]), (0, [None, 1.0]), (1, [200000.0, 0.0]), (2, [150000.0, 0.0]), (3, [3e7, 0.0]), (4, [float("nan"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(table, table.where("vec_id = 0")).collect()
    scale = 1024 * 1024
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [
        (3, 200000 * 3 * 10**7 * scale), (1, 200000**2 * scale), (2, 200000 * 150000 * scale)
    ]
    with pytest.raises(Exception, match="64 bits"):
        top_inner_products(table, table.where("vec_id = 3").select("vec_id", F.transform("embedding", lambda x: x * 1e6).alias("embedding")))
