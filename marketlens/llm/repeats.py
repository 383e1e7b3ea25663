"""Removing passages that occur more than once, found in merged Burrows-Wheeler transforms.

Suffixes are first divided so that equal passages meet: every run of ``length``
bytes names an anchor, the least hash of the short strings in it, and runs can
only be equal if their anchors are.  Around each anchor lies a fragment with all
runs that hold it.  Equal fragments are folded into one with a count; where an
anchor has several different fragments, each is cut down to what it may share
with another, and the suffixes of what is left decide.  These fragments
are sorted in small shards, and the shards' transforms are merged: starting
from an arbitrary interleaving, each step reorders it by the letters in front of
the suffixes, so that after enough steps it is sorted to the full length and
neighbours that were never told apart share a common prefix of that length.
Intervals in which only one shard is left take no part in later steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import Interim, brief_shuffles, id_of, packed, settled, text_of
from marketlens.llm.words import mix, text_blocks

GRAM = 64
SHARD_BYTES, GROUP_BYTES = 1 << 19, 6 << 20
ANCHORS = "ident long, text_hash long, place long, anchor long, fragment long"
FRAGMENTS = "anchor long, ident long, text_hash long, first long, before long, copies long, body binary"
SPANS = "ident long, text_hash long, first long, last long"


def _string_hashes(data: np.ndarray, widths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """Hashes of all strings of the given widths, powers of two, by joining hashes of half the width."""
    out, width, current = {}, 1, data.astype(np.uint64) + np.uint64(1)
    while width < max(widths) and len(current) > width:
        current = current[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + current[width:]
        current ^= current >> np.uint64(29)
        width *= 2
        if width in widths:
            out[width] = current
    return out


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Place, hash, fragment hash and text of every anchor.

    Of equal least hashes the last counts, for any two equal runs alike.
    """
    none = tuple(np.empty(0, np.int64) for _ in range(4))
    sizes = np.diff(offsets)
    if len(data) < length or sizes.max() < length:
        return none
    half = 1 << ((length - 1).bit_length() - 1)
    hashes = _string_hashes(data, (GRAM, half, 2 * half))
    place_bits = max(24, len(data).bit_length())
    low = np.uint64((1 << place_bits) - 1)
    grams = mix(hashes[GRAM])
    least = (grams & ~low) | (low - np.arange(len(grams), dtype=np.uint64))
    width, span = 1, length - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: -(span - width)], least[span - width :])
    text = np.repeat(np.arange(len(sizes)), np.maximum(0, sizes - length + 1))
    run = np.arange(len(text)) - np.repeat(np.cumsum(np.maximum(0, sizes - length + 1)), np.maximum(0, sizes - length + 1))
    run += np.repeat(offsets[:-1] + np.maximum(0, sizes - length + 1), np.maximum(0, sizes - length + 1))
    marked = np.zeros(len(data), bool)
    marked[(low - (least[run] & low)).astype(np.int64)] = True
    place = np.flatnonzero(marked)
    text = np.searchsorted(offsets, place, "right") - 1
    first = np.maximum(offsets[text], place + GRAM - length)
    last = np.minimum(offsets[text + 1], place + length)
    # Two strings of a power-of-two width, at the start and at the end, cover the whole fragment.
    wide = last - first >= 2 * half
    ends = np.zeros((2, len(place)), np.uint64)
    for chosen, width in ((wide, 2 * half), (~wide, half)):
        if chosen.any():
            ends[:, chosen] = hashes[width][first[chosen]], hashes[width][last[chosen] - width]
    fragment = mix(ends[0] * np.uint64(31) + mix(ends[1] + (last - first).astype(np.uint64)) + (place - first).astype(np.uint64))
    return place, grams[place].view(np.int64), fragment.view(np.int64), text


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in text_blocks(batch["text"]):
                place, anchor, fragment, text = anchors(data, offsets, length)
                rows = pa.array(text + row)
                yield pa.record_batch(
                    {
                        "ident": batch["ident"].take(rows),
                        "text_hash": batch["text_hash"].take(rows),
                        "place": pa.array(place - offsets[text]),
                        "anchor": pa.array(anchor),
                        "fragment": pa.array(fragment),
                    }
                )

    return find


def _cut_fragments(length: int):
    """Cut out the text around each wanted anchor that strings of ``length`` bytes holding it can cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                body = batch["text"][row].as_py().encode()
                wanted = batch["wanted"][row].values
                place = wanted.field("place").to_numpy()
                first = np.maximum(place + GRAM - length, 0)
                yield pa.record_batch(
                    {
                        "anchor": wanted.field("anchor"),
                        "ident": pa.repeat(batch["ident"][row], len(wanted)),
                        "text_hash": pa.repeat(batch["text_hash"][row], len(wanted)),
                        "first": pa.array(first),
                        "before": pa.array(place - first),
                        "copies": wanted.field("copies"),
                        "body": pa.array([body[a:b] for a, b in zip(first.tolist(), (place + length).tolist())], pa.binary()),
                    }
                )

    return cut


def _reach(anchor: np.ndarray, sides: list[bytes], length: int) -> np.ndarray:
    """How many letters each string has in common with the most similar one of the same anchor."""
    strings = np.array(sides, f"S{length}").view(np.uint8).reshape(len(sides), length)
    rows = np.concatenate([anchor.astype(">i8").view(np.uint8).reshape(-1, 8), strings], axis=1)
    order = np.argsort(rows.view(f"S{length + 8}").ravel())
    differ = rows[order[1:]] != rows[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), length + 8) - 8
    out = np.empty(len(sides), np.int64)
    out[order] = np.maximum(np.append(common, 0), np.insert(common, 0, 0)).clip(0)
    return out


def trimmed(table: pa.Table, length: int) -> pa.Table:
    """Cut fragments down to the letters around the anchor that another fragment may share.

    A common run holds the anchor, so it ends where the most similar text on either side does.
    Fragments with fewer than ``length`` such letters share no run and are left out.
    """
    bodies, before = table["body"].to_pylist(), table["before"].to_numpy()
    anchor, sizes = table["anchor"].to_numpy(), np.array([len(body) for body in bodies])
    ahead = _reach(anchor, [body[at : at + length] for body, at in zip(bodies, before)], length)
    back = _reach(anchor, [body[:at][::-1] for body, at in zip(bodies, before)], length)
    start, end = before - np.minimum(back, before), np.minimum(before + ahead, sizes)
    rows = np.flatnonzero(end - start >= length)
    return table.select(["ident", "text_hash", "copies"]).take(rows).append_column(
        "first", pa.array(table["first"].to_numpy()[rows] + start[rows])
    ).append_column("body", pa.array([bodies[i][start[i] : end[i]] for i in rows], pa.binary()))


def _eight_letters(codes: np.ndarray) -> np.ndarray:
    """The eight letters from each place on as one number; the text ends eight letters early."""
    out = np.zeros(len(codes) - 8, np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | codes[i : i + len(out)]
    return out


def _numbered(key: np.ndarray, bits: int) -> np.ndarray:
    """Numbers from 1 in the order of the keys, equal for equal keys, which leave ``bits`` bits for their places."""
    ordered = np.sort((key << np.uint64(bits)) | np.arange(len(key), dtype=np.uint64))
    place, ordered = (ordered & np.uint64((1 << bits) - 1)).astype(np.int64), ordered >> np.uint64(bits)
    rank = np.empty(len(key), np.uint64)
    rank[place] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]), dtype=np.uint64)
    return rank


def suffix_ranks(codes: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix of a shard by its first ``length`` letters, by doubling what is compared."""
    bits = len(codes).bit_length()
    rank = np.unique(_eight_letters(np.concatenate([codes, np.zeros(8, np.uint8)])), return_inverse=True)[1]
    rank, compared = rank.astype(np.uint64) + np.uint64(1), 8
    while compared < length:
        ahead = min(compared, length - compared)
        later = np.concatenate([rank[ahead:], np.zeros(min(ahead, len(rank)), np.uint64)])[: len(rank)]
        rank = _numbered((rank << np.uint64(bits)) | later, bits)
        compared += ahead
    return rank.astype(np.int64) - 1


def merged_intervals(shards: list[np.ndarray], places: np.ndarray, length: int) -> np.ndarray:
    """Merge the sorted suffixes of all shards; equal numbers mark ``places`` with the same next ``length`` letters.

    Within a shard its own order tells which strings are equal, and those move
    as one.  Between shards the interleaving starts with the suffixes at the
    ends of the strings.  Each step takes the letters in front of them, as the
    transforms hold them, and reorders by these, so that it is sorted eight
    letters deeper.  An interval with suffixes of one shard only needs no
    further merging: its strings occur in no other shard.
    """
    ranks, shard_of, total = [], [], 0
    for number, codes in enumerate(shards):
        rank = suffix_ranks(codes, length)
        ranks.append(rank + total)
        shard_of.append(np.full(rank.max() + 1, number, np.int32))
        total += len(shard_of[-1])
    own, shard_of = np.concatenate(ranks)[places], np.concatenate(shard_of)
    place_of = np.full(total, -1)
    place_of[own] = places
    merged = np.arange(total)

    letters = _eight_letters(np.concatenate([*shards, np.zeros(8, np.uint8)]))
    mixed = np.flatnonzero(place_of >= 0)
    interval, depth = np.zeros(len(mixed), np.int64), 0
    while depth < length and len(mixed):
        width = min(8, length - depth)
        before = letters[place_of[mixed] + length - depth - width] >> np.uint64(8 * (8 - width))
        before = np.unique(before, return_inverse=True)[1]
        key = before * (interval.max() + 1) + interval
        order = np.argsort(key)
        starts = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
        mixed, sizes = mixed[order], np.diff(starts, append=len(order))
        several = np.minimum.reduceat(shard_of[mixed], starts) != np.maximum.reduceat(shard_of[mixed], starts)
        stay = np.repeat(several, sizes)
        mixed, interval = mixed[stay], np.repeat(np.arange(len(starts)), sizes)[stay]
        depth += width
    merged[mixed] = total + interval
    return merged[own]


def _repeated_in_group(length: int):
    """Find what the fragments of a group share and return the repeated bytes of those that occur once."""

    def compare(table: pa.Table) -> pa.Table:
        # Strings that may be equal stand together, so that few intervals mix shards.
        table = trimmed(table.sort_by("anchor"), length)
        if not len(table):
            return pa.table({name: pa.array([], pa.int64()) for name in ("ident", "text_hash", "first", "last")})
        bodies = table["body"].to_pylist()
        sizes = np.array([len(body) + 1 for body in bodies])
        ends = np.cumsum(sizes)
        used = np.zeros(256, bool)
        codes = np.frombuffer(b"\xff".join(bodies) + b"\xff", np.uint8)
        used[codes] = True
        numbers = np.cumsum(used).astype(np.uint8)
        numbers[255] = 0  # in no UTF-8 text
        codes = numbers[codes]
        owner = np.repeat(np.arange(len(bodies)), sizes)
        cuts = np.searchsorted(ends, np.arange(SHARD_BYTES, ends[-1] + SHARD_BYTES, SHARD_BYTES))
        cuts = np.unique(np.minimum(cuts + 1, len(ends))) - 1
        shards = np.split(codes, ends[cuts][:-1])
        places = np.flatnonzero(ends[owner] - np.arange(len(codes)) > length)
        interval = merged_intervals(shards, places, length)

        source = mix(table["text_hash"].to_numpy().view(np.uint64) + mix(table["ident"].to_numpy().view(np.uint64)))
        starts = ends - sizes
        offset = places - starts[owner[places]] + table["first"].to_numpy()[owner[places]]
        where = source[owner[places]] + offset.astype(np.uint64)
        copies = table["copies"].to_numpy()[owner[places]]
        # An interval repeats if it holds two different places, or one of a fragment with copies.
        one = np.empty(interval.max() + 1, np.uint64)
        one[interval] = where
        twice = np.zeros(len(one), bool)
        twice[interval[(where != one[interval]) | (copies > 1)]] = True
        found = places[twice[interval] & (copies == 1)]
        if not len(found):
            return pa.table({name: pa.array([], pa.int64()) for name in ("ident", "text_hash", "first", "last")})
        new = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1] + 1) | (owner[found[1:]] != owner[found[:-1]])]))
        rows = owner[found[new]]
        shift = table["first"].to_numpy()[rows] - starts[rows]
        last = found[np.concatenate([new[1:], [len(found)]]) - 1]
        return pa.table(
            {
                "ident": table["ident"].combine_chunks().take(pa.array(rows)),
                "text_hash": table["text_hash"].combine_chunks().take(pa.array(rows)),
                "first": pa.array(found[new] + shift),
                "last": pa.array(last + shift + length),
            }
        )

    return compare


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, bytes_in, removed, spans = [], [], [], []
        for text, found in zip(batch["text"], batch["spans"].to_pylist()):
            body = text.as_py().encode()
            parts, at, gone, runs, last_end = [], 0, 0, 0, -1
            for first, last in sorted((x["first"], min(x["last"], len(body))) for x in found or []):
                if first > last_end:
                    runs += 1
                if last > at:
                    parts.append(body[at : max(at, first)])
                    gone += last - max(at, first)
                    at = last
                last_end = max(last_end, last)
            parts.append(body[at:])
            kept.append(b"".join(parts))
            bytes_in.append(len(body)), removed.append(gone), spans.append(runs)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(bytes_in, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )


def _repeated_spans(texts: DataFrame, length: int, group_bytes: int) -> DataFrame:
    """Where strings that occur more than once lie in each text; a span may reach past the text's end."""
    every = Interim(texts.mapInArrow(_find_anchors(length), ANCHORS), "anchors")
    # Most anchors occur once; what lies around them repeats nowhere.
    again = settled(every.rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    found = Interim(every.rows.join(again.hint("merge"), "anchor", "left_semi").select(every.rows.columns), "shared-anchors")
    every.drop()
    key = ["anchor", "fragment"]
    # Any one of equal fragments stands for all; its three columns come from the same row.
    one = [F.first(name).alias(name) for name in ("ident", "text_hash", "place")]
    fragments = Interim(found.rows.groupBy(key).agg(F.count("*").alias("copies"), *one), "fragments")
    whole = found.rows.join(fragments.rows.where("copies > 1").select(key), key).select(
        "ident", "text_hash", F.greatest(F.col("place") + GRAM - length, F.lit(0)).alias("first"), (F.col("place") + length).alias("last")
    )
    whole = settled(whole, "copied-fragments")
    found.drop()

    kinds = fragments.rows.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_groups = settled(kinds.withColumn("bytes", F.col("kinds") * (2 * length - GRAM)), "open-anchors")
    wanted = (
        fragments.rows.join(open_groups.select("anchor"), "anchor")
        .groupBy("ident", "text_hash")
        .agg(F.collect_list(F.struct("anchor", "place", "copies")).alias("wanted"))
    )
    bodies = texts.join(wanted.hint("shuffle_hash"), ["ident", "text_hash"]).mapInArrow(_cut_fragments(length), FRAGMENTS)
    bodies = settled(bodies, "fragment-texts")
    fragments.drop()

    hot = open_groups.where(F.col("bytes") > group_bytes).select("anchor")
    cold = bodies.join(hot, "anchor", "left_anti")
    volume = open_groups.where(F.col("bytes") <= group_bytes).agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    # Shares of a few anchors each are dealt out evenly, one task for each, and stay apart.
    shares = int(max(1, 3 * volume // group_bytes))
    dealt = cold.withColumn("share", F.pmod(F.xxhash64("anchor"), F.lit(shares)).cast("int"))
    shared = dealt.repartitionById(shares, F.col("share")).groupBy("share").applyInArrow(_repeated_in_group(length), SPANS)

    strings = bodies.join(hot, "anchor", "left_semi").mapInArrow(
        _strings_of(length), "h1 long, h2 long, ident long, text_hash long, first long, copies long"
    )
    place = F.struct("ident", "text_hash", "first")
    twice = strings.groupBy("h1", "h2").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max("copies").alias("n"))
    counted = strings.where("copies = 1").join(twice.where("a <> b OR n > 1").select("h1", "h2"), ["h1", "h2"]).select(
        "ident", "text_hash", "first", (F.col("first") + length).alias("last")
    )

    return whole.unionByName(settled(shared.unionByName(counted), "shared-spans"))


def remove_repeats(docs: DataFrame, length: int = 200, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes found anywhere else, in any document.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the
    remaining bytes; a character may lose some of its own).  Strings do not
    cross documents; overlapping ones count, and all copies go.  Missing texts
    are empty, shorter texts stay as they are.  Repeated rows are copies of
    each other.  Anchors with more than ``group_bytes`` of different fragments
    are resolved by counting hashes of their strings, so no task holds them all.
    """
    rows = packed(docs).select(
        F.col("doc.doc_id").cast("long").alias("doc_id"), id_of().alias("ident"), F.xxhash64(text_of()).alias("text_hash"), text_of().alias("text")
    )
    with brief_shuffles(docs.sparkSession):
        spans = _repeated_spans(rows.select("ident", "text_hash", "text"), length, group_bytes)
    spans = spans.groupBy("ident", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return (
        rows.join(spans.hint("shuffle_hash"), ["ident", "text_hash"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def _strings_of(length: int):
    """Two hashes of every string of ``length`` bytes in a fragment."""
    half = 1 << ((length - 1).bit_length() - 1)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, body in enumerate(batch["body"].to_pylist()):
                if len(body) >= length:
                    hashes = _string_hashes(np.frombuffer(body, np.uint8), (half,))[half]
                    count = len(body) - length + 1
                    a, b = hashes[:count], hashes[length - half : length - half + count]
                    yield pa.record_batch(
                        {
                            "h1": pa.array(mix(a * np.uint64(31) + b).view(np.int64)),
                            "h2": pa.array(mix(b * np.uint64(37) + a).view(np.int64)),
                            **{k: pa.repeat(batch[k][row], count) for k in ("ident", "text_hash")},
                            "first": pa.array(batch["first"][row].as_py() + np.arange(count)),
                            "copies": pa.repeat(batch["copies"][row], count),
                        }
                    )

    return strings
