"""Toxicity scores from a small recurrent network over overlapping windows of words.

Each word enters as a word vector, as the vectors of its letter groups and as
those of its single letters in their places.  So invented or inflected words
are recognised by their parts, and words with a changed letter by the rest.  A
bidirectional gated recurrent layer reads windows of words, attention pools its
states, and the most toxic window decides about the document.  The network is
trained with numpy on a bounded sample of labelled documents; scoring is a pass
over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import LOWER, letters_of, text_blocks, word_hashes

WINDOW, STRIDE = 32, 16
BUCKETS, INPUTS, STATE = 1 << 20, 8, 8
PLACES = 12
SCORE_BLOCK = 1 << 20


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Words:
    """Words of a block of texts: a bucket for each word, those of its letter groups, its placed letters, and where texts end."""

    words: np.ndarray
    groups: np.ndarray
    group_ends: np.ndarray
    letters: np.ndarray
    letter_ends: np.ndarray
    text_ends: np.ndarray


def placed_letters(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte of each word and its place, and where the words end.

    Places count from the nearer end of the word, so that a letter put in or
    left out moves only those between it and the middle.
    """
    ends = np.concatenate([[0], np.cumsum(lengths)])
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
    letter = data[place + np.repeat(starts, lengths)]
    rest = np.repeat(lengths, lengths) - 1 - place
    near = np.where(place <= rest, np.minimum(place, PLACES - 1), PLACES + np.minimum(rest, PLACES - 1))
    return (near * 256 + letter).astype(np.int32), ends


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Letter groups are five bytes of a word with a blank on either side."""
    hashes, ends = word_hashes(data, offsets)
    starts, lengths = letters_of(data, offsets)
    count = np.maximum(lengths - 2, 0)
    group_ends = np.concatenate([[0], np.cumsum(count)])
    place = np.arange(group_ends[-1]) - np.repeat(group_ends[:-1], count)
    at = np.repeat(starts, count) + place
    rest = np.repeat(lengths, count) - place
    data = LOWER[data]
    code = np.where(place == 0, 32, data[at - 1]).astype(np.uint32)
    for step in range(4):
        letter = data[np.minimum(at + step, len(data) - 1)]
        code = code * np.uint32(0x01000193) + np.where(rest > step, letter, 32).astype(np.uint32)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    shift = 32 - BUCKETS.bit_length() + 1
    groups = (code >> np.uint32(shift)).astype(np.int32)
    return Words((hashes >> np.uint64(32 + shift)).astype(np.int32), groups, group_ends, *placed_letters(data, starts, lengths), ends)


def window_starts(text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of every window; each text has at least one."""
    sizes = np.diff(text_ends)
    counts = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    text = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return text_ends[:-1][text] + place * STRIDE, np.minimum(WINDOW, sizes[text] - place * STRIDE), text


def vocabulary(parts: list[Words], kind: str, texts: int) -> np.ndarray:
    """A number for each bucket found in at least ``texts`` texts; all others share number 0."""
    count = np.zeros(BUCKETS, np.int32)
    for part in parts:
        text = np.repeat(np.arange(len(part.text_ends) - 1), np.diff(part.text_ends))
        if kind == "groups":
            text = np.repeat(text, np.diff(part.group_ends))
        count += np.bincount(np.unique(text * BUCKETS + getattr(part, kind)) % BUCKETS, minlength=BUCKETS).astype(np.int32)
    return np.where(count >= texts, np.cumsum(count >= texts), 0).astype(np.int32)


def joined(parts: list[Words]) -> Words:
    """The words of several blocks as one."""
    ends = {
        kind: np.concatenate([[0], np.cumsum(np.concatenate([np.diff(getattr(part, kind)) for part in parts]))])
        for kind in ("group_ends", "letter_ends", "text_ends")
    }
    return Words(**{kind: np.concatenate([getattr(part, kind) for part in parts]) for kind in ("words", "groups", "letters")}, **ends)


@dataclass
class Network:
    """Weights, the numbers of known words and letter groups, and how a logit becomes a score."""

    weights: dict[str, np.ndarray]
    words: np.ndarray
    groups: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fresh(cls, parts: list[Words], seed: int, texts: int = 3) -> Network:
        random = np.random.default_rng(seed)
        words, groups = (vocabulary(parts, kind, texts) for kind in ("words", "groups"))
        shapes = {"word": (words.max() + 1, INPUTS), "group": (groups.max() + 1, INPUTS), "letter": (2 * PLACES * 256, INPUTS)}
        shapes |= {"attend": (2 * STATE,), "out": (2 * STATE,), "bias": (1,)}
        for side in ("ahead", "back"):
            shapes |= {f"{side}_in": (3 * INPUTS, 3 * STATE), f"{side}_state": (STATE, 3 * STATE), f"{side}_bias": (3 * STATE,)}
        scale = {"word": 0.1, "group": 0.1, "letter": 0.1, "bias": 0, "ahead_bias": 0, "back_bias": 0}
        weights = {k: (random.standard_normal(s) * scale.get(k, 0.35)).astype(np.float32) for k, s in shapes.items()}
        return cls(weights, words, groups)

    def parts(self, words: Words) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """For the vectors that a word has several of: which ones, and where each word's end."""
        return {"group": (self.groups[words.groups], words.group_ends), "letter": (words.letters, words.letter_ends)}

    def inputs(self, words: Words) -> np.ndarray:
        """The three vectors of each word, side by side; without any word, one row of zeros."""
        out = np.zeros((max(1, len(words.words)), 3 * INPUTS), np.float32)
        out[: len(words.words), :INPUTS] = self.weights["word"][self.words[words.words]]
        for i, (kind, (keys, ends)) in enumerate(self.parts(words).items(), 1):
            count = np.diff(ends)
            if len(filled := np.flatnonzero(count)):
                sums = np.add.reduceat(self.weights[kind][keys], ends[filled])
                out[filled, i * INPUTS : (i + 1) * INPUTS] = sums / np.sqrt(count[filled, None]).astype(np.float32)
        return out

    def states(self, side: str, gates: np.ndarray, at: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        """Run one direction over all windows; ``gates`` holds the input part of each word's gates."""
        recur = self.weights[f"{side}_state"]
        state = np.zeros((len(at), STATE), np.float32)
        out = np.empty((WINDOW, len(at), STATE), np.float32)
        for t in range(WINDOW) if side == "ahead" else range(WINDOW - 1, -1, -1):
            given, own = gates[at[:, t]], state @ recur
            doors = sigmoid(given[:, : 2 * STATE] + own[:, : 2 * STATE])
            update, reset = doors[:, :STATE], doors[:, STATE:]
            fresh = np.tanh(given[:, 2 * STATE :] + reset * own[:, 2 * STATE :])
            if keep is not None:
                keep.append((t, state, update, reset, fresh, own[:, 2 * STATE :]))
            state = (fresh + update * (state - fresh)) * mask[:, t, None]
            out[t] = state
        return out

    def gates(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """What each word adds to the gates of either direction."""
        w = self.weights
        return {side: inputs @ w[f"{side}_in"] + w[f"{side}_bias"] for side in ("ahead", "back")}

    def logits(self, gates: dict, start: np.ndarray, size: np.ndarray, keep: dict | None = None) -> np.ndarray:
        mask = (np.arange(WINDOW) < size[:, None]).astype(np.float32)
        at = np.minimum(start[:, None] + np.arange(WINDOW), len(gates["ahead"]) - 1)
        steps = {side: [] for side in gates}
        sides = [self.states(side, gates[side], at, mask, None if keep is None else steps[side]) for side in gates]
        states = np.concatenate(sides, axis=2)
        focus = (states.reshape(-1, 2 * STATE) @ self.weights["attend"]).reshape(WINDOW, -1)
        focus += (mask.T - 1) * np.float32(1e9)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.zeros((len(start), 2 * STATE), np.float32)
        for share, state in zip(focus, states):
            pooled += share[:, None] * state
        if keep is not None:
            keep |= {"mask": mask, "at": at, "steps": steps, "states": states, "focus": focus, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gradients(self, words: Words, start: np.ndarray, size: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict:
        """Gradients of the weighted log loss of windows that share no words, back through time."""
        keep: dict = {}
        w = self.weights
        inputs = self.inputs(words)
        wrong = (sigmoid(self.logits(self.gates(inputs), start, size, keep)) - label) * weight / len(label)
        wrong = wrong.astype(np.float32)
        states, focus, pooled = keep["states"], keep["focus"], keep["pooled"]
        grad = {"out": wrong @ pooled, "bias": wrong.sum(keepdims=True)}
        d_pooled = wrong[:, None] * w["out"]
        d_focus = (states * d_pooled).sum(axis=2)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
        d_states = focus[:, :, None] * d_pooled + d_focus[:, :, None] * w["attend"]
        grad["attend"] = d_focus.reshape(-1) @ states.reshape(-1, 2 * STATE)
        d_inputs = np.zeros_like(inputs)
        for i, side in enumerate(("ahead", "back")):
            recur, flow = w[f"{side}_state"], np.zeros((len(start), STATE), np.float32)
            d_gates, d_recur = np.zeros((len(inputs), 3 * STATE), np.float32), np.zeros_like(recur)
            for t, before, update, reset, fresh, own in reversed(keep["steps"][side]):
                flow = (flow + d_states[t, :, i * STATE : (i + 1) * STATE]) * keep["mask"][:, t, None]
                d_fresh = flow * (1 - update) * (1 - fresh**2)
                d_update = flow * (before - fresh) * update * (1 - update)
                d_reset = d_fresh * own * reset * (1 - reset)
                d_own = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
                given = np.concatenate([d_update, d_reset, d_fresh], axis=1)
                d_recur += before.T @ d_own
                flow = flow * update + d_own @ recur.T
                real = keep["mask"][:, t] > 0
                d_gates[keep["at"][real, t]] = given[real]  # no two windows share a word here
            grad |= {f"{side}_state": d_recur, f"{side}_in": inputs.T @ d_gates, f"{side}_bias": d_gates.sum(axis=0)}
            d_inputs += d_gates @ w[f"{side}_in"].T
        grad["word"] = _summed(self.words[words.words], d_inputs[: len(words.words), :INPUTS], len(w["word"]))
        for i, (kind, (keys, ends)) in enumerate(self.parts(words).items(), 1):
            count = np.diff(ends)
            spread = d_inputs[: len(count), i * INPUTS : (i + 1) * INPUTS] / np.sqrt(np.maximum(count, 1))[:, None]
            grad[kind] = _summed(keys, np.repeat(spread, count, axis=0), len(w[kind]))
        return grad

    def read(self, words: Words) -> np.ndarray:
        """The logit of every window."""
        start, size, _ = window_starts(words.text_ends)
        gates = self.gates(self.inputs(words))
        return np.concatenate([self.logits(gates, start[i : i + 2048], size[i : i + 2048]) for i in range(0, len(start), 2048)])

    def read_some(self, words: Words, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The logits of the given windows alone."""
        out = np.empty(len(start), np.float32)
        for i in range(0, len(start), 2048):
            part, first = _take(words, start[i : i + 2048], size[i : i + 2048])
            out[i : i + 2048] = self.logits(self.gates(self.inputs(part)), first, size[i : i + 2048])
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The score of each text, that of its most toxic window."""
        words = read_words(data, offsets)
        worst = worst_windows(self.read(words), window_starts(words.text_ends)[2])
        return sigmoid(self.slope * worst.astype(np.float64) + self.shift)


def worst_windows(logits: np.ndarray, text: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(logits, np.searchsorted(text, np.arange(text[-1] + 1)))


def _summed(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(keys, column, size) for column in values.T], axis=1).astype(np.float32)


def _take(words: Words, start: np.ndarray, size: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of some windows alone, window after window, and where each starts."""
    first = np.cumsum(size) - size
    at = np.repeat(start - first, size) + np.arange(size.sum())
    parts = []
    for values, all_ends in ((words.groups, words.group_ends), (words.letters, words.letter_ends)):
        count = np.diff(all_ends)[at]
        ends = np.concatenate([[0], np.cumsum(count)])
        parts += [values[np.repeat(all_ends[at] - ends[:-1], count) + np.arange(ends[-1])], ends]
    return Words(words.words[at], *parts, np.array([0, len(at)])), first


def disguised(words: Words, network: Network, random: np.random.Generator, share: float = 0.3) -> Words:
    """The words with one letter changed in a ``share`` of them, which makes those and most of their groups unknown."""
    changed = random.random(len(words.words)) < share
    lost = np.repeat(changed, np.diff(words.group_ends)) & (random.random(len(words.groups)) < 0.8)
    sizes = np.diff(words.letter_ends)[changed]
    at = words.letter_ends[:-1][changed] + (random.random(len(sizes)) * sizes).astype(np.int64)
    letters = words.letters.copy()
    letters[at] += random.integers(33, 127, len(at), np.int32) - letters[at] % 256
    return replace(
        words, words=np.where(changed, network.words.argmin(), words.words),
        groups=np.where(lost, network.groups.argmin(), words.groups), letters=letters,
    )


def train(texts: pa.Array, labels: np.ndarray, steps: int = 600, batch: int = 256, rate: float = 0.05, seed: int = 7) -> Network:
    """Fit the network to labelled texts; a fifth of them only sets how window logits become scores.

    A toxic text has harmless windows too.  So after a first round on all
    windows, a toxic text is represented by the worse half of its windows.
    Some words are disguised while it learns, so that it heeds their letters.
    """
    texts, labels = pa.concat_arrays([texts, pa.array([""], texts.type)]), np.append(labels, 0)
    parts = [read_words(data, offsets) for _, _, data, offsets in text_blocks(texts, SCORE_BLOCK)]
    words = joined(parts)
    network = Network.fresh(parts, seed)
    random = np.random.default_rng(seed)
    start, size, text = window_starts(words.text_ends)
    held = random.random(len(labels)) < 0.2
    label = labels[text].astype(np.float32)
    toxic, clean = (np.flatnonzero((size > 0) & ~held[text] & (label == kind)) for kind in (1, 0))
    squares = {k: np.full_like(v, 1e-8) for k, v in network.weights.items()}
    for step in range(steps if len(toxic) and len(clean) else 0):
        if step in (steps // 3, 2 * steps // 3):
            every = np.flatnonzero((size > 0) & ~held[text] & (label == 1))
            order = np.lexsort((-network.read_some(words, start[every], size[every]), text[every]))
            _, first, count = np.unique(text[every], return_index=True, return_counts=True)
            place = np.arange(len(every)) - np.repeat(first, count)
            toxic = every[order[place < np.repeat((count + 1) // 2, count)]]
        chosen = np.concatenate([random.choice(toxic, batch // 4), random.choice(clean, batch - batch // 4)])
        part, first = _take(words, start[chosen], size[chosen])
        grads = network.gradients(disguised(part, network, random), first, size[chosen], label[chosen], np.ones(batch, np.float32))
        for k, grad in grads.items():
            squares[k] += grad * grad
            network.weights[k] -= np.float32(rate) * grad / np.sqrt(squares[k])
    judged = held if 5 <= labels[held].sum() < held.sum() else np.ones(len(labels), bool)
    chosen = np.flatnonzero(judged[text])
    worst = worst_windows(network.read_some(words, start[chosen], size[chosen]), np.cumsum(judged)[text[chosen]] - 1)
    network.slope, network.shift = _logistic(worst.astype(np.float64), labels[judged].astype(np.float64))
    return network


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through labelled values, with a weak pull to slope 1 and shift 0."""
    if not 0 < y.sum() < len(y):
        return 1.0, 0.0
    columns, prior = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, 0.0])

    def loss(beta: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * y) * (columns @ beta)).sum() + 0.25 * ((beta - prior) ** 2).sum()

    beta = prior
    for _ in range(40):
        p = sigmoid(columns @ beta)
        slope = columns.T @ (p - y) + 0.5 * (beta - prior)
        step = np.linalg.solve(columns.T @ (columns * (p * (1 - p))[:, None]) + 0.5 * np.eye(2), slope)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta - step
    return float(max(beta[0], 1e-3)), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 4000, max_chars: int = 12_000_000) -> Network:
    """Train on labelled documents: at most ``max_docs`` of each class and ``max_chars`` characters, chosen by hash.

    ``labels`` has doc_id and toxic (0 or 1).  Rows with a missing id, label
    or text are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs) for kind in (0, 1)
    ]
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    sizes = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if sizes > max_chars:
        share = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1000)) < int(1000 * max_chars / sizes)
        rows = rows.where(share)
    table = rows.select("doc_id", "text", "toxic").orderBy("doc_id", F.xxhash64("text")).toArrow()
    return train(table["text"].combine_chunks(), table["toxic"].to_numpy())


def _with_scores(docs: DataFrame, network: Network, finish: Callable, schema) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(data, offsets) for _, _, data, offsets in text_blocks(batch["text"], SCORE_BLOCK)]
            yield finish(batch, np.concatenate([np.empty(0), *found]))

    return docs.mapInArrow(score, schema)


def toxicity_scores(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id and score, from 0 to 1, for every row; missing and empty texts are scored as texts without words."""

    def finish(batch: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _with_scores(rows, network, finish, "doc_id long, score double")


def without_toxic(docs: DataFrame, network: Network, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns kept, that score below ``threshold``."""
    return _with_scores(docs, network, lambda batch, scores: batch.filter(pa.array(scores < threshold)), docs.schema)
