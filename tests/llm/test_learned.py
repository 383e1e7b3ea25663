"""Toxicity on held-out made-up documents, and conversations rebuilt from quotes."""

import random

import numpy as np
import pyarrow as pa

from marketlens.llm.components import component_labels
from marketlens.llm.quotes import conversations_from_quotes
from marketlens.llm.toxicity import Network, fit_toxicity, joined, read_words, sigmoid, toxicity_scores, train, window_starts, without_toxic
from marketlens.llm.words import text_blocks
from tests.llm.rows import frame, sentence


def test_toxic_documents_are_told_apart(spark):
    """The rude words are invented for the test."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = sentence(rng, rng.randint(20, 200)).split(" ")
        if i % 4 == 0:
            for _ in range(1 + len(words) // 25):
                words.insert(rng.randrange(len(words)), rng.choice(["blorgface", "zumpf" + sentence(rng, 1)]))
        rows.append((i, " ".join(words), None, None))
    docs = frame(spark, rows + [(None, None, None, None), (700, "", None, None)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1)], "doc_id long, toxic int")
    network = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, network).collect()}
    held_out = [i for i in range(400, 600)]
    assert sum((scores[i] >= 0.7) == (i % 4 == 0) for i in held_out) >= 190
    assert 0 <= scores[700] < 0.7 and 0 <= scores[None] < 0.7
    kept = without_toxic(docs, network)
    assert kept.schema == docs.schema and kept.count() == sum(s < 0.7 for s in scores.values())
    assert toxicity_scores(docs.limit(0), network).isEmpty()


def test_gradients_agree_with_small_steps():
    """A small step along each gradient changes the loss as much as the gradient says."""
    rng = random.Random(8)
    texts = pa.array([sentence(rng, n) for n in (1, 5, 20, 32)] + ["a bc ü " * 3])
    words = joined([read_words(data, offsets) for _, _, data, offsets in text_blocks(texts, 64)])
    network = Network.fresh([words], seed=3, texts=1)
    start, size, _ = window_starts(words.text_ends)
    label, weight = np.array([1, 0, 1, 0, 1], np.float32), np.array([1, 2, 1, 1, 3], np.float32)

    def loss():
        chance = sigmoid(network.logits(network.gates(network.inputs(words)), start, size).astype(np.float64))
        return -(weight * np.log(np.where(label == 1, chance, 1 - chance))).mean()

    for name, grad in network.gradients(words, start, size, label, weight).items():
        length, before = np.sqrt((grad.astype(np.float64) ** 2).sum()), network.weights[name]
        sides = []
        for step in (0.01, -0.01):
            network.weights[name] = (before + step * grad / length).astype(np.float32)
            sides.append(loss())
        network.weights[name] = before
        assert abs((sides[0] - sides[1]) / 0.02 - length) < 0.01 * length + 1e-4, name


def test_words_with_a_changed_letter_are_recognised():
    """The rude words are invented for the test."""
    rng = random.Random(6)
    rude = ["blorgface", "zumpfkopf", "quaxel"]
    texts = [sentence(rng, 40) + (" " + rng.choice(rude)) * (i % 3 == 0) + " " + sentence(rng, 10) for i in range(900)]
    network = train(pa.array(texts), np.array([int(i % 3 == 0) for i in range(900)]))
    changed = ["bl0rgface", "blorgfacce", "zumpfk*pf", "qu@xel"]
    cases = [f"{sentence(rng, 20)} {word} {sentence(rng, 20)}" for word in changed * 10] + [sentence(rng, 41) for _ in range(40)]
    scores = np.concatenate([network.scores(data, offsets) for _, _, data, offsets in text_blocks(pa.array(cases))])
    assert (scores[:40] >= 0.7).sum() >= 30 and (scores[40:] >= 0.7).sum() <= 2


def test_conversations_follow_quotes(spark):
    """The messages are made up for the test."""
    rows = [
        (1, "ann", "Shall we meet?\nAt noon?"),
        (2, "bob", "> Shall we meet?\nYes."),
        (9000, "cid", "> > at   NOON?\n> Yes.\nMe too."),
        (9001, "dee", "> nobody wrote this\nHello"),
        (9002, "eve", ">> Shall we meet?\nLate answer"),
        (9003, "fay", None),
        (None, "gus", "> Yes.\nno id"),
    ]
    messages = spark.createDataFrame(rows, "message_id long, role string, text string")
    found = {r.message_id: (r.conversation_id, r.depth, r.reply_to, r.text) for r in conversations_from_quotes(messages).collect()}
    assert found[1] == (1, 0, None, "Shall we meet?\nAt noon?")
    assert found[2] == (1, 1, 1, "Yes.")
    assert found[9000] == (1, 2, 2, "Me too.")
    assert found[9001] == (9001, 0, None, "Hello")
    assert found[9002] == (1, 1, 1, "Late answer")
    assert found[9003] == (9003, 0, None, "")
    assert found[None] == (None, 0, None, "no id")
    assert conversations_from_quotes(messages.limit(0)).isEmpty()


def test_shared_signature_does_not_move_a_reply(spark):
    """The messages are made up for the test."""
    signature = "\n-- \nann of the long department name\nThis message is meant for its recipient only, whoever that is."
    quoted = lambda text: "> " + text.replace("\n", "\n> ")
    rows = [
        (1, "ann", "Lunch?" + signature),
        (2, "ann", "Dear all,\nthe door is open.\nIt stays so." + signature),
        (3, "ann", "Something else" + signature),
        (4, "bob", quoted("Lunch?" + signature) + "\nYes."),
        (5, "cid", quoted("It stays so." + signature) + "\nGood."),
        (6, "dee", "> Lunch?\nAt one.\n" + quoted(signature.strip()) + "\nBye."),
        (7, "eve", "> the door is  open.\n> (cut)\nThanks."),
    ]
    messages = spark.createDataFrame(rows, "message_id long, role string, text string")
    found = {r.message_id: r.reply_to for r in conversations_from_quotes(messages).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 1, 5: 2, 6: 1, 7: 2}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    chain = list(range(40))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(100, n) for n in range(101, 130)] + [(200, 200), (201, 202), (202, 201)]
    labels = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {n: 0 for n in range(40)} | {n: 100 for n in range(100, 130)} | {201: 201, 202: 201}
    assert labels == expected
