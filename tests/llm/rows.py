"""Made-up documents for the corpus tests: odd rows, copies, near copies and shared passages."""

import random

from pyspark.sql import types as T

# Columns that clash with working names of the operators come along in every test.
SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lines", T.StringType()),
        T.StructField("band", T.LongType()),
    ]
)


def sentence(rng, words):
    return " ".join("".join(rng.choice("aeinrstäé") for _ in range(rng.randint(2, 8))) for _ in range(words))


def corpus(seed=1, size=60):
    rng = random.Random(seed)
    passage = sentence(rng, 60)
    texts = [sentence(rng, rng.randint(1, 250)) + "\n" + sentence(rng, rng.randint(5, 30)) for _ in range(size)]
    for i in range(0, size, 7):
        texts.append(texts[i])
        words = texts[i].split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
        texts.append(sentence(rng, 20) + "\n" + passage + "\n  " + passage.upper() + " \n" + sentence(rng, 9))
    texts += ["", None, " \n\t", "x", "a" * 900, "two words", "TWO  words", sentence(rng, 9000)]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = [(i, text, "kept", 7) for i, text in zip(ids, texts)]
    return rows + [rows[3], (rows[5][0], "another text under the same id", None, None), (None, texts[0], None, None), (None, None, None, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
