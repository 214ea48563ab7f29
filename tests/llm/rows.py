"""Small invented documents with odd cases, for the corpus operators' tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard int, fp long"


def sentence(rng, words=9):
    return " ".join("".join(rng.choice("abdeimnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words)).capitalize() + "."


def prose(seed, sentences=12):
    rng = random.Random(seed)
    return " ".join(sentence(rng, rng.randint(4, 14)) for _ in range(sentences))


def documents(spark, texts, ids=None):
    """A documents table, with extra columns whose names the operators use inside."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "s", None if t is None else len(t), 1, 2) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD_TEXTS = [None, "", " \n\t", "one", "two words", "Ünï cödé 日本語 \U0001f600 text", "a" * 5000, "x y " * 4000, "same", "same"]
