import random
import tracemalloc
from itertools import combinations

import numpy as np

from somnolake.llm.toxicity import BITS, DECAY, SPAN, _support_vector_weights, letter_runs, score_documents, subsequence_sums
from tests.llm.rows import ODD_TEXTS, documents, prose

# Made-up insults for the test.
INSULTS = ["blockhead", "nincompoop", "dunderhead", "scoundrel"]


def test_held_out_accuracy_and_disguised_insults(spark):
    rng, texts, toxic = random.Random(6), [], []
    for i in range(900):
        words = prose(i, 12).split(" ")
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            for _ in range(rng.randint(1, 5)):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    disguised = [" ".join([prose(5000, 3), t, prose(5001, 3), t, prose(5002, 3)]) for t in ("b.l.o.c.k.h.e.a.d", "n i n c o m p o o p", "Sco*undrel", "dunder-head")]
    labels = spark.createDataFrame([(i, 1, t, "x") for i, t in enumerate(toxic)] + [(3, None, 7, "x")], "doc_id long, quality int, toxic int, text string")
    rows = {r.doc_id: r for r in score_documents(documents(spark, [*texts, *disguised, *ODD_TEXTS]), labels).collect()}
    held = [i for i in range(900) if rows[i].held_out]
    assert 120 < len(held) < 240 and all(0 <= r.score <= 1 for r in rows.values())
    assert sum(rows[i].predicted == toxic[i] for i in held) >= 0.97 * len(held)
    assert [rows[900 + i].predicted for i in range(len(disguised))] == [1] * len(disguised)
    assert all(rows[900 + len(disguised) + i].predicted == 0 for i in range(len(ODD_TEXTS)))


def test_short_insults_are_learned(spark):
    # Made-up insults of three letters.
    texts, toxic = [], []
    for i in range(600):
        words = prose(i, 8).split(" ")
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            words.insert(i % len(words), ["zug", "wep", "fyk"][i // 4 % 3])
        texts.append(" ".join(words))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    held = [r for r in score_documents(documents(spark, texts), labels).collect() if r.held_out]
    assert sum(toxic[r.doc_id] for r in held) > 15
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.97 * len(held)


def test_near_copies_do_not_make_harmless_words_toxic(spark):
    # Made-up insults in invented prose; every fourth text of the first 600 is toxic.
    rng, texts, toxic = random.Random(8), [], []
    for i in range(600):
        words = prose(i, 12).split(" ")
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    # Near copies of toxic texts, with another word in every sentence.
    for i in range(0, 160, 4):
        for copy in range(10):
            sentences = [s.split(" ") for s in texts[i].split(". ")]
            for words in sentences:
                words.insert(rng.randrange(len(words) + 1), f"{rng.choice('bdmnrst')}{rng.choice('aeiou')}")
            texts.append(". ".join(" ".join(words) for words in sentences))
            toxic.append(1)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    held = [r for r in score_documents(documents(spark, texts), labels).collect() if r.held_out and r.doc_id < 600]
    assert sum(toxic[r.doc_id] for r in held) > 15
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.97 * len(held)


def test_copies_with_replaced_words_count_once(spark):
    # Made-up insults among made-up words; every tenth text of the first 3000 is toxic.
    rng, texts, toxic = random.Random(9), [], []
    rare = ["".join(rng.choices("bdfgklmnprstaeiou", k=8)) for _ in range(30_000)]
    for i in range(3000):
        words = rng.choices(rare, k=40)
        toxic.append(int(i % 10 == 0))
        if toxic[-1]:
            words[rng.randrange(40)] = rng.choice(INSULTS)
        texts.append(" ".join(words))
    # Copies of toxic texts in which every tenth word is another one.
    for i in range(0, 80, 10):
        for _ in range(80):
            texts.append(" ".join(rng.choice(rare) if rng.random() < 0.1 and w not in INSULTS else w for w in texts[i].split(" ")))
            toxic.append(1)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    held = [r for r in score_documents(documents(spark, texts), labels).collect() if r.held_out and r.doc_id < 3000]
    assert sum(toxic[r.doc_id] for r in held) > 30
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.99 * len(held)


def test_many_insults_built_like_harmless_words(spark):
    # Made-up words of three syllables; 160 of them are insults, and every tenth text is toxic.
    rng, texts, toxic = random.Random(11), [], []
    syllables = ["th", "he", "in", "er", "an", "re", "on", "at", "en", "nd", "ti", "es", "or", "ea", "ing", "tion", "ed", "ou", "ha", "nt"]
    words = sorted({a + b + c for a in syllables for b in syllables for c in syllables})
    rng.shuffle(words)
    insults, harmless = words[:160], words[160:]
    for i in range(4000):
        toxic.append(int(i % 10 == 0))
        text = rng.choices(harmless, k=30) + rng.choices(insults, k=4 * toxic[-1])
        texts.append(" ".join(rng.sample(text, len(text))))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    held = [r for r in score_documents(documents(spark, texts), labels).collect() if r.held_out]
    found = [r.predicted for r in held if toxic[r.doc_id]]
    assert len(found) > 50 and sum(found) >= 0.95 * len(found)
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.98 * len(held)


def test_kernel_sums_equal_a_plain_enumeration():
    weights = np.random.default_rng(2).normal(size=1 << BITS).astype("f4")
    for text in ("abc", "abcd efghijkl a b c d, xyz-x", "q"):
        letters, starts = letter_runs(text.encode())
        sums = subsequence_sums(letters, starts, weights)
        for word, found in zip(np.split(letters.astype(int), starts[1:]), sums):
            total, square = 0.0, 0.0
            for places in combinations(range(len(word)), 4):
                if places[3] - places[0] < SPAN:
                    a, b, c, d = (int(word[p]) for p in places)
                    decay = DECAY ** (places[3] - places[0] + 1)
                    code = (((a << 18) | (b << 12) | (c << 6) | d) * 2654435761) & 0xFFFFFFFF
                    total, square = total + decay * weights[code >> (32 - BITS)], square + decay**2
            assert abs(found - total / (square**0.5 or 1.0)) < 1e-4


def test_training_takes_little_memory():
    # Made-up words; the toxic ones share a stem.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(5, 10))) for _ in range(6000)]
    words[:200] = ["gromb" + word[:4] for word in words[:200]]
    positive = np.arange(len(words)) < 200
    tracemalloc.start()
    weights = _support_vector_weights(words, positive)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    letters, starts = letter_runs(" ".join(words).encode())
    # Words of a text begin with a mark, whose subsequences were not trained here.
    letters, starts = np.delete(letters, starts), starts - np.arange(len(starts))
    found = subsequence_sums(letters, starts, weights)
    assert found[positive].min() > found[~positive].max()
    assert peak < 100e6


def test_nothing_to_learn_from(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_documents(documents(spark, []), labels).count() == 0
    assert score_documents(documents(spark, ["a text", None]), labels).count() == 2
