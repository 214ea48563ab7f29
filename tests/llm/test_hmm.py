import math
from collections import Counter
from itertools import product

import numpy as np

from somnolake.llm import hmm
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_forward_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(3)
    model = hmm.HMM.from_counts(rng.uniform(0.1, 5, hmm.STATES + hmm.STATES**2 + hmm.STATES * hmm.CLASSES))
    texts = [np.array([5, 9, 0]), np.array([7, 0]), np.array([0])]
    for got, text in zip(model.forward(texts), texts):
        total = 0.0
        for path in product(range(hmm.STATES), repeat=len(text)):
            p = model.start[path[0]] * model.emit[path[0], text[0]]
            for t in range(1, len(text)):
                p *= model.step[path[t - 1], path[t]] * model.emit[path[t], text[t]]
            total += p
        assert math.isclose(got, math.log(total), rel_tol=1e-9)


def test_each_round_raises_the_likelihood():
    rng = np.random.default_rng(4)
    texts = sorted((np.r_[rng.integers(1, 40, n) + 50 * (n % 3), 0] for n in rng.integers(1, 60, 80)), key=len, reverse=True)
    model, before = hmm.HMM.around(np.bincount(np.concatenate(texts), minlength=hmm.CLASSES)), -math.inf
    for _ in range(6):
        counts = model.expected_counts(texts)
        assert math.isclose(counts[hmm.STATES + hmm.STATES**2 :].sum(), sum(map(len, texts)))
        likely = model.forward(texts).sum()
        assert likely > before
        before, model = likely, hmm.HMM.from_counts(counts)


def test_base_score_and_held_out_gain(spark):
    other = [prose(s, 15).translate(str.maketrans("abdeimno", "zyxwvkqj")) for s in range(300)]
    texts = [*ODD_TEXTS, *(prose(s, 15) for s in range(300)), *other]
    rows = {r.doc_id: r for r in hmm.score_documents(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    counts = Counter(w for i, t in enumerate(texts) if not rows[i].held_out for w in hmm.words_of(t))
    total = sum(counts.values())
    for i, text in enumerate(texts):
        words = hmm.words_of(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert hmm.score_documents(documents(spark, [])).count() == 0


def test_scores_do_not_depend_on_how_texts_are_dealt(spark):
    texts = [*ODD_TEXTS, *(prose(s % 40, 6) for s in range(120))]
    ids = [None, (1 << 60) + 1, *range(2, len(texts))]
    docs = documents(spark, texts, ids)
    one, many = ({r.doc_id: r for r in hmm.score_documents(docs.repartition(n)).collect()} for n in (1, 7))
    assert set(one) == set(many) == set(ids) and one[None].held_out
    for i in ids:
        assert one[i][:5] == many[i][:5]
        assert math.isclose(one[i].base_score, many[i].base_score, rel_tol=1e-9) and math.isclose(one[i].score, many[i].score, rel_tol=1e-6)
