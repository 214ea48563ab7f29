import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from somnolake.llm.word_index import count_terms, find_leaks, proximity_matches, store_postings
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def scanned(texts, items, window=10):
    """The result by sliding over every text."""
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - window + 1)) if found and item is not None else ():
            windows.setdefault(tuple(found[i : i + window]), set()).add(str(item))
    for n, text in enumerate(texts):
        found, hit, leaked = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if (run := tuple(found[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    leaked |= windows[run]
        ids = ",".join(sorted(leaked))
        yield n, len(found), len(hit), len(leaked), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)


def test_same_as_sliding_over_every_text(spark):
    rng = random.Random(3)
    items = [(i, prose(900 + i, 4)) for i in range(12)]
    items += [(3, items[3][1]), (20, items[4][1]), (21, "Short ÉCOLE école"), (22, "the"), (23, None), (24, "?!"), (None, prose(5, 3)), (9, "the the the the the the the the the the the")]
    texts = [*ODD_TEXTS, "-short École! ÉCOLE", "short éCOLE/École ", "short ÉCOLE. École", "the " * 30, "THE", "of the,The"]
    for i in range(60):
        own, leak = prose(i, 6).split(" "), words(rng.choice(items[:12])[1])
        at, cut = rng.randrange(len(own)), rng.randrange(max(1, len(leak) - 12))
        texts.append(" ".join(own[:at] + leak[cut : cut + rng.randint(8, 30)] + own[at:]).replace(" ", rng.choice([" ", "\n", " - "])))
    texts += [texts[-1]] * 40
    benchmark = spark.createDataFrame([(i, t, 1, "x") for i, t in items], "item_id long, text string, at int, term string")
    found = find_leaks(documents(spark, texts), benchmark).drop("n_near")
    assert sorted(map(tuple, found.collect())) == list(scanned(texts, items))


def test_repeated_rows_and_empty_tables(spark):
    text = prose(1, 5)
    rows = documents(spark, [text, text, prose(2, 5), None], ids=[7, 7, None, None])
    benchmark = spark.createDataFrame([("a,b", text), ("b", prose(2, 5))], "item_id string, text string")
    found = find_leaks(rows, benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_items, r.n_hit == r.n_words) for r in found) == [(0, 0, True), (0, 1, True), (7, 1, True), (7, 1, True)]
    assert find_leaks(rows.limit(0), benchmark).count() == 0
    assert [r.contaminated for r in find_leaks(rows, benchmark.limit(0)).collect()] == [False] * 4


def test_words_near_each_other_in_any_order(spark):
    filler = ["x"] * 30
    texts = [["c", "a", "y", "b"], ["a", *filler, "b", "c"], ["a", "b"], ["b", *filler, *filler, "c", "b", "x", "x", "a"]]
    phrases = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a"]), (3, ["a", "z"]), (4, ["b", "b"])], "phrase long, words array<string>")
    postings = store_postings(documents(spark, [" ".join(t) for t in texts]), phrases.select(F.explode("words").alias("term")).distinct())
    found = proximity_matches(phrases, postings, count_terms(postings), reach=5)
    near = {(r.phrase, r.doc) for r in found.collect()}
    assert near == {(1, 0), (1, 3)} | {(2, d) for d in range(4)} | {(4, d) for d in range(4)}
