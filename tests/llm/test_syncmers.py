import hashlib

from pyspark.sql import functions as F

from somnolake.llm.syncmers import ANCHOR_WORDS, as_text, closed_syncmers, fingerprint_documents, likeness, sketch, with_next
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_edited_text_and_likeness(spark):
    texts = [*ODD_TEXTS, *(prose(s, 30) for s in range(60))]
    rows = {r.doc_id: r for r in fingerprint_documents(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[i].near_edited == 1.0) or edited != text
    prose_rows = [rows[i] for i in range(len(ODD_TEXTS), len(texts) - 1)]
    assert all(0.1 < r.near_edited < 0.7 and r.near_next < 0.1 for r in prose_rows)
    assert rows[8].fingerprint == rows[9].fingerprint and rows[8].near_next == 1.0
    assert rows[0].fingerprint == rows[1].fingerprint == rows[2].fingerprint == ""


def test_anchors_equal_a_plain_selection(spark):
    texts = [prose(s, n) for s, n in ((1, 1), (2, 2), (3, 40), (4, 300))] + ["a b " * 40, "one", "w " * 15 + "w", "\u4e2d \u6587 " * 9]
    hashes = "transform(split(t, '\\\\s+'), w -> hash(w))"
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("h", F.expr(hashes))
    df = df.withColumn("p", F.expr("transform(h, (w, i) -> hash(w, get(h, i + 1)))"))
    for r in df.select("h", "p", closed_syncmers(F.col("t")).alias("s")).collect():
        last = max(len(r.h) - ANCHOR_WORDS, 0)
        plain = []
        for at in range(last + 1):
            inner = r.p[at : at + ANCHOR_WORDS - 1]
            if at in (0, last) or min(inner) in (inner[0], inner[-1]):
                plain.append(at)
        assert [x["at"] for x in r.s] == plain
        assert all(b - a < ANCHOR_WORDS for a, b in zip(plain, plain[1:]))
        assert len({x.anchor for x in r.s}) == len({tuple(r.h[at : at + ANCHOR_WORDS]) for at in plain})


def test_anchors_match_by_place_wherever_the_passage_stands(spark):
    passage = prose(7, 40)
    words = passage.split()
    df = spark.createDataFrame([(passage, "some other words " + passage, " ".join(reversed(words)))], "here string, there string, back string")
    r = df.select(*[closed_syncmers(F.col(c)).alias(c) for c in df.columns], *[likeness(sketch(F.col("here")), sketch(F.col(c))).alias(f"like_{c}") for c in df.columns]).first()
    there = {x.anchor: x["at"] for x in r.there}
    # The first k-mer is an anchor only because the text begins there.
    assert all(there[x.anchor] == x["at"] + 3 for x in r.here[1:])
    assert (r.like_here, r.like_back) == (1.0, 0.0) and 0.85 < r.like_there < 1


def test_fingerprints_are_short(spark):
    df = spark.createDataFrame([(prose(s, 200),) for s in range(20)], "t string")
    sizes = df.select(F.length("t").alias("text"), F.length(as_text(sketch(F.col("t")))).alias("print")).collect()
    assert sum(r.print for r in sizes) < 0.1 * sum(r.text for r in sizes)


def test_long_texts_keep_small_edits_and_shared_passages(spark):
    words, other, passage = prose(1, 1500).split(), prose(2, 1500).split(), prose(3, 20).split()
    edits = [[*words[:at], "edited", *words[at + 1 :]] for at in range(500, 10_000, 1000)]
    shared = [[*words[:4000], *passage, *words[4000:]], [*other[:9000], *passage, *other[9000:]]]
    rows = fingerprint_documents(documents(spark, [" ".join(w) for w in [words, *edits, *shared]])).orderBy("doc_id").collect()
    assert len({r.fingerprint for r in rows}) == len(rows)
    assert all(0.99 < r.near_next < 1 for r in rows[: len(edits)])
    assert 0.002 < rows[-2].near_next < 0.05


def test_next_row_over_uneven_keys(spark):
    ids = [*range(3000), *range(10**12, 10**12 + 50), -7]
    rows = with_next(spark.createDataFrame([(i,) for i in ids], "k long").repartition(5), "k", [], ["k"]).collect()
    ids.sort()
    assert {r.k: r.next_k for r in rows} == dict(zip(ids, ids[1:] + ids[:1])) and len(rows) == len(ids)


def test_no_row_one_row_and_repeated_keys(spark):
    assert fingerprint_documents(documents(spark, [])).count() == 0
    assert fingerprint_documents(documents(spark, ["a b c d"])).first().near_next == 1.0
    assert fingerprint_documents(documents(spark, ["a", "b", None], ids=[4, 4, None])).count() == 3
