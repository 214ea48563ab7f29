import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from somnolake.llm import importance
from somnolake.llm.importance import feature_buckets, resample
from tests.llm.rows import ODD_TEXTS, documents, prose


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(rows, target, percent):
    source, wanted = Counter(), Counter()
    for _, text in rows:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s, t = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    scored = []
    for doc_id, text in rows:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in found)
        chance = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), n >= 20))
    best = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(best[: len(best) * percent // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in scored)


def test_same_as_plain_count(spark):
    texts = [*ODD_TEXTS, *(prose(i, 5) for i in range(150)), "Same words here, " * 9, "same WORDS-here " * 9]
    target = [prose(7, 9), prose(8, 9), None, "Éa éA"]
    benchmark = spark.createDataFrame([(1, t) for t in target], "item_id long, text string")
    for percent in (5, 100, 0):
        found = resample(documents(spark, texts), benchmark, percent)
        assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected(list(enumerate(texts)), target, percent)


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "Äb, cd\n" * 50 + "x" * 300 + " y" * 50
    whole = feature_buckets(text)
    monkeypatch.setattr(importance, "PART_BYTES", 11)
    parts = feature_buckets(text)
    assert parts[0] == whole[0] == features(text)[0] and sorted(parts[1]) == sorted(whole[1]) == sorted(features(text)[1])


def test_missing_ids_and_empty_tables(spark):
    rows = documents(spark, [prose(1, 9), prose(1, 9), prose(2, 9)], ids=[5, 5, None])
    benchmark = spark.createDataFrame([(1, prose(2, 9))], "item_id long, text string")
    found = resample(rows, benchmark, 100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0, r.score is None) for r in found) == [(0, 0, True), (5, 1, False), (5, 2, False)]
    assert resample(rows.limit(0), benchmark).count() == 0
    assert resample(rows, benchmark.limit(0)).count() == 3
