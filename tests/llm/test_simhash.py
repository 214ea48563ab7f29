import random

import xxhash

from somnolake.llm.simhash import fingerprint, near_duplicate_groups, shard_links
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_equals_plain_count():
    for text in [*ODD_TEXTS, prose(1), "One two THREE", "one two three four"]:
        assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for seed in range(12):
        base = prose(seed, 60)
        texts.append(base)
        for _ in range(6):
            words = base.split()
            words[rng.randrange(len(words))] = "changed"
            base = " ".join(words)
            texts.append(base)
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    want = plain_components(prints, 2)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(set(prints.values()))


def test_dense_shard_keeps_every_connection():
    rng = random.Random(8)
    prints = list({rng.getrandbits(10) for _ in range(200)} | {rng.getrandbits(16) << 20 for _ in range(200)})
    found = list(shard_links(prints, list(range(len(prints))), 2))
    label = {i: i for i in range(len(prints))}
    for _ in range(len(prints)):
        for a, b in found:
            label[a] = label[b] = min(label[a], label[b])
    assert label == plain_components(dict(enumerate(prints)), 2)


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    rows = near_duplicate_groups(documents(spark, ["a b c d"] * 3 + [None], ids=[5, 5, 3, None])).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in rows) == [(False, 3), (False, 3), (False, 3), (True, None)]
