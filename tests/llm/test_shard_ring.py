from collections import Counter, defaultdict

from somnolake.llm.shard_ring import assign_shards, place_cells, ring_nodes, shard_documents
from tests.llm.rows import ODD_TEXTS, documents


def test_rows_are_dealt_evenly_without_gaps(spark):
    rows = shard_documents(documents(spark, ODD_TEXTS * 33), shards=7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        text = ODD_TEXTS[r.doc_id % len(ODD_TEXTS)]
        assert r["size"] == len((text or "").encode()) + 16 and r.law == "rows" and r.grown_shard is None
    assert len(rows) == 330 and {len(s) for s in slots.values()} == {47, 48}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_hot_key_overflows_clockwise(spark):
    keys = spark.range(900).selectExpr("if(id < 600, 1, id) AS k", "id AS n", "'x' AS shard_name")
    counts = Counter(r.shard for r in assign_shards(keys, "k", ["n"], 8).collect())
    assert set(counts.values()) == {112, 113} and len(counts) == 8


def test_slack_limits_movement_when_a_shard_joins():
    counts = {c: 3 for c in range(0, 16384, 5)}

    def homes(shards):
        return {(p["cell"], n): p["shard"] for p in place_cells(counts, shards, slack=0.5) for n in range(p["low"], p["high"])}

    before, after = homes(10), homes(11)
    moved = sum(before[k] != after[k] for k in before)
    assert moved < 0.3 * len(before)
    assert max(Counter(after.values()).values()) <= 1.5 * len(after) / 11 + 1
    assert set(ring_nodes(10)) < set(ring_nodes(11))


def test_few_and_no_rows(spark):
    assert shard_documents(documents(spark, [])).count() == 0
    rows = shard_documents(documents(spark, ["a", None, "a"], ids=[1, None, 1])).collect()
    assert len({r.shard for r in rows}) == 3 and {r.slot for r in rows} == {0}
