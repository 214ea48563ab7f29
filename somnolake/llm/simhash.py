"""SimHash near-duplicate groups, searched with BK-trees over sharded fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.operators.graph import connected_components
from somnolake.sources.tables import cut_lineage

VOTES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the XXH64 (seed 42) hashes of all word shingles, as a signed number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    bit is 1 when more than half of the hashes have it.  A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = zip([0, *ends], ends[shingle - 1 :]) if len(words) > shingle else [(0, len(joined) + 1)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[i : i + VOTES_AT_ONCE].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(rows: DataFrame, text: str, shingle: int) -> DataFrame:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return rows.withColumn("fp", simhash(text))


def near_duplicate_groups(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Equal fingerprints are one entry from the start.  Two entries within the
    radius agree on all but ``radius`` of their eight bytes, so each entry goes
    to one shard for every choice of bytes left out.  The members of a shard
    differ in those bytes only: with radius 2 a shard has at most 65,536
    entries, however large a group of near copies is.  Each shard is a BK-tree,
    built and searched in the task that holds it.

    Returns one row per document: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of the group.  Documents with a NULL or
    wordless text share fingerprint zero.  A NULL doc_id takes part and gets
    its group's id.  Repeated rows are repeated in the result; other columns
    are ignored.
    """
    if not 0 <= radius <= 3:
        raise ValueError("radius must be between 0 and 3 bits")
    prints = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = cut_lineage(with_fingerprint(prints, "text", shingle).select("doc_id", "fp"))
    entries = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    shards = (
        entries.where("first_id IS NOT NULL")
        .select("fp", "first_id", F.explode(F.array(*_shard_keys("fp", radius))).alias("shard"))
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    links = shards.select("shard", "fp", "first_id").mapInArrow(_search_shards(radius), "a long, b long")
    groups = connected_components(links, "a", "b")
    labels = cut_lineage(
        entries.join(groups, entries.first_id == groups.node, "left").select(
            "fp", F.coalesce("component", "first_id").alias("component_id")
        )
    )
    return prints.join(labels, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _shard_keys(fp: str, radius: int) -> list[Column]:
    keys = []
    for i, left_out in enumerate(combinations(range(8), radius)):
        kept = sum(0xFF << (8 * b) for b in range(8) if b not in left_out)
        signed = kept - (1 << 64) if kept >> 63 else kept
        keys.append(F.xxhash64(F.lit(i), F.col(fp).bitwiseAND(F.lit(signed).cast("long"))))
    return keys


class BKTree:
    """Metric tree over fingerprints: a child hangs on the edge named by its distance to the parent."""

    def __init__(self) -> None:
        self.prints: list[int] = []
        self.children: list[dict[int, int]] = []

    def near(self, fp: int, radius: int) -> list[int]:
        """Positions of the entries within ``radius`` bits of ``fp``."""
        found, waiting = [], [0] if self.prints else []
        while waiting:
            node = waiting.pop()
            distance = (self.prints[node] ^ fp).bit_count()
            if distance <= radius:
                found.append(node)
            edges = self.children[node]
            for d in range(distance - radius, distance + radius + 1):
                if d in edges:
                    waiting.append(edges[d])
        return found

    def add(self, fp: int) -> None:
        """Append a fingerprint that the tree does not hold yet."""
        new, node = len(self.prints), 0
        self.prints.append(fp)
        self.children.append({})
        while node != new:
            node = self.children[node].setdefault((self.prints[node] ^ fp).bit_count(), new)


def shard_links(prints: list[int], ids: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within the radius; none between entries already connected here."""
    tree, parent = BKTree(), list(range(len(prints)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for new, fp in enumerate(prints):
        for old in tree.near(fp, radius):
            if (r := root(old)) != root(new):
                parent[r] = root(new)
                yield ids[old], ids[new]
        tree.add(fp)


def _search_shards(radius: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), dtype=np.int64)
        for batch in _and_an_end(batches):
            if batch is not None:
                new = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)])
                rest = np.concatenate([rest, new])
            if not len(rest):
                continue
            starts = np.flatnonzero(np.r_[True, rest[1:, 0] != rest[:-1, 0]])
            ends = np.r_[starts[1:], len(rest)]
            if batch is not None:  # the last shard may go on in the next batch
                starts, ends = starts[:-1], ends[:-1]
            found = []
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                found += shard_links((rest[s:e, 1].view(np.uint64)).tolist(), rest[s:e, 2].tolist(), radius)
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
            rest = rest[ends[-1] :] if len(ends) else rest

    return search


def _and_an_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None
