"""Consistent-hash ring with virtual nodes and bounded loads, on DataFrame functions."""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 16_384
VIRTUAL_NODES = 32


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order; a shard's nodes do not depend on the other shards."""
    at = lambda shard, copy: int.from_bytes(blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest()) % CELLS
    return sorted((at(s, c), s) for s in range(shards) for c in range(virtual_nodes))


def place_cells(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[dict]:
    """Deal each cell's keys to the next virtual node clockwise whose shard has room.

    A shard takes its fair share of the rows times (1 + ``slack``); with no
    slack the shares are whole numbers at most one apart, so every shard ends
    exactly full.  Keys that a full shard cannot take go on clockwise.
    Returns ranges of key ranks per cell with their shard and first slot.
    """
    nodes, total = ring_nodes(shards), sum(counts.values())
    if slack:
        room = [math.ceil(total * (1 + slack) / shards)] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    used, cells, plan = [0] * shards, [c for c, _ in nodes], []
    onward = list(range(len(nodes)))  # from each node, the nearest one clockwise that may still have room

    def with_room(node: int) -> int:
        passed = []
        while used[nodes[node][1]] >= room[nodes[node][1]]:
            passed.append(node)
            node = onward[node] if onward[node] != node else (node + 1) % len(nodes)
        for p in passed:
            onward[p] = node
        return node

    for cell in sorted(counts):
        low, node = 0, bisect_left(cells, cell) % len(nodes)
        while low < counts[cell]:
            node = with_room(node)
            shard = nodes[node][1]
            take = min(counts[cell] - low, room[shard] - used[shard])
            plan.append({"cell": cell, "low": low, "high": low + take, "shard": shard, "first_slot": used[shard]})
            used[shard] += take
            low += take
    return plan


def assign_shards(rows: DataFrame, key: str, order: list[str], shards: int, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within a shard) to every row.

    The ring has a fixed number of cells.  One aggregation counts the keys of
    each cell; only those counts reach the driver, where the walk round the
    ring is settled.  The rows then find their shard by a join with that plan,
    whose size depends on the ring alone.  ``order`` breaks ties between rows
    whose keys are equal, so one key with very many rows is split like any
    other overflow.  NULL keys are one key; an empty table stays empty.
    """
    cell = F.pmod(F.xxhash64(F.col(key)), F.lit(CELLS)).cast("int")
    counts = {r["cell"]: r["count"] for r in rows.select(cell.alias("cell")).groupBy("cell").count().collect()}
    layout = "array<struct<cell:int,low:bigint,high:bigint,shard:int,first_slot:bigint>>"
    plan = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(place_cells(counts, shards, slack))), layout)))
    salted = rows.withColumns({"_cell": cell, "_part": F.pmod(F.xxhash64(key, *order), F.lit(64))})
    ranked = _rank_in_cell(salted, [key, *order])
    at = (F.col("_cell") == F.col("cell")) & (F.col("_rank") >= F.col("low")) & (F.col("_rank") < F.col("high"))
    return (
        ranked.join(F.broadcast(plan), at)
        .withColumn("slot", F.col("first_slot") + F.col("_rank") - F.col("low"))
        .select(*rows.columns, "shard", "slot")
    )


def _rank_in_cell(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each cell from 0, in parts, so that a cell with a hot key is no single task."""
    from pyspark.sql import Window

    parts = rows.groupBy("_cell", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_cell").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_cell", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_cell", "_part").orderBy(*order)
    numbered = rows.withColumn("_at", F.row_number().over(inside) - 1)
    return numbered.join(parts, ["_cell", "_part"]).withColumn("_rank", F.col("_before") + F.col("_at"))


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Deal documents to shards whose row counts are at most one apart.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    (``rows``), shard, slot and grown_shard (NULL: a full ring moves rows
    between old shards too when one is added).  A NULL text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = documents.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(narrow, "doc_id", ["text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
