"""Near-duplicate embeddings by product quantisation over inverted lists."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.operators.graph import connected_components
from somnolake.sources.tables import cut_lineage

SAMPLE_ROWS = 16_384
ROWS_PER_LIST = 400
MAX_LISTS = 4_096
PROBES = 16
SUBSPACES = 8
CODES = 64
BLOCK_ROWS = 256


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        near = nearest(points, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        sizes = np.bincount(near, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the ``n`` closest centres of every point, closest first."""
    distance = (centres**2).sum(axis=1) - 2 * points @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :n]


@dataclass
class Quantiser:
    """Coarse centres and, per subspace, codes for what is left after subtracting them."""

    centres: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = k_means(sample, lists)
        rest = sample - centres[nearest(sample, centres, 1)[:, 0]]
        return cls(centres, [k_means(part, CODES) for part in np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)])

    def _parts(self, rest: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rest, len(self.books), axis=1)

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each lies from what its codes stand for."""
        codes = np.column_stack([nearest(p, b, 1)[:, 0] for p, b in zip(self._parts(rest), self.books)])
        decoded = np.hstack([b[codes[:, i]] for i, b in enumerate(self.books)])
        return codes, np.sqrt(((rest - decoded) ** 2).sum(axis=1))

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """From exact residuals (rows) to encoded ones (columns), by summing looked-up parts."""
        total = np.zeros((len(rest), len(codes)))
        for i, (part, book) in enumerate(zip(self._parts(rest), self.books)):
            table = (part**2).sum(axis=1)[:, None] - 2 * part @ book.T + (book**2).sum(axis=1)
            total += table[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def unit_rows(vectors: pd.Series, size: int) -> np.ndarray:
    rows = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        rows[i, : len(v)] = v
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def linked_pairs(model: Quantiser, number: int, queries: np.ndarray, entries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs at or above the cosine between queries and the entries of one list.

    Table-lookup distances choose the candidates.  An entry's own encoding
    error is allowed for, so they lose no pair; exact cosines decide.
    """
    centre = model.centres[number]
    codes, errors = model.encode(entries - centre)
    reach = np.sqrt(2 - 2 * cosine) + 1e-6
    q, e = np.nonzero(model.distances(queries - centre, codes) - errors <= reach)
    exact = np.concatenate([np.einsum("ij,ij->i", queries[q[i : i + 8192]], entries[e[i : i + 8192]]) for i in range(0, len(q), 8192)] or [np.zeros(0)])
    return q[exact >= cosine], e[exact >= cosine]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, probes: int = PROBES) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Equal vectors are one entry with a count.  Coarse centres and codes are
    fitted on at most SAMPLE_ROWS entries; every entry is then filed in the
    list of its closest centre and looks for partners in the lists of its
    ``probes`` closest.  A pair found from one side only counts for both.  Long lists are split into blocks that meet each other
    pair by pair, so a large group of near copies spreads over many tasks,
    which return counts and connecting links instead of pairs.

    Returns vec_id, n_links, component_id (smallest vec_id reachable) and
    kept.  Vectors that are NULL, empty, zero or hold NULL or non-finite
    components link with nothing, nor do those with a NULL label; shorter
    vectors count as filled up with zeros.
    """
    vec = F.col("embedding").cast("array<double>")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists(vec, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", vec.alias("vec"), usable.alias("usable"))
    entries = rows.where("usable AND vec_id IS NOT NULL").groupBy("label", "vec").agg(F.min("vec_id").alias("uid"), F.count(F.lit(1)).alias("copies"))
    entries = cut_lineage(entries)
    count, size = entries.agg(F.count(F.lit(1)), F.max(F.size("vec"))).first()
    none = entries.select(F.col("uid"), F.lit(0).cast("long").alias("links"), F.col("uid").alias("component"))
    found = _search(entries, count, size, cosine, probes) if count else none
    labels = cut_lineage(
        entries.join(found, "uid", "left").select(
            "label", "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "uid").alias("group_id")
        )
    )
    own = F.coalesce("group_id", "vec_id")
    key = F.when(F.col("usable"), F.col("label"))
    return rows.withColumn("label", key).join(labels, ["label", "vec"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), F.col("vec_id").eqNullSafe(own).alias("kept")
    )


def _search(entries: DataFrame, count: int, size: int, cosine: float, probes: int) -> DataFrame:
    sample = entries.orderBy(F.xxhash64("uid")).limit(SAMPLE_ROWS).select("vec").toPandas()["vec"]
    points = unit_rows(sample, size)
    model = Quantiser.fit(points, max(1, min(MAX_LISTS, count // ROWS_PER_LIST, len(points))))

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield f.assign(probed=list(nearest(unit_rows(f["vec"], size), model.centres, probes)))

    filed = entries.mapInPandas(file, "label int, vec array<double>, uid long, copies long, probed array<int>")
    filed = cut_lineage(filed.withColumn("list", F.get("probed", F.lit(0))))
    visits = filed.select("label", "uid", "vec", "copies", "probed", F.explode("probed").alias("list"))
    lists = cut_lineage(
        filed.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
        .join(visits.groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / (4 * BLOCK_ROWS)).cast("int").alias("rounds")), ["label", "list"])
    )
    spread = lambda n: F.pmod(F.xxhash64("uid"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    meeting = ["label", "list", "block", "round", "uid", "vec", "copies", "probed"]
    held = filed.join(lists, ["label", "list"]).withColumn("block", spread("blocks")).withColumn("round", every("rounds"))
    asking = visits.join(lists, ["label", "list"]).withColumn("round", spread("rounds")).withColumn("block", every("blocks"))
    both = held.select(*meeting, F.lit(False).alias("asks")).unionByName(asking.select(*meeting, F.lit(True).alias("asks")))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        queries, held = rows[rows["asks"]], rows[~rows["asks"]]
        if queries.empty or held.empty:
            return pd.DataFrame({"uid": [], "links": [], "other": []})
        asks, has = queries["uid"].to_numpy(), held["uid"].to_numpy()
        q, e = linked_pairs(model, int(held["list"].iloc[0]), unit_rows(queries["vec"], size), unit_rows(held["vec"], size), cosine)
        q, e = q[asks[q] != has[e]], e[asks[q] != has[e]]
        totals = np.bincount(q, weights=held["copies"].to_numpy()[e], minlength=len(asks))
        # A held entry that does not visit the list of its partner never finds the pair itself.
        homes, probed = np.array([p[0] for p in queries["probed"]]), np.stack(held["probed"].to_numpy())
        unseen = np.concatenate([(probed[e[i : i + 8192]] != homes[q[i : i + 8192], None]).all(axis=1) for i in range(0, len(q), 8192)] or [np.zeros(0, bool)])
        credits = np.bincount(e[unseen], weights=queries["copies"].to_numpy()[q[unseen]], minlength=len(has))
        counted = zip([*asks.tolist(), *has.tolist()], np.concatenate([totals, credits]).astype("int64").tolist())
        rows = [(u, n, u) for u, n in counted if n]
        return pd.DataFrame(rows + [(a, 0, b) for a, b in _forest(asks[q].tolist(), has[e].tolist())], columns=["uid", "links", "other"])

    found = cut_lineage(both.groupBy(*meeting[:4]).applyInPandas(meet, "uid long, links long, other long"))
    groups = connected_components(found, "uid", "other").withColumnRenamed("node", "uid")
    return found.groupBy("uid").agg(F.sum("links").alias("links")).join(groups, "uid", "left")


def _forest(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """Those of the links that connect something new."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for x, y in zip(a, b):
        if (rx := root(x)) != (ry := root(y)):
            parent[rx] = ry
            yield x, y
