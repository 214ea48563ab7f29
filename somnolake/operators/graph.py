"""Connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.sources.tables import cut_lineage


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` holds undirected links between nodes of one orderable type;
    loops, repeats and NULL ends are ignored.  Two steps alternate: every node
    first ties its larger neighbours to the smallest node it knows, then ties
    its smaller neighbours to it.  Paths shorten by half each time, so the
    number of steps grows with the logarithm of a component's diameter and has
    no limit.  The minima are partial aggregates written to the checkpoint
    folder; both sides of each join then come from storage, so adaptive
    execution can split a node with very many links.

    Returns ``node`` and ``component``.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))
    )
    links = cut_lineage(links.distinct())
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _tie(both, both.where("v > u"))
        links = cut_lineage(_tie(links, links, ends=True))
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _tie(neighbours: DataFrame, moved: DataFrame, ends: bool = False) -> DataFrame:
    """Link each ``v`` of ``moved`` (with ``ends`` also its ``u``) to the smallest of ``u`` and its neighbours."""
    smallest = cut_lineage(neighbours.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
    tied = moved.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if ends:
        tied = tied.unionByName(smallest.select("u", F.col("m").alias("v")))
    return tied.where("u != v").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node of a two-sided graph with the smallest ``right`` value of its component.

    ``edges`` holds (left, right) pairs of strings.  Returns (left labels,
    right labels), each with a ``component`` column.
    """
    tagged = edges.select(
        F.concat(F.lit("1"), F.col(left)).alias("l"), F.concat(F.lit("0"), F.col(right)).alias("r")
    )
    labels = connected_components(tagged, "l", "r").select(
        F.substring("node", 1, 1).alias("side"),
        F.expr("substring(node, 2)").alias("value"),
        F.expr("substring(component, 2)").alias("component"),
    )
    return (
        labels.where("side = '1'").select(F.col("value").alias(left), "component"),
        labels.where("side = '0'").select(F.col("value").alias(right), "component"),
    )
