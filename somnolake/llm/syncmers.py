"""Document fingerprints from closed syncmers, on DataFrame functions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a k-mer; of about half as many k-mers one is an anchor.
ANCHOR_WORDS = 16
#: Bits of an anchor's hash in a fingerprint; four more hold its distance from the anchor before.
HASH_BITS = 20
ROWS_PER_RANGE = 512
MAX_RANGES = 65_536
QUANTILES = 64


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once a row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def closed_syncmers(text: Column) -> Column:
    """Array of (at, anchor): the k-mers of words whose smallest pair of neighbouring words is their first or last.

    Whether a k-mer is chosen depends on its own words alone, so a passage has
    the same anchors wherever it stands; ``at`` is the first word's place, for
    matching by position.  Of ``ANCHOR_WORDS - 2`` k-mers in a row one at least
    is chosen.  The text's first and last k-mer are anchors too, so every word
    is in one; a text of fewer words is one anchor, a text without words none.
    """
    chosen = _let(F.transform(F.split(text, r"\s+"), lambda w: F.hash(w)), lambda h: _let(_pairs(h), lambda p: _chosen(h, p)))
    return F.when(text.rlike(r"\S"), chosen).otherwise(F.array().cast("array<struct<at:int,anchor:int>>"))


def _pairs(hashes: Column) -> Column:
    return F.transform(hashes, lambda h, i: F.hash(h, F.get(hashes, i + 1)))


def _chosen(hashes: Column, pairs: Column) -> Column:
    last = F.greatest(F.size(hashes) - ANCHOR_WORDS, F.lit(0))
    smallest = lambda at: F.array_min(F.slice(pairs, at + 1, ANCHOR_WORDS - 1))
    at_edge = lambda at: smallest(at).isin(F.get(pairs, at), F.get(pairs, at + ANCHOR_WORDS - 2))
    places = F.filter(F.sequence(F.lit(0), last), lambda at: (at == 0) | (at == last) | at_edge(at))
    return F.transform(places, lambda at: F.struct(at.alias("at"), F.hash(F.slice(hashes, at + 1, ANCHOR_WORDS)).alias("anchor")))


def sketch(text: Column) -> Column:
    """One number for every anchor of a text: how many words after the anchor before it starts, and its hash."""

    def placed(anchors: Column) -> Column:
        step = lambda x, i: x["at"] - F.when(i > 0, F.get(anchors, i - 1)["at"]).otherwise(0)
        return F.transform(anchors, lambda x, i: F.shiftleft(step(x, i), HASH_BITS) + x["anchor"].bitwiseAND((1 << HASH_BITS) - 1))

    return _let(closed_syncmers(text), placed)


def as_text(entries: Column) -> Column:
    """Four base64 characters for each number of a sketch."""
    return F.base64(F.unhex(F.array_join(F.transform(entries, lambda e: F.lpad(F.hex(e), 6, "0")), "")))


def likeness(a: Column, b: Column) -> Column:
    """Share of common numbers among all distinct ones of two sketches.

    Anchors match by place: they must also be as far from the anchor before.
    So a passage may stand anywhere, but its anchors must follow each other alike.
    """
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def with_next(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the following row by ascending ``key``; the first row follows the last.

    Rows go to key ranges that hold about as many rows each; every range also
    receives the first row of the range after it.  So one shuffle brings each
    row to its neighbour, and no task holds more than its ranges.
    """
    shares = F.array(*[F.lit((i + 1) / QUANTILES) for i in range(QUANTILES)])
    total, low, cuts = rows.agg(F.count(F.lit(1)), F.min(key), F.percentile_approx(key, shares, 10_000)).first()
    parts = min(MAX_RANGES // QUANTILES, math.ceil(total / QUANTILES / ROWS_PER_RANGE)) or 1
    lows = [low, *(cuts or [low])[:-1]]
    steps = [(a, max(1, (b or 0) - (a or 0))) for a, b in zip(lows, cuts or [low])]
    found = F.coalesce(F.size(F.filter(F.array(*[F.lit(c) for c in (cuts or [low])[:-1]]).cast("array<bigint>"), lambda c: c < F.col(key))), F.lit(0))
    start = F.element_at(F.array(*[F.lit(a) for a, _ in steps]).cast("array<bigint>"), F.col("_cut") + 1)
    width = F.element_at(F.array(*[F.lit(w) for _, w in steps]).cast("array<bigint>"), F.col("_cut") + 1)
    inside = F.least(F.floor((F.col(key) - start) * parts / width), F.lit(parts - 1))
    ranged = rows.withColumn("_cut", F.when(F.col(key).isNull(), 0).otherwise(found)).withColumn(
        "_range", F.col("_cut") * parts + F.greatest(F.coalesce(inside, F.lit(0)), F.lit(0))
    )
    firsts = ranged.groupBy("_range").agg(F.min(F.struct(F.col(key).isNotNull().alias("known"), F.col(key).alias("key"))).alias("first"))
    back = Window.orderBy("_range")
    last = firsts.agg(F.max("_range").alias("_last"))
    edges = firsts.crossJoin(F.broadcast(last)).select(
        F.col("_range").alias("_own"), F.col("first.key").alias("_first"), F.coalesce(F.lag("_range").over(back), "_last").alias("_before")
    )
    at_edge = (F.col("_range") == F.col("_own")) & F.col(key).eqNullSafe(F.col("_first"))
    homes = F.array(
        F.struct(F.col("_range").alias("home"), F.lit(False).alias("guest")),
        F.struct(F.col("_before").alias("home"), F.lit(True).alias("guest")),
    )
    placed = ranged.join(F.broadcast(edges), at_edge, "left").select(
        *rows.columns, F.explode(F.filter(homes, lambda h: h["home"].isNotNull())).alias("_at")
    )
    following = Window.partitionBy("_at.home").orderBy("_at.guest", key, *order)
    return placed.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in columns]).where("NOT _at.guest").drop("_at")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited copy whose second half comes from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  Fingerprints hold every anchor of the text, so they
    grow with it, to about a twelfth of its length.  A NULL text is empty; empty texts have an empty
    fingerprint and are alike.  Rows that repeat a doc_id follow each other in
    the order of their texts; a lone document is its own successor.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text")).withColumns(
        {"n_chars": F.char_length("text").cast("long"), "own": sketch(F.col("text"))}
    )
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    pairs = with_next(texts, "doc_id", ["text"], ["text", "own"]).withColumn("edited", edited)
    return pairs.withColumn("changed", sketch(F.col("edited"))).select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
