"""Removal of passages that repeat across documents, by hashed runs of sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.sources.tables import cut_lineage

#: A sentence ends after closing punctuation before white space, and at every line end.
BREAK = re.compile(r"(?<=[.!?])[^\S\n]+|\s*\n\s*")
#: A long sentence is cut at least once in so many words.  With 16, any 50 words hold two whole parts.
CUT_WORDS = 16
MIN_SENTENCES = 2
MIN_BYTES = 80


def sentence_starts(text: str) -> list[int]:
    """Where sentences and the parts of long sentences start.

    Of every ``CUT_WORDS`` words in a row inside a sentence, the one with the
    smallest hash starts a part, the last one if several are equal.  So the
    cuts in a passage follow from its own words, even if it begins or ends
    within a sentence.
    """
    starts = [0, *(m.end() for m in BREAK.finditer(text) if 0 < m.end() < len(text))]
    places, hashes = _words(text)
    if len(places) < CUT_WORDS:
        return starts
    sentence = np.searchsorted(starts, places, "right")
    whole = sentence[: 1 - CUT_WORDS] == sentence[CUT_WORDS - 1 :]
    least, width = hashes << np.uint64(32) | np.arange(len(places), 0, -1).astype(np.uint64), 1
    while width < CUT_WORDS:
        step = min(width, CUT_WORDS - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    cuts = len(places) - (least[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cuts = cuts[(cuts > 0) & (sentence[cuts] == sentence[cuts - 1])]
    return np.union1d(starts, places[cuts]).tolist() if len(cuts) else starts


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Place and 32-bit hash of every word; words of the same letters share a hash."""
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    inside = letters > 32
    places = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(places):
        return places, letters[:0]
    mixed = letters * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) * inside
    return places, np.add.reduceat(mixed, places) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)


def sentence_runs(text: str, min_sentences: int, min_bytes: int) -> Iterator[tuple[int, int, int]]:
    """(first sentence, sentences, hash) of the shortest runs that are long enough from each sentence, and up to each.

    The runs up to a sentence cover the end of a passage whose last sentences
    are too short for a run of their own.  White space around sentences
    does not count.  The length in bytes keeps runs of one-word sentences from
    matching by chance.
    """
    starts = sentence_starts(text)
    sentences = [text[a:b].strip().encode() for a, b in zip(starts, [*starts[1:], len(text)])]
    ends = np.cumsum([0, *map(len, sentences)])
    enough = np.maximum(np.searchsorted(ends, ends[:-1] + min_bytes), np.arange(len(sentences)) + min_sentences)
    rest = np.setdiff1d(np.arange(1, len(ends)), enough)
    last = np.minimum(np.searchsorted(ends, ends[rest] - min_bytes, "right") - 1, rest - min_sentences)
    for first, end in [*enumerate(enough.tolist()), *zip(last.tolist(), rest.tolist())]:
        if first < 0 or end > len(sentences):
            continue
        yield first, end - first, xxhash.xxh64_intdigest(b"\n".join(sentences[first:end]))


def _runs(min_sentences: int, min_bytes: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, *run)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for run in sentence_runs(text, min_sentences, min_bytes)
            ]
            if rows:
                ids, first, count, digest = zip(*rows)
                arrays = [pa.array(ids, pa.int64()), pa.array(first, pa.int32()), pa.array(count, pa.int32())]
                arrays.append(pa.array(np.array(digest, dtype="<u8").view("<i8")))
                yield pa.RecordBatch.from_arrays(arrays, ["id", "first", "count", "run"])

    return of


def _without(text: str | None, runs: np.ndarray | None) -> str | None:
    if text is None or runs is None:
        return text
    starts = [*sentence_starts(text), len(text)]
    gone = {i for r in runs for i in range(r["first"], r["first"] + r["count"])}
    return "".join(text[starts[i] : starts[i + 1]] for i in range(len(starts) - 1) if i not in gone)


def remove_repeats(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_sentences: int = MIN_SENTENCES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every sentence covered by a run of sentences that occurred earlier.

    A run keeps its place where it comes first, by doc_id and then by position;
    everywhere else, also later in the same document, its sentences go.  Runs
    are joined by hash against the first places of repeated runs only, so a
    passage that very many documents share is no group that one task must hold.

    Long sentences count as several, so a passage of 50 words or more goes even
    if it is part of a single sentence, except for up to 15 words at each end.

    Returns the documents with the shortened text and ``removed_sentences``.
    All rows stay; a full copy of an earlier document ends up empty.  Rows
    that share a doc_id count as one document, and rows with a NULL doc_id or
    text are returned as they are.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "id long, first int, count int, run long"
    runs = texts.where("id IS NOT NULL AND text IS NOT NULL").mapInArrow(_runs(min_sentences, min_bytes), schema)
    places = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first")).alias("home"))
    places = cut_lineage(places.where("n > 1").select("run", F.col("home.id").alias("home"), F.col("home.first").alias("place")))
    later = runs.join(places, "run").where("id <> home OR first <> place")
    covered = later.groupBy("id").agg(F.collect_set(F.struct("first", "count")).alias("_runs"))

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([_without(t, r) for t, r in zip(texts, runs)], dtype="object")

    count = F.size(F.array_distinct(F.flatten(F.transform("_runs", lambda r: F.sequence(r["first"], r["first"] + r["count"] - 1)))))
    joined = documents.withColumn("_id", F.col(doc_id).cast("long")).join(covered.withColumnRenamed("id", "_id"), "_id", "left")
    return joined.withColumns(
        {
            text: F.coalesce(shortened(F.when(F.col("_runs").isNotNull(), F.col(text)), "_runs"), F.col(text)),
            "removed_sentences": F.when(F.col("_runs").isNull() | F.col(text).isNull(), 0).otherwise(count),
        }
    ).drop("_id", "_runs")
