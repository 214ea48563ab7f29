"""Draw documents that resemble a target text collection, by importance of their word runs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from somnolake.sources.tables import cut_lineage

#: ASCII characters other than digits and small letters; all others belong to words.
SPLIT = Split(Regex(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "removed")
BUCKETS = 10_000
LONGEST_RUN = 3
PART_BYTES = 250_000
ROWS_AT_ONCE = 256


def word_spans(text: bytes) -> list[tuple[int, int]]:
    """Start and end of every word in a lower-cased UTF-8 text.

    Each byte is shown to the pre-tokenizer as one character, so its offsets
    count bytes.  Very long texts are cut at spaces and read part by part.
    """
    spans, at = [], 0
    while at < len(text):
        end = at + PART_BYTES
        end = len(text) if end >= len(text) else text.find(b" ", end) + 1 or len(text)
        spans += [(at + a, at + b) for _, (a, b) in SPLIT.pre_tokenize_str(text[at:end].decode("latin-1"))]
        at = end
    return spans


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to three consecutive words.

    A run's bucket is the CRC-32 of its words joined by one space, modulo
    ``BUCKETS``.  The checksum of a run goes on from that of the run before its last word.
    """
    raw = (text or "").encode("utf-8", "replace").lower()
    words = [raw[a:b] for a, b in word_spans(raw)]
    runs, following = [list(map(crc32, words))], [b" " + w for w in words]
    for n in range(1, LONGEST_RUN):
        runs.append(list(map(crc32, following[n:], runs[-1])))
    return len(words), (np.concatenate([np.array(r, dtype=np.int64) for r in runs]) % BUCKETS).astype(np.int16)


def with_features(texts: DataFrame) -> DataFrame:
    """doc_id, n_words and the buckets of every text, stored, since each text is tokenised only once."""

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), ROWS_AT_ONCE):
                few = frame.iloc[i : i + ROWS_AT_ONCE]
                words, buckets = zip(*map(feature_buckets, few["text"]))
                yield pd.DataFrame({"doc_id": few["doc_id"], "n_words": words, "buckets": pd.Series(buckets, index=few.index)})

    return cut_lineage(texts.select("doc_id", "text").mapInPandas(of, "doc_id long, n_words long, buckets array<short>"))


def bucket_counts(featured: DataFrame) -> np.ndarray:
    """Features in every bucket over all texts."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, features in featured.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = features
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio by which a bucket is more frequent in the target, rounded down."""
    s, t = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = [((b + 1.0) * s) / ((a + 1.0) * t) for a, b in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, fewest_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents by importance, without replacement.

    A document's weight is the sum of its features' gains.  Its score adds
    Gumbel noise made from a hash of seed and doc_id, so the highest scores are
    a weighted draw that any rerun repeats.  Only documents of at least
    ``fewest_words`` words take part.

    Returns doc_id, n_features, weight, score and rank (1 is the highest score,
    ties go to the smaller doc_id; NULL if not drawn).  NULL and wordless texts
    have no features and weight 0.  A NULL doc_id has no score and is not
    drawn.  Repeated rows count, and may be drawn, as often as they occur.
    """
    featured = with_features(documents)
    gain = gains(bucket_counts(featured), bucket_counts(with_features(target.withColumn("doc_id", F.lit(None)))))
    weight = F.pandas_udf(lambda buckets: pd.Series([int(gain[b].sum()) for b in buckets], dtype="int64"), "long")
    weighed = featured.select("doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"), weight("buckets").alias("weight"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    return with_rank(scored.withColumn("eligible", (F.col("n_words") >= fewest_words) & F.col("score").isNotNull()), percent)


def with_rank(scored: DataFrame, percent: int) -> DataFrame:
    """Number the best ``percent`` of the eligible rows by falling score.

    A global sort deals all rows to ranges; a row's rank is its place in its range plus
    the sizes of the ranges before, so no task sees more than one range.
    """
    best = scored.orderBy(F.desc("eligible"), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id())
    best = cut_lineage(best).withColumn("part", F.shiftright("place", 33))
    parts = best.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if("eligible").alias("eligible")).orderBy("part").collect()
    drawn = sum(p.eligible for p in parts) * percent // 100
    before = dict(zip((p.part for p in parts), np.cumsum([0, *(p.rows for p in parts)]).tolist()))
    starts = scored.sparkSession.createDataFrame(list(before.items()), "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return best.join(F.broadcast(starts), "part").select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
