"""Corpus jobs as functions of (spark, data_dir), with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnolake.llm import (
    byte_bpe,
    hmm,
    html_main,
    importance,
    integer_means,
    packing,
    sentence_spans,
    shard_ring,
    simhash,
    syncmers,
    toxicity,
    vectors,
    word_index,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by fingerprints at most two bits apart."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle=3, radius=2)


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in 40 evenly filled shards."""
    return shard_ring.shard_documents(table(spark, data_dir, "documents"), shards=40)


def syncmer_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and how much of it survives an edit of its second half."""
    return syncmers.fingerprint_documents(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), length=1024)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has too."""
    return sentence_spans.remove_repeats(table(spark, data_dir, "documents")).select("doc_id", "text", "removed_sentences")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    return byte_bpe.encode_round_trip(table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_main.main_texts(table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding among those of its label."""
    return vectors.near_duplicate_vectors(table(spark, data_dir, "embeddings"), cosine=0.93)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the training documents."""
    return hmm.score_documents(table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding around 16 centroids."""
    return integer_means.cluster_vectors(table(spark, data_dir, "embeddings"), k=16, rounds=3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands word for word in benchmark items."""
    return word_index.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's distribution, and the rank of the drawn 5%."""
    return importance.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), percent=5)
