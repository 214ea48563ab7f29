"""From raw documents to packed training sequences, one stored stage after another.

Every stage takes NULL, empty and very long texts, repeated rows, further
columns and tables without rows; an empty table gives an empty result.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.llm import packing, sentence_spans, simhash, toxicity
from somnolake.sources.tables import lake_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; texts that are NULL or empty stay."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group.

    Texts without words, NULL among them, are one group.  Rows that repeat a
    doc_id and its text become one.
    """
    groups = simhash.near_duplicate_groups(docs, shingle=3, radius=2)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shorten documents by the passages that an earlier document has.

    Every document stays, if need be with an empty text; NULL stays NULL.
    """
    shorter = sentence_spans.remove_repeats(docs)
    return shorter.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens.

    A text that is NULL or empty is its end token alone.
    """
    return packing.pack_documents(docs, length=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's rows are stored below the shared checkpoint folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{lake_root(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
