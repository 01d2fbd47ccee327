"""Prepare a corpus for training: from raw documents to token ids.

``run(spark, folder)`` reads the table ``documents`` of a folder and applies
``STAGES`` in order.  Each stage is written to the shared storage folder
before the next one reads it, so a lost executor never costs more than the
current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.llm import quality
from feewise.llm.decontaminate import benchmark_matches
from feewise.llm.jobs import token_codec
from feewise.llm.line_dedup import drop_repeated_passages
from feewise.llm.near_duplicates import near_duplicates
from feewise.session import storage_root
from feewise.sources.tables import read_table

NEAR_PERCENT = 80  # of two documents' runs of five words; from here on, training keeps only one of them


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality ranking, learned from ``labels``, rejects."""
    model = quality.learn(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality.quality_score("text", model) >= quality.ACCEPTED)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that stand earlier in the corpus, and documents of which nothing is left."""
    kept = drop_repeated_passages(docs).filter(F.length(F.btrim("text", F.lit(" \t\r\n"))) > 0)
    return kept.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs, NEAR_PERCENT).filter("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``."""
    leaks = benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their packed token ids, the byte offset at which each ends, and their number.

    Columns that have the names of these three are replaced.
    """
    own = docs.drop("token_ids", "token_ends", "n_tokens")
    encoded = own.select(F.struct(*own.columns).alias("doc"), token_codec(spark).encode("text").alias("tokens")).select("doc.*", "tokens.*")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeats),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result is read back from storage."""
    root = f"{storage_root(spark)}/corpora/{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
