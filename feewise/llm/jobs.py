"""The operators of this subpackage applied to the tables of a folder.

Each job takes ``(spark, folder)``.  The folder holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet, and every
job reads the whole of the tables it names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.llm import language, quality, secrets
from feewise.llm.archive import read_archive, write_archive
from feewise.llm.bpe import TokenCodec, read_ranks
from feewise.llm.decontaminate import benchmark_matches
from feewise.llm.html_text import main_text
from feewise.llm.line_dedup import drop_repeated_passages
from feewise.llm.near_duplicates import near_duplicates
from feewise.llm.neighbours import nearest_neighbours
from feewise.llm.packing import pack_documents
from feewise.llm.samples import held_out
from feewise.session import storage_root
from feewise.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
ENGLISH_RANKS = "byte_bpe_50k.tiktoken"


def token_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> TokenCodec:
    """The codec of the multilingual vocabulary in ``tokenizer_dir`` (default: the variable TOKENIZER_DIR)."""
    return TokenCodec(spark, read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)))


def tokens_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and give the number of tokens and a checksum of each side."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", token_codec(spark).checksums("text").alias("sums")).select("doc_id", "sums.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, with their places."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the secrets of each document, and where they stand.

    ``base_sha256`` is a checksum of the spans that the fixed patterns find;
    ``spans`` lists these and those that the network adds.
    """
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secrets.secret_spans("text", secrets.learn(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "network")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        of_kind("network").alias("n_network"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new archive in the shared storage folder and list the records read back from it."""
    path = f"{storage_root(spark)}/archives/{uuid.uuid4().hex}"
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by what the labelled ones prefer."""
    docs = read_table(spark, folder, "documents")
    model = quality.learn(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand earlier in the corpus, and its length."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the marked ones."""
    docs = read_table(spark, folder, "documents")
    found = language.detect_language("text", language.learn(docs)).alias("found")
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def training_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces in which every document goes into training sequences, each with a checksum of its token ids."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], ENGLISH_RANKS))
    pieces = pack_documents(read_table(spark, folder, "documents"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
