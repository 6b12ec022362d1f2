"""Queries that apply each operator to its whole table.

Each takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.llm import (
    alignment,
    bpe,
    hard_negatives,
    languages,
    neighbours,
    ngram_join,
    packing,
    quality,
    shards,
    token_files,
    top_products,
    toxicity,
    warc,
)
from acctscope.session import work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run in the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def language_of_documents(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document; a third of them is held out from training."""
    docs = _table(spark, location, "documents")
    held_out = languages.held_out_share("doc_id", 3) == 1
    network = languages.train_languages(docs.where(~held_out))
    return languages.predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), network, score="score").drop("text")


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    placed = shards.assign_shards(_table(spark, location, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_archive(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to WARC archives and report each record read back."""
    folder = _new_folder(spark, "archive")
    warc.write_warc(_table(spark, location, "pages"), folder, date="2024-01-01T00:00:00Z")
    responses = warc.read_written(spark, folder).where("record_type = 'response'")
    revisits = warc.read_written(spark, folder, payload=False).where("record_type = 'revisit'")
    page = warc.page_of("record_id").alias("page_id")
    full = responses.select(page, F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"), "record_type", F.lit(None).cast("bigint").alias("refers_to"))
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return full.unionByName(revisits.select(page, F.col("payload_length").alias("payload_bytes"), digest, "record_type", warc.page_of("refers_to").alias("refers_to")))


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.ngram_groups(_table(spark, location, "documents"), words=3, percent=90)


def tokenizer_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, location, "documents"), bpe.default_tokenizer(BYTE_TOKENIZER))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out from training."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    held_out = languages.held_out_share("doc_id", 5) == 0
    labels = _table(spark, location, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.train_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_id_files(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents' token ids to bit-packed files and report what they hold."""
    folder = _new_folder(spark, "token-ids")
    token_files.write_token_files(_table(spark, location, "documents"), folder, bpe.default_tokenizer(BYTE_TOKENIZER), end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(_table(spark, location, "documents"))


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(_table(spark, location, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048."""
    return packing.pack_documents(_table(spark, location, "documents"), bpe.default_tokenizer(WORD_TOKENIZER), end_id=0, length=2048)


def mined_negatives(spark: SparkSession, location: str) -> DataFrame:
    """Hard negatives of every hundredth vector, a seventh of the vectors taking the next label."""
    vectors = _table(spark, location, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def highest_products(spark: SparkSession, location: str) -> DataFrame:
    """The twenty highest inner products of every twentieth vector."""
    return top_products.top_products(_table(spark, location, "embeddings"), F.col("vec_id") % 20 == 0)


def aligned_tokens(spark: SparkSession, location: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual their common cuts are."""
    return alignment.align_tokens(_table(spark, location, "documents"), bpe.default_tokenizer(BYTE_TOKENIZER), bpe.default_tokenizer(PIECE_MODEL))
