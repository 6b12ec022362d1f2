"""From raw documents to packed training sequences, in four stages.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns documents; the last returns packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.llm import bpe, languages, ngram_join, packing, quality
from acctscope.llm.queries import WORD_TOKENIZER
from acctscope.operators.common import materialize

LEAST_LANGUAGE_SCORE = 0.3


def _new_names(docs: DataFrame, *names: str) -> list[str]:
    """Names like these that no column of the documents has, whatever its case."""
    taken = {column.lower() for column in docs.columns}
    mark = "_"
    while any(mark + name in taken for name in names):
        mark += "_"
    return [mark + name for name in names]


def good_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good(docs)


def known_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents in no known language: without letters, or with a score near a guess.

    The network learns from the labelled documents of the stage's own input. If
    those name no language, only documents without letters are dropped.
    """
    network = languages.train_languages(docs)
    lang, score = _new_names(docs, "lang", "score")
    named = languages.predict_languages(docs, network, pred=lang, score=score)
    # only a text without letters scores 0
    kept = F.col(score) > 0
    if set(network.languages) != {languages.UNKNOWN}:
        kept = (F.col(lang) != languages.UNKNOWN) & (F.col(score) >= LEAST_LANGUAGE_SCORE)
    return named.where(kept).drop(lang, score)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    That is the one with the smallest ``doc_id``. Rows are told apart by a key of
    their own, as several may have one ``doc_id``.
    """
    (row,) = _new_names(docs, "row")
    # written once, since a second read may number the rows otherwise
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = ngram_join.ngram_groups(rows, words=5, percent=80, key=row).join(rows.select(row, "doc_id"), row)
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", row)).alias("first")).select(f"first.{row}")
    return rows.join(first, row, "left_semi").drop(row)


def packed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, bpe.default_tokenizer(WORD_TOKENIZER), end_id=0, length=2048)


STAGES = [
    ("quality_rules", good_quality),
    ("language_id", known_language),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, location))
    return docs
