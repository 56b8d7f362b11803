"""The corpus operators applied to the stored tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.llm import (
    bpe,
    byte_dedup,
    exact_dedup,
    language,
    packing,
    quality,
    sharding,
    simhash,
    source_divergence,
    substring_dedup,
    toxicity,
    vector_search,
)
from pricepulse.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _fold(folds: int) -> Column:
    """The part, of ``folds``, that a document belongs to by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes without the passages that earlier documents have."""
    return byte_dedup.removal_digests(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out from learning."""
    docs = _documents(spark, data_dir)
    found = language.identify(docs, language.fit(docs, _fold(4) != 2))
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is held out from learning."""
    docs, labels = _documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels"))
    scored = toxicity.score_documents(docs, toxicity.fit(docs, labels, _fold(5) != 0))
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded bytes."""
    return bpe.round_trip_digests(_documents(spark, data_dir), token_ranks(tokenizer_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its equal texts stays."""
    return exact_dedup.deduplicate(_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, and its shard once a ninth is appended."""
    return sharding.assign_shards(_documents(spark, data_dir), 8)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures and verdict, alone and by its source."""
    return quality.judge_documents(_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words without the passages that earlier documents have."""
    return substring_dedup.removal_digests(_documents(spark, data_dir))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that each one favours."""
    return source_divergence.source_divergence(_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    return packing.pack(_documents(spark, data_dir), token_ranks(tokenizer_dir))


def token_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of the byte-level tokenizer in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as ranks:
        return ranks.read()
