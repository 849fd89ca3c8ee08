"""The operators applied to whole tables of a data folder: functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemirror.llm import fertility, line_chunks, packing, pseudo_likelihood, simhash, site_quality, substring_dedup, templates, token_counts, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of up to 2048 words that mix sources and never hold two near duplicates."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    groups = (simhash.near_duplicate_groups(docs).where(F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("component_id").alias("component_id")))
    return packing.pack_documents(docs.join(groups, "doc_id", "left"), cluster="component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being acceptable, from its text and its site, and whether it is kept."""
    docs = _table(spark, folder, "documents")
    model = site_quality.fit_document_model(docs, _table(spark, folder, "labels"))
    scored = site_quality.score_documents(docs.select("doc_id", "text", "source", "lang"), model).drop("text")
    return scored.withColumn("kept", F.col("p_acceptable") >= 0.5)


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's words follow from their neighbours."""
    return pseudo_likelihood.score_fluency(_table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when word sequences found in earlier documents are removed."""
    return substring_dedup.digest_kept(substring_dedup.remove_repeated_passages(_table(spark, folder, "documents")))


def text_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, tokenizer figures and verdict of every document."""
    return fertility.judge_texts(_table(spark, folder, "documents"))


def documents_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages of two or more lines that occur earlier in the corpus."""
    return line_chunks.remove_repeated_chunks(_table(spark, folder, "documents"), removed="lines_removed")


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, with the question and how much of it."""
    return templates.find_benchmark_copies(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    return token_counts.count_tokens(_table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding.

    ``deviation`` is NULL where it doesn't fit a long; ``exact_deviation`` always holds it.
    """
    return whitening.whiten(_table(spark, folder, "embeddings")).select(
        "vec_id", "component", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened", "explained",
        "identity_error", F.col("deviation").alias("exact_deviation"))
