"""From raw documents to training sequences, in stages that each write their result before the next one reads it.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last
return the columns of ``docs``.  ``folder`` holds the tables ``labels`` and
``benchmark`` that some stages need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemirror.llm import line_chunks, packing, simhash, site_quality, templates
from citemirror.session import materialize


def keep_acceptable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are toxic or of low quality by their own text and their site's record."""
    model = site_quality.fit_document_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = site_quality.score_documents(docs, model)
    return scored.where(F.col("p_acceptable") >= 0.5).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take multi-line passages found earlier in the corpus out of the texts."""
    return line_chunks.remove_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return templates.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_acceptable),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), "pipeline")
    return STAGES[-1][1](spark, docs, folder)
