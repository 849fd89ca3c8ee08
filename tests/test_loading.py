"""How loads deal out files and hash documents. All records are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from citemirror.sources.ingest import xml_records

TITLE = "<s><MedlineCitation><PMID>%d</PMID><Article><ArticleTitle>\u00e9 \u03b2 \U0001f600 \"a\" \\ %d</ArticleTitle></Article></MedlineCitation></s>"


def delivered(spark, n: int):
    rows = [(f"f{i:03d}.xml.gz", bytearray((TITLE % (i, i)).encode())) for i in range(n)]
    return spark.createDataFrame(rows, "file_name string, content binary")


def test_files_of_one_partition_are_parsed_by_many_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    empty = delivered(spark, 1).where("file_name IS NULL").repartition(2 * cores)
    records = xml_records(delivered(spark, 64).coalesce(1).union(empty))
    per_task = [r["count"] for r in records.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 64 and max(per_task) <= 32
