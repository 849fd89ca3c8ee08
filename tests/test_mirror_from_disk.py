"""A mirror fed from files on disk, and inputs that must not be lost in silence. All records are made up for the tests."""

from __future__ import annotations

import gzip
import os
import shutil

import pytest

from citemirror.functions.variant import with_document
from citemirror.operators import graph
from citemirror.plans import jobs, streaming_jobs
from citemirror.plans.pipeline import refresh_mirror
from citemirror.sources.xmldoc import MAX_TEXT_BYTES, XmlRejected, iter_records


def citation(pmid: int, title: str) -> str:
    return (f"<MedlineCitation><PMID>{pmid}</PMID><Article><Language>eng</Language><ArticleTitle>{title}</ArticleTitle><Abstract>"
            "<AbstractText>Text.</AbstractText></Abstract></Article></MedlineCitation>")


def deliver(folder, feed: str, name: str, *records: str) -> None:
    os.makedirs(f"{folder}/{feed}", exist_ok=True)
    with gzip.open(f"{folder}/{feed}/{name}.xml.gz", "wt", encoding="utf-8") as f:
        f.write(f"<PubmedArticleSet>{''.join(records)}</PubmedArticleSet>")


def test_stream_reads_a_table_of_part_files(spark, tiny_dir, tmp_path):
    for name in ("baseline_records", "update_records"):
        shutil.copy(f"{tiny_dir}/{name}.parquet", tmp_path)
    spark.read.parquet(f"{tiny_dir}/feed_files.parquet").repartition(3).write.parquet(f"{tmp_path}/feed_files.parquet")
    rows = lambda folder: sorted(map(tuple, streaming_jobs.streaming_change_counts(spark, str(folder)).collect()))
    assert rows(tmp_path) == rows(tiny_dir) != []


def test_mart_of_an_unused_language_is_empty(spark, tiny_dir):
    assert jobs.knowledge_mart(spark, tiny_dir, language="xxx").collect() == []


def test_unreadable_document_names_its_file(spark):
    df = spark.createDataFrame([("good", "{}"), ("bad.xml.gz", "{")], "file_name string, raw_data string")
    with pytest.raises(Exception, match="came from file bad.xml.gz"):
        with_document(df).selectExpr("variant_get(d, '$.a', 'string')").collect()


def test_text_that_would_be_lost_or_is_too_long_is_rejected():
    with pytest.raises(XmlRejected, match="eacute"):
        list(iter_records(b'<!DOCTYPE s SYSTEM "s.dtd"><s><MedlineCitation><PMID>1</PMID><T>N&eacute;v</T></MedlineCitation></s>'))
    wide = "é" * (MAX_TEXT_BYTES // 2 + 10)
    with pytest.raises(XmlRejected, match="bytes"):
        list(iter_records(f"<s><MedlineCitation><T>{wide}</T></MedlineCitation></s>".encode()))


@pytest.mark.parametrize("solve_edges", [500_000, 50])
def test_components_of_a_chain_and_a_hub(spark, solve_edges):
    edges = [(i, i + 1) for i in range(600)] + [(5000, i) for i in range(4000, 4400)] + [(9, None), (7000, 7000)]
    labels = graph.component_labels(spark.createDataFrame(edges, "src long, dst long"), solve_edges)
    expected = {i: 0 for i in range(601)} | {i: 4000 for i in (*range(4000, 4400), 5000)}
    assert {r.id: r.component for r in labels.collect()} == expected
