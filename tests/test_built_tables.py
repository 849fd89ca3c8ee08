"""Named jobs over small tables built here, with expected rows written out by hand."""

from __future__ import annotations

# All citations, authors and files below are made up for the test.

import datetime
import gzip
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citemirror.plans import ingest_jobs, jobs, reports

AUTHORS = [{"LastName": "A", "AffiliationInfo": {"Affiliation": "U"}}, {"LastName": "B", "AffiliationInfo": [{"Affiliation": "U"}, {"Affiliation": "V"}]},
           {"LastName": "C"}, {"LastName": "D", "AffiliationInfo": None}, {"LastName": "E", "AffiliationInfo": []}]
HEADINGS = [{"DescriptorName": {"@UI": "D1", "#text": "Heart"}, "QualifierName": {"b": "2", "a": "1"}}, {"DescriptorName": "Lung"},
            {"DescriptorName": ["Two", "Names"]}, {"QualifierName": "alone"},
            {"QualifierName": {"a": "1", "b": "2"}, "DescriptorName": {"#text": "Heart", "@UI": "D1"}}]


def citation(pmid, year="2001", title="t", authors=None, headings=None, reverse=False):
    article = {"ArticleTitle": title, "Abstract": {"AbstractText": "text"}, "Language": ["eng"],
               "Journal": {"JournalIssue": {"PubDate": {"Year": year} if year else {"MedlineDate": "undated"}}}}
    if authors:
        article["AuthorList"] = {"Author": authors}
    body = {"PMID": [pmid], "Article": dict(reversed(article.items())) if reverse else article}
    if headings:
        body["MeshHeadingList"] = {"MeshHeading": headings}
    return json.dumps({"_record_type": "citation", "MedlineCitation": body})


def write(folder, table, rows, columns):
    pq.write_table(pa.table({c: [r[i] for r in rows] for i, c in enumerate(columns)}), folder / f"{table}.parquet")


BRONZE = ["file_name", "record_index", "ingestion_ts", "raw_data"]
UPDATES = [
    ("u0", 0, 0.5, citation("4")),  # loaded before the baseline was stored
    ("u3", 0, 20.0, json.dumps({"_record_type": "delete", "DeleteCitation": [{"PMID": ["2"]}]})),  # loaded after u5
    ("u4", 0, 2.0, citation("3", None)), ("u4", 0, 3.0, citation("3", None, reverse=True)),
    ("u4", 1, 2.0, citation("1")), ("u4", 1, 3.0, citation("1", title="other")),
    ("u4", 2, 2.0, citation("5")), ("u4", 2, 2.0, citation("5")),
    ("u5", 0, 10.0, citation("2", "1800")),
]


@pytest.fixture
def folder(tmp_path):
    write(tmp_path, "baseline_records", [("b1", 0, 1.0, citation("1", authors=AUTHORS, headings=HEADINGS)), ("b1", 1, 1.0, citation("2"))], BRONZE)
    write(tmp_path, "update_records", UPDATES, BRONZE)
    return tmp_path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeated_rows(spark, folder):
    assert rows(reports.bronze_repeated_rows(spark, str(folder))) == [
        ("updates", "u4", 0, 2, 2, True), ("updates", "u4", 1, 2, 2, False), ("updates", "u4", 2, 2, 1, True)]


def test_affiliations_as_lists(spark, folder):
    assert rows(jobs.normalize_json_list(spark, str(folder))) == [("b1", 0, 1.0, i, n) for i, n in enumerate([1, 2, 0, 1, 0], 1)]


def test_descriptors_without_lists_of_names(spark, folder):
    assert rows(jobs.mesh_descriptor(spark, str(folder))) == sorted(
        [("Heart", "D1", '{"a":"1","b":"2"}', 2), ("Lung", None, None, 1), (None, None, '"alone"', 1)], key=repr)


def test_refresh_against_rebuild_and_replay(spark, folder):
    assert rows(jobs.incremental_matches_full_rebuild(spark, str(folder))) == [("4", False, True, None, "u0")]
    assert rows(jobs.replay_is_noop(spark, str(folder))) == [("2", "u5", None)]


def test_a_year_without_citations_disappears(spark, folder):
    assert rows(jobs.year_partitioned_write(spark, str(folder))) == [(1800, 1), (2001, 3), (None, 1)]
    write(folder, "update_records", UPDATES[:-1], BRONZE)
    spark.catalog.refreshByPath(str(folder))
    assert rows(jobs.year_partitioned_write(spark, str(folder))) == [(2001, 3), (None, 1)]


def test_markup_positions(spark, tmp_path):
    xml = ("<PubmedArticleSet><MedlineCitation><PMID>1</PMID><Article><ArticleTitle> a <i>b</i>c </ArticleTitle><Abstract>"
           "<AbstractText Label='X'>one<sup>2</sup></AbstractText><AbstractText/><AbstractText><![CDATA[<b>]]></AbstractText></Abstract>"
           "</Article></MedlineCitation></PubmedArticleSet>")
    content = gzip.compress(xml.encode())
    write(tmp_path, "feed_files", [("baseline/f1.xml.gz", datetime.datetime(2027, 1, 1), len(content), content)],
          ["path", "modification_time", "length", "content"])
    assert rows(ingest_jobs.xml_flatten_markup(spark, str(tmp_path))) == sorted(
        [("f1.xml.gz", 0, "ArticleTitle", 0, "a bc"), ("f1.xml.gz", 0, "AbstractText", 0, "one2"), ("f1.xml.gz", 0, "AbstractText", 1, None),
         ("f1.xml.gz", 0, "AbstractText", 2, "<b>")], key=repr)
