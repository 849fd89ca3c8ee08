"""End to end: XML files through bronze, the current state and the marts."""

from __future__ import annotations

# All citations, author names, PMIDs and DOIs below are made up for the test.

import datetime
import gzip

import pytest
from pyspark.sql import functions as F
from citemirror.operators import marts
from citemirror.plans.pipeline import MirrorStore, refresh_mirror

FILES = "path string, modification_time timestamp, length long, content binary"
T0 = datetime.datetime(2025, 1, 6)


def xml(body: str) -> bytes:
    return gzip.compress(f'<?xml version="1.0"?><PubmedArticleSet>{body}</PubmedArticleSet>'.encode())


def citation(pmid, lang, year=None, abstract=None, extra="", month=None, day=None):
    date = "".join(f"<{t}>{v}</{t}>" for t, v in (("Year", year), ("Month", month), ("Day", day)) if v)
    ab = f"<Abstract>{abstract}</Abstract>" if abstract else ""
    return (f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID><Article><Journal><JournalIssue><PubDate>{date}"
            f"</PubDate></JournalIssue></Journal><ArticleTitle>T{pmid}</ArticleTitle>{ab}{extra}"
            f"<Language>{lang}</Language></Article></MedlineCitation></PubmedArticle>")


BASELINE_FILE = xml(
    citation(101, "eng", "2010", "<AbstractText>Old.</AbstractText>")
    + citation(102, "ger", "2009", "<AbstractText>Alt.</AbstractText>",
               "<AuthorList><Author><LastName>Okafor</LastName><ForeName>Ada</ForeName><Initials>A</Initials>"
               "</Author></AuthorList>")
    + citation(103, "eng", "2008", "<AbstractText>Three.</AbstractText>")
    + "<DeleteCitation><PMID>102</PMID></DeleteCitation>")

UPDATE_FILE = xml(
    "<PubmedArticle><MedlineCitation><PMID>101</PMID><Article><Journal><JournalIssue><PubDate><Year>2011</Year>"
    "<Month>Mar</Month><Day>9</Day></PubDate></JournalIssue></Journal><ArticleTitle>New</ArticleTitle>"
    '<ELocationID EIdType="pii">S1</ELocationID><ELocationID EIdType="doi">10.0/x</ELocationID>'
    '<Abstract><AbstractText Label="A">First.</AbstractText><AbstractText Label="B">Second.</AbstractText>'
    "</Abstract><AuthorList><Author><LastName>Okafor</LastName><ForeName>Ada</ForeName><Initials>A</Initials>"
    "</Author><Author><CollectiveName>Group</CollectiveName></Author></AuthorList><Language>eng</Language>"
    '</Article><MeshHeadingList><MeshHeading><DescriptorName UI="D900001">Ice</DescriptorName></MeshHeading>'
    "<MeshHeading><DescriptorName>Sediment</DescriptorName></MeshHeading></MeshHeadingList></MedlineCitation>"
    "</PubmedArticle><DeleteCitation><PMID>103</PMID><PMID>999</PMID></DeleteCitation>")


def files_df(spark, items):
    return spark.createDataFrame([(p, T0 + datetime.timedelta(minutes=i), len(c), c) for i, (p, c) in
                                  enumerate(items)], FILES)


@pytest.fixture()
def store(spark, tmp_path):
    return MirrorStore(spark, str(tmp_path / "mirror"))


def test_refresh_mirror_publishes_marts_and_dry_run_writes_nothing(spark, store):
    files = files_df(spark, [("baseline/c0001.xml.gz", BASELINE_FILE), ("updatefiles/c0002.xml.gz", UPDATE_FILE)])
    dry = refresh_mirror(store, files, target="all", dry_run=True).collect()
    assert dry[0]["status"] == "dry_run" and store.state.read().count() == 0
    assert refresh_mirror(store, files, target="nothing").collect()[0]["status"] == "unknown_target"
    report = {(r["step"], r["target"]): r for r in refresh_mirror(store, files, target="all").collect()}
    assert report[("publish", "current_citations")]["rows"] == 2
    assert report[("publish", "knowledge")]["rows"] == 1
    assert store.mart("authors").count() == 3
    year_2011 = store.mart("knowledge").where(F.col("publication_year") == 2011)
    assert "PartitionFilters: [isnotnull(publication_year" in year_2011._jdf.queryExecution().executedPlan().toString()
