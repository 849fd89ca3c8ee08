"""Column functions: ids, dates, field extraction and the content hash."""

from __future__ import annotations

# The citation fields and names below are made up for the test.

import datetime
import json
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citemirror.functions import fields
from citemirror.functions.dates import publication_date, publication_year
from citemirror.functions.ids import author_id, mesh_id, uuid5
from citemirror.functions.variant import doc

UUID_VECTORS = {
    "101": "df2ad546-a4f0-51ac-b38c-88216742e553",
    "102": "73abe0ce-d97c-5d7c-bee5-b8e6e6fe6a17",
    "Okafor|Ada|A": "9482d4f4-ef0e-553d-b292-c9d8d3c35236",
    "||": "d685e9f3-0dd2-547a-a43d-ae749d8e2ab2",
    "D900001": "52be7c2b-edca-50ab-86bf-79443501b0ef",
    "Sediment": "c08c0033-7643-5295-bc33-860d324e6f5b",
}


def test_uuid5_vectors(spark):
    df = spark.createDataFrame([(k,) for k in UUID_VECTORS] + [(None,)], "name string")
    got = {r["name"]: r["id"] for r in df.select("name", uuid5(F.col("name")).alias("id")).collect()}
    assert got.pop(None) is None
    assert got == UUID_VECTORS


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=20))
def test_uuid5_matches_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for r in df.select("name", uuid5(F.col("name")).alias("id")).collect():
        assert r["id"] == str(uuid.uuid5(uuid.NAMESPACE_DNS, r["name"]))


def test_author_and_mesh_ids(spark):
    df = spark.createDataFrame([("Okafor", "Ada", "A", "D900001", "x"), (None, None, None, None, "Sediment"),
                                (None, None, None, None, None)],
                               "l string, f string, i string, ui string, name string")
    rows = df.select(author_id(F.col("l"), F.col("f"), F.col("i")).alias("a"),
                     mesh_id(F.col("ui"), F.col("name")).alias("m")).collect()
    assert rows[0]["a"] == UUID_VECTORS["Okafor|Ada|A"] and rows[0]["m"] == UUID_VECTORS["D900001"]
    assert rows[1]["a"] == UUID_VECTORS["||"] and rows[1]["m"] == UUID_VECTORS["Sediment"]
    assert rows[2]["m"] is None


DATE_CASES = [
    ("2011", "Mar", "9", None, datetime.date(2011, 3, 9), 2011),
    ("2011", "OCTOBER", None, None, datetime.date(2011, 10, 1), 2011),
    ("2011", "07", "x", None, datetime.date(2011, 7, 1), 2011),
    ("2011", "Sept", None, "1987 Fall", datetime.date(2011, 1, 1), 2011),
    ("1987", None, None, "1987 Nov-1988 Feb", datetime.date(1987, 1, 1), 1987),
    (None, None, None, "undated", datetime.date(1900, 1, 1), None),
    (None, "Jun", "4", None, datetime.date(1900, 6, 4), None),
    ("2011", "Feb", "30", None, None, 2011),
    ("19x7", None, None, None, None, None),
    (" 2003", None, None, None, datetime.date(2003, 1, 1), None),
    ("0000", None, None, None, None, 0),
    ("2011", "13", None, None, None, 2011),
    ("2011", "Mar", "0", None, None, 2011),
    ("", None, None, "1998 Nov-Dec", datetime.date(1998, 1, 1), None),
]


def test_publication_date_and_year(spark):
    df = spark.createDataFrame([c[:4] for c in DATE_CASES], "y string, m string, d string, md string")
    rows = df.select(
        publication_date(F.col("y"), F.col("m"), F.col("d"), F.col("md")).alias("date"),
        publication_year(F.col("y")).alias("year")).collect()
    assert [(r["date"], r["year"]) for r in rows] == [(c[4], c[5]) for c in DATE_CASES]


def _fields(spark, citation: dict):
    raw = json.dumps({"MedlineCitation": citation, "_record_type": "citation"})
    d = spark.createDataFrame([(raw,)], "raw string").select(doc(F.col("raw")).alias("d"))
    return d.select(*fields.citation_fields(F.col("d"))).first()


def art(a) -> dict:
    return {"PMID": ["1"], "Article": {"Abstract": {"AbstractText": a}}}


def test_abstract_shapes(spark):
    assert _fields(spark, art("Plain."))["abstract_text"] == "Plain."
    assert _fields(spark, art({"@Label": "A", "#text": "Lab."}))["abstract_text"] == "Lab."
    assert _fields(spark, art({"@Label": "A"}))["abstract_text"] is None
    sections = ["First.", None, {"@Label": "B"}, {"@Label": "C", "#text": "Second."}]
    assert _fields(spark, art(sections))["abstract_text"] == "First. Second."
    assert _fields(spark, art([None, {"@Label": "B"}]))["abstract_text"] is None
    assert _fields(spark, {"PMID": ["1"]})["abstract_text"] is None


def test_title_pmid_doi_and_lists(spark):
    c = {"PMID": [{"@Version": "1", "#text": "00101"}],
         "Article": {"ArticleTitle": ["a", "b"],
                     "ELocationID": [{"@EIdType": "pii", "#text": "S1"}, {"@EIdType": "DOI", "#text": "10.0/up"},
                                     {"@EIdType": "doi", "#text": "10.0/x"}, {"@EIdType": "doi", "#text": "10.0/y"}],
                     "Language": ["eng", None, "ENG"],
                     "AuthorList": {"Author": [None, {"LastName": "Okafor"}]},
                     "Journal": {"JournalIssue": {"PubDate": {"MedlineDate": "1998 Nov-Dec"}}}}}
    r = _fields(spark, c)
    assert r["pmid"] == "00101" and r["title"] is None and r["doi"] == "10.0/x"
    assert r["languages"] == ["eng", None, "ENG"]
    assert json.loads(r["authors"]) == [None, {"LastName": "Okafor"}]
    assert r["mesh_terms"] is None and r["pub_year"] == "1998" and r["medline_date"] == "1998 Nov-Dec"
    r2 = _fields(spark, {"PMID": [None], "Article": {"ArticleTitle": {"@lang": "x", "#text": "T"}}})
    assert r2["pmid"] is None and r2["title"] == "T" and r2["doi"] is None


def test_strict_publication_date_raises(spark):
    import pytest

    df = spark.createDataFrame([("2011", "Feb", "30", None)], "y string, m string, d string, md string")
    with pytest.raises(Exception, match="impossible publication date"):
        df.select(publication_date(F.col("y"), F.col("m"), F.col("d"), F.col("md"), strict=True)).collect()
    ok = spark.createDataFrame([("2011", "Mar", "9", None)], "y string, m string, d string, md string")
    assert ok.select(publication_date(F.col("y"), F.col("m"), F.col("d"), F.col("md"), strict=True)).first()[0] \
        == datetime.date(2011, 3, 9)
