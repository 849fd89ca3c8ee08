"""XML record conversion: shapes, markup, namespaces and the input policy."""

from __future__ import annotations

# All records below are made up for the test; the damaged inputs (truncated gzip, unclosed tags,
# an entity bomb, random bytes) are deliberately corrupted for the test.

import gzip

import pytest

from citemirror.sources.xmldoc import XmlRejected, iter_records, verdict


def docs(xml: str, gz: bool = True):
    data = xml.encode("utf-8")
    return [r.document for r in iter_records(gzip.compress(data) if gz else data)]


def wrap(body: str) -> str:
    return f'<?xml version="1.0"?><PubmedArticleSet>{body}</PubmedArticleSet>'


def test_pmid_plain_and_versioned():
    d = docs(wrap("<MedlineCitation><PMID>101</PMID></MedlineCitation>"
                  '<MedlineCitation><PMID Version="2">101</PMID></MedlineCitation>'))
    assert d[0]["MedlineCitation"]["PMID"] == ["101"]
    assert d[1]["MedlineCitation"]["PMID"] == [{"@Version": "2", "#text": "101"}]
    assert all(x["_record_type"] == "citation" for x in d)


def test_records_in_document_order_with_types():
    recs = list(iter_records(gzip.compress(wrap(
        "<DeleteCitation><PMID>1</PMID></DeleteCitation>"
        "<PubmedArticle><MedlineCitation><PMID>2</PMID></MedlineCitation><PubmedData/></PubmedArticle>"
        "<DeleteCitation><PMID>3</PMID><PMID/></DeleteCitation>").encode())))
    assert [r.record_type for r in recs] == ["delete", "citation", "delete"]
    assert [r.index for r in recs] == [0, 1, 2]
    assert recs[2].document == {"DeleteCitation": [{"PMID": ["3", None]}], "_record_type": "delete"}
    assert recs[2].pmid_count == 2


def test_markup_flattened_in_free_text_fields():
    d = docs(wrap("<MedlineCitation><PMID>1</PMID><Article>"
                  "<ArticleTitle>Na<sup>+</sup> in <i>ice</i></ArticleTitle>"
                  '<Abstract><AbstractText Label="A">x <b>y</b><!-- c --> z</AbstractText></Abstract>'
                  "</Article></MedlineCitation>"))[0]["MedlineCitation"]["Article"]
    assert d["ArticleTitle"] == "Na+ in ice"
    assert d["Abstract"]["AbstractText"] == {"@Label": "A", "#text": "x y z"}


def test_cdata_entities_and_unicode_kept():
    d = docs(wrap("<MedlineCitation><PMID>1</PMID><Article>"
                  "<ArticleTitle><![CDATA[a <b> & c]]></ArticleTitle>"
                  "<VernacularTitle>N&#233;v&#233; \U0001F600 ; DROP TABLE x;</VernacularTitle>"
                  "</Article></MedlineCitation>"))[0]["MedlineCitation"]["Article"]
    assert d["ArticleTitle"] == "a <b> & c"
    assert d["VernacularTitle"] == "Névé \U0001F600 ; DROP TABLE x;"


def test_namespaces_reduce_to_local_names():
    plain = wrap("<MedlineCitation><PMID>7</PMID><Article><Language>eng</Language></Article></MedlineCitation>")
    spaced = ('<?xml version="1.0"?><x:PubmedArticleSet xmlns:x="urn:a" xmlns="urn:b">'
              '<x:MedlineCitation><PMID>7</PMID><y:Article xmlns:y="urn:c"><Language>eng</Language></y:Article>'
              "</x:MedlineCitation></x:PubmedArticleSet>")
    a, b = list(iter_records(gzip.compress(plain.encode()))), list(iter_records(gzip.compress(spaced.encode())))
    assert a[0].document == b[0].document
    assert a[0].element_names == b[0].element_names


def test_repeats_force_lists_and_attribute_child_clash():
    d = docs(wrap('<MedlineCitation Name="attr"><PMID>1</PMID><Name>child</Name>'
                  "<Odd>once</Odd><Twice>a</Twice><Twice>b</Twice><Empty/>"
                  "<Article><Language>eng</Language></Article></MedlineCitation>"))[0]["MedlineCitation"]
    assert d["@Name"] == "attr" and d["Name"] == "child"
    assert d["Odd"] == "once" and d["Twice"] == ["a", "b"]
    assert d["Empty"] is None
    assert d["Article"]["Language"] == ["eng"]


@pytest.mark.parametrize("content", [b"", gzip.compress(b""), gzip.compress(wrap("").encode()),
                                     gzip.compress(b"<?xml version='1.0'?><PubmedArticleSet><!-- none -->"
                                                   b"</PubmedArticleSet>")])
def test_empty_inputs_give_no_rows(content):
    assert list(iter_records(content)) == []
    assert verdict(content)[0] == "empty"


def test_uncompressed_file_read_as_xml():
    assert docs(wrap("<MedlineCitation><PMID>5</PMID></MedlineCitation>"), gz=False)[0]["MedlineCitation"]["PMID"] \
        == ["5"]


@pytest.mark.parametrize("content", [
    gzip.compress(wrap("<MedlineCitation><PMID>1</PMID>").encode()),
    gzip.compress(wrap("<MedlineCitation><PMID>1</PMID></MedlineCitation>").encode())[:-12],
    gzip.compress(b'<?xml version="1.0"?><!DOCTYPE r [<!ENTITY a "aaaaaaaaaa"><!ENTITY b "&a;&a;&a;">]><r>&b;</r>'),
    gzip.compress(wrap("<MedlineCitation><PMID>1</PMID><Article><ArticleTitle>" + "x" * (11 << 20)
                       + "</ArticleTitle></Article></MedlineCitation>").encode()),
    bytes(range(256)) * 4,
])
def test_bad_inputs_rejected(content):
    with pytest.raises(XmlRejected):
        list(iter_records(content))
    assert verdict(content)[0] == "rejected"


def test_large_text_and_deep_nesting_accepted():
    big = "y" * (2 << 20)
    deep = "<a>" * 100 + "t" + "</a>" * 100
    d = docs(wrap(f"<MedlineCitation><PMID>1</PMID><Article><ArticleTitle>{big}</ArticleTitle></Article>"
                  f"<Deep>{deep}</Deep></MedlineCitation>"))
    assert len(d[0]["MedlineCitation"]["Article"]["ArticleTitle"]) == len(big)


def test_xml_records_job_in_spark(spark):
    from citemirror.sources.ingest import xml_records

    files = spark.createDataFrame([
        ("baseline/a.xml.gz", gzip.compress(wrap("<MedlineCitation><PMID>1</PMID></MedlineCitation>"
                                                 "<DeleteCitation><PMID>2</PMID></DeleteCitation>").encode())),
        ("baseline/b.xml.gz", b""),
    ], "path string, content binary")
    rows = sorted(xml_records(files).select("file_name", "record_index", "record_type").collect())
    assert [tuple(r) for r in rows] == [("a.xml.gz", 0, "citation"), ("a.xml.gz", 1, "delete")]


def test_record_tags_are_parameters(spark):
    from citemirror.sources.ingest import xml_records

    body = wrap("<PubmedBookArticle><BookDocument><PMID>8</PMID></BookDocument></PubmedBookArticle>"
                "<MedlineCitation><PMID>9</PMID></MedlineCitation>")
    files = spark.createDataFrame([("baseline/a.xml.gz", gzip.compress(body.encode()))], "path string, content binary")
    rows = xml_records(files, record_tags={"MedlineCitation": "citation", "BookDocument": "book"}).collect()
    assert sorted(r["record_type"] for r in rows) == ["book", "citation"]
