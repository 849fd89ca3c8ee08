"""Citation field extraction from bronze documents.

Each function takes the parsed document (a variant holding
``{"MedlineCitation": {...}, "_record_type": ...}``) and returns one column.
A missing path always gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citemirror.functions.dates import first_four_digits
from citemirror.functions.variant import as_array, json_text, kind, plain_text, text_of, vget

CITATION = "$.MedlineCitation"
PUB_DATE = "$.MedlineCitation.Article.Journal.JournalIssue.PubDate"


def record_type(d: Column) -> Column:
    """The ``_record_type`` tag: 'citation' or 'delete'."""
    return vget(d, "$._record_type", "string")


def pmid(d: Column) -> Column:
    """First PMID as text: the string, or its ``#text`` (the version attribute is ignored)."""
    return text_of(vget(d, f"{CITATION}.PMID[0]"))


def deleted_pmids(d: Column) -> Column:
    """PMIDs listed in a delete record, in order; a JSON null element gives NULL."""
    lists = F.transform(as_array(vget(d, "$.DeleteCitation")), lambda block: as_array(vget(block, "$.PMID")))
    return F.transform(F.flatten(F.filter(lists, lambda x: x.isNotNull())), lambda p: text_of(p))


def title(d: Column) -> Column:
    """Article title text; a repeated title (an array) gives NULL."""
    return text_of(vget(d, f"{CITATION}.Article.ArticleTitle"))


def abstract_text(d: Column) -> Column:
    """One abstract text from a plain, labelled or multi-section abstract.

    Sections are joined with one space in document order; JSON null sections
    and sections holding only a label are skipped; no text at all gives NULL.
    """
    a = vget(d, f"{CITATION}.Article.Abstract.AbstractText")
    sections = F.array_join(F.transform(as_array(a), lambda s: text_of(s)), " ")
    return F.when(kind(a) == "ARRAY", F.nullif(sections, F.lit(""))).otherwise(text_of(a))


def pub_year(d: Column) -> Column:
    """Year text as stored, else the first four digits of the free-text date."""
    return F.coalesce(
        plain_text(vget(d, f"{PUB_DATE}.Year")),
        first_four_digits(plain_text(vget(d, f"{PUB_DATE}.MedlineDate"))),
    )


def pub_month(d: Column) -> Column:
    return plain_text(vget(d, f"{PUB_DATE}.Month"))


def pub_day(d: Column) -> Column:
    return plain_text(vget(d, f"{PUB_DATE}.Day"))


def medline_date(d: Column) -> Column:
    return plain_text(vget(d, f"{PUB_DATE}.MedlineDate"))


def authors_json(d: Column) -> Column:
    """The author list as JSON text, whole; NULL when absent."""
    return json_text(vget(d, f"{CITATION}.Article.AuthorList.Author"))


def mesh_terms_json(d: Column) -> Column:
    """The subject-heading list as JSON text, whole; NULL when absent."""
    return json_text(vget(d, f"{CITATION}.MeshHeadingList.MeshHeading"))


def languages(d: Column) -> Column:
    """Language codes as ``array<string>``, order kept, JSON nulls as NULL."""
    return vget(d, f"{CITATION}.Article.Language", "array<string>")


def doi(d: Column) -> Column:
    """``#text`` of the first electronic location id whose ``@EIdType`` is exactly 'doi'."""
    ids = as_array(vget(d, f"{CITATION}.Article.ELocationID"))
    first = F.get(F.filter(ids, lambda e: vget(e, '$["@EIdType"]', "string") == "doi"), 0)
    return vget(first, '$["#text"]', "string")


def citation_fields(d: Column) -> list[Column]:
    """All extracted change-log payload fields, aliased."""
    return [
        pmid(d).alias("pmid"),
        title(d).alias("title"),
        abstract_text(d).alias("abstract_text"),
        pub_year(d).alias("pub_year"),
        pub_month(d).alias("pub_month"),
        pub_day(d).alias("pub_day"),
        medline_date(d).alias("medline_date"),
        authors_json(d).alias("authors"),
        mesh_terms_json(d).alias("mesh_terms"),
        languages(d).alias("languages"),
        doi(d).alias("doi"),
    ]
