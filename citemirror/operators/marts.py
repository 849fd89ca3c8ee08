"""Marts built from the current-state table.

* knowledge: citations with an abstract in the chosen language, with an
  integer publication year, stored one partition per year;
* authors: one row per author position of every current citation;
* mesh: one row per subject heading of every current citation.

All three are narrow transformations of the current state (no shuffle) except
the range repartition that lays the knowledge mart out by year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemirror.functions import entries
from citemirror.functions.dates import publication_year
from citemirror.functions.ids import author_id, mesh_id
from citemirror.functions.variant import as_array, doc, is_json_null, vget

KNOWLEDGE_COLUMNS = ["source_id", "record_id", "title", "doi", "abstract_text", "publication_year",
                     "publication_date", "authors", "mesh_terms", "languages", "file_name", "ingestion_ts"]
DEFAULT_LANGUAGE = "eng"


def abstract_filter(current: DataFrame) -> DataFrame:
    """Rows that have an abstract."""
    return current.where(F.col("abstract_text").isNotNull())


def language_filter(current: DataFrame, language: str | None = DEFAULT_LANGUAGE) -> DataFrame:
    """Rows whose language list holds ``language`` exactly; None or '' keeps every row.

    The match is exact (no trimming or case folding); NULL and empty lists fail.
    """
    if not language:
        return current
    return current.where(F.coalesce(F.array_contains(F.col("languages"), F.lit(language)), F.lit(False)))


def knowledge_mart(current: DataFrame, language: str | None = DEFAULT_LANGUAGE) -> DataFrame:
    """Citations with an abstract in ``language``, with an integer publication year."""
    rows = language_filter(abstract_filter(current), language)
    return rows.select(
        "source_id", "record_id", "title", "doi", "abstract_text",
        publication_year(F.col("pub_year")).alias("publication_year"),
        "publication_date", "authors", "mesh_terms", "languages", "file_name", "ingestion_ts",
    )


def explode_author_elements(current: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per element of each JSON author list: source_id, record_id, author_rank (from 1), a (variant)."""
    return current.select(
        "source_id", "record_id", *carry,
        F.posexplode(as_array(doc(F.col("authors")))).alias("pos", "a"),
    ).select("source_id", "record_id", *carry, (F.col("pos") + 1).cast("bigint").alias("author_rank"), "a")


def author_ids_of(elements: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Name-hash author id of each exploded author element, with the carried columns."""
    names = elements.select(*carry, *entries.author_name_parts(F.col("a")))
    return names.select(*carry, author_id(F.col("last_name"), F.col("fore_name"), F.col("initials")).alias("author_id"))


def explode_authors(current: DataFrame) -> DataFrame:
    """source_id, author_rank and is_null (the element is JSON null) per author position."""
    return explode_author_elements(current).select("source_id", "author_rank", is_json_null(F.col("a")).alias("is_null"))


def authors_mart(current: DataFrame) -> DataFrame:
    """One row per author position with name parts, name-hash author id and first affiliation."""
    e = explode_author_elements(current)
    named = e.select("record_id", "source_id", "author_rank", *entries.author_name_parts(F.col("a")),
                     entries.first_affiliation(F.col("a")).alias("affiliation"))
    return named.select(
        "record_id", "source_id", "author_rank",
        author_id(F.col("last_name"), F.col("fore_name"), F.col("initials")).alias("author_id"),
        "last_name", "fore_name", "initials", "affiliation",
    )


def explode_mesh_elements(current: DataFrame) -> DataFrame:
    """One row per element of each JSON heading list, repeats kept: source_id, record_id, h (variant)."""
    return current.select("source_id", "record_id", F.explode(as_array(doc(F.col("mesh_terms")))).alias("h"))


def explode_mesh(current: DataFrame) -> DataFrame:
    """source_id and has_descriptor (the element has a DescriptorName key) per heading."""
    return explode_mesh_elements(current).select(
        "source_id", vget(F.col("h"), "$.DescriptorName").isNotNull().alias("has_descriptor"))


def mesh_mart(current: DataFrame) -> DataFrame:
    """One row per heading with descriptor name, UI, qualifiers and a deterministic heading id."""
    e = explode_mesh_elements(current)
    named = e.select("record_id", "source_id",
                     entries.descriptor_name(F.col("h")).alias("descriptor_name"),
                     entries.descriptor_ui(F.col("h")).alias("descriptor_ui"),
                     entries.qualifier_json(F.col("h")).alias("qualifier_json"))
    return named.select("record_id", "source_id",
                        mesh_id(F.col("descriptor_ui"), F.col("descriptor_name")).alias("mesh_id"),
                        "descriptor_name", "descriptor_ui", "qualifier_json")


def year_layout(knowledge: DataFrame) -> DataFrame:
    """Lay rows out for a write partitioned by year.

    A range repartition on (year, source_id) splits even a year holding a
    large share of all rows across many tasks, and keeps each task's rows in
    few year folders, so no task writes a hot year alone.
    """
    return knowledge.repartitionByRange("publication_year", "source_id")

