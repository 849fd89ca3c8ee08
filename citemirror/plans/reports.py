"""Reports over the mirror: counts by year and language, headings, authors and load health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citemirror.functions.dates import publication_year
from citemirror.operators import marts, namesakes, reporting
from citemirror.plans.inputs import Mirror


def _has_abstract() -> Column:
    return F.col("abstract_text").isNotNull().alias("has_abstract")


def citations_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live English citations with an abstract per publication year (NULL year is a group)."""
    current = Mirror.from_folder(spark, data_dir).fields(_has_abstract(), "languages", publication_year(F.col("pub_year")).alias("publication_year"))
    return marts.language_filter(current.where("has_abstract")).groupBy("publication_year").agg(F.count(F.lit(1)).alias("citations"))


def citations_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current citations, and those with abstracts, per language code as stored."""
    return reporting.per_language(Mirror.from_folder(spark, data_dir).fields(_has_abstract(), "languages"))


def abstract_length_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstract length statistics (code points and words) per publication year of the knowledge mart."""
    return reporting.abstract_lengths_by_year(Mirror.from_folder(spark, data_dir).knowledge())


def top_mesh_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 headings on the most current citations, ranked."""
    return reporting.top_headings(Mirror.from_folder(spark, data_dir).mesh, 100)


def mesh_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading pairs sharing at least five current citations."""
    m = Mirror.from_folder(spark, data_dir)
    return reporting.heading_pairs(m.current, min_shared=5)


def author_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations, positions and first-author citations per name-hash author id."""
    return reporting.author_counts(Mirror.from_folder(spark, data_dir).authors)


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of author ids sharing at least two current citations."""
    return reporting.coauthor_pairs(Mirror.from_folder(spark, data_dir).current, min_shared=2)


def pmid_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per PMID: upserts, deletes, files, first and last file, and whether it is live."""
    return reporting.revision_history(Mirror.from_folder(spark, data_dir).thin_changes)


def deleted_pmids(spark: SparkSession, data_dir: str) -> DataFrame:
    """PMIDs once carried as citations whose latest change is a delete."""
    return reporting.deleted_keys(Mirror.from_folder(spark, data_dir).thin_changes)


def orphan_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes of PMIDs that no citation record ever carried."""
    return reporting.orphan_deletes(Mirror.from_folder(spark, data_dir).thin_changes)


def shared_doi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """DOIs held by two or more current citations."""
    return reporting.shared_values(Mirror.from_folder(spark, data_dir).current, "doi", "source_id",
                                   count_as="citations", list_as="source_ids")


def file_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file: upserts, deletes, keyless changes, distinct PMIDs and load times."""
    return reporting.file_summary(Mirror.from_folder(spark, data_dir).thin_changes)


def bronze_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze records stored more than once, with copies, loads and whether the documents agree."""
    m = Mirror.from_folder(spark, data_dir)
    return reporting.repeated_rows(m.baseline_bronze, "baseline").unionByName(
        reporting.repeated_rows(m.updates_bronze, "updates"))


def out_of_order_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update files first loaded after a file with a greater name."""
    return reporting.out_of_order_files(Mirror.from_folder(spark, data_dir).updates_bronze)


def author_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author id and first affiliation: current citations and first and last numeric publication year."""
    return reporting.author_affiliations(Mirror.from_folder(spark, data_dir).current)


def split_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author mention of the current citations with the person it belongs to."""
    return namesakes.split_namesakes(Mirror.from_folder(spark, data_dir).authors)
