"""Staging: bronze records to a change log keyed by PMID.

Citation records of either feed become ``upsert`` changes with extracted
fields; delete records of the update feed become one ``delete`` change per
listed PMID.  Delete records in the baseline feed are ignored.  Nothing is
deduplicated here: repeated bronze rows stay repeated and NULL keys stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemirror.functions import fields
from citemirror.functions.variant import as_array, text_of, vget, with_document

BASELINE_FEED = "baseline"
UPDATES_FEED = "updates"

PAYLOAD = ["title", "abstract_text", "pub_year", "pub_month", "pub_day", "medline_date",
           "authors", "mesh_terms", "languages", "doi"]
CHANGE_LOG_COLUMNS = ["feed", "file_name", "record_index", "ingestion_ts", "pmid", *PAYLOAD, "operation", "raw_data"]
THIN_COLUMNS = ["feed", "file_name", "record_index", "ingestion_ts", "pmid", "operation", "raw_data"]

_PAYLOAD_TYPES = {"languages": "array<string>"}


def _parsed(bronze: DataFrame) -> DataFrame:
    return with_document(bronze.select("file_name", "record_index", "ingestion_ts", "raw_data"))


def record_types(bronze: DataFrame) -> DataFrame:
    """Each bronze row with its ``_record_type`` (NULL when missing)."""
    return _parsed(bronze).select("*", fields.record_type(F.col("d")).alias("record_type")).drop("d")


def stage_upserts(bronze: DataFrame, feed: str) -> DataFrame:
    """One ``upsert`` change per citation record, with the extracted fields."""
    p = _parsed(bronze).where(fields.record_type(F.col("d")) == "citation")
    return p.select(
        F.lit(feed).alias("feed"), "file_name", "record_index", "ingestion_ts",
        *fields.citation_fields(F.col("d")),
        F.lit("upsert").alias("operation"), "raw_data",
    ).select(*CHANGE_LOG_COLUMNS)


def stage_upserts_thin(bronze: DataFrame, feed: str) -> DataFrame:
    """Upserts with only the key, ordering columns and the document (fields are read later)."""
    p = _parsed(bronze).where(fields.record_type(F.col("d")) == "citation")
    return p.select(
        F.lit(feed).alias("feed"), "file_name", "record_index", "ingestion_ts",
        fields.pmid(F.col("d")).alias("pmid"), F.lit("upsert").alias("operation"), "raw_data",
    )


def explode_deletes(updates_bronze: DataFrame) -> DataFrame:
    """One ``delete`` change per PMID listed in each delete record of the update feed.

    Columns: file_name, record_index, ingestion_ts, pmid (NULL for a JSON
    null element), operation.
    """
    p = _parsed(updates_bronze).where(fields.record_type(F.col("d")) == "delete")
    per_block = p.select("file_name", "record_index", "ingestion_ts",
                         F.explode(as_array(vget(F.col("d"), "$.DeleteCitation"))).alias("block"))
    per_pmid = per_block.select("file_name", "record_index", "ingestion_ts",
                                F.explode(as_array(vget(F.col("block"), "$.PMID"))).alias("p"))
    return per_pmid.select("file_name", "record_index", "ingestion_ts", text_of(F.col("p")).alias("pmid"),
                           F.lit("delete").alias("operation"))


def _delete_changes(updates_bronze: DataFrame, columns: list[str]) -> DataFrame:
    d = explode_deletes(updates_bronze)
    cols = []
    for c in columns:
        if c == "feed":
            cols.append(F.lit(UPDATES_FEED).alias("feed"))
        elif c in d.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(_PAYLOAD_TYPES.get(c, "string")).alias(c))
    return d.select(*cols)


def stage_updates(updates_bronze: DataFrame) -> DataFrame:
    """All changes of the update feed: its upserts and its per-PMID deletes."""
    return stage_upserts(updates_bronze, UPDATES_FEED).unionByName(
        _delete_changes(updates_bronze, CHANGE_LOG_COLUMNS))


def change_log(baseline_bronze: DataFrame, updates_bronze: DataFrame) -> DataFrame:
    """Every upsert of both feeds and every update-feed delete, nothing merged or dropped."""
    return stage_upserts(baseline_bronze, BASELINE_FEED).unionByName(stage_updates(updates_bronze))


def thin_change_log(baseline_bronze: DataFrame | None, updates_bronze: DataFrame | None) -> DataFrame:
    """The change log without extracted payload fields (feed, order columns, pmid, operation, raw_data).

    Ranking needs only these; fields are then read from the winners' documents.
    """
    parts = []
    if baseline_bronze is not None:
        parts.append(stage_upserts_thin(baseline_bronze, BASELINE_FEED))
    if updates_bronze is not None:
        parts.append(stage_upserts_thin(updates_bronze, UPDATES_FEED))
        parts.append(_delete_changes(updates_bronze, THIN_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keyed_changes(bronze: DataFrame) -> DataFrame:
    """The change log of stored bronze records, read from the keys kept beside each document.

    Columns of ``thin_change_log`` with content_hash and load.  Only readers of
    ``raw_data`` touch the documents.
    """
    order = ["feed", "file_name", "record_index", "ingestion_ts"]
    cited = bronze.where("record_type = 'citation'").select(
        *order, "pmid", F.lit("upsert").alias("operation"), "raw_data", "content_hash", "load")
    listed = bronze.where((F.col("record_type") == "delete") & (F.col("feed") == UPDATES_FEED))
    return cited.unionByName(listed.select(
        *order, F.explode("deleted_pmids").alias("pmid"), F.lit("delete").alias("operation"), F.lit(None).cast("string").alias("raw_data"),
        F.lit(None).cast("string").alias("content_hash"), "load"))


def null_key_summary(changes: DataFrame) -> DataFrame:
    """Per (feed, operation): changes kept (non-NULL pmid) and dropped (NULL pmid)."""
    return changes.groupBy("feed", "operation").agg(
        F.count_if(F.col("pmid").isNotNull()).alias("kept"),
        F.count_if(F.col("pmid").isNull()).alias("dropped"),
    )


def drop_null_keys(changes: DataFrame, key: str = "pmid") -> DataFrame:
    """Changes that carry a key; keyless changes cannot be ranked."""
    return changes.where(F.col(key).isNotNull())
