"""The current-state (silver) table: one row per live PMID.

Built fully from the change log, or refreshed incrementally from the changes
loaded after the stored state's watermark.  Fields are read from the winning
change's document only, so superseded changes are never extracted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemirror.functions import fields
from citemirror.functions.dates import publication_date
from citemirror.functions.ids import uuid5
from citemirror.functions.variant import with_document
from citemirror.operators.cdc import ORDER, changes_since, high_watermark, latest_per_key, live_records, merge_winners

CURRENT_COLUMNS = ["source_id", "record_id", "title", "doi", "abstract_text", "pub_year", "publication_date",
                   "authors", "mesh_terms", "languages", "raw_data", "file_name", "ingestion_ts"]


def winners_of(changes: DataFrame) -> DataFrame:
    """The winning change per PMID, carrying operation and document."""
    return latest_per_key(changes, "pmid", carry=["operation", "raw_data"])


def citation_rows(upsert_winners: DataFrame, strict_dates: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Current-state rows from winning upserts: ids, extracted fields and the derived date.

    ``strict_dates`` makes an impossible publication date fail the job instead of giving NULL.
    ``carry`` names further columns to keep.  Winners without a document have no fields.
    """
    p = with_document(upsert_winners.select("pmid", "raw_data", "file_name", "ingestion_ts", *carry))
    d = F.col("d")
    x = p.select(
        F.col("pmid").alias("source_id"),
        fields.title(d).alias("title"), fields.doi(d).alias("doi"), fields.abstract_text(d).alias("abstract_text"),
        fields.pub_year(d).alias("pub_year"), fields.pub_month(d).alias("pub_month"),
        fields.pub_day(d).alias("pub_day"), fields.medline_date(d).alias("medline_date"),
        fields.authors_json(d).alias("authors"), fields.mesh_terms_json(d).alias("mesh_terms"),
        fields.languages(d).alias("languages"), "raw_data", "file_name", "ingestion_ts", *carry,
    )
    return x.select(
        "source_id", uuid5(F.col("source_id")).alias("record_id"), "title", "doi", "abstract_text", "pub_year",
        publication_date(F.col("pub_year"), F.col("pub_month"), F.col("pub_day"), F.col("medline_date"),
                         strict=strict_dates).alias("publication_date"),
        "authors", "mesh_terms", "languages", "raw_data", "file_name", "ingestion_ts", *carry,
    )


def build_current(changes: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Full rebuild: latest change per PMID, deletes removed, ids and date derived.

    ``changes`` is a (thin) change log with feed, file_name, record_index,
    ingestion_ts, pmid, operation and raw_data.
    """
    return citation_rows(live_records(winners_of(changes)), strict_dates)


def current_fields(changes: DataFrame, *columns: str | Column) -> DataFrame:
    """source_id, file_name, ingestion_ts and these columns of every current citation.

    ``columns`` are taken from the change log before changes are ranked, so the
    ranking shuffles only them and no documents.
    """
    slim = changes.select("pmid", "operation", *ORDER, *columns)
    named = slim.columns[2 + len(ORDER):]
    return live_records(latest_per_key(slim)).select(F.col("pmid").alias("source_id"), "file_name", "ingestion_ts", *named)


def watermark_of(state: DataFrame) -> float:
    """The stored state's watermark as a number (taken before merging)."""
    return float(high_watermark(state).first()["max_ts"])


def refresh(state: DataFrame, update_changes: DataFrame, watermark: float | None = None) -> DataFrame:
    """Incremental refresh: apply changes newer than the watermark to the stored state.

    Every PMID with a batch winner leaves the state; winners that are upserts
    come back built from that winner alone (replacing the stored row whatever
    its file name).  Delete winners for unknown PMIDs change nothing.
    """
    w = watermark_of(state) if watermark is None else watermark
    batch = changes_since(update_changes, w)
    winners = winners_of(batch)
    return merge_winners(state.select(*CURRENT_COLUMNS), winners, citation_rows(live_records(winners)))
