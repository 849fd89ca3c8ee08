"""What changed from file to file: versions of citations, owners of DOIs, deleted citations and the net effect of a file.

File-name order is the feeds' logical time.  Changes are first reduced to the
last one per key and file, so the windows below hold at most one row per file
for a key, however often one file repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citemirror.functions import fields
from citemirror.functions.variant import json_text, with_document
from citemirror.operators.cdc import ORDER, latest_per_key


def citation_versions(changes: DataFrame) -> DataFrame:
    """Every version of each citation: source_id, version, valid_from, valid_to, title, raw_data.

    A version begins with the file that brought it and ends with the next file
    that brings another one or deletes the citation (``valid_to`` is NULL while
    it is open).  A citation sent again unchanged, whatever its key order and
    spacing, goes on in its version.  Changes without a PMID are left out.
    """
    last = (changes.where(F.col("pmid").isNotNull()).groupBy("pmid", "file_name")
            .agg(F.max(F.struct("ingestion_ts", "record_index", "operation", "raw_data")).alias("last"))
            .select("pmid", "file_name", "last.operation", "last.raw_data"))
    read = with_document(last).select("pmid", "file_name", "operation", "raw_data", fields.title(F.col("d")).alias("title"),
                                      F.md5(json_text(F.col("d"))).alias("digest"))
    in_order = Window.partitionBy("pmid").orderBy("file_name")
    begins = (F.col("operation") == "upsert") & ~F.col("digest").eqNullSafe(F.lag("digest").over(in_order))
    events = read.withColumn("begins", begins).where(F.col("begins") | (F.col("operation") == "delete"))
    return events.select(
        F.col("pmid").alias("source_id"), F.count_if("begins").over(in_order).alias("version"),
        F.col("file_name").alias("valid_from"), F.lead("file_name").over(in_order).alias("valid_to"),
        "title", "raw_data", "begins").where("begins").drop("begins")


def doi_owner_changes(changes: DataFrame) -> DataFrame:
    """DOIs that a file gives to another PMID than the file before it: doi, file_name, pmid, previous_file, previous_pmid.

    Within a file the last claim counts.  Deletes and revisions without the
    DOI don't end ownership.  DOIs and PMIDs are compared as exact text.
    """
    claims = changes.where((F.col("operation") == "upsert") & F.col("pmid").isNotNull() & F.col("doi").isNotNull())
    owners = (claims.groupBy("doi", "file_name").agg(F.max(F.struct("ingestion_ts", "record_index", "pmid")).alias("last"))
              .select("doi", "file_name", "last.pmid"))
    in_order = Window.partitionBy("doi").orderBy("file_name")
    return owners.select("doi", "file_name", "pmid", F.lag("file_name").over(in_order).alias("previous_file"),
                         F.lag("pmid").over(in_order).alias("previous_pmid")).where("pmid != previous_pmid")


def removed_citations(changes: DataFrame) -> DataFrame:
    """The PMIDs (``pmid``) whose latest change is a delete."""
    return latest_per_key(changes, carry=["operation"]).where(F.col("operation") == "delete").select("pmid")


def net_changes(changes: DataFrame, after: str) -> DataFrame:
    """What each file named after ``after`` did to the citations there were before it: source_id, action, file_name.

    ``action`` is 'insert', 'update' or 'delete'.  ``changes`` need the stored
    ``content_hash``, which tells a revision from a citation sent again
    unchanged; no document is read.  All earlier files count as one.
    """
    new = F.col("file_name") > after
    keyed = changes.where("pmid IS NOT NULL").select("pmid", *ORDER, "operation", "content_hash")
    touched = keyed.where(new).select("pmid").distinct()
    last = (keyed.join(touched, "pmid", "left_semi").groupBy("pmid", F.when(new, F.col("file_name")).alias("told_file"))
            .agg(F.max(F.struct(*ORDER, "operation", "content_hash")).alias("last")).select("pmid", "told_file", "last.*"))
    in_order = Window.partitionBy("pmid").orderBy("file_name")
    live = F.coalesce(F.lag("operation").over(in_order) == "upsert", F.lit(False))
    known = last.withColumns({"live": live, "known": F.lag("content_hash").over(in_order)})
    action = (F.when(F.col("operation") == "delete", F.when(F.col("live"), "delete"))
              .when(~F.col("live"), "insert").when(F.col("known") != F.col("content_hash"), "update"))
    return known.where(F.col("told_file").isNotNull() & action.isNotNull()).select(
        F.col("pmid").alias("source_id"), action.alias("action"), "file_name")
