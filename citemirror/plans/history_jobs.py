"""Named jobs over the history of the feeds: versions, DOI owners, late files, daily changes, erasure and many runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemirror.operators import audit, history, staging
from citemirror.plans import pipeline
from citemirror.plans.ingest_jobs import loaded_mirror, new_mirror
from citemirror.plans.inputs import Mirror, read_table, table_path
from citemirror.session import materialize
from citemirror.sources import feeds
from citemirror.sources.bronze import BRONZE_COLUMNS, read_records
from citemirror.sources.ingest import xml_records


def citation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each citation with the files that began and ended it."""
    return history.citation_versions(Mirror.from_folder(spark, data_dir).thin_changes)


def doi_conflicts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """DOIs whose owning PMID changed from one file to a later one, corrections included."""
    m = Mirror.from_folder(spark, data_dir)
    corrections = read_records(spark, table_path(data_dir, "correction_records"))
    return history.doi_owner_changes(staging.change_log(m.baseline_bronze, m.updates_bronze.unionByName(corrections)))


def backfill_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """What update files that arrived after the name cursor had passed them change in the current state."""
    return pipeline.backfill_late(loaded_mirror(spark, data_dir), read_table(spark, data_dir, "feed_files"))


def publish_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The citations that each newly delivered update file added, changed or removed."""
    return pipeline.publish_daily_changes(loaded_mirror(spark, data_dir), read_table(spark, data_dir, "feed_files"))


def audit_new_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations by which the newly delivered baseline differs from the mirror; nothing is loaded."""
    delivered = feeds.feed_scan(read_table(spark, data_dir, "feed_files"), "", feeds.BASELINE).where("length > 0")
    records = xml_records(delivered.select("file_name", "content")).withColumn("ingestion_ts", F.lit(0.0))
    return audit.baseline_differences(staging.stage_upserts(records, staging.BASELINE_FEED), Mirror.from_folder(spark, data_dir).change_log)


def erase_removed_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both bronze tables after the records of deleted citations have been taken out."""
    store = loaded_mirror(spark, data_dir)
    pipeline.erase_removed(store)
    return store.baseline.read().unionByName(store.updates.read()).select("feed", *BRONZE_COLUMNS)


def operate_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, added and removed citations of the current state and the marts after each of many runs.

    The first run loads the first baseline file, the next ones the updates of
    one calendar quarter (UTC) each, and the last one the rest of the baseline.
    """
    store, m = new_mirror(spark), Mirror.from_folder(spark, data_dir)
    first = m.baseline_bronze.agg(F.min("file_name")).first()[0]
    day = F.date_from_unix_date(F.floor(F.col("ingestion_ts") / 86400).cast("int"))
    quarter = F.year(day) * 4 + F.quarter(day)
    quarters = sorted(r[0] for r in m.updates_bronze.select(quarter).distinct().collect())
    runs = [(store.baseline, m.baseline_bronze.where(F.col("file_name") == first)),
            *((store.updates, m.updates_bronze.where(quarter == q)) for q in quarters),
            (store.baseline, m.baseline_bronze.where(F.col("file_name") > first))]
    before, reports = materialize(pipeline.relation_ids(store), "relation_ids"), []
    for table, records in runs:
        if table.adopt(records) is None:
            continue
        pipeline.refresh_mirror(store, raise_on_failure=False, block_on_failure=False)
        after = materialize(pipeline.relation_ids(store), "relation_ids")
        reports.append(after.withColumnRenamed("rows", "now").join(before.withColumnRenamed("rows", "then"), ["relation", "source_id"], "full")
                       .groupBy("relation").agg(F.coalesce(F.sum("now"), F.lit(0)).alias("rows"), F.count_if(F.col("then").isNull()).alias("added"),
                                                F.count_if(F.col("now").isNull()).alias("removed"))
                       .select(F.lit(len(reports)).cast("long").alias("run"), "*"))
        before = after
    return reduce(DataFrame.unionByName, reports)
