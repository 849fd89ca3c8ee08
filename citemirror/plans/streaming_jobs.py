"""Named streaming jobs over a data folder's delivered files.

The delivered-files table is read as a file stream and processed with
``trigger(availableNow=True)``: everything present is handled in resumable
micro-batches, then the stream stops.  Bronze, the current state and the stream's
checkpoint lie in a new mirror under the session's work folder; the stream goes
on after the last file of the folder's bronze tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemirror.operators import current as cur
from citemirror.operators import staging
from citemirror.plans.inputs import Mirror, table_path
from citemirror.plans.pipeline import MirrorStore
from citemirror.session import materialize, new_run_folder
from citemirror.sources import feeds
from citemirror.sources.bronze import read_records
from citemirror.sources.tables import read_table, staged
from citemirror.streaming import alerts, landing


def _await(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def streaming_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows the landing stream adds: records of update files named after the last loaded one."""
    store = MirrorStore(spark, new_run_folder(spark, "mirror"))
    loaded = read_records(spark, table_path(data_dir, "update_records"))
    handler = landing.BronzeIngest(store.updates, after=loaded.agg(F.max("file_name")).first()[0])
    _await(landing.run_stream(landing.delivered_files(spark, data_dir), handler, f"{store.root}/checkpoints/bronze_ingest"))
    return store.updates.read().select("file_name", "record_index", "record_type")


def streaming_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state kept refreshed while update files stream into bronze."""
    store = MirrorStore(spark, new_run_folder(spark, "mirror"))
    m = Mirror.from_folder(spark, data_dir)
    # The state the stream starts from: the baseline state refreshed with the updates already loaded.
    with staged(cur.build_current(staging.thin_change_log(m.baseline_bronze, None)), "baseline_state") as stored:
        store.state.start_from(cur.refresh(stored, staging.thin_change_log(None, m.updates_bronze)))
    handler = landing.RefreshingIngest(store.updates, after=m.updates_bronze.agg(F.max("file_name")).first()[0], state=store.state)
    _await(landing.run_stream(landing.delivered_files(spark, data_dir), handler, f"{store.root}/checkpoints/refresh"))
    return store.state.read()


def streaming_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day (UTC): update files, citation records and listed deletes, as a running count."""
    root = new_run_folder(spark, "change_counts")
    files = landing.in_feed(landing.delivered_files(spark, data_dir), "", feeds.UPDATES)
    counts = landing.daily_change_counts(files)
    _await(landing.run_stream(counts, landing.ReplacingSink(f"{root}/daily"), f"{root}/checkpoint", output_mode="complete"))
    return read_table(spark, f"{root}/daily", "day date, files bigint, upserts bigint, deletes bigint")


def alert_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per saved search and new citation while update files stream in; heading names stand in for users' searches."""
    store = MirrorStore(spark, new_run_folder(spark, "mirror"))
    m = Mirror.from_folder(spark, data_dir)
    searches = m.mesh.where(F.col("descriptor_name").isNotNull()).select(F.col("descriptor_name").alias("search")).distinct()
    cited = [staging.stage_upserts_thin(bronze, "").select("pmid") for bronze in (m.baseline_bronze, m.updates_bronze)]
    handler = alerts.AlertingIngest(
        store.updates, after=m.updates_bronze.agg(F.max("file_name")).first()[0], searches=materialize(searches, "searches"),
        known=materialize(cited[0].union(cited[1]).distinct(), "known-citations"), path=f"{store.root}/alerts")
    _await(landing.run_stream(landing.delivered_files(spark, data_dir), handler, f"{store.root}/checkpoints/alerts"))
    return handler.alerts()
