"""Named jobs over delivered feed files: listing, parsing, loading and the end-to-end run.

Delivered files are read from the ``feed_files`` table of a data folder
(path, modification_time, length, content); ``suspect_files`` holds damaged
deliveries with the same columns.  Loads write to a new mirror under the
session's work folder.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemirror.functions.hashing import content_hash as hash_of
from citemirror.plans.inputs import Mirror, read_table
from citemirror.plans.pipeline import MirrorStore, refresh_mirror, relation_summary, reload_baseline
from citemirror.session import new_run_folder
from citemirror.sources import feeds
from citemirror.sources.bronze import BRONZE_COLUMNS
from citemirror.sources.ingest import file_name_of, file_verdicts, xml_records


def _files(spark: SparkSession, data_dir: str, name: str = "feed_files") -> DataFrame:
    return read_table(spark, data_dir, name)


def _feed_files(spark: SparkSession, data_dir: str, base: str = "") -> DataFrame:
    files = _files(spark, data_dir)
    both = feeds.feed_scan(files, base, feeds.BASELINE).unionByName(feeds.feed_scan(files, base, feeds.UPDATES))
    return both


def feed_scan(spark: SparkSession, data_dir: str, base: str = "") -> DataFrame:
    """The gzipped XML files lying directly in the baseline and update folders under ``base``."""
    return _feed_files(spark, data_dir, base).select("file_name", "feed", "length", "modification_time")


def new_files_scan(spark: SparkSession, data_dir: str, base: str = "") -> DataFrame:
    """Feed files named after the last file already loaded into that feed's bronze table."""
    m = Mirror.from_folder(spark, data_dir)
    files = _files(spark, data_dir)
    out = []
    for feed, bronze in ((feeds.BASELINE, m.baseline_bronze), (feeds.UPDATES, m.updates_bronze)):
        cursor = bronze.agg(F.max("file_name")).first()[0]
        out.append(feeds.new_files(feeds.feed_scan(files, base, feed), cursor).select("feed", "file_name", "length"))
    return out[0].unionByName(out[1])


def _records(spark: SparkSession, data_dir: str, with_details: bool = False) -> DataFrame:
    """Records of every delivered file, wherever it lies."""
    files = _files(spark, data_dir).select(file_name_of(F.col("path")).alias("file_name"), "content")
    return xml_records(files, with_details=with_details)


def xml_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every feed file, in document order, with its PMID child count."""
    return _records(spark, data_dir).select("file_name", "record_index", "record_type", "pmid_count")


def xml_flatten_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of every title, abstract section, vernacular title and affiliation of each citation."""
    r = _records(spark, data_dir, with_details=True).where(F.col("record_type") == "citation")
    return r.select("file_name", "record_index", F.explode("markup").alias("m")).select(
        "file_name", "record_index", F.col("m.field").alias("field"), F.col("m.position").alias("position"),
        F.col("m.text").alias("text"))


def xml_strip_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct local element names of each record (namespaces removed)."""
    return _records(spark, data_dir, with_details=True).select("file_name", "record_index", "element_names")


def xml_to_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record of the feed files as the JSON document kept in bronze."""
    return _records(spark, data_dir).select("file_name", "record_index", "record_type", "raw_data")


def xml_input_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """'ok', 'empty' or 'rejected' for every delivered and suspect file."""
    files = _files(spark, data_dir).unionByName(_files(spark, data_dir, "suspect_files"))
    return file_verdicts(files, key="path").select(F.col("file_name").alias("path"), "verdict")


def bronze_envelope(spark: SparkSession, data_dir: str, batch_ts: float | None = None) -> DataFrame:
    """Records of the feed files wrapped with file name, position and one load time for the batch."""
    t = float(batch_ts if batch_ts is not None else time.time())
    return _records(spark, data_dir).select("file_name", "record_index", F.lit(t).alias("ingestion_ts"),
                                            "record_type")


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of each bronze document's canonical JSON text, repeats kept."""
    m = Mirror.from_folder(spark, data_dir)
    both = m.baseline_bronze.unionByName(m.updates_bronze)
    return both.select("file_name", "record_index", "ingestion_ts", hash_of(F.col("raw_data")).alias("content_hash"))


def new_mirror(spark: SparkSession) -> MirrorStore:
    return MirrorStore(spark, new_run_folder(spark, "mirror"))


def loaded_mirror(spark: SparkSession, data_dir: str) -> MirrorStore:
    """A new mirror in the session's work folder that has taken over the folder's bronze tables."""
    store, m = new_mirror(spark), Mirror.from_folder(spark, data_dir)
    store.baseline.adopt(m.baseline_bronze)
    store.updates.adopt(m.updates_bronze)
    return store


def load_baseline_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all baseline files, as a baseline load into an empty table adds them."""
    return feeds.load_feed(new_mirror(spark).baseline, _files(spark, data_dir), "", feeds.BASELINE).select(*BRONZE_COLUMNS)


def load_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows an update load adds: files named after the last loaded update file only."""
    cursor = Mirror.from_folder(spark, data_dir).updates_bronze.agg(F.max("file_name")).first()[0]
    return feeds.load_feed(new_mirror(spark).updates, _files(spark, data_dir), "", feeds.UPDATES, after=cursor).select(*BRONZE_COLUMNS)


def reload_baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state rebuilt after replacing baseline bronze with the new yearly snapshot."""
    return reload_baseline(loaded_mirror(spark, data_dir), _files(spark, data_dir))


def refresh_mirror_job(spark: SparkSession, data_dir: str, target: str = "all", dry_run: bool = False,
                       on_failed_check: str = "report") -> DataFrame:
    """End-to-end refresh (loads, current state, marts, checks): rows and failed checks of every relation.

    With ``on_failed_check`` 'report' everything is published whatever the
    checks say; with 'stop' the run fails and publishes nothing built from a
    table that failed one.
    """
    if on_failed_check not in ("report", "stop"):
        raise ValueError(f"on_failed_check must be 'report' or 'stop', not {on_failed_check!r}")
    stop = on_failed_check == "stop"
    store = loaded_mirror(spark, data_dir)
    return relation_summary(refresh_mirror(store, _files(spark, data_dir), target=target, dry_run=dry_run,
                                           raise_on_failure=stop, block_on_failure=stop))
