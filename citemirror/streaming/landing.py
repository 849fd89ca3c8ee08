"""Structured Streaming over landing files: bronze ingest, current-state refresh, counts.

A landing stream is any streaming DataFrame of delivered files with
``path``, ``modification_time``, ``length`` and ``content`` — Spark's
``binaryFile`` source over a landing folder (``landing_files``) or a file
stream over a table of delivered files (``delivered_files``).

Each micro-batch runs in ``foreachBatch``.  Its files enter bronze together, so a
batch replayed after a failure finds them loaded and adds nothing twice, and the
stream's checkpoint resumes from the last completed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citemirror.operators import staging
from citemirror.operators.state import StoredState
from citemirror.sources import feeds
from citemirror.sources.bronze import BronzeTable
from citemirror.sources.ingest import file_name_of, ship_package
from citemirror.sources.tables import is_folder, replace_table

FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Files older than this relative to the newest seen file would otherwise be skipped by the file source.
MAX_FILE_AGE = "36500d"


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of ``*.xml.gz`` files arriving in ``folder`` (binaryFile source)."""
    s = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
         .option("pathGlobFilter", f"*{feeds.FEED_SUFFIX}")
         .option("maxFileAge", MAX_FILE_AGE).option("latestFirst", "false").load(folder))
    return s.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def delivered_files(spark: SparkSession, folder: str, table: str = "feed_files") -> DataFrame:
    """A stream over a table of delivered files stored as ``<folder>/<table>.parquet``, one file or a folder of parts."""
    files, path = spark.readStream.schema(FILES_SCHEMA).option("maxFileAge", MAX_FILE_AGE), f"{folder}/{table}.parquet"
    if is_folder(spark, path):
        return files.parquet(path)
    return files.option("pathGlobFilter", f"{table}.parquet").parquet(folder)  # a stream can't start from a single file


def in_feed(files: DataFrame, base: str = "", feed: str = feeds.UPDATES, relative: bool = True) -> DataFrame:
    """Files of one feed folder, with ``file_name``.

    With ``relative`` the paths are ``<base>/<feed>/<name>``; otherwise any
    path whose parent folder is named after the feed qualifies (a landing
    folder given by absolute URI).
    """
    if relative:
        return feeds.feed_scan(files, base, feed)
    parent = F.regexp_extract(F.col("path"), r"([^/]+)/[^/]+$", 1)
    return files.where((parent == feed) & F.col("path").endswith(feeds.FEED_SUFFIX)).select(
        file_name_of(F.col("path")).alias("file_name"), F.lit(feed).alias("feed"), "length", "modification_time",
        "content")


@dataclass
class BronzeIngest:
    """foreachBatch handler: append a micro-batch's new files to update bronze.

    Files named up to ``after`` count as loaded elsewhere.  A micro-batch that
    comes again finds its own files below the cursor and adds nothing.
    """

    bronze: BronzeTable
    base: str = ""
    relative: bool = True
    after: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        feeds.load_listed(self.bronze, in_feed(batch, self.base, feeds.UPDATES, self.relative), self.after)


@dataclass
class RefreshingIngest(BronzeIngest):
    """foreachBatch handler: append to update bronze, then merge what isn't merged yet into the current state."""

    state: StoredState | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        self.state.merge(staging.keyed_changes(self.bronze.read(after=self.state.merged_load())))


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
               output_mode: str = "append") -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``handler``.

    ``available_now`` processes everything that has landed and stops (a
    resumable "process new files, then stop" run); otherwise the stream polls
    every minute.
    """
    ship_package(stream.sparkSession)
    w = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ------------------------------------------------------------ change counts

COUNTS_SCHEMA = "file_name string, modification_time timestamp, citations bigint, deletes bigint"


def _count_batches(batches):
    from citemirror.sources.xmldoc import iter_records

    schema = pa.schema([("file_name", pa.string()), ("modification_time", pa.timestamp("us", tz="UTC")),
                        ("citations", pa.int64()), ("deletes", pa.int64())])
    for batch in batches:
        out = {"file_name": [], "modification_time": [], "citations": [], "deletes": []}
        cols = batch.to_pydict()
        for name, mtime, content in zip(cols["file_name"], cols["modification_time"], cols["content"]):
            cites = dels = 0
            for rec in iter_records(content or b""):
                if rec.record_type == "citation":
                    cites += 1
                else:
                    dels += rec.pmid_count
            out["file_name"].append(name)
            out["modification_time"].append(mtime)
            out["citations"].append(cites)
            out["deletes"].append(dels)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def per_file_counts(files: DataFrame) -> DataFrame:
    """One row per file: citation records and PMIDs listed in delete records (empty files give zeros)."""
    ship_package(files.sparkSession)
    return files.select("file_name", "modification_time", "content").mapInArrow(_count_batches, COUNTS_SCHEMA)


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def daily_change_counts(files: DataFrame) -> DataFrame:
    """Running per-day counts of files, upserts and deletes (a stateful streaming aggregation)."""
    counts = per_file_counts(files)
    return counts.groupBy(utc_day(F.col("modification_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("citations").cast("bigint").alias("upserts"),
        F.sum("deletes").cast("bigint").alias("deletes"))


@dataclass
class ReplacingSink:
    """foreachBatch handler: each complete result replaces the table at ``path``."""

    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, self.path)
