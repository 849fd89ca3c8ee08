"""Bronze: every record delivered by a feed, as Parquet partitioned by feed and load.

Layout::

    <root>/feed=<feed>/load=<number>/last_file=<name>/part-*.parquet

A load becomes visible when Spark puts its partition in place, so a load that
stops earlier leaves nothing behind.  Load numbers rise over both feeds; they
are the load time in microseconds.  ``last_file``, the highest file name of a
load, is the feed's cursor.  Both are read from partition names alone.

What ranking and checks need is stored beside each document: its record type,
PMID, deleted PMIDs and content hash.  They parse no document again.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemirror.functions import fields
from citemirror.functions.hashing import content_hash
from citemirror.functions.variant import with_document
from citemirror.sources.tables import read_table, replace_partitions, replace_table, staged

BRONZE_COLUMNS = ["file_name", "record_index", "ingestion_ts", "raw_data"]
SCHEMA = ("file_name string, record_index bigint, ingestion_ts double, raw_data string, record_type string, pmid string, "
          "deleted_pmids array<string>, content_hash string, feed string, load bigint, last_file string")
_PARTITIONS = ["feed", "load", "last_file"]
_LOOKUP = {"parquet.bloom.filter.enabled#pmid": "true", "parquet.bloom.filter.expected.ndv#pmid": "100000"}
"""A search for one PMID skips the row groups that don't have it."""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """A table of records as loads produce them (file_name, record_index, ingestion_ts, raw_data)."""
    return spark.read.parquet(path).select(*BRONZE_COLUMNS)


def with_keys(records: DataFrame, canonical: bool = False) -> DataFrame:
    """Records with record_type, pmid (of citations), deleted_pmids (of deletes) and content_hash.

    ``canonical`` says that the documents are as the XML reader writes them, so that their text is hashed as it is.
    """
    digest = F.md5(F.encode("raw_data", "UTF-8")) if canonical else content_hash(F.col("raw_data"))
    d = F.col("d")
    kind = fields.record_type(d)
    return with_document(records.select(*BRONZE_COLUMNS)).select(
        *BRONZE_COLUMNS, kind.alias("record_type"), F.when(kind == "citation", fields.pmid(d)).alias("pmid"),
        F.when(kind == "delete", fields.deleted_pmids(d)).alias("deleted_pmids"), digest.alias("content_hash"))


@dataclass
class BronzeTable:
    """The records of one feed in the bronze table under ``root``."""

    spark: SparkSession
    root: str
    feed: str

    def _all(self) -> DataFrame:
        return read_table(self.spark, self.root, SCHEMA)

    def read(self, after: int = -1) -> DataFrame:
        """The feed's records, those of loads numbered above ``after`` only."""
        return self._all().where((F.col("feed") == self.feed) & (F.col("load") > after) & F.col("file_name").isNotNull())

    def progress(self) -> tuple[str | None, int]:
        """The highest file name loaded, None for an empty table, and a number for the next load, above all earlier ones."""
        cursor, latest = self._all().agg(F.max(F.when(F.col("feed") == self.feed, F.col("last_file"))), F.max("load")).first()
        return cursor, max(time.time_ns() // 1000, (latest or 0) + 1000)

    def cursor(self) -> str | None:
        return self.progress()[0]

    def add(self, records: DataFrame, last_file: str, load: int, ingestion_ts: float) -> None:
        """Append newly parsed records (file_name, record_index, raw_data) as the load of this number."""
        self._write(records.withColumn("ingestion_ts", F.lit(ingestion_ts)), load, last_file, canonical=True)

    def adopt(self, records: DataFrame) -> int | None:
        """Append records of another bronze table, which keep their load times, as one load; None if there are none."""
        last_file, latest = records.agg(F.max("file_name"), F.max("ingestion_ts")).first()
        if last_file is None:
            return None
        load = max(int(latest * 1e6), self.progress()[1])
        self._write(records, load, last_file)
        return load

    def _partitioned(self, records: DataFrame, load: int, last_file: str, canonical: bool) -> DataFrame:
        return with_keys(records, canonical).withColumns({"feed": F.lit(self.feed), "load": F.lit(load), "last_file": F.lit(last_file)})

    def _write(self, records: DataFrame, load: int, last_file: str, canonical: bool = False) -> None:
        replace_partitions(self._partitioned(records, load, last_file, canonical), self.root, _PARTITIONS, **_LOOKUP)

    def replace(self, records: DataFrame, last_file: str) -> None:
        """Make newly parsed records the feed's only ones; nothing changes if they can't be parsed."""
        load = self.progress()[1]
        with staged(self._partitioned(records.withColumn("ingestion_ts", F.lit(load / 1e6)), load, last_file, canonical=True), "snapshot") as rows:
            replace_table(rows.drop("feed"), f"{self.root}/feed={self.feed}", _PARTITIONS[1:])

    def erase(self, pmids: DataFrame) -> None:
        """Delete the citation records of these PMIDs (``pmid``) by rewriting the loads that hold any.

        Delete records and citations without a PMID stay.  A rewritten load
        keeps a row without file name, so that it is replaced even when nothing
        else is left of it, and the cursor stays where it was.
        """
        rows = self._all().where(F.col("feed") == self.feed)
        touched = rows.join(pmids, "pmid", "left_semi").select(*_PARTITIONS).distinct()
        with staged(touched, "touched") as loads:
            kept = rows.where("file_name IS NOT NULL").join(pmids, "pmid", "left_anti").join(loads, _PARTITIONS, "left_semi")
            replace_partitions(kept.unionByName(loads, allowMissingColumns=True), self.root, _PARTITIONS, **_LOOKUP)
