"""Alerts for saved searches while update files stream into bronze."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemirror.operators import staging, wording
from citemirror.sources.tables import read_table, replace_partitions, staged
from citemirror.streaming.landing import BronzeIngest

SCHEMA = "search string, source_id string, file_name string, load bigint"


@dataclass
class AlertingIngest(BronzeIngest):
    """foreachBatch handler: append to update bronze, then alert for new citations that match a saved search.

    Each search (column ``search``) gives one alert per citation, with the
    first file that matches.  Citations in ``known`` (column ``pmid``) aren't
    new.  The alerts of a micro-batch and the last load they cover are stored
    together, as one partition.  So a batch that comes again after a failure
    goes on with the loads that have no alerts yet, and repeats none.
    """

    searches: DataFrame | None = None
    known: DataFrame | None = None
    path: str = ""

    def alerts(self) -> DataFrame:
        """search, source_id, file_name of all alerts so far."""
        return self._stored().where(F.col("source_id").isNotNull()).drop("load")

    def _stored(self) -> DataFrame:
        return read_table(self.bronze.spark, self.path, SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        covered = self._stored().agg(F.max("load")).first()[0]
        added = self.bronze.read(after=-1 if covered is None else covered)
        last = added.agg(F.max("load")).first()[0]
        if last is None:
            return
        new = added.where("record_type = 'citation' AND pmid IS NOT NULL").join(self.known, "pmid", "left_anti")
        versions = staging.stage_upserts(new, self.bronze.feed).withColumn("version", F.struct("pmid", "file_name", "record_index", "ingestion_ts"))
        with staged(wording.word_index(versions, "version", "title", "abstract_text"), "alert-index") as index:
            found = (wording.matches(index, self.searches).groupBy("search", F.col("doc.pmid").alias("source_id"))
                     .agg(F.min("doc.file_name").alias("file_name"))
                     .join(self.alerts().select("search", "source_id"), ["search", "source_id"], "left_anti"))
            # A row without search and citation marks the loads as covered when nothing matches.
            mark = self.bronze.spark.range(1).select(*(F.lit(None).cast("string").alias(c) for c in found.columns))
            replace_partitions(found.unionByName(mark).withColumn("load", F.lit(last)), self.path, ["load"])
