"""Input tables of a mirror data folder and shared derived relations.

A data folder holds the bronze record tables (``baseline_records``,
``update_records``) and tables of delivered files (``feed_files`` and, for
damaged deliveries, ``suspect_files``), each as ``<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from citemirror.operators import current as cur
from citemirror.operators import marts, staging
from citemirror.sources.bronze import read_records


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass
class Mirror:
    """Relations of one mirror, derived lazily from its bronze tables."""

    spark: SparkSession
    baseline_bronze: DataFrame
    updates_bronze: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Mirror:
        return cls(spark, read_records(spark, table_path(data_dir, "baseline_records")),
                   read_records(spark, table_path(data_dir, "update_records")))

    @cached_property
    def change_log(self) -> DataFrame:
        return staging.change_log(self.baseline_bronze, self.updates_bronze)

    @cached_property
    def thin_changes(self) -> DataFrame:
        return staging.thin_change_log(self.baseline_bronze, self.updates_bronze)

    @cached_property
    def current(self) -> DataFrame:
        return cur.build_current(self.thin_changes)

    def fields(self, *columns: str | Column) -> DataFrame:
        """Current citations with only these columns of the change log."""
        return cur.current_fields(self.change_log, *columns)

    def knowledge(self, language: str | None = marts.DEFAULT_LANGUAGE) -> DataFrame:
        return marts.knowledge_mart(self.current, language)

    @cached_property
    def authors(self) -> DataFrame:
        return marts.authors_mart(self.current)

    @cached_property
    def mesh(self) -> DataFrame:
        return marts.mesh_mart(self.current)

    @cached_property
    def upserts(self) -> DataFrame:
        """Change-log upserts (both feeds)."""
        return self.change_log.where("operation = 'upsert'")
