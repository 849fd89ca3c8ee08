"""Parquet tables at a fixed place: a plain read of a table's folder gives each of its rows once.

Spark's own overwriting replaces a whole table or only the partitions that have
new rows.  Either way the old files are gone afterwards, whoever wrote them, so
deletes are physical.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citemirror.session import new_run_folder

COMPRESSION = "zstd"
"""Documents take a good third less room than with Spark's default."""
SMALL_FILE = 32 << 20


def _hadoop_fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path, on any file system Spark reads, is a folder."""
    fs, hpath = _hadoop_fs(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def in_small_files(spark: SparkSession, path: str, allowed: int) -> bool:
    """Whether the table has more files than allowed and they are small on average."""
    fs, hpath = _hadoop_fs(spark, path)
    found = fs.getContentSummary(hpath)
    return found.getFileCount() > allowed and found.getLength() < found.getFileCount() * SMALL_FILE


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table's rows; none before it is first written."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)  # partition columns would come last


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Make ``rows`` the whole table; a partition without rows disappears.

    ``rows`` can't be read from the table itself.  A run that stops half-way
    leaves the table incomplete, so it should be written from a ``staged`` copy
    and be possible to build again.
    """
    rows.write.mode("overwrite").option("compression", COMPRESSION).option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str], **options: str) -> None:
    """Replace the partitions that ``rows`` has rows for, each at once, and leave the others alone.

    New files are complete before the first partition is replaced, so ``rows``
    may be read from the table itself.
    """
    writer = rows.write.mode("overwrite").option("compression", COMPRESSION).options(**options).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


@contextmanager
def staged(rows: DataFrame, name: str = "staged") -> Iterator[DataFrame]:
    """``rows`` written once to a scratch copy in the shared folder, which is deleted when the block ends."""
    spark, path = rows.sparkSession, new_run_folder(rows.sparkSession, name)
    rows.write.option("compression", COMPRESSION).parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs, hpath = _hadoop_fs(spark, path)
        fs.delete(hpath, True)
