"""Distributed XML ingestion: a DataFrame of files in, a DataFrame of records out.

Files are the unit of parallelism (gzip cannot be split).  Each task streams
its files through ``citemirror.sources.xmldoc`` inside ``mapInArrow`` and emits
bounded Arrow batches, so a file is decompressed and parsed exactly once and
no Python runs after this step.

The input is any DataFrame with a file name (or path) and a binary content
column: Spark's ``binaryFile`` source, a streaming ``binaryFile`` source, or a
table of delivered files.
"""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_SCHEMA = (
    "file_name string, record_index bigint, record_type string, raw_data string, pmid_count int, "
    "element_names array<string>, markup array<struct<field:string,position:int,text:string>>"
)
VERDICT_SCHEMA = "file_name string, verdict string, records bigint, reason string"

_BATCH_ROWS = 1024
_BATCH_CHARS = 32 << 20
TASKS_PER_CORE = 4

_SHIPPED: set[str] = set()


class FeedFileRejected(RuntimeError):
    """A load met a file that is not loadable; the message names the file."""


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, wherever the driver runs from."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    fd, path = tempfile.mkstemp(prefix="citemirror-", suffix=".zip")
    with os.fdopen(fd, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)


def file_name_of(path: Column) -> Column:
    """The last path segment (the file name without folder)."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _one_by_one(batch: pa.RecordBatch):
    """Name and content of each file; only one content at a time is copied out of the batch."""
    for name, content in zip(batch.column("file_name"), batch.column("content")):
        yield name.as_py(), content.as_py()


def _records_batches(batches, with_details: bool, tags: dict | None = None):
    from citemirror.sources.xmldoc import XmlRejected, iter_records

    tags = tags or {}
    schema = _arrow_records_schema()
    cols = _empty_cols()
    chars = 0
    for batch in batches:
        for name, content in _one_by_one(batch):
            if content is None:
                continue
            try:
                for rec in iter_records(content, **tags):
                    raw = rec.json()
                    cols["file_name"].append(name)
                    cols["record_index"].append(rec.index)
                    cols["record_type"].append(rec.record_type)
                    cols["raw_data"].append(raw)
                    cols["pmid_count"].append(rec.pmid_count)
                    if with_details:
                        cols["element_names"].append(sorted(rec.element_names))
                        cols["markup"].append(
                            [{"field": f, "position": p, "text": t} for f, p, t in rec.markup_text]
                        )
                    else:
                        cols["element_names"].append(None)
                        cols["markup"].append(None)
                    chars += len(raw)
                    if len(cols["raw_data"]) >= _BATCH_ROWS or chars >= _BATCH_CHARS:
                        yield pa.RecordBatch.from_pydict(cols, schema=schema)
                        cols = _empty_cols()
                        chars = 0
            except XmlRejected as e:
                raise FeedFileRejected(f"feed file {name} rejected: {e}") from e
    if cols["raw_data"]:
        yield pa.RecordBatch.from_pydict(cols, schema=schema)


def _empty_cols() -> dict[str, list]:
    return {k: [] for k in ("file_name", "record_index", "record_type", "raw_data", "pmid_count",
                            "element_names", "markup")}


def _arrow_records_schema() -> pa.Schema:
    return pa.schema([
        ("file_name", pa.string()), ("record_index", pa.int64()), ("record_type", pa.string()),
        ("raw_data", pa.string()), ("pmid_count", pa.int32()),
        ("element_names", pa.list_(pa.string())),
        ("markup", pa.list_(pa.struct([("field", pa.string()), ("position", pa.int32()), ("text", pa.string())]))),
    ])


def _spread(files: DataFrame) -> DataFrame:
    """Deal files to tasks by name, several tasks per core.

    New files often lie together in one partition of a table, however many it
    has, and one task would parse them all.  Only compressed bytes move.
    """
    return files.repartition(TASKS_PER_CORE * max(1, files.sparkSession.sparkContext.defaultParallelism), "file_name")


def xml_records(files: DataFrame, with_details: bool = False, spread: bool = True,
                record_tags: dict[str, str] | None = None, force_list: frozenset[str] | None = None,
                flatten_tags: frozenset[str] | None = None) -> DataFrame:
    """One row per record of every file, in document order within a file.

    ``files`` needs ``file_name`` (or ``path``) and ``content``.  Columns:
    file_name, record_index (0-based in its file), record_type ('citation' or
    'delete'), raw_data (canonical JSON document with ``_record_type``),
    pmid_count (PMID children of the record) and, when ``with_details``, the
    element names of the record and the text of its free-text fields.
    A malformed file fails the job with ``FeedFileRejected`` naming it.

    ``record_tags`` (local name -> record type), ``force_list`` and
    ``flatten_tags`` replace the default record, list and free-text element
    names, for example to also keep ``PubmedBookArticle`` records.
    """
    ship_package(files.sparkSession)
    if "file_name" not in files.columns:
        files = files.withColumn("file_name", file_name_of(F.col("path")))
    files = files.select("file_name", "content")
    if spread:
        files = _spread(files)
    tags = {k: v for k, v in (("record_tags", record_tags), ("force_list", force_list),
                              ("flatten_tags", flatten_tags)) if v is not None}
    return files.mapInArrow(lambda it: _records_batches(it, with_details, tags), RECORDS_SCHEMA)


def _verdict_batches(batches):
    from citemirror.sources.xmldoc import verdict

    for batch in batches:
        out = {"file_name": [], "verdict": [], "records": [], "reason": []}
        for name, content in _one_by_one(batch):
            v, n, reason = verdict(content or b"")
            out["file_name"].append(name)
            out["verdict"].append(v)
            out["records"].append(n)
            out["reason"].append(reason)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("file_name", pa.string()), ("verdict", pa.string()), ("records", pa.int64()), ("reason", pa.string())]))


def file_verdicts(files: DataFrame, key: str = "path") -> DataFrame:
    """Classify each file as 'ok', 'empty' or 'rejected' (with the reason).

    The ``key`` column identifies the file in the output (as ``file_name``).
    """
    ship_package(files.sparkSession)
    files = files.select(F.col(key).alias("file_name"), "content")
    return _spread(files).mapInArrow(_verdict_batches, VERDICT_SCHEMA)
