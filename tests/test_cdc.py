"""Change capture: winner choice, watermark cut-off, upserts and hard deletes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citemirror.operators import cdc

STATE = "source_id string, file_name string, ingestion_ts double"
CHANGES = "pmid string, operation string, file_name string, ingestion_ts double, record_index long"

# (stored rows, batch of changes, expected (key, file, ts) after one refresh with watermark 10)
CASES = [
    ([("a", "f1", 5.0)], [("a", "upsert", "f2", 11.0)], [("a", "f2", 11.0)]),
    ([("a", "f1", 5.0)], [("a", "delete", "f2", 11.0)], []),
    ([("a", "f1", 5.0)], [("a", "delete", "f2", 11.0), ("a", "upsert", "f2", 12.0)], [("a", "f2", 12.0)]),
    ([], [("a", "upsert", "f2", 11.0), ("a", "delete", "f2", 12.0)], []),
    ([("a", "f1", 5.0)], [("a", "delete", "f2", 9.0)], [("a", "f1", 5.0)]),
    ([("a", "f1", 5.0)], [("a", "delete", "f2", 10.0), ("b", "upsert", "f2", 10.000001)],
     [("a", "f1", 5.0), ("b", "f2", 10.000001)]),
    ([], [("a", "delete", "f2", 11.0), ("a", "upsert", "f3", 11.0)], [("a", "f3", 11.0)]),
    ([], [("a", "upsert", "f2", 12.0), ("a", "delete", "f3", 11.0)], []),
    ([("a", "f1", 5.0)], [("a", "delete", "f2", 11.0), ("a", "delete", "f3", 12.0), ("z", "delete", "f3", 12.0)],
     []),
    ([], [("a", "upsert", "f4", 13.0)], [("a", "f4", 13.0)]),
    ([("a", "f5", 5.0)], [("a", "upsert", "f1", 11.0)], [("a", "f1", 11.0)]),
]


def refresh(spark, stored, batch, watermark=10.0):
    state = spark.createDataFrame(stored, STATE)
    changes = spark.createDataFrame([(*c, i) for i, c in enumerate(batch)], CHANGES)
    winners = cdc.latest_per_key(cdc.changes_since(changes, watermark), "pmid", carry=["operation"])
    upserts = cdc.live_records(winners).select(F.col("pmid").alias("source_id"), "file_name", "ingestion_ts")
    return cdc.merge_winners(state, winners, upserts)


@pytest.mark.parametrize("stored,batch,expected", CASES)
def test_refresh_cases(spark, stored, batch, expected):
    got = sorted(tuple(r) for r in refresh(spark, stored, batch).collect())
    assert got == sorted(expected)


def test_upsert_and_delete_halves(spark):
    state = spark.createDataFrame([("a", "f1", 5.0), ("b", "f1", 5.0)], STATE)
    changes = spark.createDataFrame([("a", "delete", "f2", 11.0, 0), ("b", "upsert", "f2", 11.0, 1),
                                     ("c", "delete", "f2", 11.0, 2)], CHANGES)
    winners = cdc.latest_per_key(changes, "pmid", carry=["operation"])
    ups = cdc.live_records(winners).select(F.col("pmid").alias("source_id"), "file_name", "ingestion_ts")
    assert sorted(r["source_id"] for r in cdc.apply_upserts(state, winners, upsert_rows=ups).collect()) == ["a", "b"]
    kept = cdc.apply_deletes(state, winners).collect()
    assert sorted((r["source_id"], r["file_name"]) for r in kept) == [("b", "f1")]


def test_latest_per_key_hot_key_and_ties(spark):
    rows = [("hot", "upsert", f"f{i % 7}", float(i), i) for i in range(500)]
    rows += [("hot", "delete", "f6", 499.0, 499)]
    rows += [("x", "upsert", "f1", 1.0, 3), ("x", "upsert", "f1", 1.0, 3), (None, "delete", "f9", 1.0, 0)]
    df = spark.createDataFrame(rows, CHANGES)
    got = {r["pmid"]: r for r in cdc.latest_per_key(df, "pmid", carry=["operation"], count_as="changes").collect()}
    assert set(got) == {"hot", "x"}
    assert got["hot"]["file_name"] == "f6" and got["hot"]["ingestion_ts"] == 499.0 and got["hot"]["changes"] == 501
    assert got["x"]["changes"] == 2


def test_watermark_of_empty_state_is_zero(spark):
    empty = spark.createDataFrame([], STATE)
    assert cdc.high_watermark(empty).first()["max_ts"] == 0.0
