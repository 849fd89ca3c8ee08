"""Declared data checks report seeded violations and block dependants."""

from __future__ import annotations

import pytest

from citemirror.operators import quality


def relations(spark, bad_staging=False, bad_mesh=False, bad_op=False):
    s = "pmid string"
    stg = [("1",), (None,)] if bad_staging else [("1",)]
    log = [("1", "upsert"), ("2", "Upsert" if bad_op else "delete")]
    cur = [("1", "u1"), ("2", "u2")]
    mesh = [("u1", "1", "m1"), ("u1", "1", "m1" if bad_mesh else "m2"), ("u2", "2", None if bad_mesh else "m3")]
    return {
        "staging_baseline": spark.createDataFrame(stg, s),
        "staging_updates": spark.createDataFrame([("2",)], s),
        "change_log": spark.createDataFrame(log, "pmid string, operation string"),
        "current_citations": spark.createDataFrame(cur, "source_id string, record_id string"),
        "knowledge": spark.createDataFrame([("1",)], "source_id string"),
        "authors": spark.createDataFrame([("u1", "1", 1, "a"), ("u1", "1", 2, "b")],
                                         "record_id string, source_id string, author_rank long, author_id string"),
        "mesh": spark.createDataFrame(mesh, "record_id string, source_id string, mesh_id string"),
    }


def report(spark, **kw):
    rows = quality.with_blocking(quality.check_report(relations(spark, **kw))).collect()
    return {(r["relation"], r["check_name"], r["target"]): (r["violations"], r["blocked"]) for r in rows}


def test_clean_relations_pass(spark):
    r = report(spark)
    assert len(r) == 20
    assert all(v == (0, False) for v in r.values())


def test_null_staging_key_blocks_everything_downstream(spark):
    r = report(spark, bad_staging=True)
    assert r[("staging_baseline", "not_null", "pmid")] == (1, False)
    assert r[("change_log", "not_null", "pmid")][1] is True
    assert r[("mesh", "unique", "source_id,mesh_id")][1] is True


def test_repeated_and_missing_headings_reported_not_removed(spark):
    r = report(spark, bad_mesh=True)
    assert r[("mesh", "unique", "source_id,mesh_id")][0] == 1
    assert r[("mesh", "not_null", "mesh_id")][0] == 1
    assert r[("knowledge", "not_null", "source_id")] == (0, False)


def test_accepted_values_and_enforce(spark):
    rels = relations(spark, bad_op=True)
    bad = quality.check_accepted_values(rels).collect()
    assert [(b["operation"], b["rows"]) for b in bad] == [("Upsert", 1)]
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce(quality.check_report(rels).collect())


def test_counts_gathered_while_writing(spark, tmp_path):
    """NULLs are known without reading the table again, also when it has no rows."""
    rows = spark.createDataFrame([("1", "a"), (None, "b"), ("1", None)], "source_id string, title string")
    for name, part, nulls, repeated in (("some", rows, 1, 1), ("none", rows.where("title = 'x'"), 0, 0)):
        counted, seen = quality.counting(part, "knowledge")
        counted.write.parquet(str(tmp_path / name))
        found = quality.run_checks({"knowledge": spark.read.parquet(str(tmp_path / name))}, ["knowledge"], {"knowledge": seen})
        assert seen.get["rows"] == part.count()
        assert {(r["check_name"], r["target"]): r["violations"] for r in found} == {
            ("not_null", "source_id"): nulls, ("unique", "source_id"): repeated}
