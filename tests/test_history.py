"""Versions of citations, DOI owners, late files and erasure of deleted citations."""

from __future__ import annotations

# All citations, PMIDs and DOIs below are made up for the test.

import datetime
import gzip
import json

import pytest

from citemirror.operators import audit, history
from citemirror.plans import history_jobs, ingest_jobs, jobs, reference_sql
from citemirror.plans.pipeline import backfill_late, erase_removed, refresh_mirror
from tests.conftest import duckdb_rows, normalize_rows

CHANGES = "file_name string, record_index long, ingestion_ts double, pmid string, operation string, raw_data string"


def document(title: str, spaced: bool = False) -> str:
    return json.dumps({"MedlineCitation": {"Article": {"ArticleTitle": title}}, "_record_type": "citation"},
                      indent=1 if spaced else None, sort_keys=spaced)


def citation(pmid: int, title: str) -> str:
    return f"<MedlineCitation><PMID>{pmid}</PMID><Article><ArticleTitle>{title}</ArticleTitle></Article></MedlineCitation>"


def delete(pmid: int) -> str:
    return f"<DeleteCitation><PMID>{pmid}</PMID></DeleteCitation>"


def test_versions_begin_and_end_with_files(spark):
    rows = [("f1", 0, 1.0, "1", "upsert", document("a")), ("f1", 0, 1.0, "1", "upsert", document("a")),
            ("f2", 0, 9.0, "1", "upsert", document("a", spaced=True)),  # unchanged but for spacing and key order
            ("f3", 0, 2.0, "1", "upsert", document("b")), ("f3", 5, 2.0, "1", "upsert", document("c")),
            ("f4", 0, 3.0, "1", "delete", None), ("f5", 0, 3.0, "1", "delete", None),
            ("f6", 0, 4.0, "1", "upsert", document("c")), ("f2", 1, 1.0, "2", "delete", None),
            ("f2", 2, 1.0, None, "upsert", document("x"))]
    got = history.citation_versions(spark.createDataFrame(rows, CHANGES)).drop("raw_data").collect()
    assert sorted(map(tuple, got), key=str) == [("1", 1, "f1", "f3", "a"), ("1", 2, "f3", "f4", "c"), ("1", 3, "f6", None, "c")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_versions_are_the_current_citations(spark, data_root, folder):
    versions = history_jobs.citation_versions(spark, f"{data_root}/{folder}").where("valid_to IS NULL")
    current = jobs.build_current_citations(spark, f"{data_root}/{folder}")
    assert sorted(r.source_id for r in versions.collect()) == sorted(r.source_id for r in current.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_doi_owner_changes_match_reference_sql(spark, data_root, folder):
    got = history_jobs.doi_conflicts_over_time(spark, f"{data_root}/{folder}")
    columns, rows = duckdb_rows(f"{data_root}/{folder}", reference_sql.DOI_OWNER_CHANGES)
    assert got.columns == columns
    assert normalize_rows(columns, got.collect()) == normalize_rows(columns, rows) != []


def test_refresh_reports_rows_and_failed_checks_per_relation(spark, tiny_dir):
    got = {r.relation: r for r in ingest_jobs.refresh_mirror_job(spark, tiny_dir).collect()}
    assert set(got) == {"staging_baseline", "staging_updates", "change_log", "current_citations", "knowledge", "authors", "mesh"}
    assert got["change_log"].rows == got["staging_baseline"].rows + got["staging_updates"].rows
    assert got["change_log"].failed_checks == 1 and got["current_citations"].failed_checks == 0
    assert ingest_jobs.refresh_mirror_job(spark, tiny_dir, dry_run=True).collect() == []
    with pytest.raises(Exception, match="data checks failed"):
        ingest_jobs.refresh_mirror_job(spark, tiny_dir, on_failed_check="stop")


def test_differences_of_a_new_baseline(spark):
    def log(*rows):
        return spark.createDataFrame([("f", i, 1.0, p, "upsert", *fields, d) for i, (p, fields, d) in enumerate(rows)],
                                     CHANGES.replace(", raw_data string", "") + ", " + ", ".join(f"{c} string" for c in audit.COMPARED) + ", raw_data string")

    same, other = ("a",) * 7, ("a", None, "b", *("a",) * 4)
    new = log(("1", same, document("x")), ("2", same, document("x")), ("3", other, document("y")), ("4", same, document("z")), (None, same, document("x")))
    old = log(("1", same, document("x", spaced=True)), ("3", same, document("x")), ("4", same, document("x")), ("5", same, document("x")))
    got = {r.source_id: (r.finding, r.changed_fields) for r in audit.baseline_differences(new, old).collect()}
    assert got == {"2": ("missing", None), "3": ("changed", ["authors", "doi"]), "4": ("changed", []), "5": ("extra", None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_finds_the_difference_in_pmids(spark, data_root, folder):
    found = history_jobs.audit_new_baseline(spark, f"{data_root}/{folder}").groupBy("finding").count().collect()
    assert {r.finding for r in found} == {"missing", "extra", "changed"}
