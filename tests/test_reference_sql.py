"""Spark jobs agree with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from citemirror.plans import jobs, reference_sql, reports
from tests.conftest import duckdb_rows, normalize_rows

CASES = [
    ("change_log", jobs.change_log, reference_sql.CHANGE_LOG),
    ("explode_deletes", jobs.explode_deletes, reference_sql.EXPLODED_DELETES),
    ("drop_null_keys", jobs.drop_null_keys, reference_sql.NULL_KEY_SUMMARY),
    ("latest_per_key", jobs.latest_per_key, reference_sql.LATEST_CHANGE_PER_PMID),
    ("current", jobs.build_current_citations, reference_sql.CURRENT_CITATIONS),
    ("record_id", jobs.record_id, reference_sql.RECORD_IDS),
    ("knowledge", jobs.knowledge_mart, reference_sql.KNOWLEDGE_MART),
    ("citations_per_year", reports.citations_per_year, reference_sql.CITATIONS_PER_YEAR),
    ("authors", jobs.authors_mart, reference_sql.AUTHORS_MART),
    ("mesh", jobs.mesh_mart, reference_sql.MESH_MART),
    ("per_language", reports.citations_per_language, reference_sql.CITATIONS_PER_LANGUAGE),
    ("abstract_lengths", reports.abstract_length_by_year, reference_sql.ABSTRACT_LENGTH_BY_YEAR),
    ("top_mesh", reports.top_mesh_descriptors, reference_sql.TOP_MESH_DESCRIPTORS),
    ("mesh_pairs", reports.mesh_cooccurrence, reference_sql.MESH_COOCCURRENCE),
    ("author_counts", reports.author_citation_counts, reference_sql.AUTHOR_CITATION_COUNTS),
    ("coauthor_pairs", reports.coauthor_pairs, reference_sql.COAUTHOR_PAIRS),
    ("revision_history", reports.pmid_revision_history, reference_sql.PMID_REVISION_HISTORY),
    ("deleted_pmids", reports.deleted_pmids, reference_sql.DELETED_PMIDS),
    ("orphan_deletes", reports.orphan_deletes, reference_sql.ORPHAN_DELETES),
    ("file_summary", reports.file_change_summary, reference_sql.FILE_CHANGE_SUMMARY),
    ("out_of_order", reports.out_of_order_loads, reference_sql.OUT_OF_ORDER_LOADS),
    ("record_types", jobs.record_type_tag, reference_sql.RECORD_TYPE_COUNTS),
    ("shared_dois", reports.shared_doi_report, reference_sql.SHARED_DOIS),
    ("publication_year", jobs.publication_year, reference_sql.PUBLICATION_YEARS),
    ("author_affiliations", reports.author_affiliations, reference_sql.AUTHOR_AFFILIATIONS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir)
    got = normalize_rows(df.columns, df.collect())
    cols, rows = duckdb_rows(data_dir, sql)
    want = normalize_rows(cols, rows)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert len(got) == len(want)
    assert got == want
