"""Physical plans: no Python after bronze, single parse per row, pruning, partition independence."""

from __future__ import annotations

from citemirror.operators import current as cur
from citemirror.operators import marts, staging
from citemirror.operators.cdc import latest_per_key
from citemirror.plans import jobs, reports
from citemirror.plans.inputs import Mirror
from citemirror.plans.pipeline import MirrorStore

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_step_after_bronze(spark, small_dir):
    m = Mirror.from_folder(spark, small_dir)
    for df in (m.current, m.knowledge(), m.authors, m.mesh):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_each_bronze_row_parsed_once(spark, small_dir):
    m = Mirror.from_folder(spark, small_dir)
    text = plan_text(m.current)
    # One parse per bronze branch (baseline citations, update citations, update deletes) and one for winners.
    assert text.count("parseJson") == 4


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    m = Mirror.from_folder(spark, small_dir)
    batch = staging.thin_change_log(None, m.updates_bronze).where("ingestion_ts > 1.0e9").select("pmid")
    text = plan_text(batch)
    assert "GreaterThan(ingestion_ts,1.0E9)" in text


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    m = Mirror.from_folder(spark, small_dir)
    cols = ["source_id", "record_id", "file_name", "ingestion_ts", "title", "publication_date"]
    before = sorted(m.current.select(*cols).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        m3 = Mirror.from_folder(spark, small_dir)
        b = m3.baseline_bronze.repartition(5)
        u = m3.updates_bronze.repartition(7)
        after = sorted(cur.build_current(staging.thin_change_log(b, u)).select(*cols).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
    assert marts.knowledge_mart(m.current).count() > 0


def shuffled_columns(df) -> str:
    """The exchanges of a plan with the columns that go into them."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return "\n".join(lines[i + 1] for i, line in enumerate(lines) if "Exchange" in line)


def test_ranking_for_few_fields_shuffles_no_documents(spark, small_dir):
    for job in (jobs.high_watermark, jobs.cdc_hard_delete, jobs.language_filter, reports.citations_per_year):
        text = shuffled_columns(job(spark, small_dir))
        assert "pmid" in text and "raw_data" not in text and "authors" not in text


def test_stored_changes_are_ranked_without_parsing(spark, small_dir, tmp_path):
    store = MirrorStore(spark, str(tmp_path))
    store.baseline.adopt(Mirror.from_folder(spark, small_dir).baseline_bronze)
    winners = latest_per_key(store.changes(), carry=["operation"])
    assert "parse" not in plan_text(winners).lower() and "raw_data" not in plan_text(winners)
    assert "IsNotNull(pmid)" in plan_text(store.baseline.read().where("pmid = '1'"))
