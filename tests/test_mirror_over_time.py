"""A mirror over many runs: resumed loads, older versions that come later, physical deletes, marts at a fixed place.

All citations are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest
from citemirror.plans import history_jobs
from citemirror.plans.inputs import Mirror
from citemirror.plans.pipeline import publish_daily_changes, refresh_mirror
from tests.test_history import delete


def citation(pmid: int, title: str, year: int = 2001) -> str:
    return (f"<MedlineCitation><PMID>{pmid}</PMID><Article><Journal><JournalIssue><PubDate><Year>{year}</Year></PubDate></JournalIssue>"
            f"</Journal><ArticleTitle>{title}</ArticleTitle><Abstract><AbstractText>On {title}.</AbstractText></Abstract>"
            "<Language>eng</Language></Article></MedlineCitation>")


def titles(df) -> dict[str, str]:
    return {r.source_id: r.title for r in df.collect()}


def stored_text(spark, *folders: str) -> list[str]:
    """All titles in any file below the folders, superseded or not."""
    return [r.title for f in folders for r in spark.read.option("recursiveFileLookup", "true").schema("title string").parquet(f).collect() if r.title]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_changes_add_up(spark, data_root, folder):
    changes = history_jobs.publish_daily_changes(spark, f"{data_root}/{folder}").collect()
    assert len({(r.file_name, r.source_id) for r in changes}) == len(changes) > 0
    assert {r.action for r in changes} == {"insert", "update", "delete"}


def test_many_runs_end_in_a_full_build(spark, small_dir, tmp_path):
    last, m = {}, Mirror.from_folder(spark, small_dir)
    for r in sorted(history_jobs.operate_mirror(spark, small_dir).collect(), key=lambda r: r.run):
        last[r.relation] = (r.rows, last.get(r.relation, (0, 0))[1] + r.added - r.removed)
    built = {"current_citations": m.current, "knowledge": m.knowledge(), "authors": m.authors, "mesh": m.mesh}
    assert last == {n: (df.count(), df.select("source_id").distinct().count()) for n, df in built.items()}
