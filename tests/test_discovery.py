"""Hidden connections and saved-search alerts on small cases built here."""

from __future__ import annotations

# The landing files, PMIDs and searches below are made up for the test.

import gzip
import random
from collections import Counter

import pytest

from citemirror.operators import discovery
from citemirror.plans.pipeline import MirrorStore
from citemirror.streaming import alerts, landing


@pytest.mark.parametrize("size", [discovery.BLOCK, 5])
def test_hidden_links_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(discovery, "BLOCK", size)
    rng = random.Random(8)
    links = {(a, b) for a, b in ((rng.choice("abcdefghijklmnopqrst"), rng.choice("abcdefghijklmnopqrst")) for _ in range(45)) if a != b}
    links |= {("hub", x) for x in "abcdefghijklmnopqrst"} | {("x1", "x2")}
    links |= {(b, a) for a, b in links}
    near = {a: {y for x, y in links if x == a} for a, _ in links}
    expected = set()
    for a in near:
        bridges = Counter(c for b in near[a] for c in near[b] if c != a and c not in near[a])
        expected |= {(a, c, n) for c, n in sorted(bridges.items(), key=lambda x: (-x[1], x[0]))[:3]}
    got = discovery.hidden_links(spark.createDataFrame([*links], "a string, b string"), k=3).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def write_file(folder, name, titles):
    body = "".join(f"<MedlineCitation><PMID>{p}</PMID><Article><ArticleTitle>{t}</ArticleTitle></Article></MedlineCitation>" for p, t in titles)
    (folder / name).write_bytes(gzip.compress(f"<PubmedArticleSet>{body}</PubmedArticleSet>".encode()))


def test_each_search_alerts_once_per_new_citation(spark, tmp_path):
    land = tmp_path / "updatefiles"
    land.mkdir()
    searches = spark.createDataFrame([("Heart, failure",), ("failure heart",), ("lung",), ("...",), ("heart absent",)], "search string")
    known = spark.createDataFrame([("1",)], "pmid string")

    def run():
        """One run as from a new process: nothing is carried over but the stored tables."""
        handler = alerts.AlertingIngest(MirrorStore(spark, str(tmp_path / "mirror")).updates, relative=False, searches=searches, known=known,
                                        path=str(tmp_path / "alerts"))
        landing.run_stream(landing.landing_files(spark, str(land)), handler, str(tmp_path / "checkpoint")).awaitTermination()
        return handler, sorted(tuple(r) for r in handler.alerts().collect())

    write_file(land, "u1.xml.gz", [(1, "heart failure"), (2, "Failure of the HEART"), (3, "heart"), (3, "failure")])
    first = [("Heart, failure", "2", "u1.xml.gz"), ("failure heart", "2", "u1.xml.gz")]
    assert run()[1] == first
    write_file(land, "u2.xml.gz", [(2, "heart failure and lung"), (4, "kidney")])
    write_file(land, "u3.xml.gz", [(2, "lung"), (4, "lung")])
    both = sorted([*first, ("lung", "2", "u2.xml.gz"), ("lung", "4", "u3.xml.gz")])
    handler, got = run()
    assert got == both
    # A failure after the load and before its alerts: the batch comes again, finds its file loaded, and still alerts.
    write_file(land, "u4.xml.gz", [(5, "lung"), (2, "lung")])
    files = spark.read.format("binaryFile").load(str(land)).withColumnRenamed("modificationTime", "modification_time")
    landing.BronzeIngest.__call__(handler, files, 2)
    assert run()[1] == sorted([*both, ("lung", "5", "u4.xml.gz")])
    handler(files, 2)
    assert handler.alerts().count() == 5
