"""Sketch-based reports stay within their error bounds against exact answers on the mirror tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from citemirror.operators import staging
from citemirror.plans import analytics_jobs
from citemirror.plans.inputs import Mirror


def test_distinct_pmids_per_file(spark, small_dir):
    got = {r["file_name"]: r["pmids"] for r in analytics_jobs.approx_distinct_pmids_per_file(spark, small_dir).collect()}
    changes = staging.thin_change_log(None, Mirror.from_folder(spark, small_dir).updates_bronze)
    exact = {r["file_name"]: r["n"] for r in changes.where(F.col("pmid").isNotNull())
             .groupBy("file_name").agg(F.countDistinct("pmid").alias("n")).collect()}
    assert set(got) == set(exact)
    for f, n in exact.items():
        assert got[f] == n if n < 100 else abs(got[f] - n) <= 0.05 * n


def test_distinct_authors_per_year(spark, small_dir):
    got = {r["publication_year"]: r["authors"]
           for r in analytics_jobs.approx_distinct_authors_per_year(spark, small_dir).collect()}
    m = Mirror.from_folder(spark, small_dir)
    k = m.knowledge().select("source_id", "publication_year")
    exact = {r["publication_year"]: r["n"] for r in m.authors.join(k, "source_id")
             .groupBy("publication_year").agg(F.countDistinct("author_id").alias("n")).collect()}
    assert set(got) == set(exact)
    close = sum(1 for y, n in exact.items() if (got[y] == n if n < 100 else abs(got[y] - n) <= 0.05 * n))
    assert close >= 0.95 * len(exact)


def test_top_descriptors_bounds(spark, small_dir):
    got = {r["mesh_id"]: r["estimate"] for r in analytics_jobs.approx_top_descriptors(spark, small_dir).collect()}
    mesh = Mirror.from_folder(spark, small_dir).mesh.where(F.col("mesh_id").isNotNull())
    counts = {r["mesh_id"]: r["count"] for r in mesh.groupBy("mesh_id").count().collect()}
    n = sum(counts.values())
    assert {m for m, c in counts.items() if c > 0.01 * n} <= set(got)
    assert not {m for m in got if counts[m] < 0.005 * n}
    assert all(abs(got[m] - counts[m]) <= 0.005 * n for m in got)


def test_length_quantiles_rank_error(spark, small_dir):
    rows = analytics_jobs.approx_abstract_length_quantiles(spark, small_dir).collect()
    lengths = sorted(r[0] for r in Mirror.from_folder(spark, small_dir).knowledge()
                     .select(F.char_length("abstract_text")).collect())
    total = len(lengths)
    for r in rows:
        lo = sum(1 for v in lengths if v < r["length"])
        hi = sum(1 for v in lengths if v <= r["length"])
        assert lo - 0.01 * total <= r["q"] * total <= hi + 0.01 * total


def test_near_duplicate_abstracts_against_all_pairs(spark, small_dir):
    import itertools
    import re

    got = {(r["source_a"], r["source_b"]) for r in analytics_jobs.near_duplicate_abstracts(spark, small_dir).collect()}
    texts = {r["source_id"]: r["abstract_text"] for r in Mirror.from_folder(spark, small_dir).current
             .where(F.col("abstract_text").isNotNull()).select("source_id", "abstract_text").collect()}
    sets = {}
    for k, t in texts.items():
        w = re.findall(r"\S+", t.lower())
        if len(w) >= 20:
            sets[k] = {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}
    want = set()
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        if inter / (len(sets[a]) + len(sets[b]) - inter) >= 0.9:
            want.add((a, b))
    assert got == want


def test_coauthor_components_against_union_find(spark, small_dir):
    from citemirror.operators.reporting import EMPTY_AUTHOR_KEY
    from citemirror.functions.ids import uuid5

    got = {r["author_id"]: r["component"] for r in analytics_jobs.coauthor_components(spark, small_dir).collect()}
    authors = Mirror.from_folder(spark, small_dir).authors
    empty = spark.range(1).select(uuid5(F.lit(EMPTY_AUTHOR_KEY))).first()[0]
    groups: dict[str, set[str]] = {}
    for r in authors.where(F.col("author_id") != empty).select("source_id", "author_id").collect():
        groups.setdefault(r["source_id"], set()).add(r["author_id"])
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for ids in groups.values():
        ids = sorted(ids)
        for x in ids[1:]:
            ra, rb = find(ids[0]), find(x)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for ids in groups.values() for x in ids}
    assert got == {x: find(x) for x in nodes}
