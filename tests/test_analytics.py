"""Analytical operators against brute-force answers on small rows built here."""

from __future__ import annotations

import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from citemirror.operators import graph, indexing, reporting, similarity, sketches

WORDS = [f"w{i}" for i in range(400)]


def make_text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def shingle_set(text: str, k: int = 5) -> set[str]:
    w = text.lower().split()
    return {" ".join(w[i:i + k]) for i in range(len(w) - k + 1)}


def brute_pairs(docs: dict[str, str], threshold: float) -> dict[tuple[str, str], float]:
    sets = {k: shingle_set(t) for k, t in docs.items() if len(t.split()) >= 20}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        j = inter / (len(sets[a]) + len(sets[b]) - inter)
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(7)
    docs = {}
    for i in range(60):
        docs[f"d{i:03d}"] = make_text(rng, rng.randint(15, 120))
    base = make_text(rng, 200)
    for i in range(5):  # exact copies
        docs[f"c{i}"] = base
    words = base.split()
    for i in range(4):  # near copies: one word changed near the end
        w = list(words)
        w[-(i + 1)] = "zz"
        docs[f"n{i}"] = " ".join(w)
    docs["short"] = "too short to count"
    df = spark.createDataFrame(list(docs.items()), "k string, text string")
    got = {(r["source_a"], r["source_b"]): r["similarity"]
           for r in similarity.near_duplicates(df, "k", "text", threshold=0.9).collect()}
    want = brute_pairs(docs, 0.9)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_components_match_union_find(spark):
    rng = random.Random(3)
    groups = [sorted({f"a{rng.randint(0, 80):02d}" for _ in range(rng.randint(1, 4))}) for _ in range(60)]
    groups.append([f"a{i:02d}" for i in range(90, 99)])  # one large clique
    df = spark.createDataFrame([(g,) for g in groups], "items array<string>")
    nodes = df.select(F.explode("items").alias("id"))
    got = {r["id"]: r["component"] for r in graph.connected_components(nodes, graph.star_edges(df)).collect()}
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for g in groups:
        for x in g[1:]:
            ra, rb = find(g[0]), find(x)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for g in groups:
        for x in g:
            members.setdefault(find(x), []).append(x)
    want = {x: min(v) for v in members.values() for x in v}
    assert got == want


def test_chain_converges(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(64)], "src string, dst string")
    nodes = edges.select(F.col("src").alias("id")).union(edges.select("dst"))
    comps = graph.connected_components(nodes, edges).select("component").distinct().collect()
    assert [r["component"] for r in comps] == ["n000"]


def test_distinct_sketch_exact_when_small_and_close_when_large(spark):
    small = spark.range(0, 5000).select((F.col("id") % 50).alias("g"), (F.col("id") % 37).cast("string").alias("v"))
    got = {r["g"]: r["n"] for r in sketches.approx_distinct_by(small, "g", "v", "n").collect()}
    exact = {r["g"]: r["n"] for r in small.groupBy("g").agg(F.countDistinct("v").alias("n")).collect()}
    assert got == exact
    big = spark.range(0, 300000).select(F.lit(1).alias("g"), F.col("id").cast("string").alias("v"))
    est = sketches.approx_distinct_by(big, "g", "v", "n").first()["n"]
    assert abs(est - 300000) / 300000 < 0.05


def test_heavy_hitters_bounds(spark):
    rows = [("hot",)] * 3000 + [("warm",)] * 300 + [("cool",)] * 40 + [(f"x{i}",) for i in range(20000)]
    df = spark.createDataFrame(rows, "item string")
    n = len(rows)
    got = {r["item"]: r["estimate"] for r in sketches.heavy_hitters(df, "item").collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.005 * n and abs(got["warm"] - 300) <= 0.005 * n


def test_quantiles_rank_error(spark):
    rng = random.Random(1)
    vals = [rng.randint(0, 10000) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "length int")
    s = sorted(vals)
    for r in sketches.approx_quantiles(df, "length", [0.25, 0.5, 0.75, 0.99]).collect():
        lo = sum(1 for v in s if v < r["length"])
        hi = sum(1 for v in s if v <= r["length"])
        target = r["q"] * len(s)
        assert lo - 0.01 * len(s) <= target <= hi + 0.01 * len(s)


def test_out_of_order_files_brute_force(spark):
    rng = random.Random(5)
    files = [(f"f{i:03d}.xml.gz", float(i) + (rng.choice([0, 0, 0, 30]) if i % 3 else 0)) for i in range(50)]
    rows = [(name, j, ts + j * 1e-3, "{}") for name, ts in files for j in range(2)]
    df = spark.createDataFrame(rows, "file_name string, record_index long, ingestion_ts double, raw_data string")
    got = {r["file_name"]: r["overtaken_by"] for r in reporting.out_of_order_files(df).collect()}
    first = {name: ts for name, ts in files}
    want = {}
    for a in first:
        n = sum(1 for b in first if b > a and first[b] < first[a])
        if n:
            want[a] = n
    assert got == want


def test_heading_model_beats_frequency_baseline(spark):
    rng = random.Random(11)
    topics = {f"H{t}": [f"topic{chr(97 + t)}{chr(97 + i)}" for i in range(8)] for t in range(12)}
    rows, labels = [], []
    for d in range(600):
        hs = rng.sample(sorted(topics), 2)
        text = " ".join(rng.choice(topics[h]) for h in hs for _ in range(6)) + " " + make_text(rng, 10)
        rows.append((f"s{d:04d}", text))
        labels += [(f"s{d:04d}", h) for h in hs]
    docs = spark.createDataFrame(rows, "source_id string, text string").withColumn(
        "test", indexing.held_out(F.col("source_id")))
    lab = spark.createDataFrame(labels, "source_id string, mesh_id string")
    toks = indexing.doc_tokens(docs, "source_id", "text")
    train_ids, test_ids = docs.where(~F.col("test")), docs.where(F.col("test"))
    model = indexing.train(toks.join(train_ids, "source_id", "left_semi"), lab.join(train_ids, "source_id", "left_semi"),
                           "source_id", "mesh_id")
    test_labels = lab.join(test_ids, "source_id", "left_semi")
    sugg = indexing.suggest(model, toks.join(test_ids, "source_id", "left_semi"), "source_id", "mesh_id", k=2)
    got = indexing.evaluate(sugg, test_labels, "source_id", "mesh_id")
    base = indexing.evaluate(indexing.frequency_baseline(lab.join(train_ids, "source_id", "left_semi"),
                                                         test_labels, "source_id", "mesh_id", k=2),
                             test_labels, "source_id", "mesh_id")
    assert got["precision"] > 0.8 and got["precision"] > base["precision"] + 0.5


@pytest.mark.parametrize("slice_tokens", [indexing.SLICE, 2])
def test_heading_votes_match_plain_python(spark, monkeypatch, slice_tokens):
    """Every word and heading counts: common words, headings with one citation, and texts of unknown words."""
    monkeypatch.setattr(indexing, "SLICE", slice_tokens)
    rng = random.Random(12)
    docs = {f"d{i:02d}": {"common", rng.choice(["red", "blue"]), f"word{rng.randrange(12)}"} for i in range(40)} | {"rare": {"common", "unique"}}
    heads = {d: {"H" + max(t), "Hall"} if rng.random() < 0.8 else {"Hall"} for d, t in docs.items()} | {"rare": {"Hrare"}}
    asked = {"q1": {"common", "unique"}, "q2": {"never", "seen"}, "q3": {"red", "word3", "never"}, "q4": {"common"}}
    table = lambda sets, column: spark.createDataFrame([(d, x) for d, xs in sets.items() for x in xs], f"id string, {column} string")
    got = indexing.suggest(indexing.train(table(docs, "token"), table(heads, "h"), "id", "h").cache(), table(asked, "token"), "id", "h", k=4).collect()

    n, share = len(docs), {h: sum(h in x for x in heads.values()) / len(docs) for h in set().union(*heads.values())}
    expected = {}
    for d, tokens in asked.items():
        known = [t for t in tokens if any(t in x for x in docs.values())]
        scores = {}
        for h, p in share.items():
            scores[h] = 0 if known else p
            for t in known:
                having = [x for x in docs if t in docs[x]]
                both, chance = sum(h in heads[x] for x in having), p * len(having)
                vote = p + (both - chance) / (len(having) + 2) if both > chance + 2 * math.sqrt(chance) else p
                scores[h] += math.log((n + 1) / len(having)) * vote
        for rank, h in enumerate(sorted(scores, key=lambda h: (-round(scores[h], 12), h))[:4], 1):
            expected[d, rank] = (h, pytest.approx(scores[h]))
    assert {(r["id"], r["rank"]): (r["h"], r["score"]) for r in got} == expected
    assert "Hrare" in [expected["q1", rank][0] for rank in (1, 2)] and expected["q2", 1][0] == "Hall"


def test_headings_of_more_citations_take_more_tasks_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(indexing, "SLICE", 50)
    asked = spark.range(1000).selectExpr("concat('q', id % 250) AS id", "concat('w', id % 7) AS token")
    model = spark.createDataFrame([("w1", "Ha", 0.5), ("w1", None, 2.0), (None, "Ha", 0.1), (None, "Hb", 0.2)], "token string, h string, weight double")
    suggested = indexing.suggest(model, asked, "id", "h", k=2)
    plan = suggested._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression .*, 20\n", plan) and plan.count("Range (") == 1
    assert suggested.count() == 500
