"""Named analytical jobs: sketches, near-duplicate abstracts and co-author components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemirror.functions.dates import publication_year
from citemirror.operators import graph, indexing, marts, reporting, similarity, sketches, staging
from citemirror.plans.inputs import Mirror
from citemirror.session import materialize, work_root


def approx_distinct_authors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct author ids per publication year among English citations with abstracts.

    The knowledge mart and the authors mart both derive from the current
    state, so their join on source_id is the knowledge rows' own author lists
    and no shuffle join is needed.
    """
    m = Mirror.from_folder(spark, data_dir)
    k = marts.language_filter(marts.abstract_filter(m.current), marts.DEFAULT_LANGUAGE)
    k = k.withColumn("publication_year", publication_year(F.col("pub_year")))
    ids = marts.author_ids_of(marts.explode_author_elements(k, carry=["publication_year"]), carry=["publication_year"])
    return sketches.approx_distinct_by(ids, "publication_year", "author_id", "authors")


def approx_top_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headings holding more than 1% of all heading rows, with estimated counts (bounded memory)."""
    return sketches.heavy_hitters(Mirror.from_folder(spark, data_dir).mesh.select("mesh_id"), "mesh_id")


def approx_abstract_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of abstract length in the knowledge mart."""
    k = Mirror.from_folder(spark, data_dir).knowledge()
    lengths = k.select(F.char_length("abstract_text").alias("length"))
    return sketches.approx_quantiles(lengths, "length", [0.25, 0.5, 0.75, 0.99])


def approx_distinct_pmids_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct PMIDs touched by each update file."""
    changes = staging.thin_change_log(None, Mirror.from_folder(spark, data_dir).updates_bronze)
    return sketches.approx_distinct_by(changes.where(F.col("pmid").isNotNull()), "file_name", "pmid", "pmids")


def near_duplicate_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current citations whose abstracts are near copies (5-word shingle Jaccard >= 0.9)."""
    work_root(spark)
    # Signatures and exact verification both read the abstracts; materialise them once.
    abstracts = materialize(Mirror.from_folder(spark, data_dir).current.where(F.col("abstract_text").isNotNull())
                            .select("source_id", "abstract_text"))
    return similarity.near_duplicates(abstracts, "source_id", "abstract_text")


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of author ids linked by shared current citations; label = smallest id."""
    work_root(spark)
    current = Mirror.from_folder(spark, data_dir).current
    groups = current.select(reporting.author_ids(current).alias("items"))
    nodes = groups.select(F.explode("items").alias("author_id"))
    comps = graph.connected_components(nodes, graph.star_edges(groups), node="author_id")
    return comps.select("author_id", "component")


def _indexing_inputs(spark: SparkSession, data_dir: str):
    work_root(spark)
    current = materialize(Mirror.from_folder(spark, data_dir).current)
    labels = marts.mesh_mart(current).where(F.col("mesh_id").isNotNull()).select("source_id", "mesh_id").distinct()
    docs = current.select("source_id", "title", "abstract_text", indexing.held_out(F.col("source_id")).alias("test"))
    toks = indexing.doc_tokens(docs, "source_id", "title", "abstract_text")
    split = docs.select("source_id", "test")
    train_labels = labels.join(split.where(~F.col("test")), "source_id", "left_semi")
    test_labels = labels.join(split.where(F.col("test")), "source_id", "left_semi")
    train_toks = toks.join(split.where(~F.col("test")), "source_id", "left_semi")
    test_toks = toks.join(split.where(F.col("test")), "source_id", "left_semi")
    return train_labels, test_labels, train_toks, test_toks


def mesh_indexing_model(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Heading suggestions for held-out current citations from a model trained on the rest.

    Columns: source_id, rank, mesh_id, score, assigned (the heading is
    actually on the citation).
    """
    train_labels, test_labels, train_toks, test_toks = _indexing_inputs(spark, data_dir)
    model = materialize(indexing.train(train_toks, train_labels, "source_id", "mesh_id"))
    sugg = indexing.suggest(model, test_toks, "source_id", "mesh_id", k)
    truth = test_labels.withColumn("assigned", F.lit(True))
    return sugg.join(truth, ["source_id", "mesh_id"], "left").select(
        "source_id", "rank", "mesh_id", "score", F.coalesce("assigned", F.lit(False)).alias("assigned"))


def mesh_indexing_evaluation(spark: SparkSession, data_dir: str, k: int = 5) -> dict[str, dict[str, float]]:
    """Held-out precision and recall of the model and of the most-frequent-headings baseline."""
    train_labels, test_labels, train_toks, test_toks = _indexing_inputs(spark, data_dir)
    model = materialize(indexing.train(train_toks, train_labels, "source_id", "mesh_id"))
    sugg = materialize(indexing.suggest(model, test_toks, "source_id", "mesh_id", k))
    base = indexing.frequency_baseline(train_labels, test_labels.select("source_id"), "source_id", "mesh_id", k)
    return {"model": indexing.evaluate(sugg, test_labels, "source_id", "mesh_id"),
            "baseline": indexing.evaluate(base, test_labels, "source_id", "mesh_id")}


def mesh_indexing_quality(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Held-out precision and recall at k of the heading model and of the most-frequent-headings baseline."""
    scores = mesh_indexing_evaluation(spark, data_dir, k)
    rows = [(name, k, m["precision"], m["recall"], int(m["suggested"]), int(m["actual"]))
            for name, m in scores.items()]
    return spark.createDataFrame(rows, "method string, k int, precision double, recall double, suggested bigint, "
                                       "actual bigint")
