"""The people behind name-based author ids, told apart by shared co-authors and affiliations.

An author id is a hash of a name, so namesakes share it.  Mentions of one id are
linked when they give the same affiliation or share a co-author; what hangs
together is one person.  Mentions with something in common are linked to the
first of them, not to each other, and ids mentioned once take no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemirror.functions.ids import author_id
from citemirror.operators.graph import component_labels
from citemirror.session import materialize

_SEPARATOR = "\u0001"  # sorts before all characters of an id, so nodes sort by id and then by rank


def split_namesakes(authors: DataFrame) -> DataFrame:
    """source_id, author_rank, author_id, person_id for every mention with a name in an authors mart.

    ``person_id`` is the person's first mention, by ``source_id`` as text and
    then by rank, written ``source_id:author_rank``.  Affiliations are compared
    exactly and a NULL one links nothing.
    """
    nameless = author_id(F.lit(""), F.lit(""), F.lit(""))
    node = F.concat("source_id", F.lit(_SEPARATOR), F.lpad(F.col("author_rank").cast("string"), 10, "0"))
    mentions = materialize(authors.where(F.col("author_id") != nameless)
                           .select("source_id", "author_rank", "author_id", "affiliation", node.alias("node")), "namesakes")
    repeated = mentions.groupBy("author_id").count().where(F.col("count") > 1).select("author_id", F.lit(True).alias("again"))
    citations = mentions.join(repeated, "author_id", "left").groupBy("source_id").agg(
        F.collect_list(F.when(F.col("again"), F.struct("author_id", "affiliation", "node"))).alias("mentions"),
        F.collect_set(F.when(F.col("again"), F.col("author_id"))).alias("others"),
        (F.min("author_id") != F.max("author_id")).alias("joint"))
    trait = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    own = F.array_compact(F.array(F.when(F.col("affiliation").isNotNull(), trait("affiliation", F.col("affiliation"))),
                                  F.when(F.col("joint"), trait("citation", F.col("source_id")))))
    shared = F.transform(F.filter("others", lambda other: other != F.col("author_id")), lambda other: trait("author", other))
    traits = materialize(citations.select("source_id", "others", "joint", F.inline("mentions"))
                         .select("author_id", "node", F.explode(F.concat(own, shared)).alias("trait")), "namesakes")
    first = (traits.groupBy("author_id", "trait").agg(F.min("node").alias("src"), F.count("*").alias("n"))
             .where(F.col("n") > 1).drop("n"))
    labels = component_labels(traits.join(first, ["author_id", "trait"]).select("src", F.col("node").alias("dst")))
    person = F.regexp_replace(F.coalesce("component", "node"), f"{_SEPARATOR}0*", ":")
    return mentions.join(labels.withColumnRenamed("id", "node"), "node", "left").select(
        "source_id", "author_rank", "author_id", person.alias("person_id"))
