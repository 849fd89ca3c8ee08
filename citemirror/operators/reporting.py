"""Report operators over the change log, the current state and the marts.

All are aggregations with map-side partial aggregation; where a report needs a
distinct count per hot key, it aggregates in stages (finest key first) so that
a key holding a large share of all rows is reduced in every task before it is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citemirror.functions.ids import author_key, mesh_id, uuid5
from citemirror.functions.variant import as_array, doc, text_of, vget
from citemirror.operators.cdc import ORDER
from citemirror.session import materialize, work_root

# The id of an author entry with no name parts ('||'), shared by all collective authors.
EMPTY_AUTHOR_KEY = "||"


def per_language(current: DataFrame) -> DataFrame:
    """language, citations (rows listing it, once per row) and with_abstract, from ``languages`` and ``has_abstract``."""
    langs = current.select(F.explode(F.array_distinct("languages")).alias("language"), "has_abstract")
    return langs.groupBy("language").agg(F.count(F.lit(1)).alias("citations"),
                                         F.count_if("has_abstract").alias("with_abstract"))


def abstract_lengths_by_year(knowledge: DataFrame) -> DataFrame:
    """citations, min/max/mean code points and mean words of abstracts per publication year."""
    x = knowledge.select("publication_year", F.char_length("abstract_text").alias("chars"),
                         F.regexp_count(F.col("abstract_text"), F.lit(r"(?U)\S+")).alias("words"))
    return x.groupBy("publication_year").agg(
        F.count(F.lit(1)).alias("citations"),
        F.min("chars").cast("int").alias("min_chars"),
        F.max("chars").cast("int").alias("max_chars"),
        F.avg("chars").cast("double").alias("mean_chars"),
        F.avg("words").cast("double").alias("mean_words"),
    )


def top_headings(mesh: DataFrame, n: int = 100) -> DataFrame:
    """The n heading ids on the most citations (ties by id), ranked from 1."""
    per_pair = (mesh.where(F.col("mesh_id").isNotNull())
                .groupBy("mesh_id", "source_id").agg(F.min("descriptor_name").alias("descriptor_name")))
    per_id = per_pair.groupBy("mesh_id").agg(F.count(F.lit(1)).alias("citations"),
                                             F.min("descriptor_name").alias("descriptor_name"))
    top = per_id.orderBy(F.desc("citations"), F.asc("mesh_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("citations"), F.asc("mesh_id"))).cast("int")
    return top.select(rank.alias("rank"), "mesh_id", "descriptor_name", "citations")


def _pairs(ids: Column) -> Column:
    """All unordered pairs (a < b) of a sorted, distinct array, as structs."""
    n = F.size(ids)
    return F.flatten(F.transform(
        ids,
        lambda x, i: F.when(
            i + 1 < n,
            F.transform(F.slice(ids, i + 2, n - i - 1), lambda y: F.struct(x.alias("a"), y.alias("b"))),
        ).otherwise(F.array().cast("array<struct<a:string,b:string>>")),
    ))


def heading_ids(current: DataFrame) -> Column:
    """Sorted distinct non-NULL heading ids of each current row."""
    ids = F.transform(as_array(doc(F.col("mesh_terms"))), lambda h: mesh_id(
        vget(h, '$.DescriptorName["@UI"]', "string"), text_of(vget(h, "$.DescriptorName"))))
    return F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.isNotNull())))


def author_ids(current: DataFrame) -> Column:
    """Sorted distinct author ids of each current row, without the empty-name id."""
    ids = F.transform(as_array(doc(F.col("authors"))), lambda a: author_key(
        vget(a, "$.LastName", "string"), vget(a, "$.ForeName", "string"), vget(a, "$.Initials", "string")))
    named = F.filter(ids, lambda k: k != F.lit(EMPTY_AUTHOR_KEY))
    return F.array_sort(F.array_distinct(F.transform(named, lambda k: uuid5(k))))


def co_occurring_pairs(items_per_row: DataFrame, min_shared: int, a: str, b: str) -> DataFrame:
    """Pairs of items appearing together on at least ``min_shared`` rows.

    ``items_per_row`` has one sorted, distinct ``items`` array per row (one
    citation).  Pairs are formed within each row and counted with partial
    aggregation, so a heavy item only raises per-task counters.
    """
    pairs = items_per_row.select(F.explode(_pairs(F.col("items"))).alias("p"))
    counted = pairs.groupBy(F.col("p.a").alias(a), F.col("p.b").alias(b)).agg(F.count(F.lit(1)).alias("citations"))
    return counted.where(F.col("citations") >= min_shared)


def heading_pairs(current: DataFrame, min_shared: int = 5) -> DataFrame:
    rows = current.select(heading_ids(current).alias("items")).where(F.size("items") > 1)
    return co_occurring_pairs(rows, min_shared, "mesh_id_a", "mesh_id_b")


def coauthor_pairs(current: DataFrame, min_shared: int = 2) -> DataFrame:
    rows = current.select(author_ids(current).alias("items")).where(F.size("items") > 1)
    return co_occurring_pairs(rows, min_shared, "author_a", "author_b")


def author_counts(authors: DataFrame) -> DataFrame:
    """citations, positions, first_author and example_last_name per author id."""
    per_cite = authors.groupBy("author_id", "source_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.max((F.col("author_rank") == 1).cast("int")).alias("first"),
        F.min("last_name").alias("last_name"),
    )
    return per_cite.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("citations"),
        F.sum("positions").cast("bigint").alias("positions"),
        F.sum("first").cast("bigint").alias("first_author"),
        F.min("last_name").alias("example_last_name"),
    )


def author_affiliations(current: DataFrame) -> DataFrame:
    """Per (author id, first affiliation): citations and the span of their numeric publication years."""
    from citemirror.functions.dates import publication_year
    from citemirror.functions.entries import first_affiliation
    from citemirror.operators.marts import author_ids_of, explode_author_elements

    rows = current.withColumn("year", publication_year(F.col("pub_year")))
    elements = explode_author_elements(rows, carry=["year"]).withColumn("affiliation", first_affiliation(F.col("a")))
    ids = author_ids_of(elements, carry=["source_id", "year", "affiliation"]).where(F.col("affiliation").isNotNull())
    per_cite = ids.groupBy("author_id", "affiliation", "source_id").agg(F.min("year").alias("year"))
    return per_cite.groupBy("author_id", "affiliation").agg(
        F.count(F.lit(1)).alias("citations"), F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"))


def _distinct_changes(changes: DataFrame) -> DataFrame:
    """Keyed changes with exact repeated bronze rows counted once."""
    return (changes.where(F.col("pmid").isNotNull())
            .select("pmid", "operation", *ORDER).dropDuplicates(["pmid", "operation", *ORDER]))


def revision_history(changes: DataFrame) -> DataFrame:
    """Per PMID: upserts, deletes, files, first/last file and whether its winner is an upsert."""
    ch = _distinct_changes(changes)
    per_file = ch.groupBy("pmid", "file_name").agg(
        F.count_if(F.col("operation") == "upsert").alias("upserts"),
        F.count_if(F.col("operation") == "delete").alias("deletes"),
        F.max(F.struct("ingestion_ts", "record_index", "operation")).alias("w"),
    )
    per_key = per_file.groupBy("pmid").agg(
        F.sum("upserts").cast("bigint").alias("upserts"),
        F.sum("deletes").cast("bigint").alias("deletes"),
        F.count(F.lit(1)).alias("files"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
        F.max(F.struct("file_name", F.col("w.ingestion_ts").alias("ts"), F.col("w.record_index").alias("ix"),
                       F.col("w.operation").alias("op"))).alias("winner"),
    )
    return per_key.select("pmid", "upserts", "deletes", "files", "first_file", "last_file",
                          (F.col("winner.op") == "upsert").alias("live"))


def deleted_keys(changes: DataFrame) -> DataFrame:
    """PMIDs with at least one upsert whose winning change is a delete."""
    keyed = changes.where(F.col("pmid").isNotNull())
    agg = keyed.groupBy("pmid").agg(
        F.max(F.struct(*[F.col(c) for c in ORDER], F.col("operation"))).alias("w"),
        F.max(F.when(F.col("operation") == "upsert", F.col("file_name"))).alias("last_upsert_file"),
    )
    return agg.where(F.col("last_upsert_file").isNotNull() & (F.col("w.operation") == "delete")).select(
        "pmid", F.col("w.file_name").alias("deleted_in"), "last_upsert_file")


def orphan_deletes(changes: DataFrame) -> DataFrame:
    """Deleted PMIDs never carried by a citation: pmid, deletes, first_file."""
    keyed = changes.where(F.col("pmid").isNotNull())
    agg = keyed.groupBy("pmid").agg(
        F.count_if(F.col("operation") == "upsert").alias("upserts"),
        F.count_if(F.col("operation") == "delete").alias("deletes"),
        F.min(F.when(F.col("operation") == "delete", F.col("file_name"))).alias("first_file"),
    )
    return agg.where((F.col("upserts") == 0) & (F.col("deletes") > 0)).select("pmid", "deletes", "first_file")


def shared_values(df: DataFrame, value: str, key: str, count_as: str, list_as: str) -> DataFrame:
    """Non-NULL values held by two or more rows, with the sorted list of their keys."""
    agg = df.where(F.col(value).isNotNull()).groupBy(value).agg(
        F.count(F.lit(1)).alias(count_as), F.array_sort(F.collect_list(key)).alias(list_as))
    return agg.where(F.col(count_as) >= 2)


def file_summary(changes: DataFrame) -> DataFrame:
    """Per (feed, file): upserts, deletes, null_keys, distinct_pmids, first_load, last_load."""
    per_key = changes.groupBy("feed", "file_name", "pmid").agg(
        F.count_if(F.col("operation") == "upsert").alias("upserts"),
        F.count_if(F.col("operation") == "delete").alias("deletes"),
        F.count(F.lit(1)).alias("n"),
        F.min("ingestion_ts").alias("first_load"),
        F.max("ingestion_ts").alias("last_load"),
    )
    return per_key.groupBy("feed", "file_name").agg(
        F.sum("upserts").cast("bigint").alias("upserts"),
        F.sum("deletes").cast("bigint").alias("deletes"),
        F.sum(F.when(F.col("pmid").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_keys"),
        F.count("pmid").alias("distinct_pmids"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )


def repeated_rows(bronze: DataFrame, feed: str) -> DataFrame:
    """(file_name, record_index) stored more than once: copies, loads, same_document."""
    canon = F.to_json(doc(F.col("raw_data")))
    per_load = bronze.groupBy("file_name", "record_index", "ingestion_ts").agg(
        F.count(F.lit(1)).alias("copies"), F.min(canon).alias("lo"), F.max(canon).alias("hi"))
    agg = per_load.groupBy("file_name", "record_index").agg(
        F.sum("copies").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("loads"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return agg.where(F.col("copies") > 1).select(
        F.lit(feed).alias("feed"), "file_name", "record_index", "copies", "loads",
        F.coalesce(F.col("lo") == F.col("hi"), F.lit(False)).alias("same_document"))



def _offsets_by_partition(totals: DataFrame, segment: list[str], value: str) -> DataFrame:
    """Per (segment, spark partition): the sum of ``value`` in earlier spark partitions of the segment.

    ``totals`` holds one row per (segment, partition), so a segment has at most
    as many rows as there are partitions.
    """
    w = Window.partitionBy(*segment).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*segment, "_p", F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint").alias("_off"))


def running_sum(df: DataFrame, segment: list[str], order: list[str], value: str, alias: str,
                partitions: int) -> DataFrame:
    """Running sum of ``value`` in ``order`` within each segment, as a distributed prefix sum.

    Rows are range-partitioned on (segment, order) so a large segment spans
    many tasks; each task sums its own rows, and the totals of earlier tasks
    are added from a table with one row per (segment, task).  No window ever
    holds a whole segment.
    """
    parts = materialize(df.repartitionByRange(partitions, *segment, *order)
                        .withColumn("_p", F.spark_partition_id()))
    w = Window.partitionBy("_p", *segment).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parts.withColumn("_local", F.sum(value).over(w))
    totals = parts.groupBy(*segment, "_p").agg(F.sum(value).alias("_t"))
    offsets = _offsets_by_partition(totals, segment, "_t")
    return (local.join(offsets, [*segment, "_p"])
            .withColumn(alias, (F.col("_local") + F.col("_off")).cast("bigint")).drop("_p", "_local", "_off"))


def positions(df: DataFrame, order: str, alias: str, partitions: int) -> DataFrame:
    """0-based position of each row in ``order`` (unique values), computed without a global window."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint")).withColumn("_all", F.lit(0))
    ranked = running_sum(ones, ["_all"], [order], "_one", alias, partitions)
    return ranked.withColumn(alias, F.col(alias) - 1).drop("_one", "_all")


def out_of_order_files(bronze: DataFrame) -> DataFrame:
    """Files first loaded after some file with a greater name: file_name, first_load, overtaken_by.

    ``overtaken_by`` counts files with a greater name and an earlier first
    load (an inversion count).  Each pair of files is counted at exactly one
    level of a binary split of the name order: at level L, files in the right
    half of a block of 2^(L+1) consecutive names are counted for each file in
    the left half by a running sum in load-time order.  That is O(n log n)
    rows over the per-file table, with no pairwise join and no window over all
    files (positions and running sums are distributed prefix sums).
    """
    spark = bronze.sparkSession
    work_root(spark)
    parts = max(1, spark.sparkContext.defaultParallelism)
    files = bronze.groupBy("file_name").agg(F.min("ingestion_ts").alias("first_load"))
    pos = positions(files, "file_name", "pos", parts)
    n = files.count()
    top_level = max(0, (n - 1).bit_length() - 1) if n > 1 else 0
    per_level = pos.select("file_name", "first_load", "pos",
                           F.explode(F.sequence(F.lit(0), F.lit(top_level))).alias("level"))
    per_level = per_level.select(
        "file_name", "first_load", "level",
        F.expr("shiftright(pos, level + 1)").alias("block"),
        F.expr("shiftright(pos, level) % 2").cast("bigint").alias("side"),
    )
    counted = running_sum(per_level, ["level", "block"], ["first_load", "side"], "side",
                          "later_names_loaded_before", parts)
    agg = (counted.where(F.col("side") == 0).groupBy("file_name", "first_load")
           .agg(F.sum("later_names_loaded_before").cast("bigint").alias("overtaken_by")))
    return agg.where(F.col("overtaken_by") > 0)
