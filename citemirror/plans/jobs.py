"""Named jobs over a mirror data folder: staging, current state, marts and CDC.

Every job takes a session and the folder holding the bronze tables and
returns a DataFrame.  Jobs that publish a table (the current state, the
knowledge mart) write it under the session's work folder and return what was
written.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citemirror.functions import dates, entries, fields
from citemirror.functions.ids import author_id, mesh_id, uuid5
from citemirror.functions.variant import as_array, doc, vget, with_document
from citemirror.operators import cdc, marts, quality, staging
from citemirror.operators import current as cur
from citemirror.plans.inputs import Mirror
from citemirror.plans.pipeline import Report, publish_mart
from citemirror.session import materialize, work_root
from citemirror.sources.tables import read_table, staged

KEY_COLS = ["file_name", "record_index", "ingestion_ts"]
LOG = logging.getLogger("citemirror")


# ---------------------------------------------------------------- extraction

def _citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation rows of both bronze tables with the parsed document ``d``."""
    m = Mirror.from_folder(spark, data_dir)
    both = m.baseline_bronze.unionByName(m.updates_bronze)
    p = with_document(both.select(*KEY_COLS, "raw_data")).drop("raw_data")
    return p.where(fields.record_type(F.col("d")) == "citation")


def _extract(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    d = F.col("d")
    return _citations(spark, data_dir).select(*KEY_COLS, fields.pmid(d).alias("pmid"), *cols)


def extract_pmid(spark: SparkSession, data_dir: str) -> DataFrame:
    """PMID text of every citation record (version attribute ignored, never cast)."""
    return _extract(spark, data_dir)


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article title of every citation record; a repeated title gives NULL."""
    return _extract(spark, data_dir, fields.title(F.col("d")).alias("title"))


def extract_abstract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One abstract text per citation record from plain, labelled or multi-section abstracts."""
    return _extract(spark, data_dir, fields.abstract_text(F.col("d")).alias("abstract_text"))


def extract_pub_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication year text from Year, else the first four digits of the free-text date."""
    return _extract(spark, data_dir, fields.pub_year(F.col("d")).alias("pub_year"))


def extract_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, day and free-text date of each citation's publication date, unchanged."""
    d = F.col("d")
    return _extract(spark, data_dir, fields.pub_month(d).alias("pub_month"), fields.pub_day(d).alias("pub_day"),
                    fields.medline_date(d).alias("medline_date"))


def extract_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author list and heading list as JSON text, languages as a string list."""
    d = F.col("d")
    return _extract(spark, data_dir, fields.authors_json(d).alias("authors"),
                    fields.mesh_terms_json(d).alias("mesh_terms"), fields.languages(d).alias("languages"))


def extract_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """DOI: text of the first electronic location id typed exactly 'doi'."""
    return _extract(spark, data_dir, fields.doi(F.col("d")).alias("doi"))


def record_type_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (feed, record type) over both bronze tables, repeats counted."""
    m = Mirror.from_folder(spark, data_dir)
    parts = [staging.record_types(m.baseline_bronze).withColumn("feed", F.lit("baseline")),
             staging.record_types(m.updates_bronze).withColumn("feed", F.lit("updates"))]
    return (parts[0].unionByName(parts[1]).groupBy("feed", "record_type")
            .agg(F.count(F.lit(1)).alias("records")))


# ------------------------------------------------------------------- staging

def stage_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every citation record of either feed as an upsert change with its fields."""
    m = Mirror.from_folder(spark, data_dir)
    return staging.stage_upserts(m.baseline_bronze, staging.BASELINE_FEED).unionByName(
        staging.stage_upserts(m.updates_bronze, staging.UPDATES_FEED))


def explode_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delete change per PMID listed in the update feed's delete records."""
    return staging.explode_deletes(Mirror.from_folder(spark, data_dir).updates_bronze)


def stage_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All changes of the update feed: upserts and per-PMID deletes."""
    return staging.stage_updates(Mirror.from_folder(spark, data_dir).updates_bronze)


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log over both feeds, duplicates and NULL keys kept."""
    return Mirror.from_folder(spark, data_dir).change_log


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (feed, operation): changes kept and dropped for lack of a PMID."""
    return staging.null_key_summary(Mirror.from_folder(spark, data_dir).thin_changes)


# ----------------------------------------------------------- ranking and CDC

def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning change per PMID (file name, then load time, then position), with the change count."""
    m = Mirror.from_folder(spark, data_dir)
    return cdc.latest_per_key(m.thin_changes.select("pmid", "operation", *KEY_COLS), "pmid",
                              carry=["operation"], count_as="changes").select(
        "pmid", "operation", "file_name", "ingestion_ts", "record_index", "changes")


def live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """PMIDs whose winning change is an upsert, with the winner's position."""
    m = Mirror.from_folder(spark, data_dir)
    w = cdc.latest_per_key(m.thin_changes.select("pmid", "operation", *KEY_COLS), "pmid", carry=["operation"])
    return cdc.live_records(w).select("pmid", "file_name", "ingestion_ts", "record_index")


def _publish_current(spark: SparkSession, current: DataFrame) -> DataFrame:
    """Write the current state, check it, and return the written rows."""
    name = "current_citations"
    rows, seen = quality.counting(current.select(*cur.CURRENT_COLUMNS), name)
    written = materialize(rows, name)
    quality.enforce(quality.run_checks({name: written}, [name], {name: seen}))
    return written


def build_current_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the current state, written as a new snapshot after its checks pass."""
    return _publish_current(spark, Mirror.from_folder(spark, data_dir).current)


def record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version-5 UUID of every distinct PMID in the change log."""
    m = Mirror.from_folder(spark, data_dir)
    ids = m.thin_changes.where(F.col("pmid").isNotNull()).select("pmid").distinct()
    return ids.select("pmid", uuid5(F.col("pmid")).alias("record_id"))


def publication_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date built from each distinct combination of date parts among upserts."""
    parts = Mirror.from_folder(spark, data_dir).upserts.select("pub_year", "pub_month", "pub_day", "medline_date")
    return parts.distinct().select(
        "*", dates.publication_date(F.col("pub_year"), F.col("pub_month"), F.col("pub_day"), F.col("medline_date"))
        .alias("publication_date"))


def publication_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer year for each distinct year text among upserts (digits only)."""
    years = Mirror.from_folder(spark, data_dir).upserts.select("pub_year").distinct()
    return years.select("pub_year", dates.publication_year(F.col("pub_year")).alias("publication_year"))


def _stored_baseline_state(m: Mirror) -> DataFrame:
    return cur.build_current(staging.thin_change_log(m.baseline_bronze, None))


def _stored_fields(m: Mirror, *columns: str) -> DataFrame:
    """The state built from the baseline alone, with only these fields."""
    return cur.current_fields(staging.stage_upserts(m.baseline_bronze, staging.BASELINE_FEED), *columns)


def _update_changes(m: Mirror) -> DataFrame:
    return staging.thin_change_log(None, m.updates_bronze)


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest load time in the state built from the baseline alone, or 0.0."""
    return cdc.high_watermark(_stored_fields(Mirror.from_folder(spark, data_dir)))


def changes_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update changes strictly newer than the stored state's watermark."""
    m = Mirror.from_folder(spark, data_dir)
    w = cur.watermark_of(_stored_fields(m))
    return cdc.changes_since(_update_changes(m), w).select("file_name", "record_index", "ingestion_ts", "pmid",
                                                           "operation")


def _batch_winners(m: Mirror, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The stored state and the winners of the update changes since, both with only these fields."""
    state = _stored_fields(m, *columns)
    since = cdc.changes_since(staging.stage_updates(m.updates_bronze), cur.watermark_of(_stored_fields(m)))
    return state, cdc.latest_per_key(since.select("pmid", "operation", *KEY_COLS, *columns))


def cdc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows replaced or inserted by the batch's upsert winners; deletes ignored."""
    state, winners = _batch_winners(Mirror.from_folder(spark, data_dir), "title")
    rows = cdc.live_records(winners).select(F.col("pmid").alias("source_id"), "file_name", "ingestion_ts", "title")
    return cdc.apply_upserts(state, winners, upsert_rows=rows)


def cdc_hard_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows except those whose batch winner is a delete."""
    return cdc.apply_deletes(*_batch_winners(Mirror.from_folder(spark, data_dir)))


def _incremental(m: Mirror) -> DataFrame:
    """State stored from the baseline, refreshed once with the update changes; only the refreshed state is kept."""
    with staged(_stored_baseline_state(m), "baseline_state") as stored:
        return materialize(cur.refresh(stored, _update_changes(m)), "current_citations")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline-built state refreshed with update changes past its watermark, as a new snapshot."""
    return _incremental(Mirror.from_folder(spark, data_dir))


def incremental_matches_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """PMIDs where the incrementally refreshed state and a full rebuild disagree."""
    m = Mirror.from_folder(spark, data_dir)
    inc = _incremental(m)
    full = m.current
    a = inc.select("source_id", F.col("file_name").alias("incremental_file"),
                   F.col("ingestion_ts").alias("a_ts"), F.col("record_id").alias("a_id"))
    b = full.select("source_id", F.col("file_name").alias("full_file"),
                    F.col("ingestion_ts").alias("b_ts"), F.col("record_id").alias("b_id"))
    j = a.join(b, "source_id", "full_outer")
    differs = (F.col("a_id").isNull() | F.col("b_id").isNull()
               | ~F.col("incremental_file").eqNullSafe(F.col("full_file"))
               | ~F.col("a_ts").eqNullSafe(F.col("b_ts")) | ~F.col("a_id").eqNullSafe(F.col("b_id")))
    return j.where(differs).select("source_id", F.col("a_id").isNotNull().alias("in_incremental"),
                                   F.col("b_id").isNotNull().alias("in_full"), "incremental_file", "full_file")


def replay_is_noop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that change when the incremental refresh is applied again to its own output."""
    m = Mirror.from_folder(spark, data_dir)
    s1 = _incremental(m)
    s2 = materialize(cur.refresh(s1, _update_changes(m)), "current_citations")
    a = s1.select("source_id", F.col("file_name").alias("before_file"), F.col("ingestion_ts").alias("a_ts"))
    b = s2.select("source_id", F.col("file_name").alias("after_file"), F.col("ingestion_ts").alias("b_ts"))
    j = a.join(b, "source_id", "full_outer")
    differs = (~F.col("before_file").eqNullSafe(F.col("after_file")) | ~F.col("a_ts").eqNullSafe(F.col("b_ts")))
    return j.where(differs).select("source_id", "before_file", "after_file")


# --------------------------------------------------------------------- marts

def abstract_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current citations with an abstract, with its length in code points."""
    length = F.char_length("abstract_text").cast("int").alias("abstract_length")
    return Mirror.from_folder(spark, data_dir).fields(length).where("abstract_length IS NOT NULL").select("source_id", "abstract_length")


def language_filter(spark: SparkSession, data_dir: str, language: str | None = marts.DEFAULT_LANGUAGE) -> DataFrame:
    """Current citations whose language list holds the language exactly."""
    return marts.language_filter(Mirror.from_folder(spark, data_dir).fields("languages"), language).select("source_id")


def _publish_mart(spark: SparkSession, data_dir: str, name: str, rows: DataFrame, fail_on_violation: bool = True) -> DataFrame:
    """Replace the data folder's mart at its fixed place once its checks have run, and return the stored rows.

    Violations raise when ``fail_on_violation``; otherwise they are logged and
    the rows are published as they are (nothing is dropped to pass a check).
    """
    path = f"{work_root(spark)}/marts/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}/{name}"
    report = Report()
    publish_mart(rows, path, name, report, block_on_failure=fail_on_violation)
    if report.failed and fail_on_violation:
        raise quality.QualityGateFailed(f"{name} checks failed: {report.failed}")
    if report.failed:
        LOG.warning("%s published with check violations: %s", name, ", ".join(report.failed))
    return read_table(spark, path, rows.schema)


def knowledge_mart(spark: SparkSession, data_dir: str, language: str | None = marts.DEFAULT_LANGUAGE) -> DataFrame:
    """Citations with an abstract in the language, stored partitioned by publication year."""
    return _publish_mart(spark, data_dir, "knowledge", Mirror.from_folder(spark, data_dir).knowledge(language))


def year_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year partition of the rewritten knowledge mart (NULL is the default partition)."""
    return knowledge_mart(spark, data_dir).groupBy("publication_year").agg(F.count(F.lit(1)).alias("rows"))


def authors_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per author position of every current citation, published after its checks pass."""
    return _publish_mart(spark, data_dir, "authors", Mirror.from_folder(spark, data_dir).authors)


def mesh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subject heading of every current citation, published with its check results logged.

    Headings listed twice or lacking both name and UI violate the declared
    checks; they are reported, never removed.
    """
    return _publish_mart(spark, data_dir, "mesh", Mirror.from_folder(spark, data_dir).mesh, fail_on_violation=False)


def explode_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author positions of every current citation, flagging JSON null entries."""
    return marts.explode_authors(Mirror.from_folder(spark, data_dir).current)


def explode_mesh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headings of every current citation, flagging whether each names a descriptor."""
    return marts.explode_mesh(Mirror.from_folder(spark, data_dir).current)


def first_affiliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """First affiliation per author position of the authors mart."""
    return Mirror.from_folder(spark, data_dir).authors.select("source_id", "author_rank", "affiliation")


def _upsert_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    up = Mirror.from_folder(spark, data_dir).upserts
    return up.select("file_name", "record_index", "ingestion_ts",
                     F.posexplode(as_array(doc(F.col("authors")))).alias("pos", "a"))


def author_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct author name parts seen in upserts with their name-hash id."""
    parts = _upsert_authors(spark, data_dir).select(*entries.author_name_parts(F.col("a"))).distinct()
    return parts.select("*", author_id(F.col("last_name"), F.col("fore_name"), F.col("initials")).alias("author_id"))


def normalize_json_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count of each author's affiliation value once coerced to a list."""
    a = _upsert_authors(spark, data_dir)
    return a.select("file_name", "record_index", "ingestion_ts",
                    (F.col("pos") + 1).cast("bigint").alias("author_rank"),
                    entries.normalized_list_size(vget(F.col("a"), "$.AffiliationInfo")).cast("int").alias("items"))


def mesh_descriptor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct heading descriptors (name, UI, qualifiers) among upserts, with their counts."""
    up = Mirror.from_folder(spark, data_dir).upserts
    h = up.select(F.explode(as_array(doc(F.col("mesh_terms")))).alias("h"))
    dn = vget(F.col("h"), "$.DescriptorName")
    h = h.where(dn.isNull() | F.substring_index(F.schema_of_variant(dn), "<", 1).isin("STRING", "OBJECT"))
    named = h.select(entries.descriptor_name(F.col("h")).alias("descriptor_name"),
                     entries.descriptor_ui(F.col("h")).alias("descriptor_ui"),
                     entries.qualifier_json(F.col("h")).alias("qualifier_json"))
    return named.groupBy("descriptor_name", "descriptor_ui", "qualifier_json").agg(
        F.count(F.lit(1)).alias("headings"))


def mesh_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading id for each distinct (UI, name) pair of the descriptors."""
    d = mesh_descriptor(spark, data_dir).select("descriptor_ui", "descriptor_name").distinct()
    return d.select("descriptor_ui", "descriptor_name",
                    mesh_id(F.col("descriptor_ui"), F.col("descriptor_name")).alias("mesh_id"))


# ------------------------------------------------------------------- quality

def relations(m: Mirror) -> dict[str, DataFrame]:
    """The checked relations of a mirror, by name.

    The current state feeds four of them, so it is materialised once in the
    shared checkpoint folder instead of being rebuilt from bronze for each.
    """
    work_root(m.spark)
    current = materialize(m.current)
    return {
        "staging_baseline": staging.stage_upserts_thin(m.baseline_bronze, staging.BASELINE_FEED),
        "staging_updates": staging.thin_change_log(None, m.updates_bronze),
        "change_log": m.thin_changes,
        "current_citations": current,
        "knowledge": marts.knowledge_mart(current),
        "authors": marts.authors_mart(current),
        "mesh": marts.mesh_mart(current),
    }


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the fourteen required columns."""
    return quality.check_not_null(relations(Mirror.from_folder(spark, data_dir)))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in the five declared unique keys."""
    return quality.check_unique(relations(Mirror.from_folder(spark, data_dir)))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log operations other than upsert and delete, with counts."""
    return quality.check_accepted_values({"change_log": Mirror.from_folder(spark, data_dir).thin_changes})


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check with its violations and whether its relation is blocked."""
    return quality.with_blocking(quality.check_report(relations(Mirror.from_folder(spark, data_dir))))
