"""Comparing a newly delivered baseline with the mirror before it takes its place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemirror.functions.variant import doc, json_text
from citemirror.operators.current import current_fields

COMPARED = ("abstract_text", "authors", "doi", "languages", "mesh_terms", "pub_year", "title")


def _digests(changes: DataFrame) -> DataFrame:
    """A digest of each current citation's document and of its compared fields; texts stay out of the shuffles."""
    texts = {c: F.to_json(F.struct(c)) if c == "languages" else F.col(c) for c in COMPARED}
    fields = F.struct(*(F.when(F.col(c).isNotNull(), F.md5(t)).alias(c) for c, t in texts.items()))
    return current_fields(changes, F.md5(json_text(doc("raw_data"))).alias("document"), fields.alias("fields"))


def baseline_differences(snapshot: DataFrame, mirror: DataFrame) -> DataFrame:
    """Citations that differ between two change logs: source_id, finding, changed_fields.

    ``finding`` is 'missing' for a citation that only the snapshot has, 'extra'
    for one that only the mirror has, and 'changed' where the documents differ
    in more than key order and spacing.  ``changed_fields`` then names the
    compared fields that differ, which may be none.
    """
    new, old = _digests(snapshot), _digests(mirror)
    both = new.select("source_id", F.col("document").alias("new"), F.col("fields").alias("new_fields")).join(
        old.select("source_id", F.col("document").alias("old"), F.col("fields").alias("old_fields")), "source_id", "full")
    finding = F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "extra").when(F.col("new") != F.col("old"), "changed")
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"new_fields.{c}").eqNullSafe(F.col(f"old_fields.{c}")), c) for c in COMPARED)))
    return both.select("source_id", finding.alias("finding"), F.when(finding == "changed", differing).alias("changed_fields")).where("finding IS NOT NULL")
