"""Declared data checks and the gate that stops a build on failure.

Each check returns a count of violations; one aggregation pass per relation
computes all of its counts.  The gate reports every check and marks a relation
blocked when a relation it is built from has a failing check, so dependants
are not published on bad input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Declared checks: relation -> columns that must not be NULL.
NOT_NULL_CHECKS: dict[str, list[str]] = {
    "staging_baseline": ["pmid"],
    "staging_updates": ["pmid"],
    "change_log": ["pmid", "operation"],
    "current_citations": ["source_id", "record_id"],
    "authors": ["record_id", "source_id", "author_rank", "author_id"],
    "mesh": ["record_id", "source_id", "mesh_id"],
    "knowledge": ["source_id"],
}

# Declared checks: relation -> keys (one column or a column list) that must be unique.
UNIQUE_CHECKS: dict[str, list[list[str]]] = {
    "current_citations": [["source_id"], ["record_id"]],
    "knowledge": [["source_id"]],
    "authors": [["source_id", "author_rank"]],
    "mesh": [["source_id", "mesh_id"]],
}

# Declared checks: relation -> column -> accepted values.
ACCEPTED_VALUES_CHECKS: dict[str, dict[str, list[str]]] = {
    "change_log": {"operation": ["upsert", "delete"]},
}

# Which relations each relation is built from.
UPSTREAM: dict[str, list[str]] = {
    "staging_baseline": [],
    "staging_updates": [],
    "change_log": ["staging_baseline", "staging_updates"],
    "current_citations": ["change_log"],
    "knowledge": ["current_citations"],
    "authors": ["current_citations"],
    "mesh": ["current_citations"],
}



def not_null_counts(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """relation, column_name, violations: NULL counts of ``columns`` in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    stacked = F.stack(F.lit(len(columns)), *[x for i, c in enumerate(columns) for x in (F.lit(c), F.col(f"c{i}"))])
    return agg.select(F.lit(relation).alias("relation"), stacked.alias("column_name", "violations"))


def counting(df: DataFrame, relation: str) -> tuple[DataFrame, Observation]:
    """The same rows, with counts that are gathered while they are first written.

    The observation holds ``rows`` and the number of NULLs in each column that
    the relation declares, so these checks don't read the written table again.
    """
    seen = Observation()
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL_CHECKS.get(relation, [])]
    return df.observe(seen, F.count("*").alias("rows"), *nulls), seen


def unique_violations(df: DataFrame, relation: str, keys: Sequence[str]) -> DataFrame:
    """relation, key_columns, violations: distinct key values on more than one row (NULL parts skipped)."""
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    nonnull = df.where(cond)
    dup = nonnull.groupBy(*keys).count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(relation).alias("relation"), F.lit(",".join(keys)).alias("key_columns"), "violations")


def accepted_values_violations(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Each non-NULL value outside ``accepted`` (case matters) with its row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
            .groupBy(F.col(column).alias(column)).agg(F.count(F.lit(1)).alias("rows")))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(relations: Mapping[str, DataFrame]) -> DataFrame:
    return _union([not_null_counts(relations[r], r, cols) for r, cols in NOT_NULL_CHECKS.items()])


def check_unique(relations: Mapping[str, DataFrame]) -> DataFrame:
    return _union([unique_violations(relations[r], r, keys) for r, ks in UNIQUE_CHECKS.items() for keys in ks])


def check_accepted_values(relations: Mapping[str, DataFrame]) -> DataFrame:
    parts = [accepted_values_violations(relations[r], col, vals)
             for r, cols in ACCEPTED_VALUES_CHECKS.items() for col, vals in cols.items()]
    return _union(parts)


def check_report(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared check: relation, check_name, target, violations."""
    nn = check_not_null(relations).select("relation", F.lit("not_null").alias("check_name"),
                                          F.col("column_name").alias("target"), "violations")
    uq = check_unique(relations).select("relation", F.lit("unique").alias("check_name"),
                                        F.col("key_columns").alias("target"), "violations")
    av_parts = []
    for r, cols in ACCEPTED_VALUES_CHECKS.items():
        for col, vals in cols.items():
            bad = accepted_values_violations(relations[r], col, vals)
            av_parts.append(bad.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))
                            .select(F.lit(r).alias("relation"), F.lit("accepted_values").alias("check_name"),
                                    F.lit(col).alias("target"), "violations"))
    return _union([nn, uq, *av_parts])


def ancestors(relation: str, upstream: Mapping[str, Sequence[str]] = UPSTREAM) -> set[str]:
    seen: set[str] = set()
    todo = list(upstream.get(relation, []))
    while todo:
        r = todo.pop()
        if r not in seen:
            seen.add(r)
            todo.extend(upstream.get(r, []))
    return seen


def with_blocking(report: DataFrame, upstream: Mapping[str, Sequence[str]] = UPSTREAM) -> DataFrame:
    """Add ``blocked``: true when any relation this one is built from has a failing check."""
    spark: SparkSession = report.sparkSession
    pairs = [(r, a) for r in upstream for a in ancestors(r, upstream)]
    deps = spark.createDataFrame(pairs or [("", "")], "relation string, ancestor string")
    failing = report.where(F.col("violations") > 0).select(F.col("relation").alias("ancestor")).distinct()
    blocked = deps.join(failing, "ancestor").select("relation").distinct().withColumn("blocked", F.lit(True))
    return (report.join(F.broadcast(blocked), "relation", "left")
            .select("relation", "check_name", "target", "violations",
                    F.coalesce(F.col("blocked"), F.lit(False)).alias("blocked")))


def run_checks(rels: Mapping[str, DataFrame], names: Sequence[str], seen: Mapping[str, Observation] | None = None) -> list:
    """Run the declared checks of the named relations in one job; return the collected report rows.

    ``seen`` holds what ``counting`` gathered when a relation was written.
    """
    parts, seen = [], seen or {}
    counted = [{"relation": n, "check_name": "not_null", "target": c, "violations": seen[n].get[c]}
               for n in names if n in seen for c in NOT_NULL_CHECKS.get(n, [])]
    for n in names:
        if n in NOT_NULL_CHECKS and n not in seen:
            parts.append(not_null_counts(rels[n], n, NOT_NULL_CHECKS[n]).select(
                "relation", F.lit("not_null").alias("check_name"), F.col("column_name").alias("target"),
                "violations"))
        for keys in UNIQUE_CHECKS.get(n, []):
            parts.append(unique_violations(rels[n], n, keys).select(
                "relation", F.lit("unique").alias("check_name"), F.col("key_columns").alias("target"),
                "violations"))
        for col, vals in ACCEPTED_VALUES_CHECKS.get(n, {}).items():
            bad = accepted_values_violations(rels[n], col, vals)
            parts.append(bad.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations")).select(
                F.lit(n).alias("relation"), F.lit("accepted_values").alias("check_name"), F.lit(col).alias("target"),
                "violations"))
    return counted + (_union(parts).collect() if parts else [])


class QualityGateFailed(RuntimeError):
    """A declared check found violations."""


def enforce(report_rows: Sequence) -> None:
    """Raise ``QualityGateFailed`` listing every failing check of a collected report."""
    failing = [f"{r['relation']}.{r['check_name']}({r['target']})={r['violations']}"
               for r in report_rows if r["violations"]]
    if failing:
        raise QualityGateFailed("data checks failed: " + ", ".join(failing))
