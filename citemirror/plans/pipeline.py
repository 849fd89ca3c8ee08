"""The mirror over time: load feeds, merge their changes into the current state, publish marts, check.

A ``MirrorStore`` keeps every table of one mirror at a fixed place::

    <root>/bronze              delivered records, by feed and load
    <root>/state               latest change of every PMID, deletes without text
    <root>/state_recent        changes of single files until a run's last merge takes them in
    <root>/marts/knowledge     one partition per publication year
    <root>/marts/authors
    <root>/marts/mesh
    <root>/daily_changes       what each update file changed, by file

Every function goes on from what earlier runs stored, whichever process they
ran in, and can be run again after it was stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citemirror.operators import history, marts, quality, staging
from citemirror.operators.cdc import latest_per_key
from citemirror.operators.state import StoredState, changes_of_citations
from citemirror.session import materialize
from citemirror.sources import feeds
from citemirror.sources.bronze import BronzeTable
from citemirror.sources.tables import exists, read_table, replace_partitions, replace_table, staged

TARGETS = ("baseline", "updates", "all")
STEP_SCHEMA = "step string, target string, rows bigint, status string, detail string"
DAILY_CHANGES = "source_id string, action string, file_name string"
MARTS = {"knowledge": marts.knowledge_mart, "authors": marts.authors_mart, "mesh": marts.mesh_mart}


@dataclass
class MirrorStore:
    spark: SparkSession
    root: str

    @property
    def baseline(self) -> BronzeTable:
        return BronzeTable(self.spark, f"{self.root}/bronze", staging.BASELINE_FEED)

    @property
    def updates(self) -> BronzeTable:
        return BronzeTable(self.spark, f"{self.root}/bronze", staging.UPDATES_FEED)

    @property
    def state(self) -> StoredState:
        return StoredState(self.spark, f"{self.root}/state")

    @property
    def daily_changes(self) -> str:
        return f"{self.root}/daily_changes"

    def changes(self, after: int = -1) -> DataFrame:
        """Changes of both feeds, those of loads numbered above ``after`` only."""
        return staging.keyed_changes(self.baseline.read(after).unionByName(self.updates.read(after)))

    def mart_path(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def mart(self, name: str) -> DataFrame:
        return read_table(self.spark, self.mart_path(name), MARTS[name](self.state.read()).schema)


class Report:
    """Steps of a run, and the checks that failed."""

    def __init__(self) -> None:
        self.steps: list[tuple] = []
        self.failed: list[str] = []

    def add(self, step: str, target: str, rows: int, status: str = "ok", detail: str | None = None) -> None:
        self.steps.append((step, target, rows, status, detail))

    def check(self, relations: dict[str, DataFrame], seen: dict[str, Observation] | None = None) -> bool:
        """Run the declared checks of these relations; True if all passed."""
        found = quality.run_checks(relations, list(relations), seen)
        for r in found:
            self.add("check", f"{r['relation']}.{r['check_name']}({r['target']})", r["violations"], "failed" if r["violations"] else "passed")
        failed = [f"{r['relation']}.{r['check_name']}({r['target']})" for r in found if r["violations"]]
        self.failed += failed
        return not failed


def publish_mart(rows: DataFrame, path: str, name: str, report: Report, block_on_failure: bool) -> None:
    """Replace the mart at ``path`` once its rows are written and checked."""
    by_year = ["publication_year"] if name == "knowledge" else []
    rows, seen = quality.counting(marts.year_layout(rows) if by_year else rows, name)
    with staged(rows, name) as built:
        passed = report.check({name: built}, {name: seen})
        if passed or not block_on_failure:
            replace_table(built, path, by_year)
        report.add("publish", name, seen.get["rows"], "ok" if passed else "failed")


def refresh_mirror(store: MirrorStore, files: DataFrame | None = None, target: str = "all", dry_run: bool = False, base: str = "",
                   language: str | None = marts.DEFAULT_LANGUAGE, raise_on_failure: bool = True,
                   block_on_failure: bool = True) -> DataFrame:
    """Run one refresh of the mirror and return a report of its steps.

    ``files`` is a DataFrame of delivered files (path, length,
    modification_time, content) holding the ``baseline`` and ``updatefiles``
    folders under ``base``; without it, only records already in bronze count.
    All loads not merged yet are merged into the current state, also those of a
    run that was stopped.  An unknown target or a dry run writes nothing.

    A failed check on the changes blocks the state and the marts, one on the
    state blocks the marts.  With ``block_on_failure`` off, failed checks are
    reported and everything is published all the same; citations without a PMID
    never reach the current state.
    """
    spark, report = store.spark, Report()
    if target not in TARGETS or dry_run:
        report.add("load", target, 0, "dry_run" if dry_run and target in TARGETS else "unknown_target")
        return spark.createDataFrame(report.steps, STEP_SCHEMA)
    for table, feed, name in ((store.baseline, feeds.BASELINE, "baseline"), (store.updates, feeds.UPDATES, "updates")):
        if files is not None and target in (name, "all"):
            report.add("load", name, feeds.load_feed(table, files, base, feed).count())

    changes = store.changes()
    relations = {"staging_baseline": changes.where(F.col("feed") == staging.BASELINE_FEED),
                 "staging_updates": changes.where(F.col("feed") == staging.UPDATES_FEED), "change_log": changes}
    rows = {r["feed"]: r["count"] for r in changes.groupBy("feed").count().collect()}
    report.add("stage", "staging_baseline", rows.get(staging.BASELINE_FEED, 0))
    report.add("stage", "staging_updates", rows.get(staging.UPDATES_FEED, 0))
    report.add("stage", "change_log", sum(rows.values()))
    if not report.check(relations) and block_on_failure:
        report.add("publish", "current_citations", 0, "blocked", ", ".join(report.failed))
        return _finish(spark, report, raise_on_failure)

    state = store.state
    state.merge(store.changes(after=state.merged_load()))
    current = state.read()
    passed = report.check({"current_citations": current})
    report.add("publish", "current_citations", current.count(), "ok" if passed else "failed")
    if not passed and block_on_failure:
        report.add("publish", "marts", 0, "blocked", ", ".join(report.failed))
        return _finish(spark, report, raise_on_failure)
    for name, build in MARTS.items():
        built = build(current, language) if name == "knowledge" else build(current)
        publish_mart(built, store.mart_path(name), name, report, block_on_failure)
    return _finish(spark, report, raise_on_failure and block_on_failure)


def _finish(spark: SparkSession, report: Report, raise_on_failure: bool) -> DataFrame:
    if report.failed and raise_on_failure:
        raise quality.QualityGateFailed("data checks failed: " + ", ".join(report.failed))
    return spark.createDataFrame(report.steps, STEP_SCHEMA)


def relation_summary(steps: DataFrame) -> DataFrame:
    """relation, rows, failed_checks from the report of a refresh; no rows when it built nothing."""
    check = F.col("step") == "check"
    relation = F.when(check, F.substring_index("target", ".", 1)).otherwise(F.col("target"))
    return (steps.where(F.col("step").isin("stage", "check", "publish")).groupBy(relation.alias("relation"))
            .agg(F.max(F.when(~check, F.col("rows"))).alias("rows"),
                 F.count_if(check & (F.col("status") == "failed")).alias("failed_checks")))


def erase_removed(store: MirrorStore) -> None:
    """Take the records of citations whose latest change is a delete out of bronze.

    Delete records stay, so rebuilds give the same current state, and a run
    that stops between the two feeds is completed by the next one.
    """
    with staged(history.removed_citations(store.changes()), "removed") as removed:
        store.baseline.erase(removed)
        store.updates.erase(removed)


def backfill_late(store: MirrorStore, files: DataFrame, base: str = "") -> DataFrame:
    """Load update files that arrived late and repair the current state: source_id, action, file_name of each change.

    A late change counts only where no file with a higher name has changed the
    same PMID.  Running it again finds nothing left to load, and completes a run
    that stopped between the load and the state.
    """
    state = store.state
    if not exists(store.spark, state.root):
        state.merge(store.changes())
    feeds.load_late_files(store.updates, files, base, feeds.UPDATES)
    waiting = store.changes(after=state.merged_load())
    told = materialize(changes_of_citations(waiting, state.latest_changes()), "late")
    state.merge(waiting)
    return told


def publish_daily_changes(store: MirrorStore, files: DataFrame, base: str = "") -> DataFrame:
    """Apply new update files one after another and tell what each did: file_name, source_id, action.

    Several changes of one PMID in a file count by their net effect, and a
    citation sent again unchanged gives no row.  What the files changed is worked
    out from bronze in one pass, whatever the state of a run that was stopped, and
    replaces what such a run may have written.  The current state follows file by
    file; the last step takes what they replaced or deleted off the disk.
    """
    told = lambda: read_table(store.spark, store.daily_changes, DAILY_CHANGES)
    if not exists(store.spark, store.daily_changes):
        # Marks the last file loaded before the first one to tell about.
        start = store.spark.createDataFrame([(None, "start", store.updates.cursor() or "-")], DAILY_CHANGES)
        replace_partitions(start, store.daily_changes, ["file_name"])
    store.state.merge(store.changes(after=store.state.merged_load()))
    last = told().agg(F.max("file_name")).first()[0]
    merged = store.state.merged_load()
    feeds.load_feed(store.updates, files, base, feeds.UPDATES)
    new = store.updates.read().where(F.col("file_name") > last)
    names = sorted(r.file_name for r in new.select("file_name").distinct().collect())
    with staged(history.net_changes(store.changes(), last).repartition("file_name").sortWithinPartitions("file_name"), "net_changes") as net:
        for name in names:
            replace_partitions(net.where(F.col("file_name") == name).coalesce(1), store.daily_changes, ["file_name"])
            store.state.lay_beside(staging.keyed_changes(new.where(F.col("file_name") == name)), name)
    store.state.merge(store.changes(after=merged))
    return told().where("source_id IS NOT NULL").select("file_name", "source_id", "action")


def reload_baseline(store: MirrorStore, files: DataFrame, base: str = "") -> DataFrame:
    """Replace the baseline's records by a new yearly snapshot, rebuild the current state fully and return it.

    PMIDs present only in the old snapshot and never touched by an update
    disappear.
    """
    feeds.load_snapshot(store.baseline, files, base, feeds.BASELINE)
    store.state.rebuild(store.changes())
    return store.state.read()


def relation_ids(store: MirrorStore) -> DataFrame:
    """relation, source_id and rows of the current state and the marts."""
    found = {"current_citations": store.state.read()} | {name: store.mart(name) for name in MARTS}
    parts = [df.groupBy("source_id").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("relation"), "*") for n, df in found.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
