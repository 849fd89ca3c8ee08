"""Change-data capture: pick the winning change per key and apply it to stored state.

The winner for a key is the change with the highest file name (feed logical
time), then load time, then position in file.  It is found with one
aggregation of ``max(struct(order..., payload...))``: Spark combines partial
maxima on the map side, so a hot key with a large share of all changes is
reduced to one row per task before the shuffle, and no group is ever
collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ("file_name", "ingestion_ts", "record_index")


def latest_per_key(
    changes: DataFrame,
    key: str = "pmid",
    order: Sequence[str] = ORDER,
    carry: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per non-NULL key: the change ranking highest by ``order``.

    ``carry`` lists the other columns to keep from the winner (all by
    default).  Rows equal in every ``order`` column are copies, so any one
    stands.  ``count_as`` adds the number of changes per key.
    """
    carry = [c for c in (carry if carry is not None else changes.columns) if c != key and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])).alias("_winner")
    aggs = [winner] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    ranked = changes.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return ranked.select(key, *[F.col(f"_winner.{c}").alias(c) for c in (*order, *carry)],
                         *([count_as] if count_as else []))


def live_records(winners: DataFrame, operation: str = "operation") -> DataFrame:
    """Keys whose winning change is an upsert; a delete as the last word removes the key."""
    return winners.where(F.col(operation) == "upsert")


def high_watermark(state: DataFrame, ts: str = "ingestion_ts") -> DataFrame:
    """One row, ``max_ts``: the largest load time in the stored state, or 0.0 when it is empty."""
    return state.agg(F.coalesce(F.max(ts), F.lit(0.0)).cast("double").alias("max_ts"))


def changes_since(changes: DataFrame, watermark: float, ts: str = "ingestion_ts") -> DataFrame:
    """Changes strictly newer than the watermark (equal load times are excluded)."""
    return changes.where(F.col(ts) > F.lit(float(watermark)))


def apply_upserts(state: DataFrame, winners: DataFrame, state_key: str = "source_id",
                  winner_key: str = "pmid", upsert_rows: DataFrame | None = None) -> DataFrame:
    """Stored rows without an upsert winner, plus the upsert winners' rows (which always replace)."""
    ups = winners.where(F.col("operation") == "upsert").select(F.col(winner_key).alias(state_key))
    kept = state.join(ups, state_key, "left_anti")
    return kept if upsert_rows is None else kept.unionByName(upsert_rows)


def apply_deletes(state: DataFrame, winners: DataFrame, state_key: str = "source_id",
                  winner_key: str = "pmid") -> DataFrame:
    """Stored rows except those whose batch winner is a delete; unknown keys change nothing."""
    dels = winners.where(F.col("operation") == "delete").select(F.col(winner_key).alias(state_key))
    return state.join(dels, state_key, "left_anti")


def merge_winners(state: DataFrame, winners: DataFrame, upsert_rows: DataFrame,
                  state_key: str = "source_id", winner_key: str = "pmid") -> DataFrame:
    """Upserts and hard deletes in one anti-join: drop every key with a batch winner, add the upserts."""
    touched = winners.select(F.col(winner_key).alias(state_key))
    return state.join(touched, state_key, "left_anti").unionByName(upsert_rows)
