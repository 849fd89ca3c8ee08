"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

All are mergeable sketches computed by Spark's aggregation framework, so each
task keeps one small sketch per group and only sketches are shuffled:

* distinct counts use DataSketches HLL (``hll_sketch_agg``), which stays exact
  while a group is small (list mode) and has ~0.8% standard error at
  ``lgConfigK`` 14;
* heavy hitters use the frequent-items sketch (``approx_top_k``);
* quantiles use ``percentile_approx`` with a rank error of 1/accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
TOP_K_TRACKED = 10_000
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group: str | Sequence[str], value: str, alias: str) -> DataFrame:
    """Estimated distinct ``value`` count per group."""
    groups = [group] if isinstance(group, str) else list(group)
    return df.groupBy(*groups).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), HLL_LG_K)).cast("bigint").alias(alias))


def heavy_hitters(df: DataFrame, item: str, min_share: float = 0.01, report_share: float = 0.0075,
                  tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Items whose estimated count exceeds ``report_share`` of all rows: item, estimate.

    The frequent-items sketch keeps ``tracked`` counters; its error is far
    below the gap between ``min_share`` (must be reported) and the reporting
    threshold, so every item above ``min_share`` appears and none far below.
    """
    k = max(1, int(1.0 / min_share) * 2)
    top = df.where(F.col(item).isNotNull()).agg(
        F.expr(f"approx_top_k({item}, {k}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    items = top.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") > F.col("n") * F.lit(report_share)).select(
        F.col("t.item").alias(item), F.col("t.count").cast("bigint").alias("estimate"))


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float]) -> DataFrame:
    """One row per q with an approximate ``value`` quantile (rank error ~1/accuracy)."""
    agg = df.agg(F.percentile_approx(F.col(value), list(qs), QUANTILE_ACCURACY).alias("v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(F.posexplode(F.arrays_zip(qarr.alias("q"), F.col("v").alias("length"))).alias("i", "z")).select(
        F.col("z.q").alias("q"), F.col("z.length").cast("int").alias("length"))
