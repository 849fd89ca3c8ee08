"""Near-duplicate abstracts by word-shingle Jaccard similarity (MinHash LSH).

1. Each abstract's words (lower case, maximal non-space runs) form a set of
   ``k``-word shingles, hashed to 64 bits.
2. A MinHash signature of ``bands * rows`` values: shingles are exploded to
   one row each, hashed with ``bands * rows`` seeded 64-bit hashes in one
   projection, and reduced with a ``min`` per hash grouped by document (a hash
   aggregate with map-side partial minima, so a very long abstract is
   combined within each task before the shuffle).
3. Documents with identical signatures are grouped; one representative per
   group takes part in banding, which keeps exact copies from flooding the
   band buckets.
4. Representatives sharing any band bucket become candidate pairs; candidate
   pairs are expanded to group members and every pair is verified with the
   exact Jaccard of its shingle sets, so no pair below the threshold is
   reported.

With 10 bands of 5 rows a pair at similarity 0.9 becomes a candidate with
probability above 0.999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemirror.session import materialize, work_root

SHINGLE_WORDS = 5
MIN_WORDS = 20
BANDS = 10
ROWS_PER_BAND = 5


def words(text: Column) -> Column:
    """Lower-cased words: maximal runs of non-white-space characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?U)(\S+)"), 1)


def shingles(ws: Column, k: int = SHINGLE_WORDS) -> Column:
    """Distinct k-word shingles of a word array (empty when it has fewer than k words)."""
    n = F.size(ws)
    return F.when(n < k, F.array().cast("array<string>")).otherwise(F.array_distinct(
        F.transform(F.sequence(F.lit(0), n - k), lambda i: F.array_join(F.slice(ws, i + 1, k), " "))))


def signatures(shingled: DataFrame, key: str, n: int) -> DataFrame:
    """key, sig: MinHash signature (array of n longs) of each row's ``s`` shingle array."""
    one = shingled.select(key, F.explode("s").alias("sh")).select(key, F.xxhash64("sh").alias("h"))
    hashed = one.select(key, *[F.xxhash64("h", F.lit(i)).alias(f"m{i}") for i in range(n)])
    mins = hashed.groupBy(key).agg(*[F.min(f"m{i}").alias(f"m{i}") for i in range(n)])
    return mins.select(key, F.array(*[F.col(f"m{i}") for i in range(n)]).alias("sig"))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicates(docs: DataFrame, key: str, text: str, threshold: float = 0.9,
                    min_words: int = MIN_WORDS, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs (key_a < key_b) with exact shingle Jaccard >= ``threshold``: source_a, source_b, similarity."""
    work_root(docs.sparkSession)
    prepared = docs.select(F.col(key).alias("k"), words(F.col(text)).alias("w")).where(F.size("w") >= min_words)
    # Shingle sets feed both the signatures and the exact check, and signatures feed grouping and banding:
    # each is materialised once instead of being recomputed in every branch of the plan.
    sets = materialize(prepared.select("k", shingles(F.col("w")).alias("s")))
    signed = materialize(signatures(sets, "k", bands * rows))
    grouped = signed.select("k", F.xxhash64(F.col("sig")).alias("group"), "sig")
    reps = grouped.groupBy("group").agg(F.min("k").alias("rep"), F.first("sig").alias("sig"))
    band_keys = reps.select("rep", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice(F.col("sig"), b * rows + 1, rows)))).alias("band", "bucket"))
    left = band_keys.select("band", "bucket", F.col("rep").alias("rep_a"))
    right = band_keys.select("band", "bucket", F.col("rep").alias("rep_b"))
    rep_pairs = (left.join(right, ["band", "bucket"]).where(F.col("rep_a") < F.col("rep_b"))
                 .select("rep_a", "rep_b").distinct())
    members = grouped.join(reps.select("group", "rep"), "group").select("rep", "k")
    # Pairs across candidate groups, then pairs inside each group of identical signatures.
    across = (rep_pairs.join(members.select(F.col("rep").alias("rep_a"), F.col("k").alias("a")), "rep_a")
              .join(members.select(F.col("rep").alias("rep_b"), F.col("k").alias("b")), "rep_b")
              .select("a", "b"))
    within = (members.select("rep", F.col("k").alias("a"))
              .join(members.select("rep", F.col("k").alias("b")), "rep").where(F.col("a") < F.col("b"))
              .select("a", "b"))
    pairs = across.unionByName(within).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
        .where(F.col("a") < F.col("b")).distinct()
    scored = (pairs.join(sets.select(F.col("k").alias("a"), F.col("s").alias("sa")), "a")
              .join(sets.select(F.col("k").alias("b"), F.col("s").alias("sb")), "b")
              .select(F.col("a").alias("source_a"), F.col("b").alias("source_b"),
                      jaccard(F.col("sa"), F.col("sb")).cast("double").alias("similarity")))
    return scored.where(F.col("similarity") >= F.lit(threshold))
