"""Subject-heading suggestions learned from headings already assigned.

A token-heading association model built with joins and aggregations:

* tokens are the distinct lower-case letter runs (3+ letters) of a citation's
  title and abstract;
* every token votes for every heading with the share of the token's training
  citations that carry the heading, smoothed towards the heading's share of all
  training citations; the rarer the token, the more its vote counts;
* a citation's score for a heading is the sum of its tokens' votes; the ``k``
  best headings are suggested.

A token and a heading that meet no more often than by chance need no row of
their own: there the heading's overall share is the vote.  So common tokens
add few rows, and no token or heading is left out.

Citations are split into training and held-out sets by a hash of their id,
so the split is stable and every citation is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citemirror.session import materialize

MIN_TOKEN_LETTERS = 3
SLICE = 20_000
"""Tokens of citations that one task scores; it bounds the votes a task holds, however many citations there are."""


def tokens(text: Column) -> Column:
    """Distinct lower-case letter runs of at least three letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}{%d,})" % MIN_TOKEN_LETTERS), 1))


def held_out(key: Column, test_share: float = 0.2) -> Column:
    """Stable split: True for the held-out share of keys, by a hash of the key."""
    return (F.abs(F.xxhash64(key)) % 1000) < int(test_share * 1000)


def doc_tokens(docs: DataFrame, key: str, *texts: str) -> DataFrame:
    joined = F.concat_ws(" ", *[F.coalesce(F.col(t), F.lit("")) for t in texts])
    return docs.select(key, F.explode(tokens(joined)).alias("token"))


def train(doc_tok: DataFrame, doc_labels: DataFrame, key: str, label: str, smoothing: float = 2.0) -> DataFrame:
    """token, label, weight from training citations' tokens and headings.

    A row with both holds what the token's vote adds to the heading's overall
    share.  Rows without token hold these shares, rows without label how much
    each token's vote counts.
    """
    labelled = doc_labels.select(key).distinct()
    n_docs = labelled.count()
    doc_tok = doc_tok.join(labelled, key, "left_semi")
    tokens_seen = doc_tok.groupBy("token").agg(F.count("*").alias("n_token")).withColumn("rarity", F.log((n_docs + 1) / F.col("n_token")))
    shares = doc_labels.groupBy(label).agg((F.count("*") / F.lit(max(n_docs, 1))).alias("share"))
    pairs = doc_tok.join(doc_labels, key).groupBy("token", label).agg(F.count("*").alias("n"))
    by_chance = F.col("n_token") * F.col("share")
    votes = (pairs.join(tokens_seen, "token").join(shares, label).where(F.col("n") > by_chance + 2 * F.sqrt(by_chance))
             .select("token", label, (F.col("rarity") * (F.col("n") - by_chance) / (F.col("n_token") + smoothing)).alias("weight")))
    return (votes.unionByName(shares.select(label, F.col("share").alias("weight")), allowMissingColumns=True)
            .unionByName(tokens_seen.select("token", F.col("rarity").alias("weight")), allowMissingColumns=True))


def suggest(model: DataFrame, doc_tok: DataFrame, key: str, label: str, k: int = 5) -> DataFrame:
    """key, rank, label, score: the k best-scoring headings per citation.

    A citation whose tokens are all unknown gets the most frequent headings,
    one without any token gets none.  Citations are scored in slices of about
    ``SLICE`` tokens, a task each.  A slice gets the votes of a token once, with
    all its citations that hold the token.
    """
    # Headings travel as numbers, which rise with their names.
    headings = materialize(model.where(F.col("token").isNull() & F.col(label).isNotNull()).select(label, F.col("weight").alias("share"))
                           .orderBy(label).withColumn("heading", F.monotonically_increasing_id()), "headings")
    # Of the headings that no token votes for, only the k most frequent can be among the k best.
    frequent = headings.orderBy(F.desc("share"), F.asc("heading")).limit(k).collect()
    no_votes = F.array(*(F.struct(F.lit(r["heading"]).cast("long").alias("heading"), F.lit(0.0).alias("weight"), F.lit(r["share"]).alias("share"))
                         for r in frequent))

    # A token's vote without heading is how much its other votes count.
    votes = (model.where(F.col("token").isNotNull()).join(headings, label, "left")
             .groupBy("token").agg(F.collect_list(F.struct("heading", "weight", "share")).alias("votes")))
    slices = max(1, -(-doc_tok.count() // SLICE))
    holders = (doc_tok.where(F.col(key).isNotNull()).groupBy(F.pmod(F.xxhash64(key), F.lit(slices)).cast("int").alias("slice"), "token")
               .agg(F.collect_list(key).alias("holders")))
    told = holders.join(votes, "token", "left").select("slice", "holders", "votes").repartitionById(slices, "slice")

    each = F.concat(F.coalesce("votes", F.array().cast(votes.schema["votes"].dataType)), no_votes)
    sums = (told.select("slice", F.explode("holders").alias(key), each.alias("votes")).select("slice", key, F.inline("votes"))
            .groupBy("slice", key, "heading").agg(F.sum("weight").alias("votes"), F.max("share").alias("share")))
    citation = Window.partitionBy("slice", key)
    trust = F.coalesce(F.max(F.when(F.col("heading").isNull(), F.col("votes"))).over(citation), F.lit(1.0))
    scores = sums.withColumn("score", F.col("votes") + F.col("share") * trust).where(F.col("heading").isNotNull())
    ranked = scores.withColumn("rank", F.row_number().over(citation.orderBy(F.desc("score"), F.asc("heading")))).where(F.col("rank") <= k)
    return ranked.join(headings, "heading").select(key, "rank", label, "score")


def evaluate(suggestions: DataFrame, truth: DataFrame, key: str, label: str) -> dict[str, float]:
    """precision and recall of suggestions against the assigned headings of the same citations.

    Only citations that carry headings are scored; a citation without any has
    nothing to be right or wrong about.
    """
    suggestions = suggestions.join(truth.select(key).distinct(), key, "left_semi")
    hits = suggestions.join(truth.withColumn("assigned", F.lit(True)), [key, label], "left")
    tp, suggested = hits.agg(F.count_if(F.col("assigned")), F.count(F.lit(1))).first()
    actual = truth.join(suggestions.select(key).distinct(), key, "left_semi").count()
    return {"precision": tp / suggested if suggested else 0.0, "recall": tp / actual if actual else 0.0,
            "suggested": float(suggested), "actual": float(actual)}


def frequency_baseline(train_labels: DataFrame, test_keys: DataFrame, key: str, label: str, k: int = 5) -> DataFrame:
    """The k most frequent training headings suggested to every held-out citation (a reference point)."""
    top = (train_labels.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc(label)).limit(k).collect())
    ranked = F.array(*[F.struct(F.lit(i + 1).alias("rank"), F.lit(r[label]).alias(label),
                                F.lit(float(r["n"])).alias("score")) for i, r in enumerate(top)])
    return test_keys.select(key).distinct().select(key, F.explode(ranked).alias("s")).select(
        key, F.col("s.rank").cast("int").alias("rank"), F.col(f"s.{label}").alias(label), F.col("s.score"))
