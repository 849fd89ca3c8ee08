"""Quality classifier that weighs a document's own evidence with that of its site.

A logistic model, fitted to labelled documents, gives each document a
probability of being acceptable (neither of low quality nor toxic).  These are
summed per host and per section of a host.  By empirical Bayes each host's rate
is shrunk towards the corpus rate and each section's rate towards its host's, the
more the fewer documents it has; how strongly follows from how much the hosts
really differ.  A document is kept when its own odds, times the odds of its
section relative to the corpus, come out at even or better.

The aggregation is by key with partial sums, so a host with a third of all
documents is one row per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citemirror.llm.words import as_bytes, put_back, set_aside, text_slices
from citemirror.session import materialize
from citemirror.sources.ingest import ship_package

LABELLED_ROWS = 20_000
"""Labelled documents that the document model is fitted to, at most."""
TELLING_WORDS = 200
"""Words of each class that the document model weighs, at most."""
TELLING_Z = 6.0
TELLING_TEXTS = 10
TELLING_RATIO = 3.0
"""A word enters the model if a class has it ``TELLING_RATIO`` times as often as the rest, by ``TELLING_Z`` standard errors
at least, and in ``TELLING_TEXTS`` different texts, however rare the class is.  Copies of a text count once."""
STEM_BYTES = (5, 7)
_MARKS = b".,;:!?\"'()[]|#$%&*"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _MARKS, bytes(range(97, 123)) + b" " * len(_MARKS))
_UPPER = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|<>{}[]=+~^_\\/@"
_SHAPE = 9


def _vocabulary(text: bytes) -> set[bytes]:
    """The distinct words in lower case without punctuation, and their beginnings, which inflected forms share."""
    found = set(text.translate(_PLAIN).split())
    return found.union(*({w[:size] for w in found} for size in STEM_BYTES))


def _shape(text: bytes) -> list[float]:
    """Figures on how a text is made up, whatever its language."""
    words = text.split()
    size, n = max(1, len(text)), max(1, len(words))
    share = lambda chars: (len(text) - len(text.translate(None, chars))) / size
    lines = text.split(b"\n")
    return [math.log1p(len(words)), math.sqrt(sum(map(eq, words, words[1:])) / n), math.sqrt(share(_SYMBOLS)),
            math.sqrt(share(_UPPER)), math.sqrt(share(b"!?")), math.sqrt(share(b"0123456789")),
            1 - len(set(lines)) / len(lines), min(size / n, 40) / 10, 1.0]


@dataclass
class DocumentModel:
    """Logistic weights for low quality and for toxicity (one column each) over shape figures and telling words."""

    mean: np.ndarray = field(default_factory=lambda: np.zeros(_SHAPE))
    scale: np.ndarray = field(default_factory=lambda: np.ones(_SHAPE))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((_SHAPE, 2)))
    words: dict[bytes, np.ndarray] = field(default_factory=dict)

    def acceptable(self, text: bytes | None) -> float:
        """The probability that the text is neither of low quality nor toxic."""
        z = (np.array(_shape(text or b"")) - self.mean) / self.scale @ self.weights
        found = _vocabulary(text or b"")
        for word, weight in self.words.items():
            if word in found:
                z = z + weight
        return float(np.prod(1 / (1 + np.exp(np.clip(z, -30, 30)))))


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the column before the words is the constant."""
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[_SHAPE - 1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_document_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       labelled_rows: int = LABELLED_ROWS) -> DocumentModel:
    """Fit the document model to labels (``doc_id``, ``quality`` 0/1, ``toxic`` 0/1).

    At most ``labelled_rows`` labels are used, chosen by a hash of the id.
    Labels without id or quality are left out and a NULL ``toxic`` counts as 0.
    Without labelled documents the model knows no difference and accepts all.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .select(F.col("doc_id").alias("label_id"), (F.col("quality") == 0).alias("low"),
                      (F.coalesce("toxic", F.lit(0)) == 1).alias("toxic"))
              .orderBy(F.xxhash64("label_id"), "label_id").limit(labelled_rows))
    # Bounded by labelled_rows, so it can go to every task.
    sample = materialize(docs.select(F.col(doc_id).alias("label_id"), F.col(text).alias("text"))
                         .join(F.broadcast(chosen), "label_id").select("text", "low", "toxic"), "labelled")

    def vocabulary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = [_vocabulary(t or b"") for t in as_bytes(part, "text")]
            sizes = list(map(len, sets))
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for s in sets for w in s], pa.binary()),
                 *(pa.array(np.repeat(part.column(c).to_numpy(zero_copy_only=False).astype(np.int32), sizes)) for c in ("low", "toxic"))],
                ["word", "low", "toxic"])

    texts = sample.distinct()
    n, n_low, n_toxic = texts.agg(F.count("*"), F.count_if("low"), F.count_if("toxic")).first()
    if not n:
        return DocumentModel(weights=np.vstack([np.zeros((_SHAPE - 1, 2)), [[-3.0, -3.0]]]))
    counts = texts.mapInArrow(vocabulary, "word binary, low int, toxic int").groupBy("word").agg(
        F.count("*").alias("n"), F.sum("low").alias("low"), F.sum("toxic").alias("toxic"))

    def z(hits: str, total: int) -> Column:
        p, other = F.col("n") / n, max(1, n - total)
        error = F.sqrt(F.greatest(p * (1 - p), F.lit(1e-9)) * (1 / max(1, total) + 1 / other))
        ours, theirs = F.col(hits) / max(1, total), (F.col("n") - F.col(hits)) / other
        return F.when((F.col(hits) >= TELLING_TEXTS) & (ours >= TELLING_RATIO * theirs), (ours - theirs) / error).otherwise(0.0)

    strengths = materialize(counts.select("word", z("low", n_low).alias("low"), z("toxic", n_toxic).alias("toxic"))
                            .where(F.greatest("low", "toxic") >= TELLING_Z), "telling")
    telling = dict.fromkeys(bytes(r["word"]) for c in ("low", "toxic") for r in strengths.where(F.col(c) >= TELLING_Z)
                            .orderBy(F.desc(c), "word").limit(TELLING_WORDS).collect())
    place = {w: _SHAPE + i for i, w in enumerate(telling)}

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = []
            for t in as_bytes(part, "text"):
                x = np.zeros(_SHAPE + len(place), np.float32)
                x[:_SHAPE], found = _shape(t or b""), _vocabulary(t or b"")
                x[[i for w, i in place.items() if w in found]] = 1
                rows.append(x.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part.column("low"), part.column("toxic")],
                                             ["x", "low", "toxic"])

    seen = sample.mapInArrow(features, "x binary, low boolean, toxic boolean").toPandas()
    x = np.frombuffer(b"".join(map(bytes, seen["x"])), np.float32).reshape(len(seen), -1).astype(float)
    mean, scale = x[:, :_SHAPE].mean(0), x[:, :_SHAPE].std(0) + 1e-6
    mean[-1], scale[-1] = 0, 1
    x[:, :_SHAPE] = (x[:, :_SHAPE] - mean) / scale
    w = np.stack([_fit(x, seen[c].to_numpy(float)) for c in ("low", "toxic")], axis=1)
    return DocumentModel(mean, scale, w[:_SHAPE], {word: w[i] for word, i in place.items()})


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(rates: DataFrame, mean: float) -> float:
    """How many documents the prior is worth: few if the groups' rates differ by more than chance explains."""
    r = rates.agg(F.sum("n").alias("n"), F.count("*").alias("groups"),
                  F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - mean, 2)).alias("spread")).first()
    within = mean * (1 - mean)
    between = ((r["spread"] or 0) - (r["groups"] or 0) * within) / max(1, r["n"] or 0)
    return min(1e4, max(1.0, within / between)) if between > 0 else 1e4


def score_documents(docs: DataFrame, model: DocumentModel, text: str = "text", host: str = "source",
                    path: str = "lang") -> DataFrame:
    """The documents with ``p_document``, ``p_host``, ``p_path`` and ``p_acceptable``, all probabilities.

    ``host`` and ``path`` name the columns with a document's site and the part
    of the site it lies in.  Existing columns of the four names are replaced.

    * A NULL or empty text is judged by its shape alone.
    * Documents with a NULL host or path form a group of their own at that level.
    * Repeated rows count as often as they occur and are all returned.
    """
    ship_package(docs.sparkSession)
    whole = set_aside(docs, text, host, path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "in_0"):
            scores = pa.array([model.acceptable(t) for t in as_bytes(part, "in_0")], pa.float64())
            yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, "p"])

    scored = lambda df: df.mapInArrow(run, StructType([*df.schema.fields]).add("p", "double"))
    groups = materialize(scored(whole.select("in_0", "in_1", "in_2")).groupBy("in_1", "in_2")
                         .agg(F.count("*").alias("n"), F.sum("p").alias("s")), "sites")
    hosts = groups.groupBy("in_1").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    total = groups.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    mean = min(1 - 1e-6, max(1e-6, total["s"] / total["n"])) if total["n"] else 0.5
    k_host, k_path = _strength(hosts, mean), _strength(groups, mean)
    hosts = hosts.select(F.col("in_1").alias("host"), ((F.col("s") + k_host * mean) / (F.col("n") + k_host)).alias("p_host"))
    sites = groups.join(hosts, groups["in_1"].eqNullSafe(hosts["host"])).select(
        "host", F.col("in_2").alias("path"), "p_host",
        ((F.col("s") + k_path * F.col("p_host")) / (F.col("n") + k_path)).alias("p_path"))
    out = scored(whole)
    out = out.join(sites, out["in_1"].eqNullSafe(sites["host"]) & out["in_2"].eqNullSafe(sites["path"]))
    odds = _logit(F.col("p")) + _logit(F.col("p_path")) - math.log(mean / (1 - mean))
    own = {"p_document": F.col("p"), "p_host": F.col("p_host"), "p_path": F.col("p_path"), "p_acceptable": 1 / (1 + F.exp(-odds))}
    return out.select(*put_back(out, [c for c in docs.columns if c not in own], text, host, path),
                      *(c.alias(name) for name, c in own.items()))
