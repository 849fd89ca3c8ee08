"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; similar texts get fingerprints that differ in few
bits.  Distinct fingerprints are dealt to shards by a vantage-point tree over
Hamming distance: each node compares a fingerprint with one vantage fingerprint
and goes left within the node's radius, right beyond it.  As a search, a
fingerprint visits every shard that its ball of ``max_bits`` overlaps, which the
triangle inequality tells from the same distances.  Each shard then searches its
own members exactly with a tree of the same kind.

The shard tree is built from a bounded sample (it only balances the shards; the
result doesn't depend on it).  A shard returns a spanning forest of the pairs it
finds, never all pairs, and ``component_labels`` joins the forests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemirror.llm.words import as_bytes, text_slices
from citemirror.operators.graph import component_labels
from citemirror.session import materialize
from citemirror.sources.ingest import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SHARD_ROWS = 16_384
"""Fingerprints that a shard owns, about; the number of shards grows with the corpus."""
SAMPLE_ROWS = 65_536
"""Fingerprints that the driver reads to build the shard tree, at most."""
LEAF_PAIRS = 1 << 18


def _fingerprints(texts: list[bytes | None], size: int) -> np.ndarray:
    hashes, counts = [], []
    for t in texts:
        words = t.lower().split() if t else []  # bytes.lower() changes A-Z only
        if len(words) > size:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
        else:
            shingles = [b" ".join(words)] if words else []
        before = len(hashes)
        hashes.extend(xxhash.xxh64_intdigest(s, SEED) for s in shingles)
        counts.append(len(hashes) - before)
    counts = np.array(counts, np.int64)
    out = np.zeros(len(texts), "<u8")
    full = counts > 0
    if full.any():
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums = np.add.reduceat(bits, (np.cumsum(counts) - counts)[full], axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * sums > counts[full][:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fp (the 64 bits as a long): one row per document.

    A bit is set when more than half of the text's shingle hashes set it.  A
    text shorter than a shingle is one shingle; one without words (NULL too)
    has fingerprint zero.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 2 << 20):
            fps = _fingerprints(as_bytes(part, "text"), shingle_words)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, fp long")


def _distance(fps: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(fps ^ vantage).astype(np.int16)


class _Shards:
    """The shard tree: inner nodes (vantage, radius, near, far), leaves numbered from 0."""

    def __init__(self, sample: np.ndarray, shards: int):
        self.leaves = 0
        self.root = self._grow(sample, len(sample) / shards)

    def _grow(self, sample: np.ndarray, leaf: float):
        if len(sample) > leaf and len(sample) > 1:
            vantage = sample[0]
            away = _distance(sample, vantage)
            radius = int(np.median(away))
            if (away > radius).sum() == 0:
                radius -= 1
            near = away <= radius
            if near.any() and not near.all():
                return vantage, radius, self._grow(sample[near], leaf), self._grow(sample[~near], leaf)
        self.leaves += 1
        return self.leaves - 1

    def visits(self, fps: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Shard, the fingerprints whose ball overlaps it, and whether it owns them."""
        todo = [(self.root, fps, np.ones(len(fps), bool))]
        while todo:
            node, x, owned = todo.pop()
            if not len(x):
                continue
            if isinstance(node, int):
                yield node, x, owned
                continue
            vantage, radius, near, far = node
            away = _distance(x, vantage)
            for child, reach, own in ((near, away <= radius + bits, away <= radius), (far, away > radius - bits, away > radius)):
                todo.append((child, x[reach], (owned & own)[reach]))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (member, smallest member) with the same connectivity as the pairs (a, b)."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, label[u], low)
        np.minimum.at(new, label[v], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def _close_pairs(owned: np.ndarray, asked: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A forest of the pairs of ``owned`` and ``asked`` that differ in at most ``bits`` bits, leaf by leaf."""
    todo = [(owned, asked)]
    while todo:
        x, y = todo.pop()
        if not len(x) or not len(y):
            continue
        if len(x) * len(y) > LEAF_PAIRS and len(x) > 64:
            away = _distance(x, x[len(x) // 2])
            radius = int(np.median(away))
            if (away > radius).sum() == 0:
                radius -= 1
            near = away <= radius
            if near.any():
                to = _distance(y, x[len(x) // 2])
                todo += [(x[near], y[to <= radius + bits]), (x[~near], y[to > radius - bits])]
                continue
        step = max(1, LEAF_PAIRS // len(x))
        for i in range(0, len(y), step):
            hit, own = np.nonzero(np.bitwise_count(y[i:i + step, None] ^ x[None, :]) <= bits)
            a, b = y[i:i + step][hit], x[own]
            if (a != b).any():
                yield _forest(a[a != b], b[a != b])


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """src, dst: links that connect all fingerprints (column ``fp``, no value twice) within ``max_bits`` bits."""
    count = distinct.count()
    sample = (distinct.select("fp").orderBy(F.xxhash64("fp"), "fp").limit(SAMPLE_ROWS).toPandas()["fp"]
              .to_numpy(np.int64).view(np.uint64))
    tree = _Shards(sample, -(-max(1, count) // shard_rows))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, x, owned in tree.visits(batch.column("fp").to_numpy().view(np.uint64), max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), shard, np.int32)), pa.array(x.view(np.int64)), pa.array(owned)],
                    ["shard", "fp", "owned"])

    def search(group: pa.Table) -> pa.Table:
        fps = group.column("fp").to_numpy().view(np.uint64)
        owned = group.column("owned").to_numpy()
        found = list(_close_pairs(np.sort(fps[owned]), fps, max_bits))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64),) * 2
        if len(a):
            a, b = _forest(a, b)
        return pa.table({"src": a.view(np.int64), "dst": b.view(np.int64)})

    return (distinct.select("fp").mapInArrow(deal, "shard int, fp long, owned boolean")
            .groupBy("shard").applyInArrow(search, "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id: the smallest document id reachable over links.

    Documents link when their fingerprints differ in at most ``max_bits`` bits.

    * Texts without words (NULL, empty) share fingerprint zero and link like any other.
    * A row without id gets its fingerprint and a NULL component; it links nothing.
    * Repeated rows come back as often as they came.
    """
    each = materialize(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    distinct = materialize(each.where(F.col("doc_id").isNotNull()).groupBy("fp").agg(F.min("doc_id").alias("owner")),
                           "fingerprints")
    links = near_fingerprints(distinct, max_bits)
    owner = lambda end: distinct.select(F.col("fp").alias(end), F.col("owner").alias(f"{end}_owner"))
    links = links.join(owner("src"), "src").join(owner("dst"), "dst").select(
        F.col("src_owner").alias("src"), F.col("dst_owner").alias("dst"))
    labels = component_labels(links).select(F.col("id").alias("owner"), "component")
    groups = distinct.join(labels, "owner", "left").select("fp", F.coalesce("component", "owner").alias("component"))
    return each.join(groups, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that a near duplicate with a smaller id stands for; columns unchanged."""
    groups = near_duplicate_groups(docs, doc_id, text)
    later = groups.where(F.col("component_id") < F.col("doc_id")).select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(later, doc_id, "left_anti")
