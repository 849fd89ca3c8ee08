"""Packing of documents into fixed-length training sequences by conflict-constrained best fit.

A bin holds up to ``capacity`` words and never two texts of one source or of one
duplicate cluster, so that no sequence repeats itself or one site.  Bins are kept
in order of the room they have left and carry a bitmap of their sources and one
of their clusters.  The longest texts go first; each starts at the tightest bin
with enough room and moves on to the next roomier one until both bitmaps allow
it, which gives the tightest compatible bin.  Only if there is none, a new bin
opens.

Rows are dealt out evenly first, which mixes the sources.  Tasks then pack blocks
of a fixed number of documents, so time and memory per block stay the same
however large the corpus or one source is.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemirror.llm.words import as_bytes, text_slices
from citemirror.sources.ingest import ship_package

CAPACITY = 2048
BLOCK_PIECES = 8192
BLOCK_BYTES = 48 << 20
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_PIECE = pa.struct([("doc_id", pa.int64()), ("part", pa.int32()), ("n_words", pa.int32()), ("text", pa.string())])
BINS_SCHEMA = "n_words int, pieces array<struct<doc_id: bigint, part: int, n_words: int, text: string>>"


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[list[int]]:
    """Bins, as lists of indexes, for pieces that come longest first.  A source or cluster of None has no conflicts.

    A piece that is in several clusters has a tuple of them.
    """
    bit: dict = {}
    open_bins: list[tuple[int, int]] = []  # (room left, bin), tightest first
    held_sources: list[int] = []
    held_clusters: list[int] = []
    bins: list[list[int]] = []
    for i, size in enumerate(sizes):
        source = 0 if sources[i] is None else 1 << bit.setdefault(("source", sources[i]), len(bit))
        cluster = 0
        for c in clusters[i] if isinstance(clusters[i], tuple) else (clusters[i],):
            cluster |= 0 if c is None else 1 << bit.setdefault(("cluster", c), len(bit))
        at = bisect_left(open_bins, (size, -1))
        while at < len(open_bins) and (held_sources[open_bins[at][1]] & source or held_clusters[open_bins[at][1]] & cluster):
            at += 1
        if at < len(open_bins):
            room, b = open_bins.pop(at)
        else:
            room, b = capacity, len(bins)
            bins.append([])
            held_sources.append(0)
            held_clusters.append(0)
        bins[b].append(i)
        held_sources[b] |= source
        held_clusters[b] |= cluster
        if room > size:
            insort(open_bins, (room - size, b))
    return bins


def _cut(text: bytes, capacity: int) -> Iterator[tuple[int, bytes]]:
    """The text in pieces of at most ``capacity`` words, with their numbers of words; joined they are the text."""
    words = len(text.split())
    if words <= capacity:
        yield words, text
        return
    starts = [m.start() for i, m in enumerate(_WORD.finditer(text)) if i % capacity == 0]
    starts[0] = 0
    for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(text)])):
        yield min(capacity, words - i * capacity), text[a:b]


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                   cluster: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """bin_id, n_words, pieces (doc_id, part, n_words, text): one row per training sequence.

    A text of more than ``capacity`` words is cut before a word into parts
    numbered from 0, which joined are the text again.  ``cluster`` names the
    column with a document's duplicate cluster.  Texts with the same words in
    the same order, A-Z in either case, are kept apart in any case.

    * A NULL or blank text is a piece of no words and is packed like any other, so every document is in the result.
    * Documents with a NULL source conflict by cluster only.
    * Repeated rows are one cluster and so land in different bins.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = [], 0
        for part in text_slices(batches, "text"):
            clusters = part.column("cluster").to_pylist()
            for i, (doc, src, body) in enumerate(zip(part.column("doc").to_pylist(), part.column("source").to_pylist(),
                                                     as_bytes(part, "text"))):
                body = body or b""
                same = (clusters[i], xxhash.xxh3_64_digest(b" ".join(body.lower().split())))
                pieces += [(n, doc, k, piece, src, same) for k, (n, piece) in enumerate(_cut(body, capacity))]
                held += len(body)
                if len(pieces) >= BLOCK_PIECES or held >= BLOCK_BYTES:
                    yield packed(pieces)
                    pieces, held = [], 0
        if pieces:
            yield packed(pieces)

    def packed(pieces: list[tuple]) -> pa.RecordBatch:
        pieces.sort(key=lambda p: (-p[0], p[1] is None, p[1] or 0, p[2]))
        bins = best_fit([p[0] for p in pieces], [p[4] for p in pieces], [p[5] for p in pieces], capacity)
        order = [pieces[i] for b in bins for i in b]
        columns = [pa.array([p[1] for p in order], pa.int64()), pa.array([p[2] for p in order], pa.int32()),
                   pa.array([p[0] for p in order], pa.int32()), pa.array([p[3] for p in order], pa.binary()).cast(pa.string())]
        ends = np.cumsum([0, *map(len, bins)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array([sum(pieces[i][0] for i in b) for b in bins], pa.int32()),
             pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, fields=list(_PIECE)))],
            ["n_words", "pieces"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"), F.col(source).alias("source"),
                       (F.col(cluster) if cluster else F.lit(None).cast("long")).alias("cluster"))
    bins = rows.hint("rebalance").mapInArrow(run, BINS_SCHEMA)
    return bins.select(F.monotonically_increasing_id().alias("bin_id"), "n_words", "pieces")
