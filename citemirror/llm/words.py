"""Words of texts inside Spark tasks: bounded slices of Arrow batches, splitting and hashing.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  ``bytes.split()`` splits at exactly these, so
texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
"""Text handled at once by a task; a longer text makes a slice of its own."""

_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about ``limit`` bytes of text, in order."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def split_words(texts: list[bytes | None]) -> list[list[bytes]]:
    """The words of each text; a NULL text has none."""
    return [t.split() if t else [] for t in texts]


def word_hashes(docs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all documents in a row, and the number of words of each document."""
    counts = np.fromiter(map(len, docs), np.int64, len(docs))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(docs)), np.uint64, int(counts.sum())), counts


def positions(counts: np.ndarray) -> np.ndarray:
    """The place of each element within its own document, for documents of these sizes in a row."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive elements."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= _BASE
        out += hashes[k:k + n]
    return out


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` under their names and the others in one struct ``rest``, so that names can't clash."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*(F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(used)),
                       (F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))).alias("rest"))


def put_back(df: DataFrame, columns: list[str], *used: str) -> list[Column]:
    """The columns of the DataFrame that ``set_aside`` took apart, in their order."""
    return [(F.col(f"in_{used.index(c)}") if c in used else F.col("rest").getField(c)).alias(c) for c in columns]
