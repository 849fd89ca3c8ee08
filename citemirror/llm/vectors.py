"""Embedding vectors as exact integers.

A component c becomes floor(256 * c).  Sums and products of these integers are
exact, so results depend neither on the order of rows nor on the number of tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 256
LARGEST = 2 ** 40


def is_finite(vector: str) -> Column:
    """True for a vector without missing, infinite or NaN components."""
    return F.forall(F.col(vector), lambda c: F.abs(c.cast("double")) < float("inf"))


def integer_matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """The vectors as rows of integers, ended with zeros where they are shorter than the longest or ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    steps = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    if len(steps) and np.abs(steps).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST // STEPS}, too large for exact sums")
    out = np.zeros((len(vectors), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = steps.astype(np.int64)
    return out


def roomy(values: np.ndarray, bound: int) -> np.ndarray:
    """The integers as they are where results up to ``bound`` fit 64 bits, else as Python's unbounded ones."""
    return values if bound < 2 ** 63 else values.astype(object)
