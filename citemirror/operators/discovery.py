"""Literature-based discovery: things that are never named together but share many neighbours.

With a vocabulary of tens of thousands of headings, most of them linked to
thousands of others, a join over common neighbours would make hundreds of
billions of rows.  The nodes are dealt to blocks instead, and each task counts
the common neighbours of two blocks as a product of two 0/1 matrices.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citemirror.sources.ingest import ship_package

BLOCK = 1024
"""Nodes in a block, on average."""
COLUMNS = 4096
"""Neighbours that are multiplied at once."""


def _common_neighbours(near: list[np.ndarray]) -> np.ndarray:
    """How many neighbours every two of the nodes share."""
    _, column = np.unique(np.concatenate(near), return_inverse=True)
    row = np.repeat(np.arange(len(near)), [len(x) for x in near])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(near), len(near)), np.float32)
    for start in range(0, int(column[-1]) + 1, COLUMNS):
        some = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        part = np.zeros((len(near), COLUMNS), np.float32)
        part[row[some], column[some] - start] = 1
        shared += part @ part.T
    return shared


def _best_hidden(nodes: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best hidden links between the nodes of two blocks, or within one block."""
    nodes = nodes.sort_values("node", ignore_index=True)  # of equal counts, the smaller name comes first
    near = [np.asarray(x, np.int64) for x in nodes["near"]]
    shared = _common_neighbours(near)
    names, ids, block = nodes["node"].to_numpy(), nodes["id"].to_numpy(), nodes["block"].to_numpy()
    one_block = (block == block[0]).all() and nodes["low"][0] == nodes["high"][0]
    found = []
    for i, linked in enumerate(near):
        count = np.where(np.isin(ids, linked) | (ids == ids[i]), 0, shared[i])
        if not one_block:
            count[block == block[i]] = 0
        best = np.argsort(-count, kind="stable")[:k]
        found += [(names[i], names[j], int(count[j])) for j in best if count[j]]
    return pd.DataFrame(found, columns=["node", "hidden", "bridges"])


def hidden_links(edges: DataFrame, k: int = 10) -> DataFrame:
    """node, hidden, bridges: the ``k`` nodes that share most neighbours with each node without being its neighbour.

    ``edges`` (a, b) holds every link in both directions, once each; ties go to
    the smaller node.  A node's neighbours are held as one array, so this is for
    vocabularies, not for graphs of people or documents.
    """
    ship_package(edges.sparkSession)
    near = edges.groupBy(F.col("a").alias("node")).agg(F.collect_list(F.xxhash64("b")).alias("near"))
    blocks = max(1, -(-edges.agg(F.count_distinct("a")).first()[0] // BLOCK))
    dealt = near.withColumn("id", F.xxhash64("node")).withColumn("block", F.pmod("id", F.lit(blocks)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    pairs = dealt.select("*", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    found = pairs.groupBy("low", "high").applyInPandas(lambda nodes: _best_hidden(nodes, k), "node string, hidden string, bridges bigint")
    order = Window.partitionBy("node").orderBy(F.desc("bridges"), F.asc("hidden"))
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")
