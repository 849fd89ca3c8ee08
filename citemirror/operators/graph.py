"""Connected components by repeated contraction of the graph.

Each round gives every node a fresh random rank and points it at the lowest
ranked node among itself and its neighbours, follows those pointers a few
steps, and replaces both ends of every edge by what they point at.  Edges that
fall inside one node vanish, so the graph shrinks by a constant factor per
round whatever its shape: long chains, hubs and one giant component alike.
Once the remaining edges fit a fixed bound, one task joins them up.

A hub only adds per-task partial minima to the aggregation, and the joins have
one row per node on one side, so adaptive execution can split a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemirror.session import materialize

SOLVE_EDGES = 500_000
"""Edges that one task may join up; larger graphs are contracted first."""


def star_edges(groups: DataFrame, items: str = "items") -> DataFrame:
    """Edges linking each item of a group to the group's smallest item (same connectivity, linear size)."""
    g = groups.where(F.size(items) > 1).select(F.array_min(items).alias("hub"), F.col(items))
    return g.select(F.col("hub").alias("src"), F.explode(items).alias("dst")).where(F.col("src") != F.col("dst"))


def _join_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the edges of one task: each node and a node that stands for its component."""
    parent: dict = {}

    def find(x):
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for pdf in batches:
        for a, b in zip(pdf["src"].tolist(), pdf["dst"].tolist()):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    if parent:
        yield pd.DataFrame({"n": list(parent), "to": [find(x) for x in parent]})


def _contraction(edges: DataFrame, round_no: int) -> DataFrame:
    """n, to: a node of the same component for every node; clearly fewer nodes are pointed at than point."""
    rank = lambda c: F.struct(F.xxhash64(F.lit(round_no), c).alias("rank"), F.col(c).alias("id"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    step = (both.groupBy(F.col("src").alias("n")).agg(F.min(rank("dst")).alias("low"))
            .select("n", F.least(F.col("low"), rank("n"))["id"].alias("to")))
    step = materialize(step, "components")
    for _ in range(2):
        step = (step.join(step.select(F.col("n").alias("to"), F.col("to").alias("next")), "to")
                .select("n", F.col("next").alias("to")))
    return materialize(step, "components")


def component_labels(edges: DataFrame, solve_edges: int = SOLVE_EDGES) -> DataFrame:
    """id, component: the smallest id reachable, for every node that has an edge.

    ``edges`` has ``src`` and ``dst`` (undirected); edges with a NULL end and
    loops link nothing.
    """
    edges = (edges.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    edges = materialize(edges, "components")
    labels, round_no = None, 0
    while True:
        last = edges.count() <= solve_edges
        if last:
            schema = f"n {edges.schema['src'].dataType.simpleString()}, to {edges.schema['src'].dataType.simpleString()}"
            layer = materialize(edges.coalesce(1).mapInPandas(_join_up, schema), "components")
        else:
            layer = _contraction(edges, round_no)
        if labels is None:
            labels = layer
        else:
            # A node that lost its last edge in an earlier round keeps what it pointed at.
            step = layer.select(F.col("n").alias("to"), F.col("to").alias("next"))
            labels = labels.join(step, "to", "left").select("n", F.coalesce("next", "to").alias("to"))
        if last:
            break
        ends = layer.select(F.col("n").alias("src"), F.col("to").alias("a"))
        edges = edges.join(ends, "src").join(ends.select(F.col("src").alias("dst"), F.col("a").alias("b")), "dst")
        edges = materialize(edges.where(F.col("a") != F.col("b"))
                            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(),
                            "components")
        round_no += 1
    smallest = labels.groupBy("to").agg(F.min("n").alias("component"))
    return labels.join(smallest, "to").select(F.col("n").alias("id"), "component")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id",
                         solve_edges: int = SOLVE_EDGES) -> DataFrame:
    """node, component: the smallest node id reachable from each node.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``
    (undirected).  Nodes without edges are their own component.
    """
    labels = component_labels(edges, solve_edges).withColumnRenamed("id", node)
    return (nodes.select(node).distinct().join(labels, node, "left")
            .select(node, F.coalesce("component", node).alias("component")))
