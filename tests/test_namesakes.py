"""Telling namesakes apart, against a pairwise comparison of all mentions. Names and places are made up for the tests."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from citemirror.functions.ids import author_id
from citemirror.operators.namesakes import split_namesakes


def people_by_pairs(mentions):
    """Person of each (source_id, rank), by comparing every two mentions of a name."""
    names = {}
    for source, _, name, _ in mentions:
        names.setdefault(source, set()).add(name)
    person = {(m[0], m[1]): (m[0], m[1]) for m in mentions}
    for a, b in itertools.combinations(mentions, 2):
        if a[2] == b[2] and ((a[3] and a[3] == b[3]) or (names[a[0]] & names[b[0]]) - {a[2]}):
            old, new = sorted((person[a[:2]], person[b[:2]]), reverse=True)
            person = {m: new if p == old else p for m, p in person.items()}
    return {m: f"{p[0]}:{p[1]}" for m, p in person.items()}


def test_people_match_pairwise_comparison(spark):
    rng = random.Random(4)
    rows = [(str(s), rank, f"n{rng.randrange(40)}", rng.choice([None, None, *(f"place {i}" for i in range(25))]))
            for s in range(5, 125) for rank in range(1, rng.choice([2, 2, 3, 4, 13]))]
    rows += [("900", 1, "twin", None), ("900", 2, "twin", None), ("901", 1, "twin2", None), ("901", 2, "twin2", None),
             ("901", 3, "once", None)]
    df = spark.createDataFrame([*rows, ("5", 99, "", "place 1"), ("6", 99, "", "place 1")],
                               "source_id string, author_rank long, name string, affiliation string")
    authors = df.withColumn("author_id", author_id(F.col("name"), F.lit(None), F.lit(None)))
    got = split_namesakes(authors).collect()
    assert {(r.source_id, r.author_rank): r.person_id for r in got} == people_by_pairs(rows)
    assert len(got) == len(rows)
    assert split_namesakes(authors.limit(0)).collect() == []
