"""Token counts, hard negatives and whitening against plain Python. All texts and vectors are made up for the tests."""

from __future__ import annotations

import os
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citemirror.llm import hard_negatives, token_counts, whitening

VECTORS = "vec_id long, embedding array<float>, label int, vector string"
ODD = [(None, [0.5] * 6, 1, ""), (901, None, 1, ""), (902, [0.5, None] * 3, 2, ""), (903, [float("nan")] * 6, 1, ""),
       (904, [float("inf")] * 6, 1, "")]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))


def test_token_counts_equal_the_tokenizer(spark, tokenizer):
    rng = random.Random(4)
    bits = [" ", "  ", "\n", " \n ", "\t", "\u00a0", "\u3000", "\x1c", "it's", "we'll", "\u2019s", "<|endoftext|>", "1234", "x1", "\U0001f642",
            "\u00e9t\u00e9", "e\u0301", "...", "word", "Word", "\u6f22\u5b57", "'"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += ["", " ", "  a  ", "word " * 60_000, "a" * 50_000, "same text", "same text", None]
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    got = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, known string"))
    assert got.columns == ["doc_id", "text", "known", "n_tokens", "n_bytes", "over_limit"]
    found = {r.doc_id: (r.n_tokens, r.n_bytes, r.over_limit) for r in got.collect()}
    for i, t in enumerate(texts):
        n = len(tokenizer.encode(t or "", add_special_tokens=False))
        assert found[i] == (n, len((t or "").encode()), n > 1024), t[:80]
    assert token_counts.count_tokens(spark.createDataFrame([], "text string")).collect() == []


def test_unsafe_tokenizers_get_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = ["Two  words", "one\nline <|endoftext|> more"]
    got = token_counts.count_tokens(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), tokenizer=path)
    assert [r.n_tokens for r in got.orderBy("doc_id").collect()] == [len(whole.encode(t, add_special_tokens=False)) for t in texts]


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (101, 67, 129), (5, 200, 5)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(1)
    m, k, n = shape
    for top in (300, 2 ** 28):
        a, b = rng.integers(-top, top, (m, k)), rng.integers(-top, top, (k, n))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def integers(vector):
    return [int(np.floor(float(np.float32(c)) * 256)) for c in vector]


def mined(rows):
    """Hard negatives as nested loops find them."""
    known = sorted({(i, tuple(integers(v)), y) for i, v, y, _ in rows if i is not None and y is not None and v and np.isfinite(np.array(v, float)).all()})
    out = []
    for i, x, y in known:
        if i % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(x, z)), j, label) for j, z, label in known if j != i)
        for p, j, _ in [s for s in scores if s[2] == y][:5]:
            inside = [s for s in scores if s[2] != y and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(i, j, rank, s[1], -p, -s[0]) for rank, s in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_equal_nested_loops(spark, monkeypatch, small):
    if small:  # several groups of anchors and tiles
        for name, value in (("ANCHORS_AT_ONCE", 9), ("TILE_ROWS", 7), ("TILE_ANCHORS", 4), ("LEAF", 2)):
            monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(6)
    rows = [(i, [rng.choice([-0.3, 0.1, 0.2, 0.25]) for _ in range(6)], rng.choice([0, 0, 0, 1, 2]), "") for i in range(300)]
    rows += [(i, [0.2] * 6, i % 2, "") for i in range(300, 420)]  # equal vectors, so equal scores
    rows += [rows[10], rows[20], rows[301], (905, [0.2] * 6, None, ""), (910, [0.2] * 6, 77, ""), *ODD]
    df = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == mined(rows) != []


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).collect() == []


def test_whitening_equals_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(data)]
    rows += [(600 + i, rows[3][1], 0, "") for i in range(200)] + ODD + [(None, rows[4][1], None, "")]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(7)).collect()
    x = np.unique([integers(v) for v in [*data, ODD[0][1]]], axis=0)
    n, s = len(x), [int(t) for t in x.sum(0)]
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * (500 + 200 + 2) and {r.n for r in got} == {n}
    for r in got:
        if r.vec_id is None or r.vec_id >= 500:
            continue
        y = integers(data[r.vec_id])
        assert r.deviation == sum((n * a - b) ** 2 for a, b in zip(y, s))
        expected = (np.array([float(Fraction(n * a - b, n)) for a, b in zip(y, s)]) @ directions[:, -r.component]) / np.sqrt(values[-r.component])
        assert abs(abs(r.whitened) - abs(expected)) < 1e-6
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    df = spark.createDataFrame([(i, [0.5, 0.0], 0, "") for i in range(5)] + ODD[1:], VECTORS)
    assert whitening.whiten(df).collect() == []
    assert whitening.whiten(df.limit(0)).collect() == []
    line = spark.createDataFrame([(i, [0.5 * i, 0.0, i * 1.0][:2 + i % 2], 0, "") for i in range(0, 6, 2)], VECTORS)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
