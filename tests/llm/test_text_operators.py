"""Operators on document texts against plain Python over small built tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from citemirror.llm import fertility, line_chunks, packing, pseudo_likelihood, simhash, substring_dedup

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, key string, rest string, doc int, at int, fp int"
"""Documents with extra columns whose names the operators use inside."""


def sentence(rng, n):
    return " ".join(rng.choice(["red", "blue", "Été", "ж", "tree", "house", "runs", "sees", "old", "new", "mill", "x1"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, a hot passage, blank, NULL and very long texts, in no order."""
    rng = random.Random(5)
    shared, hot = sentence(rng, 40), sentence(rng, 13)
    block = "\n".join(sentence(rng, 6) for _ in range(30))
    texts = [None, "", " \n\t ", "one", "two words", "\n".join(["same line here"] * 9)]
    texts += [sentence(rng, 60) + "\n" + shared + "\n" + sentence(rng, 9) for _ in range(4)]
    texts += [sentence(rng, rng.randrange(8, 90)) + " " + hot + " " + sentence(rng, 5) for _ in range(25)]
    texts += [block, "first\n" + block, block + "\nlast\nlines", block, "A\x0bb\x0cc\rd\x85e f g " * 4]
    texts += [sentence(rng, 30_000), texts[12], texts[12] + " end", texts[13].upper()]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "b", None]), "k", "r", 1, 2, 3) for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Dealt over several tasks, so that no task sees all."""
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id")


def with_odd_rows(spark, rows):
    """A repeated row and a row of NULLs."""
    return spark.createDataFrame([*rows, rows[8], (None,) * 9], SCHEMA)


@pytest.fixture
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def without_passages(rows):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_repeated_passages(spark, rows, docs):
    result = substring_dedup.digest_kept(substring_dedup.remove_repeated_passages(docs))
    expected = without_passages(rows)
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == expected
    assert sum(v[1] for v in expected.values()) > 100


def test_repeated_passages_odd_rows(spark, rows, none):
    result = substring_dedup.remove_repeated_passages(with_odd_rows(spark, rows)).collect()
    assert len(result) == len(rows) + 2
    expected = without_passages(rows)
    assert all(r.n_removed == (expected[r.doc_id][1] if r.doc_id is not None else 0) for r in result)
    assert substring_dedup.remove_repeated_passages(none).collect() == []


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(points, bits):
    root = {i: i for i in points}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in points:
        for b in points:
            if a < b and (points[a] ^ points[b]).bit_count() <= bits:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in points}


def test_near_duplicate_groups(spark, rows, docs, none):
    points = {r[0]: fingerprint(r[1]) for r in rows}
    groups = components(points, 2)
    result = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in result} == {i: (f"{points[i]:016x}", groups[i]) for i in points}
    odd = with_odd_rows(spark, rows)
    assert [r.component_id for r in simhash.near_duplicate_groups(odd).where("doc_id IS NULL").collect()] == [None]
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns
    assert Counter(r.doc_id for r in kept.collect()).keys() == {None, *groups.values()}
    assert simhash.near_duplicate_groups(none).collect() == []


def test_fingerprint_search_over_many_shards(spark):
    rng = random.Random(9)
    points = [rng.getrandbits(64) for _ in range(300)]
    for p in points[:150]:
        points += [p ^ 1 << rng.randrange(64), p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)]
    points = {i: p for i, p in enumerate(dict.fromkeys(points))}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    links = simhash.near_fingerprints(spark.createDataFrame([(signed(p),) for p in points.values()], "fp long"), 2, shard_rows=40)
    at = {signed(p): i for i, p in points.items()}
    root = components(points, 2)
    found = {i: i for i in points}

    def find(i):
        while found[i] != i:
            i = found[i]
        return i

    for r in links.collect():
        a, b = find(at[r.src]), find(at[r.dst])
        found[max(a, b)] = min(a, b)
    assert {i: find(i) for i in points} == root


def without_repeated_lines(rows):
    """Each text without the lines of pairs that occur before, by comparison of all pairs."""
    first, expected = {}, {}
    for i, text in sorted((r[0], r[1]) for r in rows):
        lines = (text or "").split("\n")
        filled = [k for k, line in enumerate(lines) if line.strip(" \t\r\v\f")]
        gone = set()
        for at, (a, b) in enumerate(zip(filled, filled[1:])):
            doc, place = first.setdefault(tuple(lines[a:b + 1]), (i, at))
            if doc != i or at > place + 1:
                gone |= set(range(a, b + 1))
        left = [line for k, line in enumerate(lines) if k not in gone]
        expected[i] = None if text is None else "\n".join(left) if set(filled) - gone or not filled else ""
    return expected


def test_repeated_chunks(spark, rows, docs, none):
    expected = without_repeated_lines(rows)
    result = line_chunks.remove_repeated_chunks(docs, removed="n")
    assert result.columns == [*docs.columns, "n"]
    assert {r.doc_id: r.text for r in result.collect()} == expected
    assert sum(r.n for r in result.collect()) > 60
    odd = line_chunks.remove_repeated_chunks(with_odd_rows(spark, rows)).collect()
    assert len(odd) == len(rows) + 2 and all(r.text == expected.get(r.doc_id) for r in odd)
    assert line_chunks.remove_repeated_chunks(none).collect() == []


def test_short_shared_passages_are_removed_whole(spark):
    line = lambda *name: "line " + " ".join(map(str, name))
    texts, expected = [], {}
    for k in range(60):
        passage = [line("shared", k, j) for j in range(2 + k % 5)]
        for copy in range(3):
            before, after = ([line(side, k, copy, j) for j in range((k + copy) % 4)] for side in ("before", "after"))
            texts.append((3 * k + copy, "\n".join([*before, *passage, *after])))
            expected[3 * k + copy] = "\n".join([*before, *([] if copy else passage), *after])
    # One shared line between others stays; a text repeated whole leaves nothing, blank lines included.
    for text, left in (("a\nsame\nb", None), ("c\nsame\nd", None), ("\n\ne\n\nf\n\n", None), ("\n\ne\n\nf\n\n", "")):
        expected[len(texts)] = text if left is None else left
        texts.append((len(texts), text))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(docs).collect()} == expected


def test_short_endings_of_code_stay(spark):
    """Two functions made up for the test; they share their last lines and a comment of two lines."""
    note = "// The caller must hold the lock of this table\n// and release it once all rows have been written."
    docs = {1: f"int one() {{\n{note}\n  if (a) {{\n    go(1);\n    }}\n}}", 2: f"int two() {{\n{note}\n  while (b) {{\n    stop(2);\n    }}\n}}"}
    got = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(spark.createDataFrame([*docs.items()], "doc_id long, text string")).collect()}
    assert got == {1: docs[1], 2: docs[2].replace(note + "\n", "")}


def test_packing_round_trip(spark, rows, none):
    docs = with_odd_rows(spark, rows)
    bins = packing.pack_documents(docs, capacity=100).collect()
    assert len({b.bin_id for b in bins}) == len(bins)
    source, parts = {r[0]: r[3] for r in rows} | {None: None}, Counter()
    pieces = {}
    for b in bins:
        named = [source[p.doc_id] for p in b.pieces if source[p.doc_id] is not None]
        assert len(set(named)) == len(named)
        assert b.n_words == sum(p.n_words for p in b.pieces) <= 100
        for p in b.pieces:
            assert len(WORD.findall(p.text)) == p.n_words
            parts[p.doc_id, p.part] += 1
            pieces.setdefault(p.doc_id, {})[p.part] = p.text
    assert {i: "".join(t for _, t in sorted(p.items())) for i, p in pieces.items()} == {r[0]: r[1] or "" for r in rows} | {None: ""}
    assert parts[rows[8][0], 0] == 2
    assert packing.pack_documents(none).collect() == []


def test_best_fit_takes_the_tightest_compatible_bin():
    # 60 and 50 open two bins; 40 fits the first exactly but shares its source, so it goes to the second.
    assert packing.best_fit([60, 50, 40, 10], ["a", "b", "a", None], [1, 2, 3, 1], 100) == [[0], [1, 2, 3]]


def test_text_verdicts(spark, rows, docs, none):
    result = {r.doc_id: r for r in fertility.judge_texts(docs).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(result[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert result[i].base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (result[i].kept and result[i].base_failed)
    assert fertility.judge_texts(with_odd_rows(spark, rows)).count() == len(rows) + 2
    assert fertility.judge_texts(none).collect() == []


def test_text_verdicts_reject_garbled_text(spark):
    rng = random.Random(4)
    common = "the of and to in is that for with was as on are this be at from have or by".split()
    plain = [" ".join(rng.choice(common) for _ in range(rng.randrange(80, 300))) for _ in range(80)]
    garbled = " ".join("".join(rng.choice("qxzjkvw#%ƣ") for _ in range(7)) for _ in range(200))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*plain, garbled])], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in fertility.judge_texts(docs).collect()}
    assert not kept.pop(80) and sum(kept.values()) >= 78


def test_network_gives_the_probabilities_of_a_plain_softmax():
    rng = np.random.default_rng(3)
    net = pseudo_likelihood.Network()
    target = rng.integers(0, pseudo_likelihood.WORDS, 40).astype(np.int32)
    places = len(pseudo_likelihood._AROUND)
    context = rng.integers(0, pseudo_likelihood.WORDS, (40, places)) + np.arange(places) * (pseudo_likelihood.WORDS + 1)
    share = lambda z, i: math.exp(z[i]) / sum(math.exp(x) for x in z)

    def plain(net, row, word):
        h = [math.tanh(sum(net.around[c][k] for c in row)) for k in range(pseudo_likelihood.WIDTH)] + [1]
        out = lambda weights: [sum(a * b for a, b in zip(w, h)) for w in weights]
        c = word // pseudo_likelihood.CLASSES
        within = net.words[c * pseudo_likelihood.CLASSES:(c + 1) * pseudo_likelihood.CLASSES]
        return math.log(share(out(net.classes), c) * share(out(within), word % pseudo_likelihood.CLASSES))

    for _ in range(2):  # as it begins, and trained
        expected = [plain(net, row, word) for row, word in zip(context, target)]
        assert np.allclose(net.log_probabilities(context, target), expected, atol=1e-4)
        before = sum(expected)
        seen = pseudo_likelihood.Network(np.zeros_like(net.flat))
        for _ in range(30):
            net.train(context, target, seen)
    assert sum(net.log_probabilities(context, target)) > before / 2


def test_training_step_follows_the_plain_gradient_and_handles_all_classes_together(monkeypatch):
    """Most words are of one class, as in real text, and fill more than one block."""
    calls, error = [], pseudo_likelihood._error
    monkeypatch.setattr(pseudo_likelihood, "_error", lambda z, right: calls.append(len(right)) or error(z, right))
    rng = np.random.default_rng(8)
    n, size, places = 1100, pseudo_likelihood.CLASSES, len(pseudo_likelihood._AROUND)
    target = np.where(rng.random(n) < 0.6, rng.integers(0, 3, n), rng.integers(0, pseudo_likelihood.WORDS, n)).astype(np.int32)
    context = rng.integers(0, 50, (n, places)) + np.arange(places) * (pseudo_likelihood.WORDS + 1)
    net, seen = pseudo_likelihood.Network(), pseudo_likelihood.Network(np.zeros_like(pseudo_likelihood.Network().flat))
    around, classes, words = (w.astype(np.float64) for w in (net.around, net.classes, net.words))

    h = np.c_[np.tanh(around[context].sum(axis=1)), np.ones(n)]
    share = lambda z: np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
    own = words.reshape(size, size, -1)[target // size]
    among = share(h @ classes.T) - np.eye(size)[target // size]
    within = share(np.einsum("nwk,nk->nw", own, h)) - np.eye(size)[target % size]
    back = among @ classes + np.einsum("nw,nwk->nk", within, own)
    grads = np.zeros_like(around), among.T @ h, np.zeros_like(words).reshape(size, size, -1)
    np.add.at(grads[0], context, (back * (1 - h * h))[:, None, :-1])
    np.add.at(grads[2], target // size, within[:, :, None] * h[:, None, :])
    grad = np.concatenate([g.ravel() for g in grads]) / n
    expected = net.flat - 0.1 * grad / (np.abs(grad) + 1e-4)

    net.train(context, target, seen)
    assert np.allclose(np.sqrt(seen.flat), np.abs(grad), atol=1e-6)
    assert np.allclose(net.flat, expected, atol=1e-4)
    assert calls == [n, n]  # once for the classes and once for the words within them, not once per class


def test_fluency_prefers_text_in_order(spark, none):
    rng = random.Random(1)
    chain = lambda: " ".join(f"a{k} b{k} c{k} d{k}" for k in (rng.randrange(8) for _ in range(40)))
    texts = [chain() for _ in range(400)]
    jumbled = []
    for t in texts[:50]:
        words = t.split()
        rng.shuffle(words)
        jumbled.append(" ".join(words))
    docs = spark.createDataFrame([*enumerate([*texts, *jumbled]), (None, None), (-1, "")], "doc_id long, text string")
    scores = {r.doc_id: r for r in pseudo_likelihood.score_fluency(docs).collect()}
    assert sum(scores[i].per_word > scores[400 + i].per_word for i in range(50)) == 50
    assert (scores[None].log_likelihood, scores[-1].per_word) == (0.0, None)
    assert pseudo_likelihood.score_fluency(none).collect() == []


def test_fluency_tells_rare_words_from_random_strings(spark):
    """The strings are made up for the test."""
    rng = random.Random(6)
    common, rare = ([f"{kind}{i}" for i in range(n)] for kind, n in (("common", 1100), ("rare", 400)))
    texts = [" ".join(common * 8), *(" ".join(rng.sample(rare, 400)) for _ in range(5))]
    strings = " ".join(f"{rng.getrandbits(60):x}" for _ in range(400))
    docs = spark.createDataFrame([*enumerate(texts), (98, strings), (99, strings), (None, strings)], "doc_id long, text string").repartition(3)
    result = pseudo_likelihood.score_fluency(docs).collect()
    scores = {r.doc_id: r.per_word for r in result}
    assert len(result) == len(texts) + 3 and scores[98] == pytest.approx(scores[None])
    # A rare word occurs five times and a string three times, in contexts that the network can't tell apart.
    assert scores[1] - scores[98] == pytest.approx(math.log(5 / 3), abs=0.05)
