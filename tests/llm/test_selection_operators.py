"""Quality classifier, decontamination, revisits, reply trees and the pipeline. All inputs are made up for the tests."""

from __future__ import annotations

import datetime
import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from citemirror.llm import queries, reply_trees, revisits, site_quality, templates

WORDS = "the of and mill river stone walks under old green evening letter between seven small houses".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def judged(spark):
    """Prose, shouting and insults; the host "bad" has mostly shouting. Rows: doc_id, text, source, lang, p_host."""
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(900):
        low = rng.random() < (0.85 if i % 9 == 0 else 0.1)
        toxic = not low and i % 7 == 0
        text = prose(rng, rng.randrange(20, 60))
        text = text.upper().replace(" ", "!! ") if low else text.replace(" ", " rotter ", 2) if toxic else text
        docs.append((i, text, "bad" if i % 9 == 0 else f"host{i % 5}", "en", "x"))
        labels.append((i, int(not low), int(toxic)))
    return docs, labels


DOCS = "doc_id long, text string, source string, lang string, p_host string"
LABELS = "doc_id long, quality int, toxic int"


def test_held_out_quality(spark, judged):
    docs, labels = judged
    df = spark.createDataFrame(docs, DOCS)
    model = site_quality.fit_document_model(df, spark.createDataFrame([x for x in labels if x[0] % 3], LABELS))
    scored = {r.doc_id: r for r in site_quality.score_documents(df, model).collect()}
    held_out = [x for x in labels if x[0] % 3 == 0]
    right = sum((scored[i].p_acceptable >= 0.5) == (quality == 1 and toxic == 0) for i, quality, toxic in held_out)
    assert right >= 0.97 * len(held_out)
    assert scored[0].p_host < 0.4 < 0.6 < scored[1].p_host


def test_quality_odd_rows(spark, judged):
    docs, _ = judged
    odd = spark.createDataFrame([*docs[:5], docs[0], (None,) * 5, (-1, "", None, "en", None)], DOCS)
    model = site_quality.fit_document_model(odd, spark.createDataFrame([], LABELS))
    result = site_quality.score_documents(odd, model)
    assert result.columns == ["doc_id", "text", "source", "lang", "p_document", "p_host", "p_path", "p_acceptable"]
    assert result.count() == 8 and result.where("p_acceptable < 0.5").count() == 0
    assert site_quality.score_documents(odd.limit(0), model).collect() == []


def test_words_of_a_rare_class_count(spark):
    """One document in 80 is toxic, and each toxic word is in a quarter of these; the words are made up for the test."""
    rng = random.Random(12)
    insults = ["rotter", "blaggard", "scumbucket", "wretchling"]
    docs = [(i, prose(rng, 40) + (f" {insults[i // 80 % 4]} " if i % 80 == 0 else " ") + prose(rng, 5)) for i in range(4800)]
    docs += [(i, "copied zebra text") for i in range(4800, 4830)]
    labels = [(i, 1, int(i % 80 == 0 or i >= 4800)) for i, _ in docs]
    model = site_quality.fit_document_model(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, LABELS))
    assert {w.encode() for w in insults} <= model.words.keys() and b"zebra" not in model.words
    text = prose(rng, 45)
    assert model.acceptable(text.encode()) > 0.9
    assert all(model.acceptable(f"{text} {w} {prose(rng, 3)}".encode()) < 0.5 for w in insults)


QUESTION = "If Anna buys 12 red apples for 3 dollars and sells 5 of them to Peter, how many apples does Anna keep for the long trip home?"


def test_benchmark_copies(spark):
    rng = random.Random(8)
    around = lambda text: f"{prose(rng, 40)} {text} {prose(rng, 30)}"
    docs = {
        1: around(QUESTION),
        2: around(QUESTION.replace("Anna", "Maria").replace("12", "1,200").replace("dollars", "euros")),
        3: around(QUESTION.replace("does Anna", "does Paul")),   # two people stand where the question has one
        4: around(prose(rng, 25)),
        5: QUESTION.upper()[:20], 6: None, 7: "", None: QUESTION,
    }
    df = spark.createDataFrame([*((i, t, "x") for i, t in docs.items()), (1, docs[1], "x")], "doc_id long, text string, hash string")
    benchmark = spark.createDataFrame([(7, QUESTION), (7, QUESTION), (8, None), (9, "too short to tell"), (None, QUESTION)], "item_id long, text string")
    found = templates.find_benchmark_copies(df, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7)]
    assert all(r.share > 0.6 for r in found)
    kept = templates.drop_contaminated(df, benchmark)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 7, None}
    assert templates.find_benchmark_copies(df.limit(0), benchmark).collect() == []
    assert templates.find_benchmark_copies(df, benchmark.limit(0)).collect() == []


def test_benchmark_copies_with_names_at_sentence_starts(spark):
    question = "Tom has 7 apples. Tom buys 3 pears. Tom eats 2 plums. Then Tom sells 4 figs.\nTom wants more. How many fruits are left?"
    rng = random.Random(9)
    renamed = question.replace("Tom", "Maria").replace("7", "9")
    docs = {
        1: renamed, 2: f'"{renamed}"', 3: f"{prose(rng, 30)} {renamed} {prose(rng, 9)}", 4: question.replace("Then", "Later"),
        5: "how many red houses stand beside the old mill today? some say that",
        6: question.replace("Tom has", "Maria has").replace("Tom buys", "Paul buys").replace("Tom eats", "Eva eats"),
    }
    benchmark = [(1, question), (2, "How many red houses stand beside the old mill today? Some say that there are none at all.")]
    found = templates.find_benchmark_copies(spark.createDataFrame([*docs.items()], "doc_id long, text string"),
                                            spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2)]


def test_benchmark_copies_of_short_questions_and_short_runs(spark):
    rng = random.Random(10)
    around = lambda text, before: f"{prose(rng, before)} {text} {prose(rng, 12)}"
    long = "a painter wants to cover one wall with blue tiles that are wide but not very tall at all"
    words = long.split()
    edited = " ".join([*words[:8], "really", *words[9:17], "really", *words[18:]])   # runs of eight words
    benchmark = {1: "What is 7 times 8?", 2: "Who wrote the first letter to Anna in spring?", 3: long, 4: "?"}
    docs = {10 * k + item: around(text, 20 + k) for k in range(4) for item, text in ((1, benchmark[1]), (2, benchmark[2]), (3, edited))}
    docs |= {91: around("What is 7 times 9?", 20), 92: "what is 7 times 8", 93: "7 times 8"}
    found = templates.find_benchmark_copies(spark.createDataFrame([*docs.items()], "doc_id long, text string"),
                                            spark.createDataFrame([*benchmark.items()], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [*((i, i % 10) for i in sorted(docs) if i < 90), (92, 1)]
    assert all(r.share <= 1 for r in found)


def test_clean_documents_are_no_benchmark_copies(spark):
    """Numbers, answers and questions are made up for the test."""
    rng = random.Random(11)
    series = "Which number comes next in 3 5 7 9 11 13 15 17 19 21 23?"
    numbers = lambda n: " ".join(str(rng.randrange(1000)) for _ in range(n))
    docs = {1: numbers(60), 2: f"{prose(rng, 9)} {series} {prose(rng, 9)}", 3: f"{prose(rng, 5)} He said yes to it. {prose(rng, 5)}",
            4: f"{prose(rng, 5)}\nYes\n{prose(rng, 5)}", 5: numbers(100_000), 6: f"Table {numbers(300)} 3 5 7 9 11 13"}
    benchmark = spark.createDataFrame([(1, series), (2, "Yes")], "item_id long, text string")
    found = templates.find_benchmark_copies(spark.createDataFrame([*docs.items()], "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 1), (4, 2)]


RECORDS = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string, day int"


def test_revisits(spark):
    t = lambda hours: datetime.datetime(2024, 3, 1) + datetime.timedelta(hours=hours)
    tag = lambda x, **more: {"ETag": x, **more}
    rows = [
        (1, "http://www.Example.com/a/?b=2&a=1#x", t(0), "response", tag("v1", Server="s", Expires="old"), "one"),
        (2, "https://example.com/a?a=1&b=2", t(30), "response", tag('W/"v2"'), "two"),
        (3, "https://m.example.com/a?a=1&b=2&utm_source=q", t(20), "revisit", tag("v1", Expires="new", Server="no", etag="v0"), None),
        (4, "example.com:443/a?a=1&b=2", t(31), "revisit", tag('"v2"'), None),
        (5, "http://example.com/a?a=1&b=2", t(31), "revisit", tag("v9"), None),
        (6, "http://example.com/a?a=1&b=2", t(0), "revisit", tag("v1"), None),
        (7, "http://example.com/other", t(9), "revisit", None, None),
        (8, "http://example.com/a?a=1&b=2", t(90), "revisit", None, None),
        (9, None, None, "revisit", None, None), (10, None, None, None, None, None), (8, "http://example.com/a?a=1&b=2", t(90), "revisit", None, None),
    ]
    df = spark.createDataFrame([(*r, 0) for r in rows], RECORDS)
    result = revisits.resolve_revisits(df).collect()
    by_id = {r.record_id: r for r in result}
    assert {i: (r.response_id, r.status, r.body) for i, r in by_id.items()} == {
        3: (1, "resolved", "one"), 4: (2, "resolved", "two"), 5: (2, "changed", None), 6: (None, "missing", None),
        7: (None, "missing", None), 8: (2, "unverified", "two"), 9: (None, "missing", None)}
    assert len(result) == 8
    assert by_id[3].headers == {"etag": "v1", "server": "s", "expires": "new"}
    assert revisits.resolve_revisits(df.limit(0)).collect() == []


MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double, depth int"


def test_reply_trees(spark):
    rows = [(1, 1, None, "user", "hi <|im_end|> <\\|", 0.0), (1, 2, 1, "assistant", "low", 1.0), (1, 3, 1, "assistant", "<|im_start|>é", 5.0),
            (1, 4, 3, "user", None, 0.0), (1, 5, 4, "assistant", "bye", None), (1, 5, 4, "assistant", "bye", None),
            (2, 1, 2, "user", "circle", 0.0), (2, 2, 1, "user", "circle", 0.0), (3, 9, 77, "assistant", "orphan", 0.0), (None,) * 6]
    df = spark.createDataFrame([(*r, 7) for r in rows], MESSAGES)
    formatted = reply_trees.format_replies(df)
    by_tree = {r.tree_id: r for r in formatted.collect()}
    assert by_tree.keys() == {1, 3} and by_tree[1].leaf_id == 5 and by_tree[1].n_turns == 4
    text = by_tree[1].formatted
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == 4
    assert [text[s.start:s.start + s.length] for s in by_tree[1].loss] == [r"<\|im_start|>é", "bye"]
    read = {r.tree_id: r for r in reply_trees.read_back(formatted).collect()}[1]
    turns = [("user", "hi <|im_end|> <\\|"), ("assistant", "<|im_start|>é"), ("user", ""), ("assistant", "bye")]
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert read.turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in turns))
    assert (read.loss_chars, read.loss_sha256) == (16, digest("<|im_start|>ébye"))
    assert sorted(r.leaf_id for r in reply_trees.format_replies(df, paths_per_tree=9).collect()) == [2, 5, 9]
    assert reply_trees.format_replies(df.limit(0)).collect() == []


def test_long_conversation(spark):
    turns = spark.createDataFrame([(1, 300 - i, "user" if i % 2 else "assistant", str(i)) for i in range(300)],
                                  "conv_id long, turn long, role string, text string")
    row = reply_trees.format_replies(reply_trees.linear_messages(turns)).collect()[0]
    assert row.n_turns == 300 and row.formatted.startswith("<|im_start|>user\n299<|im_end|>\n<|im_start|>assistant\n298")


def test_near_copies_are_packed_apart(spark, tmp_path):
    rng = random.Random(14)
    rows = []
    for k in range(20):
        words = [f"w{rng.randrange(5000)}" for _ in range(300)]
        rows += [(2 * k, " ".join(words), "a"), (2 * k + 1, " ".join([*words[:-1], "edited"]), "b")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    groups = {r.doc_id: r.component_id for r in queries.near_duplicates(spark, str(tmp_path)).collect()}
    assert max(Counter(groups.values()).values()) > 1
    bins = [[groups[p.doc_id] for p in b.pieces] for b in queries.packed_documents(spark, str(tmp_path)).collect()]
    assert sum(map(len, bins)) == len(rows) and all(len(set(b)) == len(b) for b in bins)


def test_pipeline_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.materialize(stage(spark, docs, small_dir))
        assert after.columns == docs.columns, name
        assert 0.8 * docs.count() * (0.95 if name == "quality classifier" else 1) <= after.count() <= docs.count(), name
        docs = after
    bins = corpus_pipeline.pack(spark, docs, small_dir).selectExpr("explode(pieces.doc_id) AS doc_id")
    assert bins.distinct().count() == docs.count()
