"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts are turned into templates: numbers, units after a number and capitalised
words become typed placeholders, all other words lower case.  A capitalised word
that begins a sentence may be a name or not, so questions are also indexed with
these words as they are, for copies that write them small.
Windows of template words are joined by hash.  A copy of a question, plain or
re-parameterised, lines up with it window after window at one offset; there each
value of the question must stand for one and the same value of the document.
What lines up but mixes values is a common phrase, not a copy.  Where a sentence
begins, a word that stayed the same doesn't count as a value, since one "Then"
may have been edited and another one not.

Everything is built-in column functions.  Questions and documents are hashed at
every word, so any ``WINDOW`` template words in common are found.  A question of
fewer words is looked for as a whole line or sentence, with the values it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
MIN_SHARE = 0.5
"""The part of a question's words that a document must hold."""

UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "miles", "mile", "mg", "g", "kg", "lb", "tons", "ml", "l",
         "litres", "liters", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "dollars",
         "euros", "cents", "degrees", "watts", "volts", "mph", "kmh")
"""Words that name a unit when they follow a number."""

_NAME, _NUMBER, _UNIT, _START = "\u0001", "\u0002", "\u0003", "\u0004"
"""Marks of values; ``_START`` is that of a capitalised word that follows no word, in templates it is a name."""
_MARKS = _NAME + _NUMBER + _UNIT + _START


def _marked(text: Column) -> Column:
    """The text with a mark before every value that a placeholder can stand for."""
    steps = (
        (f"[{_MARKS}]", " "),
        (r"(\p{N})[.,](?=\p{N})", "$1"),                                   # 1,000 and 2.5 are one number each
        (r"([\p{L}\p{N},;:] )(?=\p{Lu}\p{Ll})", f"$1{_NAME}"),
        (rf"(?<![\p{{L}}\p{{N}}{_NAME}])(?=\p{{Lu}}\p{{Ll}})", _START),
        (r"(\p{N}+)", f"{_NUMBER}$1"),
        (rf"({_NUMBER}\p{{N}}+) ?(?=(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))", f"$1 {_UNIT}"),
        # A row of values alone would fit any other one, so a value that begins a window of them stays as it is.
        (rf"[{_MARKS}](?=[\p{{L}}\p{{N}}]+(?:[^\p{{L}}\p{{N}}{_MARKS}]*[{_MARKS}][\p{{L}}\p{{N}}]+){{{WINDOW - 1}}})", ""),
    )
    for pattern, by in steps:
        text = F.regexp_replace(text, pattern, by)
    return F.regexp_replace(text, rf"^[^\p{{L}}\p{{N}}{_MARKS}]+", "")


def _split(text: Column) -> Column:
    return F.split(text, rf"[^\p{{L}}\p{{N}}{_MARKS}]+")


def template_words(text: Column) -> Column:
    """The words of a text's template."""
    return _template(F.translate(_marked(text), _START, _NAME))


def _template(marked: Column) -> Column:
    return _split(F.lower(F.regexp_replace(marked, rf"([{_MARKS}])[\p{{L}}\p{{N}}]+", "$1")))


def template_values(text: Column) -> Column:
    """For each word of the template the word in the text; those under a placeholder begin with its mark."""
    return _split(_marked(text))


def _windows(words: Column, size: int) -> Column:
    """place, hash of every window of ``size`` words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, size)).alias("hash")))


def _plain_words(text: Column) -> Column:
    """The words of a text in lower case, values included."""
    words = F.split(F.lower(F.regexp_replace(text, r"(\p{N})[.,](?=\p{N})", "$1")), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def _short_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, share: questions of fewer than ``WINDOW`` words that are a line or a sentence of a document."""
    asked = items.select("item_id", F.xxhash64(_plain_words(F.col("text"))).alias("hash"))
    units = F.array_union(F.split("text", r"\n"), F.split("text", r"(?<=[.!?])\s+|\n"))
    held = docs.select("doc_id", F.explode(units).alias("unit")).select("doc_id", F.xxhash64(_plain_words(F.col("unit"))).alias("hash"))
    return held.join(asked, "hash").select("doc_id", "item_id", F.lit(1.0).alias("share")).distinct()


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """doc_id, item_id, share: documents that hold at least ``MIN_SHARE`` of a question's words.

    * NULL texts and texts without words match nothing.
    * A question of fewer than ``WINDOW`` words is found only as a whole line or sentence with the same values, upper or lower case.
    * Where ``WINDOW`` or more values follow each other, as in a table of numbers, they must be the same.
    * Rows without id are not reported.  Repeated documents or questions are reported once.
    * Only the id and text columns are read, so other columns may have any name.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.col("doc_id").isNotNull())
    items = (benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
             .where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).distinct()
             .select("item_id", "text", template_words(F.col("text")).alias("words"), template_values(F.col("text")).alias("values"),
                     _template(F.translate(_marked(F.col("text")), _START, "")).alias("plain_starts"))
             # A text that ends in a full stop has an empty last word.
             .select("item_id", "text", *(F.filter(c, lambda w: w != "").alias(c) for c in ("words", "values", "plain_starts")))
             .where(F.size("words") > 0))
    short, items = items.where(F.size("words") < WINDOW), items.where(F.size("words") >= WINDOW)
    both = F.arrays_zip(_windows(F.col("words"), WINDOW).alias("names"), _windows(F.col("plain_starts"), WINDOW).alias("plain"))
    asked = items.select("item_id", F.size("words").alias("length"), "values", F.explode(both).alias("w")).select(
        "item_id", "length", F.col("w.names.at").alias("item_at"), F.array_distinct(F.array("w.names.hash", "w.plain.hash")).alias("hashes"),
        F.slice("values", F.col("w.names.at") + 1, WINDOW).alias("item_values"))
    held = (docs.select("doc_id", template_words(F.col("text")).alias("words"))
            .select("doc_id", F.explode(_windows(F.col("words"), WINDOW)).alias("w"))
            .select("doc_id", F.col("w.at").alias("at"), F.col("w.hash").alias("hash")))
    matches = held.join(asked.select(F.explode("hashes").alias("hash"), "item_id", "item_at"), "hash").drop("hash")

    # Values are read again from the few documents with a match.
    values = (docs.join(matches.groupBy("doc_id").agg(F.collect_set(F.struct("at", "item_id", "item_at")).alias("found")), "doc_id")
              .select("doc_id", template_values(F.col("text")).alias("values"), "found")
              .select("doc_id", F.explode(F.transform("found", lambda m: F.struct(
                  m["item_id"].alias("item_id"), m["item_at"].alias("item_at"), (m["at"] - m["item_at"]).alias("offset"),
                  F.slice("values", m["at"] + 1, WINDOW).alias("values")))).alias("m"))
              .select("doc_id", "m.*"))
    lined_up = values.join(asked.select("item_id", "item_at", "length", "item_values"), ["item_id", "item_at"])
    bare = lambda value: F.lower(F.translate(value, _MARKS, ""))
    starts = lambda p: p["theirs"].startswith(_START) | p["ours"].startswith(_START)
    pairs = F.transform(
        F.filter(F.arrays_zip(F.col("item_values").alias("theirs"), F.col("values").alias("ours")),
                 lambda p: F.substring(p["theirs"], 1, 1).between(_NAME, _START) & ~(starts(p) & (bare(p["theirs"]) == bare(p["ours"])))),
        lambda p: F.struct(bare(p["theirs"]).alias("theirs"), bare(p["ours"]).alias("ours")))
    copy = ["doc_id", "item_id", "offset"]
    mixed = (lined_up.select(*copy, F.explode(pairs).alias("p")).groupBy(*copy, "p.theirs")
             .agg(F.min("p.ours").alias("low"), F.max("p.ours").alias("high")).where(F.col("low") != F.col("high"))
             .select(*copy).distinct())
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        F.collect_set("item_at"), lambda at: F.sequence(at, at + WINDOW - 1)))))
    copies = (lined_up.join(mixed, copy, "left_anti").groupBy("doc_id", "item_id")
              .agg(F.least(covered / F.max("length"), F.lit(1.0)).alias("share")).where(F.col("share") >= MIN_SHARE))
    return copies if short.isEmpty() else copies.unionByName(_short_copies(docs, short))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark question; columns unchanged, rows without id kept."""
    found = find_benchmark_copies(docs, benchmark, doc_id, text).select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(found, doc_id, "left_anti")
