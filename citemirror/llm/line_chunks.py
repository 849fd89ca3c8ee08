"""Removal of multi-line passages that occur more than once in the corpus.

A rolling hash over the hashes of neighbouring lines chooses borders, so that
texts are cut into chunks at the same lines wherever these stand.  Chunks found
at an earlier place are removed first: this settles copied documents and long
passages with one row per chunk.  A passage seldom begins and ends at a border,
and a short one may hold no whole chunk.  So the remaining text is compared by
every two neighbouring lines, which extends removed chunks line by line up to
the passage's ends and finds the short ones.

Chunks and pairs count as repeated once their bytes have been compared; the first
place, by document id and position, keeps the lines and every other place loses
them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citemirror.llm.words import as_bytes, put_back, set_aside, text_slices
from citemirror.session import materialize
from citemirror.sources.ingest import ship_package

MIN_WORDS = 6
"""Words that a passage must have to be removed from a longer text, so that closing brackets of code stay."""

CHUNK_LINES = 4
"""Mean number of lines from one border to the next."""

_BASE = 0x9E3779B97F4A7C15


class Lines:
    """A text's lines; those that aren't blank are numbered from 0, and a span goes from one of them to another."""

    def __init__(self, text: bytes | None):
        self.all = text.split(b"\n") if text else []
        self.filled = [i for i, line in enumerate(self.all) if line.strip()]

    def span(self, at: int, end: int) -> bytes:
        """The bytes from line ``at`` to line ``end``, both included, with the blank lines between them."""
        return b"\n".join(self.all[self.filled[at]:self.filled[end] + 1])

    def holds(self, place: dict) -> bool:
        """Whether the span at this place has the place's key; another row with the same id may have another text."""
        return place["end"] < len(self.filled) and _key(self.span(place["at"], place["end"])) == place["key"]


def _key(span: bytes) -> int:
    """The signed 64-bit hash of a span's bytes."""
    key = xxhash.xxh3_64_intdigest(span)
    return key - (1 << 64) if key >> 63 else key


def chunks(lines: Lines, copied: list[dict] | None = None) -> list[tuple[int, int]]:
    """The spans between neighbouring borders; each border line ends one chunk and begins the next."""
    hashes = [xxhash.xxh3_64_intdigest(lines.all[i]) for i in lines.filled]
    rolling = ((a * _BASE + b) >> 7 for a, b in zip(hashes, hashes[1:]))
    borders = [i for i, h in enumerate(rolling) if i == 0 or h % CHUNK_LINES == 0]
    return list(zip(borders, [*borders[1:], len(hashes) - 1]))


def pairs(lines: Lines, copied: list[dict] | None = None) -> list[tuple[int, int]]:
    """Every two neighbouring lines that aren't both inside a copied chunk."""
    inside = {i for place in copied or () if lines.holds(place) for i in range(place["at"], place["end"])}
    return [(i, i + 1) for i in range(len(lines.filled) - 1) if i not in inside]


def _places(cut: Callable, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key and place of every span that ``cut`` makes of the texts; texts without id give none."""
    for part in text_slices(batches, "in_1"):
        part, rows = part.filter(part.column("in_0").is_valid()), []
        for doc, text, copied in zip(part.column("in_0").to_pylist(), as_bytes(part, "in_1"), part.column("places").to_pylist()):
            lines = Lines(text)
            rows += [(_key(lines.span(at, end)), doc, at, end) for at, end in cut(lines, copied)]
        if rows:
            key, doc, at, end = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(doc, pa.int64()), pa.array(at, pa.int32()),
                                              pa.array(end, pa.int32())], ["key", "doc", "at", "end"])


def _candidate_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every span whose hash occurs more than once."""
    for part in text_slices(batches, "in_1"):
        part = part.filter(part.column("places").is_valid())
        rows = {}
        for text, places in zip(as_bytes(part, "in_1"), part.column("places").to_pylist()):
            lines = Lines(text)
            rows.update(((p["key"], lines.span(p["at"], p["end"])), None) for p in places if lines.holds(p))
        if rows:
            keys, texts = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(texts, pa.binary())], ["key", "bytes"])


def _runs(filled: list[int], gone: set[int]) -> Iterator[list[int]]:
    """The lines to remove in runs that no other line interrupts."""
    run: list[int] = []
    for i in filled:
        if i in gone:
            run.append(i)
        elif run:
            yield run
            run = []
    if run:
        yield run


def _without(text: bytes, places: list[dict]) -> tuple[bytes, int]:
    """The text without the spans at these places, and the number of lines it lost."""
    lines = Lines(text)
    gone = {i for p in places if lines.holds(p) for i in range(lines.filled[p["at"]], lines.filled[p["end"]] + 1)}
    if gone.issuperset(lines.filled):
        return b"", len(lines.all)
    for run in _runs(lines.filled, gone):
        if sum(len(lines.all[i].split()) for i in run) < MIN_WORDS:
            gone.difference_update(range(run[0], run[-1] + 1))
    return b"\n".join(line for i, line in enumerate(lines.all) if i not in gone), len(gone)


def _without_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "in_1"):
        kept = [_without(text, places) if text and places else (text, 0)
                for text, places in zip(as_bytes(part, "in_1"), part.column("places").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [part.column("in_0"), pa.array([k[0] for k in kept], pa.binary()).cast(pa.string()), part.column("rest"),
             pa.array([k[1] for k in kept], pa.int64())], ["in_0", "in_1", "rest", "removed"])


def _with_places(texts: DataFrame, found: DataFrame) -> DataFrame:
    """The texts with an array of the places found in each; all columns stay, so that Spark moves the texts only once."""
    places = found.groupBy("doc").agg(F.collect_set(F.struct("at", "end", "key")).alias("places"))
    return texts.join(places, texts["in_0"] == places["doc"], "left").drop("doc")


def _repeated(texts: DataFrame, cut: Callable) -> DataFrame:
    """key, doc, at, end, later: all places of the spans that occur more than once, of those that ``cut`` makes."""
    spans = texts.mapInArrow(partial(_places, cut), "key long, doc long, at int, end int")
    firsts = (spans.groupBy("key").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"))
              .where(F.col("n") > 1).select("key", "first"))
    # A pair that shares a line with its own first place, as in a row of equal lines, is no second place.
    later = (F.col("doc") != F.col("first.doc")) | (F.col("at") > F.col("first.at") + 1)
    return spans.join(firsts, "key").select("key", "doc", "at", "end", later.alias("later"))


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           removed: str | None = None) -> DataFrame:
    """The documents with repeated passages of two or more lines taken out of their texts; all other columns as they are.

    ``removed`` names an extra column for the number of lines a document lost.

    * Blank lines don't count towards the two; those inside a passage must be the same and go with it.
    * A single line that is repeated between other lines stays, and so does a passage of fewer than MIN_WORDS words.
    * A NULL text stays NULL; a text of two or more lines that is repeated whole becomes empty, its row stays.
    * A row without id is returned as it is and is no first place for others.
    * Rows that repeat a document (same id, same text) lose nothing to each other.
    * Lines that share a hash but not their bytes are left alone.
    """
    ship_package(docs.sparkSession)
    whole = set_aside(docs.withColumn(doc_id, F.col(doc_id).cast("long")), doc_id, text)
    nowhere = F.lit(None).cast("array<struct<at: int, end: int, key: bigint>>")
    copied = materialize(_repeated(whole.withColumn("places", nowhere), chunks), "line-chunks")
    found = copied.union(_repeated(_with_places(whole, copied.where("later")), pairs))
    same_key = _with_places(whole, found).mapInArrow(_candidate_texts, "key long, bytes binary")
    clashes = same_key.distinct().groupBy("key").count().where(F.col("count") > 1).select("key")
    out = _with_places(whole, found.where("later").join(clashes, "key", "left_anti")).mapInArrow(
        _without_repeats, StructType([*whole.schema.fields]).add("removed", "long"))
    return out.select(*put_back(out, docs.columns, doc_id, text),
                      *([F.col("removed").alias(removed)] if removed else []))
