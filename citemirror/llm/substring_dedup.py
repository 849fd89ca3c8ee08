"""Removal of word sequences that a document repeats from another one.

Any run of ``WINDOW`` (13) words that also starts in a document with a smaller
id is removed.  Comparing every 13-word window of a corpus is costly, so
candidates come from difference-cover anchors: shorter windows (7 words) are
hashed only at positions whose remainder modulo 7 is 0, 1 or 3.  Every
remainder is the difference of two of these, so wherever two documents share 13
words, at one of the first seven offsets both stand on a cover position, and
they share that anchor.  Only windows around shared anchors are then extended to
13 words and compared.

Shuffles carry hashes, ids and positions.  Each task first settles what its own
rows already decide, so a passage found in a third of all documents adds one row
per block of rows to a key instead of one per document.  The text is exchanged
once, by document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemirror.llm.words import as_bytes, positions, split_words, text_slices, window_hashes, word_hashes
from citemirror.sources.ingest import ship_package

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
BLOCK_ROWS = 2_000_000
"""Candidate rows that a task settles among themselves before they are exchanged."""

# more: -1 while only the exchange can tell whether the place is shared; else it is, with those up to ``more`` words on.
# What changes from row to row (upper bytes of the key, lower ones of the place) is adjacent, so that shuffles compress well.
_ROWS = pa.schema([("key", pa.int64()), ("at", pa.int32()), ("more", pa.int32()), ("doc", pa.int64())])
_ROWS_DDL = "key long, at int, more int, doc long"


def _settled(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], later_only: bool) -> Iterator[pa.RecordBatch]:
    """Rows of one block; places that the block itself shows to be shared are known and sent as runs.

    Per key the row of the smallest document stays open, as do its repeats
    within that document.  The others are known; with ``later_only`` the first
    document is open because only a smaller one can decide it, without it one
    open row speaks for the first document in the exchange.
    """
    if not parts:
        return
    key, doc, at = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((at, doc, key))
    key, doc, at = key[order], doc[order], at[order]
    start = np.r_[True, key[1:] != key[:-1]][:len(key)]
    group = np.cumsum(start) - 1
    known = doc != doc[start][group]
    if not later_only:
        # The smallest document shares the key too: its row is sent once to speak for the block, once as known.
        shared = np.zeros(int(start.sum()), bool)
        shared[group[known]] = True
        again = shared[group] & ~known
        key, doc, at, known = (np.concatenate(x) for x in (
            (key, key[again]), (doc, doc[again]), (at, at[again]), (known, np.ones(int(again.sum()), bool))))
    key, doc, at, more = (np.concatenate(x) for x in zip((key[~known], doc[~known], at[~known], np.full(int((~known).sum()), -1)),
                                                         _runs(doc[known], at[known], every_place=later_only)))
    order = np.lexsort((at, doc))  # neighbours then differ little, which compresses well
    for i in range(0, len(key), 100_000):
        s = order[i:i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(key[s].view(np.int64)), pa.array(at[s].astype(np.int32)),
                                          pa.array(more[s].astype(np.int32)), pa.array(doc[s])], schema=_ROWS)


def _runs(doc: np.ndarray, at: np.ndarray, every_place: bool) -> tuple[np.ndarray, ...]:
    """key 0, document, first place and words to the last place of runs of places, or of cover positions, in a row."""
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    rank = at if every_place else at // PERIOD * len(COVER) + np.searchsorted(COVER, at % PERIOD)
    start = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (np.diff(rank) > 1)][:len(doc)])
    last = np.r_[start[1:], len(doc)][:len(start)] - 1
    return np.zeros(len(start), np.uint64), doc[start], at[start], at[last] - at[start]


def _blocks(found: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], later_only: bool) -> Iterator[pa.RecordBatch]:
    parts, rows = [], 0
    for part in found:
        parts.append(part)
        rows += len(part[0])
        if rows >= BLOCK_ROWS:
            yield from _settled(parts, later_only)
            parts, rows = [], 0
    yield from _settled(parts, later_only)


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of every document, each once per document."""
    def found():
        for part in text_slices(batches, "text"):
            docs = np.array(part.column("doc").to_pylist(), np.int64)
            hashes, counts = word_hashes(split_words(as_bytes(part, "text")))
            place, of = positions(counts), np.repeat(np.arange(len(counts)), counts)
            # 48 bits do for candidates: a chance match costs a comparison of full windows, nothing else.
            keys = window_hashes(hashes, ANCHOR) & ~np.uint64(0xFFFF)
            n = len(keys)
            keep = np.isin(place[:n] % PERIOD, COVER) & (place[:n] + ANCHOR <= counts[of[:n]])
            # A document of fewer than WINDOW words has no window to lose or to lend.
            keep &= counts[of[:n]] >= WINDOW
            yield keys[keep], docs[of[:n][keep]], place[:n][keep].astype(np.int32)

    return _blocks(found(), later_only=False)


def _shared_rows(batches: Iterable[pa.RecordBatch], later_only: bool) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and document: those whose key occurs in another document, or in a smaller one."""
    last_key, first_doc, held = None, None, []

    def out(doc, at, more=0):
        return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array((at.astype(np.int64) << 32) + more)], ["doc", "run"])

    for batch in batches:
        if not len(batch):
            continue
        key, doc, at = (batch.column(c).to_numpy() for c in ("key", "doc", "at"))
        more = batch.column("more").to_numpy()
        known = more >= 0
        if known.any():
            yield out(doc[known], at[known], more[known])
            key, doc, at = key[~known], doc[~known], at[~known]
            if not len(key):
                continue
        start = np.r_[key[0] != last_key, key[1:] != key[:-1]]
        group = np.cumsum(start)  # 0: the key that the batch before ended with
        firsts = np.r_[first_doc if first_doc is not None else 0, doc[start]]
        later = doc != firsts[group]
        if later_only:
            yield out(doc[later], at[later])
        else:
            shared = np.zeros(len(firsts), bool)
            shared[group[later]] = True
            take = shared[group]
            if shared[0] and held:
                yield out(*(np.concatenate(x) for x in zip(*held)))
                held = []
            yield out(doc[take], at[take])
            tail = group == group[-1]
            if group[-1] > 0:
                held = []
            if not shared[group[-1]]:
                held.append((doc[tail], at[tail]))
        last_key, first_doc = key[-1], firsts[group[-1]]


def _exchange(rows: DataFrame, later_only: bool) -> DataFrame:
    """doc, run (first place and words to the last one, 32 bits each): places whose key is shared.

    Open rows meet by key; known ones, which need no partner, are dealt out evenly.
    """
    known = F.col("more") >= 0
    met = (rows.repartition(F.when(known, F.xxhash64("doc", "at")).otherwise(F.col("key")))
           .sortWithinPartitions(known, "key", "doc"))
    return met.mapInArrow(lambda it: _shared_rows(it, later_only), "doc long, run long")


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every full window that holds a shared anchor at one of its first offsets."""
    def found():
        for part in text_slices(batches, "text"):
            part = part.filter(part.column("places").is_valid())
            docs = np.array(part.column("doc").to_pylist(), np.int64)
            hashes, counts = word_hashes(split_words(as_bytes(part, "text")))
            if not len(hashes):
                continue
            place, of = positions(counts), np.repeat(np.arange(len(counts)), counts)
            lists = part.column("places")
            runs, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(counts)), np.diff(lists.offsets.to_numpy()))
            begin, end = np.cumsum(counts)[owner] - counts[owner], np.cumsum(counts)[owner]
            near = np.zeros(len(hashes) + 1, np.int64)  # a window holds an anchor that starts up to PERIOD - 1 words later
            np.add.at(near, np.clip(begin + (runs >> 32) - (PERIOD - 1), begin, end), 1)
            np.add.at(near, np.clip(begin + (runs >> 32) + (runs & 0xFFFFFFFF) + 1, begin, end), -1)
            keys = window_hashes(hashes, WINDOW)
            n = len(keys)
            keep = (np.cumsum(near)[:n] > 0) & (place[:n] + WINDOW <= counts[of[:n]])
            yield keys[keep], docs[of[:n][keep]], place[:n][keep].astype(np.int32)

    return _blocks(found(), later_only=True)


def _strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words under each repeated window."""
    for part in text_slices(batches, "text"):
        out = {"doc_id": part.column("doc").to_pylist(), "n_words": [], "n_removed": [], "kept_text": []}
        for words, places in zip(split_words(as_bytes(part, "text")), part.column("places").to_pylist()):
            out["n_words"].append(len(words))
            if places:
                edge = np.zeros(len(words) + WINDOW + 1, np.int64)
                runs = np.array(places)
                np.add.at(edge, np.minimum(runs >> 32, len(words)), 1)
                np.add.at(edge, np.minimum((runs >> 32) + (runs & 0xFFFFFFFF) + WINDOW, len(words)), -1)
                words = [w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
            out["n_removed"].append(out["n_words"][-1] - len(words))
            out["kept_text"].append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["doc_id"], pa.int64()), pa.array(out["n_words"], pa.int64()),
             pa.array(out["n_removed"], pa.int64()), pa.array(out["kept_text"], pa.binary()).cast(pa.string())],
            names=list(out))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed, kept_text: each text without the words it repeats from smaller document ids.

    Windows are judged on the input, so what one document loses does not
    change what another one loses.  Kept words are joined by one space.

    * A NULL or empty text has no words; its kept text is empty.
    * A row without id is returned whole and lends no windows.
    * Rows that repeat an id count as one document: none removes words from another.
    * Other columns are ignored, whatever their names.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    per_doc = lambda found: found.groupBy("doc").agg(F.collect_set("run").alias("places"))
    anchors = docs.where(F.col("doc").isNotNull()).mapInArrow(_anchors, _ROWS_DDL)
    near = docs.join(per_doc(_exchange(anchors, later_only=False)), "doc", "left")
    repeated = _exchange(near.mapInArrow(_windows, _ROWS_DDL), later_only=True)
    return (docs.join(per_doc(repeated), "doc", "left")
            .mapInArrow(_strip, "doc_id long, n_words long, n_removed long, kept_text string"))


def digest_kept(result: DataFrame) -> DataFrame:
    """The result with the SHA-256 of each kept text in place of the text."""
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
