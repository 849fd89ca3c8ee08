"""Quality rules from word statistics and from how public tokenizers take a text apart.

Base rules reject very short texts and texts that mostly repeat themselves.  For
the others three figures are measured: characters per token, the share of tokens
that are single fallback bytes, and how evenly the tokens are used (entropy over
its maximum).  Garbled text, symbol soup and text in the wrong language stand
apart from normal text of their language there.  Each language (or script, where
the language is unknown) has its own bands: the middle half of its documents,
extended by a multiple of its width and more for short texts.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citemirror.llm.words import as_bytes, positions, split_words, text_slices, window_hashes
from citemirror.session import materialize
from citemirror.sources.ingest import ship_package

PIECES, RANKS = "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"
RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000
REPEAT_WORDS = 5
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
BAND_WIDTH = 2.8
SHORT_WORDS = 400
SLACK = {"chars_per_token": 0.005, "fallback_share": 0.05, "evenness": 0.02}
"""Half width that a band has at least, whatever the spread of its language."""

_SPACE, _CONTINUED = b" \t\n\v\f\r", bytes(range(0x80, 0xC0))
_NOT_SYMBOLS = bytes(set(range(256)) - set(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = ("doc_id long, lang string, " + ", ".join(f"{c} long" for c in _COUNTS)
           + ", chars_per_token double, fallback_share double, evenness double")


class _Vocabularies:
    """Tokens of words, kept for the words seen lately."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        with open(os.path.join(folder, RANKS), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.ranks = tiktoken.Encoding("ranks", pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.clear()

    def clear(self) -> None:
        self.place: defaultdict = defaultdict()
        self.place.default_factory = self.place.__len__
        self.tokens, self.sizes, self.others = (np.zeros(0, np.int32) for _ in range(3))

    def number(self, docs: list[list[bytes]]) -> np.ndarray:
        """A number for every word; equal words have equal numbers, at which the arrays hold their tokens."""
        if len(self.place) > CACHED_WORDS:
            self.clear()
        known, place = len(self.place), self.place
        at = np.array([place[w] for w in chain.from_iterable(docs)], np.int64)
        new = [w.decode("utf-8", "replace") for w in list(place)[known:]]
        if new:
            ids = self.pieces.encode(new, num_threads=1)
            self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, ids), np.int32, len(ids))])
            self.tokens = np.concatenate([self.tokens, np.fromiter(chain.from_iterable(ids), np.int32)])
            self.others = np.concatenate([self.others, np.fromiter(
                (len(self.ranks.encode_ordinary(" " + w)) for w in new), np.int32, len(new))])
        return at


def _per_doc(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _repeated_words(at: np.ndarray, counts: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Words of each document that lie in a window of REPEAT_WORDS words found there twice or more."""
    scrambled = (at.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    scrambled ^= scrambled >> np.uint64(32)
    keys = window_hashes(scrambled * np.uint64(0xD6E8FEB86659FD93), REPEAT_WORDS)
    n = len(keys)
    whole = np.flatnonzero(positions(counts)[:n] + REPEAT_WORDS <= counts[of[:n]])
    keys = keys[whole] ^ (of[whole].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    _, group, times = np.unique(keys, return_inverse=True, return_counts=True)
    edge = np.zeros(len(at) + 1, np.int64)
    again = whole[times[group] > 1]
    np.add.at(edge, again, 1)
    np.add.at(edge, again + REPEAT_WORDS, -1)
    return _per_doc(np.cumsum(edge)[:-1] > 0, counts)


def _evenness(tokens: np.ndarray, of: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Entropy of each document's tokens over the entropy of as many different ones."""
    pairs = np.sort(of * (1 << 20) + tokens)
    start = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][:len(pairs)])
    times = np.diff(np.r_[start, len(pairs)])
    n = np.maximum(n_tokens, 1)
    spread = np.bincount(pairs[start] >> 20, times * np.log2(times), len(n))
    return np.where(n > 1, (np.log2(n) - spread / n) / np.log2(np.maximum(n, 2)), 1.0)


def _measure(batches: Iterable[pa.RecordBatch], folder: str | None) -> Iterator[pa.RecordBatch]:
    vocabularies = _Vocabularies(folder or os.environ["TOKENIZER_DIR"])
    for part in text_slices(batches, "text"):
        texts = [t or b"" for t in as_bytes(part, "text")]
        docs = split_words(texts)
        at, counts = vocabularies.number(docs), np.fromiter(map(len, docs), np.int64, len(docs))
        of = np.repeat(np.arange(len(docs)), counts)
        sizes = vocabularies.sizes[at].astype(np.int64)
        first = (np.cumsum(vocabularies.sizes, dtype=np.int64) - vocabularies.sizes)[at]
        tokens = vocabularies.tokens[np.repeat(first, sizes) + positions(sizes)]
        n_tokens, others = _per_doc(sizes, counts), _per_doc(vocabularies.others[at], counts)
        chars = np.array([len(t.translate(None, _SPACE + _CONTINUED)) for t in texts], np.int64)
        lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
        fallback = _per_doc(vocabularies.is_byte[tokens], n_tokens)
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"), part.column("lang"), pa.array(counts), pa.array(chars),
            pa.array([len(t.translate(None, _NOT_SYMBOLS)) for t in texts], pa.int64()),
            pa.array([len(x) - len(set(x)) for x in lines], pa.int64()), pa.array(_repeated_words(at, counts, of)),
            pa.array(2 * chars / np.maximum(n_tokens + others, 1)), pa.array(fallback / np.maximum(n_tokens, 1)),
            pa.array(_evenness(tokens, np.repeat(of, sizes), n_tokens))],
            ["doc_id", "lang", *_COUNTS, "chars_per_token", "fallback_share", "evenness"])


def _script(text: Column) -> Column:
    """The script of the first letter, for texts whose language is unknown."""
    letter = F.regexp_extract(text, r"(\p{L})", 1)
    named = F.lit("other")
    for script in ("Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Han", "Hiragana", "Katakana", "Hangul"):
        named = F.when(letter.rlike(rf"\p{{Is{script}}}"), script).otherwise(named)
    return named


def judge_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                tokenizer_dir: str | None = None) -> DataFrame:
    """Counts, tokenizer figures and verdict (``base_failed``, ``kept``) for every document.

    ``tokenizer_dir`` holds the vocabulary files on every machine; by default
    the environment variable TOKENIZER_DIR names it.

    * A NULL or empty text has no words and fails the base rules.
    * Documents with a NULL language are judged with those of their script.
    * Repeated rows each get their own result.  Ids may be NULL.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.col(lang), _script(F.col(text))).alias("lang"))
    seen = materialize(rows.mapInArrow(lambda it: _measure(it, tokenizer_dir), _SCHEMA), "fertility").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    bands = seen.where(~F.col("base_failed")).groupBy(F.col("lang").alias("band")).agg(
        *(F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"{c}_band") for c in SLACK))
    inside = F.lit(True)
    for c, slack in SLACK.items():
        band = F.col(f"{c}_band")
        width = (BAND_WIDTH * (band[2] - band[0]) + slack) * F.sqrt(1 + SHORT_WORDS / F.greatest("n_words", F.lit(1)))
        inside = inside & (F.abs(F.col(c) - band[1]) <= width)
    return seen.join(bands, F.col("lang").eqNullSafe(F.col("band")), "left").select(
        "doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"), *SLACK, "lang")
