"""Fluency scores from a masked language model trained on the corpus itself.

A small network predicts every word from the two words on either side of it.  The
sum of the log-probabilities of a document's words, each given its neighbours, is
the document's pseudo-log-likelihood.

Words are counted over all documents.  The network tells the most frequent ones
apart and predicts all others as one; which of these a word is follows from its
own count, so every word of the corpus has a probability and the more often the
corpus has a rare word, the likelier it is.  The counts stay distributed and are
joined to the documents' rare words.

Every task trains a copy of the network on all words of its own documents; the
copies are averaged, weighted by words, through a tree of partial sums, and the
average starts the next pass.  Words are predicted in two steps, first one of 32
frequency classes and then the word within its class, which keeps the cost per
word low.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemirror.llm.words import as_bytes, split_words, text_slices
from citemirror.session import materialize
from citemirror.sources.ingest import ship_package

CLASSES = 32
WORDS = CLASSES * CLASSES
"""Distinct outputs of the network: the most frequent words, and 0 for all others, the rare words."""
EDGE = WORDS
"""Stands for the places before the first and after the last word."""
WIDTH = 16
SIDE = 2
PASSES = 2
BATCH = 8192
NUMBERS_BYTES = 1 << 20
"""Word numbers handled at once by a task; a longer text is handled alone."""
BLOCK = 256
"""Columns multiplied at once: so few that the math library starts no threads, whose waiting costs more than their work."""
_AROUND = (*range(-SIDE, 0), *range(1, SIDE + 1))
_SHAPES = ((len(_AROUND) * (WORDS + 1), WIDTH), (CLASSES, WIDTH + 1), (WORDS, WIDTH + 1))


def count_words(docs: DataFrame) -> DataFrame:
    """word, n: how often each word occurs in the column ``text``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 16 << 20):
            counts = Counter()
            for t in as_bytes(part, "text"):
                counts.update(t.split() if t else ())
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Network:
    """Weights: a vector per neighbour place and word, one per class, one per word within its class."""

    def __init__(self, flat: np.ndarray | None = None):
        if flat is None:
            flat = np.random.default_rng(7).normal(0, 0.05, sum(a * b for a, b in _SHAPES)).astype(np.float32)
        cuts = np.cumsum([a * b for a, b in _SHAPES])[:-1]
        self.flat = flat
        self.around, self.classes, self.words = (x.reshape(s) for x, s in zip(np.split(flat, cuts), _SHAPES))

    def _hidden(self, context: np.ndarray) -> np.ndarray:
        """The hidden values, a column per place: numpy is fast on a few long rows and slow on many short ones."""
        total = self.around.take(context[:, 0], axis=0)
        for j in range(1, context.shape[1]):
            total += self.around.take(context[:, j], axis=0)
        h = np.ones((WIDTH + 1, len(context)), np.float32)
        h[:-1] = np.tanh(total, out=total).T
        return h

    @staticmethod
    def _by_class(target: np.ndarray) -> list[tuple[slice, slice]]:
        """For sorted targets, the places of each class found and the rows of its words."""
        ends = np.searchsorted(target, np.arange(CLASSES + 1) * CLASSES).tolist()
        return [(slice(ends[c], ends[c + 1]), slice(c * CLASSES, (c + 1) * CLASSES)) for c in range(CLASSES) if ends[c] < ends[c + 1]]

    def _outputs(self, h: np.ndarray, by_class: list[tuple[slice, slice]]) -> tuple[np.ndarray, np.ndarray]:
        """For each place the outputs for the classes, and for the words within the right class."""
        among, within = (np.empty((CLASSES, h.shape[1]), np.float32) for _ in range(2))
        _times(self.classes, h, among)
        for at, rows in by_class:
            _times(self.words[rows], h[:, at], within[:, at])
        return among, within

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        order = _order(target)
        target = target[order]
        among, within = self._outputs(self._hidden(context.take(order, axis=0)), self._by_class(target))
        out = np.empty(len(target), np.float32)
        out[order] = _log_share(among, target // CLASSES) + _log_share(within, target % CLASSES)
        return out

    def train(self, context: np.ndarray, target: np.ndarray, seen: Network, rate: float = 0.1) -> None:
        """One step on a batch; ``seen`` sums squared gradients, which set the step of each weight (AdaGrad)."""
        order = _order(target)
        context, target = context.take(order, axis=0), target[order]
        h, by_class = self._hidden(context), self._by_class(target)
        among, within = self._outputs(h, by_class)
        _error(among, target // CLASSES)
        _error(within, target % CLASSES)

        back, more = np.empty_like(h), np.empty_like(h)
        _times(self.classes.T, among, back)
        grad = np.zeros_like(self.words)
        for at, rows in by_class:
            _times(self.words[rows].T, within[:, at], more[:, at])
            grad[rows] = _crossed(within[:, at], h[:, at])
        back += more

        def step(weights, squares, grad):
            squares += grad * grad
            weights -= rate * grad / (np.sqrt(squares) + 1e-4)

        step(self.words, seen.words, grad / len(target))
        step(self.classes, seen.classes, _crossed(among, h) / len(target))
        inner = np.ascontiguousarray((back[:-1] * (1 - h[:-1] ** 2) / len(target)).T)
        for j in range(context.shape[1]):
            order = _order(context[:, j])
            places = context[order, j]
            start = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
            grad, rows = np.add.reduceat(inner.take(order, axis=0), start, axis=0), places[start]
            squares = seen.around[rows] + grad * grad
            seen.around[rows] = squares
            self.around[rows] -= rate * grad / (np.sqrt(squares) + 1e-4)


def _blocks(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns of ``a`` in whole blocks, and those left over."""
    whole = a.shape[1] - a.shape[1] % BLOCK
    return a[:, :whole].reshape(len(a), -1, BLOCK).transpose(1, 0, 2), a[:, whole:]


def _times(a: np.ndarray, b: np.ndarray, out: np.ndarray) -> None:
    """Write the product of ``a`` and ``b`` to ``out``, block by block."""
    if b.shape[1] <= BLOCK:
        np.matmul(a, b, out=out)
        return
    for columns, to in zip(_blocks(b), _blocks(out)):
        np.matmul(a, columns, out=to)


def _crossed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of ``a`` and ``b`` turned on its side, summed over blocks."""
    if a.shape[1] <= BLOCK:
        return a @ b.T
    (a, a_rest), (b, b_rest) = _blocks(a), _blocks(b)
    return (a @ b.transpose(0, 2, 1)).sum(axis=0) + a_rest @ b_rest.T


def _order(numbers: np.ndarray) -> np.ndarray:
    """Numbers this small are sorted by their digits, in time in proportion to their count."""
    return np.argsort(numbers.astype(np.int16), kind="stable")


def _error(z: np.ndarray, right: np.ndarray) -> None:
    """Turn each column of outputs into the probabilities it stands for, less 1 for the right one."""
    z -= z.max(axis=0)
    np.exp(z, out=z)
    z /= z.sum(axis=0)
    z[right, np.arange(len(right))] -= 1


def _log_share(z: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The log-probability of the right output in each column; overwrites ``z``."""
    z -= z.max(axis=0)
    found = z[right, np.arange(len(right))]
    return found - np.log(np.exp(z, out=z).sum(axis=0))


def number_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n_words, text_hash, numbers: each text as the numbers of its words, two bytes each."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = as_bytes(part, "text")
            words = split_words(texts)
            numbers = [np.fromiter(map(vocabulary.get, w, repeat(0)), np.int16, len(w)).tobytes() for w in words]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(list(map(len, words)), pa.int64()), pa.array(list(map(_text_hash, texts)), pa.int64()),
                 pa.array(numbers, pa.binary())], ["doc_id", "n_words", "text_hash", "numbers"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_words long, text_hash long, numbers binary")


def _in_a_row(part: pa.RecordBatch) -> np.ndarray:
    """The word numbers of all documents in a row, with edges between them."""
    counts = part.column("n_words").to_numpy()
    flat = np.frombuffer(b"".join(part.column("numbers").to_pylist()), np.int16)
    padded = np.full(len(flat) + SIDE * (len(counts) + 1), EDGE, np.int32)
    padded[np.arange(len(flat)) + SIDE * (np.repeat(np.arange(len(counts)), counts) + 1)] = flat
    return padded


def _context(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each place the rows of its neighbours in ``Network.around``."""
    return np.stack([padded[at + off] + k * (WORDS + 1) for k, off in enumerate(_AROUND)], axis=1)


def train_network(numbered: DataFrame, passes: int = PASSES) -> Network:
    """Train on all words of the numbered documents; without any words the network stays as it began."""
    net = Network()
    for _ in range(passes):
        flat = net.flat

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen, targets = Network(flat.copy()), Network(np.zeros_like(flat)), 0
            shuffle = np.random.default_rng(11)
            for part in text_slices(batches, "numbers", NUMBERS_BYTES):
                padded = _in_a_row(part)
                at = shuffle.permutation(np.flatnonzero(padded != EDGE))
                for i in range(0, len(at), BATCH):
                    own.train(_context(padded, at[i:i + BATCH]), padded[at[i:i + BATCH]], seen)
                targets += len(at)
            if targets:
                yield pa.RecordBatch.from_arrays([pa.array([own.flat.tobytes()], pa.binary()), pa.array([targets])], ["weights", "n"])

        copies = numbered.select("n_words", "numbers").mapInArrow(run, "weights binary, n long").rdd
        total, n = copies.treeAggregate(
            (0.0, 0), lambda s, r: (s[0] + np.frombuffer(r["weights"], np.float32) * np.float64(r["n"]), s[1] + r["n"]),
            lambda a, b: (a[0] + b[0], a[1] + b[1]))
        if n:
            net = Network((total / n).astype(np.float32))
    return net


def _text_hash(text: bytes | None) -> int:
    """The signed 64-bit hash of a text."""
    key = xxhash.xxh3_64_intdigest(text or b"")
    return key - (1 << 64) if key >> 63 else key


def rare_word_scores(docs: DataFrame, counts: DataFrame, vocabulary: dict[bytes, int], n_rare: int) -> DataFrame:
    """text_hash, n_words, rare_mean: the mean log-probability of a text's rare words among all ``n_rare`` of the corpus.

    Texts without rare words are left out.  Being a mean, it is the same however often a text occurs.
    Words are joined by a 64-bit hash; should two share one, they share their counts.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = as_bytes(part, "text")
            docs = split_words(texts)
            found = [Counter(w for w in words if w not in vocabulary) for words in docs]
            sizes = list(map(len, found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(list(map(_text_hash, texts)), np.int64), sizes)),
                 pa.array(np.repeat(np.array(list(map(len, docs)), np.int64), sizes)),
                 pa.array(np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in chain.from_iterable(found)), np.uint64, sum(sizes)).view(np.int64)),
                 pa.array(list(chain.from_iterable(c.values() for c in found)), pa.int32())], ["text_hash", "n_words", "word_hash", "times"])

    held = docs.select("text").mapInArrow(run, "text_hash long, n_words long, word_hash long, times int")
    counts = counts.groupBy(F.xxhash64("word").alias("word_hash")).agg(F.sum("n").alias("n"))
    return (held.join(counts, "word_hash").groupBy("text_hash", "n_words")
            .agg((F.sum(F.col("times") * F.log(F.col("n") / n_rare)) / F.sum("times")).alias("rare_mean")))


def score_fluency(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, log_likelihood (natural log, summed over words) and per_word, their mean.

    * A NULL or empty text has no words, likelihood 0 and a NULL mean.
    * Repeated rows count in training as often as they occur; each gets its score.
    * Ids may be NULL.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counts = materialize(count_words(docs), "words")
    frequent = counts.orderBy(F.desc("n"), "word").limit(WORDS - 1).collect()
    vocabulary = {bytes(r["word"]): i for i, r in enumerate(frequent, 1)}
    n_rare = (counts.agg(F.sum("n")).first()[0] or 0) - sum(r["n"] for r in frequent)
    numbered = materialize(number_words(docs, vocabulary), "words")
    flat = train_network(numbered).flat

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network(flat)
        for part in text_slices(batches, "numbers", NUMBERS_BYTES):
            padded, sizes = _in_a_row(part), part.column("n_words").to_numpy()
            at = np.flatnonzero(padded != EDGE)
            scores = [net.log_probabilities(_context(padded, at[i:i + BATCH]), padded[at[i:i + BATCH]]) for i in range(0, len(at), BATCH)]
            total = np.r_[0, np.cumsum(np.concatenate(scores), dtype=np.float64)] if scores else np.zeros(1)
            rare = np.r_[0, np.cumsum(padded[at] == 0)]
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(total[ends] - total[ends - sizes]),
                 pa.array(rare[ends] - rare[ends - sizes]), part.column("text_hash")],
                ["doc_id", "n_words", "network", "rare", "text_hash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = numbered.mapInArrow(run, f"doc_id {kind}, n_words long, network double, rare long, text_hash long")
    if n_rare:
        scored = scored.join(rare_word_scores(docs, counts, vocabulary, n_rare), ["text_hash", "n_words"], "left")
    else:
        scored = scored.withColumn("rare_mean", F.lit(0.0))
    scored = scored.select("doc_id", "n_words", (F.col("network") + F.col("rare") * F.coalesce("rare_mean", F.lit(0.0))).alias("log_likelihood"))
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
