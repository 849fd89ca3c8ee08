"""How many tokens each text has, counted inside Spark tasks that return lengths only.

Most tokenizers never join characters across the end of a word and the space
after it.  There a text can be cut before such spaces without changing its
tokens, so a very long text needs no more memory than a short one, and a part
that occurs again needs no second encoding.  The parts are encoded in batches
of about equal bytes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citemirror.llm.words import text_slices
from citemirror.sources.ingest import ship_package

VOCABULARY = "byte_bpe_50k.json"
MAX_TOKENS = 1024
BATCH_BYTES = 1 << 20
KEPT_PARTS, KEPT_CHARS = 400_000, 40
"""Parts whose token counts a task remembers, and how long such a part may be."""

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")


def cuts_before_spaces(definition: str) -> bool:
    """Whether a tokenizer (its JSON definition) treats a text cut between a word and a space as it treats the whole."""
    d = json.loads(definition)
    split = d["pre_tokenizer"] or {}
    return (d["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split["add_prefix_space"] and not d["model"].get("dropout")
            and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in d["added_tokens"]))


class TokenCounter:
    """Counts the tokens of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.safe = cuts_before_spaces(self.tokenizer.to_str())
        self.known: dict[str, int] = {}

    def parts(self, text: str) -> list[str]:
        """The text's parts as keys: a part that follows a space is written without it, any other with one more."""
        if not self.safe:
            return [" " + text]
        if _SPACE_AFTER_SPACE.search(text):
            return [p[1:] if p[0] == " " != p[1:2] else " " + p for p in _SAFE_CUT.split(text)]
        first, *rest = text.split(" ")
        return [" " + first, *rest]

    def count(self, texts: list[str]) -> list[int]:
        docs = [self.parts(t) for t in texts]
        new = list(set(chain.from_iterable(docs)) - self.known.keys())
        for batch in balanced(new, BATCH_BYTES):
            encoded = self.tokenizer.encode_batch_fast([p[1:] if p[:1] == " " else " " + p for p in batch], add_special_tokens=False)
            self.known.update(zip(batch, map(len, encoded)))
        counts = [sum(map(self.known.__getitem__, d)) for d in docs]
        if len(self.known) > KEPT_PARTS:
            self.known = {}
        for p in new:
            if len(p) > KEPT_CHARS:
                self.known.pop(p, None)
        return counts


def balanced(parts: Iterable[str], limit: int) -> Iterator[list[str]]:
    """The parts in batches that end once they hold ``limit`` bytes."""
    batch, size = [], 0
    for p in parts:
        batch.append(p)
        size += len(p.encode("utf-8", "surrogatepass"))
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


_counter = lru_cache(maxsize=1)(TokenCounter)


def _lengths(texts: Iterator[pa.Array], path: str | None) -> Iterator[pa.Array]:
    counter = _counter(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for array in texts:
        slices = text_slices([pa.record_batch([array], ["text"])], "text")
        yield pa.array(chain.from_iterable(counter.count([t or "" for t in s.column("text").to_pylist()]) for s in slices), pa.int64())


def count_tokens(docs: DataFrame, text: str = "text", tokenizer: str | None = None, limit: int = MAX_TOKENS) -> DataFrame:
    """The documents with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) added.

    ``tokenizer`` is the path of a tokenizer's JSON file on every machine; by
    default it is looked up in the folder that TOKENIZER_DIR names.  No begin,
    end or other token is added, and a special token's string inside a text
    counts as that token.

    * A NULL or empty text has no bytes and no tokens.
    * Texts are counted whole, however long.  Repeated rows each get their count.
    * Columns of these three names are replaced; all others are kept.
    """
    ship_package(docs.sparkSession)

    def lengths(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _lengths(texts, tokenizer)

    tokens = F.arrow_udf(lengths, "long")
    body = F.col(f"`{text}`")
    counted = docs.withColumns({"n_tokens": tokens(body), "n_bytes": F.coalesce(F.octet_length(body), F.lit(0)).cast("long")})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
