"""Column helpers over ``VariantType`` documents.

Bronze keeps each record as JSON text whose shape varies from row to row (a
field may be a string, an object with ``@attributes`` and ``#text``, an array,
or JSON null).  These helpers read such fields with native Spark expressions,
so extraction stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc(json_text: Column | str) -> Column:
    """Parse JSON text into a variant.  Text that can't be parsed, or is too large, fails the job: it would be lost."""
    return F.parse_json(json_text)


def with_document(df: DataFrame, json_col: str = "raw_data", alias: str = "d") -> DataFrame:
    """``df`` plus its JSON column parsed into a variant column ``alias``, parsed once per row.

    Spark pushes filters below projections by substituting the projected
    expression, so a filter that reads several fields of a parsed column would
    parse the text once per reference.  The document is therefore produced by
    a one-element generator: filters on it cannot move below a generator, and
    every later expression reads the single parsed value.
    """
    text = F.col(json_col)
    if "file_name" in df.columns:
        lost = F.raise_error(F.concat(F.lit("a document can't be parsed; it came from file "), F.coalesce("file_name", F.lit("(unknown)"))))
        parsed = F.when(text.isNotNull(), F.coalesce(F.try_parse_json(text), lost))
    else:
        parsed = doc(text)
    return df.select("*", F.explode(F.array(parsed)).alias(alias))


def vget(v: Column, path: str, type_: str = "variant") -> Column:
    """``try_variant_get`` with the given JSON path; missing paths give NULL."""
    return F.try_variant_get(v, path, type_)


def kind(v: Column) -> Column:
    """Top-level kind of a variant: OBJECT, ARRAY, STRING, VOID (JSON null), ... or NULL."""
    return F.substring_index(F.schema_of_variant(v), "<", 1)


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL for any other kind."""
    return vget(v, "$", "array<variant>")


def text_of(v: Column) -> Column:
    """Text of a node: the string itself, or the ``#text`` of an object, else NULL."""
    k = kind(v)
    return (
        F.when(k == "STRING", vget(v, "$", "string"))
        .when(k == "OBJECT", vget(v, '$["#text"]', "string"))
    )


def plain_text(v: Column) -> Column:
    """A node read as text the way a JSON ``->>`` operator reads it (objects as JSON)."""
    return vget(v, "$", "string")


def json_text(v: Column) -> Column:
    """A variant serialised back to JSON text (keys sorted), NULL stays NULL."""
    return F.when(v.isNotNull(), F.to_json(v))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))
