"""Readers for one author or one subject-heading element of a citation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citemirror.functions.variant import json_text, kind, text_of, vget


def author_name_parts(a: Column) -> list[Column]:
    """LastName, ForeName and Initials strings of an author element, untrimmed."""
    return [
        vget(a, "$.LastName", "string").alias("last_name"),
        vget(a, "$.ForeName", "string").alias("fore_name"),
        vget(a, "$.Initials", "string").alias("initials"),
    ]


def first_affiliation(a: Column) -> Column:
    """Affiliation of ``AffiliationInfo`` as an object, or of its first item as a list."""
    info = vget(a, "$.AffiliationInfo")
    k = kind(info)
    return (
        F.when(k == "OBJECT", vget(info, "$.Affiliation", "string"))
        .when(k == "ARRAY", vget(info, "$[0].Affiliation", "string"))
    )


def descriptor_name(h: Column) -> Column:
    """Heading name: DescriptorName as a string or its ``#text``; NULL otherwise."""
    return text_of(vget(h, "$.DescriptorName"))


def descriptor_ui(h: Column) -> Column:
    """``@UI`` of DescriptorName when it is an object."""
    return vget(h, '$.DescriptorName["@UI"]', "string")


def qualifier_json(h: Column) -> Column:
    """QualifierName carried as JSON text, whatever its shape; NULL when absent."""
    return json_text(vget(h, "$.QualifierName"))


def normalized_list_size(v: Column) -> Column:
    """Element count after coercing to a list: arrays keep theirs, SQL NULL is 0, anything else 1."""
    return F.when(v.isNull(), F.lit(0)).when(kind(v) == "ARRAY", F.size(vget(v, "$", "array<variant>"))).otherwise(F.lit(1))


def normalize_json_list(v: Column) -> Column:
    """Coerce a variant into ``array<variant>``: arrays stay, SQL NULL is empty, anything else wrapped."""
    return (
        F.when(v.isNull(), F.array().cast("array<variant>"))
        .when(kind(v) == "ARRAY", vget(v, "$", "array<variant>"))
        .otherwise(F.array(v))
    )
