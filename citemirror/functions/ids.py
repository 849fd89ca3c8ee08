"""Deterministic identifiers as native Spark expressions.

Record, author and heading ids are RFC 4122 version-5 UUIDs (SHA-1, name
based) in the DNS namespace, so any system holding the same text can recompute
them.  The expression below builds the UUID from ``sha1`` over the namespace
bytes followed by the UTF-8 name, then sets the version and variant bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 name-space id for DNS names, as 32 hex digits.
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def uuid5(name: Column) -> Column:
    """Version-5 UUID of ``name`` in the DNS namespace; NULL gives NULL."""
    digest = F.sha1(F.concat(F.unhex(F.lit(DNS_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    # Hex digit 13 (1-based) carries the version; digit 17 the RFC 4122 variant.
    variant_digit = F.substring(F.lit("89ab"), (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    text = F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant_digit, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
    return F.when(name.isNotNull(), text)


def author_key(last_name: Column, fore_name: Column, initials: Column) -> Column:
    """``Last|Fore|Initials`` with a missing part as empty text, the author-id name."""
    return F.concat_ws(
        "|", F.coalesce(last_name, F.lit("")), F.coalesce(fore_name, F.lit("")), F.coalesce(initials, F.lit(""))
    )


def author_id(last_name: Column, fore_name: Column, initials: Column) -> Column:
    """Name-hash author id; namesakes share it by design."""
    return uuid5(author_key(last_name, fore_name, initials))


def mesh_id(descriptor_ui: Column, descriptor_name: Column) -> Column:
    """Heading id from the descriptor UI, else from its name; NULL when both are missing."""
    return uuid5(F.coalesce(descriptor_ui, descriptor_name))
