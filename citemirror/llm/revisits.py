"""Resolution of not-modified revisits in a web archive.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Each revisit is resolved to the latest earlier full response of the same
canonical URL (an as-of join), its validators are checked against that response,
and headers that a 304 may update are merged over the stored ones.

A URL captured very often is not gathered in one task: full responses are first
reduced to one per URL and second, then the last one is carried forward within a
day and, over one row per day, from day to day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPDATABLE = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
"""Headers of a 304 response that replace those of the stored response."""


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, user, default port, ``www.`` or ``m.``, closing slash, fragment and tracking parameters."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    url = F.regexp_replace(url, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/@?]*@)?(?:www\.|m\.)?", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(url, r"^[^/?]*", 0), r":(?:80|443)$", ""))
    path = F.regexp_replace(F.regexp_extract(url, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(F.split(F.regexp_extract(url, r"\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~p.rlike(r"^(?:utm_\w+|ref|fbclid|gclid|sessionid)(?:=|$)"))
    query = F.array_join(F.array_sort(query), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.element_at(headers, name)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit with what it stands for.

    ``records``: record_id, url, captured_at (timestamp), kind (``response`` or
    ``revisit``), headers (map, names in any case) and body.  Result: record_id,
    url (canonical), captured_at, response_id, status, headers, body.  Status is

    * ``resolved``: entity tag (or, without one on both sides, the date of last change) agrees;
    * ``unverified``: neither side gives a validator to compare;
    * ``changed``: the validators differ, so the stored body isn't what the server meant; no body;
    * ``missing``: no full response was stored earlier; no body.

    A response of the same second is not earlier.  Of several in one second the
    largest record id counts.  Revisits without URL or time are ``missing``;
    responses without them, without id or without body resolve nothing.  Repeated
    revisits are each returned.  Of header names that differ only in case the
    first in sort order (capitals first) counts.  Other columns are ignored.
    """
    headers = F.transform(F.array_sort(F.map_entries(F.coalesce("headers", F.create_map().cast("map<string,string>")))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    lowered = F.map_from_entries(F.filter(headers, lambda e, i: F.array_position(headers["key"], e["key"]) == i + 1))
    records = records.select("record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "kind", lowered.alias("headers"), "body")
    at = F.unix_timestamp("captured_at")
    full = records.where((F.col("kind") == "response") & F.col("body").isNotNull() & F.col("record_id").isNotNull()
                         & F.col("url").isNotNull() & at.isNotNull())
    revisits = records.where(F.col("kind") == "revisit").drop("body", "kind").withColumn("at", at)

    # One row per URL and second: the response stored then, if any.
    moments = (full.select("url", at.alias("at"), "record_id")
               .unionByName(revisits.where(F.col("url").isNotNull() & F.col("at").isNotNull())
                            .select("url", "at", F.lit(None).cast(full.schema["record_id"].dataType).alias("record_id")))
               .groupBy("url", "at").agg(F.max("record_id").alias("record_id")).withColumn("day", F.floor(F.col("at") / 86_400)))
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    in_day = moments.withColumn("same_day", F.last("record_id", ignorenulls=True).over(earlier(["url", "day"], "at")))
    days = moments.groupBy("url", "day").agg(F.max_by("record_id", F.when(F.col("record_id").isNotNull(), F.col("at"))).alias("last"))
    days = days.select("url", "day", F.last("last", ignorenulls=True).over(earlier(["url"], "day")).alias("day_before"))
    found = in_day.join(days, ["url", "day"]).select("url", "at", F.coalesce("same_day", "day_before").alias("response_id"))

    stored = full.groupBy(F.col("record_id").alias("response_id")).agg(F.min(F.struct(F.map_entries("headers").alias("headers"), "body")).alias("r")).select(
        "response_id", F.map_from_entries("r.headers").alias("stored"), F.col("r.body").alias("body"))
    joined = revisits.join(found, ["url", "at"], "left").join(stored, "response_id", "left")
    tags = [F.regexp_replace(_header(F.col(c), "etag"), "^W/", "") for c in ("headers", "stored")]
    dates = [_header(F.col(c), "last-modified") for c in ("headers", "stored")]
    same = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    status = (F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").when(same.isNull(), "unverified")
              .otherwise("changed"))
    usable = F.col("status").isin("resolved", "unverified")
    updates = F.map_filter("headers", lambda k, _: k.isin(*UPDATABLE))
    merged = F.map_concat(F.map_filter("stored", lambda k, _: ~F.array_contains(F.map_keys(updates), k)), updates)
    return joined.withColumn("status", status).select(
        "record_id", "url", "captured_at", "response_id", "status", F.when(usable, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(usable, F.col("body")).alias("body"))
