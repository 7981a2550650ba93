"""Web archive records that say "not modified", turned back into full responses.

A crawler that meets an unchanged page stores a revisit record with headers only.
Each revisit is matched to the latest earlier full response of the same canonical
URL. If its validators confirm that this is the page it means, it takes over the
body and headers, updated by those headers that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a 304 answer that replace the stored ones (RFC 9110, section 15.4.5).
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: Column) -> Column:
    """One form for URLs that lead to the same page.

    Drops the scheme, ``www.``, the scheme's default port and the fragment, writes the host in
    lower case, an empty path as ``/`` and query parameters in order.
    """
    whole = F.regexp_replace(F.trim(url), r"#.*$", "")
    whole = F.regexp_replace(whole, r"(?i)^(http://[^/?]*):80(?=[/?]|$)|^(https://[^/?]*):443(?=[/?]|$)", "$1$2")
    rest = F.regexp_replace(whole, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\d*\.|:$", "")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query != "", F.concat(
        F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ in case only, the last counts."""
    names = F.array_distinct(F.transform(F.map_keys(headers), lambda name: F.lower(name)))
    value = lambda name: F.element_at(F.filter(F.map_entries(headers), lambda e: F.lower(e.key) == name), -1).value
    return F.coalesce(F.map_from_arrays(names, F.transform(names, value)), F.expr("cast(map() as map<string,string>)"))


def _outcome() -> Column:
    """What the validators say: entity tags decide if both records have one, else the modification date."""
    tag = lambda of: F.regexp_replace(F.col(of)["etag"], "^W/", "")
    date = lambda of: F.col(of)["last-modified"]
    same = F.coalesce(tag("headers") == tag("found.headers"), date("headers") == date("found.headers"))
    return (F.when(F.col("found").isNull(), "no earlier response").when(same, "resolved")
            .when(~same, "changed since").otherwise("no validator"))


def match_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit with the record it repeats: ``outcome``, ``source_id`` and merged ``headers``.

    A page may hold a large share of all records. So records are ordered within
    each hour only, and an hour begins with the last response of the hours before,
    which come from a table of one row per page and hour.
    """
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    rows = captures.select("record_id", "url", "captured_at", "kind", canonical_url(F.col("url")).alias("page"),
                           F.date_trunc("hour", "captured_at").alias("hour"), _lower_names(F.col("headers")).alias("headers"),
                           full.alias("full")).where("captured_at is not null and page is not null and (full or kind = 'revisit')")
    source = F.when(F.col("full"), F.struct(F.col("record_id").alias("id"), "headers"))
    hours = rows.groupBy("page", "hour").agg(F.max_by(source, F.when(F.col("full"), F.struct("captured_at", "record_id")))
                                             .alias("newest"))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(F.col("page").alias("of_page"), F.col("hour").alias("of_hour"),
                         F.last("newest", ignorenulls=True).over(before).alias("earlier"))
    within = (Window.partitionBy("page", "hour").orderBy("captured_at", F.desc("full"), "record_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    found = (rows.withColumn("found", F.last(source, ignorenulls=True).over(within)).where("kind = 'revisit'")
             .join(hours, (F.col("page") == F.col("of_page")) & (F.col("hour") == F.col("of_hour")))
             .withColumn("found", F.coalesce("found", "earlier")).withColumn("outcome", _outcome()))
    update = F.map_filter("headers", lambda name, _: name.isin(PERMITTED))
    merged = F.map_concat(F.map_filter("found.headers", lambda name, _: ~F.array_contains(F.map_keys(update), name)), update)
    resolved = F.col("outcome") == "resolved"
    return found.select("record_id", "url", "captured_at", "outcome", F.when(resolved, F.col("found.id")).alias("source_id"),
                        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit record as the full response that it stands for.

    ``captures`` has ``record_id`` (distinct), ``url``, ``captured_at``, ``kind``
    (``response`` or ``revisit``), ``status``, ``headers`` (map) and ``body``; other
    columns are ignored. Returns per revisit ``record_id``, ``url``,
    ``captured_at``, ``outcome``, ``source_id``, ``headers`` and ``body``. Revisits
    whose page has no earlier full response, has changed since or cannot be
    confirmed say so in ``outcome`` and have no body. Of records at the same
    moment, a response comes before a revisit, and then the higher ``record_id`` is
    the later. Records without URL or time are left out; repeated revisits are each
    returned; an empty table gives an empty result.
    """
    bodies = (captures.where("kind = 'response'").select(F.col("record_id").alias("source_id"), "body")
              .dropDuplicates(["source_id"]).withColumn("spread", F.lit(0).cast("long")))
    # Revisits without a source would all meet in one task; their own ids spread them.
    matched = match_revisits(captures).withColumn(
        "spread", F.when(F.col("source_id").isNull(), F.xxhash64("record_id")).otherwise(0))
    return matched.join(bodies, ["source_id", "spread"], "left").select(
        "record_id", "url", "captured_at", "outcome", "source_id", "headers", "body")
