"""Resolving not-modified revisit records of web archives.

When a crawler asks for a page that it has, a server may answer 304 Not Modified, and the archive
keeps a revisit record without a body. Here each such record is matched with the latest earlier full
response for the same canonical URL. If their validators agree, the record gets that response's body
and its headers, updated by those headers that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsignals.plans.workspace import materialize

#: Headers that describe the stored body or one connection, so a 304 never replaces them.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """A URL without what doesn't change the resource.

    Scheme and host in lower case and http for https; no user, default port or fragment; parameters
    sorted; no empty query and no slash at the end. Null stays null.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?@]*@)?([^/?]*)", 1))
    rest = F.regexp_replace(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?]*", "")
    path = F.regexp_replace(F.regexp_replace(rest, r"\?.*$", ""), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(
        F.regexp_replace(host, r":(80|443)?$", ""), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")
    )


def lower_names(headers: Column) -> Column:
    """A header map with trimmed lower-case names; of names that then are equal, the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(F.trim(e["key"])).alias("key"), F.trim(e["value"]).alias("value")))
    later = lambda i: F.transform(F.slice(named, i + 2, F.size(named) + 1), lambda e: e["key"])
    return F.map_from_entries(F.filter(named, lambda e, i: ~F.array_contains(later(i), e["key"])))


def agreement(theirs: Column, ours: Column) -> Column:
    """true or false where both have a validator, null where one lacks it."""
    return F.when(theirs.isNotNull() & ours.isNotNull(), theirs == ours)


def latest_response(captures: DataFrame, slices: int) -> DataFrame:
    """Captures (site, time, full, record_id, etag, modified) with ``source``, the latest earlier full one.

    Rows are cut by range into slices of equal size, so one URL may span many. A window looks back
    within a slice, and the last response of each slice is carried on to the URL's later ones.
    """
    order = ["time", "full", "record_id"]
    cut = captures.repartitionByRange(slices, "site", *order).withColumn("slice", F.spark_partition_id())
    cut = materialize(cut)
    response = F.when(F.col("full"), F.struct("time", "record_id", "etag", "modified"))
    before = Window.partitionBy("site", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("site").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        cut.groupBy("site", "slice")
        .agg(F.max(response).alias("best"))
        .select("site", "slice", F.last("best", ignorenulls=True).over(earlier).alias("carried"))
    )
    near = cut.withColumn("near", F.last(response, ignorenulls=True).over(before)).where(~F.col("full"))
    return near.join(carried, ["site", "slice"]).withColumn("source", F.coalesce("near", "carried"))


def resolve_revisits(records: DataFrame, slices: int | None = None) -> DataFrame:
    """Every revisit of ``records`` with the response that it stands for.

    ``records`` has record_id, url, time, status, headers (a map) and body. Rows with status
    304 are revisits and rows with status 200 are full responses; others are left out. A response at
    the same time isn't earlier. Of responses at one time, the one with the largest record_id counts.

    Columns: record_id, url, time, outcome, source_id, headers, body. ``outcome`` is

    * ``resolved``: an ETag (compared weakly) or, without one, a Last-Modified date agrees, or
      neither record has a validator;
    * ``changed``: the validators differ;
    * ``unverified``: only one record has a validator of a kind;
    * ``missing``: there is no earlier response, or the revisit has no url or time.

    Headers and body are null unless resolved. A revisit that occurs twice gives two rows with the same answer; of
    different records that share a record_id, one counts as the response or as the answer. ``slices`` is the number of ranges for the search
    (default: spark.sql.shuffle.partitions). No rows give no rows.
    """
    spark = records.sparkSession
    headers = lower_names(F.col("headers"))
    captures = records.where(F.col("status").isin(200, 304)).select(
        canonical_url(F.col("url")).alias("site"), "time", (F.col("status") == 200).alias("full"), "record_id",
        F.regexp_replace(headers["etag"], r"^W/", "").alias("etag"), headers["last-modified"].alias("modified"),
    )
    known = captures.where(F.col("site").isNotNull() & F.col("time").isNotNull())
    found = latest_response(known, slices or int(spark.conf.get("spark.sql.shuffle.partitions")))
    source = F.col("source")
    same = F.coalesce(agreement(F.col("etag"), source["etag"]), agreement(F.col("modified"), source["modified"]))
    silent = F.coalesce("etag", "modified", source["etag"], source["modified"]).isNull()
    outcome = (
        F.when(source.isNull(), "missing").when(same | silent, "resolved").when(~same, "changed").otherwise("unverified")
    )
    verdicts = found.select(F.col("record_id").alias("_id"), outcome.alias("outcome"), source["record_id"].alias("source_id"))
    verdicts = verdicts.dropDuplicates(["_id"])
    revisits = records.where(F.col("status") == 304).select("record_id", "url", "time", headers.alias("_new"))
    resolved = F.col("outcome") == "resolved"
    # Other revisits look for themselves, so that they aren't one key.
    judged = revisits.join(verdicts, F.col("record_id") == F.col("_id"), "left").withColumn(
        "_from", F.when(resolved, F.col("source_id")).otherwise(F.col("record_id"))
    )
    stored = records.where(F.col("status") == 200).select(
        F.col("record_id").alias("_stored"), headers.alias("_old"), F.col("body").alias("body")
    ).dropDuplicates(["_stored"])
    update = F.map_filter("_new", lambda k, v: ~k.isin(FIXED_HEADERS))
    kept = F.map_filter("_old", lambda k, v: ~F.array_contains(F.map_keys(update), k))
    return judged.join(stored, F.col("_from") == F.col("_stored"), "left").select(
        "record_id", "url", "time", F.coalesce("outcome", F.lit("missing")).alias("outcome"), "source_id",
        F.when(resolved & F.col("_stored").isNotNull(), F.map_concat(kept, update)).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"),
    )
