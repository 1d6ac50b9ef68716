"""Not-modified captures of web pages, resolved to the response that they confirm.

A crawler that asks again for a page may get the answer that nothing has changed,
without a body. Such a capture stands for the latest full response of the same page
before it, if the validators that both carry agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.llm.texts import stored

NOT_MODIFIED = 304
# Answers with the whole page; partial ones (206) and those without a body confirm nothing.
FULL = (200, 203)

# Headers that describe the message or the connection, not the page: a not-modified answer doesn't update them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Scheme, fragment, default port, letter case of the host and a closing slash make no difference."""
    url = F.regexp_replace(F.trim(url), r"#.*$|^(?i:https?)://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(url, r"^[^/?]*(.*)$", 1), r"/(?=$|\?)", ""))


def _lowered(headers: Column) -> Column:
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"]))


def _agree(old: Column, new: Column) -> Column:
    """Entity tags decide where both have one, else the dates of the last change; null if neither can."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    return F.coalesce(tag(old) == tag(new), old["last-modified"] == new["last-modified"])


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve every not-modified capture of ``captures``.

    Captures have ``capture_id``, ``url``, ``at`` (timestamp), ``status`` and ``headers``
    (map of text). Returns ``capture_id``, ``url``, ``at``, ``outcome``, ``response_id`` and
    ``headers``, one row per capture with status 304, repeated ones included. Outcomes are
    ``resolved``, ``validators differ``, ``no validator`` and ``no response``; only resolved
    ones have a response and merged headers: those of the response, updated by permitted ones
    of the revisit. Responses at the same time as a revisit are not earlier; of several at one
    time the largest ``capture_id`` counts. A capture without url or time finds nothing, and
    repeated responses count once.

    Captures are dealt out in ranges of page and time, and the last response of each range is
    handed on to the next of the same page, so that no task gets all captures of one page.
    """
    spark = captures.sparkSession
    rows = captures.select(
        "capture_id", "url", "at", "status", F.coalesce(_lowered("headers"), F.create_map().cast("map<string,string>")).alias("headers"),
        canonical_url(F.col("url")).alias("page"), F.col("status").isin(*FULL).alias("full"),
    ).where((F.col("status") == NOT_MODIFIED) | F.col("full"))
    placed = F.col("page").isNotNull() & F.col("at").isNotNull()
    # Written once: a range partitioning that is computed again may put its borders elsewhere.
    ranges = rows.where(placed).repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "page", "at")
    ranged = stored(ranges.withColumn("range", F.spark_partition_id()), "captures")
    newest = F.max(F.when(F.col("full"), F.struct("at", "capture_id")))
    # Ranges with revisits but no response must receive the response handed on, too.
    latest = ranged.groupBy("page", "range").agg(newest.alias("last"))
    handed = F.last("last", ignorenulls=True).over(Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    within = Window.partitionBy("page", "range").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    seen = ranged.withColumn("here", newest.over(within)).where(~F.col("full"))
    seen = seen.join(latest.select("page", "range", handed.alias("handed")), ["page", "range"])
    # One row per response, however often it is repeated.
    own = ranged.where("full").groupBy(F.col("capture_id").alias("_id"), F.col("at").alias("_at")).agg(F.max_by("headers", F.to_json("headers")).alias("_headers"))
    chosen = F.coalesce("here", "handed")
    found = seen.join(own, (chosen["capture_id"] == F.col("_id")) & (chosen["at"] == F.col("_at")), "left")
    source = F.when(F.col("_id").isNotNull(), F.struct(F.col("_id").alias("capture_id"), F.col("_headers").alias("headers")))
    columns = ["capture_id", "url", "at", "headers"]
    lost = rows.where(~placed & ~F.col("full")).select(*columns)
    found = found.select(*columns, source.alias("from")).unionByName(lost, allowMissingColumns=True)
    agree = _agree(F.col("from.headers"), F.col("headers"))
    outcome = F.when(F.col("from").isNull(), "no response").when(agree.isNull(), "no validator").when(agree, "resolved").otherwise("validators differ")
    permitted = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("from.headers", lambda name, _: ~F.map_contains_key(permitted, name)), permitted)
    done = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "capture_id", "url", "at", "outcome", F.when(done, F.col("from.capture_id")).alias("response_id"), F.when(done, merged).alias("headers"),
    )
