"""Checking page captures against URL lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated entries (pattern, listed, at) into intervals: (pattern, valid_from, valid_to).

    An entry holds until the pattern's next entry; the last one stays open (null
    valid_to). `listed` false takes the pattern off the list. Of entries of the same
    moment a removal wins. Rows with a null pattern or date are ignored.
    """
    later = Window.partitionBy("pattern").orderBy("at")
    return (
        entries.where("pattern IS NOT NULL AND at IS NOT NULL")
        .groupBy(F.lower("pattern").alias("pattern"), "at")
        .agg(F.bool_and(F.coalesce("listed", F.lit(False))).alias("listed"))
        .select("pattern", "listed", F.col("at").alias("valid_from"), F.lead("at").over(later).alias("valid_to"))
        .where("listed")
        .drop("listed")
    )


def url_keys(url):
    """Every pattern that covers a URL: its host and parent domains, and the host with each leading path."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*/([^?#]*)", 1)
    labels, steps = F.split(host, r"\."), F.filter(F.split(F.lower(path), "/"), lambda s: s != "")
    count, depth = F.size(labels), F.size(steps)
    domains = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(labels, i, count), "."))
    paths = F.when(
        depth > 0,
        F.transform(F.sequence(F.lit(1), depth), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/"))),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def check_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Tell for each capture (page_id, url, fetched_at) whether a list entry covered it when it was fetched.

    Patterns are domains, which cover their subdomains, or a host with a leading
    path. Returns page_id, url, fetched_at, blocked, pattern (the longest one in
    force) and listed_at. Captures without a URL or fetch time are never blocked.
    Repeated captures are returned as often as they come. A host with most
    captures is split by Spark's skew join, as list entries are few per pattern.
    """
    asked = captures.select("page_id", "url", "fetched_at")
    keys = asked.where("fetched_at IS NOT NULL").distinct().withColumn("pattern", F.explode(url_keys(F.col("url"))))
    intervals = validity(entries)
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    hits = (
        keys.join(intervals, "pattern")
        .where(in_force)
        .groupBy("page_id", "url", "fetched_at")
        .agg(F.max(F.struct(F.length("pattern").alias("n"), "pattern", "valid_from")).alias("hit"))
    )
    named = hits.select(F.struct("page_id", "url", "fetched_at").alias("capture"), "hit")
    whole = asked.withColumn("capture", F.struct("page_id", "url", "fetched_at"))
    return whole.join(named, whole["capture"].eqNullSafe(named["capture"]), "left").select(
        "page_id", "url", "fetched_at",
        F.col("hit").isNotNull().alias("blocked"),
        F.col("hit.pattern").alias("pattern"), F.col("hit.valid_from").alias("listed_at"),
    )
