"""Dated URL lists applied to captures as of the time they were fetched.

A list is a log: at some time it added or removed a host, or a host and its first
folder.  Each entry's log becomes intervals in which it was in force, and a capture
is judged by the intervals that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The host in lower case, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.lower(F.regexp_replace(F.nullif(host, F.lit("")), r"\.$", ""))


def _entries_for(url: Column) -> Column:
    """Everything a list may name to cover ``url``: its host, the domains above, each with the first folder."""
    labels = F.split(url_host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda place: F.array_join(
        F.slice(labels, place, F.size(labels)), "."))
    folder = F.regexp_extract(url, r"//[^/?#]*(/[^/?#]+)", 1)
    return F.when(url_host(url).isNotNull(), F.array_distinct(F.concat(
        domains, F.transform(domains, lambda domain: F.concat(domain, folder)))))


def entry_intervals(log: DataFrame) -> DataFrame:
    """When each entry was in force: ``list_name``, ``entry``, ``since`` and ``until`` (excluded, or null).

    ``log`` has ``list_name``, ``entry``, ``action`` (add or remove) and ``dated``.
    Of several actions at one time a removal counts last; repeated actions change
    nothing.  Rows with a null, or another action, are left out.  Case counts in an
    entry's folder, not in its host.
    """
    steps = Window.partitionBy("list_name", "entry").orderBy("dated")
    added = F.col("_adds")
    return (
        log.where("action in ('add', 'remove')").dropna(subset=["list_name", "entry", "dated"])
        .withColumn("entry", F.concat(F.lower(F.regexp_extract(F.trim("entry"), "^[^/]*", 0)),
                                      F.regexp_extract(F.trim("entry"), "(?s)/.*", 0)))
        .groupBy("list_name", "entry", "dated").agg(F.bool_and(F.col("action") == "add").alias("_adds"))
        .withColumn("_before", F.lag(added, 1, False).over(steps)).where(added != F.col("_before"))
        .withColumn("until", F.lead("dated").over(steps)).where(added)
        .select("list_name", "entry", F.col("dated").alias("since"), "until")
    )


def judge_captures(captures: DataFrame, log: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at, ...) with ``lists``, the names in force against each, and ``blocked``.

    A capture without a host or a fetch time is on no list.  Every distinct url and
    time is judged once and repeated rows share the verdict, so none is lost or
    doubled.  Earlier columns called lists or blocked are replaced.
    """
    key = ["url", "fetched_at"]
    asked = captures.select(*key).dropna().distinct().withColumn("entry", F.explode(_entries_for(F.col("url"))))
    intervals = entry_intervals(log)
    in_force = (F.col("fetched_at") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    verdicts = asked.join(intervals, "entry").where(in_force).groupBy(*key).agg(
        F.array_sort(F.collect_set("list_name")).alias("lists"))
    return (
        captures.drop("lists", "blocked").join(verdicts, key, "left")
        .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
        .withColumn("blocked", F.size("lists") > 0)
    )
