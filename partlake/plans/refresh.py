"""Daily event totals that follow new landing files.

Events are stored once each, in the partition of the day on which they happened.  A
refresh adds the new ones among the rows it is given and renews the totals of the days
that these rows touch; nothing else is read or written.  Repeating it over the same files
changes nothing, also after a run that failed between its writes.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlake import session as S
from partlake.catalog import Warehouse
from partlake.functions import json_number, json_object, normalize_type, utc_day
from partlake.plans.warehouse import fresh_warehouse
from partlake.sources import read_source
from partlake.sources.landing import parse_event_lines

EVENT = ["user_id", "event_type", "event_data", "timestamp"]


def append_new(wh: Warehouse, rows: DataFrame, table: str, key: str) -> None:
    """Append the distinct ``rows`` that ``table`` does not hold yet; nulls equal each other.

    Only the partitions of ``key`` that occur in ``rows`` are read.
    """
    # One row per partition reaches the driver, to prune the scan.
    touched = [row[0] for row in rows.select(key).distinct().collect()]
    given = rows.distinct().alias("given")
    held = wh.table(table).where(F.col(key).isin(touched)).alias("held")
    same = reduce(and_, (F.col(f"given.{c}").eqNullSafe(F.col(f"held.{c}")) for c in rows.columns))
    S.ensure_checkpoint_dir(wh.spark)
    new = given.join(held, same, "left_anti").checkpoint()
    if not new.isEmpty():
        wh.insert(new, table)


def daily_totals(events: DataFrame) -> DataFrame:
    """Events, distinct users and revenue of purchases per ``day``."""
    amount = F.when(normalize_type("event_type") == "purchase", json_number(json_object("event_data"), "amount"))
    return events.groupBy("day").agg(
        F.count("*").alias("events"), F.countDistinct("user_id").alias("users"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue"))


def create_event_tables(wh: Warehouse) -> None:
    columns = "user_id bigint, event_type string, event_data string, timestamp bigint"
    wh.create_partitioned_table("events", columns, "day date")
    wh.create_partitioned_table("daily_totals", "day date, events bigint, users bigint, revenue double", "month string")
    wh.create_partitioned_table("rejected_events", f"path string, line_no int, {columns}", "reason string")


def refresh_daily_events(wh: Warehouse, rows: DataFrame) -> None:
    """Add ``rows`` (path, line_no, the event columns, and a ``reason`` to leave one out) to the stored events.

    ``path`` and ``line_no`` may be null.  Rows with a reason are kept in ``rejected_events``.
    """
    append_new(wh, rows.where("reason is not null").select("path", "line_no", *EVENT, "reason"), "rejected_events", "reason")
    good = rows.where("reason is null").select(*EVENT, utc_day("timestamp").alias("day"))
    append_new(wh, good, "events", "day")
    days = [row.day for row in good.select("day").distinct().collect()]
    totals = daily_totals(wh.table("events").where(F.col("day").isin(days))).withColumn(
        "month", F.substring(F.col("day").cast("string"), 1, 7)).checkpoint()
    held = wh.table("daily_totals")
    old = held.select("day", "month", *[F.col(c).alias(f"_{c}") for c in ("events", "users", "revenue")])
    # Sums of fractions may differ in their last digits from run to run.
    same = (F.col("events") == F.col("_events")) & (F.col("users") == F.col("_users")) & (
        F.abs(F.col("revenue") - F.col("_revenue")) <= 1e-9 * F.abs("revenue"))
    changed = totals.join(old, ["day", "month"], "left").where(~F.coalesce(same, F.lit(False))).select(*totals.columns)
    months = [row.month for row in changed.select("month").distinct().collect()]
    if months:
        others = held.where(F.col("month").isin(months)).join(changed, "day", "left_anti")
        wh.insert(others.unionByName(changed).checkpoint(), "daily_totals", overwrite=True)


def event_rows(stored: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored events and event landing lines as rows for :func:`refresh_daily_events`."""
    parsed = parse_event_lines(lines.where(F.substring_index("path", "/", -1).startswith("events_")))
    return (
        stored.select(F.lit(None).cast("string").alias("path"), F.lit(None).cast("int").alias("line_no"), *EVENT,
                      F.when(F.col("timestamp").isNull(), "no time").alias("reason")),
        parsed.select("path", "line_no", *EVENT, F.when(F.col("timestamp").isNull(), "no time").when(
            F.col("user_id").isNull(), "no user").alias("reason")))


def run_refresh_daily_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals after all event landing files were added to the stored events."""
    wh = fresh_warehouse(spark, "refresh")
    create_event_tables(wh)
    for rows in event_rows(*(read_source(spark, source_dir, name) for name in ("user_events", "landing_lines"))):
        refresh_daily_events(wh, rows)
    return wh.table("daily_totals").select("day", "events", "users", "revenue")
