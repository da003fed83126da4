"""Applications over time, against SQL and in different batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from partlake.operators import app_timeline as T
from partlake.plans.warehouse import fresh_warehouse
from partlake.session import list_data_files


def _dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_history_does_not_depend_on_batches(spark):
    """Made-up snapshots, delivered whole, late and twice."""
    times = [("a", "RUNNING", 1), ("a", "RUNNING", 5), ("a", "ACCEPTED", 3), ("a", "ACCEPTED", 1), ("a", "FAILED", 9),
             ("b", "RUNNING", 2), ("a", "FINISHED", 9)]
    snapshots = spark.createDataFrame(times, "app_id string, state string, minute int").select(
        "app_id", "state", F.timestamp_add("MINUTE", "minute", F.lit("2024-03-10 01:57:00").cast("timestamp_ntz")).alias("reported_at"))
    rows = [[snapshots.where((F.col("app_id") == a) & (F.col("state") == s)) for a, s in part] for part in (
        [("a", "RUNNING"), ("b", "RUNNING"), ("a", "FINISHED")], [("a", "FAILED")], [("a", "ACCEPTED"), ("a", "RUNNING")])]
    whole, parts = fresh_warehouse(spark, "whole"), fresh_warehouse(spark, "parts")
    assert T.merge_state_history(whole, "h", snapshots) == 7
    for batch in rows:
        merged = batch[0]
        for more in batch[1:]:
            merged = merged.unionByName(more)
        T.merge_state_history(parts, "h", merged)
    history = lambda wh: sorted(map(tuple, T.state_history(wh.table("h")).collect()))
    assert history(parts) == history(whole)
    assert [(row[0], row[1], row[2]) for row in history(whole)] == [
        ("a", 1, "ACCEPTED"), ("a", 2, "RUNNING"), ("a", 3, "ACCEPTED"), ("a", 4, "RUNNING"), ("a", 5, "FINISHED"),
        ("a", 6, "FAILED"), ("b", 1, "RUNNING")]
    files = list_data_files(spark, parts.table_info("h").location)
    assert T.merge_state_history(parts, "h", snapshots) == 0
    assert list_data_files(spark, parts.table_info("h").location) == files


def test_memory_above_capacity_over_midnight(spark):
    """Made-up runs: two overlap from 23:30 to 00:15."""
    at = lambda text: F.lit(text).cast("timestamp_ntz")
    rows = [("a", 100, "2024-01-01 22:00:00", "2024-01-02 00:15:00"), ("b", 50, "2024-01-01 23:30:00", "2024-01-02 01:00:00"),
            ("c", 70, "2024-01-02 00:15:00", None), ("d", 999, "2024-01-05 00:00:00", "2024-01-05 00:00:00")]
    table = spark.createDataFrame(rows, "app_id string, memory_mb int, started string, finished string")
    others = {c: F.lit("x") for c in ("app_name", "user_name", "queue", "app_type", "state", "final_status")}
    reports = table.withColumns({**others, "progress": F.lit(0.0), "vcores": F.lit(1), "reported_at": at("2024-01-02 00:30:00.5"),
                                 "started_at": F.col("started").cast("timestamp_ntz"), "finished_at": F.col("finished").cast("timestamp_ntz")})
    got = [(str(r.day), r.peak_mb, str(r.peak_at), r.over_seconds) for r in T.cluster_peak_memory(reports, 119).orderBy("day").collect()]
    assert got == [("2024-01-01", 150, "2024-01-01 23:30:00", 1800.0), ("2024-01-02", 150, "2024-01-02 00:00:00", 1800.5)]
