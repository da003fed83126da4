"""Streaming jobs: drained results equal the batch answer; restarts resume.

The restart tests feed small files made up for the test into a watched
folder in two rounds and restart the query on the same checkpoint between
them.
"""

from __future__ import annotations

import os
import tempfile
from functools import partial

import pytest
from pyspark.sql import functions as F

from partlake.operators import apps as A
from partlake.plans.warehouse import fresh_warehouse
from partlake.streaming import jobs as J
from partlake.streaming.common import folder_stream, merge_once

CASES = {
    "stream_event_windows": (J.run_stream_event_windows, J.STREAM_EVENT_WINDOWS_SQL),
    "stream_sessionization": (J.run_stream_sessionization, J.STREAM_SESSIONIZATION_SQL),
    "stream_event_dedup": (J.run_stream_event_dedup, J.STREAM_EVENT_DEDUP_SQL),
    "stream_app_state_upsert": (J.run_stream_app_state_upsert, A.STREAM_APP_STATE_SQL),
    "stream_error_alerts": (J.run_stream_error_alerts, J.STREAM_ERROR_ALERTS_SQL),
}


EVENT_SCHEMA = "user_id bigint, event_type string, event_data string, timestamp bigint, date string"

# Made-up events: user 1 has a session broken by a gap of 1801 s and one
# kept by a gap of exactly 1800 s; the second round brings a late event
# that falls inside the first session, and a repeated row.
ROUND_1 = [
    (1, "view", "{}", 1000, "d"), (1, "view", "{}", 2800, "d"), (1, "click", "{}", 4601, "d"),
    (2, "login", "{}", 1000, "d"), (None, "view", "{}", 1000, "d"),
]
ROUND_2 = [
    (1, "view", "{}", 2000, "d"), (1, "view", "{}", 2800, "d"), (2, "login", "{}", 90000, "d"),
]


def _feed(spark, folder, rows, name):
    spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


@pytest.fixture
def rounds(spark, tmp_path):
    """Feeds rows into a watched folder and runs a job on one checkpoint and warehouse each time."""
    inbox = str(tmp_path / "in")
    os.makedirs(inbox)
    wh = fresh_warehouse(spark, "rounds")

    def run(job, rows, schema=EVENT_SCHEMA, source_dir=""):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{inbox}/r{len(os.listdir(inbox))}")
        job(spark, source_dir, source=folder_stream(spark, inbox + "/*", schema), checkpoint=str(tmp_path / "ck"), wh=wh)
        return wh

    return run


def test_sessions_resume_after_restart(rounds):
    rounds(J.run_stream_sessionization, ROUND_1)
    stored = rounds(J.run_stream_sessionization, ROUND_2).table("user_sessions")
    got = sorted(stored.select("user_id", "session_start", "session_end", "events").collect())
    assert got == [(1, 1000, 2800, 4), (1, 4601, 4601, 1), (2, 1000, 1000, 1), (2, 90000, 90000, 1)]


def test_a_late_event_joins_two_stored_sessions(rounds):
    rounds(J.run_stream_sessionization, [(1, "view", "{}", t, "d") for t in (0, 3000, 9000)])
    stored = rounds(J.run_stream_sessionization, [(1, "view", "{}", 1500, "d")]).table("user_sessions")
    assert sorted(stored.select("session_start", "session_end", "events").collect()) == [(0, 3000, 3), (9000, 9000, 1)]


def test_hourly_counts_resume_after_restart(rounds):
    rounds(J.run_stream_event_windows, ROUND_1)
    stored = rounds(J.run_stream_event_windows, ROUND_2).table("hourly_event_counts")
    hour = F.hour("window_start") + 24 * (F.dayofmonth("window_start") - 1)
    got = sorted(stored.select(hour, "event_type", "events").collect())
    assert got == [(0, "login", 1), (0, "view", 5), (1, "click", 1), (25, "login", 1)]
    closed = J.closed_hours(stored, "1 day").select("event_type", "events").collect()
    assert sorted(closed) == [("login", 1), ("view", 5)]


def test_alerts_add_up_over_batches(spark, odd, rounds):
    path = spark.read.parquet(f"{odd}/log_files.parquet").where("host is not null").first().path
    copies = spark.read.parquet(f"{odd}/log_files.parquet").where(F.col("path") == path).count()
    lines = [(path, n, f"2024-01-01 00:0{n}:00,000 ERROR made up for the test") for n in range(5)]
    job = partial(J.run_stream_error_alerts, threshold=4 * copies)
    schema = "path string, line_no int, line string"
    assert rounds(job, lines[:3], schema, odd).table("error_alerts").count() == 0
    assert [r.errors for r in rounds(job, lines[3:], schema, odd).table("error_alerts").collect()] == [5 * copies]


def test_a_replayed_batch_is_merged_once(spark):
    """The first attempt stopped after one of two days."""
    wh = fresh_warehouse(spark, "replay")
    wh.create_partitioned_table("counts", "n bigint, batch string", "date string")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "date string, n bigint")
    add = lambda both: both.groupBy("date").agg(F.sum("n").alias("n"))
    merge_once(wh, "counts", "date", rows, add, "batch 0")
    merge_once(wh, "counts", "date", rows.where("date = 'a'"), add, "batch 1")
    merge_once(wh, "counts", "date", rows, add, "batch 1")
    merge_once(wh, "counts", "date", rows, add, "batch 1")
    assert sorted(wh.table("counts").select("date", "n").collect()) == [("a", 2), ("b", 4)]


def test_landing_files_load_once_and_bad_lines_are_quarantined(spark, tmp_path):
    inbox, wh = tmp_path / "in", fresh_warehouse(spark, "landing")
    inbox.mkdir()
    (inbox / "sales_2024_01_1.csv").write_text("1,pen,2.5,2024-01-03\nbroken\n")
    J.run_stream_landing_ingest(spark, str(inbox), wh=wh, checkpoint=str(tmp_path / "ck"))
    (inbox / "sales_2024_02_1.csv").write_text("2,cup,3,2024-02-03\n")
    J.run_stream_landing_ingest(spark, str(inbox), wh=wh, checkpoint=str(tmp_path / "ck"))
    # A lost checkpoint delivers every file again.
    got = J.run_stream_landing_ingest(spark, str(inbox), wh=wh, checkpoint=str(tmp_path / "ck2"))
    assert sorted(got.select("month", "line_no", "bad").collect()) == [(1, 1, False), (1, 2, True), (2, 1, False)]
    assert [tuple(r) for r in wh.table("sales_quarantine").select("line_no", "line", "month").collect()] == [(2, "broken", 1)]


def test_a_backlog_of_small_files_takes_few_batches(spark, tmp_path):
    inbox, wh = tmp_path / "in", fresh_warehouse(spark, "backlog")
    inbox.mkdir()
    for number in range(40):
        (inbox / f"sales_2024_01_{number}.csv").write_text(f"{number},pen,2.5,2024-01-03\n")
    got = J.run_stream_landing_ingest(spark, str(inbox), wh=wh, checkpoint=str(tmp_path / "ck"))
    assert sorted(r.id for r in got.collect()) == list(range(40))
    assert len([name for name in os.listdir(tmp_path / "ck" / "commits") if name.isdigit()]) == 1


def test_dedup_resume_after_restart(spark):
    base = tempfile.mkdtemp(prefix="partlake-stream-")
    inbox, ck = os.path.join(base, "in"), os.path.join(base, "ck")
    os.makedirs(inbox)
    wh = fresh_warehouse(spark, "dedupresume")
    _feed(spark, inbox, ROUND_1, "r1")
    J.run_stream_event_dedup(spark, "", source=folder_stream(spark, inbox + "/*", EVENT_SCHEMA), checkpoint=ck, wh=wh)
    _feed(spark, inbox, ROUND_2, "r2")
    out = J.run_stream_event_dedup(spark, "", source=folder_stream(spark, inbox + "/*", EVENT_SCHEMA),
                                   checkpoint=ck, wh=wh)
    # The repeat of (1, view, 2800) in the second round is caught by the
    # restored state; nothing from the first round is written twice.
    got = sorted((r.user_id if r.user_id is not None else -1, r.timestamp) for r in out.collect())
    assert got == [(-1, 1000), (1, 1000), (1, 2000), (1, 2800), (1, 4601), (2, 1000), (2, 90000)]


def test_app_state_replay_changes_nothing(spark, odd):
    reports = spark.read.parquet(os.path.join(odd, "app_reports.parquet"))
    once = A.merge_current_state(reports.limit(0).select(*A.REPORT_COLUMNS), reports)
    twice = A.merge_current_state(once, reports)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == reports.select("app_id").distinct().count()


def test_current_state_upsert_rerun_changes_nothing(spark, odd):
    wh = fresh_warehouse(spark, "upsertrerun")
    reports = spark.read.parquet(os.path.join(odd, "app_reports.parquet"))
    A.upsert_current_state(wh, "state", reports)
    first = wh.table("state").collect()
    A.upsert_current_state(wh, "state", reports)
    assert sorted(map(tuple, wh.table("state").collect()), key=repr) == sorted(map(tuple, first), key=repr)
