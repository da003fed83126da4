"""Incremental daily totals, the archive of old months, and the files behind each partition."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from partlake.plans import archive as A
from partlake.plans import refresh as R
from partlake.plans import warehouse as W
from partlake.plans.warehouse import fresh_warehouse
from partlake.session import list_data_files
from tests.plain_python import parse_event
from tests.test_warehouse import _catalog_keys, _preflight_expected


def _dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_totals_equal_plain_python(spark, scale):
    wh = fresh_warehouse(spark, "refreshtest")
    R.create_event_tables(wh)
    stored, lines = (spark.read.parquet(f"{_dir(scale)}/{name}.parquet") for name in ("user_events", "landing_lines"))
    for rows in R.event_rows(stored, lines):
        R.refresh_daily_events(wh, rows)
    events = {(r.user_id, r.event_type, r.event_data, r.timestamp) for r in stored.collect() if r.timestamp is not None}
    for r in lines.collect():
        parsed = parse_event(r.line) if r.path.rsplit("/", 1)[1].startswith("events_") else None
        if parsed and parsed[0] is not None and parsed[3] is not None:
            events.add(parsed[:4])
    counts, users = Counter(e[3] // 86400 for e in events), defaultdict(set)
    for e in events:
        users[e[3] // 86400].add(e[0])
    got = {r.day: r for r in wh.table("daily_totals").select(F.unix_date("day").alias("day"), "events", "users", "revenue").collect()}
    assert {day: r.events for day, r in got.items()} == dict(counts)
    assert {day: r.users for day, r in got.items()} == {day: len(ids - {None}) for day, ids in users.items()}
    assert sum(r.revenue for r in got.values()) > 0
    files = {t: list_data_files(spark, wh.table_info(t).location) for t in ("events", "daily_totals", "rejected_events")}
    for rows in R.event_rows(stored, lines):
        R.refresh_daily_events(wh, rows)
    assert files == {t: list_data_files(spark, wh.table_info(t).location) for t in files}


@pytest.mark.parametrize("stop", ["log", "insert", "drop", "done"])
def test_archive_continues_after_any_step(spark, monkeypatch, stop):
    """Made-up sales, among them a repeated row; the job stops right after one of its steps."""
    wh = fresh_warehouse(spark, "stops")
    A.create_archive_tables(wh)
    columns = "id long, product string, amount double, sale_date string, year int, month int"
    rows = [(1, "a", 1.0, None, 2020, 1), (1, "a", 1.0, None, 2020, 1), (2, None, 2.0, "x", 2020, 2), (3, "c", None, "y", 2022, 2)]
    wh.insert(spark.createDataFrame(rows, columns), "sales_live")
    real_log, real_insert, real_sql = A._log, type(wh).insert, type(spark).sql
    logged = []

    def failing(real, when):
        def call(*args, **kwargs):
            result = real(*args, **kwargs)
            if when(args):
                raise InterruptedError("made-up stop")
            return result
        return call

    def when_logged(args):
        logged.append(args[2])
        return args[3] and args[2] == {"log": "copy", "done": "done"}[stop]

    if stop in ("log", "done"):
        monkeypatch.setattr(A, "_log", failing(real_log, when_logged))
    elif stop == "insert":
        monkeypatch.setattr(type(wh), "insert", failing(real_insert, lambda args: args[2] == "sales_archive"))
    else:
        monkeypatch.setattr(type(spark), "sql", failing(real_sql, lambda args: " DROP " in args[1]))
    with pytest.raises(InterruptedError):
        A.archive_months(wh, "sales_live", "sales_archive", "archive_moves")
    monkeypatch.undo()
    both = lambda: sorted(map(repr, wh.table("sales_live").unionByName(wh.table("sales_archive")).collect()))
    A.archive_months(wh, "sales_live", "sales_archive", "archive_moves")
    assert both() == sorted(map(repr, spark.createDataFrame(rows, columns).collect()))
    assert [r.partition for r in wh.list_partitions("sales_live").collect()] == ["year=2022/month=2"]
    # The same rows loaded once more are late rows, not copies of the move.
    wh.insert(spark.createDataFrame(rows[:2], columns), "sales_live")
    assert A.archive_months(wh, "sales_live", "sales_archive", "archive_moves") == [(2020, 1)]
    assert wh.table("sales_archive").where("id = 1").count() == 4
    assert A.archive_months(wh, "sales_live", "sales_archive", "archive_moves") == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lineage_equals_a_sequential_replay(spark, scale):
    d = _dir(scale)
    wh, _, tables = W._defs_and_tables(spark, d, "lineagecheck")
    checked = _preflight_expected(spark, d, _catalog_keys(wh, tables))
    requests, lines = (spark.read.parquet(f"{d}/{name}.parquet") for name in ("load_requests", "landing_lines"))
    paths = [r.path for r in lines.select("path").distinct().collect()]
    held = defaultdict(dict)
    for r in sorted(requests.collect(), key=lambda r: (r.requested_at, r.request_id)):
        ok, _, mode, partition = checked[r.request_id]
        if ok:
            place = ((r.database_name or "default").strip().lower(), r.table_name.strip().lower(), partition)
            if mode == "overwrite":
                held[place] = {}
            for path in paths:
                if path == r.source_path or path.startswith(r.source_path + "/"):
                    held[place][path] = (held[place].get(path, (0,))[0] + 1, r.request_id)
    want = {(*place, path, *entry) for place, files in held.items() for path, entry in files.items()}
    assert set(map(tuple, W.partition_lineage(wh, requests, lines, tables).collect())) == want
