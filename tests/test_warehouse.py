"""Catalog jobs and loads: statuses, specs, and partition totals after each load,
checked against a sequential plain-Python replay of the same requests."""

from __future__ import annotations

import os
import re
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partlake.plans import tables as PT
from partlake.plans import warehouse as W
from partlake.plans.loading import LoadError, load_partition, partition_row_count
from partlake.plans.warehouse import fresh_warehouse
from tests.plain_python import parse_event, parse_sales


def _dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _defs(spark, d):
    return spark.read.parquet(f"{d}/table_defs.parquet").orderBy("def_id").collect()


def _expected_statuses(defs):
    seen, out = set(), {}
    for r in defs:
        db, name = (r.database_name or "default").strip().lower(), (r.table_name or "").strip().lower()
        ok = bool(name) and (r.format or "").strip().lower() in ("parquet", "orc", "textfile")
        for cols in (r.columns, r.partition_columns):
            try:
                ok = ok and bool(cols and cols.strip()) and len(StructType.fromDDL(cols).fields) > 0
            except Exception:
                ok = False
        if not ok:
            out[r.def_id] = "rejected"
        elif (db, name) in seen:
            out[r.def_id] = "replaced" if r.replace_existing else "rejected"
        else:
            out[r.def_id] = "created"
            seen.add((db, name))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_create_statuses(spark, scale):
    d = _dir(scale)
    got = {r.def_id: r.status for r in W.run_create_partitioned_tables(spark, d).collect()}
    assert got == _expected_statuses(_defs(spark, d))


def test_created_tables_carry_declarations(spark):
    d = _dir("sf0.01")
    wh, results, tables = W._defs_and_tables(spark, d, "decl")
    props = spark.sql(f"SHOW TBLPROPERTIES {wh.qualified('sales_data', 'default')}").collect()
    assert {"created_by": "create-script"}.items() <= {r.key: r.value for r in props}.items()
    info = wh.table_info("logs", "default")
    assert info.format == "textfile"
    assert [n for n, _ in info.partition_columns] == ["year", "month", "day"]
    desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {wh.qualified('sales_data')}").collect()}
    assert desc.get("Comment") == "Partitioned sales"
    listed = {(r.database_name, r.table_name) for r in W.list_tables(wh, ["default", "analytics", "demo_db"], "*").collect()}
    assert ("analytics", "click_stream") in listed and ("default", "audit_trail") not in listed


def _convert(v, t):
    if t in ("int", "bigint"):
        return str(int(v)) if re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31 else None
    return v if v != "" else None


def _norm_spec(spec, keys, sep):
    if spec is None or keys is None:
        return None
    pairs = {}
    for p in spec.split(sep):
        if "=" not in p:
            return None
        k, v = p.split("=", 1)
        k, v = k.strip(" ").lower(), v.strip(" ")
        if len(v) >= 2 and v[0] == "'" and v[-1] == "'":
            v = v[1:-1]
        if k in pairs:
            return None
        pairs[k] = v
    if set(pairs) != {n.lower() for n, _ in keys}:
        return None
    vals = [_convert(pairs[n.lower()], t) for n, t in keys]
    return None if any(v is None for v in vals) else "/".join(f"{n}={v}" for (n, _), v in zip(keys, vals))


def _catalog_keys(wh, tables):
    return {(db, t): wh.partition_columns(t, db) for db, t in tables}


def test_register_partitions_statuses(spark):
    d = _dir("sf0.01")
    wh, _, tables = W._defs_and_tables(spark, d, "regcheck")
    keys = _catalog_keys(wh, tables)
    got = {r.reg_id: (r.partition, r.status) for r in W.register_partitions(
        wh, spark.read.parquet(f"{d}/partition_registry.parquet"), tables).collect()}
    seen, want = set(), {}
    for r in sorted(spark.read.parquet(f"{d}/partition_registry.parquet").collect(), key=lambda r: (r.added_at, r.reg_id)):
        k = keys.get(((r.database_name or "default").lower(), (r.table_name or "").lower()))
        part = _norm_spec(r.partition_spec, k, "/")
        tag = (r.database_name, r.table_name, part)
        if part is None:
            want[r.reg_id] = (None, "invalid")
        elif tag in seen:
            want[r.reg_id] = (part, "exists" if r.if_not_exists else "error")
        else:
            seen.add(tag)
            want[r.reg_id] = (part, "added")
    assert got == want
    listed = {r.partition for r in wh.list_partitions("sales_data", "default").collect()}
    assert {"year=2024/month=7", "year=2025/month=2"} <= listed


def _preflight_expected(spark, d, keys):
    lines = spark.read.parquet(f"{d}/landing_lines.parquet")
    paths = {r.path for r in lines.select("path").distinct().collect()}
    out = {}
    for r in spark.read.parquet(f"{d}/load_requests.parquet").collect():
        k = keys.get(((r.database_name or "default").strip().lower(), (r.table_name or "").strip().lower()))
        src = (r.source_type or "local").strip().lower()
        found = r.source_path in paths or any(p.startswith(r.source_path + "/") for p in paths)
        part = _norm_spec(r.partition_spec, k, ",")
        if r.table_name is None or k is None:
            reason = "no_table"
        elif src not in ("local", "hdfs", "s3"):
            reason = "bad_source"
        elif not found:
            reason = "missing_path"
        elif part is None:
            reason = "bad_spec"
        else:
            reason = None
        out[r.request_id] = (reason is None, reason, "overwrite" if r.overwrite else "append",
                             part if reason is None else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preflight(spark, scale):
    d = _dir(scale)
    wh, _, tables = W._defs_and_tables(spark, d, "pfcheck")
    got = {r.request_id: tuple(r)[1:] for r in W.preflight(
        wh, spark.read.parquet(f"{d}/load_requests.parquet"), spark.read.parquet(f"{d}/landing_lines.parquet"),
        tables).collect()}
    assert got == _preflight_expected(spark, d, _catalog_keys(wh, tables))


def test_load_replay_matches_sequential_replay(spark):
    d = _dir("sf0.01")
    out = {r.request_id: tuple(r)[1:] for r in W.run_load_requests_run(spark, d).collect()}
    wh, _, tables = W._defs_and_tables(spark, d, "replaycheck")
    checked = _preflight_expected(spark, d, _catalog_keys(wh, tables))
    lines = defaultdict(list)
    for r in spark.read.parquet(f"{d}/landing_lines.parquet").collect():
        lines[r.path].append(r.line)
    state = defaultdict(int)
    for r in spark.read.parquet(f"{d}/sales_data.parquet").groupBy("year", "month").count().collect():
        state[("default", "sales_data", f"year={r.year}/month={r.month}")] = r["count"]
    for r in spark.read.parquet(f"{d}/user_events.parquet").groupBy("date").count().collect():
        state[("analytics", "user_events", f"date={r.date}")] = r["count"]
    reqs = sorted(spark.read.parquet(f"{d}/load_requests.parquet").collect(), key=lambda r: (r.requested_at, r.request_id))
    for r in reqs:
        ok, reason, mode, part = checked[r.request_id]
        if not ok:
            assert out[r.request_id] == ("rejected", 0, None)
            continue
        table = r.table_name.strip().lower()
        files = [p for p in lines if p == r.source_path or p.startswith(r.source_path + "/")]
        parse = {"sales_data": parse_sales, "user_events": parse_event}.get(table)
        added = sum(1 for p in files for ln in lines[p] if parse is None or parse(ln) is not None)
        key = ((r.database_name or "default").strip().lower(), table, part)
        state[key] = added if mode == "overwrite" else state[key] + added
        assert out[r.request_id] == ("loaded", added, state[key]), r.request_id


@pytest.mark.parametrize("fmt", ["parquet", "orc", "textfile"])
def test_single_loads(spark, fmt):
    wh = fresh_warehouse(spark, "loads" + fmt)
    wh.create_partitioned_table("sales", "id bigint, product string, amount double, sale_date string",
                                "year int, month int", format=fmt)
    # Made-up landing lines: five good rows, then one bad row.
    good = spark.createDataFrame([("/in/a.csv", i, f"{i},P{i},{i}.50,2024-01-0{i}") for i in range(1, 6)],
                                 "path string, line_no int, line string")
    bad = spark.createDataFrame([("/in/b.csv", 1, "x,P,notanumber,2024-01-01")], "path string, line_no int, line string")
    assert load_partition(wh, "sales", good, {"year": 2024, "month": "01"}) == 5
    assert load_partition(wh, "sales", good, "year=2024, month=1") == 10
    assert load_partition(wh, "sales", good, {"year": 2024, "month": 2}) == 5
    assert [r.partition for r in wh.list_partitions("sales").collect()] == ["year=2024/month=1", "year=2024/month=2"]
    with pytest.raises(LoadError):
        load_partition(wh, "sales", bad, {"year": 2024, "month": 1}, mode="overwrite")
    assert partition_row_count(wh, "sales", {"year": 2024, "month": 1}) == 10
    assert load_partition(wh, "sales", bad, {"year": 2024, "month": 1}, mode="overwrite", on_error="null") == 1
    assert partition_row_count(wh, "sales", {"year": 2024, "month": 2}) == 5
    empty = good.limit(0)
    assert load_partition(wh, "sales", empty, {"year": 2024, "month": 2}, mode="overwrite") == 0
    assert "year=2024/month=2" in [r.partition for r in wh.list_partitions("sales").collect()]
    for spec in ({"year": 2024}, {"year": 2024, "month": 1, "day": 1}, "year=2024,month=x"):
        with pytest.raises(LoadError):
            load_partition(wh, "sales", good, spec)
    with pytest.raises(LoadError):
        load_partition(wh, "missing", good, {"year": 2024, "month": 1})
    with pytest.raises(LoadError):
        load_partition(wh, "sales", tempfile.mkdtemp() + "/nothing-here", {"year": 2024, "month": 1})


def test_load_from_files_keeps_source(spark):
    folder = tempfile.mkdtemp(prefix="run-landing-")
    path = os.path.join(folder, "sales_2024_03_1.csv")
    with open(path, "w") as fh:
        fh.write("1,A,1.00,2024-03-01\n2,B,2.00,2024-03-02\n")
    wh = fresh_warehouse(spark, "fileload")
    wh.create_partitioned_table("sales", "id bigint, product string, amount double, sale_date string",
                                "year int, month int", format="orc")
    assert load_partition(wh, "sales", folder, {"year": 2024, "month": 3}) == 2
    assert os.path.exists(path)


def test_replaced_table_starts_empty(spark):
    wh = fresh_warehouse(spark, "replace")
    loc = "/tables/t1"
    wh.create_partitioned_table("t", "a int", "k int", location=loc)
    wh.insert(spark.createDataFrame([(1, 1)], "a int, k int"), "t")
    assert wh.create_partitioned_table("t", "a int", "k int", location=loc, replace=True) == "replaced"
    wh.insert(spark.createDataFrame([(2, 1)], "a int, k int"), "t")
    assert [r.a for r in wh.table("t").collect()] == [2]
    with pytest.raises(ValueError):
        wh.create_partitioned_table("t", "a int", "k int", location=loc)


def test_text_table_keeps_null_and_empty(spark):
    wh = fresh_warehouse(spark, "textrt")
    wh.create_partitioned_table("t", "a string, b string", "k int", format="textfile")
    # Made-up values: empty, null, quotes, separators and padding.
    rows = [("", None, 1), (None, "", 1), (' "q" ,x ', "a\u0001b", 1), ("\\", "ü", 2)]
    wh.insert(spark.createDataFrame(rows, "a string, b string, k int"), "t")
    assert sorted(map(tuple, wh.table("t").collect()), key=repr) == sorted(rows, key=repr)


def test_demo_months_load_and_roll_up(spark):
    out = PT.run_sales_demo(spark, _dir("sf0.1")).collect()
    assert [(r.year, r.month) for r in out] == [(2024, 1), (2024, 2), (2024, 3)]
    lines = spark.read.parquet(_dir("sf0.1") + "/landing_lines.parquet")
    name = F.substring_index("path", "/", -1)
    for r in out:
        first = lines.where(name.startswith(f"sales_{r.year}_{r.month:02d}_")).agg(F.min("path")).first()[0]
        n = sum(1 for x in lines.where(F.col("path") == first).collect() if parse_sales(x.line) is not None)
        assert r.record_count == n


def test_load_history_follows_the_replay(spark):
    d = _dir("sf0.01")
    hist = W.run_load_history(spark, d).collect()
    assert hist and all(r.mode in ("append", "overwrite") for r in hist)
    by_part = defaultdict(list)
    for r in hist:
        by_part[(r.database_name, r.table_name, r.partition)].append(r)
    for rows in by_part.values():
        for prev, cur in zip(rows, rows[1:]):
            if cur.mode == "append":
                assert cur.partition_rows == prev.partition_rows + cur.rows_added
            else:
                assert cur.partition_rows == cur.rows_added


def test_replay_rerun_loads_nothing_twice(spark):
    d = _dir("sf0.01")
    wh, _, tables = W._defs_and_tables(spark, d, "rerun")
    W.load_extract(wh, spark, d, "sales_data", "default")
    wh.create_database("ops")
    log = wh.qualified("load_log", "ops")
    reqs = spark.read.parquet(f"{d}/load_requests.parquet")
    lines = spark.read.parquet(f"{d}/landing_lines.parquet")
    first = sorted(map(tuple, W.replay_load_requests(wh, reqs, lines, tables, log_table=log).collect()))
    counts = sorted(map(tuple, W.partition_counts(wh, "default", "sales_data").collect()))
    second = sorted(map(tuple, W.replay_load_requests(wh, reqs, lines, tables, log_table=log).collect()))
    assert second == first
    assert sorted(map(tuple, W.partition_counts(wh, "default", "sales_data").collect())) == counts


def test_catalog_operations(spark):
    d = _dir("sf0.01")
    assert sorted(r.database_name for r in W.run_create_database(spark, d).collect()) == [
        "analytics", "default", "demo_db", "reporting"]
    use = {r.database_name: (r.is_current, r.tables) for r in W.run_use_database(spark, d).collect()}
    assert use["analytics"] == (True, 3) and all(v[0] for v in use.values())
    dropped = W.run_drop_table(spark, d).collect()
    assert all(not r.exists_after for r in dropped) and [r.existed for r in dropped][-1] is False
    loc = {(r.database_name, r.table_name): r for r in W.run_table_location(spark, d).collect()}
    assert loc[("demo_db", "user_events")].location.endswith("/warehouse/demo_db.db/user_events")
    assert loc[("default", "sales_data")].default_location
    props = {(r.database_name, r.table_name): r for r in W.run_table_properties(spark, d).collect()}
    assert props[("default", "sales_data")].comment == "Partitioned sales"
    assert props[("default", "sales_data")].created_by == "create-script"


def test_overwrite_keeps_other_partitions_of_foreign_tables(spark):
    wh = fresh_warehouse(spark, "foreign")
    wh.create_database("default")
    name = wh.qualified("t")
    # A table made without the dynamic-overwrite option.
    spark.sql(f"CREATE TABLE {name} (a int, k int) USING parquet PARTITIONED BY (k)")
    spark.createDataFrame([(1, 1), (2, 2)], "a int, k int").write.insertInto(name)
    wh.insert(spark.createDataFrame([(3, 1)], "a int, k int"), "t", overwrite=True)
    assert sorted(map(tuple, spark.table(name).collect())) == [(2, 2), (3, 1)]


@pytest.mark.parametrize("fail_at", [1, 3])
def test_replay_recovers_from_failure_after_a_commit(spark, monkeypatch, fail_at):
    d = _dir("sf0.01")
    clean = {r.request_id: tuple(r)[1:] for r in W.run_load_requests_run(spark, d).collect()}
    wh, _, tables = W._defs_and_tables(spark, d, "crash")
    W.load_extract(wh, spark, d, "sales_data", "default")
    W.load_extract(wh, spark, d, "user_events", "analytics")
    wh.create_database("ops")
    log = wh.qualified("load_log", "ops")
    reqs = spark.read.parquet(f"{d}/load_requests.parquet")
    lines = spark.read.parquet(f"{d}/landing_lines.parquet")
    real_insert = type(wh).insert
    calls = {"n": 0}

    def failing_insert(self, df, table, database="default", overwrite=False, lenient=False):
        real_insert(self, df, table, database, overwrite, lenient)
        calls["n"] += 1
        if calls["n"] == fail_at:
            raise RuntimeError("made-up failure right after a committed write")

    monkeypatch.setattr(type(wh), "insert", failing_insert)
    with pytest.raises(RuntimeError):
        W.replay_load_requests(wh, reqs, lines, tables, log_table=log)
    monkeypatch.setattr(type(wh), "insert", real_insert)
    out = {r.request_id: tuple(r)[1:] for r in W.replay_load_requests(wh, reqs, lines, tables, log_table=log).collect()}
    assert out == clean
    assert spark.table(log).groupBy("request_id").count().where("count > 1").count() == 0
    # Every touched partition ends with the total its last load reported.
    last = {}
    for r in sorted(spark.table(log).where("status = 'loaded'").collect(), key=lambda r: (r.requested_at, r.request_id)):
        last[(r.database_name, r.table_name, r.partition)] = r.partition_rows
    for (db, t, part), want in last.items():
        got = {r.partition: r.row_count for r in W.partition_counts(wh, db, t).collect()}
        assert got[part] == want, (db, t, part)
