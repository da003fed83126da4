"""Loads, parsers and streams on input that is easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from partlake.operators import logs as L
from partlake.plans import reports, tables
from partlake.plans.warehouse import fresh_warehouse, partition_counts
from partlake.sources.landing import parse_sales_lines
from partlake.streaming import jobs


def _sales(spark, *lines):
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "path string, line_no int, line string")
    return [(r.id, r.amount, r.sale_date, r.bad) for r in parse_sales_lines(rows).orderBy("line_no").collect()]


def test_numbers_and_carriage_returns(spark):
    assert _sales(spark, "1,a," + "9" * 400 + ",2024-01-01", "5\r,a,1.5,2024-01-01", "6,a,1.5,2024-01-01\r\r") == [
        (1, None, "2024-01-01", True), (None, 1.5, "2024-01-01", True), (6, 1.5, "2024-01-01\r", False)]


def test_refused_replacement_keeps_the_old_table(spark):
    wh = fresh_warehouse(spark, "refused")
    wh.create_partitioned_table("t", "a int", "k int")
    wh.insert(spark.createDataFrame([(1, 2)], "a int, k int"), "t")
    with pytest.raises(Exception):
        wh.create_partitioned_table("t", "m map<string,int>", "k int", format="textfile", replace=True)
    assert [tuple(r) for r in wh.table("t").collect()] == [(1, 2)]


def test_counts_of_partitions_with_special_characters(spark):
    wh = fresh_warehouse(spark, "special")
    wh.create_partitioned_table("t", "a int", "at string")
    wh.insert(spark.createDataFrame([(1, "10:30"), (2, "a+b")], "a int, at string"), "t")
    assert sorted(r.row_count for r in partition_counts(wh, "default", "t").collect()) == [1, 1]


def test_newest_log_within_a_second(spark):
    at = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame(
        [("/l/grid-hadoop-nodemanager-a.log", at.replace(microsecond=100_000)),
         ("/l/grid-hadoop-nodemanager-b.log", at.replace(microsecond=900_000))], "path string, modified timestamp_ntz")
    assert [r.path[-5:] for r in L.latest_daemon_log(files, ("nodemanager",)).collect()] == ["b.log"]


def test_month_reports_see_new_files(spark, tmp_path):
    month = spark.range(1).select(
        F.lit(1).cast("bigint").alias("id"), F.lit("a").alias("product"), F.lit(1.0).alias("amount"),
        F.lit("2024-01-01").alias("sale_date"), F.lit(2024).alias("year"), F.lit(1).alias("month"))
    for rows in (1, 2):
        month.write.mode("append").parquet(f"{tmp_path}/sales_data.parquet")
        assert reports.run_month_count(spark, str(tmp_path)).first()[-1] == rows


def test_demo_leaves_the_current_database(spark, sf0001):
    before = spark.catalog.currentDatabase()
    tables.run_sales_demo(spark, sf0001).collect()
    assert spark.catalog.currentDatabase() == before


def test_streams_read_folder_tables_in_any_order(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/user_events.parquet")
    events.repartition(6, "user_id").write.parquet(f"{tmp_path}/user_events.parquet")
    source = jobs.extract_stream(spark, str(tmp_path), "user_events", max_files=1)
    got = jobs.run_stream_event_windows(spark, str(tmp_path), source=source)
    assert got.agg(F.sum("events")).first()[0] == events.where("timestamp is not null").count()
