"""Physical plans (pruning, bucketing, ordered scans in buckets) and the demo
fixtures: fifteen sales rows in three months and eight events over two days."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from partlake.operators import maintenance as M
from partlake.operators import reports as R
from partlake.plans.loading import load_partition
from partlake.plans.reports import explain_text, pruning_evidence, run_explain_pruning
from partlake.plans.warehouse import fresh_warehouse

# The demo's sales rows: (id, product, amount) per month, dates one day apart.
DEMO_SALES = {
    1: [
        "1,Product A,100.50,2024-01-15",
        "2,Product B,250.75,2024-01-16",
        "3,Product C,75.25,2024-01-17",
        "4,Product A,120.00,2024-01-18",
        "5,Product B,300.00,2024-01-19",
    ],
    2: [
        "6,Product C,85.50,2024-02-01",
        "7,Product A,110.25,2024-02-02",
        "8,Product B,275.00,2024-02-03",
        "9,Product C,90.75,2024-02-04",
        "10,Product A,135.50,2024-02-05",
    ],
    3: [
        "11,Product B,320.00,2024-03-01",
        "12,Product C,95.25,2024-03-02",
        "13,Product A,125.75,2024-03-03",
        "14,Product B,280.50,2024-03-04",
        "15,Product C,88.00,2024-03-05",
    ],
}
# The demo's events; three payloads hold unquoted commas.
DEMO_EVENTS = [
    '1,login,{"ip":"192.168.1.100"},1705305600',
    '2,click,{"page":"home","element":"button"},1705305660',
    '3,view,{"page":"product","id":"123"},1705305720',
    '4,logout,{"session":"abc123"},1705305780',
    '5,login,{"ip":"192.168.1.101"},1705392000',
    '6,purchase,{"product":"Product A","amount":100.50},1705392060',
    '7,view,{"page":"checkout"},1705392120',
    '8,logout,{"session":"def456"},1705392180',
]


@pytest.fixture(scope="module")
def demo(spark):
    """The demo sales table, loaded month by month from headerless CSV files."""
    
    wh = fresh_warehouse(spark, "fixture")
    wh.create_partitioned_table("sales_data", "id int, product string, amount double, sale_date string",
                                "year int, month int", database="demo_db")
    folder = tempfile.mkdtemp(prefix="run-demo-")
    for month, lines in DEMO_SALES.items():
        path = os.path.join(folder, f"sales_2024_{month:02d}.csv")
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        load_partition(wh, "sales_data", path, {"year": 2024, "month": month}, database="demo_db")
    return wh


def test_monthly_sales_golden(demo):
    out = [tuple(r) for r in R.monthly_sales(demo.table("sales_data", "demo_db")).collect()]
    assert out == [(2024, 1, 5, 846.50), (2024, 2, 5, 697.00), (2024, 3, 5, 909.50)]


def test_product_summary_golden(demo):
    out = [tuple(r) for r in R.product_summary(demo.table("sales_data", "demo_db")).collect()]
    assert out == [("Product B", 5, 1426.25, 285.25), ("Product A", 5, 592.00, 118.40),
                   ("Product C", 5, 434.75, 86.95)]


def test_month_reports_golden(demo):
    t = demo.table("sales_data", "demo_db")
    assert [r.id for r in R.month_detail(t, 2024, 1).collect()] == [1, 2, 3, 4, 5]
    assert sorted(map(tuple, R.month_product_sales(t, 2024, 1).collect())) == [
        ("Product A", 220.50), ("Product B", 550.75), ("Product C", 75.25)]
    assert R.month_count(t, 2024, 1).first()[0] == 5
    assert R.month_count(t, 2030, 1).first()[0] == 0
    assert [r.partition for r in demo.list_partitions("sales_data", "demo_db").collect()] == [
        "year=2024/month=1", "year=2024/month=2", "year=2024/month=3"]


def test_month_count_reads_only_its_partition(demo):
    t = demo.table("sales_data", "demo_db")
    ev = pruning_evidence(R.partition_filter(t.select("year", "month"), {"year": 2024, "month": 1})).collect()
    assert ev and all("year=2024/month=1/" in r.input_file for r in ev)
    assert "PartitionFilters" in (ev[0].partition_filters or "")
    assert len(t.inputFiles()) > len(ev)


def test_explain_pruning_job(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = run_explain_pruning(spark, d, 2024, 3).collect()
    assert rows and {r.partition for r in rows} == {"year=2024/month=3"}


def test_event_timeline_golden(spark):
    from partlake.sources.landing import parse_event_lines

    lines = spark.createDataFrame([("/e", i + 1, t) for i, t in enumerate(DEMO_EVENTS)], "path string, line_no int, line string")
    ev = parse_event_lines(lines).withColumn("date", F.lit("d"))
    out = R.event_timeline(ev).collect()
    assert [r.event_time for r in out][:2] == ["2024-01-15 08:00:00", "2024-01-15 08:01:00"]
    assert out[5].event_data == '{"product":"Product A","amount":100.50}'
    assert out[4].event_time == "2024-01-16 08:00:00"


def test_bucketed_grouping_needs_no_exchange(spark):
    wh = fresh_warehouse(spark, "bucketplan")
    wh.create_database("default")
    name = wh.qualified("ev")
    ev = spark.createDataFrame([(i % 7, f"2024-01-0{i % 3 + 1}", i) for i in range(100)], "user_id bigint, date string, n int")
    M.write_bucketed(ev, name, ["date"], ["user_id"], 8)
    plan = explain_text(spark.table(name).groupBy("user_id").count(), "simple")
    assert "Exchange" not in plan
