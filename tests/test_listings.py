"""What the catalog listings return for a few small tables made up for the test."""

from __future__ import annotations

import pytest

from partlake.plans import reports, tables, warehouse

DEFINITIONS = [
    (1, "default", "sales_data", "id int, product string, amount double, sale_date string", "year int, month int", "parquet", False),
    (2, "Analytics", "User_Events", "user_id int, event_type string, event_data string, timestamp bigint", "date string", "orc", False),
    (3, "default", "prices", "Price decimal(12,2)", "day date", "parquet", False),
    (4, "default", "prices", "tags array<string>, price decimal(10,2)", "day date", "parquet", True),
    (5, "nowhere", "unkeyed", "a int", "", "parquet", False),
]
SALES = [(1, "pen", 2.5, "2024-01-03", 2024, 1), (1, "pen", 2.5, "2024-01-03", 2024, 1), (2, "cup", 3.0, "2024-10-01", 2024, 10)]
EVENTS = [(1, "view", "{}", 1704067200, "2024-01-01"), (None, "view", "{}", 1704067201, "2024-01-01")]
ADDED = [(1, "default", "sales_data", "year=2024/month=2"), (2, "default", "sales_data", "year=2024/month=1")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("listings"))

    def write(name, rows, schema, **more):
        spark.createDataFrame(rows, schema).selectExpr("*", *(f"{v} as {k}" for k, v in more.items())).write.parquet(
            f"{root}/{name}.parquet")

    at = "timestamp_ntz'2024-01-01 00:00:00'"
    write("table_defs", DEFINITIONS, "def_id long, database_name string, table_name string, columns string, "
          "partition_columns string, format string, replace_existing boolean",
          location="cast(null as string)", comment="cast(null as string)", created_by="'test'", created_at=at)
    write("sales_data", SALES, "id long, product string, amount double, sale_date string, year int, month int")
    write("user_events", EVENTS, "user_id long, event_type string, event_data string, timestamp long, date string")
    write("partition_registry", ADDED, "reg_id long, database_name string, table_name string, partition_spec string",
          if_not_exists="true", added_at=at)
    return root


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_databases_and_tables(spark, folder):
    assert _rows(warehouse.run_list_databases(spark, folder)) == [("analytics",), ("default",)]
    assert _rows(warehouse.run_list_tables(spark, folder)) == [("analytics", "user_events"), ("default", "sales_data")]
    assert _rows(warehouse.run_list_tables(spark, folder, "PRI*")) == [("default", "prices")]


def test_columns_of_the_last_definition(spark, folder):
    got = [row for row in _rows(warehouse.run_describe_table(spark, folder)) if row[1] != "sales_data"]
    assert got == [
        ("analytics", "user_events", 1, "user_id", "int", False),
        ("analytics", "user_events", 2, "event_type", "string", False),
        ("analytics", "user_events", 3, "event_data", "string", False),
        ("analytics", "user_events", 4, "timestamp", "bigint", False),
        ("analytics", "user_events", 5, "date", "string", True),
        ("default", "prices", 1, "tags", "array<string>", False),
        ("default", "prices", 2, "price", "decimal(10,2)", False),
        ("default", "prices", 3, "day", "date", True),
    ]


def test_partitions_with_and_without_rows(spark, folder):
    assert _rows(warehouse.run_list_partitions(spark, folder)) == [
        ("sales_data", "year=2024/month=1", 2), ("sales_data", "year=2024/month=10", 1),
        ("sales_data", "year=2024/month=2", 0), ("user_events", "date=2024-01-01", 2)]
    stats = _rows(tables.run_partition_stats(spark, folder))
    assert [row[:3] for row in stats] == [(2024, 1, 2), (2024, 10, 1)]
    assert all(files >= 1 and size > 0 for *_, files, size in stats)


def test_sql_over_two_tables(spark, folder):
    assert _rows(tables.run_sql_session(spark, folder).where("month = 1")) == [(2024, 1, 2, 5.0, 2)]


def test_a_month_is_read_with_a_pushed_filter(spark, folder):
    """And from partition folders, only that month's."""
    count = reports.run_month_count(spark, folder)
    assert "EqualTo(month,1)" in reports.explain_text(count) and count.first()["record_count"] == 2
    spark.read.parquet(f"{folder}/sales_data.parquet").write.partitionBy("year", "month").parquet(
        f"{folder}/stored/sales_data.parquet")
    rows = reports.run_partition_slice(spark, f"{folder}/stored")
    filters = [line for line in reports.explain_text(rows).splitlines() if "PartitionFilters" in line]
    assert len(_rows(rows)) == 2 and len(filters) == 1 and "(month#" in filters[0] and "= 1)" in filters[0]
