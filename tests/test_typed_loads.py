"""Loads by declared columns, and partitions named by typed values."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from partlake.plans import warehouse as W
from partlake.plans.loading import LoadError, load_files, load_partition
from partlake.plans.warehouse import fresh_warehouse
from partlake.sources.landing import parse_declared_lines

LINE = "path string, line_no int, line string"


def _lines(spark, *texts, path="/in/a.csv"):
    return spark.createDataFrame([(path, i, text) for i, text in enumerate(texts, 1)], LINE)


def test_fields_convert_to_the_declared_types(spark):
    """All lines are made up for the test."""
    columns = [("a", "int"), ("b", "decimal(6,2)"), ("c", "timestamp"), ("d", "date"), ("e", "boolean"), ("f", "array<int>"),
               ("g", "string")]
    lines = _lines(
        spark, '7, 1.005,2024-03-10 02:30:00,2024-1-5,TRUE,"[1,2]", x ', "3000000000,99999,soon,2024/01/05,maybe,[,",
        "\\N,\\N,\\N,\\N,\\N,\\N,\\N", "", "1,2,2024-07-01T00:00:00+02:00,2024-01-01,false,[],y,extra", "5")
    got = parse_declared_lines(lines, columns).withColumn("c", F.unix_seconds("c")).orderBy("line_no").collect()
    utc = lambda *moment: int(dt.datetime(*moment, tzinfo=dt.timezone.utc).timestamp())
    assert [tuple(row)[1:] for row in got] == [
        (1, 7, Decimal("1.01"), utc(2024, 3, 10, 2, 30), dt.date(2024, 1, 5), True, [1, 2], " x ", False),
        (2, None, None, None, None, None, None, "", True),
        (3, None, None, None, None, None, None, None, False),
        (5, 1, Decimal("2.00"), utc(2024, 6, 30, 22), dt.date(2024, 1, 1), False, [], "y", True),
        (6, 5, None, None, None, None, None, None, True),
    ]


def test_one_partition_however_its_value_is_spelled(spark):
    wh = fresh_warehouse(spark, "typed")
    for key_type, spellings, other in [
        ("decimal(10,2)", ["4", "4.00", Decimal("4.0"), " 4.001"], "4.01"),
        ("double", ["100", 100.0, "1e2"], "100.5"),
        ("double", ["-0.0", 0.0], "1"),
        ("timestamp", ["2024-03-10 02:00:00", dt.datetime(2024, 3, 10, 2), "2024-3-10 2:00"], "2024-03-10 03:00:00"),
    ]:
        name = f"t{abs(hash((key_type, other)))}"
        wh.create_partitioned_table(name, "a int", f"k {key_type}")
        for i, value in enumerate(spellings):
            spelled = value.strip() if isinstance(value, str) else value
            assert load_partition(wh, name, _lines(spark, str(i)), {"k": spelled}) == i + 1
        assert load_partition(wh, name, _lines(spark, "9"), {"k": other}, create_partition=True) == 1
        assert sorted(r.row_count for r in W.partition_counts(wh, "default", name).collect()) == [1, len(spellings)]
        assert load_partition(wh, name, _lines(spark, "8"), {"k": spellings[0]}, mode="overwrite") == 1
        with pytest.raises(LoadError):
            load_partition(wh, name, _lines(spark, "9"), {"k": "x"})


def test_files_load_at_once_each_into_its_partition(spark):
    wh = fresh_warehouse(spark, "files")
    wh.create_partitioned_table("t", "id bigint, total decimal(12,2)", "year int")
    lines = _lines(spark, "1,1.50", "6000000701,2", path="/in/a").withColumn("year", F.lit(2023)).union(
        _lines(spark, "3,x", path="/in/b").withColumn("year", F.lit(2024))).union(
        _lines(spark, "4,4", "5,5", "6,6", path="/in/c").withColumn("year", F.lit(2023)))
    strict = sorted(map(tuple, load_files(wh, "t", lines, on_error="fail").collect()))
    assert strict == [("/in/a", "year=2023", "loaded", 2, 0, 2), ("/in/b", "year=2024", "refused", 0, 1, 0),
                      ("/in/c", "year=2023", "loaded", 3, 0, 5)]
    lenient = sorted(map(tuple, load_files(wh, "t", lines).collect()))
    assert [row[5] for row in lenient] == [7, 1, 10]
    assert wh.table("t").where("id = 6000000701").count() == 2


def test_replay_stores_ids_beyond_32_bits(spark):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    wh, _, tables = W._defs_and_tables(spark, source_dir, "wide", wide_ids=True)
    request = spark.createDataFrame(
        [(1, None, "sales_data", "/in/a.csv", "local", "year=2024,month=1", False, False)],
        "request_id long, database_name string, table_name string, source_path string, source_type string, "
        "partition_spec string, overwrite boolean, create_partition boolean").withColumn("requested_at", F.lit("2024-01-01").cast("timestamp"))
    W.replay_load_requests(wh, request, _lines(spark, "6000000701,A,1.00,2024-01-01"), tables).collect()
    assert [r.id for r in wh.table("sales_data").collect()] == [6000000701]


def test_text_tables_keep_newlines_and_backslash_n(spark):
    wh = fresh_warehouse(spark, "textlines")
    wh.create_partitioned_table("t", "a string, b string", "k int", format="textfile")
    # Made-up values.
    rows = [("a\nb", "\\N", 1), ("\r\n", None, 1), ('"\n"', "", 1), ("x\r", "\\", 2), ("\n\n", ' "a" \n', 2)]
    wh.insert(spark.createDataFrame(rows, "a string, b string, k int"), "t")
    assert sorted(map(tuple, wh.table("t").collect()), key=repr) == sorted(rows, key=repr)
