"""Application reports in tables with decimal, double and timestamp partition keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlake.functions import ntz_micros, trunc_hour
from partlake.operators.apps import REPORT_COLUMNS
from partlake.plans.warehouse import fresh_warehouse, partition_counts
from partlake.sources import read_source

#: Per kind of key: its name, its type and its value for a report.
KEYS = {
    "decimal": ("memory_gb", "decimal(10,2)", lambda: F.round(F.col("memory_mb").cast("decimal(20,10)") / 1024, 2)),
    "double": ("progress", "double", lambda: F.col("progress")),
    "timestamp": ("report_hour", "timestamp", lambda: F.timestamp_micros(ntz_micros(trunc_hour("reported_at")))),
}


def store_by_typed_keys(wh, reports: DataFrame) -> dict[str, str]:
    """Store ``reports`` once per kind of key; returns the table of each kind.

    All partitions are written at once, save that of the lowest value: its rows are appended
    to a partition named by that value, as a later load would do it.
    """
    types = dict(reports.select(*REPORT_COLUMNS).dtypes)
    tables = {}
    for kind, (key, data_type, value) in KEYS.items():
        table = f"reports_by_{key}"
        columns = ", ".join(f"{name} {types[name]}" for name in REPORT_COLUMNS if name != key)
        wh.create_partitioned_table(table, columns, f"{key} {data_type}", format="parquet")
        rows = reports.withColumn(key, value().cast(data_type))
        lowest = rows.agg(F.min(key).alias("typed"), F.min(
            F.timestamp_add("SECOND", F.unix_seconds(key), F.lit("1970-01-01").cast("timestamp_ntz")) if kind == "timestamp"
            else F.col(key)).cast("string").alias("text")).first()
        tables[kind] = table
        if lowest.text is None:
            continue
        first = F.col(key) == F.lit(lowest.typed)
        wh.insert(rows.where(~first), table)
        wh.append_partition(rows.where(first).drop(key), table, {key: lowest.text})
    return tables


def typed_partitions(wh, tables: dict[str, str]) -> DataFrame:
    """``key_type``, ``partition_value`` and ``row_count`` of every listed partition.

    Listed names become typed values again and the rows are found by value.
    """
    return reduce(DataFrame.unionByName, (
        partition_counts(wh, "default", table).select(
            F.lit(kind).alias("key_type"), F.substring_index("partition", "=", -1).alias("partition_value"), "row_count")
        for kind, table in tables.items()))


TYPED_PARTITIONS_SQL = """
SELECT 'decimal' AS key_type, CAST(CAST(round(memory_mb / 1024, 2) AS DECIMAL(10,2)) AS VARCHAR) AS partition_value,
       count(*) AS row_count FROM app_reports GROUP BY 2
UNION ALL
SELECT 'double', CAST(progress AS VARCHAR), count(*) FROM app_reports GROUP BY 2
UNION ALL
SELECT 'timestamp', strftime(date_trunc('hour', reported_at), '%Y-%m-%d %H:%M:%S'), count(*) FROM app_reports GROUP BY 2
"""


def run_typed_partition_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per partition of three tables keyed by memory, progress and hour of the application reports."""
    wh = fresh_warehouse(spark, "typedkeys")
    return typed_partitions(wh, store_by_typed_keys(wh, read_source(spark, source_dir, "app_reports")))
