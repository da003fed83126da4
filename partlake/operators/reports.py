"""The warehouse's standing reports over the sales and events tables.

Each function takes the table as a DataFrame and returns the report.  The
month reports filter on the partition keys only, so over a partitioned
catalog table Catalyst turns the filter into ``PartitionFilters`` and the
scan lists and reads just that month's files.  Aggregates are planned as
partial (map-side) plus final hash aggregates, so a large or skewed month
never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlake.functions import cents_sum, epoch_to_text


def partition_filter(df: DataFrame, spec: dict) -> DataFrame:
    """Keep rows whose partition keys equal the spec's values (an AND of equalities)."""
    cond = None
    for key, value in spec.items():
        term = F.col(key) == F.lit(value)
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Row count and money total per (year, month), oldest month first."""
    return (
        sales.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("record_count"), cents_sum("amount").alias("total_sales"))
        .orderBy("year", "month")
    )


MONTHLY_SALES_SQL = """
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS record_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
FROM sales_data GROUP BY year, month ORDER BY year, month
"""


def product_summary(sales: DataFrame) -> DataFrame:
    """Count, total and average amount per stored product value, largest total first."""
    agg = sales.groupBy("product").agg(
        F.count(F.lit(1)).alias("sales_count"),
        cents_sum("amount").alias("total_amount"),
        F.count("amount").alias("_n"),
    )
    return agg.select(
        "product", "sales_count", "total_amount",
        F.when(F.col("_n") > 0, F.col("total_amount") / F.col("_n")).alias("avg_amount"),
    ).orderBy(F.col("total_amount").desc_nulls_last())


PRODUCT_SUMMARY_SQL = """
SELECT product, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / count(amount) AS avg_amount
FROM sales_data GROUP BY product ORDER BY total_amount DESC NULLS LAST
"""


def month_detail(sales: DataFrame, year: int = 2024, month: int = 1) -> DataFrame:
    """All rows of one month partition, by id (null ids first)."""
    return (
        partition_filter(sales, {"year": year, "month": month})
        .select("id", "product", "amount", "sale_date")
        .orderBy(F.col("id").asc_nulls_first())
    )


MONTH_DETAIL_SQL = """
SELECT id, product, amount, sale_date FROM sales_data
WHERE year = 2024 AND month = 1 ORDER BY id NULLS FIRST
"""


def month_product_sales(sales: DataFrame, year: int = 2024, month: int = 1) -> DataFrame:
    """Total amount per stored product value within one month partition."""
    return (
        partition_filter(sales, {"year": year, "month": month})
        .groupBy("product")
        .agg(cents_sum("amount").alias("total_sales"))
    )


MONTH_PRODUCT_SALES_SQL = """
SELECT product, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
FROM sales_data WHERE year = 2024 AND month = 1 GROUP BY product
"""


def month_count(sales: DataFrame, year: int = 2024, month: int = 1) -> DataFrame:
    """Row count of one month partition; 0 when it is missing or empty.

    Only the partition keys are referenced, so the scan reads no data
    columns at all.
    """
    return partition_filter(sales.select("year", "month"), {"year": year, "month": month}).agg(
        F.count(F.lit(1)).alias("record_count")
    )


MONTH_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS record_count FROM sales_data WHERE year = 2024 AND month = 1
"""


def partition_slice(sales: DataFrame, year: int = 2024, month: int = 1) -> DataFrame:
    """``SELECT *`` of one partition: data columns first, partition keys last."""
    return partition_filter(sales, {"year": year, "month": month}).select(
        "id", "product", "amount", "sale_date", "year", "month"
    )


PARTITION_SLICE_SQL = """
SELECT id, product, amount, sale_date, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month
FROM sales_data WHERE year = 2024 AND month = 1
"""


def event_timeline(events: DataFrame) -> DataFrame:
    """Every event by epoch time (nulls first), the time written as UTC text.

    The sort key is not an output column: the sort runs on ``timestamp``
    and the projection drops it afterwards.
    """
    return events.orderBy(F.col("timestamp").asc_nulls_first()).select(
        "user_id", "event_type", "event_data",
        epoch_to_text("timestamp").alias("event_time"), "date",
    )


EVENT_TIMELINE_SQL = """
SELECT user_id, event_type, event_data,
       strftime(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS event_time,
       date
FROM user_events ORDER BY "timestamp" NULLS FIRST
"""


def partition_row_counts(events: DataFrame) -> DataFrame:
    """Stored rows per event ``date`` partition, repeats and nulls included."""
    return events.groupBy("date").agg(F.count(F.lit(1)).alias("row_count"))


PARTITION_ROW_COUNTS_SQL = """
SELECT date, CAST(count(*) AS BIGINT) AS row_count FROM user_events GROUP BY date
"""
