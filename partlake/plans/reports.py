"""Report jobs over a folder of warehouse extracts.

Each ``run_*`` function takes a session and the folder holding the
extracts (``<name>.parquet`` per table) and returns the report as a lazy
DataFrame.  A report on one month filters on the partition keys: of an extract
stored in partition folders only that month's files are read, and of one in
plain files only the row groups that may hold the month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlake.operators import reports as R
from partlake.plans.staging import staged_table
from partlake.sources import read_source


def run_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and money total per sales month, oldest first."""
    return R.monthly_sales(read_source(spark, source_dir, "sales_data"))


def run_product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, total and average amount per product, largest total first."""
    return R.product_summary(read_source(spark, source_dir, "sales_data"))


def run_month_detail(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """All sales rows of one month by id, reading only that partition."""
    return R.month_detail(read_source(spark, source_dir, "sales_data"), year, month)


def run_month_product_sales(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Sales total per product in one month, reading only that partition."""
    return R.month_product_sales(read_source(spark, source_dir, "sales_data"), year, month)


def run_month_count(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Rows of one sales month, reading only that partition."""
    return R.month_count(read_source(spark, source_dir, "sales_data"), year, month)


def run_partition_slice(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Every column of one sales month, as ``SELECT *`` with a partition filter."""
    return R.partition_slice(read_source(spark, source_dir, "sales_data"), year, month)


def run_event_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """All events in time order with the epoch time as UTC text."""
    return R.event_timeline(read_source(spark, source_dir, "user_events"))


def run_partition_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows per event date partition."""
    return R.partition_row_counts(read_source(spark, source_dir, "user_events"))


def explain_text(df: DataFrame, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints, as a string."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def pruning_evidence(df: DataFrame) -> DataFrame:
    """Plan text and the files a query reads, as evidence of partition pruning.

    Returns one row per file the scan will read (``input_file``) with the
    formatted physical plan (``plan``) and its ``PartitionFilters`` line.
    """
    spark = df.sparkSession
    plan = explain_text(df, "formatted")
    filters = [ln.strip() for ln in plan.splitlines() if "PartitionFilters" in ln]
    files = sorted(df.inputFiles())
    rows = [(f, filters[0] if filters else None, plan) for f in files]
    return spark.createDataFrame(rows, "input_file string, partition_filters string, plan string")


def run_explain_pruning(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Plan of a one-month count over a partitioned table of that year's sales, and the files it reads.

    ``inputFiles`` lists only the named month's folder, which the output's
    ``partition`` column shows as ``year=Y/month=M``.
    """
    sales = staged_table(spark, source_dir, "sales_data", f"year = {int(year)}")
    count = R.month_count(sales, year, month)
    scan = R.partition_filter(sales.select("year", "month"), {"year": year, "month": month})
    ev = pruning_evidence(scan)
    part = F.regexp_extract("input_file", r"(year=[^/]+/month=[^/]+)/[^/]*$", 1)
    total = count.first()["record_count"]
    return ev.select(part.alias("partition"), "input_file", "partition_filters", "plan",
                     F.lit(total).cast("bigint").alias("record_count"))
