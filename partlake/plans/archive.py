"""Months past their retention move from a live table to an archive.

Rows are copied, the copies compared and only then the live partitions dropped.  A log of
moves says before each copy what the archive must hold afterwards.  A job that stopped
anywhere can be run again: it drops what was copied whole and copies the rest anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partlake import session as S
from partlake.catalog import UTC, Warehouse, settings
from partlake.plans.staging import LAYOUTS
from partlake.plans.warehouse import fresh_warehouse
from partlake.sources import read_source

KEYS = ["year", "month"]
#: What tells two multisets of rows apart, and adds up when they are put together.
PRINT = ["row_count", "hash_one", "hash_two"]
_PRINTS = "row_count bigint, hash_one decimal(38,0), hash_two decimal(38,0)"


def month_prints(sales: DataFrame) -> DataFrame:
    """For each month the number of rows and the sums of two hashes of them."""
    columns = [c for c in sales.columns if c not in KEYS]
    # A hash skips nulls; the flags tell which columns they are in.
    row = [*columns, *[F.col(c).isNull() for c in columns]]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(20,0)")).cast("decimal(38,0)")
    return sales.groupBy(*KEYS).agg(F.count("*").alias("row_count"), total(1).alias("hash_one"), total(2).alias("hash_two"))


def archive_months(wh: Warehouse, live: str, archive: str, moves: str, keep_months: int = 24) -> list[tuple[int, int]]:
    """Move all months before the newest ``keep_months`` calendar months of ``live``; returns them.

    ``archive`` has the columns of ``live``; ``moves`` is the log.  Months that are in the
    archive already, because rows came late, are put together with what it holds.
    """
    number = F.col("year") * 12 + F.col("month")
    # Partition lists, fingerprints and log entries: a few values per month.
    newest = wh.table(live).select(*KEYS).agg(F.max(number)).first()[0]
    prints = lambda table, months: {
        (row.year, row.month): tuple(row[c] for c in PRINT)
        for row in month_prints(wh.table(table).where(months)).collect()}
    past = number <= (newest or 0) - keep_months
    last = Window.partitionBy(*KEYS).orderBy(F.col("logged_at").desc())
    open_moves = {
        (row.year, row.month): (tuple(row[f"live_{c}"] for c in PRINT), tuple(row[f"archive_{c}"] for c in PRINT))
        for row in wh.table(moves).withColumn("_n", F.row_number().over(last)).where("_n = 1 and step = 'copy'").collect()}
    held = prints(live, past)
    _log(wh, moves, "done", {month: open_moves[month] for month in open_moves if month not in held})
    if not held:
        return []
    archived = prints(archive, past)
    nothing = (0, 0, 0)
    waiting, expected = {}, {}
    for month, own in held.items():
        if month in open_moves and open_moves[month] == (own, archived.get(month)):
            expected[month] = archived[month]
        else:
            expected[month] = tuple(a + b for a, b in zip(own, archived.get(month, nothing)))
            waiting[month] = (own, expected[month])
    if waiting:
        _log(wh, moves, "copy", waiting)
        chosen = number.isin([year * 12 + month for year, month in waiting])
        rows = wh.table(live).where(chosen)
        if any(month in archived for month in waiting):
            S.ensure_checkpoint_dir(wh.spark)
            rows = rows.unionByName(wh.table(archive).where(chosen)).checkpoint()
        wh.insert(rows, archive, overwrite=True)
    if prints(archive, past & number.isin([year * 12 + month for year, month in held])) != expected:
        raise RuntimeError("the archive does not hold the rows of the live table; nothing was dropped")
    specs = ", ".join(wh.spec_clause(live, dict(zip(KEYS, month))) for month in held)
    with settings(wh.spark, UTC):
        wh.spark.sql(f"ALTER TABLE {wh.qualified(live)} DROP IF EXISTS {specs}")
    _log(wh, moves, "done", {month: (held[month], expected[month]) for month in held})
    return sorted(held)


def _log(wh: Warehouse, moves: str, step: str, months: dict) -> None:
    rows = [(*own, *whole, *month) for month, (own, whole) in months.items()]
    if rows:
        columns = ", ".join(f"{side}_{c}" for side in ("live", "archive") for c in _PRINTS.split(", "))
        wh.insert(wh.spark.createDataFrame(rows, f"{columns}, year int, month int").withColumns(
            {"step": F.lit(step), "logged_at": F.current_timestamp()}), moves)


def create_archive_tables(wh: Warehouse) -> None:
    columns, keys, fmt = LAYOUTS["sales_data"]
    for table in ("sales_live", "sales_archive"):
        wh.create_partitioned_table(table, columns, keys, format=fmt)
    prints = ", ".join(f"{side}_{c}" for side in ("live", "archive") for c in _PRINTS.split(", "))
    wh.create_partitioned_table("archive_moves", f"{prints}, step string, logged_at timestamp", "year int, month int")


ARCHIVE_SALES_MONTHS_SQL = """
SELECT id, product, amount, sale_date, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CASE WHEN year * 12 + month > (SELECT max(year * 12 + month) FROM sales_data) - 24 THEN 'live' ELSE 'archive' END AS store
FROM sales_data
"""


def run_archive_sales_months(spark: SparkSession, source_dir: str, keep_months: int = 24) -> DataFrame:
    """The sales of the live table and of the archive after all but ``keep_months`` months moved."""
    wh = fresh_warehouse(spark, "archive")
    create_archive_tables(wh)
    wh.insert(read_source(spark, source_dir, "sales_data"), "sales_live")
    archive_months(wh, "sales_live", "sales_archive", "archive_moves", keep_months)
    return wh.table("sales_live").withColumn("store", F.lit("live")).unionByName(
        wh.table("sales_archive").withColumn("store", F.lit("archive")))
