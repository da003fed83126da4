"""Table jobs over a folder of extracts: landing-file parsing, format round
trips, dynamic inserts, statistics, bucketing, de-duplication, quarantines,
the end-to-end demo and the SQL surface.

Every job that writes works in its own warehouse namespace and storage
folder (see :func:`partlake.plans.warehouse.fresh_warehouse`), so jobs never
see each other's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlake.operators import events as E
from partlake.operators import maintenance as M
from partlake.operators import reports as R
from partlake.operators import sales as SA
from partlake.plans.loading import load_partition
from partlake.plans.staging import LAYOUTS
from partlake.plans.warehouse import fresh_warehouse
from partlake.sources import read_source
from partlake.sources.landing import file_date_keys, parse_event_lines, parse_sales_lines, raw_log_lines

SALES_COLUMNS = ["id", "product", "amount", "sale_date", "year", "month"]
EVENT_COLUMNS = ["user_id", "event_type", "event_data", "timestamp", "date"]
# Landing file names: sales_<yyyy>_<mm>_<n>.csv, events_<yyyy-mm-dd>_<n>.csv, app_<yyyy-mm-dd>_<n>.log.
SALES_FILE_RE = r"^sales_([0-9]{4})_([0-9]{2})_[^/]*$"
APP_LOG_FILE_RE = r"^app_([0-9]{4})-([0-9]{2})-([0-9]{2})_[^/]*\.log$"


def _landing(spark: SparkSession, source_dir: str, prefix: str) -> DataFrame:
    lines = read_source(spark, source_dir, "landing_lines")
    return lines.where(F.substring_index("path", "/", -1).startswith(prefix))


# -- landing files ------------------------------------------------------------
def run_parse_sales_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales landing files parsed by position; bad lines flagged and quarantined."""
    parsed = parse_sales_lines(_landing(spark, source_dir, "sales_"))
    wh = fresh_warehouse(spark, "salesfiles")
    wh.create_database("quarantine")
    parsed.where("bad").write.saveAsTable(wh.qualified("sales_lines", "quarantine"))
    return parsed


def run_parse_event_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event landing files parsed with the payload kept whole; bad lines quarantined."""
    parsed = parse_event_lines(_landing(spark, source_dir, "events_"))
    wh = fresh_warehouse(spark, "eventfiles")
    wh.create_database("quarantine")
    parsed.where("bad").write.saveAsTable(wh.qualified("event_lines", "quarantine"))
    return parsed


LOAD_RAW_LOG_FILES_SQL = r"""
SELECT CAST(NULL AS VARCHAR) AS log_id, line AS message, CAST(NULL AS VARCHAR) AS level,
       CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^app_([0-9]{4})-([0-9]{2})-([0-9]{2})_', 1) AS INTEGER) AS year,
       CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^app_([0-9]{4})-([0-9]{2})-([0-9]{2})_', 2) AS INTEGER) AS month,
       CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^app_([0-9]{4})-([0-9]{2})-([0-9]{2})_', 3) AS INTEGER) AS day
FROM landing_lines WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^app_[0-9]{4}-[0-9]{2}-[0-9]{2}_[^/]*\.log$')
"""


def run_load_raw_log_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw application logs loaded line by line into the day-partitioned text table."""
    lines = read_source(spark, source_dir, "landing_lines").where(
        F.substring_index("path", "/", -1).rlike(APP_LOG_FILE_RE)
    )
    y, m, d = file_date_keys(F.col("path"), APP_LOG_FILE_RE)
    rows = raw_log_lines(lines, "message").select("message", y.alias("year"), m.alias("month"), d.alias("day"))
    wh = fresh_warehouse(spark, "rawlogs")
    wh.create_partitioned_table(
        "logs", "log_id string, message string, level string", "year int, month int, day int", format="textfile"
    )
    wh.insert(rows, "logs")
    return wh.table("logs").select("log_id", "message", "level", "year", "month", "day")


# -- format round trips -------------------------------------------------------
def _roundtrip(spark: SparkSession, source_dir: str, name: str, fmt: str) -> DataFrame:
    columns, keys, _ = LAYOUTS[name]
    wh = fresh_warehouse(spark, f"rt{fmt}")
    wh.create_partitioned_table(name, columns, keys, format=fmt)
    wh.insert(read_source(spark, source_dir, name), name)
    return wh.table(name)


# The round trips return exactly the extract's rows.
SALES_ROUNDTRIP_SQL = "SELECT id, product, amount, sale_date, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month FROM sales_data"
EVENTS_ROUNDTRIP_SQL = 'SELECT user_id, event_type, event_data, "timestamp", date FROM user_events'


def run_parquet_table_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales stored in a month-partitioned Parquet table and read back."""
    return _roundtrip(spark, source_dir, "sales_data", "parquet").select(*SALES_COLUMNS)


def run_orc_table_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events stored in a date-partitioned ORC table and read back."""
    return _roundtrip(spark, source_dir, "user_events", "orc").select(*EVENT_COLUMNS)


def run_textfile_table_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales stored in a month-partitioned delimited-text table and read back."""
    return _roundtrip(spark, source_dir, "sales_data", "textfile").select(*SALES_COLUMNS)


# -- maintenance ----------------------------------------------------------------
def run_dynamic_partition_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Move late events to the partition of the UTC day they happened."""
    from partlake.functions import utc_day

    wh = fresh_warehouse(spark, "dynins")
    columns, keys, fmt = LAYOUTS["user_events"]
    wh.create_partitioned_table("user_events", columns, keys, format=fmt)
    wh.insert(read_source(spark, source_dir, "user_events"), "user_events")
    stored = wh.table("user_events")
    routed = stored.withColumn(
        "date", F.coalesce(utc_day("timestamp").cast("string"), F.col("date"))
    )
    M.insert_dynamic(wh, routed, "user_events")
    return wh.table("user_events").select(*EVENT_COLUMNS)


DYNAMIC_PARTITION_INSERT_SQL = """
SELECT user_id, event_type, event_data, "timestamp",
       coalesce(strftime(CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d'), date) AS date
FROM user_events
"""


def run_partition_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, files and bytes per partition of the stored sales table."""
    wh = fresh_warehouse(spark, "stats")
    columns, keys, _ = LAYOUTS["sales_data"]
    wh.create_partitioned_table("sales_data", columns, keys, format="parquet")
    wh.insert(read_source(spark, source_dir, "sales_data"), "sales_data")
    return M.partition_stats(wh, "sales_data")


BUCKETS = 64


def run_bucketed_events_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events stored partitioned by date and bucketed by user into 64 buckets."""
    wh = fresh_warehouse(spark, "bucket")
    wh.create_database("default")
    name = wh.qualified("user_events_by_user", "default")
    M.write_bucketed(read_source(spark, source_dir, "user_events"), name, ["date"], ["user_id"], BUCKETS)
    return spark.table(name).select(*EVENT_COLUMNS)


def run_sales_exact_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales table with rows loaded twice reduced to one copy each."""
    wh = fresh_warehouse(spark, "dedup")
    columns, keys, _ = LAYOUTS["sales_data"]
    wh.create_partitioned_table("sales_data", columns, keys, format="parquet")
    wh.insert(read_source(spark, source_dir, "sales_data"), "sales_data")
    M.dedup_partitions(wh, "sales_data")
    return wh.table("sales_data").select(*SALES_COLUMNS)


def run_sales_date_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale dates checked against their month partition; invalid rows quarantined."""
    kinds = SA.sale_date_kind(read_source(spark, source_dir, "sales_data"))
    wh = fresh_warehouse(spark, "datecheck")
    wh.create_database("quarantine")
    kinds.where(F.col("kind") == "invalid").drop("kind").write.saveAsTable(wh.qualified("sales_bad_dates", "quarantine"))
    return kinds.groupBy("year", "month", "kind").agg(F.count(F.lit(1)).alias("row_count"))


def run_event_payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events with unusable payloads or keys, with the reason; clean rows go to their own table."""
    flagged = E.payload_quarantine_reason(read_source(spark, source_dir, "user_events"))
    wh = fresh_warehouse(spark, "quarantine")
    columns, keys, fmt = LAYOUTS["user_events"]
    wh.create_partitioned_table("user_events_clean", columns, keys, format=fmt)
    wh.insert(flagged.where(F.col("reason").isNull()), "user_events_clean")
    wh.create_database("quarantine")
    name = wh.qualified("user_events", "quarantine")
    flagged.where(F.col("reason").isNotNull()).write.saveAsTable(name)
    return spark.table(name).select(*EVENT_COLUMNS, "reason")


# -- demo and SQL ---------------------------------------------------------------
DEMO_MONTHS = [(2024, 1), (2024, 2), (2024, 3)]


def run_sales_demo(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-to-end demo: create the sales table, load one landing file per month,
    list partitions, count one month, and return the monthly rollup.

    The session's current database is the same afterwards."""
    before = spark.catalog.currentDatabase()
    try:
        return _sales_demo(spark, source_dir)
    finally:
        spark.catalog.setCurrentDatabase(before)


def _sales_demo(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "demo")
    defs = read_source(spark, source_dir, "table_defs").where(
        (F.lower(F.trim("table_name")) == "sales_data") & (F.lower(F.trim("database_name")) == "demo_db")
    ).orderBy("def_id").limit(1).collect()
    if defs:
        d = defs[0]
        wh.create_partitioned_table("sales_data", d.columns, d.partition_columns, database="demo_db",
                                    format=d.format, location=d.location, replace=True, comment=d.comment,
                                    properties={"created_by": d.created_by})
    else:
        columns, keys, _ = LAYOUTS["sales_data"]
        wh.create_partitioned_table("sales_data", columns, keys, database="demo_db")
    wh.use_database("demo_db")
    landing = read_source(spark, source_dir, "landing_lines")
    name = F.substring_index("path", "/", -1)
    wanted = None
    for y, m in DEMO_MONTHS:
        cond = (F.col("y") == y) & (F.col("m") == m)
        wanted = cond if wanted is None else wanted | cond
    # One file name per month reaches the driver: the three files to load.
    firsts = (
        landing.select("path").distinct().where(name.rlike(SALES_FILE_RE))
        .select("path", *[c.alias(a) for c, a in zip(file_date_keys(F.col("path"), SALES_FILE_RE), ["y", "m"])])
        .where(wanted)
        .groupBy("y", "m").agg(F.min("path").alias("path"))
        .collect()
    )
    for f in sorted(firsts, key=lambda r: (r.y, r.m)):
        lines = landing.where(F.col("path") == f.path)
        load_partition(wh, "sales_data", lines, {"year": f.y, "month": f.m}, database="demo_db",
                       on_error="null")
    wh.list_partitions("sales_data", "demo_db").collect()
    if firsts:
        R.month_count(wh.table("sales_data", "demo_db"), firsts[0].y, firsts[0].m).collect()
    return R.monthly_sales(wh.table("sales_data", "demo_db"))


def run_sql(spark: SparkSession, statements: list[str]) -> DataFrame:
    """Run statements in order in this session; returns the last one's result.

    Statements are analysed as they are submitted, so names resolve against
    the database current at that point.  The session's current database is
    restored afterwards, since a ``USE`` in the list would otherwise outlive
    the call.
    """
    current = spark.catalog.currentDatabase()
    result = None
    try:
        for stmt in statements:
            if stmt.strip():
                result = spark.sql(stmt)
    finally:
        spark.catalog.setCurrentDatabase(current)
    return result


def run_sql_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ad-hoc SQL over the extracts: register them, then query across tables."""
    wh = fresh_warehouse(spark, "sql")
    wh.create_database("default")
    db = wh.db_name("default")
    sales = f"{source_dir.rstrip('/')}/sales_data.parquet"
    events = f"{source_dir.rstrip('/')}/user_events.parquet"
    return run_sql(spark, [
        f"USE `{db}`",
        f"CREATE TABLE sales_data USING parquet AS SELECT * FROM parquet.`{sales}`",
        f"CREATE TABLE user_events USING parquet AS SELECT * FROM parquet.`{events}`",
        f"SELECT s.year, s.month, s.record_count, s.total_sales, e.events "
        f"FROM (SELECT year, month, count(*) AS record_count, "
        f"      CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales "
        f"      FROM `{db}`.sales_data GROUP BY year, month) s "
        f"LEFT JOIN (SELECT year(to_date(date)) AS year, month(to_date(date)) AS month, count(*) AS events "
        f"      FROM `{db}`.user_events GROUP BY 1, 2) e "
        f"ON s.year = e.year AND s.month = e.month",
    ])


# -- loading landing files in bulk ----------------------------------------------
def sales_landing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales landing line parsed, with the partition keys from its file name."""
    lines = read_source(spark, source_dir, "landing_lines").where(
        F.substring_index("path", "/", -1).rlike(SALES_FILE_RE)
    )
    y, m = file_date_keys(F.col("path"), SALES_FILE_RE)
    return parse_sales_lines(lines).withColumn("year", y).withColumn("month", m)


def _stored_sales(spark: SparkSession, source_dir: str, label: str):
    wh = fresh_warehouse(spark, label)
    columns, keys, _ = LAYOUTS["sales_data"]
    wh.create_partitioned_table("sales_data", columns, keys)
    wh.insert(read_source(spark, source_dir, "sales_data"), "sales_data")
    return wh


LOAD_APPEND_SQL = r"""
WITH l AS (
  SELECT path, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t FROM landing_lines
  WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^sales_[0-9]{4}_[0-9]{2}_')),
f AS (SELECT CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^sales_([0-9]{4})_([0-9]{2})_', 1) AS INTEGER) AS y,
             CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '^sales_([0-9]{4})_([0-9]{2})_', 2) AS INTEGER) AS m,
             count(*) AS n FROM l WHERE t <> '' GROUP BY 1, 2),
b AS (SELECT year AS y, month AS m, count(*) AS n FROM sales_data GROUP BY 1, 2)
SELECT 'sales_data' AS table_name, 'year=' || y || '/month=' || m AS partition, CAST(sum(n) AS BIGINT) AS row_count
FROM (SELECT * FROM b UNION ALL SELECT * FROM f) GROUP BY y, m
"""


def run_load_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every sales landing file to the month its name gives; partition totals after."""
    from partlake.plans.warehouse import partition_counts

    wh = _stored_sales(spark, source_dir, "append")
    wh.insert(sales_landing_rows(spark, source_dir), "sales_data", lenient=True)
    return partition_counts(wh, "default", "sales_data")


def run_load_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite each month named by a landing file with its last file; other months keep their rows."""
    from partlake.plans.warehouse import partition_counts

    wh = _stored_sales(spark, source_dir, "overwrite")
    rows = sales_landing_rows(spark, source_dir)
    last = rows.groupBy("year", "month").agg(F.max("path").alias("path"))
    wh.insert(rows.join(last, ["year", "month", "path"], "left_semi"), "sales_data", overwrite=True, lenient=True)
    return partition_counts(wh, "default", "sales_data")


def run_load_create_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register every month named by a landing file first, then load only files
    without bad lines: months whose files were all refused exist, empty."""
    from partlake.plans.warehouse import partition_counts

    wh = _stored_sales(spark, source_dir, "createpart")
    rows = sales_landing_rows(spark, source_dir)
    # The months named by file names reach the driver as DDL: one row each.
    for r in rows.select("year", "month").distinct().collect():
        wh.add_partition("sales_data", {"year": r.year, "month": r.month})
    refused = rows.where("bad").select("path").distinct()
    wh.insert(rows.join(refused, "path", "left_anti"), "sales_data", lenient=True)
    return partition_counts(wh, "default", "sales_data")


def run_load_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales landing file loaded two ways: refused whole when it holds a bad
    line, or loaded with bad fields as null.  One row per file."""
    rows = sales_landing_rows(spark, source_dir)
    per_file = rows.groupBy("path", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("bad"), 1)).alias("bad_lines")
    )
    strict = _stored_sales(spark, source_dir, "strict")
    lenient = _stored_sales(spark, source_dir, "lenient")
    clean = per_file.where(F.col("bad_lines") == 0).select("path")
    strict.insert(rows.join(clean, "path", "left_semi"), "sales_data", lenient=True)
    lenient.insert(rows, "sales_data", lenient=True)
    return per_file.select(
        "path", F.concat(F.lit("year="), F.col("year"), F.lit("/month="), F.col("month")).alias("partition"),
        "lines", "bad_lines",
        F.when(F.col("bad_lines") == 0, "loaded").otherwise("refused").alias("on_error_fail"),
        F.col("lines").alias("on_error_null_rows"),
    )
