"""Streaming jobs: hourly event counts, sessions, de-duplication, application
state upserts, error alerts and continuous landing-file ingestion.

Each ``run_stream_*`` job wires a source, a checkpoint and a sink table,
drains the available input (``availableNow``) and returns the sink table,
which alone holds the whole result.  A job restarted on the same checkpoint
resumes where it stopped: sources record the files they consumed, and neither
table sinks nor the ``foreachBatch`` merges apply a batch twice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partlake import session as S
from partlake.catalog import Warehouse
from partlake.functions import is_error_line, line_time, normalize_type
from partlake.functions.time import epoch_to_ntz, trunc_hour, trunc_minutes
from partlake.operators.apps import REPORT_COLUMNS, merge_current_state
from partlake.plans.staging import LAYOUTS
from partlake.plans.warehouse import fresh_warehouse
from partlake.sources.files import number_lines, qualified_path, with_file_metadata
from partlake.sources.landing import file_date_keys, parse_sales_lines
from partlake.streaming.common import (
    checkpoint_dir,
    extract_stream,
    fresh_table,
    merge_once,
    run_to_end,
)


def _merge_stream(stream: DataFrame, checkpoint: str, merge) -> None:
    """Drain ``stream``; ``merge`` gets each batch and a name that stays its own when it is replayed."""
    run_to_end(
        stream.writeStream.foreachBatch(lambda batch, number: merge(batch, f"{checkpoint}#{number}"))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


# -- hourly event counts --------------------------------------------------------
def hourly_type_counts(events: DataFrame) -> DataFrame:
    """Events per clock hour (UTC) and normalised type; rows without a timestamp are left out."""
    start = trunc_hour(epoch_to_ntz("timestamp"))
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(start.alias("window_start"), normalize_type("event_type").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
        .withColumn("date", F.date_format("window_start", "yyyy-MM-dd"))
    )


def closed_hours(counts: DataFrame, max_delay: str = "1 day") -> DataFrame:
    """The hours of ``counts`` that the watermark has passed: the newest hour less ``max_delay``."""
    newest = counts.agg((F.max("window_start") - F.expr(f"INTERVAL {max_delay}")).alias("_watermark"))
    return counts.join(F.broadcast(newest), F.col("window_end") <= F.col("_watermark")).drop("_watermark")


def run_stream_event_windows(spark: SparkSession, source_dir: str, source: DataFrame | None = None,
                             checkpoint: str | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Hourly event counts per type from the events read as a stream.

    Each batch adds its counts to the table ``hourly_event_counts``, so an event counts
    however late it comes; :func:`closed_hours` tells which hours are past correction.
    A restart passes the checkpoint and the warehouse of the run it continues.
    """
    stream = source if source is not None else extract_stream(spark, source_dir, "user_events")
    wh = wh or fresh_warehouse(spark, "windows")
    if not wh.table_exists("hourly_event_counts"):
        wh.create_partitioned_table(
            "hourly_event_counts",
            "window_start timestamp_ntz, window_end timestamp_ntz, event_type string, events bigint, batch string",
            "date string")

    def add(rows: DataFrame) -> DataFrame:
        return rows.groupBy("date", "window_start", "window_end", "event_type").agg(F.sum("events").alias("events"))

    _merge_stream(stream, checkpoint or checkpoint_dir(spark, "windows"), lambda batch, name: merge_once(
        wh, "hourly_event_counts", "date", hourly_type_counts(batch), add, name))
    return fresh_table(wh, "hourly_event_counts").select("window_start", "window_end", "event_type", "events")


# -- sessions -------------------------------------------------------------------
def session_parts(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Events per user and slot of ``gap_seconds``: those of one slot always share a session."""
    return (
        events.where("user_id is not null and timestamp is not null")
        .groupBy("user_id", F.floor(F.col("timestamp") / gap_seconds).alias("_slot"))
        .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
             F.count(F.lit(1)).alias("events"))
        .drop("_slot")
    )


def join_sessions(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Join parts of a user's sessions that are at most ``gap_seconds`` apart.

    A user has at most one part per ``gap_seconds`` and input, however many events.
    """
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("session_start") - reached <= gap_seconds, 0).otherwise(1)
    return (
        parts.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow)))
        .groupBy("user_id", "_session")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
             F.sum("events").alias("events"))
        .drop("_session")
    )


def run_stream_sessionization(spark: SparkSession, source_dir: str, gap_seconds: int = 1800,
                              source: DataFrame | None = None, checkpoint: str | None = None,
                              wh: Warehouse | None = None) -> DataFrame:
    """User sessions with a 30-minute inactivity gap from the events read as a stream.

    Each batch's sessions are joined with the stored ones of the same users in the table
    ``user_sessions``, so a late event lengthens or joins sessions written before.  The
    table is partitioned by a hash of the user, and a batch rewrites the partitions of
    its users: give batches many events.  A restart passes the checkpoint and the
    warehouse of the run it continues.
    """
    stream = source if source is not None else extract_stream(spark, source_dir, "user_events")
    wh = wh or fresh_warehouse(spark, "sessions")
    if not wh.table_exists("user_sessions"):
        wh.create_partitioned_table(
            "user_sessions",
            "user_id bigint, session_start bigint, session_end bigint, events bigint, batch string", "bucket int")

    def join(rows: DataFrame) -> DataFrame:
        return join_sessions(rows, gap_seconds).withColumn("bucket", _bucket("user_id"))

    _merge_stream(stream, checkpoint or checkpoint_dir(spark, "sessions"), lambda batch, name: merge_once(
        wh, "user_sessions", "bucket", join(session_parts(batch, gap_seconds)), join, name))
    return fresh_table(wh, "user_sessions").select("user_id", "session_start", "session_end", "events")


# -- de-duplication ---------------------------------------------------------------
def distinct_events_stream(events: DataFrame) -> DataFrame:
    """Drop repeated deliveries: the first copy of each distinct row passes.

    All columns form the key (nulls equal), so no row is exempt; the state
    keeps every distinct row seen, spread over the shuffle partitions.
    """
    return events.dropDuplicates()


def run_stream_event_dedup(spark: SparkSession, source_dir: str, source: DataFrame | None = None,
                           checkpoint: str | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Distinct events appended to a date-partitioned table from a stream.

    Restart with the same ``checkpoint`` and warehouse ``wh`` to resume.
    """
    stream = source if source is not None else extract_stream(spark, source_dir, "user_events")
    ck = checkpoint or checkpoint_dir(spark, "dedup")
    wh = wh or fresh_warehouse(spark, "dedupstream")
    columns, keys, fmt = LAYOUTS["user_events"]
    if not wh.table_exists("user_events"):
        wh.create_partitioned_table("user_events", columns, keys, format="parquet")
    sink = wh.qualified("user_events")
    cols = [c.strip().split()[0] for c in columns.split(",")] + ["date"]
    q = (
        distinct_events_stream(stream).select(*cols).writeStream.outputMode("append")
        .option("checkpointLocation", ck).trigger(availableNow=True).toTable(sink)
    )
    run_to_end(q)
    spark.catalog.refreshTable(sink)
    return spark.table(sink).select(*cols)


# -- application state --------------------------------------------------------------
STATE_BUCKETS = 64


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(STATE_BUCKETS)).cast("int")


def merge_app_batch(wh: Warehouse, table: str, batch: DataFrame) -> None:
    """Merge one batch of snapshots into the current-state table.

    The table is partitioned by a hash bucket of ``app_id``; only buckets
    the batch touches are read and rewritten (dynamic overwrite), and the
    merge keeps the later report, so replaying a batch changes nothing.
    """
    snaps = batch.select(*REPORT_COLUMNS).withColumn("bucket", _bucket("app_id"))
    touched = snaps.select("bucket").distinct()
    session = batch.sparkSession
    session.catalog.refreshTable(wh.qualified(table))
    current = session.table(wh.qualified(table)).join(touched, "bucket", "left_semi")
    merged = merge_current_state(current, snaps).withColumn("bucket", _bucket("app_id"))
    S.ensure_checkpoint_dir(wh.spark)
    wh.insert(merged.checkpoint(eager=True), table, overwrite=True)


def run_stream_app_state_upsert(spark: SparkSession, source_dir: str, source: DataFrame | None = None,
                                checkpoint: str | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Current state per application, merged batch by batch from a snapshot stream.

    A restart passes the checkpoint and the warehouse of the run it continues.
    """
    stream = source if source is not None else extract_stream(spark, source_dir, "app_reports")
    ck = checkpoint or checkpoint_dir(spark, "appstate")
    wh = wh or fresh_warehouse(spark, "appstate")
    if not wh.table_exists("app_current_state"):
        wh.create_partitioned_table(
            "app_current_state",
            "app_id string, app_name string, user_name string, queue string, app_type string, state string, "
            "final_status string, progress double, memory_mb int, vcores int, started_at timestamp_ntz, "
            "finished_at timestamp_ntz, reported_at timestamp_ntz",
            "bucket int",
        )
    q = (
        stream.writeStream.foreachBatch(lambda batch, _id: merge_app_batch(wh, "app_current_state", batch))
        .option("checkpointLocation", ck).trigger(availableNow=True).start()
    )
    run_to_end(q)
    spark.catalog.refreshTable(wh.qualified("app_current_state"))
    return wh.table("app_current_state").select(*REPORT_COLUMNS)


# -- error alerts -------------------------------------------------------------------
def host_error_counts(lines: DataFrame, log_files: DataFrame, minutes: int = 5) -> DataFrame:
    """Error lines per host and clock window of ``minutes``; the file list gives the host."""
    per_file = (
        lines.where(is_error_line("line"))
        .groupBy("path", trunc_minutes(line_time("line"), minutes).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("errors"))
    )
    return (
        per_file.join(log_files.select("path", "host"), "path").groupBy("host", "window_start")
        .agg(F.sum("errors").alias("errors")).where("window_start is not null")
        .withColumn("date", F.date_format("window_start", "yyyy-MM-dd"))
    )


def merge_alert_batch(wh: Warehouse, counts: DataFrame, threshold: int, name: str) -> None:
    """Add a batch's error counts to the stored ones, then write the alerts of the days it touches.

    Alerts follow from the stored counts alone, so writing them again changes nothing.
    """
    def add(rows: DataFrame) -> DataFrame:
        return rows.groupBy("date", "host", "window_start").agg(F.sum("errors").alias("errors"))

    S.ensure_checkpoint_dir(wh.spark)
    counts = counts.checkpoint(eager=True)
    merge_once(wh, "host_errors", "date", counts, add, name)
    stored = fresh_table(wh, "host_errors", counts.sparkSession)
    alerts = stored.join(counts.select("date").distinct(), "date", "left_semi").where(F.col("errors") >= threshold)
    wh.insert(alerts, "error_alerts", overwrite=True)


def run_stream_error_alerts(spark: SparkSession, source_dir: str, source: DataFrame | None = None,
                            checkpoint: str | None = None, threshold: int = 5,
                            wh: Warehouse | None = None) -> DataFrame:
    """Hosts with at least ``threshold`` error lines in five minutes, from log lines read as a stream.

    Alerts are in the table ``error_alerts``; ``host_errors`` keeps all counts, so errors
    that come in different batches add up.  A restart passes the checkpoint and the
    warehouse of the run it continues.
    """
    stream = source if source is not None else extract_stream(spark, source_dir, "log_lines")
    files = spark.read.parquet(f"{source_dir.rstrip('/')}/log_files.parquet")
    wh = wh or fresh_warehouse(spark, "alerts")
    columns = "host string, window_start timestamp_ntz, errors bigint"
    if not wh.table_exists("host_errors"):
        wh.create_partitioned_table("host_errors", f"{columns}, batch string", "date string")
    if not wh.table_exists("error_alerts"):
        wh.create_partitioned_table("error_alerts", columns, "date string")
    _merge_stream(stream, checkpoint or checkpoint_dir(spark, "alerts"), lambda batch, name: merge_alert_batch(
        wh, host_error_counts(batch, files), threshold, name))
    return fresh_table(wh, "error_alerts").select("host", "window_start", "errors")


# -- landing ingestion ----------------------------------------------------------------
SALES_FILE_RE = r"^sales_([0-9]{4})_([0-9]{2})_[^/]*$"
INGEST_COLUMNS = ["path", "line_no", "id", "product", "amount", "sale_date", "bad", "year", "month"]


def ingest_sales_batch(wh: Warehouse, batch: DataFrame, root_path: str) -> None:
    """Parse one batch of new landing files and append it, each file at most once.

    Bad lines also go to the quarantine with their text.  Files that a table holds
    already (a batch replayed after a restart) are skipped there, so both appends are
    idempotent per file.
    """
    lines = number_lines(batch, root_path)
    y, m = file_date_keys(F.col("path"), SALES_FILE_RE)
    # Both tables and the search for loaded files use the lines parsed once.
    parsed = parse_sales_lines(lines.withColumn("text", F.col("line"))).withColumns({"year": y, "month": m}).persist()
    try:
        # Only the partitions of the months in the batch are searched.
        found = parsed.select("year", "month").distinct().collect()
        in_months = reduce(or_, [F.col("year").eqNullSafe(r.year) & F.col("month").eqNullSafe(r.month) for r in found],
                           F.lit(False))
        for table, rows in (("sales_quarantine", parsed.where("bad").withColumnRenamed("text", "line")),
                            ("sales_landing", parsed)):
            loaded = fresh_table(wh, table, batch.sparkSession).where(in_months).select("path").distinct()
            wh.insert(rows.join(loaded, "path", "left_anti"), table)
    finally:
        parsed.unpersist()


def run_stream_landing_ingest(spark: SparkSession, watch_dir: str, wh: Warehouse | None = None,
                              checkpoint: str | None = None, batch_bytes: int = 2**30) -> DataFrame:
    """Continuously load sales landing files arriving under ``watch_dir``.

    New files are picked up ``batch_bytes`` at a time, so that a backlog of small
    files takes few batches, each of which writes to both tables; each file's lines
    are numbered and parsed, bad lines kept and flagged, and appended to the
    month-partitioned ``sales_landing`` table (keys from the file name).  The table
    ``sales_quarantine`` holds the text of the bad lines.
    """
    wh = wh or fresh_warehouse(spark, "ingest")
    if not wh.table_exists("sales_landing"):
        wh.create_partitioned_table(
            "sales_landing",
            "path string, line_no int, id bigint, product string, amount double, sale_date string, bad boolean",
            "year int, month int",
        )
    if not wh.table_exists("sales_quarantine"):
        wh.create_partitioned_table("sales_quarantine", "path string, line_no int, line string", "year int, month int")
    ck = checkpoint or checkpoint_dir(spark, "ingest")
    root_path = qualified_path(spark, watch_dir)
    stream = (
        spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "sales_*")
        .option("lineSep", "\n").option("maxBytesPerTrigger", batch_bytes).text(watch_dir)
    )
    q = (
        with_file_metadata(stream).writeStream
        .foreachBatch(lambda batch, _id: ingest_sales_batch(wh, batch, root_path))
        .option("checkpointLocation", ck).trigger(availableNow=True).start()
    )
    run_to_end(q)
    return fresh_table(wh, "sales_landing").select(*INGEST_COLUMNS)


# -- the same questions as batch SQL over the extracts ---------------------------------
STREAM_EVENT_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, to_timestamp("timestamp") AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 HOUR, to_timestamp("timestamp") AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       lower(trim(event_type)) AS event_type, CAST(count(*) AS BIGINT) AS events
FROM user_events WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_SESSIONIZATION_SQL = """
WITH t AS (
  SELECT user_id, "timestamp" AS ts, lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS prev
  FROM user_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS events
FROM s GROUP BY user_id, sid
"""

STREAM_EVENT_DEDUP_SQL = 'SELECT DISTINCT user_id, event_type, event_data, "timestamp", date FROM user_events'

STREAM_ERROR_ALERTS_SQL = """
WITH e AS (
  SELECT f.host, time_bucket(INTERVAL 5 MINUTE, strptime(left(l.line, 23), '%Y-%m-%d %H:%M:%S,%g')) AS window_start
  FROM log_lines l JOIN log_files f USING (path)
  WHERE regexp_matches(l.line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} (ERROR|FATAL) '))
SELECT host, window_start, CAST(count(*) AS BIGINT) AS errors FROM e GROUP BY 1, 2 HAVING count(*) >= 5
"""
