"""Job-log analysis over a whole log folder, as tables.

``log_files`` lists one row per log file (path, host, daemon, log type,
application and container ids, modification time) and ``log_lines`` holds
one row per line (path, 1-based line_no, line).  Lines per file are very
skewed, so per-file work is done by aggregation (partial, map-side) and
joins rather than by windows over a file's lines; ordered per-file scans
go through :mod:`partlake.operators.scan` in line-number blocks.

File selections (recent syslogs, newest daemon logs) are small by
construction -- at most a handful of files -- and are the only sides
broadcast without a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partlake.functions import (
    ERROR_LINE_RE,
    file_name,
    glob_to_regex,
    is_error_line,
    is_timed_line,
    line_level,
    line_time,
    ntz_micros,
    trunc_hour,
)
from partlake.operators.scan import running_max

# Line-number block width for ordered scans over one file.
LINE_BLOCK = 100_000


def tail_lines(lines: DataFrame, n) -> DataFrame:
    """The last ``n`` lines of each file (``n`` may be a column).

    Line numbers are 1..count per file, so the tail is ``line_no > max - n``:
    one aggregation per file and a join, no per-file sort.
    """
    last = lines.groupBy("path").agg(F.max("line_no").alias("_last"))
    n_col = n if isinstance(n, F.Column) else F.lit(n)
    return lines.join(last, "path").where(F.col("line_no") > F.col("_last") - n_col).drop("_last")


def log_tail(lines: DataFrame, n: int = 50) -> DataFrame:
    """Last ``n`` lines of every log file; shorter files come back whole."""
    return tail_lines(lines.select("path", "line_no", "line"), n)


LOG_TAIL_SQL = """
SELECT path, line_no, line FROM (
  SELECT *, max(line_no) OVER (PARTITION BY path) AS m FROM log_lines) WHERE line_no > m - 50
"""

# Defaults of the cluster log check.
RECENT_AS_OF = "2024-03-31 23:59:59"


def recent_logs(
    log_files: DataFrame, as_of: str = RECENT_AS_OF, minutes: int = 30, limit: int = 5, fallback: int = 3
) -> DataFrame:
    """Container syslogs changed in the last ``minutes`` (newest ``limit``),
    or the newest ``fallback`` of them all when none changed."""
    cand = log_files.where(
        (file_name("path") == "syslog") & F.col("path").contains("/userlogs/")
    ).select("path", "modified")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    is_recent = (F.col("modified") >= F.timestamp_add("MINUTE", F.lit(-minutes), as_of_ts)) & (
        F.col("modified") <= as_of_ts
    )
    newest = [F.col("modified").desc(), F.col("path").asc()]
    recent = cand.where(is_recent).orderBy(*newest).limit(limit).withColumn("recent", F.lit(True))
    older = cand.orderBy(*newest).limit(fallback).withColumn("recent", F.lit(False))
    # At most limit + fallback rows meet here, so one small window is fine.
    both = recent.unionByName(older)
    w_all = Window.partitionBy(F.lit(0))
    chosen = both.withColumn("_any", F.max(F.col("recent").cast("int")).over(w_all)).where(
        F.col("recent") == (F.col("_any") == 1)
    )
    w = Window.partitionBy(F.lit(0)).orderBy(*newest)
    return chosen.select("path", "modified", F.row_number().over(w).alias("rank"), "recent")


RECENT_LOGS_SQL = """
WITH c AS (SELECT path, modified FROM log_files
           WHERE regexp_extract(path, '[^/]*$') = 'syslog' AND path LIKE '%/userlogs/%'),
r AS (SELECT * FROM c WHERE modified BETWEEN TIMESTAMP '2024-03-31 23:29:59' AND TIMESTAMP '2024-03-31 23:59:59'
      ORDER BY modified DESC, path LIMIT 5),
f AS (SELECT * FROM c ORDER BY modified DESC, path LIMIT 3),
u AS (SELECT *, true AS recent FROM r
      UNION ALL SELECT *, false AS recent FROM f WHERE NOT EXISTS (SELECT 1 FROM r))
SELECT path, modified, CAST(row_number() OVER (ORDER BY modified DESC, path) AS INTEGER) AS rank, recent FROM u
"""

DEFAULT_DAEMONS = ("nodemanager", "resourcemanager")


def latest_daemon_log(log_files: DataFrame, daemons=DEFAULT_DAEMONS) -> DataFrame:
    """Newest current log file per daemon, by the cluster's file naming.

    The strict name is ``grid-hadoop-<daemon>-*.log``; when no file matches
    it, ``*<daemon>*.log`` is used.  Rotated ``.log.N`` copies never match.
    """
    files = log_files.select("path", "modified", file_name("path").alias("_name"))
    per = files.select("*", F.explode(F.array(*[F.lit(d) for d in daemons])).alias("daemon"))
    strict = F.lit(False)
    loose = F.lit(False)
    for d in daemons:
        strict = F.when(F.col("daemon") == d, F.col("_name").rlike(glob_to_regex(f"grid-hadoop-{d}-*.log"))).otherwise(strict)
        loose = F.when(F.col("daemon") == d, F.col("_name").rlike(glob_to_regex(f"*{d}*.log"))).otherwise(loose)
    cand = per.withColumn("_prio", F.when(strict, 0).when(loose, 1)).where(F.col("_prio").isNotNull())
    # Best = lowest priority, then newest, then smallest path.
    best = cand.groupBy("daemon").agg(
        F.min(F.struct("_prio", (-ntz_micros("modified")).alias("_age"), "path", "modified")).alias("_b")
    )
    return best.select(
        "daemon", F.col("_b.path").alias("path"), F.col("_b.modified").alias("modified"),
        (F.col("_b._prio") == 1).alias("fallback"),
    )


LATEST_DAEMON_LOG_SQL = """
WITH d AS (SELECT unnest(['nodemanager', 'resourcemanager']) AS daemon),
c AS (SELECT d.daemon, f.path, f.modified,
        CASE WHEN regexp_full_match(regexp_extract(f.path, '[^/]*$'), 'grid-hadoop-' || d.daemon || '-.*\\.log') THEN 0
             WHEN regexp_full_match(regexp_extract(f.path, '[^/]*$'), '.*' || d.daemon || '.*\\.log') THEN 1 END AS prio
      FROM d, log_files f),
r AS (SELECT *, row_number() OVER (PARTITION BY daemon ORDER BY prio, modified DESC, path) AS rn
      FROM c WHERE prio IS NOT NULL)
SELECT daemon, path, modified, prio = 1 AS fallback FROM r WHERE rn = 1
"""


def mapreduce_log_check(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """The cluster log check as one table of ``section, path, line_no, line``.

    Sections: ``recent_syslog`` (last 50 lines of recent container syslogs,
    or last 30 of the fallback files), ``nodemanager`` (last 50 lines of its
    newest log) and ``resourcemanager`` (last 30).
    """
    recent = recent_logs(log_files).select(
        F.lit("recent_syslog").alias("section"), "path",
        F.when(F.col("recent"), 50).otherwise(30).alias("_n"),
    )
    daemon = latest_daemon_log(log_files).select(
        F.col("daemon").alias("section"), "path",
        F.when(F.col("daemon") == "nodemanager", 50).otherwise(30).alias("_n"),
    )
    chosen = recent.unionByName(daemon)
    # At most eight files are chosen, so the selection is broadcast.
    picked = log_lines.join(F.broadcast(chosen), "path")
    return tail_lines(picked, F.col("_n")).select("section", "path", "line_no", "line")


def service_log_tail(log_files: DataFrame, log_lines: DataFrame, service: str = "all") -> DataFrame:
    """Last lines of the current metastore and SQL-server logs on every host:
    50 lines for one service, 25 of each for ``all``.

    Lines are reduced to one end per file before anything is joined, so a long
    file is counted by all tasks that read it."""
    services = ["metastore", "hiveserver2"] if service == "all" else [service]
    n = 25 if service == "all" else 50
    files = log_files.select("path", file_name("path").alias("_name")).where(
        F.col("_name").isin([f"{s}.log" for s in services])
    ).select("path", F.regexp_replace("_name", r"\.log$", "").alias("service"))
    ends = log_lines.groupBy("path").agg(F.max("line_no").alias("_last")).join(files, "path")
    return log_lines.join(ends, "path").where(F.col("line_no") > F.col("_last") - n).select(
        "service", "path", "line_no", "line"
    )


SERVICE_LOG_TAIL_SQL = """
WITH f AS (SELECT path, replace(regexp_extract(path, '[^/]*$'), '.log', '') AS service FROM log_files
           WHERE regexp_extract(path, '[^/]*$') IN ('metastore.log', 'hiveserver2.log')),
l AS (SELECT f.service, l.path, l.line_no, l.line, max(l.line_no) OVER (PARTITION BY l.path) AS m
      FROM log_lines l JOIN f USING (path))
SELECT service, path, line_no, line FROM l WHERE line_no > m - 25
"""


def log_level_counts(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Timed lines per daemon, clock hour and level.

    Lines are counted per (file, hour, level) first, so the join to the file
    list carries one row per group instead of one per line.
    """
    per_file = (
        log_lines.select("path", line_level("line").alias("level"), line_time("line").alias("_t"))
        .where(F.col("level").isNotNull() & F.col("_t").isNotNull())
        .groupBy("path", trunc_hour("_t").alias("hour"), "level")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_file.join(log_files.select("path", "daemon"), "path")
        .groupBy("daemon", "hour", "level")
        .agg(F.sum("_n").alias("line_count"))
    )


LOG_LEVEL_COUNTS_SQL = """
WITH l AS (
  SELECT path, regexp_extract(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} ([A-Z]+) ', 1) AS level,
         date_trunc('hour', strptime(left(line, 23), '%Y-%m-%d %H:%M:%S,%g')) AS hour
  FROM log_lines WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} [A-Z]+ '))
SELECT f.daemon, l.hour, l.level, CAST(count(*) AS BIGINT) AS line_count
FROM l JOIN log_files f USING (path) GROUP BY 1, 2, 3
"""

# Message of a log line: text after the first ': ' following the first ']'.
MESSAGE_RE = r"(?s)^[^\]]*\].*?: (.*)$"


def error_signatures(log_lines: DataFrame) -> DataFrame:
    """Error and fatal messages grouped by signature (digit runs masked as ``#``)."""
    errors = log_lines.where(is_error_line("line") & F.col("line").rlike(MESSAGE_RE)).select(
        "path",
        F.regexp_extract("line", ERROR_LINE_RE, 1).alias("level"),
        F.regexp_replace(F.regexp_extract("line", MESSAGE_RE, 1), "[0-9]+", "#").alias("signature"),
        line_time("line").alias("_t"),
    )
    return errors.groupBy("level", "signature").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("path").alias("files"),
        F.min("_t").alias("first_seen"),
        F.max("_t").alias("last_seen"),
    )


ERROR_SIGNATURES_SQL = """
WITH e AS (
  SELECT path, regexp_extract(line, '^.{24}(ERROR|FATAL) ', 1) AS level,
         regexp_replace(regexp_extract(line, '^[^\\]]*\\].*?: (.*)$', 1), '[0-9]+', '#', 'g') AS signature,
         strptime(left(line, 23), '%Y-%m-%d %H:%M:%S,%g') AS t
  FROM log_lines
  WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} (ERROR|FATAL) ')
    AND regexp_matches(line, '^[^\\]]*\\].*?: '))
SELECT level, signature, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT path) AS BIGINT) AS files,
       min(t) AS first_seen, max(t) AS last_seen
FROM e GROUP BY 1, 2
"""


def stack_trace_blocks(log_lines: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """Error lines with the exception and stack frames that follow them.

    A block starts at a timed ERROR/FATAL line and runs to the next timed
    or blank line.  Each line learns the last block boundary at or before it
    by a running max over line-number blocks, then blocks are aggregated.
    """
    marked = log_lines.select(
        "path", "line_no", "line",
        F.floor(F.col("line_no") / block).alias("_blk"),
        F.when(is_timed_line("line") | (F.col("line") == ""), F.col("line_no")).alias("_brk"),
    ).repartition("path", "_blk")
    owned = running_max(marked, ["path"], "_blk", "line_no", "_brk", "_head")
    heads = marked.where(is_error_line("line")).select(
        "path", F.col("line_no").alias("_head"), F.col("line").alias("head")
    )
    members = owned.join(heads, ["path", "_head"])
    follow = F.col("line_no") > F.col("_head")
    return members.groupBy("path", "_head").agg(
        F.first("head").alias("head"),
        F.min(F.when(follow & ~F.col("line").startswith("\t"), F.struct("line_no", "line"))).alias("_exc"),
        F.count(F.when(follow & F.col("line").startswith("\tat "), 1)).cast("int").alias("frame_count"),
        F.count(F.lit(1)).cast("int").alias("line_count"),
    ).select(
        "path", F.col("_head").cast("int").alias("line_no"), "head",
        F.col("_exc.line").alias("exception"), "frame_count", "line_count",
    )


STACK_TRACE_BLOCKS_SQL = """
WITH m AS (
  SELECT path, line_no, line,
         max(CASE WHEN regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} ')
                    OR line = '' THEN line_no END)
           OVER (PARTITION BY path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS head
  FROM log_lines),
h AS (SELECT path, line_no AS head, line AS head_line FROM log_lines
      WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} (ERROR|FATAL) '))
SELECT m.path, CAST(h.head AS INTEGER) AS line_no, any_value(h.head_line) AS head,
       arg_min(m.line, m.line_no) FILTER (WHERE m.line_no > h.head AND NOT starts_with(m.line, chr(9))) AS exception,
       CAST(count(*) FILTER (WHERE m.line_no > h.head AND starts_with(m.line, chr(9) || 'at ')) AS INTEGER) AS frame_count,
       CAST(count(*) AS INTEGER) AS line_count
FROM m JOIN h ON m.path = h.path AND m.head = h.head GROUP BY m.path, h.head
"""


def applications_failed_logs(
    apps: DataFrame, log_files: DataFrame, log_lines: DataFrame, n: int = 500
) -> DataFrame:
    """First ``n`` lines of each application's aggregated container log.

    The aggregated log is the application's container files ordered by
    container id, then log type, each file's lines in order.  File line
    counts are summed into per-file start offsets (one row per file), so a
    line's position is its offset plus its line number and no application's
    lines are ever sorted together.
    """
    files = log_files.select("path", "app_id", "container_id", "log_type")
    files = files.join(apps.select("app_id"), "app_id", "left_semi")
    sizes = log_lines.groupBy("path").agg(F.max("line_no").alias("_lines"))
    order = Window.partitionBy("app_id").orderBy("container_id", "log_type", "path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = files.join(sizes, "path").select(
        "path", "app_id", F.coalesce(F.sum("_lines").over(order), F.lit(0)).alias("_offset")
    ).where(F.col("_offset") < n)
    picked = log_lines.join(offsets, "path").select(
        "app_id", (F.col("_offset") + F.col("line_no")).cast("int").alias("seq"), "path", "line_no", "line"
    ).where(F.col("seq") <= n)
    return picked.join(apps, "app_id")
