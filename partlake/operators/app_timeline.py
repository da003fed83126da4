"""Applications over time: state history, errors around failed runs, memory held.

Applications come as status snapshots in any order (see :mod:`partlake.operators.apps`).
Work that depends on time is cut into clock hours or shorter buckets, so that neither a
busy host nor a busy day nor one application with endless snapshots lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partlake import session as S
from partlake.functions import epoch_ntz, is_error_line, line_time, ntz_micros, trunc_hour
from partlake.operators.apps import APP_CURRENT_STATE_SQL, current_reports
from partlake.operators.scan import previous_value

#: Snapshots of one instant follow each other in this order of states.
STATES = ["SUBMITTED", "ACCEPTED", "RUNNING", "FINISHED", "FAILED", "KILLED"]


# -- state history ------------------------------------------------------------
def state_periods(snapshots: DataFrame) -> DataFrame:
    """Distinct ``snapshots`` (app_id, state, reported_at) with the period each opens.

    Successive snapshots with one state form a period.  The first one ``opens`` it and has
    its number ``seq`` and its end ``valid_to``, where the next period opens; the others
    have nulls there.
    """
    order = F.array_position(F.array(*map(F.lit, STATES)), F.col("state"))
    ranked = snapshots.withColumns({"_order": order, "_hour": trunc_hour("reported_at")})
    before = previous_value(ranked, ["app_id"], "_hour", ["reported_at", "_order"], "state", "_before")
    marked = before.withColumn("opens", ~F.col("_before").eqNullSafe(F.col("state")))
    periods = Window.partitionBy("app_id").orderBy("reported_at", "_order")
    opening = marked.where("opens").withColumns({
        "seq": F.row_number().over(periods), "valid_to": F.lead("reported_at").over(periods)})
    later = marked.where("not opens").withColumns({
        "seq": F.lit(None).cast("int"), "valid_to": F.lit(None).cast("timestamp_ntz")})
    return opening.unionByName(later).select("app_id", "state", "reported_at", "opens", "seq", "valid_to")


def merge_state_history(wh, table: str, reports: DataFrame, buckets: int = 64) -> int:
    """Add status snapshots to a stored history; returns how many were new.

    The table keeps every distinct snapshot, since a late one may split a period anywhere,
    with the periods worked out.  It is partitioned by a hash bucket of app_id; buckets that
    get nothing new are neither read again nor rewritten, so a repeated delivery changes no
    file.  Each bucket is replaced as a whole, and a run that fails can be repeated.
    """
    bucket = F.pmod(F.xxhash64("app_id"), F.lit(buckets)).cast("int")
    if not wh.table_exists(table):
        wh.create_partitioned_table(
            table, "app_id string, state string, reported_at timestamp_ntz, opens boolean, seq int, valid_to timestamp_ntz",
            "bucket int")
    key = ["app_id", "state", "reported_at"]
    S.ensure_checkpoint_dir(wh.spark)
    given = reports.select(*key).distinct().withColumn("bucket", bucket)
    new = given.join(wh.table(table).select(*key, "bucket"), [*key, "bucket"], "left_anti").checkpoint()
    # At most one row per bucket reaches the driver.
    counts = {row.bucket: row["count"] for row in new.groupBy("bucket").count().collect()}
    if counts:
        stored = wh.table(table).where(F.col("bucket").isin(list(counts))).select(*key)
        merged = state_periods(stored.unionByName(new.select(*key))).withColumn("bucket", bucket)
        wh.insert(merged.checkpoint(), table, overwrite=True)
    return sum(counts.values())


def state_history(stored: DataFrame) -> DataFrame:
    """The periods in a table that :func:`merge_state_history` keeps."""
    return stored.where("opens").select("app_id", "seq", "state", F.col("reported_at").alias("valid_from"), "valid_to")


APP_STATE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT app_id, state, reported_at, list_position(
             ['SUBMITTED', 'ACCEPTED', 'RUNNING', 'FINISHED', 'FAILED', 'KILLED'], state) AS o FROM app_reports),
p AS (SELECT *, lag(state) OVER (PARTITION BY app_id ORDER BY reported_at, o) AS b FROM s)
SELECT app_id, CAST(row_number() OVER w AS INTEGER) AS seq, state, reported_at AS valid_from,
       lead(reported_at) OVER w AS valid_to
FROM p WHERE b IS DISTINCT FROM state WINDOW w AS (PARTITION BY app_id ORDER BY reported_at, o)
"""


# -- errors on the hosts of failed applications -----------------------------------
def failed_app_host_errors(reports: DataFrame, log_files: DataFrame, log_lines: DataFrame, minutes: int = 30,
                           bucket_minutes: int = 15) -> DataFrame:
    """Daemon errors on the hosts that ran a failed application, from ``minutes`` before its start to its end.

    One row per application and host with the number of errors and the last one.

    Time is cut into buckets.  Errors are counted once per host and bucket; an application
    takes the counts of the buckets that its time covers and compares single errors only in
    the two at its ends.  So the work does not grow with applications times errors.
    """
    width = bucket_minutes * 60 * 1_000_000
    bucket = lambda micros: F.floor(F.col(micros) / width)
    failed = current_reports(reports).where(
        "state = 'FAILED' and started_at is not null and finished_at is not null").select(
        "app_id", (ntz_micros("started_at") - minutes * 60_000_000).alias("since"), ntz_micros("finished_at").alias("until"))
    hosts = log_files.where("app_id is not null").select("app_id", "host").distinct()
    runs = failed.join(hosts, "app_id")
    cut = runs.where("since <= until").select("*", F.explode(F.sequence(bucket("since"), bucket("until"))).alias("bucket"))
    covered = (F.col("bucket") * width >= F.col("since")) & ((F.col("bucket") + 1) * width <= F.col("until"))

    daemons = log_files.where("daemon != 'container'").select("path", "host")
    errors = log_lines.where(is_error_line("line")).join(daemons, "path").select(
        "host", ntz_micros(line_time("line")).alias("at"), "path", "line_no", "line").where("at is not null").withColumn(
        "bucket", bucket("at"))
    last = F.max(F.struct("at", "path", "line_no", "line"))
    totals = errors.groupBy("host", "bucket").agg(F.count("*").alias("n"), last.alias("last"))
    whole = cut.where(covered).join(totals, ["host", "bucket"]).select("app_id", "host", "n", "last")
    ends = cut.where(~covered).join(errors, ["host", "bucket"]).where("at between since and until").select(
        "app_id", "host", F.lit(1).cast("long").alias("n"), F.struct("at", "path", "line_no", "line").alias("last"))
    found = whole.unionByName(ends).groupBy("app_id", "host").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    return runs.select("app_id", "host").join(found, ["app_id", "host"], "left").select(
        "app_id", "host", F.coalesce("n", F.lit(0)).cast("bigint").alias("daemon_errors"),
        F.timestamp_add("MICROSECOND", F.col("last.at"), epoch_ntz()).alias("last_error_at"),
        F.col("last.line").alias("last_error"))


FAILED_APP_HOST_ERRORS_SQL = (
    "WITH c AS (" + APP_CURRENT_STATE_SQL + r"""),
r AS (SELECT DISTINCT c.app_id, f.host, c.started_at - INTERVAL 30 MINUTE AS since, c.finished_at AS until
      FROM c JOIN log_files f USING (app_id)
      WHERE c.state = 'FAILED' AND c.started_at IS NOT NULL AND c.finished_at IS NOT NULL),
e AS (SELECT f.host, l.path, l.line_no, l.line, try_cast(replace(left(l.line, 23), ',', '.') AS TIMESTAMP) AS moment
      FROM log_lines l JOIN log_files f USING (path) WHERE f.daemon <> 'container' AND regexp_matches(l.line,
      '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} (ERROR|FATAL) '))
SELECT r.app_id, r.host, count(e.moment) AS daemon_errors, max(e.moment) AS last_error_at,
       arg_max(e.line, (e.moment, e.path, e.line_no)) FILTER (WHERE e.moment IS NOT NULL) AS last_error
FROM r LEFT JOIN e ON e.host = r.host AND e.moment BETWEEN r.since AND r.until GROUP BY r.app_id, r.host
""")


# -- memory held by running applications --------------------------------------------
def cluster_peak_memory(reports: DataFrame, capacity_mb: int = 12288) -> DataFrame:
    """Daily peak of the memory that running applications hold, and for how long it is above ``capacity_mb``.

    An application holds its memory from its start up to its end, or up to its last report
    while it runs.  Each run is cut at the full hours it passes.  An hour then knows all that
    is held in it, and is swept on its own: changes are summed per instant, then added up.
    """
    hour = 3_600_000_000
    held = current_reports(reports).select(
        F.col("memory_mb").cast("long").alias("mb"), ntz_micros("started_at").alias("since"),
        ntz_micros(F.coalesce("finished_at", "reported_at")).alias("until")).where("until > since")
    parts = held.select("*", F.explode(F.sequence(
        F.floor(F.col("since") / hour), F.floor((F.col("until") - 1) / hour))).alias("hour"))
    begin, end = F.greatest("since", F.col("hour") * hour), F.least("until", (F.col("hour") + 1) * hour)
    changes = parts.select("hour", F.explode(F.array(
        F.struct(begin.alias("at"), F.col("mb").alias("change"), F.lit(1).alias("runs")),
        F.struct(end.alias("at"), (-F.col("mb")).alias("change"), F.lit(-1).alias("runs")))).alias("e")).groupBy(
        "hour", "e.at").agg(F.sum("e.change").alias("change"), F.sum("e.runs").alias("runs"))
    sweep = Window.partitionBy("hour").orderBy("at")
    levels = changes.select(
        "hour", "at", F.sum("change").over(sweep).alias("mb"), F.sum("runs").over(sweep).alias("runs"),
        F.lead("at").over(sweep).alias("next")).where("runs > 0")
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    over = F.when(F.col("mb") > capacity_mb, F.col("next") - F.col("at")).otherwise(0)
    return levels.groupBy(day.alias("day")).agg(
        F.max(F.struct("mb", (-F.col("at")).alias("earliest"))).alias("peak"), F.sum(over).alias("over")).select(
        "day", F.col("peak.mb").alias("peak_mb"),
        F.timestamp_add("MICROSECOND", -F.col("peak.earliest"), epoch_ntz()).alias("peak_at"),
        (F.col("over") / 1_000_000).alias("over_seconds"))


CLUSTER_PEAK_MEMORY_SQL = (
    "WITH c AS (" + APP_CURRENT_STATE_SQL + """),
h AS (SELECT memory_mb AS mb, started_at AS s, coalesce(finished_at, reported_at) AS e FROM c WHERE started_at IS NOT NULL),
d AS (SELECT mb, s, e, unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND),
      INTERVAL 1 DAY)) AS day FROM h WHERE e > s),
i AS (SELECT CAST(day AS DATE) AS day, mb, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e FROM d),
t AS (SELECT DISTINCT day, moment FROM (SELECT day, s AS moment FROM i UNION ALL SELECT day, e FROM i)),
n AS (SELECT day, moment, lead(moment) OVER (PARTITION BY day ORDER BY moment) AS next FROM t),
l AS (SELECT n.day, n.moment, n.next, sum(i.mb) AS mb FROM n JOIN i ON i.day = n.day AND i.s <= n.moment AND n.moment < i.e GROUP BY ALL)
SELECT day, CAST(max(mb) AS BIGINT) AS peak_mb, arg_min(moment, (-mb, moment)) AS peak_at,
       coalesce(sum(epoch_us(next) - epoch_us(moment)) FILTER (WHERE mb > 12288), 0) / 1000000 AS over_seconds
FROM l GROUP BY day
""")
