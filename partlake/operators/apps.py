"""Application status reports: current state, failure rates, durations, load.

``app_reports`` holds several status snapshots per application, arriving
in any order, sometimes repeated or missing the first ones.  The current
report of an application is the snapshot with the latest ``reported_at``;
among equal times the later lifecycle state wins.  It is computed with one
hash aggregation (``max`` of an ordering struct), which is partially
aggregated map-side, so no application's snapshots are ever sorted
together, and a rerun over the same snapshots gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlake.functions import (
    is_error_line,
    seconds_between,
    trunc_hour,
)

REPORT_COLUMNS = [
    "app_id", "app_name", "user_name", "queue", "app_type", "state", "final_status",
    "progress", "memory_mb", "vcores", "started_at", "finished_at", "reported_at",
]

# Lifecycle order of application states; the three end states rank equal.
STATE_ORDER = {"SUBMITTED": 0, "ACCEPTED": 1, "RUNNING": 2, "FINISHED": 3, "FAILED": 3, "KILLED": 3}
ENDED_STATES = ["FINISHED", "FAILED", "KILLED"]


def state_rank(state) -> F.Column:
    col = F.col(state) if isinstance(state, str) else state
    expr = F.lit(-1)
    for name, rank in STATE_ORDER.items():
        expr = F.when(col == name, F.lit(rank)).otherwise(expr)
    return expr


def _ordering_struct() -> F.Column:
    # Latest report first, then later state; the remaining fields only
    # make the choice between otherwise tied snapshots deterministic.
    others = [c for c in REPORT_COLUMNS if c not in ("reported_at",)]
    return F.struct(
        F.col("reported_at").alias("_t"),
        state_rank("state").alias("_r"),
        *[F.col(c) for c in others],
    )


def current_reports(reports: DataFrame) -> DataFrame:
    """One row per app_id: the current snapshot plus ``reports``, the number
    of distinct snapshots (an identical repeat counts once)."""
    # One hash partitioning by app_id serves both the de-duplication and the
    # per-application aggregate; an application has only a few snapshots.
    distinct_rows = reports.select(*REPORT_COLUMNS).repartition("app_id").dropDuplicates()
    latest = distinct_rows.groupBy("app_id").agg(
        F.max(_ordering_struct()).alias("_cur"), F.count(F.lit(1)).alias("reports")
    )
    return latest.select(
        *[F.col("_cur").getField(c).alias(c) if c != "reported_at" else F.col("_cur._t").alias(c)
          for c in REPORT_COLUMNS],
        "reports",
    )


def merge_current_state(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert snapshots into a current-state table keyed by app_id.

    A stored row is replaced only by a snapshot that is later, or equal in
    time with a later state.  Applying the same snapshots twice changes
    nothing, so a replayed batch is harmless.
    """
    both = current.select(*REPORT_COLUMNS).unionByName(snapshots.select(*REPORT_COLUMNS))
    latest = both.groupBy("app_id").agg(F.max(_ordering_struct()).alias("_cur"))
    return latest.select(
        *[F.col("_cur").getField(c).alias(c) if c != "reported_at" else F.col("_cur._t").alias(c)
          for c in REPORT_COLUMNS]
    )


def upsert_current_state(wh, table: str, reports: DataFrame, buckets: int = 64) -> None:
    """Upsert the current report of each application into a keyed state table.

    The table holds one row per app_id (the thirteen report columns and
    ``reports``) and is partitioned by a hash bucket of app_id; only the
    buckets the input touches are rewritten.  A stored row is replaced only
    by a later report.  Hashes of the snapshots ``seen`` so far are kept, so a
    new one raises ``reports`` by one, however old it is, and one that is
    delivered again changes nothing.
    """
    from partlake import session as S

    bucket = F.pmod(F.xxhash64("app_id"), F.lit(buckets)).cast("int")
    if not wh.table_exists(table):
        wh.create_partitioned_table(
            table,
            "app_id string, app_name string, user_name string, queue string, app_type string, state string, "
            "final_status string, progress double, memory_mb int, vcores int, started_at timestamp_ntz, "
            "finished_at timestamp_ntz, reported_at timestamp_ntz, reports bigint, seen array<bigint>",
            "bucket int",
        )
    # A hash skips nulls; the flags tell which columns they are in.
    snapshot = F.xxhash64(*REPORT_COLUMNS, *[F.col(c).isNull() for c in REPORT_COLUMNS])
    new = reports.groupBy("app_id").agg(
        F.max(_ordering_struct()).alias("_cur"), F.collect_set(snapshot).alias("seen"))
    old = wh.table(table).join(new.select(bucket.alias("bucket")).distinct(), "bucket", "left_semi").select(
        "app_id", _ordering_struct().alias("_cur"), "seen")
    merged = old.unionByName(new).groupBy("app_id").agg(
        F.max("_cur").alias("_cur"), F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"))
    merged = merged.select(
        *[F.col("_cur").getField(c).alias(c) if c != "reported_at" else F.col("_cur._t").alias(c)
          for c in REPORT_COLUMNS],
        F.size("seen").cast("bigint").alias("reports"), "seen",
    ).withColumn("bucket", bucket)
    S.ensure_checkpoint_dir(wh.spark)
    wh.insert(merged.checkpoint(eager=True), table, overwrite=True)


APP_CURRENT_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM app_reports),
r AS (
  SELECT *, CASE state WHEN 'SUBMITTED' THEN 0 WHEN 'ACCEPTED' THEN 1 WHEN 'RUNNING' THEN 2
                       WHEN 'FINISHED' THEN 3 WHEN 'FAILED' THEN 3 WHEN 'KILLED' THEN 3 ELSE -1 END AS rk,
         count(*) OVER (PARTITION BY app_id) AS reports
  FROM d),
q AS (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY reported_at DESC, rk DESC,
        app_name DESC, user_name DESC, queue DESC NULLS LAST, app_type DESC, state DESC, final_status DESC,
        progress DESC, memory_mb DESC, vcores DESC, started_at DESC NULLS LAST, finished_at DESC NULLS LAST) AS rn
      FROM r)
SELECT app_id, app_name, user_name, queue, app_type, state, final_status, progress, memory_mb, vcores,
       started_at, finished_at, reported_at, CAST(reports AS BIGINT) AS reports
FROM q WHERE rn = 1
"""


STREAM_APP_STATE_SQL = (
    "SELECT app_id, app_name, user_name, queue, app_type, state, final_status, progress, memory_mb, vcores, "
    "started_at, finished_at, reported_at FROM (" + APP_CURRENT_STATE_SQL + ")"
)


def applications_by_state(reports: DataFrame, states=("FAILED", "FINISHED")) -> DataFrame:
    """Applications whose current state is one of ``states`` (exact match)."""
    cur = current_reports(reports)
    return cur.where(F.col("state").isin(list(states))).select(
        "app_id", "app_name", "user_name", "queue", "app_type", "state", "final_status",
        "started_at", "finished_at",
    )


APPLICATIONS_BY_STATE_SQL = (
    "SELECT app_id, app_name, user_name, queue, app_type, state, final_status, started_at, finished_at FROM ("
    + APP_CURRENT_STATE_SQL + ") WHERE state IN ('FAILED', 'FINISHED')"
)


def app_failure_rate(reports: DataFrame) -> DataFrame:
    """Share of ended applications that failed, per queue and user."""
    ended = current_reports(reports).where(F.col("state").isin(ENDED_STATES))
    agg = ended.groupBy("queue", "user_name").agg(
        F.count(F.lit(1)).alias("ended"),
        F.count(F.when(F.col("final_status") == "FAILED", 1)).alias("failed"),
    )
    return agg.withColumn("failure_rate", F.col("failed") / F.col("ended"))


APP_FAILURE_RATE_SQL = (
    "SELECT queue, user_name, CAST(count(*) AS BIGINT) AS ended, "
    "CAST(count(*) FILTER (WHERE final_status = 'FAILED') AS BIGINT) AS failed, "
    "count(*) FILTER (WHERE final_status = 'FAILED') / count(*) AS failure_rate FROM ("
    + APP_CURRENT_STATE_SQL + ") WHERE state IN ('FINISHED', 'FAILED', 'KILLED') GROUP BY queue, user_name"
)


# Groups up to this size are ranked whole; larger ones only inside a band.
EXACT_RANK_ROWS = 200_000
# Rank accuracy of the sketch that places the bands (error <= n / accuracy).
BAND_ACCURACY = 10_000


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null matches null (a null key is a group)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond).drop(*[f"_r_{k}" for k in keys])


def _exact_percentiles(values: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact discrete percentiles per group without sorting a large group.

    The p-th percentile is the value at rank ceil(p * n) in ascending order.
    A quantile sketch per group (``percentile_approx``) brackets that rank
    between two values whose ranks differ by a few thousandths of n; only
    the values inside the bracket are ranked exactly, after counting those
    below it.  Groups of at most ``EXACT_RANK_ROWS`` values are ranked
    whole.  No task ever sorts more than a band of one group.
    """
    from pyspark.sql import Window

    margin = 3.0 / BAND_ACCURACY
    names = list(probs)
    edges = []
    for name in names:
        p = probs[name]
        edges += [max(0.0, p - margin), min(1.0, p + margin)]
    stats = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, edges, BAND_ACCURACY).alias("_edges")
    )
    whole = F.col("_n") <= EXACT_RANK_ROWS
    bands = F.array(*[
        F.struct(
            F.lit(name).alias("p"),
            F.when(whole, F.lit(None)).otherwise(F.col("_edges")[2 * i]).cast("double").alias("lo"),
            F.when(whole, F.lit(None)).otherwise(F.col("_edges")[2 * i + 1]).cast("double").alias("hi"),
            F.ceil(F.col("_n") * F.lit(probs[name])).alias("k"),
        )
        for i, name in enumerate(names)
    ])
    tagged = _join_keys(values, stats.select(*keys, "_n", bands.alias("_b")), keys).select(
        *keys, value, "_n", F.explode("_b").alias("b")
    )
    v = F.col(value)
    lo, hi = F.col("b.lo"), F.col("b.hi")
    below = tagged.groupBy(*keys, F.col("b.p").alias("p")).agg(
        F.count(F.when(lo.isNotNull() & (v < lo), 1)).alias("_below")
    )
    inside = tagged.where((lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi))).select(
        *keys, value, "_n", F.col("b.p").alias("p"), F.col("b.k").alias("k")
    )
    w = Window.partitionBy(*keys, "p").orderBy(value)
    ranked = _join_keys(inside, below, [*keys, "p"]).withColumn("_r", F.row_number().over(w) + F.col("_below"))
    picked = ranked.where(F.col("_r") == F.col("k")).select(*keys, "p", value, "_n")
    return picked.groupBy(*keys).agg(
        F.max("_n").alias("n"),
        *[F.max(F.when(F.col("p") == name, F.col(value))).alias(name) for name in names],
    )


def app_duration_percentiles(reports: DataFrame) -> DataFrame:
    """Exact p50, p90 and p99 run time (seconds) per queue and application type."""
    cur = current_reports(reports).where(
        F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()
    )
    durations = cur.select("queue", "app_type", seconds_between("started_at", "finished_at").alias("duration"))
    pct = _exact_percentiles(durations, ["queue", "app_type"], "duration", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return pct.select("queue", "app_type", F.col("n").alias("apps"), "p50", "p90", "p99")


APP_DURATION_PERCENTILES_SQL = (
    "SELECT queue, app_type, CAST(count(*) AS BIGINT) AS apps, "
    "quantile_disc(d, 0.5) AS p50, quantile_disc(d, 0.9) AS p90, quantile_disc(d, 0.99) AS p99 FROM ("
    "SELECT queue, app_type, CAST(epoch_us(finished_at) - epoch_us(started_at) AS DOUBLE) / 1000000 AS d FROM ("
    + APP_CURRENT_STATE_SQL + ") WHERE started_at IS NOT NULL AND finished_at IS NOT NULL"
    ") GROUP BY queue, app_type"
)

# Run intervals of applications still running end here.
OPEN_INTERVAL_END = "2024-04-01 00:00:00"


def queue_hourly_load(reports: DataFrame, open_end: str = OPEN_INTERVAL_END) -> DataFrame:
    """Applications and vcore-seconds per queue and clock hour.

    Each run interval is split into the clock hours it overlaps by more
    than zero seconds; a run of h hours yields h rows, independent of how
    many snapshots it had.
    """
    cur = current_reports(reports).where(F.col("started_at").isNotNull())
    iv = cur.select(
        "queue", "vcores",
        F.col("started_at").alias("s"),
        F.coalesce("finished_at", F.lit(open_end).cast("timestamp_ntz")).alias("e"),
    ).where(F.col("e") > F.col("s"))
    hours = iv.select(
        "*",
        F.explode(
            F.sequence(trunc_hour("s"), trunc_hour("e"), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour"),
    )
    overlap = seconds_between(
        F.greatest("s", "hour"), F.least("e", F.timestamp_add("HOUR", F.lit(1), F.col("hour")))
    )
    return (
        hours.select("queue", "hour", "vcores", overlap.alias("_sec"))
        .where(F.col("_sec") > 0)
        .groupBy("queue", "hour")
        .agg(F.count(F.lit(1)).alias("apps"), F.sum(F.col("_sec") * F.col("vcores")).alias("vcore_seconds"))
    )


QUEUE_HOURLY_LOAD_SQL = (
    "WITH c AS (" + APP_CURRENT_STATE_SQL + "), "
    "iv AS (SELECT queue, vcores, started_at AS s, coalesce(finished_at, TIMESTAMP '2024-04-01 00:00:00') AS e "
    "       FROM c WHERE started_at IS NOT NULL), "
    "h AS (SELECT queue, vcores, s, e, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e), "
    "       INTERVAL 1 HOUR)) AS hour FROM iv WHERE e > s), "
    "o AS (SELECT queue, hour, vcores, CAST(epoch_us(least(e, hour + INTERVAL 1 HOUR)) - "
    "       epoch_us(greatest(s, hour)) AS DOUBLE) / 1000000 AS sec FROM h) "
    "SELECT queue, hour, CAST(count(*) AS BIGINT) AS apps, sum(sec * vcores) AS vcore_seconds "
    "FROM o WHERE sec > 0 GROUP BY queue, hour"
)


def app_error_summary(reports: DataFrame, log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Error lines in the container logs of failed or killed applications.

    Error lines are filtered and aggregated per file before the join to
    the file list, so a file with millions of lines contributes one row.
    """
    apps = current_reports(reports).where(F.col("state").isin("FAILED", "KILLED")).select("app_id", "state")
    per_file = (
        log_lines.where(is_error_line("line"))
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(F.struct(F.substring("line", 1, 23).alias("t"), F.col("path").alias("p"),
                           F.col("line_no").alias("n"), F.col("line").alias("l"))).alias("_first"),
        )
    )
    files = log_files.where(F.col("app_id").isNotNull()).select("path", "app_id")
    per_app = (
        per_file.join(files, "path")
        .groupBy("app_id")
        .agg(
            F.sum("_n").alias("error_lines"),
            F.count(F.lit(1)).alias("files_with_errors"),
            F.min("_first").alias("_first"),
        )
    )
    return apps.join(per_app, "app_id", "left").select(
        "app_id", "state",
        F.coalesce("error_lines", F.lit(0)).cast("bigint").alias("error_lines"),
        F.coalesce("files_with_errors", F.lit(0)).cast("bigint").alias("files_with_errors"),
        F.col("_first.l").alias("first_error"),
    )


APP_ERROR_SUMMARY_SQL = (
    "WITH c AS (" + APP_CURRENT_STATE_SQL + "), "
    "a AS (SELECT app_id, state FROM c WHERE state IN ('FAILED', 'KILLED')), "
    "e AS (SELECT f.app_id, l.path, l.line_no, l.line FROM log_lines l JOIN log_files f ON f.path = l.path "
    "      WHERE regexp_matches(l.line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} (ERROR|FATAL) ')), "
    "s AS (SELECT app_id, count(*) AS n, count(DISTINCT path) AS nf, "
    "      arg_min(line, (left(line, 23), path, line_no)) AS first_error FROM e GROUP BY app_id) "
    "SELECT a.app_id, a.state, CAST(coalesce(s.n, 0) AS BIGINT) AS error_lines, "
    "CAST(coalesce(s.nf, 0) AS BIGINT) AS files_with_errors, s.first_error FROM a LEFT JOIN s USING (app_id)"
)


