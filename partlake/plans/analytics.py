"""Analytics jobs over a folder of warehouse extracts.

Each ``run_*`` function takes a session and the extract folder and returns
a lazy DataFrame; the work is done by :mod:`partlake.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlake.operators import app_timeline as AT
from partlake.operators import apps as A
from partlake.operators import events as E
from partlake.operators import logs as L
from partlake.operators import sales as SA
from partlake.sources import read_source


def _t(spark, source_dir, name):
    return read_source(spark, source_dir, name)


# -- sales ---------------------------------------------------------------
def run_sales_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals with the previous calendar month and the change."""
    return SA.sales_month_over_month(_t(spark, source_dir, "sales_data"))


def run_product_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three products by sales in each month (ranks with gaps)."""
    return SA.product_monthly_rank(_t(spark, source_dir, "sales_data"))


def run_product_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's monthly sales and running total."""
    return SA.product_running_total(_t(spark, source_dir, "sales_data"))


def run_product_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product spellings that differ only in case or surrounding spaces."""
    return SA.product_name_variants(_t(spark, source_dir, "sales_data"))


def run_approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile amount per product."""
    return SA.approx_amount_quantiles(_t(spark, source_dir, "sales_data"))


def run_stratified_sales_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of sales rows from every month."""
    row_id = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return SA.stratified_sample(_t(spark, source_dir, "sales_data"), fraction, seed, row_id)


def run_late_sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows filed under another month than their sale date, with the month they belong to."""
    return SA.late_sales_rows(_t(spark, source_dir, "sales_data"))


def run_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of the last six months of 2024 for the ten leading products."""
    return SA.sales_forecast(_t(spark, source_dir, "sales_data"))


# -- events --------------------------------------------------------------
def run_daily_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct users per UTC day and event type."""
    return E.daily_event_counts(_t(spark, source_dir, "user_events"))


def run_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct active users per UTC day."""
    return E.daily_active_users(_t(spark, source_dir, "user_events"))


def run_approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct active users per UTC day."""
    return E.approx_daily_active_users(_t(spark, source_dir, "user_events"))


def run_top_users_by_events(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most events."""
    return E.top_users_by_events(_t(spark, source_dir, "user_events"), k)


def run_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """User sessions split by more than 30 minutes of inactivity."""
    return E.user_sessions(_t(spark, source_dir, "user_events"))


def run_event_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily login, view, purchase funnel per user in time order."""
    return E.event_funnel(_t(spark, source_dir, "user_events"))


def run_purchase_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases and revenue per UTC day and product from the payload."""
    return E.purchase_revenue_by_day(_t(spark, source_dir, "user_events"))


def run_payload_key_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows holding each top-level payload key, per event type."""
    return E.payload_key_frequency(_t(spark, source_dir, "user_events"))


def run_user_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention of users by the week they were first seen."""
    return E.user_retention_cohorts(_t(spark, source_dir, "user_events"))


def run_late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events stored in another partition than their UTC day, by delay."""
    return E.late_event_report(_t(spark, source_dir, "user_events"))


def run_user_activity_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """User-days far above the user's usual daily event count."""
    return E.user_activity_anomalies(_t(spark, source_dir, "user_events"))


def run_approx_top_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most viewed pages with their view counts."""
    return E.approx_top_pages(_t(spark, source_dir, "user_events"))


# -- applications --------------------------------------------------------
def run_app_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current report per application, upserted into a state table keyed by app_id."""
    from partlake.plans.warehouse import fresh_warehouse

    wh = fresh_warehouse(spark, "appcurrent")
    A.upsert_current_state(wh, "app_current_state", _t(spark, source_dir, "app_reports"))
    return wh.table("app_current_state").select(*A.REPORT_COLUMNS, "reports")


def run_app_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of ended applications that failed, per queue and user."""
    return A.app_failure_rate(_t(spark, source_dir, "app_reports"))


def run_app_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact p50/p90/p99 run time of ended applications per queue and type."""
    return A.app_duration_percentiles(_t(spark, source_dir, "app_reports"))


def run_app_error_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error lines in the container logs of failed or killed applications."""
    return A.app_error_summary(
        _t(spark, source_dir, "app_reports"), _t(spark, source_dir, "log_files"), _t(spark, source_dir, "log_lines")
    )


def run_queue_hourly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications and vcore-seconds per queue and clock hour."""
    return A.queue_hourly_load(_t(spark, source_dir, "app_reports"))


def run_applications_by_state(spark: SparkSession, source_dir: str, states=("FAILED", "FINISHED")) -> DataFrame:
    """Applications whose current state is one of ``states``."""
    return A.applications_by_state(_t(spark, source_dir, "app_reports"), states)


def run_failed_application_report(spark: SparkSession, source_dir: str, app_id: str | None = None, n: int = 500) -> DataFrame:
    """Status and first ``n`` aggregated container-log lines of failed applications."""
    from pyspark.sql import functions as F

    apps = A.applications_by_state(_t(spark, source_dir, "app_reports"), ["FAILED"]).select(
        "app_id", "state", "final_status"
    )
    if app_id is not None:
        apps = apps.where(F.col("app_id") == app_id)
    out = L.applications_failed_logs(apps, _t(spark, source_dir, "log_files"), _t(spark, source_dir, "log_lines"), n)
    return out.select("app_id", "state", "final_status", "seq", "path", "line_no", "line")


# -- logs ----------------------------------------------------------------
def run_log_tail(spark: SparkSession, source_dir: str, n: int = 50) -> DataFrame:
    """Last ``n`` lines of every log file."""
    return L.log_tail(_t(spark, source_dir, "log_lines"), n)


def run_recent_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Container syslogs changed in the last 30 minutes, or the newest three."""
    return L.recent_logs(_t(spark, source_dir, "log_files"))


def run_latest_daemon_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest current log of the node and resource manager daemons."""
    return L.latest_daemon_log(_t(spark, source_dir, "log_files"))


def run_mapreduce_log_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tails of recent container syslogs and of the newest daemon logs."""
    return L.mapreduce_log_check(_t(spark, source_dir, "log_files"), _t(spark, source_dir, "log_lines"))


def run_service_log_tail(spark: SparkSession, source_dir: str, service: str = "all") -> DataFrame:
    """Last lines of the metastore and SQL-server logs on every host."""
    return L.service_log_tail(_t(spark, source_dir, "log_files"), _t(spark, source_dir, "log_lines"), service)


def run_log_level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Timed log lines per daemon, hour and level."""
    return L.log_level_counts(_t(spark, source_dir, "log_files"), _t(spark, source_dir, "log_lines"))


def run_error_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error and fatal log messages grouped by digit-masked signature."""
    return L.error_signatures(_t(spark, source_dir, "log_lines"))


def run_stack_trace_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error lines with the exception and stack frames that follow them."""
    return L.stack_trace_blocks(_t(spark, source_dir, "log_lines"))


# -- models and graphs -----------------------------------------------------------
def run_page_transition_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of site pages over the weighted page transitions within sessions."""
    from partlake.functions import json_object, json_string
    from partlake.operators.graph import page_transitions, pagerank
    from pyspark.sql import functions as F

    events = _t(spark, source_dir, "user_events")
    pages = events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        json_string(json_object("event_data"), "page").alias("page")
    ).where(F.col("page").isNotNull())
    return pagerank(pages, page_transitions(events))


def run_user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behaviour segments of users from their event mix and activity."""
    from partlake.operators.ml import user_segments

    return user_segments(_t(spark, source_dir, "user_events"))


def run_app_failure_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure probability of later applications from a model of earlier ones."""
    from partlake.operators.ml import app_failure_classifier

    return app_failure_classifier(_t(spark, source_dir, "app_reports"))


# -- applications over time --------------------------------------------------
def run_app_state_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each state of every application began and ended.

    The reports are delivered in two parts, as they may arrive: the second holds snapshots
    from before, between and after those of the first, and corrects the stored periods.
    """
    from partlake.plans.warehouse import fresh_warehouse

    reports = _t(spark, source_dir, "app_reports")
    wh = fresh_warehouse(spark, "apphistory")
    second = F.pmod(F.xxhash64("app_id", "reported_at"), F.lit(2)) == 1
    for part in (reports.where(~second), reports.where(second)):
        AT.merge_state_history(wh, "app_state_history", part)
    return AT.state_history(wh.table("app_state_history"))


def run_failed_app_host_errors(spark: SparkSession, source_dir: str, minutes: int = 30) -> DataFrame:
    """Daemon errors on the hosts of each failed application, around its run."""
    return AT.failed_app_host_errors(
        *(_t(spark, source_dir, name) for name in ("app_reports", "log_files", "log_lines")), minutes)


def run_cluster_peak_memory(spark: SparkSession, source_dir: str, capacity_mb: int = 12288) -> DataFrame:
    """Daily peak of the memory held, and the seconds above the cluster's capacity."""
    return AT.cluster_peak_memory(_t(spark, source_dir, "app_reports"), capacity_mb)
