"""Estimates within their stated bounds; PageRank equal to a dense power
iteration; the forecast beats the last-value forecast; the classifier ranks
failures above successes."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from partlake.operators.ml import area_under_roc
from partlake.operators import graph
from partlake.plans import analytics as PA
from tests.plain_python import pagerank


def _dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _duck(d, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("user_events", "sales_data"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_daily_active_users_within_5_percent(spark, scale):
    d = _dir(scale)
    exact = dict(_duck(d, "SELECT CAST(to_timestamp(\"timestamp\") AT TIME ZONE 'UTC' AS DATE), count(DISTINCT user_id) "
                          "FROM user_events WHERE user_id IS NOT NULL AND \"timestamp\" IS NOT NULL GROUP BY 1"))
    got = {r.day: r.active_users_estimate for r in PA.run_approx_daily_active_users(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_error(spark):
    d = _dir("sf0.01")
    amounts = {}
    for p, a in _duck(d, "SELECT product, amount FROM sales_data WHERE product IS NOT NULL AND amount IS NOT NULL"):
        amounts.setdefault(p, []).append(a)
    for r in PA.run_approx_amount_quantiles(spark, d).collect():
        vals = sorted(amounts[r.product])
        n = len(vals)
        assert r.row_count == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_pages(spark):
    d = _dir("sf0.01")
    rows = _duck(d, "SELECT json_extract_string(event_data, '$.page') p, count(*) FROM user_events "
                    "WHERE lower(trim(event_type)) = 'view' AND json_valid(event_data) "
                    "AND json_type(CASE WHEN json_valid(event_data) THEN event_data END, '$.page') = 'VARCHAR' GROUP BY 1")
    exact = dict(rows)
    total = sum(exact.values())
    got = {r.page: r.views_estimate for r in PA.run_approx_top_pages(spark, d).collect()}
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert len(got) == min(10, len(exact))
    assert all(abs(got[p] - exact[p]) <= 0.001 * total and exact[p] >= tenth - 0.002 * total for p in got)


def test_stratified_sample_bounds_and_repeatability(spark):
    d = _dir("sf0.1")
    a = PA.run_stratified_sales_sample(spark, d, 0.01, 7)
    b = PA.run_stratified_sales_sample(spark, d, 0.01, 7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sizes = dict(((r.year, r.month), r["count"]) for r in spark.read.parquet(f"{d}/sales_data.parquet").groupBy("year", "month").count().collect())
    kept = dict(((r.year, r.month), r["count"]) for r in a.groupBy("year", "month").count().collect())
    for k, n in sizes.items():
        assert abs(kept.get(k, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01) + 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pagerank_equals_power_iteration(spark, scale):
    d = _dir(scale)
    sql = """
    WITH t AS (SELECT user_id, "timestamp" ts, lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") prev,
                      CASE WHEN json_valid(event_data) AND json_type(event_data) = 'OBJECT'
                           AND json_type(event_data, '$.page') = 'VARCHAR' THEN json_extract_string(event_data, '$.page') END page
               FROM (SELECT *, CASE WHEN json_valid(event_data) THEN event_data END AS ed FROM user_events)
               WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
    s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800 THEN 1 ELSE 0 END)
                   OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) sid FROM t),
    p AS (SELECT user_id, sid, ts, page, lag(page) OVER (PARTITION BY user_id, sid ORDER BY ts, page) prev_page
          FROM s WHERE page IS NOT NULL)
    SELECT prev_page, page, count(*) FROM p WHERE prev_page IS NOT NULL AND prev_page <> page GROUP BY 1, 2
    """
    con = duckdb.connect()
    con.execute(f"CREATE VIEW user_events AS SELECT * FROM (SELECT user_id, event_type, "
                f"CASE WHEN json_valid(event_data) THEN event_data END AS event_data, \"timestamp\", date "
                f"FROM '{d}/user_events.parquet')")
    edges = {(a, b): float(n) for a, b, n in con.execute(sql).fetchall()}
    nodes = [r[0] for r in con.execute(
        "SELECT DISTINCT json_extract_string(event_data, '$.page') FROM user_events WHERE user_id IS NOT NULL "
        "AND \"timestamp\" IS NOT NULL AND json_type(event_data) = 'OBJECT' AND json_type(event_data, '$.page') = 'VARCHAR'"
    ).fetchall()]
    want = pagerank(nodes, edges)
    got = {r.page: r.rank for r in PA.run_page_transition_rank(spark, d).collect()}
    assert set(got) == set(want)
    assert all(abs(got[p] - want[p]) < 1e-8 for p in want)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_evaluates_its_edges_once(spark):
    """They may come from a scan of all events; this graph is made up for the test."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    weights = {("a", "b"): 1.0, ("b", "a"): 2.0, ("b", "c"): 1.0}
    schema = "src string, dst string, weight double"
    edges = spark.createDataFrame([(*ends, weight) for ends, weight in weights.items()], schema).mapInPandas(counted, schema)
    got = {r.page: r["rank"] for r in graph.pagerank(spark.createDataFrame([("a",), ("b",), ("c",)], "page string"), edges).collect()}
    assert read.value == len(weights)
    assert got == pytest.approx(pagerank(["a", "b", "c"], weights), abs=1e-8)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_last_value(spark, scale):
    d = _dir(scale)
    f = PA.run_sales_forecast(spark, d)
    sales = spark.read.parquet(f"{d}/sales_data.parquet").where("product IS NOT NULL AND amount IS NOT NULL")
    june = sales.where("year = 2024 AND month = 6").groupBy("product").agg(F.sum("amount").alias("june"))
    j = f.join(june, "product", "left").fillna(0.0, ["june"])
    model = j.agg(F.sum(F.abs(F.col("forecast") - F.col("actual")))).first()[0]
    naive = j.agg(F.sum(F.abs(F.col("june") - F.col("actual")))).first()[0]
    assert f.count() == 60 and model <= naive


def test_failure_classifier(spark):
    scored = PA.run_app_failure_classifier(spark, _dir("sf0.1"))
    probs = [r.failure_probability for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
    assert area_under_roc(scored) >= 0.70


def test_user_segments_cover_every_user(spark):
    d = _dir("sf0.01")
    seg = PA.run_user_segments(spark, d)
    users = spark.read.parquet(f"{d}/user_events.parquet").where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    assert seg.count() == users.select("user_id").distinct().count()
    assert seg.select("segment").distinct().count() > 1
