"""Page transitions within sessions and their PageRank.

Transitions come from the ordered scan of each session's page views (in
hour buckets, see :mod:`partlake.operators.scan`) and are aggregated to
one weighted edge per page pair.  PageRank then iterates as DataFrame joins
over the edge table; the ranks are checkpointed to shared storage every few
rounds so lineage stays short and a lost executor costs those rounds.  Only
the change since the last checkpoint reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlake import session as S
from partlake.functions import json_object, json_string
from partlake.operators.events import BUCKET_SECONDS, session_events
from partlake.operators.scan import previous_value


def page_transitions(events: DataFrame) -> DataFrame:
    """``src, dst, weight``: consecutive distinct pages viewed within a session.

    Sessions are those of :func:`partlake.operators.events.user_sessions`
    over all of a user's events; page events are those whose payload is an
    object with a string ``page``, ordered by time, then page.
    """
    # Payloads are read before the events are shuffled, which then carry no more than the page.
    viewed = events.select("user_id", "timestamp", json_string(json_object("event_data"), "page").alias("page"))
    tagged = session_events(viewed)
    pages = tagged.where(F.col("page").isNotNull()).select(
        "user_id", "session_start", "timestamp", "page",
        F.floor(F.col("timestamp") / BUCKET_SECONDS).alias("_bucket"),
    )
    with_prev = previous_value(pages, ["user_id", "session_start"], "_bucket", ["timestamp", "page"], "page", "_prev")
    return (
        with_prev.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("page")))
        .groupBy(F.col("_prev").alias("src"), F.col("page").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300, check_every: int = 5) -> DataFrame:
    """PageRank of ``nodes`` (column ``page``) over weighted ``edges``.

    A page passes rank to its targets in proportion to edge weight; pages
    without outgoing edges spread theirs evenly over all pages.  What they
    spread is the same for every page, as is the share that damping leaves, so
    it only scales the ranks: they are found without it and then made to sum
    to 1.  ``check_every`` rounds are one job whose result is checkpointed;
    iteration stops once they change the ranks by less than ``tol`` in total.
    """
    spark = nodes.sparkSession
    S.ensure_checkpoint_dir(spark)
    nodes = nodes.select("page").distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    # Everything below reads the edges, which may come from a scan of all events.
    edges = edges.checkpoint(eager=True)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    share = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("_p")).checkpoint(eager=True)
    ranks = nodes.select("page", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    for _ in range(0, max_iter, check_every):
        previous = ranks
        for _ in range(check_every):
            passed = ranks.join(share, ranks.page == share.src).groupBy(F.col("dst").alias("page")).agg(
                F.sum(F.col("rank") * F.col("_p")).alias("_in"))
            ranks = nodes.join(passed, "page", "left").select(
                "page", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"))
        ranks = ranks.checkpoint(eager=True)
        change, total = ranks.join(previous.withColumnRenamed("rank", "_old"), "page").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))), F.sum("rank")).first()
        if change < tol * total:
            break
    return ranks.withColumn("rank", F.col("rank") / F.lit(total))
