"""Ordered scans over huge groups, split into buckets.

Sessionization, stack-trace grouping and page transitions need, for each
row, something about the rows before it in the same group (the previous
event of a user, the last timed line of a file).  A window partitioned by
the group alone sorts the whole group in one task, which fails when one
user or one file holds a large share of the table.

These helpers split each group into buckets of its ordering key (an hour
of events, a block of line numbers).  Each bucket is windowed on its own,
and what crosses a bucket boundary is carried by a small per-bucket table:
one row per (group, bucket), windowed per group.  The result is exactly
the same as the single-window form, but no task holds more than one
bucket of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _carry(df: DataFrame, keys: list[str], bucket: str, value: Column, name: str) -> DataFrame:
    """Per (keys, bucket): the max of ``value`` over all earlier buckets."""
    per_bucket = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(*keys, bucket, F.max("_bmax").over(earlier).alias(name))


def previous_value(
    df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str, out: str
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the group in ``order``.

    ``bucket`` must never decrease as ``order`` increases.  Rows that tie
    on ``order`` see each other in an unspecified but consistent order.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    if order == [value]:
        # The carried value is the order key itself: plain max and lag.
        carry = _carry(df, keys, bucket, F.col(value), "_prev_bucket")
        joined = df.join(carry, [*keys, bucket])
        return joined.withColumn(out, F.coalesce(F.lag(value).over(w), F.col("_prev_bucket"))).drop("_prev_bucket")
    packed = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    carry = _carry(df, keys, bucket, packed, "_prev_bucket")
    joined = df.join(carry, [*keys, bucket])
    return joined.withColumn(
        out, F.coalesce(F.lag(packed).over(w), F.col("_prev_bucket")).getField("_v")
    ).drop("_prev_bucket")


def running_max(
    df: DataFrame, keys: list[str], bucket: str, order: str, value: str, out: str
) -> DataFrame:
    """Add ``out``: the max of ``value`` over rows of the group with ``order``
    at most this row's (ties included).  Nulls are ignored.

    Used to carry the last marker forward: when ``value`` is the order key
    of marker rows and null elsewhere, ``out`` is the latest marker so far.
    """
    carry = _carry(df, keys, bucket, F.col(value), "_prev_bucket")
    w = (
        Window.partitionBy(*keys, bucket)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = df.join(carry, [*keys, bucket])
    return joined.withColumn(
        out, F.greatest(F.max(value).over(w), F.col("_prev_bucket"))
    ).drop("_prev_bucket")
