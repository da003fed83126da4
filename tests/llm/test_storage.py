"""Intermediate tables and what they leave on disk."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from partlake.llm.storage import CLEANUP, discard, stored


def shuffle_files(spark) -> set[str]:
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for folder in disk.localDirsString() for _, _, names in os.walk(folder)
            for name in names if name.startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP, "false")
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "counts")
    # Spark deletes them in the background.
    until = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(CLEANUP) == setting
    assert {row["rest"]: row["count"] for row in table.collect()} == {rest: 143 if rest < 6 else 142 for rest in range(7)}
    discard(table)
