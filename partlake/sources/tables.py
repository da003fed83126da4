"""Warehouse extracts: one Parquet dataset per table under a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<source_dir>/<name>.parquet``.

    The read is lazy; later filters and projections are pushed into the
    Parquet scan by Catalyst.
    """
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
