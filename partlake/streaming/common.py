"""Stream plumbing shared by the streaming jobs: sources, checkpoints, drains."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlake import session as S
from partlake.catalog import Warehouse


def extract_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read the extract ``<source_dir>/<name>.parquet``, a file or a folder, as a file stream."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if S.is_directory(spark, path):
        return folder_stream(spark, path, schema, max_files)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    """Read every Parquet file arriving under ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def checkpoint_dir(spark: SparkSession, label: str) -> str:
    return S.new_work_dir(spark, f"stream-{label}") + "/checkpoint"


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")


def fresh_table(wh: Warehouse, table: str, session: SparkSession | None = None) -> DataFrame:
    """``table`` as it is now: streams write in a session of their own, and others keep old file listings."""
    session = session or wh.spark
    session.catalog.refreshTable(wh.qualified(table))
    return session.table(wh.qualified(table))


def merge_once(wh: Warehouse, table: str, partition: str, rows: DataFrame, merge: Callable[[DataFrame], DataFrame],
               batch: str) -> None:
    """Merge ``rows`` into the partitions of ``table`` that they fall in, once for each ``batch``.

    ``merge`` takes stored and new rows together and returns them merged.  The column
    ``batch`` of a partition names the last batch merged into it; when that one is
    replayed after a stop, only partitions that it had not reached are written.
    """
    S.ensure_checkpoint_dir(wh.spark)
    rows = rows.checkpoint(eager=True)
    stored = fresh_table(wh, table, rows.sparkSession)
    done = stored.where(F.col("batch") == batch).select(partition).distinct()
    new = rows.join(done, partition, "left_anti")
    old = stored.join(new.select(partition).distinct(), partition, "left_semi").select(*rows.columns)
    merged = merge(old.unionByName(new)).withColumn("batch", F.lit(batch))
    wh.insert(merged.checkpoint(eager=True), table, overwrite=True)
