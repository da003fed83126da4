"""Partition maintenance: dynamic inserts, statistics, bucketing, compaction
and removal of rows loaded twice.

All rewrites use dynamic partition overwrite, which replaces exactly the
partitions present in the written rows and leaves every other partition
untouched; Spark stages the new files and swaps partitions only when the
job commits, so a failed rewrite keeps the old rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlake import session as S
from partlake.catalog import Warehouse


def insert_dynamic(wh: Warehouse, df: DataFrame, table: str, database: str = "default",
                   overwrite: bool = True, keep_listed: bool = True) -> None:
    """Route each row to the partition its own key columns name.

    With ``overwrite`` the partitions that receive rows are replaced.  With
    ``keep_listed`` the partitions of the table that held rows before but
    receive none are emptied and stay listed, so rows moved out of a
    partition are not left behind in it.
    """
    keys = [n for n, _ in wh.partition_columns(table, database)]
    if overwrite and keep_listed:
        S.ensure_checkpoint_dir(wh.spark)
        # Fix the incoming rows before the table changes under them.
        df = df.checkpoint(eager=True)
        before = wh.table(table, database).select(*keys).distinct()
        after = df.select(*keys).distinct()
        left_empty = before.join(after, keys, "left_anti").collect()
    else:
        left_empty = []
    wh.insert(df, table, database, overwrite=overwrite)
    # Partition lists are catalog metadata; each emptied partition is one DDL statement.
    for r in left_empty:
        wh.truncate_partition(table, r.asDict(), database)


def partition_stats(wh: Warehouse, table: str, database: str = "default") -> DataFrame:
    """Rows, files and bytes per partition; refreshes the catalog statistics.

    Counts come from the scan's file metadata columns, so the work is one
    aggregation over the table, with no file listing on the driver.
    Partition-level row counts are recorded in the catalog with
    ``ANALYZE TABLE ... PARTITION ... COMPUTE STATISTICS``.
    """
    keys = [n for n, _ in wh.partition_columns(table, database)]
    per_file = (
        wh.table(table, database)
        .select(*keys, F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_b"))
        .groupBy(*keys, "_f", "_b")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    stats = per_file.groupBy(*keys).agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("_b").alias("total_bytes"),
    )
    part = ", ".join(f"`{k}`" for k in keys)
    wh.spark.sql(f"ANALYZE TABLE {wh.qualified(table, database)} PARTITION ({part}) COMPUTE STATISTICS")
    return stats


def write_bucketed(df: DataFrame, table: str, partition_by: list[str], bucket_cols: list[str],
                   buckets: int, format: str = "parquet") -> None:
    """Write a table partitioned by ``partition_by`` and hash-bucketed on
    ``bucket_cols`` so that grouping or joining on them needs no shuffle.

    Rows with equal bucket keys share a bucket file in each partition (one
    hot key fills one bucket per partition).  Uses Spark's own bucket layout.

    Rows are rebalanced by (bucket number, partition values), the bucket
    number being the one the writer assigns (``pmod(hash(cols), n)``): a
    bucket file of a partition is written by one task, a hot key's rows are
    spread over as many tasks as it has partitions, and adaptive execution
    still splits an oversized (bucket, partition) group or packs small ones.
    """
    bucket_id = F.pmod(F.hash(*[F.col(c) for c in bucket_cols]), F.lit(buckets))
    (
        df.withColumn("_bucket", bucket_id)
        .hint("rebalance", "_bucket", *partition_by)
        .drop("_bucket")
        .write.format(format)
        .partitionBy(*partition_by)
        .bucketBy(buckets, *bucket_cols)
        .sortBy(*bucket_cols)
        .saveAsTable(table)
    )


class CompactionLock:
    """One compaction writer per table: a marker file created atomically in
    the table folder, removed when the compaction ends."""

    def __init__(self, wh: Warehouse, table: str, database: str):
        self.spark = wh.spark
        self.path = wh.table_info(table, database).location.rstrip("/") + "/_compaction.lock"

    def __enter__(self):
        fs, hpath = S._fs_and_path(self.spark, self.path)
        if not fs.createNewFile(hpath):
            raise RuntimeError(f"another compaction holds {self.path}")
        return self

    def __exit__(self, *exc):
        fs, hpath = S._fs_and_path(self.spark, self.path)
        fs.delete(hpath, False)
        return False


def compact_partitions(wh: Warehouse, table: str, database: str = "default", spec: dict | None = None,
                       target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite each partition's small files into few files with the same rows.

    Only partitions matching ``spec`` (all when ``None``) are read and
    rewritten; the rebalance hint sized by ``target_file_bytes`` packs each
    partition into files of about that size, splitting a large partition
    over several tasks.  Returns the files per partition before and after.
    """
    spark = wh.spark
    keys = [n for n, _ in wh.partition_columns(table, database)]
    src = wh.table(table, database)
    if spec:
        for k, v in spec.items():
            src = src.where(F.col(k) == F.lit(v))
    before = src.select(*keys, F.col("_metadata.file_path").alias("_f")).groupBy(*keys).agg(
        F.countDistinct("_f").alias("files_before")
    )
    before = before.collect()
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
    with CompactionLock(wh, table, database):
        S.ensure_checkpoint_dir(spark)
        rows = src.checkpoint(eager=True)
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_file_bytes))
        try:
            wh.insert(rows, table, database, overwrite=True)
        finally:
            if old is None:
                spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
            else:
                spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    return spark.createDataFrame([tuple(r) for r in before], [*keys, "files_before"]) if before else None


def dedup_partitions(wh: Warehouse, table: str, database: str = "default") -> list[dict]:
    """Remove exact copies (all columns equal, nulls equal) from a table.

    Only partitions that hold copies are rewritten, each with one copy of
    every distinct row; the others are not touched.  Returns the specs of
    the rewritten partitions.
    """
    keys = [n for n, _ in wh.partition_columns(table, database)]
    tbl = wh.table(table, database)
    cols = tbl.columns
    dirty = (
        tbl.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select(*keys).distinct()
    )
    S.ensure_checkpoint_dir(wh.spark)
    fixed = tbl.join(dirty, keys, "left_semi").dropDuplicates().checkpoint(eager=True)
    touched = [r.asDict() for r in fixed.select(*keys).distinct().collect()]
    if touched:
        wh.insert(fixed, table, database, overwrite=True)
    return touched
