"""Load files into the partitions of a table.

``load_partition`` loads one file or folder into one partition.  It checks the
request before any write (table, spec, source), parses the lines by the columns
that the catalog declares, adds the partition keys as typed constants and appends
to or overwrites exactly that partition, then reports the partition's total.

``load_files`` loads any number of files at once, each into the partition that its
rows name: one job reads and parses them all and one job writes them.

Spark's commit protocol stages the written files and moves them into place only on
success; the source files are never moved or removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partlake import session as S
from partlake.catalog import Warehouse
from partlake.functions.spec import parse_spec, stored_key_text, typed_key
from partlake.plans.warehouse import parse_for_table, partition_counts
from partlake.sources.files import read_text_lines
from partlake.sources.landing import parse_event_lines, parse_sales_lines, raw_log_lines

READERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sales": parse_sales_lines,
    "events": parse_event_lines,
    "raw": raw_log_lines,
}
SOURCE_TYPES = ("local", "hdfs", "s3")


class LoadError(ValueError):
    """A load request refused before any write, or failed on bad rows."""


def _spec_dict(wh: Warehouse, table: str, database: str, spec) -> dict[str, str]:
    if isinstance(spec, str):
        spec = parse_spec(spec, wh.partition_columns(table, database), ",")
    return wh.key_values(table, spec, database)


def partition_row_count(wh: Warehouse, table: str, spec: dict, database: str = "default") -> int:
    """Rows now in one partition (the total, not what the last load added)."""
    return int(wh.partition(table, spec, database).count())


def load_partition(
    wh: Warehouse,
    table: str,
    source,
    spec,
    database: str = "default",
    source_type: str = "local",
    mode: str = "append",
    create_partition: bool = False,
    reader: str | Callable[[DataFrame], DataFrame] | None = None,
    on_error: str = "fail",
) -> int:
    """Load ``source`` into the partition ``spec`` of a table; returns its new total.

    ``source`` is a file or folder path (every file under a folder is read)
    or a DataFrame of ``path, line_no, line``.  Lines are read as
    :func:`partlake.plans.warehouse.parse_for_table` does, or by ``reader``.
    ``mode`` is ``append`` or ``overwrite``; an overwrite replaces that
    partition only.  With ``on_error="fail"`` a bad line aborts the load before
    anything is written; with ``"null"`` bad fields are stored as null.
    """
    spark = wh.spark
    if mode not in ("append", "overwrite"):
        raise LoadError(f"mode must be append or overwrite, not {mode!r}")
    if (source_type or "local") not in SOURCE_TYPES:
        raise LoadError(f"unknown source type {source_type!r}")
    if not wh.table_exists(table, database):
        raise LoadError(f"no table {database}.{table}")
    try:
        values = _spec_dict(wh, table, database, spec)
    except ValueError as exc:
        raise LoadError(str(exc)) from exc
    if isinstance(source, str):
        if not S.path_exists(spark, source):
            raise LoadError(f"no such source {source}")
        lines = read_text_lines(spark, source)
    else:
        lines = source
    if reader is None:
        parsed = parse_for_table(wh, lines, table, database)
    else:
        parsed = (READERS[reader] if isinstance(reader, str) else reader)(lines)
    if "bad" in parsed.columns:
        if on_error == "fail" and parsed.where("bad").limit(1).count():
            raise LoadError("bad lines in the source; nothing was written")
        parsed = parsed.drop("bad")
    if create_partition:
        wh.add_partition(table, values, database, if_not_exists=True)
    types = dict(wh.partition_columns(table, database))
    rows = parsed.select("*", *[typed_key(v, types[k]).alias(k) for k, v in values.items()])
    if mode == "overwrite" and not rows.limit(1).count():
        wh.truncate_partition(table, values, database)
    else:
        wh.insert(rows, table, database, overwrite=(mode == "overwrite"), lenient=(on_error == "null"))
    return partition_row_count(wh, table, values, database)


def load_files(wh: Warehouse, table: str, lines: DataFrame, database: str = "default",
               on_error: str = "null") -> DataFrame:
    """Append many files at once, each to the partition that its lines name.

    ``lines`` has ``path, line_no, line`` and a column for every partition key.  Returns a row
    for each path and partition: ``path``, ``partition``, ``status`` (``loaded``, or
    ``refused`` with ``on_error="fail"`` if the file has a bad line), ``rows_added``,
    ``bad_lines`` and ``partition_rows``, what the partition held once this file was in.
    Files count as loaded in the order of their paths; the totals come from the table.
    """
    keys = wh.partition_columns(table, database)
    partition = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), stored_key_text(k, t)) for k, t in keys])
    parsed = parse_for_table(wh, lines.withColumns({k: F.col(k).cast(t) for k, t in keys}), table, database)
    if "bad" not in parsed.columns:
        parsed = parsed.withColumn("bad", F.lit(False))
    S.ensure_checkpoint_dir(wh.spark)
    files = parsed.groupBy("path", partition.alias("partition")).agg(
        F.count("*").alias("_rows"), F.count_if("bad").alias("bad_lines")).checkpoint()
    refused = files.where("bad_lines > 0").select("path").distinct() if on_error == "fail" else files.limit(0).select("path")
    wh.insert(parsed.join(refused, "path", "left_anti"), table, database, lenient=True)
    held = partition_counts(wh, database, table).select("partition", F.col("row_count").alias("_held"))
    known = files.join(refused.withColumn("_refused", F.lit(True)), "path", "left").withColumn(
        "rows_added", F.when(F.col("_refused"), 0).otherwise(F.col("_rows")))
    later = Window.partitionBy("partition").orderBy(F.col("path").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return known.join(held, "partition", "left").select(
        "path", "partition", F.when(F.col("_refused"), "refused").otherwise("loaded").alias("status"), "rows_added", "bad_lines",
        (F.coalesce("_held", F.lit(0)) - F.coalesce(F.sum("rows_added").over(later), F.lit(0))).alias("partition_rows"))
