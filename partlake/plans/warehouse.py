"""Catalog-driven warehouse jobs: definitions, partitions and load requests.

``create_tables_from_definitions`` builds the tables a definitions table
describes.  ``register_partitions`` adds hand-registered partitions.
``preflight`` checks load requests against the catalog and the landing area
before anything is written, and ``replay_load_requests`` applies the
accepted ones.

Definitions and catalog DDL are metadata and run on the Spark driver; all
row data (landing lines, parsed rows, counts) stays in DataFrames.  The
replay computes every request's effect with windows per (table,
partition) and then writes each table once -- an overwrite for partitions
that some request overwrote, an append for the rest -- instead of running
one write job per request.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from partlake import session as S
from partlake.catalog import UTC, Warehouse, parse_columns, quote_ident, settings, sql_literal
from partlake.functions.spec import CONVERTIBLE_TYPES, spec_text_column, spec_values, stored_key_text
from partlake.sources import read_source
from partlake.sources.landing import parse_declared_lines, parse_event_lines, raw_log_lines

SOURCE_TYPES = ["local", "hdfs", "s3"]


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse with an empty namespace and its own storage folder."""
    return Warehouse(spark, prefix=S.unique_name(label) + "_", location_root=S.new_work_dir(spark, label))


# -- table definitions ---------------------------------------------------------
#: Columns that hold ids: files carry 64-bit ones even where a definition says int.
ID_COLUMNS = ("id", "user_id")


def with_wide_ids(columns: str) -> StructType:
    """A column list in which int ids are bigint."""
    return StructType([
        StructField(f.name, LongType() if f.name.lower() in ID_COLUMNS and isinstance(f.dataType, IntegerType) else f.dataType)
        for f in parse_columns(columns).fields])


def create_tables_from_definitions(wh: Warehouse, defs: DataFrame, wide_ids: bool = False) -> DataFrame:
    """Create every valid definition in ``def_id`` order; with ``wide_ids`` int ids are stored as bigint.

    A definition is valid with a non-empty name, a format of parquet, orc or
    textfile (trimmed, any case) and non-empty column and key lists of
    types Spark accepts.  An existing table is replaced only when the
    definition asks for it.  Everything is checked before a table is
    dropped, so a rejected definition changes nothing.  Returns
    ``def_id, database_name, table_name, status``.
    """
    # Definitions are catalog metadata: a handful of rows, read on the driver.
    rows = defs.orderBy("def_id").collect()
    out = []
    for r in rows:
        db = (r.database_name or "default").strip().lower()
        name = (r.table_name or "").strip().lower()
        try:
            status = wh.create_partitioned_table(
                name, with_wide_ids(r.columns) if wide_ids else r.columns, r.partition_columns, database=db, format=r.format or "",
                location=r.location, replace=bool(r.replace_existing), comment=r.comment,
                properties={k: str(v) for k, v in (("created_by", r.created_by), ("created_at", r.created_at))
                            if v is not None} or None,
            )
            wh.describe_table(name, db)
            wh.list_partitions(name, db).count()
        except (ValueError, AnalysisException):
            # A refusal (bad name, format, columns, or an existing table) rejects it.
            status = "rejected"
        out.append((int(r.def_id), db, name, status))
    return wh.spark.createDataFrame(out, "def_id bigint, database_name string, table_name string, status string")


def created_tables(results: DataFrame) -> list[tuple[str, str]]:
    """(database, table) pairs left in the catalog by a definitions run."""
    seen = {}
    for r in results.where(F.col("status") != "rejected").orderBy("def_id").collect():
        seen[(r.database_name, r.table_name)] = True
    return list(seen)


def table_keys_frame(wh: Warehouse, tables: list[tuple[str, str]]) -> DataFrame:
    """``database_name, table_name, keys`` (array of name/type structs in key order)."""
    rows = []
    for db, t in tables:
        keys = [{"name": n, "type": ty} for n, ty in wh.partition_columns(t, db)]
        rows.append((db, t, keys))
    return wh.spark.createDataFrame(
        rows, "database_name string, table_name string, keys array<struct<name:string,type:string>>"
    )


def key_types(wh: Warehouse, tables: list[tuple[str, str]]) -> list[str]:
    """The types of all partition keys of ``tables``."""
    return sorted({ty for db, t in tables for _, ty in wh.partition_columns(t, db)} | set(CONVERTIBLE_TYPES))


def describe_tables(wh: Warehouse, tables: list[tuple[str, str]]) -> DataFrame:
    frames = [wh.describe_table(t, db) for db, t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def list_tables(wh: Warehouse, databases: list[str], pattern: str = "*") -> DataFrame:
    frames = [wh.list_tables(db, pattern) for db in databases if wh.database_exists(db)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- partitions -------------------------------------------------------------
def _add_partitions(wh: Warehouse, added: DataFrame) -> None:
    """Register partitions given as rows of ``database_name, table_name, _vals``."""
    # Only the distinct new partitions reach the driver, as DDL must.
    by_table: dict[tuple[str, str], list] = {}
    for r in added.select("database_name", "table_name", "_vals").distinct().collect():
        by_table.setdefault((r.database_name, r.table_name), []).append(list(r._vals))
    for (db, t), specs in by_table.items():
        keys = wh.partition_columns(t, db)
        clauses = []
        for vals in specs:
            parts = ", ".join(f"{quote_ident(n)} = {sql_literal(v, ty)}" for (n, ty), v in zip(keys, vals))
            clauses.append(f"PARTITION ({parts})")
        with settings(wh.spark, UTC):
            wh.spark.sql(f"ALTER TABLE {wh.qualified(t, db)} ADD IF NOT EXISTS " + " ".join(clauses))


def register_partitions(wh: Warehouse, registry: DataFrame, tables: list[tuple[str, str]]) -> DataFrame:
    """Add hand-registered partitions, each at most once however it is spelled.

    Entries apply in ``added_at``, then ``reg_id`` order.  Returns
    ``reg_id, partition, status`` with status ``added``, ``exists`` (already
    added, if-not-exists given), ``error`` (already added without it) or
    ``invalid``.
    """
    keys = table_keys_frame(wh, tables)
    reg = registry.select(
        "reg_id", "partition_spec", "if_not_exists", "added_at",
        F.lower(F.trim(F.coalesce("database_name", F.lit("default")))).alias("database_name"),
        F.lower(F.trim("table_name")).alias("table_name"),
    ).join(keys, ["database_name", "table_name"], "left")
    vals = spec_values(F.col("partition_spec"), F.col("keys"), "/", key_types(wh, tables))
    reg = reg.withColumn("_vals", vals).withColumn("partition", spec_text_column(F.col("keys"), F.col("_vals")))
    w = Window.partitionBy("database_name", "table_name", "partition").orderBy("added_at", "reg_id")
    status = (
        F.when(F.col("partition").isNull(), "invalid")
        .when(F.row_number().over(w) == 1, "added")
        .when(F.col("if_not_exists"), "exists")
        .otherwise("error")
    )
    result = reg.withColumn("status", status).cache()
    _add_partitions(wh, result.where(F.col("status") == "added"))
    out = result.select("reg_id", "partition", "status")
    return out


def partition_counts(wh: Warehouse, db: str, table: str) -> DataFrame:
    """Every partition of a table with its row count, empty ones at 0."""
    keys = [n for n, _ in wh.partition_columns(table, db)]
    parts = wh.list_partitions(table, db)
    text = F.concat_ws("/", *[
        F.concat(F.lit(k + "="), stored_key_text(k, t)) for k, t in wh.partition_columns(table, db)])
    counts = wh.table(table, db).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).select(
        text.alias("partition"), "row_count"
    )
    # The catalog lists special characters of a value as %XX.
    listed = F.url_decode(F.replace("partition", F.lit("+"), F.lit("%2B")))
    return parts.select(listed.alias("partition")).join(counts, "partition", "left").select(
        F.lit(table).alias("table_name"), "partition", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


# -- load requests ----------------------------------------------------------
def landing_locations(landing_lines: DataFrame) -> DataFrame:
    """``location, path``: every landing file under each of its folders and itself."""
    files = landing_lines.select("path").distinct()
    parts = F.split(F.col("path"), "/")
    prefixes = F.transform(
        F.sequence(F.lit(2), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/")
    )
    return files.select(F.explode(prefixes).alias("location"), "path")


def _checked_requests(wh: Warehouse, requests: DataFrame, landing_lines: DataFrame,
                      tables: list[tuple[str, str]]) -> DataFrame:
    keys = table_keys_frame(wh, tables)
    locations = landing_locations(landing_lines).select("location").distinct().withColumn("_found", F.lit(True))
    req = requests.select(
        "request_id", "source_path", "partition_spec", "overwrite", "create_partition", "requested_at",
        F.lower(F.trim(F.coalesce("database_name", F.lit("default")))).alias("database_name"),
        F.lower(F.trim("table_name")).alias("table_name"),
        F.lower(F.trim(F.coalesce("source_type", F.lit("local")))).alias("_src"),
    )
    req = req.join(keys, ["database_name", "table_name"], "left").join(
        locations, req.source_path == locations.location, "left"
    )
    vals = spec_values(F.col("partition_spec"), F.col("keys"), ",", key_types(wh, tables))
    req = req.withColumn("_vals", vals)
    reason = (
        F.when(F.col("table_name").isNull() | F.col("keys").isNull(), "no_table")
        .when(~F.col("_src").isin(SOURCE_TYPES), "bad_source")
        .when(F.col("_found").isNull(), "missing_path")
        .when(F.col("_vals").isNull(), "bad_spec")
    )
    return req.select(
        "request_id", "database_name", "table_name", "source_path", "create_partition", "requested_at",
        "keys", "_vals",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(F.col("overwrite"), "overwrite").otherwise("append").alias("mode"),
        F.when(reason.isNull(), spec_text_column(F.col("keys"), F.col("_vals"))).alias("partition"),
    )


def preflight(wh: Warehouse, requests: DataFrame, landing_lines: DataFrame,
              tables: list[tuple[str, str]]) -> DataFrame:
    """Check load requests before any write: ``request_id, accepted, reason, mode, partition``.

    Checks in order: the table exists (``no_table``), the source type is
    local, hdfs or s3 (``bad_source``), the source is a landing file or a
    folder holding one (``missing_path``), the spec names exactly the
    table's keys with convertible values (``bad_spec``).
    """
    return _checked_requests(wh, requests, landing_lines, tables).select(
        "request_id", "accepted", "reason", "mode", "partition"
    )


def partition_lineage(wh: Warehouse, requests: DataFrame, landing_lines: DataFrame,
                      tables: list[tuple[str, str]]) -> DataFrame:
    """Which landing files each partition's rows come from once all accepted requests have applied.

    One row per table, partition and file with the number of ``copies`` that the partition
    holds and the last request that added one.  An append adds every file under its source
    once more; an overwrite first removes what the partition held.
    """
    place = ["database_name", "table_name", "partition"]
    accepted = _checked_requests(wh, requests, landing_lines, tables).where("accepted").select(
        *place, "source_path", "mode", F.struct("requested_at", "request_id").alias("_turn"))
    # The last overwrite of each partition is found by a plain maximum, not by sorting its requests.
    cleared = accepted.where("mode = 'overwrite'").groupBy(*place).agg(F.max("_turn").alias("_cleared"))
    kept = accepted.join(cleared, place, "left").where("_cleared is null or _turn >= _cleared")
    files = landing_locations(landing_lines)
    return kept.join(files, F.col("source_path") == F.col("location")).groupBy(*place, "path").agg(
        F.count("*").alias("copies"), F.max("_turn").getField("request_id").alias("last_request_id"))


#: Tables whose files are no plain CSV, and how their lines are read.
LINE_READERS = {"user_events": parse_event_lines, "logs": raw_log_lines}


def parse_for_table(wh: Warehouse, lines: DataFrame, table: str, database: str = "default") -> DataFrame:
    """Landing lines as rows of a table, with ``bad`` where its files have such lines.

    Event files carry unquoted JSON and log files whole lines; every other table's files are
    CSV, bound by position to the columns that the catalog declares.
    """
    name = table.strip().lower()
    if name in LINE_READERS:
        return LINE_READERS[name](lines)
    return parse_declared_lines(lines, wh.table_info(table, database).data_columns)


def replay_load_requests(
    wh: Warehouse,
    requests: DataFrame,
    landing_lines: DataFrame,
    tables: list[tuple[str, str]],
    log_table: str | None = None,
) -> DataFrame:
    """Apply accepted load requests in ``requested_at``, ``request_id`` order.

    Each request reads its file or every file under its folder, parsed by
    the target table's rules (bad fields become null), and appends to or
    overwrites one partition.  Returns ``request_id, status, rows_added,
    partition_rows`` where ``partition_rows`` is the partition's total right
    after that request.

    Requests already recorded in ``log_table`` (a ``database.table`` name)
    are skipped, so a rerun after a failure does not load them twice.  Each
    table write is journaled first with the partition totals it must leave;
    a rerun that finds those totals in place records the batch as loaded
    instead of writing it again, which covers a failure between a write's
    commit and its log entry.
    """
    spark = wh.spark
    journal = _journal_name(log_table) if log_table else None
    if journal and spark.catalog.tableExists(journal):
        _recover_journaled(wh, journal, log_table)
    checked = _checked_requests(wh, requests, landing_lines, tables)
    if log_table and spark.catalog.tableExists(log_table):
        checked = checked.join(spark.table(log_table).select("request_id"), "request_id", "left_anti")
    S.ensure_checkpoint_dir(spark)
    # Everything is decided from the tables as they are before the first write.
    checked = checked.checkpoint(eager=True)
    accepted = checked.where("accepted")
    files = landing_locations(landing_lines)
    req_lines = (
        accepted.select("request_id", "database_name", "table_name", "source_path")
        .join(files, F.col("source_path") == F.col("location"))
        .select("request_id", "database_name", "table_name", "path")
        .join(landing_lines, "path")
    )
    # Only tables that receive requests are read and written; the list is catalog-sized.
    targets = [(r.database_name, r.table_name) for r in accepted.select("database_name", "table_name").distinct().collect()]
    parsed: dict[tuple[str, str], DataFrame] = {}
    added = spark.createDataFrame([], "request_id bigint, rows_added bigint")
    for db, t in targets:
        mine = req_lines.where((F.col("database_name") == db) & (F.col("table_name") == t)).drop(
            "database_name", "table_name"
        )
        rows = parse_for_table(wh, mine, t, db).drop("bad")
        parsed[(db, t)] = rows
        n = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows_added"))
        added = added.unionByName(n)
    # Partition totals before the replay, per target table.
    base = None
    for db, t in targets:
        counts = partition_counts(wh, db, t).select(
            F.lit(db).alias("database_name"), F.lit(t).alias("table_name"), "partition",
            F.col("row_count").alias("_base"),
        )
        base = counts if base is None else base.unionByName(counts)
    if base is None:
        base = spark.createDataFrame([], "database_name string, table_name string, partition string, _base bigint")
    order = ["requested_at", "request_id"]
    plan = (
        accepted.join(added, "request_id", "left")
        .withColumn("rows_added", F.coalesce("rows_added", F.lit(0)).cast("bigint"))
        .join(base, ["database_name", "table_name", "partition"], "left")
    )
    part = Window.partitionBy("database_name", "table_name", "partition")
    upto = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum("rows_added").over(upto)
    ow_base = F.when(F.col("mode") == "overwrite", running - F.col("rows_added"))
    plan = plan.withColumn("_run", running).withColumn("_ow", F.max(ow_base).over(upto))
    plan = plan.withColumn(
        "partition_rows",
        F.when(F.col("_ow").isNotNull(), F.col("_run") - F.col("_ow")).otherwise(
            F.coalesce("_base", F.lit(0)) + F.col("_run")
        ),
    )
    # The last overwrite of each partition decides which rows survive.
    pos = F.row_number().over(part.orderBy(*order))
    plan = plan.withColumn("_pos", pos).withColumn(
        "_last_ow", F.max(F.when(F.col("mode") == "overwrite", F.col("_pos"))).over(part)
    ).checkpoint(eager=True)
    survivors = plan.select(
        "request_id", "database_name", "table_name", "partition", "_vals", "create_partition",
        F.col("_last_ow").isNotNull().alias("_overwritten"),
        (F.col("_last_ow").isNull() | (F.col("_pos") >= F.col("_last_ow"))).alias("_keep"),
    )
    # Rows each table receives, split by overwrite and append: a few numbers.
    volume = {
        (r.database_name, r.table_name, r._overwritten): r._rows
        for r in survivors.join(plan.select("request_id", "rows_added"), "request_id")
        .where("_keep").groupBy("database_name", "table_name", "_overwritten")
        .agg(F.sum("rows_added").alias("_rows")).collect()
    }
    result = checked.join(
        plan.select("request_id", "rows_added", "partition_rows", "_pos", F.col("_last_ow").isNotNull().alias("_ow")),
        "request_id", "left",
    ).select(
        "request_id",
        F.when(F.col("accepted"), "loaded").otherwise("rejected").alias("status"),
        F.when(F.col("accepted"), F.coalesce("rows_added", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_added"),
        F.when(F.col("accepted"), F.col("partition_rows")).cast("bigint").alias("partition_rows"),
        "database_name", "table_name", "partition", "mode", "requested_at", "reason", "_pos", "_ow",
    )
    if journal and spark.catalog.tableExists(journal):
        # Overwrite batches journaled by an interrupted run are written again
        # (the same rows), but report the totals that run computed: a load
        # before the overwrite was counted against the partition as it was.
        earlier = spark.table(journal).where(F.col("_kind") == "overwrite")
        first = Window.partitionBy("request_id").orderBy("_run_at")
        earlier = earlier.withColumn("_k", F.row_number().over(first)).where("_k = 1").select(
            "request_id", F.col("rows_added").alias("_j_added"), F.col("partition_rows").alias("_j_rows")
        )
        result = result.join(earlier, "request_id", "left").withColumn(
            "rows_added", F.coalesce("_j_added", "rows_added")
        ).withColumn("partition_rows", F.coalesce("_j_rows", "partition_rows")).drop("_j_added", "_j_rows")
    # The total each touched partition must hold once its table is written.
    last = Window.partitionBy("database_name", "table_name", "partition").orderBy(F.col("_pos").desc())
    result = result.withColumn("_expected", F.first("partition_rows").over(last)).checkpoint(eager=True)
    log_cols = ["request_id", "status", "rows_added", "partition_rows", "database_name", "table_name",
                "partition", "mode", "requested_at", "reason"]
    if journal:
        # Journal every write batch (table and kind) before the first write.
        run = uuid.uuid4().hex
        result.where(F.col("status") == "loaded").select(
            *log_cols, "_expected",
            F.concat_ws("/", F.lit(run), "database_name", "table_name", F.col("_ow").cast("string")).alias("_batch"),
            F.when(F.col("_ow"), "overwrite").otherwise("append").alias("_kind"),
            F.current_timestamp().alias("_run_at"),
        ).write.mode("append").saveAsTable(journal)
    for db, t in targets:
        mine = survivors.where((F.col("database_name") == db) & (F.col("table_name") == t))
        asked = mine.where("create_partition")
        if asked.limit(1).count():
            _add_partitions(wh, asked)
        keys = [n for n, _ in wh.partition_columns(t, db)]
        rows = parsed[(db, t)].join(mine.where("_keep"), "request_id").select(
            "*", *[F.get(F.col("_vals"), i).alias(k) for i, k in enumerate(keys)]
        )
        over = rows.where("_overwritten")
        if volume.get((db, t, True)):
            wh.insert(over, t, db, overwrite=True, lenient=True)
        # Overwritten partitions whose surviving requests hold no rows end empty but listed.
        emptied = (
            mine.where("_overwritten").groupBy("partition", "_vals").agg(F.count(F.lit(1)).alias("_n"))
            .join(over.select("partition").distinct(), "partition", "left_anti")
        )
        for r in emptied.collect():
            wh.truncate_partition(t, dict(zip(keys, r._vals)), db)
        if volume.get((db, t, False)):
            wh.insert(rows.where(~F.col("_overwritten")), t, db, overwrite=False, lenient=True)
        # The partition listing after the table's loads, as the loader reports it.
        wh.list_partitions(t, db).collect()
    if log_table:
        result.select(*log_cols).write.mode("append").saveAsTable(log_table)
        return spark.table(log_table).select("request_id", "status", "rows_added", "partition_rows")
    return result.select("request_id", "status", "rows_added", "partition_rows")


def _journal_name(log_table: str) -> str:
    return log_table[:-1] + "_journal`" if log_table.endswith("`") else log_table + "_journal"


def _recover_journaled(wh: Warehouse, journal: str, log_table: str) -> None:
    """Record journaled append batches whose writes are visibly in place as loaded.

    An append batch is in place when every partition it names holds exactly
    the total the batch was to leave (an append of rows always changes the
    total).  Other batches are left out of the log, so the rerun applies
    their requests again on the current rows; for overwrites that is safe,
    since writing the same partitions again gives the same rows.
    """
    spark = wh.spark
    pending = spark.table(journal).where(F.col("_kind") == "append")
    if spark.catalog.tableExists(log_table):
        pending = pending.join(spark.table(log_table).select("request_id"), "request_id", "left_anti")
    # Journaled batches are a few per table and run: catalog-sized.
    for b in pending.select("_batch", "database_name", "table_name").distinct().collect():
        mine = pending.where(F.col("_batch") == b._batch)
        want = mine.select("partition", "_expected").distinct()
        have = partition_counts(wh, b.database_name, b.table_name).select("partition", "row_count")
        mismatched = want.join(have, "partition", "left").where(
            ~F.coalesce(F.col("row_count"), F.lit(0)).eqNullSafe(F.col("_expected"))
        )
        if not mismatched.limit(1).count():
            mine.drop("_expected", "_batch", "_kind", "_run_at").write.mode("append").saveAsTable(log_table)


def load_history(spark: SparkSession, log_table: str) -> DataFrame:
    """Applied loads per table and partition in the order they ran.

    Read from the load log that :func:`replay_load_requests` keeps: each
    loaded request with its mode, rows added and the partition's total
    right after it.
    """
    return (
        spark.table(log_table).where(F.col("status") == "loaded")
        .select("database_name", "table_name", "partition", "requested_at", "request_id", "mode",
                "rows_added", "partition_rows")
        .orderBy("database_name", "table_name", "partition", "requested_at", "request_id")
    )


# -- jobs over an extract folder -----------------------------------------------
def _defs_and_tables(spark: SparkSession, source_dir: str, label: str, wide_ids: bool = False):
    wh = fresh_warehouse(spark, label)
    results = create_tables_from_definitions(wh, read_source(spark, source_dir, "table_defs"), wide_ids)
    return wh, results, created_tables(results)


def run_create_partitioned_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create every table the definitions describe; one status row per definition."""
    _, results, _ = _defs_and_tables(spark, source_dir, "create")
    return results


def run_describe_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of every table created from the definitions."""
    wh, _, tables = _defs_and_tables(spark, source_dir, "describe")
    return describe_tables(wh, tables)


def run_list_tables(spark: SparkSession, source_dir: str, pattern: str = "*sales*|user_*") -> DataFrame:
    """Tables of each database matching ``pattern`` (``*`` wildcards, ``|`` alternatives)."""
    wh, _, tables = _defs_and_tables(spark, source_dir, "tables")
    return list_tables(wh, sorted({db for db, _ in tables} | {"default"}), pattern)


def run_list_databases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Databases of the created tables, plus ``default``."""
    wh, _, _ = _defs_and_tables(spark, source_dir, "dbs")
    return wh.list_databases()


def run_register_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the hand-added partitions against the created tables."""
    wh, _, tables = _defs_and_tables(spark, source_dir, "register")
    return register_partitions(wh, read_source(spark, source_dir, "partition_registry"), tables)


def load_extract(wh: Warehouse, spark: SparkSession, source_dir: str, name: str, db: str) -> None:
    """Load an extract's rows as stored into the catalog table of the same name."""
    wh.insert(read_source(spark, source_dir, name), name, db, lenient=True)


def run_list_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partitions of the sales and events tables with row counts, registered ones included."""
    wh, _, tables = _defs_and_tables(spark, source_dir, "parts")
    load_extract(wh, spark, source_dir, "sales_data", "default")
    load_extract(wh, spark, source_dir, "user_events", "analytics")
    register_partitions(wh, read_source(spark, source_dir, "partition_registry"), tables).count()
    return partition_counts(wh, "default", "sales_data").unionByName(
        partition_counts(wh, "analytics", "user_events")
    )


def run_load_preflight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every load request before any write."""
    wh, _, tables = _defs_and_tables(spark, source_dir, "preflight")
    return preflight(
        wh, read_source(spark, source_dir, "load_requests"), read_source(spark, source_dir, "landing_lines"), tables
    )


def _replayed(spark: SparkSession, source_dir: str, label: str) -> tuple[DataFrame, str]:
    wh, _, tables = _defs_and_tables(spark, source_dir, label, wide_ids=True)
    load_extract(wh, spark, source_dir, "sales_data", "default")
    load_extract(wh, spark, source_dir, "user_events", "analytics")
    wh.create_database("ops")
    log = wh.qualified("load_log", "ops")
    out = replay_load_requests(
        wh, read_source(spark, source_dir, "load_requests"), read_source(spark, source_dir, "landing_lines"),
        tables, log_table=log,
    )
    return out, log


def run_load_requests_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all load requests into tables that start with the stored extracts."""
    return _replayed(spark, source_dir, "replay")[0]


def run_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The replayed loads in order per table and partition, from the load log."""
    return load_history(spark, _replayed(spark, source_dir, "history")[1])



def run_partition_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing files behind every partition after all load requests."""
    wh, _, tables = _defs_and_tables(spark, source_dir, "lineage")
    return partition_lineage(
        wh, read_source(spark, source_dir, "load_requests"), read_source(spark, source_dir, "landing_lines"), tables)


# -- single catalog operations over the definitions -------------------------------
def _definition_databases(spark: SparkSession, source_dir: str) -> list[str]:
    # Database names of the definitions: catalog metadata, a handful of rows.
    rows = read_source(spark, source_dir, "table_defs").select(
        F.lower(F.trim(F.coalesce("database_name", F.lit("default")))).alias("db")
    ).distinct().collect()
    return sorted(r.db for r in rows)


def run_create_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create every database the definitions name, twice: creation is idempotent."""
    wh = fresh_warehouse(spark, "createdb")
    for db in _definition_databases(spark, source_dir):
        wh.create_database(db)
        wh.create_database(db)
    return wh.list_databases()


def run_use_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Switch to each database of the created tables and list tables by unqualified names.

    The session's current database is restored afterwards.
    """
    wh, _, tables = _defs_and_tables(spark, source_dir, "usedb")
    current = spark.catalog.currentDatabase()
    rows = []
    try:
        for db in sorted({db for db, _ in tables}):
            wh.use_database(db)
            names = [t.name for t in spark.catalog.listTables() if not t.isTemporary]
            rows.append((db, spark.catalog.currentDatabase() == wh.db_name(db), len(names)))
    finally:
        spark.catalog.setCurrentDatabase(current)
    return spark.createDataFrame(rows, "database_name string, is_current boolean, tables bigint")


def run_drop_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop every created table, and one that does not exist (no error)."""
    wh, _, tables = _defs_and_tables(spark, source_dir, "drop")
    rows = []
    for db, t in tables + [("default", "no_such_table")]:
        existed = wh.table_exists(t, db)
        wh.drop_table(t, db)
        rows.append((db, t, existed, wh.table_exists(t, db)))
    return spark.createDataFrame(rows, "database_name string, table_name string, existed boolean, exists_after boolean")


def run_table_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each created table keeps its data: the declared folder or the
    warehouse default ``<database>.db/<table>``, shown below the warehouse root."""
    wh, results, tables = _defs_and_tables(spark, source_dir, "location")
    declared = {}
    for r in read_source(spark, source_dir, "table_defs").orderBy("def_id").collect():
        declared[((r.database_name or "default").strip().lower(), (r.table_name or "").strip().lower())] = r.location
    root = S.qualify(spark, wh.location_root)
    rows = []
    for db, t in tables:
        loc = S.qualify(spark, wh.table_info(t, db).location)
        rows.append((db, t, declared.get((db, t)), declared.get((db, t)) is None,
                     loc[len(root):] if loc.startswith(root) else loc))
    return spark.createDataFrame(
        rows, "database_name string, table_name string, declared_location string, default_location boolean, "
              "location string")


def run_table_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comment and properties recorded on each created table."""
    wh, _, tables = _defs_and_tables(spark, source_dir, "props")
    rows = []
    for db, t in tables:
        desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {wh.qualified(t, db)}").collect()}
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {wh.qualified(t, db)}").collect()}
        rows.append((db, t, desc.get("Comment"), props.get("created_by"), props.get("created_at")))
    return spark.createDataFrame(
        rows, "database_name string, table_name string, comment string, created_by string, created_at string")
