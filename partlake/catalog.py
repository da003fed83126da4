"""Catalog operations for partitioned tables.

A :class:`Warehouse` wraps the session catalog.  It creates databases and
partitioned Parquet, ORC or delimited-text tables, registers partitions,
and lists databases, tables, columns and partitions.  Statements are built
with quoted identifiers and typed literals, never by pasting raw text.

Two options support isolated environments that share table definitions
with production: ``prefix`` is put in front of every database name (so a
test run sees an empty catalog), and ``location_root`` re-roots declared
absolute table locations below a folder of the environment.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partlake import session as S
from partlake.functions.spec import key_text, typed_key

# Storage formats a table may declare, mapped to Spark data sources.
FORMATS = {"parquet": "parquet", "orc": "orc", "textfile": "csv"}

# Delimited text layout: fields separated by \x01, SQL NULL written as \x02,
# which no text consists of; \N stays an ordinary text.
# Both whitespace-trim options are off so leading and trailing spaces
# survive, and quoting stays on so that an empty string is written as ""
# and read back as '' rather than NULL.  A quoted text may hold newlines, so a
# file is read by one task; inserts keep files at the size of a write task.
TEXT_OPTIONS = {
    "sep": "\u0001",
    "nullValue": "\u0002",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escapeQuotes": "true",
    "lineSep": "\n",
}

# Overwrites replace only the partitions present in the written rows.  Moments in
# partition names and text files are UTC, whatever zone a session is in.
TABLE_OPTIONS = {"partitionOverwriteMode": "dynamic", "timeZone": "UTC"}


#: Spark reads the moments in partition names in the session's zone, where an hour may be
#: missing or occur twice; statements that name partitions run in UTC.
UTC = {"spark.sql.session.timeZone": "UTC"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the statements inside; the old ones are restored."""
    old = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in old.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal(value, data_type: str) -> str:
    """A constant usable in a ``PARTITION (...)`` clause for a key of ``data_type``."""
    if value is None:
        return "NULL"
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return str(int(value))
    if data_type == "boolean":
        return "true" if str(value).lower() == "true" else "false"
    return sql_string(str(value))


def parse_columns(ddl: str) -> StructType:
    """Parse an ordered ``name type, name type`` list; raises on bad input."""
    if ddl is None or not ddl.strip():
        raise ValueError("empty column list")
    schema = StructType.fromDDL(ddl)
    if not schema.fields:
        raise ValueError("empty column list")
    return schema


@dataclass
class TableInfo:
    database: str
    table: str
    data_columns: list[tuple[str, str]]
    partition_columns: list[tuple[str, str]]
    format: str
    location: str


class Warehouse:
    """Partitioned tables in the session catalog."""

    def __init__(self, spark: SparkSession, prefix: str = "", location_root: str | None = None):
        self.spark = spark
        self.prefix = prefix.lower()
        self.location_root = location_root.rstrip("/") if location_root else None
        self._made_locations: set[str] = set()
        # Column lists, format and location never change while a table
        # exists, so they are looked up once per table.
        self._info: dict[str, TableInfo] = {}

    # -- names -------------------------------------------------------------
    def db_name(self, database: str | None) -> str:
        return self.prefix + (database or "default").strip().lower()

    def logical_db(self, physical: str) -> str:
        return physical[len(self.prefix):] if physical.startswith(self.prefix) else physical

    def qualified(self, table: str, database: str | None = "default") -> str:
        return f"{quote_ident(self.db_name(database))}.{quote_ident(table.strip().lower())}"

    def resolve_location(self, location: str | None) -> str | None:
        if not location:
            return None
        if self.location_root and location.startswith("/"):
            return self.location_root + location
        return location

    # -- databases ---------------------------------------------------------
    def create_database(self, database: str) -> None:
        """Create a database if it is missing (idempotent)."""
        name = self.db_name(database)
        stmt = f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}"
        if self.location_root:
            stmt += f" LOCATION {sql_string(self.location_root + '/' + name + '.db')}"
        self.spark.sql(stmt)

    def use_database(self, database: str) -> None:
        self.spark.catalog.setCurrentDatabase(self.db_name(database))

    def database_exists(self, database: str) -> bool:
        return self.spark.catalog.databaseExists(self.db_name(database))

    def list_databases(self) -> DataFrame:
        """Databases of this warehouse, by logical name, ``default`` included."""
        names = {self.logical_db(d.name) for d in self.spark.catalog.listDatabases()
                 if d.name.startswith(self.prefix)}
        names.add("default")
        return self.spark.createDataFrame([(n,) for n in sorted(names)], "database_name string")

    # -- tables ------------------------------------------------------------
    def table_exists(self, table: str, database: str | None = "default") -> bool:
        return self.spark.catalog.tableExists(self.qualified(table, database))

    def drop_table(self, table: str, database: str | None = "default") -> None:
        """Drop a table if it exists; files of an external table made by this
        warehouse object are removed too, so a recreated table starts empty."""
        if not self.table_exists(table, database):
            return
        info = self.table_info(table, database)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table, database)}")
        self._info.pop(self.qualified(table, database), None)
        made = S.qualify(self.spark, info.location) if info.location else None
        if made in self._made_locations:
            fs, hpath = S._fs_and_path(self.spark, info.location)
            fs.delete(hpath, True)
            self._made_locations.discard(made)

    def create_partitioned_table(
        self,
        table: str,
        columns: str | StructType,
        partition_by: str | StructType,
        database: str | None = "default",
        format: str = "parquet",
        location: str | None = None,
        replace: bool = False,
        comment: str | None = None,
        properties: dict[str, str] | None = None,
        bucket_by: list[str] | None = None,
        buckets: int | None = None,
    ) -> str:
        """Create an empty partitioned table; returns ``created`` or ``replaced``.

        Everything is validated before an existing table is dropped.  An
        existing table is replaced only with ``replace=True``.  An explicit
        location that already holds files is refused unless this object
        made them, so old rows can never reappear in a new table.
        """
        if not table or not table.strip():
            raise ValueError("table name is required")
        fmt = (format or "").strip().lower()
        if fmt not in FORMATS:
            raise ValueError(f"unsupported format: {format!r}")
        data = parse_columns(columns) if isinstance(columns, str) else columns
        keys = parse_columns(partition_by) if isinstance(partition_by, str) else partition_by
        if not data.fields or not keys.fields:
            raise ValueError("data and partition columns are required")
        names = [f.name.lower() for f in data.fields + keys.fields]
        if len(set(names)) != len(names):
            raise ValueError("column names repeat")
        loc = self.resolve_location(location)
        exists = self.table_exists(table, database)
        if exists and not replace:
            raise ValueError(f"table exists: {database}.{table}")
        if loc and S.qualify(self.spark, loc) not in self._made_locations and S.list_data_files(self.spark, loc):
            raise ValueError(f"location holds files of another table: {loc}")
        self.create_database(database)
        cols = ", ".join(
            f"{quote_ident(f.name.lower())} {f.dataType.simpleString()}" for f in data.fields + keys.fields
        )
        options = dict(TABLE_OPTIONS)
        if fmt == "textfile":
            options.update(TEXT_OPTIONS)
        opts = ", ".join(f"{sql_string(k)} {sql_string(v)}" for k, v in options.items())
        head = f"CREATE TABLE {self.qualified(table, database)}"
        stmt = (
            f"{head} ({cols}) USING {FORMATS[fmt]} "
            f"OPTIONS ({opts}) "
            f"PARTITIONED BY ({', '.join(quote_ident(f.name.lower()) for f in keys.fields)})"
        )
        if bucket_by and buckets:
            stmt += f" CLUSTERED BY ({', '.join(quote_ident(c) for c in bucket_by)}) INTO {int(buckets)} BUCKETS"
        if exists:
            # The old table goes only once the new definition has been accepted.
            trial = self.qualified(S.unique_name("trial"), database)
            self.spark.sql(f"CREATE TABLE {trial}{stmt[len(head):]}")
            self.spark.sql(f"DROP TABLE {trial}")
            self.drop_table(table, database)
        if loc:
            stmt += f" LOCATION {sql_string(loc)}"
        if comment is not None:
            stmt += f" COMMENT {sql_string(comment)}"
        if properties:
            props = ", ".join(f"{sql_string(k)} = {sql_string(str(v))}" for k, v in properties.items())
            stmt += f" TBLPROPERTIES ({props})"
        self.spark.sql(stmt)
        if loc:
            self._made_locations.add(S.qualify(self.spark, self.table_info(table, database).location))
        return "replaced" if exists else "created"

    def table_info(self, table: str, database: str | None = "default") -> TableInfo:
        key = self.qualified(table, database)
        if key in self._info:
            return self._info[key]
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table, database)}").collect()
        detail = {r.col_name: r.data_type for r in rows}
        cols = self.spark.catalog.listColumns(self.qualified(table, database))
        data = [(c.name, c.dataType) for c in cols if not c.isPartition]
        keys = [(c.name, c.dataType) for c in cols if c.isPartition]
        provider = (detail.get("Provider") or "").lower()
        fmt = {"csv": "textfile"}.get(provider, provider)
        info = TableInfo(self.db_name(database), table.strip().lower(), data, keys, fmt, detail.get("Location", ""))
        self._info[key] = info
        return info

    def partition_columns(self, table: str, database: str | None = "default") -> list[tuple[str, str]]:
        return self.table_info(table, database).partition_columns

    def describe_table(self, table: str, database: str | None = "default") -> DataFrame:
        """Columns in order: data columns, then partition keys, each once."""
        info = self.table_info(table, database)
        rows = [
            (self.logical_db(info.database), info.table, i + 1, name.lower(), dtype, i >= len(info.data_columns))
            for i, (name, dtype) in enumerate(info.data_columns + info.partition_columns)
        ]
        return self.spark.createDataFrame(
            rows,
            "database_name string, table_name string, position int, column_name string, "
            "data_type string, is_partition boolean",
        )

    def list_tables(self, database: str, pattern: str | None = None) -> DataFrame:
        """Tables of a database; ``pattern`` uses ``*`` wildcards and ``|`` alternatives."""
        stmt = f"SHOW TABLES IN {quote_ident(self.db_name(database))}"
        if pattern:
            stmt += f" LIKE {sql_string(pattern)}"
        return self.spark.sql(stmt).where(~F.col("isTemporary")).select(
            F.lit(database.lower()).alias("database_name"), F.lower("tableName").alias("table_name")
        )

    # -- partitions --------------------------------------------------------
    def key_values(self, table: str, spec: dict, database: str | None = "default") -> dict[str, str]:
        """``spec`` in key order with the one text of each value, however it was spelled.

        Values are texts, numbers or dates; ``4``, ``"4.0"`` and ``Decimal("4.00")`` name the
        same partition of a decimal(10,2) key.
        """
        keys = self.partition_columns(table, database)
        lowered = {str(k).strip().lower(): v for k, v in spec.items()}
        if set(lowered) != {k.lower() for k, _ in keys}:
            raise ValueError(f"partition spec {spec} does not name exactly the keys {[k for k, _ in keys]}")
        given = [lowered[n.lower()] for n, _ in keys]
        texts = self.spark.range(1).select(*[
            key_text(F.lit(None if v is None else str(v)), t).alias(n) for v, (n, t) in zip(given, keys)]).first()
        for (name, data_type), value, text in zip(keys, given, texts):
            if text is None:
                raise ValueError(f"{name}={value!r} is no {data_type} value")
        return texts.asDict()

    def partition(self, table: str, spec: dict, database: str | None = "default") -> DataFrame:
        """The rows of one partition; only its files are read."""
        types = dict(self.partition_columns(table, database))
        rows = self.table(table, database)
        for name, text in self.key_values(table, spec, database).items():
            rows = rows.where(F.col(name) == typed_key(text, types[name]))
        return rows

    def append_partition(self, df: DataFrame, table: str, spec: dict, database: str | None = "default") -> None:
        """Append rows without key columns to the partition that ``spec`` names."""
        types = dict(self.partition_columns(table, database))
        keys = {name: typed_key(text, types[name]) for name, text in self.key_values(table, spec, database).items()}
        self.insert(df.withColumns(keys), table, database)

    def spec_clause(self, table: str, spec: dict, database: str | None = "default") -> str:
        types = dict(self.partition_columns(table, database))
        parts = [f"{quote_ident(n)} = {sql_literal(v, types[n])}" for n, v in self.key_values(table, spec, database).items()]
        return "PARTITION (" + ", ".join(parts) + ")"

    def add_partition(self, table: str, spec: dict, database: str | None = "default",
                      if_not_exists: bool = True) -> None:
        """Register a partition, which then exists even while it holds no rows."""
        clause = self.spec_clause(table, spec, database)
        guard = "IF NOT EXISTS " if if_not_exists else ""
        with settings(self.spark, UTC):
            self.spark.sql(f"ALTER TABLE {self.qualified(table, database)} ADD {guard}{clause}")

    def truncate_partition(self, table: str, spec: dict, database: str | None = "default") -> None:
        """Empty one partition and keep it listed.

        A static overwrite of the full spec with no rows; only for empty
        input, because a static overwrite empties the partition even if the
        job then fails.
        """
        clause = self.spec_clause(table, spec, database)
        info = self.table_info(table, database)
        cols = ", ".join(f"CAST(NULL AS {t}) AS {quote_ident(n)}" for n, t in info.data_columns)
        with settings(self.spark, UTC):
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(table, database)} {clause} SELECT {cols} WHERE false"
            )

    def list_partitions(self, table: str, database: str | None = "default") -> DataFrame:
        """``k=v/k=v`` names of every partition, empty ones included."""
        return self.spark.sql(f"SHOW PARTITIONS {self.qualified(table, database)}")

    def table(self, table: str, database: str | None = "default") -> DataFrame:
        return self.spark.table(self.qualified(table, database))

    def insert(self, df: DataFrame, table: str, database: str | None = "default", overwrite: bool = False,
               lenient: bool = False) -> None:
        """Insert rows (matched to the table's columns by name) into a table.

        Values are cast to the column types; with ``overwrite`` only the
        partitions present in ``df`` are replaced.  A data column missing
        from ``df`` is stored as null.  With ``lenient`` a value that does not
        fit its column becomes null, as a schema-on-read text table would
        show it; otherwise it is an error.  The rebalance hint lets adaptive
        execution size the write tasks: a large partition is split over
        several files and small ones are packed together, so a hot partition
        neither lands in one task nor scatters into tiny files.
        """
        info = self.table_info(table, database)
        cols = info.data_columns + info.partition_columns
        present = set(df.columns)

        def value(n, t):
            if n not in present:
                return F.lit(None).cast(t).alias(n)
            return (F.col(n).try_cast(t) if lenient else F.col(n).cast(t)).alias(n)

        out = df.select(*[value(n, t) for n, t in cols])
        keys = [n for n, _ in info.partition_columns]
        # -0.0 equals 0.0 but would get a folder of its own.
        out = out.withColumns({n: F.col(n) + F.lit(0).cast(t) for n, t in info.partition_columns if t in ("float", "double")})
        if keys:
            out = out.hint("rebalance", *keys)
        # Tables made here carry dynamic overwrite in their options; the
        # session setting covers tables made elsewhere.
        mode = {"spark.sql.sources.partitionOverwriteMode": "dynamic"} if overwrite else {}
        with settings(self.spark, UTC | mode):
            out.write.insertInto(self.qualified(table, database), overwrite=overwrite)
