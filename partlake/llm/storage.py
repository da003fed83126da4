"""Intermediate results written once to the session's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame

from partlake.session import new_work_dir, remove_work_dir

#: Folders of the tables that :func:`stored` wrote in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

#: Spark deletes the shuffle files of a query when it ends, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    What follows reads the files: a lost executor costs no recomputation of
    ``df``, and several consumers share one evaluation of it.  Its shuffle files
    are deleted once it is written.
    """
    path = new_work_dir(df.sparkSession, label)
    before = df.sparkSession.conf.get(CLEANUP, "false")
    df.sparkSession.conf.set(CLEANUP, "true")
    try:
        df.write.mode("append").parquet(path)
    finally:
        df.sparkSession.conf.set(CLEANUP, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` returned, once nothing reads them any more."""
    for table in tables:
        remove_work_dir(table.sparkSession, _folders.pop(table))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task turns few texts at a time into Python objects."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
