"""Bring source extracts into the warehouse as partitioned catalog tables.

Reports that must read a single partition need the data in a table the
catalog knows to be partitioned; then a filter on the keys becomes a
partition filter and the scan lists only that partition's folder.  The
staged table of an extract is reused by later reports of the session for as
long as the extract's files stay the same.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from partlake import session as S
from partlake.catalog import Warehouse
from partlake.sources import read_source

# Layouts of the extracts this module can stage: data columns, partition keys, format.
LAYOUTS = {
    "sales_data": ("id bigint, product string, amount double, sale_date string", "year int, month int", "parquet"),
    "user_events": ("user_id bigint, event_type string, event_data string, timestamp bigint", "date string", "orc"),
}

_staged: dict[tuple, tuple[Warehouse, str]] = {}


def stage_source(spark: SparkSession, source_dir: str, name: str, layout=None,
                 where: str = "true") -> tuple[Warehouse, str]:
    """The warehouse and qualified name of the rows ``where`` of ``name``, staged as a partitioned table."""
    files = S.file_versions(spark, f"{source_dir.rstrip('/')}/{name}.parquet")
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), name, layout, where, files)
    hit = _staged.get(key)
    if hit is not None and spark.catalog.tableExists(hit[1]):
        return hit
    columns, keys, fmt = layout or LAYOUTS[name]
    wh = Warehouse(spark, prefix=S.unique_name("stage") + "_", location_root=S.new_work_dir(spark, "stage"))
    wh.create_partitioned_table(name, columns, keys, database="default", format=fmt)
    qualified = wh.qualified(name, "default")
    wh.insert(read_source(spark, source_dir, name).where(where), name, "default")
    _staged[key] = (wh, qualified)
    return wh, qualified


def staged_table(spark: SparkSession, source_dir: str, name: str, where: str = "true") -> DataFrame:
    return spark.table(stage_source(spark, source_dir, name, where=where)[1])
