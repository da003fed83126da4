"""Session-level helpers: shared work folders and Hadoop filesystem access.

Jobs that need scratch space (lineage checkpoints, staged tables, stream
checkpoints) take it from the folder the cluster names in
``spark.checkpoint.dir``; only when that is unset do they fall back to the
session's warehouse folder.  Both live on shared storage on a real cluster,
so a lost executor never takes job state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for scratch data of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


_work_dirs: set[str] = set()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_root`."""
    path = f"{shared_root(spark)}/partlake-{label}-{uuid.uuid4().hex[:12]}"
    mkdirs(spark, path)
    _work_dirs.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_work_dir` made in this process; no other."""
    _work_dirs.remove(path)
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, honouring a configured folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier such as ``prefix_1a2b3c4d5e6f``."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def qualify(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI on its filesystem."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Recursively list (path, size) of the visible files under ``path``.

    Used only on table folders for catalog statistics; hidden files
    (``_SUCCESS``, ``.crc``) are skipped as Spark's readers skip them.
    """
    fs, hpath = _fs_and_path(spark, path)
    out = []
    if not fs.exists(hpath):
        return out
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        out.append((st.getPath().toString(), int(st.getLen())))
    return out


def file_versions(spark: SparkSession, path: str) -> int:
    """A number that changes when a file under ``path`` is added, removed or rewritten."""
    fs, hpath = _fs_and_path(spark, path)
    it, seen = fs.listFiles(hpath, True), []
    while it.hasNext():
        st = it.next()
        seen.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return hash(tuple(sorted(seen)))


def set_modification_time(spark: SparkSession, path: str, epoch_ms: int) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.setTimes(hpath, int(epoch_ms), -1)
