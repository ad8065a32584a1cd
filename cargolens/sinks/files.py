"""Intermediate tables in the shared folder, and small file-system questions asked
through Hadoop, so they work on any store Spark can write to."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from cargolens.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    What follows starts from the files: a lost executor doesn't bring earlier stages
    back, nothing is computed twice, and joins know the table's real size.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has itself made."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` file is there)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, sorted; empty when ``path`` is absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


class LiveTable:
    """A small table that is replaced again and again while it is read.

    Every version is written to a folder of its own, and readers take the last complete one
    (``current_version``), so they never find the table missing or half written.  The
    version before it is kept for those still reading it; older ones that this object wrote go.
    """

    def __init__(self, path: str):
        self.path, self.written = path.rstrip("/"), []

    def replace(self, rows: DataFrame, number: int) -> None:
        folder = f"{self.path}/{number:012d}-{time.time_ns():020d}"
        rows.write.parquet(folder)
        self.written.append(folder)
        if len(self.written) > 2:
            discard(rows.sparkSession, self.written.pop(0))


def current_version(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version of the ``LiveTable`` at ``path``."""
    versions = [v for v in child_dirs(spark, path) if committed(spark, f"{path.rstrip('/')}/{v}")]
    if not versions:
        raise FileNotFoundError(f"nothing has been written to {path} yet")
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}")
