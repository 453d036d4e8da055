"""Snapshot tables: each write is a new immutable version, made current by an empty marker file.

Used where a table must be replaced or upserted while it is being read (the
vector index). A version becomes current only once its marker exists, and
markers are created after the version's files are committed, so readers
always see one complete version and a failed write leaves the previous one
current. The current version is the newest marker (names sort by time).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.tables import write_counted

MARKERS = "_committed"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _markers(spark: SparkSession, table: str) -> list[str]:
    fs, folder = _fs(spark, f"{table}/{MARKERS}")
    if not fs.exists(folder):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(folder))


def exists(spark: SparkSession, table: str) -> bool:
    return bool(_markers(spark, table))


def current_path(spark: SparkSession, table: str) -> str:
    names = _markers(spark, table)
    if not names:
        raise FileNotFoundError(f"no committed version in {table}")
    return f"{table}/{names[-1]}"


def _switch(spark: SparkSession, table: str, name: str) -> None:
    """Make version ``name`` current by creating its marker."""
    fs, marker = _fs(spark, f"{table}/{MARKERS}/{name}")
    fs.create(marker, False).close()


def write_snapshot(spark: SparkSession, table: str, df: DataFrame,
                   check: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``df`` as a new version and make it current; returns the version path.

    ``check`` reads the written version first and may raise, which leaves the previous version current.
    """
    name = new_version_name()
    df.write.parquet(f"{table}/{name}")
    if check:
        check(spark.read.parquet(f"{table}/{name}"))
    _switch(spark, table, name)
    return f"{table}/{name}"


def replace_unless_empty(spark: SparkSession, table: str, df: DataFrame) -> int:
    """Make ``df`` the table's current version unless it has no rows; returns its number of rows."""
    name = new_version_name()
    n = write_counted(df, f"{table}/{name}")
    if n > 0:
        _switch(spark, table, name)
    return n


def read_current(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(current_path(spark, table))


def read_first(spark: SparkSession, table: str) -> DataFrame:
    """The oldest committed version: what the table held before anything was added."""
    return spark.read.parquet(f"{table}/{_markers(spark, table)[0]}")


def upsert(spark: SparkSession, table: str, records: DataFrame, key: str) -> str:
    """New version = current rows whose ``key`` is not among ``records``, plus ``records``."""
    old = read_current(spark, table)
    kept = old.join(records.select(key), key, "left_anti")
    return write_snapshot(spark, table, kept.unionByName(records.select(*old.columns)))
