"""Replaceable Parquet tables on shared storage.

A table is a folder of immutable versions.  A write goes to a new version
folder; Spark's commit protocol writes ``_SUCCESS`` only once every task has
committed, and readers take the newest version that has it.  So a rerun
replaces a table without ever deleting files, and a failed or half-written
run leaves the previous version in place.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it; one that exists stays as it is."""
    fs, hpath, _ = _fs(spark, path)
    fs.mkdirs(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder or several files, on any file system.

    Patterns count as what they match; a path that matches nothing raises
    ``FileNotFoundError``.
    """
    fs, hpath, _ = _fs(spark, path)
    found = fs.globStatus(hpath)
    if not found:
        raise FileNotFoundError(path)
    return len(found) > 1 or bool(found[0].isDirectory())


def _newest_committed(spark: SparkSession, table_dir: str, before: str | None = None) -> str | None:
    """The newest committed version folder, older than version ``before`` if given.

    Looks from the newest version back and stops at the first committed one.
    """
    fs, hpath, _ = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return None
    names = (status.getPath().getName() for status in fs.listStatus(hpath))
    for name in sorted((n for n in names if n.startswith("v")), reverse=True):
        path = os.path.join(table_dir, name)
        if (before is None or name < before) and exists(spark, os.path.join(path, SUCCESS)):
            return path
    return None


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version folder of a table, or None."""
    return _newest_committed(spark, table_dir)


def version_before(spark: SparkSession, table_dir: str, version: str) -> str | None:
    """The newest committed version older than ``version``, or None."""
    return _newest_committed(spark, table_dir, version)


def drop_version(spark: SparkSession, table_dir: str, version: str) -> None:
    """Delete one version; for jobs that expire versions which they wrote themselves."""
    fs, hpath, _ = _fs(spark, os.path.join(table_dir, version))
    fs.delete(hpath, True)


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet",
                  partition_by: tuple[str, ...] = (), version: str | None = None) -> str:
    """Write ``df`` as a new version of the table; returns the version folder.

    Versions are named by write time unless ``version`` names one (for
    example after a streaming batch id).  A named version that is already
    committed is kept as it is, so replaying the write is idempotent; a
    half-written attempt of it is replaced.
    """
    spark = df.sparkSession
    name = version or f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(table_dir, name)
    if version is not None and exists(spark, os.path.join(path, SUCCESS)):
        return path
    writer = df.write.mode("overwrite" if version is not None else "errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_current(spark: SparkSession, table_dir: str, fmt: str = "parquet",
                 schema=None) -> DataFrame | None:
    """The newest committed version of a table, or None when there is none."""
    path = current_version(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def replace(df: DataFrame, table_dir: str, fmt: str = "parquet",
            partition_by: tuple[str, ...] = (), schema=None) -> DataFrame:
    """Write a new version and return it read back (which also cuts the lineage)."""
    spark = df.sparkSession
    path = write_version(df, table_dir, fmt, partition_by)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
