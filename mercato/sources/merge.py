"""Keyed upserts into a Parquet table without a table format.

Every merge writes the whole table anew to its own folder under the table's
path, named by a rising version number.  Readers take the newest version that
Spark has marked as complete, so a merge that stops anywhere leaves the table
as it was, and running it again finishes the job.  Replaying a batch changes
nothing.  One job at a time may merge into a table; earlier versions stay
until whoever owns the table removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folder names of the complete versions of a table, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version-*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    return sorted(f.getPath().getParent().getName() for f in files or [])


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The table after the last complete merge."""
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of a table under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}")


def upsert(batch: DataFrame, path: str, key: str) -> None:
    """Insert or replace ``batch`` rows by ``key`` in the table at ``path``; the first batch makes the table.

    ``batch`` must hold one row per key.
    """
    versions = complete_versions(batch.sparkSession, path)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 1
    merged = batch
    if versions:
        stored = read_merged(batch.sparkSession, path)
        merged = stored.join(batch.select(key), key, "left_anti").unionByName(batch.select(*stored.columns))
    merged.write.parquet(f"{path.rstrip('/')}/version-{number:010d}-{uuid.uuid4().hex[:12]}")
