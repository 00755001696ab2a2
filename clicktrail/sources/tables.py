"""Readers and writers for the clickstream tables.

Each table is Parquet and is always read under its declared schema.  The
event table is written partitioned by ``event_date`` so range operators can
prune whole days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.schema import STORED_EVENT_COLUMNS, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables under its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_events")


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event table under its fixed schema and add ``event_date``.

    ``path`` may be a single Parquet file or a folder written by
    :func:`write_event_table`, whose ``event_date`` partitions are pruned
    by filters on that column.
    """
    reader = spark.read.schema(TABLE_SCHEMAS["stored_events"])
    df = reader.parquet(path)
    if "event_date" in df.columns:
        return df.select(*STORED_EVENT_COLUMNS, "event_date")
    return with_event_date(df)


def newest_version(spark: SparkSession, root: str, prefix: str) -> str | None:
    """The last completely written folder ``root/<prefix>=<version>``, by number
    or else by name, or None.  Only the folder names are listed."""
    place = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    names = [status.getPath().getName() for status in files.listStatus(place)]
    versions = [name.removeprefix(f"{prefix}=") for name in names if name.startswith(f"{prefix}=")]
    for version in sorted(versions, key=lambda v: (int(v) if v.isdigit() else -1, v), reverse=True):
        folder = os.path.join(root, f"{prefix}={version}")
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            return version
    return None


def with_event_date(df: DataFrame) -> DataFrame:
    """Add the partition column: the calendar date of ``event_time``."""
    return df.select(*STORED_EVENT_COLUMNS).withColumn(
        "event_date", F.to_date("event_time")
    )


def write_event_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write stored events partitioned by ``event_date``.

    Rows are gathered by date first, so the number of files follows the dates
    and the size of the data; adaptive execution splits busy days over several
    tasks.  Each task sorts its rows by user and time within a date, so files
    stay clustered for per-user range reads.
    """
    if "event_date" not in df.columns:
        df = with_event_date(df)
    (
        df.hint("rebalance", "event_date")
        .sortWithinPartitions("event_date", "user_id", "event_time")
        .write.mode(mode)
        .partitionBy("event_date")
        .parquet(path)
    )
