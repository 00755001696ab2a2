"""The top-event-types snapshot: a small table replaced whole, read with expiry.

A snapshot holds at most ``n`` rows, so it is written as a single file.
Each write goes to its own version folder, committed by Spark's output
committer only once complete; readers take the newest version.  Nothing
is deleted, so a reader never sees a half-replaced snapshot, and an empty
result is never written at all.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.columns import micro_of_second, ts_lit
from clicktrail.operators.counts import top_event_types
from clicktrail.sources.tables import newest_version

SNAPSHOT_COLUMNS = "rank int, event_type string, event_count bigint, snapshot_time timestamp_ntz"


def build_snapshot(events: DataFrame, as_of, n: int = 10) -> DataFrame:
    """The top ``n`` types of all time stamped with ``snapshot_time = as_of``."""
    return top_event_types(events, n).withColumn("snapshot_time", ts_lit(as_of))


def write_snapshot(snapshot: DataFrame, path: str) -> bool:
    """Replace the snapshot at ``path`` unless ``snapshot`` is empty.

    Returns whether a new snapshot was written.  Versions live under
    ``path/version=<snapshot time>-<write time>``; the newest is current.
    """
    rows = snapshot.coalesce(1).persist()
    try:
        if rows.isEmpty():
            return False
        version = f"{snapshot_stamp(rows)}-{time.time_ns():020d}"
        rows.write.mode("error").parquet(os.path.join(path, f"version={version}"))
        return True
    finally:
        rows.unpersist()


def snapshot_stamp(snapshot: DataFrame) -> str:
    """A sortable version name from the snapshot time (bounded: one row)."""
    latest = F.max("snapshot_time")
    stamp = snapshot.agg(
        F.format_string(
            "%04d%02d%02d%02d%02d%02d%06d",
            F.year(latest), F.month(latest), F.dayofmonth(latest), F.hour(latest), F.minute(latest),
            F.second(latest), micro_of_second(latest),
        ).alias("s")
    ).first()
    return stamp["s"]


def read_snapshot(spark: SparkSession, path: str, at, ttl: int = 3600) -> DataFrame:
    """The current snapshot as seen at time ``at``: its rows while
    ``at <= snapshot_time + ttl``, else no rows.

    The newest version is found from folder names, so only it is read.
    """
    version = newest_version(spark, path, "version")
    if version is None:
        return spark.createDataFrame([], SNAPSHOT_COLUMNS)
    current = spark.read.schema(SNAPSHOT_COLUMNS).parquet(os.path.join(path, f"version={version}"))
    alive = current.filter(ts_lit(at) <= F.col("snapshot_time") + F.make_dt_interval(secs=F.lit(int(ttl))))
    return alive.select("rank", "event_type", "event_count", "snapshot_time")
