"""An event table whose files each hold one date and a range of users.

Rows of a date are put in order of user and time and cut into files of a fixed
number of rows.  A table of files beside the events tells which users each one
holds, so the events of a user are read from the few files that can have them.
Inside a file, sorted row groups and a Bloom filter on ``user_id`` limit what
is decoded.

``path/events`` holds the events by ``event_date`` and ``path/files`` one row
per file: ``file, event_date, first_user, last_user, n_rows``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clicktrail.functions.columns import event_time_between, ts_lit
from clicktrail.functions.ranking import global_rank
from clicktrail.schema import STORED_EVENT, STORED_EVENT_COLUMNS
from clicktrail.sources.tables import with_event_date

_SCHEMA = StructType([*STORED_EVENT.fields, StructField("event_date", DateType())])


def _file() -> Column:
    """Path of a row's file from the folder of its date on."""
    return F.regexp_extract(F.col("_metadata.file_path"), "[^/]+/[^/]+$", 0).alias("file")


def write_clustered_events(events: DataFrame, path: str, max_rows: int = 1_000_000) -> None:
    """Write ``events`` as a new table in files of at most ``max_rows`` rows.

    A date with ``r`` rows gets ``ceil(r / max_rows)`` files.  However many
    events one user has, they are spread over as many files as they fill.
    """
    order = ["event_date", "user_id", "event_time", "id"]
    ranked = global_rank(with_event_date(events), [F.col(c) for c in order], "place")
    first = ranked.groupBy("event_date").agg(F.min("place").alias("first"))  # a row per date
    numbered = ranked.join(F.broadcast(first), "event_date").withColumn("number", F.floor((F.col("place") - F.col("first")) / max_rows))
    # All but a date's last file are full, so the writer's limit cuts a task's rows between them.
    laid = numbered.repartition("event_date", "number").sortWithinPartitions("event_date", "place").select(*STORED_EVENT_COLUMNS, "event_date")
    writer = laid.write.partitionBy("event_date").option("maxRecordsPerFile", max_rows)
    writer = writer.option("parquet.bloom.filter.enabled#user_id", "true").option("parquet.bloom.filter.expected.ndv#user_id", min(max_rows, 100_000))
    writer.parquet(os.path.join(path, "events"))
    held = [F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"), F.count(F.lit(1)).alias("n_rows")]
    files = _read_events(events.sparkSession, os.path.join(path, "events")).select("event_date", "user_id", _file())
    files.groupBy("file", "event_date").agg(*held).write.parquet(os.path.join(path, "files"))


def _read_events(spark: SparkSession, root: str, *files: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).option("basePath", root).parquet(*(files or (root,)))


def read_clustered_events(spark: SparkSession, path: str) -> DataFrame:
    """All events with ``event_date`` and the ``file`` that holds each."""
    return _read_events(spark, os.path.join(path, "events")).select(*STORED_EVENT_COLUMNS, "event_date", _file())


def events_of_user(spark: SparkSession, path: str, user_id: str, start=None, end=None) -> DataFrame:
    """A user's events, within ``[start, end]`` if given, from the files that can hold them."""
    files = spark.read.parquet(os.path.join(path, "files")).filter((F.col("first_user") <= user_id) & (F.col("last_user") >= user_id))
    if start is not None:
        files = files.filter(F.col("event_date") >= F.to_date(ts_lit(start)))
    if end is not None:
        files = files.filter(F.col("event_date") <= F.to_date(ts_lit(end)))
    root = os.path.join(path, "events")
    found = [os.path.join(root, r.file) for r in files.select("file").collect()]  # one or two a date, unless the user fills more
    rows = _read_events(spark, root, *found) if found else _read_events(spark, root).limit(0)
    rows = rows.filter(F.col("user_id") == user_id).select(*STORED_EVENT_COLUMNS, "event_date")
    return event_time_between(rows, ts_lit(start or "0001-01-01 00:00:00"), ts_lit(end or "9999-12-31 23:59:59.999999"))
