"""The periodic hot-data analysis, run from the event stream.

Every trigger (five minutes in production) the job

1. writes what the micro-batch adds to three live counters - per type, per
   user and per (event-time hour, type) - into the batch's own folder, so a
   refresh stores as much as it received, and a replayed batch counts once;
2. ranks the counters: hot types with their level, active users with their
   level, and the current hour's trends against the hour before;
3. writes those sections as this run's table and replaces the top-types
   snapshot unless it is empty.

The clock is the newest processed_time seen, carried in the data, so a
replay of the same batches produces the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.functions.columns import hour_start, ts_lit
from clicktrail.operators.counts import hour_type_counts
from clicktrail.plans.reports import REFRESH_COLUMNS, refresh_from_counters, write_refresh
from clicktrail.sources.tables import newest_version
from clicktrail.streaming.common import compact_updates, read_current, run_query, write_batch
from clicktrail.streaming.counters import partial_counts

COUNTERS = {
    "type_totals": (["event_type"], "event_type string, event_count bigint, batch_id int"),
    "user_totals": (["user_id"], "user_id string, event_count bigint, batch_id int"),
    "hour_totals": (["hour", "event_type"], "hour timestamp_ntz, event_type string, event_count bigint, batch_id int"),
    "clock": ([], "as_of timestamp_ntz, batch_id int"),
}
REFRESH_SCHEMA = "section string, rank int, key string, event_count bigint, level string, growth double"


def _count_batch(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write what a micro-batch adds to every counter and to the clock."""
    partials = {
        "type_totals": partial_counts(batch, "type_counts"),
        "user_totals": partial_counts(batch, "user_counts"),
        "hour_totals": hour_type_counts(batch),
        "clock": batch.agg(F.max("processed_time").alias("as_of")),
    }
    for name, partial in partials.items():
        write_batch(partial, os.path.join(out_dir, name), batch_id)


def refresh_once(spark: SparkSession, out_dir: str, run_id: int, types: int = 10, users: int = 20) -> None:
    """Rank the live counters and write this run's sections and snapshot."""
    totals = {name: read_current(spark, os.path.join(out_dir, name), keys, schema) for name, (keys, schema) in COUNTERS.items()}
    clock = totals["clock"].first()["as_of"]
    if clock is None:
        return
    current_hour = hour_start(ts_lit(clock))
    # Trends need no hours but this one and the one before.
    hours = totals["hour_totals"].filter(F.col("hour").between(current_hour - F.expr("INTERVAL 1 HOUR"), current_hour))
    report = refresh_from_counters(totals["type_totals"], totals["user_totals"], hours, current_hour, types, users)
    write_refresh(report, clock, out_dir, str(int(run_id)))


def start_hot_analysis(
    events: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    types: int = 10,
    users: int = 20,
    compact_every: int | None = 12,
) -> StreamingQuery:
    """Add each micro-batch to the counters and refresh the hot-data tables.

    Use ``trigger={"processingTime": "5 minutes"}`` for the periodic job.  Every
    ``compact_every`` batches the counters so far are summed into base tables,
    so a refresh reads one base and few batches.
    """
    spark = events.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("event_type", "user_id", "event_time", "processed_time").persist()
        try:
            _count_batch(rows, out_dir, batch_id)
        finally:
            rows.unpersist()
        if compact_every and batch_id > 0 and batch_id % int(compact_every) == 0:
            for name, (keys, schema) in COUNTERS.items():
                compact_updates(spark, os.path.join(out_dir, name), keys, schema, batch_id)
        refresh_once(spark, out_dir, batch_id, types, users)

    return run_query(events, checkpoint, on_batch, output_mode="append", trigger=trigger)


def latest_refresh(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sections written by the newest refresh run; only its folder is read."""
    root = os.path.join(out_dir, "hot_data")
    run = newest_version(spark, root, "run")
    if run is None:
        return spark.createDataFrame([], REFRESH_SCHEMA)
    return spark.read.parquet(os.path.join(root, f"run={run}")).select(*REFRESH_COLUMNS)
