"""Keep the daily per-user statistics table current from the event stream.

Each micro-batch writes the count and latest event time that it adds to every
(user, type, event date) key into its own batch folder.  The current table is
the base table with each of these keys replaced by its values over all
batches; a replayed batch overwrites its own folder and changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.operators.daily_stats import KEY, merge_daily_stats
from clicktrail.streaming.common import compact_updates, read_current, run_query, write_batch

UPDATE_SCHEMA = (
    "user_id string, event_type string, stat_date date, event_count bigint, "
    "last_event_time timestamp_ntz, batch_id int"
)


def start_daily_stats(
    events: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Write each batch's daily rollup (summed into a base table every
    ``compact_every`` batches)."""
    updates_root = os.path.join(out_dir, "updates")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rollup = batch.groupBy("user_id", "event_type", F.to_date("event_time").alias("stat_date")).agg(
            F.count(F.lit(1)).alias("event_count"),
            F.max("event_time").alias("last_event_time"),
        )
        write_batch(rollup, updates_root, batch_id)
        if compact_every and batch_id > 0 and batch_id % int(compact_every) == 0:
            compact_updates(batch.sparkSession, updates_root, KEY, UPDATE_SCHEMA, batch_id)

    return run_query(events, checkpoint, on_batch, trigger=trigger)


def current_daily_stats(spark: SparkSession, base: DataFrame, out_dir: str, merged_at=None) -> DataFrame:
    """The statistics table: ``base`` with every streamed key upserted."""
    updates = read_current(spark, os.path.join(out_dir, "updates"), KEY, UPDATE_SCHEMA)
    return merge_daily_stats(base, updates, merged_at)
