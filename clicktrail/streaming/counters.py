"""Live counters maintained from the event stream.

Every micro-batch writes its own counts, combined map-side, into its own
batch folder; the counter table is their sum.  No state is kept between
batches, so memory doesn't grow with the users ever seen, files may arrive in
any order, and a late row counts in its window however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.streaming.common import compact_updates, read_current, run_query, write_batch

COUNT_SCHEMAS = {
    "type_counts": "event_type string, event_count bigint, batch_id int",
    "user_counts": "user_id string, event_count bigint, batch_id int",
    "hourly_counts": "window_start timestamp_ntz, window_end timestamp_ntz, event_type string, event_count bigint, batch_id int",
    "daily_counts": "window_start timestamp_ntz, window_end timestamp_ntz, event_type string, event_count bigint, batch_id int",
}
COUNT_KEYS = {
    "type_counts": ["event_type"],
    "user_counts": ["user_id"],
    "hourly_counts": ["window_start", "window_end", "event_type"],
    "daily_counts": ["window_start", "window_end", "event_type"],
}


def partial_counts(events: DataFrame, kind: str, time_col: str = "event_time") -> DataFrame:
    """Counts of one counter kind over a batch of events."""
    count = F.count(F.lit(1)).alias("event_count")
    if kind in ("type_counts", "user_counts"):
        return events.groupBy(*COUNT_KEYS[kind]).agg(count)
    if kind not in COUNT_KEYS:
        raise ValueError(f"unknown counter {kind!r}")
    size = "1 hour" if kind == "hourly_counts" else "1 day"
    counted = events.groupBy(F.window(time_col, size).alias("w"), "event_type").agg(count)
    return counted.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "event_type",
        "event_count",
    )


def start_counter(
    events: DataFrame,
    kind: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int | None = None,
    time_col: str = "event_time",
) -> StreamingQuery:
    """Start the streaming counter ``kind`` writing batch folders under ``out_dir``.

    ``time_col="processed_time"`` counts hours and days of arrival.  With
    ``compact_every`` the counts so far are summed into a base table every
    that many batches, so readers stay fast on a job that runs for months.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial_counts(batch, kind, time_col), out_dir, batch_id)
        if compact_every and batch_id > 0 and batch_id % int(compact_every) == 0:
            compact_updates(batch.sparkSession, out_dir, COUNT_KEYS[kind], COUNT_SCHEMAS[kind], batch_id)

    return run_query(events, checkpoint, on_batch, trigger=trigger)


def read_counter(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """The current counter table: every key's count over all batches."""
    return read_current(spark, out_dir, COUNT_KEYS[kind], COUNT_SCHEMAS[kind])
