"""Hourly and daily type counters by arrival time, with expiry.

A bucket lives until its lifetime has passed since its latest arrival.  Every
micro-batch adds its counts, each with its latest arrival, and readers rank
the types of the buckets still alive.  Time is the latest arrival of all, so
the result is the same in any order of input and after a replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.functions.columns import by_count, day_label, day_start, hour_label, hour_start
from clicktrail.streaming.common import add_up, compact_updates, read_current, run_query, write_batch

KEYS = ["granularity", "bucket_start", "event_type"]
SCHEMA = "granularity string, bucket_start timestamp_ntz, event_type string, event_count bigint, last_arrival timestamp_ntz, batch_id int"


def _seconds(hour: int, day: int) -> Column:
    """``hour`` seconds for hourly buckets, ``day`` for daily ones."""
    return F.make_dt_interval(secs=F.when(F.col("granularity") == "hour", F.lit(hour)).otherwise(F.lit(day)))


def _partial_counts(events: DataFrame) -> DataFrame:
    hours = events.groupBy(hour_start(F.col("processed_time")).alias("bucket_start"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count"), F.max("processed_time").alias("last_arrival")
    )
    days = add_up(hours.withColumn("bucket_start", day_start(F.col("bucket_start"))), ["bucket_start", "event_type"])
    return hours.withColumn("granularity", F.lit("hour")).unionByName(days.withColumn("granularity", F.lit("day")))


def _with_clock(counts: DataFrame) -> DataFrame:
    return counts.crossJoin(F.broadcast(counts.agg(F.max("last_arrival").alias("_now"))))  # one row


def start_live_counters(
    events: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int | None = None,
    hourly_ttl: int = 86400,
    daily_ttl: int = 604800,
) -> StreamingQuery:
    """Count arriving events into the counter table ``out_dir``.

    Every ``compact_every`` batches the counts so far are summed into a base
    table.  It leaves out the buckets that have expired even if an event of
    their last moment is still to come.
    """

    def unexpired(batches: DataFrame, keys) -> DataFrame:
        ends = F.col("bucket_start") + _seconds(3600 + hourly_ttl, 86400 + daily_ttl)
        return _with_clock(add_up(batches, keys)).filter(F.col("_now") <= ends).drop("_now")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(_partial_counts(batch), out_dir, batch_id)
        if compact_every and batch_id > 0 and batch_id % int(compact_every) == 0:
            compact_updates(batch.sparkSession, out_dir, KEYS, SCHEMA, batch_id, unexpired)

    return run_query(events, checkpoint, on_batch, trigger=trigger)


def live_period_ranks(spark: SparkSession, out_dir: str, hourly_ttl: int = 86400, daily_ttl: int = 604800) -> DataFrame:
    """Every type of every live hour and day, ranked by count.

    The top n types of a period are its ranks 1 to n.
    """
    bucket = Window.partitionBy("granularity", "bucket_start")
    counts = _with_clock(read_current(spark, out_dir, KEYS, SCHEMA))
    expiry = F.max("last_arrival").over(bucket) + _seconds(hourly_ttl, daily_ttl)
    alive = counts.withColumn("_expiry", expiry).filter(F.col("_now") <= F.col("_expiry"))
    start = F.col("bucket_start")
    return alive.select(
        "granularity",
        F.when(F.col("granularity") == "hour", hour_label(start)).otherwise(day_label(start)).alias("bucket"),
        F.row_number().over(bucket.orderBy(*by_count("event_type"))).alias("rank"),
        "event_type",
        "event_count",
    )
