"""Per-user recent-event lists maintained from the event stream.

Each micro-batch writes every user's newest ``capacity`` arrivals among its
own rows; Spark cuts a user's rows down before it shuffles them, so a busy
user costs no more than any other.  Readers take the newest ``capacity`` over
all batches.  An older row can only matter if it is among those, so the lists
are the same whatever order rows arrive in.

Lists expire by the processing time that the rows carry: a gap longer than the
lifetime empties a list, and so does the time since its last arrival.  Readers
apply this, and compaction drops stored lists that expired so long ago that no
late row can bring them back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.functions.columns import micros_between, ts_lit
from clicktrail.operators.recent import cut_at_last_gap, newest_arrivals
from clicktrail.streaming.common import compact_updates, read_current, run_query, write_batch

COLUMNS = ("user_id", "id", "event_type", "event_time", "processed_time", "offset")
BATCH_SCHEMA = (
    "user_id string, id bigint, event_type string, event_time timestamp_ntz, "
    "processed_time timestamp_ntz, offset bigint, batch_id int"
)


def _newest(rows: DataFrame, keys: Sequence[str], capacity: int) -> DataFrame:
    return newest_arrivals(rows, capacity).select(*COLUMNS)


def _without_expired(rows: DataFrame, keys: Sequence[str], capacity: int, ttl: int, lateness: int) -> DataFrame:
    """The newest arrivals of users who had one in the last ``ttl + lateness`` seconds before the newest of all.

    Whatever arrives later is more than ``ttl`` after the rows that are left
    out, so they could not be in a list with it.
    """
    last = rows.groupBy("user_id").agg(F.max("processed_time").alias("_last"))
    newest = rows.agg(F.max("processed_time").alias("_newest"))
    idle = micros_between(F.col("_last"), F.col("_newest")) > F.lit((int(ttl) + int(lateness)) * 1_000_000)
    live = last.crossJoin(F.broadcast(newest)).filter(~idle)
    return _newest(rows.join(live.select("user_id"), "user_id", "left_semi"), keys, capacity)


def start_recent_lists(
    events: DataFrame,
    out_dir: str,
    checkpoint: str,
    capacity: int = 100,
    trigger: dict | None = None,
    compact_every: int | None = None,
    ttl: int = 86400,
    lateness: int | None = None,
) -> StreamingQuery:
    """Write every user's newest ``capacity`` arrivals of each batch.

    With ``compact_every`` the newest arrivals so far are written to a base
    table every that many batches, so readers read one base and the batches
    since.  With ``lateness`` too, the base leaves out users idle for more than
    ``ttl + lateness`` seconds.  This changes no list that is read at the newest
    arrival, as long as no row comes later than ``lateness`` seconds behind it.
    """
    fold = partial(_newest, capacity=capacity)
    compacted = fold if lateness is None else partial(_without_expired, capacity=capacity, ttl=ttl, lateness=lateness)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(fold(batch, ["user_id"]), out_dir, batch_id)
        if compact_every and batch_id > 0 and batch_id % int(compact_every) == 0:
            compact_updates(batch.sparkSession, out_dir, ["user_id"], BATCH_SCHEMA, batch_id, compacted)

    return run_query(events, checkpoint, on_batch, trigger=trigger)


def read_recent_lists(spark: SparkSession, out_dir: str, as_of=None, ttl: int = 86400, capacity: int = 100) -> DataFrame:
    """The lists alive at ``as_of`` (default: the newest arrival seen)."""
    current = read_current(spark, out_dir, ["user_id"], BATCH_SCHEMA, partial(_newest, capacity=capacity))
    ranked = newest_arrivals(current, capacity).withColumn("_last", F.max("processed_time").over(Window.partitionBy("user_id")))
    moment = spark.range(1).select(ts_lit(as_of).alias("_as_of")) if as_of is not None else current.agg(F.max("processed_time").alias("_as_of"))
    alive = ranked.crossJoin(F.broadcast(moment)).filter(
        micros_between(F.col("_last"), F.col("_as_of")) <= F.lit(int(ttl) * 1_000_000)
    )
    kept = cut_at_last_gap(alive, ttl)
    return kept.select("user_id", F.col("rank").cast("int").alias("rank"), "id", "event_type", "event_time", "processed_time")
