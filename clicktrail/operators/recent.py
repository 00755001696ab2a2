"""Per-user recent-arrival lists, activity scores, heat maps and live buckets.

Recent lists follow **arrival order**: processed_time, then offset, then id,
ascending with nulls first; newest first is its reverse.  Every operator
here first cuts each user to its newest ``k`` arrivals with
``row_number() <= k``.  Catalyst plans that as a partial
``WindowGroupLimit`` before the shuffle, so the busiest user sends at most
``k`` rows per map task and the later per-user work sees at most ``k`` rows
per task input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import (
    activity_level,
    arrival_order_desc,
    day_label,
    hour_label,
    hour_start,
    micros_between,
    ts_lit,
)
from clicktrail.functions.ranking import top_n_per_group

DEFAULT_TTL_SECONDS = 86400
DEFAULT_CAPACITY = 100


def newest_arrivals(events: DataFrame, k: int, user_id: str | None = None) -> DataFrame:
    """Each user's newest ``k`` arrivals with ``rank`` 1 = newest."""
    if user_id is not None:
        events = events.filter(F.col("user_id") == user_id)
    return top_n_per_group(events, ["user_id"], arrival_order_desc(), k)


def recent_events(
    events: DataFrame,
    limit: int = 20,
    capacity: int = DEFAULT_CAPACITY,
    user_id: str | None = None,
) -> DataFrame:
    """The newest ``min(limit, capacity)`` arrivals of every user, payload included."""
    keep = min(int(limit), int(capacity))
    ranked = newest_arrivals(events, keep, user_id)
    return ranked.select(
        "user_id",
        F.col("rank").cast("int").alias("rank"),
        "id",
        "event_type",
        "source",
        "event_time",
        "event_data",
        "processed_time",
    )


def cut_at_last_gap(newest: DataFrame, ttl_seconds: int) -> DataFrame:
    """Keep the arrivals after each user's last gap longer than ``ttl_seconds``.

    ``newest`` holds ranked arrivals (rank 1 = newest) of each user.  A gap
    between a row and its next older row empties the list; only rows newer
    than the newest such gap survive.  Only the ranked rows are needed: a
    gap older than the oldest kept row cannot remove any of them.
    """
    by_user = Window.partitionBy("user_id").orderBy("rank")
    older_time = F.lead("processed_time").over(by_user)
    gap = micros_between(older_time, F.col("processed_time")) > F.lit(int(ttl_seconds) * 1_000_000)
    flagged = newest.withColumn("_gap_rank", F.when(gap, F.col("rank")))
    cut = F.min("_gap_rank").over(Window.partitionBy("user_id"))
    return (
        flagged.withColumn("_cut", cut)
        .filter(F.col("_cut").isNull() | (F.col("rank") <= F.col("_cut")))
        .drop("_gap_rank", "_cut")
    )


def live_recent_events(
    events: DataFrame,
    as_of,
    ttl: int = DEFAULT_TTL_SECONDS,
    capacity: int = DEFAULT_CAPACITY,
    user_id: str | None = None,
) -> DataFrame:
    """Recent-event lists alive at ``as_of``.

    Each arrival renews a ``ttl``-second lifetime for the whole list: a list
    is alive while ``as_of <= last arrival + ttl``, and a gap longer than
    ``ttl`` between consecutive arrivals empties it.  Rows arriving after
    ``as_of`` are not yet seen.
    """
    end = ts_lit(as_of)
    seen = events.filter(F.col("processed_time") <= end)
    newest = newest_arrivals(seen, int(capacity), user_id)
    alive = newest.withColumn(
        "_last", F.max("processed_time").over(Window.partitionBy("user_id"))
    ).filter(end <= F.col("_last") + F.make_dt_interval(secs=F.lit(int(ttl))))
    kept = cut_at_last_gap(alive.drop("_last"), ttl)
    return kept.select(
        "user_id",
        F.col("rank").cast("int").alias("rank"),
        "id",
        "event_type",
        "event_time",
        "processed_time",
    )


def _window_stats(
    events: DataFrame, last: int, user_id: str | None, as_of=None, ttl: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Per user: rows and distinct types among the newest ``last`` arrivals,
    plus the per-type counts of that window.  With ``as_of`` the window is
    the newest ``last`` rows of the live (expiring) list at that moment."""
    if as_of is None:
        newest = newest_arrivals(events, int(last), user_id)
    else:
        newest = live_recent_events(events, as_of, ttl, DEFAULT_CAPACITY, user_id).filter(F.col("rank") <= int(last))
    per_type = newest.groupBy("user_id", "event_type").agg(F.count(F.lit(1)).alias("n"))
    return per_type.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("window_events"),
        F.count(F.lit(1)).cast("long").alias("window_types"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("event_type", "n")))).alias("type_distribution"),
    )


def activity_score(window_events, window_types):
    """Events plus ten per distinct type."""
    return window_events + F.lit(10) * window_types


def user_activity_score(
    events: DataFrame, last: int = 50, user_id: str | None = None, as_of=None, ttl: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Score per user over the newest ``last`` arrivals: events + 10 * distinct types.

    With ``as_of`` the arrivals come from the live recent list at that
    moment (lists expire ``ttl`` seconds after their last arrival).
    """
    stats = _window_stats(events, last, user_id, as_of, ttl)
    return stats.select(
        "user_id",
        "window_events",
        "window_types",
        activity_score(F.col("window_events"), F.col("window_types")).alias("activity_score"),
    )


def user_heatmap(
    events: DataFrame, last: int = 50, user_id: str | None = None, as_of=None, ttl: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Per user over the newest ``last`` arrivals: count, type distribution,
    activity score and its level (VERY_HIGH cannot occur with last=50).
    ``as_of`` reads the live recent list instead, as for the score."""
    stats = _window_stats(events, last, user_id, as_of, ttl)
    score = activity_score(F.col("window_events"), F.col("window_types"))
    return stats.select(
        "user_id",
        F.col("window_events").alias("total_events"),
        "type_distribution",
        score.alias("activity_score"),
        activity_level(score).alias("activity_level"),
    )


def user_dashboard(
    events: DataFrame, as_of, days: int = 30, last: int = 50, user_id: str | None = None
) -> DataFrame:
    """Per user: summary counts, latest event time, and the activity score and
    level of the newest ``last`` arrivals."""
    if user_id is not None:
        events = events.filter(F.col("user_id") == user_id)
    end = ts_lit(as_of)
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    summary = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_time").between(start, end)).alias("recent_events"),
        F.max("event_time").alias("last_event_time"),
    )
    window = user_activity_score(events, last)
    score = F.col("activity_score")
    return (
        summary.join(window, "user_id")
        .select(
            "user_id",
            "total_events",
            "recent_events",
            "last_event_time",
            "window_events",
            "window_types",
            score.alias("activity_score"),
            activity_level(score).alias("activity_level"),
        )
    )


def live_buckets(
    events: DataFrame,
    as_of,
    hourly_ttl: int = 86400,
    daily_ttl: int = 604800,
) -> DataFrame:
    """Hourly and daily type counters by processing time still alive at ``as_of``.

    A bucket lives until ``ttl`` seconds after its latest write of any type.
    Daily counters are rolled up from the hourly aggregate, so the event
    table is scanned once.
    """
    end = ts_lit(as_of)
    seen = events.filter(F.col("processed_time") <= end)
    hourly = seen.groupBy(hour_start(F.col("processed_time")).alias("_start"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("processed_time").alias("_last"),
    )
    daily = hourly.groupBy(F.to_date("_start").alias("_start"), "event_type").agg(
        F.sum("event_count").cast("long").alias("event_count"),
        F.max("_last").alias("_last"),
    )
    parts = []
    for granularity, counts, label, ttl in (
        ("hour", hourly, hour_label(F.col("_start")), hourly_ttl),
        ("day", daily, day_label(F.col("_start")), daily_ttl),
    ):
        alive = counts.withColumn(
            "_bucket_last", F.max("_last").over(Window.partitionBy("_start"))
        ).filter(end <= F.col("_bucket_last") + F.make_dt_interval(secs=F.lit(int(ttl))))
        parts.append(
            alive.select(F.lit(granularity).alias("granularity"), label.alias("bucket"), "event_type", "event_count")
        )
    return parts[0].unionByName(parts[1])
