"""Counts, profiles, time buckets and leaderboards over the event table.

Every aggregate here is exact and plans as a hash aggregate with a partial
(map-side) step, so a user or type holding a third of all rows is reduced
to one row per task before the shuffle.  Keys compare exactly: case and
spaces distinguish types and users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import (
    activity_level,
    by_count,
    day_label,
    day_start,
    event_date_of,
    event_time_between,
    hot_level,
    hour_label,
    hour_minute_label,
    hour_start,
    java_trim,
    micros_between,
    ts_lit,
    whole_seconds_between,
)
from clicktrail.functions.ranking import global_rank, require_positive, top_n, top_n_per_group

PERIODS = ("hour", "day", "week", "month")
_PERIOD_INTERVALS = {
    "hour": "INTERVAL 1 HOUR",
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAYS",
    "month": "INTERVAL 1 MONTH",
}


def total_events(events: DataFrame) -> DataFrame:
    """One row: the number of rows in the event table."""
    return events.agg(F.count(F.lit(1)).alias("total_events"))


def _ranked_counts(counts: DataFrame, key: str) -> DataFrame:
    """Rank a full counts table by count descending, then key."""
    ranked = global_rank(counts, by_count(key))
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Every event type with its row count, ranked largest first."""
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    return _ranked_counts(counts, "event_type").select("rank", "event_type", "event_count")


def event_type_profile(events: DataFrame) -> DataFrame:
    """Per type: count and first and last event time, ranked largest first."""
    profile = events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return _ranked_counts(profile, "event_type").select(
        "rank", "event_type", "event_count", "first_event", "last_event"
    )


def user_event_counts(events: DataFrame, user_id: str | None = None) -> DataFrame:
    """All-time row count per user (all users, or one)."""
    if user_id is not None:
        events = events.filter(F.col("user_id") == user_id)
    return events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"))


def user_event_type_counts(events: DataFrame, user_id: str | None = None) -> DataFrame:
    """Row count per user and event type."""
    if user_id is not None:
        events = events.filter(F.col("user_id") == user_id)
    return events.groupBy("user_id", "event_type").agg(F.count(F.lit(1)).alias("event_count"))


def count_user_events(events: DataFrame, start, end, user_id: str | None = None) -> DataFrame:
    """Per user, the rows with event_time in ``[start, end]``."""
    rows = event_time_between(events, ts_lit(start), ts_lit(end))
    return user_event_counts(rows, user_id)


def period_interval(period: str | None) -> str:
    """The interval of a period name: hour, day, week (7 days) or month,
    case-insensitive; an empty or unknown name means a day."""
    return _PERIOD_INTERVALS.get((period or "").strip().lower(), _PERIOD_INTERVALS["day"])


def count_type_in_period(events: DataFrame, event_type: str, as_of, periods=PERIODS) -> DataFrame:
    """Count of one type over each period ending at ``as_of``, both ends included.

    Periods are hour, day, week (7 days) and a calendar month (the day is
    clamped to the month's end); names are case-insensitive, an empty or
    unknown one counts a day, and each row carries the name as given.  One
    scan serves all periods: the widest range is pushed to the Parquet
    reader, then one conditional count per period.
    """
    periods = list(dict.fromkeys(periods))
    end = ts_lit(as_of)
    starts = {p: end - F.expr(period_interval(p)) for p in periods}
    earliest = F.least(*starts.values()) if len(starts) > 1 else next(iter(starts.values()))
    rows = event_time_between(events.filter(F.col("event_type") == event_type), earliest, end)
    counts = rows.agg(
        *[F.count_if(F.col("event_time") >= starts[p]).alias(f"_c{i}") for i, p in enumerate(periods)]
    )
    per_period = [
        F.struct(
            F.lit(p).alias("period"),
            starts[p].alias("start_time"),
            F.col(f"_c{i}").alias("event_count"),
        )
        for i, p in enumerate(periods)
    ]
    return counts.select(F.explode(F.array(*per_period)).alias("r")).select(
        "r.period",
        F.lit(event_type).alias("event_type"),
        F.col("r.start_time").cast("timestamp_ntz").alias("start_time"),
        end.alias("end_time"),
        F.col("r.event_count").cast("long").alias("event_count"),
    )


def hourly_type_counts(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Row count per clock hour of ``time_col`` and type, labelled ``yyyy-MM-dd-HH``.

    ``time_col="processed_time"`` buckets by arrival, as live counters do.
    """
    return (
        events.groupBy(hour_start(F.col(time_col)).alias("_h"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(hour_label(F.col("_h")).alias("bucket"), "event_type", "event_count")
    )


def daily_type_counts(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Row count per calendar day of ``time_col`` and type, labelled ``yyyy-MM-dd``."""
    return (
        events.groupBy(F.to_date(F.col(time_col)).alias("_d"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select(day_label(F.col("_d")).alias("bucket"), "event_type", "event_count")
    )


def late_arrival_counts(events: DataFrame) -> DataFrame:
    """Per arrival hour: rows, rows that happened before the hour began, and
    the largest lateness of those in whole seconds."""
    arrival_hour = hour_start(F.col("processed_time"))
    lateness = whole_seconds_between(F.col("event_time"), F.col("processed_time"))
    staged = events.select(
        arrival_hour.alias("arrival_hour"),
        (F.col("event_time") < arrival_hour).alias("_late"),
        lateness.alias("_lateness"),
    )
    return staged.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if("_late").alias("late_events"),
        F.max(F.when(F.col("_late"), F.col("_lateness"))).alias("max_lateness_seconds"),
    )


def counter_cardinalities(events: DataFrame, snapshot_n: int = 10) -> DataFrame:
    """Sizes of the live counters: distinct types, distinct users, and rows a
    top-``snapshot_n`` type snapshot holds."""
    return cardinalities_of_counts(
        events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count")),
        events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count")),
        snapshot_n,
    )


def cardinalities_of_counts(type_counts: DataFrame, user_counts: DataFrame, snapshot_n: int = 10) -> DataFrame:
    """Counter sizes from per-type and per-user count tables (one row each key)."""
    types = type_counts.agg(F.count(F.lit(1)).alias("distinct_event_types"))
    users = user_counts.agg(F.count(F.lit(1)).alias("distinct_users"))
    return types.crossJoin(users).select(
        "distinct_event_types",
        "distinct_users",
        F.least(F.col("distinct_event_types"), F.lit(snapshot_n).cast("long")).alias("snapshot_size"),
    )


def user_summary(events: DataFrame, as_of, days: int = 30, user_id: str | None = None) -> DataFrame:
    """Per user: all-time total, rows in the last ``days`` days, counts by type.

    Aggregates (user, type) first, so the second level only sees one row
    per type of a user, however busy the user is.
    """
    if user_id is not None:
        events = events.filter(F.col("user_id") == user_id)
    end = ts_lit(as_of)
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")
    per_type = events.groupBy("user_id", "event_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_time").between(start, end)).alias("recent"),
    )
    return per_type.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("total_events"),
        F.sum("recent").cast("long").alias("recent_events"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("event_type", "n")))).alias("type_counts"),
        end.alias("last_updated"),
    )


def user_daily_stats(events: DataFrame) -> DataFrame:
    """Daily rollup per user, type and event date: rows and latest event time."""
    return events.groupBy("user_id", "event_type", event_date_of(events).alias("stat_date")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("event_time").alias("last_event_time"),
    )


# ---------------------------------------------------------------- leaderboards


def rank_counts(counts: DataFrame, key: str, n: int, count_col: str = "event_count") -> DataFrame:
    """Top ``n`` of a ``(key, event_count)`` table, for example a live counter."""
    return top_n(counts, by_count(key, count_col), n).select(
        F.col("rank").cast("int").alias("rank"), key, count_col
    )


def top_event_types(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent event types of all time."""
    require_positive(n)
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    return rank_counts(counts, "event_type", n)


def top_active_users(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the most events of all time."""
    require_positive(n)
    counts = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"))
    return rank_counts(counts, "user_id", n)


def top_types_in_range(events: DataFrame, start, end, n: int = 10) -> DataFrame:
    """The ``n`` most frequent types with event_time in ``[start, end]``; the
    whole range counts, whatever hour it starts in."""
    return _top_types_between(events, ts_lit(start), ts_lit(end), n)


def today_stats(events: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Top types from midnight of ``as_of``'s day to ``as_of``, labelled by date."""
    end = ts_lit(as_of)
    ranked = _top_types_between(events, day_start(end), end, n)
    return ranked.select(day_label(end).alias("period"), "rank", "event_type", "event_count")


def current_hour_stats(events: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Top types from the start of ``as_of``'s hour to ``as_of``, labelled ``yyyy-MM-dd HH:00``."""
    end = ts_lit(as_of)
    ranked = _top_types_between(events, hour_start(end), end, n)
    return ranked.select(hour_minute_label(end).alias("period"), "rank", "event_type", "event_count")


def _top_types_between(events: DataFrame, start, end, n: int) -> DataFrame:
    """Top ``n`` types with event_time between two time columns, both included."""
    rows = event_time_between(events, start, end)
    return top_event_types(rows, n)


def label_hot_types(type_counts: DataFrame, n: int = 10, hot: int = 100, trending: int = 50) -> DataFrame:
    """Top ``n`` of an ``(event_type, event_count)`` table with its hot level."""
    return rank_counts(type_counts, "event_type", n).withColumn(
        "hot_level", hot_level(F.col("event_count"), hot, trending)
    )


def label_active_users(user_counts: DataFrame, n: int = 20, cuts=(100, 500, 1000)) -> DataFrame:
    """Top ``n`` of a ``(user_id, event_count)`` table with its activity level."""
    return rank_counts(user_counts, "user_id", n).withColumn(
        "activity_level", activity_level(F.col("event_count"), cuts)
    )


def hot_event_types(events: DataFrame, n: int = 10, hot: int = 100, trending: int = 50) -> DataFrame:
    """Top types of all time labelled HOT, TRENDING or NORMAL by count."""
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    return label_hot_types(counts, n, hot, trending)


def active_user_levels(events: DataFrame, n: int = 20, cuts=(100, 500, 1000)) -> DataFrame:
    """Most active users of all time labelled by activity level of their count."""
    counts = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"))
    return label_active_users(counts, n, cuts)


def top_types_for_period(
    events: DataFrame, n: int = 10, granularity: str | None = None, period: str | None = None
) -> DataFrame:
    """Top ``n`` types of every hourly and daily event-time bucket.

    Daily counts are rolled up from the hourly aggregate, so the event table
    is scanned once for both granularities.  ``granularity`` restricts the
    result to ``"hour"`` or ``"day"``; ``period`` to one bucket label, where
    a 13-character label (``yyyy-MM-dd-HH``) is an hour and any other a day.
    """
    if period is not None:
        granularity = "hour" if len(period) == 13 else "day"
    if granularity not in (None, "hour", "day"):
        raise ValueError("granularity must be 'hour', 'day' or None")
    hourly = hour_type_counts(events)
    parts = []
    if granularity in (None, "hour"):
        parts.append(hourly.select(F.lit("hour").alias("granularity"), hour_label(F.col("hour")).alias("bucket"), "event_type", "event_count"))
    if granularity in (None, "day"):
        daily = hourly.groupBy(F.to_date("hour").alias("day"), "event_type").agg(
            F.sum("event_count").cast("long").alias("event_count")
        )
        parts.append(daily.select(F.lit("day").alias("granularity"), day_label(F.col("day")).alias("bucket"), "event_type", "event_count"))
    counts = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if period is not None:
        counts = counts.filter(F.col("bucket") == period)
    ranked = top_n_per_group(counts, ["granularity", "bucket"], by_count("event_type"), n)
    return ranked.select("granularity", "bucket", F.col("rank").cast("int"), "event_type", "event_count")


def hour_type_counts(events: DataFrame) -> DataFrame:
    """``(hour, event_type, event_count)`` by event-time clock hour."""
    return events.groupBy(hour_start(F.col("event_time")).alias("hour"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def range_type_counts(events: DataFrame, hours: DataFrame, start, end) -> DataFrame:
    """``(event_type, event_count)`` with event_time in ``[start, end]``, mostly from stored counts.

    ``hours`` holds the counts of whole hours (:func:`hour_type_counts`).  Events
    are read only before the first and after the last whole hour of the range.
    """
    start, end = (t if isinstance(t, Column) else ts_lit(t) for t in (start, end))
    first = hour_start(start + F.expr("INTERVAL '0 00:59:59.999999' DAY TO SECOND"))
    after = F.greatest(first, hour_start(end + F.expr("INTERVAL '0 00:00:00.000001' DAY TO SECOND")))
    edges = events.filter(F.col("event_time").between(start, end) & ((F.col("event_time") < first) | (F.col("event_time") >= after)))
    if "event_date" in events.columns:
        edges = edges.filter(F.col("event_date").isin(F.to_date(start), F.to_date(end)))
    inner = hours.filter((F.col("hour") >= first) & (F.col("hour") < after))
    if "count_date" in hours.columns:
        inner = inner.filter(F.col("count_date").between(F.to_date(start), F.to_date(end)))
    edge_counts = edges.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    both = inner.select("event_type", "event_count").unionByName(edge_counts)
    return both.groupBy("event_type").agg(F.sum("event_count").cast("long").alias("event_count"))


def rolling_top_types(hours: DataFrame, days: int = 7, n: int = 10) -> DataFrame:
    """For each date with events, the top ``n`` types of the ``days`` dates that end with it.

    Reads stored hourly counts only.  Each day's count is added to the ranges
    that hold the day, so no range is computed from another's cut list.
    """
    daily = hours.groupBy(F.to_date("hour").alias("day"), "event_type").agg(F.sum("event_count").alias("n"))
    ends = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))
    ranges = daily.select(ends.alias("range_end"), "event_type", "n")
    totals = ranges.groupBy("range_end", "event_type").agg(F.sum("n").cast("long").alias("event_count"))
    present = hours.select(F.to_date("hour").alias("range_end")).distinct()
    ranked = top_n_per_group(totals.join(present, "range_end", "left_semi"), ["range_end"], by_count("event_type"), n)
    return ranked.select("range_end", F.col("rank").cast("int").alias("rank"), "event_type", "event_count")


def collated_type_counts(events: DataFrame, collation: str = "UNICODE_CI_AI_RTRIM") -> DataFrame:
    """Types that are equal under a collation, counted together.

    The default ignores letter case, accents and trailing spaces, as the
    relational event table does.  ``event_type`` is the most frequent spelling,
    the first of several; ``spellings`` counts them.  Exact values are counted
    first, so few rows are compared by the slower rules.
    """
    exact = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(-F.col("n"), F.col("event_type")))
    groups = exact.groupBy(F.collate("event_type", collation).alias("same")).agg(
        first.alias("top"), F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("long").alias("event_count")
    )
    return groups.select(F.col("top.event_type").alias("event_type"), "spellings", "event_count")


def trending_from_counts(
    hour_counts: DataFrame, n: int = 10, min_growth: float = 20, hour=None
) -> DataFrame:
    """Hour-over-hour growth from an ``(hour, event_type, event_count)`` table.

    Both hours are cut to their top ``n`` first; a type missing from the
    previous top ``n`` grows 100%, and rows with ``|growth| <= min_growth``
    are dropped.  The previous hour is the clock hour before, so an empty
    hour is compared as empty.  ``hour`` restricts the result to one hour.

    The previous count comes from ``lag`` over each type's top-``n`` hours,
    kept only when that row is exactly one hour earlier: one pass over the
    hourly counts, no self-join.
    """
    top = top_n_per_group(hour_counts, ["hour"], by_count("event_type"), n).drop("rank")
    by_type = Window.partitionBy("event_type").orderBy("hour")
    earlier_hour = F.lag("hour").over(by_type)
    earlier_count = F.lag("event_count").over(by_type)
    previous = F.when(earlier_hour == F.col("hour") - F.expr("INTERVAL 1 HOUR"), earlier_count)
    staged = top.withColumn("previous_count", previous)
    if hour is not None:
        staged = staged.filter(F.col("hour") == hour)
    growth = F.when(F.col("previous_count").isNull(), F.lit(100.0)).otherwise(
        (F.col("event_count") - F.col("previous_count")) / F.col("previous_count") * 100.0
    )
    return staged.select(
        F.col("hour").cast("timestamp_ntz").alias("hour"),
        "event_type",
        F.col("event_count").alias("current_count"),
        "previous_count",
        growth.alias("growth"),
    ).filter(F.abs(F.col("growth")) > F.lit(float(min_growth)))


def trending_event_types(
    events: DataFrame, n: int = 10, min_growth: float = 20, as_of=None
) -> DataFrame:
    """Hour-over-hour growth of each hour's top ``n`` types (see
    :func:`trending_from_counts`).  With ``as_of`` only its hour so far is
    compared with the full hour before."""
    if as_of is None:
        return trending_from_counts(hour_type_counts(events), n, min_growth)
    end = ts_lit(as_of)
    rows = event_time_between(events, hour_start(end) - F.expr("INTERVAL 1 HOUR"), end)
    return trending_from_counts(hour_type_counts(rows), n, min_growth, hour=hour_start(end))


def session_activity(events: DataFrame) -> DataFrame:
    """Per client session: first and last event time, whole seconds between
    them, events and distinct types.

    Session ids compare exactly; events without one are left out.  Types are
    counted in two steps, so a session that holds a third of all rows is a
    few rows per task before the shuffle.
    """
    typed = events.filter(F.col("session_id").isNotNull()).groupBy("session_id", "event_type").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n")
    )
    sessions = typed.groupBy("session_id").agg(
        F.min("first").alias("first_event_time"),
        F.max("last").alias("last_event_time"),
        F.sum("n").cast("long").alias("event_count"),
        F.count("event_type").alias("distinct_types"),
    )
    length = F.floor(micros_between(F.col("first_event_time"), F.col("last_event_time")) / 1_000_000).cast("long")
    return sessions.select("session_id", "first_event_time", "last_event_time", length.alias("duration_seconds"), "event_count", "distinct_types")


def source_variants(events: DataFrame) -> DataFrame:
    """Every stored source value with its canonical form and row count.

    The canonical form has no characters up to U+0020 at its ends and is in
    upper case.
    """
    found = events.groupBy("source").agg(F.count(F.lit(1)).alias("event_count"))
    return found.select("source", F.upper(java_trim(F.col("source"))).alias("canonical_source"), "event_count")
