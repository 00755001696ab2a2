"""Multi-section reports and the jobs that write them.

Each report is one DataFrame built by ``unionByName`` over small ranked
parts, so the whole report is planned (and its scans shared) by Catalyst.
The ``run_*`` jobs also write their side tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import by_count, ts_lit
from clicktrail.functions.ranking import global_rank
from clicktrail.operators import counts, lookups
from clicktrail.sources import snapshot as snapshots

HOT_REPORT_COLUMNS = ["section", "rank", "key", "event_count", "report_time"]
REFRESH_COLUMNS = ["section", "rank", "key", "event_count", "level", "growth"]


def hot_data_report(events: DataFrame, as_of, types: int = 10, users: int = 20) -> DataFrame:
    """Top types, top users, this hour's and today's top types, and counter
    sizes, as ``(section, rank, key, event_count, report_time)`` rows."""
    report_time = ts_lit(as_of)

    def section(name: str, df: DataFrame, key: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            F.col("rank").cast("int").alias("rank"),
            F.col(key).alias("key"),
            F.col("event_count").cast("long").alias("event_count"),
        )

    type_counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    user_counts = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count"))
    sizes = counts.cardinalities_of_counts(type_counts, user_counts, snapshot_n=types)
    size_rows = sizes.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("rank"), F.lit(name).alias("key"), F.col(name).alias("event_count"))
                    for i, name in enumerate(("distinct_event_types", "distinct_users", "snapshot_size"))
                ]
            )
        ).alias("s")
    ).select(F.lit("sizes").alias("section"), F.col("s.rank").cast("int").alias("rank"), "s.key", "s.event_count")
    parts = [
        section("top_types", counts.rank_counts(type_counts, "event_type", types), "event_type"),
        section("top_users", counts.rank_counts(user_counts, "user_id", users), "user_id"),
        section("hour_types", counts.current_hour_stats(events, as_of, types), "event_type"),
        section("day_types", counts.today_stats(events, as_of, types), "event_type"),
        size_rows,
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("report_time", report_time).select(*HOT_REPORT_COLUMNS)


def _rank_trends(trends: DataFrame) -> DataFrame:
    """Number one hour's trends (at most ``n`` rows) by growth, then type."""
    return trends.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("growth").desc(), F.col("event_type").asc())),
    )


def hot_data_refresh(events: DataFrame, as_of, types: int = 10, users: int = 20) -> DataFrame:
    """The periodic hot-data analysis as ``(section, rank, key, event_count,
    level, growth)``: labelled hot types, labelled active users, and the
    trends of ``as_of``'s hour so far against the full hour before (growth
    only there, level only outside)."""
    return refresh_sections(
        counts.hot_event_types(events, types),
        counts.active_user_levels(events, users),
        counts.trending_event_types(events, types, 20, as_of=as_of),
    )


def refresh_from_counters(
    type_counts: DataFrame, user_counts: DataFrame, hour_counts: DataFrame, hour, types: int = 10, users: int = 20
) -> DataFrame:
    """The same sections computed from live counter tables."""
    return refresh_sections(
        counts.label_hot_types(type_counts, types),
        counts.label_active_users(user_counts, users),
        counts.trending_from_counts(hour_counts, types, 20, hour=hour),
    )


def refresh_sections(hot_types: DataFrame, active_users: DataFrame, trends: DataFrame) -> DataFrame:
    """Stack labelled types, labelled users and ranked trends into one table."""
    hot = hot_types.select(
        F.lit("hot_types").alias("section"),
        "rank",
        F.col("event_type").alias("key"),
        "event_count",
        F.col("hot_level").alias("level"),
        F.lit(None).cast("double").alias("growth"),
    )
    active = active_users.select(
        F.lit("active_users").alias("section"),
        "rank",
        F.col("user_id").alias("key"),
        "event_count",
        F.col("activity_level").alias("level"),
        F.lit(None).cast("double").alias("growth"),
    )
    trending = _rank_trends(trends).select(
        F.lit("trending").alias("section"),
        F.col("rank").cast("int").alias("rank"),
        F.col("event_type").alias("key"),
        F.col("current_count").alias("event_count"),
        F.lit(None).cast("string").alias("level"),
        "growth",
    )
    return hot.unionByName(active).unionByName(trending).select(*REFRESH_COLUMNS)


def write_refresh(report: DataFrame, as_of, out_dir: str, run_id: str) -> DataFrame:
    """Write one refresh's sections as a table partitioned by section under
    ``out_dir/hot_data/run=<run_id>``, replace the top-types snapshot by its
    hot types unless there are none, and return the sections read back.

    Rewriting the same ``run_id`` replaces only that run's own folder, so a
    retried refresh leaves one copy.
    """
    run_path = os.path.join(out_dir, "hot_data", f"run={run_id}")
    report.coalesce(1).write.mode("overwrite").partitionBy("section").parquet(run_path)
    schema = "section string, rank int, key string, event_count bigint, level string, growth double"
    written = report.sparkSession.read.schema(schema).parquet(run_path).select(*REFRESH_COLUMNS)
    hot = written.filter(F.col("section") == "hot_types")
    snapshot = hot.select("rank", F.col("key").alias("event_type"), "event_count", ts_lit(as_of).alias("snapshot_time"))
    snapshots.write_snapshot(snapshot, os.path.join(out_dir, "top_events_snapshot"))
    return written


def run_hot_data_refresh(
    events: DataFrame, as_of, out_dir: str, run_id: str, types: int = 10, users: int = 20
) -> DataFrame:
    """Compute one refresh from events, write it with :func:`write_refresh` and return it."""
    return write_refresh(hot_data_refresh(events, as_of, types, users), as_of, out_dir, run_id)


def _type_totals(events: DataFrame, with_times: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("event_count")]
    if with_times:
        aggs += [F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")]
    per_type = events.groupBy("event_type").agg(*aggs)
    total = per_type.agg(F.sum("event_count").cast("long").alias("total_events"))
    ranked = global_rank(per_type, by_count("event_type")).withColumn("rank", F.col("rank").cast("int"))
    return ranked.crossJoin(total)


def storage_validation_report(events: DataFrame) -> DataFrame:
    """Per type: count, first and last event time, with the table total on every row."""
    return _type_totals(events, True).select(
        "rank", "event_type", "event_count", "first_event", "last_event", "total_events"
    )


def run_storage_validation(events: DataFrame, out_dir: str) -> DataFrame:
    """Write the latest-ten preview as a side table (into a new folder under
    ``out_dir``) and return the report."""
    lookups.latest_events_preview(events, 10).coalesce(1).write.mode("error").parquet(
        os.path.join(out_dir, "latest_events_preview")
    )
    return storage_validation_report(events)


def data_flow_debug_report(events: DataFrame) -> DataFrame:
    """Per type: count, with the table total on every row."""
    return _type_totals(events, False).select("rank", "event_type", "event_count", "total_events")


def run_data_flow_debug(events: DataFrame, out_dir: str) -> DataFrame:
    """Write the five latest stored rows and the payload hex sample as side
    tables and return the report."""
    lookups.latest_processed(events, 5).coalesce(1).write.mode("error").parquet(
        os.path.join(out_dir, "latest_processed")
    )
    lookups.payload_hex_sample(events, 3).coalesce(1).write.mode("error").parquet(
        os.path.join(out_dir, "payload_hex_sample")
    )
    return data_flow_debug_report(events)
