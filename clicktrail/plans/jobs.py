"""Named jobs that write tables, and streaming jobs run to completion.

Each function takes ``(spark, tables_dir)``, writes its outputs into a new
folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and returns the result read back from what it
wrote.  Streaming jobs run with an ``availableNow`` trigger: they consume
everything the tables hold in bounded micro-batches, checkpoint, and stop;
started again on the same checkpoint they would only pick up new input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.columns import ts_lit
from clicktrail.operators import audit, counts, daily_stats, ingest, lookups
from clicktrail.plans import params as P
from clicktrail.plans import reports
from clicktrail.schema import COLLECT_REQUEST, STORED_EVENT, STORED_EVENT_COLUMNS, TOPIC_RECORD
from clicktrail.session import json_session, new_work_dir
from clicktrail.sources import clustered, snapshot as snapshots
from clicktrail.sources.dated import list_dates, read_dates, replace_dates
from clicktrail.sources.tables import read_table, table_path, write_event_table
from clicktrail.streaming import counters, daily_stats as stream_stats, hot_analysis, ingest as stream_ingest_jobs
from clicktrail.streaming import live_counters, recent as stream_recent
from clicktrail.streaming.common import finish, read_batches, stream_table


#: Input files that a micro-batch takes at most.
FILES_PER_BATCH = 64


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_events")


def _event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, table_path(tables_dir, "stored_events"), STORED_EVENT, FILES_PER_BATCH)


def _run(purpose: str, spark: SparkSession) -> tuple[str, str]:
    work = new_work_dir(spark, purpose)
    return os.path.join(work, "out"), os.path.join(work, "checkpoint")


# ------------------------------------------------------------ batch writers


def dedup_replayed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the event table with each topic record once, partitioned by
    event date, and read it back."""
    out, _ = _run("dedup-events", spark)
    write_event_table(audit.dedup_replayed_events(_events(spark, tables_dir)), out, mode="error")
    return spark.read.schema(STORED_EVENT).parquet(out).select(*STORED_EVENT_COLUMNS)


def update_daily_stats(existing: DataFrame, events: DataFrame, table: str) -> DataFrame:
    """Merge the daily rollup of ``events`` into the statistics table ``table``
    and return the table.

    The first merge starts from ``existing``.  Later ones write only the dates
    whose statistics the rollup changes; all others keep their files.
    """
    spark = events.sparkSession
    rollup, largest = counts.user_daily_stats(events), {"largest_id": F.max("id")}
    dates = list_dates(spark, table)
    if dates is None:
        replace_dates(daily_stats.merge_daily_stats(existing, rollup), table, "stat_date", largest)
    else:
        rollup = rollup.persist()
        current = read_dates(spark, table)
        changed = [r.stat_date for r in daily_stats.changed_dates(current, rollup).collect()]  # a row per date
        if changed:
            some = lambda rows: rows.filter(F.col("stat_date").isin(changed))
            largest_id = dates.agg(F.max("largest_id")).first()[0]
            replace_dates(daily_stats.merge_daily_stats(some(current), some(rollup), largest_id=largest_id), table, "stat_date", largest)
        rollup.unpersist()
    return read_dates(spark, table).select(*daily_stats.STATS_COLUMNS)


def daily_stats_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the event table's daily rollup into the statistics table."""
    out, _ = _run("daily-stats", spark)
    return update_daily_stats(read_table(spark, tables_dir, "daily_user_stats"), _events(spark, tables_dir), out)


def store_hour_counts(events: DataFrame, table: str) -> DataFrame:
    """Put the hourly type counts of ``events`` in place of those that ``table`` has for
    the same dates; return the whole table (``hour, event_type, event_count, count_date``).

    ``events`` must hold its dates in full, for example those that an ingest wrote to.
    """
    replace_dates(counts.hour_type_counts(events).withColumn("count_date", F.to_date("hour")), table, "count_date")
    return read_dates(events.sparkSession, table)


ROLLING_WEEK_TOP_TYPES_SQL = """
WITH d AS (SELECT CAST(event_time AS DATE) AS day, event_type, count(*) AS n FROM stored_events GROUP BY ALL),
e AS (SELECT DISTINCT day AS range_end FROM d),
w AS (SELECT range_end, event_type, CAST(sum(n) AS BIGINT) AS event_count FROM e JOIN d ON day BETWEEN range_end - 6 AND range_end GROUP BY ALL)
SELECT * FROM (SELECT range_end, CAST(row_number() OVER (PARTITION BY range_end ORDER BY event_count DESC, event_type) AS INTEGER) AS rank,
  event_type, event_count FROM w) WHERE rank <= 10
"""


def rolling_week_top_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day, the top types of the week that ends with it, from stored hourly counts."""
    out, _ = _run("hour-counts", spark)
    return counts.rolling_top_types(store_hour_counts(_events(spark, tables_dir), out), days=7, n=10)


def compact_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the event table in files of one date and a range of users each."""
    out, _ = _run("clustered-events", spark)
    clustered.write_clustered_events(_events(spark, tables_dir), out, max_rows=50_000)
    return clustered.read_clustered_events(spark, out)


EVENT_PAGE_DIRECTORY_SQL = """
WITH r AS (SELECT event_time, id, row_number() OVER (ORDER BY event_time DESC, id DESC) - 1 AS n FROM stored_events)
SELECT n // 20 AS page, count(*) AS row_count, arg_min(event_time, n) AS first_event_time, arg_min(id, n) AS first_id,
  arg_max(event_time, n) AS last_event_time, arg_max(id, n) AS last_id FROM r GROUP BY page
"""


def event_page_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the directory of all pages of the event listing and read it back."""
    out, _ = _run("pages", spark)
    lookups.page_directory(_events(spark, tables_dir), size=20).write.parquet(out)
    return spark.read.parquet(out)


def top_events_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the top-ten snapshot and read it at the reporting moment."""
    out, _ = _run("snapshot", spark)
    snapshots.write_snapshot(snapshots.build_snapshot(_events(spark, tables_dir), P.AS_OF, 10), out)
    return snapshots.read_snapshot(spark, out, P.AS_OF, ttl=3600)


def hot_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top types and users, this hour's and today's top types, counter sizes."""
    return reports.hot_data_report(_events(spark, tables_dir), P.AS_OF, types=10, users=20)


def hot_data_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run of the hot-data job at the reporting moment, written out."""
    out, _ = _run("hot-data", spark)
    return reports.run_hot_data_refresh(_events(spark, tables_dir), P.AS_OF, out, run_id="0")


def storage_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type storage check with the latest-ten preview written aside."""
    out, _ = _run("storage-validation", spark)
    return reports.run_storage_validation(_events(spark, tables_dir), out)


def data_flow_debug_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type data-flow check with lineage and encoding samples written aside."""
    out, _ = _run("data-flow-debug", spark)
    return reports.run_data_flow_debug(_events(spark, tables_dir), out)


def recover_into(records: DataFrame, processing_log: DataFrame, events: DataFrame, as_of, out_dir: str) -> None:
    """Append the lost records as events to the table ``out_dir/events`` and the
    unreadable ones to ``out_dir/quarantine``, stamped with ``as_of``.

    What an earlier run put there is known and not added again.
    """
    spark = events.sparkSession
    lineage = ["topic", "partition", "offset"]
    table, quarantine = os.path.join(out_dir, "events"), os.path.join(out_dir, "quarantine")
    known = events.select(*lineage)
    for path, schema in ((table, STORED_EVENT), (quarantine, stream_ingest_jobs.QUARANTINE_SCHEMA)):
        known = known.unionByName(read_batches(spark, path, schema).select(*lineage))
    lost = ingest.lost_records(records, processing_log, known).withColumn("timestamp", ts_lit(as_of))
    decoded = ingest.decode_topic_records(lost, ts_lit(as_of)).persist()
    try:
        write_event_table(ingest.stored_rows(decoded).drop("event_date").withColumn("id", F.xxhash64(*lineage)), table)
        ingest.quarantined_records(decoded).write.mode("append").parquet(quarantine)
    finally:
        decoded.unpersist()


def recover_lost_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the records that the consumer received but never stored."""
    out, _ = _run("recovered", spark)
    session = json_session(spark)
    records, log, events = (read_table(session, tables_dir, name) for name in ("topic_records", "processing_log", "stored_events"))
    recover_into(records, log, events, P.RECOVERY_TIME, out)
    return spark.read.schema(STORED_EVENT).parquet(os.path.join(out, "events")).select(*STORED_EVENT_COLUMNS)


def republish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every stored record to its topic's folder again, once each; rows
    with an unreadable payload are set aside."""
    out, _ = _run("republished", spark)
    events = audit.dedup_replayed_events(_events(json_session(spark), tables_dir))
    # One write sorts readable and unreadable rows apart, so the table is read once.
    records = ingest.stored_topic_records(events).withColumn("readable", F.col("value").isNotNull())
    records.write.partitionBy("readable", "topic").parquet(out)
    written = spark.read.schema("id bigint, key string, value string, readable boolean, topic string").parquet(out)
    return written.filter("readable").select("id", "topic", "key", "value")


# ------------------------------------------------------------ collection


def _collect(spark: SparkSession, tables_dir: str, lenient: bool) -> str:
    out, checkpoint = _run("collect", spark)
    requests = stream_table(spark, table_path(tables_dir, "collect_requests"), COLLECT_REQUEST, FILES_PER_BATCH)
    finish(stream_ingest_jobs.start_collection(requests, out, checkpoint, lenient_time=lenient))
    return out


def collect_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector over all requests; return the accepted events."""
    return stream_ingest_jobs.read_collected_events(spark, _collect(spark, tables_dir, False))


def collect_ingest_default_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the lenient collector over all requests; return the accepted events."""
    return stream_ingest_jobs.read_collected_events(spark, _collect(spark, tables_dir, True))


def collect_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector over all requests; return every failed check."""
    return stream_ingest_jobs.read_rejects(spark, _collect(spark, tables_dir, False))


def routed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector; return the topic records it wrote."""
    routed = stream_ingest_jobs.read_routed(spark, _collect(spark, tables_dir, False))
    return routed.select("request_id", "position", "topic", "key", "value")


def verify_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector; look every event it accepted up in the event table."""
    return audit.stored_matches(collect_ingest(spark, tables_dir), _events(spark, tables_dir))


def stream_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector as a stream over arriving requests (final accepted rows)."""
    return collect_ingest(spark, tables_dir)


# ------------------------------------------------------------ streaming


def _ingest(spark: SparkSession, tables_dir: str) -> str:
    out, checkpoint = _run("ingest", spark)
    records = stream_table(spark, table_path(tables_dir, "topic_records"), TOPIC_RECORD, FILES_PER_BATCH)
    finish(stream_ingest_jobs.start_event_ingest(records, out, checkpoint))
    return out


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the topic records as a stream into the event table."""
    return stream_ingest_jobs.read_ingested_events(spark, _ingest(spark, tables_dir))


STREAM_INGEST_METRICS_SQL = """
WITH r AS (SELECT topic, partition, "offset", any_value(value) AS value, count(*) AS n FROM topic_records GROUP BY ALL),
j AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS o FROM r),
t AS (SELECT *, json_extract_string(o, '$.eventTime') AS time FROM j),
k AS (SELECT *, value IS NOT NULL AND o IS NOT NULL AND json_extract_string(o, '$.userId') IS NOT NULL
    AND json_extract_string(o, '$.eventType') IS NOT NULL AND json_extract_string(o, '$.source') IS NOT NULL
    AND (time IS NULL OR regexp_matches(time, '^\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d') AND TRY_CAST(left(time, 19) AS TIMESTAMP) IS NOT NULL) AS fine FROM t)
SELECT topic, partition, CAST(sum(n) AS BIGINT) AS received, CAST(sum(n) - count(*) AS BIGINT) AS repeated,
  count(*) FILTER (value IS NULL) AS dropped, count(*) FILTER (value IS NOT NULL AND NOT fine) AS quarantined,
  count(*) FILTER (fine) AS stored, max("offset") AS last_offset
FROM k GROUP BY topic, partition
"""


def stream_ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of the topic records, per topic partition, kept while they were ingested."""
    return stream_ingest_jobs.ingest_figures(spark, _ingest(spark, tables_dir))


def _counter(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    out, checkpoint = _run(kind.replace("_", "-"), spark)
    finish(counters.start_counter(_event_stream(spark, tables_dir), kind, out, checkpoint))
    return counters.read_counter(spark, out, kind)


def stream_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per type from the event stream."""
    return _counter(spark, tables_dir, "type_counts")


def stream_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per user from the event stream."""
    return _counter(spark, tables_dir, "user_counts")


def stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling one-hour event-time counts per type from the event stream."""
    return _counter(spark, tables_dir, "hourly_counts")


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling one-day event-time counts per type from the event stream."""
    return _counter(spark, tables_dir, "daily_counts")


STREAM_LIVE_COUNTERS_SQL = """
WITH b AS (
  SELECT 'hour' AS granularity, strftime(processed_time, '%Y-%m-%d-%H') AS bucket, event_type, processed_time, 86400 AS ttl FROM stored_events
  UNION ALL
  SELECT 'day', strftime(processed_time, '%Y-%m-%d'), event_type, processed_time, 604800 FROM stored_events),
l AS (SELECT granularity, bucket FROM b GROUP BY granularity, bucket, ttl
      HAVING max(processed_time) + to_seconds(ttl) >= (SELECT max(processed_time) FROM stored_events)),
c AS (SELECT granularity, bucket, event_type, count(*) AS event_count FROM b JOIN l USING (granularity, bucket) GROUP BY ALL)
SELECT granularity, bucket, event_type, event_count,
  CAST(row_number() OVER (PARTITION BY granularity, bucket ORDER BY event_count DESC, event_type) AS INTEGER) AS rank
FROM c
"""


def stream_live_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types of every live hour and day of arrival, ranked, from the event stream."""
    out, checkpoint = _run("live-counters", spark)
    finish(live_counters.start_live_counters(_event_stream(spark, tables_dir), out, checkpoint, compact_every=12))
    return live_counters.live_period_ranks(spark, out)


def stream_recent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user live recent lists from the event stream, read at the newest arrival."""
    out, checkpoint = _run("recent-lists", spark)
    finish(stream_recent.start_recent_lists(_event_stream(spark, tables_dir), out, checkpoint, 100))
    return stream_recent.read_recent_lists(spark, out, ttl=86400)


def stream_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily statistics table kept current from the event stream."""
    out, checkpoint = _run("daily-stats-stream", spark)
    finish(stream_stats.start_daily_stats(_event_stream(spark, tables_dir), out, checkpoint))
    base = read_table(spark, tables_dir, "daily_user_stats")
    merged = stream_stats.current_daily_stats(spark, base, out)
    return merged.select("user_id", "event_type", "stat_date", "event_count", "last_event_time")


def stream_hot_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periodic hot-data job driven by the event stream (newest refresh)."""
    out, checkpoint = _run("hot-analysis", spark)
    finish(hot_analysis.start_hot_analysis(_event_stream(spark, tables_dir), out, checkpoint))
    return hot_analysis.latest_refresh(spark, out)
