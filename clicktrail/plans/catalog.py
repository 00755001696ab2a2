"""Named batch jobs over a tables folder.

Each function takes ``(spark, tables_dir)``, reads the tables it needs
under their fixed schemas and runs one operator with the standard
parameters of :mod:`clicktrail.plans.params`.  They return lazy DataFrames.

Where plain SQL states the same result, a ``*_SQL`` constant beside the
job holds it, written for DuckDB over views named after the tables; the
test suite compares each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import approx, audit, counts, journeys, lookups, payloads, recent
from clicktrail.plans import params as P
from clicktrail.session import json_session
from clicktrail.sources.tables import read_table, scan_events as scan_event_table, table_path


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_events")


# ------------------------------------------------------------ recent lists

RECENT_EVENTS_SQL = """
SELECT user_id, rank, id, event_type, source, event_time, event_data, processed_time FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id
      ORDER BY processed_time DESC NULLS LAST, "offset" DESC NULLS LAST, id DESC NULLS LAST) AS INTEGER) AS rank
  FROM stored_events) WHERE rank <= 20
"""


def recent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 20 newest arrivals, payload included."""
    return recent.recent_events(_events(spark, tables_dir), limit=20, capacity=100)


LIVE_RECENT_EVENTS_SQL = f"""
WITH seen AS (SELECT * FROM stored_events WHERE processed_time <= TIMESTAMP '{P.AS_OF}'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY processed_time DESC NULLS LAST, "offset" DESC NULLS LAST, id DESC NULLS LAST) AS rank
  FROM seen),
top AS (SELECT * FROM ranked WHERE rank <= 100),
gaps AS (
  SELECT *,
    max(processed_time) OVER (PARTITION BY user_id) AS last_time,
    CASE WHEN epoch(processed_time) - epoch(lead(processed_time) OVER (PARTITION BY user_id ORDER BY rank)) > 86400
         THEN rank END AS gap_rank
  FROM top),
cut AS (SELECT *, min(gap_rank) OVER (PARTITION BY user_id) AS cut_rank FROM gaps)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, event_type, event_time, processed_time
FROM cut
WHERE TIMESTAMP '{P.AS_OF}' <= last_time + INTERVAL 86400 SECOND
  AND (cut_rank IS NULL OR rank <= cut_rank)
"""


def live_recent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent-event lists still alive at the reporting moment."""
    return recent.live_recent_events(_events(spark, tables_dir), P.AS_OF, ttl=86400, capacity=100)


_WINDOW50_CTE = """
WITH win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY processed_time DESC NULLS LAST, "offset" DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM stored_events) WHERE rn <= 50),
ws AS (SELECT user_id, count(*) AS window_events, count(DISTINCT event_type) AS window_types
       FROM win GROUP BY user_id)
"""

USER_ACTIVITY_SCORE_SQL = _WINDOW50_CTE + """
SELECT user_id, window_events, window_types, window_events + 10 * window_types AS activity_score FROM ws
"""


def user_activity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity score over each user's 50 newest arrivals."""
    return recent.user_activity_score(_events(spark, tables_dir), last=50)


def user_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat map over each user's 50 newest arrivals."""
    return recent.user_heatmap(_events(spark, tables_dir), last=50)


LIVE_BUCKETS_SQL = f"""
WITH seen AS (SELECT * FROM stored_events WHERE processed_time <= TIMESTAMP '{P.AS_OF}'),
b AS (
  SELECT 'hour' AS granularity, strftime(processed_time, '%Y-%m-%d-%H') AS bucket, event_type, processed_time, 86400 AS ttl FROM seen
  UNION ALL
  SELECT 'day', strftime(processed_time, '%Y-%m-%d'), event_type, processed_time, 604800 FROM seen),
c AS (SELECT granularity, bucket, event_type, count(*) AS event_count, max(processed_time) AS last_time, any_value(ttl) AS ttl
      FROM b GROUP BY ALL),
l AS (SELECT *, max(last_time) OVER (PARTITION BY granularity, bucket) AS bucket_last FROM c)
SELECT granularity, bucket, event_type, event_count FROM l
WHERE TIMESTAMP '{P.AS_OF}' <= bucket_last + to_seconds(ttl)
"""


def live_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processing-time type counters not yet expired at the reporting moment."""
    return recent.live_buckets(_events(spark, tables_dir), P.AS_OF, hourly_ttl=86400, daily_ttl=604800)


# ------------------------------------------------------------ counts

EVENT_TYPE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, event_type) AS INTEGER) AS rank, event_type, event_count
FROM (SELECT event_type, count(*) AS event_count FROM stored_events GROUP BY event_type)
"""


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event type's count, largest first."""
    return counts.event_type_counts(_events(spark, tables_dir))


EVENT_TYPE_PROFILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, event_type) AS INTEGER) AS rank,
       event_type, event_count, first_event, last_event
FROM (SELECT event_type, count(*) AS event_count, min(event_time) AS first_event, max(event_time) AS last_event
      FROM stored_events GROUP BY event_type)
"""


def event_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type: count, first and last event time."""
    return counts.event_type_profile(_events(spark, tables_dir))


USER_EVENT_COUNTS_SQL = "SELECT user_id, count(*) AS event_count FROM stored_events GROUP BY user_id"


def user_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count per user."""
    return counts.user_event_counts(_events(spark, tables_dir))


HOURLY_TYPE_COUNTS_SQL = """
SELECT strftime(event_time, '%Y-%m-%d-%H') AS bucket, event_type, count(*) AS event_count
FROM stored_events GROUP BY ALL
"""


def hourly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per event-time hour and type."""
    return counts.hourly_type_counts(_events(spark, tables_dir))


DAILY_TYPE_COUNTS_SQL = """
SELECT strftime(event_time, '%Y-%m-%d') AS bucket, event_type, count(*) AS event_count
FROM stored_events GROUP BY ALL
"""


def daily_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per event-time day and type."""
    return counts.daily_type_counts(_events(spark, tables_dir))


ARRIVAL_HOURLY_TYPE_COUNTS_SQL = """
SELECT strftime(processed_time, '%Y-%m-%d-%H') AS bucket, event_type, count(*) AS event_count
FROM stored_events GROUP BY ALL
"""


def arrival_hourly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per arrival (processing-time) hour and type."""
    return counts.hourly_type_counts(_events(spark, tables_dir), time_col="processed_time")


LATE_ARRIVAL_COUNTS_SQL = """
SELECT date_trunc('hour', processed_time) AS arrival_hour,
       count(*) AS total_events,
       count(*) FILTER (WHERE event_time < date_trunc('hour', processed_time)) AS late_events,
       max(CAST(epoch(processed_time) - epoch(event_time) AS BIGINT))
         FILTER (WHERE event_time < date_trunc('hour', processed_time)) AS max_lateness_seconds
FROM stored_events GROUP BY 1
"""


def late_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: rows, late rows and the largest lateness."""
    return counts.late_arrival_counts(_events(spark, tables_dir))


COUNTER_CARDINALITIES_SQL = """
SELECT count(DISTINCT event_type) AS distinct_event_types, count(DISTINCT user_id) AS distinct_users,
       least(count(DISTINCT event_type), 10) AS snapshot_size
FROM stored_events
"""


def counter_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct types, distinct users and top-10 snapshot size."""
    return counts.counter_cardinalities(_events(spark, tables_dir))


def user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: total, last-30-days count and counts by type."""
    return counts.user_summary(_events(spark, tables_dir), P.AS_OF, days=30)


USER_DASHBOARD_SQL = _WINDOW50_CTE + f"""
, s AS (SELECT user_id, count(*) AS total_events,
          count(*) FILTER (WHERE event_time BETWEEN TIMESTAMP '{P.AS_OF}' - INTERVAL 30 DAY AND TIMESTAMP '{P.AS_OF}') AS recent_events,
          max(event_time) AS last_event_time
        FROM stored_events GROUP BY user_id)
SELECT s.user_id, total_events, recent_events, last_event_time, window_events, window_types,
       window_events + 10 * window_types AS activity_score,
       CASE WHEN window_events + 10 * window_types >= 1000 THEN 'VERY_HIGH'
            WHEN window_events + 10 * window_types >= 500 THEN 'HIGH'
            WHEN window_events + 10 * window_types >= 100 THEN 'MEDIUM' ELSE 'LOW' END AS activity_level
FROM s JOIN ws USING (user_id)
"""


def user_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary counts joined with the activity score of the newest arrivals."""
    return recent.user_dashboard(_events(spark, tables_dir), P.AS_OF, days=30, last=50)


USER_EVENT_TYPE_COUNTS_SQL = """
SELECT user_id, event_type, count(*) AS event_count FROM stored_events GROUP BY ALL
"""


def user_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count per user and type."""
    return counts.user_event_type_counts(_events(spark, tables_dir))


COUNT_USER_EVENTS_SQL = f"""
SELECT user_id, count(*) AS event_count FROM stored_events
WHERE event_time BETWEEN TIMESTAMP '{P.COUNT_START}' AND TIMESTAMP '{P.COUNT_END}' GROUP BY user_id
"""


def count_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the rows in the first week of March."""
    return counts.count_user_events(_events(spark, tables_dir), P.COUNT_START, P.COUNT_END)


COUNT_TYPE_IN_PERIOD_SQL = f"""
WITH p(period, start_time) AS (VALUES
  ('hour', TIMESTAMP '{P.AS_OF}' - INTERVAL 1 HOUR),
  ('day', TIMESTAMP '{P.AS_OF}' - INTERVAL 1 DAY),
  ('week', TIMESTAMP '{P.AS_OF}' - INTERVAL 7 DAY),
  ('month', TIMESTAMP '{P.AS_OF}' - INTERVAL 1 MONTH))
SELECT period, '{P.FIND_TYPE}' AS event_type, start_time, TIMESTAMP '{P.AS_OF}' AS end_time,
  (SELECT count(*) FROM stored_events WHERE event_type = '{P.FIND_TYPE}'
     AND event_time BETWEEN p.start_time AND TIMESTAMP '{P.AS_OF}') AS event_count
FROM p
"""


def count_type_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PAGE_VIEW counts over the hour, day, week and month before the moment."""
    return counts.count_type_in_period(_events(spark, tables_dir), P.FIND_TYPE, P.AS_OF)


def _top_sql(key: str, where: str, n: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY event_count DESC, {key}) AS INTEGER) AS rank, {key}, event_count
FROM (SELECT {key}, count(*) AS event_count FROM stored_events {where} GROUP BY {key})
ORDER BY event_count DESC, {key} LIMIT {n}
"""


TOP_EVENT_TYPES_SQL = _top_sql("event_type", "", 10)


def top_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent types."""
    return counts.top_event_types(_events(spark, tables_dir), n=10)


TOP_ACTIVE_USERS_SQL = _top_sql("user_id", "", 20)


def top_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most active users."""
    return counts.top_active_users(_events(spark, tables_dir), n=20)


TOP_TYPES_IN_RANGE_SQL = _top_sql(
    "event_type",
    f"WHERE event_time BETWEEN TIMESTAMP '{P.TOP_RANGE_START}' AND TIMESTAMP '{P.TOP_RANGE_END}'",
    10,
)


def top_types_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent types of 20 to 22 March."""
    return counts.top_types_in_range(_events(spark, tables_dir), P.TOP_RANGE_START, P.TOP_RANGE_END, n=10)


TODAY_STATS_SQL = f"""
SELECT '2025-03-28' AS period, * FROM ({_top_sql(
    "event_type",
    f"WHERE event_time BETWEEN date_trunc('day', TIMESTAMP '{P.AS_OF}') AND TIMESTAMP '{P.AS_OF}'",
    10,
)})
"""


def today_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top types of the reporting day up to the moment."""
    return counts.today_stats(_events(spark, tables_dir), P.AS_OF, n=10)


CURRENT_HOUR_STATS_SQL = f"""
SELECT '2025-03-28 12:00' AS period, * FROM ({_top_sql(
    "event_type",
    f"WHERE event_time BETWEEN date_trunc('hour', TIMESTAMP '{P.AS_OF}') AND TIMESTAMP '{P.AS_OF}'",
    10,
)})
"""


def current_hour_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top types of the reporting hour up to the moment."""
    return counts.current_hour_stats(_events(spark, tables_dir), P.AS_OF, n=10)


HOT_EVENT_TYPES_SQL = f"""
SELECT *, CASE WHEN event_count >= 100 THEN 'HOT' WHEN event_count >= 50 THEN 'TRENDING' ELSE 'NORMAL' END AS hot_level
FROM ({TOP_EVENT_TYPES_SQL})
"""


def hot_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten types labelled HOT, TRENDING or NORMAL."""
    return counts.hot_event_types(_events(spark, tables_dir), n=10)


ACTIVE_USER_LEVELS_SQL = f"""
SELECT *, CASE WHEN event_count >= 1000 THEN 'VERY_HIGH' WHEN event_count >= 500 THEN 'HIGH'
               WHEN event_count >= 100 THEN 'MEDIUM' ELSE 'LOW' END AS activity_level
FROM ({TOP_ACTIVE_USERS_SQL})
"""


def active_user_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top twenty users labelled by activity level."""
    return counts.active_user_levels(_events(spark, tables_dir), n=20)


TOP_TYPES_FOR_PERIOD_SQL = """
WITH c AS (
  SELECT 'hour' AS granularity, strftime(event_time, '%Y-%m-%d-%H') AS bucket, event_type, count(*) AS event_count
  FROM stored_events GROUP BY ALL
  UNION ALL
  SELECT 'day', strftime(event_time, '%Y-%m-%d'), event_type, count(*) FROM stored_events GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY granularity, bucket ORDER BY event_count DESC, event_type) AS rank FROM c)
SELECT granularity, bucket, CAST(rank AS INTEGER) AS rank, event_type, event_count FROM r WHERE rank <= 10
"""


def top_types_for_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten types of every hourly and daily bucket."""
    return counts.top_types_for_period(_events(spark, tables_dir), n=10)


TRENDING_EVENT_TYPES_SQL = """
WITH c AS (SELECT date_trunc('hour', event_time) AS hour, event_type, count(*) AS event_count FROM stored_events GROUP BY ALL),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY event_count DESC, event_type) AS rn FROM c) WHERE rn <= 10),
j AS (SELECT cur.hour, cur.event_type, cur.event_count AS current_count, prev.event_count AS previous_count
      FROM t cur LEFT JOIN t prev ON prev.event_type = cur.event_type AND prev.hour = cur.hour - INTERVAL 1 HOUR)
SELECT hour, event_type, current_count, previous_count,
  CASE WHEN previous_count IS NULL THEN 100.0
       ELSE (current_count - previous_count) / previous_count * 100.0 END AS growth
FROM j
WHERE abs(CASE WHEN previous_count IS NULL THEN 100.0
               ELSE (current_count - previous_count) / previous_count * 100.0 END) > 20
"""


def trending_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-over-hour growth of each hour's top ten types."""
    return counts.trending_event_types(_events(spark, tables_dir), n=10, min_growth=20)


USER_DAILY_STATS_SQL = """
SELECT user_id, event_type, CAST(event_time AS DATE) AS stat_date, count(*) AS event_count,
       max(event_time) AS last_event_time
FROM stored_events GROUP BY ALL
"""


def user_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rollup per user, type and date."""
    return counts.user_daily_stats(_events(spark, tables_dir))


TOTAL_EVENTS_SQL = "SELECT count(*) AS total_events FROM stored_events"


def total_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the event table."""
    return counts.total_events(_events(spark, tables_dir))


# ------------------------------------------------------------ lookups

_VIEW = "id, user_id, event_type, source, event_time, session_id, device_info, ip_address"

FIND_EVENTS_SQL = f"""
SELECT * FROM stored_events WHERE user_id = '{P.HOT_USER}' AND event_type = '{P.FIND_TYPE}'
  AND event_time BETWEEN TIMESTAMP '{P.FIND_START}' AND TIMESTAMP '{P.FIND_END}'
"""


def find_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One user's PAGE_VIEW rows within two days."""
    return lookups.find_events(_events(spark, tables_dir), P.HOT_USER, P.FIND_TYPE, P.FIND_START, P.FIND_END)


EVENTS_BY_USER_PREFIX_SQL = f"""
SELECT row_number() OVER (ORDER BY processed_time DESC, id DESC) AS rank,
       id, user_id, event_type, event_time, processed_time
FROM stored_events WHERE starts_with(user_id, '{P.USER_PREFIX}')
"""


def events_by_user_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of users whose id starts with the prefix, latest processed first."""
    return lookups.events_by_user_prefix(_events(spark, tables_dir), P.USER_PREFIX)


USER_EVENTS_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, {_VIEW} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, id DESC) AS rank FROM stored_events)
WHERE rank <= 100
"""


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 100 latest events."""
    return lookups.user_events(_events(spark, tables_dir), limit=100)


USER_EVENTS_BY_TYPE_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY event_time DESC, id DESC) AS rank, {_VIEW}
  FROM stored_events WHERE user_id = '{P.HOT_USER}' AND event_type = '{P.HISTORY_TYPE}')
WHERE rank BETWEEN 6 AND 10
"""


def user_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second page of five of one user's SEARCH events."""
    return lookups.user_events_by_type(_events(spark, tables_dir), P.HOT_USER, P.HISTORY_TYPE, 1, 5)


USER_EVENTS_IN_RANGE_SQL = f"""
SELECT row_number() OVER (ORDER BY event_time DESC, id DESC) AS rank, {_VIEW}
FROM stored_events WHERE user_id = '{P.HOT_USER}'
  AND event_time BETWEEN TIMESTAMP '{P.RANGE_START}' AND TIMESTAMP '{P.RANGE_END}'
"""


def user_events_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of one user's events on 14 March, latest first."""
    return lookups.user_events_in_range(_events(spark, tables_dir), P.HOT_USER, P.RANGE_START, P.RANGE_END)


def _page_sql(where: str, page_index: int, size: int) -> str:
    return f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY event_time DESC, id DESC) AS rank, {_VIEW},
         count(*) OVER () AS total_elements, CAST(ceil(count(*) OVER () / {size}) AS BIGINT) AS total_pages
  FROM stored_events {where})
WHERE rank > {page_index * size} AND rank <= {page_index * size + size}
"""


PAGE_EVENTS_SQL = _page_sql("", 5, 20)


def page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 5 (size 20) of all events, latest first, with totals."""
    return lookups.page_events(_events(spark, tables_dir), page_index=5, size=20)


PAGE_EVENTS_BY_TYPE_SQL = _page_sql(f"WHERE event_type = '{P.PAGE_TYPE}'", 1, 20)


def page_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 1 (size 20) of the PURCHASE events, latest first, with totals."""
    return lookups.page_events_by_type(_events(spark, tables_dir), P.PAGE_TYPE, page_index=1, size=20)


LATEST_EVENTS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, id DESC) AS INTEGER) AS rank,
       id, user_id, event_type, source, event_time, substring(event_data, 1, 100) AS event_data_sample,
       session_id, device_info, ip_address, processed_time
FROM stored_events ORDER BY event_time DESC, id DESC LIMIT 10
"""


def latest_events_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten latest events with payload starts."""
    return lookups.latest_events_preview(_events(spark, tables_dir), n=10)


LATEST_PROCESSED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY processed_time DESC NULLS LAST, "offset" DESC NULLS LAST, id DESC NULLS LAST) AS INTEGER) AS rank,
       id, user_id, event_type, source, event_time, processed_time, topic, "partition", "offset"
FROM stored_events ORDER BY processed_time DESC NULLS LAST, "offset" DESC NULLS LAST, id DESC NULLS LAST LIMIT 5
"""


def latest_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most recently stored rows with lineage."""
    return lookups.latest_processed(_events(spark, tables_dir), n=5)


PAYLOAD_HEX_SAMPLE_SQL = """
SELECT id, user_id, event_type, upper(hex(encode(substring(event_data, 1, 20)))) AS hex_sample
FROM stored_events WHERE event_data IS NOT NULL ORDER BY id LIMIT 3
"""


def payload_hex_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hex of the first payload characters of the three lowest ids."""
    return lookups.payload_hex_sample(_events(spark, tables_dir), n=3)


def scan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table under its fixed schema, with event_date."""
    return scan_event_table(spark, table_path(tables_dir, "stored_events"))


SCAN_EVENTS_SQL = "SELECT *, CAST(event_time AS DATE) AS event_date FROM stored_events"


# ------------------------------------------------------------ audits

BATCH_RECEIPTS_SQL = """
WITH r AS (
  SELECT request_id, count(*) AS total_events,
    count(*) FILTER (WHERE upper(event_type) IN ('PURCHASE', 'CHECKOUT', 'LOGIN_FAILURE')) AS critical_events,
    count(*) FILTER (WHERE upper(event_type) NOT IN ('PURCHASE', 'CHECKOUT', 'LOGIN_FAILURE')
                        OR coalesce(delivered, false)) AS successful_events
  FROM delivery_log GROUP BY request_id)
SELECT request_id, total_events, critical_events, successful_events,
  CASE WHEN successful_events = total_events THEN 'accepted' ELSE 'partial' END AS status,
  CASE WHEN successful_events = total_events
       THEN 'Batch accepted (' || total_events || ' events, ' || critical_events || ' critical)'
       ELSE 'Partial success: ' || successful_events || ' of ' || total_events || ' events processed ('
            || critical_events || ' critical)' END AS message
FROM r
"""


def batch_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the collector's receipt."""
    return audit.batch_receipts(read_table(spark, tables_dir, "delivery_log"))


PUBLISH_METRICS_SQL = f"""
WITH d AS (SELECT * FROM delivery_log
           WHERE sent_at BETWEEN TIMESTAMP '{P.PUBLISH_START}' AND TIMESTAMP '{P.PUBLISH_END}')
SELECT event_type, count(*) FILTER (WHERE delivered) AS delivered_events,
       count(*) FILTER (WHERE delivered IS NOT TRUE) AS failed_events, CAST(NULL AS DOUBLE) AS events_per_second
FROM d GROUP BY event_type
UNION ALL
SELECT NULL, count(*) FILTER (WHERE delivered), count(*) FILTER (WHERE delivered IS NOT TRUE),
       count(*) FILTER (WHERE delivered) / (epoch(TIMESTAMP '{P.PUBLISH_END}') - epoch(TIMESTAMP '{P.PUBLISH_START}'))
FROM d
"""


def publish_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer metrics for March."""
    return audit.publish_metrics(read_table(spark, tables_dir, "delivery_log"), P.PUBLISH_START, P.PUBLISH_END)


PROCESSING_STATS_SQL = """
SELECT count(*) AS received, count(*) FILTER (WHERE stored) AS stored,
       count(*) - count(*) FILTER (WHERE stored) AS pending, count(*) FILTER (WHERE counted) AS counted,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE counted) / count(*) * 100.0 END AS counted_pct
FROM processing_log
"""


def processing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer processing statistics."""
    return audit.processing_stats(read_table(spark, tables_dir, "processing_log"))


RECONCILE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM processing_log) AS received_count,
       (SELECT count(*) FROM processing_log WHERE stored) AS stored_count,
       (SELECT count(*) FROM stored_events) AS table_count,
       (SELECT count(*) FROM processing_log) - (SELECT count(*) FROM stored_events) AS difference
"""


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received records beside stored rows."""
    return audit.reconcile_counts(read_table(spark, tables_dir, "processing_log"), _events(spark, tables_dir))


REPLAYED_EVENT_AUDIT_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       min(processed_time) AS first_processed, max(processed_time) AS last_processed
FROM stored_events WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""


def replayed_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records stored more than once."""
    return audit.replayed_event_audit(_events(spark, tables_dir))


DEDUP_REPLAYED_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY id) AS rn FROM stored_events
  WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT * FROM stored_events WHERE topic IS NULL OR "partition" IS NULL OR "offset" IS NULL
"""


def dedup_replayed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table with each topic record once."""
    return audit.dedup_replayed_events(_events(spark, tables_dir))


PUBLISHER_ROUTES_SQL = """
SELECT event_type,
  CASE upper(event_type) WHEN 'PAGE_VIEW' THEN 'clickstream-pageview' WHEN 'CLICK' THEN 'clickstream-click'
    WHEN 'SEARCH' THEN 'clickstream-search' WHEN 'PURCHASE' THEN 'clickstream-purchase'
    ELSE 'clickstream-other' END AS topic,
  count(*) AS event_count
FROM stored_events GROUP BY event_type
"""


def publisher_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic per stored type under the second publisher's rule."""
    return audit.publisher_routes(_events(spark, tables_dir))


# ------------------------------------------------------------ approximate


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per event date."""
    return approx.approx_distinct_users(_events(spark, tables_dir))


def approx_top_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users above one percent of all events, from one sketch pass."""
    return approx.approx_top_active_users(_events(spark, tables_dir), min_share=0.01)


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ingest-lag quantiles per topic."""
    return approx.ingest_lag_quantiles(_events(spark, tables_dir))


# ------------------------------------------------------------ more audits

COLLECTOR_ROUTES_SQL = """
SELECT event_type,
  CASE upper(event_type) WHEN 'PAGE_VIEW' THEN 'clickstream-pageview' WHEN 'BUTTON_CLICK' THEN 'clickstream-click'
    WHEN 'LINK_CLICK' THEN 'clickstream-click' WHEN 'SEARCH' THEN 'clickstream-search'
    WHEN 'PURCHASE' THEN 'clickstream-purchase' ELSE 'clickstream-other' END AS topic,
  count(*) AS event_count
FROM stored_events GROUP BY event_type
"""


def collector_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic per stored type under the collector's rule."""
    return audit.collector_routes(_events(spark, tables_dir))


DELIVERY_ERRORS_SQL = """
SELECT topic, error, count(*) FILTER (WHERE delivered IS NOT NULL) AS failed_events,
       count(*) FILTER (WHERE delivered IS NULL) AS unknown_events,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM delivery_log WHERE delivered IS NOT TRUE GROUP BY topic, error
"""


def delivery_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unacknowledged sends per topic and error."""
    return audit.delivery_errors(read_table(spark, tables_dir, "delivery_log"))


CONSUMER_BACKLOG_SQL = """
WITH r AS (SELECT topic, "partition", "offset", bool_or(coalesce(stored, false)) AS s, min(received_at) AS f
           FROM processing_log GROUP BY ALL)
SELECT topic, "partition", count(*) AS records_received, count(*) FILTER (WHERE s) AS records_stored,
       count(*) FILTER (WHERE NOT s) AS records_pending, min(f) FILTER (WHERE NOT s) AS oldest_pending_received
FROM r GROUP BY topic, "partition"
"""


def consumer_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records received but never stored, per topic partition."""
    return audit.consumer_backlog(read_table(spark, tables_dir, "processing_log"))


def repeated_request_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request bodies received more than once at one endpoint."""
    return audit.repeated_request_bodies(read_table(spark, tables_dir, "collect_requests"))


CLIENT_DUPLICATE_EVENTS_SQL = """
SELECT user_id, event_type, event_time, count(*) AS copies,
       count(DISTINCT CASE WHEN topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL
                           THEN (topic, "partition", "offset") END) AS records,
       min(id) AS first_id, max(id) AS last_id
FROM stored_events
GROUP BY user_id, event_type, source, event_time, event_data, session_id, device_info, ip_address
HAVING records >= 2
"""


def client_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event contents stored under two or more topic records."""
    return audit.client_duplicate_events(_events(spark, tables_dir))


SESSION_ACTIVITY_SQL = """
SELECT session_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
  (epoch_us(max(event_time)) - epoch_us(min(event_time))) // 1000000 AS duration_seconds,
  count(*) AS event_count, count(DISTINCT event_type) AS distinct_types
FROM stored_events WHERE session_id IS NOT NULL GROUP BY session_id
"""


def session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last event, length, events and types of every client session."""
    return counts.session_activity(_events(spark, tables_dir))


def source_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical source and row count of every source value as stored."""
    return counts.source_variants(_events(spark, tables_dir))


# ------------------------------------------------------------ journeys

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT session_id, upper(event_type) AS kind, event_time FROM stored_events WHERE session_id IS NOT NULL),
v AS (SELECT session_id, min(event_time) AS view FROM e WHERE kind = 'PRODUCT_VIEW' GROUP BY session_id),
c AS (SELECT session_id, min(event_time) AS cart FROM e JOIN v USING (session_id)
      WHERE kind = 'ADD_TO_CART' AND event_time >= view GROUP BY session_id),
p AS (SELECT session_id, min(event_time) AS purchase FROM e JOIN c USING (session_id)
      WHERE kind = 'PURCHASE' AND event_time >= cart GROUP BY session_id)
SELECT CAST(view AS DATE) AS view_date, count(*) AS viewed_sessions, count(cart) AS cart_sessions,
       count(purchase) AS purchase_sessions, count(purchase) / count(*) * 100 AS conversion_pct
FROM v LEFT JOIN c USING (session_id) LEFT JOIN p USING (session_id) GROUP BY view_date
"""


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that view a product, add to the cart and purchase, by day."""
    return journeys.purchase_funnel(_events(spark, tables_dir))


USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(processed_time AS DATE) AS day FROM stored_events),
f AS (SELECT user_id, min(day) AS cohort_date FROM a GROUP BY user_id),
s AS (SELECT cohort_date, count(*) AS cohort_size FROM f GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_after, cohort_size, count(*) AS active_users,
       count(*) / cohort_size * 100 AS retention_pct
FROM a JOIN f USING (user_id) JOIN s USING (cohort_date) GROUP BY cohort_date, day, cohort_size
"""


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each day's cohort came back on later days."""
    return journeys.user_retention(_events(spark, tables_dir))


def collated_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types counted without regard to letter case, accents and trailing spaces."""
    return counts.collated_type_counts(_events(spark, tables_dir))


# ------------------------------------------------------------ payload reports

_STORED_ONCE_CTE = f"""
WITH once AS ({DEDUP_REPLAYED_EVENTS_SQL}),
o AS (SELECT *, upper(event_type) AS kind, CASE WHEN json_valid(event_data) AND json_type(event_data) = 'OBJECT' THEN event_data END AS data FROM once)
"""

PAGE_TRANSITIONS_SQL = _STORED_ONCE_CTE + """,
v AS (SELECT session_id, event_time, id, json_extract_string(data, '$.page') AS page FROM o
      WHERE kind = 'PAGE_VIEW' AND session_id IS NOT NULL AND json_type(data, '$.page') = 'VARCHAR'),
n AS (SELECT page, lead(page) OVER (PARTITION BY session_id ORDER BY event_time, id) AS next_page FROM v),
c AS (SELECT page, next_page, count(*) AS transitions FROM n GROUP BY ALL)
SELECT page, next_page, transitions, transitions / sum(transitions) OVER (PARTITION BY page) * 100 AS share_pct FROM c
"""


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which page visitors open next from each page, and where sessions end."""
    return payloads.page_transitions(_events(json_session(spark), tables_dir))


DAILY_REVENUE_SQL = _STORED_ONCE_CTE + """,
p AS (SELECT CAST(event_time AS DATE) AS sale_date, user_id,
        CASE WHEN json_type(data, '$.currency') = 'VARCHAR' THEN json_extract_string(data, '$.currency') END AS currency,
        CASE WHEN json_type(data, '$.amount') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(json_extract(data, '$.amount') AS DOUBLE) END AS amount
      FROM o WHERE kind = 'PURCHASE')
SELECT sale_date, currency, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
  count(*) FILTER (amount IS NULL OR amount < 0) AS unpriced, coalesce(sum(amount) FILTER (amount >= 0), 0) AS revenue
FROM p GROUP BY sale_date, currency
"""


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, buyers and revenue per day and currency."""
    return payloads.daily_revenue(_events(json_session(spark), tables_dir))


SEARCH_TERMS_SQL = _STORED_ONCE_CTE + """,
q AS (SELECT user_id, trim(regexp_replace(lower(json_extract_string(data, '$.query')), '[\\x00-\\x20]+', ' ', 'g')) AS term,
        coalesce(json_type(data, '$.results') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(data, '$.results') AS DOUBLE) = 0, false) AS nothing
      FROM o WHERE kind = 'SEARCH' AND json_type(data, '$.query') = 'VARCHAR')
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS searchers, count(*) FILTER (nothing) AS empty_searches
FROM q WHERE term != '' GROUP BY term
"""


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each term is searched, by how many users, and how often nothing is found."""
    return payloads.search_terms(_events(json_session(spark), tables_dir))
