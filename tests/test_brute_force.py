"""Jobs without a single SQL statement, checked against brute-force answers."""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from clicktrail.operators import counts, daily_stats, ingest, recent
from clicktrail.plans import params as P
from clicktrail.sources.tables import read_table
from compare import duckdb_frame, normalized_rows, spark_frame

NEWEST_50 = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY processed_time DESC NULLS LAST, "offset" DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM stored_events) WHERE rn <= 50
"""


def _rows(df):
    return normalized_rows(spark_frame(df), list(df.columns))


def _sql_rows(sql, tables_dir, columns):
    return normalized_rows(duckdb_frame(sql, tables_dir), columns)


def test_heatmap_distribution_and_levels(spark, sf001):
    events = read_table(spark, sf001, "stored_events")
    heat = recent.user_heatmap(events, last=50)
    flat = heat.select("user_id", F.explode("type_distribution").alias("event_type", "n"))
    want = _sql_rows(f"SELECT user_id, event_type, count(*) AS n FROM ({NEWEST_50}) GROUP BY ALL", sf001,
                     ["user_id", "event_type", "n"])
    assert _rows(flat) == want
    levels = heat.select("user_id", "total_events", "activity_score", "activity_level")
    want_levels = _sql_rows(
        f"""SELECT user_id, count(*) AS total_events, count(*) + 10 * count(DISTINCT event_type) AS activity_score,
                   CASE WHEN count(*) + 10 * count(DISTINCT event_type) >= 1000 THEN 'VERY_HIGH'
                        WHEN count(*) + 10 * count(DISTINCT event_type) >= 500 THEN 'HIGH'
                        WHEN count(*) + 10 * count(DISTINCT event_type) >= 100 THEN 'MEDIUM' ELSE 'LOW' END AS activity_level
            FROM ({NEWEST_50}) GROUP BY user_id""",
        sf001, ["user_id", "total_events", "activity_score", "activity_level"],
    )
    assert _rows(levels) == want_levels


def test_user_summary_counts(spark, odd_dir):
    events = read_table(spark, odd_dir, "stored_events")
    summary = counts.user_summary(events, P.AS_OF, days=30)
    flat = summary.select("user_id", F.explode("type_counts").alias("event_type", "n"))
    assert _rows(flat) == _sql_rows(
        "SELECT user_id, event_type, count(*) AS n FROM stored_events GROUP BY ALL", odd_dir, ["user_id", "event_type", "n"]
    )
    totals = summary.select("user_id", "total_events", "recent_events")
    assert _rows(totals) == _sql_rows(
        f"""SELECT user_id, count(*) AS total_events,
                   count(*) FILTER (WHERE event_time BETWEEN TIMESTAMP '{P.AS_OF}' - INTERVAL 30 DAY
                                    AND TIMESTAMP '{P.AS_OF}') AS recent_events
            FROM stored_events GROUP BY user_id""",
        odd_dir, ["user_id", "total_events", "recent_events"],
    )
    assert summary.filter(F.col("last_updated") != F.lit(P.AS_OF).cast("timestamp_ntz")).count() == 0


def test_daily_stats_merge_values(spark, odd_dir):
    merged = daily_stats.merge_daily_stats(
        read_table(spark, odd_dir, "daily_user_stats"),
        counts.user_daily_stats(read_table(spark, odd_dir, "stored_events")),
    )
    columns = ["user_id", "event_type", "stat_date", "event_count", "last_event_time"]
    want = _sql_rows(
        """WITH r AS (SELECT user_id, event_type, CAST(event_time AS DATE) AS stat_date, count(*) AS event_count,
                             max(event_time) AS last_event_time FROM stored_events GROUP BY ALL)
           SELECT * FROM r
           UNION ALL
           SELECT user_id, event_type, stat_date, event_count, last_event_time FROM daily_user_stats d
           WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = d.user_id AND r.event_type = d.event_type
                             AND r.stat_date = d.stat_date)""",
        odd_dir, columns,
    )
    assert _rows(merged.select(*columns)) == want
    old = read_table(spark, odd_dir, "daily_user_stats").select("user_id", "event_type", "stat_date", "id", "created_at")
    kept = merged.join(old.select("user_id", "event_type", "stat_date"), ["user_id", "event_type", "stat_date"])
    assert _rows(kept.select(*old.columns)) == _rows(old)


ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$")


def _parse_time(value):
    if not isinstance(value, str) or not ISO.match(value):
        return None
    base, _, frac = ISO.match(value).group(1).partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return t.replace(microsecond=int((frac + "000000")[:6])) if frac else t


def _text(value):
    if value is None or isinstance(value, (dict, list)):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def test_topic_record_decoding(spark, odd_dir):
    records = read_table(spark, odd_dir, "topic_records")
    want_stored, want_bad = {}, set()
    for r in records.collect():
        if r.value is None:
            continue
        key = (r.topic, r.partition, r.offset)
        try:
            doc = json.loads(r.value)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            want_bad.add(key)
            continue
        fields = [_text(doc.get(f)) for f in ("userId", "eventType", "source")]
        raw_time = doc.get("eventTime")
        parsed = _parse_time(raw_time)
        if any(f is None for f in fields) or (raw_time is not None and parsed is None):
            want_bad.add(key)
            continue
        want_stored[key] = (*fields, parsed, _text(doc.get("sessionId")), _text(doc.get("deviceInfo")), _text(doc.get("ipAddress")))
    decoded = ingest.decode_topic_records(ingest.distinct_records(records))
    got_bad = {(r.topic, r.partition, r.offset) for r in ingest.quarantined_records(decoded).collect()}
    assert got_bad == want_bad
    got = {}
    for r in ingest.stored_rows(decoded).collect():
        timed = r.event_time if want_stored.get((r.topic, r.partition, r.offset), (None,) * 4)[3] is not None else None
        got[(r.topic, r.partition, r.offset)] = (r.user_id, r.event_type, r.source, timed, r.session_id, r.device_info, r.ip_address)
    assert got == want_stored
