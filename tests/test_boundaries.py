"""Hand-written boundary cases for levels, trends, periods, windows and limits.

All events here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.columns import activity_level, client_ip, critical_flag, collector_topic, hot_level, publisher_topic
from clicktrail.functions.ranking import global_rank, require_positive
from clicktrail.operators import counts, lookups, recent
from clicktrail.schema import STORED_EVENT

T0 = dt.datetime(2025, 3, 1, 0, 0, 0)


def _events(spark, rows):
    """Rows of (id, user, type, event_time, processed_time[, offset]) as stored events."""
    full = []
    for r in rows:
        rid, user, etype, et, pt = r[:5]
        offset = r[5] if len(r) > 5 else rid
        full.append((rid, user, etype, "WEB", et, None, None, None, None, pt, "clickstream-other", 0, offset))
    return spark.createDataFrame(full, STORED_EVENT)


def test_hot_and_activity_levels(spark):
    df = spark.createDataFrame([(v,) for v in (49, 50, 99, 100, 499, 500, 999, 1000)], "n long")
    got = df.select("n", hot_level(F.col("n")).alias("h"), activity_level(F.col("n")).alias("a")).collect()
    assert [r.h for r in got] == ["NORMAL", "TRENDING", "TRENDING", "HOT", "HOT", "HOT", "HOT", "HOT"]
    assert [r.a for r in got] == ["LOW", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "VERY_HIGH"]


def test_routing_and_criticality(spark):
    df = spark.createDataFrame([("click",), ("Button_Click",), ("purchase",), (None,), ("LINK_CLICK",)], "t string")
    got = df.select(
        collector_topic(F.col("t")).alias("c"), publisher_topic(F.col("t")).alias("p"), critical_flag(F.col("t")).alias("k")
    ).collect()
    assert [r.c for r in got] == [
        "clickstream-other", "clickstream-click", "clickstream-purchase", "clickstream-other", "clickstream-click",
    ]
    assert [r.p for r in got] == [
        "clickstream-click", "clickstream-other", "clickstream-purchase", "clickstream", "clickstream-other",
    ]
    assert [r.k for r in got] == [False, False, True, False, False]


def test_client_ip_rules(spark):
    rows = [
        ("", "1.1.1.1", "9.9.9.9"),
        (None, "203.0.113.40, 10.7.0.2", "9.9.9.9"),
        (None, "", "9.9.9.9"),
        (None, None, "9.9.9.9"),
        (None, "\t 8.8.8.8 ,x", "9.9.9.9"),
    ]
    df = spark.createDataFrame(rows, "ip string, xff string, remote string")
    got = [r.c for r in df.select(client_ip(F.col("ip"), F.col("xff"), F.col("remote")).alias("c")).collect()]
    assert got == ["", "203.0.113.40", "9.9.9.9", "9.9.9.9", "8.8.8.8"]


def _hour(h, m=0):
    return T0 + dt.timedelta(hours=h, minutes=m)


def test_trending_growth_cases(spark):
    rows, rid = [], 0

    def add(etype, hour, n):
        nonlocal rid
        for i in range(n):
            rid += 1
            rows.append((rid, f"u{rid}", etype, _hour(hour, i % 60), _hour(hour, i % 60)))

    # previous hour 1 -> current hour 2: 10 to 12, 10 to 13, 10 to 7, 0 to 1, 10 to 0
    for etype, before, after in (("A", 10, 12), ("B", 10, 13), ("C", 10, 7), ("D", 0, 1), ("E", 10, 0)):
        add(etype, 1, before)
        add(etype, 2, after)
    got = {
        r.event_type: r
        for r in counts.trending_event_types(_events(spark, rows), n=10, min_growth=20).collect()
        if r.hour == _hour(2)
    }
    assert set(got) == {"B", "C", "D"}
    assert got["B"].growth == pytest.approx(30.0) and got["B"].previous_count == 10
    assert got["C"].growth == pytest.approx(-30.0)
    assert got["D"].growth == pytest.approx(100.0) and got["D"].previous_count is None


def test_trending_eleventh_type_counts_as_new(spark):
    rows, rid = [], 0
    for k in range(11):
        for hour, n in ((1, 30 - k), (2, 5 if k < 10 else 40)):
            for i in range(n):
                rid += 1
                rows.append((rid, "u", f"T{k:02d}", _hour(hour, i % 60), _hour(hour, i % 60)))
    got = {
        r.event_type: r
        for r in counts.trending_event_types(_events(spark, rows), n=10, min_growth=20).collect()
        if r.hour == _hour(2)
    }
    assert got["T10"].growth == pytest.approx(100.0) and got["T10"].previous_count is None


def test_month_period_clamps_and_includes_bounds(spark):
    as_of = dt.datetime(2024, 3, 31, 10, 0, 0)
    start = dt.datetime(2024, 2, 29, 10, 0, 0)
    rows = [(1, "u", "PAGE_VIEW", start, start), (2, "u", "PAGE_VIEW", as_of, as_of),
            (3, "u", "PAGE_VIEW", start - dt.timedelta(seconds=1), as_of)]
    got = {r.period: r for r in counts.count_type_in_period(_events(spark, rows), "PAGE_VIEW", as_of).collect()}
    assert got["month"].start_time == start
    assert got["month"].event_count == 2
    assert got["hour"].event_count == 1


def test_activity_window_of_latest_fifty(spark):
    rows = []
    for i in range(60):
        etype = "OLD" if i < 10 else f"T{i % 5}"
        rows.append((i + 1, "u", etype, _hour(0, i), _hour(0, i)))
    score = recent.user_activity_score(_events(spark, rows), last=50).first()
    assert (score.window_events, score.window_types, score.activity_score) == (50, 5, 100)
    heat = recent.user_heatmap(_events(spark, rows), last=50).first()
    assert heat.activity_level == "MEDIUM" and sum(heat.type_distribution.values()) == 50
    assert score.user_id == "u"


def test_old_event_arriving_last(spark):
    rows = [
        (1, "u", "A", _hour(5), _hour(5)),
        (2, "u", "B", _hour(6), _hour(6)),
        (3, "u", "OLD", _hour(1), _hour(7)),
    ]
    events = _events(spark, rows)
    assert recent.recent_events(events).orderBy("rank").first().event_type == "OLD"
    history = lookups.user_events(events).orderBy("rank").collect()
    assert history[-1].event_type == "OLD" and history[0].event_type == "B"


def test_expiry_runs(spark):
    rows = [(i + 1, "u", "A", _hour(h), _hour(h)) for i, h in enumerate((0, 20, 40, 70))]
    events = _events(spark, rows)
    assert recent.live_recent_events(events, _hour(41)).count() == 3
    assert recent.live_recent_events(events, _hour(65)).count() == 0
    assert recent.live_recent_events(events, _hour(71)).count() == 1


def test_history_and_page_clamps(spark):
    rows = [(i + 1, "u", "A", _hour(0, i % 60) + dt.timedelta(hours=i // 60), _hour(0)) for i in range(1200)]
    events = _events(spark, rows)
    assert lookups.user_events(events, limit=1001).count() == 1000
    page = lookups.page_events(events, page_index=0, size=101).collect()
    assert len(page) == 100 and page[0].total_pages == 12 and page[0].rank == 1
    with pytest.raises(ValueError):
        require_positive(0)


def test_today_includes_early_hours(spark):
    rows = [(1, "u", "A", _hour(0, 10), _hour(0, 10)), (2, "u", "A", _hour(9), _hour(9))]
    got = counts.today_stats(_events(spark, rows), _hour(12)).first()
    assert got.event_count == 2 and got.period == "2025-03-01"


def test_global_rank_matches_sorting(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    ranked = global_rank(df.repartition(7), [F.col("k").desc(), F.col("id").asc()]).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
    by_rank = [(r.k, r.id) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert by_rank == sorted(((r.k, r.id) for r in ranked), key=lambda t: (-t[0], t[1]))


def test_scores_over_live_lists(spark):
    rows = [(i + 1, "u", f"T{i % 3}", _hour(h), _hour(h)) for i, h in enumerate((0, 1, 2, 40, 41))]
    events = _events(spark, rows)
    live = recent.user_activity_score(events, last=50, as_of=_hour(42)).first()
    assert (live.window_events, live.window_types) == (2, 2)
    assert recent.user_activity_score(events, last=50, as_of=_hour(70)).count() == 0
    assert recent.user_heatmap(events, last=1, as_of=_hour(42)).first().total_events == 1


def test_prefix_listing_with_limit(spark):
    rows = [(i + 1, f"user_5{i % 3}", "A", _hour(0), _hour(i)) for i in range(10)]
    got = lookups.events_by_user_prefix(_events(spark, rows), "user_51", limit=2).orderBy("rank").collect()
    assert [r.id for r in got] == [8, 5] and [r.rank for r in got] == [1, 2]


def test_merge_keeps_one_row_per_key(spark):
    from clicktrail.operators.daily_stats import merge_daily_stats

    day = dt.date(2025, 3, 1)
    old = spark.createDataFrame(
        [
            (1, "u", "A", 5, _hour(1), day, _hour(0), _hour(1)),
            (2, "u", "A", 6, _hour(2), day, _hour(0), _hour(3)),
            (3, "v", "B", None, None, day, _hour(0), _hour(0)),
        ],
        "id long, user_id string, event_type string, event_count long, last_event_time timestamp_ntz, "
        "stat_date date, created_at timestamp_ntz, updated_at timestamp_ntz",
    )
    rollup = spark.createDataFrame(
        [("v", "B", day, 2, _hour(5)), ("w", "C", day, 1, _hour(6))],
        "user_id string, event_type string, stat_date date, event_count long, last_event_time timestamp_ntz",
    )
    got = {(r.user_id, r.event_type): r for r in merge_daily_stats(old, rollup, merged_at=_hour(9)).collect()}
    assert set(got) == {("u", "A"), ("v", "B"), ("w", "C")}
    assert got[("u", "A")].event_count == 6 and got[("u", "A")].id == 2
    assert got[("v", "B")].event_count == 2 and got[("v", "B")].id == 3 and got[("v", "B")].updated_at == _hour(9)
    assert got[("w", "C")].id == 4 and got[("w", "C")].created_at == _hour(9)


def test_period_names(spark):
    as_of = _hour(30)
    rows = [(i + 1, "u", "A", _hour(30) - dt.timedelta(hours=h), _hour(30)) for i, h in enumerate((0, 2, 25, 100))]
    got = {r.period: r.event_count for r in counts.count_type_in_period(_events(spark, rows), "A", as_of, ("HOUR", "", "bogus", "week")).collect()}
    assert got == {"HOUR": 1, "": 2, "bogus": 2, "week": 4}


def test_top_types_of_one_bucket(spark):
    rows = [(i + 1, "u", f"T{i % 2}", _hour(i % 3), _hour(0)) for i in range(12)]
    events = _events(spark, rows)
    hour = counts.top_types_for_period(events, period="2025-03-01-01").collect()
    assert {r.bucket for r in hour} == {"2025-03-01-01"} and {r.granularity for r in hour} == {"hour"}
    day = counts.top_types_for_period(events, period="2025-03-01").collect()
    assert [(r.rank, r.event_type, r.event_count) for r in sorted(day, key=lambda r: r.rank)] == [(1, "T0", 6), (2, "T1", 6)]
