"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import approx
from clicktrail.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def events(spark, request):
    return read_table(spark, request.getfixturevalue(request.param), "stored_events")


def test_distinct_users_within_five_percent(events):
    exact = {
        r.event_date: (r.rows, r.users)
        for r in events.groupBy(F.to_date("event_time").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))
        .collect()
    }
    got = approx.approx_distinct_users(events).collect()
    assert {r.event_date for r in got} == set(exact)
    for r in got:
        rows, users = exact[r.event_date]
        assert r.row_count == rows
        assert abs(r.distinct_users - users) <= 0.05 * users


def test_heavy_users_found_with_accurate_counts(events):
    total = events.count()
    exact = {r.user_id: r.n for r in events.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.user_id: r.estimated_count for r in approx.approx_top_active_users(events).collect()}
    must = {u for u, n in exact.items() if n >= 0.01 * total}
    assert must <= set(got)
    for user, estimate in got.items():
        assert exact[user] >= 0.005 * total
        assert abs(estimate - exact[user]) <= 0.05 * exact[user]


def test_lag_quantiles_within_rank_error(events):
    lag = (F.unix_micros(F.col("processed_time").cast("timestamp")) - F.unix_micros(F.col("event_time").cast("timestamp"))) / 1e6
    lags = {}
    for r in events.select("topic", lag.alias("lag")).collect():
        lags.setdefault(r.topic, []).append(r.lag)
    for r in approx.ingest_lag_quantiles(events).collect():
        values = sorted(lags[r.topic])
        n = len(values)
        assert r.row_count == n
        for q, estimate in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low = sum(1 for v in values if v < estimate)
            high = sum(1 for v in values if v <= estimate)
            target = q * n
            assert low - 0.01 * n <= target <= high + 0.01 * n, (r.topic, q, estimate)
