"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from clicktrail.operators import counts, lookups
from clicktrail.plans import catalog
from clicktrail.sources.tables import read_table, scan_events, write_event_table


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(catalog.find_events(spark, sf001))
    assert "EqualTo(user_id,user_500001)" in text
    assert "EqualTo(event_type,PAGE_VIEW)" in text
    assert "GreaterThanOrEqual(event_time" in text


def test_prefix_filter_is_pushed(spark, sf001):
    events = read_table(spark, sf001, "stored_events")
    text = plan_text(lookups.prefix_rows(events, "user_5000"))
    assert "StringStartsWith(user_id,user_5000)" in text


@pytest.mark.parametrize("name", ["recent_events", "user_events", "user_activity_score", "live_recent_events"])
def test_per_user_limits_are_applied_before_the_shuffle(spark, sf001, name):
    text = plan_text(getattr(catalog, name)(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2, text


@pytest.mark.parametrize("name", ["top_event_types", "top_active_users", "latest_events_preview", "page_events"])
def test_top_k_is_a_bounded_sort(spark, sf001, name):
    assert "TakeOrderedAndProject" in plan_text(getattr(catalog, name)(spark, sf001))


def test_columns_are_pruned(spark, sf001):
    text = plan_text(catalog.top_active_users(spark, sf001))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("event_data" not in line and "device_info" not in line for line in scan)


@pytest.mark.parametrize("name", sorted(n[:-4].lower() for n in dir(catalog) if n.endswith("_SQL") and not n.startswith("_")))
def test_batch_jobs_stay_in_the_jvm(spark, sf001, name):
    text = plan_text(getattr(catalog, name)(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    text = plan_text(catalog.user_event_counts(spark, sf001))
    assert "partial_count" in text


def test_range_jobs_prune_date_partitions(spark, sf001, scratch):
    flat = read_table(spark, sf001, "stored_events")
    path = os.path.join(scratch, "events")
    write_event_table(flat, path, mode="error")
    table = scan_events(spark, path)
    assert "event_date" in table.columns
    start, end = "2025-03-10 00:00:00", "2025-03-12 00:00:00"
    found = lookups.find_events(table, "user_500001", "PAGE_VIEW", start, end)
    text = plan_text(found)
    assert "PartitionFilters: [isnotnull(event_date" in text and "event_date#" in text.split("PartitionFilters:")[1].split("\n")[0]
    assert sorted(r.id for r in found.collect()) == sorted(
        r.id for r in lookups.find_events(flat, "user_500001", "PAGE_VIEW", start, end).collect()
    )
    by_range = counts.top_types_in_range(table, "2025-03-20 00:00:00", "2025-03-22 23:59:59", 10).collect()
    assert by_range == counts.top_types_in_range(flat, "2025-03-20 00:00:00", "2025-03-22 23:59:59", 10).collect()


def test_date_grouping_uses_the_partition_column(spark, sf001, scratch):
    flat = read_table(spark, sf001, "stored_events")
    path = os.path.join(scratch, "events")
    write_event_table(flat, path, mode="error")
    table = scan_events(spark, path)
    key = ["user_id", "event_type", "stat_date"]
    assert sorted(counts.user_daily_stats(table).collect()) == sorted(counts.user_daily_stats(flat).select(*key, "event_count", "last_event_time").collect())
