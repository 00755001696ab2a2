"""Writing jobs: snapshots, reports and rewritten tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import audit, counts, lookups
from clicktrail.plans import jobs, reports
from clicktrail.plans import params as P
from clicktrail.sources import clustered, snapshot as snapshots
from clicktrail.sources.dated import read_dates
from clicktrail.sources.tables import read_table, scan_events, with_event_date, write_event_table
from compare import assert_same, normalized_rows, spark_frame


def _rows(df):
    return normalized_rows(spark_frame(df), list(df.columns))


def test_snapshot_expires_and_empty_result_keeps_the_old_one(spark, sf001, scratch):
    events = read_table(spark, sf001, "stored_events")
    path = os.path.join(scratch, "snapshot")
    assert snapshots.write_snapshot(snapshots.build_snapshot(events, P.AS_OF, 10), path)
    fresh = snapshots.read_snapshot(spark, path, "2025-03-28 13:30:00", ttl=3600)
    assert fresh.count() == 10
    assert snapshots.read_snapshot(spark, path, "2025-03-28 13:30:01", ttl=3600).count() == 0
    empty = snapshots.build_snapshot(events.filter(F.lit(False)), "2025-03-28 13:00:00", 10)
    assert not snapshots.write_snapshot(empty, path)
    assert _rows(snapshots.read_snapshot(spark, path, P.AS_OF)) == _rows(fresh)
    newer = snapshots.build_snapshot(events.filter(F.col("event_type") == "SEARCH"), "2025-03-28 12:45:00", 10)
    assert snapshots.write_snapshot(newer, path)
    assert snapshots.read_snapshot(spark, path, "2025-03-28 12:50:00").count() == 1


def test_hot_data_report_sections(spark, sf001):
    events = read_table(spark, sf001, "stored_events")
    report = reports.hot_data_report(events, P.AS_OF)
    by_section = {}
    for r in report.collect():
        by_section.setdefault(r.section, []).append(r)
    assert set(by_section) == {"top_types", "top_users", "hour_types", "day_types", "sizes"}
    top = {(r.rank, r.event_type, r.event_count) for r in counts.top_event_types(events, 10).collect()}
    assert {(r.rank, r.key, r.event_count) for r in by_section["top_types"]} == top
    sizes = counts.counter_cardinalities(events).first()
    assert sorted((r.rank, r.key, r.event_count) for r in by_section["sizes"]) == [
        (1, "distinct_event_types", sizes.distinct_event_types),
        (2, "distinct_users", sizes.distinct_users),
        (3, "snapshot_size", sizes.snapshot_size),
    ]
    assert all(r.report_time.isoformat(sep=" ") == P.AS_OF for r in report.collect())


def test_hot_data_refresh_writes_sections_and_snapshot(spark, sf001, scratch):
    events = read_table(spark, sf001, "stored_events")
    got = reports.run_hot_data_refresh(events, P.AS_OF, scratch, run_id="a")
    sections = {r.section for r in got.collect()}
    assert {"hot_types", "active_users"} <= sections
    trending = [r for r in got.collect() if r.section == "trending"]
    assert all(abs(r.growth) > 20 and r.level is None for r in trending)
    assert [r.rank for r in sorted(trending, key=lambda r: r.rank)] == list(range(1, len(trending) + 1))
    assert snapshots.read_snapshot(spark, os.path.join(scratch, "top_events_snapshot"), P.AS_OF).count() == 10
    first = got.count()
    again = reports.run_hot_data_refresh(events, P.AS_OF, scratch, run_id="a")
    assert again.count() == first


def test_side_tables_are_written(spark, sf001, scratch):
    events = read_table(spark, sf001, "stored_events")
    reports.run_storage_validation(events, os.path.join(scratch, "storage")).count()
    preview = spark.read.parquet(os.path.join(scratch, "storage", "latest_events_preview"))
    assert _rows(preview) == _rows(lookups.latest_events_preview(events, 10))
    reports.run_data_flow_debug(events, os.path.join(scratch, "flow")).count()
    assert spark.read.parquet(os.path.join(scratch, "flow", "latest_processed")).count() == 5
    assert spark.read.parquet(os.path.join(scratch, "flow", "payload_hex_sample")).count() == 3


def test_dedup_job_writes_a_date_partitioned_table(spark, sf001):
    result = jobs.dedup_replayed_events(spark, sf001)
    events = read_table(spark, sf001, "stored_events")
    assert _rows(result) == _rows(audit.dedup_replayed_events(events))
    assert all("event_date=" in f for f in result.inputFiles())


def test_repeated_request_bodies_match_brute_force(spark, sf001):
    requests = read_table(spark, sf001, "collect_requests")
    groups = {}
    for r in requests.collect():
        groups.setdefault((r.endpoint, r.body), []).append(r)
    want = {
        (endpoint, len(rows), min(rows, key=lambda x: (x.received_at, x.request_id)).request_id)
        for (endpoint, body), rows in groups.items()
        if len(rows) >= 2
    }
    got = {(r.endpoint, r.copies, r.first_request_id) for r in audit.repeated_request_bodies(requests).collect()}
    assert got == want


def test_publish_metrics_of_an_empty_window_have_a_total(spark, sf001):
    log = read_table(spark, sf001, "delivery_log")
    got = audit.publish_metrics(log, "1999-01-01 00:00:00", "1999-01-02 00:00:00").collect()
    assert [tuple(r) for r in got] == [(None, 0, 0, 0.0)]


def test_source_variants_are_trimmed_and_upper_cased(spark):
    # Invented sources with spaces of several kinds at their ends.
    rows = [("web\t",), ("web\t",), (" WEB",), ("straße",), ("\u3000x",), (" \n",)]
    got = {r.source: (r.canonical_source, r.event_count) for r in counts.source_variants(spark.createDataFrame(rows, "source string")).collect()}
    assert got == {"web\t": ("WEB", 2), " WEB": ("WEB", 1), "straße": ("STRASSE", 1), "\u3000x": ("\u3000X", 1), " \n": ("", 1)}


def test_a_merge_writes_only_the_dates_it_changes(spark, sf001, scratch):
    events, existing = (read_table(spark, sf001, name) for name in ("stored_events", "daily_user_stats"))
    first = _rows(jobs.update_daily_stats(existing, events, scratch))
    files = set(read_dates(spark, scratch).inputFiles())
    # Without the old table, since the one written last replaces it.
    assert _rows(jobs.update_daily_stats(existing.limit(0), events, scratch)) == first
    assert set(read_dates(spark, scratch).inputFiles()) == files
    day = events.filter("event_time >= '2025-03-05' and event_time < '2025-03-06'")
    more = day.unionByName(day.limit(1).withColumn("user_id", F.lit("newcomer")))
    got = jobs.update_daily_stats(existing, more, scratch)
    added = set(_rows(got)) - set(first)
    place = got.columns.index("id")
    assert got.count() == len(first) + 1 and [(r[0], r[2]) for r in added] == [("newcomer", dt.datetime(2025, 3, 5))]
    assert added.pop()[place] > max(r[place] for r in first)
    written = set(read_dates(spark, scratch).inputFiles())
    assert written - files and all("stat_date=2025-03-05" in name for name in written ^ files)


@pytest.mark.parametrize("start, end", [
    ("2025-03-10 07:13:20", "2025-03-12 18:00:01"), ("2025-03-10 07:00:00", "2025-03-10 08:59:59.999999"), ("2025-03-10 07:20:00", "2025-03-10 08:10:00"),
    ("2025-03-10 07:20:00", "2025-03-10 07:40:00"), ("2025-03-10 00:00:00", "2025-03-11 00:00:00"), ("2025-03-12 00:00:00", "2025-03-11 00:00:00"),
])
def test_ranges_are_answered_from_stored_hours(spark, sf001, hour_counts, start, end):
    hours, table = hour_counts
    want = {r.event_type: r.event_count for r in counts.top_types_in_range(table, start, end, 10_000).collect()}
    got = counts.range_type_counts(table, hours, start, end)
    assert {r.event_type: r.event_count for r in got.collect()} == want
    # Events are read at the edges only: no whole hour is left without its stored counts.
    whole = counts.range_type_counts(table.limit(0), hours, start, end).collect()
    edges = counts.range_type_counts(table, hours.limit(0), start, end).collect()
    assert sum(r.event_count for r in whole) + sum(r.event_count for r in edges) == sum(want.values())
    assert sum(r.event_count for r in edges) <= table.filter(F.date_trunc("hour", "event_time").isin(*[F.date_trunc("hour", F.lit(t)) for t in (start, end)])).count()


@pytest.fixture(scope="module")
def hour_counts(spark, sf001, tmp_path_factory):
    events = read_table(spark, sf001, "stored_events")
    return jobs.store_hour_counts(events, str(tmp_path_factory.mktemp("hours"))), with_event_date(events)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_rolling_weeks(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(jobs.rolling_week_top_types(spark, tables), jobs.ROLLING_WEEK_TOP_TYPES_SQL, tables)


def test_stored_hours_are_replaced_by_date(spark, scratch):
    # Invented events: the second write brings the whole of March 2 again, with one more.
    rows = lambda *times: spark.createDataFrame([("E", dt.datetime(2025, 3, day, 5)) for day in times], "event_type string, event_time timestamp_ntz")
    jobs.store_hour_counts(rows(1, 1, 2), scratch)
    got = jobs.store_hour_counts(rows(2, 2), scratch)
    assert sorted((r.hour.day, r.event_count) for r in got.collect()) == [(1, 2), (2, 2)]


def test_types_that_are_equal_under_the_collation(spark):
    # Invented spellings with accents, case and spaces at either end.
    spellings = {"page_view": 3, "PAGE_VIEW": 3, "Page_View  ": 1, "págé_view": 1, " PAGE_VIEW": 1, "page-view": 2, "LOGIN": 1, "LOGIN\t": 1, "": 1, "  ": 1}
    rows = [(name,) for name, n in spellings.items() for _ in range(n)]
    got = {tuple(r) for r in counts.collated_type_counts(spark.createDataFrame(rows, "event_type string")).collect()}
    assert got == {("PAGE_VIEW", 4, 8), (" PAGE_VIEW", 1, 1), ("page-view", 1, 2), ("LOGIN", 1, 1), ("LOGIN\t", 1, 1), ("", 2, 2)}


def test_clustered_files_hold_ranges_of_users(spark, sf001, scratch):
    events = read_table(spark, sf001, "stored_events")
    path = os.path.join(scratch, "events")
    clustered.write_clustered_events(events, path, max_rows=150)
    table = clustered.read_clustered_events(spark, path)
    assert _rows(table.drop("file", "event_date")) == _rows(events)
    assert read_table(spark, sf001, "stored_events").columns == events.columns
    files = {}
    for r in table.collect():
        assert r.event_date == r.event_time.date()
        files.setdefault(r.event_date, {}).setdefault(r.file, []).append(r.user_id)
    assert max(len(f) for f in files.values()) > 3
    for own in files.values():
        sizes = [len(users) for users in own.values()]
        assert max(sizes) <= 150 and len(own) == -(-sum(sizes) // 150)
        ends = sorted((min(users), max(users)) for users in own.values())
        assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
    quiet = events.filter("event_time >= '2025-03-10' and event_time < '2025-03-11' and user_id not like 'user_5000%'").agg(F.min("user_id")).first()[0]
    for user, most in ((P.HOT_USER, None), (quiet, 2), ("nobody", 1)):
        found = clustered.events_of_user(spark, path, user, "2025-03-10 00:00:00", "2025-03-10 23:59:59")
        want = events.filter(F.col("user_id") == user).filter("event_time >= '2025-03-10' and event_time < '2025-03-11'")
        assert _rows(found.drop("event_date")) == _rows(want)
        assert most is None or len(found.inputFiles()) <= most < len(files[dt.date(2025, 3, 10)])


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_page_directory(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(jobs.event_page_directory(spark, tables), jobs.EVENT_PAGE_DIRECTORY_SQL, tables)


def test_deep_pages_read_only_their_dates(spark, sf001, scratch):
    events = read_table(spark, sf001, "stored_events")
    write_event_table(events, os.path.join(scratch, "events"))
    table = scan_events(spark, os.path.join(scratch, "events"))
    directory = lookups.page_directory(table, 7).persist()
    last = directory.count() - 1
    for number in (0, 1000, last, last + 1):
        opened = lookups.open_page(table, directory, number)
        assert _rows(opened) == _rows(lookups.page_events(events, number, 7).drop("total_elements", "total_pages"))
    plan = lookups.open_page(table, directory, 1000)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
