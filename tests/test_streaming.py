"""Streaming jobs equal their batch results, across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import hour_start, publisher_topic
from clicktrail.operators import audit, counts, daily_stats, ingest, recent
from clicktrail.plans import jobs, reports
from clicktrail.schema import COLLECT_REQUEST, STORED_EVENT, TOPIC_RECORD
from clicktrail.sources.tables import read_table, scan_events, write_event_table
from clicktrail.streaming import counters, daily_stats as stream_stats, hot_analysis, live_counters
from clicktrail.streaming import ingest as stream_ingest
from clicktrail.streaming import recent as stream_recent
from clicktrail.streaming.common import batch_folder, compact_updates, finish, read_current, stream_table, write_batch
from compare import assert_same, normalized_rows, spark_frame


def _same(left, right):
    columns = list(left.columns)
    assert sorted(columns) == sorted(right.columns)
    got = normalized_rows(spark_frame(left), columns)
    want = normalized_rows(spark_frame(right.select(*columns)), columns)
    assert got == want


def _split(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, one per micro-batch: in ``order_col`` order, or mixed up by a hash without one."""
    number = F.ntile(parts).over(Window.orderBy(order_col, "id")) if order_col else F.pmod(F.xxhash64("id"), F.lit(parts)) + 1
    bucketed = df.withColumn("_part", number)
    for i in range(1, parts + 1):
        bucketed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))
    return [os.path.join(folder, f"part{i:02d}") for i in range(1, parts + 1)]


@pytest.fixture(scope="module")
def events(spark, sf001):
    return read_table(spark, sf001, "stored_events")


@pytest.fixture(scope="module", params=["in order", "newest first", "mixed"])
def event_files(request, spark, events, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("event-files"))
    files = _split(events, folder, 4, None if request.param == "mixed" else "processed_time")
    return files[::-1] if request.param == "newest first" else files


def _land(spark, part, landing, schema):
    spark.read.schema(schema).parquet(part).write.mode("append").parquet(landing)


@pytest.mark.parametrize("kind", ["type_counts", "user_counts", "hourly_counts", "daily_counts"])
def test_counters_equal_batch_after_restart(spark, events, event_files, tmp_path, kind):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    for part in event_files[:2]:
        _land(spark, part, landing, STORED_EVENT)
    finish(counters.start_counter(stream_table(spark, landing, STORED_EVENT, 1), kind, out, ck))
    for part in event_files[2:]:
        _land(spark, part, landing, STORED_EVENT)
    finish(counters.start_counter(stream_table(spark, landing, STORED_EVENT, 1), kind, out, ck))
    got = counters.read_counter(spark, out, kind)
    if kind == "type_counts":
        want = counts.event_type_counts(events).select("event_type", "event_count")
    elif kind == "user_counts":
        want = counts.user_event_counts(events)
    else:
        size = "1 hour" if kind == "hourly_counts" else "1 day"
        want = events.groupBy(F.window("event_time", size).alias("w"), "event_type").agg(
            F.count(F.lit(1)).alias("event_count")
        ).select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "event_type",
            "event_count",
        )
    _same(got, want)


def test_recent_lists_equal_batch(spark, events, event_files, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    for part in event_files[:3]:
        _land(spark, part, landing, STORED_EVENT)
    finish(stream_recent.start_recent_lists(stream_table(spark, landing, STORED_EVENT, 1), out, ck))
    _land(spark, event_files[3], landing, STORED_EVENT)
    finish(stream_recent.start_recent_lists(stream_table(spark, landing, STORED_EVENT, 1), out, ck))
    as_of = events.agg(F.max("processed_time")).first()[0]
    got = stream_recent.read_recent_lists(spark, out)
    want = recent.live_recent_events(events, as_of)
    _same(got, want)
    # The same lists read at an earlier moment, when more users were alive.
    earlier = as_of.replace(hour=0, minute=0, second=0)
    assert stream_recent.read_recent_lists(spark, out, as_of=earlier).count() >= got.count()


def test_daily_stats_stream_equals_merge(spark, sf001, events, event_files, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    base = read_table(spark, sf001, "daily_user_stats")
    for part in event_files:
        _land(spark, part, landing, STORED_EVENT)
        finish(stream_stats.start_daily_stats(stream_table(spark, landing, STORED_EVENT, 1), out, ck))
    cols = ["user_id", "event_type", "stat_date", "event_count", "last_event_time", "created_at"]
    stamp = "2030-01-01 00:00:00"
    got = stream_stats.current_daily_stats(spark, base, out, merged_at=stamp)
    want = daily_stats.merge_daily_stats(base, counts.user_daily_stats(events), merged_at=stamp)
    _same(got.select(*cols), want.select(*cols))
    # Existing keys keep their ids; new keys get unique ids above the old ones.
    keys = ["user_id", "event_type", "stat_date"]
    _same(got.join(base.select(*keys), keys).select(*keys, "id"), base.select(*keys, "id"))
    top = base.agg(F.max("id")).first()[0]
    fresh = got.join(base.select(*keys), keys, "left_anti")
    assert fresh.filter(F.col("id") <= top).count() == 0
    assert got.select("id").distinct().count() == got.count()


def test_merge_is_idempotent(spark, sf001, events):
    base = read_table(spark, sf001, "daily_user_stats")
    rollup = counts.user_daily_stats(events)
    once = daily_stats.merge_daily_stats(base, rollup, merged_at="2030-01-01 00:00:00")
    twice = daily_stats.merge_daily_stats(once, rollup, merged_at="2031-01-01 00:00:00")
    _same(twice, once)
    assert once.select("id").distinct().count() == once.count()


def test_collection_stream_equals_batch(spark, sf001, tmp_path):
    requests = read_table(spark, sf001, "collect_requests")
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    parts = _split(requests.withColumn("id", F.col("request_id")), str(tmp_path / "parts"), 3, "received_at")
    for part in parts:
        _land(spark, part, landing, COLLECT_REQUEST)
        finish(stream_ingest.start_collection(stream_table(spark, landing, COLLECT_REQUEST, 1), out, ck))
    _same(stream_ingest.read_collected_events(spark, out), ingest.collect_events(requests))
    _same(stream_ingest.read_rejects(spark, out), ingest.collect_rejects(requests))


def test_event_ingest_stores_each_record_once(spark, sf001, tmp_path):
    records = read_table(spark, sf001, "topic_records")
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    parts = _split(records.withColumn("id", F.col("offset")), str(tmp_path / "parts"), 3, "timestamp")
    for part in parts:
        _land(spark, part, landing, TOPIC_RECORD)
        finish(stream_ingest.start_event_ingest(stream_table(spark, landing, TOPIC_RECORD, 1), out, ck))
    stored = stream_ingest.read_ingested_events(spark, out)
    quarantined = stream_ingest.read_quarantine(spark, out)
    keys = ["topic", "partition", "offset"]
    distinct_present = records.filter(F.col("value").isNotNull()).select(*keys).distinct()
    assert stored.count() == stored.select(*keys).distinct().count()
    assert stored.count() + quarantined.count() == distinct_present.count()
    decoded = ingest.decode_topic_records(ingest.distinct_records(records))
    # Store times differ per run, and so do event times filled from them.
    varying = ["processed_time", "event_time", "event_date"]
    _same(stored.drop(*varying), ingest.stored_rows(decoded).drop(*varying))
    timed = ingest.stored_rows(decoded).filter(F.col("event_time") < F.lit("2026-01-01").cast("timestamp_ntz"))
    _same(stored.join(timed.select(*keys), keys).select(*timed.columns).drop("processed_time"), timed.drop("processed_time"))
    stamps = records.select(*keys, "timestamp").distinct()
    assert stored.join(stamps, keys).filter(F.col("processed_time") < F.col("timestamp")).count() == 0


def test_hot_analysis_stream_equals_batch(spark, events, event_files, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    for part in event_files[:2]:
        _land(spark, part, landing, STORED_EVENT)
    finish(hot_analysis.start_hot_analysis(stream_table(spark, landing, STORED_EVENT, 1), out, ck))
    for part in event_files[2:]:
        _land(spark, part, landing, STORED_EVENT)
    finish(hot_analysis.start_hot_analysis(stream_table(spark, landing, STORED_EVENT, 1), out, ck))
    got = hot_analysis.latest_refresh(spark, out)
    clock = events.agg(F.max("processed_time")).first()[0]
    want = reports.refresh_from_counters(
        events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count")),
        events.groupBy("user_id").agg(F.count(F.lit(1)).alias("event_count")),
        counts.hour_type_counts(events),
        hour_start(F.lit(clock).cast("timestamp_ntz")),
    )
    _same(got, want)


def _forget_last_commit(checkpoint):
    """Make the newest micro-batch look uncommitted, as after a crash between
    writing its output and recording the commit (files made by this test)."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)
    return last


def test_replayed_batches_write_nothing_twice(spark, sf001, events, event_files, tmp_path):
    requests = read_table(spark, sf001, "collect_requests")
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    parts = _split(requests.withColumn("id", F.col("request_id")), str(tmp_path / "parts"), 2, "received_at")
    for part in parts:
        _land(spark, part, landing, COLLECT_REQUEST)
    finish(stream_ingest.start_collection(stream_table(spark, landing, COLLECT_REQUEST, 1), out, ck))
    replayed = _forget_last_commit(ck)
    query = stream_ingest.start_collection(stream_table(spark, landing, COLLECT_REQUEST, 1), out, ck)
    finish(query)
    assert [p["batchId"] for p in query.recentProgress][:1] == [replayed]
    _same(stream_ingest.read_collected_events(spark, out), ingest.collect_events(requests))

    c_landing, c_out, c_ck = (str(tmp_path / n) for n in ("c_landing", "c_out", "c_ck"))
    for part in event_files:
        _land(spark, part, c_landing, STORED_EVENT)
    finish(counters.start_counter(stream_table(spark, c_landing, STORED_EVENT, 1), "type_counts", c_out, c_ck))
    _forget_last_commit(c_ck)
    finish(counters.start_counter(stream_table(spark, c_landing, STORED_EVENT, 1), "type_counts", c_out, c_ck))
    want = counts.event_type_counts(events).select("event_type", "event_count")
    _same(counters.read_counter(spark, c_out, "type_counts"), want)


def test_compacted_sinks_read_the_same(spark, sf001, events, event_files, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    for part in event_files[:3]:
        _land(spark, part, landing, STORED_EVENT)
    finish(counters.start_counter(stream_table(spark, landing, STORED_EVENT, 1), "user_counts", out, ck, compact_every=2))
    _land(spark, event_files[3], landing, STORED_EVENT)
    finish(counters.start_counter(stream_table(spark, landing, STORED_EVENT, 1), "user_counts", out, ck, compact_every=2))
    assert os.path.isdir(os.path.join(out, "_base", "upto=2"))
    _same(counters.read_counter(spark, out, "user_counts"), counts.user_event_counts(events))

    s_landing, s_out, s_ck = (str(tmp_path / n) for n in ("s_landing", "s_out", "s_ck"))
    for part in event_files:
        _land(spark, part, s_landing, STORED_EVENT)
    finish(stream_stats.start_daily_stats(stream_table(spark, s_landing, STORED_EVENT, 1), s_out, s_ck, compact_every=2))
    base = read_table(spark, sf001, "daily_user_stats")
    cols = ["user_id", "event_type", "stat_date", "event_count", "last_event_time"]
    stamp = "2030-01-01 00:00:00"
    got = stream_stats.current_daily_stats(spark, base, s_out, merged_at=stamp).select(*cols)
    want = daily_stats.merge_daily_stats(base, counts.user_daily_stats(events), merged_at=stamp).select(*cols)
    _same(got, want)


def test_compacted_recent_lists_read_the_same(spark, events, event_files, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    for part in event_files:
        _land(spark, part, landing, STORED_EVENT)
    finish(stream_recent.start_recent_lists(stream_table(spark, landing, STORED_EVENT, 1), out, ck, compact_every=2))
    assert os.path.isdir(os.path.join(out, "_base", "upto=2"))
    as_of = events.agg(F.max("processed_time")).first()[0]
    _same(stream_recent.read_recent_lists(spark, out), recent.live_recent_events(events, as_of))


def test_compaction_drops_lists_that_no_late_row_can_reach(spark, tmp_path):
    # Invented arrivals: user and hour of each row, a file per batch; the last two come late.
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    batches = [[("ann", 0), ("ben", 0), ("cy", 3)], [("ben", 20)], [("dee", 30)], [("ann", 28)], [("cy", 29)]]
    start, rows = dt.datetime(2025, 3, 1), []
    for arrivals in batches:
        new = [(len(rows) + n, user, start + dt.timedelta(hours=hour)) for n, (user, hour) in enumerate(arrivals)]
        rows += new
        blank = spark.createDataFrame(new, "id long, user_id string, processed_time timestamp_ntz")
        full = blank.select(*[F.col(f.name) if f.name in blank.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in STORED_EVENT.fields])
        full.coalesce(1).write.mode("append").parquet(landing)
    stream = stream_table(spark, landing, STORED_EVENT, 1)
    finish(stream_recent.start_recent_lists(stream, out, ck, compact_every=2, lateness=7200))
    users = lambda upto: {r.user_id for r in spark.read.parquet(os.path.join(out, "_base", f"upto={upto}")).collect()}
    assert users(2) == {"ben", "dee"}
    assert users(4) == {"ann", "ben", "cy", "dee"}
    got = stream_recent.read_recent_lists(spark, out)
    assert {(r.user_id, r.id) for r in got.collect()} == {("ann", 5), ("ben", 1), ("ben", 3), ("cy", 6), ("dee", 4)}
    _same(got, recent.live_recent_events(spark.read.schema(STORED_EVENT).parquet(landing), start + dt.timedelta(hours=30)))


def test_stream_over_a_date_partitioned_table(spark, events, tmp_path):
    table, out, ck = (str(tmp_path / n) for n in ("table", "out", "ck"))
    write_event_table(events, table, mode="error")
    stream = stream_table(spark, table, STORED_EVENT, 8)
    finish(counters.start_counter(stream, "type_counts", out, ck))
    _same(counters.read_counter(spark, out, "type_counts"), counts.event_type_counts(events).select("event_type", "event_count"))


RECORDS = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp_ntz"


def _records(offsets, partition, day, value='{"userId":"ada","eventType":"E","source":"S"}'):
    """Invented topic records, one a minute."""
    return [(None, value, "clickstream", partition, n, dt.datetime(2025, 3, day, 0, n)) for n in offsets]


def test_late_and_repeated_records_are_stored_once_each(spark, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    batches = [_records(range(5), 0, 28), _records(range(7), 1, 10), _records(range(3), 0, 28) + _records([9, 9], 1, 2) + _records([8], 1, 2, "[1]")]
    for rows in [*batches, batches[2]]:
        spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(landing)
        finish(stream_ingest.start_event_ingest(stream_table(spark, landing, TOPIC_RECORD, 1), out, ck))
    stored = stream_ingest.read_ingested_events(spark, out)
    want = {(0, n) for n in range(5)} | {(1, n) for n in (*range(7), 9)}
    assert sorted((r.partition, r.offset) for r in stored.collect()) == sorted(want)
    assert [(r.partition, r.offset) for r in stream_ingest.read_quarantine(spark, out).collect()] == [(1, 8)]
    # The stored rows are an event table, and a replay of the last batch changes none of them.
    table = scan_events(spark, os.path.join(out, "events"))
    before = sorted(table.collect())
    assert len({r.id for r in before}) == len(want) and all(r.id is not None for r in before)
    assert audit.dedup_replayed_events(table.drop("event_date")).count() == len(want)
    _forget_last_commit(ck)
    finish(stream_ingest.start_event_ingest(stream_table(spark, landing, TOPIC_RECORD, 1), out, ck))
    assert sorted(scan_events(spark, os.path.join(out, "events")).collect()) == before


def test_a_batch_looks_up_only_batches_with_offsets_in_its_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_ingest, "LEDGER_EVERY", 4)
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    for n in range(9):
        rows = _records(range(5 * n, 5 * n + 5), 0, 1) + _records([n], 1, 1, None)
        spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(landing)
    finish(stream_ingest.start_event_ingest(stream_table(spark, landing, TOPIC_RECORD, 1), out, ck))  # a batch for each file
    again = spark.createDataFrame(_records([13, 16, 59], 0, 2), RECORDS)
    new = stream_ingest._unseen(again, [("clickstream", 0, 13, 16, 3)], out, 9)
    opened = {name.split("/batch_id=")[1].split("/")[0] for name in new.inputFiles()}
    assert opened == {"2", "3"} and [r.offset for r in new.collect()] == [59]
    assert sorted(os.listdir(os.path.join(out, "ledger", "_base"))) == ["upto=3", "upto=7"]
    # All ids were new, so each record counts once; a replay of the last batch changes nothing.
    want = {("clickstream", 0, 45, 0, 0, 0, 45, 44), ("clickstream", 1, 9, 0, 9, 0, 0, 8)}
    assert {tuple(r) for r in stream_ingest.ingest_figures(spark, out).collect()} == want
    _forget_last_commit(ck)
    finish(stream_ingest.start_event_ingest(stream_table(spark, landing, TOPIC_RECORD, 1), out, ck))
    assert {tuple(r) for r in stream_ingest.ingest_figures(spark, out).collect()} == want


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ingest_figures(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(jobs.stream_ingest_metrics(spark, tables), jobs.STREAM_INGEST_METRICS_SQL, tables)


def test_a_replay_after_compaction_needs_no_old_batches(spark, tmp_path):
    root, schema = str(tmp_path / "sink"), "event_type string, event_count bigint, batch_id int"
    rows = lambda count: spark.createDataFrame([("E", count)], "event_type string, event_count bigint")
    for n in range(3):
        write_batch(rows(20), root, n)
    compact_updates(spark, root, ["event_type"], schema, 2)
    for n in range(2):
        shutil.rmtree(batch_folder(root, n))
    write_batch(rows(20), root, 2)  # the last batch comes again
    compact_updates(spark, root, ["event_type"], schema, 2)
    write_batch(rows(1), root, 3)
    assert [tuple(r) for r in read_current(spark, root, ["event_type"], schema).collect()] == [("E", 61)]


def test_the_last_of_repeated_keys_counts(spark, tmp_path):
    # Invented bodies that repeat a key, as a single event, in a batch and inside the payload.
    event = '{"userId":"a","userId":"b","eventType":"E","source":"S","eventTime":"2025-03-01T10:00:00","eventData":{"k":1,"k":2}}'
    rows = [("r1", "/collect", event, None, "10.0.0.9", dt.datetime(2025, 3, 1)), ("r2", "/collect/batch", f"[{event},{event}]", None, "10.0.0.9", dt.datetime(2025, 3, 1))]
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.createDataFrame(rows, COLLECT_REQUEST).write.parquet(landing)
    finish(stream_ingest.start_collection(stream_table(spark, landing, COLLECT_REQUEST), out, ck))
    got = stream_ingest.read_collected_events(spark, out).collect()
    assert [(r.user_id, r.event_data) for r in got] == [("b", '{"k":2}')] * 3
    assert stream_ingest.read_rejects(spark, out).count() == 0 and spark.conf.get(setting) == before


def test_collection_by_the_second_publishers_rules(spark, sf001, tmp_path):
    requests = read_table(spark, sf001, "collect_requests").limit(50)
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    requests.write.parquet(landing)
    stream = stream_table(spark, landing, COLLECT_REQUEST)
    finish(stream_ingest.start_collection(stream, out, ck, routes=publisher_topic, key="user_id"))
    routed = stream_ingest.read_routed(spark, out)
    assert not routed.isEmpty() and routed.filter(F.col("key") != F.col("user_id")).isEmpty()
    assert routed.filter(~F.col("topic").eqNullSafe(publisher_topic(F.col("event_type")))).isEmpty()


def test_file_count_follows_dates(spark, events, tmp_path):
    table = str(tmp_path / "table")
    write_event_table(events.repartition(32), table)
    dates = events.select(F.to_date("event_time")).distinct().count()
    assert len(spark.read.parquet(table).inputFiles()) <= 2 * dates


def test_live_counters_expire_and_rank(spark, sf001, event_files, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    for part in event_files:
        _land(spark, part, landing, STORED_EVENT)
        finish(live_counters.start_live_counters(stream_table(spark, landing, STORED_EVENT, 1), out, ck, compact_every=2))
    assert_same(live_counters.live_period_ranks(spark, out), jobs.STREAM_LIVE_COUNTERS_SQL, sf001)
    _forget_last_commit(ck)
    finish(live_counters.start_live_counters(stream_table(spark, landing, STORED_EVENT, 1), out, ck, compact_every=2))
    assert_same(live_counters.live_period_ranks(spark, out), jobs.STREAM_LIVE_COUNTERS_SQL, sf001)
    # The base table no longer holds buckets that can't come back.
    base = spark.read.parquet(os.path.join(out, "_base", "upto=2"))
    oldest = base.filter("granularity = 'hour'").agg(F.min("bucket_start"), F.max("last_arrival")).first()
    assert oldest[1] - oldest[0] <= dt.timedelta(hours=25)
