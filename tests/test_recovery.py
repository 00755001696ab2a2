"""Recovering, republishing and confirming stored events."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest

from clicktrail.operators import audit, ingest
from clicktrail.plans import jobs
from clicktrail.schema import COLLECTED_EVENT_COLUMNS, STORED_EVENT, TABLE_SCHEMAS
from clicktrail.sources.tables import read_table, scan_events

NOON = dt.datetime(2025, 3, 1, 12)


def _stored(number, **values):
    """An invented stored event."""
    row = dict.fromkeys(STORED_EVENT.names) | {"id": number, "user_id": "ada", "event_type": "Click", "source": "web", "event_time": NOON, "processed_time": NOON}
    return tuple((row | values)[name] for name in STORED_EVENT.names)


def test_only_unstored_records_are_recovered_and_only_once(spark, scratch):
    # Invented records: stored by the log, stored in the table, not yet read, lost (twice in the topic), lost but unreadable, lost but empty.
    good = '{"userId":"ada","eventType":"Click","source":"web","eventData":{"n":1}}'
    values = {0: good, 1: good, 2: good, 3: good, 4: good + " x", 5: None}
    records = [(None, value, "t", 0, n, NOON) for n, value in values.items()] + [(None, good, "t", 0, 3, NOON)]
    log_schema = TABLE_SCHEMAS["processing_log"]
    log = [{"id": i, "topic": "t", "partition": 0, "offset": n, "received_at": NOON, "stored": ok, "counted": True}
           for i, (n, ok) in enumerate([(0, False), (0, True), (1, None), (3, False), (3, None), (4, False), (5, False)])]
    tables = (
        spark.createDataFrame(records, TABLE_SCHEMAS["topic_records"]),
        spark.createDataFrame([tuple(row.get(c) for c in log_schema.names) for row in log], log_schema),
        spark.createDataFrame([_stored(1, topic="t", partition=0, offset=1)], STORED_EVENT),
    )
    as_of = "2025-04-05 00:00:00"
    for _ in range(2):
        jobs.recover_into(*tables, as_of, scratch)
        got = scan_events(spark, os.path.join(scratch, "events")).collect()
        assert [(r.offset, r.user_id, r.event_data, str(r.event_time), str(r.processed_time)) for r in got] == [(3, "ada", '{"n":1}', as_of, as_of)]
        assert got[0].id is not None
        assert [r.offset for r in spark.read.parquet(os.path.join(scratch, "quarantine")).collect()] == [4]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_recovered_events_equal_a_plain_loop(spark, folder, request):
    tables = request.getfixturevalue(folder)
    log, stored = defaultdict(bool), set()
    for r in read_table(spark, tables, "processing_log").collect():
        log[r.topic, r.partition, r.offset] |= bool(r.stored)
    for r in read_table(spark, tables, "stored_events").collect():
        stored.add((r.topic, r.partition, r.offset))
    lost = {key for key, ok in log.items() if not ok} - stored
    decoded = ingest.stored_rows(ingest.decode_topic_records(read_table(spark, tables, "topic_records"))).collect()
    want = {(r.topic, r.partition, r.offset) for r in decoded} & lost
    got = jobs.recover_lost_events(spark, tables).collect()
    assert len(got) == len(want) and {(r.topic, r.partition, r.offset) for r in got} == want


def test_republished_records_hold_what_is_stored(spark):
    # Invented payloads: none, one with a number beyond a double, one that is cut off, one with text behind it, an array.
    payloads = [None, '{"n":1e400}', '{"n":', '{"n":1} x', "[1]"]
    rows = [_stored(n, event_data=text, session_id='a"b') for n, text in enumerate(payloads)]
    got = {r.id: r for r in ingest.stored_topic_records(spark.createDataFrame(rows, STORED_EVENT)).collect()}
    assert [got[n].value is None for n in range(5)] == [False, False, True, True, True]
    assert (got[0].topic, got[0].key) == ("clickstream-click", "ada")
    fields = {"userId": "ada", "eventType": "Click", "source": "web", "eventTime": "2025-03-01T12:00:00", "sessionId": 'a"b', "deviceInfo": None, "ipAddress": None}
    assert json.loads(got[0].value) == fields | {"eventData": None}
    assert json.loads(got[1].value, parse_float=str) == fields | {"eventData": {"n": "1e400"}}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_every_readable_record_is_republished(spark, folder, request):
    tables = request.getfixturevalue(folder)
    kept = audit.dedup_replayed_events(read_table(spark, tables, "stored_events")).collect()

    def readable(text):
        try:
            return text is None or isinstance(json.loads(text), dict)
        except ValueError:
            return False

    want = {r.id: r for r in kept if readable(r.event_data)}
    got = jobs.republish_events(spark, tables).collect()
    assert sorted(r.id for r in got) == sorted(r.id for r in kept if readable(r.event_data))
    for r in got:
        value, row = json.loads(r.value), want[r.id]
        assert (value["userId"], value["eventType"], value["sessionId"]) == (row.user_id, row.event_type, row.session_id)
        assert value["eventData"] == (None if row.event_data is None else json.loads(row.event_data))


def test_matches_lie_within_a_minute(spark):
    # Invented events around one collected at noon.
    minute, tick = dt.timedelta(minutes=1), dt.timedelta(microseconds=1)
    stored = [_stored(1, event_time=NOON - minute), _stored(2, event_time=NOON + minute, event_data="{}"), _stored(3, event_time=NOON + minute + tick),
              _stored(4, user_id="Ada"), _stored(5, user_id="bob", source="app", event_data="{}"), _stored(6, user_id="bob")]
    collected = spark.createDataFrame([("r", n, user, "Click", "web", NOON) for n, user in enumerate(["ada", "bob", "eve"])], "request_id string, position int, user_id string, event_type string, source string, event_time timestamp_ntz")
    got = audit.stored_matches(collected, spark.createDataFrame(stored, STORED_EVENT)).collect()
    assert sorted((r.position, r.stored_matches, r.confirmed) for r in got) == [(0, 2, True), (1, 2, False), (2, 0, False)]


def test_every_collected_event_is_looked_up(spark, sf001):
    got = {(r.request_id, r.position): r for r in jobs.verify_end_to_end(spark, sf001).collect()}
    stored = defaultdict(list)
    for r in read_table(spark, sf001, "stored_events").collect():
        stored[r.user_id, r.event_type].append(r)
    collected = ingest.collect_events(read_table(spark, sf001, "collect_requests")).select(*COLLECTED_EVENT_COLUMNS).collect()
    assert len(got) == len(collected)
    for e in collected:
        near = [r for r in stored[e.user_id, e.event_type] if abs(r.event_time - e.event_time) <= dt.timedelta(minutes=1)]
        sure = any(r.source == e.source and r.event_data is not None for r in near)
        assert (got[e.request_id, e.position].stored_matches, got[e.request_id, e.position].confirmed) == (len(near), sure)
