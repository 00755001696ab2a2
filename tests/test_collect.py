"""Collection parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import duckdb
import pytest

from clicktrail.operators import ingest
from clicktrail.schema import TABLE_SCHEMAS
from clicktrail.sources.tables import read_table, table_path

BATCH = {"/collect/batch", "/api/events/batch"}
ISO = re.compile(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?")
ROUTES = {"PAGE_VIEW": "pageview", "BUTTON_CLICK": "click", "LINK_CLICK": "click", "SEARCH": "search", "PURCHASE": "purchase"}


def _blank(v):
    return not isinstance(v, str) or all(ord(c) <= 0x20 for c in v)


def _parse_time(v):
    if not isinstance(v, str):
        return None
    m = ISO.fullmatch(v)
    if not m:
        return None
    text = m.group(1)
    base, _, frac = text.partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    if frac:
        t = t.replace(microsecond=int((frac + "000000")[:6]))
    return t


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return None
    return str(v)


def _java_trim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def brute_force(requests, lenient=False):
    accepted, rejects = [], []
    for r in requests:
        rid, endpoint, body, xff, remote, received = r
        try:
            doc = json.loads(body) if body else None
        except ValueError:
            doc = None
        if endpoint in BATCH:
            elements = doc if isinstance(doc, list) else None
        else:
            elements = [doc] if isinstance(doc, dict) else None
        if elements is None:
            rejects.append((rid, None, "body", "Malformed request body"))
            continue
        for pos, e in enumerate(elements):
            if not isinstance(e, dict):
                rejects.append((rid, pos, "event", "Malformed event"))
                continue
            fails = []
            for field, msg in (("userId", "User ID cannot be empty"), ("eventType", "Event type cannot be empty"), ("source", "Source cannot be empty")):
                if _blank(e.get(field)):
                    fails.append((field, msg))
            t = e.get("eventTime")
            parsed = _parse_time(t)
            if t is None:
                if lenient:
                    parsed = received
                else:
                    fails.append(("eventTime", "Event time cannot be null"))
            elif parsed is None:
                fails.append(("eventTime", "Event time is invalid"))
            if fails:
                rejects.extend((rid, pos, f, m) for f, m in fails)
                continue
            ip = e.get("ipAddress")
            if ip is None:
                ip = _java_trim(xff.split(",")[0]) if xff else remote
            etype = e["eventType"]
            data = e.get("eventData")
            accepted.append(
                (
                    rid,
                    pos,
                    e["userId"],
                    etype,
                    e["source"],
                    parsed,
                    None if data is None else _json_canon(json.dumps(data)),
                    _text(e.get("sessionId")),
                    _text(e.get("deviceInfo")),
                    _text(ip),
                    etype.upper() in ("PURCHASE", "CHECKOUT", "LOGIN_FAILURE"),
                    "clickstream-" + ROUTES.get(etype.upper(), "other"),
                )
            )
    return accepted, rejects


def _requests(tables_dir):
    con = duckdb.connect()
    path = table_path(tables_dir, "collect_requests")
    return con.execute(
        f"SELECT request_id, endpoint, body, x_forwarded_for, remote_addr, received_at FROM read_parquet('{path}')"
    ).fetchall()


def _json_canon(text):
    """JSON text in a canonical form: sorted keys, every number as a float."""
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _canon(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _spark_accepted(df):
    out = []
    for r in df.collect():
        d = r.asDict()
        data = d["event_data"]
        d["event_data"] = None if data is None else _json_canon(data)
        out.append(tuple(d[c] for c in df.columns))
    return out


@pytest.mark.parametrize("lenient", [False, True])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_collect_matches_brute_force(spark, request, which, lenient):
    tables_dir = request.getfixturevalue(which)
    want_ok, want_bad = brute_force(_requests(tables_dir), lenient)
    requests = read_table(spark, tables_dir, "collect_requests")
    got_ok = _spark_accepted(ingest.collect_events(requests, lenient_time=lenient))
    got_bad = [tuple(r) for r in ingest.collect_rejects(requests, lenient_time=lenient).collect()]
    assert _canon(got_ok) == _canon(want_ok)
    assert _canon(got_bad) == _canon(want_bad)


def test_documented_rule_cases(spark):
    # Hand-made requests covering each documented rule; values are invented for the test.
    t0 = dt.datetime(2025, 3, 1, 12, 0, 0)
    rows = [
        ("r2", "/collect", "{}", None, "10.0.0.9", t0),
        ("r5", "/collect/batch", '{"userId":"u"}', None, "10.0.0.9", t0),
        ("r6", "/collect", '{"userId":"\\t","eventType":" ","source":"　","eventTime":"2025-03-01 10:00:00"}', None, "10.0.0.9", t0),
        ("r7", "/api/events", '{"userId":"u","eventType":"click","source":"s"}', "", "10.0.0.7", t0),
        ("r8", "/collect/batch", "[]", None, "10.0.0.9", t0),
        ("r9", "/collect", "{bad json", None, "10.0.0.9", t0),
    ]
    df = spark.createDataFrame(rows, "request_id string, endpoint string, body string, x_forwarded_for string, remote_addr string, received_at timestamp_ntz")
    assert ingest.collect_events(df).count() == 0
    bad = sorted((r.request_id, r.position, r.field) for r in ingest.collect_rejects(df).collect())
    assert bad == sorted(
        [("r2", 0, f) for f in ("userId", "eventType", "source", "eventTime")]
        + [("r5", None, "body"), ("r9", None, "body")]
        + [("r6", 0, "userId"), ("r6", 0, "eventType"), ("r6", 0, "eventTime")]
        + [("r7", 0, "eventTime")]
    )
    lenient = {(r.request_id, r.position): r for r in ingest.collect_events(df, lenient_time=True).collect()}
    assert lenient[("r7", 0)].event_time == t0
    assert lenient[("r7", 0)].ip_address == "10.0.0.7"
    assert lenient[("r7", 0)].topic == "clickstream-other"


def test_fields_of_accepted_events(spark):
    # Invented events, one for each rule about what an accepted event holds.
    noon = dt.datetime(2025, 4, 2, 12, 0, 0)

    def event(**fields):
        return {"userId": "u", "eventType": "E", "source": "S", "eventTime": "2025-04-02T08:15:30", **fields}

    cases = [
        (event(eventTime="2025-04-02T08:15:30.25+08:00"), {"event_time": dt.datetime(2025, 4, 2, 8, 15, 30, 250000)}),
        (event(userId=" padded ", source="\u3000"), {"user_id": " padded ", "source": "\u3000"}),
        (event(eventType="checkout"), {"critical": True, "topic": "clickstream-other"}),
        (event(eventType="Link_Click"), {"critical": False, "topic": "clickstream-click"}),
        (event(ipAddress="2001:db8::7"), {"ip_address": "2001:db8::7"}),
        (event(ipAddress=None, shoeSize=44), {"ip_address": "198.51.100.6", "event_data": None}),
        (event(eventData={"b": [1, None]}), {"event_data": '{"b":[1,null]}'}),
        (event(userId=12), None),
        ("not an event", None),
    ]
    request = ("batch", "/api/events/batch", json.dumps([body for body, _ in cases]), " 198.51.100.6 ,192.0.2.1", "192.0.2.9", noon)
    direct = ("single", "/api/events", json.dumps(event()), None, "192.0.2.9", noon)
    rows = ingest.collect_events(spark.createDataFrame([request, direct], TABLE_SCHEMAS["collect_requests"])).collect()
    got = {(r.request_id, r.position): r.asDict() for r in rows}
    assert set(got) == {("single", 0)} | {("batch", n) for n, (_, want) in enumerate(cases) if want is not None}
    assert got["single", 0]["ip_address"] == "192.0.2.9"
    for n, (_, want) in enumerate(cases):
        assert want is None or want.items() <= got["batch", n].items()


def test_topic_records_round_trip(spark, sf001):
    events = ingest.collect_events(read_table(spark, sf001, "collect_requests"))
    records = ingest.to_topic_records(events)
    decoded = ingest.decode_topic_records(
        records.withColumn("partition", ingest.F.lit(0)).withColumn("offset", ingest.F.lit(0).cast("long"))
        .withColumn("timestamp", ingest.F.lit(None).cast("timestamp_ntz"))
    )
    joined = events.join(
        records.select("request_id", "position", "key", "value"), ["request_id", "position"]
    ).collect()
    assert len(joined) == events.count()
    assert len({r.key for r in joined}) == len(joined)
    for r in joined:
        value = json.loads(r.value)
        assert value["userId"] == r.user_id and value["eventType"] == r.event_type
        if r.event_data is not None:
            assert value["eventData"] == json.loads(r.event_data)
        if r.event_time.microsecond == 0:
            assert value["eventTime"] == r.event_time.strftime("%Y-%m-%dT%H:%M:%S")
    assert decoded.filter("reason IS NOT NULL").count() == 0


def test_only_low_characters_are_blank_and_times_end_where_they_end(spark):
    # Invented events: the users are U+0085 and U+2028, and one time has a line feed behind it.
    event = '{"userId":"%s","eventType":"E","source":"S","eventTime":"2025-03-01T10:00:00%s"}'
    bodies = [event % ("\\u0085", ""), event % ("\\u2028", ""), event % ("u", "\\n"), event % ("\\u0001\\n", "")]
    rows = [(str(n), "/collect", body, None, "10.0.0.9", dt.datetime(2025, 3, 1)) for n, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id string, endpoint string, body string, x_forwarded_for string, remote_addr string, received_at timestamp_ntz")
    assert {r.request_id for r in ingest.collect_events(df).collect()} == {"0", "1"}
    assert {(r.request_id, r.field) for r in ingest.collect_rejects(df).collect()} == {("2", "eventTime"), ("3", "userId")}


def test_text_behind_the_json_makes_a_body_malformed(spark):
    # Invented bodies: an event, then the same with something behind it.
    event = '{"userId":"a","eventType":"E","source":"S","eventTime":"2025-03-01T10:00:00"}'
    bodies = [f" {event}\n", event + " x", event + event, event + ",1", event + "],["]
    rows = [(str(n), "/collect", body, None, "10.0.0.9", None) for n, body in enumerate(bodies)]
    requests = spark.createDataFrame(rows, TABLE_SCHEMAS["collect_requests"])
    assert [r.request_id for r in ingest.collect_events(requests).collect()] == ["0"]
    assert {(r.request_id, r.field) for r in ingest.collect_rejects(requests).collect()} == {(str(n), "body") for n in range(1, 5)}


def test_payload_numbers_stay_as_sent(spark):
    # Invented payloads: numbers that doubles can't hold, beside strings that look like numbers, quotes and JSON.
    payloads = [
        '{"a":1e400,"b":[-12345678901234567890123456789012345678901234567,2.50],"c":"1e400"}',
        r'{"a":1E-999,"b":"say \"1e5\", 7","c":"\\","d":{"e\\":[3,"4"]}}',
        '{"a":0.1234567890123456789012345678901234567890123,"b":true,"c":null}',
        '{"a":1,"b":"x"}',
        "6e500",
    ]
    event = '{"eventData":%s,"userId":"u","eventType":"E","source":"S","eventTime":"2025-04-02T08:15:30","sessionId":7}'
    bodies = [(str(n), "/collect", event % p, None, "192.0.2.9", None) for n, p in enumerate(payloads)]
    bodies += [("all", "/collect/batch", "[" + ",".join(event % p for p in payloads) + ", 01]", None, "192.0.2.9", None)]
    bodies += [("batch", "/collect/batch", "[3, " + ",".join(event % p for p in payloads) + "]", None, "192.0.2.9", None)]
    events = ingest.collect_events(spark.createDataFrame(bodies, TABLE_SCHEMAS["collect_requests"]))
    exact = lambda text: json.loads(text, parse_int=Decimal, parse_float=Decimal)
    want = {(str(n), 0): exact(p) for n, p in enumerate(payloads)} | {("batch", n + 1): exact(p) for n, p in enumerate(payloads)}
    assert {(r.request_id, r.position): exact(r.event_data) for r in events.collect()} == want
    records = ingest.to_topic_records(events).selectExpr("topic", "0 AS partition", "position + 0L AS offset", "value", "CAST(NULL AS TIMESTAMP_NTZ) AS timestamp", "request_id")
    decoded = ingest.decode_topic_records(records.filter("request_id = 'batch'")).collect()
    assert {(r.offset, r.session_id): exact(r.event_data) for r in decoded} == {(n + 1, "7"): exact(p) for n, p in enumerate(payloads)}
