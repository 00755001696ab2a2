"""Collection and consumption: request bodies and topic records to events.

Collection (``collect_*``): each HTTP request body is parsed once with
``try_parse_json`` into a variant.  Single endpoints carry one JSON object,
batch endpoints an array of objects; ``posexplode`` turns an array into one
row per element with its zero-based position.  Field types are checked on
the variant itself, so a number where a string belongs is seen as such.

Consumption (``decode_topic_records``): topic records are decoded the same
way, incomplete records are set aside, and each record becomes one stored
row carrying its own topic, partition and offset.

All of it is narrow, per-row work: no shuffle is needed until a caller
deduplicates or aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.columns import (
    MESSAGE_BODY,
    MESSAGE_EVENT,
    MESSAGE_SOURCE,
    MESSAGE_TIME_INVALID,
    MESSAGE_TIME_NULL,
    MESSAGE_TYPE,
    MESSAGE_USER,
    client_ip,
    collector_topic,
    critical_flag,
    is_blank,
    iso_time_text,
    parse_iso_time,
    publisher_topic,
)
from clicktrail.schema import COLLECTED_EVENT_COLUMNS, REJECT_COLUMNS

SINGLE_ENDPOINTS = ("/collect", "/api/events")
BATCH_ENDPOINTS = ("/collect/batch", "/api/events/batch")

# Wire fields of an event and the stored columns they fill.
WIRE_FIELDS = {
    "userId": "user_id",
    "eventType": "event_type",
    "source": "source",
    "eventTime": "event_time",
    "eventData": "event_data",
    "sessionId": "session_id",
    "deviceInfo": "device_info",
    "ipAddress": "ip_address",
}


# ------------------------------------------------------------------ variants


def parse_json_text(text: Column) -> Column:
    """``text`` as a variant, or null unless all of it is one JSON value.

    The parser stops after the first value it reads.  So the text is read as
    the first of two array elements, and the second, a hash of it, has to be found.
    """
    mark = F.xxhash64(text).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")))
    marked = F.try_variant_get(pair, "$[1]", "string") == mark
    return F.when(marked & F.try_variant_get(pair, "$[2]", "variant").isNull(), F.try_variant_get(pair, "$[0]", "variant"))


# Variants keep neither numbers with an exponent nor those of over 38 digits as they were sent.
_INEXACT_NUMBER = r"[\s:,\[]-?[0-9.]++[eE]|[0-9.]{39}"


def _number_mark(text: Column) -> Column:
    """What stands before the marked numbers of ``text``; null if a variant keeps all its numbers."""
    return F.when(text.rlike(_INEXACT_NUMBER), F.concat(F.lit("number "), F.xxhash64(text).cast("string"), F.lit(":")))


def _with_marked_numbers(text: Column) -> Column:
    """``text`` as a variant in which every number is a string behind the mark; null without a mark.

    With escaped backslashes and quotes written as codes, quotes are left only
    around strings, so every other part between quotes is outside of them.
    """
    coded = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    marked = F.concat(F.lit('"'), _number_mark(text), F.lit('$0"'))
    parts = F.transform(
        F.split(coded, '"', -1),
        lambda part, n: F.when(n % 2 == 0, F.regexp_replace(part, F.lit("-?[0-9][0-9.eE+-]*"), marked)).otherwise(part),
    )
    return F.when(_number_mark(text).isNotNull(), F.try_parse_json(F.array_join(parts, '"')))


def _json_type(value: Column) -> Column:
    """The JSON type of a variant, such as STRING or OBJECT<...>."""
    return F.schema_of_variant(value)


def _is_absent(value: Column) -> Column:
    """Missing or JSON null."""
    return value.isNull() | F.coalesce(F.is_variant_null(value), F.lit(False))


def _json_text(value: Column, marked: Column, mark: Column) -> Column:
    """A variant re-serialised as JSON text; null when missing or JSON null.

    ``marked`` is the same value with marked numbers, or null; from it numbers come back as sent.
    """
    as_sent = F.regexp_replace(F.to_json(marked), F.concat(F.lit('"'), mark, F.lit('([^"]*)"')), F.lit("$1"))
    return F.when(~_is_absent(value), F.coalesce(as_sent, F.to_json(value)))


# The wire event as a struct of variants: one pass over each event object
# extracts every field (names match exactly); a value that is not a JSON
# object casts to null.
EVENT_STRUCT = "struct<" + ", ".join(f"{name}: variant" for name in WIRE_FIELDS) + ">"


def _as_event(doc: Column) -> Column:
    return F.try_variant_get(doc, "$", EVENT_STRUCT)


def json_string(value: Column) -> Column:
    """A variant's text when it is a JSON string, else null."""
    return F.when(_json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _text_value(value: Column) -> Column:
    """A scalar variant as text whatever its JSON type (null when JSON null)."""
    return F.try_variant_get(value, "$", "string")


# ---------------------------------------------------------------- collection


def explode_requests(requests: DataFrame) -> DataFrame:
    """One row per event element of each request, with request context.

    Adds ``position`` (zero-based; 0 for single bodies), ``element`` (the
    event as a variant), ``marked`` (the same with every number behind
    ``mark``, if a variant would change one) and ``body_ok`` (the body is JSON
    of the shape its endpoint expects).  A malformed body yields one row with a null
    position and element; an empty array yields no rows.
    """
    doc = parse_json_text(F.col("body"))
    is_batch = F.col("endpoint").isin(*BATCH_ENDPOINTS)
    array = F.try_variant_get(doc, "$", "array<variant>")
    elements = F.when(is_batch, array).when(_as_event(doc).isNotNull(), F.array(doc))
    exact = _with_marked_numbers(F.col("body"))
    marked = F.when(is_batch, F.try_variant_get(exact, "$", "array<variant>")).otherwise(F.array(exact))
    body_ok = elements.isNotNull()
    staged = requests.select(
        "request_id",
        "endpoint",
        "x_forwarded_for",
        "remote_addr",
        "received_at",
        body_ok.alias("body_ok"),
        _number_mark(F.col("body")).alias("mark"),
        elements.alias("element"),
        F.coalesce(marked, F.array().cast("array<variant>")).alias("marked"),
    )
    kept = [c for c in staged.columns if c not in ("element", "marked")]
    exploded = staged.select(*kept, F.posexplode_outer(F.arrays_zip("element", "marked")).alias("position", "_both"))
    exploded = exploded.select(*kept, "position", "_both.element", "_both.marked")
    return exploded.filter(~(F.col("body_ok") & F.col("position").isNull()))


def _checked_elements(exploded: DataFrame) -> DataFrame:
    """Extract fields and the outcome of every check for each element."""
    staged = exploded.withColumn("e", _as_event(F.col("element")))
    e = F.col("e")
    return staged.select(
        "request_id",
        "x_forwarded_for",
        "remote_addr",
        "received_at",
        "body_ok",
        F.col("position").cast("int").alias("position"),
        e.isNotNull().alias("is_object"),
        json_string(e.userId).alias("user_id"),
        json_string(e.eventType).alias("event_type"),
        json_string(e.source).alias("source"),
        _is_absent(e.eventTime).alias("time_missing"),
        parse_iso_time(json_string(e.eventTime)).alias("parsed_time"),
        _json_text(e.eventData, F.try_variant_get("marked", "$.eventData", "variant"), F.col("mark")).alias("event_data"),
        _text_value(e.sessionId).alias("session_id"),
        _text_value(e.deviceInfo).alias("device_info"),
        _text_value(e.ipAddress).alias("ip_address"),
    )


def _failed_checks(lenient_time: bool) -> Column:
    """Array of (field, message) structs for every failed check of a row."""

    def check(condition: Column, field: str, message: str) -> Column:
        return F.when(condition, F.struct(F.lit(field).alias("field"), F.lit(message).alias("message")))

    time_null = F.lit(False) if lenient_time else F.col("time_missing")
    time_invalid = ~F.col("time_missing") & F.col("parsed_time").isNull()
    field_checks = F.array_compact(
        F.array(
            check(is_blank(F.col("user_id")), "userId", MESSAGE_USER),
            check(is_blank(F.col("event_type")), "eventType", MESSAGE_TYPE),
            check(is_blank(F.col("source")), "source", MESSAGE_SOURCE),
            check(time_null, "eventTime", MESSAGE_TIME_NULL),
            check(time_invalid, "eventTime", MESSAGE_TIME_INVALID),
        )
    )
    return (
        F.when(~F.col("body_ok"), F.array(check(F.lit(True), "body", MESSAGE_BODY)))
        .when(~F.col("is_object"), F.array(check(F.lit(True), "event", MESSAGE_EVENT)))
        .otherwise(field_checks)
    )


def validate_requests(requests: DataFrame, lenient_time: bool = False) -> DataFrame:
    """Every element with its fields and the array ``failures`` of failed checks.

    With ``lenient_time`` an element without an event time is valid and
    takes its request's receive time.
    """
    checked = _checked_elements(explode_requests(requests))
    event_time = F.col("parsed_time")
    if lenient_time:
        event_time = F.when(F.col("time_missing"), F.col("received_at")).otherwise(event_time)
    return checked.withColumn("failures", _failed_checks(lenient_time)).withColumn("event_time", event_time)


def accepted_events(validated: DataFrame) -> DataFrame:
    """Valid elements as routed events (collection output columns)."""
    rows = validated.filter(F.size("failures") == 0)
    return rows.select(
        "request_id",
        "position",
        "user_id",
        "event_type",
        "source",
        "event_time",
        "event_data",
        "session_id",
        "device_info",
        client_ip(F.col("ip_address"), F.col("x_forwarded_for"), F.col("remote_addr")).alias("ip_address"),
        critical_flag(F.col("event_type")).alias("critical"),
        collector_topic(F.col("event_type")).alias("topic"),
    ).select(*COLLECTED_EVENT_COLUMNS)


def rejected_checks(validated: DataFrame) -> DataFrame:
    """One row per failed check: (request_id, position, field, message)."""
    failed = validated.filter(F.size("failures") > 0)
    rows = failed.select(
        "request_id",
        F.when(F.col("body_ok"), F.col("position")).alias("position"),
        F.explode("failures").alias("f"),
    )
    return rows.select("request_id", F.col("position").cast("int"), "f.field", "f.message").select(*REJECT_COLUMNS)


def collect_events(requests: DataFrame, lenient_time: bool = False) -> DataFrame:
    """Validated, enriched, routed events of collection requests."""
    return accepted_events(validate_requests(requests, lenient_time))


def collect_rejects(requests: DataFrame, lenient_time: bool = False) -> DataFrame:
    """Every failed check of every rejected request or event."""
    return rejected_checks(validate_requests(requests, lenient_time))


def with_topic_record(events: DataFrame, key: str = "random") -> DataFrame:
    """Add the topic record of each routed event: its ``key`` and the JSON
    ``value``.

    ``key="random"`` gives a random UUID per record, as the collector does;
    ``key="user_id"`` keys records by user, as the second publisher does,
    which keeps one user's events in one topic partition.

    The value carries the wire field names; ``eventTime`` is ISO text with a
    fraction only when nonzero and ``eventData`` is a nested object, copied as
    it is in ``event_data``.
    """
    fields = F.to_json(
        F.struct(
            F.col("user_id").alias("userId"),
            F.col("event_type").alias("eventType"),
            F.col("source").alias("source"),
            iso_time_text(F.col("event_time")).alias("eventTime"),
            F.col("session_id").alias("sessionId"),
            F.col("device_info").alias("deviceInfo"),
            F.col("ip_address").alias("ipAddress"),
        )
    )
    payload = F.coalesce(F.concat(F.lit(',"eventData":'), F.col("event_data")), F.lit(""))
    value = F.concat(F.regexp_replace(fields, r"\}$", ""), payload, F.lit("}"))
    if key == "random":
        key_col = F.expr("uuid()")
    elif key == "user_id":
        key_col = F.col("user_id")
    else:
        raise ValueError("key must be 'random' or 'user_id'")
    return events.withColumn("key", key_col).withColumn("value", value)


def to_topic_records(events: DataFrame, key: str = "random") -> DataFrame:
    """Serialise routed events as topic records: topic, key, JSON value."""
    return with_topic_record(events, key).select("request_id", "position", "topic", "key", "value")


def stored_topic_records(events: DataFrame) -> DataFrame:
    """Stored events as topic records again: ``id, topic, key, value``, keyed by
    user under the second publisher's routes.

    Payloads are copied as they are stored, so no number or repeated key in
    them changes.  ``value`` is null if the payload is not a JSON object.
    """
    fields = F.struct(
        F.col("user_id").alias("userId"),
        F.col("event_type").alias("eventType"),
        F.col("source").alias("source"),
        iso_time_text(F.col("event_time")).alias("eventTime"),
        F.col("session_id").alias("sessionId"),
        F.col("device_info").alias("deviceInfo"),
        F.col("ip_address").alias("ipAddress"),
    )
    payload = F.col("event_data")
    readable = payload.isNull() | _as_event(parse_json_text(payload)).isNotNull()
    opened = F.expr("left(_fields, length(_fields) - 1)")
    value = F.concat(opened, F.lit(',"eventData":'), F.coalesce(payload, F.lit("null")), F.lit("}"))
    staged = events.withColumn("_fields", F.to_json(fields, {"ignoreNullFields": "false"}))
    return staged.select("id", publisher_topic(F.col("event_type")).alias("topic"), F.col("user_id").alias("key"), F.when(readable, value).alias("value"))


# -------------------------------------------------------------- consumption

STORED_FROM_RECORD = [
    "topic",
    "partition",
    "offset",
    "user_id",
    "event_type",
    "source",
    "event_time",
    "event_data",
    "session_id",
    "device_info",
    "ip_address",
    "processed_time",
    "event_date",
]


def decode_topic_records(records: DataFrame, stored_at: Column | None = None, keep_dropped: bool = False) -> DataFrame:
    """Decode topic records into stored-event rows plus a ``reason`` column.

    Records with a null value are dropped, or come back without an event if
    ``keep_dropped`` is set.  ``reason`` is null for rows to
    store; otherwise it names why the record is quarantined: the value is
    not a JSON object, a required field is missing or null, or the event
    time is present but invalid.  Blank strings are stored as sent.  A
    missing or null event time becomes the store time, which is never
    before the record's own timestamp.
    """
    stored_at = stored_at if stored_at is not None else F.localtimestamp()
    present = records if keep_dropped else records.filter(F.col("value").isNotNull())
    parsed = present.withColumn("_e", _as_event(parse_json_text(F.col("value"))))
    e = F.col("_e")
    marked_data = F.try_variant_get(_with_marked_numbers(F.col("value")), "$.eventData", "variant")
    staged = parsed.select(
        "topic",
        "partition",
        "offset",
        "value",
        F.greatest(stored_at.cast("timestamp_ntz"), F.col("timestamp")).alias("processed_time"),
        e.isNotNull().alias("_object"),
        _text_value(e.userId).alias("user_id"),
        _text_value(e.eventType).alias("event_type"),
        _text_value(e.source).alias("source"),
        _is_absent(e.eventTime).alias("_time_missing"),
        parse_iso_time(json_string(e.eventTime)).alias("_time"),
        _json_text(e.eventData, marked_data, _number_mark(F.col("value"))).alias("event_data"),
        _text_value(e.sessionId).alias("session_id"),
        _text_value(e.deviceInfo).alias("device_info"),
        _text_value(e.ipAddress).alias("ip_address"),
    )
    reason = (
        F.when(~F.col("_object"), F.lit("Malformed record"))
        .when(F.col("user_id").isNull(), F.lit(MESSAGE_USER))
        .when(F.col("event_type").isNull(), F.lit(MESSAGE_TYPE))
        .when(F.col("source").isNull(), F.lit(MESSAGE_SOURCE))
        .when(~F.col("_time_missing") & F.col("_time").isNull(), F.lit(MESSAGE_TIME_INVALID))
    )
    event_time = F.when(F.col("_time_missing"), F.col("processed_time")).otherwise(F.col("_time"))
    return staged.select(
        "topic",
        "partition",
        "offset",
        "user_id",
        "event_type",
        "source",
        event_time.alias("event_time"),
        "event_data",
        "session_id",
        "device_info",
        "ip_address",
        "processed_time",
        F.to_date(event_time).alias("event_date"),
        reason.alias("reason"),
        "value",
    )


def stored_rows(decoded: DataFrame) -> DataFrame:
    """Decoded records that are stored, in stored-row columns."""
    return decoded.filter(F.col("reason").isNull()).select(*STORED_FROM_RECORD)


def quarantined_records(decoded: DataFrame) -> DataFrame:
    """Decoded records set aside, with their raw value and reason."""
    return decoded.filter("reason is not null and value is not null").select("topic", "partition", "offset", "value", "reason")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): records read twice are copies."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def lost_records(records: DataFrame, processing_log: DataFrame, events: DataFrame) -> DataFrame:
    """Topic records, once each, that the consumer logged but never stored.

    Records that the log does not name are still to be read, so they are not lost.
    """
    lineage = ["topic", "partition", "offset"]
    logged = processing_log.groupBy(*lineage).agg(F.max(F.coalesce(F.col("stored"), F.lit(False))).alias("_stored"))
    unstored = logged.filter(~F.col("_stored")).select(*lineage).join(events.select(*lineage), lineage, "left_anti")
    return distinct_records(records.join(unstored, lineage, "left_semi"))
