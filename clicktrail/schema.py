"""Fixed schemas of the clickstream tables.

Readers always apply these schemas instead of inferring them, so a scan
only reads declared columns and a malformed file fails loudly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STRING = StringType()
LONG = LongType()
INT = IntegerType()
TS = TimestampNTZType()
BOOL = BooleanType()
DATE = DateType()

# The stored event table: one row per consumed event, in insertion order.
STORED_EVENT = _struct(
    ("id", LONG),
    ("user_id", STRING),
    ("event_type", STRING),
    ("source", STRING),
    ("event_time", TS),
    ("event_data", STRING),
    ("session_id", STRING),
    ("device_info", STRING),
    ("ip_address", STRING),
    ("processed_time", TS),
    ("topic", STRING),
    ("partition", INT),
    ("offset", LONG),
)
STORED_EVENT_COLUMNS = [f.name for f in STORED_EVENT.fields]

# Records read from the event topics (Kafka's record columns).
TOPIC_RECORD = _struct(
    ("key", STRING),
    ("value", STRING),
    ("topic", STRING),
    ("partition", INT),
    ("offset", LONG),
    ("timestamp", TS),
)

# HTTP requests received by the collection endpoints.
COLLECT_REQUEST = _struct(
    ("request_id", STRING),
    ("endpoint", STRING),
    ("body", STRING),
    ("x_forwarded_for", STRING),
    ("remote_addr", STRING),
    ("received_at", TS),
)

# Producer outcome per sent event.
DELIVERY_LOG = _struct(
    ("request_id", STRING),
    ("position", INT),
    ("event_type", STRING),
    ("topic", STRING),
    ("delivered", BOOL),
    ("sent_at", TS),
    ("error", STRING),
)

# Consumer log: one row per received record.
PROCESSING_LOG = _struct(
    ("id", LONG),
    ("topic", STRING),
    ("partition", INT),
    ("offset", LONG),
    ("received_at", TS),
    ("counted", BOOL),
    ("stored", BOOL),
)

# Daily rollup per user, type and date.
DAILY_USER_STATS = _struct(
    ("id", LONG),
    ("user_id", STRING),
    ("event_type", STRING),
    ("event_count", LONG),
    ("last_event_time", TS),
    ("stat_date", DATE),
    ("created_at", TS),
    ("updated_at", TS),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "stored_events": STORED_EVENT,
    "topic_records": TOPIC_RECORD,
    "collect_requests": COLLECT_REQUEST,
    "delivery_log": DELIVERY_LOG,
    "processing_log": PROCESSING_LOG,
    "daily_user_stats": DAILY_USER_STATS,
}

# The public event view returned by table-backed lookups (payload left out).
EVENT_VIEW_COLUMNS = [
    "id",
    "user_id",
    "event_type",
    "source",
    "event_time",
    "session_id",
    "device_info",
    "ip_address",
]

# Columns of an accepted, routed collection event.
COLLECTED_EVENT_COLUMNS = [
    "request_id",
    "position",
    "user_id",
    "event_type",
    "source",
    "event_time",
    "event_data",
    "session_id",
    "device_info",
    "ip_address",
    "critical",
    "topic",
]

# Columns of a rejected check.
REJECT_COLUMNS = ["request_id", "position", "field", "message"]
