"""Column expressions shared by batch and streaming operators.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types whose delivery the collector waits for.
CRITICAL_EVENT_TYPES = ("PURCHASE", "CHECKOUT", "LOGIN_FAILURE")

# Topic prefix and the routing rule of the collector: upper-cased type to
# topic suffix; every other type goes to "other".
TOPIC_PREFIX = "clickstream"
COLLECTOR_ROUTES = {
    "PAGE_VIEW": "pageview",
    "BUTTON_CLICK": "click",
    "LINK_CLICK": "click",
    "SEARCH": "search",
    "PURCHASE": "purchase",
}
# Routing rule of the second publisher: only CLICK is a click, and a null
# type goes to the bare prefix.
PUBLISHER_ROUTES = {
    "PAGE_VIEW": "pageview",
    "CLICK": "click",
    "SEARCH": "search",
    "PURCHASE": "purchase",
}
DEFAULT_ROUTE = "other"

# Validation messages, one per checked field.
MESSAGE_USER = "User ID cannot be empty"
MESSAGE_TYPE = "Event type cannot be empty"
MESSAGE_SOURCE = "Source cannot be empty"
MESSAGE_TIME_NULL = "Event time cannot be null"
MESSAGE_TIME_INVALID = "Event time is invalid"
MESSAGE_BODY = "Malformed request body"
MESSAGE_EVENT = "Malformed event"

# Hot-type thresholds and activity-level cut points.
HOT_THRESHOLD = 100
TRENDING_THRESHOLD = 50
ACTIVITY_CUTS = (100, 500, 1000)

# Characters Java's String.trim() and isBlank-style checks treat as space:
# every code point up to U+0020.
_SPACE_CLASS = "[\\x{0000}-\\x{0020}]"
BLANK_PATTERN = f"\\A{_SPACE_CLASS}*\\z"

# ISO local date-time with optional fraction and an ignored zone suffix.
ISO_TIME_PATTERN = (
    "\\A(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?)(Z|[+-]\\d{2}:\\d{2})?\\z"
)


def ts_lit(value: str | _dt.datetime | _dt.date) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, (_dt.datetime, _dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def is_blank(col: Column) -> Column:
    """True for null or a string made only of characters up to U+0020."""
    return col.isNull() | col.rlike(BLANK_PATTERN)


def java_trim(col: Column) -> Column:
    """Strip leading and trailing characters up to U+0020, as Java's trim."""
    return F.regexp_replace(col, f"\\A{_SPACE_CLASS}+|{_SPACE_CLASS}+\\z", "")


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction][Z|+hh:mm]`` to a zone-less time.

    The zone suffix is ignored and the wall-clock digits kept.  Anything
    else (a space for the T, a bare date, an impossible date) gives null.
    """
    local = F.regexp_extract(text, ISO_TIME_PATTERN, 1)
    return F.when(local != "", local.try_cast("timestamp_ntz"))


def iso_time_text(ts: Column) -> Column:
    """ISO text of a time: ``yyyy-MM-ddTHH:mm:ss`` plus a fraction when nonzero.

    The fraction uses as few digits as needed, as ISO local date-time does.
    """
    base = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts),
    )
    fraction = F.regexp_replace(F.format_string("%06d", micro_of_second(ts)), "0+$", "")
    return F.when(ts.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(fraction == "", base).otherwise(F.concat(base, F.lit("."), fraction))
    )


def micro_of_second(ts: Column) -> Column:
    """The microseconds within the second of a zone-less time."""
    return (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long") % F.lit(1_000_000)


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less time, from its digits
    alone (days of its date, then hour, minute, second and fraction)."""
    seconds = (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400)
        + F.hour(ts) * F.lit(3_600)
        + F.minute(ts) * F.lit(60)
        + F.second(ts)
    )
    return seconds * F.lit(1_000_000) + micro_of_second(ts)


def epoch_instant(ts: Column) -> Column:
    """A zone-less time as the instant with the same digits in UTC.

    Watermarks and state timeouts need instants; this mapping does not
    depend on the session time zone, so a wall-clock time never moves.
    """
    return F.timestamp_micros(epoch_micros(ts))


def from_epoch_instant(instant: Column) -> Column:
    """The inverse of :func:`epoch_instant`: the UTC digits of an instant."""
    micros = F.unix_micros(instant)
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    of_day = micros - days.cast("long") * F.lit(86_400_000_000)
    day = F.date_from_unix_date(days)
    seconds = ((of_day % F.lit(60_000_000)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (of_day / F.lit(3_600_000_000)).cast("int"),
        ((of_day % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        seconds,
    )


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, fraction included."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("long")


def event_date_of(df) -> Column:
    """The calendar date of event_time: the ``event_date`` partition column
    when ``df`` carries it, else computed."""
    return F.col("event_date") if "event_date" in df.columns else F.to_date("event_time")


def event_time_between(df, start: Column, end: Column):
    """Rows of ``df`` with event_time in ``[start, end]``.

    When ``df`` carries the ``event_date`` partition column of a stored event
    table, the implied date range is added as well, so a date-partitioned
    table only lists and reads the days the range touches.
    """
    rows = df.filter(F.col("event_time").between(start, end))
    if "event_date" in df.columns:
        rows = rows.filter(F.col("event_date").between(F.to_date(start), F.to_date(end)))
    return rows


def critical_flag(event_type: Column) -> Column:
    """True when the upper-cased type is critical; false for null."""
    return F.coalesce(F.upper(event_type).isin(*CRITICAL_EVENT_TYPES), F.lit(False))


def _route(event_type: Column, routes: dict[str, str], null_route: str | None) -> Column:
    upper = F.upper(event_type)
    expr = None
    for type_name, suffix in routes.items():
        topic = F.lit(f"{TOPIC_PREFIX}-{suffix}")
        expr = F.when(upper == type_name, topic) if expr is None else expr.when(upper == type_name, topic)
    expr = expr.otherwise(F.lit(f"{TOPIC_PREFIX}-{DEFAULT_ROUTE}"))
    if null_route is not None:
        expr = F.when(event_type.isNull(), F.lit(null_route)).otherwise(expr)
    return expr


def collector_topic(event_type: Column) -> Column:
    """Topic of an event under the collector's routing rule."""
    return _route(event_type, COLLECTOR_ROUTES, None)


def publisher_topic(event_type: Column) -> Column:
    """Topic of an event under the second publisher's routing rule."""
    return _route(event_type, PUBLISHER_ROUTES, TOPIC_PREFIX)


def client_ip(ip_address: Column, forwarded_for: Column, remote_addr: Column) -> Column:
    """The client address: the sent IP if not null (even empty); else the
    first ``X-Forwarded-For`` entry, trimmed, when the header is not empty;
    else the socket peer."""
    first_hop = java_trim(F.substring_index(forwarded_for, ",", 1))
    from_header = F.when(
        forwarded_for.isNotNull() & (forwarded_for != ""), first_hop
    )
    return F.coalesce(ip_address, from_header, remote_addr)


def hot_level(count: Column, hot: int = HOT_THRESHOLD, trending: int = TRENDING_THRESHOLD) -> Column:
    """HOT from ``hot``, TRENDING from ``trending``, else NORMAL."""
    return (
        F.when(count >= hot, "HOT").when(count >= trending, "TRENDING").otherwise("NORMAL")
    )


def activity_level(score: Column, cuts: tuple[int, int, int] = ACTIVITY_CUTS) -> Column:
    """LOW, MEDIUM from cuts[0], HIGH from cuts[1], VERY_HIGH from cuts[2]."""
    medium, high, very_high = cuts
    return (
        F.when(score >= very_high, "VERY_HIGH")
        .when(score >= high, "HIGH")
        .when(score >= medium, "MEDIUM")
        .otherwise("LOW")
    )


# Time helpers below work on the digits of zone-less times only, so results
# never depend on the session time zone (no daylight-saving gaps).


def hour_label(ts: Column) -> Column:
    """Hour bucket label ``yyyy-MM-dd-HH``."""
    return F.format_string("%04d-%02d-%02d-%02d", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts))


def hour_minute_label(ts: Column) -> Column:
    """Hour label ``yyyy-MM-dd HH:00``."""
    return F.format_string("%04d-%02d-%02d %02d:00", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts))


def day_label(ts: Column) -> Column:
    """Day bucket label ``yyyy-MM-dd`` (of a time or a date)."""
    return F.format_string("%04d-%02d-%02d", F.year(ts), F.month(ts), F.dayofmonth(ts))


def hour_start(ts: Column) -> Column:
    """Start of the clock hour, kept zone-less."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def day_start(ts: Column) -> Column:
    """Midnight of the calendar day, kept zone-less."""
    return F.to_date(ts).cast("timestamp_ntz")


def arrival_order_desc() -> list[Column]:
    """Newest arrival first: the reverse of processed_time, offset, id
    ascending with nulls first."""
    return [
        F.col("processed_time").desc_nulls_last(),
        F.col("offset").desc_nulls_last(),
        F.col("id").desc_nulls_last(),
    ]


def latest_first() -> list[Column]:
    """Latest event first: event_time descending, then id descending."""
    return [F.col("event_time").desc_nulls_last(), F.col("id").desc_nulls_last()]


def by_count(key: str, count_col: str = "event_count") -> list[Column]:
    """Leaderboard order: count descending, then key ascending."""
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]
