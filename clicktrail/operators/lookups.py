"""Row lookups, per-user histories, pages and storage-check previews.

"Latest first" is event_time descending, then id descending.  Filters on
user, type and time are plain column predicates, so they reach the Parquet
reader as pushed filters (and prune ``event_date`` partitions when the
event table is read from a partitioned folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.columns import event_time_between, latest_first, ts_lit
from clicktrail.functions.ranking import global_rank, page, require_positive, top_n, top_n_per_group
from clicktrail.schema import EVENT_VIEW_COLUMNS, STORED_EVENT_COLUMNS

MAX_HISTORY = 1000
MAX_PAGE_SIZE = 100


def to_event_view(events: DataFrame, include_data: bool = False) -> DataFrame:
    """The public fields of stored events; the payload only on request."""
    columns = list(EVENT_VIEW_COLUMNS)
    if include_data:
        columns.append("event_data")
    return events.select(*columns)


def find_events(events: DataFrame, user_id: str, event_type: str, start, end) -> DataFrame:
    """Rows of one user and type with event_time in ``[start, end]``, unordered."""
    rows = events.filter((F.col("user_id") == user_id) & (F.col("event_type") == event_type))
    return event_time_between(rows, ts_lit(start), ts_lit(end)).select(*STORED_EVENT_COLUMNS)


def prefix_rows(events: DataFrame, prefix: str) -> DataFrame:
    """Rows of users whose id starts with ``prefix``, matched literally (the
    match is pushed to the Parquet reader as a starts-with filter)."""
    return events.filter(F.col("user_id").startswith(prefix)).select(
        "id", "user_id", "event_type", "event_time", "processed_time"
    )


def events_by_user_prefix(events: DataFrame, prefix: str, limit: int | None = None) -> DataFrame:
    """Rows of users whose id starts with ``prefix`` (literally), latest
    processed first, numbered; all of them unless ``limit`` is given."""
    rows = prefix_rows(events, prefix)
    order = [F.col("processed_time").desc_nulls_last(), F.col("id").desc_nulls_last()]
    if limit is not None:
        ranked = top_n(rows, order, limit).withColumn("rank", F.col("rank").cast("long"))
        return ranked.select("rank", "id", "user_id", "event_type", "event_time", "processed_time")
    ranked = global_rank(rows, order)
    return ranked.select("rank", "id", "user_id", "event_type", "event_time", "processed_time")


def user_events(events: DataFrame, limit: int = 100, user_id: str | None = None) -> DataFrame:
    """Each user's latest ``limit`` events (clamped to 1000), public view."""
    limit = max(1, min(int(limit), MAX_HISTORY))
    if user_id is not None:
        events = events.filter(F.col("user_id") == user_id)
    ranked = top_n_per_group(to_event_view(events), ["user_id"], latest_first(), limit)
    return ranked.select(F.col("rank").cast("int").alias("rank"), *EVENT_VIEW_COLUMNS)


def user_events_by_type(events: DataFrame, user_id: str, event_type: str, page_index: int = 0, size: int = 20) -> DataFrame:
    """One zero-based page of a user's events of one type, latest first."""
    rows = to_event_view(
        events.filter((F.col("user_id") == user_id) & (F.col("event_type") == event_type))
    )
    paged = page(rows, latest_first(), page_index, size)
    return paged.select("rank", *EVENT_VIEW_COLUMNS)


def user_events_in_range(events: DataFrame, user_id: str, start, end) -> DataFrame:
    """All of a user's events in ``[start, end]``, latest first, numbered."""
    rows = to_event_view(event_time_between(events.filter(F.col("user_id") == user_id), ts_lit(start), ts_lit(end)))
    return global_rank(rows, latest_first()).select("rank", *EVENT_VIEW_COLUMNS)


def _paged_with_totals(rows: DataFrame, page_index: int, size: int) -> DataFrame:
    size = max(1, min(int(size), MAX_PAGE_SIZE))
    view = to_event_view(rows)
    paged = page(view, latest_first(), page_index, size)
    totals = rows.agg(F.count(F.lit(1)).alias("total_elements")).withColumn(
        "total_pages", F.ceil(F.col("total_elements") / F.lit(size)).cast("long")
    )
    return paged.crossJoin(totals).select("rank", *EVENT_VIEW_COLUMNS, "total_elements", "total_pages")


def page_events(events: DataFrame, page_index: int = 0, size: int = 20) -> DataFrame:
    """One zero-based page of all events, latest first, size clamped to 1..100,
    with total element and page counts on every row."""
    return _paged_with_totals(events, page_index, size)


def page_events_by_type(events: DataFrame, event_type: str, page_index: int = 0, size: int = 20) -> DataFrame:
    """One page of the events of one type, latest first, with totals."""
    return _paged_with_totals(events.filter(F.col("event_type") == event_type), page_index, size)


def page_directory(events: DataFrame, size: int = 20) -> DataFrame:
    """All pages of the listing, latest first: where each begins and ends.

    One row per page: ``page`` (from 0), ``row_count``, and time and id of its
    first and last row.  Only times and ids are sorted, over all tasks.
    """
    size = require_positive(size, "size")
    ranked = global_rank(events.select("event_time", "id"), latest_first())
    entry = F.struct("event_time", "id")
    pages = ranked.groupBy(F.floor((F.col("rank") - 1) / size).alias("page")).agg(
        F.count(F.lit(1)).alias("row_count"), F.max(entry).alias("first"), F.min(entry).alias("last")
    )
    return pages.select(
        "page",
        "row_count",
        F.col("first.event_time").alias("first_event_time"),
        F.col("first.id").alias("first_id"),
        F.col("last.event_time").alias("last_event_time"),
        F.col("last.id").alias("last_id"),
    )


def open_page(events: DataFrame, directory: DataFrame, page_index: int) -> DataFrame:
    """The rows of one page, found through :func:`page_directory`.

    However deep the page is, only the dates between its first and last row are
    read.  A page that doesn't exist is empty.
    """
    at = directory.filter(F.col("page") == page_index).first()
    if at is None:
        return to_event_view(events.limit(0)).select(F.lit(0).cast("long").alias("rank"), *EVENT_VIEW_COLUMNS)
    first, last = ts_lit(at.first_event_time), ts_lit(at.last_event_time)
    rows = event_time_between(events, last, first)
    after = (F.col("event_time") < first) | (F.col("id") <= at.first_id)
    before = (F.col("event_time") > last) | (F.col("id") >= at.last_id)
    size = directory.agg(F.max("row_count")).first()[0]
    ranked = top_n(to_event_view(rows.filter(after & before)), latest_first(), size)
    return ranked.select((F.col("rank") + F.lit(page_index * size)).cast("long").alias("rank"), *EVENT_VIEW_COLUMNS)


def latest_events_preview(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest events with the first 100 payload characters."""
    view = events.select(
        "id",
        "user_id",
        "event_type",
        "source",
        "event_time",
        F.substring("event_data", 1, 100).alias("event_data_sample"),
        "session_id",
        "device_info",
        "ip_address",
        "processed_time",
    )
    ranked = top_n(view, latest_first(), n)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "id",
        "user_id",
        "event_type",
        "source",
        "event_time",
        "event_data_sample",
        "session_id",
        "device_info",
        "ip_address",
        "processed_time",
    )


def latest_processed(events: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently stored rows with their topic lineage."""
    order = [
        F.col("processed_time").desc_nulls_last(),
        F.col("offset").desc_nulls_last(),
        F.col("id").desc_nulls_last(),
    ]
    view = events.select(
        "id", "user_id", "event_type", "source", "event_time", "processed_time", "topic", "partition", "offset"
    )
    ranked = top_n(view, order, n)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "id",
        "user_id",
        "event_type",
        "source",
        "event_time",
        "processed_time",
        "topic",
        "partition",
        "offset",
    )


def payload_hex_sample(events: DataFrame, n: int = 3) -> DataFrame:
    """Upper-case UTF-8 hex of the first 20 payload characters of the ``n``
    non-null payloads with the smallest ids: an encoding audit."""
    rows = events.filter(F.col("event_data").isNotNull()).select(
        "id",
        "user_id",
        "event_type",
        F.hex(F.encode(F.substring("event_data", 1, 20), "UTF-8")).alias("hex_sample"),
    )
    return rows.orderBy(F.col("id").asc()).limit(int(n))
