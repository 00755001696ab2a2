"""Ingest audits: receipts, producer and consumer metrics, reconciliation,
replayed records and their removal, and publisher routing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import (
    collector_topic,
    critical_flag,
    epoch_micros,
    micros_between,
    publisher_topic,
    ts_lit,
    whole_seconds_between,
)
from clicktrail.schema import STORED_EVENT_COLUMNS

LINEAGE = ["topic", "partition", "offset"]


def batch_receipts(delivery_log: DataFrame) -> DataFrame:
    """Per request, the receipt the collector returns.

    Non-critical events always count as successful; a critical event
    succeeds only when its delivery was acknowledged.
    """
    critical = critical_flag(F.col("event_type"))
    success = ~critical | F.coalesce(F.col("delivered"), F.lit(False))
    per_request = delivery_log.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(critical).alias("critical_events"),
        F.count_if(success).alias("successful_events"),
    )
    accepted = F.col("successful_events") == F.col("total_events")
    message = F.when(
        accepted,
        F.format_string("Batch accepted (%d events, %d critical)", "total_events", "critical_events"),
    ).otherwise(
        F.format_string(
            "Partial success: %d of %d events processed (%d critical)",
            "successful_events",
            "total_events",
            "critical_events",
        )
    )
    return per_request.select(
        "request_id",
        "total_events",
        "critical_events",
        "successful_events",
        F.when(accepted, "accepted").otherwise("partial").alias("status"),
        message.alias("message"),
    )


def publish_metrics(delivery_log: DataFrame, start, as_of) -> DataFrame:
    """Delivered and failed sends in ``[start, as_of]`` per type plus a total
    row (``event_type`` null) carrying delivered sends per whole second."""
    begin, end = ts_lit(start), ts_lit(as_of)
    rows = delivery_log.filter(F.col("sent_at").between(begin, end))
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    types = rows.groupBy("event_type").agg(
        F.count_if(delivered).alias("delivered_events"), F.count_if(~delivered).alias("failed_events")
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("delivered_events", "failed_events")]
    seconds = whole_seconds_between(begin, end)
    rate = F.when(seconds > 0, F.col("delivered_events") / seconds).otherwise(F.lit(0.0)).cast("double")
    # A rollup of no rows would have no total, so the total is an aggregate of its own.
    total = types.agg(*sums).select(F.lit(None).cast("string").alias("event_type"), "*", rate.alias("events_per_second"))
    return types.withColumn("events_per_second", F.lit(None).cast("double")).unionByName(total)


def processing_stats(processing_log: DataFrame) -> DataFrame:
    """Received, stored, pending and counted records, and the counted share."""
    stats = processing_log.agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.coalesce(F.col("stored"), F.lit(False))).alias("stored"),
        F.count_if(F.coalesce(F.col("counted"), F.lit(False))).alias("counted"),
    )
    return stats.select(
        "received",
        "stored",
        (F.col("received") - F.col("stored")).alias("pending"),
        "counted",
        F.when(F.col("received") > 0, F.col("counted") / F.col("received") * 100.0)
        .otherwise(F.lit(0.0))
        .alias("counted_pct"),
    )


def reconcile_counts(processing_log: DataFrame, events: DataFrame) -> DataFrame:
    """Records received beside rows stored, to expose loss or backlog."""
    received = processing_log.agg(
        F.count(F.lit(1)).alias("received_count"),
        F.count_if(F.coalesce(F.col("stored"), F.lit(False))).alias("stored_count"),
    )
    table = events.agg(F.count(F.lit(1)).alias("table_count"))
    return received.crossJoin(table).select(
        "received_count",
        "stored_count",
        "table_count",
        (F.col("received_count") - F.col("table_count")).alias("difference"),
    )


def _has_lineage() -> F.Column:
    return F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()


def replayed_event_audit(events: DataFrame) -> DataFrame:
    """Topic records stored more than once, with their copies' id and time span."""
    grouped = events.filter(_has_lineage()).groupBy(*LINEAGE).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("processed_time").alias("first_processed"),
        F.max("processed_time").alias("last_processed"),
    )
    return grouped.filter(F.col("copies") >= 2)


def dedup_replayed_events(events: DataFrame) -> DataFrame:
    """The event table with each topic record stored once (its smallest id).

    Rows missing any lineage field are kept as they are; they are never
    shuffled together, so a large set of such rows cannot skew one task.
    """
    with_lineage = events.filter(_has_lineage())
    first = Window.partitionBy(*LINEAGE).orderBy(F.col("id").asc())
    kept = (
        with_lineage.withColumn("_copy", F.row_number().over(first))
        .filter(F.col("_copy") == 1)
        .select(*STORED_EVENT_COLUMNS)
    )
    without = events.filter(~_has_lineage()).select(*STORED_EVENT_COLUMNS)
    return kept.unionByName(without)


def publisher_routes(events: DataFrame) -> DataFrame:
    """Topic per stored event type under the second publisher's routing rule."""
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    return counts.select("event_type", publisher_topic(F.col("event_type")).alias("topic"), "event_count")


def collector_routes(events: DataFrame) -> DataFrame:
    """Topic per stored event type under the collector's routing rule."""
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    return counts.select("event_type", collector_topic(F.col("event_type")).alias("topic"), "event_count")


def delivery_errors(delivery_log: DataFrame) -> DataFrame:
    """Sends that were not acknowledged, per topic and error text: failed
    (delivered false) and unknown (delivered null) counts with the first and
    last send time."""
    missed = delivery_log.filter(~F.coalesce(F.col("delivered"), F.lit(False)))
    return missed.groupBy("topic", "error").agg(
        F.count_if(F.col("delivered").isNotNull()).alias("failed_events"),
        F.count_if(F.col("delivered").isNull()).alias("unknown_events"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )


def consumer_backlog(processing_log: DataFrame) -> DataFrame:
    """Per topic partition: distinct records received, records stored by any
    read, records still pending, and when the oldest pending one first arrived."""
    per_record = processing_log.groupBy(*LINEAGE).agg(
        F.max(F.coalesce(F.col("stored"), F.lit(False))).alias("_stored"),
        F.min("received_at").alias("_first_received"),
    )
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records_received"),
        F.count_if("_stored").alias("records_stored"),
        F.count_if(~F.col("_stored")).alias("records_pending"),
        F.min(F.when(~F.col("_stored"), F.col("_first_received"))).alias("oldest_pending_received"),
    )


def repeated_request_bodies(requests: DataFrame) -> DataFrame:
    """Request bodies received more than once at the same endpoint, such as
    client retries: copies, the first request id, first and last receive
    time.  Bodies are reported by their 64-bit hash.

    Bodies can be kilobytes long, so rows are grouped by the body's SHA-256
    digest (32 bytes) rather than by the text itself; the shuffle carries
    digests, not bodies.
    """
    keyed = requests.select(
        "endpoint",
        F.sha2(F.col("body"), 256).alias("_digest"),
        F.xxhash64("body").alias("body_hash"),
        "request_id",
        "received_at",
    )
    grouped = keyed.groupBy("endpoint", "_digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("body_hash").alias("body_hash"),
        F.min_by("request_id", F.struct("received_at", "request_id")).alias("first_request_id"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return grouped.filter(F.col("copies") >= 2).select(
        "endpoint", "body_hash", "copies", "first_request_id", "first_received", "last_received"
    )


CONTENT = ["user_id", "event_type", "source", "event_time", "event_data", "session_id", "device_info", "ip_address"]


def client_duplicate_events(events: DataFrame) -> DataFrame:
    """Stored events whose whole content repeats under different topic
    records: events a client sent twice, as opposed to one record stored
    twice.  One row per repeated content with its copies and records.

    The long content fields are grouped by the SHA-256 digest of their JSON
    serialisation (nulls and empty strings stay distinct), so payloads are
    not shuffled.
    """
    payload = F.to_json(F.struct("source", "event_data", "session_id", "device_info", "ip_address"))
    lineage = F.when(_has_lineage(), F.struct(*LINEAGE))
    grouped = events.groupBy("user_id", "event_type", "event_time", F.sha2(payload, 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(lineage).alias("records"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return grouped.filter(F.col("records") >= 2).select(
        "user_id", "event_type", "event_time", "copies", "records", "first_id", "last_id"
    )


def stored_matches(collected: DataFrame, events: DataFrame) -> DataFrame:
    """For every collected event, the stored rows of its user and type within a
    minute of its time, and whether one of them has its source and a payload.

    Rows meet by minute, and each collected event looks in three of them, so
    a busy user's events are compared only with those close in time.
    """
    minute = F.floor(epoch_micros(F.col("event_time")) / 60_000_000)
    wanted = collected.select(
        "request_id", "position", "user_id", "event_type", "event_time", F.col("source").alias("_source"),
        F.explode(F.array(minute - 1, minute, minute + 1)).alias("_minute"),
    )
    stored = events.select(
        "user_id", "event_type", minute.alias("_minute"), F.col("event_time").alias("_stored_time"), "source",
        F.col("event_data").isNotNull().alias("_payload"),
    )
    pairs = wanted.join(stored, ["user_id", "event_type", "_minute"], "left")
    near = F.coalesce(F.abs(micros_between(F.col("event_time"), F.col("_stored_time"))) <= 60_000_000, F.lit(False))
    return pairs.groupBy("request_id", "position", "user_id", "event_type", "event_time").agg(
        F.count_if(near).alias("stored_matches"),
        F.max(near & F.col("_payload") & F.coalesce(F.col("source") == F.col("_source"), F.lit(False))).alias("_confirmed"),
    ).withColumn("confirmed", F.coalesce("_confirmed", F.lit(False))).drop("_confirmed")
