"""Streaming ingest and collection jobs.

``start_event_ingest`` is the consumer: it reads the topics as one stream
(Kafka, or files with Kafka's record columns), drops tombstones, stores
each record once and quarantines records it cannot store.  A record that was read
before is recognised by its topic, partition and offset, however long ago that
was; a late record is never dropped.  A ledger tells which offsets each
micro-batch brought, so only the keys of batches with offsets in the same range
are looked up, and it keeps the figures of the running consumer.

``start_collection`` is the collector: it reads request rows as a stream,
validates and routes their events, writes the accepted ones per topic and
the failed checks to a quarantine table.

Both write each micro-batch into ``batch_id`` folders of its own (replay-safe)
and keep offsets and state in the checkpoint, so a stopped job resumes
without losing or repeating input.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.functions.columns import collector_topic, ts_lit
from clicktrail.operators import ingest
from clicktrail.schema import COLLECTED_EVENT_COLUMNS
from clicktrail.session import REPEATED_KEYS
from clicktrail.sources.connectors import write_kafka_records
from clicktrail.streaming.common import batch_folder, compact_updates, read_batches, read_current, run_query, write_batch

TOPICS = (
    "clickstream-pageview",
    "clickstream-click",
    "clickstream-search",
    "clickstream-purchase",
    "clickstream-other",
    "clickstream",
)

STORED_SCHEMA = (
    "id bigint, topic string, partition int, offset bigint, user_id string, event_type string, source string, "
    "event_time timestamp_ntz, event_data string, session_id string, device_info string, "
    "ip_address string, processed_time timestamp_ntz, event_date date, batch_id int"
)
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, value string, reason string, batch_id int"
ROUTED_SCHEMA = (
    "request_id string, position int, user_id string, event_type string, source string, "
    "event_time timestamp_ntz, event_data string, session_id string, device_info string, "
    "ip_address string, critical boolean, key string, value string, topic string, batch_id int"
)
REJECT_SCHEMA = "request_id string, position int, field string, message string, batch_id int"


def read_kafka_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics=TOPICS,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The six event topics as one stream from the earliest offset, with
    Kafka's record columns and the value decoded as text.

    ``max_per_trigger`` bounds the records of a micro-batch.  Needs the Spark
    Kafka connector on the classpath.
    """
    limit = {"maxOffsetsPerTrigger": max_per_trigger} if max_per_trigger else {}
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .options(**limit)
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
    )


RECORD = ["topic", "partition", "offset"]
KEY_SCHEMA = "topic string, partition int, offset bigint"
FIGURES = ("received", "repeated", "dropped", "quarantined", "stored")
LEDGER_SCHEMA = (
    "batch int, topic string, partition int, first_offset bigint, last_offset bigint, "
    + ", ".join(f"{name} bigint" for name in FIGURES)
    + ", batch_id int"
)
#: The ledger's batches are put into one table every so often, so that few files are read.
LEDGER_EVERY = 100


def _all_rows(rows: DataFrame, keys) -> DataFrame:
    return rows


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per micro-batch and topic partition: its offsets and what became of its records."""
    rows = read_current(spark, os.path.join(out_dir, "ledger"), ["batch", "topic", "partition"], LEDGER_SCHEMA, _all_rows)
    return rows.drop("batch_id")


def _within(spans, test) -> Column:
    """Whether a row belongs to a span's topic partition and passes ``test(first, last)`` there."""
    found = F.lit(False)
    for topic, partition, first, last, _ in spans:
        found = found | ((F.col("topic") == topic) & (F.col("partition") == partition) & test(first, last))
    return found


def _unseen(records: DataFrame, spans, out_dir: str, batch_id: int) -> DataFrame:
    """``records`` once each, without those that earlier batches had.

    The batch's own keys are left out: a replay writes them again.
    """
    spark = records.sparkSession
    shared = _within(spans, lambda first, last: (F.col("first_offset") <= last) & (F.col("last_offset") >= first))
    earlier = read_ledger(spark, out_dir).filter(F.col("batch") < batch_id).filter(shared).select("batch").distinct().collect()
    once = records.dropDuplicates(RECORD)
    if not earlier:
        return once
    folders = [batch_folder(os.path.join(out_dir, "keys"), row.batch) for row in earlier]
    known = spark.read.schema(KEY_SCHEMA).parquet(*folders)
    return once.join(known.filter(_within(spans, lambda first, last: F.col("offset").between(first, last))), RECORD, "left_anti")


def _ledger_rows(decoded: DataFrame, spans, batch_id: int) -> DataFrame:
    """The ledger's rows for a batch: one for each of its topic partitions."""
    dropped, stored = F.col("value").isNull(), F.col("reason").isNull()
    counts = decoded.groupBy("topic", "partition").agg(F.count_if(dropped), F.count_if(~dropped & ~stored), F.count_if(stored))
    kept = {(r[0], r[1]): tuple(r[2:]) for r in counts.collect()}
    rows = []
    for topic, partition, first, last, received in spans:
        own = kept.get((topic, partition), (0, 0, 0))
        rows.append((batch_id, topic, partition, first, last, received, received - sum(own), *own, batch_id))
    return decoded.sparkSession.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1)


def _store_time(spark: SparkSession, out_dir: str, batch_id: int):
    """The moment a batch was first stored; a replay gets the same one, so that
    events without a time keep their date."""
    clock = os.path.join(out_dir, "clock")
    known = read_batches(spark, clock, "stored_at timestamp_ntz, batch_id int").filter(F.col("batch_id") == batch_id).first()
    if known is None:
        write_batch(spark.range(1).select(F.localtimestamp().alias("stored_at")), clock, batch_id)
        return _store_time(spark, out_dir, batch_id)
    return known["stored_at"]


def start_event_ingest(records: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store topic records as events under ``out_dir/events`` and set aside
    unreadable or incomplete ones under ``out_dir/quarantine``.

    The events are an event table partitioned by ``event_date``, then by
    batch, which ``scan_events`` reads.  Their ``id`` is a hash of topic,
    partition and offset.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession  # the stream's own session
        spark.conf.set(*REPEATED_KEYS)
        spans = batch.groupBy("topic", "partition").agg(F.min("offset"), F.max("offset"), F.count(F.lit(1))).collect()  # a row per topic partition
        new = _unseen(batch, spans, out_dir, batch_id)
        decoded = ingest.decode_topic_records(new, ts_lit(_store_time(spark, out_dir, batch_id)), keep_dropped=True).persist()
        try:
            events = ingest.stored_rows(decoded).withColumn("id", F.xxhash64(*RECORD)).withColumn("batch_id", F.lit(batch_id))
            writer = events.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("event_date", "batch_id").parquet(os.path.join(out_dir, "events"))
            write_batch(ingest.quarantined_records(decoded), os.path.join(out_dir, "quarantine"), batch_id)
            write_batch(decoded.select(*RECORD).hint("rebalance"), os.path.join(out_dir, "keys"), batch_id)
            # The ledger comes last: it only names batches whose keys are there.
            ledger = os.path.join(out_dir, "ledger")
            write_batch(_ledger_rows(decoded, spans, batch_id), ledger, batch_id)
            if (batch_id + 1) % LEDGER_EVERY == 0:
                compact_updates(spark, ledger, ["batch", "topic", "partition"], LEDGER_SCHEMA, batch_id, _all_rows)
        finally:
            decoded.unpersist()

    return run_query(records, checkpoint, on_batch, trigger=trigger)


def read_ingested_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The event table written by :func:`start_event_ingest`."""
    stored = read_batches(spark, os.path.join(out_dir, "events"), STORED_SCHEMA)
    return stored.drop("id", "batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "quarantine"), QUARANTINE_SCHEMA).drop("batch_id")


def ingest_figures(spark: SparkSession, out_dir: str) -> DataFrame:
    """What became of all records so far, per topic partition.

    ``received`` counts rows, copies included, and ``repeated`` the copies
    among them.  Every record was then dropped (no value), quarantined or
    stored, once.
    """
    totals = [F.sum(name).cast("long").alias(name) for name in FIGURES]
    return read_ledger(spark, out_dir).groupBy("topic", "partition").agg(*totals, F.max("last_offset").alias("last_offset"))


def start_collection(
    requests: DataFrame,
    out_dir: str,
    checkpoint: str,
    lenient_time: bool = False,
    trigger: dict | None = None,
    kafka_bootstrap_servers: str | None = None,
    routes: Callable[[Column], Column] = collector_topic,
    key: str = "random",
) -> StreamingQuery:
    """Validate and route collection requests continuously.

    ``routes`` gives the topic of an event type: ``collector_topic``, or
    ``publisher_topic`` for the second publisher's rules.  ``key="user_id"``
    keeps each user's events in one topic partition.

    Accepted events are written under ``out_dir/routed`` as topic records
    (key and JSON value) plus their columns, one folder per topic;
    failed checks go to ``out_dir/quarantine``.  With
    ``kafka_bootstrap_servers`` the records are also sent to their Kafka
    topics; Kafka delivery is at-least-once (a replayed batch sends again),
    while the folders stay exactly-once.
    """
    routed_root = os.path.join(out_dir, "routed")
    reject_root = os.path.join(out_dir, "quarantine")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set(*REPEATED_KEYS)  # the stream's own session
        validated = ingest.validate_requests(batch, lenient_time).persist()
        try:
            accepted = ingest.accepted_events(validated).withColumn("topic", routes(F.col("event_type")))
            routed = ingest.with_topic_record(accepted, key)
            write_batch(routed, routed_root, batch_id, ["topic"])
            write_batch(ingest.rejected_checks(validated), reject_root, batch_id)
            if kafka_bootstrap_servers:
                # Send the records as written: keys are random, so computing
                # them again would draw different ones.
                sent = read_batches(batch.sparkSession, batch_folder(routed_root, batch_id), ROUTED_SCHEMA.replace(", batch_id int", ""))
                write_kafka_records(sent, kafka_bootstrap_servers)
        finally:
            validated.unpersist()

    return run_query(requests, checkpoint, on_batch, output_mode="append", trigger=trigger)


def read_routed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted events with their topic records, as written by the collector."""
    return read_batches(spark, os.path.join(out_dir, "routed"), ROUTED_SCHEMA).drop("batch_id")


def read_collected_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_routed(spark, out_dir).select(*COLLECTED_EVENT_COLUMNS)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "quarantine"), REJECT_SCHEMA).drop("batch_id")
