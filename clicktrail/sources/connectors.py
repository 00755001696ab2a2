"""Connectors to external systems: a relational table and the event topics.

These need drivers outside this package (a JDBC driver, the Spark Kafka
connector) on the classpath.  Reads are parallel: JDBC reads split the
``id`` range into partitions, Kafka writes go straight from the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.schema import STORED_EVENT, STORED_EVENT_COLUMNS


def write_events_jdbc(
    events: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    mode: str = "append",
) -> None:
    """Load stored events into a relational table, ``batch_size`` rows per insert batch.

    Each task writes its own partition over its own connection, so the load
    is as parallel as the DataFrame.
    """
    options = dict(properties or {})
    options["batchsize"] = str(int(batch_size))
    events.select(*STORED_EVENT_COLUMNS).write.mode(mode).jdbc(url, table, properties=options)


def read_events_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower_id: int,
    upper_id: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational event table in parallel, split on ``id`` ranges.

    Timestamps come back as the zone-less wall-clock values they were
    stored with.
    """
    df = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(lower_id),
        upperBound=int(upper_id),
        numPartitions=int(num_partitions),
        properties=dict(properties or {}),
    )
    casts = {f.name: f.dataType for f in STORED_EVENT.fields}
    return df.select(*[F.col(c).cast(casts[c]).alias(c) for c in STORED_EVENT_COLUMNS])


def write_kafka_records(records: DataFrame, bootstrap_servers: str) -> None:
    """Send topic records (``topic``, ``key``, ``value``) to Kafka."""
    (
        records.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def write_topic_files(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write topic records as gzip JSON lines, one folder per topic."""
    (
        records.select("topic", "key", "value")
        .write.mode(mode)
        .partitionBy("topic")
        .option("compression", "gzip")
        .json(path)
    )
