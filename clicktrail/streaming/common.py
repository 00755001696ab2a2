"""Building blocks shared by the streaming jobs.

Sinks here are **replay-safe**: ``foreachBatch`` writes each micro-batch to
its own ``batch_id=<n>`` folder with overwrite, so a batch replayed after a
failure replaces its own earlier attempt instead of adding rows.  Together
with the query checkpoint (source offsets and operator state) every record
lands exactly once.

Running totals need no state store: a batch writes its own partial values,
and :func:`add_up` combines the partial values of all batches on reading, so
late rows count whenever they come.  For long-running jobs
:func:`compact_updates` periodically writes the combined rows as a base table
under ``_base/upto=<n>`` (a hidden folder, skipped when the batch folders are
read), and :func:`read_current` reads the newest base plus only the batches
after it.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clicktrail.sources.tables import newest_version

BATCH_COLUMN = "batch_id"


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream of its files, under a fixed schema.

    ``path`` is a folder of Parquet files, or a single Parquet file (then
    its folder is watched for that file name only).  New files appearing
    later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COLUMN}={int(batch_id)}")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows into its own batch folder (replay-safe)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(root, batch_id))


def run_query(
    df: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` handler and a checkpoint.

    ``trigger`` defaults to ``{"availableNow": True}``: process everything
    available in bounded micro-batches, then stop.  Pass
    ``{"processingTime": "5 minutes"}`` for a continuously running job.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_batches(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame:
    """All batch folders of a sink as one table with a ``batch_id`` column.

    Before the first micro-batch has written anything the table is empty
    (with ``schema``) rather than missing.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(root)
    except AnalysisException as error:
        if schema is not None and error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def add_up(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: counts of all batches summed, the latest of any times."""
    values = [c for c in batches.columns if c not in keys and c != BATCH_COLUMN]
    sums = [(F.sum(c).cast("long") if c.endswith("count") else F.max(c)).alias(c) for c in values]
    return batches.groupBy(*keys).agg(*sums)


BASE_FOLDER = "_base"


def _newest_base(spark: SparkSession, root: str) -> int | None:
    """The newest compaction point."""
    upto = newest_version(spark, os.path.join(root, BASE_FOLDER), "upto")
    return None if upto is None else int(upto)


Fold = Callable[[DataFrame, Sequence[str]], DataFrame]


def read_current(
    spark: SparkSession, root: str, keys: Sequence[str], schema: str, fold: Fold | None = None
) -> DataFrame:
    """The combined rows of a sink: newest base plus later batches.

    ``schema`` is the batch schema including ``batch_id``; ``fold`` combines
    rows of several batches, and gives the same for rows it has combined
    before.  It defaults to :func:`add_up`.
    """
    fold = fold or add_up
    batches = read_batches(spark, root, schema)
    upto = _newest_base(spark, root)
    if upto is None:
        return fold(batches, keys)
    base = spark.read.schema(schema).parquet(os.path.join(root, BASE_FOLDER, f"upto={upto}"))
    later = batches.filter(F.col(BATCH_COLUMN) > upto)
    return fold(base.unionByName(later), keys)


def compact_updates(
    spark: SparkSession, root: str, keys: Sequence[str], schema: str, upto: int, fold: Fold | None = None
) -> None:
    """Write the fold of every batch up to ``upto`` as the base ``_base/upto=<upto>``.

    The fold starts from the newest earlier base, so each compaction reads
    one base and the batches since.  A base that is there already stays: a
    replayed batch brings the same rows again, and folders of older batches may
    be gone by then (removing those before the newest base is the deployment's
    retention policy).
    """
    previous = _newest_base(spark, root)
    if previous is not None and previous >= upto:
        return
    batches = read_batches(spark, root, schema).filter(F.col(BATCH_COLUMN) <= upto)
    if previous is not None:
        base = spark.read.schema(schema).parquet(os.path.join(root, BASE_FOLDER, f"upto={previous}"))
        batches = base.unionByName(batches.filter(F.col(BATCH_COLUMN) > previous))
    folded = (fold or add_up)(batches, keys).withColumn(BATCH_COLUMN, F.lit(int(upto)))
    folded.write.mode("overwrite").parquet(os.path.join(root, BASE_FOLDER, f"upto={int(upto)}"))
