"""Spark session defaults and shared work folders.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``: on a cluster that
is shared storage every executor can reach, so a lost executor never takes
state with it.  A machine-local fallback is only created for ``local[...]``
masters, where driver and executors share one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# JSON objects may repeat a key; the last value counts.
REPEATED_KEYS = ("spark.sql.variant.allowDuplicateKeys", "true")


def build_session(
    master: str | None = "local[*]",
    app_name: str = "clicktrail",
    shuffle_partitions: int | None = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones.  ``master=None`` and ``shuffle_partitions=None`` leave those to
    the cluster (``spark-submit``); the session zone is pinned to UTC, which
    only affects how zone-less times are shown, not the results.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode.

    The setting is read from the session.  When it is unset and the master
    is ``local[...]`` a fresh temporary folder is used and recorded; on a
    cluster an unset folder is an error, because a machine-local folder would
    not survive the loss of the machine.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster"
            )
        path = tempfile.mkdtemp(prefix="clicktrail-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Path of a new, unique folder under the checkpoint root for one job run; Spark creates it."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "clicktrail", f"{purpose}-{uuid.uuid4().hex[:12]}")


def json_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` in which JSON objects may repeat
    a key (the last value counts); ``spark`` itself stays as it is."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(*REPEATED_KEYS)
    return session
