"""Upsert of the daily per-user statistics table.

The merge is a full outer join on ``(user_id, event_type, stat_date)``:
keys in the new rollup take its values, keys only in the old table keep
theirs, new keys are inserted.  Keys are unique on both sides, so no key
can skew the join.  Rerunning the merge with the same rollup changes no
row: ``updated_at`` only moves when a value changes, and keys keep their
ids once they have one.  New keys get unique ids above the old maximum
without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import ts_lit

KEY = ["user_id", "event_type", "stat_date"]
STATS_COLUMNS = [
    "user_id",
    "event_type",
    "stat_date",
    "event_count",
    "last_event_time",
    "id",
    "created_at",
    "updated_at",
]


def changed_dates(existing: DataFrame, rollup: DataFrame) -> DataFrame:
    """Dates for which ``rollup`` has a key that ``existing`` lacks or holds with other values: ``stat_date``."""
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in (*KEY, "event_count", "last_event_time")]
    condition = same[0]
    for other in same[1:]:
        condition = condition & other
    return rollup.alias("new").join(existing.alias("old"), condition, "left_anti").select("stat_date").distinct()


def merge_daily_stats(existing: DataFrame, rollup: DataFrame, merged_at=None, largest_id: int | None = None) -> DataFrame:
    """Merge a ``(user_id, event_type, stat_date, event_count, last_event_time)``
    rollup into an existing daily statistics table; return the whole table.

    Should the existing table hold a key twice, its most recently updated
    row is the one merged, so the result has one row per key.

    ``merged_at`` stamps ``created_at``/``updated_at`` of changed rows; it
    defaults to the current time.  New keys get ids above ``largest_id``, or
    above those of ``existing``.
    """
    stamp = ts_lit(merged_at) if merged_at is not None else F.localtimestamp()
    newest_first = Window.partitionBy(*KEY).orderBy(F.col("updated_at").desc_nulls_last(), F.col("id").desc_nulls_last())
    existing_once = (
        existing.withColumn("_copy", F.row_number().over(newest_first)).filter(F.col("_copy") == 1).drop("_copy")
    )
    old = existing_once.select(
        *KEY,
        F.col("event_count").alias("_old_count"),
        F.col("last_event_time").alias("_old_last"),
        "id",
        "created_at",
        "updated_at",
    ).withColumn("_old", F.lit(True))
    new = rollup.select(
        *KEY,
        F.col("event_count").alias("_new_count"),
        F.col("last_event_time").alias("_new_last"),
    ).withColumn("_new", F.lit(True))
    joined = old.join(new, KEY, "full_outer")

    has_new = F.coalesce(F.col("_new"), F.lit(False))
    has_old = F.coalesce(F.col("_old"), F.lit(False))
    count = F.when(has_new, F.col("_new_count")).otherwise(F.col("_old_count"))
    last = F.when(has_new, F.col("_new_last")).otherwise(F.col("_old_last"))
    changed = has_new & (
        ~has_old
        | ~F.col("_new_count").eqNullSafe(F.col("_old_count"))
        | ~F.col("_new_last").eqNullSafe(F.col("_old_last"))
    )
    staged = joined.select(
        *KEY,
        count.alias("event_count"),
        last.alias("last_event_time"),
        "id",
        F.when(has_old, F.col("created_at")).otherwise(stamp).alias("created_at"),
        F.when(changed, stamp).otherwise(F.col("updated_at")).alias("updated_at"),
        has_old.alias("_existing"),
    )
    kept = staged.filter(F.col("_existing")).select(*STATS_COLUMNS)
    inserted = staged.filter(~F.col("_existing"))
    base_id = existing.agg(F.coalesce(F.lit(largest_id), F.max("id"), F.lit(0)).cast("long").alias("_base"))
    numbered = inserted.drop("id").withColumn("_n", F.monotonically_increasing_id() + 1)
    inserted = numbered.crossJoin(F.broadcast(base_id)).withColumn("id", F.col("_base") + F.col("_n")).select(
        *STATS_COLUMNS
    )
    return kept.unionByName(inserted)
