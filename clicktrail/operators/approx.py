"""Approximate answers with bounded memory: distinct users, heavy users and
ingest-lag quantiles.

Each is a single aggregate whose partial state is a fixed-size sketch
(HyperLogLog++, a frequent-items sketch, a quantile summary), merged
across tasks.  No group's rows are ever brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.columns import event_date_of, seconds_between


def approx_distinct_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event date: exact row count and the estimated number of distinct users.

    ``rsd`` is HyperLogLog++'s relative standard deviation; 0.01 keeps the
    estimate within a few percent of the truth at any scale.
    """
    return events.groupBy(event_date_of(events).alias("event_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("distinct_users"),
    )


def approx_top_active_users(
    events: DataFrame,
    min_share: float = 0.01,
    max_items: int = 65536,
) -> DataFrame:
    """Users holding at least ``min_share`` of all events, found in one pass.

    A frequent-items sketch tracking ``max_items`` keys per task estimates
    every count to within about ``3.5 / max_items`` of all rows.  Users are
    reported when their estimate reaches ``0.75 * min_share``: every user at
    ``min_share`` or more is found, none below half of it is, and the
    estimates of reported users stay within a few percent.
    """
    k = int(min(max_items, max(1, round(2.0 / min_share))))
    summary = events.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(user_id, {k}, {int(max_items)})").alias("_top"),
    )
    items = summary.select("_n", F.explode("_top").alias("_item"))
    return items.filter(
        F.col("_item.count") >= F.col("_n") * F.lit(0.75 * min_share)
    ).select(
        F.col("_item.item").alias("user_id"),
        F.col("_item.count").cast("double").alias("estimated_count"),
    )


def ingest_lag_quantiles(
    events: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Per topic: rows and approximate quantiles of processed minus event time
    in seconds (negative when the client clock runs ahead).

    ``accuracy`` bounds the rank error at ``row_count / accuracy``.
    """
    lag = seconds_between(F.col("event_time"), F.col("processed_time"))
    stats = events.groupBy("topic").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx(lag, list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return stats.select(
        "topic",
        "row_count",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(names)],
    )
