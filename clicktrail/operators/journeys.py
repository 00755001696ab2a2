"""What sessions and users do over time: the purchase funnel and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import hour_start

FUNNEL = ("PRODUCT_VIEW", "ADD_TO_CART", "PURCHASE")


def _funnel_hours(events: DataFrame) -> DataFrame:
    """One row per session and hour with the earliest times a funnel can use.

    ``view``, ``cart`` and ``purchase`` are the earliest of their type in the
    hour.  A session may enter an hour at any step, so the hour also holds the
    earliest cart after its view (``view_cart``), and the earliest purchases
    after ``cart`` and ``view_cart``.
    """
    kind = F.upper("event_type")
    rows = events.filter(F.col("session_id").isNotNull() & kind.isin(*FUNNEL)).select(
        "session_id", hour_start(F.col("event_time")).alias("hour"), kind.alias("kind"), "event_time"
    )
    hour = Window.partitionBy("session_id", "hour")

    def earliest(step: str, since: str | None = None) -> Column:
        fits = F.col("kind") == step
        if since is not None:
            fits = fits & (F.col("event_time") >= F.col(since))
        return F.min(F.when(fits, F.col("event_time"))).over(hour)

    view, cart, purchase = FUNNEL
    rows = rows.withColumns({"view": earliest(view), "cart": earliest(cart), "purchase": earliest(purchase)})
    rows = rows.withColumns({"view_cart": earliest(cart, "view"), "cart_purchase": earliest(purchase, "cart")})
    rows = rows.withColumn("view_cart_purchase", earliest(purchase, "view_cart"))
    times = ("view", "cart", "purchase", "view_cart", "cart_purchase", "view_cart_purchase")
    return rows.groupBy("session_id", "hour").agg(*[F.min(c).alias(c) for c in times])


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per day of a session's first product view: sessions that viewed, then
    added to the cart, then purchased, and the share that purchased.

    Sessions are reduced to a row per hour before their hours meet, so a
    session with very many events is spread over tasks.
    """
    session = Window.partitionBy("session_id")
    steps = _funnel_hours(events).withColumn("first_view", F.min("view").over(session))
    view_hour = hour_start(F.col("first_view"))
    cart = F.when(F.col("hour") > view_hour, F.col("cart")).when(F.col("hour") == view_hour, F.col("view_cart"))
    steps = steps.withColumn("first_cart", F.min(cart).over(session))
    cart_hour = hour_start(F.col("first_cart"))
    same_hour = F.when(cart_hour == view_hour, F.col("view_cart_purchase")).otherwise(F.col("cart_purchase"))
    bought = F.when(F.col("hour") > cart_hour, F.col("purchase")).when(F.col("hour") == cart_hour, same_hour)
    sessions = steps.filter(F.col("first_view").isNotNull()).groupBy("session_id").agg(
        F.min("first_view").alias("view"), F.min("first_cart").alias("cart"), F.min(bought).alias("purchase")
    )
    days = sessions.groupBy(F.to_date("view").alias("view_date")).agg(
        F.count("view").alias("viewed_sessions"), F.count("cart").alias("cart_sessions"), F.count("purchase").alias("purchase_sessions")
    )
    return days.withColumn("conversion_pct", F.col("purchase_sessions") / F.col("viewed_sessions") * 100.0)


def user_retention(events: DataFrame) -> DataFrame:
    """Per day that users first arrived on (their cohort) and number of days
    after it: how many of them were active again.

    Users are reduced to their active days first, before they are shuffled.
    """
    active = events.select("user_id", F.to_date("processed_time").alias("day")).distinct()
    joined = active.withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
    counted = joined.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_after")).agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max("active_users").over(Window.partitionBy("cohort_date"))  # all of them are active on the first day
    return counted.withColumn("cohort_size", size).select(
        "cohort_date", "days_after", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size") * 100.0).alias("retention_pct")
    )
