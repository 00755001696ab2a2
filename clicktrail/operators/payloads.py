"""Reports from the payloads of events: navigation paths, revenue and site search.

Each topic record counts once, by its first stored copy.  Types compare in
upper case.  Only payloads of the wanted type are shuffled, and a payload that
is not a JSON object has no fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.ranking import global_rank
from clicktrail.operators.audit import dedup_replayed_events
from clicktrail.operators.ingest import json_string, parse_json_text

_NUMBER = r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def _events_of_type(events: DataFrame, event_type: str, fields: str) -> DataFrame:
    """Stored records of one type, once each, with the payload's ``fields`` as variants in ``data``."""
    wanted = F.upper("event_type") == event_type
    slim = events.withColumn("event_data", F.when(wanted, F.col("event_data")))
    parts = ", ".join(f"{name}: variant" for name in fields.split())
    rows = dedup_replayed_events(slim).filter(wanted)
    return rows.withColumn("data", F.try_variant_get(parse_json_text(F.col("event_data")), "$", f"struct<{parts}>"))


def _number(value: Column) -> Column:
    """A variant's value when it is a JSON number, else null."""
    return F.when(F.schema_of_variant(value).rlike(_NUMBER), F.try_variant_get(value, "$", "double"))


def page_transitions(events: DataFrame) -> DataFrame:
    """From each page, the pages that visitors open next in their session.

    ``next_page`` is null where the session has no further page view.
    ``share_pct`` is the part of all transitions from the page.  Views are
    numbered in one order over all tasks and each meets the view with the next
    number, so no session has to fit in a task.
    """
    views = _events_of_type(events, "PAGE_VIEW", "page").filter("session_id is not null")
    views = views.select("session_id", "event_time", "id", json_string(F.col("data.page")).alias("page")).filter("page is not null")
    placed = global_rank(views, [F.col(c) for c in ("session_id", "event_time", "id")], "place")
    after = placed.select("session_id", (F.col("place") - 1).alias("place"), F.col("page").alias("next_page"))
    pairs = placed.select("session_id", "place", "page").join(after, ["place", "session_id"], "left")
    counted = pairs.groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("transitions"))
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("page")) * 100.0
    return counted.select("page", "next_page", "transitions", share.alias("share_pct"))


def daily_revenue(events: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per day and currency.

    A purchase's value is the number ``amount`` in its payload, if not
    negative; purchases without one are counted as ``unpriced``.  Purchases
    without a currency text form a group of their own.
    """
    bought = _events_of_type(events, "PURCHASE", "amount currency")
    amount = _number(F.col("data.amount"))
    rows = bought.select(
        F.to_date("event_time").alias("sale_date"),
        json_string(F.col("data.currency")).alias("currency"),
        "user_id",
        F.when(amount >= 0, amount).alias("value"),
    )
    return rows.groupBy("sale_date", "currency").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.count_if(F.col("value").isNull()).alias("unpriced"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"),
    )


def search_terms(events: DataFrame) -> DataFrame:
    """How often and by how many users each term is searched, and how often nothing is found.

    Terms are in lower case, with single spaces and none at the ends.
    """
    searched = _events_of_type(events, "SEARCH", "query results")
    spaced = F.regexp_replace(F.lower(json_string(F.col("data.query"))), r"[\x00-\x20]+", " ")
    rows = searched.select(F.trim(spaced).alias("term"), "user_id", (_number(F.col("data.results")) == 0).alias("empty"))
    return rows.filter("term != ''").groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("searchers"), F.count_if("empty").alias("empty_searches")
    )
