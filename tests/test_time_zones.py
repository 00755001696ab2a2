"""Zone-less times keep their digits whatever the session time zone is.

The events are made up for the test and sit in the hour a daylight-saving
change skips in the zone used below.
"""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail.functions.columns import epoch_instant, from_epoch_instant, hour_label, hour_start, iso_time_text
from clicktrail.operators import counts, recent
from clicktrail.schema import STORED_EVENT
from pyspark.sql import functions as F
from compare import normalized_rows, spark_frame

GAP = dt.datetime(2025, 3, 9, 2, 30, 15, 250000)


@pytest.fixture()
def in_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")

    def switch(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)

    yield switch
    spark.conf.set("spark.sql.session.timeZone", before)


def _events(spark):
    rows = [
        (i, f"u{i % 2}", "PAGE_VIEW" if i % 3 else "CLICK", "WEB", GAP + dt.timedelta(minutes=7 * i), None, None, None, None,
         GAP + dt.timedelta(minutes=7 * i + 90), "clickstream-other", 0, i)
        for i in range(40)
    ]
    return spark.createDataFrame(rows, STORED_EVENT)


def _all(spark):
    events = _events(spark)
    as_of = "2025-03-09 03:10:00"
    return {
        "hourly": counts.hourly_type_counts(events),
        "late": counts.late_arrival_counts(events),
        "trend": counts.trending_event_types(events, 3, 0),
        "hour": counts.current_hour_stats(events, as_of),
        "today": counts.today_stats(events, as_of),
        "buckets": recent.live_buckets(events, "2025-03-09 06:00:00"),
        "text": events.select(iso_time_text(F.col("event_time")).alias("t")),
    }


def test_results_do_not_depend_on_the_session_zone(spark, in_zone):
    in_zone("UTC")
    utc = {k: normalized_rows(spark_frame(v), list(v.columns)) for k, v in _all(spark).items()}
    in_zone("America/Los_Angeles")
    other = {k: normalized_rows(spark_frame(v), list(v.columns)) for k, v in _all(spark).items()}
    assert utc == other


def test_digits_survive_helpers(spark, in_zone):
    in_zone("America/Los_Angeles")
    row = spark.createDataFrame([(GAP,)], "t timestamp_ntz").select(
        hour_label(F.col("t")).alias("label"),
        hour_start(F.col("t")).alias("start"),
        iso_time_text(F.col("t")).alias("text"),
        from_epoch_instant(epoch_instant(F.col("t"))).alias("back"),
    ).first()
    assert row.label == "2025-03-09-02"
    assert row.start == dt.datetime(2025, 3, 9, 2, 0)
    assert row.text == "2025-03-09T02:30:15.25"
    assert row.back == GAP
