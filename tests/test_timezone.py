"""Hours and dates of dataset offsets are UTC whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from clickloom.functions.columns import utc_date_of_offset, utc_hour_of_offset


def test_utc_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([(0,), (2,), (72_000_001,)], "t long")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = df.select(utc_date_of_offset("t").alias("d"),
                         utc_hour_of_offset("t").cast("long").alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch_hour = int(dt.datetime(2016, 6, 14, 3, tzinfo=dt.timezone.utc).timestamp())
    assert [r.h for r in rows] == [epoch_hour, epoch_hour + 3600, epoch_hour + 20 * 3600]
    assert [r.d for r in rows] == [dt.date(2016, 6, 14)] * 2 + [dt.date(2016, 6, 14)]
