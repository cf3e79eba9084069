"""Calendar helpers are exact at the ends of the supported range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date, utc_second_text


def test_utc_date_and_text_at_extremes(spark):
    millis = [-62135596800000, -62135596799999, -86400001, -86400000, -1, 0, 1, 86399999,
              1718446272123, 253402300799999]
    df = spark.createDataFrame([(m,) for m in millis], "ms long").select(
        "ms",
        utc_date(F.timestamp_millis("ms")).alias("d"),
        utc_second_text(F.col("ms")).alias("t"),
    )
    epoch = dt.datetime(1970, 1, 1)
    for row in df.collect():
        when = epoch + dt.timedelta(milliseconds=row.ms)
        assert row.d == when.date()
        assert row.t == when.strftime("%Y-%m-%dT%H:%M:%S").rjust(19, "0")
