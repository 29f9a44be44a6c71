"""UTC helpers give the same answers whatever the session time zone, also in a DST gap."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from relayline.functions.timeutil import ntz_as_utc, parse_utc_text, utc_date, utc_text

# 2026-03-08 02:30 UTC and 10:30 UTC; 02:00-03:00 local time does not exist in Los Angeles that day.
INSTANTS = [1772937011910738, 1772965811000999, 0, -1]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Shanghai", "UTC"])
def test_helpers_ignore_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(u,) for u in INSTANTS], "us long").select(
            "us", F.timestamp_micros("us").alias("ts")
        )
        rows = df.select(
            "us",
            utc_text("ts").alias("text"),
            F.unix_micros(parse_utc_text(utc_text("ts"))).alias("back"),
            utc_date("ts").alias("day"),
            F.unix_micros(ntz_as_utc(F.lit("2026-03-08 02:30:11.910738").cast("timestamp_ntz"))).alias("ntz"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for r in rows:
        want = datetime.fromtimestamp(r.us / 1e6, tz=timezone.utc) if r.us >= 0 else datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)
        assert r.text == want.strftime("%Y-%m-%d %H:%M:%S.") + f"{want.microsecond // 1000:03d}"
        assert r.back == (r.us // 1000) * 1000
        assert r.day == want.date()
        assert r.ntz == 1772937011910738
