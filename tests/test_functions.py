"""Column helpers: seeded hashes, exact ratio rounding, time-zone-free literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from valuecast.functions.columns import ntz_literal, ratio_round_half_away, seeded_hash32


def test_seeded_hash_is_the_md5_prefix(spark):
    import hashlib
    row = spark.range(1).select(seeded_hash32(42, F.lit(10000017)).alias("h")).first()
    assert row.h == int(hashlib.md5(b"42:10000017").hexdigest()[:8], 16)


def test_ratio_rounding_is_exact(spark):
    rows = [(1, 16), (-1, 16), (2, 3), (0, 5), (1, 0)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r.p for r in df.select(ratio_round_half_away("n", "d", 100, 1).alias("p")).collect()]
    assert got == [6.3, -6.3, 66.7, 0.0, None]


def test_ntz_literal_ignores_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        v = spark.range(1).select(ntz_literal(dt.datetime(2025, 7, 1)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert v == dt.datetime(2025, 7, 1)
