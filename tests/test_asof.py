"""As-of joins: hand-built cases and a brute-force comparison."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from valuecast.operators.asof import FeatureView, asof_join, history_as_of

D = dt.datetime


def brute_force(spine, feats):
    out = {}
    for sid, key, t in spine:
        best = None
        for k, ft, tie, v in feats:
            if k == key and k is not None and ft is not None and t is not None and ft <= t:
                cand = (ft, tie, v)
                if best is None or cand > best:
                    best = cand
        out[sid] = None if best is None else best[2]
    return out


def run(spark, spine, feats, **kw):
    s = spark.createDataFrame(spine, "sid long, key long, t timestamp_ntz")
    f = spark.createDataFrame(feats, "key long, ft timestamp_ntz, tie long, v double")
    got = asof_join(s, [FeatureView(f, "ft", ["v"], ["tie"])], ["key"], "t", **kw).collect()
    return {r.sid: r.v for r in got}


def test_hand_cases(spark):
    # Spine and snapshot rows made up for the test.
    spine = [(1, 1, D(2025, 1, 10)), (2, 2, D(2025, 1, 10)), (3, 3, D(2025, 1, 10)), (4, None, D(2025, 1, 10)),
             (5, 1, None)]
    feats = [
        (1, D(2025, 1, 9), 0, 1.0), (1, D(2025, 1, 10), 0, 2.0), (1, D(2025, 1, 11), 0, 3.0),  # before, at, after
        (2, D(2025, 1, 10), 0, None),          # newest row has a NULL value: stays NULL
        (2, D(2025, 1, 1), 0, 7.0),
        (3, None, 0, 5.0),                     # NULL time never matches
        (None, D(2025, 1, 1), 0, 6.0),         # NULL key never matches
    ]
    got = run(spark, spine, feats)
    assert got == {1: 2.0, 2: None, 3: None, 4: None, 5: None}


def made_up_rows(seed: int) -> tuple[list, list]:
    """Random times within 20 days; customer 1 has half of all rows, and many snapshots on the first day."""
    rng = random.Random(seed)
    base = D(2025, 1, 1)
    spine = [(i, rng.choice([1, 1, 1, 2, 3]), base + dt.timedelta(minutes=rng.randrange(0, 1440 * 20)))
             for i in range(600)]
    feats = [(rng.choice([1, 2, 3, 4]), base + dt.timedelta(hours=rng.randrange(0, 24 * 20)), rng.randrange(3),
              float(i)) for i in range(120)]
    feats += [(1, base + dt.timedelta(seconds=rng.randrange(0, 86_400)), rng.randrange(3), 1000.0 + i) for i in range(400)]
    return spine, feats


def test_matches_brute_force_with_any_bucket(spark):
    spine, feats = made_up_rows(11)
    expected = brute_force(spine, feats)
    assert run(spark, spine, feats) == expected
    assert run(spark, spine, feats, bucket=lambda t: F.year(t).cast("long")) == expected


def test_views_match_separately(spark):
    # Made-up rows: entity 1 is in both views, 2 in the second alone.
    s = spark.createDataFrame([(1, 1, D(2025, 1, 10)), (2, 2, D(2025, 1, 10))], "sid long, key long, t timestamp_ntz")
    a = spark.createDataFrame([(1, D(2025, 1, 3), None), (1, D(2025, 1, 2), "old")], "key long, at timestamp_ntz, name string")
    b = spark.createDataFrame([(1, D(2025, 1, 10), 5), (2, D(2025, 1, 1), 6)], "key long, seen timestamp_ntz, n long")
    views = [FeatureView(a, "at", ["name"], time_alias="named_at"), FeatureView(b, "seen", ["n"])]
    got = asof_join(s, views, ["key"], "t").orderBy("sid").collect()
    assert [tuple(r) for r in got] == [(1, 1, D(2025, 1, 10), D(2025, 1, 3), None, 5), (2, 2, D(2025, 1, 10), None, None, 6)]


def test_history_matches_brute_force(spark):
    _, feats = made_up_rows(12)
    times = [D(2025, 1, 1), D(2025, 1, 5, 7), D(2025, 1, 12), D(2025, 2, 1)]
    f = spark.createDataFrame(feats, "key long, ft timestamp_ntz, tie long, v double")
    entities = spark.createDataFrame([(k,) for k in range(1, 6)], "key long")
    got = history_as_of(entities, FeatureView(f, "ft", ["v"], ["tie"]), ["key"], times, "t").collect()
    assert {(r.key, r.t): r.v for r in got} == brute_force([((k, t), k, t) for k in range(1, 6) for t in times], feats)
    assert len(got) == 20
