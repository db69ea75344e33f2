"""Derived customer features and encoders on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from valuecast.operators.encoders import FeatureEncoder, fit_ranges, scaled
from valuecast.operators.features import customer_feature_rows, pair_customer_behavior
from valuecast.sources.tables import read_table

CUSTOMERS = ("customer_id long, age long, gender string, state string, annual_income double, loyalty_tier string, "
             "tenure_months long, signup_date date, updated_at timestamp_ntz")
BEHAVIOR = ("customer_id long, avg_order_value double, purchase_frequency double, return_rate double, "
            "monthly_customer_value double, last_purchase_date date, total_orders long, updated_at timestamp_ntz")


def test_derived_features(spark):
    # Customers and snapshots made up for the test.
    snap = dt.datetime(2025, 3, 20, 6)
    customers = spark.createDataFrame([
        (1, 30, "male", "x", 50000.5, "low", 8, dt.date(2024, 3, 20), dt.datetime(2025, 1, 1)),
        (2, 30, "male", "x", 49999.4, "low", 8, dt.date(2024, 3, 20), dt.datetime(2025, 1, 1)),
        (3, 30, "male", "x", 1.0, "low", 0, dt.date(2024, 3, 20), dt.datetime(2025, 1, 1)),
        (4, 30, "male", "x", 1.0, "low", 5, dt.date(2024, 3, 20), dt.datetime(2025, 1, 1)),
    ], CUSTOMERS)
    behavior = spark.createDataFrame([
        (1, 50.0, 4.0, 0.1, 100.0, dt.date(2025, 3, 10), 12, snap),   # 10 days since the last purchase
        (2, 50.0, 4.0, 0.1, 100.0, dt.date(2025, 3, 15), 12, snap),   # 5 days
        (3, 50.0, 0.0, 0.1, 100.0, dt.date(2025, 3, 15), 12, snap),   # zero tenure, zero frequency
    ], BEHAVIOR)
    rows = {r.customer_id: r for r in customer_feature_rows(customers, behavior).collect()}
    one, two, three, four = rows[1], rows[2], rows[3], rows[4]
    assert one.average_order_per_month == 1.5 and one.expected_days_between_purchases == 7.5
    assert one.days_since_last_purchase == 10 and one.days_since_expected_last_purchase_date == 3.0
    assert two.days_since_expected_last_purchase_date == -3.0
    assert one.annual_income == 50001.0 and two.annual_income == 49999.0
    assert one.days_since_signup == 365
    assert three.average_order_per_month is None and three.expected_days_between_purchases is None
    assert three.days_since_expected_last_purchase_date is None
    assert four.avg_order_value is None and four.behavior_updated_at is None and four.days_since_signup is None


def test_minmax_scaling(spark):
    train = spark.createDataFrame([(10.0, 4.0), (20.0, 4.0)], "x double, c double")
    ranges = fit_ranges(train, ["x", "c"])
    apply = spark.createDataFrame([(15.0, 4.0), (30.0, 4.0), (None, None)], "x double, c double")
    got = [(r.x, r.c) for r in apply.select(scaled("x", *ranges["x"]).alias("x"), scaled("c", *ranges["c"]).alias("c")).collect()]
    assert got == [(0.5, 0.0), (2.0, 0.0), (None, None)]


def test_encoder_unseen_and_null_categories_are_all_zero(spark):
    train = spark.createDataFrame([("b",), ("a",), (None,)], "g string")
    model = FeatureEncoder(categoricalCols=["g"]).fit(train)
    assert model.state()["categories"] == {"g": ["a", "b"]}
    out = model.transform(spark.createDataFrame([("a",), ("z",), (None,)], "g string"))
    assert [(r.g__cat0, r.g__cat1) for r in out.collect()] == [(1.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_pairs_with_customers_never_pass_through_the_driver(spark, sf001, capsys):
    pairs = pair_customer_behavior(read_table(spark, sf001, "customers"), read_table(spark, sf001, "purchase_behavior"))
    assert pairs.count() > 0
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
