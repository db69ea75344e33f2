"""Customer features: the customer-to-behaviour join and the derived recency features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuecast.config import JOINED_COLUMNS
from valuecast.functions.columns import days_between, ntz_literal, round_half_away, safe_divide
from valuecast.operators.asof import expand_match, latest_as_of

CUSTOMER_COLUMNS = [
    "customer_id", "age", "gender", "state", "annual_income",
    "loyalty_tier", "tenure_months", "signup_date", "updated_at",
]
BEHAVIOR_COLUMNS = [
    "customer_id", "avg_order_value", "purchase_frequency", "return_rate",
    "monthly_customer_value", "last_purchase_date", "total_orders", "updated_at",
]


def _renamed(customers: DataFrame, behavior: DataFrame) -> tuple[DataFrame, DataFrame]:
    c = customers.select(*CUSTOMER_COLUMNS).withColumnRenamed("updated_at", "customer_updated_at")
    b = behavior.select(*BEHAVIOR_COLUMNS).withColumnRenamed("updated_at", "behavior_updated_at")
    return c, b


def join_customer_behavior(customers: DataFrame, behavior: DataFrame, key: str = "customer_id") -> DataFrame:
    """Left-join customers to every behaviour snapshot of the same customer.

    Every customer row pairs with every matching snapshot; a customer without
    snapshots keeps one row with NULL behaviour columns; snapshots of unknown
    customers are dropped; repeats multiply. Clashing ``updated_at`` columns
    become ``customer_updated_at`` and ``behavior_updated_at``.

    The join is written as an inner join plus the customers that have no
    snapshot (an anti join against the distinct snapshot keys). An inner join
    lets adaptive execution split a hot customer's snapshots over many tasks,
    which a left outer join cannot do for its optional side; the anti join
    only sees one row per key after partial aggregation.
    """
    c, b = _renamed(customers, behavior)
    matched = c.join(b, on=key, how="inner")
    behaviour_keys = b.select(key).distinct()
    unmatched = c.join(behaviour_keys, on=key, how="left_anti")
    for field in b.schema.fields:
        if field.name != key:
            unmatched = unmatched.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(unmatched).select(*JOINED_COLUMNS)


def pair_customer_behavior(customers: DataFrame, behavior: DataFrame, key: str = "customer_id") -> DataFrame:
    """Only the matched pairs of :func:`join_customer_behavior`: each snapshot with its customer rows.

    Both sides are merged by key. Stored rows are many times smaller than rows in memory, so a join
    planned by file size would send whole tables through Spark's driver, again for every micro-batch.
    """
    c, b = _renamed(customers, behavior)
    return c.join(b.hint("merge"), on=key, how="inner").select(*JOINED_COLUMNS)


def derive_customer_features(joined: DataFrame) -> DataFrame:
    """Round income and add the five recency and frequency features.

    Recency is measured to the date of ``behavior_updated_at``, not to today.
    NULL inputs give NULL features; zero tenure or zero frequency give NULL
    instead of a division error.
    """
    days_since_last = days_between("last_purchase_date", "behavior_updated_at")
    expected_days = safe_divide(F.lit(30.0), "purchase_frequency")
    return joined.withColumns(
        {
            "annual_income": round_half_away("annual_income", 0),
            "average_order_per_month": safe_divide("total_orders", "tenure_months"),
            "days_since_last_purchase": days_since_last,
            "days_since_signup": days_between("signup_date", "behavior_updated_at"),
            "expected_days_between_purchases": expected_days,
            "days_since_expected_last_purchase_date": round_half_away(
                days_since_last.cast(T.DoubleType()) - expected_days, 0
            ),
        }
    )


def customer_feature_rows(customers: DataFrame, behavior: DataFrame) -> DataFrame:
    """The feature view's rows: the join followed by the derived features."""
    return derive_customer_features(join_customer_behavior(customers, behavior))


def newest_feature_rows(customers: DataFrame, behavior: DataFrame, asof: dt.datetime, key: str = "customer_id") -> DataFrame:
    """Per customer, the feature-view row of the newest snapshot at or before ``asof``.

    Rows of equal snapshot time are settled by the greatest customer update time, order
    value, monthly value and then the whole row, NULLs lowest. Each of these columns belongs
    to one side, so each side is reduced to one row per customer before the join, and a
    customer with many rows costs no more than another. Customers without an eligible
    snapshot keep only their key.
    """
    c, b = _renamed(customers, behavior)
    profile = [x for x in c.columns if x not in (key, "customer_updated_at")]
    newest = c.withColumn("annual_income", round_half_away("annual_income", 0)).groupBy(key).agg(
        F.max(F.struct("customer_updated_at", *profile)).alias("_profile")
    )
    snapshot = [x for x in b.columns if x != key]
    latest = latest_as_of(b, [key], "behavior_updated_at", ntz_literal(asof), snapshot,
                          ["avg_order_value", "monthly_customer_value"])
    joined = expand_match(newest.join(latest, key, "left"), snapshot)
    had_snapshot = F.col("behavior_updated_at").isNotNull()
    rows = joined.select(
        key, *[F.when(had_snapshot, F.col("_profile")[x]).alias(x) for x in ["customer_updated_at", *profile]], *snapshot
    )
    return derive_customer_features(rows)


def feature_input_counts(customers: DataFrame, behavior: DataFrame, key: str = "customer_id") -> DataFrame:
    """Row counts of the feature job's input without materialising the join.

    Counts are aggregated per key on each side first (partial aggregation,
    so a hot key costs one row), joined one row per key, then summed:
    a customer row contributes ``max(snapshots, 1)`` joined rows.
    """
    c = customers.groupBy(key).agg(
        F.count(F.lit(1)).alias("c_rows"),
        F.count(F.when(F.col("tenure_months") == 0, 1)).alias("c_zero_tenure"),
    )
    b = behavior.groupBy(key).agg(
        F.count(F.lit(1)).alias("b_rows"),
        F.count(F.when(F.col("purchase_frequency") == 0, 1)).alias("b_zero_freq"),
    )
    per_key = c.join(b, on=key, how="left").fillna(0, subset=["b_rows", "b_zero_freq"])
    fanout = F.greatest(F.col("b_rows"), F.lit(1))
    return per_key.agg(
        F.sum(F.col("c_rows") * fanout).cast("long").alias("joined_rows"),
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count(F.when(F.col("b_rows") == 0, 1)).cast("long").alias("without_behavior"),
        F.coalesce(F.sum(F.col("c_zero_tenure") * fanout), F.lit(0)).cast("long").alias("zero_tenure_rows"),
        F.coalesce(F.sum(F.col("c_rows") * F.col("b_zero_freq")), F.lit(0)).cast("long").alias("zero_frequency_rows"),
    )
