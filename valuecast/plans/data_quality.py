"""Checks of the raw inputs: late and conflicting snapshots, orphans, retried writes.

Each job takes the session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.operators.features import feature_input_counts
from valuecast.plans.reports import report
from valuecast.sources.tables import SCHEMAS, read_table
from valuecast.sources.workspace import Workspace

MICROS_PER_DAY = 86_400_000_000
SNAPSHOT_VALUES = [
    "avg_order_value", "purchase_frequency", "return_rate",
    "monthly_customer_value", "last_purchase_date", "total_orders",
]


def micros_between(start: str, end: str) -> F.Column:
    """Microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def late_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date: rows, rows without a snapshot time, rows over a day late, and the largest lag."""
    b = read_table(spark, tables_dir, "purchase_behavior", ["updated_at", "loaded_at"])
    lag = micros_between("updated_at", "loaded_at") / F.lit(float(MICROS_PER_DAY))
    return b.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("updated_at").isNull(), 1)).alias("missing_updated_at"),
        F.count(F.when(lag > 1, 1)).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )


LATE_SNAPSHOT_REPORT_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS row_count,
       count(*) FILTER (WHERE updated_at IS NULL) AS missing_updated_at,
       count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(updated_at)) / 86400000000.0 > 1) AS late_rows,
       max((epoch_us(loaded_at) - epoch_us(updated_at)) / 86400000000.0) AS max_lag_days
FROM purchase_behavior GROUP BY 1
"""


def behavior_conflict_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot groups (customer, time) whose rows disagree in value.

    Two aggregations, each with map-side partial aggregation: first per
    distinct value tuple, then per group, so a hot group never gathers its
    raw rows in one task.
    """
    b = read_table(spark, tables_dir, "purchase_behavior").where(F.col("updated_at").isNotNull())
    per_tuple = b.groupBy("customer_id", "updated_at", *SNAPSHOT_VALUES).agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")
    )
    per_group = per_tuple.groupBy("customer_id", "updated_at").agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("variants"),
        F.min("lo").alias("first_loaded_at"),
        F.max("hi").alias("last_loaded_at"),
    )
    return per_group.where(F.col("variants") >= 2)


BEHAVIOR_CONFLICT_AUDIT_SQL = """
WITH t AS (
  SELECT customer_id, updated_at, avg_order_value, purchase_frequency, return_rate, monthly_customer_value,
         last_purchase_date, total_orders, count(*) AS n, min(loaded_at) AS lo, max(loaded_at) AS hi
  FROM purchase_behavior WHERE updated_at IS NOT NULL
  GROUP BY ALL
)
SELECT customer_id, updated_at, sum(n)::BIGINT AS row_count, count(*) AS variants,
       min(lo) AS first_loaded_at, max(hi) AS last_loaded_at
FROM t GROUP BY customer_id, updated_at HAVING count(*) >= 2
"""


def orphan_behavior_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots of customers missing from the customer table, written to a quarantine table."""
    b = read_table(spark, tables_dir, "purchase_behavior")
    keys = read_table(spark, tables_dir, "customers", ["customer_id"]).distinct()
    orphans = b.join(keys, on="customer_id", how="left_anti")
    ws = Workspace.for_input(spark, tables_dir)
    return ws.overwrite(orphans, "quarantine_purchase_behavior").select(*SCHEMAS["purchase_behavior"])


ORPHAN_BEHAVIOR_ROWS_SQL = """
SELECT b.* FROM purchase_behavior b
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
"""


def prediction_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per prediction id with the number of copies; the cleaned log is written as a table."""
    log = read_table(spark, tables_dir, "prediction_log")
    cols = [c for c in log.columns if c != "prediction_id"]
    cleaned = log.groupBy("prediction_id").agg(
        *[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")
    ).select(*log.columns, "copies")
    ws = Workspace.for_input(spark, tables_dir)
    stored = ws.overwrite(cleaned, "prediction_log_clean")
    removed = stored.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    report(spark, ws, "prediction_log_dedup", "removed_copies", removed)
    return stored


PREDICTION_LOG_DEDUP_SQL = """
SELECT prediction_id, any_value(customer_id) AS customer_id, any_value(model_name) AS model_name,
       any_value(model_version) AS model_version, any_value(scored_at) AS scored_at,
       any_value(behavior_updated_at) AS behavior_updated_at, any_value(gender) AS gender,
       any_value(loyalty_tier) AS loyalty_tier, any_value(age) AS age, any_value(annual_income) AS annual_income,
       any_value(tenure_months) AS tenure_months, any_value(avg_order_value) AS avg_order_value,
       any_value(purchase_frequency) AS purchase_frequency, any_value(return_rate) AS return_rate,
       any_value(total_orders) AS total_orders, any_value(days_since_last_purchase) AS days_since_last_purchase,
       any_value(prediction) AS prediction, any_value(monthly_customer_value) AS monthly_customer_value,
       count(*) AS copies
FROM prediction_log GROUP BY prediction_id
"""


def feature_input_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows, customers, customers without behaviour, zero-tenure and zero-frequency rows."""
    customers = read_table(spark, tables_dir, "customers", ["customer_id", "tenure_months"])
    behavior = read_table(spark, tables_dir, "purchase_behavior", ["customer_id", "purchase_frequency"])
    return feature_input_counts(customers, behavior)


FEATURE_INPUT_PROFILE_SQL = """
WITH j AS (
  SELECT c.customer_id, c.tenure_months, b.purchase_frequency, b.customer_id AS b_id
  FROM customers c LEFT JOIN purchase_behavior b ON c.customer_id = b.customer_id
)
SELECT count(*) AS joined_rows,
       (SELECT count(DISTINCT customer_id) FROM customers) AS customers,
       (SELECT count(DISTINCT customer_id) FROM customers c
         WHERE NOT EXISTS (SELECT 1 FROM purchase_behavior b WHERE b.customer_id = c.customer_id)) AS without_behavior,
       count(*) FILTER (WHERE tenure_months = 0) AS zero_tenure_rows,
       count(*) FILTER (WHERE purchase_frequency = 0) AS zero_frequency_rows
FROM j
"""
