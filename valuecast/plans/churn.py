"""Churn demo jobs over ``subscribers`` and ``usage_behavior``.

Each job takes the session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.operators.churn import churn_rate_pct as churn_rate_expr
from valuecast.operators.churn import join_subscriber_usage, score_churn_rule
from valuecast.sources.tables import read_table
from valuecast.sources.workspace import Workspace

SUBSCRIBER_COLUMNS = ["subscriber_id", "plan_type", "contract_type", "tenure_months", "monthly_charge"]
USAGE_COLUMNS = ["subscriber_id", "avg_monthly_sessions", "support_tickets", "satisfaction_score", "churned"]


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    subscribers = read_table(spark, tables_dir, "subscribers", SUBSCRIBER_COLUMNS)
    usage = read_table(spark, tables_dir, "usage_behavior", USAGE_COLUMNS)
    return join_subscriber_usage(subscribers, usage)


def subscriber_usage_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers inner-joined to their usage rows, one subscriber_id column."""
    return _joined(spark, tables_dir)


SUBSCRIBER_USAGE_JOIN_SQL = """
SELECT s.subscriber_id, s.plan_type, s.contract_type, s.tenure_months, s.monthly_charge,
       u.avg_monthly_sessions, u.support_tickets, u.satisfaction_score, u.churned
FROM subscribers s JOIN usage_behavior u ON s.subscriber_id = u.subscriber_id
"""


def churn_rule_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rule score per joined subscriber row, with a label-consistency flag."""
    return score_churn_rule(_joined(spark, tables_dir))


CHURN_RULE_SCORE_SQL = """
WITH j AS (
  SELECT s.subscriber_id, u.churned,
    CAST((CASE WHEN u.satisfaction_score <= 3 THEN 40 ELSE 0 END)
       + (CASE WHEN u.support_tickets >= 5 THEN 25 ELSE 0 END)
       + (CASE WHEN u.avg_monthly_sessions < 5 THEN 20 ELSE 0 END)
       + (CASE WHEN s.contract_type = 'month-to-month' THEN 30 ELSE 0 END)
       + (CASE WHEN s.tenure_months < 6 THEN 15 ELSE 0 END)
       + (CASE WHEN s.plan_type = 'basic' THEN 10 ELSE 0 END) AS BIGINT) AS rule_score
  FROM subscribers s JOIN usage_behavior u ON s.subscriber_id = u.subscriber_id
)
SELECT subscriber_id, rule_score, rule_score > 70 AS must_churn, rule_score > 40 AS can_churn, churned,
       NOT ((churned = 1 AND NOT rule_score > 40) OR (churned = 0 AND rule_score > 70)) AS label_consistent
FROM j
"""


def churn_rate_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of usage rows labelled churned, in percent to one decimal."""
    usage = read_table(spark, tables_dir, "usage_behavior", ["churned"])
    return usage.agg(churn_rate_expr().alias("churn_rate_pct"))


CHURN_RATE_PCT_SQL = """
SELECT CAST(floor((2000 * sum(churned) + count(*)) / (2 * count(*))) AS DOUBLE) / 10 AS churn_rate_pct
FROM usage_behavior
"""


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled row counts of the two churn tables, stacked."""
    subs = read_table(spark, tables_dir, "subscribers", ["subscriber_id"])
    usage = read_table(spark, tables_dir, "usage_behavior", ["subscriber_id"])
    return subs.agg(F.lit("SUBSCRIBERS").alias("table_name"), F.count(F.lit(1)).alias("row_count")).unionByName(
        usage.agg(F.lit("USAGE_BEHAVIOR").alias("table_name"), F.count(F.lit(1)).alias("row_count"))
    )


TABLE_ROW_COUNTS_SQL = """
SELECT 'SUBSCRIBERS' AS table_name, count(*) AS row_count FROM subscribers
UNION ALL
SELECT 'USAGE_BEHAVIOR' AS table_name, count(*) AS row_count FROM usage_behavior
"""


def churn_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and churn rate per (contract type, plan) of the joined rows."""
    return _joined(spark, tables_dir).groupBy("contract_type", "plan_type").agg(
        F.count(F.lit(1)).alias("row_count"), churn_rate_expr().alias("churn_rate_pct")
    )


CHURN_RATE_BY_SEGMENT_SQL = """
SELECT s.contract_type, s.plan_type, count(*) AS row_count,
       CAST(floor((2000 * sum(u.churned) + count(*)) / (2 * count(*))) AS DOUBLE) / 10 AS churn_rate_pct
FROM subscribers s JOIN usage_behavior u ON s.subscriber_id = u.subscriber_id
GROUP BY 1, 2
"""

# Declared column types of the churn tables; VARCHAR lengths are enforced on insert.
SUBSCRIBERS_DDL = """
  subscriber_id BIGINT, age BIGINT, gender VARCHAR(10), region VARCHAR(20), annual_income DOUBLE,
  plan_type VARCHAR(20), tenure_months BIGINT, signup_date DATE, contract_type VARCHAR(20),
  payment_method VARCHAR(30), monthly_charge DOUBLE, updated_at TIMESTAMP_NTZ
"""
USAGE_BEHAVIOR_DDL = """
  subscriber_id BIGINT, avg_monthly_sessions DOUBLE, avg_session_duration DOUBLE, support_tickets BIGINT,
  last_login_date DATE, monthly_data_usage_gb DOUBLE, overage_charges DOUBLE, num_referrals BIGINT,
  satisfaction_score BIGINT, churned BIGINT, updated_at TIMESTAMP_NTZ
"""


def _load_typed(spark: SparkSession, ws: Workspace, name: str, ddl: str, source: DataFrame) -> str:
    """Create an external Parquet table with declared types and load every source row into it.

    The insert uses ANSI store assignment, so a value that does not fit its
    declared type (an over-long string, an overflowing number) fails the job.
    """
    table = f"valuecast_{name}"
    location = ws.table_path(f"typed_{name}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{location}'")
    view = f"_valuecast_src_{name}"
    source.createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return table


def churn_fixture_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both churn tables into declared typed tables; report row counts and churn rate."""
    ws = Workspace.for_input(spark, tables_dir)
    subs = _load_typed(spark, ws, "subscribers", SUBSCRIBERS_DDL, read_table(spark, tables_dir, "subscribers"))
    usage = _load_typed(spark, ws, "usage_behavior", USAGE_BEHAVIOR_DDL, read_table(spark, tables_dir, "usage_behavior"))
    s = spark.table(subs).agg(
        F.lit("SUBSCRIBERS").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        F.lit(None).cast("double").alias("churn_rate_pct"),
    )
    u = spark.table(usage).agg(
        F.lit("USAGE_BEHAVIOR").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        churn_rate_expr().alias("churn_rate_pct"),
    )
    return s.unionByName(u)


CHURN_FIXTURE_LOAD_SQL = """
SELECT 'SUBSCRIBERS' AS table_name, count(*) AS row_count, CAST(NULL AS DOUBLE) AS churn_rate_pct FROM subscribers
UNION ALL
SELECT 'USAGE_BEHAVIOR', count(*),
       CAST(floor((2000 * sum(churned) + count(*)) / (2 * count(*))) AS DOUBLE) / 10
FROM usage_behavior
"""
