"""Feature jobs: the customer feature view, spines, point-in-time sets and training sets.

Each job takes the session and the folder holding the input tables; jobs that
store results write them to the input folder's workspace.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.config import (
    DEFAULT_ASOF,
    DERIVED_FEATURES,
    ENTITY_KEY,
    FEATURE_DESCRIPTIONS,
    FEATURE_VIEW,
    FEATURE_VIEW_VERSION,
    FEATURES,
    JOINED_COLUMNS,
    MAIN_MODEL,
    OUTCOME_DATASET,
    TARGET,
    TRAINING_DATASET,
)
from valuecast.operators.asof import FeatureView, asof_join, history_as_of
from valuecast.operators.datasets import catalog_union, entity_spine as spine_of, next_versions, point_in_time_rows
from valuecast.operators.features import (
    BEHAVIOR_COLUMNS,
    CUSTOMER_COLUMNS,
    customer_feature_rows,
    join_customer_behavior,
    newest_feature_rows,
)
from valuecast.functions.columns import ntz_literal
from valuecast.plans.reports import report
from valuecast.sources.tables import SCHEMAS, check_columns, read_table
from valuecast.sources.workspace import Workspace, written

FEATURE_VIEW_COLUMNS = JOINED_COLUMNS + DERIVED_FEATURES
SNAPSHOT_VALUES = [
    "avg_order_value", "purchase_frequency", "return_rate",
    "monthly_customer_value", "last_purchase_date", "total_orders",
]
# Ties between feature-view rows at the same snapshot time, greatest first.
TRAINING_TIE_BREAKERS = ["customer_updated_at", "avg_order_value", "monthly_customer_value"]
DATASET_CATALOG = "dataset_catalog"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    customers = spark.read.parquet(f"{tables_dir.rstrip('/')}/customers.parquet")
    behavior = spark.read.parquet(f"{tables_dir.rstrip('/')}/purchase_behavior.parquet")
    check_columns(customers, {c: SCHEMAS["customers"][c] for c in CUSTOMER_COLUMNS}, "customers")
    check_columns(behavior, {c: SCHEMAS["purchase_behavior"][c] for c in BEHAVIOR_COLUMNS}, "purchase_behavior")
    return (
        read_table(spark, tables_dir, "customers", CUSTOMER_COLUMNS),
        read_table(spark, tables_dir, "purchase_behavior", BEHAVIOR_COLUMNS),
    )


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the customer feature view, computed from the inputs."""
    customers, behavior = _inputs(spark, tables_dir)
    return customer_feature_rows(customers, behavior).select(*FEATURE_VIEW_COLUMNS)


def customer_behavior_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers left-joined to every behaviour snapshot, the sixteen modelling columns in order."""
    customers, behavior = _inputs(spark, tables_dir)
    return join_customer_behavior(customers, behavior)


CUSTOMER_BEHAVIOR_JOIN_SQL = """
SELECT c.customer_id, c.age, c.gender, c.state, c.annual_income, c.loyalty_tier, c.tenure_months, c.signup_date,
       c.updated_at AS customer_updated_at, b.avg_order_value, b.purchase_frequency, b.return_rate,
       b.monthly_customer_value, b.last_purchase_date, b.total_orders, b.updated_at AS behavior_updated_at
FROM customers c LEFT JOIN purchase_behavior b ON c.customer_id = b.customer_id
"""

# Feature view rows in SQL; reused by the queries built on the view.
FEATURE_VIEW_SQL = """
SELECT customer_id, age, gender, state, round(annual_income, 0) AS annual_income, loyalty_tier, tenure_months,
       signup_date, customer_updated_at, avg_order_value, purchase_frequency, return_rate, monthly_customer_value,
       last_purchase_date, total_orders, behavior_updated_at,
       CASE WHEN tenure_months = 0 THEN NULL ELSE total_orders::DOUBLE / tenure_months END AS average_order_per_month,
       CAST(CAST(behavior_updated_at AS DATE) - last_purchase_date AS BIGINT) AS days_since_last_purchase,
       CAST(CAST(behavior_updated_at AS DATE) - signup_date AS BIGINT) AS days_since_signup,
       CASE WHEN purchase_frequency = 0 THEN NULL ELSE 30.0 / purchase_frequency END AS expected_days_between_purchases,
       round(CAST(CAST(behavior_updated_at AS DATE) - last_purchase_date AS DOUBLE)
             - CASE WHEN purchase_frequency = 0 THEN NULL ELSE 30.0 / purchase_frequency END, 0)
         AS days_since_expected_last_purchase_date
FROM (""" + CUSTOMER_BEHAVIOR_JOIN_SQL + ")"


def entity_spine(spark: SparkSession, tables_dir: str, asof: dt.datetime = DEFAULT_ASOF) -> DataFrame:
    """One row per customer key of the feature view, stamped with the as-of time."""
    customers = read_table(spark, tables_dir, "customers", [ENTITY_KEY])
    return spine_of(customers, [ENTITY_KEY], asof)


ENTITY_SPINE_SQL = """
SELECT DISTINCT customer_id, TIMESTAMP '2025-07-01 00:00:00' AS asof_date FROM customers
"""


def store_feature_view(spark: SparkSession, ws: Workspace, rows: DataFrame,
                       version: str = FEATURE_VIEW_VERSION) -> DataFrame:
    """Write the feature view as one version, replacing only that version.

    Feature descriptions travel as column comments in the Parquet schema; the
    entity and its key are appended to the ``feature_views`` registry, whose
    latest row per (view, version) is current.
    """
    described = rows
    for name, text in FEATURE_DESCRIPTIONS.items():
        described = described.withMetadata(name, {"comment": text})
    path = ws.dataset_path(FEATURE_VIEW, version)
    stored = ws.replace(described, path)
    meta = spark.createDataFrame(
        [(FEATURE_VIEW, version, "customer", json.dumps([ENTITY_KEY]), json.dumps(FEATURE_DESCRIPTIONS), path)],
        "view string, version string, entity string, join_keys string, descriptions string, location string",
    ).withColumn("registered_at", F.localtimestamp())
    ws.append(meta.coalesce(1), "feature_views")
    return stored


def customer_feature_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature job: derive the feature rows, store them as version V_1, report the row count."""
    ws = Workspace.for_input(spark, tables_dir)
    stored = store_feature_view(spark, ws, feature_rows(spark, tables_dir))
    report(spark, ws, "customer_feature_view", "row_count", stored.count())
    return stored


CUSTOMER_FEATURE_VIEW_SQL = FEATURE_VIEW_SQL


def snapshot_view(spark: SparkSession, tables_dir: str) -> FeatureView:
    """Behaviour snapshots by their own time; of snapshots at one time the last loaded counts."""
    return FeatureView(read_table(spark, tables_dir, "purchase_behavior"), "updated_at", SNAPSHOT_VALUES,
                       ["loaded_at"], "snapshot_updated_at")


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged prediction, the customer's behaviour snapshot as it stood at scoring time."""
    log = read_table(spark, tables_dir, "prediction_log", ["prediction_id", "customer_id", "scored_at"])
    spine = log.dropDuplicates(["prediction_id"])
    return asof_join(spine, [snapshot_view(spark, tables_dir)], [ENTITY_KEY], "scored_at").select(
        "prediction_id", "customer_id", "scored_at", "snapshot_updated_at", *SNAPSHOT_VALUES)


POINT_IN_TIME_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT prediction_id, customer_id, scored_at FROM prediction_log),
b AS (SELECT * FROM purchase_behavior WHERE updated_at IS NOT NULL),
m AS (
  SELECT p.prediction_id, b.updated_at, b.avg_order_value, b.purchase_frequency, b.return_rate,
         b.monthly_customer_value, b.last_purchase_date, b.total_orders,
         row_number() OVER (PARTITION BY p.prediction_id ORDER BY b.updated_at DESC, b.loaded_at DESC,
           b.avg_order_value DESC NULLS LAST, b.purchase_frequency DESC NULLS LAST, b.return_rate DESC NULLS LAST,
           b.monthly_customer_value DESC NULLS LAST, b.last_purchase_date DESC NULLS LAST,
           b.total_orders DESC NULLS LAST) AS rn
  FROM p JOIN b ON p.customer_id = b.customer_id AND b.updated_at <= p.scored_at
)
SELECT p.prediction_id, p.customer_id, p.scored_at, m.updated_at AS snapshot_updated_at, m.avg_order_value,
       m.purchase_frequency, m.return_rate, m.monthly_customer_value, m.last_purchase_date, m.total_orders
FROM p LEFT JOIN m ON p.prediction_id = m.prediction_id AND m.rn = 1
"""

# Monthly cut-offs of the training history: 00:00 on each first of the month.
HISTORY_START = dt.date(2024, 2, 1)
HISTORY_END = dt.date(2025, 7, 1)


def month_starts(start: dt.date, end: dt.date) -> list[dt.datetime]:
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def monthly_training_history(spark: SparkSession, tables_dir: str,
                             start: dt.date = HISTORY_START, end: dt.date = HISTORY_END) -> DataFrame:
    """Every customer's behaviour snapshot as of each month start, without future rows."""
    customers = read_table(spark, tables_dir, "customers", [ENTITY_KEY]).distinct()
    return history_as_of(customers, snapshot_view(spark, tables_dir), [ENTITY_KEY], month_starts(start, end), "asof_date")


MONTHLY_TRAINING_HISTORY_SQL = """
WITH s AS (
  SELECT DISTINCT customer_id,
         CAST(unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS TIMESTAMP)
           AS asof_date
  FROM customers
),
b AS (SELECT * FROM purchase_behavior WHERE updated_at IS NOT NULL),
m AS (
  SELECT s.customer_id, s.asof_date, b.updated_at, b.avg_order_value, b.purchase_frequency, b.return_rate,
         b.monthly_customer_value, b.last_purchase_date, b.total_orders,
         row_number() OVER (PARTITION BY s.customer_id, s.asof_date ORDER BY b.updated_at DESC, b.loaded_at DESC,
           b.avg_order_value DESC NULLS LAST, b.purchase_frequency DESC NULLS LAST, b.return_rate DESC NULLS LAST,
           b.monthly_customer_value DESC NULLS LAST, b.last_purchase_date DESC NULLS LAST,
           b.total_orders DESC NULLS LAST) AS rn
  FROM s JOIN b ON s.customer_id = b.customer_id AND b.updated_at <= s.asof_date
)
SELECT s.customer_id, s.asof_date, m.updated_at AS snapshot_updated_at, m.avg_order_value, m.purchase_frequency,
       m.return_rate, m.monthly_customer_value, m.last_purchase_date, m.total_orders
FROM s LEFT JOIN m ON s.customer_id = m.customer_id AND s.asof_date = m.asof_date AND m.rn = 1
"""


def training_set(spark: SparkSession, tables_dir: str, asof: dt.datetime = DEFAULT_ASOF,
                 rows: DataFrame | None = None) -> DataFrame:
    """One row per customer: its newest feature-view row at or before ``asof``, carried whole."""
    if rows is None:
        pit = newest_feature_rows(*_inputs(spark, tables_dir), asof).withColumn("asof_date", ntz_literal(asof))
    else:
        pit = point_in_time_rows(rows, [ENTITY_KEY], "behavior_updated_at", asof, TRAINING_TIE_BREAKERS)
    return pit.select(ENTITY_KEY, "asof_date", *[c for c in FEATURE_VIEW_COLUMNS if c != ENTITY_KEY])


def _catalog(spark: SparkSession, tables_dir: str, ws: Workspace) -> DataFrame:
    listed = read_table(spark, tables_dir, "dataset_catalog", ["dataset_name", "version_name"])
    return catalog_union(spark, listed, ws.read_if_exists(DATASET_CATALOG))


def snapshot_dataset(spark: SparkSession, ws: Workspace, catalog: DataFrame, rows: DataFrame,
                     name: str = TRAINING_DATASET) -> tuple[str, DataFrame]:
    """Freeze ``rows`` under the dataset's next version; an existing version is never overwritten."""
    names = spark.createDataFrame([(name,)], "dataset_name string")
    version = next_versions(catalog, names).first()["next_version"]
    path = ws.dataset_path(name, version)
    rows.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    count = stored.count()
    entry = spark.createDataFrame(
        [(name, version, count, path)], "dataset_name string, version_name string, row_count long, location string"
    ).withColumn("created_at", F.localtimestamp())
    ws.append(entry.coalesce(1), DATASET_CATALOG)
    return version, stored


def latest_stored_dataset(spark: SparkSession, ws: Workspace, name: str = TRAINING_DATASET) -> DataFrame | None:
    """The numerically latest version this workspace stored of a dataset, if any."""
    stored = ws.read_if_exists(DATASET_CATALOG)
    if stored is None:
        return None
    from valuecast.operators.datasets import latest_versions
    best = latest_versions(stored.where(F.col("dataset_name") == name)).first()
    return None if best is None else spark.read.parquet(best["location"])


def training_dataset_build(spark: SparkSession, tables_dir: str, asof: dt.datetime = DEFAULT_ASOF) -> DataFrame:
    """Build the point-in-time training set and freeze it under the next dataset version."""
    ws = Workspace.for_input(spark, tables_dir)
    version, stored = snapshot_dataset(spark, ws, _catalog(spark, tables_dir, ws), training_set(spark, tables_dir, asof))
    report(spark, ws, "training_dataset_build", f"row_count {version}", stored.count())
    return stored


TRAINING_SET_SQL = """
WITH f AS (""" + FEATURE_VIEW_SQL + """),
s AS (SELECT DISTINCT customer_id FROM customers),
r AS (
  SELECT f.*, row_number() OVER (PARTITION BY customer_id ORDER BY behavior_updated_at DESC,
         customer_updated_at DESC NULLS LAST, avg_order_value DESC NULLS LAST,
         monthly_customer_value DESC NULLS LAST,
         age DESC NULLS LAST, gender DESC NULLS LAST, state DESC NULLS LAST, annual_income DESC NULLS LAST, loyalty_tier DESC NULLS LAST, tenure_months DESC NULLS LAST, signup_date DESC NULLS LAST, customer_updated_at DESC NULLS LAST, avg_order_value DESC NULLS LAST, purchase_frequency DESC NULLS LAST, return_rate DESC NULLS LAST, monthly_customer_value DESC NULLS LAST, last_purchase_date DESC NULLS LAST, total_orders DESC NULLS LAST, behavior_updated_at DESC NULLS LAST, average_order_per_month DESC NULLS LAST, days_since_last_purchase DESC NULLS LAST, days_since_signup DESC NULLS LAST, expected_days_between_purchases DESC NULLS LAST, days_since_expected_last_purchase_date DESC NULLS LAST) AS rn
  FROM f WHERE behavior_updated_at IS NOT NULL AND behavior_updated_at <= TIMESTAMP '2025-07-01 00:00:00'
)
SELECT s.customer_id, TIMESTAMP '2025-07-01 00:00:00' AS asof_date, r.age, r.gender, r.state, r.annual_income,
       r.loyalty_tier, r.tenure_months, r.signup_date, r.customer_updated_at, r.avg_order_value,
       r.purchase_frequency, r.return_rate, r.monthly_customer_value, r.last_purchase_date, r.total_orders,
       r.behavior_updated_at, r.average_order_per_month, r.days_since_last_purchase, r.days_since_signup,
       r.expected_days_between_purchases, r.days_since_expected_last_purchase_date
FROM s LEFT JOIN r ON s.customer_id = r.customer_id AND r.rn = 1
"""
TRAINING_DATASET_BUILD_SQL = TRAINING_SET_SQL


def labelled_rows(training: DataFrame) -> DataFrame:
    """Key, the fourteen features and the target of rows that have a label."""
    return training.where(F.col(TARGET).isNotNull()).select(ENTITY_KEY, *FEATURES, TARGET)


def labelled_training_rows(spark: SparkSession, tables_dir: str, asof: dt.datetime = DEFAULT_ASOF) -> DataFrame:
    """Training rows with a label; rows without one are dropped and counted."""
    ws = Workspace.for_input(spark, tables_dir)
    # Counting the dropped rows and returning the kept ones read it twice.
    training = written(training_set(spark, tables_dir, asof))
    dropped = training.where(F.col(TARGET).isNull()).count()
    report(spark, ws, "labelled_training_rows", "dropped_null_label", dropped)
    return labelled_rows(training)


LABELLED_TRAINING_ROWS_SQL = """
SELECT customer_id, age, gender, loyalty_tier, tenure_months, avg_order_value, purchase_frequency, return_rate,
       total_orders, annual_income, average_order_per_month, days_since_last_purchase, days_since_signup,
       expected_days_between_purchases, days_since_expected_last_purchase_date, monthly_customer_value
FROM (""" + TRAINING_SET_SQL + ") WHERE monthly_customer_value IS NOT NULL"


PROFILE_VALUES = ["age", "gender", "annual_income", "loyalty_tier", "tenure_months", "signup_date"]
OUTCOME_BEHAVIOR_VALUES = [c for c in SNAPSHOT_VALUES if c != TARGET]


def outcome_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored prediction whose outcome is known, with profile and behaviour as they stood at scoring."""
    outcomes = (
        read_table(spark, tables_dir, "prediction_log", ["prediction_id", ENTITY_KEY, "model_name", "scored_at", TARGET])
        .where((F.col("model_name") == MAIN_MODEL) & F.col(TARGET).isNotNull())
        .dropDuplicates(["prediction_id"])
        .drop("model_name")
    )
    profile = FeatureView(
        read_table(spark, tables_dir, "customers"), "updated_at", PROFILE_VALUES,
        ["age", "gender", "state", "annual_income", "loyalty_tier", "tenure_months", "signup_date"], "profile_updated_at")
    behavior = FeatureView(
        read_table(spark, tables_dir, "purchase_behavior"), "updated_at", OUTCOME_BEHAVIOR_VALUES,
        ["loaded_at", *SNAPSHOT_VALUES], "behavior_updated_at")
    return asof_join(outcomes, [profile, behavior], [ENTITY_KEY], "scored_at").select(
        "prediction_id", ENTITY_KEY, "scored_at", "profile_updated_at", *PROFILE_VALUES, "behavior_updated_at",
        *OUTCOME_BEHAVIOR_VALUES, TARGET)


def outcome_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the retraining set of observed outcomes and freeze it under its next dataset version."""
    ws = Workspace.for_input(spark, tables_dir)
    rows = outcome_rows(spark, tables_dir)
    version, stored = snapshot_dataset(spark, ws, _catalog(spark, tables_dir, ws), rows, OUTCOME_DATASET)
    report(spark, ws, "outcome_training_set", f"row_count {version}", stored.count())
    return stored


OUTCOME_TRAINING_SET_SQL = """
WITH p AS (
  SELECT DISTINCT prediction_id, customer_id, scored_at, monthly_customer_value FROM prediction_log
  WHERE model_name = 'customer_value_regressor' AND monthly_customer_value IS NOT NULL
),
c AS (
  SELECT p.prediction_id, t.*, row_number() OVER (PARTITION BY p.prediction_id ORDER BY t.updated_at DESC,
         t.age DESC NULLS LAST, t.gender DESC NULLS LAST, t.state DESC NULLS LAST, t.annual_income DESC NULLS LAST,
         t.loyalty_tier DESC NULLS LAST, t.tenure_months DESC NULLS LAST, t.signup_date DESC NULLS LAST) AS place
  FROM p JOIN customers t ON t.customer_id = p.customer_id AND t.updated_at <= p.scored_at
),
b AS (
  SELECT p.prediction_id, t.*, row_number() OVER (PARTITION BY p.prediction_id ORDER BY t.updated_at DESC,
         t.loaded_at DESC, t.avg_order_value DESC NULLS LAST, t.purchase_frequency DESC NULLS LAST,
         t.return_rate DESC NULLS LAST, t.monthly_customer_value DESC NULLS LAST,
         t.last_purchase_date DESC NULLS LAST, t.total_orders DESC NULLS LAST) AS place
  FROM p JOIN purchase_behavior t ON t.customer_id = p.customer_id AND t.updated_at <= p.scored_at
)
SELECT p.prediction_id, p.customer_id, p.scored_at, c.updated_at AS profile_updated_at, c.age, c.gender,
       c.annual_income, c.loyalty_tier, c.tenure_months, c.signup_date, b.updated_at AS behavior_updated_at,
       b.avg_order_value, b.purchase_frequency, b.return_rate, b.last_purchase_date, b.total_orders,
       p.monthly_customer_value
FROM p LEFT JOIN c ON c.prediction_id = p.prediction_id AND c.place = 1
LEFT JOIN b ON b.prediction_id = p.prediction_id AND b.place = 1
"""
