"""Registry jobs over ``model_versions`` and the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.config import TUNING_METRIC, TUNING_MODE
from valuecast.operators.registry import best_versions, flatten_versions, record_promotions
from valuecast.sources.tables import read_table
from valuecast.sources.workspace import Workspace, written

PROMOTIONS = "promotions"


def model_names_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registered model names as one JSON array, sorted by code point."""
    names = read_table(spark, tables_dir, "model_versions", ["model_name"]).distinct()
    return names.agg(F.to_json(F.sort_array(F.collect_list("model_name"))).alias("models_json"))


MODEL_NAMES_JSON_SQL = """
SELECT CAST(to_json(list(DISTINCT model_name ORDER BY model_name)) AS VARCHAR) AS models_json FROM model_versions
"""


def trial_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One comparable row per registry version with its tuning parameters and metrics."""
    return flatten_versions(read_table(spark, tables_dir, "model_versions"))


TRIAL_RESULTS_SQL = """
SELECT version_id, model_name, version_name, experiment_name, run_name, created_at,
       TRY_CAST(params['max_depth'] AS BIGINT) AS max_depth, TRY_CAST(params['eta'] AS DOUBLE) AS eta,
       TRY_CAST(params['n_estimators'] AS BIGINT) AS n_estimators, TRY_CAST(params['subsample'] AS DOUBLE) AS subsample,
       TRY_CAST(params['reg_lambda'] AS DOUBLE) AS reg_lambda,
       metrics['mean_absolute_error'] AS mean_absolute_error,
       metrics['mean_absolute_percentage_error'] AS mean_absolute_percentage_error,
       metrics['r2_score'] AS r2_score,
       coalesce(metrics['mean_absolute_percentage_error'] IS NOT NULL
                AND NOT isnan(metrics['mean_absolute_percentage_error']), false) AS has_tuning_metric
FROM model_versions
"""


def best_model_version(spark: SparkSession, tables_dir: str, metric: str = "r2_score", mode: str = "max") -> DataFrame:
    """Per model, the best version by a metric and direction, else the latest version."""
    return best_versions(read_table(spark, tables_dir, "model_versions"), metric, mode)


def _best_sql(metric: str, mode: str) -> str:
    better = "<" if mode == "min" else ">"
    order = "ASC" if mode == "min" else "DESC"
    losing = "'Infinity'::DOUBLE" if mode == "min" else "'-Infinity'::DOUBLE"
    return f"""
WITH v AS (SELECT model_name, version_name, created_at, version_id, metrics['{metric}'] AS s FROM model_versions),
c AS (SELECT * FROM v WHERE s IS NOT NULL AND NOT isnan(s) AND s <> {losing}),
b AS (SELECT model_name, version_name, s, row_number() OVER (PARTITION BY model_name
        ORDER BY s {order}, created_at, version_id) AS rn FROM c),
l AS (SELECT model_name, version_name, row_number() OVER (PARTITION BY model_name
        ORDER BY created_at DESC, version_id DESC) AS rn FROM v)
SELECT l.model_name, coalesce(b.version_name, l.version_name) AS version_name, b.s AS score
FROM l LEFT JOIN b ON l.model_name = b.model_name AND b.rn = 1 WHERE l.rn = 1
"""


BEST_MODEL_VERSION_SQL = _best_sql("r2_score", "max")


MODEL_PROMOTION_SQL = _best_sql("mean_absolute_percentage_error", "min")


def live_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each model version served, from the prediction log, with its registry id."""
    log = read_table(spark, tables_dir, "prediction_log", ["prediction_id", "model_name", "model_version", "scored_at"])
    served = log.dropDuplicates(["prediction_id"]).groupBy("model_name", "model_version").agg(
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
        F.count(F.lit(1)).alias("row_count"),
    )
    versions = read_table(spark, tables_dir, "model_versions", ["model_name", "version_name", "version_id"])
    joined = served.join(
        versions.withColumnRenamed("version_name", "model_version"), ["model_name", "model_version"], "left"
    )
    return joined.select("model_name", "model_version", "version_id", "first_scored_at", "last_scored_at", "row_count")


LIVE_VERSION_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT prediction_id, model_name, model_version, scored_at FROM prediction_log),
s AS (SELECT model_name, model_version, min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at,
             count(*) AS row_count FROM p GROUP BY 1, 2)
SELECT s.model_name, s.model_version, v.version_id, s.first_scored_at, s.last_scored_at, s.row_count
FROM s LEFT JOIN model_versions v ON v.model_name = s.model_name AND v.version_name = s.model_version
"""
