"""Model registry operators: flattening runs, choosing the best version, recording promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARAM_TYPES = {
    "max_depth": "long",
    "eta": "double",
    "n_estimators": "long",
    "subsample": "double",
    "reg_lambda": "double",
}
METRIC_NAMES = ["mean_absolute_error", "mean_absolute_percentage_error", "r2_score"]
MODES = ("min", "max")


def flatten_versions(versions: DataFrame) -> DataFrame:
    """One row per registry version with typed tuning parameters and metrics; missing keys give NULL."""
    params = [F.try_element_at("params", F.lit(k)).try_cast(t).alias(k) for k, t in PARAM_TYPES.items()]
    metrics = [F.try_element_at("metrics", F.lit(m)).alias(m) for m in METRIC_NAMES]
    mape = F.try_element_at("metrics", F.lit("mean_absolute_percentage_error"))
    return versions.select(
        "version_id", "model_name", "version_name", "experiment_name", "run_name", "created_at",
        *params, *metrics,
        (mape.isNotNull() & ~F.isnan(mape)).alias("has_tuning_metric"),
    )


def best_versions(versions: DataFrame, metric: str, mode: str) -> DataFrame:
    """Per model, the best version by ``metric``, else the latest version with a NULL score.

    Versions compete in creation order (created_at, then version_id) and a
    later version must be strictly better, so the earliest of tied versions
    wins; NaN never wins, nor does an infinity in the losing direction. One
    aggregation per model, with map-side partial aggregation.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    score = F.try_element_at("metrics", F.lit(metric))
    losing_end = F.lit(float("inf")) if mode == "min" else F.lit(float("-inf"))
    competes = score.isNotNull() & ~F.isnan(score) & (score != losing_end)
    ordered = score if mode == "min" else -score
    best = F.min(F.when(competes, F.struct(
        ordered.alias("o"), F.col("created_at"), F.col("version_id"), F.col("version_name"), score.alias("score")
    )))
    last = F.max(F.struct("created_at", "version_id", "version_name"))
    agg = versions.groupBy("model_name").agg(best.alias("_best"), last.alias("_last"))
    return agg.select(
        "model_name",
        F.coalesce(F.col("_best.version_name"), F.col("_last.version_name")).alias("version_name"),
        F.col("_best.score").alias("score"),
    )


def record_promotions(spark: SparkSession, winners: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Promotion rows (model_name, version_name, sequence) numbered after the existing ones."""
    start = 0
    if previous is not None:
        start = previous.agg(F.max("sequence")).first()[0] or 0
    order = Window.orderBy("model_name")
    # The winners hold one row per model: a bounded set numbered in one task.
    return winners.select(
        "model_name", "version_name", (F.lit(start) + F.row_number().over(order)).cast("long").alias("sequence")
    )


def live_version(promotions: DataFrame | None, model_name: str) -> str | None:
    """The version most recently promoted for a model, if any."""
    if promotions is None:
        return None
    row = (
        promotions.where(F.col("model_name") == model_name)
        .agg(F.max(F.struct("sequence", "version_name")).alias("m")).first()["m"]
    )
    return None if row is None else row["version_name"]
