"""Daily scheduled scoring of newly arrived feature rows.

Each run takes the model version that is live at its start, then processes
every snapshot file available (``trigger(availableNow=True)``) and stops; a
scheduler starts it daily at 06:00 UTC. Arriving snapshots are paired with
their customers (snapshots of unknown customers are dropped), turned into
feature rows and scored. Output folders are keyed by micro-batch id, so a
replayed batch overwrites its own output and nothing is scored twice; the
run id tags every row. When no version is live the run does not start, so
its rows stay unread for the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.config import MAIN_MODEL
from valuecast.operators.features import derive_customer_features, pair_customer_behavior
from valuecast.operators.models import FittedModel
from valuecast.plans.promoted import RegisteredModel, serving_model
from valuecast.plans.reports import report
from valuecast.sources.workspace import Workspace
from valuecast.streaming.feature_refresh import behavior_stream

DAILY_CRON = "0 6 * * *"
OUTPUT_COLUMNS = ["customer_id", "behavior_updated_at", "monthly_customer_value", "model_version", "prediction"]


def run_scoring(spark: SparkSession, ws: Workspace, customers: DataFrame, snapshots: DataFrame,
                live: tuple[str, FittedModel | RegisteredModel] | None) -> bool:
    """One scheduled run with the live version and its model; without one nothing is read and it returns False."""
    if live is None:
        report(spark, ws, "scheduled_scoring", "skipped", "no live version of " + MAIN_MODEL)
        return False
    version, model = live
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    out = ws.table_path("scheduled_predictions")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        rows = derive_customer_features(pair_customer_behavior(customers, batch))
        scored = model.predict(rows).select(
            "customer_id", "behavior_updated_at", "monthly_customer_value",
            F.lit(version).alias("model_version"), "prediction", F.lit(run_id).alias("run_id"),
        )
        scored.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    ws.checkpoint_dir()
    query = (snapshots.writeStream.foreachBatch(score_batch)
             .option("checkpointLocation", ws.path("_streams", "scheduled_scoring"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return True


def scored_rows(spark: SparkSession, ws: Workspace) -> DataFrame:
    path = ws.table_path("scheduled_predictions")
    if not ws.exists(path):
        return spark.createDataFrame([], "customer_id long, behavior_updated_at timestamp_ntz, "
                                         "monthly_customer_value double, model_version string, prediction double")
    return spark.read.parquet(path).select(*OUTPUT_COLUMNS)


def scheduled_scoring_stream(spark: SparkSession, tables_dir: str, landing_dir: str) -> DataFrame:
    """Run the daily scoring over snapshot files landing in ``landing_dir``; return all scored rows."""
    ws = Workspace.for_input(spark, tables_dir)
    customers = spark.read.parquet(f"{tables_dir.rstrip('/')}/customers.parquet").select(
        "customer_id", "age", "gender", "state", "annual_income", "loyalty_tier", "tenure_months",
        "signup_date", "updated_at")
    run_scoring(spark, ws, customers, behavior_stream(spark, landing_dir), serving_model(spark, tables_dir, ws))
    return scored_rows(spark, ws)
