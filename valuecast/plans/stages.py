"""Run an inclusive range of the six stages in order.

feature -> training -> promotion -> inference -> monitoring -> scheduling.
Each stage reads only what earlier stages stored in the workspace and takes
its settings as arguments; the first failure stops the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.config import MAIN_MODEL, NUM_TRIALS, SPLIT_SEED
from valuecast.operators import monitor as m
from valuecast.plans import features, modelling
from valuecast.plans.reports import report
from valuecast.sources.workspace import Workspace

STAGES = ["feature", "training", "promotion", "inference", "monitoring", "scheduling"]
DAILY_CRON = "0 6 * * *"


def _feature(spark, tables_dir, settings) -> int:
    view = features.customer_feature_view(spark, tables_dir)
    features.training_dataset_build(spark, tables_dir, settings.get("asof", features.DEFAULT_ASOF))
    return view.count()


def _training(spark, tables_dir, settings) -> int:
    return modelling.model_training_run(spark, tables_dir, settings.get("n_trials", NUM_TRIALS),
                                        settings.get("seed", SPLIT_SEED)).count()


def _promotion(spark, tables_dir, settings) -> int:
    winners = modelling.promote_trained(spark, tables_dir)
    main = winners.where(F.col("model_name") == MAIN_MODEL)
    modelling.explain_promoted(spark, tables_dir, main, settings.get("explain_rows", 100))
    return main.count()


def _inference(spark, tables_dir, settings) -> int:
    return modelling.batch_scoring_run(spark, tables_dir).count()


def _monitoring(spark, tables_dir, settings) -> int:
    """Daily accuracy, segments and drift of the scored rows against the scoring baseline."""
    ws = Workspace.for_input(spark, tables_dir)
    predictions = ws.read_if_exists(modelling.PREDICTIONS)
    if predictions is None:
        return 0
    baseline = ws.read_if_exists(modelling.SCORING_BASELINE)
    baseline = predictions if baseline is None else baseline
    daily = ws.overwrite(m.performance(predictions), "scored_monitor_daily")
    ws.overwrite(m.segment_performance(predictions, ["gender"]), "scored_monitor_segments")
    ws.overwrite(m.numeric_drift(spark, predictions, baseline), "scored_monitor_drift_numeric")
    ws.overwrite(m.categorical_drift(predictions, baseline), "scored_monitor_drift_categorical")
    return daily.count()


def _scheduling(spark, tables_dir, settings) -> int:
    """Register the daily scoring run, created paused; it scores nothing now."""
    ws = Workspace.for_input(spark, tables_dir)
    row = [("daily_scoring", settings.get("cron", DAILY_CRON), "UTC", True,
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    ws.overwrite(spark.createDataFrame(row, "name string, cron string, timezone string, paused boolean, "
                                             "created_at timestamp_ntz"), "schedules")
    return 0


RUNNERS = {
    "feature": _feature,
    "training": _training,
    "promotion": _promotion,
    "inference": _inference,
    "monitoring": _monitoring,
    "scheduling": _scheduling,
}


def stage_run(spark: SparkSession, tables_dir: str, first: str = "feature", last: str = "scheduling",
              **settings) -> DataFrame:
    """Run stages ``first`` to ``last`` in order; one row per stage with its position and output rows."""
    if first not in STAGES or last not in STAGES:
        raise ValueError(f"stages are {STAGES}")
    i, j = STAGES.index(first), STAGES.index(last)
    if i > j:
        raise ValueError(f"stage {first!r} comes after {last!r}")
    ws = Workspace.for_input(spark, tables_dir)
    rows = []
    for k in range(i, j + 1):
        name = STAGES[k]
        out = RUNNERS[name](spark, tables_dir, settings)
        report(spark, ws, "stage_run", name, out)
        rows.append((name, k + 1, int(out)))
    return spark.createDataFrame(rows, "stage string, position long, rows_out long")
