"""Replay of past retraining: what a model fitted anew each quarter would have gained over keeping the first one."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.config import FEATURES, TARGET
from valuecast.functions.metrics import mean_absolute_error, regression_metrics
from valuecast.operators.boosting import BoostParams
from valuecast.plans.features import feature_rows
from valuecast.plans.modelling import fit_model
from valuecast.sources.workspace import ensure_checkpoint_dir, written

RETRAINING_PARAMS = BoostParams(max_depth=4, eta=0.15, n_estimators=40, reg_lambda=1.0, min_rows_per_leaf=5)
# Short jobs of several fits overlap; each fit keeps its own copy of the rows before its quarter.
FITS_AT_ONCE = 4


def retraining_backtest(spark: SparkSession, tables_dir: str, params: BoostParams = RETRAINING_PARAMS) -> DataFrame:
    """Per quarter: accuracy of a model trained on all earlier rows, of the first such model, and of the mean label.

    Quarters follow the snapshot time of the feature view; the earliest one only trains. Encoders,
    cuts and trees of a quarter see earlier rows alone. Fewer than two quarters give no row.
    """
    ensure_checkpoint_dir(spark)
    labelled = feature_rows(spark, tables_dir).where(F.col(TARGET).isNotNull() & F.col("behavior_updated_at").isNotNull()).distinct()
    rows = written(labelled.select(F.trunc(F.to_date("behavior_updated_at"), "quarter").alias("quarter_start"), *FEATURES, TARGET))
    quarters = [r[0] for r in rows.select("quarter_start").distinct().orderBy("quarter_start").collect()][1:]
    if not quarters:
        return spark.createDataFrame([], "quarter_start date, train_rows long, test_rows long, mae double, mape double, "
                                         "r2 double, stale_mae double, constant_mae double")
    earlier = {q: rows.where(F.col("quarter_start") < F.lit(q)) for q in quarters}
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        models = dict(zip(quarters, pool.map(lambda q: fit_model(earlier[q], params), quarters)))

    def tested(quarter) -> DataFrame:
        known = earlier[quarter].agg(F.count("*").alias("n"), F.avg(TARGET).alias("mean")).first()
        scored = models[quarter].predict(rows.where(F.col("quarter_start") == F.lit(quarter)))
        scored = models[quarters[0]].predict(scored, "stale").withColumn("constant", F.lit(known["mean"]))
        return scored.groupBy("quarter_start").agg(
            F.lit(known["n"]).cast("long").alias("train_rows"), F.count("*").alias("test_rows"), *regression_metrics(TARGET, "prediction"),
            mean_absolute_error(TARGET, "stale").alias("stale_mae"), mean_absolute_error(TARGET, "constant").alias("constant_mae"))

    return reduce(DataFrame.unionByName, [tested(q) for q in quarters])
