"""Daily prediction-quality aggregates kept current while the prediction log streams in.

The stream drops retried copies by ``prediction_id`` (streaming
deduplication keeps the ids seen in its state store, so a copy arriving in a
later micro-batch is still counted once) and keeps per (model, day window)
counts and the partial aggregates of MAE, MAPE and R² in state. No watermark
is set, so late rows are never dropped. Each micro-batch rewrites the small
aggregate table (models x days); the checkpoint makes a restart resume
without loss or double counting. The ids are kept in RocksDB, on disk, since
they outgrow an executor's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.functions.metrics import (
    mean_absolute_error,
    mean_absolute_percentage_error,
    n_pairs,
    r2_score,
)
from valuecast.functions.columns import day_start
from valuecast.sources.workspace import Workspace
from valuecast.streaming.arrivals import arriving_rows

REFRESH_INTERVAL = "1 hour"
# Counting the stored ids would look each of them up once more.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
DAILY = "monitor_stream_daily"
Y, P = "monthly_customer_value", "prediction"


def prediction_log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Prediction log files landing in a folder, read as a stream of micro-batches."""
    return arriving_rows(spark, landing_dir, "prediction_log", files_per_batch)


def daily_quality(log: DataFrame) -> DataFrame:
    """Per (model, day window of behavior_updated_at): rows, pairs, MAE, MAPE, R², each id once."""
    # Only these columns are dealt out by id.
    log = log.select("prediction_id", "model_name", "behavior_updated_at", Y, P)
    rows = log.dropDuplicates(["prediction_id"]).where(F.col("behavior_updated_at").isNotNull())
    return rows.groupBy("model_name", day_start("behavior_updated_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("row_count"),
        n_pairs(Y, P).alias("n_pairs"),
        mean_absolute_error(Y, P).alias("mae"),
        mean_absolute_percentage_error(Y, P).alias("mape"),
        r2_score(Y, P).alias("r2"),
    )


def _start(spark: SparkSession, ws: Workspace, log_stream: DataFrame, trigger: dict, state_partitions: int | None):
    """Start the query; ``state_partitions`` sets its state-store partition count on first start.

    That count (``spark.sql.shuffle.partitions``) and the kind of state store are read when a
    stateful query first starts and are then fixed by its checkpoint, so they are set only
    around ``start`` and the session's values are restored.
    """
    ws.checkpoint_dir()
    writer = (daily_quality(log_stream).writeStream.outputMode("complete")
              .foreachBatch(lambda batch, batch_id: ws.overwrite(batch, DAILY) and None)
              .option("checkpointLocation", ws.path("_streams", "monitor")).trigger(**trigger))
    settings = dict(STATE_STORE)
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_monitor(spark: SparkSession, ws: Workspace, log_stream: DataFrame, trigger: dict | None = None,
                state_partitions: int | None = None) -> DataFrame:
    """Apply every available micro-batch of the log and return the aggregate table."""
    query = _start(spark, ws, log_stream, trigger or {"availableNow": True}, state_partitions)
    query.awaitTermination()
    return ws.read(DAILY)


def start_monitor(spark: SparkSession, ws: Workspace, log_stream: DataFrame, interval: str = REFRESH_INTERVAL,
                  state_partitions: int | None = None):
    """Start the monitor as a long-running query that refreshes every ``interval``; returns the query."""
    return _start(spark, ws, log_stream, {"processingTime": interval}, state_partitions)


def monitor_stream(spark: SparkSession, tables_dir: str, landing_dir: str,
                   state_partitions: int | None = None) -> DataFrame:
    """Keep the daily quality table of an input folder current from log files landing in ``landing_dir``."""
    ws = Workspace.for_input(spark, tables_dir)
    return run_monitor(spark, ws, prediction_log_stream(spark, landing_dir), state_partitions=state_partitions)


MONITOR_STREAM_SQL = """
SELECT model_name, date_trunc('day', behavior_updated_at) AS window_start, count(*) AS row_count,
       count(*) FILTER (WHERE monthly_customer_value IS NOT NULL AND prediction IS NOT NULL) AS n_pairs,
       avg(abs(monthly_customer_value - prediction))
         FILTER (WHERE monthly_customer_value IS NOT NULL AND prediction IS NOT NULL) AS mae,
       avg(abs(monthly_customer_value - prediction) / greatest(abs(monthly_customer_value), 2.220446049250313e-16))
         FILTER (WHERE monthly_customer_value IS NOT NULL AND prediction IS NOT NULL) AS mape,
       CASE WHEN count(*) FILTER (WHERE monthly_customer_value IS NOT NULL AND prediction IS NOT NULL) < 2 THEN NULL
            WHEN min(monthly_customer_value) FILTER (WHERE prediction IS NOT NULL)
               = max(monthly_customer_value) FILTER (WHERE prediction IS NOT NULL)
              THEN CASE WHEN sum(power(monthly_customer_value - prediction, 2)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(power(monthly_customer_value - prediction, 2))
                   / (var_pop(monthly_customer_value) FILTER (WHERE prediction IS NOT NULL)
                      * count(*) FILTER (WHERE monthly_customer_value IS NOT NULL AND prediction IS NOT NULL)) END
         AS r2
FROM (SELECT DISTINCT * FROM prediction_log) WHERE behavior_updated_at IS NOT NULL
GROUP BY 1, 2
"""
