"""Hourly refresh of the main model's daily monitor, reading only what arrived since the last one.

Counts and sums merge, so each refresh adds those of its new rows to the last state: sums of
errors per day and gender, a sketch of distinct customers, and histograms of every drift
feature. The state has days times genders rows, whatever the length of the log. Copies of a
prediction share its scoring day, so new ids are compared with those of the same days alone.

Rows arrive in the order of scoring. The first scoring day is the drift baseline; its rows are
kept, as its value ranges are known only when later days begin.

Every refresh writes folders under its own number. One that is repeated after a failure starts
from the state before it, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.config import MAIN_MODEL, MAPE_EPSILON
from valuecast.functions.columns import day_start
from valuecast.operators import monitor as m
from valuecast.sources.workspace import Workspace, written
from valuecast.streaming.monitor_stream import REFRESH_INTERVAL

Y, P = "monthly_customer_value", "prediction"
NUMBERS, TEXTS = m.NUMERIC_DRIFT_FEATURES, m.CATEGORICAL_DRIFT_FEATURES
# All that the monitor reads of the log.
KEPT = list(dict.fromkeys(["prediction_id", "day", "customer_id", "behavior_updated_at", "gender", Y, P, *NUMBERS, *TEXTS]))
SUMS = ["row_count", "n_pairs", "absolute", "relative", "squared", "y", "yy"]


def partial_quality(rows: DataFrame) -> DataFrame:
    """Mergeable counts, sums and a sketch of distinct customers per day window and gender."""
    paired = F.col(Y).isNotNull() & F.col(P).isNotNull()
    error, of_pairs = F.abs(F.col(Y) - F.col(P)), lambda value: F.coalesce(F.sum(F.when(paired, value)), F.lit(0.0))
    return rows.groupBy(day_start("behavior_updated_at").alias("window_start"), "gender").agg(
        F.count("*").alias("row_count"), F.count_if(paired).alias("n_pairs"), of_pairs(error).alias("absolute"),
        of_pairs(error / F.greatest(F.abs(F.col(Y)), F.lit(MAPE_EPSILON))).alias("relative"), of_pairs(error * error).alias("squared"),
        of_pairs(F.col(Y)).alias("y"), of_pairs(F.col(Y) * F.col(Y)).alias("yy"),
        F.min(F.when(paired, F.col(Y))).alias("least"), F.max(F.when(paired, F.col(Y))).alias("most"),
        F.hll_sketch_agg("customer_id").alias("customers"))


def merged_quality(partials: DataFrame, by: list[str]) -> DataFrame:
    return partials.groupBy(*by).agg(*[F.sum(c).alias(c) for c in SUMS], F.min("least").alias("least"), F.max("most").alias("most"),
                                     F.hll_union_agg("customers").alias("customers"))


def quality(partials: DataFrame, by: list[str]) -> DataFrame:
    """Volume and accuracy from merged partials."""
    n = F.col("n_pairs")
    r2 = F.when(n < 2, None).when(F.col("least") == F.col("most"), F.when(F.col("squared") == 0, 1.0).otherwise(0.0)).otherwise(
        1 - F.try_divide("squared", F.col("yy") - F.col("y") * F.col("y") / n))
    return merged_quality(partials, by).select(
        *by, "row_count", F.hll_sketch_estimate("customers").alias("distinct_customers"), "n_pairs",
        F.try_divide("absolute", n).alias("mae"), F.try_divide("relative", n).alias("mape"), r2.alias("r2"))


def partial_histogram(rows: DataFrame, ranges: dict) -> DataFrame:
    """Rows per day window, feature and category; numbers fall into bins of their baseline range."""
    found = [F.struct(F.lit(f).alias("feature"), m.bin_of(f, *ranges[f]).cast("string").alias("category")) for f in NUMBERS]
    found += [F.struct(F.lit(f).alias("feature"), F.col(f).alias("category")) for f in TEXTS]
    return rows.select(day_start("behavior_updated_at").alias("window_start"), F.inline(F.array(*found))).groupBy(
        "window_start", "feature", "category").agg(F.count("*").alias("n"))


class HourlyMonitor:
    """State and published tables of the monitor in one workspace."""

    def __init__(self, spark: SparkSession, ws: Workspace, model_name: str = MAIN_MODEL):
        self.spark, self.ws, self.model_name = spark, ws, model_name
        self.root = ws.path("hourly_monitor")

    def _write(self, df: DataFrame, kind: str, number: int) -> DataFrame:
        path = f"{self.root}/{kind}/refresh={number}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _before(self, kind: str, number: int) -> DataFrame | None:
        """Everything of a kind that earlier refreshes wrote."""
        path = f"{self.root}/{kind}"
        return self.spark.read.parquet(path).where(F.col("refresh") < number).drop("refresh") if self.ws.exists(path) else None

    def _state(self, kind: str, number: int) -> DataFrame | None:
        path = f"{self.root}/{kind}/refresh={number}"
        return self.spark.read.parquet(path) if number >= 0 else None

    def refresh(self, arrived: DataFrame, number: int) -> None:
        """Take in the rows that arrived since the refresh before."""
        log = m.model_log(arrived, self.model_name).withColumn("day", F.to_date("scored_at")).select(*KEPT)
        rows, known = m.once_per_id(log), self._before("ids", number)
        if known is not None:
            days = [r["day"] for r in log.select("day").distinct().collect()]
            rows = rows.join(known.where(F.col("day").isin(days)).select("prediction_id"), "prediction_id", "left_anti")
        rows = written(rows)
        # A later refresh reads only the days that it holds. Each day goes to few tasks, or every task would write a file per day.
        rows.select("prediction_id", "day").hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/ids/refresh={number}")

        earlier = self._before("baseline", number)
        first = (rows if earlier is None else earlier).agg(F.min("day")).first()[0]
        of_baseline = self._write(rows.where(F.col("day") == F.lit(first)), "baseline", number)
        baseline = of_baseline if earlier is None else earlier.unionByName(of_baseline)
        later = rows.where((F.col("day") != F.lit(first)) & F.col("behavior_updated_at").isNotNull())

        def merged(kind: str, partial: DataFrame, merge) -> DataFrame:
            state = self._state(kind, number - 1)
            return self._write(partial if state is None else merge(state.unionByName(partial)), kind, number)

        partials = merged("quality", partial_quality(rows.where("behavior_updated_at IS NOT NULL")),
                          lambda both: merged_quality(both, ["window_start", "gender"]))
        ranges = m.numeric_ranges(baseline, NUMBERS)
        cells = ["window_start", "feature", "category"]
        histogram = merged("histogram", partial_histogram(later, ranges), lambda both: both.groupBy(*cells).agg(F.sum("n").alias("n")))
        self._publish(partials, histogram, baseline, ranges)

    def _publish(self, partials: DataFrame, histogram: DataFrame, baseline: DataFrame, ranges: dict) -> None:
        counts = histogram.unionByName(partial_histogram(baseline.where("behavior_updated_at IS NOT NULL"), ranges)).groupBy(
            "window_start", "feature", "category").agg(F.sum("n").alias("n"))
        profile = partial_histogram(baseline, ranges).groupBy("feature", "category").agg(F.sum("n").alias("n"))
        total = baseline.count()
        profile = profile.select("feature", "category", (F.col("n") / F.lit(max(total, 1))).alias("baseline_share"))
        drift = self.ws.overwrite(m.drift_from_counts(counts, profile, ["window_start"], "category"), "hourly_monitor_drift")
        self.ws.overwrite(quality(partials, ["window_start", "gender"]), "hourly_monitor_by_gender")
        psi = drift.where("feature = 'prediction'").select("window_start", F.col("psi").alias("prediction_psi"))
        self.ws.overwrite(quality(partials, ["window_start"]).join(psi, "window_start", "left"), "hourly_monitor_daily")

    def start(self, log_stream: DataFrame, trigger: dict):
        self.ws.checkpoint_dir()
        return log_stream.writeStream.foreachBatch(self.refresh).option(
            "checkpointLocation", self.ws.path("_streams", "hourly_monitor")).trigger(**trigger).start()


def start_hourly_monitor(spark: SparkSession, ws: Workspace, log_stream: DataFrame, interval: str = REFRESH_INTERVAL):
    """Keep the monitor current as a long-running query; returns the query."""
    return HourlyMonitor(spark, ws).start(log_stream, {"processingTime": interval})


def hourly_monitor_refresh(spark: SparkSession, ws: Workspace, log_stream: DataFrame) -> DataFrame:
    """Take in everything that has arrived, refresh by refresh, and return the daily table.

    Also kept current: ``hourly_monitor_by_gender`` and ``hourly_monitor_drift`` (every model input).
    """
    HourlyMonitor(spark, ws).start(log_stream, {"availableNow": True}).awaitTermination()
    return ws.read("hourly_monitor_daily").select(
        "window_start", "row_count", "distinct_customers", "n_pairs", "mae", "mape", "r2", "prediction_psi")
