"""Monitoring jobs over the prediction log: accuracy, volume, labels, staleness and drift.

Every job counts a retried write once (one row per ``prediction_id``). Day
windows are half-open days of ``behavior_updated_at`` unless a job groups by
scoring date.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.config import MAIN_MODEL
from valuecast.functions.metrics import (
    mean_absolute_error,
    mean_absolute_percentage_error,
    n_excluded,
    n_pairs,
    r2_score,
)
from valuecast.operators import monitor as m
from valuecast.plans.reports import report
from valuecast.sources.tables import read_table
from valuecast.sources.workspace import Workspace

Y, P = "monthly_customer_value", "prediction"
BASELINE_TABLE = "prediction_baseline"
HOURS = 3_600_000_000.0


def _log(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log", columns)


def _main(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return m.model_rows(_log(spark, tables_dir, columns), MAIN_MODEL)


def _main_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main model's log rows before deduplication, for the baseline day."""
    return m.model_log(_log(spark, tables_dir), MAIN_MODEL)


# Per model version ------------------------------------------------------------

def _per_version(spark: SparkSession, tables_dir: str, *aggs) -> DataFrame:
    cols = ["prediction_id", "model_name", "model_version", Y, P]
    return m.once_per_id(_log(spark, tables_dir, cols)).groupBy("model_name", "model_version").agg(*aggs)


def metric_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error of logged predictions per model version."""
    return _per_version(spark, tables_dir, n_pairs(Y, P).alias("n_pairs"), n_excluded(Y, P).alias("n_excluded"),
                        mean_absolute_error(Y, P).alias("mean_absolute_error"))


def metric_mape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute percentage error (a fraction) per model version."""
    return _per_version(spark, tables_dir, n_pairs(Y, P).alias("n_pairs"),
                        mean_absolute_percentage_error(Y, P).alias("mean_absolute_percentage_error"))


def metric_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient of determination per model version."""
    return _per_version(spark, tables_dir, n_pairs(Y, P).alias("n_pairs"), r2_score(Y, P).alias("r2_score"))


_DEDUP = "(SELECT DISTINCT * FROM prediction_log)"
_PAIRS = "monthly_customer_value IS NOT NULL AND prediction IS NOT NULL"
_ABS = "abs(monthly_customer_value - prediction)"
_APE = f"{_ABS} / greatest(abs(monthly_customer_value), 2.220446049250313e-16)"


def _r2_sql(alias: str, partition: str) -> str:
    return f"""
  CASE WHEN count(*) FILTER (WHERE {_PAIRS}) < 2 THEN NULL
       WHEN min(monthly_customer_value) FILTER (WHERE {_PAIRS}) = max(monthly_customer_value) FILTER (WHERE {_PAIRS})
         THEN CASE WHEN sum(power(monthly_customer_value - prediction, 2)) FILTER (WHERE {_PAIRS}) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(power(monthly_customer_value - prediction, 2)) FILTER (WHERE {_PAIRS})
              / (var_pop(monthly_customer_value) FILTER (WHERE {_PAIRS}) * count(*) FILTER (WHERE {_PAIRS})) END AS {alias}"""


METRIC_MAE_SQL = f"""
SELECT model_name, model_version, count(*) FILTER (WHERE {_PAIRS}) AS n_pairs,
       count(*) FILTER (WHERE NOT ({_PAIRS})) AS n_excluded, avg({_ABS}) FILTER (WHERE {_PAIRS}) AS mean_absolute_error
FROM {_DEDUP} GROUP BY 1, 2
"""
METRIC_MAPE_SQL = f"""
SELECT model_name, model_version, count(*) FILTER (WHERE {_PAIRS}) AS n_pairs,
       avg({_APE}) FILTER (WHERE {_PAIRS}) AS mean_absolute_percentage_error
FROM {_DEDUP} GROUP BY 1, 2
"""
METRIC_R2_SQL = f"""
SELECT model_name, model_version, count(*) FILTER (WHERE {_PAIRS}) AS n_pairs, {_r2_sql("r2_score", "")}
FROM {_DEDUP} GROUP BY 1, 2
"""


# Baseline ---------------------------------------------------------------------

def baseline_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main model's first scoring day, frozen once as the drift baseline.

    The baseline table is written only if it does not exist; an existing
    baseline is returned unchanged.
    """
    ws = Workspace.for_input(spark, tables_dir)
    existing = ws.read_if_exists(BASELINE_TABLE)
    if existing is None:
        ws.write_once(m.baseline_rows(_main_log(spark, tables_dir)), BASELINE_TABLE)
        existing = ws.read(BASELINE_TABLE)
    return existing


_MAIN = f"(SELECT DISTINCT * FROM prediction_log WHERE model_name = '{MAIN_MODEL}')"
_BASE = f"(SELECT * FROM {_MAIN} WHERE CAST(scored_at AS DATE) = (SELECT min(CAST(scored_at AS DATE)) FROM {_MAIN}))"
BASELINE_SNAPSHOT_SQL = f"SELECT * FROM {_BASE}"


# Day windows -------------------------------------------------------------------

def monitor_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume profile of the main model's predictions."""
    return m.window_stats(_main(spark, tables_dir, ["prediction_id", "model_name", "customer_id",
                                                    "behavior_updated_at", P, Y]))


MONITOR_WINDOW_STATS_SQL = f"""
SELECT date_trunc('day', behavior_updated_at) AS window_start,
       date_trunc('day', behavior_updated_at) + INTERVAL 1 DAY AS window_end,
       count(*) AS row_count, count(DISTINCT customer_id) AS distinct_customers,
       count(*) FILTER (WHERE prediction IS NULL) AS null_predictions,
       count(*) FILTER (WHERE monthly_customer_value IS NULL) AS null_actuals, avg(prediction) AS mean_prediction
FROM {_MAIN} GROUP BY 1, 2
"""


def monitor_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily accuracy of the main model."""
    return m.performance(_main(spark, tables_dir, ["prediction_id", "model_name", "behavior_updated_at", P, Y]))


MONITOR_PERFORMANCE_SQL = f"""
SELECT date_trunc('day', behavior_updated_at) AS window_start, count(*) FILTER (WHERE {_PAIRS}) AS n_pairs,
       count(*) FILTER (WHERE NOT ({_PAIRS})) AS n_excluded, avg({_ABS}) FILTER (WHERE {_PAIRS}) AS mae,
       avg({_APE}) FILTER (WHERE {_PAIRS}) AS mape, {_r2_sql("r2", "")}
FROM {_MAIN} WHERE behavior_updated_at IS NOT NULL GROUP BY 1
"""


def monitor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily accuracy of the main model overall and per exact gender value."""
    rows = _main(spark, tables_dir, ["prediction_id", "model_name", "behavior_updated_at", "gender", P, Y])
    return m.segment_performance(rows, ["gender"])


MONITOR_SEGMENTS_SQL = f"""
SELECT date_trunc('day', behavior_updated_at) AS window_start, 'all' AS segment_column,
       CAST(NULL AS VARCHAR) AS segment_value, count(*) AS row_count, count(*) FILTER (WHERE {_PAIRS}) AS n_pairs,
       avg({_ABS}) FILTER (WHERE {_PAIRS}) AS mae, avg({_APE}) FILTER (WHERE {_PAIRS}) AS mape, {_r2_sql("r2", "")}
FROM {_MAIN} WHERE behavior_updated_at IS NOT NULL GROUP BY 1
UNION ALL
SELECT date_trunc('day', behavior_updated_at), 'gender', gender, count(*), count(*) FILTER (WHERE {_PAIRS}),
       avg({_ABS}) FILTER (WHERE {_PAIRS}), avg({_APE}) FILTER (WHERE {_PAIRS}), {_r2_sql("r2", "")}
FROM {_MAIN} WHERE behavior_updated_at IS NOT NULL GROUP BY 1, 3
"""


def segment_accuracy_report(spark: SparkSession, tables_dir: str,
                            segments: Sequence[str] = ("gender", "loyalty_tier")) -> DataFrame:
    """Where each version of the main model is weak: accuracy per segment against the version's own average."""
    rows = _main(spark, tables_dir, ["prediction_id", "model_name", "model_version", *segments, P, Y])
    return m.segment_accuracy(rows, segments)


def _segment_accuracy_sql(level: str, gender: str, tier: str) -> str:
    keys = ", ".join(["model_version", *[c for c in (gender, tier) if c != "CAST(NULL AS VARCHAR)"]])
    return f"""
SELECT model_version, '{level}' AS level, {gender} AS gender, {tier} AS loyalty_tier, count(*) AS row_count,
       count(*) FILTER (WHERE {_PAIRS}) AS n_pairs, avg({_ABS}) FILTER (WHERE {_PAIRS}) AS mae,
       avg({_APE}) FILTER (WHERE {_PAIRS}) AS mape, {_r2_sql("r2", "")}
FROM {_MAIN} GROUP BY {keys}"""


_NO_SEGMENT = "CAST(NULL AS VARCHAR)"
SEGMENT_ACCURACY_REPORT_SQL = f"""
WITH s AS ({" UNION ALL ".join([
    _segment_accuracy_sql("all", _NO_SEGMENT, _NO_SEGMENT),
    _segment_accuracy_sql("gender", "gender", _NO_SEGMENT),
    _segment_accuracy_sql("loyalty_tier", _NO_SEGMENT, "loyalty_tier"),
    _segment_accuracy_sql("gender+loyalty_tier", "gender", "loyalty_tier"),
])})
SELECT s.*, s.mae / nullif(a.mae, 0) AS mae_ratio
FROM s JOIN (SELECT model_version, mae FROM s WHERE level = 'all') a USING (model_version)
"""


BASELINE_PROFILE_TABLE = "prediction_baseline_profile"


def monitor_baseline_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram profile of the baseline's numeric columns, stored once beside the baseline.

    Later runs read the stored profile; it is built from the stored baseline
    when one exists, else from the main model's first scoring day.
    """
    ws = Workspace.for_input(spark, tables_dir)
    stored = ws.read_if_exists(BASELINE_PROFILE_TABLE)
    if stored is not None:
        return stored
    baseline = ws.read_if_exists(BASELINE_TABLE)
    if baseline is None:
        baseline = m.baseline_rows(_main_log(spark, tables_dir))
    ws.write_once(m.baseline_profile(spark, baseline), BASELINE_PROFILE_TABLE)
    return ws.read(BASELINE_PROFILE_TABLE)


def _profile_sql() -> str:
    parts = []
    for f in m.NUMERIC_DRIFT_FEATURES:
        parts.append(f"""
SELECT '{f}' AS feature, b.bin, count(v) AS baseline_count
FROM (SELECT unnest(range(-1, 12)) AS bin) b LEFT JOIN (
  SELECT CASE WHEN x IS NULL THEN 11 WHEN x < lo THEN -1 WHEN x > hi THEN 10 WHEN x = hi THEN 9
              WHEN hi = lo THEN 9 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS BIGINT), 9) END AS bin, 1 AS v
  FROM (SELECT CAST({f} AS DOUBLE) AS x, min(CAST({f} AS DOUBLE)) OVER () AS lo, max(CAST({f} AS DOUBLE)) OVER () AS hi
        FROM {_BASE})
) t ON t.bin = b.bin GROUP BY b.bin""")
    union = " UNION ALL ".join(parts)
    return f"""
SELECT feature, bin, baseline_count, baseline_count / sum(baseline_count) OVER (PARTITION BY feature) AS baseline_share
FROM ({union})
"""


MONITOR_BASELINE_PROFILE_SQL = _profile_sql()


def monitor_drift_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily PSI, Jensen-Shannon divergence and mean shift of numeric features from the baseline."""
    return m.numeric_drift(spark, _main(spark, tables_dir), m.baseline_rows(_main_log(spark, tables_dir)))


def _numeric_drift_sql(features: list[str]) -> str:
    """Reference SQL of numeric drift: the full window x bin grid, shares, PSI, JS divergence, means."""
    cur = " UNION ALL ".join(
        f"SELECT date_trunc('day', behavior_updated_at) AS window_start, '{f}' AS feature, CAST({f} AS DOUBLE) AS v "
        f"FROM {_MAIN} WHERE behavior_updated_at IS NOT NULL" for f in features)
    base = " UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS v FROM {_BASE}" for f in features)
    bin_case = ("CASE WHEN v IS NULL THEN 11 WHEN v < lo THEN -1 WHEN v > hi THEN 10 WHEN v = hi THEN 9 "
                "WHEN hi = lo THEN 9 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 10)) AS BIGINT), 9) END")
    return f"""
WITH lc AS ({cur}), lb AS ({base}),
rng AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM lb GROUP BY feature),
bc_rows AS (SELECT lc.window_start, lc.feature, lc.v, {bin_case} AS bin FROM lc JOIN rng USING (feature)),
bb_rows AS (SELECT lb.feature, lb.v, {bin_case} AS bin FROM lb JOIN rng USING (feature)),
cc AS (SELECT window_start, feature, bin, count(*) AS n FROM bc_rows GROUP BY ALL),
ct AS (SELECT window_start, feature, count(*) AS t, avg(v) AS mean_current FROM bc_rows GROUP BY ALL),
bc AS (SELECT feature, bin, count(*) AS n FROM bb_rows GROUP BY ALL),
bt AS (SELECT feature, count(*) AS t, avg(v) AS mean_baseline FROM bb_rows GROUP BY ALL),
grid AS (SELECT window_start, feature, unnest(range(-1, 12)) AS bin FROM ct),
sh AS (
  SELECT g.window_start, g.feature, coalesce(cc.n, 0) / ct.t AS c, coalesce(bc.n, 0) / bt.t AS b,
         ct.mean_current, bt.mean_baseline
  FROM grid g JOIN ct USING (window_start, feature) JOIN bt USING (feature)
  LEFT JOIN cc USING (window_start, feature, bin) LEFT JOIN bc USING (feature, bin)
)
SELECT window_start, feature,
       sum((greatest(c, 1e-6) - greatest(b, 1e-6)) * ln(greatest(c, 1e-6) / greatest(b, 1e-6))) AS psi,
       sum(CASE WHEN c > 0 THEN 0.5 * c * log2(c / ((c + b) / 2)) ELSE 0 END
         + CASE WHEN b > 0 THEN 0.5 * b * log2(b / ((c + b) / 2)) ELSE 0 END) AS js_divergence,
       any_value(mean_current) AS mean_current, any_value(mean_baseline) AS mean_baseline,
       any_value(mean_current) - any_value(mean_baseline) AS mean_shift
FROM sh GROUP BY window_start, feature
"""


def _categorical_drift_sql(features: list[str]) -> str:
    """Reference SQL of categorical drift over the union of window and baseline categories."""
    cur = " UNION ALL ".join(
        f"SELECT date_trunc('day', behavior_updated_at) AS window_start, '{f}' AS feature, "
        f"CAST({f} AS VARCHAR) AS category FROM {_MAIN} WHERE behavior_updated_at IS NOT NULL" for f in features)
    base = " UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS category FROM {_BASE}"
                              for f in features)
    return f"""
WITH lc AS ({cur}), lb AS ({base}),
cc AS (SELECT window_start, feature, category, count(*) AS n FROM lc GROUP BY ALL),
ct AS (SELECT window_start, feature, count(*) AS t FROM lc GROUP BY ALL),
bc AS (SELECT feature, category, count(*) AS n FROM lb GROUP BY ALL),
bt AS (SELECT feature, count(*) AS t FROM lb GROUP BY ALL),
grid AS (SELECT window_start, feature, category FROM cc
         UNION SELECT ct.window_start, ct.feature, bc.category FROM ct JOIN bc USING (feature)),
sh AS (
  SELECT g.window_start, g.feature, coalesce(cc.n, 0) / ct.t AS c, coalesce(bc.n, 0) / bt.t AS b
  FROM grid g JOIN ct USING (window_start, feature) JOIN bt USING (feature)
  LEFT JOIN cc ON cc.window_start = g.window_start AND cc.feature = g.feature
              AND cc.category IS NOT DISTINCT FROM g.category
  LEFT JOIN bc ON bc.feature = g.feature AND bc.category IS NOT DISTINCT FROM g.category
)
SELECT window_start, feature,
       sum((greatest(c, 1e-6) - greatest(b, 1e-6)) * ln(greatest(c, 1e-6) / greatest(b, 1e-6))) AS psi,
       sum(CASE WHEN c > 0 THEN 0.5 * c * log2(c / ((c + b) / 2)) ELSE 0 END
         + CASE WHEN b > 0 THEN 0.5 * b * log2(b / ((c + b) / 2)) ELSE 0 END) AS js_divergence
FROM sh GROUP BY window_start, feature
"""


MONITOR_DRIFT_NUMERIC_SQL = _numeric_drift_sql(m.NUMERIC_DRIFT_FEATURES)
MONITOR_DRIFT_CATEGORICAL_SQL = _categorical_drift_sql(m.CATEGORICAL_DRIFT_FEATURES)


# Every numeric column the prediction log carries, prediction included.
LOGGED_NUMERIC_FEATURES = [
    "prediction", "age", "annual_income", "tenure_months", "avg_order_value", "purchase_frequency",
    "return_rate", "total_orders", "days_since_last_purchase",
]


def monitor_drift_all_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily drift of every logged numeric feature and the prediction from the baseline.

    Same bins and measures as the five-feature drift job, over all nine
    numeric columns the log carries, so an input shift shows up before
    actuals arrive.
    """
    return m.numeric_drift(spark, _main(spark, tables_dir), m.baseline_rows(_main_log(spark, tables_dir)),
                           LOGGED_NUMERIC_FEATURES)


MONITOR_DRIFT_ALL_FEATURES_SQL = _numeric_drift_sql(LOGGED_NUMERIC_FEATURES)


def monitor_drift_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily PSI and Jensen-Shannon divergence of gender and loyalty tier shares from the baseline."""
    return m.categorical_drift(_main(spark, tables_dir), m.baseline_rows(_main_log(spark, tables_dir)))


# Per scoring date ----------------------------------------------------------------

def model_version_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of each model version per calendar month of scoring."""
    rows = m.once_per_id(_log(spark, tables_dir, ["prediction_id", "model_name", "model_version", "scored_at", Y, P]))
    return rows.groupBy("model_name", "model_version", F.trunc(F.to_date("scored_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"), n_pairs(Y, P).alias("n_pairs"),
        mean_absolute_error(Y, P).alias("mae"), mean_absolute_percentage_error(Y, P).alias("mape"),
    )


MODEL_VERSION_MONTHLY_SQL = f"""
SELECT model_name, model_version, CAST(date_trunc('month', scored_at) AS DATE) AS month, count(*) AS row_count,
       count(*) FILTER (WHERE {_PAIRS}) AS n_pairs, avg({_ABS}) FILTER (WHERE {_PAIRS}) AS mae,
       avg({_APE}) FILTER (WHERE {_PAIRS}) AS mape
FROM {_DEDUP} GROUP BY 1, 2, 3
"""

QUANTILE_ACCURACY = 10_000


def prediction_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile of the main model's predictions.

    ``percentile_approx`` keeps a bounded sketch per group, so a day of any
    size is summarised in fixed memory; its rank error is 1/10000 of n.
    """
    rows = _main(spark, tables_dir, ["prediction_id", "model_name", "scored_at", P]).where(F.col(P).isNotNull())
    q = F.percentile_approx(P, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy(F.to_date("scored_at").alias("scored_date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("scored_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per model and scoring date (HyperLogLog++, 1% error)."""
    rows = _log(spark, tables_dir, ["model_name", "scored_at", "customer_id"])
    return rows.groupBy("model_name", F.to_date("scored_at").alias("scored_date")).agg(
        F.approx_count_distinct("customer_id", 0.01).cast("long").alias("approx_customers")
    )


def label_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of logged predictions that have received their actual, per model and scoring date."""
    rows = m.once_per_id(_log(spark, tables_dir, ["prediction_id", "model_name", "scored_at", Y]))
    return rows.groupBy("model_name", F.to_date("scored_at").alias("scored_date")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count(Y).alias("with_actual"),
    ).withColumn("coverage", F.col("with_actual") / F.col("row_count"))


LABEL_COVERAGE_BY_DAY_SQL = f"""
SELECT model_name, CAST(scored_at AS DATE) AS scored_date, count(*) AS row_count,
       count(monthly_customer_value) AS with_actual, count(monthly_customer_value) / count(*) AS coverage
FROM {_DEDUP} GROUP BY 1, 2
"""


def feature_staleness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the scored features, in hours, per scoring date."""
    rows = m.once_per_id(_log(spark, tables_dir, ["prediction_id", "scored_at", "behavior_updated_at"]))
    lag = F.timestamp_diff("MICROSECOND", F.col("behavior_updated_at"), F.col("scored_at")) / F.lit(HOURS)
    return rows.groupBy(F.to_date("scored_at").alias("scored_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("behavior_updated_at").isNull(), 1)).alias("missing_timestamp"),
        F.avg(lag).alias("mean_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
        F.count(F.when(lag > 24, 1)).alias("stale_rows"),
    )


FEATURE_STALENESS_BY_DAY_SQL = f"""
SELECT CAST(scored_at AS DATE) AS scored_date, count(*) AS row_count,
       count(*) FILTER (WHERE behavior_updated_at IS NULL) AS missing_timestamp,
       avg((epoch_us(scored_at) - epoch_us(behavior_updated_at)) / 3600000000.0) AS mean_lag_hours,
       max((epoch_us(scored_at) - epoch_us(behavior_updated_at)) / 3600000000.0) AS max_lag_hours,
       count(*) FILTER (WHERE (epoch_us(scored_at) - epoch_us(behavior_updated_at)) / 3600000000.0 > 24) AS stale_rows
FROM {_DEDUP} GROUP BY 1
"""


# The monitoring job ---------------------------------------------------------------

def model_monitoring_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring job: daily volume, accuracy and prediction drift of the main model.

    Also stores the baseline profile, per-gender metrics and numeric and
    categorical drift per feature in the workspace.
    """
    ws = Workspace.for_input(spark, tables_dir)
    rows = _main(spark, tables_dir).cache()
    baseline = m.baseline_rows(_main_log(spark, tables_dir)).cache()
    # The four tables are independent: their jobs run side by side.
    writes = {
        "monitor_baseline_profile": lambda: m.baseline_profile(spark, baseline),
        "monitor_segments": lambda: m.segment_performance(rows, ["gender"]),
        "monitor_drift_numeric": lambda: m.numeric_drift(spark, rows, baseline),
        "monitor_drift_categorical": lambda: m.categorical_drift(rows, baseline),
    }
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        stored = dict(zip(writes, pool.map(lambda item: ws.overwrite(item[1](), item[0]), writes.items())))
    numeric = stored["monitor_drift_numeric"]
    perf = m.with_day_window(rows).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("row_count"),
        n_pairs(Y, P).alias("n_pairs"),
        mean_absolute_error(Y, P).alias("mae"),
        mean_absolute_percentage_error(Y, P).alias("mape"),
        r2_score(Y, P).alias("r2"),
    )
    psi = numeric.where(F.col("feature") == "prediction").select("window_start", F.col("psi").alias("prediction_psi"))
    out = ws.overwrite(perf.join(psi, "window_start", "left"), "monitor_daily")
    report(spark, ws, "model_monitoring_run", "windows", out.count())
    rows.unpersist()
    baseline.unpersist()
    return out.select("window_start", "row_count", "n_pairs", "mae", "mape", "r2", "prediction_psi")


MODEL_MONITORING_RUN_SQL = f"""
WITH perf AS (
  SELECT date_trunc('day', behavior_updated_at) AS window_start, count(*) AS row_count,
         count(*) FILTER (WHERE {_PAIRS}) AS n_pairs, avg({_ABS}) FILTER (WHERE {_PAIRS}) AS mae,
         avg({_APE}) FILTER (WHERE {_PAIRS}) AS mape, {_r2_sql("r2", "")}
  FROM {_MAIN} WHERE behavior_updated_at IS NOT NULL GROUP BY 1
),
drift AS ({_numeric_drift_sql(["prediction"])})
SELECT perf.window_start, row_count, n_pairs, mae, mape, r2, drift.psi AS prediction_psi
FROM perf LEFT JOIN drift USING (window_start)
"""
