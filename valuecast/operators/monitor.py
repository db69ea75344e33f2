"""Monitoring of logged predictions: volume, accuracy, segments and drift.

Windows are tumbling, half-open days of a timestamp column. Drift compares
each window's distribution of a column with a baseline profile; the profile
is small (features times bins, or features times categories) and is joined
to the per-window counts, never crossed with the windows: categories a window
lacks contribute a per-feature constant, computed once from the profile.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuecast.functions.columns import day_start, ntz_literal
from valuecast.functions.metrics import (
    js_absent_term,
    js_term,
    n_excluded,
    n_pairs,
    psi_absent_term,
    psi_term,
    regression_metrics,
)

NUM_BINS = 10
UNDERFLOW_BIN = -1
OVERFLOW_BIN = NUM_BINS
NULL_BIN = NUM_BINS + 1
ALL_BINS = list(range(-1, NUM_BINS + 2))

NUMERIC_DRIFT_FEATURES = ["prediction", "annual_income", "avg_order_value", "purchase_frequency", "age"]
CATEGORICAL_DRIFT_FEATURES = ["gender", "loyalty_tier"]


def once_per_id(df: DataFrame, id_col: str = "prediction_id") -> DataFrame:
    """One row per id; copies of an id are identical, so any copy will do."""
    return df.dropDuplicates([id_col])


def model_log(log: DataFrame, model_name: str) -> DataFrame:
    """The log rows of one model, copies included (the filter reaches the scan)."""
    return log.where(F.col("model_name") == F.lit(model_name))


def model_rows(log: DataFrame, model_name: str) -> DataFrame:
    """The deduplicated log rows of one model."""
    return once_per_id(model_log(log, model_name))


def first_scoring_day(rows: DataFrame, ts: str = "scored_at"):
    """The earliest calendar date of ``ts`` (a single value)."""
    return rows.agg(F.min(F.to_date(ts)).alias("d")).first()["d"]


def baseline_rows(rows: DataFrame, ts: str = "scored_at", id_col: str | None = "prediction_id") -> DataFrame:
    """Rows scored on the earliest scoring date, once per id: the drift baseline.

    Pass the log rows before deduplication: the day is a range on the raw
    timestamp, so the filter reaches the Parquet scan, and only that day's
    rows are deduplicated (copies are identical, so filtering first is exact).
    """
    day = first_scoring_day(rows, ts)
    if day is None:
        return rows.limit(0)
    start = dt.datetime(day.year, day.month, day.day)
    one_day = rows.where((F.col(ts) >= ntz_literal(start)) & (F.col(ts) < ntz_literal(start + dt.timedelta(days=1))))
    return one_day if id_col is None else once_per_id(one_day, id_col)


def with_day_window(rows: DataFrame, ts: str = "behavior_updated_at", keep_null: bool = False) -> DataFrame:
    out = rows.withColumn("window_start", day_start(ts))
    return out if keep_null else out.where(F.col(ts).isNotNull())


def window_stats(rows: DataFrame, ts: str = "behavior_updated_at") -> DataFrame:
    """Rows, distinct customers, NULL counts and mean prediction per day window.

    Rows with a NULL timestamp form one extra group with NULL window bounds.
    """
    w = with_day_window(rows, ts, keep_null=True)
    return w.groupBy("window_start").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.countDistinct("customer_id").cast("long").alias("distinct_customers"),
        F.count(F.when(F.col("prediction").isNull(), 1)).cast("long").alias("null_predictions"),
        F.count(F.when(F.col("monthly_customer_value").isNull(), 1)).cast("long").alias("null_actuals"),
        F.avg("prediction").alias("mean_prediction"),
    ).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
        "row_count", "distinct_customers", "null_predictions", "null_actuals", "mean_prediction",
    )


def performance(rows: DataFrame, ts: str = "behavior_updated_at", y: str = "monthly_customer_value", p: str = "prediction") -> DataFrame:
    """Pairs, exclusions, MAE, MAPE and R² per day window."""
    return with_day_window(rows, ts).groupBy("window_start").agg(
        n_pairs(y, p).alias("n_pairs"),
        n_excluded(y, p).alias("n_excluded"),
        *regression_metrics(y, p),
    )


def segment_performance(rows: DataFrame, segments: Sequence[str] = ("gender",), ts: str = "behavior_updated_at",
                        y: str = "monthly_customer_value", p: str = "prediction") -> DataFrame:
    """Accuracy per day window overall ('all') and per exact value of each segment column.

    Grouping sets yield all levels in one aggregation; ``grouping`` tells a column that a
    level does not use from one whose value is NULL.
    """
    sets = [["window_start"], *[["window_start", s] for s in segments]]
    agg = with_day_window(rows, ts).groupingSets(sets, "window_start", *segments).agg(
        *[F.grouping(s).alias(f"_unused{i}") for i, s in enumerate(segments)],
        F.count(F.lit(1)).cast("long").alias("row_count"),
        n_pairs(y, p).alias("n_pairs"),
        *regression_metrics(y, p),
    )
    used = [F.col(f"_unused{i}") == 0 for i in range(len(segments))]
    return agg.select(
        "window_start",
        F.coalesce(*[F.when(u, F.lit(s)) for u, s in zip(used, segments)], F.lit("all")).alias("segment_column"),
        F.coalesce(*[F.when(u, F.col(s).cast("string")) for u, s in zip(used, segments)], F.lit(None).cast("string"))
        .alias("segment_value"),
        "row_count", "n_pairs", "mae", "mape", "r2",
    )


def segment_accuracy(rows: DataFrame, segments: Sequence[str], version: str = "model_version",
                     y: str = "monthly_customer_value", p: str = "prediction") -> DataFrame:
    """Accuracy per model version: overall, per value of each segment column, and per combination of all.

    ``level`` names the columns a row is about, joined by '+', or 'all'; the others are NULL.
    ``mae_ratio`` compares the error with the version's overall one. Values are compared
    exactly, and NULL is a segment of its own.
    """
    levels = [[], *[[s] for s in segments], *([list(segments)] if len(segments) > 1 else [])]
    agg = rows.groupingSets([[version, *level] for level in levels], version, *segments).agg(
        F.concat_ws("+", *[F.when(F.grouping(s) == 0, F.lit(s)) for s in segments]).alias("_level"),
        F.count(F.lit(1)).cast("long").alias("row_count"),
        n_pairs(y, p).alias("n_pairs"),
        *regression_metrics(y, p),
    )
    overall = F.max(F.when(F.col("_level") == "", F.col("mae"))).over(Window.partitionBy(version))
    return agg.select(
        version, F.when(F.col("_level") == "", "all").otherwise(F.col("_level")).alias("level"), *segments,
        "row_count", "n_pairs", "mae", "mape", "r2", F.when(overall != 0, F.col("mae") / overall).alias("mae_ratio"),
    )


# Numeric profiles -----------------------------------------------------------

def numeric_ranges(baseline: DataFrame, features: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Baseline minimum and maximum of each feature (a fitted statistic, two numbers per feature)."""
    row = baseline.agg(
        *[F.min(F.col(f).cast("double")).alias(f"{f}__lo") for f in features],
        *[F.max(F.col(f).cast("double")).alias(f"{f}__hi") for f in features],
    ).first()
    return {f: (row[f"{f}__lo"], row[f"{f}__hi"]) for f in features}


def bin_of(value, lo: float | None, hi: float | None):
    """Bin of a value: 0-9 equal widths over [lo, hi] with hi in bin 9, -1 below, 10 above, 11 NULL."""
    v = F.col(value).cast("double") if isinstance(value, str) else value
    if lo is None or hi is None:
        inner = F.lit(OVERFLOW_BIN)
    else:
        width = (hi - lo) / NUM_BINS
        raw = F.floor((v - F.lit(lo)) / F.lit(width)).cast("long") if width > 0 else F.lit(NUM_BINS - 1)
        inner = F.least(raw, F.lit(NUM_BINS - 1))
        inner = (
            F.when(v < F.lit(lo), F.lit(UNDERFLOW_BIN))
            .when(v > F.lit(hi), F.lit(OVERFLOW_BIN))
            .when(v == F.lit(hi), F.lit(NUM_BINS - 1))
            .otherwise(inner)
        )
    return F.when(v.isNull(), F.lit(NULL_BIN)).otherwise(inner).cast("long")


def _long_values(rows: DataFrame, features: Sequence[str], ranges, group_cols: Sequence[str]) -> DataFrame:
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(f).alias("feature"), bin_of(f, *ranges[f]).alias("bin"), F.col(f).cast("double").alias("value"))
            for f in features
        ])
    ).alias("_v")
    return rows.select(*group_cols, stacked).select(*group_cols, "_v.feature", "_v.bin", "_v.value")


def baseline_profile(spark: SparkSession, baseline: DataFrame, features: Sequence[str] = NUMERIC_DRIFT_FEATURES,
                     ranges=None) -> DataFrame:
    """Count and share of baseline rows in each of the 13 bins of each feature, empty bins included."""
    ranges = ranges or numeric_ranges(baseline, features)
    counts = _long_values(baseline, features, ranges, []).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("baseline_count")
    )
    total = F.sum("baseline_count").over(Window.partitionBy("feature"))
    grid = spark.createDataFrame(
        [(f, b) for f in features for b in ALL_BINS], "feature string, bin long"
    )
    profile = grid.join(F.broadcast(counts), ["feature", "bin"], "left").fillna(0, subset=["baseline_count"])
    return profile.select(
        "feature", "bin",
        F.col("baseline_count").cast("long").alias("baseline_count"),
        F.coalesce(F.try_divide(F.col("baseline_count").cast("double"), total), F.lit(0.0)).alias("baseline_share"),
    )


def drift_from_counts(counts: DataFrame, profile: DataFrame, group_cols: Sequence[str], cat: str) -> DataFrame:
    """PSI and Jensen-Shannon divergence per group and feature.

    ``counts`` holds (group_cols, feature, cat, n) for the categories a group
    holds; ``profile`` holds (feature, cat, baseline_share). The sums over
    categories missing from a group are the per-feature sums of the absent
    terms minus those of the categories the group does hold.
    """
    g = list(group_cols)
    totals = F.sum("n").over(Window.partitionBy(*g, "feature"))
    shares = counts.withColumn("c", F.col("n") / totals)
    b = F.coalesce(F.col("baseline_share"), F.lit(0.0))
    # Null-safe match on the category, as NULL is its own category.
    prof = profile.select(F.col("feature").alias("_pf"), F.col(cat).alias("_pc"), "baseline_share")
    joined = shares.join(prof, (shares["feature"] == prof["_pf"]) & shares[cat].eqNullSafe(prof["_pc"]), "left")
    per = joined.groupBy(*g, "feature").agg(
        F.sum(psi_term(F.col("c"), b) - psi_absent_term(b)).alias("_psi_present"),
        F.sum(js_term(F.col("c"), b) - js_absent_term(b)).alias("_js_present"),
    )
    absent = profile.groupBy(F.col("feature").alias("_af")).agg(
        F.sum(psi_absent_term(F.col("baseline_share"))).alias("_psi_absent"),
        F.sum(js_absent_term(F.col("baseline_share"))).alias("_js_absent"),
    )
    out = per.join(absent, per["feature"] == absent["_af"], "left")
    return out.select(
        *g, "feature",
        (F.col("_psi_present") + F.coalesce(F.col("_psi_absent"), F.lit(0.0))).alias("psi"),
        (F.col("_js_present") + F.coalesce(F.col("_js_absent"), F.lit(0.0))).alias("js_divergence"),
    )


def numeric_drift(spark: SparkSession, current: DataFrame, baseline: DataFrame,
                  features: Sequence[str] = NUMERIC_DRIFT_FEATURES, ts: str = "behavior_updated_at") -> DataFrame:
    """PSI, Jensen-Shannon divergence and mean shift per day window and numeric feature."""
    ranges = numeric_ranges(baseline, features)
    # Features x 13 bins: a proven bound, so the profile is brought in once and broadcast.
    profile = small_copy(spark, baseline_profile(spark, baseline, features, ranges))
    values = _long_values(with_day_window(current, ts), features, ranges, ["window_start"])
    counts = values.groupBy("window_start", "feature", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("_sum"), F.count("value").alias("_cnt")
    )
    # The profile has features x 13 rows: a proven bound, so it is broadcast.
    drift = drift_from_counts(counts.select("window_start", "feature", "bin", "n"), F.broadcast(profile), ["window_start"], "bin")
    means = counts.groupBy("window_start", "feature").agg((F.sum("_sum") / F.sum("_cnt")).alias("mean_current"))
    base_means = small_copy(spark, _long_values(baseline, features, ranges, []).groupBy("feature").agg(
        F.avg("value").alias("mean_baseline")))
    out = drift.join(means, ["window_start", "feature"]).join(F.broadcast(base_means), ["feature"], "left")
    return out.select(
        "window_start", "feature", "psi", "js_divergence", "mean_current", "mean_baseline",
        (F.col("mean_current") - F.col("mean_baseline")).alias("mean_shift"),
    )


def categorical_profile(baseline: DataFrame, features: Sequence[str] = CATEGORICAL_DRIFT_FEATURES) -> DataFrame:
    """Share of each exact category (NULL included) of each feature in the baseline."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category")) for f in features
    ])).alias("_v")
    counts = baseline.select(stacked).select("_v.feature", "_v.category").groupBy("feature", "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("feature"))
    return counts.select("feature", "category", F.col("n").cast("long").alias("baseline_count"),
                         (F.col("n") / total).alias("baseline_share"))


def categorical_drift(current: DataFrame, baseline: DataFrame,
                      features: Sequence[str] = CATEGORICAL_DRIFT_FEATURES, ts: str = "behavior_updated_at") -> DataFrame:
    """PSI and Jensen-Shannon divergence of category shares per day window and feature."""
    profile = categorical_profile(baseline, features)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category")) for f in features
    ])).alias("_v")
    counts = (
        with_day_window(current, ts)
        .select("window_start", stacked)
        .select("window_start", "_v.feature", "_v.category")
        .groupBy("window_start", "feature", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return drift_from_counts(counts, profile, ["window_start"], "category")


def small_copy(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A local copy of a result with a proven size bound, so later stages do not recompute it."""
    return spark.createDataFrame(df.collect(), df.schema)
