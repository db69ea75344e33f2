"""Modelling jobs: split, encoders, boosted-tree training and tuning, scoring and explanations.

Each job takes the session and the folder holding the input tables. Labelled
training rows are the point-in-time training set as of 2025-07-01 with a
non-null target; the validation part is the seeded md5 split (seed 42, 0.2).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuecast.config import (
    ENTITY_KEY,
    FEATURE_VIEW,
    FEATURE_VIEW_VERSION,
    FEATURES,
    MAIN_MODEL,
    NUM_TRIALS,
    NUMERIC_FEATURES,
    ORDINAL_FEATURES,
    SPLIT_SEED,
    TARGET,
    TEST_SIZE,
    TUNING_GRID,
    TUNING_METRIC,
    TUNING_MODE,
)
from valuecast.functions.columns import TWO_POW_32, seeded_hash32
from valuecast.operators.boosting import BoostParams, fit_boosted_trees
from valuecast.operators.encoders import (
    fit_categories,
    fit_ranges,
    ordinal,
    scaled,
    sentinel_pair,
    sentinels_for,
    unknown_categories,
)
from valuecast.operators.models import FittedModel, default_encoder, register_versions, registered_location
from valuecast.operators.registry import best_versions, live_version, record_promotions
from valuecast.operators.split import exact_split, hash_split
from valuecast.operators.trees import Ensemble, Tree, ensemble_expression, explain
from valuecast.operators.tuning import boost_params, draw_trials, label_mean, run_trials
from valuecast.plans.features import (
    FEATURE_VIEW_COLUMNS,
    LABELLED_TRAINING_ROWS_SQL,
    FEATURE_VIEW_SQL,
    feature_rows,
    labelled_rows,
    latest_stored_dataset,
    training_dataset_build,
    training_set,
)
from valuecast.plans.reports import report
from valuecast.sources.workspace import Workspace, written

PROMOTIONS = "promotions"
PREDICTIONS = "predictions"
SCORING_BASELINE = "scoring_baseline"
MISSING_FEATURES = [
    "age", "tenure_months", "avg_order_value", "purchase_frequency",
    "return_rate", "total_orders", "annual_income", "average_order_per_month",
]


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_rows(training_set(spark, tables_dir))


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hash_split(labelled(spark, tables_dir), ENTITY_KEY, SPLIT_SEED, TEST_SIZE)


# Splits -------------------------------------------------------------------------

def train_val_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded, shuffle-free 80/20 split of the labelled rows by md5 of '42:<customer_id>'."""
    return split_rows(spark, tables_dir).select(ENTITY_KEY, "is_validation")


_HASH_SQL = "CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS UBIGINT)"
TRAIN_VAL_SPLIT_SQL = f"""
SELECT customer_id, {_HASH_SQL} < 0.2 * 4294967296 AS is_validation FROM ({LABELLED_TRAINING_ROWS_SQL})
"""


def train_val_split_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold out exactly ceil(0.2 n) labelled rows of lowest (seeded hash, key)."""
    return exact_split(labelled(spark, tables_dir), ENTITY_KEY, SPLIT_SEED, TEST_SIZE).select(ENTITY_KEY, "is_validation")


TRAIN_VAL_SPLIT_EXACT_SQL = f"""
WITH r AS (SELECT customer_id, row_number() OVER (ORDER BY {_HASH_SQL}, customer_id) AS rn, count(*) OVER () AS n
           FROM ({LABELLED_TRAINING_ROWS_SQL}))
SELECT customer_id, rn <= ceil(0.2 * n) AS is_validation FROM r
"""


# Encoders --------------------------------------------------------------------------

def scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve numeric features scaled by the training part's minimum and maximum."""
    rows = written(split_rows(spark, tables_dir))
    ranges = fit_ranges(rows.where(~F.col("is_validation")), NUMERIC_FEATURES)
    return rows.select(ENTITY_KEY, *[scaled(f, *ranges[f]).alias(f) for f in NUMERIC_FEATURES])


def _scale_sql() -> str:
    cols = []
    for f in NUMERIC_FEATURES:
        lo = f"(SELECT min({f}) FROM t WHERE NOT v)"
        hi = f"(SELECT max({f}) FROM t WHERE NOT v)"
        cols.append(f"CAST(({f} - {lo}) / CASE WHEN {hi} = {lo} THEN 1 ELSE {hi} - {lo} END AS DOUBLE) AS {f}")
    return f"""
WITH t AS (SELECT *, {_HASH_SQL} < 0.2 * 4294967296 AS v FROM ({LABELLED_TRAINING_ROWS_SQL}))
SELECT customer_id, {", ".join(cols)} FROM t
"""


SCALE_MINMAX_SQL = _scale_sql()


def encode_onehot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One indicator per (row, gender category seen in training); NULL or unseen values give all zeros."""
    rows = written(split_rows(spark, tables_dir))
    categories = fit_categories(rows.where(~F.col("is_validation")), "gender")
    if not categories:
        return rows.select(ENTITY_KEY, F.lit(None).cast("string").alias("category"),
                           F.lit(None).cast("long").alias("indicator")).limit(0)
    cats = F.explode(F.array(*[F.lit(c) for c in categories])).alias("category")
    return rows.select(ENTITY_KEY, "gender", cats).select(
        ENTITY_KEY, "category",
        F.when(F.col("gender") == F.col("category"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("indicator"),
    )


ENCODE_ONEHOT_SQL = f"""
WITH t AS (SELECT *, {_HASH_SQL} < 0.2 * 4294967296 AS v FROM ({LABELLED_TRAINING_ROWS_SQL})),
e AS (SELECT customer_id, gender,
             unnest((SELECT list(DISTINCT gender) FROM t WHERE NOT v AND gender IS NOT NULL)) AS category FROM t)
SELECT customer_id, category, CAST(CASE WHEN gender = category THEN 1 ELSE 0 END AS BIGINT) AS indicator FROM e
"""


def encode_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty tier as 0, 1, 2 for exactly 'low', 'medium', 'high'; anything else NULL."""
    return labelled(spark, tables_dir).select(
        ENTITY_KEY, ordinal("loyalty_tier", ["low", "medium", "high"]).alias("loyalty_tier_code")
    )


ENCODE_ORDINAL_SQL = f"""
SELECT customer_id, CAST(CASE loyalty_tier WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS BIGINT)
  AS loyalty_tier_code FROM ({LABELLED_TRAINING_ROWS_SQL})
"""


def unseen_category_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender and loyalty values of the feature view that encoders fitted on the training part do not know.

    Scoring encodes them as missing; ``batch_scoring_run(strict=True)`` refuses them.
    """
    genders = split_rows(spark, tables_dir).where(~F.col("is_validation") & F.col("gender").isNotNull()).select(
        F.lit("gender").alias("feature"), F.col("gender").alias("value")).distinct()
    levels = spark.createDataFrame([(f, v) for f, values in ORDINAL_FEATURES.items() for v in values],
                                   "feature string, value string")
    return unknown_categories(feature_rows(spark, tables_dir), genders.union(levels), ["gender", *ORDINAL_FEATURES], ENTITY_KEY)


UNSEEN_CATEGORY_CHECK_SQL = f"""
WITH known AS (
  SELECT 'gender' AS feature, gender AS value FROM ({LABELLED_TRAINING_ROWS_SQL}) WHERE {_HASH_SQL} >= 0.2 * 4294967296
  UNION SELECT 'loyalty_tier', unnest(['low', 'medium', 'high'])
),
seen AS (
  SELECT 'gender' AS feature, gender AS value, customer_id FROM ({FEATURE_VIEW_SQL})
  UNION ALL SELECT 'loyalty_tier', loyalty_tier, customer_id FROM ({FEATURE_VIEW_SQL})
)
SELECT feature, value, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
FROM seen WHERE value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM known WHERE known.feature = seen.feature AND known.value = seen.value)
GROUP BY 1, 2
"""


def encode_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each nullable numeric feature twice, NULLs filled strictly below and above its range."""
    rows = written(labelled(spark, tables_dir))
    ranges = fit_ranges(rows, MISSING_FEATURES)
    cols = []
    for f in MISSING_FEATURES:
        low, high = sentinels_for(*ranges[f])
        lo_col, hi_col = sentinel_pair(F.col(f).cast("double"), low, high)
        cols += [lo_col.alias(f"{f}_lo"), hi_col.alias(f"{f}_hi")]
    return rows.select(ENTITY_KEY, *cols)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoders fitted on training rows; one assembled feature vector per labelled row.

    Keys, the split flag and the label stay outside the vector. Missing
    values stay NaN in the vector: the trees learn a side for them.
    """
    from pyspark.ml.feature import VectorAssembler
    rows = written(split_rows(spark, tables_dir))
    model = default_encoder().fit(rows.where(~F.col("is_validation")))
    names = model.feature_names()
    assembler = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
    return assembler.transform(model.transform(rows)).select(ENTITY_KEY, "is_validation", "features", TARGET)


def holdout_sample_100(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first training rows in seeded hash order: the sample a promotion explains."""
    rows = labelled(spark, tables_dir).withColumn("_h", seeded_hash32(SPLIT_SEED, ENTITY_KEY))
    train = rows.where(F.col("_h") >= F.lit(TEST_SIZE * TWO_POW_32))
    return train.orderBy("_h", ENTITY_KEY).limit(n).select(ENTITY_KEY, *FEATURES)


HOLDOUT_SAMPLE_100_SQL = f"""
SELECT customer_id, age, gender, loyalty_tier, tenure_months, avg_order_value, purchase_frequency, return_rate,
       total_orders, annual_income, average_order_per_month, days_since_last_purchase, days_since_signup,
       expected_days_between_purchases, days_since_expected_last_purchase_date
FROM ({LABELLED_TRAINING_ROWS_SQL}) WHERE {_HASH_SQL} >= 0.2 * 4294967296
ORDER BY {_HASH_SQL}, customer_id LIMIT 100
"""


# Training -------------------------------------------------------------------------

GBT_PARAMS = BoostParams(max_depth=4, eta=0.1, n_estimators=150, subsample=1.0, reg_lambda=0.0, seed=42)


def fit_model(train: DataFrame, params: BoostParams) -> FittedModel:
    """Fit the encoders and boosted trees on training rows only."""
    encoder = default_encoder().fit(train)
    return FittedModel(encoder, fit_boosted_trees(encoder.transform(train), encoder.feature_names(), TARGET, params))


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def train_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit encoders and boosted trees as one saved model; score the validation part with the reloaded model."""
    ws = Workspace.for_input(spark, tables_dir)
    rows = written(split_rows(spark, tables_dir))
    model = fit_model(rows.where(~F.col("is_validation")), GBT_PARAMS)
    path = ws.model_path("customer_value_gbt", _stamp())
    model.save(spark, path, GBT_PARAMS.as_dict())
    loaded = FittedModel.load(spark, path)
    return loaded.predict(rows.where(F.col("is_validation"))).select(ENTITY_KEY, TARGET, "prediction")


L2_LAMBDAS = [0.1, 1.0, 10.0]


def train_gbt_l2(spark: SparkSession, tables_dir: str, lambdas: list[float] = L2_LAMBDAS) -> DataFrame:
    """Boosted trees with L2-shrunk leaves, one fit per reg_lambda, scored on the validation part."""
    rows = written(split_rows(spark, tables_dir))
    train, validation = rows.where(~F.col("is_validation")), rows.where(F.col("is_validation"))
    encoder = default_encoder().fit(train)
    names = encoder.feature_names()
    params = [BoostParams(max_depth=4, eta=0.1, n_estimators=150, subsample=1.0, reg_lambda=lam, seed=42)
              for lam in lambdas]
    results = run_trials(encoder.transform(train), encoder.transform(validation), names, TARGET, params)
    parts = []
    for p, ensemble, _ in results:
        scored = FittedModel(encoder, ensemble).predict(validation)
        parts.append(scored.select(ENTITY_KEY, F.lit(p.reg_lambda).alias("reg_lambda"), TARGET, "prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TRIAL_SCHEMA = ("trial long, max_depth long, eta double, n_estimators long, subsample double, reg_lambda double, "
                "mean_absolute_error double, mean_absolute_percentage_error double, r2_score double")


def _trial_rows(trials: list[dict], results) -> list[tuple]:
    rows = []
    for i, (trial, (_, _, m)) in enumerate(zip(trials, results)):
        rows.append((i, int(trial["max_depth"]), float(trial["eta"]), int(trial["n_estimators"]),
                     float(trial["subsample"]), float(trial["reg_lambda"]),
                     m["mean_absolute_error"], m["mean_absolute_percentage_error"], m["r2_score"]))
    return rows


def tune_random_search(spark: SparkSession, tables_dir: str, n_trials: int = NUM_TRIALS,
                       seed: int = SPLIT_SEED) -> DataFrame:
    """Random search: draw trials from the grid, fit each, score on the holdout, mark the best."""
    rows = written(split_rows(spark, tables_dir))
    train, validation = rows.where(~F.col("is_validation")), rows.where(F.col("is_validation"))
    encoder = default_encoder().fit(train)
    trials = draw_trials(TUNING_GRID, n_trials, seed)
    results = run_trials(encoder.transform(train), encoder.transform(validation),
                         encoder.feature_names(), TARGET, [boost_params(t, seed) for t in trials])
    out = spark.createDataFrame(_trial_rows(trials, results), TRIAL_SCHEMA)
    best = Window.orderBy(F.col(TUNING_METRIC).asc_nulls_last(), F.col("trial"))
    # Ten rows: ranked in one task.
    return out.withColumn("is_best", (F.row_number().over(best) == 1) & F.col(TUNING_METRIC).isNotNull() &
                          ~F.isnan(TUNING_METRIC)).orderBy("trial")


def model_training_run(spark: SparkSession, tables_dir: str, n_trials: int = NUM_TRIALS,
                       seed: int = SPLIT_SEED) -> DataFrame:
    """Training job: latest stored training set, split, ten tuned trials, each saved as a model version."""
    ws = Workspace.for_input(spark, tables_dir)
    stored = latest_stored_dataset(spark, ws)
    if stored is None:
        training_dataset_build(spark, tables_dir)
        stored = latest_stored_dataset(spark, ws)
    dropped = stored.where(F.col(TARGET).isNull()).count()
    report(spark, ws, "model_training_run", "dropped_null_label", dropped)
    rows = written(hash_split(labelled_rows(stored), ENTITY_KEY, seed, TEST_SIZE))
    train, validation = rows.where(~F.col("is_validation")), rows.where(F.col("is_validation"))
    encoder = default_encoder().fit(train)
    trials = draw_trials(TUNING_GRID, n_trials, seed)
    run = f"run_{_stamp()}"

    def save(i, params, ensemble, metrics):
        path = ws.model_path(MAIN_MODEL, f"{run}_trial_{i:02d}")
        FittedModel(encoder, ensemble).save(spark, path, params.as_dict())

    results = run_trials(encoder.transform(train), encoder.transform(validation),
                         encoder.feature_names(), TARGET, [boost_params(t, seed) for t in trials], on_fitted=save)
    # Versions are registered once every trial has succeeded, in trial order.
    register_versions(spark, ws, [
        {"model_name": MAIN_MODEL, "version_name": f"{run}_trial_{i:02d}",
         "location": ws.model_path(MAIN_MODEL, f"{run}_trial_{i:02d}"),
         "params": trials[i] | {"random_state": seed}, "metrics": metrics,
         "experiment": "customer_value_hpo", "run_name": run}
        for i, (_, _, metrics) in enumerate(results)
    ])
    mean = label_mean(train, TARGET)
    report(spark, ws, "model_training_run", "training_label_mean", mean)
    return spark.createDataFrame(_trial_rows(trials, results), TRIAL_SCHEMA)


# Promotion over trained versions ------------------------------------------------

def promote_trained(spark: SparkSession, tables_dir: str, metric: str = TUNING_METRIC, mode: str = TUNING_MODE) -> DataFrame:
    """Promote the best version of each model this workspace trained and registered."""
    ws = Workspace.for_input(spark, tables_dir)
    registry = ws.read_if_exists("model_registry")
    if registry is None:
        return spark.createDataFrame([], "model_name string, version_name string, score double")
    winners = written(best_versions(registry, metric, mode))
    ws.append(record_promotions(spark, winners, ws.read_if_exists(PROMOTIONS)).coalesce(1), PROMOTIONS)
    return winners


def live_model(spark: SparkSession, ws: Workspace, model_name: str = MAIN_MODEL) -> tuple[str, FittedModel] | None:
    """The live version of a model and its fitted model, if one is promoted and stored."""
    version = live_version(ws.read_if_exists(PROMOTIONS), model_name)
    if version is None:
        return None
    location = registered_location(ws, model_name, version)
    if location is None or not ws.exists(f"{location}/trees"):
        return None
    return version, FittedModel.load(spark, location)


def explain_promoted(spark: SparkSession, tables_dir: str, winners: DataFrame, n: int = 100) -> int:
    """Explain the first training rows with the promoted main-model version, when it is stored here."""
    ws = Workspace.for_input(spark, tables_dir)
    row = winners.where(F.col("model_name") == MAIN_MODEL).first()
    if row is None:
        return 0
    location = registered_location(ws, MAIN_MODEL, row["version_name"])
    if location is None:
        return 0
    model = FittedModel.load(spark, location)
    sample = holdout_sample_100(spark, tables_dir, n)
    contributions = explain_model(model, sample)
    stored = ws.overwrite(contributions, "promotion_explanations")
    return stored.select(ENTITY_KEY).distinct().count()


# Scoring ------------------------------------------------------------------------

PREDICTION_COLUMNS = FEATURE_VIEW_COLUMNS + ["prediction"]


def store_predictions(spark: SparkSession, ws: Workspace, scored: DataFrame, version: str) -> DataFrame:
    """Overwrite the predictions table, keep the first run as the baseline, and report version and row count."""
    stored = ws.overwrite(scored.select(*PREDICTION_COLUMNS).withColumn("model_version", F.lit(version)), PREDICTIONS)
    ws.write_once(stored, SCORING_BASELINE)
    report(spark, ws, "batch_scoring_run", f"row_count {version}", stored.count())
    return stored.select(*PREDICTION_COLUMNS)


def batch_scoring_run(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Inference job: score every feature-view row with the live version of the main model.

    Overwrites the predictions table, keeps the first run as the scoring
    baseline, and records the scoring version. Without a live version it
    writes nothing and returns no rows. With ``strict``, categories that the
    model's encoders do not know stop the job before it scores anything.
    """
    ws = Workspace.for_input(spark, tables_dir)
    live = live_model(spark, ws)
    view = ws.current(ws.dataset_path(FEATURE_VIEW, FEATURE_VIEW_VERSION))
    rows = spark.read.parquet(view) if view else feature_rows(spark, tables_dir)
    if live is None:
        report(spark, ws, "batch_scoring_run", "skipped", "no live version of " + MAIN_MODEL)
        return rows.withColumn("prediction", F.lit(None).cast("double")).select(*PREDICTION_COLUMNS).limit(0)
    version, model = live
    if strict:
        model.encoder.refuse_unknown(rows)
    return store_predictions(spark, ws, model.predict(rows), version)


# The stand-in model used to check scoring and explanations ---------------------------

def _stump(feature: int, threshold: float, low: float, high: float, low_cover: float, high_cover: float) -> Tree:
    return Tree([feature, -1, -1], [threshold, 0.0, 0.0], [True, True, True], [0.0, low, high],
                [low_cover + high_cover, low_cover, high_cover])


def stand_in_model() -> Ensemble:
    """Two stumps: purchase_frequency (null or <= 0.5: 20, else 80; covers 60/40) plus
    avg_order_value (null or <= 60: -5, else 10; covers 70/30)."""
    return Ensemble(
        ["purchase_frequency", "avg_order_value"],
        [_stump(0, 0.5, 20.0, 80.0, 60, 40), _stump(1, 60.0, -5.0, 10.0, 70, 30)],
        0.0,
    )


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every feature-view row with the stand-in two-tree model."""
    rows = feature_rows(spark, tables_dir)
    return rows.select(
        ENTITY_KEY, "customer_updated_at", "behavior_updated_at", "purchase_frequency", "avg_order_value",
        ensemble_expression(stand_in_model()).alias("prediction"),
    )


BATCH_PREDICT_SQL = f"""
SELECT customer_id, customer_updated_at, behavior_updated_at, purchase_frequency, avg_order_value,
       (CASE WHEN purchase_frequency IS NULL OR purchase_frequency <= 0.5 THEN 20.0 ELSE 80.0 END)
     + (CASE WHEN avg_order_value IS NULL OR avg_order_value <= 60 THEN -5.0 ELSE 10.0 END) AS prediction
FROM ({FEATURE_VIEW_SQL})
"""


def explain_model(model: FittedModel, rows: DataFrame) -> DataFrame:
    """SHAP contributions of a fitted model per row and source feature (one-hot columns summed back)."""
    encoded = model.encoder.transform(rows)
    group_of = {n: model.encoder.source_feature(n) for n in model.encoder.feature_names()}
    return explain(encoded, model.ensemble, ENTITY_KEY, group_of, FEATURES)


def explain_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row, per-feature SHAP contributions of the stand-in model over the labelled rows."""
    rows = labelled(spark, tables_dir)
    ensemble = stand_in_model()
    return explain(rows, ensemble, ENTITY_KEY, {n: n for n in ensemble.features}, FEATURES)


EXPLAIN_SHAP_SQL = f"""
WITH f AS (SELECT customer_id, purchase_frequency, avg_order_value,
                  unnest({json.dumps(FEATURES).replace('"', "'")}) AS feature FROM ({LABELLED_TRAINING_ROWS_SQL}))
SELECT customer_id, feature,
       CASE feature
         WHEN 'purchase_frequency' THEN CASE WHEN purchase_frequency IS NULL OR purchase_frequency <= 0.5
                                             THEN 20.0 ELSE 80.0 END - 44.0
         WHEN 'avg_order_value' THEN CASE WHEN avg_order_value IS NULL OR avg_order_value <= 60
                                          THEN -5.0 ELSE 10.0 END + 0.5
         ELSE 0.0 END AS contribution,
       43.5 AS base_value
FROM f
"""


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by mean absolute SHAP contribution of the stand-in model."""
    contributions = explain_shap(spark, tables_dir)
    means = contributions.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    order = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature"))
    # One row per feature (fourteen): ranked in one task.
    return means.withColumn("rank", F.row_number().over(order).cast("long"))


FEATURE_IMPORTANCE_SQL = f"""
WITH s AS ({EXPLAIN_SHAP_SQL}),
m AS (SELECT feature, avg(abs(contribution)) AS mean_abs_contribution FROM s GROUP BY 1)
SELECT feature, mean_abs_contribution,
       row_number() OVER (ORDER BY mean_abs_contribution DESC, feature) AS rank FROM m
"""
