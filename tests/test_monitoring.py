"""Monitoring jobs against DuckDB SQL, brute-force checks and hand-computed drift."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_result
from valuecast.functions.metrics import regression_metrics
from valuecast.operators import monitor as m
from valuecast.plans import monitoring as mon

CASES = [
    (mon.metric_mae, mon.METRIC_MAE_SQL),
    (mon.metric_mape, mon.METRIC_MAPE_SQL),
    (mon.metric_r2, mon.METRIC_R2_SQL),
    (mon.baseline_snapshot, mon.BASELINE_SNAPSHOT_SQL),
    (mon.monitor_window_stats, mon.MONITOR_WINDOW_STATS_SQL),
    (mon.monitor_performance, mon.MONITOR_PERFORMANCE_SQL),
    (mon.monitor_segments, mon.MONITOR_SEGMENTS_SQL),
    (mon.monitor_baseline_profile, mon.MONITOR_BASELINE_PROFILE_SQL),
    (mon.model_version_monthly, mon.MODEL_VERSION_MONTHLY_SQL),
    (mon.label_coverage_by_day, mon.LABEL_COVERAGE_BY_DAY_SQL),
    (mon.feature_staleness_by_day, mon.FEATURE_STALENESS_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duckdb_result(tables, sql), rel=1e-7)


def test_metrics_hand_computed(spark):
    # Labels 1, 2, 4 against predictions 2, 2, 2; a row without an actual is excluded.
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (4.0, 2.0), (None, 3.0)], "y double, p double")
    r = df.agg(*regression_metrics("y", "p")).first()
    assert math.isclose(r.mae, 1.0)
    assert math.isclose(r.mape, 0.5)
    assert math.isclose(r.r2, -1 / 14)


def test_r2_edge_cases(spark):
    def r2(rows):
        df = spark.createDataFrame(rows, "y double, p double")
        return df.agg(*regression_metrics("y", "p")).first().r2
    assert r2([(3.0, 3.0)]) is None                      # below two pairs
    assert r2([(3.0, 3.0), (3.0, 3.0)]) == 1.0          # constant labels, perfect fit
    assert r2([(3.0, 3.0), (3.0, 4.0)]) == 0.0          # constant labels, imperfect fit


def test_zero_actual_dominates_mape(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0)], "y double, p double")
    assert df.agg(*regression_metrics("y", "p")).first().mape > 1e15


def _drift_rows(spark, base_vals, cur_vals, kind="double"):
    """Log rows made up for the test: a baseline day and one later day."""
    rows = [(i, "customer_value_regressor", dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 1, 1), v)
            for i, v in enumerate(base_vals)]
    rows += [(1000 + i, "customer_value_regressor", dt.datetime(2025, 1, 5, 6), dt.datetime(2025, 1, 5), v)
             for i, v in enumerate(cur_vals)]
    return spark.createDataFrame(rows, f"prediction_id long, model_name string, scored_at timestamp_ntz, "
                                       f"behavior_updated_at timestamp_ntz, x {kind}")


def test_categorical_drift_identical_and_disjoint(spark):
    same = _drift_rows(spark, ["a", "b", "b", None], ["a", "b", "b", None], "string")
    base = same.where(F.to_date("scored_at") == dt.date(2025, 1, 1))
    cur = same.where(F.to_date("scored_at") == dt.date(2025, 1, 5))
    out = m.categorical_drift(cur, base, ["x"]).first()
    assert abs(out.psi) < 1e-12 and abs(out.js_divergence) < 1e-12
    disjoint = _drift_rows(spark, ["a", "a"], ["b", "c"], "string")
    base = disjoint.where(F.to_date("scored_at") == dt.date(2025, 1, 1))
    cur = disjoint.where(F.to_date("scored_at") == dt.date(2025, 1, 5))
    out = m.categorical_drift(cur, base, ["x"]).first()
    assert math.isclose(out.js_divergence, 1.0)
    expected_psi = (1 - 1e-6) * math.log(1 / 1e-6) + 2 * (0.5 - 1e-6) * math.log(0.5 / 1e-6)
    assert math.isclose(out.psi, expected_psi, rel_tol=1e-9)


def test_numeric_drift_brute_force(spark):
    base_vals = [1.0, 2.0, 3.0, 4.0, 10.0, None]
    cur_vals = [0.5, 2.5, 10.0, 11.0, None, None]
    df = _drift_rows(spark, base_vals, cur_vals)
    base = df.where(F.to_date("scored_at") == dt.date(2025, 1, 1))
    cur = df.where(F.to_date("scored_at") == dt.date(2025, 1, 5))
    got = m.numeric_drift(spark, cur, base, ["x"]).first()

    lo, hi = 1.0, 10.0

    def b(v):
        if v is None:
            return 11
        if v < lo:
            return -1
        if v > hi:
            return 10
        return min(int((v - lo) // ((hi - lo) / 10)), 9)

    def shares(vals):
        return {k: sum(1 for v in vals if b(v) == k) / len(vals) for k in range(-1, 12)}

    c, bb = shares(cur_vals), shares(base_vals)
    psi = sum((max(c[k], 1e-6) - max(bb[k], 1e-6)) * math.log(max(c[k], 1e-6) / max(bb[k], 1e-6)) for k in c)
    js = 0.0
    for k in c:
        mk = (c[k] + bb[k]) / 2
        js += 0.5 * (c[k] * math.log2(c[k] / mk) if c[k] else 0) + 0.5 * (bb[k] * math.log2(bb[k] / mk) if bb[k] else 0)
    assert math.isclose(got.psi, psi, rel_tol=1e-9)
    assert math.isclose(got.js_divergence, js, rel_tol=1e-9)
    assert math.isclose(got.mean_current, (0.5 + 2.5 + 10 + 11) / 4)
    assert math.isclose(got.mean_shift, got.mean_current - 4.0)


def test_numeric_drift_zero_against_itself(spark, sf001):
    base = m.baseline_rows(mon._main_log(spark, sf001))
    out = m.numeric_drift(spark, base.withColumn("behavior_updated_at", F.lit(dt.datetime(2030, 1, 1))), base)
    for r in out.collect():
        assert abs(r.psi) < 1e-12 and abs(r.js_divergence) < 1e-12


def test_quantiles_within_rank_error(spark, sf01):
    got = {r.scored_date: r for r in mon.prediction_quantiles_approx(spark, sf01).collect()}
    con = duckdb.connect()
    days = con.execute(f"""
        SELECT CAST(scored_at AS DATE) d, list(prediction ORDER BY prediction) v
        FROM (SELECT DISTINCT * FROM read_parquet('{sf01}/prediction_log.parquet'))
        WHERE model_name = 'customer_value_regressor' AND prediction IS NOT NULL GROUP BY 1""").fetchall()
    assert len(days) == len(got)
    for d, vals in days:
        r = got[d]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_customers_within_five_percent(spark, sf01):
    got = {(r.model_name, r.scored_date): r.approx_customers for r in mon.distinct_customers_approx(spark, sf01).collect()}
    exact = duckdb.connect().execute(f"""
        SELECT model_name, CAST(scored_at AS DATE), count(DISTINCT customer_id)
        FROM read_parquet('{sf01}/prediction_log.parquet') GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(got)
    for name, d, n in exact:
        assert abs(got[(name, d)] - n) <= 0.05 * n


def test_baseline_is_write_once(spark, sf001):
    first = mon.baseline_snapshot(spark, sf001).count()
    again = mon.baseline_snapshot(spark, sf001).count()
    assert first == again > 0


def test_monitoring_run_matches_parts(spark, sf001):
    out = {r.window_start: r for r in mon.model_monitoring_run(spark, sf001).collect()}
    perf = {r.window_start: r for r in mon.monitor_performance(spark, sf001).collect()}
    drift = {r.window_start: r.psi for r in mon.monitor_drift_numeric(spark, sf001).collect() if r.feature == "prediction"}
    assert set(out) == set(perf)
    for w, r in out.items():
        assert r.n_pairs == perf[w].n_pairs
        assert (r.mae is None and perf[w].mae is None) or math.isclose(r.mae, perf[w].mae)
        assert math.isclose(r.prediction_psi, drift[w], rel_tol=1e-9)


def test_all_feature_drift_extends_the_five(spark, sf001):
    five = {(r.window_start, r.feature): r for r in mon.monitor_drift_numeric(spark, sf001).collect()}
    every = {(r.window_start, r.feature): r for r in mon.monitor_drift_all_features(spark, sf001).collect()}
    assert {f for _, f in every} == set(mon.LOGGED_NUMERIC_FEATURES)
    for k, r in five.items():
        assert math.isclose(every[k].psi, r.psi, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(every[k].js_divergence, r.js_divergence, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("job,sql", [
    (mon.monitor_drift_numeric, mon.MONITOR_DRIFT_NUMERIC_SQL),
    (mon.monitor_drift_all_features, mon.MONITOR_DRIFT_ALL_FEATURES_SQL),
    (mon.monitor_drift_categorical, mon.MONITOR_DRIFT_CATEGORICAL_SQL),
], ids=["numeric", "all_features", "categorical"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drift_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duckdb_result(tables, sql), rel=1e-7)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monitoring_run_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(mon.model_monitoring_run(spark, tables), duckdb_result(tables, mon.MODEL_MONITORING_RUN_SQL), rel=1e-7)
