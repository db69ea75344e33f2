"""Split, encoder, scoring and explanation jobs against DuckDB SQL, plus their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_result
from valuecast.plans import modelling as mo

CASES = [
    (mo.train_val_split, mo.TRAIN_VAL_SPLIT_SQL),
    (mo.train_val_split_exact, mo.TRAIN_VAL_SPLIT_EXACT_SQL),
    (mo.scale_minmax, mo.SCALE_MINMAX_SQL),
    (mo.encode_onehot, mo.ENCODE_ONEHOT_SQL),
    (mo.encode_ordinal, mo.ENCODE_ORDINAL_SQL),
    (mo.holdout_sample_100, mo.HOLDOUT_SAMPLE_100_SQL),
    (mo.batch_predict, mo.BATCH_PREDICT_SQL),
    (mo.explain_shap, mo.EXPLAIN_SHAP_SQL),
    (mo.feature_importance, mo.FEATURE_IMPORTANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duckdb_result(tables, sql), rel=1e-9)


def test_encode_missing_laws(spark, sf001):
    out = mo.encode_missing(spark, sf001)
    rows = mo.labelled(spark, sf001)
    for f in mo.MISSING_FEATURES:
        lo, hi = rows.agg(F.min(f), F.max(f)).first()
        stats = out.agg(F.count(F.when(F.col(f"{f}_lo").isNull() | F.col(f"{f}_hi").isNull(), 1)).alias("nulls")).first()
        assert stats.nulls == 0
        filled = out.join(rows.where(F.col(f).isNull()).select("customer_id"), "customer_id").select(f"{f}_lo", f"{f}_hi").collect()
        for r in filled:
            assert r[0] < lo and r[1] > hi


def test_feature_matrix_shape(spark, sf001):
    out = mo.feature_matrix(spark, sf001)
    rows = out.collect()
    sizes = {r.features.size for r in rows}
    assert len(sizes) == 1
    assert len(rows) == mo.labelled(spark, sf001).count()
    assert set(out.columns) == {"customer_id", "is_validation", "features", "monthly_customer_value"}


def test_shap_sums_to_prediction(spark, sf001):
    contributions = mo.explain_shap(spark, sf001)
    totals = contributions.groupBy("customer_id").agg((F.sum("contribution") + F.first("base_value")).alias("t"))
    preds = mo.labelled(spark, sf001).select(
        "customer_id", mo.ensemble_expression(mo.stand_in_model()).alias("p"))
    for r in totals.join(preds, "customer_id").collect():
        assert math.isclose(r.t, r.p, abs_tol=1e-9)
