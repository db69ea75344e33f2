"""Audits, segment reports and category checks against DuckDB SQL, and strict encoders on hand-built rows."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duckdb_result
from valuecast.operators.encoders import FeatureEncoder, UnknownCategoryError
from valuecast.operators.monitor import segment_accuracy, segment_performance
from valuecast.plans import dataset_audit as audit
from valuecast.plans import modelling, monitoring
from valuecast.sources.workspace import Workspace

CASES = [
    (audit.training_set_leakage_audit, audit.TRAINING_SET_LEAKAGE_AUDIT_SQL),
    (audit.dataset_reproduction_check, audit.DATASET_REPRODUCTION_CHECK_SQL),
    (audit.dataset_version_diff, audit.DATASET_VERSION_DIFF_SQL),
    (monitoring.segment_accuracy_report, monitoring.SEGMENT_ACCURACY_REPORT_SQL),
    (modelling.unseen_category_check, modelling.UNSEEN_CATEGORY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duckdb_result(tables, sql), rel=1e-7)


def test_unreproduced_rows_are_kept_for_inspection(spark, sf001):
    found = audit.dataset_reproduction_check(spark, sf001).selectExpr("sum(changed_rows) c", "sum(missing_rows) m").first()
    rows = Workspace.for_input(spark, sf001).read(audit.UNREPRODUCED_ROWS)
    assert {r["finding"]: r["count"] for r in rows.groupBy("finding").count().collect()} == {
        k: n for k, n in (("changed", found.c), ("missing", found.m)) if n}


def test_accuracy_over_several_segments(spark):
    rows = spark.createDataFrame(
        [("A", "x", None, 10.0, 12.0), ("A", "x", "u", 10.0, 10.0), ("A", None, "u", 10.0, 14.0)],
        "model_version string, g string, t string, monthly_customer_value double, prediction double",
    )
    found = {(r.level, r.g, r.t): (r.row_count, r.mae, r.mae_ratio) for r in segment_accuracy(rows, ["g", "t"]).collect()}
    assert found == {
        ("all", None, None): (3, 2.0, 1.0),
        ("g", "x", None): (2, 1.0, 0.5), ("g", None, None): (1, 4.0, 2.0),
        ("t", None, None): (1, 2.0, 1.0), ("t", None, "u"): (2, 2.0, 1.0),
        ("g+t", "x", None): (1, 2.0, 1.0), ("g+t", "x", "u"): (1, 0.0, 0.0), ("g+t", None, "u"): (1, 4.0, 2.0),
    }
    daily = segment_performance(rows.selectExpr("*", "timestamp_ntz'2025-01-01 06:00:00' AS at"), ["g", "t"], "at")
    assert {(r.segment_column, r.segment_value): r.row_count for r in daily.collect()} == {
        ("all", None): 3, ("g", "x"): 2, ("g", None): 1, ("t", None): 1, ("t", "u"): 2}


def test_strict_encoders_refuse_unknown_categories(spark):
    rows = spark.createDataFrame([("f", "low"), ("m", "high"), (None, None)], "gender string, tier string")
    new = spark.createDataFrame([("f", "low"), ("F", "top"), (None, None)], "gender string, tier string")
    settings = {"categoricalCols": ["gender"], "ordinalLevels": '{"tier": ["low", "high"]}'}
    assert FeatureEncoder(**settings).fit(rows).transform(new).count() == 3
    strict = FeatureEncoder(strict=True, **settings).fit(rows)
    assert strict.transform(rows).count() == 3
    with pytest.raises(UnknownCategoryError, match="gender='F', tier='top'"):
        strict.transform(new)
