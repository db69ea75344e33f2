"""Data-quality, feature, dataset and registry jobs against DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duckdb_result
from valuecast.plans import data_quality as dq
from valuecast.plans import datasets, features, registry

CASES = [
    (dq.late_snapshot_report, dq.LATE_SNAPSHOT_REPORT_SQL),
    (dq.behavior_conflict_audit, dq.BEHAVIOR_CONFLICT_AUDIT_SQL),
    (dq.orphan_behavior_rows, dq.ORPHAN_BEHAVIOR_ROWS_SQL),
    (dq.prediction_log_dedup, dq.PREDICTION_LOG_DEDUP_SQL),
    (dq.feature_input_profile, dq.FEATURE_INPUT_PROFILE_SQL),
    (features.customer_behavior_join, features.CUSTOMER_BEHAVIOR_JOIN_SQL),
    (features.entity_spine, features.ENTITY_SPINE_SQL),
    (features.customer_feature_view, features.CUSTOMER_FEATURE_VIEW_SQL),
    (features.point_in_time_features, features.POINT_IN_TIME_FEATURES_SQL),
    (features.monthly_training_history, features.MONTHLY_TRAINING_HISTORY_SQL),
    (features.training_dataset_build, features.TRAINING_DATASET_BUILD_SQL),
    (features.outcome_training_set, features.OUTCOME_TRAINING_SET_SQL),
    (features.labelled_training_rows, features.LABELLED_TRAINING_ROWS_SQL),
    (datasets.dataset_next_version, datasets.DATASET_NEXT_VERSION_SQL),
    (datasets.dataset_latest_version, datasets.DATASET_LATEST_VERSION_SQL),
    (registry.model_names_json, registry.MODEL_NAMES_JSON_SQL),
    (registry.trial_results, registry.TRIAL_RESULTS_SQL),
    (registry.best_model_version, registry.BEST_MODEL_VERSION_SQL),
    (registry.live_version_history, registry.LIVE_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duckdb_result(tables, sql))


@pytest.mark.parametrize("job,sql", [
    (features.entity_spine, features.ENTITY_SPINE_SQL),
    (features.training_dataset_build, features.TRAINING_DATASET_BUILD_SQL),
    (features.point_in_time_features, features.POINT_IN_TIME_FEATURES_SQL),
    (features.monthly_training_history, features.MONTHLY_TRAINING_HISTORY_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_time_zone_of_the_session_does_not_matter(spark, sf001, job, sql):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(job(spark, sf001), duckdb_result(sf001, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_training_set_versions_are_never_overwritten(spark, sf001):
    from valuecast.sources.workspace import Workspace
    first = features.training_dataset_build(spark, sf001).count()
    second = features.training_dataset_build(spark, sf001).count()
    ws = Workspace.for_input(spark, sf001)
    versions = sorted(r.version_name for r in ws.read("dataset_catalog").where("dataset_name = 'training_dataset'").collect())
    assert first == second and len(versions) == len(set(versions)) >= 2
    numbers = sorted(int(v.split("_")[1]) for v in versions)
    assert numbers == list(range(numbers[0], numbers[0] + len(numbers)))
    assert numbers[0] == 12  # the listed catalog ends at V_11
