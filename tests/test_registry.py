"""Version selection and dataset version numbering on hand-built registry rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from valuecast.operators.datasets import latest_versions, next_versions
from valuecast.operators.registry import best_versions, flatten_versions

SCHEMA = ("version_id long, model_name string, version_name string, experiment_name string, run_name string, "
          "created_at timestamp_ntz, params map<string,string>, metrics map<string,double>")


def registry(spark, scores):
    """Registry rows made up for the test: one model, versions in creation order."""
    rows = []
    for i, score in enumerate(scores):
        metrics = None if score == "no map" else ({} if score is None else {"mean_absolute_percentage_error": score})
        rows.append((i + 1, "m", f"v{i + 1}", "e", "r", dt.datetime(2025, 1, 1 + i), {"max_depth": "4"}, metrics))
    return spark.createDataFrame(rows, SCHEMA)


def pick(spark, scores, mode="min"):
    r = best_versions(registry(spark, scores), "mean_absolute_percentage_error", mode).first()
    return r.version_name, r.score


def test_tie_goes_to_the_earliest_and_nan_never_wins(spark):
    assert pick(spark, [None, 0.2, 0.2, float("nan")]) == ("v2", 0.2)


def test_without_the_metric_the_latest_version_is_returned(spark):
    assert pick(spark, [None, "no map", None]) == ("v3", None)


def test_infinity_in_the_losing_direction_never_wins(spark):
    assert pick(spark, [float("inf"), "no map"]) == ("v2", None)
    assert pick(spark, [float("-inf"), 5.0]) == ("v1", float("-inf"))
    assert pick(spark, [1.0, 3.0, 3.0], mode="max") == ("v2", 3.0)


def test_unknown_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        best_versions(registry(spark, [1.0]), "mean_absolute_percentage_error", "best")


def test_flatten_keeps_nan_and_flags_the_tuning_metric(spark):
    rows = {r.version_name: r for r in flatten_versions(registry(spark, [float("nan"), 0.5, "no map"])).collect()}
    assert math.isnan(rows["v1"].mean_absolute_percentage_error) and rows["v1"].has_tuning_metric is False
    assert rows["v2"].has_tuning_metric is True and rows["v2"].max_depth == 4
    assert rows["v3"].mean_absolute_percentage_error is None and rows["v3"].has_tuning_metric is False


def test_version_numbers_compare_as_integers(spark):
    catalog = spark.createDataFrame(
        [("d", "V_1", "a", 1), ("d", "V_9", "b", 9), ("d", "V_10", "c", 10), ("e", "V_03", "f", 3)],
        "dataset_name string, version_name string, location string, row_count long")
    names = spark.createDataFrame([("d",), ("e",), ("new",)], "dataset_name string")
    nxt = {r.dataset_name: r.next_version for r in next_versions(catalog, names).collect()}
    assert nxt == {"d": "V_11", "e": "V_4", "new": "V_1"}
    latest = {r.dataset_name: r.version_name for r in latest_versions(catalog).collect()}
    assert latest == {"d": "V_10", "e": "V_03"}


def test_appends_at_once_are_all_kept(spark, scratch_dir):
    from concurrent.futures import ThreadPoolExecutor

    from valuecast.sources.workspace import Workspace

    ws = Workspace(spark, scratch_dir)
    assert ws.read_if_exists("facts") is None
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: ws.append(spark.range(i, i + 1), "facts"), range(16)))
    assert sorted(r["id"] for r in ws.read("facts").collect()) == list(range(16))
