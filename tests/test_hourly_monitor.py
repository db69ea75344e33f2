"""The hourly monitor gives the one-pass result, however the log is cut, with copies in other slices and a restart between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_result
from valuecast.plans.monitoring import MODEL_MONITORING_RUN_SQL, MONITOR_SEGMENTS_SQL, MONITOR_WINDOW_STATS_SQL
from valuecast.sources.tables import read_table
from valuecast.sources.workspace import Workspace
from valuecast.streaming.hourly_monitor import KEPT, HourlyMonitor, hourly_monitor_refresh
from valuecast.streaming.monitor_stream import prediction_log_stream


@pytest.mark.parametrize("folder,hours", [("sf001", [3, 5, 700, 2500]), ("odd", [6])])
def test_any_slicing_gives_the_one_pass_result(spark, request, scratch_dir, folder, hours):
    tables = request.getfixturevalue(folder)
    log = read_table(spark, tables, "prediction_log")
    ws = Workspace(spark, f"{scratch_dir}/workspace")
    start = log.agg(F.min("scored_at")).first()[0]
    age = F.timestamp_diff("HOUR", F.lit(start), F.col("scored_at"))
    landing, edges = f"{scratch_dir}/landing", [-1, *hours, 10**6]
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        log.where((age > low) & (age <= high)).coalesce(1).write.mode("append").parquet(landing)
        if i:  # copies of the slice before arrive again
            log.where((age > edges[i - 1]) & (age <= low)).limit(40).coalesce(1).write.mode("append").parquet(landing)
        if i == 1:
            hourly_monitor_refresh(spark, ws, prediction_log_stream(spark, landing))
    daily = hourly_monitor_refresh(spark, ws, prediction_log_stream(spark, landing))
    assert_same(daily.drop("distinct_customers"), duckdb_result(tables, MODEL_MONITORING_RUN_SQL), rel=1e-6)
    exact = {r.window_start: r.distinct_customers for r in duckdb_result(tables, MONITOR_WINDOW_STATS_SQL).itertuples()}
    for r in daily.collect():
        assert abs(r["distinct_customers"] - exact[r["window_start"]]) <= 0.1 * exact[r["window_start"]]
    segments = duckdb_result(tables, MONITOR_SEGMENTS_SQL)
    by_gender = segments[segments.segment_column == "gender"].row_count.sum()
    assert ws.read("hourly_monitor_by_gender").agg(F.sum("row_count")).first()[0] == by_gender
    assert ws.read("hourly_monitor_drift").select("feature").distinct().count() == 7


def test_a_refresh_carries_only_what_the_monitor_reads(spark, sf001, scratch_dir):
    log = read_table(spark, sf001, "prediction_log")
    monitor = HourlyMonitor(spark, Workspace(spark, scratch_dir))
    monitor.refresh(log, 0)
    assert set(spark.read.parquet(f"{monitor.root}/baseline/refresh=0").columns) == set(KEPT) < {*log.columns, "day"}


def test_replaced_tables_leave_earlier_results_readable(spark, scratch_dir):
    ws = Workspace(spark, scratch_dir)
    first = ws.overwrite(spark.range(3), "numbers")
    second = ws.overwrite(spark.range(5), "numbers")
    assert (first.count(), second.count(), ws.read("numbers").count()) == (3, 5, 5)
