"""Streaming jobs: several micro-batches, a stop and a restart give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_result
from valuecast.plans.features import CUSTOMER_FEATURE_VIEW_SQL
from valuecast.sources.workspace import Workspace
from valuecast.streaming import feature_refresh as fr
from valuecast.streaming import monitor_stream as ms


def test_feature_refresh_survives_stop_and_restart(spark, odd, scratch_dir):
    ws = Workspace(spark, os.path.join(scratch_dir, "ws"))
    landing = os.path.join(scratch_dir, "landing")
    rows = spark.read.parquet(os.path.join(odd, "purchase_behavior.parquet"))
    rows.repartitionByRange(5, "loaded_at").sortWithinPartitions("loaded_at").write.parquet(landing)
    customers = spark.read.parquet(os.path.join(odd, "customers.parquet"))
    job = fr.FeatureRefresh(spark, ws, customers)
    job.stop_after(fr.behavior_stream(spark, landing), batches=2)
    out = fr.refresh_features(spark, ws, customers, fr.behavior_stream(spark, landing))
    assert_same(out, duckdb_result(odd, CUSTOMER_FEATURE_VIEW_SQL))


def test_feature_refresh_retires_every_placeholder_of_a_bucket(spark, sf001, scratch_dir):
    """When every customer has a snapshot, no row without behaviour stays."""
    ws = Workspace(spark, os.path.join(scratch_dir, "ws"))
    landing = os.path.join(scratch_dir, "landing")
    behavior = spark.read.parquet(os.path.join(sf001, "purchase_behavior.parquet"))
    behavior.coalesce(1).write.parquet(landing)
    customers = spark.read.parquet(os.path.join(sf001, "customers.parquet")).join(behavior, "customer_id", "left_semi")
    out = fr.refresh_features(spark, ws, customers, fr.behavior_stream(spark, landing))
    assert out.count() == customers.join(behavior, "customer_id").count()


def test_monitor_stream_counts_copies_once_across_restarts(spark, odd, scratch_dir):
    ws = Workspace(spark, os.path.join(scratch_dir, "ws"))
    landing = os.path.join(scratch_dir, "landing")
    log = spark.read.parquet(os.path.join(odd, "prediction_log.parquet"))
    cut = "2025-04-01"
    log.where(F.col("scored_at") < F.lit(cut)).repartition(3).write.parquet(landing + "/early")
    ms.run_monitor(spark, ws, ms.prediction_log_stream(spark, landing + "/*"))
    # Later files repeat some earlier rows (retried writes) and add the rest.
    late = log.where(F.col("scored_at") >= F.lit(cut)).unionByName(log.where(F.col("scored_at") < F.lit(cut)).limit(50))
    late.repartition(2).write.parquet(landing + "/late")
    out = ms.run_monitor(spark, ws, ms.prediction_log_stream(spark, landing + "/*"))
    assert_same(out, duckdb_result(odd, ms.MONITOR_STREAM_SQL), rel=1e-7)


def test_many_landed_files_take_few_micro_batches(spark, sf001, scratch_dir):
    ws = Workspace(spark, os.path.join(scratch_dir, "ws"))
    landing = os.path.join(scratch_dir, "landing")
    spark.read.parquet(os.path.join(sf001, "prediction_log.parquet")).repartition(20).write.parquet(landing)
    out = ms.run_monitor(spark, ws, ms.prediction_log_stream(spark, landing), state_partitions=2)
    finished = [name for name in os.listdir(ws.path("_streams", "monitor", "commits")) if name.isdigit()]
    assert 2 <= len(finished) <= 6
    assert_same(out, duckdb_result(sf001, ms.MONITOR_STREAM_SQL), rel=1e-7)


def test_long_running_monitor_matches_batch(spark, odd, scratch_dir):
    ws = Workspace(spark, os.path.join(scratch_dir, "ws"))
    landing = os.path.join(scratch_dir, "landing")
    spark.read.parquet(os.path.join(odd, "prediction_log.parquet")).repartition(3).write.parquet(landing)
    query = ms.start_monitor(spark, ws, ms.prediction_log_stream(spark, landing), interval="1 second",
                             state_partitions=4)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    out = ws.read("monitor_stream_daily")
    assert_same(out, duckdb_result(odd, ms.MONITOR_STREAM_SQL), rel=1e-7)


def test_long_running_refresh_matches_batch(spark, sf001, scratch_dir):
    ws = Workspace(spark, os.path.join(scratch_dir, "ws"))
    landing = os.path.join(scratch_dir, "landing")
    rows = spark.read.parquet(os.path.join(sf001, "purchase_behavior.parquet"))
    rows.repartitionByRange(3, "loaded_at").write.parquet(landing)
    customers = spark.read.parquet(os.path.join(sf001, "customers.parquet"))
    query = fr.start_refresh(spark, ws, customers, fr.behavior_stream(spark, landing), interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(fr.FeatureRefresh(spark, ws, customers).result(), duckdb_result(sf001, CUSTOMER_FEATURE_VIEW_SQL))
