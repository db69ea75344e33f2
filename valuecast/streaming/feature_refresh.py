"""Keep the customer feature view current as behaviour snapshots arrive as a stream.

A feature-view row is one customer row paired with one snapshot (plus one
row with NULL behaviour for a customer without snapshots), and no feature
looks across snapshots. So a micro-batch only adds rows and retires
placeholders; it never needs the snapshots that came before it. The view is
kept as two Parquet tables:

* ``pairs``: the feature rows of each micro-batch under ``batch=<id>``.
  A replayed batch overwrites its own folder, so replays are idempotent.
* ``without_behavior``: the placeholder row of every customer that has no
  snapshot yet, partitioned by a hash bucket of ``customer_id`` (bucket count
  sized from the customer count when the view is first made).

Each batch writes its pairs, then rewrites only the buckets of
``without_behavior`` that hold customers it touched, dropping those
customers (checkpointed first, since a table cannot be overwritten while it
is read; dynamic partition overwrite leaves other buckets alone). The cost of
a batch grows with the batch, not with the history. The stream checkpoint
records finished batches, so a stop and restart resumes without loss or
double work, and lateness drops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.operators.features import (
    BEHAVIOR_COLUMNS,
    customer_feature_rows,
    derive_customer_features,
    pair_customer_behavior,
)
from valuecast.plans.features import FEATURE_VIEW_COLUMNS
from valuecast.sources.tables import SCHEMAS
from valuecast.sources.workspace import Workspace
from valuecast.streaming.arrivals import arriving_rows

# Customers per bucket of the placeholder table, and the most buckets it may have.
CUSTOMERS_PER_BUCKET = 200_000
MAX_BUCKETS = 4096
REFRESH_INTERVAL = "60 minutes"


def bucket_of(key: str = "customer_id", buckets: int = 1):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class FeatureRefresh:
    """State and per-batch logic of the streaming feature refresh."""

    def __init__(self, spark: SparkSession, ws: Workspace, customers: DataFrame):
        self.spark = spark
        self.ws = ws
        self.customers = customers
        self.buckets = 1
        self.pairs = ws.table_path("feature_view_live_pairs")
        self.placeholders = ws.table_path("feature_view_live_without_behavior")
        self.meta = ws.table_path("feature_view_live_meta")
        self.checkpoint = ws.path("_streams", "feature_refresh")

    def initialise(self) -> None:
        """First run: a placeholder row for every customer row; later runs reuse the bucket count."""
        if self.ws.exists(self.meta):
            self.buckets = self.spark.read.parquet(self.meta).first()["buckets"]
            return
        n = self.customers.select("customer_id").distinct().count()
        self.buckets = max(1, min(MAX_BUCKETS, -(-n // CUSTOMERS_PER_BUCKET)))
        empty = self.spark.createDataFrame([], ", ".join(
            f"{c} {t.simpleString()}" for c, t in SCHEMAS["purchase_behavior"].items() if c in BEHAVIOR_COLUMNS))
        rows = customer_feature_rows(self.customers, F.broadcast(empty)).select(*FEATURE_VIEW_COLUMNS)
        (rows.withColumn("bucket", bucket_of(buckets=self.buckets))
         .write.mode("overwrite").partitionBy("bucket").parquet(self.placeholders))
        self.spark.createDataFrame([(self.buckets,)], "buckets int").write.parquet(self.meta)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        snapshots = batch.select(*BEHAVIOR_COLUMNS)
        pairs = derive_customer_features(pair_customer_behavior(self.customers, snapshots))
        pairs.select(*FEATURE_VIEW_COLUMNS).write.mode("overwrite").parquet(f"{self.pairs}/batch={batch_id}")

        touched = snapshots.select("customer_id").distinct().withColumn("bucket", bucket_of(buckets=self.buckets))
        touched = touched.checkpoint(eager=True)
        # At most one row per bucket: bounded by the bucket count.
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        if not buckets:
            return
        current = spark.read.parquet(self.placeholders).where(F.col("bucket").isin(buckets) & F.col("customer_id").isNotNull())
        kept = current.join(touched.select("customer_id").hint("merge"), "customer_id", "left_anti")
        # A row without a customer stands for each touched bucket, so that one left empty is overwritten too.
        kept = kept.unionByName(touched.select("bucket").distinct(), allowMissingColumns=True).checkpoint(eager=True)
        (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.placeholders))

    def run(self, source: DataFrame, trigger: dict | None = None) -> None:
        """Run the stream; by default process everything available, then stop."""
        self.ws.checkpoint_dir()
        self.initialise()
        writer = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        query = writer.trigger(**(trigger or {"availableNow": True})).start()
        query.awaitTermination()

    def result(self) -> DataFrame:
        """The current feature view: placeholders plus the rows of every processed batch."""
        out = self.spark.read.parquet(self.placeholders).where("customer_id IS NOT NULL").select(*FEATURE_VIEW_COLUMNS)
        if self.ws.exists(self.pairs):
            out = out.unionByName(self.spark.read.parquet(self.pairs).select(*FEATURE_VIEW_COLUMNS))
        return out

    def stop_after(self, source: DataFrame, batches: int) -> None:
        """Process at most ``batches`` micro-batches, then stop (used to test restarts)."""
        self.ws.checkpoint_dir()
        self.initialise()
        done = []

        def limited(batch, batch_id):
            if len(done) < batches:
                self.process_batch(batch, batch_id)
                done.append(batch_id)
            else:
                raise _Stop()

        query = (source.writeStream.foreachBatch(limited).option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        try:
            query.awaitTermination()
        except Exception:
            pass


class _Stop(Exception):
    """Raised inside a micro-batch to stop the stream before it commits that batch."""


def refresh_features(spark: SparkSession, ws: Workspace, customers: DataFrame, behavior_stream: DataFrame,
                     trigger: dict | None = None) -> DataFrame:
    """Apply every available micro-batch of ``behavior_stream`` and return the feature table."""
    job = FeatureRefresh(spark, ws, customers)
    job.run(behavior_stream, trigger)
    return job.result()


def start_refresh(spark: SparkSession, ws: Workspace, customers: DataFrame, behavior_stream: DataFrame,
                  interval: str = REFRESH_INTERVAL):
    """Start the refresh as a long-running query that wakes every ``interval``; returns the query."""
    job = FeatureRefresh(spark, ws, customers)
    ws.checkpoint_dir()
    job.initialise()
    return (behavior_stream.writeStream.foreachBatch(job.process_batch)
            .option("checkpointLocation", job.checkpoint).trigger(processingTime=interval).start())


def behavior_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Behaviour snapshot files landing in a folder, read as a stream of micro-batches."""
    return arriving_rows(spark, landing_dir, "purchase_behavior", files_per_batch)


def feature_refresh_stream(spark: SparkSession, tables_dir: str, landing_dir: str) -> DataFrame:
    """Refresh the feature view of an input folder from snapshot files landing in ``landing_dir``.

    Processes every file available now in micro-batches, then returns the
    refreshed feature table; a later call resumes from the stream checkpoint.
    """
    ws = Workspace.for_input(spark, tables_dir)
    customers = spark.read.parquet(f"{tables_dir.rstrip('/')}/customers.parquet").select(
        "customer_id", "age", "gender", "state", "annual_income", "loyalty_tier", "tenure_months",
        "signup_date", "updated_at")
    return refresh_features(spark, ws, customers, behavior_stream(spark, landing_dir))
