"""Audits of stored training-set versions: leaked future data, lost sources, changes between versions.

Every audit has one row per version of the dataset catalog, also when nothing is stored for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuecast.operators.datasets import version_number
from valuecast.sources.tables import read_table
from valuecast.sources.workspace import Workspace

VERSION = ["dataset_id", "dataset_name", "version_name"]
VALUES = ["avg_order_value", "purchase_frequency", "monthly_customer_value"]
SNAPSHOT = ["customer_id", "behavior_updated_at"]
UNREPRODUCED_ROWS = "unreproduced_training_rows"


def _per_version(spark: SparkSession, tables_dir: str, *counts: DataFrame) -> DataFrame:
    """Catalog versions with the given counts per dataset_id, 0 where a version has none."""
    found = read_table(spark, tables_dir, "dataset_catalog", VERSION)
    for part in counts:
        found = found.join(part, "dataset_id", "left")
    return found.fillna(0, [c for part in counts for c in part.columns if c != "dataset_id"])


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1)).cast("long")


def training_set_leakage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows built from snapshots that lie after the as-of time or had not arrived by then.

    A snapshot that was loaded several times counts as arrived with its first load.
    """
    stored = read_table(spark, tables_dir, "training_rows", ["dataset_id", "customer_id", "asof_date", "behavior_updated_at"])
    arrivals = (
        read_table(spark, tables_dir, "purchase_behavior", ["customer_id", "updated_at", "loaded_at"])
        .where("updated_at IS NOT NULL")
        .groupBy("customer_id", F.col("updated_at").alias("behavior_updated_at"))
        .agg(F.min("loaded_at").alias("arrived_at"))
    )
    known = F.col("behavior_updated_at").isNotNull()
    future = F.col("behavior_updated_at") > F.col("asof_date")
    counts = stored.join(arrivals, SNAPSHOT, "left").groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        _count(future).alias("future_rows"),
        _count(known & ~future & (F.col("arrived_at") > F.col("asof_date"))).alias("late_rows"),
        _count(known & ~future & F.col("arrived_at").isNull()).alias("unknown_rows"),
    )
    return _per_version(spark, tables_dir, counts).withColumn("leaking_rows", F.col("future_rows") + F.col("late_rows"))


TRAINING_SET_LEAKAGE_AUDIT_SQL = """
WITH r AS (
  SELECT t.dataset_id, behavior_updated_at AS b, asof_date AS a,
         (SELECT min(loaded_at) FROM purchase_behavior p
          WHERE p.customer_id = t.customer_id AND p.updated_at = t.behavior_updated_at) AS arrived
  FROM training_rows t
)
SELECT c.dataset_id, c.dataset_name, c.version_name, count(r.dataset_id) AS row_count,
       count(*) FILTER (WHERE b > a) AS future_rows, count(*) FILTER (WHERE b <= a AND arrived > a) AS late_rows,
       count(*) FILTER (WHERE b <= a AND arrived IS NULL) AS unknown_rows,
       count(*) FILTER (WHERE b > a OR arrived > a) AS leaking_rows
FROM dataset_catalog c LEFT JOIN r ON r.dataset_id = c.dataset_id GROUP BY 1, 2, 3
"""


def dataset_reproduction_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each version could be rebuilt: stored rows whose snapshot still says the same, has changed, or is gone.

    The changed and missing rows are written to a table of the workspace, for looking into.
    """
    versions = read_table(spark, tables_dir, "dataset_catalog", ["dataset_id"])
    stored = read_table(spark, tables_dir, "training_rows").join(versions, "dataset_id", "left_semi")
    source = (
        read_table(spark, tables_dir, "purchase_behavior", ["customer_id", "updated_at", *VALUES])
        .withColumnRenamed("updated_at", "behavior_updated_at").where("behavior_updated_at IS NOT NULL").distinct()
    )
    same = [stored[c] == source[c] for c in SNAPSHOT] + [stored[c].eqNullSafe(source[c]) for c in VALUES]
    unlike = stored.where("behavior_updated_at IS NOT NULL").join(source, same, "left_anti")
    present = source.select(*SNAPSHOT).distinct().withColumn("_present", F.lit(True))
    ws = Workspace.for_input(spark, tables_dir)
    faulty = ws.overwrite(
        unlike.join(present, SNAPSHOT, "left")
        .withColumn("finding", F.when(F.col("_present"), "changed").otherwise("missing")).drop("_present"),
        UNREPRODUCED_ROWS,
    )
    totals = stored.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("row_count"), _count(F.col("behavior_updated_at").isNull()).alias("no_snapshot_rows")
    )
    findings = faulty.groupBy("dataset_id").agg(
        _count(F.col("finding") == "changed").alias("changed_rows"), _count(F.col("finding") == "missing").alias("missing_rows")
    )
    reproduced = F.expr("row_count - no_snapshot_rows - changed_rows - missing_rows").alias("reproduced_rows")
    return _per_version(spark, tables_dir, totals, findings).select(
        *VERSION, "row_count", reproduced, "changed_rows", "missing_rows", "no_snapshot_rows"
    )


DATASET_REPRODUCTION_CHECK_SQL = """
WITH r AS (
  SELECT t.dataset_id, CASE
    WHEN behavior_updated_at IS NULL THEN 'none'
    WHEN NOT EXISTS (SELECT 1 FROM purchase_behavior p
                     WHERE p.customer_id = t.customer_id AND p.updated_at = t.behavior_updated_at) THEN 'missing'
    WHEN EXISTS (SELECT 1 FROM purchase_behavior p
                 WHERE p.customer_id = t.customer_id AND p.updated_at = t.behavior_updated_at
                   AND p.avg_order_value IS NOT DISTINCT FROM t.avg_order_value
                   AND p.purchase_frequency IS NOT DISTINCT FROM t.purchase_frequency
                   AND p.monthly_customer_value IS NOT DISTINCT FROM t.monthly_customer_value) THEN 'same'
    ELSE 'changed' END AS finding
  FROM training_rows t
)
SELECT c.dataset_id, c.dataset_name, c.version_name, count(finding) AS row_count,
       count(*) FILTER (WHERE finding = 'same') AS reproduced_rows,
       count(*) FILTER (WHERE finding = 'changed') AS changed_rows,
       count(*) FILTER (WHERE finding = 'missing') AS missing_rows,
       count(*) FILTER (WHERE finding = 'none') AS no_snapshot_rows
FROM dataset_catalog c LEFT JOIN r ON r.dataset_id = c.dataset_id GROUP BY 1, 2, 3
"""


def dataset_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that each version added, dropped, changed or kept against the version before it.

    Each distinct stored row counts once for its own version and once, as the state before,
    for the next. A customer has changed if one of its rows stands on one side only.
    """
    order = Window.partitionBy("dataset_name").orderBy(version_number().asc_nulls_first(), "version_name", "dataset_id")
    versions = read_table(spark, tables_dir, "dataset_catalog", VERSION).select(
        *VERSION, F.lag("version_name").over(order).alias("previous_version"), F.lead("dataset_id").over(order).alias("_next")
    )
    content = ["customer_id", "behavior_updated_at", *VALUES]
    sides = F.array(
        F.struct(F.col("dataset_id").alias("id"), F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct(F.col("_next").alias("id"), F.lit(0).alias("now"), F.lit(1).alias("before")),
    )
    rows = (
        read_table(spark, tables_dir, "training_rows", ["dataset_id", *content])
        .join(versions.select("dataset_id", "_next"), "dataset_id")
        .select(*content, F.inline(sides)).where("id IS NOT NULL")
        .groupBy("id", *content).agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    customers = rows.groupBy("id", "customer_id").agg(
        F.max("now").alias("now"), F.max("before").alias("before"), F.max(F.col("now") != F.col("before")).alias("differs")
    )
    now, before = F.col("now") == 1, F.col("before") == 1
    counts = customers.groupBy(F.col("id").alias("dataset_id")).agg(
        _count(now).alias("customers"),
        _count(now & ~before).alias("added"),
        _count(before & ~now).alias("dropped"),
        _count(now & before & F.col("differs")).alias("changed"),
        _count(now & before & ~F.col("differs")).alias("unchanged"),
    )
    return versions.drop("_next").join(counts, "dataset_id", "left").fillna(0, counts.columns[1:])


DATASET_VERSION_DIFF_SQL = """
WITH v AS (
  SELECT dataset_id, dataset_name, version_name, lag(version_name) OVER w AS previous_version,
         lag(dataset_id) OVER w AS previous_id
  FROM dataset_catalog
  WINDOW w AS (PARTITION BY dataset_name ORDER BY TRY_CAST(split_part(version_name, '_', -1) AS BIGINT) NULLS FIRST,
               version_name, dataset_id)
),
c AS (
  SELECT dataset_id, customer_id,
         list_sort(list(DISTINCT concat_ws('|', coalesce(CAST(behavior_updated_at AS VARCHAR), '-'),
           coalesce(CAST(avg_order_value AS VARCHAR), '-'), coalesce(CAST(purchase_frequency AS VARCHAR), '-'),
           coalesce(CAST(monthly_customer_value AS VARCHAR), '-')))) AS content
  FROM training_rows GROUP BY 1, 2
),
now AS (SELECT v.dataset_id, c.customer_id, c.content FROM v JOIN c ON c.dataset_id = v.dataset_id),
was AS (SELECT v.dataset_id, c.customer_id, c.content FROM v JOIN c ON c.dataset_id = v.previous_id),
d AS (
  SELECT coalesce(now.dataset_id, was.dataset_id) AS dataset_id, now.content AS n, was.content AS w
  FROM now FULL JOIN was ON now.dataset_id = was.dataset_id AND now.customer_id = was.customer_id
)
SELECT v.dataset_id, v.dataset_name, v.version_name, v.previous_version, count(n) AS customers,
       count(*) FILTER (WHERE n IS NOT NULL AND w IS NULL) AS added,
       count(*) FILTER (WHERE n IS NULL AND w IS NOT NULL) AS dropped,
       count(*) FILTER (WHERE n <> w) AS changed, count(*) FILTER (WHERE n = w) AS unchanged
FROM v LEFT JOIN d ON d.dataset_id = v.dataset_id GROUP BY 1, 2, 3, 4
"""
