"""Dataset catalog jobs: next and latest version of each stored training dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from valuecast.operators.datasets import latest_versions, next_versions
from valuecast.sources.tables import read_table

EXTRA_DATASET_NAMES = ["training_dataset_v2"]


def dataset_next_version(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None) -> DataFrame:
    """Next version name of each dataset; ``names`` defaults to the listed names plus 'training_dataset_v2'."""
    catalog = read_table(spark, tables_dir, "dataset_catalog", ["dataset_name", "version_name"])
    if names is None:
        extra = spark.createDataFrame([(n,) for n in EXTRA_DATASET_NAMES], "dataset_name string")
        wanted = catalog.select("dataset_name").unionByName(extra).distinct()
    else:
        wanted = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "dataset_name string")
    return next_versions(catalog, wanted)


DATASET_NEXT_VERSION_SQL = """
WITH names AS (SELECT dataset_name FROM dataset_catalog UNION SELECT 'training_dataset_v2'),
n AS (SELECT dataset_name, max(TRY_CAST(split_part(version_name, '_', -1) AS BIGINT)) AS v
      FROM dataset_catalog GROUP BY 1)
SELECT names.dataset_name, 'V_' || CAST(coalesce(n.v, 0) + 1 AS VARCHAR) AS next_version
FROM names LEFT JOIN n ON names.dataset_name = n.dataset_name
"""


def dataset_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored version of each dataset by numeric version order."""
    catalog = read_table(spark, tables_dir, "dataset_catalog")
    return latest_versions(catalog)


DATASET_LATEST_VERSION_SQL = """
SELECT dataset_name, version_name, location, row_count FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_name ORDER BY TRY_CAST(split_part(version_name, '_', -1) AS BIGINT)
         DESC NULLS LAST, version_name DESC, dataset_id DESC) AS rn
  FROM dataset_catalog) WHERE rn = 1
"""
