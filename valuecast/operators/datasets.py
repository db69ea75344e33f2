"""Versioned datasets and point-in-time training sets.

Dataset versions are named ``V_<n>``; the number is the text after the last
underscore read as a base-10 integer, so ``V_10`` follows ``V_9`` and ``V_03``
is 3. Gaps are not filled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.functions.columns import ntz_literal
from valuecast.operators.asof import expand_match, latest_as_of


def version_number(version_name: str | Column = "version_name") -> Column:
    """Integer after the last underscore of a version name; NULL when it is not a number."""
    c = F.col(version_name) if isinstance(version_name, str) else version_name
    return F.substring_index(c, "_", -1).try_cast("long")


def next_versions(catalog: DataFrame, names: DataFrame) -> DataFrame:
    """Next version name per dataset name: ``V_`` and the greatest number plus one, ``V_1`` if none."""
    latest = catalog.groupBy("dataset_name").agg(F.max(version_number()).alias("_n"))
    return names.join(latest, on="dataset_name", how="left").select(
        "dataset_name",
        F.concat(F.lit("V_"), (F.coalesce(F.col("_n"), F.lit(0)) + 1).cast("string")).alias("next_version"),
    )


def latest_versions(catalog: DataFrame) -> DataFrame:
    """The catalog row with the greatest version number per dataset name, ties by version name, then by dataset id if there is one."""
    number = [c for c in ("dataset_id",) if c in catalog.columns]
    best = catalog.groupBy("dataset_name").agg(
        F.max(F.struct(version_number().alias("n"), "version_name", *number, "location", "row_count")).alias("_b")
    )
    return best.select("dataset_name", "_b.version_name", "_b.location", "_b.row_count")


def entity_spine(entities: DataFrame, keys: Sequence[str], asof: dt.datetime) -> DataFrame:
    """One row per distinct entity key, stamped with a single as-of time."""
    return entities.select(*keys).distinct().withColumn("asof_date", ntz_literal(asof))


def point_in_time_rows(
    feature_rows: DataFrame,
    keys: Sequence[str],
    feature_time: str,
    asof: dt.datetime,
    tie_breakers: Sequence[str],
    entities: DataFrame | None = None,
) -> DataFrame:
    """One row per entity: its newest feature row at or before ``asof``, carried whole.

    Entities come from ``entities`` (any frame holding the keys; by default
    the keys of ``feature_rows``). Entities without an eligible row keep
    their spine row with NULL columns.
    """
    value_cols = [c for c in feature_rows.columns if c not in keys]
    spine = entity_spine(feature_rows if entities is None else entities, keys, asof)
    latest = latest_as_of(
        feature_rows, keys, feature_time, ntz_literal(asof), value_cols, tie_breakers
    )
    joined = spine.join(latest, on=list(keys), how="left")
    return expand_match(joined, value_cols)


def catalog_union(spark: SparkSession, listed: DataFrame | None, stored: DataFrame | None) -> DataFrame:
    """Catalog rows of the input listing and of this workspace's own writes."""
    cols = ["dataset_name", "version_name"]
    parts = [df.select(*cols) for df in (listed, stored) if df is not None]
    if not parts:
        return spark.createDataFrame([], "dataset_name string, version_name string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
