"""Rendezvous sharding: place records on weighted shards by a hash of their key.

Every shard draws an exponential number for every key, scaled by its weight, and the
smallest draw wins. A shard added later can only win keys for itself, so growing from n
to n + 1 equal shards moves about 1 / (n + 1) of the records and no others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from valuecast.llm.common import uniform

# Rows of a shard are numbered cell by cell, so no task sorts a whole shard.
CELLS = 4096


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard (int from 0) that wins ``key``. A shard of weight 0 gets nothing.

    A null key is a key like any other: all rows without one share a shard.
    """
    key = F.col(key) if isinstance(key, str) else key
    draws = [
        F.struct((-F.log(uniform(key, F.lit(shard))) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))
        for shard, weight in enumerate(weights)
        if weight > 0
    ]
    if not draws:
        raise ValueError("at least one shard needs a weight above zero")
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], order: Sequence[str] = ()) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 within the shard) and ``grown_shard``.

    ``grown_shard`` is where the record would go with one more shard of the mean weight.
    ``order`` names columns that settle the slot order of rows that share a key; rows
    equal in those too are interchangeable. Columns of ``df`` named like an added one are
    replaced. An empty table gives an empty result.
    """
    df = df.drop("shard", "slot", "grown_shard")
    mean = sum(weights) / len(weights)
    cell = F.pmod(F.xxhash64(F.col(key), F.lit("cell")), F.lit(CELLS))
    placed = df.withColumns({
        "shard": rendezvous_shard(key, weights),
        "grown_shard": rendezvous_shard(key, [*weights, mean]),
        "_cell": cell,
    })
    # Shard and cell depend on the key alone, so this pass reads only the key column.
    before = W.partitionBy("shard").orderBy("_cell").rowsBetween(W.unboundedPreceding, -1)
    offsets = (
        df.select(rendezvous_shard(key, weights).alias("shard"), cell.alias("_cell"))
        .groupBy("shard", "_cell").count()
        .select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    within = F.row_number().over(W.partitionBy("shard", "_cell").orderBy(key, *order))
    return (
        placed.join(offsets, ["shard", "_cell"])
        .withColumn("slot", F.col("_offset") + within - 1)
        .select(*df.columns, "shard", "slot", "grown_shard")
    )
