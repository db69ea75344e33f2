"""Helpers shared by the corpus operators: intermediate tables and word counting."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.sources.tables import table_path
from valuecast.sources.workspace import ensure_checkpoint_dir

# A word is a run of anything but the six ASCII white-space characters. ``bytes.split()``
# without arguments cuts UTF-8 text in the same places.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    This cuts the lineage: later steps read files that every executor can reach, so
    losing an executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame) -> DataFrame:
    """``df`` as a written table with a unique long ``_row``, for rows whose ids are null or repeated."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()))


def word_count(text: str | Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*keys: Column) -> Column:
    """A repeatable pseudo-random number in (0, 1], drawn from a hash of ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + F.lit(1)).cast("double") * F.lit(2.0**-53)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
