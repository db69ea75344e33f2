"""Table files that land in a folder, read as a stream of micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuecast.sources.tables import SCHEMAS

# Micro-batches that the files of a folder are dealt to. Each has a cost of its own, however few rows it brings.
BATCHES = 6


def arriving_rows(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of ``table`` from the files in ``landing_dir``.

    Without ``files_per_batch``, a backlog takes about ``BATCHES`` micro-batches, whatever number of files it came in.
    """
    schema = ", ".join(f"{c} {t.simpleString()}" for c, t in SCHEMAS[table].items())
    if files_per_batch is None:
        files_per_batch = max(1, -(-len(spark.read.schema(schema).parquet(landing_dir).inputFiles()) // BATCHES))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
