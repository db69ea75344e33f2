"""Clean a text corpus and lay it out for training.

The stages run in order, each on everything the one before it kept: drop toxic documents,
keep one document of each near-duplicate group, drop documents that hold benchmark items,
repeat or leave out documents to give the sources their target weights, and place the rest
on shards. ``run`` applies them to the documents table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.llm import decontamination, mixing, sharding, simhash, toxicity
from valuecast.llm.common import read, stored, with_row_keys, word_count
from valuecast.llm.queries import quality_weights


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity, by a lexicon learned from the labels."""
    lexicon = toxicity.fit_lexicon(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(lexicon, "text") < 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, or any if none has an id."""
    keyed = with_row_keys(docs)
    ranked = keyed.withColumn("_id", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    groups = simhash.near_duplicates(ranked, "_id", shingle=3, distance=3)
    return keyed.join(groups.select("component_id._row").distinct(), "_row", "left_semi").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    indexes = decontamination.index_items(read(spark, sf_dir, "benchmark"))
    return docs.where(F.size(decontamination.leaked_items(indexes, "text")) == 0)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    keyed = with_row_keys(docs)
    sized = keyed.select("_row", "doc_id", "source", word_count("text").alias("size"))
    weighted = stored(sized.join(quality_weights(read(spark, sf_dir, "labels")), "doc_id", "left"))
    copies = mixing.mix_sources(weighted).where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    repeated = keyed.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their place on 16 equal shards."""
    return sharding.assign_shards(docs, "doc_id", [1.0] * 16)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaked),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read again."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
