"""The corpus operators applied to whole tables, with production settings.

Each job takes (spark, folder of input tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.llm import (
    bit_slices, class_lm, decontamination, language, mixing, sharding, simhash, suffixes, toxicity, vectors, word_windows,
)
from valuecast.llm.common import read, stored, word_count


def fold_of(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document on one of 16 equal shards by its id, and say where a 17th would move it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(docs, "doc_id", [1.0] * 16, ["text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weight of labelled documents: good ones are four times as likely as bad ones."""
    return labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)).alias("quality")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of one and a half times the corpus."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    weighted = stored(docs.join(quality_weights(read(spark, tables_dir, "labels")), "doc_id", "left"))
    return mixing.mix_sources(weighted).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one fifth of the labels is held out of the training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.fit_lexicon(docs, read(spark, tables_dir, "labels").where(fold_of(5) != 0))
    scored = docs.select("doc_id", (fold_of(5) == 0).alias("held_out"), toxicity.toxicity(lexicon, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in training documents, one row per document and item."""
    indexes = decontamination.index_items(read(spark, tables_dir, "benchmark"))
    docs = read(spark, tables_dir, "documents").select("doc_id", decontamination.leaked_items(indexes, "text").alias("leaks"))
    return docs.select("doc_id", F.inline("leaks"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fifth of the documents is held out of the training."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(fold_of(5) != 0))
    found = docs.select("doc_id", (fold_of(5) == 0).alias("held_out"), language.identify_language(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a class bigram model that has not seen one seventh of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = class_lm.fit_class_model(docs.where(fold_of(7) != 2))
    scored = class_lm.score_texts(model, docs.withColumn("held_out", fold_of(7) == 2))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product with every twentieth one."""
    rows = vectors.usable_vectors(read(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return vectors.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=20)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document without its passages of 35 or more words that stand anywhere else."""
    found = word_windows.remove_repeated_windows(read(spark, tables_dir, "documents"), window=35)
    return found.select("doc_id", F.col("removal.size").alias("n_words"), F.col("removal.removed").alias("n_removed"),
                        "removal.kept_sha256")


def repeated_substrings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document without its strings of 100 or more bytes that stand earlier in the corpus."""
    found = suffixes.remove_repeated_substrings(read(spark, tables_dir, "documents"), window=100)
    return found.select("doc_id", F.col("removal.size").alias("n_bytes"), F.col("removal.removed").alias("n_removed"),
                        F.col("removal.spans").alias("n_spans"), "removal.kept_sha256")


def top_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the largest integer inner product with every fiftieth one, found exactly."""
    rows = stored(bit_slices.quantised(read(spark, tables_dir, "embeddings"), "vec_id", "embedding"))
    return bit_slices.top_products(bit_slices.build_index(rows), rows.where("vec_id % 50 = 0"), k=5)
