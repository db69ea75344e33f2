"""Mix sources to target weights with weighted sampling inside each source.

Targets share a word budget over the sources by weight. A source first contributes whole
epochs; the rest of its target is filled by Efraimidis-Spirakis sampling: every document
draws an exponential key scaled by its quality weight, and the smallest keys are taken
until the budget is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from valuecast.llm.common import uniform

# A source is ranked in this many slices of the key range, so no task sorts a whole source.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Word targets of the sources: ``sizes`` (source, source_size) plus ``target``.

    Sources in code-point order, null last, take ``weights`` in turn, repeating. Together
    they get ``share`` times all words. A target stops at ``most`` times its source's
    size and the others take over the excess by weight, until none is above. There is
    one row per source, so the windows over all rows stay small.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    everything = W.partitionBy()
    fill = W.orderBy("_full_at", F.col("source").asc_nulls_last())
    ranked = (
        sizes.withColumn("_weight", weight)
        .withColumn("_cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        # The water level if every source that fills up earlier is at its cap.
        .withColumn("_capped", F.coalesce(F.sum("_cap").over(fill.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_open", F.sum("_weight").over(fill.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("_level", (F.col("_budget") - F.col("_capped")) / F.col("_open"))
    )
    # Levels only rise as full sources leave, so the first source below its cap has the lowest open level.
    level = F.min(F.when(F.col("_full_at") > F.col("_level"), F.struct("_full_at", "_level"))).over(everything)["_level"]
    return ranked.withColumn(
        "target", F.least(F.col("_cap"), F.coalesce(F.col("_weight") * level, F.col("_cap")))
    ).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has doc_id, source, size (words, not null) and quality (sampling weight; null
    or not above zero counts as 1). Adds ``source_size``, ``target``, ``copies`` and
    ``taken`` (copies times size). Documents are taken whole: the one on the budget's edge
    is taken if more than half of it fits, so a source misses its target by at most half a
    document. Repeated ids are separate documents. Empty documents never count.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).select(
        F.col("source").alias("_source"), "source_size", "target"
    )
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(F.lit(1.0))
    draw = -F.log(uniform(F.col("doc_id"), F.lit(seed))) / quality
    keyed = docs.withColumn("_draw", draw).withColumn(
        "_slice", F.floor((F.lit(1.0) - F.exp(-F.col("_draw"))) * SLICES).cast("int")
    )
    earlier = W.partitionBy("source").orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    slices = (
        keyed.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
        .withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
        .select(F.col("source").alias("_source"), F.col("_slice").alias("_part"), "_before")
        .join(targets.withColumnRenamed("_source", "_name"), F.expr("_source <=> _name")).drop("_name")
    )
    upto = W.partitionBy("source", "_slice").orderBy("_draw", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    middle = F.col("_before") + F.col("_sum") - F.col("size") / 2
    return (
        keyed.join(slices, F.expr("source <=> _source AND _slice = _part"))
        .withColumn("_sum", F.sum("size").over(upto))
        .withColumn("_epochs", epochs)
        .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
        .withColumn("copies", (F.col("_epochs") + F.when((F.col("size") > 0) & (middle <= F.col("_rest")), 1).otherwise(0)).cast("int"))
        .withColumn("taken", (F.col("copies") * F.col("size")).cast("long"))
        .select(*docs.columns, "source_size", "target", "copies", "taken")
    )
