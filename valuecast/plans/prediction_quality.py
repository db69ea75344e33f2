"""How far to trust single predictions: ranges for the ones still open, and groups where the model errs most."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.config import MAIN_MODEL
from valuecast.operators import monitor as m
from valuecast.operators.order_statistics import kth_smallest, quantiles
from valuecast.sources.tables import SCHEMAS, read_table
from valuecast.sources.workspace import written

Y, P = "monthly_customer_value", "prediction"
GROUP = ["model_name", "model_version", "gender"]
TRAITS = ["gender", "loyalty_tier", "age", "annual_income", "tenure_months", "avg_order_value", "purchase_frequency",
          "return_rate", "total_orders", "days_since_last_purchase"]


def prediction_intervals(spark: SparkSession, tables_dir: str, level: str = "0.9") -> DataFrame:
    """Range of every prediction without an actual value that should hold it ``level`` of the time.

    The margin is an order statistic of the past absolute errors of the same model version and
    gender (split-conformal prediction). Groups with too few errors get no range.
    """
    log = m.once_per_id(read_table(spark, tables_dir, "prediction_log", ["prediction_id", "customer_id", *GROUP, P, Y]))
    # Null is a value of its own here, so groups are known by a text of their values.
    rows = written(log.where(F.col(P).isNotNull()).withColumn("g", F.to_json(F.struct(*GROUP))))
    errors = rows.where(F.col(Y).isNotNull()).select("g", F.abs(F.col(Y) - F.col(P)).alias("x"))
    # Decimal arithmetic: 0.9 * 10 is 9, not slightly more.
    sizes = errors.groupBy("g").agg(F.count("*").alias("n_errors")).withColumn(
        "k", F.ceil(F.lit(level).cast("decimal(12,10)") * (F.col("n_errors") + 1)).cast("long"))
    margins = sizes.join(kth_smallest(errors, sizes.select("g", "k")), ["g", "k"], "left")
    waiting = rows.where(F.col(Y).isNull()).join(margins, "g", "left")
    return waiting.select("prediction_id", "customer_id", *GROUP, P, F.coalesce("n_errors", F.lit(0)).alias("n_errors"),
                          (F.col(P) - F.col("x")).alias("lower"), (F.col(P) + F.col("x")).alias("upper"))


def weak_slices(rows: DataFrame, traits: list[str], numbers: list[str], error: str, share: int = 100, ratio: float = 1.25,
                depth: int = 3) -> DataFrame:
    """Combinations of up to ``depth`` traits with errors ``ratio`` times those of every wider slice.

    Numbers count by quartile. Slices hold at least one ``share``-th of the rows; as a slice has
    no more rows than any wider one, each level looks only at combinations of what the
    level before kept, which also bounds their number. Rows are first summed per combination of
    all traits, so each level reads that summary.
    """
    quartiles = quantiles(rows, numbers, 4)

    def condition(trait: str):
        code = F.col(trait).cast("string") if trait not in quartiles else sum(
            ((F.col(trait) > q).cast("int") for q in quartiles[trait]), F.lit(1)).cast("string")
        return F.when(F.col(trait).isNull(), f"{trait} is null").otherwise(F.concat(F.lit(f"{trait}="), code))

    names = [f"c{i}" for i in range(len(traits))]
    cells = written(rows.select(*[condition(t).alias(c) for t, c in zip(traits, names)], F.col(error).alias("error"))
                    .groupBy(*names).agg(F.count("*").alias("n"), F.sum("error").alias("total")))
    whole = cells.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    n_rows, overall = whole["n"] or 0, (whole["total"] or 0.0) / max(whole["n"] or 1, 1)
    levels: list[DataFrame] = []
    for size in range(1, min(depth, len(traits)) + 1):
        slices = F.explode(F.array(*[F.array(*group) for group in combinations(names, size)])).alias("conditions")
        found = cells.select(slices, "n", "total").where("NOT exists(conditions, c -> c IS NULL)")
        if size > 2:
            # Kept pairs number at most ``share`` per pair of traits.
            kept = levels[-1].select(F.col("conditions").alias("head"))
            found = found.join(F.broadcast(kept), F.slice("conditions", 1, size - 1) == F.col("head"), "left_semi")
        kept = found.groupBy("conditions").agg(F.sum("n").alias("row_count"), (F.sum("total") / F.sum("n")).alias("mae"))
        levels.append(written(kept.where(F.col("row_count") * share >= n_rows)))
        if size == 1:
            frequent = [r[0] for r in levels[0].select(F.element_at("conditions", 1)).collect()]  # at most ``share`` per trait
            cells = cells.withColumns({c: F.when(F.col(c).isin([f for f in frequent if f.startswith((f"{t}=", f"{t} is null"))]), F.col(c))
                                       for t, c in zip(traits, names)})
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    without_one = F.expr("transform(sequence(1, size(conditions)), i -> filter(conditions, (c, j) -> j != i - 1))")
    wider = every.where("size(conditions) > 1").select("conditions", F.explode(without_one).alias("parent")).join(
        every.select(F.col("conditions").alias("parent"), F.col("mae").alias("wider_mae")), "parent").groupBy("conditions").agg(
        F.max("wider_mae").alias("wider_mae"))
    return every.join(wider, "conditions", "left").where(
        F.col("mae") >= ratio * F.coalesce("wider_mae", F.lit(overall))
    ).select(F.array_join("conditions", " & ").alias("slice"), F.size("conditions").cast("long").alias("conditions"), "row_count", "mae",
             F.try_divide("mae", F.lit(overall)).alias("mae_ratio"))


def weak_slice_search(spark: SparkSession, tables_dir: str, traits: list[str] = TRAITS) -> DataFrame:
    """Groups of customers, by up to three traits, where the main model errs far more than around them."""
    columns = ["prediction_id", "model_name", *traits, P, Y]
    log = m.model_rows(read_table(spark, tables_dir, "prediction_log", columns), MAIN_MODEL)
    rows = log.where(F.col(P).isNotNull() & F.col(Y).isNotNull()).withColumn("error", F.abs(F.col(Y) - F.col(P)))
    numbers = [t for t in traits if SCHEMAS["prediction_log"][t].simpleString() != "string"]
    return weak_slices(rows, traits, numbers, "error")
