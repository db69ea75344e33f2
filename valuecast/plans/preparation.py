"""Jobs that prepare what the feature job reads: the cleaned customer extract and monthly behaviour snapshots."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from valuecast.config import ENTITY_KEY
from valuecast.plans.reports import report
from valuecast.sources.tables import SCHEMAS, read_table
from valuecast.sources.workspace import Workspace, written

# Spellings that stand for each category, in lower case.
SPELLINGS = {
    "gender": {"male": "male", "m": "male", "female": "female", "f": "female", "other": "other"},
    "loyalty_tier": {"low": "low", "medium": "medium", "high": "high"},
}


def standardised(column: str, spellings: dict[str, str]) -> Column:
    """The category that a text stands for, whatever its case and outer white space; null for any other text."""
    text = F.translate(F.btrim(column, F.lit(" \t\r\n")), string.ascii_uppercase, string.ascii_lowercase)
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in spellings.items() for x in pair]), text)


def newest_rows(rows: DataFrame, key: str, time: str) -> DataFrame:
    """The newest row of every key, taken whole; ties go to the greatest row in column order, nulls lowest.

    This is one aggregation with partial results, so a key with many rows never gathers in one task.
    """
    order = [time, *[c for c in rows.columns if c not in (key, time)]]
    return rows.groupBy(key).agg(F.max(F.struct(*order)).alias("row")).select(key, "row.*").select(*rows.columns)


def customer_cleaning_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer, with gender and loyalty tier in the categories that the encoders know.

    Kept rows whose category is not recognised also go to the table ``quarantine_customers``, as they
    were delivered. The job reports how many rows were superseded and how many values changed.
    """
    ws = Workspace.for_input(spark, tables_dir)
    customers = read_table(spark, tables_dir, "customers")
    kept = written(newest_rows(customers, ENTITY_KEY, "updated_at"))
    clean = {c: standardised(c, spellings) for c, spellings in SPELLINGS.items()}
    unrecognised = [F.col(c).isNotNull() & value.isNull() for c, value in clean.items()]
    ws.overwrite(kept.where(unrecognised[0] | unrecognised[1]), "quarantine_customers")
    changed = kept.agg(*[F.count_if(~F.col(c).eqNullSafe(value)) for c, value in clean.items()], F.count("*")).first()
    report(spark, ws, "customer_cleaning_run", "superseded_rows", customers.count() - changed[2])
    report(spark, ws, "customer_cleaning_run", "changed_values", changed[0] + changed[1])
    return ws.overwrite(kept.withColumns(clean), "customers_clean").select(*SCHEMAS["customers"])


CUSTOMER_CLEANING_RUN_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, age DESC NULLS LAST,
         gender DESC NULLS LAST, state DESC NULLS LAST, annual_income DESC NULLS LAST, loyalty_tier DESC NULLS LAST,
         tenure_months DESC NULLS LAST, signup_date DESC NULLS LAST) AS place
  FROM customers
),
kept AS (SELECT *, lower(trim(gender, E' \t\r\n')) AS g, lower(trim(loyalty_tier, E' \t\r\n')) AS t FROM ranked WHERE place = 1)
SELECT customer_id, age,
       CASE WHEN g IN ('male', 'm') THEN 'male' WHEN g IN ('female', 'f') THEN 'female' WHEN g = 'other' THEN g END AS gender,
       state, annual_income, CASE WHEN t IN ('low', 'medium', 'high') THEN t END AS loyalty_tier,
       tenure_months, signup_date, updated_at
FROM kept
"""


def monthly_snapshots(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Behaviour of every customer at each month start after the first order, up to the month after the last order of all.

    Orders are summed per customer and month first, so what follows holds at most one row per month for
    a customer, however many orders there are. The columns are those of the behaviour table.
    """
    flagged = lines.distinct().where("l_returnflag IS NOT NULL").groupBy("l_orderkey").agg(
        F.count("*").alias("lines"), F.count_if(F.col("l_returnflag") == "R").alias("returned"))
    # Months count from year 0; an order belongs to the snapshot at the end of its month and to all later ones.
    month = (F.year("o_orderdate") * 12 + F.month("o_orderdate")).alias("month")
    monthly = written(orders.join(flagged, F.col("o_orderkey") == F.col("l_orderkey"), "left").groupBy("o_custkey", month).agg(
        F.count("*").alias("orders"), F.count("o_totalprice").alias("priced"), F.sum("o_totalprice").alias("spent"),
        F.max("o_orderdate").alias("last"), F.sum("lines").alias("lines"), F.sum("returned").alias("returned")))
    last_month = monthly.agg(F.max("month")).first()[0]
    every = monthly.groupBy("o_custkey").agg(F.min("month").alias("first")).select(
        "o_custkey", F.explode(F.sequence("first", F.lit(last_month).cast("int"))).alias("month"))

    by_month = W.partitionBy("o_custkey").orderBy("month")
    so_far, year = by_month.rowsBetween(W.unboundedPreceding, 0), by_month.rowsBetween(-11, 0)
    total = lambda c, span: F.sum(c).over(span)
    return every.join(monthly, ["o_custkey", "month"], "left").select(
        F.col("o_custkey").cast("long").alias("customer_id"),
        F.try_divide(total("spent", so_far), total("priced", so_far)).alias("avg_order_value"),
        (F.coalesce(total("orders", year), F.lit(0)) / 12).alias("purchase_frequency"),
        F.try_divide(total("returned", so_far), total("lines", so_far)).alias("return_rate"),
        (F.coalesce(total("spent", year), F.lit(0.0)) / 12).alias("monthly_customer_value"),
        F.to_date(F.max("last").over(so_far)).alias("last_purchase_date"),
        total("orders", so_far).alias("total_orders"),
        # month 1 of the count above is January of year 0, and the snapshot lies one month on.
        F.make_date(F.expr("month div 12"), F.col("month") % 12 + 1, F.lit(1)).cast("timestamp_ntz").alias("updated_at"))


def behavior_snapshot_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly behaviour snapshots, the target included, from raw orders and their line items.

    Orders without a customer or a date are left out and counted in the job reports.
    """
    ws = Workspace.for_input(spark, tables_dir)
    orders = read_table(spark, tables_dir, "orders", ["o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"])
    usable = F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()
    report(spark, ws, "behavior_snapshot_build", "orders_left_out", orders.where(~usable).count())
    return ws.overwrite(monthly_snapshots(orders.where(usable), read_table(spark, tables_dir, "lineitem")), "behavior_snapshots")


BEHAVIOR_SNAPSHOT_BUILD_SQL = """
WITH o AS (SELECT * FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
l AS (SELECT l_orderkey, count(*) AS n, count(*) FILTER (WHERE l_returnflag = 'R') AS returned
      FROM (SELECT DISTINCT * FROM lineitem) WHERE l_returnflag IS NOT NULL GROUP BY 1),
c AS (SELECT o_custkey, min(o_orderdate) AS first_order FROM o GROUP BY 1),
s AS (
  SELECT o_custkey, CAST(unnest(generate_series(date_trunc('month', first_order) + INTERVAL 1 MONTH,
         (SELECT date_trunc('month', max(o_orderdate)) + INTERVAL 1 MONTH FROM o), INTERVAL 1 MONTH)) AS TIMESTAMP) AS t
  FROM c
)
SELECT s.o_custkey AS customer_id, avg(o_totalprice) AS avg_order_value,
       count(*) FILTER (WHERE o_orderdate >= t - INTERVAL 12 MONTH) / 12 AS purchase_frequency,
       sum(returned) / nullif(sum(n), 0) AS return_rate,
       coalesce(sum(o_totalprice) FILTER (WHERE o_orderdate >= t - INTERVAL 12 MONTH), 0) / 12 AS monthly_customer_value,
       CAST(max(o_orderdate) AS DATE) AS last_purchase_date, count(*) AS total_orders, t AS updated_at
FROM s JOIN o ON o.o_custkey = s.o_custkey AND o.o_orderdate < s.t LEFT JOIN l ON l.l_orderkey = o.o_orderkey
GROUP BY s.o_custkey, s.t
"""
