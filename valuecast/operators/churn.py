"""Churn demo tables: the subscriber-usage join, the churn rule and churn rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecast.functions.columns import ratio_round_half_away

# Weighted conditions of the churn rule: (points, column, comparison, value).
CHURN_RULE = [
    (40, "satisfaction_score", "<=", 3),
    (25, "support_tickets", ">=", 5),
    (20, "avg_monthly_sessions", "<", 5),
    (30, "contract_type", "==", "month-to-month"),
    (15, "tenure_months", "<", 6),
    (10, "plan_type", "==", "basic"),
]

_COMPARE = {
    "<=": lambda c, v: c <= v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "==": lambda c, v: c == v,
}
# The rule labels churn when score plus noise in [0, 30] exceeds this.
CHURN_THRESHOLD = 70
CHURN_NOISE_MAX = 30


def join_subscriber_usage(subscribers: DataFrame, usage: DataFrame) -> DataFrame:
    """Inner join on subscriber_id with one copy of the key; repeated usage rows multiply."""
    return subscribers.join(usage, on="subscriber_id", how="inner").select(
        "subscriber_id", "plan_type", "contract_type", "tenure_months", "monthly_charge",
        "avg_monthly_sessions", "support_tickets", "satisfaction_score", "churned",
    )


def rule_score() -> F.Column:
    """Sum of the churn rule's weighted conditions; a NULL input adds nothing."""
    return sum(
        (
            F.when(_COMPARE[op](F.col(column), F.lit(value)), F.lit(points)).otherwise(F.lit(0))
            for points, column, op, value in CHURN_RULE
        ),
        F.lit(0),
    ).cast("long")


def score_churn_rule(joined: DataFrame) -> DataFrame:
    """Flag labels the churn rule cannot produce.

    ``must_churn``: the rule labels churn whatever the noise. ``can_churn``:
    some noise value makes it label churn.
    """
    scored = joined.withColumn("rule_score", rule_score())
    must = F.col("rule_score") > CHURN_THRESHOLD
    can = F.col("rule_score") > CHURN_THRESHOLD - CHURN_NOISE_MAX
    consistent = ~(((F.col("churned") == 1) & ~can) | ((F.col("churned") == 0) & must))
    return scored.select(
        "subscriber_id", "rule_score", must.alias("must_churn"), can.alias("can_churn"), "churned",
        F.coalesce(consistent, F.lit(True)).alias("label_consistent"),
    )


def churn_rate_pct(label: str = "churned") -> F.Column:
    """Percentage of positive labels, rounded to 1 place half away from zero on the exact ratio."""
    return ratio_round_half_away(F.sum(label), F.count(F.lit(1)), 100, 1)
