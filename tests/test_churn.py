"""Churn demo jobs against DuckDB SQL and hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same, duckdb_result
from valuecast.operators.churn import score_churn_rule
from valuecast.plans import churn

CASES = [
    (churn.subscriber_usage_join, churn.SUBSCRIBER_USAGE_JOIN_SQL),
    (churn.churn_rule_score, churn.CHURN_RULE_SCORE_SQL),
    (churn.churn_rate_pct, churn.CHURN_RATE_PCT_SQL),
    (churn.table_row_counts, churn.TABLE_ROW_COUNTS_SQL),
    (churn.churn_rate_by_segment, churn.CHURN_RATE_BY_SEGMENT_SQL),
    (churn.churn_fixture_load, churn.CHURN_FIXTURE_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duckdb_result(tables, sql))


def test_rule_flags(spark):
    # Subscribers made up for the test.
    rows = [
        # subscriber, plan, contract, tenure, charge, sessions, tickets, satisfaction, churned
        (1, "basic", "month-to-month", 3, 20.0, 2.0, 6, 1, 0),       # 150 points, label 0: inconsistent
        (2, "premium", "two-year", 40, 80.0, 20.0, 0, 9, 1),        # 0 points, label 1: inconsistent
        (3, "basic", "one-year", 40, 25.0, 10.0, 0, 9, 1),          # 10 points, label 1: inconsistent
        (4, "standard", "month-to-month", 5, 40.0, 10.0, 0, 9, 1),  # 45 points: can churn
        (5, None, None, None, None, None, None, None, 0),           # nulls add nothing
    ]
    df = spark.createDataFrame(rows, "subscriber_id long, plan_type string, contract_type string, tenure_months long, "
                               "monthly_charge double, avg_monthly_sessions double, support_tickets long, "
                               "satisfaction_score long, churned long")
    got = {r.subscriber_id: r for r in score_churn_rule(df).collect()}
    assert got[1].rule_score == 140 and got[1].must_churn and not got[1].label_consistent
    assert got[2].rule_score == 0 and not got[2].label_consistent
    assert got[3].rule_score == 10 and not got[3].label_consistent
    assert got[4].rule_score == 45 and got[4].can_churn and got[4].label_consistent
    assert got[5].rule_score == 0 and got[5].label_consistent


def test_churn_rate_rounds_exact_ratio(spark):
    # 1 of 16 rows is 6.25 %, an exact tie at one decimal, rounded away from zero to 6.3.
    from valuecast.operators.churn import churn_rate_pct
    df = spark.createDataFrame([(1,)] + [(0,)] * 15, "churned long")
    assert df.agg(churn_rate_pct().alias("p")).first().p == 6.3


def test_typed_load_rejects_long_strings(spark, scratch_dir):
    from valuecast.sources.workspace import Workspace
    from valuecast.plans.churn import SUBSCRIBERS_DDL, _load_typed
    ws = Workspace(spark, scratch_dir)
    # A made-up subscriber whose gender is deliberately too long for VARCHAR(10).
    bad = spark.createDataFrame(
        [(1, 30, "x" * 11, "west", 1.0, "basic", 2, dt.date(2024, 1, 1), "one-year", "credit_card", 20.0,
          dt.datetime(2024, 1, 1))],
        "subscriber_id long, age long, gender string, region string, annual_income double, plan_type string, "
        "tenure_months long, signup_date date, contract_type string, payment_method string, monthly_charge double, "
        "updated_at timestamp_ntz",
    )
    with pytest.raises(Exception):
        _load_typed(spark, ws, "bad_subscribers", SUBSCRIBERS_DDL, bad)
