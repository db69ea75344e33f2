"""The cleaned customer extract and the monthly snapshots, against SQL and on small rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_result
from valuecast.plans import preparation as prep


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (prep.customer_cleaning_run, prep.CUSTOMER_CLEANING_RUN_SQL),
    (prep.behavior_snapshot_build, prep.BEHAVIOR_SNAPSHOT_BUILD_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duckdb_result(tables, sql))


def test_categories_are_standardised(spark):
    # Made-up spellings.
    texts = ["Male", " m\n", "\tF ", "FEMALE", "Other", "", "  ", "mal e", "\u00a0male", "divers", None]
    rows = spark.createDataFrame([(t,) for t in texts], "g string")
    found = [r[0] for r in rows.select(prep.standardised("g", prep.SPELLINGS["gender"])).collect()]
    assert found == ["male", "male", "female", "female", "other", None, None, None, None, None, None]


def test_snapshots_cover_quiet_months_and_month_borders(spark):
    day = dt.datetime
    # Made-up orders: one at the very start of a month, one without a price, one customer who stopped early.
    orders = spark.createDataFrame([
        (1, 7, 120.0, day(2023, 12, 31, 23)), (2, 7, None, day(2024, 1, 1)), (3, 7, 60.0, day(2024, 12, 31)), (4, 8, 24.0, day(2024, 11, 5)),
    ], "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz")
    lines = spark.createDataFrame([(1, "R", 1), (1, "R", 1), (1, "N", 2), (2, None, 1), (3, "A", 1)], "l_orderkey long, l_returnflag string, l_linenumber int")
    found = {(r["customer_id"], r["updated_at"]): r for r in prep.monthly_snapshots(orders, lines).collect()}
    assert sorted(t for c, t in found if c == 7) == [day(2024, m, 1) for m in range(1, 13)] + [day(2025, 1, 1)]
    assert sorted(t for c, t in found if c == 8) == [day(2024, 12, 1), day(2025, 1, 1)]
    first, december, last = (found[7, t] for t in (day(2024, 1, 1), day(2024, 12, 1), day(2025, 1, 1)))
    assert (first["total_orders"], first["monthly_customer_value"], first["return_rate"]) == (1, 10.0, 0.5)
    assert (december["total_orders"], december["purchase_frequency"], december["avg_order_value"]) == (2, 2 / 12, 120.0)
    assert (last["total_orders"], last["purchase_frequency"], last["monthly_customer_value"]) == (3, 2 / 12, 5.0)
    assert last["return_rate"] == pytest.approx(1 / 3) and last["last_purchase_date"] == dt.date(2024, 12, 31)
    nothing = prep.monthly_snapshots(orders.limit(0), lines)
    assert nothing.count() == 0
