"""Ranges of open predictions and weak slices against plain searches."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from valuecast.plans import prediction_quality as pq
from valuecast.sources.tables import read_table


def main_rows(spark, tables):
    return [r.asDict() for r in read_table(spark, tables, "prediction_log").dropDuplicates(["prediction_id"]).collect()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_intervals_match_a_plain_search(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows, errors = main_rows(spark, tables), defaultdict(list)
    for r in rows:
        if r["prediction"] is not None and r["monthly_customer_value"] is not None:
            errors[tuple(r[c] for c in pq.GROUP)].append(abs(r["monthly_customer_value"] - r["prediction"]))
    found = {r["prediction_id"]: r for r in pq.prediction_intervals(spark, tables).collect()}
    waiting = [r for r in rows if r["prediction"] is not None and r["monthly_customer_value"] is None]
    assert found.keys() == {r["prediction_id"] for r in waiting}
    for r in waiting:
        past = sorted(errors[tuple(r[c] for c in pq.GROUP)])
        k = -(-9 * (len(past) + 1) // 10)
        got = found[r["prediction_id"]]
        assert got["n_errors"] == len(past)
        if k > len(past):
            assert got["lower"] is None and got["upper"] is None
        else:
            assert got["lower"] == pytest.approx(r["prediction"] - past[k - 1]) and got["upper"] == pytest.approx(r["prediction"] + past[k - 1])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weak_slices_match_an_exhaustive_search(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = [r for r in main_rows(spark, tables) if r["model_name"] == pq.MAIN_MODEL and None not in (r["prediction"], r["monthly_customer_value"])]
    quartiles = {}
    for t in pq.TRAITS[2:]:
        known = sorted(r[t] for r in rows if r[t] is not None)
        quartiles[t] = [known[math.ceil(i * len(known) / 4) - 1] for i in (1, 2, 3)]
    totals = defaultdict(lambda: [0, 0.0])
    for r in rows:
        parts = [f"{t} is null" if r[t] is None else f"{t}={1 + sum(q < r[t] for q in quartiles[t])}" if t in quartiles else f"{t}={r[t]}" for t in pq.TRAITS]
        for size in range(4):
            for chosen in combinations(parts, size):
                totals[chosen][0] += 1
                totals[chosen][1] += abs(r["monthly_customer_value"] - r["prediction"])
    mae = {c: total / n for c, (n, total) in totals.items()}
    expected = {" & ".join(c): (len(c), totals[c][0]) for c in mae if c and totals[c][0] * 100 >= len(rows)
                and all(mae[c] >= 1.25 * mae[wider] for wider in combinations(c, len(c) - 1))}
    found = pq.weak_slice_search(spark, tables)
    assert {r["slice"]: (r["conditions"], r["row_count"]) for r in found.collect()} == expected and expected
    assert found.where(F.abs(F.col("mae") / F.col("mae_ratio") - mae[()]) > 1e-6).count() == 0
