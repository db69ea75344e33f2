"""The stage runner's range checks (no stage runs when the range is rejected)."""

from __future__ import annotations

import pytest

from valuecast.plans import stages


def test_reversed_range_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        stages.stage_run(spark, sf001, first="monitoring", last="feature")


def test_unknown_stage_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        stages.stage_run(spark, sf001, first="feature", last="deploy")


def test_single_stage_range(spark, sf001):
    out = stages.stage_run(spark, sf001, first="scheduling", last="scheduling").collect()
    assert [(r.stage, r.position, r.rows_out) for r in out] == [("scheduling", 6, 0)]
