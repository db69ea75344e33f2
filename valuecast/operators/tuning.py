"""Random search over the boosted-tree grid.

All trials share one binned copy of the training rows and grow their trees in the same
Spark jobs; one pass over the validation rows scores them all.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecast.functions.metrics import regression_metrics
from valuecast.operators.boosting import BoostParams, fit_each
from valuecast.operators.trees import Ensemble, score_each

METRICS = ("mean_absolute_error", "mean_absolute_percentage_error", "r2_score")


def grid_combinations(grid: dict[str, list]) -> list[dict]:
    """Every combination of the grid, in a fixed order."""
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*(grid[k] for k in keys))]


def draw_trials(grid: dict[str, list], n: int, seed: int) -> list[dict]:
    """``n`` distinct combinations drawn reproducibly from the seed."""
    combos = grid_combinations(grid)
    return random.Random(seed).sample(combos, min(n, len(combos)))


def boost_params(trial: dict, seed: int) -> BoostParams:
    return BoostParams(
        max_depth=int(trial["max_depth"]), eta=float(trial["eta"]), n_estimators=int(trial["n_estimators"]),
        subsample=float(trial["subsample"]), reg_lambda=float(trial["reg_lambda"]), seed=seed,
    )


def validation_metrics(validation: DataFrame, ensembles: list[Ensemble], label: str) -> list[dict]:
    """MAE, MAPE and R² of each ensemble on the same rows, in one pass."""
    scored = score_each(validation, ensembles).select(label, F.posexplode("predictions").alias("fit", "prediction"))
    found = {r["fit"]: r.asDict() for r in scored.groupBy("fit").agg(*regression_metrics(label, "prediction", METRICS)).collect()}
    return [{m: found.get(i, {}).get(m) for m in METRICS} for i in range(len(ensembles))]


def run_trials(train: DataFrame, validation: DataFrame, features: list[str], label: str,
               params: list[BoostParams], on_fitted: Callable[[int, BoostParams, Ensemble, dict], None] | None = None,
               ) -> list[tuple[BoostParams, Ensemble, dict]]:
    """Fit every parameter set on ``train`` and score it on ``validation``; any failure fails the run."""
    ensembles = fit_each(train, features, label, params)
    results = list(zip(params, ensembles, validation_metrics(validation, ensembles, label)))
    for i, result in enumerate(results):
        if on_fitted is not None:
            on_fitted(i, *result)
    return results


def label_mean(df: DataFrame, label: str) -> float:
    return df.agg(F.avg(label)).first()[0]
