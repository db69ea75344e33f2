"""Regression accuracy and distribution drift as aggregate expressions.

Every metric is an expression over built-in aggregates, so MAE, MAPE and R²
come out of one grouped pass (batch or streaming) with map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuecast.config import MAPE_EPSILON

SHARE_FLOOR = 1e-6


def _pair(y: str, p: str) -> Column:
    return F.col(y).isNotNull() & F.col(p).isNotNull()


def n_pairs(y: str, p: str) -> Column:
    """Rows where both the actual and the prediction are present."""
    return F.count(F.when(_pair(y, p), 1)).cast("long")


def n_excluded(y: str, p: str) -> Column:
    """Rows lacking the actual or the prediction."""
    return F.count(F.when(~_pair(y, p), 1)).cast("long")


def mean_absolute_error(y: str, p: str) -> Column:
    return F.avg(F.when(_pair(y, p), F.abs(F.col(y) - F.col(p))))


def mean_absolute_percentage_error(y: str, p: str) -> Column:
    """Mean of |y - p| / max(|y|, eps), as a fraction; a zero actual gives a huge term."""
    term = F.abs(F.col(y) - F.col(p)) / F.greatest(F.abs(F.col(y)), F.lit(MAPE_EPSILON))
    return F.avg(F.when(_pair(y, p), term))


def r2_score(y: str, p: str) -> Column:
    """1 - SSE / SST over pairs.

    NULL below two pairs. With constant actuals it is 1 for a perfect fit and
    0 otherwise. SST uses the numerically stable population variance.
    """
    pair = _pair(y, p)
    yy = F.when(pair, F.col(y))
    n = F.count(yy)
    sse = F.sum(F.when(pair, F.pow(F.col(y) - F.col(p), 2)))
    sst = F.var_pop(yy) * n
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(F.min(yy) == F.max(yy), F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def regression_metrics(y: str, p: str, names: tuple[str, str, str] = ("mae", "mape", "r2")) -> list[Column]:
    """MAE, MAPE and R² aggregate columns under the given names."""
    mae, mape, r2 = names
    return [
        mean_absolute_error(y, p).alias(mae),
        mean_absolute_percentage_error(y, p).alias(mape),
        r2_score(y, p).alias(r2),
    ]


# Drift terms ------------------------------------------------------------------

def psi_term(c: Column, b: Column) -> Column:
    """(c' - b') * ln(c' / b') with both shares floored at 1e-6."""
    cf = F.greatest(c, F.lit(SHARE_FLOOR))
    bf = F.greatest(b, F.lit(SHARE_FLOOR))
    return (cf - bf) * F.log(cf / bf)


def js_term(c: Column, b: Column) -> Column:
    """One category's share of the base-2 Jensen-Shannon divergence; zero shares add 0."""
    m = (c + b) / 2
    left = F.when(c > 0, c * F.log2(c / m)).otherwise(F.lit(0.0))
    right = F.when(b > 0, b * F.log2(b / m)).otherwise(F.lit(0.0))
    return (left + right) / 2


def psi_absent_term(b: Column) -> Column:
    """PSI term of a category the current window does not hold."""
    return psi_term(F.lit(0.0), b)


def js_absent_term(b: Column) -> Column:
    """Jensen-Shannon term of a category the current window does not hold: b / 2."""
    return b / 2
