"""Feature encoders fitted on training rows and applied as column expressions.

* Min-max scaling of numeric features: ``(x - lo) / (hi - lo)`` with the
  training minimum and maximum, a range of 1 for a constant column, NULLs
  kept, no clipping.
* One-hot encoding: one 0/1 column per category seen in training, sorted,
  none dropped; NULL or an unseen value gives all zeros.
* Ordinal encoding: position in a fixed level order; other values give NULL.
* Missing-value sentinels: each nullable feature twice, NULLs filled far
  below and far above its range, so a tree split can send them either way.

Fitted statistics are a few numbers per feature; they are collected once and
inlined as literals, so applying an encoder is a projection with no join.
:class:`FeatureEncoder` bundles them as a ``pyspark.ml`` estimator whose
model saves and loads with a ``Pipeline``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An error about unknown categories lists at most this many.
MOST_NAMED = 50
# One-hot encoding makes a column of every category.
MOST_CATEGORIES = 1000


class UnknownCategoryError(ValueError):
    """Rows hold category values that the fitted encoders do not know."""


def fit_ranges(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each feature's non-null values."""
    row = df.agg(
        *[F.min(F.col(f).cast("double")).alias(f"lo__{i}") for i, f in enumerate(features)],
        *[F.max(F.col(f).cast("double")).alias(f"hi__{i}") for i, f in enumerate(features)],
    ).first()
    return {f: (row[f"lo__{i}"], row[f"hi__{i}"]) for i, f in enumerate(features)}


def scaled(feature: str, lo: float | None, hi: float | None) -> Column:
    """Min-max scaled value; NULL when the feature had no training value."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    span = hi - lo if hi != lo else 1.0
    return (F.col(feature).cast("double") - F.lit(lo)) / F.lit(span)


def fit_categories(df: DataFrame, feature: str) -> list[str]:
    """Sorted distinct non-null values of a categorical feature (exact strings), ``MOST_CATEGORIES`` at most."""
    rows = df.where(F.col(feature).isNotNull()).select(feature).distinct().limit(MOST_CATEGORIES + 1).collect()
    if len(rows) > MOST_CATEGORIES:
        raise ValueError(f"{feature} has over {MOST_CATEGORIES} categories, too many for one column each")
    return sorted(r[0] for r in rows)


def onehot(feature: str, category: str) -> Column:
    return F.when(F.col(feature) == F.lit(category), F.lit(1)).otherwise(F.lit(0)).cast("long")


def ordinal(feature: str, levels: Sequence[str]) -> Column:
    """Position of the exact value in ``levels`` (0-based); NULL for anything else."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(feature))
    return F.when(pos > 0, pos - 1).cast("long")


def unknown_categories(rows: DataFrame, known: DataFrame, features: Sequence[str], key: str = "customer_id") -> DataFrame:
    """Values of ``features`` in ``rows`` that ``known`` (feature, value) lacks, with their rows and distinct keys.

    Values are compared exactly; NULL is missing, never unknown.
    """
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features]))
    return (
        rows.select(F.col(key).alias("_key"), values).where("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"), F.countDistinct("_key").cast("long").alias("customer_count"))
        .join(known, ["feature", "value"], "left_anti")
    )


def refuse_unknown_categories(rows: DataFrame, known: dict[str, list[str]]) -> None:
    """Raise UnknownCategoryError, naming the values, if a feature holds values that are not among its ``known`` ones."""
    found = [F.when(~F.col(f).isin(list(values)), F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")))
             for f, values in known.items()]
    if not found:
        return
    unknown = rows.select(F.explode(F.array_compact(F.array(*found))).alias("u")).select("u.*").distinct()
    named = unknown.orderBy("feature", "value").limit(MOST_NAMED + 1).collect()
    if named:
        more = " and more" if len(named) > MOST_NAMED else ""
        raise UnknownCategoryError(
            "unknown categories: " + ", ".join(f"{r.feature}={r.value!r}" for r in named[:MOST_NAMED]) + more)


def sentinel_pair(value: Column, low: float, high: float) -> tuple[Column, Column]:
    """The value twice, NULL filled with ``low`` in one copy and ``high`` in the other."""
    return F.coalesce(value, F.lit(low)), F.coalesce(value, F.lit(high))


def sentinels_for(lo: float | None, hi: float | None) -> tuple[float, float]:
    """Values strictly below and above [lo, hi]."""
    if lo is None or hi is None:
        return -1.0, 1.0
    pad = max(1.0, hi - lo)
    return lo - pad, hi + pad


class _EncoderParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric features, min-max scaled",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "features one-hot encoded",
                            typeConverter=TypeConverters.toListString)
    ordinalLevels = Param(Params._dummy(), "ordinalLevels", "JSON object: ordinal feature to its level order",
                          typeConverter=TypeConverters.toString)
    strict = Param(Params._dummy(), "strict", "refuse rows with unknown categories instead of encoding them as missing",
                   typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], ordinalLevels="{}", strict=False)


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit scaling, one-hot and ordinal encoders on training rows."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, ordinalLevels=None, strict=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        numeric = self.getOrDefault(self.numericCols)
        categorical = self.getOrDefault(self.categoricalCols)
        ranges = fit_ranges(dataset, numeric) if numeric else {}
        categories = {c: fit_categories(dataset, c) for c in categorical}
        state = {"ranges": {k: list(v) for k, v in ranges.items()}, "categories": categories}
        model = FeatureEncoderModel(fitted=json.dumps(state))
        return self._copyValues(model)


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted encoders: emits the model's numeric feature columns, in a fixed order."""

    fitted = Param(Params._dummy(), "fitted", "JSON of fitted ranges and categories",
                   typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, fitted=None, numericCols=None, categoricalCols=None, ordinalLevels=None, strict=None):
        super().__init__()
        self._setDefault(fitted="{}")
        self._set(**self._input_kwargs)

    def state(self) -> dict:
        return json.loads(self.getOrDefault(self.fitted))

    def encoded_columns(self) -> list[tuple[str, Column]]:
        """(name, expression) of every encoded column, in model order."""
        st = self.state()
        out = []
        for f in self.getOrDefault(self.numericCols):
            lo, hi = st["ranges"][f]
            out.append((f"{f}__scaled", scaled(f, lo, hi)))
        for c in self.getOrDefault(self.categoricalCols):
            # Categories differ in case and white space, and Spark column names ignore case:
            # encoded columns are numbered in the sorted category order instead.
            for i, cat in enumerate(st["categories"][c]):
                out.append((f"{c}__cat{i}", onehot(c, cat).cast("double")))
        for f, levels in json.loads(self.getOrDefault(self.ordinalLevels)).items():
            out.append((f"{f}__code", ordinal(f, levels).cast("double")))
        return out

    def feature_names(self) -> list[str]:
        return [n for n, _ in self.encoded_columns()]

    def source_feature(self, encoded: str) -> str:
        """The input feature an encoded column comes from."""
        return encoded.split("__", 1)[0]

    def refuse_unknown(self, dataset: DataFrame) -> None:
        """Raise UnknownCategoryError, naming the values, if ``dataset`` holds categories not seen in fitting."""
        refuse_unknown_categories(dataset, self.state()["categories"] | json.loads(self.getOrDefault(self.ordinalLevels)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getOrDefault(self.strict):
            self.refuse_unknown(dataset)
        return dataset.withColumns(dict(self.encoded_columns()))
