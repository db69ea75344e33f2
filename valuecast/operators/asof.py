"""Point-in-time (as-of) joins.

For an entity and a time, take the entity's feature row with the greatest
feature time at or before that time, breaking ties by caller-given columns
(greatest wins, NULLs lowest). The chosen row is carried whole as one struct,
so a NULL in the newest row is never filled from an older one. Feature rows
with a NULL key or time never match; entities without a match keep NULL
feature columns.

Spark has no as-of join, and a range join on ``feature_time <= spine_time``
would be quadratic per key. The three forms here use only shuffles by key:

* :func:`latest_as_of` handles one constant time: filter, then a per-key
  ``max`` of the ordering struct, which aggregates partially on the map side
  so a hot key costs one row per task.
* :func:`history_as_of` handles a short list of constant times: the same
  ``max`` per key and interval between two times, then a look-up in each
  entity's list of at most that many rows.
* :func:`asof_join` handles a time per row and any number of feature views.
  Rows are grouped by key and a fine time bucket, so one hot entity spreads
  over as many tasks as it has buckets. What was newest before a bucket is
  found from a summary with one row per key and bucket, and enters the bucket
  as its first row; a running ``max`` over the bucket in time order then finds
  every match.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuecast.functions.columns import ntz_literal

_MATCH = "_asof_match"


@dataclass(frozen=True)
class FeatureView:
    """Feature rows with a time of their own.

    ``values`` are the columns to attach; ``time_alias`` names an output column
    for the chosen row's time. Neither may clash with the spine or another view.
    """

    rows: DataFrame
    time: str
    values: Sequence[str]
    tie_breakers: Sequence[str] = ()
    time_alias: str | None = None

    def order(self) -> Column:
        return _order_struct(self.time, self.tie_breakers, self.values)

    def columns_of(self, match: str) -> list[Column]:
        time = [F.col(f"{match}._t").alias(self.time_alias)] if self.time_alias else []
        return time + [F.col(f"{match}.row.{c}").alias(c) for c in self.values]


def minute_bucket(ts: Column) -> Column:
    """Minutes of the wall-clock time since 1970-01-01: the default bucket of :func:`asof_join`."""
    days = F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1)))
    return days.cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def _order_struct(feature_time: str, tie_breakers: Sequence[str], value_cols: Sequence[str]) -> Column:
    return F.struct(
        F.col(feature_time).alias("_t"),
        *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(tie_breakers)],
        F.struct(*[F.col(c) for c in value_cols]).alias("row"),
    )


def _known(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    for c in columns:
        df = df.where(F.col(c).isNotNull())
    return df


def latest_as_of(
    features: DataFrame,
    keys: Sequence[str],
    feature_time: str,
    asof: Column,
    value_cols: Sequence[str],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Per key, the whole feature row with the greatest time at or before the constant ``asof``.

    Returns ``keys`` plus a struct column ``_asof_match`` with fields
    ``_t``, ``_tie*`` and ``row``.
    """
    eligible = _known(features, [*keys, feature_time]).where(F.col(feature_time) <= asof)
    return eligible.groupBy(*keys).agg(
        F.max(_order_struct(feature_time, tie_breakers, value_cols)).alias(_MATCH)
    )


def history_as_of(
    entities: DataFrame, view: FeatureView, keys: Sequence[str], times: Sequence[dt.datetime], time_column: str
) -> DataFrame:
    """Every row of ``entities`` at each of ``times``, with its feature row as of then.

    ``times`` is a short list: each entity's rows for it are held in one array.
    """
    cutoffs = [ntz_literal(t) for t in sorted(times)]
    # The first time that sees the row; least() passes over the NULLs of earlier ones.
    seen_from = [F.when(F.col(view.time) <= c, c) for c in cutoffs]
    newest = (
        _known(view.rows, [*keys, view.time])
        .withColumn("_from", F.least(*seen_from) if len(seen_from) > 1 else seen_from[0])
        .where("_from IS NOT NULL")
        .groupBy(*keys, "_from").agg(F.max(view.order()).alias(_MATCH))
        .groupBy(*keys).agg(F.collect_list(F.struct("_from", _MATCH)).alias("_history"))
    )
    at_times = entities.join(newest, list(keys), "left").withColumn(time_column, F.explode(F.array(*cutoffs)))
    known = F.filter("_history", lambda x: x["_from"] <= F.col(time_column))
    found = at_times.withColumn(_MATCH, F.array_max(known)[_MATCH])
    return found.select(*entities.columns, time_column, *view.columns_of(_MATCH))


def asof_join(
    spine: DataFrame,
    views: Sequence[FeatureView],
    keys: Sequence[str],
    spine_time: str,
    bucket: Callable[[Column], Column] = minute_bucket,
) -> DataFrame:
    """Attach to every spine row its entity's row of each feature view as of the spine time.

    The views are matched separately: one without a match leaves the others
    alone. ``bucket`` maps a time to a long that never decreases with time;
    finer buckets spread a hot entity wider, while the summary holds one row per
    key and bucket in use.
    """
    keys = list(keys)
    others = [c for c in spine.columns if c not in keys]
    matches = [f"_f{i}" for i in range(len(views))]
    order_types = [view.rows.select(view.order().alias("o")).schema["o"].dataType for view in views]
    nothing = [F.lit(None).cast(t).alias(m) for m, t in zip(matches, order_types)]
    no_spine = [F.lit(None).cast(spine.schema[c].dataType).alias(c) for c in others]

    asked = spine.select(*keys, bucket(F.col(spine_time)).alias("_b"), F.col(spine_time).alias("_ts"),
                         F.lit(1).alias("_kind"), *nothing, *others)
    features = None
    for i, view in enumerate(views):
        rows = _known(view.rows, [*keys, view.time]).select(
            *keys, bucket(F.col(view.time)).alias("_b"), F.col(view.time).alias("_ts"), F.lit(0).alias("_kind"),
            *nothing[:i], view.order().alias(matches[i]), *nothing[i + 1:])
        features = rows if features is None else features.unionByName(rows)

    # What each bucket in use finds from earlier ones.
    before = Window.partitionBy(*keys).orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)
    summary = asked.select(*keys, "_b", "_kind", *matches).unionByName(features.drop("_ts")).groupBy(*keys, "_b").agg(
        F.max("_kind").alias("_kind"), *[F.max(m).alias(m) for m in matches])
    carried = summary.select(*keys, "_b", "_kind", *[F.max(m).over(before).alias(m) for m in matches]).where("_kind = 1")

    earlier = carried.withColumn("_kind", F.lit(-1)).withColumn("_ts", F.lit(None).cast(asked.schema["_ts"].dataType))
    running = (
        Window.partitionBy(*keys, "_b")
        .orderBy(F.col("_ts").asc_nulls_first(), "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = (
        asked.unionByName(features.unionByName(earlier).select("*", *no_spine))
        .withColumns({m: F.max(m).over(running) for m in matches})
        .where("_kind = 1")
    )
    return found.select(*spine.columns, *[c for view, m in zip(views, matches) for c in view.columns_of(m)])


def expand_match(df: DataFrame, value_cols: Sequence[str], matched_time_alias: str | None = None) -> DataFrame:
    """Turn the ``_asof_match`` struct of :func:`latest_as_of` into columns."""
    extra = [F.col(f"{_MATCH}.row.{c}").alias(c) for c in value_cols]
    if matched_time_alias:
        extra.insert(0, F.col(f"{_MATCH}._t").alias(matched_time_alias))
    keep = [c for c in df.columns if c != _MATCH]
    return df.select(*keep, *extra)
