"""Tree ensembles: representation, scoring and TreeSHAP explanations.

A tree is stored level-ordered (node ``i`` has children ``2i+1`` and
``2i+2``) or with the places of its children, with split feature (-1 at a
leaf), threshold (``x <= t`` goes left), the side missing values take, leaf
value and training cover. An ensemble is a base value plus the sum of its trees.

Scoring and explaining run per partition over Arrow batches, vectorised in
numpy over rows and trees; the trees travel as a broadcast whose size is
bounded by ``trees * 2^(depth+1)`` nodes. :func:`ensemble_expression` states a
hand-written ensemble of a few nodes as a nested ``CASE`` expression instead.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuecast.functions.shipping import ship_with_tasks


@dataclass
class Tree:
    feature: list[int]
    threshold: list[float]
    missing_left: list[bool]
    value: list[float]
    cover: list[float]
    # Places of the children; level order if not given. Deep lopsided trees need them.
    left: list[int] | None = None
    right: list[int] | None = None

    @property
    def size(self) -> int:
        return len(self.feature)

    def children(self, i: int) -> tuple[int, int]:
        return (2 * i + 1, 2 * i + 2) if self.left is None else (self.left[i], self.right[i])

    def to_dict(self) -> dict:
        return asdict(self)


@dataclass
class Ensemble:
    features: list[str]
    trees: list[Tree] = field(default_factory=list)
    base: float = 0.0

    # Persistence --------------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps({"features": self.features, "base": self.base, "trees": [t.to_dict() for t in self.trees]})

    @classmethod
    def from_json(cls, text: str) -> "Ensemble":
        d = json.loads(text)
        return cls(d["features"], [Tree(**t) for t in d["trees"]], d["base"])

    # Dense arrays -----------------------------------------------------------------
    def arrays(self) -> dict[str, np.ndarray]:
        """Trees padded to one width: feature, threshold, missing_left, value, cover as [trees, nodes]."""
        width = max([t.size for t in self.trees], default=1)
        n = max(len(self.trees), 1)
        feat = np.full((n, width), -1, dtype=np.int32)
        thr = np.zeros((n, width))
        mleft = np.ones((n, width), dtype=bool)
        val = np.zeros((n, width))
        cov = np.zeros((n, width))
        left = np.tile(2 * np.arange(width) + 1, (n, 1))
        right = left + 1
        for i, t in enumerate(self.trees):
            if t.left is not None:
                left[i, : t.size], right[i, : t.size] = t.left, t.right
            feat[i, : t.size] = t.feature
            thr[i, : t.size] = t.threshold
            mleft[i, : t.size] = t.missing_left
            val[i, : t.size] = t.value
            cov[i, : t.size] = t.cover
        return {"feature": feat, "threshold": thr, "missing_left": mleft, "value": val, "cover": cov,
                "left": left, "right": right, "base": np.array(self.base), "n_trees": np.array(len(self.trees))}

    def expected_value(self) -> float:
        """Base plus each tree's cover-weighted mean leaf value: the SHAP base value."""
        total = self.base
        for t in self.trees:
            leaves = [i for i, f in enumerate(t.feature) if f == -1 and t.cover[i] > 0]
            c = sum(t.cover[i] for i in leaves)
            if c > 0:
                total += sum(t.value[i] * t.cover[i] for i in leaves) / c
        return total


def leaf_indices(arrays: dict[str, np.ndarray], X: np.ndarray) -> np.ndarray:
    """Leaf reached by every row in every tree: [rows, trees]."""
    n_trees = int(arrays["n_trees"])
    n = X.shape[0]
    idx = np.zeros((n, n_trees), dtype=np.int64)
    if n_trees == 0 or n == 0:
        return idx
    feat, thr, mleft = arrays["feature"][:n_trees], arrays["threshold"][:n_trees], arrays["missing_left"][:n_trees]
    t_index = np.arange(n_trees)[None, :]
    rows = np.arange(n)[:, None]
    width = feat.shape[1]
    while True:
        f = feat[t_index, idx]
        internal = f >= 0
        if not internal.any():
            return idx
        x = X[rows, np.where(internal, f, 0)]
        go_left = np.where(np.isnan(x), mleft[t_index, idx], x <= thr[t_index, idx])
        child = np.where(go_left, arrays["left"][t_index, idx], arrays["right"][t_index, idx])
        idx = np.where(internal & (child < width), child, idx)
        if not (internal & (child < width)).any():
            return idx


def predict_numpy(arrays: dict[str, np.ndarray], X: np.ndarray) -> np.ndarray:
    n_trees = int(arrays["n_trees"])
    out = np.full(X.shape[0], float(arrays["base"]))
    if n_trees:
        idx = leaf_indices(arrays, X)
        out += arrays["value"][np.arange(n_trees)[None, :], idx].sum(axis=1)
    return out


def _matrix(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    cols = []
    for name in names:
        arr = batch.column(batch.schema.get_field_index(name))
        cols.append(arr.cast(pa.float64()).to_numpy(zero_copy_only=False))
    return np.column_stack(cols) if cols else np.zeros((batch.num_rows, 0))


def score(df: DataFrame, ensemble: Ensemble, prediction_col: str = "prediction") -> DataFrame:
    """Add the ensemble's prediction for each row; ``df`` must hold the ensemble's feature columns."""
    df = df.drop(prediction_col)
    shared = df.sparkSession.sparkContext.broadcast(ensemble.arrays())
    names = list(ensemble.features)
    out_schema = T.StructType(df.schema.fields + [T.StructField(prediction_col, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = shared.value
        for b in batches:
            pred = predict_numpy(arrays, _matrix(b, names))
            yield pa.RecordBatch.from_arrays(b.columns + [pa.array(pred, pa.float64())], schema=pa.schema(
                list(b.schema) + [pa.field(prediction_col, pa.float64())]))

    return df.mapInArrow(run, out_schema)


def score_each(df: DataFrame, ensembles: Sequence[Ensemble], column: str = "predictions") -> DataFrame:
    """Add an array with the prediction of each ensemble, all in one pass. They must share their feature list."""
    df = df.drop(column)
    shared = df.sparkSession.sparkContext.broadcast([e.arrays() for e in ensembles])
    names = list(ensembles[0].features)
    out_schema = T.StructType(df.schema.fields + [T.StructField(column, T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            X = _matrix(b, names)
            found = np.column_stack([predict_numpy(arrays, X) for arrays in shared.value])
            offsets = np.arange(len(X) + 1, dtype=np.int32) * found.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays(b.columns + [lists], names=[*b.schema.names, column])

    return df.mapInArrow(run, out_schema)


def score_chosen(df: DataFrame, ensembles: Sequence[Ensemble], choice: str, prediction_col: str = "prediction") -> DataFrame:
    """Add the prediction of the ensemble whose number ``choice`` holds. All must share their feature list."""
    df = df.drop(prediction_col)
    shared = df.sparkSession.sparkContext.broadcast([e.arrays() for e in ensembles])
    names = list(ensembles[0].features)
    out_schema = T.StructType(df.schema.fields + [T.StructField(prediction_col, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            X, chosen = _matrix(b, names), b.column(b.schema.get_field_index(choice)).to_numpy()
            found = np.empty(len(X))
            for number in np.unique(chosen):
                found[chosen == number] = predict_numpy(shared.value[number], X[chosen == number])
            yield pa.RecordBatch.from_arrays(b.columns + [pa.array(found)], names=[*b.schema.names, prediction_col])

    return df.mapInArrow(run, out_schema)


def _node_expression(tree: Tree, i: int, names: Sequence[str]) -> Column:
    f, children = tree.feature[i], tree.children(i)
    if f < 0 or children[1] >= tree.size:
        return F.lit(float(tree.value[i]))
    x = F.col(names[f]).cast("double")
    left, right = (_node_expression(tree, child, names) for child in children)
    missing = x.isNull() | F.isnan(x)
    cond = missing if tree.missing_left[i] else F.lit(False)
    return F.when(cond | (~missing & (x <= F.lit(float(tree.threshold[i])))), left).otherwise(right)


def ensemble_expression(ensemble: Ensemble) -> Column:
    """The ensemble as one built-in expression: the base plus a nested CASE per tree."""
    total = F.lit(float(ensemble.base))
    for t in ensemble.trees:
        total = total + _node_expression(t, 0, ensemble.features)
    return total


# TreeSHAP -------------------------------------------------------------------------

def _leaf_paths(tree: Tree) -> list[tuple[int, list[tuple[int, int, bool]]]]:
    """Each leaf with its path: (node, feature, went_left) from the root."""
    out = []

    def walk(i, path):
        if i >= tree.size:
            return
        f, (left, right) = tree.feature[i], tree.children(i)
        if f < 0 or right >= tree.size:
            if tree.cover[i] > 0 or not path:
                out.append((i, path))
            return
        walk(left, path + [(i, f, True)])
        walk(right, path + [(i, f, False)])

    walk(0, [])
    return out


def _shapley_weights(m: int) -> np.ndarray:
    """w[k] = k! (m - k - 1)! / m! for k = 0..m-1."""
    return np.array([math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m) for k in range(m)])


def _shap_plan(tree: Tree) -> list[dict]:
    """Leaves grouped by how many distinct features their path holds, as padded arrays.

    For a leaf, each distinct path feature has a zero fraction (product of
    cover ratios along its splits) and a set of split conditions a row must
    all meet to follow the path (repeats of a feature merge into one entry).
    """
    groups: dict[int, list] = {}
    for leaf, path in _leaf_paths(tree):
        if not path:
            continue
        feats: dict[int, list] = {}
        for node, f, went_left in path:
            child = tree.children(node)[not went_left]
            zero = tree.cover[child] / tree.cover[node] if tree.cover[node] > 0 else 0.0
            entry = feats.setdefault(f, [1.0, []])
            entry[0] *= zero
            entry[1].append((node, went_left))
        groups.setdefault(len(feats), []).append((tree.value[leaf], feats))
    plans = []
    for m, leaves in groups.items():
        depth = max(len(c) for _, feats in leaves for _, c in feats.values())
        n_leaves = len(leaves)
        z = np.zeros((n_leaves, m))
        feature = np.zeros((n_leaves, m), dtype=np.int64)
        cond_node = np.zeros((n_leaves, m, depth), dtype=np.int64)
        cond_left = np.zeros((n_leaves, m, depth), dtype=bool)
        cond_valid = np.zeros((n_leaves, m, depth), dtype=bool)
        value = np.zeros(n_leaves)
        for a, (v, feats) in enumerate(leaves):
            value[a] = v
            for b, (f, (zero, conds)) in enumerate(feats.items()):
                z[a, b], feature[a, b] = zero, f
                for c, (node, went_left) in enumerate(conds):
                    cond_node[a, b, c], cond_left[a, b, c], cond_valid[a, b, c] = node, went_left, True
        plans.append({"m": m, "z": z, "feature": feature, "value": value, "node": cond_node,
                      "left": cond_left, "valid": cond_valid, "w": _shapley_weights(m)})
    return plans


SHAP_ROW_CHUNK = 256


def distinct_ways(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group rows that go the same way at every split [rows, splits]: one row of each group, and the group of each row."""
    first, group = np.zeros(min(1, len(left)), np.int64), np.zeros(len(left), np.int64)
    for i in range(0, left.shape[1], 32):
        for column in left[:, i:i + 32].T:
            group = 2 * group + column
        _, first, group = np.unique(group, return_index=True, return_inverse=True)
    return first, group


def tree_shap(tree: Tree, X: np.ndarray, n_features: int, plan: list[dict] | None = None) -> np.ndarray:
    """Path-dependent TreeSHAP values of one tree: [rows, features].

    For each leaf, the features on its path (repeats merged) give, per row, a
    "one" fraction (1 if the row meets every split of that feature on the
    path) and a "zero" fraction (share of training cover that does). With
    P(t) = prod_j (z_j + o_j t), a feature's contribution from the leaf is
    ``value * (o_i - z_i) * sum_k w_k q_k`` where q = P / (z_i + o_i t): the
    polynomial is built once per leaf and each feature is divided back out.
    Leaves with the same number of distinct features are processed together. Rows that go
    the same way at every split have the same values, which are worked out once.
    """
    plan = _shap_plan(tree) if plan is None else plan
    feature = np.array(tree.feature)
    splits = np.flatnonzero(feature >= 0)
    x = X[:, feature[splits]]
    left = np.where(np.isnan(x), np.array(tree.missing_left)[splits], x <= np.array(tree.threshold)[splits])
    first, group = distinct_ways(left)
    ways = np.zeros((len(first), tree.size), dtype=bool)
    ways[:, splits] = left[first]
    phi = np.zeros((len(first), n_features))
    for lo in range(0, len(first), SHAP_ROW_CHUNK):
        go_left = ways[lo: lo + SHAP_ROW_CHUNK]
        rows = go_left.shape[0]
        for g in plan:
            m, z, w = g["m"], g["z"], g["w"]
            met = go_left[:, g["node"]] == g["left"][None]
            o = np.where(g["valid"][None], met, True).all(axis=-1).astype(float)      # [rows, leaves, m]
            poly = np.zeros((rows, z.shape[0], m + 1))
            poly[..., 0] = 1.0
            for j in range(m):
                shifted = np.zeros_like(poly)
                shifted[..., 1:] = poly[..., :-1]
                poly = poly * z[None, :, j, None] + shifted * o[..., j, None]
            for i in range(m):
                zi, oi = z[None, :, i], o[..., i]
                q_zero = np.where(zi[..., None] > 0, poly[..., :m] / np.where(zi > 0, zi, 1.0)[..., None], 0.0)
                q_one = np.zeros((rows, z.shape[0], m))
                q_one[..., m - 1] = poly[..., m]
                for k in range(m - 1, 0, -1):
                    q_one[..., k - 1] = poly[..., k] - zi * q_one[..., k]
                q = np.where(oi[..., None] > 0, q_one, q_zero)
                contribution = g["value"][None, :] * (oi - zi) * (q @ w)                  # [rows, leaves]
                np.add.at(phi[lo: lo + rows].T, g["feature"][:, i], contribution.T)
    return phi[group]


def shap_values(ensemble: Ensemble, X: np.ndarray, plans: list | None = None) -> np.ndarray:
    """SHAP values of every row and ensemble feature; ``plans`` caches the per-tree leaf groups."""
    plans = plans if plans is not None else [_shap_plan(t) for t in ensemble.trees]
    phi = np.zeros((X.shape[0], len(ensemble.features)))
    for t, plan in zip(ensemble.trees, plans):
        phi += tree_shap(t, X, len(ensemble.features), plan)
    return phi


def explain(df: DataFrame, ensemble: Ensemble, key: str, group_of: dict[str, str] | None = None,
            groups: Sequence[str] | None = None) -> DataFrame:
    """Long-form SHAP contributions: (key, feature, contribution, base_value) per row and feature.

    ``group_of`` maps encoded columns to the source feature they are summed
    into (one-hot and sentinel columns); ``groups`` lists every source
    feature to report, unused ones with 0.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(ensemble.to_json())
    names = list(ensemble.features)
    group_of = group_of or {n: n for n in names}
    groups = list(groups or dict.fromkeys(group_of[n] for n in names))
    base = ensemble.expected_value()
    key_type = df.schema[key].dataType
    out_schema = T.StructType([
        T.StructField(key, key_type), T.StructField("feature", T.StringType()),
        T.StructField("contribution", T.DoubleType()), T.StructField("base_value", T.DoubleType()),
    ])
    group_index = np.array([groups.index(group_of[n]) for n in names]) if names else np.zeros(0, dtype=int)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ens = Ensemble.from_json(shared.value)
        plans = [_shap_plan(t) for t in ens.trees]
        for b in batches:
            X = _matrix(b, names)
            phi = shap_values(ens, X, plans)
            grouped = np.zeros((b.num_rows, len(groups)))
            for j, gi in enumerate(group_index):
                grouped[:, gi] += phi[:, j]
            keys = b.column(b.schema.get_field_index(key))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(keys.to_numpy(zero_copy_only=False), len(groups))).cast(keys.type),
                    pa.array(np.tile(np.array(groups, dtype=object), b.num_rows), pa.string()),
                    pa.array(grouped.reshape(-1), pa.float64()),
                    pa.array(np.full(b.num_rows * len(groups), base), pa.float64()),
                ],
                schema=pa.schema([pa.field(key, keys.type), pa.field("feature", pa.string()),
                                  pa.field("contribution", pa.float64()), pa.field("base_value", pa.float64())]),
            )

    return df.select(key, *names).mapInArrow(run, out_schema)


ship_with_tasks(__name__)
