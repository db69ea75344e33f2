"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every row is then dealt to a leaf. A query walks
the tree best bin first: a priority queue holds the branches seen so far, and the one whose
centroid has the largest inner product is opened next. How many leaves a query visits is
calibrated against an exact search of all rows for some of the queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from valuecast.llm.common import stored, uniform

BRANCHES = 8


def _kmeans(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centroids = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = _nearest(x, centroids)
        centroids = np.stack([x[nearest == c].mean(axis=0) if (nearest == c).any() else centroids[c] for c in range(k)])
    return centroids


def _nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * x @ centroids.T, axis=1)


class VectorTree:
    """Hierarchical k-means tree. ``centroids`` has a row per node; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.children: list[list[int]] = [[]]
        self.leaf: list[int] = [-1]
        centroids = [sample.mean(axis=0)]
        leaves = 0
        queue = [(0, sample)]
        while queue:
            node, rows = queue.pop()
            found = _kmeans(rows, BRANCHES, rng) if len(rows) > max(leaf_rows, BRANCHES) else None
            parts = _nearest(rows, found) if found is not None else None
            if parts is None or len(np.unique(parts)) == 1:
                self.leaf[node] = leaves
                leaves += 1
                continue
            for c in np.unique(parts):
                self.children[node].append(len(centroids))
                queue.append((len(centroids), rows[parts == c]))
                self.children.append([])
                self.leaf.append(-1)
                centroids.append(found[c])
        self.centroids = np.stack(centroids)
        self.leaves = leaves

    def assign(self, x: np.ndarray) -> np.ndarray:
        """Leaf of each vector, going to the nearest child at every node."""
        leaf = np.zeros(len(x), np.int64)
        queue = [(0, np.arange(len(x)))]
        while queue:
            node, rows = queue.pop()
            if self.leaf[node] >= 0:
                leaf[rows] = self.leaf[node]
                continue
            children = self.children[node]
            nearest = _nearest(x[rows], self.centroids[children])
            queue += [(child, rows[nearest == i]) for i, child in enumerate(children) if (nearest == i).any()]
        return leaf

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        near = self.centroids @ query
        heap = [(-near[0], 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if self.leaf[node] >= 0:
                yield self.leaf[node]
            for child in self.children[node]:
                heapq.heappush(heap, (-near[child], child))


def _best(x: np.ndarray, ids: np.ndarray, query: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k rows with the largest inner product, ties to smaller ids; ``scores`` are those of ``q @ x.T``."""
    edge = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    near = np.flatnonzero(scores >= edge - 1e-9 * max(1.0, abs(edge)))
    exact = (x[near] * query).sum(axis=1)  # equal vectors get equal scores
    best = np.lexsort((ids[near], -exact))[:k]
    return near[best], exact[best]


def _leaves_to_visit(tree: VectorTree, dealt: DataFrame, asked: list[tuple[int, np.ndarray]], k: int, recall: float) -> int:
    """Fewest leaves to visit for the wanted mean recall of the k nearest of ``asked`` among all rows of ``dealt``."""
    if not asked:
        return 1

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = np.stack([vector for _, vector in asked])
        for batch in batches:
            if len(batch):
                x, ids, leaf = np.stack(batch["vector"]), batch["vec_id"].to_numpy(), batch["leaf"].to_numpy()
                found = [_best(x, ids, q, scores, k + 1) for q, scores in zip(queries, queries @ x.T)]
                yield pd.concat([pd.DataFrame({"asked": i, "vec_id": ids[at], "score": score, "leaf": leaf[at]})
                                 for i, (at, score) in enumerate(found)])

    near = dealt.mapInPandas(exact, "asked int, vec_id long, score double, leaf int")
    own = F.element_at(F.array(*[F.lit(vec_id) for vec_id, _ in asked]), F.col("asked") + 1)
    place = F.row_number().over(W.partitionBy("asked").orderBy(F.desc("score"), "vec_id"))
    true = near.where(F.col("vec_id") != own).withColumn("place", place).where(F.col("place") <= k).groupBy("asked").agg(
        F.collect_list("leaf").alias("leaves")).collect()
    found = np.zeros(tree.leaves)
    for row in true:
        order = np.empty(tree.leaves, np.int64)
        order[list(tree.visits(asked[row["asked"]][1]))] = np.arange(tree.leaves)
        found += np.bincount(order[row["leaves"]], minlength=tree.leaves) / len(row["leaves"])
    enough = np.flatnonzero(np.cumsum(found) >= recall * len(true))
    return int(enough[0]) + 1 if len(enough) else tree.leaves


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) of rows with an id and a finite vector that is not all zero."""
    vector = F.col(vector_column).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.select(F.col(id_column).alias("vec_id"), vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    ) if not (id_column == "vector" or vector_column == "vec_id") else usable_vectors(
        df.select(F.col(id_column).alias("_id"), F.col(vector_column).alias("_vector")), "_id", "_vector")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    sample_rows: int = 20_000,
    leaf_rows: int = 100,
    piece_rows: int = 20_000,
    longest: int = 1000,
    measured: int = 200,
) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product with each query, itself left out.

    Both frames have vec_id and vector (see ``usable_vectors``), all of one length. Returns
    query_id, rank from 1, vec_id and score, ties to the smaller vec_id; fewer than k rows
    only if there are fewer candidates. The tree is fitted on about ``sample_rows`` rows and
    the ``longest`` longest ones, which are near to many queries however few they are.
    ``recall`` is the mean share of the truly nearest rows that is found; it is measured on
    ``measured`` queries, and on as many different ones, against all rows.

    Equal vectors score alike, so equal queries are searched once, and of equal rows only
    the k + 1 smallest ids can be among anyone's k nearest. Leaves that still have over
    ``piece_rows`` rows or queries are searched in pieces, so no task holds a whole crowded
    leaf.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    total = vectors.count()
    drawn = vectors.where(uniform(F.col("vec_id"), F.lit("tree")) <= F.lit(sample_rows / max(total, 1)))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sample = {r["vec_id"]: r["vector"] for part in (drawn, vectors.orderBy(F.desc(length), "vec_id").limit(longest))
              for r in part.select("vec_id", "vector").collect()}
    if not sample:
        return vectors.sparkSession.createDataFrame([], schema)
    tree = VectorTree(np.array([sample[vec_id] for vec_id in sorted(sample)]), leaf_rows)

    # Two hashes stand for a vector's value.
    value = {"v1": F.xxhash64("vector"), "v2": F.xxhash64(F.lit("again"), "vector")}
    of_equal = F.row_number().over(W.partitionBy("v1", "v2").orderBy("vec_id"))
    needed = vectors.withColumns(value).withColumn("place", of_equal).where(F.col("place") <= k + 1)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.assign(np.stack(batch["vector"])))

    dealt = stored(needed.select("vec_id", "vector").mapInPandas(deal, "vec_id long, vector array<double>, leaf int"))

    def counts(leaves: DataFrame) -> np.ndarray:
        found = np.zeros(tree.leaves, np.int64)
        for row in leaves.groupBy("leaf").count().collect():
            found[row["leaf"]] = row["count"]
        return found

    rows_in = counts(dealt)
    asked = queries.withColumns(value)
    distinct = asked.groupBy("v1", "v2").agg(F.min("vec_id").alias("vec_id"), F.any_value("vector").alias("vector"))
    # Many equal queries must not hide how the others fare, nor the other way round.
    wanted = max(_leaves_to_visit(tree, dealt, [(r["vec_id"], np.array(r["vector"])) for r in some.orderBy(
        F.xxhash64("vec_id", F.lit("measured")), "vec_id").limit(measured).select("vec_id", "vector").collect()], k, recall)
        for some in (queries, distinct))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            visits = []
            for vector in batch["vector"]:
                seen, leaves = 0, []
                for leaf in tree.visits(vector):
                    if len(leaves) >= wanted and seen > k:
                        break
                    seen += rows_in[leaf]
                    leaves.append(leaf)
                visits.append(leaves)
            yield batch.assign(leaves=visits)

    walked = stored(distinct.select("v1", "v2", "vector").mapInPandas(walk, "v1 long, v2 long, vector array<double>, leaves array<int>"))
    visits = walked.select("v1", "v2", F.col("vector").alias("query"), F.explode("leaves").alias("leaf"))

    def cuts(sizes: np.ndarray) -> Column:
        """Number of pieces that the rows or queries of a leaf are dealt to."""
        pieces = np.maximum(-(-sizes // piece_rows), 1)
        return F.element_at(F.array(*[F.lit(int(p)) for p in pieces]), F.col("leaf") + 1)

    # Every piece of a leaf's queries meets every piece of its rows, each pair in a group of its own. Groups
    # only meet if their keys have the same types on both sides.
    row_pieces, query_pieces = cuts(rows_in), cuts(counts(visits))
    visits = visits.withColumn("part", F.pmod("v1", query_pieces).cast("int")).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), row_pieces - 1)))
    held = dealt.withColumn("piece", F.pmod(F.xxhash64("vec_id"), row_pieces).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), query_pieces - 1)))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            x, ids = np.stack(rows["vector"]), rows["vec_id"].to_numpy()
            for first in range(0, len(queries), 256):
                part = queries.iloc[first:first + 256]
                q = np.stack(part["query"])
                for v1, v2, vector, line in zip(part["v1"], part["v2"], q, q @ x.T):
                    best, score = _best(x, ids, vector, line, k + 1)
                    found.append((np.full(len(best), v1), np.full(len(best), v2), ids[best], score))
        return pd.DataFrame(dict(zip(("v1", "v2", "vec_id", "score"), map(np.concatenate, zip(*found)) if found else [[]] * 4)))

    leaf = ["leaf", "part", "piece"]
    near = visits.groupBy(*leaf).cogroup(held.groupBy(*leaf)).applyInPandas(
        search, "v1 long, v2 long, vec_id long, score double")
    place = F.row_number().over(W.partitionBy("v1", "v2").orderBy(F.desc("score"), "vec_id"))
    lists = stored(near.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("v1", "v2").agg(
        F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near")))
    others = F.filter("near", lambda x: x["vec_id"] != F.col("query_id"))
    return (
        asked.select(F.col("vec_id").alias("query_id"), "v1", "v2").join(lists, ["v1", "v2"])
        .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "found"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")
    )
