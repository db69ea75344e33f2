"""Exact top-k search by inner product over a bit-sliced index.

The index holds, for blocks of rows, one bitmap per attribute and bit: bit i of attribute j
of every row of the block. A query adds the slices of the attributes, weighted by its own
components, with bitmap arithmetic, so one operation serves 64 rows. The sums come out as
slices again; the top rows are chosen from the most significant slice downward, and the rows
that tie at the boundary are told apart by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from valuecast.llm.common import stored

# Attributes stay within 2^24 either way, so that sums over thousands of them fit a long.
LIMIT = float(1 << 24)


def quantised(df: DataFrame, id_column: str, vector_column: str, scale: float = 256.0) -> DataFrame:
    """(vec_id, attributes) with floor(scale * component) as integers, for rows whose id and components are all finite.

    Vectors that are null or hold a null, NaN or infinite component are left out; zero and
    empty vectors take part. Values beyond 2^24 are held there.
    """
    found = df.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("of"))
    bad = F.exists("of", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    held = F.transform("of", lambda x: F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), x * scale))).cast("int"))
    return found.where(F.col("id").isNotNull() & F.col("of").isNotNull() & ~bad).select(F.col("id").alias("vec_id"), held.alias("attributes"))


def slices_of(attributes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps (attribute, bit, 64 rows each) of a block, lowest bit first, and what to add to each attribute's value."""
    least = attributes.min(axis=0)
    above = (attributes - least).astype(np.uint64)
    width = max(int(above.max(initial=0)).bit_length(), 1)
    padded = np.zeros((above.shape[1], -(-len(above) // 64) * 64), np.uint64)
    padded[:, :len(above)] = above.T
    bits = (padded[:, None, :] >> np.arange(width, dtype=np.uint64)[None, :, None]).astype(np.uint8) & 1
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64), least


def add_up(numbers: np.ndarray) -> np.ndarray:
    """Sum over the first axis of bit-sliced numbers (..., bit, words).

    Three numbers become two without carrying, until one addition that carries ends it.
    """
    while len(numbers) > 2:
        third = len(numbers) // 3
        a, b, c = numbers[:third], numbers[third:2 * third], numbers[2 * third:3 * third]
        both = a ^ b
        made = np.empty((len(numbers) - third, *numbers.shape[1:-2], numbers.shape[-2] + 1, numbers.shape[-1]), np.uint64)
        np.bitwise_xor(both, c, out=made[:third, ..., :-1, :])
        np.bitwise_or(a & b, both & c, out=made[third:2 * third, ..., 1:, :])
        made[2 * third:, ..., :-1, :] = numbers[3 * third:]
        made[:third, ..., -1, :] = made[third:2 * third, ..., 0, :] = made[2 * third:, ..., -1, :] = 0
        numbers = made
    if len(numbers) == 1:
        return numbers[0]
    a, b = numbers
    total = np.empty((*a.shape[:-2], a.shape[-2] + 1, a.shape[-1]), np.uint64)
    carry = np.zeros_like(a[..., 0, :])
    for i in range(a.shape[-2]):
        x, y = a[..., i, :], b[..., i, :]
        both = x ^ y
        total[..., i, :] = both ^ carry
        carry = (x & y) | (both & carry)
    total[..., -1, :] = carry
    return total


class Block:
    """A block of the index, ready to be searched: the sums of all subsets of every ``group`` attributes, as slices."""

    def __init__(self, slices: np.ndarray, least: np.ndarray, group: int = 6):
        attributes, width, words = slices.shape
        self.least, self.group, self.groups = least, group, max(-(-attributes // group), 1)
        numbers = np.zeros((self.groups * group, width, words), np.uint64)
        numbers[:attributes] = slices
        numbers = numbers.reshape(self.groups, group, width, words)
        most = width + group.bit_length()
        self.sums = np.zeros((self.groups, 1 << group, most, words), np.uint64)
        for i in range(group):
            more = add_up(np.stack(np.broadcast_arrays(self.sums[:, :1 << i, :-1], np.pad(
                numbers[:, i, None], ((0, 0), (0, 0), (0, most - 1 - width), (0, 0))))))
            self.sums[:, 1 << i:2 << i] = more

    def scores(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Inner products of a query with all rows, as slices, and what to add to them.

        Bit i of the query's components picks the attributes that count 2^i times. The sign
        bit counts them negatively: their complement is added, which differs by a constant.
        """
        sign = int(np.abs(query).max(initial=0)).bit_length()
        bits = np.zeros((sign + 1, self.groups * self.group), np.int64)
        bits[:, :len(query)] = query >> np.arange(sign + 1)[:, None] & 1
        subsets = (bits.reshape(sign + 1, self.groups, self.group) << np.arange(self.group)).sum(axis=2)
        parts = add_up(self.sums[np.arange(self.groups)[:, None], subsets.T])
        width = parts.shape[1]
        numbers = np.zeros((sign + 1, sign + width, parts.shape[2]), np.uint64)
        for i in range(sign):
            numbers[i, i:i + width] = parts[i]
        numbers[sign, sign:] = ~parts[sign]
        return add_up(numbers), int(query @ self.least) - (((1 << width) - 1) << sign)


def top_rows(total: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest sums, ties to smaller ids, chosen from the most significant slice downward."""
    level = np.packbits(np.arange(total.shape[1] * 64) < len(ids), bitorder="little").view(np.uint64)
    sure = np.zeros_like(level)
    for bitmap in total[::-1]:
        with_bit = level & bitmap
        count = int(np.bitwise_count(sure | with_bit).sum())
        if count > k:
            level = with_bit
        else:
            sure |= with_bit
            level = level & ~bitmap
            if count == k:
                return _places(sure)
    boundary = _places(level)
    missing = k - int(np.bitwise_count(sure).sum())
    if len(boundary) > missing:
        boundary = boundary[np.argsort(ids[boundary], kind="stable")[:missing]]
    return np.r_[_places(sure), boundary]


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def build_index(rows: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Write the bit-sliced index of ``rows`` (see ``quantised``): one row per block of about ``block_rows`` rows.

    Blocks are filled by a hash of the id and hold vectors of one length.
    """
    blocks = max(-(-rows.count() // block_rows), 1)

    def build(block: pd.DataFrame) -> pd.DataFrame:
        slices, least = slices_of(np.stack(block["attributes"]).astype(np.int64))
        return pd.DataFrame({
            "length": [len(least)], "ids": [block["vec_id"].to_numpy()], "least": [least],
            "width": [slices.shape[1]], "slices": [slices.tobytes()],
        })

    dealt = rows.select("vec_id", "attributes", F.size("attributes").alias("length"),
                        F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).alias("block"))
    return stored(dealt.repartition(blocks, "block", "length").groupBy("block", "length").applyInPandas(
        build, "length int, ids array<long>, least array<long>, width int, slices binary"))


def top_products(index: DataFrame, queries: DataFrame, k: int = 5, at_once: int = 4096) -> DataFrame:
    """The k rows of an index with the largest inner product with each query, itself left out.

    ``queries`` has vec_id and attributes. Returns query_id, rank from 1, vec_id and score,
    ties to the smaller vec_id; all candidates if there are fewer than k. Only vectors of one
    length are compared. Every query meets every row: the query set is dealt into parts of
    about ``at_once``, and each part goes through the index once.
    """
    spark = index.sparkSession
    schema = "query_id long, vec_id long, score long"
    parts = max(-(-queries.count() // at_once), 1)
    dealt = stored(queries.select("vec_id", "attributes", F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(parts)).alias("part")))

    def search(asked: list[tuple[int, np.ndarray]]):
        def one_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for block in batch.itertuples():
                    ids = np.asarray(block.ids)
                    slices = np.frombuffer(block.slices, np.uint64).reshape(block.length, block.width, -(-len(ids) // 64))
                    ready = Block(slices, np.asarray(block.least, np.int64))
                    found = []
                    for query_id, query in asked:
                        if len(query) != block.length:
                            continue
                        total, offset = ready.scores(query)
                        # One more than asked, as the query itself may be among them.
                        best = top_rows(total, ids, k + 1)
                        bits = (total[:, best >> 6] >> (best & 63).astype(np.uint64)).astype(np.int64) & 1
                        score = (bits << np.arange(len(total))[:, None]).sum(axis=0) + offset
                        other = ids[best] != query_id
                        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best][other], "score": score[other]}))
                    if found:
                        yield pd.concat(found)

        return one_pass

    near = None
    for part in range(parts):
        rows = dealt.where(F.col("part") == part).select("vec_id", "attributes").collect()
        asked = [(r["vec_id"], np.array(r["attributes"], np.int64)) for r in rows]
        found = stored(index.mapInPandas(search(asked), schema))
        near = found if near is None else near.unionAll(found)
    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
