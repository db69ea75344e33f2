"""SimHash fingerprints, and near-duplicate groups by a Gray-ordered hierarchical index.

Fingerprints within a few bits of each other must agree on most blocks of bits. Rows are
dealt by the values of every such choice of blocks, and each bucket is searched with an
index: fingerprints in Gray order, cut into runs; a node holds the bits that all of its
members share and its parent does not, and a search adds up the differences along the way
down, leaving a whole run as soon as they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecast.llm.common import stored
from valuecast.llm.components import connected_components

BITS = 64
LEAF = 16
FANOUT = 8
# Queries searched at once against a bucket's index; bounds the frontier in memory.
QUERIES = 2048


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of a text as an unsigned integer; 0 for null or no words.

    Lower-cases A to Z, hashes every run of ``shingle`` words (all words, if fewer) and
    sets the bits that are set in over half of the hashes. Repeated runs count each time.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        octets = hashes[part:part + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint) of every document; the fingerprint is the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column)).alias("fingerprint"))


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of linked vertices; a label is the smallest vertex of a component."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence; neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over distinct fingerprints in Gray order."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        ones, zeros = self.codes, ~self.codes
        levels = []
        step = LEAF
        while True:
            starts = np.arange(0, len(ones), step)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            levels.append((ones, ones | zeros))
            if len(starts) == 1:
                break
            step = FANOUT
        # From the root down: shared bit values, and the mask of shared bits that no ancestor has.
        self.levels = []
        above = np.zeros(1, np.uint64)
        for ones, shared in reversed(levels):
            parents = above if len(above) == len(ones) else np.repeat(above, FANOUT)[: len(ones)]
            self.levels.append((ones, shared & ~parents))
            above = shared

    def groups(self, distance: int) -> np.ndarray:
        """For each code, the smallest position in its component of codes linked within ``distance`` bits.

        Runs whose members are already in the query's component are left out, so a dense
        group costs about its size, not its square.
        """
        codes, n = self.codes, len(self.codes)
        near = np.flatnonzero(np.bitwise_count(codes[1:] ^ codes[:-1]) <= distance)
        labels = _merge(np.arange(n), near, near + 1)
        widths = [LEAF * FANOUT**k for k in range(len(self.levels))][::-1]
        for first in range(0, n, QUERIES):
            query = np.arange(first, min(first + QUERIES, n))
            node = np.zeros(len(query), np.int64)
            apart = np.zeros(len(query), np.int64)
            for depth, ((ones, own), width) in enumerate(zip(self.levels, widths)):
                if depth:
                    query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    real = node < len(ones)
                    query, apart, node = query[real], apart[real], node[real]
                apart = apart + np.bitwise_count((codes[query] ^ ones[node]) & own[node])
                starts = np.arange(0, n, width)
                low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
                joined = (low[node] == high[node]) & (low[node] == labels[query])
                keep = (apart <= distance) & ~joined
                query, apart, node = query[keep], apart[keep], node[keep]
            for part in range(0, len(query), 1 << 16):
                q = np.repeat(query[part:part + (1 << 16)], LEAF)
                member = (node[part:part + (1 << 16), None] * LEAF + np.arange(LEAF)).ravel()
                real = member < n
                q, member = q[real], member[real]
                hit = np.bitwise_count(codes[q] ^ codes[member]) <= distance
                labels = _merge(labels, q[hit], member[hit])
        return labels


def _links(distance: int):
    """Search the buckets of a partition sorted by bucket; yields each code with its group's first."""

    def of(buckets: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True])
        sizes = np.diff(edges)
        pair = edges[:-1][sizes == 2]
        near = pair[np.bitwise_count(codes[pair] ^ codes[pair + 1]) <= distance]
        left, right = [codes[near]], [codes[near + 1]]
        for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
            index = GrayIndex(codes[start:start + size])
            labels = index.groups(distance)
            other = labels != np.arange(size)
            left.append(index.codes[other])
            right.append(index.codes[labels[other]])
        return pa.record_batch([np.concatenate(x).view(np.int64) for x in (left, right)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            bucket, code = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            code = code.view(np.uint64)
            if not len(bucket):
                continue
            last = np.flatnonzero(bucket != bucket[-1])
            cut = last[-1] + 1 if len(last) else 0
            if held and (cut or held[0][0][0] != bucket[0]):
                # The bucket at the end of a batch may go on in the next one.
                yield of(*(np.concatenate(x) for x in zip(*held, (bucket[:cut], code[:cut]))))
                held = []
            elif cut:
                yield of(bucket[:cut], code[:cut])
            held.append((bucket[cut:], code[cut:]))
        if held:
            yield of(*(np.concatenate(x) for x in zip(*held)))

    return run


def fingerprint_groups(codes: DataFrame, distance: int = 3, blocks: int = 5, bucket_rows: int = 20_000) -> DataFrame:
    """Components of distinct fingerprints linked at ``distance`` or fewer differing bits.

    ``codes`` has a distinct long column fingerprint. Returns vertex and root, fingerprints
    both, for those that have a link. Two linked fingerprints agree on at least
    ``blocks - distance`` of the blocks, so they meet in a bucket. A bucket of over
    ``bucket_rows`` is cut into pieces and every two pieces meet in a task of their own.
    """
    if not 0 <= distance < blocks:
        raise ValueError("distance must be below the number of blocks")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - distance)):
        mask = sum(chosen)
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    dealt = codes.select(F.explode(F.array(*keys)).alias("bucket"), "fingerprint")
    sizes = dealt.groupBy("bucket").count().where("count > 1")
    pieces = F.ceil(F.col("count") / F.lit(bucket_rows)).cast("int")
    piece = F.pmod(F.xxhash64("fingerprint", F.lit("piece")), F.col("pieces"))
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    met = (
        dealt.join(sizes.select("bucket", pieces.alias("pieces")), "bucket")
        .select("bucket", "fingerprint", piece.alias("piece"), other.alias("other"))
        .select(F.xxhash64("bucket", F.least("piece", "other"), F.greatest("piece", "other")).alias("bucket"), "fingerprint")
    )
    links = met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links(distance), "a long, b long")
    return connected_components(links)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: id, fingerprint, component_id.

    ``component_id`` is the smallest id that can be reached over links of ``distance`` or
    fewer differing bits. Null and empty texts have fingerprint 0 and link like any other.
    Documents without an id take part and get the component of their fingerprint, which is
    null only if no document in it has an id.
    """
    marked = stored(fingerprints(docs, id_column, text_column, shingle))
    codes = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = fingerprint_groups(codes.select("fingerprint"), distance)
    rooted = stored(codes.join(roots.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    ))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "id", "fingerprint", "component_id"
    )
