"""Remove repeated substrings: a sparse suffix array sorted with hash comparisons.

Suffixes are taken at anchors only (see ``repeats``) and sorted by merging. Two suffixes are
compared by a binary search for their common extension over prefix hashes, so a comparison
takes a logarithmic number of steps; the extensions of neighbours in the finished order are
verified byte by byte. The text before the anchors is sorted the same way, read backwards.
Together the two orders tell which windows are equal, and the first of each stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecast.llm.common import stored, with_row_keys
from valuecast.llm.hashing import Hasher, portions
from valuecast.llm.repeats import anchors, by_document, removal, repeated

# Suffixes sorted at once in a task, and kinds of surroundings of one anchor that one task compares.
# Every further piece of an anchor adds its unmatched windows to those compared across pieces.
ROWS = 50_000
PIECE = 20_000


class Suffixes:
    """Strings in one buffer, compared by hashes of their prefixes."""

    def __init__(self, data: np.ndarray, start: np.ndarray, size: np.ndarray, seed: int):
        self.data, self.start, self.size = np.r_[data, np.uint8(0)], start, size
        self.hasher = Hasher(seed=seed)
        self.prefix = self.hasher.prefix(self.hasher.codes[data])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of strings a and b."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.size[a], self.size[b])
        x, y = self.start[a], self.start[b]
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hasher.between(self.prefix, x, x + middle) == self.hasher.between(self.prefix, y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether string a sorts before string b; ``ties`` is the answer for equal strings."""
        n = self.common(a, b)
        left = np.where(n < self.size[a], self.data[self.start[a] + n].astype(np.int64), -1)
        right = np.where(n < self.size[b], self.data[np.minimum(self.start[b] + n, len(self.data) - 1)].astype(np.int64), -1)
        return (left < right) | ((left == right) & ties)

    def sort(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge sort within groups (sorted group numbers): the order, and each string's common prefix with the one before."""
        n = len(group)
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        size = np.diff(np.r_[first, n])
        base, size = np.repeat(first, size), np.repeat(size, size)
        order = np.arange(n)
        width = 1
        while (active := np.flatnonzero(size > width)).size:
            at = active - base[active]
            run = at // width
            other = (run ^ 1) * width
            low = np.minimum(other, size[active])
            high = np.minimum(other + width, size[active])
            begin, from_left = low.copy(), run % 2 == 0
            # How many strings of the neighbouring run come first; equal ones keep their order.
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                there = order[base[active[open_]] + middle]
                earlier = self.before(there, order[active[open_]], ~from_left[open_])
                low[open_] = np.where(earlier, middle + 1, low[open_])
                high[open_] = np.where(earlier, high[open_], middle)
            target = base[active] + (run // 2) * 2 * width + at % width + (low - begin)
            merged = order.copy()
            merged[target] = order[active]
            order = merged
            width *= 2
        common = np.zeros(n, np.int64)
        inner = np.flatnonzero(np.r_[False, group[1:] == group[:-1]])
        common[inner] = self.common(order[inner - 1], order[inner])
        return order, common

    def verified(self, order: np.ndarray, common: np.ndarray) -> bool:
        """Whether neighbours really agree on the lengths that their hashes claim."""
        pairs = np.flatnonzero(common)
        for part in range(0, len(pairs), 10_000):
            at = pairs[part:part + 10_000]
            step = np.arange(common[at].sum()) - np.repeat(np.cumsum(common[at]) - common[at], common[at])
            x, y = (np.repeat(self.start[o], common[at]) + step for o in (order[at - 1], order[at]))
            if not np.array_equal(self.data[x], self.data[y]):
                return False
        return True


def _sorted(parts: list[bytes], group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings within groups, with other hashes if a collision shows."""
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    data, seed = np.frombuffer(b"".join(parts), np.uint8), 5
    while True:
        suffixes = Suffixes(data, np.cumsum(size) - size, size, seed)
        order, common = suffixes.sort(group)
        if suffixes.verified(order, common):
            return order, common
        seed += 1


def later_windows(group: np.ndarray, texts: list[bytes], offset: np.ndarray, window: int) -> np.ndarray:
    """Which windows also stand in an earlier row of their group.

    Row i holds the text around an anchor ``offset[i]`` bytes into it, and every window of
    ``texts[i]`` covers the anchor. Rows are sorted by group, then from first to last
    place. The result has a row per text and a column per window start.
    """
    right, right_common = _sorted([t[o:] for t, o in zip(texts, offset.tolist())], group)
    left, left_common = _sorted([t[:o][::-1] for t, o in zip(texts, offset.tolist())], group)
    starts = np.fromiter(map(len, texts), np.int64, len(texts)) - window + 1
    later = np.zeros((len(texts), int(starts.max())), bool)
    of_right, of_left = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
    for before in range(int(offset.max()) + 1):
        # Windows that begin ``before`` bytes ahead of the anchor.
        start = offset - before
        rows = np.flatnonzero((start >= 0) & (start < starts))
        of_right[right] = np.cumsum(right_common < window - before)
        of_left[left] = np.cumsum(left_common < before)
        key = of_right[rows] * (len(texts) + 1) + of_left[rows]
        again = np.ones(len(rows), bool)
        again[np.unique(key, return_index=True)[1]] = False
        later[rows[again], start[rows[again]]] = True
    return later


def repeated_substrings(docs: DataFrame, window: int = 100, gram: int = 32) -> DataFrame:
    """Stretches (row, first, last in bytes) covered by windows that also start earlier.

    ``docs`` has doc_id, text and a unique ``row``. Earlier means a smaller doc_id, then a
    smaller row, then an earlier start.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids, keys = batch.column(0), batch.column(1)
            for row, data, offsets in portions(batch.column(2), 1 << 18):
                a = anchors(hasher, hasher.prefix(hasher.codes[data]), offsets, window, gram)
                text = pa.array(a["text"] + row)
                yield pa.record_batch([
                    ids.take(text), keys.take(text), (a["start"] - offsets[a["text"]]).astype(np.int32),
                    a["width"].astype(np.int16), (a["at"] - a["start"]).astype(np.int16), a["gram"], a["segment"],
                ], names=["doc_id", "row", "start", "width", "offset", "gram", "segment"])

    schema = "doc_id long, row long, start int, width short, offset short, gram long, segment long"
    # Scanned twice rather than stored whole: most places go as soon as the repeated anchors are known.
    places = docs.select("doc_id", "row", "text").mapInArrow(scan, schema)
    places = stored(places.join(repeated(places, "gram"), "gram", "left_semi"))
    # Of places with the same surroundings, all but the first repeat as a whole.
    kinds = stored(places.groupBy("gram", "segment").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "row", "start", "width", "offset")).alias("one")))
    whole = places.join(kinds.where("n > 1").select("gram", "segment", "one"), ["gram", "segment"]).where(
        "NOT (row = one.row AND start = one.start)"
    ).select("row", F.col("start").alias("first"), (F.col("start") + F.col("width") + window).alias("last"))
    # The first of each kind meets the other kinds; very common anchors are dealt in pieces.
    many = stored(kinds.groupBy("gram").count().where("count > 1").select(
        "gram", F.ceil(F.col("count") / PIECE).cast("int").alias("pieces")))
    mixed = kinds.join(many, "gram").select(
        "one.*", "gram", "pieces", F.pmod(F.xxhash64("one.row", "one.start"), F.col("pieces")).cast("int").alias("piece"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, row, text, found in zip(*batch.columns):
                data = text.as_py().encode("utf-8", "surrogatepass")
                spots = found.values
                ends = zip(spots.field("start").to_pylist(), spots.field("width").to_pylist())
                yield pa.record_batch([
                    *[pa.array([key.as_py()] * len(spots), pa.int64()) for key in (doc, row)],
                    *[spots.field(n) for n in ("start", "offset", "gram", "pieces", "piece")],
                    pa.array([data[s:s + w + window] for s, w in ends], pa.binary()),
                ], names=["doc_id", "row", "start", "offset", "gram", "pieces", "piece", "around"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS:
                table = pa.Table.from_batches(held).combine_chunks()
                key = _group(table)
                end = int(np.searchsorted(key, key[-1]))
                if end:
                    yield _compared(table.slice(0, end), key[:end], window)
                held = table.slice(end).to_batches()
        if sum(map(len, held)):
            table = pa.Table.from_batches(held).combine_chunks()
            yield _compared(table, _group(table), window)

    texts = docs.where("text IS NOT NULL").select("doc_id", "row", "text")
    spots = by_document(mixed.drop("doc_id").withColumnRenamed("row", "doc_id"), start="start", width="width", offset="offset", gram="gram", pieces="pieces", piece="piece")
    around = texts.join(spots, F.expr("row = _doc")).select("doc_id", "row", "text", "found").mapInArrow(
        cut, "doc_id long, row long, start int, offset short, gram long, pieces int, piece int, around binary")
    compared = stored(
        around.repartition("gram", "piece").sortWithinPartitions("gram", "piece", "doc_id", "row", "start")
        .mapInArrow(compare, "doc_id long, row long, first int, last int, window long"))
    # Windows of anchors in several pieces that came first in their piece still meet across pieces.
    open_ = compared.where("window IS NOT NULL")
    firsts = open_.groupBy("window").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row", "first")).alias("one")).where("n > 1")
    across = open_.join(firsts, "window").where("NOT (row = one.row AND first = one.first)")
    return whole.union(compared.where("window IS NULL").select("row", "first", "last")).union(
        across.select("row", "first", "last"))


def _group(table: pa.Table) -> np.ndarray:
    """Number of each row's run of equal anchor and piece."""
    gram, piece = (table.column(n).to_numpy() for n in ("gram", "piece"))
    return np.cumsum(np.r_[False, (gram[1:] != gram[:-1]) | (piece[1:] != piece[:-1])])


def _compared(table: pa.Table, group: np.ndarray, window: int) -> pa.RecordBatch:
    """Repeated stretches of a run of rows, and the hashes of first windows that other pieces may hold."""
    around = table.column("around").to_pylist()
    later = later_windows(group, around, table.column("offset").to_numpy().astype(np.int64), window)
    doc, key, start = table.column("doc_id"), table.column("row"), table.column("start").to_numpy().astype(np.int64)
    edge = np.diff(np.pad(later, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edge == 1)
    last = np.nonzero(edge == -1)[1] - 1 + window
    split = np.flatnonzero(table.column("pieces").to_numpy() > 1)
    size = np.fromiter((len(around[i]) - window + 1 for i in split), np.int64, len(split))
    at = np.repeat(split, size)
    begin = np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size)
    open_ = ~later[at, begin]
    at, begin = at[open_], begin[open_]
    hasher = Hasher()
    data = np.frombuffer(b"".join(around[i] for i in split), np.uint8)
    base = np.zeros(len(around), np.int64)
    base[split] = np.cumsum(size + window - 1) - (size + window - 1)
    hashes = hasher.between(hasher.prefix(hasher.codes[data]), base[at] + begin, base[at] + begin + window)
    rows = np.r_[row, at]
    return pa.record_batch([
        *[ids.take(pa.array(rows)).combine_chunks() for ids in (doc, key)],
        pa.array((start[rows] + np.r_[first, begin]).astype(np.int32)),
        pa.array((start[rows] + np.r_[last, begin + window]).astype(np.int32)),
        pa.array(np.r_[np.zeros(len(row), np.int64), hashes.view(np.int64)], mask=np.arange(len(rows)) < len(row)),
    ], names=["doc_id", "row", "first", "last", "window"])


def remove_repeated_substrings(docs: DataFrame, window: int = 100) -> DataFrame:
    """Per document: doc_id and removal (bytes, bytes removed, removed runs, SHA-256 of the rest).

    Removes each byte covered by a string of ``window`` bytes that also starts earlier: in a
    document with a smaller id, or earlier in the same one. Strings are judged on the input
    and never cross documents. Null texts are empty; a null id comes before all others. Rows
    that share an id are documents of their own, in the order of the input.
    """
    keyed = with_row_keys(docs.select("doc_id", "text"))
    found = repeated_substrings(keyed.withColumnRenamed("_row", "row"), window)
    cut = by_document(stored(found.withColumnRenamed("row", "doc_id")), first="first", last="last")
    joined = keyed.join(cut, F.expr("_row = _doc"), "left")
    return joined.select("doc_id", removal("text", "found", words=False).alias("removal"))
