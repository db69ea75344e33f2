"""Remove repeated passages: level-wise doubling over windows of words.

Short runs of words are looked up first. Only those that repeat are extended to twice the
length, and only where that repeats too are whole windows compared. Most text drops out at
the first level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecast.llm.common import stored, with_row_keys
from valuecast.llm.hashing import NOT_WHITE, Hasher, portions
from valuecast.llm.repeats import anchors, by_document, removal, repeated


def _sequence(hasher: Hasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running hashes over the words of several texts, and the number of words before each."""
    hashes, _, _, edges = hasher.words(data, offsets, NOT_WHITE)
    return hasher.prefix(hashes), edges


def repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Stretches (doc_id, first, last in words) covered by windows that start at two or more places. Ids must be unique."""
    length = -(-window // 4)  # 4 times this covers a window

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            ids = batch.column(0)
            for row, data, offsets in portions(batch.column(1), 1 << 19):
                prefix, edges = _sequence(hasher, data, offsets)
                a = anchors(hasher, prefix, edges, window, length)
                base, at = edges[a["text"]], a["at"]

                def around(first: np.ndarray) -> pa.Array:
                    inside = (first >= base) & (first + 2 * length <= edges[a["text"] + 1])
                    first = np.where(inside, first, 0)
                    last = np.minimum(first + 2 * length, len(prefix) - 1)
                    return pa.array(hasher.between(prefix, first, last).view(np.int64), mask=~inside)

                yield pa.record_batch([
                    ids.take(pa.array(a["text"] + row)), pa.array((a["start"] - base).astype(np.int32)),
                    pa.array(a["width"].astype(np.int32)), pa.array(a["gram"]), pa.array(a["segment"]),
                    around(at), around(at - length),
                ], names=["doc_id", "start", "width", "gram", "segment", "right", "left"])

    schema = "doc_id long, start int, width int, gram long, segment long, right long, left long"
    places = stored(docs.select("doc_id", "text").mapInArrow(scan, schema))
    places = stored(places.join(repeated(places, "gram"), "gram", "left_semi"))
    # Twice the length: a window that holds the run also holds its extension to one side.
    doubled = places.withColumn("double", F.explode(F.array("right", "left"))).where("double IS NOT NULL")
    places = stored(doubled.join(repeated(doubled, "double"), "double", "left_semi").select(
        "doc_id", "start", "width", "gram", "segment").distinct())
    # Places with the same surroundings repeat as a whole; one of each kind meets the other kinds.
    kinds = stored(places.groupBy("gram", "segment").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "width")).alias("one")))
    whole = places.join(kinds.where("n > 1").select("gram", "segment"), ["gram", "segment"], "left_semi").select(
        "doc_id", F.col("start").alias("first"), (F.col("start") + F.col("width") + window).alias("last"))
    mixed = kinds.join(repeated(kinds, "gram"), "gram", "left_semi").select("one.*", (F.col("n") > 1).alias("known"))

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for doc, text, found in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_py().encode("utf-8", "surrogatepass"), np.uint8)
                prefix, _ = _sequence(hasher, data, np.array([0, len(data)]))
                spots = found.values
                start, width = (spots.field(n).to_numpy() for n in ("start", "width"))
                known = spots.field("known").to_numpy(zero_copy_only=False)
                place = np.repeat(np.arange(len(start)), width + 1)
                first = start[place] + np.arange(len(place)) - np.repeat(np.cumsum(width + 1) - width - 1, width + 1)
                fits = first + window < len(prefix)
                first, place = first[fits], place[fits]
                hashes = hasher.between(prefix, first, first + window).view(np.int64)
                yield pa.record_batch([
                    pa.array([doc.as_py()] * len(first), pa.int64()), pa.array(first.astype(np.int32)),
                    pa.array(hashes), pa.array(known[place]),
                ], names=["doc_id", "first", "window", "known"])

    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    spots = by_document(mixed, start="start", width="width", known="known")
    windows = stored(texts.join(spots, F.expr("doc_id <=> _doc")).select("doc_id", "text", "found").mapInArrow(
        unfold, "doc_id long, first int, window long, known boolean"))
    single = windows.where("NOT known").join(repeated(windows, "window"), "window", "left_semi").select(
        "doc_id", "first", (F.col("first") + window).alias("last"))
    return whole.union(single)


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Per document: doc_id and removal (words, words removed, removed runs, SHA-256 of the rest).

    Removes each word covered by a window of ``window`` words that also starts anywhere
    else, in the same document or another. Windows are judged on the input. Null and empty
    texts have no words; texts shorter than a window stay whole. Each row is a
    document of its own, also where ids are null or repeated.
    """
    keyed = with_row_keys(docs.select("doc_id", "text"))
    found = repeated_windows(keyed.select(F.col("_row").alias("doc_id"), "text"), window)
    cut = by_document(stored(found), first="first", last="last")
    joined = keyed.join(cut, F.expr("_row = _doc"), "left")
    return joined.select("doc_id", removal("text", "found", words=True).alias("removal"))
