"""Shared parts of the two operators that remove repeated stretches of text.

A stretch repeats only if windows of a fixed length do. Of all windows that share their
smallest run of ``gram`` elements, called the anchor, one row is kept. Equal windows have
equal anchors at the same offset, so comparing rows with equal anchors finds every repeat
while only a few per cent of all positions become rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecast.llm.common import stored
from valuecast.llm.hashing import Hasher, mix

REMOVAL = "struct<size:long,removed:long,spans:long,kept_sha256:string>"
_REMOVAL = pa.struct([("size", pa.int64()), ("removed", pa.int64()), ("spans", pa.int64()), ("kept_sha256", pa.string())])


def anchors(hasher: Hasher, prefix: np.ndarray, edges: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Anchors of all windows of several texts that lie in one sequence.

    ``prefix`` has the running hashes of the sequence and ``edges`` the texts' bounds. For
    each anchor: its text, its place ``at``, the first window start and the number of
    further starts (``width``) that it stands for, the hash of its own run and the hash of
    everything that its windows cover.
    """
    n = len(prefix) - 1
    empty = np.zeros(0, np.int64)
    if n < window:
        return {k: empty for k in ("text", "at", "start", "width", "gram", "segment")}
    grams = mix((prefix[gram:] - prefix[:-gram]) * hasher.inverses[:n - gram + 1])
    # The place in the low bits settles ties to the left.
    low = np.uint64((1 << n.bit_length()) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    span, reach = window - gram + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    across = np.zeros(n + 2, np.int64)
    np.add.at(across, np.maximum(edges[1:-1] - window + 1, 0), 1)
    np.add.at(across, edges[1:-1], -1)
    starts = np.flatnonzero(np.cumsum(across[:len(least)]) == 0)
    if not len(starts):
        return {k: empty for k in ("text", "at", "start", "width", "gram", "segment")}
    place = (least[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    start, width, at = starts[new], np.diff(np.r_[new, len(starts)]) - 1, place[new]
    whole = hasher.between(prefix, start, start + width + window)
    return {
        "text": np.searchsorted(edges, start, "right") - 1, "at": at, "start": start, "width": width,
        "gram": grams[at].view(np.int64),
        "segment": mix(whole ^ ((at - start) * 1000003 + width).astype(np.uint64)).view(np.int64),
    }


def repeated(df: DataFrame, column: str) -> DataFrame:
    """Values of a column that occur more than once.

    They are written first, so that a join with them has plain exchanges on both sides and
    Spark can split the partition of a value that very many rows share.
    """
    return stored(df.groupBy(column).count().where("count > 1").select(column))


def by_document(df: DataFrame, **fields: str | Column) -> DataFrame:
    """Gather rows of df by doc_id into arrays; there are no more of them than places in the document."""
    packed = F.struct(*[F.expr(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in fields.items()])
    return df.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(packed).alias("found"))


def removal(text: str, cut: str, words: bool) -> Column:
    """What is left of a text without the stretches in ``cut`` (array of first and last), counted in bytes or words."""

    def one(value: str | None, stretches: list[dict] | None) -> dict:
        data = value.encode("utf-8", "surrogatepass") if value else b""
        parts = data.split() if words else data
        spans, kept, at = 0, [], 0
        end = -1
        for first, last in sorted((s["first"], min(s["last"], len(parts))) for s in stretches or ()):
            if first >= last:
                continue
            if first > end:
                spans += 1
                kept.append(parts[at:first])
            at = end = max(end, last)
        kept.append(parts[at:])
        left = sum(map(len, kept))
        joined = b" ".join(w for part in kept for w in part) if words else b"".join(kept)
        return {"size": len(parts), "removed": len(parts) - left, "spans": spans,
                "kept_sha256": hashlib.sha256(joined).hexdigest()}

    @F.arrow_udf(REMOVAL)
    def cut_out(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, stretches in batches:
            yield pa.array([one(t.as_py(), s.as_py()) for t, s in zip(texts, stretches)], _REMOVAL)

    return cut_out(F.col(text), F.col(cut))
