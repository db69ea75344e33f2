"""Find benchmark items inside training documents: BM25 retrieval, then an overlap check.

The items form an inverted index of BM25 weights with the greatest weight per range. Every
passage of every document is a query. Passages that cannot reach the threshold in any range
of items are passed over; for the rest, block-max WAND walks the postings of their terms, so
all items above the threshold are found.
An item counts as leaked if enough of its question and of its answer stand in the passage.
Short items could be ordinary prose, so they count only if they stand there whole.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecast.llm.hashing import ALPHANUMERIC, Hasher, portions, utf8

K1, B = 1.2, 0.75
SHINGLE = 5
# Words that may stand between a short question and its answer, such as "Answer:".
GAP = 3
# Items are cut into ranges that have a greatest weight per term: at least 4 items, at most 64 ranges.
RANGE_ITEMS, RANGES = 4, 64

MATCH = "array<struct<item_id:long,passage:long,bm25:double,question_overlap:double,answer_overlap:double>>"
_MATCH = pa.list_(pa.struct([("item_id", pa.int64()), ("passage", pa.int64()), ("bm25", pa.float64()),
                             ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))


def words(text: str | None) -> list[int]:
    """Hashes of the words of one text: runs of letters and digits in lower case."""
    return Hasher().words(*utf8(pc.utf8_lower(pa.array([text], pa.string()))), ALPHANUMERIC)[0].tolist()


def _shingles(tokens: list[int], n: int) -> set[tuple[int, ...]]:
    return set(zip(*(tokens[i:] for i in range(n))))


def stands_whole(tokens: list[int], question: list[int], answer: list[int]) -> bool:
    """Whether the question is one run of ``tokens`` and the answer another, at most ``GAP`` words after it."""
    for first in range(len(tokens) - len(question) + 1):
        end = first + len(question)
        if tokens[first:end] == question and any(
            tokens[at:at + len(answer)] == answer for at in range(end, end + GAP + 1)
        ):
            return True
    return False


class ItemIndex:
    """Inverted index of benchmark items. A weight of 1 is an item's score for its own text.

    Items are id, words of the question and words of the answer, which may have none. Those
    of fewer than ``shortest`` words must stand whole in a passage.
    """

    def __init__(self, items: list[tuple[int, list[int], list[int]]], shortest: int = 0):
        self.ids = [item for item, _, _ in items]
        self.short = {i: (q, a) for i, (_, q, a) in enumerate(items) if len(q) + len(a) < shortest}
        self.runs = [min(SHINGLE, len(question)) for _, question, _ in items]
        self.questions = [_shingles(question, n) for (_, question, _), n in zip(items, self.runs)]
        self.answers = [set(answer) for _, _, answer in items]
        counts = [Counter(question + answer) for _, question, answer in items]
        lengths = [sum(c.values()) for c in counts]
        # The most words that a copy of an item takes.
        self.longest = max(n + GAP * (i in self.short) for i, n in enumerate(lengths))
        mean = sum(lengths) / len(lengths)
        holders = Counter(term for c in counts for term in c)
        idf = {t: math.log(1 + (len(items) - n + 0.5) / (n + 0.5)) for t, n in holders.items()}
        self.terms = np.array(sorted(holders), np.uint64)
        place = {t: i for i, t in enumerate(self.terms.tolist())}
        self.postings: list[dict[int, float]] = [{} for _ in holders]
        self.range = max(RANGE_ITEMS, -(-len(items) // RANGES))
        # Greatest weight of each term in each range of items; the last row is for unknown words.
        self.most = np.zeros((len(holders) + 1, -(-len(items) // self.range)), np.float32)
        for item, (c, length) in enumerate(zip(counts, lengths)):
            scores = {t: idf[t] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean)) for t, n in c.items()}
            own = sum(scores.values())
            for term, score in scores.items():
                self.postings[place[term]][item] = score / own
                cell = place[term], item // self.range
                self.most[cell] = max(self.most[cell], np.nextafter(np.float32(score / own), np.float32(2)))
        self.items = [list(p) for p in self.postings]

    def term_ids(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, len(self.terms))

    def search(self, query: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Every item whose score for the distinct terms of ``query`` is at least ``threshold``.

        Block-max WAND: the cursors of all terms stand in item order. The pivot is the first
        item that the greatest weights up to it could lift over the threshold; if those of its
        own range cannot, the range is skipped.
        """
        most = self.most[query]
        ceiling = most.max(axis=1).tolist()
        found = []
        at = [0] * len(query)
        cursors = sorted((self.items[t][0], i) for i, t in enumerate(query))
        while cursors:
            bound = 0.0
            for target, i in cursors:
                bound += ceiling[i]
                if bound >= threshold:
                    break
            else:
                break
            ahead = [i for item, i in cursors if item <= target]
            if most[ahead, target // self.range].sum() >= threshold:
                score = sum(self.postings[query[i]].get(target, 0.0) for i in ahead)
                if score >= threshold:
                    found.append((target, score))
                after = target + 1
            else:
                later = [item for item, _ in cursors if item > target]
                after = min([(target // self.range + 1) * self.range, *later])
            cursors = [c for c in cursors if c[0] > target]
            for i in ahead:
                items = self.items[query[i]]
                at[i] = bisect_left(items, after, at[i])
                if at[i] < len(items):
                    cursors.append((items[at[i]], i))
            cursors.sort()
        return found

    def leaks(self, hashes: np.ndarray, edges: np.ndarray, threshold: float, overlap: float) -> dict[int, list[dict]]:
        """Leaked items by text, each with its best passage. Text i has the words edges[i] to edges[i + 1]."""
        ids = self.term_ids(hashes)
        # Passages are two neighbouring steps of the longest copy's length, so one holds any copy whole.
        steps = -(-np.diff(edges) // self.longest)
        text = np.repeat(np.arange(len(steps)), steps)
        number = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
        starts = edges[text] + number * self.longest
        if not len(starts):
            return {}
        # Distinct known terms of each step, as step and term in one number.
        known = np.flatnonzero(ids < len(self.terms))
        step = np.searchsorted(starts, known, "right") - 1
        pairs = np.sort(step * len(self.terms) + ids[known])
        pairs = pairs[np.r_[True, pairs[1:] != pairs[:-1]][:len(pairs)]]
        step = pairs // len(self.terms)
        begins = np.flatnonzero(np.r_[True, step[1:] != step[:-1]][:len(step)])
        bound = np.zeros((len(starts), self.most.shape[1]), np.float32)
        if len(pairs):
            bound[step[begins]] = np.add.reduceat(self.most[pairs % len(self.terms)], begins, axis=0)
        bound[:-1] += np.where((text[1:] == text[:-1])[:, None], bound[1:], 0)
        found: dict[int, dict[int, dict]] = {}
        for passage in np.flatnonzero(bound.max(axis=1) >= threshold).tolist():
            first, of = starts[passage], int(text[passage])
            last = min(first + 2 * self.longest, edges[of + 1])
            query = np.unique(ids[first:last])
            query = query[query < len(self.terms)]
            if self.most[query].sum(axis=0).max(initial=0) < threshold:
                continue
            tokens = hashes[first:last].tolist()
            shingles, seen = {}, set(tokens)
            for item, score in self.search(query, threshold):
                if item in self.short and not stands_whole(tokens, *self.short[item]):
                    continue
                asked, answer, n = self.questions[item], self.answers[item], self.runs[item]
                if n not in shingles:
                    shingles[n] = _shingles(tokens, n)
                q, a = len(asked & shingles[n]) / len(asked), len(answer & seen) / len(answer) if answer else None
                best = found.setdefault(of, {})
                if q >= overlap and (a is None or a >= overlap) and score > best.get(item, {"bm25": 0.0})["bm25"]:
                    best[item] = {"item_id": self.ids[item], "passage": int(first - edges[of]), "bm25": score,
                                  "question_overlap": q, "answer_overlap": a}
        return {of: list(best.values()) for of, best in found.items()}


def index_items(benchmark: DataFrame, block_chars: int = 20_000_000, shortest: int = 10) -> list[ItemIndex]:
    """Index a benchmark of item_id and text, or item_id, question and answer.

    Of a plain text the last fifth of the words is taken as the answer. Items of fewer than
    ``shortest`` words could be ordinary prose and count only where they stand whole. If the
    question or the answer has no words, the other is searched alone; items without any word
    are left out. Each index holds about ``block_chars`` characters of items; a larger
    benchmark gives several.
    """
    parts = ["question", "answer"] if {"question", "answer"} <= set(benchmark.columns) else ["text"]
    size = benchmark.select(F.sum(F.length(F.concat_ws(" ", *parts)))).first()[0] or 0
    blocks = size // block_chars + 1
    found = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", *parts), F.lit(blocks)) == block).select("item_id", *parts)
        items = []
        for item, *texts in sorted(set(map(tuple, rows.where("item_id IS NOT NULL").collect())), key=str):
            tokens = [words(t) for t in texts]
            if len(tokens) == 1 and len(tokens[0]) >= max(2, shortest):
                cut = len(tokens[0]) - max(1, len(tokens[0]) // 5)
                tokens = [tokens[0][:cut], tokens[0][cut:]]
            held = [t for t in tokens if t]
            if held:
                items.append((item, held[0], held[1] if len(held) == 2 else []))
        if items:
            found.append(ItemIndex(items, shortest))
    return found


def leaked_items(indexes: list[ItemIndex], text: str | Column, threshold: float = 0.6, overlap: float = 0.5) -> Column:
    """Benchmark items found in a text, as an array of structs; empty for clean, empty and null texts.

    ``threshold`` is the BM25 score relative to the item's score for its own text, and
    ``overlap`` the least share of the question's five-word runs and of the answer's words.
    ``answer_overlap`` is null for items that have no answer.
    """

    @F.arrow_udf(MATCH)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = Hasher()
        for texts in batches:
            rows = [[] for _ in range(len(texts))]
            for first, data, offsets in portions(pc.utf8_lower(texts)):
                hashes, _, _, edges = hasher.words(data, offsets, ALPHANUMERIC)
                for index in indexes:
                    for row, matches in index.leaks(hashes, edges, threshold, overlap).items():
                        rows[first + row] += matches
            yield pa.array(rows, _MATCH)

    return leaks(F.col(text) if isinstance(text, str) else text)
