"""Stretches of a text that repeat one phrase over and over, as stuck crawlers and looping generators write them.

A run is a stretch of words with a smallest period q (words q apart are equal) that no
neighbouring word extends. The suffix automaton of the words has a tree of suffix links:
the path from a prefix to the root holds everything that ends there. Appending a word
recolours this path with the new end, and the ends it replaces tell when each suffix was
last seen. A suffix at least as long as the distance to its last end is a square; with that
distance added, it is the whole run up to here. A link-cut tree keeps equally coloured path
segments, so appending a word touches few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from valuecast.llm.hashing import NOT_WHITE, Hasher, portions

LOOPS = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"
_LOOPS = pa.struct([
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("collapsed", pa.string()),
])


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton of a sequence: longest string and suffix link of every state, and the state of every prefix."""
    longest, link, steps, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        state = len(longest)
        longest.append(longest[last] + 1)
        steps.append({})
        link.append(0)
        prefixes.append(state)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            target = steps[at][word]
            if longest[target] != longest[at] + 1:
                split = len(longest)
                longest.append(longest[at] + 1)
                steps.append(dict(steps[target]))
                link.append(link[target])
                link[target] = split
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = split
                    at = link[at]
                target = split
            link[state] = target
        last = state
    return longest, link, prefixes


class ColouredPaths:
    """Link-cut tree over a fixed forest whose root paths get recoloured.

    Every preferred path has one colour, kept at the root of the splay tree that holds it.
    """

    def __init__(self, parent: list[int]):
        self.up = parent
        self.left, self.right = [-1] * len(parent), [-1] * len(parent)
        self.colour = [-1] * len(parent)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner >= 0:
            up[inner] = p
        if g >= 0:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) >= 0 and (left[p] == x or right[p] == x):
            g = up[p]
            if g >= 0 and (left[g] == p or right[g] == p):
                self.colour[x] = self.colour[g]
                self._rotate(p if (left[g] == p) == (left[p] == x) else x)
            else:
                self.colour[x] = self.colour[p]
            self._rotate(x)

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from a node to its root; return the replaced (colour, deepest node) segments, deepest first."""
        replaced, below, at = [], -1, node
        while at >= 0:
            self._splay(at)
            if self.colour[at] >= 0:
                replaced.append((self.colour[at], at))
            if self.right[at] >= 0:
                self.colour[self.right[at]] = self.colour[at]
            self.right[at] = below
            below, at = at, self.up[at]
        self._splay(node)
        self.colour[node] = colour
        return replaced


def find_runs(words: list[int], min_length: int, exponent: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``min_length`` words and ``exponent`` periods.

    ``exponent`` is 3 or more: then what a run repeats was last seen exactly one period before.
    """
    longest, link, prefixes = suffix_links(words)
    # What a run repeats is at least this long, so shorter suffixes need no colour.
    least = min_length - min_length // exponent
    tree = ColouredPaths([up if up > 0 and longest[up] >= least else -1 for up in link])
    runs = []
    for end, state in enumerate(prefixes):
        for before, node in tree.recolour(state, end):
            period = end - before
            length = longest[node] + period
            if longest[node] >= period and length >= max(min_length, exponent * period) and (
                end + 1 == len(words) or words[end + 1] != words[end + 1 - period]
            ):
                runs.append((end + 1 - length, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def looping_stretches(words: np.ndarray, edges: np.ndarray, min_length: int, exponent: int) -> list[tuple[int, int]]:
    """Stretches (first, end) of the texts between ``edges`` outside which no run can lie.

    Inside a run, the words from any place on stand one period earlier too. Stretches of such
    repeats are kept if they are long enough for the distance to what they repeat.
    """
    gram = min_length - min_length // exponent
    n = len(words) - gram + 1
    if n <= 0:
        return []
    hasher = Hasher(seed=11)
    at = np.arange(n)
    text = np.searchsorted(edges, at, "right")
    inside = at + gram <= edges[np.minimum(text, len(edges) - 1)]
    at, text = at[inside], text[inside]
    grams = hasher.between(hasher.prefix(words), at, at + gram)
    order = np.lexsort((grams, text)) if len(at) else at
    same = (grams[order][1:] == grams[order][:-1]) & (text[order][1:] == text[order][:-1])
    before, again = at[order][:-1][same], at[order][1:][same]
    by_place = np.argsort(again)
    before, again = before[by_place], again[by_place]
    text = np.searchsorted(edges, again, "right")

    def stretches(of: np.ndarray) -> np.ndarray:
        """Number of the stretch of consecutive places of one text that each place belongs to."""
        return np.cumsum(np.r_[True, (np.diff(again[of]) != 1) | (np.diff(text[of]) != 0)]) - 1

    def reach(places: np.ndarray) -> np.ndarray:
        """Longest period that so many repeats in a row leave room for."""
        return (places + gram - 1) // (exponent - 1)

    if not len(again):
        return []
    number = stretches(np.arange(len(again)))
    near = np.flatnonzero(again - before <= reach(np.bincount(number))[number])
    if not len(near):
        return []
    number = stretches(near)
    sizes = np.bincount(number)
    first = again[near][np.searchsorted(number, np.arange(len(sizes)))]
    begin = np.maximum(first - reach(sizes), edges[np.searchsorted(edges, first, "right") - 1])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, first + sizes - 1 + gram, -1)
    covered = np.r_[False, np.cumsum(change[:-1]) > 0, False]
    cuts = np.zeros(len(words) + 1, bool)
    cuts[edges] = True
    begin = np.flatnonzero(covered[1:-1] & (~covered[:-2] | cuts[:-1]))
    end = np.flatnonzero(covered[1:-1] & (~covered[2:] | cuts[1:])) + 1
    return list(zip(begin.tolist(), end.tolist()))


def periodic_runs(text: str, min_length: int = 24, exponent: int = 3) -> Column:
    """Runs of a text column and the text without them, as a struct.

    ``runs`` has the first word (from 0), the length and the period in words, by start and
    period. ``collapsed`` keeps only the first period of every run and joins the words that
    are left with one space. Whole texts are read, however long. Null, empty and white texts
    have no runs and an empty ``collapsed``; equal texts give equal results. Words count as
    equal if their 64-bit hashes are.
    """

    def one_portion(data: np.ndarray, offsets: np.ndarray) -> Iterator[dict]:
        words, _, _, edges = Hasher().words(data, offsets, NOT_WHITE)
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for first, end in looping_stretches(words, edges, min_length, exponent):
            codes = np.unique(words[first:end], return_inverse=True)[1].tolist()
            doc = int(np.searchsorted(edges, first, "right")) - 1
            shift = first - int(edges[doc])
            runs.setdefault(doc, []).extend((s + shift, n, q) for s, n, q in find_runs(codes, min_length, exponent))
        whole = data.tobytes()
        for doc in range(len(offsets) - 1):
            parts = whole[offsets[doc]:offsets[doc + 1]].split()
            found = runs.get(doc, [])
            if found:
                keep = np.ones(len(parts), bool)
                for start, length, period in found:
                    keep[start + period:start + length] = False
                parts = [parts[i] for i in np.flatnonzero(keep)]
            yield {"runs": [{"start": s, "length": n, "period": q} for s, n, q in found], "collapsed": b" ".join(parts).decode()}

    @F.arrow_udf(LOOPS)
    def loops(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([row for _, *part in portions(texts) for row in one_portion(*part)], _LOOPS)

    return loops(F.col(text))
