"""Class-based bigram language model: words are grouped into classes by exchange clustering.

The probability of a word is that of its class after the previous word's class, times that
of the word within its class. Classes come from exchange clustering: words move to the class
that makes the class bigrams most likely. The most common words move one at a time and give the
classes their shape. Then all frequent words move in rounds: tasks count the classes around
every word and pick its best one, and a random half of the words moves at once, so that
neighbours do not chase each other. Rare words form a class of their own, as does the end of a
text.

Word counts cover the whole training corpus and stay a distributed table. Only frequent
words, a bounded number, travel to the tasks; the rest is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuecast.llm.common import stored
from valuecast.llm.hashing import NOT_WHITE, Hasher, portions


def tokens(batches: Iterator[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of columns of texts, A to Z in lower case, and the number of words before each text.

    Words are known by 64-bit hashes throughout. The end of a text is not among them.
    """
    hasher = Hasher(lower=True)
    for texts in batches:
        for _, data, offsets in portions(texts):
            hashes, _, _, edges = hasher.words(data, offsets, NOT_WHITE)
            yield hashes.view(np.int64), edges


def ranks(words: np.ndarray, order: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Rank of each found word among the frequent ones (``words``, sorted; ``order`` has their ranks), else their number."""
    if not len(words):
        return np.zeros(len(found), np.int64)
    at = np.minimum(np.searchsorted(words, found), len(words) - 1)
    return np.where(words[at] == found, order[at], len(words))


def exchange_classes(pairs: np.ndarray, classes: int, fixed: int, rounds: int = 6) -> np.ndarray:
    """Class of each symbol, given bigram counts ``pairs``.

    The last ``fixed`` symbols keep a class of their own; the others start in ``classes``
    classes by turns and move one at a time while that raises the likelihood of the class
    bigrams.
    """
    n = len(pairs)
    free = n - fixed
    of = np.r_[np.arange(free) % classes, classes + np.arange(fixed)]
    total = classes + fixed
    member = np.eye(total)[of]
    between = member.T @ pairs @ member

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = False
        for word in range(free):
            old = of[word]
            itself = pairs[word, word]
            after, before = np.bincount(of, pairs[word], total), np.bincount(of, pairs[:, word], total)
            after[old] -= itself
            before[old] -= itself
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= itself
            # Class totals keep the word's neighbours, wherever the word itself goes.
            rows, columns, diagonal = between.sum(axis=1) + before, between.sum(axis=0) + after, np.diag(between)
            out, into = after.sum() + itself, before.sum() + itself
            gain = (f(between + after) - f(between)).sum(axis=1) + (f(between + before[:, None]) - f(between)).sum(axis=0)
            gain += f(diagonal + after + before + itself) + f(diagonal) - f(diagonal + after) - f(diagonal + before)
            gain -= f(rows + out) - f(rows) + f(columns + into) - f(columns)
            new = int(np.argmax(gain[:classes]))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            moved |= new != old
            of[word] = new
            between[new] += after
            between[:, new] += before
            between[new, new] += itself
        if not moved:
            break
    return of


# Words that are packed, or draw their moves, together.
SLICE = 1024


def packed(words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row per word with its ``counts`` [words, 2, classes] as bytes."""
    ends = np.arange(len(words) + 1, dtype=np.int32) * (counts[:1].nbytes)
    column = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(counts))])
    return pa.record_batch([pa.array(words, pa.int32()), column], names=["word", "counts"])


def unpacked(batch: pa.RecordBatch, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Words and counts of a batch in the form of ``packed``."""
    column = batch.column(1)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    return batch.column(0).to_numpy(), np.frombuffer(data, np.uint8)[at[0]:at[-1]].view(kind).reshape(len(column), 2, -1)


def sum_by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal words, which come one after the other."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        words, counts = unpacked(batch, np.int32)
        first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
        words, sums = words[first], np.add.reduceat(counts, first, axis=0, dtype=np.int64)
        if held is not None and held[0][0] == words[0]:
            sums[0] += held[1][0]
        elif held is not None:
            yield packed(*held)
        if len(words) > 1:
            yield packed(words[:-1], sums[:-1])
        held = words[-1:], sums[-1:]
    if held is not None:
        yield packed(*held)


def joined_lines(batches: Iterator[pa.RecordBatch], end: int, most: int = 1 << 20) -> Iterator[np.ndarray]:
    """Ranks of the words of many texts in a row, each text closed by ``end``; pieces overlap by one symbol.

    The end of a text comes before the first word of the next.
    """
    for batch in batches:
        column = batch.column(0)
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1] // 4
        line = np.r_[np.int32(end), np.frombuffer(data, np.int32)[at[0]:at[-1]]] if len(column) else np.zeros(0, np.int32)
        for first in range(0, len(line) - 1, most):
            yield line[first:first + most + 1]


def neighbour_pairs(lines: DataFrame, of: np.ndarray, size: int) -> np.ndarray:
    """Bigram counts of symbols, each word standing for symbol ``of`` its rank."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size, np.int64)
        for line in joined_lines(batches, len(of) - 1):
            symbol = of[line]
            table += np.bincount(symbol[:-1] * size + symbol[1:], minlength=size * size)
        pair = np.flatnonzero(table)
        yield pa.record_batch([pair, table[pair]], names=["pair", "n"])

    rows = lines.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    pairs = np.zeros(size * size)
    pairs[[r["pair"] for r in rows]] = [r["n"] for r in rows]
    return pairs.reshape(size, size)


def neighbour_counts(lines: DataFrame, of: np.ndarray, total: int) -> tuple[DataFrame, np.ndarray]:
    """Classes around every frequent word, summed over the corpus, and the bigram counts of the classes.

    ``of`` has the class of each symbol; the last two symbols are rare words and the end. The
    table has a row per word: counts of the classes after and before it. A task sends only the
    words it has met, in rows small enough that no batch of them is large.
    """
    n = len(of) - 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around, between = np.zeros((2, n * total), np.int32), np.zeros(total * total, np.int64)
        for line in joined_lines(batches, n + 1):
            group = of[line]
            between += np.bincount(group[:-1] * total + group[1:], minlength=total * total)
            for side, word, near in ((0, line[:-1], group[1:]), (1, line[1:], group[:-1])):
                known = word < n
                np.add.at(around[side], word[known].astype(np.int64) * total + near[known], np.int32(1))
        # Whole classes have the numbers below zero.
        between = between.reshape(total, total).astype(np.int32)
        yield packed(-1 - np.arange(total), np.stack([between, between.T], axis=1))
        around = around.reshape(2, n, total)
        for first in range(0, n, SLICE):
            counts = around[:, first:first + SLICE].transpose(1, 0, 2)
            met = np.flatnonzero(counts.any(axis=(1, 2)))
            if len(met):
                yield packed(first + met, counts[met])

    schema = "word int, counts binary"
    summed = stored(lines.mapInArrow(count, schema).repartition("word").sortWithinPartitions("word").mapInArrow(sum_by_word, schema))
    between = np.zeros((total, total))
    for row in summed.where("word < 0").collect():
        between[-1 - row["word"]] = np.frombuffer(row["counts"], np.int64)[:total]
    return summed.where("word >= 0"), between


def best_classes(after: np.ndarray, before: np.ndarray, own: np.ndarray, between: np.ndarray, classes: int) -> np.ndarray:
    """Class in which each word makes the class bigrams most likely, itself left out of its own class's counts."""
    log = lambda x: np.log(np.maximum(x, 0.5))
    rows, columns = between.sum(axis=1), between.sum(axis=0)
    out, into = after.sum(axis=1), before.sum(axis=1)
    gain = after @ log(between).T + before @ log(between) - out[:, None] * log(rows) - into[:, None] * log(columns)
    at = np.arange(len(own))
    gain[at, own] = (after * log(between[own] - after)).sum(axis=1) + (before * log(between.T[own] - before)).sum(axis=1) \
        - out * log(rows[own] - out) - into * log(columns[own] - into)
    return np.where(out + into > 0, gain[:, :classes].argmax(axis=1), own)


def exchange_in_rounds(lines: DataFrame, of: np.ndarray, classes: int, total: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all symbols after moving frequent words in rounds, and the bigram counts of the classes."""
    n = len(of) - 2
    for number in range(rounds):
        around, between = neighbour_counts(lines, of, total)
        if number == rounds - 1 or not n:
            break

        # At first every word needs a class; later each has an even chance to move.
        stays = np.concatenate([np.random.default_rng([number, i]).random(min(SLICE, n - i * SLICE)) for i in range(-(-n // SLICE))])
        stays = stays < (0.5 if number else 0.0)

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    words, counts = unpacked(batch, np.int64)
                    after, before = counts.transpose(1, 0, 2).astype(float)
                    best = best_classes(after, before, of[words], between, classes)
                    yield pa.record_batch([words, np.where(stays[words], of[words], best)], names=["word", "chosen"])

        # One number per frequent word.
        moved = around.mapInArrow(choose, "word int, chosen long").toArrow()
        of = of.copy()
        of[moved["word"].to_numpy()] = moved["chosen"].to_numpy()
    return of, between


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``counts`` (word hash, n) is the table of all training words."""

    counts: DataFrame
    words: np.ndarray  # hashes of the frequent words, sorted
    order: np.ndarray  # their ranks by frequency; the arrays below go by rank
    word_n: np.ndarray
    word_class: np.ndarray  # of each frequent word, then of any other word, then of the end
    transitions: np.ndarray  # log10 of class after class
    emissions: np.ndarray  # log10 of each frequent word and the end within its class; 0 for other words
    rare_total: int  # denominator of words that are not frequent
    n_tokens: int
    n_words: int
    n_ends: int


def _frequent(counts: DataFrame, most: int) -> list:
    """The most frequent words: all above a count that leaves at most ``most``, ties left out."""
    step = F.floor(F.log2("n") * 16).cast("int")
    left, least = most, None
    counts = counts.where("n > 1")  # words seen once stand for unseen ones
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        if row["count"] > left:
            break
        left, least = left - row["count"], row["step"]
    if least is None:
        return []
    return counts.where(step >= least).orderBy(F.desc("n"), "word").collect()


def fit_class_model(
    docs: DataFrame, frequent: int = 250_000, leading: int = 500, classes: int = 32, rounds: int = 6
) -> ClassModel:
    """Fit the model on the texts of ``docs`` (column text; a null text counts as empty).

    ``frequent`` bounds the words that are sent to every task; all of them are sorted into
    ``classes``. The ``leading`` most common ones are exchanged one at a time first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for hashes, _ in tokens(b.column(0) for b in batches):
            held.append(np.unique(hashes, return_counts=True))
            size += len(held[-1][0])
            if size > 1 << 20:
                yield summed(held)
                held, size = [], 0
        if held:
            yield summed(held)

    def summed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        word, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        n = np.bincount(place, np.concatenate([n for _, n in held]), len(word)).astype(np.int64)
        return pa.record_batch([word, n], names=["word", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    ends = docs.count()
    n_words, n_running = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = _frequent(counts, frequent)
    by_rank = np.array([r["word"] for r in top], np.int64)
    order = np.argsort(by_rank)
    words = by_rank[order]
    word_n = np.array([r["n"] for r in top], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((words, order))
    end = len(words) + 1

    def rank_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, order = shared.value
        for hashes, edges in tokens(b.column(0) for b in batches):
            line = np.insert(ranks(words, order, hashes), edges[1:], end).astype(np.int32)
            ends = ((edges + np.arange(len(edges))) * line.itemsize).astype(np.int32)
            yield pa.record_batch([pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(line)])], names=["line"])

    lines = stored(docs.select("text").mapInArrow(rank_words, "line binary"))

    leading = min(leading, len(words))
    # Symbols of the first bigram table: leading words, other frequent words, all others, the end.
    size = leading + 3
    pairs = neighbour_pairs(lines, np.r_[np.minimum(np.arange(len(words)), leading), leading + 1, leading + 2], size)
    of = exchange_classes(pairs, classes, fixed=3)
    word_class = np.r_[of[np.minimum(np.arange(len(words)), leading)], of[leading + 1], of[leading + 2]]
    word_class, between = exchange_in_rounds(lines, word_class, classes, classes + 3, rounds)
    # Every class can follow every other: add its overall share with the weight of a few tokens.
    overall = (between.sum(axis=0) + 1) / (between.sum() + len(between))
    transitions = (between + 5 * overall) / (between.sum(axis=1, keepdims=True) + 5)
    in_class = np.bincount(word_class[:-2], word_n, classes + 3)
    emissions = np.r_[np.log10(word_n / in_class[word_class[:-2]]), 0.0, 0.0]
    rare_total = int(n_running - word_n.sum()) + (n_words - len(words)) + 1
    return ClassModel(counts, words, order, word_n, word_class, np.log10(transitions), emissions, rare_total,
                      n_running + ends, n_words + (ends > 0), ends)


def score_texts(model: ClassModel, docs: DataFrame) -> DataFrame:
    """Add n_tokens, n_known, base_score and score to ``docs`` (which has a column text).

    ``score`` is the model's log10 probability of the text and ``base_score`` that of an
    add-one unigram model over the same training tokens. Both count the end of the text, so
    a null or empty text has one token. Columns of those names are replaced; repeated rows
    are scored one by one.
    """
    added = ["n_tokens", "n_known", "base_score", "score"]
    kept = docs.drop(*added)
    names = [c for c in kept.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast((
        model.words, model.order, np.r_[model.word_n, 0, model.n_ends], model.word_class, model.transitions, model.emissions
    ))
    unigram = float(np.log10(model.n_tokens + model.n_words + 1))

    result = pa.struct([("tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()),
                        ("model", pa.float64()), ("rare", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<tokens:long,known:long,base:double,model:double,rare:array<long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, order, n, of, transitions, emissions = shared.value
        rare, end = len(n) - 2, len(n) - 1
        base = np.log10(n + 1.0)
        base[rare] = 0.0  # added after the join
        for texts in batches:
            parts = []
            for hashes, edges in tokens([texts]):
                size = np.diff(edges)
                text = np.repeat(np.arange(len(size)), size)
                rank = ranks(words, order, hashes)
                group = of[rank]
                before = np.r_[of[end], group[:-1]][:len(group)]
                full = size > 0
                before[edges[:-1][full]] = of[end]
                last = np.full(len(size), of[end])
                last[full] = group[edges[1:][full] - 1]
                other = rank == rare
                others = np.r_[0, np.cumsum(other)][edges]
                total = lambda x: np.bincount(text, x, len(size))
                parts.append(pa.StructArray.from_arrays([
                    pa.array(size + 1), pa.array(size - np.diff(others) + int(n[end] > 0)),
                    pa.array(total(base[rank]) + base[end] - unigram * (size + 1)),
                    pa.array(total(transitions[before, group] + emissions[rank]) + transitions[last, of[end]]),
                    pa.ListArray.from_arrays(others.astype(np.int32), hashes[other]),
                ], fields=list(result)))
            yield pa.concat_arrays(parts) if parts else pa.array([], result)

    scanned = stored(kept.select(*names, scan("text").alias("_s")).withColumn("_row", F.monotonically_increasing_id()))
    rare = scanned.select("_row", F.explode("_s.rare").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("k"))
    seen = F.coalesce("n", F.lit(0))
    found = rare.join(model.counts, "word", "left").groupBy("_row").agg(
        F.sum(F.col("k") * F.log10(seen + 1)).alias("_counts"),
        F.sum("k").alias("_k"),
        F.sum(F.when(seen > 0, F.col("k")).otherwise(0)).alias("_known"),
    )
    counts, k = F.coalesce("_counts", F.lit(0.0)), F.coalesce("_k", F.lit(0))
    return scanned.join(found, "_row", "left").select(
        *names,
        F.col("_s.tokens").alias("n_tokens"),
        (F.col("_s.known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("_s.base") + counts).alias("base_score"),
        (F.col("_s.model") + counts - k * F.log10(F.lit(float(model.rare_total)))).alias("score"),
    )
