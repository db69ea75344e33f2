"""Toxicity scores from a weighted lexicon matched with an Aho-Corasick automaton.

Text is folded first: case, look-alike letters of other scripts and digits that stand for
letters. Entries are whole words or word beginnings; their weights are the log odds
between toxic and clean documents of a labelled sample. Matches inside an exception phrase
do not count, and the sum of weights is divided by a slow function of the text's length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecast.llm.common import stored, uniform
from valuecast.llm.hashing import utf8

# Insults, and harmless phrases that hold one, for words that the labelled texts do not hold.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "cunt", "dickhead", "disgusting", "dumbass", "fuck", "idiot",
    "imbecile", "loser", "moron", "motherfucker", "pathetic", "retard", "scum", "shithead", "slut", "stupid",
    "trash", "wanker", "whore", "worthless",
)
INSULT_WEIGHT = 4.0

EXCEPTIONS = (
    "circus clown", "clown fish", "trash bag", "trash bin", "trash can", "trash collection", "trash folder", "pond scum",
)

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
    "к": "k", "м": "m", "т": "t", "н": "h", "в": "b", "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i",
    "κ": "k", "ν": "v", "τ": "t", "υ": "u", "ı": "i", "ɡ": "g", "ո": "n",
}
# Digits and signs that stand in for letters. Small L, capital I and the digit 1 look alike and fold to one letter.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "l": "i"}
_TABLE = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)
for _sign, _letter in STAND_INS.items():
    _TABLE[ord(_sign)] = ord(_letter)
_LEADS = np.isin(np.arange(256), [letter.encode()[0] for letter in LOOK_ALIKES])
PREFIXES = (4, 5, 6, 7, 8)


def fold(texts: pa.Array) -> Iterator[tuple[str, int]]:
    """Folded texts with their number of words.

    A folded text has a space for everything but letters, one more at both ends, and a
    character for every UTF-8 byte, so that matching needs no decoding.
    """
    for first in range(0, len(texts), 256):  # a few texts at a time, to keep the buffers small
        part = pc.utf8_lower(texts.slice(first, 256))
        if _LEADS[utf8(part)[0]].any():
            for letter, latin in LOOK_ALIKES.items():
                part = pc.replace_substring(part, letter, latin)
        data, offsets = utf8(part)
        data = _TABLE[data]
        begins = np.r_[0, np.cumsum((data != 32) & np.r_[True, data[:-1] == 32], dtype=np.int32)]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield f" {data[start:end].tobytes().decode('latin-1')} ", int(begins[end] - begins[start])


def fold_phrase(phrase: str) -> str:
    return " ".join(next(fold(pa.array([phrase])))[0].split()).strip()


def _entries(words: Iterable[str]) -> Iterator[str]:
    """Possible lexicon entries of distinct words: ' world ' for the whole, ' worl' for a beginning.

    Whole words count at any length; beginnings of under four letters would match too much.
    """
    for word in words:
        yield f" {word} "
        for n in PREFIXES:
            if n <= len(word):
                yield f" {word[:n]}"


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries, exception phrases, and the weight per length at which the score is one half."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    middle: float

    def matcher(self):
        """A function from a folded text and its number of words to length-normalised weight."""
        automaton = ahocorasick.Automaton()
        if not self.weights:
            return lambda text, words: 0.0
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            entry = f" {fold_phrase(phrase)} "
            automaton.add_word(entry, (len(entry), None))
        automaton.make_automaton()

        def density(text: str, words: int) -> float:
            found = [(end - n + 1, end, w) for end, (n, w) in automaton.iter(text)]
            if not found:
                return 0.0
            excused = [(start, end) for start, end, w in found if w is None]
            total = sum(w for start, end, w in found
                        if w is not None and not any(a <= start and end <= b for a, b in excused))
            return total / math.log(words + math.e)

        return density


def _sampled(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[DataFrame, dict[int, int]]:
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    drawn = [labels.where(F.col("toxic") == y).orderBy(uniform(F.col("doc_id")), "doc_id").limit(rows) for y in (0, 1)]
    picked = F.broadcast(drawn[0].union(drawn[1]))  # at most 2 * rows ids
    return stored(docs.select("doc_id", "text").join(picked, "doc_id").select("text", "toxic")), sizes


def _counted(sample: DataFrame, found: Callable[[list[str]], Iterable[str]]) -> DataFrame:
    """In how many toxic and clean sample texts each thing stands that ``found`` sees in the folded words; '' counts all."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for (text, _), toxic in zip(fold(pa.array(batch["text"], pa.string())), batch["toxic"]):
                seen[toxic].update({"", *found(text.split())})
                if len(seen[toxic]) > 100_000:
                    yield table(toxic, seen[toxic])
                    seen[toxic].clear()
        yield from (table(toxic, counter) for toxic, counter in seen.items() if counter)

    def table(toxic: int, counter: Counter) -> pd.DataFrame:
        return pd.DataFrame({"entry": list(counter), "toxic": toxic, "n": list(counter.values())})

    return sample.mapInPandas(count, "entry string, toxic int, n long").groupBy("entry").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))


def _telling(counts: DataFrame, of: str, against: str) -> list:
    """Entries that mark texts of one kind well beyond chance, the most telling first."""
    whole = counts.where("entry = ''").first()
    if whole is None or not whole["bad"] or not whole["good"]:
        return []
    weight = F.log((F.col(of) + 0.5) / (whole[of] + 1)) - F.log((F.col(against) + 0.5) / (whole[against] + 1))
    # Evidence well above what chance gives the many entries that are tried.
    return counts.where(f"entry != '' AND {of} >= 4").withColumn("weight", weight).withColumn("evidence", F.col(of) * weight).where(
        "weight >= 2.5 AND evidence >= 20"
    ).orderBy(F.desc("evidence"), F.desc(F.length(F.trim("entry"))), F.length("entry"), "entry").collect()


def fit_lexicon(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> Lexicon:
    """Learn a lexicon and its exception phrases from labelled documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1; other values are
    ignored, and one 1 outweighs zeros for the same id). ``rows`` bounds the labelled
    documents used of each class, drawn by a hash of the id, and with them the lexicon.
    A short list of insults stands in for words that none of these documents holds.
    """
    sample, sizes = _sampled(docs, labels, rows)
    insults = {f" {fold_phrase(word)}": word for word in INSULTS}
    counts = _counted(sample, lambda words: _entries(set(words)))
    counts = stored(counts.where((F.col("bad") >= 4) | F.col("entry").isin("", *insults, *[f"{i} " for i in insults])))
    judged = {row["entry"].rstrip() for row in counts.where(F.col("entry").isin(*insults, *[f"{i} " for i in insults])).collect()}

    weights, begun = {}, set()

    def learn(entry: str, weight: float) -> None:
        heads = [entry[:i] for i in range(1, len(entry) + 1)]
        # An entry that begins another one, or is begun by one, says the same again.
        if entry not in begun and not any(head in weights for head in heads):
            weights[entry] = weight
            begun.update(heads)

    for row in _telling(counts, "bad", "good"):
        learn(row["entry"], row["weight"])

    def phrases(words: list[str]) -> Iterator[str]:
        for i, word in enumerate(words):
            padded = f" {word} "
            if any(padded[:n] in weights for n in range(2, len(padded) + 1)):
                yield from (" ".join(words[max(i - 1, 0):i + 1]), " ".join(words[i:i + 2]))

    excused = [row["entry"] for row in _telling(stored(_counted(sample, phrases)), "good", "bad") if " " in row["entry"]] if weights else []
    unjudged = [insult for insult in insults if insult not in judged]
    for insult in unjudged:
        learn(insult, INSULT_WEIGHT)
    excused += [phrase for phrase in EXCEPTIONS if any(insult in f" {fold_phrase(phrase)}" for insult in unjudged)]
    lexicon = Lexicon(weights, tuple(excused), 1.0)
    return Lexicon(weights, lexicon.exceptions, _middle(sample, lexicon, sizes))


def _middle(sample: DataFrame, lexicon: Lexicon, sizes: dict[int, int]) -> float:
    """The density that splits toxic from clean sample documents with the fewest errors."""
    rows = sample.select("toxic", density(lexicon, F.col("text")).alias("x")).toPandas()
    lowest = min(lexicon.weights.values(), default=1.0) / math.log(100_000)  # one match in a very long text
    if not {0, 1} <= set(rows["toxic"]):
        return lowest
    x, toxic = rows["x"].to_numpy(), rows["toxic"].to_numpy() == 1
    each = np.where(toxic, sizes[1] / toxic.sum(), sizes[0] / (~toxic).sum())
    cuts = np.unique(np.r_[lowest, x[x > 0]])
    order = np.argsort(x)
    missed = np.r_[0, np.cumsum((each * toxic)[order])][np.searchsorted(x[order], cuts)]
    alarms = (each * ~toxic).sum() - np.r_[0, np.cumsum((each * ~toxic)[order])][np.searchsorted(x[order], cuts)]
    return float(cuts[np.argmin(missed + alarms)])


def density(lexicon: Lexicon, text: Column) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match = lexicon.matcher()
        for texts in batches:
            yield pa.array([match(text, words) for text, words in fold(texts)], pa.float64())

    return score(text)


def toxicity(lexicon: Lexicon, text: str | Column) -> Column:
    """Score from 0 to 1; one half or more means toxic. Null and empty texts score 0."""
    x = density(lexicon, F.col(text) if isinstance(text, str) else text)
    return x / (x + F.lit(lexicon.middle))
