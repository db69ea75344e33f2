"""Language identification by the nearest of several centroids per language.

A text becomes a vector of TF-IDF weights of its character pairs and triples. Documents of
a labelled sample are clustered within each language, so a language that is written in
several ways keeps a centroid for each. A text gets the language of the centroid with the
greatest cosine; one that is further away than the language's own samples is marked as
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecast.llm.common import uniform

FEATURES = 4096
UNKNOWN = "und"
PREDICTION = "struct<lang:string,score:double,rejected:boolean>"
_PREDICTION = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])


def _letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x10000)])


def ngram_counts(text: str | None, letters: np.ndarray) -> np.ndarray | None:
    """Hashed counts of letter pairs and triples, words set off by spaces; None without a letter."""
    if not text:
        return None
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters[np.minimum(codes, 0xFFFF)]
    for high in np.unique(codes[codes > 0xFFFF]):
        is_letter = is_letter | ((codes == high) & chr(high).isalpha())
    if not is_letter.any():
        return None
    codes = np.where(is_letter, codes, np.uint32(32)).astype(np.uint64)
    codes = codes[np.r_[True, is_letter[1:] | is_letter[:-1]]]  # one space between words
    pairs = (codes[:-1] << np.uint64(21)) | codes[1:]
    triples = ((pairs[:-1] << np.uint64(21)) | codes[2:]) ^ np.uint64(1 << 63)
    mixed = np.concatenate([pairs, triples]) * np.uint64(0x9E3779B97F4A7C15)
    return np.bincount((mixed >> np.uint64(52)).astype(np.int64), minlength=FEATURES)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means over unit vectors, started from vectors far from one another."""
    chosen = [0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.stack([
            vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))
        ])
        centroids = _unit(centroids)
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    nearest_allowed: np.ndarray  # least cosine of each centroid's own samples

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)


def fit_languages(docs: DataFrame, rows: int = 1600, clusters: int = 4, slack: float = 0.9) -> LanguageModel:
    """Learn centroids from a sample of ``docs`` (doc_id, text, lang).

    ``rows`` bounds the sample: about as many documents of every language, drawn by a hash
    of the id. Rows with a null language or a text without letters teach nothing.
    """
    labelled = docs.where("lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, FEATURES)), np.ones(FEATURES), np.zeros(0))
    each = max(rows // len(sizes), 1)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, each / n)])
    sample = labelled.where(uniform(F.col("doc_id"), F.lit("language")) <= share[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letter_table()
        for batch in batches:
            found = [(lang.as_py(), ngram_counts(text.as_py(), letters)) for lang, text in zip(*batch.columns)]
            kept = [(lang, c.astype("<u4").tobytes()) for lang, c in found if c is not None]
            yield pa.record_batch([pa.array([x[i] for x in kept], t) for i, t in enumerate((pa.string(), pa.binary()))],
                                  names=["lang", "counts"])

    drawn = sample.select("lang", "text").mapInArrow(count, "lang string, counts binary").orderBy("lang", "counts").collect()
    if not drawn:
        return LanguageModel([], np.zeros((0, FEATURES)), np.ones(FEATURES), np.zeros(0))
    counts = np.stack([np.frombuffer(r["counts"], "<u4") for r in drawn])
    of = np.array([r["lang"] for r in drawn])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    vectors = _unit(np.log1p(counts) * idf)
    languages, centroids, allowed = [], [], []
    for lang in sorted(set(of.tolist())):
        own = vectors[of == lang]
        found = _clusters(own, clusters)
        cosines = own @ found.T
        nearest = cosines.argmax(axis=1)
        for c in range(len(found)):
            languages.append(lang)
            centroids.append(found[c])
            allowed.append(slack * cosines[nearest == c, c].min() if (nearest == c).any() else 1.0)
    return LanguageModel(languages, np.stack(centroids), idf, np.array(allowed))


def identify_language(model: LanguageModel, text: str | Column) -> Column:
    """Predicted language, its cosine (0 to 1) and whether the text is too far from all known languages.

    A null text, a text without letters, or a model without languages gives ``und`` and 0.
    """

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = _letter_table()

        def one(value: str | None) -> dict:
            counts = ngram_counts(value, letters) if model.languages else None
            if counts is None:
                return {"lang": UNKNOWN, "score": 0.0, "rejected": True}
            cosines = model.centroids @ model.vector(counts)
            best = int(np.argmax(cosines))
            score = float(min(max(cosines[best], 0.0), 1.0))
            return {"lang": model.languages[best], "score": score, "rejected": bool(score < model.nearest_allowed[best])}

        for texts in batches:
            yield pa.array([one(t.as_py()) for t in texts], _PREDICTION)

    return predict(F.col(text) if isinstance(text, str) else text)
