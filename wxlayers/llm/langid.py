"""Identifying a text's language by the nearest of several centroids per language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlayers.llm.sampling import sample_per_class
from wxlayers.llm.texts import WordBook, measure_texts, ngram_buckets

BUCKETS = 1 << 12
SIZES = (1, 2, 3)
UNKNOWN = "und"
#: ASCII digits, marks and control characters, which tell nothing about the language.
NO_LETTERS = bytes(i for i in range(128) if not chr(i).isalpha())


class NgramCounter:
    """Counts the n-gram buckets of whole texts, by the letters of each lower-cased word."""

    def __init__(self):
        self.book = WordBook(lambda words: map(self._encode, words))

    @staticmethod
    def _encode(word: bytes) -> bytes:
        letters = word.translate(None, NO_LETTERS)
        return np.array(ngram_buckets(letters, SIZES, BUCKETS) if letters else [], "<u2").tobytes()

    def __call__(self, texts: list[str]) -> np.ndarray:
        words = [t.lower().encode().split() for t in texts]
        self.book.learn(words)
        found = [np.bincount(np.frombuffer(self.book.code(w), "<u2"), minlength=BUCKETS) for w in words]
        return np.array(found, np.float32).reshape(-1, BUCKETS)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class Centroids:
    """Unit centroids of weighted n-gram vectors, with the language and least similarity of each."""

    rarity: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectorise(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF vectors of length 1."""
        return unit(np.log1p(counts) * self.rarity)


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids by spherical k-means, started from rows far from one another."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        centres = unit(np.stack([vectors[nearest == k].sum(0) for k in range(len(centres))]))
    return centres


def train(docs: DataFrame, per_language: int = 400, clusters: int = 3) -> Centroids:
    """Fit centroids on about ``per_language`` texts of each ``lang``, drawn by a hash of ``doc_id``.

    Texts in a language but farther from its centroids than all but one in
    two hundred sampled ones will be marked as rejected.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = sample_per_class(labelled, "lang", "doc_id", per_language)
    fields = T.StructType([T.StructField("counts", T.BinaryType())])
    counter = NgramCounter()
    rows = measure_texts(
        sample, F.col("lang"), fields, lambda texts: [[c.astype("<f4").tobytes() for c in counter(texts)]]
    ).collect()
    rows.sort()
    languages = np.array([r["lang"] for r in rows], dtype=object)
    counts = np.array([np.frombuffer(r["counts"], "<f4") for r in rows]).reshape(-1, BUCKETS)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.05
    model = Centroids(rarity, np.zeros((0, BUCKETS)), [], np.zeros(0))
    vectors, least = model.vectorise(counts), []
    for language in sorted(set(languages)):
        own = vectors[languages == language]
        centres = cluster(own, clusters)
        similar = (own @ centres.T).max(1)
        model.vectors = np.vstack([model.vectors, centres])
        model.languages += [language] * len(centres)
        least += [float(np.quantile(similar, 0.005))] * len(centres)
    model.least = np.array(least)
    return model


def identify(docs: DataFrame, model: Centroids) -> DataFrame:
    """``lang_pred``, its cosine ``score`` and whether it is ``rejected`` as too far, for every whole text.

    Texts that are null or have no letter get ``und`` and score 0, as do all
    texts when nothing was learned.
    """
    counter = NgramCounter()

    def measure(texts: list[str]) -> list:
        if not model.languages:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)]
        similar = model.vectorise(counter(texts)) @ model.vectors.T
        best = similar.argmax(1)
        score = np.clip(similar.max(1), 0, 1)
        letters = np.array([any(map(str.isalpha, t)) for t in texts])
        named = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)]
        return [named, np.where(letters, score, 0.0), ~letters | (score < model.least[best])]

    fields = T.StructType(
        [
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("rejected", T.BooleanType()),
        ]
    )
    return measure_texts(docs, F.col("doc_id"), fields, measure)
